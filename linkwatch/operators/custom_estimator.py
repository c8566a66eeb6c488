"""A user-defined estimator/model pair with its own parameters, usable in ML pipelines.

``GradientLogisticRegression`` fits a logistic model by full-batch gradient
descent (one distributed aggregate per iteration) and produces a
``GradientLogisticModel`` that scores rows with column expressions. Both can be stored and
loaded like Spark's own, alone or as stages of a pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.operators.models import logistic_gradient_descent


class _Shared(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter):
    threshold = Param(Params._dummy(), "threshold", "score above which the prediction is 1", TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(threshold=0.5, maxIter=10)


class GradientLogisticModel(Model, _Shared, DefaultParamsReadable, DefaultParamsWritable):
    weights = Param(Params._dummy(), "weights", "one weight per feature", TypeConverters.toListFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(weights=[])

    def _transform(self, df: DataFrame) -> DataFrame:
        x = vector_to_array(F.col(self.getFeaturesCol()))
        w = F.array(*[F.lit(float(v)) for v in self.getOrDefault(self.weights)])
        margin = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
        prob = 1 / (1 + F.exp(-margin))
        return df.withColumn(self.getPredictionCol(), (prob > self.getOrDefault(self.threshold)).cast("double"))


class GradientLogisticRegression(Estimator, _Shared, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", maxIter=10, threshold=0.5):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> GradientLogisticModel:
        rows = df.select(
            vector_to_array(F.col(self.getFeaturesCol())).alias("v"),
            F.when(F.col(self.getLabelCol()) > 0, 1.0).otherwise(-1.0).alias("y"),
        )
        dim = rows.agg(F.max(F.size("v"))).first()[0]
        w = logistic_gradient_descent(rows, "v", "y", self.getMaxIter(), dim)
        model = GradientLogisticModel()
        model._set(weights=w, featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(),
                   threshold=self.getOrDefault(self.threshold), maxIter=self.getMaxIter())
        return model


def predict_with_stored_model(df: DataFrame, path: str, max_iter: int = 10) -> DataFrame:
    """``vec_id, label, prediction``: fit on ``df``, store the model at the new folder ``path``, load it and predict."""
    GradientLogisticRegression(maxIter=max_iter).fit(df).save(path)
    return GradientLogisticModel.load(path).transform(df).select("vec_id", "label", "prediction")
