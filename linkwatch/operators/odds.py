"""Odds of a two-way outcome explained by categorical features, each with the others held equal."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_STEPS = 2000
_TOLERANCE = 1e-8
# Combinations are few; a step over them should not start more tasks than it needs.
_ROWS_PER_TASK = 50_000


def categorical_odds(df: DataFrame, features: list[str], outcome: str, reg: float = 0.01) -> DataFrame:
    """``feature, value, events, failures, odds, base_odds`` per distinct value of each feature.

    A logistic model gives every value of every feature a weight, null being a value; the weights
    minimise the mean log loss over all rows plus ``reg / 2`` times their squared sum.
    ``odds`` is the factor by which a value multiplies the odds of ``outcome`` (0 or 1),
    ``base_odds`` the odds before all factors. Rows without an outcome are ignored. The
    result is empty unless both outcomes occur.

    The model is fitted on one weighted row per combination of values and outcome, so the
    cost of a step depends on how many combinations there are, not on the rows. Fitting
    fails rather than return weights that have not settled.
    """
    spark = df.sparkSession
    # A leading letter keeps null apart from every text; no column name can clash with the pipeline's.
    coded = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")).alias(f"value{i}") for i, c in enumerate(features)]
    names = [f"value{i}" for i in range(len(features))]
    counts = (
        df.where(F.col(outcome).isNotNull()).select(*coded, F.col(outcome).cast("double").alias("label"))
        .groupBy(*names, "label").agg(F.count(F.lit(1)).cast("double").alias("n")).persist()
    )
    try:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(n).alias("coded")) for f, n in zip(features, names)]))
        totals = (
            counts.select(pairs.alias("p"), "label", "n").groupBy("p.feature", "p.coded")
            .agg(F.sum("n").cast("long").alias("events"), F.sum(F.col("n") * F.col("label")).cast("long").alias("failures"))
        )
        schema = "feature string, coded string, odds double, base_odds double"
        weights = []
        if counts.select("label").distinct().count() == 2:
            steps = Pipeline(stages=[
                StringIndexer(inputCols=names, outputCols=[f"{n}_index" for n in names], stringOrderType="alphabetAsc"),
                OneHotEncoder(inputCols=[f"{n}_index" for n in names], outputCols=[f"{n}_flags" for n in names], dropLast=False),
                VectorAssembler(inputCols=[f"{n}_flags" for n in names], outputCol="features"),
                LogisticRegression(weightCol="n", regParam=reg, standardization=False, tol=_TOLERANCE, maxIter=_MAX_STEPS),
            ]).fit(counts.coalesce(counts.count() // _ROWS_PER_TASK + 1))
            index, model = steps.stages[0], steps.stages[-1]
            if model.summary.totalIterations >= _MAX_STEPS:
                raise RuntimeError(f"the weights did not settle within {_MAX_STEPS} steps")
            levels = [(f, v) for f, values in zip(features, index.labelsArray) for v in values]
            base = math.exp(model.intercept)
            weights = [(f, v, math.exp(w), base) for (f, v), w in zip(levels, model.coefficients.toArray().tolist())]
        result = totals.join(spark.createDataFrame(weights, schema), ["feature", "coded"]).select(
            "feature", F.when(F.col("coded") != "n", F.substring("coded", 2, 2**31 - 1)).alias("value"),
            "events", "failures", "odds", "base_odds",
        )
        return spark.createDataFrame(result.collect(), result.schema)
    finally:
        counts.unpersist()
