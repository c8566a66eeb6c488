"""Sources, stream helpers, caller-code entry points and the custom estimator on made-up inputs."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import functions as F

from linkwatch.functions import udfs
from linkwatch.operators.custom_estimator import GradientLogisticRegression


def test_caller_code_entry_points(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 3.0)], "k int, x double")
    double = udfs.vectorized(lambda s: s * 2, "double")
    assert [r[0] for r in df.select(double("x")).collect()] == [4.0, 8.0, 6.0]
    med = udfs.grouped_aggregate(lambda s: float(s.median()))
    assert {r.k: r.m for r in df.groupBy("k").agg(med("x").alias("m")).collect()} == {1: 3.0, 2: 3.0}

    def add_one(batches):
        for b in batches:
            yield pd.DataFrame({"k": b.k, "x": b.x + 1})

    assert sorted(r.x for r in udfs.map_batches(df, add_one, "k int, x double").collect()) == [3.0, 4.0, 5.0]
    assert udfs.flat_map(df, "x", lambda c: F.array(c, c), "y").count() == 6
    assert {r.k: r["values"] for r in udfs.gather(df, "k", "x").collect()} == {1: [2.0, 4.0], 2: [3.0]}


def test_custom_estimator_and_sql_stage(spark, tmp_path):
    # Made-up separable points.
    rows = [(float(i - 10), float(i % 3) - 1, 1.0 if i > 10 else 0.0) for i in range(20)]
    df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(spark.createDataFrame(rows, "a double, b double, label double"))
    estimator = GradientLogisticRegression(maxIter=5)
    model = estimator.fit(df, {estimator.maxIter: 3})
    assert model.getMaxIter() == 3
    pred = model.transform(df)
    assert pred.where("prediction = label").count() >= 15
    Pipeline(stages=[estimator]).fit(df, {estimator.maxIter: 3}).save(str(tmp_path / "model"))
    stored = PipelineModel.load(str(tmp_path / "model"))
    assert stored.stages[0].getOrDefault("weights") == model.getOrDefault("weights")
    assert stored.transform(df).select("prediction").collect() == pred.select("prediction").collect()
    estimator.save(str(tmp_path / "estimator"))
    assert GradientLogisticRegression.load(str(tmp_path / "estimator")).getMaxIter() == 5
    stage = SQLTransformer(statement="SELECT *, a + b AS c FROM __THIS__")
    assert stage.transform(df).first().c == -11.0
