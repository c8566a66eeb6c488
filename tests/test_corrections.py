"""Inputs that once gave wrong results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linkwatch.functions.net import ipv4_to_long
from linkwatch.operators import features, graph, relational


def test_trailing_empty_tokens_are_dropped(spark):
    df = spark.createDataFrame([("A b  ",), ("",), ("  ",), (" a",), (None,)], "t string")
    assert [r[0] for r in df.select(features.tokenize(F.col("t"))).collect()] == [["a", "b"], [""], [], ["", "a"], None]


def test_term_hash(spark):
    docs = spark.createDataFrame([(1, ["spark"]), (2, [])], "id long, tokens array<string>")
    assert [tuple(r) for r in features.hashed_counts(docs, "id", "tokens", 20).collect()] == [(1, 6, 1.0)]


def test_line_feed_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("10.0.0.1\n",), ("10.0.0.1",)], "text string")
    assert [r[0] for r in df.select(ipv4_to_long(F.col("text"))).collect()] == [None, 167772161]
    ints = spark.createDataFrame([("12\n 7",)], "text string")
    assert [r.value for r in relational.sort_ints(ints).collect()] == [7]


def test_long_chain_is_one_component(spark):
    chain = spark.range(3000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert [tuple(r) for r in graph.component_labels(chain).groupBy("component").count().collect()] == [(0, 3001)]
