"""Samples of a small table with many identical rows: sizes, shares and independence of partitions."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkwatch.operators import sampling

N = 6000


@pytest.fixture(scope="module")
def table(spark):
    """A third of all rows are copies of one row; others occur once or three times; some hold nulls."""
    kind = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id")).otherwise(F.floor(F.col("id") / 9) * 9 + 2)
    return spark.range(N).select(kind.alias("k"), F.when(kind % 5 != 0, kind % 7).alias("v"), F.lit(None).cast("string").alias("empty"))


def contents(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("replace", [True, False])
def test_fixed_size(table, replace):
    all_rows = contents(table)
    m = math.floor(0.3 * N)
    got = contents(sampling.fixed_size_sample(table, 0.3, 5, replace))
    assert got.total() == m and got.keys() <= all_rows.keys()
    assert got == contents(sampling.fixed_size_sample(table.repartition(7), 0.3, 5, replace))
    assert got != contents(sampling.fixed_size_sample(table, 0.3, 6, replace))
    hot = max(all_rows, key=all_rows.get)
    p = all_rows[hot] / N
    assert abs(got[hot] - m * p) <= 5 * math.sqrt(m * p * (1 - p)) + 1
    assert replace or all(got[row] <= n for row, n in all_rows.items())


def test_rows_drawn_with_replacement_repeat_as_expected(spark):
    got = contents(sampling.fixed_size_sample(spark.range(N), 1.0, 2))
    assert got.total() == N
    assert abs(len(got) - N * (1 - (1 - 1 / N) ** N)) <= 2 * math.sqrt(N) + 1


def test_whole_and_empty_samples(table):
    assert contents(sampling.fixed_size_sample(table, 1.0, 1, replace=False)) == contents(table)
    assert sampling.fixed_size_sample(table, 0.0, 1).count() == 0
    assert sampling.fixed_size_sample(table.limit(0), 0.5, 1).count() == 0


def test_split_and_bernoulli_do_not_depend_on_partitions(table):
    for draw in (lambda t: sampling.bernoulli_sample(t, 0.25, 3), lambda t: sampling.random_split(t, [1, 3], 3)):
        assert contents(draw(table)) == contents(draw(table.repartition(5, "v")))
    split = sampling.random_split(table, [1, 3], 3)
    assert contents(split.drop("split")) == contents(table)
    assert abs(split.where("split = 0").count() - N / 4) < 5 * math.sqrt(N * 3 / 16)
    assert abs(sampling.bernoulli_sample(table, 0.25, 3).count() - N / 4) < 5 * math.sqrt(N * 3 / 16)
