"""Relational and descriptive queries against reference SQL, plus sampling properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from linkwatch.operators import relational as rel
from linkwatch.plans import relational_jobs as rj
from tests.sqlcheck import assert_same

CASES = [
    (rj.word_count, rj.WORD_COUNT_SQL),
    (rj.total_words, rj.TOTAL_WORDS_SQL),
    (rj.sort_ints, rj.SORT_INTS_SQL),
    (rj.sales_by_product, rj.SALES_BY_PRODUCT_SQL),
    (rj.daily_ship_delay, rj.DAILY_SHIP_DELAY_SQL),
    (rj.class_distribution, rj.CLASS_DISTRIBUTION_SQL),
    (rj.describe_column, rj.DESCRIBE_COLUMN_SQL),
    (rj.column_stats, rj.COLUMN_STATS_SQL),
    (rj.label_correlations, rj.LABEL_CORRELATIONS_SQL),
    (rj.row_index, rj.ROW_INDEX_SQL),
    (rj.unmatched_lineitem, rj.UNMATCHED_LINEITEM_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_rank_in_groups_spans_partitions(spark):
    # Made-up skewed groups: one group holds most rows.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 3).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 5003).alias("o"),
    )
    got = rel.rank_in_groups(df.repartition(16), ["g"], ["o"], "r").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.o, r.r))
    for rows in by_group.values():
        rows.sort()
        assert [r for _, r in rows] == list(range(len(rows)))


def test_cells_round_trip(spark, sf001):
    cust = spark.read.parquet(sf001 + "/customer.parquet")
    cells = rj.cells_roundtrip(spark, sf001)
    schema = {f.name: f.dataType.simpleString() for f in cust.schema.fields if f.name != "c_custkey"}
    back = rel.from_cells(cells, schema, "c_custkey", "bigint")
    assert sorted(back.collect()) == sorted(cust.distinct().collect())


def test_samples_within_bounds(spark, sf001):
    li = spark.read.parquet(sf001 + "/lineitem.parquet")
    n = li.count()
    s = rj.bernoulli_sample(spark, sf001, 0.1, 3).count()
    assert abs(s - 0.1 * n) <= 5 * math.sqrt(n * 0.09) + 1
    assert rj.bernoulli_sample(spark, sf001, 0.1, 3).count() == s
    split = rj.random_split(spark, sf001).groupBy("split").count().collect()
    zero = {r.split: r["count"] for r in split}[0]
    assert abs(zero - 0.7 * n) <= 5 * math.sqrt(0.21 * n) + 1
    sizes = {r.l_returnflag: r["count"] for r in li.groupBy("l_returnflag").count().collect()}
    strat = {r.l_returnflag: r["count"] for r in rj.stratified_sample(spark, sf001).groupBy("l_returnflag").count().collect()}
    for k, f in rj.DEFAULT_FRACTIONS.items():
        assert abs(strat.get(k, 0) - f * sizes[k]) <= 5 * math.sqrt(f * sizes[k]) + 1


def test_exact_stratified_sample(spark, sf001, tmp_path):
    out = str(tmp_path / "sample")
    report = {r.l_returnflag: r for r in rj.exact_stratified_sample(spark, sf001, out_dir=out).collect()}
    sample = spark.read.parquet(out)
    got = {r.l_returnflag: r["count"] for r in sample.groupBy("l_returnflag").count().collect()}
    for k, r in report.items():
        assert r.sampled == math.ceil(r.fraction * r.population)
        assert got.get(k, 0) == r.sampled
    li = spark.read.parquet(sf001 + "/lineitem.parquet")
    assert sample.subtract(li).count() == 0
