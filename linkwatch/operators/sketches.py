"""Mergeable sketches: HyperLogLog distinct counts and Count-Min heavy hitters.

Both are built per group in one aggregation pass and merge across groups, so
an overall figure comes from merging the per-group sketches, never from a
second pass over the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hll_by(df: DataFrame, group: str, item: str, lg_k: int = 12) -> DataFrame:
    """Per group: a HyperLogLog sketch of the distinct non-null items (2^lg_k registers)."""
    return df.where(F.col(item).isNotNull()).groupBy(group).agg(F.hll_sketch_agg(item, lg_k).alias("sketch"))


def hll_estimates(sketches: DataFrame, group: str) -> DataFrame:
    """Per-group estimates plus one overall row (group null) from the union of the group sketches."""
    per = sketches.select(group, F.hll_sketch_estimate("sketch").alias("approx"))
    overall = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx")).select(
        F.lit(None).cast(sketches.schema[group].dataType).alias(group), "approx"
    )
    return per.unionByName(overall)


def cms_shape(eps: float, delta: float) -> tuple[int, int]:
    """(depth, width) of a Count-Min sketch with error eps * N at probability 1 - delta."""
    return int(math.ceil(math.log(1.0 / delta))), int(math.ceil(math.e / eps))


def cms_buckets(item: Column, depth: int, width: int) -> Column:
    """Array of the item's bucket in each of the ``depth`` hash rows."""
    return F.array(*[F.pmod(F.xxhash64(item, F.lit(row)), F.lit(width)) for row in range(depth)])


def count_min_top(
    df: DataFrame, group: str, item: str, eps: float, delta: float, pct: float, k: int
) -> DataFrame:
    """Up to ``k`` items per group whose Count-Min estimate is at least ``pct`` of the group's total.

    The sketch is a counter table ``(group, row, bucket) -> count`` built by one
    aggregation.  Every distinct item of a group is then estimated as the
    minimum of its counters over the hash rows (a join on the small counter
    table); estimates never undercount and overcount by at most eps * N with
    probability 1 - delta.
    """
    depth, width = cms_shape(eps, delta)
    rows = df.select(group, item, cms_buckets(F.col(item), depth, width).alias("_b"))
    cells = rows.select(group, F.posexplode("_b").alias("_row", "_bucket"))
    counters = cells.groupBy(group, "_row", "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    totals = counters.where(F.col("_row") == 0).groupBy(group).agg(F.sum("_c").alias("_n"))
    items = rows.select(group, item, "_b").distinct()
    probes = items.select(group, item, F.posexplode("_b").alias("_row", "_bucket"))
    est = probes.join(counters, [group, "_row", "_bucket"]).groupBy(group, item).agg(F.min("_c").alias("est"))
    est = est.join(totals, group).where(F.col("est") >= F.lit(pct) * F.col("_n"))
    w = Window.partitionBy(group).orderBy(F.col("est").desc(), F.col(item).asc())
    return est.select(group, item, F.col("est").cast("long"), F.row_number().over(w).alias("rank")).where(
        F.col("rank") <= k
    )
