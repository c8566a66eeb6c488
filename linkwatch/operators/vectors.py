"""Per-dimension statistics of array-valued vector columns.

Vectors are ``array<float|double>`` columns.  Per-dimension work explodes each
vector with its positions and groups by position: each partition emits at most
one partial row per dimension, so the shuffle is tiny whatever the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_doubles(col: Column) -> Column:
    """Array of doubles with null elements read as 0."""
    return F.transform(col, lambda x: F.coalesce(x.cast("double"), F.lit(0.0)))


def full_length_vectors(df: DataFrame, vec_col: str, keep: list[str] | None = None) -> DataFrame:
    """Rows whose (non-null) vector has the greatest length in the table, as doubles in ``v``."""
    keep = keep or []
    rows = df.where(F.col(vec_col).isNotNull()).select(*keep, as_doubles(F.col(vec_col)).alias("v"))
    longest = rows.agg(F.max(F.size("v")).alias("_len"))
    return rows.join(F.broadcast(longest), F.size("v") == F.col("_len")).drop("_len")


def column_stats(df: DataFrame, vec_col: str) -> DataFrame:
    """Per dimension: mean, sample variance, non-zero count, max and min."""
    cells = full_length_vectors(df, vec_col).select(F.posexplode("v").alias("dim", "x"))
    return cells.groupBy("dim").agg(
        F.avg("x").alias("mean"),
        F.var_samp("x").alias("variance"),
        F.count_if(F.col("x") != 0).alias("nonzeros"),
        F.max("x").alias("max"),
        F.min("x").alias("min"),
    ).select(F.col("dim").cast("int"), "mean", "variance", "nonzeros", "max", "min")


def label_correlations(df: DataFrame, vec_col: str, label_col: str) -> DataFrame:
    """Pearson correlation of the label with each dimension; NaN when either has zero variance."""
    rows = full_length_vectors(df.where(F.col(label_col).isNotNull()), vec_col, [label_col])
    cells = rows.select(F.col(label_col).cast("double").alias("y"), F.posexplode("v").alias("dim", "x"))
    agg = cells.groupBy("dim").agg(
        F.corr("x", "y").alias("c"), F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy")
    )
    corr = F.when((F.col("vx") == 0) | (F.col("vy") == 0), F.lit(float("nan"))).otherwise(F.col("c"))
    return agg.select(F.col("dim").cast("int"), corr.alias("corr"))
