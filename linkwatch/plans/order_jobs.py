"""Jobs over orders and line items: link ranks of customers and parts, samples of an exact size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch.operators import graph, sampling
from linkwatch.runtime import read_table


def customer_part_ranks(spark: SparkSession, tables_dir: str, tol: float = 1e-3) -> DataFrame:
    """``kind, id, rank, total_rank``: link rank of customers and the parts they ordered, run until it settles.

    A customer and a part that they ordered are linked both ways. Ranks lie within
    ``tol / 0.15`` of the exact solution, relative to the rank.
    """
    lines = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_partkey")
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey")
    # Customers get even, parts odd numbers, so that equal keys stay apart.
    pairs = lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"]).select(
        (F.col("o_custkey").cast("long") * 2).alias("src"), (F.col("l_partkey").cast("long") * 2 + 1).alias("dst")
    )
    is_part = F.pmod("vertex", F.lit(2)) == 1
    return graph.converged_pagerank(pairs, tol, both_ways=True).select(
        F.when(is_part, "part").otherwise("customer").alias("kind"),
        F.shiftright("vertex", 1).alias("id"), "rank", "total_rank",
    )


def fixed_size_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, replace: bool = True, seed: int = 7
) -> DataFrame:
    """A random sample of the line items of an exact size, with or without replacement."""
    return sampling.fixed_size_sample(read_table(spark, tables_dir, "lineitem"), fraction, seed, replace)
