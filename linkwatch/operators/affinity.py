"""Clusters of vectors by power iteration over their pair affinities, which are never stored.

The affinities of n vectors form an n x n matrix. A round multiplies it with one number
per vector: blocks of vectors meet blocks of vectors, and a task computes the affinities of two
blocks, adds them up and forgets them. Memory is bounded by two blocks and what moves between
tasks grows with n; the arithmetic of a round grows with its square.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.runtime import discard, stored

# Affinities that a task holds at once.
CELLS = 250_000


def _packed(df: DataFrame, id_col: str, vec: str, seed: int, block_rows: int) -> DataFrame:
    """``block, n, size, vectors, ids, start``: up to ``block_rows`` vectors of one length in a row, with random starts."""
    given = df.where(F.col(id_col).isNotNull() & F.col(vec).isNotNull())
    rows = given.groupBy(F.col(id_col).alias("id")).agg(F.min(vec).alias("v"))
    rows = rows.withColumn("start", F.xxhash64(F.lit(seed), "id") / F.lit(2.0**63)).repartition(df.sparkSession.sparkContext.defaultParallelism)

    def pack(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column("v"))
            for size in sizes.unique().to_pylist():
                same = batch.filter(pc.equal(sizes, size))
                for at in range(0, same.num_rows, block_rows):
                    part = same.slice(at, block_rows)
                    listed = [pa.ListArray.from_arrays([0, part.num_rows], pa.concat_arrays([part.column(c)])) for c in ("id", "start")]
                    vectors = part.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part.num_rows], pa.int32()), pa.array([size], pa.int32()), pa.array([vectors.tobytes()], pa.binary()), *listed],
                        ["n", "size", "vectors", "ids", "start"],
                    )

    id_type = rows.schema["id"].dataType.simpleString()
    packed = rows.mapInArrow(pack, f"n int, size int, vectors binary, ids array<{id_type}>, start array<double>")
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), "vectors")


def _neighbour_sums(packed: DataFrame, values: DataFrame, sigma: float) -> DataFrame:
    """``block, passed, weight``: for each vector the affinities to all others, times their value and alone, summed."""

    def add(batches):
        block, sums = None, None

        def found():
            columns = [pa.array([block], pa.int64()), *(pa.array([x], pa.list_(pa.float64())) for x in sums)]
            return pa.RecordBatch.from_arrays(columns, ["block", "passed", "weight"])

        for batch in batches:
            for k in range(batch.num_rows):
                name, n, size, own, other, m, length, others = (batch.column(c)[k].as_py() for c in range(8))
                if name != block:
                    if block is not None:
                        yield found()
                    block, sums = name, np.zeros((2, n))
                    a = np.frombuffer(own).reshape(n, size)
                if length != size:
                    continue
                b = np.frombuffer(others).reshape(m, size)
                value = batch.column(8)[k].values.to_numpy()
                factors = np.stack((value, np.ones(m)), 1)
                lengths = (b * b).sum(1)
                step = max(1, CELLS // m)
                for i in range(0, n, step):
                    part = a[i : i + step]
                    near = part @ b.T
                    near *= 2
                    near -= lengths
                    near -= (part * part).sum(1)[:, None]
                    np.minimum(near, 0, out=near)
                    near /= 2 * sigma * sigma
                    np.exp(near, out=near)
                    if name == other:
                        rows = np.arange(len(part))
                        near[rows, i + rows] = 0
                    sums[:, i : i + step] += (near @ factors).T
        if block is not None:
            yield found()

    own = packed.select("block", "n", "size", "vectors")
    others = packed.join(values, "block").select(
        F.col("block").alias("other"), F.col("n").alias("m"), F.col("size").alias("length"), F.col("vectors").alias("others"), "value"
    )
    # A block's rows follow each other, as every task pairs one block after the other.
    parts = own.crossJoin(others).mapInArrow(add, "block long, passed array<double>, weight array<double>")
    total = lambda name: F.aggregate(
        F.collect_list(name), F.transform(F.first(name), lambda _: F.lit(0.0)), lambda s, x: F.zip_with(s, x, lambda p, q: p + q)
    ).alias(name)
    return parts.groupBy("block").agg(total("passed"), total("weight"))


def power_iteration(
    df: DataFrame, id_col: str, vec: str, sigma: float, iters: int = 20, seed: int = 17, block_rows: int = 2000
) -> DataFrame:
    """``id, value``: a random value per vector after up to ``iters`` rounds of averaging over all others.

    A round replaces each value by the mean of the others' values, weighted by the affinity
    exp(-|a - b|^2 / (2 sigma^2)), and scales all to a sum of sizes of 1. Values of vectors that belong together
    meet long before all do, so the rounds end once the change of the values settles. Vectors of
    different length have no affinity; one without any keeps its value. Of rows with the same
    id the smallest vector counts.
    """
    packed = _packed(df, id_col, vec, seed, block_rows)
    size = lambda values: F.aggregate(F.transform(values, F.abs), F.lit(0.0), lambda s, x: s + x)
    now, values, change = None, packed.select("block", F.col("start").alias("value")), None
    for _ in range(iters):
        mean = F.transform(
            F.arrays_zip("passed", "weight", "value"), lambda x: F.when(x["weight"] > 0, x["passed"] / x["weight"]).otherwise(x["value"])
        )
        # A block whose vectors all lack a partner of their length still meets itself.
        before, now = now, stored(_neighbour_sums(packed, values, sigma).join(values, "block").select("block", "value", mean.alias("mean")), "values")
        total = now.agg(F.sum(size(F.col("mean")))).first()[0]
        if not total:
            break
        n, moved = now.agg(F.sum(F.size("mean")), F.sum(size(F.zip_with("mean", "value", lambda p, q: p / total - q)))).first()
        values = now.select("block", F.transform("mean", lambda x: x / total).alias("value"))
        if before is not None:
            discard(before)
        if change is not None and abs(moved - change) < max(1e-5 / n, 1e-8):
            break
        change = moved
    return packed.join(values, "block").select(F.explode(F.arrays_zip("ids", "value")).alias("x")).select(F.col("x.ids").alias("id"), "x.value")


def affinity_clusters(df: DataFrame, id_col: str, vec: str, sigma: float, k: int, iters: int = 20, seed: int = 17, block_rows: int = 2000) -> DataFrame:
    """``id, cluster``: k-means over the values of :func:`power_iteration`."""
    values = stored(power_iteration(df, id_col, vec, sigma, iters, seed, block_rows), "values")
    mean, deviation = values.agg(F.avg("value"), F.stddev_pop("value")).first()
    if mean is None:
        return values.select("id", F.lit(0).alias("cluster"))
    # The values lie close together, and k-means stops at small steps.
    points = values.select("id", array_to_vector(F.array((F.col("value") - mean) / (deviation or 1.0))).alias("features"))
    return KMeans(k=k, seed=seed).fit(points).transform(points).select("id", F.col("prediction").alias("cluster"))
