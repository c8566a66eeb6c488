"""Model training and scoring on DataFrames.

Spark ML estimators carry the heavy lifting (each iteration is a distributed
aggregate).  The two hand-written iterative methods, Lloyd's k-means and
full-batch logistic gradient descent, follow the same pattern: broadcast the
model-sized state (centres or weights), aggregate one pass over the rows, and
update the state on the driver.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_vector(df: DataFrame, array_col: str, out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def _sq_dist(v: F.Column, c: F.Column) -> F.Column:
    return F.aggregate(F.zip_with(v, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)


def nearest_centre(v: F.Column, centres: list[list[float]]) -> F.Column:
    """Index of the closest centre (squared Euclidean), lowest index on ties."""
    arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    d = F.transform(arr, lambda c: _sq_dist(v, c))
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def lloyd_kmeans(
    df: DataFrame, vec: str, initial: list[list[float]], converge_dist: float
) -> tuple[DataFrame, list[list[float]]]:
    """Plain k-means from given initial centres until the summed squared shift is at most ``converge_dist``.

    A centre without rows stays where it is.  Returns the assignments (column
    ``cluster``) for the final centres, and the centres.
    """
    from pyspark.ml.stat import Summarizer

    centres = [list(map(float, c)) for c in initial]
    dim = len(centres[0])
    vectors = df.select(F.col(vec), array_to_vector(F.col(vec)).alias("_fv")).persist()
    while True:
        assigned = vectors.select(nearest_centre(F.col(vec), centres).alias("cluster"), "_fv")
        means = assigned.groupBy("cluster").agg(Summarizer.mean(F.col("_fv")).alias("m")).collect()
        new = [list(c) for c in centres]
        for r in means:
            new[r.cluster] = r.m.toArray().tolist()
        shift = sum((a - b) ** 2 for c0, c1 in zip(centres, new) for a, b in zip(c0, c1))
        centres = new
        if shift <= converge_dist:
            break
    vectors.unpersist()
    assert all(len(c) == dim for c in centres)
    return df.withColumn("cluster", nearest_centre(F.col(vec), centres)), centres


def logistic_gradient_descent(df: DataFrame, vec: str, y: str, iterations: int, dim: int) -> list[float]:
    """w -= sum((1 / (1 + exp(-y w.x)) - 1) * y * x), step 1, zero start, no intercept."""
    from pyspark.ml.stat import Summarizer

    w = [0.0] * dim
    for _ in range(iterations):
        wl = F.array(*[F.lit(x) for x in w])
        margin = F.aggregate(F.zip_with(F.col(vec), wl, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
        scale = (1 / (1 + F.exp(-F.col(y) * margin)) - 1) * F.col(y)
        scaled = df.select(array_to_vector(F.transform(F.col(vec), lambda x: x * scale)).alias("_g"))
        g = scaled.agg(Summarizer.sum(F.col("_g")).alias("g")).first().g.toArray().tolist()
        w = [a - b for a, b in zip(w, g)]
    return w


def weights_frame(spark: SparkSession, names: list[str], values: list[float], name_col: str, value_col: str) -> DataFrame:
    return spark.createDataFrame(list(zip(names, [float(v) for v in values])), f"{name_col} string, {value_col} double")


def dense_from_sparse_rows(rows: DataFrame, id_col: str, index_col: str, value_col: str, size: int) -> DataFrame:
    """One dense array per id from ``(id, index, value)`` rows (at most ``size`` per id)."""
    grouped = rows.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct(index_col, value_col))).alias("_m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    return grouped.select(id_col, dense.alias("v"))


def probabilities(df: DataFrame, col: str = "probability") -> DataFrame:
    return df.withColumn(col, vector_to_array(col))
