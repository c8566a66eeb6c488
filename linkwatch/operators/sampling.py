"""Random sampling and splitting of whole tables.

Draws depend on the seed, on a row's content and, among identical rows, on a copy's number,
never on how files are split or how many cores there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwatch.operators.relational import rank_in_groups
from linkwatch.runtime import checked_broadcast

_KEY, _CONTENT, _COPIES = "_key", "_content", "_copies"
# Keys are spread evenly below this number.
_KEYS = 2**62
_KEYS_PER_TASK = 50_000


def with_random_key(df: DataFrame, seed: int) -> DataFrame:
    """Adds ``_key``, a number below 2**62 that looks random and differs between rows, identical ones included.

    Only rows that occur more than once have to meet: they are counted, and each
    copy gets a number. All other rows stay where they are.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    nulls = F.concat_ws("", *[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    marked = df.withColumn(_CONTENT, F.struct(F.xxhash64(nulls, *columns).alias("a"), F.hash(*columns, nulls).alias("b")))
    repeated = marked.groupBy(_CONTENT).agg(F.count(F.lit(1)).alias(_COPIES)).where(F.col(_COPIES) > 1)
    repeated = checked_broadcast(repeated)
    single = marked.join(repeated.drop(_COPIES), _CONTENT, "left_anti").withColumn("_copy", F.lit(1).cast("long"))
    kinds = marked.join(repeated, _CONTENT).groupBy(_CONTENT).agg(
        F.first(F.struct(*columns)).alias("_row"), F.first(_COPIES).alias(_COPIES)
    )
    # Copies are dealt out in blocks, so that one task never makes all copies of a row.
    blocks = kinds.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col(_COPIES), F.lit(_KEYS_PER_TASK).cast("long"))).alias("_from"))
    last = F.least(F.col(_COPIES), F.col("_from") + _KEYS_PER_TASK - 1)
    copies = blocks.repartition(_CONTENT, "_from").select("_row.*", _CONTENT, F.explode(F.sequence("_from", last)).alias("_copy"))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), f"{_CONTENT}.a", f"{_CONTENT}.b", "_copy"), 2)
    return single.select(*columns, _CONTENT, "_copy").unionByName(copies).select(*columns, key.alias(_KEY))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return with_random_key(df, seed).where(F.col(_KEY) < int(fraction * _KEYS)).drop(_KEY)


def _key_positions(keys: DataFrame, n: int) -> DataFrame:
    """``_key, position``: keys numbered from 0 in ascending order, each range of keys in a task of its own."""
    width = _KEYS // (n // _KEYS_PER_TASK + 1) + 1
    ranged = keys.select(_KEY, F.expr(f"{_KEY} div {width}").alias("_range"))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(_KEY))
    return ranged.withColumn("_inside", inside).join(starts, "_range").select(_KEY, (F.col("_start") + F.col("_inside") - 1).alias("position"))


def fixed_size_sample(df: DataFrame, fraction: float, seed: int, replace: bool = True) -> DataFrame:
    """Exactly ``floor(fraction * n)`` of ``n`` rows, drawn with or without replacement.

    With replacement every draw takes any row with equal chance, independently of the others;
    without it every set of rows of this size is equally likely. Identical rows are separate.
    """
    keyed = with_random_key(df, seed)
    n = df.count()
    size = math.floor(fraction * n)
    if not replace and size > n:
        raise ValueError("a sample without replacement cannot be larger than the table")
    if not size:
        return df.limit(0)
    positions = _key_positions(keyed, n)
    if not replace:
        # Keys are in random order: the sample is all rows below the key that follows it.
        end = positions.where(F.col("position") == size).select(_KEY).first() if size < n else None
        return (keyed if end is None else keyed.where(F.col(_KEY) < end[0])).drop(_KEY)
    draws = df.sparkSession.range(size).select(F.pmod(F.xxhash64(F.lit(seed), F.lit("draw"), "id"), F.lit(n)).alias("position"))
    times = draws.groupBy("position").agg(F.count(F.lit(1)).cast("int").alias("_times"))
    drawn = positions.join(times, "position").select(_KEY, "_times")
    return keyed.join(drawn, _KEY).withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*df.columns)


def _stratum_fraction(stratum: Column, fractions: dict) -> Column:
    expr = F.lit(0.0)
    for key, f in fractions.items():
        test = stratum.isNull() if key is None else stratum == key
        expr = F.when(test, F.lit(float(f))).otherwise(expr)
    return expr


def _poisson(mean: Column, u: Column, max_k: int) -> Column:
    """Poisson draw by inverse CDF from the uniform ``u`` (exact up to ``max_k``)."""
    term = F.exp(-mean)
    cdf = term
    k = F.lit(0)
    for j in range(1, max_k + 1):
        k = k + F.when(u > cdf, 1).otherwise(0)
        term = term * mean / j
        cdf = cdf + term
    return k


def stratified_sample_with_replacement(df: DataFrame, stratum: str, fractions: dict, seed: int) -> DataFrame:
    """Every row repeated a Poisson(f) number of times, f the fraction of its stratum."""
    top = max([0.0, *[float(f) for f in fractions.values()]])
    max_k = int(math.ceil(top + 12 * math.sqrt(top) + 12))
    f = _stratum_fraction(F.col(stratum), fractions)
    k = _poisson(f, F.rand(seed), max_k)
    return df.withColumn("_k", k).where(F.col("_k") > 0).withColumn(
        "_rep", F.explode(F.sequence(F.lit(1), F.col("_k")))
    ).drop("_k", "_rep")


def exact_stratified_sample(
    df: DataFrame, stratum: str, fractions: dict, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Exactly ceil(f * n) rows per stratum of n rows, uniformly, without replacement.

    Returns ``(report, sample)``.  Rows get a random key; the position of each
    row inside its stratum in key order comes from :func:`rank_in_groups`, so a
    huge stratum is never sorted inside one task.
    """
    keyed = df.withColumn("_f", _stratum_fraction(F.col(stratum), fractions)).withColumn("_u", F.rand(seed))
    ranked = rank_in_groups(keyed, [stratum], ["_u"], "_pos")
    sizes = keyed.groupBy(stratum).agg(F.count(F.lit(1)).alias("population"), F.first("_f").alias("fraction"))
    sizes = sizes.withColumn("sampled", F.ceil(F.col("fraction") * F.col("population")).cast("long"))
    take = F.broadcast(sizes.select(F.col(stratum).alias("_s"), "sampled"))
    sample = ranked.join(take, ranked[stratum].eqNullSafe(take["_s"])).where(F.col("_pos") < F.col("sampled"))
    return sizes.select(stratum, "population", "fraction", "sampled"), sample.select(*df.columns)


def random_split(df: DataFrame, weights: list[float], seed: int, split_col: str = "split") -> DataFrame:
    """Every row assigned to one split with probability proportional to its weight."""
    total = float(sum(weights))
    u = F.col(_KEY) / float(_KEYS)
    bound = 0.0
    cum = []
    for w in weights[:-1]:
        bound += w / total
        cum.append(bound)
    split = F.lit(len(weights) - 1)
    for i in reversed(range(len(cum))):
        split = F.when(u < cum[i], F.lit(i)).otherwise(split)
    return with_random_key(df, seed).withColumn(split_col, split.cast("int")).drop(_KEY)
