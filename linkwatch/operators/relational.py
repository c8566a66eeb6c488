"""General relational operators: keyed merges, bag difference, row numbering, aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwatch.runtime import cut_lineage


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed merge: rows of ``updates`` replace target rows with the same key; others are kept.

    Expressed as a null-safe anti join plus a union, so it runs as one
    shuffle on the key and repeating the same upsert gives the same table.
    """
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(updates[k])
        cond = c if cond is None else cond & c
    kept = target.join(updates, cond, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def bag_difference(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key matches no key of ``right``, repeats kept; null matches null."""
    keys = right.select(F.col(right_key).alias("_rk")).distinct()
    return left.join(keys, left[left_key].eqNullSafe(keys["_rk"]), "left_anti")


def rank_in_groups(df: DataFrame, groups: list[str], order: list[str], rank_col: str = "_rank") -> DataFrame:
    """0-based position of each row inside its group in ``order``, computed without
    gathering any group into one task.

    Rows are range-partitioned on ``groups + order`` and sorted inside each
    partition, so a large group spans several partitions.  Inside a partition
    ``monotonically_increasing_id`` numbers rows consecutively; a small
    per-(partition, group) count table, broadcast back, supplies each group's
    offset from the partitions before it.  The numbered rows are checkpointed
    in the shared folder, so both uses see one partitioning even if tasks rerun.
    """
    keys = [*groups, *order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Materialised once, so the counts and the rows see the same partition ids.
    x = cut_lineage(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    gk = [f"_g{i}" for i in range(len(groups))]
    stats = x.groupBy(F.col("_pid").alias("_p"), *[F.col(g).alias(k) for g, k in zip(groups, gk)]).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*gk).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select("_p", *gk, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    cond = F.col("_pid") == F.col("_p")
    for g, k in zip(groups, gk):
        cond = cond & F.col(g).eqNullSafe(F.col(k))
    joined = x.join(F.broadcast(offsets), cond)
    return joined.select(
        *[F.col(c) for c in df.columns], (F.col("_mid") - F.col("_first") + F.col("_off")).cast("long").alias(rank_col)
    )


def zip_with_index(df: DataFrame, order: list[str], index_col: str = "idx") -> DataFrame:
    """Consecutive 0-based row numbers in ``order`` (see :func:`rank_in_groups`)."""
    out = rank_in_groups(df, [], order, index_col)
    return out.select(index_col, *df.columns)


def word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each word, splitting on single spaces (empty words kept)."""
    words = docs.select(F.explode(F.split(F.col(text_col), " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def total_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Non-empty words over all rows splitting on spaces and tabs, and rows with text."""
    pieces = F.filter(F.split(F.col(text_col), "[ \t]", -1), lambda w: w != "")
    return docs.agg(
        F.coalesce(F.sum(F.size(pieces)), F.lit(0)).cast("long").alias("words"),
        F.count(F.col(text_col)).alias("documents"),
    )


def sort_ints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every 64-bit integer token (split on single spaces), globally ordered, with its position."""
    tokens = docs.select(F.explode(F.split(F.col(text_col), " ", -1)).alias("tok"))
    ints = tokens.where(F.col("tok").rlike(r"^-?[0-9]+\z")).select(F.col("tok").try_cast("long").alias("value"))
    ints = ints.where(F.col("value").isNotNull())
    return zip_with_index(ints, ["value"], "pos").select("pos", "value")


def sum_and_count_by(df: DataFrame, key: str, value: str, value_alias: str) -> DataFrame:
    """Per key: sum of ``value`` (nulls ignored) and number of rows."""
    return df.groupBy(key).agg(F.sum(value).alias(value_alias), F.count(F.lit(1)).alias("lines"))


def daily_delay(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order date: joined line count, mean ship delay in days and mean quantity.

    Line items are first reduced to one row per order (sums and counts), so the
    join with orders shuffles one row per order instead of one per line.
    """
    items = lineitem.select(
        "l_orderkey", F.unix_date(F.to_date("l_shipdate")).alias("ship_day"), "l_quantity"
    ).groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("ship_day").alias("ship_sum"),
        F.count("ship_day").alias("ship_n"),
        F.sum("l_quantity").alias("qty_sum"),
        F.count("l_quantity").alias("qty_n"),
    )
    ords = orders.select("o_orderkey", F.to_date("o_orderdate").alias("order_date"))
    joined = items.join(ords, items["l_orderkey"] == ords["o_orderkey"])
    day = F.unix_date("order_date")
    per_date = joined.groupBy("order_date").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("ship_n") > 0, F.col("ship_sum") - F.col("ship_n") * day)).alias("_dsum"),
        F.sum("ship_n").alias("_dn"),
        F.sum("qty_sum").alias("_qsum"),
        F.sum("qty_n").alias("_qn"),
    )
    return per_date.select(
        "order_date",
        F.col("lines").cast("long").alias("lines"),
        F.when(F.col("_dn") > 0, F.col("_dsum") / F.col("_dn")).alias("mean_delay"),
        F.when(F.col("_qn") > 0, F.col("_qsum") / F.col("_qn")).alias("mean_quantity"),
    )


def rating_summary(ratings: DataFrame, user: str = "user", item: str = "item") -> DataFrame:
    """Rows, distinct non-null users and distinct non-null items of a ratings table."""
    return ratings.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct(F.col(user)).alias("users"),
        F.count_distinct(F.col(item)).alias("items"),
    )


def class_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """Count, share and 0-based sorted index of each non-null label."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    everything = Window.partitionBy()
    return counts.select(
        F.col(label).alias("label"),
        (F.dense_rank().over(Window.orderBy(label)) - 1).cast("int").alias("index"),
        "count",
        (F.col("count") / F.sum("count").over(everything)).alias("share"),
    )


def describe(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of one numeric column."""
    return df.agg(
        F.count(col).alias("count"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("stddev"),
        F.min(col).cast("double").alias("min"),
        F.max(col).cast("double").alias("max"),
    )


def to_cells(df: DataFrame, key: str, family: str = "cf") -> DataFrame:
    """Wide-column cells ``row, family, qualifier, value``: one per non-null, non-key value."""
    value_cols = [c for c in df.columns if c != key]
    long = df.unpivot(
        [key], [F.col(c).cast("string").alias(c) for c in value_cols], "qualifier", "value"
    )
    return long.where(F.col("value").isNotNull()).select(
        F.col(key).cast("string").alias("row"), F.lit(family).alias("family"), "qualifier", "value"
    )


def from_cells(cells: DataFrame, schema: dict[str, str], key: str, key_type: str) -> DataFrame:
    """Rows back from cells: one row per cell row, qualifiers pivoted into typed columns."""
    wide = cells.groupBy("row").pivot("qualifier", list(schema)).agg(F.first("value"))
    return wide.select(
        F.col("row").cast(key_type).alias(key), *[F.col(q).cast(t).alias(q) for q, t in schema.items()]
    )
