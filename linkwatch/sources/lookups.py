"""Monitor lookups: the server allow-list and the IP location ranges.

Both are small, fixed-size dimension tables.  The allow-list is cleaned and
deduplicated; the IP ranges are validated and turned into an equi-joinable
form: every usable range is cut at /16 boundaries, so a lookup is an equality
join on the address's /16 block plus a ``between`` check inside the block
instead of a nested-loop range join.  Because usable ranges are disjoint, the
cut table has at most (ranges + 65,536) rows whatever the ranges look like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwatch.functions.net import MAX_IPV4, ipv4_to_long
from linkwatch.functions.text import strip_ws

UNKNOWN = "unknown"
BLOCK_BITS = 16
RANGE_KEY = ["ip_start", "ip_end", "record"]


def allow_list_entries(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """Distinct allow-list entries: each line stripped of Unicode white space, blank lines skipped.

    Returns ``svrip, first_line, copies`` (smallest line number and number of lines giving it).
    """
    return (
        lines.select(strip_ws(F.col(line_col)).alias("svrip"), F.col(line_no_col).alias("line_no"))
        .where(F.col("svrip").isNotNull() & (F.length("svrip") > 0))
        .groupBy("svrip")
        .agg(F.min("line_no").cast("int").alias("first_line"), F.count(F.lit(1)).alias("copies"))
    )


def _distinct_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*RANGE_KEY).agg(F.count(F.lit(1)).alias("copies"))


def _usable(df: DataFrame) -> DataFrame:
    return df.where(
        (F.col("ip_start") <= F.col("ip_end")) & (F.col("ip_start") >= 0) & (F.col("ip_end") <= MAX_IPV4)
    )


def _overlapping(distinct_usable: DataFrame) -> DataFrame:
    """Distinct usable ranges that share at least one address with another one.

    Ranges are clipped to the /16 blocks they cover; inside a block, sorted by
    start, a piece overlaps another iff it starts at or before the largest end
    seen before it, or ends at or after the next piece's start.  Windows are
    partitioned by block, so the check runs in parallel.
    """
    block = 1 << BLOCK_BITS
    pieces = distinct_usable.select(
        *RANGE_KEY,
        F.explode(
            F.sequence(F.shiftright("ip_start", BLOCK_BITS), F.shiftright("ip_end", BLOCK_BITS))
        ).alias("blk"),
    ).select(
        *RANGE_KEY,
        "blk",
        F.greatest(F.col("ip_start"), F.col("blk") * block).alias("lo"),
        F.least(F.col("ip_end"), F.col("blk") * block + (block - 1)).alias("hi"),
    )
    w = Window.partitionBy("blk").orderBy("lo", "hi", "record", "ip_start", "ip_end")
    flagged = pieces.select(
        *RANGE_KEY,
        (
            (F.col("lo") <= F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1)))
            | (F.col("hi") >= F.lead("lo").over(w))
        ).alias("hit"),
    )
    return flagged.where("hit").select(*RANGE_KEY).distinct()


def ip_range_check(ranges: DataFrame) -> DataFrame:
    """Every unusable, repeated or conflicting IP range row with its reason.

    Reasons: ``inverted``, ``out_of_range``, ``short_record`` (fewer than five
    tab-separated fields), ``repeated`` and ``overlap`` (a usable row sharing an
    address with a different usable row).  ``copies`` counts the row's occurrences.
    """
    rows = _distinct_ranges(ranges)
    simple = rows.select(
        *RANGE_KEY,
        "copies",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("ip_start") > F.col("ip_end"), F.lit("inverted")),
                    F.when(
                        (F.col("ip_start") < 0)
                        | (F.col("ip_end") < 0)
                        | (F.col("ip_start") > MAX_IPV4)
                        | (F.col("ip_end") > MAX_IPV4),
                        F.lit("out_of_range"),
                    ),
                    F.when(F.size(F.split("record", "\t", -1)) < 5, F.lit("short_record")),
                    F.when(F.col("copies") > 1, F.lit("repeated")),
                ),
                lambda r: r.isNotNull(),
            )
        ).alias("reason"),
    )
    overlaps = (
        _overlapping(_usable(rows))
        .join(rows, RANGE_KEY)
        .select(*RANGE_KEY, "copies", F.lit("overlap").alias("reason"))
    )
    return simple.unionByName(overlaps).select(*RANGE_KEY, "reason", "copies")


def _location_fields(record: F.Column) -> list[F.Column]:
    fields = F.split(record, "\t", -1)
    full = F.size(fields) >= 5
    return [
        F.when(full, fields[0]).otherwise(UNKNOWN).alias("country"),
        F.when(full, fields[1]).otherwise(UNKNOWN).alias("province"),
        F.when(full, fields[2]).otherwise(UNKNOWN).alias("city"),
        F.when(full, F.substring_index(fields[4], "/", 1)).otherwise(UNKNOWN).alias("isp"),
    ]


def ip_lookup_table(ranges: DataFrame, validate: bool = True) -> DataFrame:
    """Usable, distinct ranges cut into /16 blocks with their location fields.

    Columns: ``blk, ip_start, ip_end, country, province, city, isp``.  With
    ``validate`` the load is refused (``ValueError``) when usable ranges overlap,
    since an address in two ranges would be counted twice by the join.
    """
    usable = _usable(ranges.select(*RANGE_KEY).distinct())
    if validate:
        clash = _overlapping(usable).limit(5).collect()
        if clash:
            raise ValueError(f"IP ranges overlap, refusing to load them: {[tuple(r) for r in clash]}")
    return usable.select(
        F.explode(F.sequence(F.shiftright("ip_start", BLOCK_BITS), F.shiftright("ip_end", BLOCK_BITS))).alias("blk"),
        "ip_start",
        "ip_end",
        *_location_fields(F.col("record")),
    )


def geolocate(df: DataFrame, ip_col: str, lookup: DataFrame) -> DataFrame:
    """Add ``country, province, city, isp`` for the address in ``ip_col``.

    ``lookup`` comes from :func:`ip_lookup_table` (pass it through
    :func:`linkwatch.runtime.checked_broadcast` to keep the large side
    unshuffled).  Non-addresses and addresses in no range get ``unknown``.
    """
    num = "_ip_num"
    left = df.withColumn(num, ipv4_to_long(F.col(ip_col)))
    lk = lookup.select(
        F.col("blk").alias("_blk"),
        F.col("ip_start").alias("_lo"),
        F.col("ip_end").alias("_hi"),
        F.col("country").alias("_country"),
        F.col("province").alias("_province"),
        F.col("city").alias("_city"),
        F.col("isp").alias("_isp"),
    )
    cond = (F.shiftright(left[num], BLOCK_BITS) == lk["_blk"]) & left[num].between(lk["_lo"], lk["_hi"])
    joined = left.join(lk, cond, "left")
    return joined.select(
        *[joined[c] for c in df.columns],
        *[F.coalesce(F.col(f"_{c}"), F.lit(UNKNOWN)).alias(c) for c in ("country", "province", "city", "isp")],
    )
