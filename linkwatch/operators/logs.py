"""Server access-log analysis: combined-format parsing, per-client statistics, windowed rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.operators import windows as win

# Combined log format: client, ident, user, [time zone], "request", status, bytes, "referer", "agent".
# (?d) makes only \n a line break for '.', as in most log tooling; \d \w \s \S are ASCII classes.
ACCESS_LOG_PATTERN = (
    r'(?d)^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)".*'
)
FIELDS = ["ip", "ident", "user", "time", "request", "status", "bytes", "referer", "agent"]


def parse_access_log(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Matching lines as the nine combined-format fields; ``status`` int, ``bytes`` long or null."""
    keep = keep or []
    line = F.col(line_col)
    groups = {name: F.regexp_extract(line, ACCESS_LOG_PATTERN, i + 1) for i, name in enumerate(FIELDS)}
    groups["status"] = groups["status"].cast("int")
    groups["bytes"] = F.when(groups["bytes"].rlike("^[0-9]+$"), groups["bytes"].try_cast("long"))
    return df.where(line.rlike(ACCESS_LOG_PATTERN)).select(*keep, *[c.alias(n) for n, c in groups.items()])


def access_log_stats(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Requests and bytes per (ip, user, request); anonymous and unmatched lines share a null key."""
    line = F.col(line_col)
    matched = line.rlike(ACCESS_LOG_PATTERN)
    user = F.regexp_extract(line, ACCESS_LOG_PATTERN, 3)
    named = matched & ~user.isin("-", '"-"')
    raw_bytes = F.regexp_extract(line, ACCESS_LOG_PATTERN, 7)
    keyed = df.select(
        F.when(named, F.regexp_extract(line, ACCESS_LOG_PATTERN, 1)).alias("ip"),
        F.when(named, user).alias("user"),
        F.when(named, F.regexp_extract(line, ACCESS_LOG_PATTERN, 5)).alias("request"),
        F.when(matched & raw_bytes.rlike("^[0-9]+$"), raw_bytes.try_cast("long")).otherwise(0).alias("b"),
    )
    return keyed.groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("bytes")
    )


def request_path(request: F.Column) -> F.Column:
    """Second space-separated token of a request line, or null when there are fewer than two."""
    parts = F.split(request, " ", -1)
    return F.when(F.size(parts) >= 2, parts[1])


def error_rate(parsed: DataFrame, size="30 seconds", slide="2 seconds", threshold: float = 0.05) -> DataFrame:
    """Per (window, host): requests, non-200 responses, their share and a flag above ``threshold`` (batch)."""
    sums = win.sliding_sums(
        parsed,
        "ingest_ts",
        ["host"],
        size,
        slide,
        {"requests": F.lit(1), "errors": (F.col("status") != 200).cast("int")},
    )
    return with_rate(sums, threshold)


def with_rate(df: DataFrame, threshold: float) -> DataFrame:
    rate = (F.col("errors") / F.col("requests")).cast("double")
    return df.select(
        "window_start", "window_end", "host", "requests", "errors", rate.alias("error_rate"),
        (rate > threshold).alias("flagged"),
    )


def top_paths(path_counts: DataFrame, k: int = 10) -> DataFrame:
    """Per window: the ``k`` most viewed paths (ties by path) and the number of distinct paths."""
    from pyspark.sql import Window

    w = Window.partitionBy("window_start").orderBy(F.col("views").desc(), F.col("path").asc())
    ranked = path_counts.select("window_start", "path", "views", F.row_number().over(w).alias("rank"))
    # The rank filter lets Spark keep only k rows per window before the shuffle (window group
    # limit); the distinct count is a separate aggregate, so no window's paths meet in one task.
    top = ranked.where(F.col("rank") <= k)
    distinct = path_counts.groupBy("window_start").agg(F.count("path").alias("distinct_paths"))
    return top.join(distinct, "window_start").select(
        "window_start", F.col("rank").cast("int"), "path", "views", "distinct_paths"
    )
