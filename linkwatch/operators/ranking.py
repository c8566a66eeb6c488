"""Hourly ranking of the locations that fail most against servers outside the allow-list.

Input is the stored per-minute location measurement (``location_points``:
``point_time`` plus the six tags and ``count``).  One pruned scan feeds one
conditional aggregate per (hour, province, city, isp) holding both the
invalid-server failures and the location's total; the count ranking and the
rate ranking are two ``row_number`` windows over that aggregate, which Spark
turns into per-hour top-k (window group limit) instead of full sorts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwatch.functions.timecols import MICROS, floor_time

DEFAULT_COUNTRY = "中国"
DEFAULT_TOP_N = 30
DEFAULT_FLOOR = 500
COUNT_MEASUREMENT = "svr_ip_hour_count_info"
RATE_MEASUREMENT = "svr_ip_hour_rate_info"
POINT_TAGS = ["action_code", "ext_svrip_status", "country", "province", "city", "isp"]
PLACE = ["province", "city", "isp"]
RANKING_COLUMNS = [
    "measurement",
    "time",
    "ext_svrip_status",
    "country",
    "province",
    "city",
    "isp",
    "count",
    "rate",
]


def _ts(value: dt.datetime) -> Column:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(round(value.timestamp() * MICROS)))


def distinct_points(points: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Stored points in ``[start, end)``, each identical repeated row once."""
    cols = ["point_time", *POINT_TAGS, "count"]
    df = points.select(*cols)
    if start is not None:
        df = df.where(F.col("point_time") >= _ts(start))
    if end is not None:
        df = df.where(F.col("point_time") < _ts(end))
    return df.distinct()


def hourly_location_sums(
    points: DataFrame,
    country: str = DEFAULT_COUNTRY,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    anchor_micros: int = 0,
) -> DataFrame:
    """Per hour and (province, city, isp) of one country: ``fail_sum``, ``invalid_points`` and ``total``.

    ``fail_sum`` sums failures against unlisted servers, ``total`` every point.
    Hours start at ``anchor_micros`` modulo one hour (0: UTC clock hours).
    """
    pts = distinct_points(points.where(F.col("country") == country), start, end)
    invalid = (F.col("action_code") == "msg_server_fail") & (F.col("ext_svrip_status") == "svr_ip_invalid")
    return (
        pts.withColumn("hour", floor_time(F.col("point_time"), 3600, anchor_micros))
        .groupBy("hour", *PLACE)
        .agg(
            F.sum(F.when(invalid, F.col("count")).otherwise(0)).cast("long").alias("fail_sum"),
            F.count_if(invalid).alias("invalid_points"),
            F.sum("count").cast("long").alias("total"),
        )
    )


def hourly_invalid_fail(sums: DataFrame) -> DataFrame:
    """``hour, province, city, isp, fail_sum`` for locations with an invalid-server failure."""
    return sums.where(F.col("invalid_points") > 0).select("hour", *PLACE, "fail_sum")


def hourly_location_total(sums: DataFrame) -> DataFrame:
    """``hour, province, city, isp, total`` for every location with a point."""
    return sums.select("hour", *PLACE, "total")


def _top(df: DataFrame, score: str, n: int) -> DataFrame:
    w = Window.partitionBy("hour").orderBy(F.col(score).desc(), *[F.col(c).asc() for c in PLACE])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def round2_like_printf(x: Column) -> Column:
    """Round a double to two decimals by its exact binary value, halves to even (``'%.2f'``)."""
    return F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")


def hour_count_top(sums: DataFrame, country: str = DEFAULT_COUNTRY, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per hour, the ``n`` locations with most invalid-server failures (ties by place)."""
    ranked = _top(hourly_invalid_fail(sums), "fail_sum", n)
    return ranked.select(
        F.col("hour").alias("time"),
        F.lit("svr_ip_invalid").alias("ext_svrip_status"),
        F.lit(country).alias("country"),
        *PLACE,
        F.col("fail_sum").alias("count"),
    )


def hour_rate_top(
    sums: DataFrame, country: str = DEFAULT_COUNTRY, n: int = DEFAULT_TOP_N, floor: int = DEFAULT_FLOOR
) -> DataFrame:
    """Per hour, the ``n`` busy locations (total >= floor) with the highest failure share."""
    busy = sums.where((F.col("invalid_points") > 0) & (F.col("total") >= floor)).withColumn(
        "rate", round2_like_printf(F.col("fail_sum") / F.col("total"))
    )
    ranked = _top(busy, "rate", n)
    return ranked.select(
        F.col("hour").alias("time"),
        F.lit("svr_ip_invalid").alias("ext_svrip_status"),
        F.lit(country).alias("country"),
        *PLACE,
        "rate",
    )


def both_rankings(
    sums: DataFrame, country: str = DEFAULT_COUNTRY, n: int = DEFAULT_TOP_N, floor: int = DEFAULT_FLOOR
) -> DataFrame:
    """The count and rate rankings as one table tagged by ``measurement``."""
    counts = hour_count_top(sums, country, n).select(
        F.lit(COUNT_MEASUREMENT).alias("measurement"), "*", F.lit(None).cast("double").alias("rate")
    )
    rates = hour_rate_top(sums, country, n, floor).select(
        F.lit(RATE_MEASUREMENT).alias("measurement"),
        "time",
        "ext_svrip_status",
        "country",
        *PLACE,
        F.lit(None).cast("long").alias("count"),
        "rate",
    )
    return counts.unionByName(rates).select(*RANKING_COLUMNS)


# Reference SQL (DuckDB dialect) over a view ``location_points``, with the default
# parameters: country 中国, every hour holding a point, n 30, floor 500.
_HOURLY_SUMS_SQL = """
WITH p AS (SELECT DISTINCT * FROM location_points WHERE country = '中国'),
s AS (
  SELECT to_timestamp(floor(epoch(point_time) / 3600) * 3600) AS hour, province, city, isp,
         SUM(CASE WHEN action_code = 'msg_server_fail' AND ext_svrip_status = 'svr_ip_invalid'
                  THEN count ELSE 0 END) AS fail_sum,
         COUNT(*) FILTER (WHERE action_code = 'msg_server_fail'
                          AND ext_svrip_status = 'svr_ip_invalid') AS invalid_points,
         SUM(count) AS total
  FROM p GROUP BY ALL)
"""

HOURLY_INVALID_FAIL_SQL = _HOURLY_SUMS_SQL + """
SELECT hour, province, city, isp, fail_sum FROM s WHERE invalid_points > 0
"""

HOURLY_LOCATION_TOTAL_SQL = _HOURLY_SUMS_SQL + """
SELECT hour, province, city, isp, total FROM s
"""

HOUR_COUNT_TOP_SQL = _HOURLY_SUMS_SQL + """
SELECT hour AS time, 'svr_ip_invalid' AS ext_svrip_status, '中国' AS country, province, city, isp,
       fail_sum AS count
FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY fail_sum DESC, province, city, isp) AS rn
      FROM s WHERE invalid_points > 0)
WHERE rn <= 30
"""

HOUR_RATE_TOP_SQL = _HOURLY_SUMS_SQL + """
, r AS (SELECT *, CAST(printf('%.2f', fail_sum / total) AS DOUBLE) AS rate
        FROM s WHERE invalid_points > 0 AND total >= 500)
SELECT hour AS time, 'svr_ip_invalid' AS ext_svrip_status, '中国' AS country, province, city, isp, rate
FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY rate DESC, province, city, isp) AS rn FROM r)
WHERE rn <= 30
"""

LOCATION_POINTS_RANGE_SQL = """
SELECT DISTINCT point_time, action_code, ext_svrip_status, country, province, city, isp, count
FROM location_points
"""
