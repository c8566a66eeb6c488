"""Device and server analytics over raw telemetry: batch counts, distinct devices, heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkwatch.functions.timecols import floor_time
from linkwatch.operators import sketches
from linkwatch.operators import windows as win
from linkwatch.plans.monitor_jobs import events
from linkwatch.runtime import read_table

RECORD = ["kafka_partition", "kafka_offset"]


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per telemetry record (repeated rows are identical copies)."""
    return read_table(spark, tables_dir, "telemetry_raw").select(*RECORD, "kafka_ts", "msg_key").distinct()


def records_per_batch(spark: SparkSession, tables_dir: str, seconds: int = 2) -> DataFrame:
    r = records(spark, tables_dir).withColumn("window_start", floor_time(F.col("kafka_ts"), seconds))
    return r.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("records"), F.count("msg_key").alias("keyed")
    )


def active_devices_sliding(
    spark: SparkSession, tables_dir: str, size: int = 15, slide: int = 2
) -> DataFrame:
    """Distinct devices and keyed records per sliding window.

    Devices are first reduced per pane. A device counts in a window with the first of its panes
    there, the one whose predecessor lies before the window; so counts are added up by window
    alone, and no table of windows and devices is built.
    """
    keyed = records(spark, tables_dir).where(F.col("msg_key").isNotNull())
    pane = math.gcd(size, slide)
    panes = win.pane_counts(keyed, "kafka_ts", ["msg_key"], pane, [F.count(F.lit(1)).alias("n")])
    before = F.lag("_pane").over(Window.partitionBy("msg_key").orderBy("_pane"))
    windows = win.fan_out(panes.select("_pane", "n", before.alias("before")), size, slide, pane)
    first = F.col("before").isNull() | (F.col("before") < F.col("window_start"))
    return windows.groupBy("window_start", "window_end").agg(F.count_if(first).alias("devices"), F.sum("n").cast("long").alias("records"))


def _keyed_hours(spark, tables_dir):
    keyed = records(spark, tables_dir).where(F.col("msg_key").isNotNull())
    return keyed.withColumn("hour", floor_time(F.col("kafka_ts"), 3600))


def exact_distinct_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per hour, devices first seen that hour, and the running distinct total."""
    dev_hours = _keyed_hours(spark, tables_dir).select("hour", "msg_key").distinct()
    per_hour = dev_hours.groupBy("hour").agg(F.count(F.lit(1)).alias("devices"))
    first = dev_hours.groupBy("msg_key").agg(F.min("hour").alias("hour")).groupBy("hour").agg(
        F.count(F.lit(1)).alias("new_devices")
    )
    joined = per_hour.join(first, "hour", "left").fillna(0, ["new_devices"])
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "hour", "devices", "new_devices", F.sum("new_devices").over(running).cast("long").alias("cumulative_devices")
    )


def approx_distinct_devices(spark: SparkSession, tables_dir: str, lg_k: int = 12) -> DataFrame:
    """HyperLogLog device counts per hour and overall (merged hourly sketches), beside exact counts."""
    hours = _keyed_hours(spark, tables_dir)
    approx = sketches.hll_estimates(sketches.hll_by(hours, "hour", "msg_key", lg_k), "hour")
    exact_hour = hours.groupBy("hour").agg(F.count_distinct("msg_key").alias("exact_devices"))
    exact_all = hours.agg(F.count_distinct("msg_key").alias("exact_devices")).select(
        F.lit(None).cast("timestamp").alias("hour"), "exact_devices"
    )
    exact = exact_hour.unionByName(exact_all)
    return approx.join(exact, approx["hour"].eqNullSafe(exact["hour"])).select(
        approx["hour"], F.col("approx").cast("long").alias("approx_devices"), "exact_devices"
    )


def _failures(spark, tables_dir):
    ev = events(spark, tables_dir).where(F.col("action_code") == "msg_server_fail")
    hourly = ev.select(floor_time(F.col("kafka_ts"), 3600).alias("hour"), "ext_svrip")
    return hourly.unionByName(hourly.select(F.lit(None).cast("timestamp").alias("hour"), "ext_svrip"))


def exact_heavy_servers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` servers by failures per hour and overall (hour null), with their share."""
    counts = _failures(spark, tables_dir).groupBy("hour", "ext_svrip").agg(F.count(F.lit(1)).alias("failures"))
    w = Window.partitionBy("hour").orderBy(F.col("failures").desc(), F.col("ext_svrip").asc())
    total = F.sum("failures").over(Window.partitionBy("hour"))
    ranked = counts.select(
        "hour", F.row_number().over(w).alias("rank"), "ext_svrip", "failures", (F.col("failures") / total).alias("share")
    )
    return ranked.where(F.col("rank") <= k).select("hour", F.col("rank").cast("int"), "ext_svrip", "failures", "share")


def approx_heavy_servers(
    spark: SparkSession, tables_dir: str, eps: float = 0.01, delta: float = 0.001, pct: float = 0.001, k: int = 10
) -> DataFrame:
    """Count-Min top ``k`` failing servers per hour and overall (hour null)."""
    top = sketches.count_min_top(_failures(spark, tables_dir), "hour", "ext_svrip", eps, delta, pct, k)
    return top.select("hour", F.col("rank").cast("int"), "ext_svrip", F.col("est").alias("est_failures"))


# Reference SQL (DuckDB dialect).
RECORDS_PER_BATCH_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, msg_key FROM telemetry_raw)
SELECT to_timestamp(floor(epoch_us(kafka_ts) / 2000000) * 2) AS window_start, count(*) AS records,
       count(msg_key) AS keyed
FROM r GROUP BY 1
"""

ACTIVE_DEVICES_SLIDING_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, msg_key FROM telemetry_raw WHERE msg_key IS NOT NULL),
w AS (SELECT msg_key, to_timestamp(floor(epoch_us(kafka_ts) / 2000000) * 2 - k * 2) AS window_start
      FROM r, range(8) AS t(k)
      WHERE to_timestamp(floor(epoch_us(kafka_ts) / 2000000) * 2 - k * 2) + INTERVAL 15 SECOND > kafka_ts)
SELECT window_start, window_start + INTERVAL 15 SECOND AS window_end, count(DISTINCT msg_key) AS devices,
       count(*) AS records
FROM w GROUP BY window_start
"""

EXACT_DISTINCT_DEVICES_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, msg_key FROM telemetry_raw WHERE msg_key IS NOT NULL),
h AS (SELECT DISTINCT to_timestamp(floor(epoch(kafka_ts) / 3600) * 3600) AS hour, msg_key FROM r),
f AS (SELECT msg_key, min(hour) AS hour FROM h GROUP BY msg_key),
per AS (SELECT hour, count(*) AS devices FROM h GROUP BY hour),
nw AS (SELECT hour, count(*) AS new_devices FROM f GROUP BY hour)
SELECT per.hour, devices, coalesce(new_devices, 0) AS new_devices,
       sum(coalesce(new_devices, 0)) OVER (ORDER BY per.hour) AS cumulative_devices
FROM per LEFT JOIN nw ON per.hour = nw.hour
"""
