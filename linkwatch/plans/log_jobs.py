"""Access-log queries.  The windowed ones read ``access_log`` as a stream by ``ingest_ts``.

Each streaming query runs to completion over what is available (a restartable
checkpointed query), stores its update-mode output by batch id under a work
folder, and returns the current result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch.operators import logs
from linkwatch.operators import windows as win
from linkwatch.runtime import new_work_dir, read_table, spread
from linkwatch.streaming.runner import latest_per_key, run_updates, stream_table


def access_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.parse_access_log(spread(read_table(spark, tables_dir, "access_log")), keep=["log_id"])


def access_log_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.access_log_stats(spread(read_table(spark, tables_dir, "access_log")))


def _run(spark: SparkSession, stream: DataFrame, keys: list[str], work_dir: str | None, label: str) -> DataFrame:
    work = work_dir or new_work_dir(spark, label)
    out = os.path.join(work, "out")
    run_updates(stream, out, os.path.join(work, "checkpoint"))
    return latest_per_key(spark, out, keys)


def host_error_rate_sliding(
    spark: SparkSession, tables_dir: str, size="30 seconds", slide="2 seconds", threshold=0.05, work_dir=None
) -> DataFrame:
    parsed = logs.parse_access_log(stream_table(spark, tables_dir, "access_log"), keep=["host", "ingest_ts"])
    agg = win.stream_windows(parsed, "ingest_ts", size, slide).groupBy("window_start", "window_end", "host").agg(
        F.count(F.lit(1)).alias("requests"), F.sum((F.col("status") != 200).cast("long")).alias("errors")
    )
    res = _run(spark, agg, ["window_start", "window_end", "host"], work_dir, "error_rate")
    return logs.with_rate(res, threshold)


def _path_counts_stream(spark, tables_dir, size, slide):
    parsed = logs.parse_access_log(stream_table(spark, tables_dir, "access_log"), keep=["ingest_ts"])
    paths = parsed.select("ingest_ts", logs.request_path(F.col("request")).alias("path"))
    return win.stream_windows(paths, "ingest_ts", size, slide).groupBy("window_start", "window_end", "path").agg(
        F.count(F.lit(1)).alias("views")
    )


def path_counts_sliding(
    spark: SparkSession, tables_dir: str, size="10 seconds", slide="2 seconds", work_dir=None
) -> DataFrame:
    agg = _path_counts_stream(spark, tables_dir, size, slide)
    return _run(spark, agg, ["window_start", "window_end", "path"], work_dir, "path_counts")


def popular_paths(
    spark: SparkSession, tables_dir: str, size="60 seconds", slide="2 seconds", k=10, work_dir=None
) -> DataFrame:
    agg = _path_counts_stream(spark, tables_dir, size, slide)
    counts = _run(spark, agg, ["window_start", "window_end", "path"], work_dir, "popular_paths")
    return logs.top_paths(counts.where(F.col("path").isNotNull()), k)


def grep_count(spark: SparkSession, tables_dir: str, needle: str = "the", window="2 seconds", work_dir=None) -> DataFrame:
    lines = stream_table(spark, tables_dir, "access_log").select("ingest_ts", "line")
    agg = win.stream_windows(lines, "ingest_ts", window).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("line").contains(needle)).alias("matches")
    )
    return _run(spark, agg, ["window_start"], work_dir, "grep")


def batch_word_count(spark: SparkSession, tables_dir: str, window="1 second", work_dir=None) -> DataFrame:
    lines = stream_table(spark, tables_dir, "access_log").select("ingest_ts", "line")
    words = lines.select("ingest_ts", F.explode(F.split(F.col("line"), " ", -1)).alias("word"))
    agg = win.stream_windows(words, "ingest_ts", window).groupBy("window_start", "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    return _run(spark, agg, ["window_start", "word"], work_dir, "word_count")


# Batch forms of the sliding queries (same results; used for backfills and checks).


def host_error_rate_batch(spark, tables_dir, size="30 seconds", slide="2 seconds", threshold=0.05):
    parsed = logs.parse_access_log(spread(read_table(spark, tables_dir, "access_log")), keep=["host", "ingest_ts"])
    return logs.error_rate(parsed, size, slide, threshold)


def path_counts_batch(spark, tables_dir, size="10 seconds", slide="2 seconds"):
    parsed = logs.parse_access_log(spread(read_table(spark, tables_dir, "access_log")), keep=["ingest_ts"])
    paths = parsed.select("ingest_ts", logs.request_path(F.col("request")).alias("path"))
    return win.sliding_sums(paths, "ingest_ts", ["path"], size, slide, {"views": F.lit(1)})


# Reference SQL (DuckDB dialect; RE2 classes \d \w \s \S are ASCII).
_LOG_RE = r"""'^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"'"""

ACCESS_LOG_PARSE_SQL = f"""
SELECT log_id, g[1] AS ip, g[2] AS ident, g[3] AS user, g[4] AS time, g[5] AS request,
       CAST(g[6] AS INTEGER) AS status,
       CASE WHEN regexp_full_match(g[7], '[0-9]+') THEN TRY_CAST(g[7] AS BIGINT) END AS bytes,
       g[8] AS referer, g[9] AS agent
FROM (SELECT log_id, regexp_extract(line, {_LOG_RE},
             ['ip','ident','user','time','request','status','bytes','referer','agent']) AS s, line
      FROM access_log WHERE regexp_matches(line, {_LOG_RE})) t,
     LATERAL (SELECT [s.ip, s.ident, s.user, s.time, s.request, s.status, s.bytes, s.referer, s.agent] AS g)
"""

ACCESS_LOG_STATS_SQL = f"""
WITH p AS (
  SELECT regexp_matches(line, {_LOG_RE}) AS m,
         regexp_extract(line, {_LOG_RE}, ['ip','ident','user','time','request','status','bytes','referer','agent']) AS s
  FROM access_log),
k AS (
  SELECT CASE WHEN m AND s.user NOT IN ('-', '"-"') THEN s.ip END AS ip,
         CASE WHEN m AND s.user NOT IN ('-', '"-"') THEN s.user END AS user,
         CASE WHEN m AND s.user NOT IN ('-', '"-"') THEN s.request END AS request,
         CASE WHEN m AND regexp_full_match(s.bytes, '[0-9]+') THEN TRY_CAST(s.bytes AS BIGINT) ELSE 0 END AS b
  FROM p)
SELECT ip, user, request, count(*) AS requests, sum(b) AS bytes FROM k GROUP BY ALL
"""

GREP_COUNT_SQL = """
SELECT to_timestamp(floor(epoch_us(ingest_ts) / 2000000) * 2) AS window_start, count(*) AS lines,
       count(*) FILTER (WHERE contains(line, 'the')) AS matches
FROM access_log GROUP BY 1
"""

HOST_ERROR_RATE_SLIDING_SQL = f"""
WITH p AS (
  SELECT host, ingest_ts, CAST(regexp_extract(line, {_LOG_RE}, 6) AS INTEGER) AS status
  FROM access_log WHERE regexp_matches(line, {_LOG_RE})),
w AS (
  SELECT host, status, to_timestamp((floor(epoch_us(ingest_ts) / 2000000) * 2) - k * 2) AS window_start
  FROM p, range(15) AS r(k))
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, host, count(*) AS requests,
       count(*) FILTER (WHERE status <> 200) AS errors,
       (count(*) FILTER (WHERE status <> 200)) / count(*) AS error_rate,
       (count(*) FILTER (WHERE status <> 200)) / count(*) > 0.05 AS flagged
FROM w GROUP BY window_start, host
"""
