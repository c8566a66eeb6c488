"""Monitor jobs over a folder of Parquet tables (``telemetry_raw``, ``allow_list``, ``ip_ranges``, ``location_points``).

Each public function takes ``(spark, tables_dir, ...)`` and returns a
DataFrame; jobs that store results also take a ``store_dir`` (default: a new
folder below the cluster's shared checkpoint folder).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch.functions.jsonx import enable_last_key_wins
from linkwatch.functions.zones import (
    DEFAULT_ZONE,
    hour_anchor_micros,
    last_complete_hour,
    parse_local,
    require_whole_hour,
    require_whole_minute,
)
from linkwatch.operators import monitor as mon
from linkwatch.operators import patterns
from linkwatch.operators import ranking as rk
from linkwatch.operators.relational import upsert
from linkwatch.runtime import checked_broadcast, cut_lineage, new_work_dir, read_table, spread
from linkwatch.sources import lookups, store

TELEMETRY_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"]
# What event building reads: the record key, its time and the message text.
EVENT_INPUT = ["kafka_partition", "kafka_offset", "kafka_ts", "value"]


_LOOKUPS: dict[tuple[str, str], tuple[DataFrame, DataFrame]] = {}


def load_lookups(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Allow-list entries and the validated IP lookup, each behind a checked broadcast.

    Both are small dimension tables: they are validated and cached once per
    session and folder, as a long-running monitor loads them once at start.
    """
    key = (spark.sparkContext.applicationId, tables_dir)
    if key not in _LOOKUPS:
        allow = lookups.allow_list_entries(read_table(spark, tables_dir, "allow_list")).cache()
        ip = lookups.ip_lookup_table(read_table(spark, tables_dir, "ip_ranges")).cache()
        _LOOKUPS[key] = (checked_broadcast(allow), checked_broadcast(ip))
    return _LOOKUPS[key]


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    enable_last_key_wins(spark)
    raw = read_table(spark, tables_dir, "telemetry_raw").select(*EVENT_INPUT)
    return mon.classify_messages(spread(raw))


def events_from_raw(spark: SparkSession, raw: DataFrame, tables_dir: str) -> DataFrame:
    enable_last_key_wins(spark)
    allow, ip = load_lookups(spark, tables_dir)
    accepted = mon.accepted_messages(mon.classify_messages(spread(raw.select(*EVENT_INPUT))))
    return mon.connection_events(accepted, allow, ip)


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "telemetry_raw").select(*TELEMETRY_COLUMNS)
    return events_from_raw(spark, raw, tables_dir)


def _write_by_day(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` partitioned by the day of ``kafka_ts`` and return the stored table."""
    store.write_by_day(df, path, "kafka_ts")
    schema = df.withColumn(store.PART, store.part_id_col(F.col("kafka_ts"))).schema
    return spark.read.schema(schema).parquet(path).drop(store.PART)


def connection_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated, flattened and geolocated events, one per accepted telemetry record, written as a table."""
    path = store.table_path(out_dir or new_work_dir(spark, "events"), "connection_events")
    return _write_by_day(spark, events(spark, tables_dir).select(*mon.EVENT_COLUMNS), path)


def rejected_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantined records with the first rule they break, written as a table."""
    path = store.table_path(out_dir or new_work_dir(spark, "quarantine"), "rejected_messages")
    return _write_by_day(spark, mon.rejected_messages(classified(spark, tables_dir)), path)


def allow_list_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.allow_list_entries(read_table(spark, tables_dir, "allow_list"))


def ip_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.ip_range_check(read_table(spark, tables_dir, "ip_ranges"))


def server_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.server_status(events(spark, tables_dir))


def client_geolocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.client_geolocation(events(spark, tables_dir))


def minute_fine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.minute_counts(events(spark, tables_dir))


def _measurement(name: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return mon.measurement(minute_fine(spark, tables_dir), name)

    run.__name__ = name
    run.__doc__ = f"Per-minute ``{name}`` measurement over the whole telemetry table."
    return run


direct_gateway_fail = _measurement("direct_gateway_fail")
direct_msgrepeater_fail = _measurement("direct_msgrepeater_fail")
appa_gateway_fail = _measurement("appa_gateway_fail")
total_fail = _measurement("total_fail")
error_code_fail = _measurement("error_code_fail")
location_info = _measurement("location_info")


def measurement_replay(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Recompute and store the six per-minute measurements for ``[start, end)``; return the counters.

    Bounds must be minute-aligned.  The events of the range are aggregated once
    at the finest grain and checkpointed; the six measurements are roll-ups of
    that aggregate, each written over the minutes of the range only, so a
    second run leaves the stored tables unchanged.
    """
    for b in (start, end):
        if b is not None:
            require_whole_minute(b)
    store_dir = store_dir or new_work_dir(spark, "measurements")
    raw = read_table(spark, tables_dir, "telemetry_raw").select(*TELEMETRY_COLUMNS)
    if start is not None:
        raw = raw.where(F.col("kafka_ts") >= store.ts_lit(start))
    if end is not None:
        raw = raw.where(F.col("kafka_ts") < store.ts_lit(end))
    fine = cut_lineage(mon.minute_counts(events_from_raw(spark, raw, tables_dir)))
    outputs = {name: mon.measurement(fine, name) for name in mon.MEASUREMENTS}
    outputs["counters"] = mon.minute_counters(fine)
    # Independent writes over one checkpointed aggregate, submitted together.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        done = [
            pool.submit(store.replace_range, spark, df, store.table_path(store_dir, name), start, end)
            for name, df in outputs.items()
        ]
        for f in done:
            f.result()
    return store.read_range(spark, store.table_path(store_dir, "counters"), start, end)


# --- stored location history ------------------------------------------------


def location_points_range(
    spark: SparkSession, tables_dir: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Stored location points of ``[start, end)``, each point once."""
    return rk.distinct_points(read_table(spark, tables_dir, "location_points"), start, end)


def location_tag_rules(spark: SparkSession, tables_dir: str, min_confidence: float = 0.8) -> DataFrame:
    """Which tags of the stored location points imply which others, failures included; points count as often as they say."""
    points = location_points_range(spark, tables_dir)
    tags = ["action_code", "ext_svrip_status", "province", "isp"]
    return patterns.rules_of_itemsets(patterns.value_itemsets(points, tags, "count"), min_confidence)


def location_history_upsert(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge freshly computed per-minute location points into the stored history and return it.

    A fresh point replaces a stored one with the same time and tags. A history that does not
    exist yet starts with ``location_points``. Only the days from the first to the
    last fresh point are rewritten.
    """
    path = store.table_path(store_dir or new_work_dir(spark, "location_points"), "location_points")
    if not store.exists(spark, path):
        history = rk.distinct_points(read_table(spark, tables_dir, "location_points"))
        store.replace_range(spark, history, path, None, None, time_col="point_time")
    fresh = cut_lineage(location_info(spark, tables_dir).withColumnRenamed("time", "point_time"))
    first, last = fresh.agg(*[F.unix_micros(f("point_time")) for f in (F.min, F.max)]).first()
    if first is not None:
        start, end = (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=t) for t in (first, last + 1))
        stored = store.read_range(spark, path, start, end, time_col="point_time")
        merged = upsert(stored, fresh.select(*stored.columns), ["point_time", *rk.POINT_TAGS])
        store.replace_range(spark, merged, path, start, end, time_col="point_time")
    return store.read_range(spark, path, time_col="point_time")


def measurement_line_protocol(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linkwatch.sources.lineproto import location_points_to_lines

    return location_points_to_lines(rk.distinct_points(read_table(spark, tables_dir, "location_points")))


# --- hourly rankings --------------------------------------------------------


def _sums(spark, tables_dir, country, start=None, end=None, anchor=0, points=None):
    pts = points if points is not None else read_table(spark, tables_dir, "location_points")
    return rk.hourly_location_sums(pts, country, start, end, anchor)


def hourly_invalid_fail(spark, tables_dir, country=rk.DEFAULT_COUNTRY, start=None, end=None):
    return rk.hourly_invalid_fail(_sums(spark, tables_dir, country, start, end))


def hourly_location_total(spark, tables_dir, country=rk.DEFAULT_COUNTRY, start=None, end=None):
    return rk.hourly_location_total(_sums(spark, tables_dir, country, start, end))


def hour_count_top(spark, tables_dir, country=rk.DEFAULT_COUNTRY, start=None, end=None, n=rk.DEFAULT_TOP_N):
    return rk.hour_count_top(_sums(spark, tables_dir, country, start, end), country, n)


def hour_rate_top(
    spark, tables_dir, country=rk.DEFAULT_COUNTRY, start=None, end=None, n=rk.DEFAULT_TOP_N, floor=rk.DEFAULT_FLOOR
):
    return rk.hour_rate_top(_sums(spark, tables_dir, country, start, end), country, n, floor)


def _store_rankings(spark, ranked: DataFrame, store_dir: str, start, end) -> None:
    for name in (rk.COUNT_MEASUREMENT, rk.RATE_MEASUREMENT):
        part = ranked.where(F.col("measurement") == name)
        store.replace_range(spark, part, store.table_path(store_dir, name), start, end)


def hourly_ranking(
    spark: SparkSession,
    tables_dir: str,
    now: dt.datetime | None = None,
    zone: str = DEFAULT_ZONE,
    country: str = rk.DEFAULT_COUNTRY,
    n: int = rk.DEFAULT_TOP_N,
    floor: int = rk.DEFAULT_FLOOR,
    store_dir: str | None = None,
) -> DataFrame:
    """Rank the last complete clock hour (of ``zone``) before ``now`` and store both rankings.

    ``now`` defaults to the latest stored point plus one hour, i.e. the most
    recent hour that has data, or to the present without any.  Re-running for
    the same hour replaces its rows.
    """
    points = read_table(spark, tables_dir, "location_points")
    if now is None:
        latest = points.agg(F.unix_micros(F.max(F.col("point_time").cast("timestamp")))).first()[0]
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        now = dt.datetime.now(dt.timezone.utc) if latest is None else epoch + dt.timedelta(microseconds=latest, hours=1)
    start, end = last_complete_hour(now, zone)
    ranked = rk.both_rankings(
        _sums(spark, tables_dir, country, start, end, hour_anchor_micros(start), points), country, n, floor
    )
    ranked = cut_lineage(ranked)
    _store_rankings(spark, ranked, store_dir or new_work_dir(spark, "rankings"), start, end)
    return ranked


def ranking_backfill(
    spark: SparkSession,
    tables_dir: str,
    start: str | None = None,
    end: str | None = None,
    zone: str = DEFAULT_ZONE,
    country: str = rk.DEFAULT_COUNTRY,
    n: int = rk.DEFAULT_TOP_N,
    floor: int = rk.DEFAULT_FLOOR,
    store_dir: str | None = None,
) -> DataFrame:
    """Recompute and store both rankings for every hour of ``[start, end)``, local text bounds in ``zone``.

    All hours are ranked by one job (the hour is a grouping key, not a loop),
    and only the hour partitions of the range are overwritten.  Without
    bounds, every hour holding a point is backfilled.
    """
    s = parse_local(start, zone) if start else None
    e = parse_local(end, zone) if end else None
    for b in (s, e):
        if b is not None:
            require_whole_hour(b, zone)
    anchor = hour_anchor_micros(s) if s is not None else 0
    ranked = cut_lineage(rk.both_rankings(_sums(spark, tables_dir, country, s, e, anchor), country, n, floor))
    _store_rankings(spark, ranked, store_dir or new_work_dir(spark, "rankings"), s, e)
    return ranked


def telemetry_hour_ranking(
    spark: SparkSession,
    tables_dir: str,
    country: str = rk.DEFAULT_COUNTRY,
    n: int = rk.DEFAULT_TOP_N,
    floor: int = rk.DEFAULT_FLOOR,
) -> DataFrame:
    """Both hourly rankings straight from raw telemetry, through the per-minute location measurement."""
    points = location_info(spark, tables_dir).withColumnRenamed("time", "point_time")
    return rk.both_rankings(rk.hourly_location_sums(points, country), country, n, floor)
