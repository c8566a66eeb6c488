"""Connection-quality monitor: from raw client telemetry to per-minute failure measurements.

A telemetry record is ``(kafka_partition, kafka_offset, kafka_ts, msg_key, value)``
where ``value`` is a JSON array whose first element is the client message::

    [{"ct_code": ..., "app_version": ..., "ip": ..., "action_code": ...,
      "ext": {"is_appa": 0, "svrip": ..., "res_errorcode": ..., "server_type": 100}}]

``ext`` may also arrive as a string holding that object.  Processing:

1. :func:`classify_messages` parses every record with strict JSON rules and
   sorts it into *dropped* (fails the message gate), *rejected* (passes the
   gate but cannot be converted; kept with the first failing reason) or
   *accepted* (flattened into typed columns).  No record can fail the job.
2. :func:`connection_events` keeps one row per accepted record, classifies the
   server address against the allow-list and geolocates the client address.
3. :func:`minute_counts` aggregates events once at the finest grain needed by
   every measurement; the six measurements and the per-minute counters are
   small roll-ups of that aggregate.

All of it is DataFrame expressions: the JSON work runs on Spark's VARIANT
type inside codegen, the lookups are broadcast joins against fixed-size
dimension tables and the only shuffles are the record deduplication (on
narrow, already parsed rows) and the aggregations (with map-side partial
aggregation, so a hot device or server does not concentrate raw rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwatch.functions.jsonx import json_int, json_type, with_strict_json
from linkwatch.functions.text import is_blank
from linkwatch.functions.timecols import floor_time

CON = "msg_server_con"
FAIL = "msg_server_fail"
GATEWAY = 100
REPEATER = 101
SVR_MISSING = "svr_ip_missing"
SVR_NULL = "svr_ip_null"
SVR_VALID = "svr_ip_valid"
SVR_INVALID = "svr_ip_invalid"

RECORD_KEY = ["kafka_partition", "kafka_offset"]
LOCATION = ["country", "province", "city", "isp"]
EVENT_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "kafka_ts",
    "ct_code",
    "app_version",
    "action_code",
    "ext_is_appa",
    "ext_svrip",
    "ext_res_errorcode",
    "ext_server_type",
    "ext_svrip_status",
    *LOCATION,
]

# Reasons a gated message is quarantined, in the order they are tested.
REJECT_REASONS = [
    "ext_not_object",
    "is_appa_not_integer",
    "res_errorcode_not_integer",
    "server_type_not_integer",
    "svrip_not_text",
]


MESSAGE_STRUCT = "struct<ct_code variant, app_version variant, ip variant, action_code variant, ext variant>"
EXT_STRUCT = "struct<is_appa variant, res_errorcode variant, server_type variant, svrip variant>"


def _int_field(v: Column) -> Column:
    return json_int(v, json_type(v))


def classify_messages(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse every raw record and label it ``accepted``, ``rejected`` or ``dropped``.

    Keeps the input's other columns and adds ``outcome``, ``reason`` and the
    flattened message fields (``ct_code, app_version, ip, action_code,
    ext_is_appa, ext_svrip, ext_res_errorcode, ext_server_type``), which are
    only meaningful for accepted rows.

    Each JSON object is extracted once into a struct of VARIANT fields (a
    missing key is a null field, a JSON null a VARIANT null), and the steps
    are separate projections so generated code stays small.
    """
    passthrough = [F.col(c) for c in raw.columns]
    # 1. strict parse; element 0 as a message struct (null unless an object).
    step1 = with_strict_json(raw, value_col, "_m", "$[0]", MESSAGE_STRUCT)
    m = F.col("_m")
    # 2. gate, and ext as an object struct: given as an object, or decoded from a string.
    ext_obj = F.try_variant_get(m["ext"], "$", EXT_STRUCT)
    step2 = step1.select(
        *passthrough,
        "_m",
        F.try_variant_get(m["action_code"], "$", "string").alias("action_code"),
        ext_obj.alias("_e_obj"),
        F.when(ext_obj.isNull() & (F.schema_of_variant(m["ext"]) == "STRING"),
               F.try_variant_get(m["ext"], "$", "string")).alias("_e_str"),
    )
    e_obj, e_str = F.col("_e_obj"), F.col("_e_str")
    gate = (
        m["ct_code"].isNotNull()
        & m["app_version"].isNotNull()
        & m["ip"].isNotNull()
        & F.col("action_code").isin(CON, FAIL)
        & (e_obj["is_appa"].isNotNull() | F.coalesce(e_str.contains("is_appa"), F.lit(False)))
    )
    step3 = with_strict_json(
        step2.select(*passthrough, "_m", "action_code", "_e_obj", "_e_str", F.coalesce(gate, F.lit(False)).alias("_gate")),
        "_e_str",
        "_e_dec",
        "$",
        EXT_STRUCT,
    ).select(*passthrough, "_m", "action_code", "_gate", F.coalesce(e_obj, F.col("_e_dec")).alias("_e"))
    e = F.col("_e")
    # 3. conversions.
    step4 = step3.select(
        *passthrough,
        "_m",
        "action_code",
        "_gate",
        F.coalesce(e["is_appa"].isNotNull(), F.lit(False)).alias("_ext_ok"),
        _int_field(e["is_appa"]).alias("ext_is_appa"),
        e["res_errorcode"].isNotNull().alias("_has_code"),
        _int_field(e["res_errorcode"]).alias("_code"),
        e["server_type"].isNotNull().alias("_has_type"),
        _int_field(e["server_type"]).alias("_type"),
        e["svrip"].isNotNull().alias("_has_svr"),
        F.when(F.schema_of_variant(e["svrip"]) == "STRING", F.try_variant_get(e["svrip"], "$", "string")).alias(
            "_svr"
        ),
    )
    reason = (
        F.when(~F.col("_ext_ok"), REJECT_REASONS[0])
        .when(F.col("ext_is_appa").isNull(), REJECT_REASONS[1])
        .when(F.col("_has_code") & F.col("_code").isNull(), REJECT_REASONS[2])
        .when(F.col("_has_type") & F.col("_type").isNull(), REJECT_REASONS[3])
        .when(F.col("_has_svr") & F.col("_svr").isNull(), REJECT_REASONS[4])
    )
    svrip = F.when(~F.col("_has_svr"), SVR_MISSING).when(is_blank(F.col("_svr")), SVR_NULL).otherwise(F.col("_svr"))
    step5 = step4.select(
        *passthrough,
        "_m",
        "action_code",
        "ext_is_appa",
        "_code",
        "_type",
        svrip.alias("ext_svrip"),
        F.when(F.col("_gate"), reason).alias("reason"),
        "_gate",
    )
    out = step5.select(
        *passthrough,
        F.when(~F.col("_gate"), "dropped")
        .when(F.col("reason").isNotNull(), "rejected")
        .otherwise("accepted")
        .alias("outcome"),
        "reason",
        F.try_variant_get(m["ct_code"], "$", "string").alias("ct_code"),
        F.try_variant_get(m["app_version"], "$", "string").alias("app_version"),
        F.try_variant_get(m["ip"], "$", "string").alias("ip"),
        "action_code",
        "ext_is_appa",
        "ext_svrip",
        F.coalesce(F.col("_code"), F.lit(-1)).alias("ext_res_errorcode"),
        F.coalesce(F.col("_type"), F.lit(-1)).alias("ext_server_type"),
    )
    # A one-row generate keeps later filters on ``outcome`` from being pushed
    # below the classification (which would evaluate it a second time).
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Quarantine rows: one per rejected record with its first failing reason."""
    return (
        classified.where(F.col("outcome") == "rejected")
        .select("kafka_partition", "kafka_offset", "kafka_ts", "reason", "value")
        .distinct()
    )


def accepted_messages(classified: DataFrame) -> DataFrame:
    """Accepted records, one row per (kafka_partition, kafka_offset), narrow columns only.

    Repeated rows of a record are identical copies, so a hash ``distinct`` over
    the parsed, narrow columns removes them without shuffling the raw text.
    """
    return (
        classified.where(F.col("outcome") == "accepted")
        .select(
            "kafka_partition",
            "kafka_offset",
            "kafka_ts",
            "ct_code",
            "app_version",
            "ip",
            "action_code",
            "ext_is_appa",
            "ext_svrip",
            "ext_res_errorcode",
            "ext_server_type",
        )
        .distinct()
    )


def svrip_status(df: DataFrame, allow_entries: DataFrame) -> DataFrame:
    """Add ``ext_svrip_status``: the two sentinels pass through, else valid when listed exactly."""
    allow = allow_entries.select(F.col("svrip").alias("_allowed")).distinct()
    joined = df.join(allow, df["ext_svrip"] == allow["_allowed"], "left")
    status = (
        F.when(F.col("ext_svrip").isin(SVR_MISSING, SVR_NULL), F.col("ext_svrip"))
        .when(F.col("_allowed").isNotNull(), SVR_VALID)
        .otherwise(SVR_INVALID)
    )
    return joined.select(*[df[c] for c in df.columns], status.alias("ext_svrip_status"))


def connection_events(accepted: DataFrame, allow_entries: DataFrame, ip_lookup: DataFrame) -> DataFrame:
    """Validated, flattened and geolocated connection events (see module docs).

    ``allow_entries`` and ``ip_lookup`` should already carry a broadcast hint
    (:func:`linkwatch.runtime.checked_broadcast`); the event side is then never shuffled.
    """
    from linkwatch.sources.lookups import geolocate

    with_status = svrip_status(accepted, allow_entries)
    located = geolocate(with_status, "ip", ip_lookup)
    return located


def server_status(events: DataFrame) -> DataFrame:
    """One row per distinct server address of the events, with its status and event count."""
    return events.groupBy("ext_svrip", "ext_svrip_status").agg(F.count(F.lit(1)).alias("events"))


def client_geolocation(events: DataFrame) -> DataFrame:
    """One row per distinct client address of the events with its location."""
    return events.select("ip", *LOCATION).distinct()


# --- per-minute measurements ------------------------------------------------

FINE_KEYS = [
    "time",
    "action_code",
    "ext_is_appa",
    "ext_server_type",
    "ext_svrip",
    "ext_res_errorcode",
    "ext_svrip_status",
    *LOCATION,
]


def minute_counts(events: DataFrame, bucket_seconds: int = 60, ts_col: str = "kafka_ts") -> DataFrame:
    """Events counted at the finest grain any measurement needs, per time bucket.

    Every measurement and counter is a sum over this table, so a monitor run
    aggregates the events once and derives the rest from a much smaller input.
    """
    return (
        events.withColumn("time", floor_time(F.col(ts_col), bucket_seconds))
        .groupBy(*FINE_KEYS)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _is(action: str) -> Column:
    return F.col("action_code") == action


def counter_conditions() -> dict[str, Column]:
    """Conditions of the per-minute counters, named as the monitor reports them."""
    return {
        "intact": F.lit(True),
        "fail": _is(FAIL),
        "ds": _is(CON) & (F.col("ext_is_appa") == 0),
        "dgf": _is(FAIL) & (F.col("ext_is_appa") == 0) & (F.col("ext_server_type") == GATEWAY),
        "dmf": _is(FAIL) & (F.col("ext_server_type") == REPEATER),
        "aps": _is(CON) & (F.col("ext_is_appa") == 1),
        "agf": _is(FAIL) & (F.col("ext_is_appa") == 1) & (F.col("ext_server_type") == GATEWAY),
    }


COUNTER_NAMES = ["intact", "fail", "ds", "dgf", "dmf", "aps", "agf"]


def _sum_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("long")


def minute_counters(fine: DataFrame) -> DataFrame:
    """Per-minute counters ``time, intact, fail, ds, dgf, dmf, aps, agf``."""
    return fine.groupBy("time").agg(*[_sum_if(c).alias(k) for k, c in counter_conditions().items()])


# Per-server failure measurements: failure condition and the counters making up the total.
FAIL_MEASUREMENTS = {
    "direct_gateway_fail": ("dgf", ["ds", "dgf", "dmf"]),
    "direct_msgrepeater_fail": ("dmf", ["ds", "dgf", "dmf"]),
    "appa_gateway_fail": ("agf", ["aps", "agf"]),
    "total_fail": ("fail", ["intact"]),
}


def server_fail_measurement(fine: DataFrame, name: str) -> DataFrame:
    """``time, ext_svrip, fail_count, total_count`` for one of :data:`FAIL_MEASUREMENTS`.

    total_count is the bucket-wide total, computed before servers without a
    failure are dropped; it repeats on every row of the bucket.
    """
    fail_key, total_keys = FAIL_MEASUREMENTS[name]
    conds = counter_conditions()
    total_cond = F.lit(False)
    for k in total_keys:
        total_cond = total_cond | conds[k]
    per_server = fine.groupBy("time", "ext_svrip").agg(
        _sum_if(conds[fail_key]).alias("fail_count"), _sum_if(total_cond).alias("_part")
    )
    w = Window.partitionBy("time")
    return per_server.select(
        "time", "ext_svrip", "fail_count", F.sum("_part").over(w).cast("long").alias("total_count")
    ).where(F.col("fail_count") > 0)


def error_code_fail(fine: DataFrame) -> DataFrame:
    """``time, ext_svrip, ext_res_errorcode, fail_count, total_count`` (total = all events of the bucket)."""
    per_code = fine.groupBy("time", "ext_svrip", "ext_res_errorcode").agg(
        _sum_if(_is(FAIL)).alias("fail_count"), F.sum("n").alias("_part")
    )
    w = Window.partitionBy("time")
    return per_code.select(
        "time",
        "ext_svrip",
        "ext_res_errorcode",
        "fail_count",
        F.sum("_part").over(w).cast("long").alias("total_count"),
    ).where(F.col("fail_count") > 0)


def location_info(fine: DataFrame) -> DataFrame:
    """Events per bucket by action, server status and client location."""
    return fine.groupBy("time", "action_code", "ext_svrip_status", *LOCATION).agg(
        F.sum("n").cast("long").alias("count")
    )


MEASUREMENTS = [*FAIL_MEASUREMENTS, "error_code_fail", "location_info"]


def measurement(fine: DataFrame, name: str) -> DataFrame:
    """One of the six stored measurements, by name."""
    if name in FAIL_MEASUREMENTS:
        return server_fail_measurement(fine, name)
    if name == "error_code_fail":
        return error_code_fail(fine)
    if name == "location_info":
        return location_info(fine)
    raise KeyError(name)
