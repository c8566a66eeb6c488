"""The streaming monitor equals the batch replay, across several micro-batches and a restart."""

from __future__ import annotations

import tempfile

from linkwatch.operators import monitor as mon
from linkwatch.plans import monitor_jobs as mj
from linkwatch.sources.store import read_range
from linkwatch.streaming import monitor as sm
from tests.sqlcheck import rows_of_spark


def test_stream_equals_replay_across_batches_and_restart(spark, sf001, tmp_path):
    replay_dir = str(tmp_path / "replay")
    batch = rows_of_spark(mj.measurement_replay(spark, sf001, store_dir=replay_dir).select("time", *mon.COUNTER_NAMES))
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(sf001 + "/telemetry_raw.parquet").repartition(6).write.parquet(src + "/files")
    work = str(tmp_path / "monitor")
    first = rows_of_spark(sm.connection_monitor(spark, sf001, work_dir=work, max_files_per_batch=2, source_dir=src + "/files"))
    assert first == batch
    again = rows_of_spark(sm.connection_monitor(spark, sf001, work_dir=work, max_files_per_batch=2, source_dir=src + "/files"))
    assert again == first
    job_tables = work + "/tables"
    for name in mon.MEASUREMENTS:
        streamed = rows_of_spark(spark.read.parquet(f"{job_tables}/{name}").drop("hour_id"))
        replayed = rows_of_spark(read_range(spark, f"{replay_dir}/{name}").drop("day_id"))
        assert streamed == replayed, name
    rejected = spark.read.parquet(job_tables + "/rejected_messages").drop("_batch")
    assert rows_of_spark(rejected) == rows_of_spark(mj.rejected_messages(spark, sf001))


def test_replay_twice_is_stable_and_refuses_unaligned(spark, sf001, tmp_path):
    import datetime as dt

    import pytest

    store = str(tmp_path / "m")
    start, end = dt.datetime(2026, 3, 3, 10, 0), dt.datetime(2026, 3, 4, 12, 30)
    one = rows_of_spark(mj.measurement_replay(spark, sf001, start, end, store_dir=store))
    whole_before = rows_of_spark(read_range(spark, store + "/total_fail"))
    two = rows_of_spark(mj.measurement_replay(spark, sf001, start, end, store_dir=store))
    assert one == two
    assert rows_of_spark(read_range(spark, store + "/total_fail")) == whole_before
    with pytest.raises(ValueError):
        mj.measurement_replay(spark, sf001, dt.datetime(2026, 3, 3, 10, 0, 30), end, store_dir=store)


def test_running_server_fail_count(spark, sf001):
    events = mj.connection_events(spark, sf001)
    fails = events.where("action_code = 'msg_server_fail'").groupBy("ext_svrip").agg(
        {"kafka_offset": "count", "kafka_ts": "max"}
    )
    exp = sorted((r[0], r[1], r[2]) for r in fails.select("ext_svrip", "count(kafka_offset)", "max(kafka_ts)").collect())
    got = sorted(tuple(r) for r in sm.running_server_fail_count(spark, sf001).collect())
    assert got == exp
