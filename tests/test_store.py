"""Replacing time ranges of stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkwatch.plans import monitor_jobs as mj
from linkwatch.sources import store

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_rerun_without_rows_empties_the_range(spark, tmp_path):
    path = str(tmp_path / "t")
    hours = [DAY + dt.timedelta(hours=h) for h in (1, 5, 30, 54)]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(hours)], "time timestamp, n int")
    left = lambda: sorted(r.n for r in store.read_range(spark, path).collect())
    store.replace_range(spark, rows, path, None, None)
    assert left() == [0, 1, 2, 3]
    store.replace_range(spark, rows.limit(0), path, DAY + dt.timedelta(hours=4), DAY + dt.timedelta(hours=48))
    assert left() == [0, 3]
    store.replace_range(spark, rows.where("n = 2"), path, DAY + dt.timedelta(hours=24), DAY + dt.timedelta(hours=48))
    assert left() == [0, 2, 3]
    store.replace_range(spark, rows.limit(0), path, None, None)
    assert left() == []


def test_interrupted_write_leaves_the_old_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(DAY + dt.timedelta(hours=12 * h), h) for h in range(8)], "time timestamp, n int")
    left = lambda: sorted(r.n for r in store.read_range(spark, path).collect())
    store.replace_range(spark, rows, path, None, None)
    # A task that fails after others have written their files.
    failing = rows.withColumn("n", F.when(F.col("n") == 7, F.raise_error(F.lit("stopped")).cast("int")).otherwise(-1))
    with pytest.raises(Exception, match="stopped"):
        store.replace_range(spark, failing, path, None, None)
    assert left() == list(range(8))
    # A job that ends after writing its files and before the switch.
    with monkeypatch.context() as m:
        m.setattr(store, "_switch", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            store.replace_range(spark, rows.limit(0), path, DAY, DAY + dt.timedelta(days=1))
    assert left() == list(range(8))
    store.replace_range(spark, rows.limit(0), path, DAY, DAY + dt.timedelta(days=1))
    assert left() == list(range(2, 8))


def test_a_range_rewrites_only_its_days_and_may_read_the_table(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(DAY + dt.timedelta(hours=12 * h), h) for h in range(8)] + [(None, 99)], "time timestamp, n int")
    store.replace_range(spark, rows, path, None, None)
    before = store._manifest(spark, path)["days"]
    start, end = DAY + dt.timedelta(hours=12), DAY + dt.timedelta(hours=36)
    doubled = store.read_range(spark, path, start, end).withColumn("n", F.col("n") * 10)
    store.replace_range(spark, doubled, path, start, end)
    assert sorted(r.n for r in store.read_range(spark, path).collect()) == [0, 3, 4, 5, 6, 7, 10, 20, 99]
    after = store._manifest(spark, path)["days"]
    assert sum(after[d] != before[d] for d in before) == 2


def test_ranking_without_points(spark, sf0001, tmp_path):
    points = spark.read.parquet(f"{sf0001}/location_points.parquet")
    points.limit(0).write.parquet(str(tmp_path / "location_points.parquet"))
    assert mj.hourly_ranking(spark, str(tmp_path), store_dir=str(tmp_path / "out")).count() == 0


def test_second_merge_reads_the_stored_history(spark, sf001, tmp_path):
    folder = str(tmp_path / "history")
    first = {tuple(r) for r in mj.location_history_upsert(spark, sf001, store_dir=folder).collect()}
    extra = spark.createDataFrame(
        [r for r in mj.location_points_range(spark, sf001).limit(1).collect()], mj.location_points_range(spark, sf001).schema
    ).selectExpr("* except (point_time)", "timestamp'2001-01-01 00:00:00' as point_time")
    day = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)
    store.replace_range(spark, extra, f"{folder}/location_points", day, day + dt.timedelta(days=1), time_col="point_time")
    second = {tuple(r) for r in mj.location_history_upsert(spark, sf001, store_dir=folder).collect()}
    assert first < second and len(second) == len(first) + 1
