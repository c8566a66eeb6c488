"""Hourly rankings and the stored location history against reference SQL and hand-made points."""

from __future__ import annotations

import datetime as dt

import pytest

from linkwatch.operators import ranking as rk
from linkwatch.plans import monitor_jobs as mj
from linkwatch.sources import store
from tests.sqlcheck import assert_same


@pytest.mark.parametrize(
    "fn,sql",
    [
        (mj.hourly_invalid_fail, rk.HOURLY_INVALID_FAIL_SQL),
        (mj.hourly_location_total, rk.HOURLY_LOCATION_TOTAL_SQL),
        (mj.hour_count_top, rk.HOUR_COUNT_TOP_SQL),
        (mj.hour_rate_top, rk.HOUR_RATE_TOP_SQL),
        (mj.location_points_range, rk.LOCATION_POINTS_RANGE_SQL),
    ],
)
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_rate_rounding_and_floor_and_ties(spark):
    # Made-up points: one hour, locations with chosen failure shares and volumes.
    t = dt.datetime(2026, 3, 2, 5, 10)
    rows = []

    def add(city, fails, total):
        rows.append((t, "msg_server_fail", "svr_ip_invalid", "中国", "p", city, "i", fails))
        if total - fails:
            rows.append((t, "msg_server_con", "svr_ip_valid", "中国", "p", city, "i", total - fails))

    add("a", 15, 1000)
    add("b", 25, 1000)
    add("c", 125, 1000)
    add("d", 100, 499)
    add("e", 100, 500)
    for k in range(31):
        add(f"t{k:02d}", 7, 700)
    schema = "point_time timestamp, action_code string, ext_svrip_status string, country string, province string, city string, isp string, count long"
    points = spark.createDataFrame(rows + rows[:3], schema)
    sums = rk.hourly_location_sums(points)
    rates = {r.city: r.rate for r in rk.hour_rate_top(sums, n=100, floor=500).collect()}
    assert rates["a"] == 0.01 and rates["b"] == 0.03 and rates["c"] == 0.12
    assert "d" not in rates and rates["e"] == 0.2
    counts = [r.city for r in rk.hour_count_top(sums, n=30).orderBy(*["count"]).collect()]
    assert len(counts) == 30
    top = rk.hour_count_top(sums, n=3).collect()
    assert [r.city for r in sorted(top, key=lambda r: (-r["count"], r.city))] == ["c", "d", "e"]
    ties = rk.hour_count_top(sums.where("city like 't%'"), n=30).collect()
    assert sorted(r.city for r in ties) == [f"t{k:02d}" for k in range(30)]


def test_hourly_ranking_and_backfill_idempotent(spark, sf001, tmp_path):
    folder = str(tmp_path / "rankings")
    rows = lambda name: store.read_range(spark, f"{folder}/{name}").count()
    first = mj.ranking_backfill(spark, sf001, store_dir=folder)
    n_first = first.count()
    again = mj.ranking_backfill(spark, sf001, store_dir=folder)
    assert again.count() == n_first
    stored = rows("svr_ip_hour_count_info")
    stored_rate = rows("svr_ip_hour_rate_info")
    assert stored + stored_rate == n_first
    latest = spark.read.parquet(sf001 + "/location_points.parquet").agg({"point_time": "max"}).first()[0]
    now = latest + dt.timedelta(hours=1)
    one = mj.hourly_ranking(spark, sf001, now=now, store_dir=folder)
    hours = {r.time for r in one.collect()}
    assert len(hours) <= 1
    assert rows("svr_ip_hour_count_info") == stored
    with pytest.raises(ValueError):
        mj.ranking_backfill(spark, sf001, start="2026-01-05 00:30:00", end="2026-01-06 00:00:00", store_dir=folder)


def test_upsert_and_line_protocol(spark, sf001, tmp_path):
    merged = mj.location_history_upsert(spark, sf001, store_dir=str(tmp_path / "hist"))
    keys = ["point_time", "action_code", "ext_svrip_status", "country", "province", "city", "isp"]
    assert merged.count() == merged.select(*keys).distinct().count()
    lines = mj.measurement_line_protocol(spark, sf001)
    assert lines.count() == mj.location_points_range(spark, sf001).count()
    sample = lines.first().line
    assert sample.startswith("location_info,") and " count=" in sample and sample.split(" ")[-1].isdigit()


@pytest.mark.parametrize(
    "fn,sql",
    [
        (mj.hourly_invalid_fail, rk.HOURLY_INVALID_FAIL_SQL),
        (mj.hourly_location_total, rk.HOURLY_LOCATION_TOTAL_SQL),
        (mj.hour_count_top, rk.HOUR_COUNT_TOP_SQL),
        (mj.hour_rate_top, rk.HOUR_RATE_TOP_SQL),
        (mj.location_points_range, rk.LOCATION_POINTS_RANGE_SQL),
    ],
)
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)
