"""Device counts, distinct-device sketches and heavy hitters over telemetry."""

from __future__ import annotations

import collections

import pytest

from linkwatch.plans import monitor_jobs as mj
from linkwatch.plans import telemetry_jobs as tj
from tests.sqlcheck import assert_same


@pytest.mark.parametrize(
    "fn,sql",
    [
        (tj.records_per_batch, tj.RECORDS_PER_BATCH_SQL),
        (tj.active_devices_sliding, tj.ACTIVE_DEVICES_SLIDING_SQL),
        (tj.exact_distinct_devices, tj.EXACT_DISTINCT_DEVICES_SQL),
    ],
)
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_hll_within_error(spark, sf001):
    rows = tj.approx_distinct_devices(spark, sf001).collect()
    assert any(r.hour is None for r in rows)
    for r in rows:
        assert abs(r.approx_devices - r.exact_devices) <= 0.05 * r.exact_devices + 2


def _true_counts(spark, sf001):
    counts = collections.Counter()
    for r in mj.connection_events(spark, sf001).where("action_code = 'msg_server_fail'").collect():
        hour = r.kafka_ts.replace(minute=0, second=0, microsecond=0)
        counts[(hour, r.ext_svrip)] += 1
        counts[(None, r.ext_svrip)] += 1
    return counts


def test_heavy_servers_exact_and_sketch(spark, sf001):
    truth = _true_counts(spark, sf001)
    per_hour = collections.defaultdict(dict)
    for (h, s), c in truth.items():
        per_hour[h][s] = c
    exact = collections.defaultdict(list)
    for r in tj.exact_heavy_servers(spark, sf001).collect():
        exact[r.hour].append(r)
    for h, servers in per_hour.items():
        want = sorted(servers.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        got = sorted(exact[h], key=lambda r: r.rank)
        assert [(r.ext_svrip, r.failures) for r in got] == want
    approx = collections.defaultdict(list)
    for r in tj.approx_heavy_servers(spark, sf001).collect():
        approx[r.hour].append(r)
    for h, servers in per_hour.items():
        n = sum(servers.values())
        kth = sorted(servers.values(), reverse=True)[min(9, len(servers) - 1)]
        for r in approx[h]:
            true = servers.get(r.ext_svrip, 0)
            assert true <= r.est_failures <= true + 0.01 * n + 1e-9
            assert true >= kth - 0.01 * n


@pytest.mark.parametrize(
    "fn,sql",
    [
        (tj.records_per_batch, tj.RECORDS_PER_BATCH_SQL),
        (tj.active_devices_sliding, tj.ACTIVE_DEVICES_SLIDING_SQL),
        (tj.exact_distinct_devices, tj.EXACT_DISTINCT_DEVICES_SQL),
    ],
)
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_windows_are_not_grouped_by_device(spark, sf001):
    plan = tj.active_devices_sliding(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    windows, panes = plan.split("Generate explode", 1)
    assert "Aggregate [window_start" in windows and "msg_key" not in windows and "msg_key" in panes
