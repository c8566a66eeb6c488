"""Access-log parsing, statistics and windowed stream queries against reference SQL and batch forms."""

from __future__ import annotations

import pytest

from linkwatch.plans import log_jobs as lj
from tests.sqlcheck import assert_same, rows_of_spark


@pytest.mark.parametrize(
    "fn,sql",
    [
        (lj.access_log_parse, lj.ACCESS_LOG_PARSE_SQL),
        (lj.access_log_stats, lj.ACCESS_LOG_STATS_SQL),
        (lj.grep_count, lj.GREP_COUNT_SQL),
        (lj.host_error_rate_sliding, lj.HOST_ERROR_RATE_SLIDING_SQL),
    ],
)
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_stream_equals_batch(spark, sf001):
    assert rows_of_spark(lj.path_counts_sliding(spark, sf001)) == rows_of_spark(lj.path_counts_batch(spark, sf001))
    assert rows_of_spark(lj.host_error_rate_sliding(spark, sf001)) == rows_of_spark(
        lj.host_error_rate_batch(spark, sf001)
    )


def test_stream_restart_changes_nothing(spark, sf001, tmp_path):
    work = str(tmp_path / "grep")
    first = rows_of_spark(lj.grep_count(spark, sf001, work_dir=work))
    again = rows_of_spark(lj.grep_count(spark, sf001, work_dir=work))
    assert first == again


def test_popular_paths_shape(spark, sf001):
    rows = lj.popular_paths(spark, sf001).collect()
    per_window = {}
    for r in rows:
        per_window.setdefault(r.window_start, []).append(r)
    for ranked in per_window.values():
        ranked.sort(key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        assert len(ranked) <= 10
        views = [(-r.views, r.path) for r in ranked]
        assert views == sorted(views)
        assert len({r.distinct_paths for r in ranked}) == 1


def test_odd_lines(spark, odd_dir):
    assert_same(lj.access_log_stats(spark, odd_dir), odd_dir, lj.ACCESS_LOG_STATS_SQL)
    assert_same(lj.access_log_parse(spark, odd_dir), odd_dir, lj.ACCESS_LOG_PARSE_SQL)


def test_window_queries_on_odd_rows(spark, odd_dir):
    assert_same(lj.grep_count(spark, odd_dir), odd_dir, lj.GREP_COUNT_SQL)
    assert_same(lj.host_error_rate_sliding(spark, odd_dir), odd_dir, lj.HOST_ERROR_RATE_SLIDING_SQL)
