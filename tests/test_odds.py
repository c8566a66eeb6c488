"""Odds of categorical features against Newton's method on the same rows."""

from __future__ import annotations

import math
import random

import numpy as np

from linkwatch.operators.odds import categorical_odds
from linkwatch.plans import failure_jobs, monitor_jobs


def newton(rows, reg):
    """``({(feature number, value): odds}, base odds)`` for rows of values that end in the outcome."""
    levels = sorted({(k, v) for r in rows for k, v in enumerate(r[:-1])}, key=repr)
    place = {level: i + 1 for i, level in enumerate(levels)}
    x = np.zeros((len(rows), len(levels) + 1))
    x[:, 0] = 1
    for i, r in enumerate(rows):
        x[i, [place[k, v] for k, v in enumerate(r[:-1])]] = 1
    y, w = np.array([r[-1] for r in rows], dtype=float), np.zeros(len(levels) + 1)
    penalty = np.diag([0.0] + [reg] * len(levels))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(rows) + penalty, x.T @ (p - y) / len(rows) + penalty @ w)
    return {level: math.exp(w[i]) for level, i in place.items()}, math.exp(w[0])


def test_odds_equal_newton(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(3000):
        a, b = rng.choice(["x", "y", None, "null", ""]), rng.choice([1, 2, 2, 2, None])
        rows.append((a, b, int(rng.random() < 0.1 + 0.3 * (a == "x") + 0.2 * (b == 1))))
    expected, base = newton(rows, 0.01)
    got = categorical_odds(spark.createDataFrame(rows, "a string, value0 int, y int"), ["a", "value0"], "y").collect()
    assert len(got) == len(expected) == 8
    for r in got:
        k = ["a", "value0"].index(r.feature)
        value = int(r.value) if k and r.value is not None else r.value
        own = [row for row in rows if row[k] == value]
        assert (r.events, r.failures) == (len(own), sum(row[-1] for row in own))
        assert abs(r.odds / expected[k, value] - 1) < 1e-3 and abs(r.base_odds / base - 1) < 1e-3


def test_failure_drivers_equal_newton(spark, sf0001):
    got = failure_jobs.failure_drivers(spark, sf0001).collect()
    events = monitor_jobs.events(spark, sf0001).select(*failure_jobs.DRIVERS, "action_code").collect()
    expected, base = newton([(*r[:-1], int(r[-1] == "msg_server_fail")) for r in events], 0.01)
    found = {(failure_jobs.DRIVERS.index(r.feature), r.value): r.odds for r in got}
    assert abs(got[0].base_odds / base - 1) < 2e-3
    assert len(found) == len(got) == len(expected)
    assert all(abs(found[k, None if v is None else str(v)] / odds - 1) < 2e-3 for (k, v), odds in expected.items())


def test_one_outcome_gives_no_rows(spark):
    assert categorical_odds(spark.createDataFrame([("x", 1)], "a string, y int"), ["a"], "y").count() == 0
    assert categorical_odds(spark.createDataFrame([], "a string, y int"), ["a"], "y").count() == 0
