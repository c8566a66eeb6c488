"""The support vector machine against slow descent on the same loss; matrix factors against their predictions."""

from __future__ import annotations

import numpy as np
import pytest

from linkwatch.operators import svm


@pytest.mark.parametrize("l1,l2", [(0.05, 0.0), (0.0, 0.1), (0.02, 0.01)])
def test_svm_matches_accelerated_descent(spark, l1, l2):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 6))
    y = np.where(x[:, 0] - 0.5 * x[:, 1] + 0.6 * rng.normal(size=400) > 0.2, 1.0, -1.0)
    a = np.column_stack((np.ones(len(x)), x))
    free = np.array([0.0] + [1.0] * 6)
    step = len(x) / (2 * np.linalg.norm(a, 2) ** 2 + l2 * len(x))
    w = old = np.zeros(7)
    for k in range(20000):
        z = w + k / (k + 3) * (w - old)
        slope = -2 * (np.maximum(0, 1 - y * (a @ z)) * y) @ a / len(x) + l2 * free * z
        z = z - step * slope
        old, w = w, np.sign(z) * np.maximum(np.abs(z) - step * l1 * free, 0)
    df = spark.createDataFrame([(r.tolist(), float(t)) for r, t in zip(x, y)], "v array<double>, y double").repartition(3)
    weights, intercept = svm.fit_svm(df, "v", "y", l1, l2)
    assert np.allclose([intercept, *weights], w, atol=1e-4)
    if l1 == 0.05:
        assert [v == 0 for v in weights] == [abs(v) < 1e-9 for v in w[1:]] and 0.0 in weights
