"""Linear support vector machine with an L1 or L2 penalty on distributed sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PASSES = 100
_SETTLED = 1e-9


def _sums(weights: np.ndarray):
    """Loss, slope and curvature of the squared hinge loss at ``weights``, added up per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d = len(weights)
        total = np.zeros(1 + d + d * d)
        for batch in batches:
            x = np.column_stack((np.ones(batch.num_rows), batch.column(0).flatten().to_numpy().reshape(batch.num_rows, d - 1)))
            y = batch.column(1).to_numpy()
            short = np.maximum(0, 1 - y * (x @ weights))
            inside = x[short > 0]
            total += np.concatenate(([short @ short], -2 * (short * y) @ x, 2 * (inside.T @ inside).ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["i", "value"])

    return run


def _solve(curve: np.ndarray, slope: np.ndarray, start: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """Least value of the local quadratic model plus penalties, by coordinate descent; entry 0 is free of penalty."""
    w, pull = start.copy(), slope.copy()
    for _ in range(1000):
        largest = 0.0
        for j in range(len(w)):
            bend = curve[j, j] + (l2 if j else 0.0)
            if bend <= 0:
                continue
            goal = curve[j, j] * w[j] - pull[j]
            new = np.sign(goal) * max(abs(goal) - (l1 if j else 0.0), 0.0) / bend
            if new != w[j]:
                pull += curve[:, j] * (new - w[j])
                largest = max(largest, abs(new - w[j]))
                w[j] = new
        if largest < 1e-12:
            break
    return w


def fit_svm(df: DataFrame, vec: str, label: str, l1: float = 0.0, l2: float = 0.0) -> tuple[list[float], float]:
    """Weights and intercept that minimise ``mean(max(0, 1 - y f(x))**2) + l1 * sum|w| + l2 / 2 * sum w**2``.

    ``vec`` is an array column of one length without nulls, ``label`` is 1 or -1. Each step reads the rows once and
    adds up one small matrix; a step that would not lower the loss is halved. An L1
    penalty makes weights of little use exactly zero. The intercept has no penalty.
    """
    rows = df.select(F.col(vec).cast("array<double>"), F.col(label).cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, dim = rows.agg(F.count(F.lit(1)), F.max(F.size(vec))).first()
        if not n:
            raise ValueError("no rows to fit")

        def at(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            sums = rows.mapInArrow(_sums(w), "i int, value double").groupBy("i").agg(F.sum("value").alias("value")).orderBy("i")
            total = np.array([r["value"] for r in sums.collect()]) / n
            d = len(w)
            penalty = l1 * np.abs(w[1:]).sum() + l2 / 2 * (w[1:] ** 2).sum()
            return total[0] + penalty, total[1 : d + 1], total[d + 1 :].reshape(d, d)

        w = np.zeros(dim + 1)
        loss, slope, curve = at(w)
        share = 1.0
        for _ in range(_PASSES):
            goal = w + share * (_solve(curve + 1e-10 * np.eye(dim + 1), slope, w, l1, l2) - w)
            new, new_slope, new_curve = at(goal)
            if new > loss:
                if share * np.abs(goal - w).max() < _SETTLED:
                    break
                share /= 2
                continue
            gain, w, loss, slope, curve, share = loss - new, goal, new, new_slope, new_curve, 1.0
            if gain <= _SETTLED * max(loss, 1e-12):
                break
        return w[1:].tolist(), float(w[0])
    finally:
        rows.unpersist()
