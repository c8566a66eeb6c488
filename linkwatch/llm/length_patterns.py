"""A packing plan for a histogram of lengths: patterns fitted by least squares, the rest by best fit.

The plan depends on how many documents there are of each length, not on the documents,
so its size is bounded by the capacity of a sequence however large the corpus is.
"""

from __future__ import annotations

import bisect

import numpy as np

_ROUNDS = 100
_SMALL_GAIN = 0.002


def length_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All ways to fill a sequence exactly with one to three of ``lengths``, as rows padded with zeros."""
    have = np.zeros(capacity + 1, dtype=bool)
    have[lengths] = True
    rows = [np.array([[capacity, 0, 0]])] if have[capacity] else []
    for long in np.sort(lengths)[::-1].tolist():
        rest = capacity - long
        if not 0 < rest <= 2 * long:
            continue
        middle = np.arange((rest + 1) // 2, min(long, rest) + 1)
        short = rest - middle
        fits = have[middle] & (have[short] | (short == 0))
        rows.append(np.stack((np.full(int(fits.sum()), long), middle[fits], short[fits]), 1))
    return np.concatenate(rows) if rows else np.zeros((0, 3), dtype=np.int64)


def fit_repeats(histogram: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Repeat count of each pattern by non-negative least squares on the histogram.

    Block coordinate descent: each round takes the patterns whose change lowers the error
    most, no length twice, so that their best counts do not depend on each other; a count
    never falls below zero. Long documents weigh more, as short ones find a place in almost
    any gap. It ends when a round no longer helps.
    """
    capacity = len(histogram) - 1
    weight = (np.arange(capacity + 1) / capacity) ** 2
    rest = histogram.astype(float)
    rest[0] = 0
    a, b, c = patterns.T
    norm = weight[patterns].sum(1) + 2 * (weight[a] * (a == b) + weight[b] * (b == c) + weight[a] * (a == c))
    count = np.zeros(len(patterns))
    error = float(weight @ rest**2)
    for _ in range(_ROUNDS):
        step = np.maximum((weight * rest)[patterns].sum(1) / norm, -count)
        gain = step**2 * norm
        best = np.argpartition(-gain, min(4 * capacity, len(gain) - 1))[: 4 * capacity]
        best = best[np.argsort(-gain[best], kind="stable")]
        taken, chosen = [False] * (capacity + 1), []
        for j, (x, y, z) in zip(best.tolist(), patterns[best].tolist()):
            if not (taken[x] or taken[y] or taken[z]):
                taken[x] = True
                taken[y], taken[z] = y > 0, z > 0
                chosen.append(j)
        count[chosen] += step[chosen]
        rest -= np.bincount(patterns[chosen].ravel(), np.repeat(step[chosen], 3), capacity + 1)
        rest[0] = 0
        now = float(weight @ rest**2)
        if error - now <= _SMALL_GAIN * error:
            break
        error = now
    return count


class _OpenSequences:
    """Numbers of equal sequences by free space; a kind of sequence is the tuple of its lengths."""

    def __init__(self) -> None:
        self.by_free: dict[int, dict[tuple[int, ...], int]] = {}
        self.free: list[int] = []

    def add(self, free: int, kind: tuple[int, ...], n: int) -> None:
        if free not in self.by_free:
            self.by_free[free] = {}
            bisect.insort(self.free, free)
        kinds = self.by_free[free]
        kinds[kind] = kinds.get(kind, 0) + n

    def place(self, length: int, n: int, capacity: int) -> int:
        """Best fit for some of ``n`` documents of one length; returns how many found a place.

        The sequence that just took a document has the least sufficient space for the next
        one of the same length, so sequences take as many as they can hold.
        """
        at = bisect.bisect_left(self.free, length)
        free = self.free[at] if at < len(self.free) else capacity
        each = min(n, free // length)
        kind, taken = (), n // each
        if at < len(self.free):
            kinds = self.by_free[free]
            kind, have = kinds.popitem()
            taken = min(taken, have)
            if have > taken:
                kinds[kind] = have - taken
            elif not kinds:
                del self.by_free[free]
                self.free.pop(at)
        self.add(free - each * length, kind + (length,) * each, taken)
        return taken * each


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Kinds of sequences (lengths in order) and how many of each, holding every document of the histogram.

    ``histogram[n]`` is the number of documents of ``n`` tokens; its last entry is for
    documents that fill a sequence.
    """
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    patterns = length_patterns(np.flatnonzero(left), capacity)
    count = fit_repeats(left, patterns) if len(patterns) else np.zeros(0)
    used = np.flatnonzero(count >= 0.5)
    open_ = _OpenSequences()
    for j in used[np.argsort(-count[used], kind="stable")].tolist():
        lengths = tuple(x for x in patterns[j].tolist() if x)
        need = {x: lengths.count(x) for x in lengths}
        n = min(int(count[j] + 0.5), *(int(left[x]) // k for x, k in need.items()))
        if n > 0:
            open_.add(capacity - sum(lengths), lengths, n)
            for x, k in need.items():
                left[x] -= n * k
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            n -= open_.place(length, n, capacity)
    return [(kind, n) for kinds in open_.by_free.values() for kind, n in kinds.items()]
