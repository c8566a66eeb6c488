"""Runs of words that repeat with a period, found in the suffix array of each document.

The words of many documents are sorted together as suffixes, never across documents. A square, a
passage followed by itself, whose next word breaks the period joins two suffixes that part at exactly the
period's depth. So for every interval of common prefixes the suffixes of its smaller child are
looked at, and the suffix one depth further or earlier is tested for membership in
the interval by its rank. Such a square is the end of a run; rotating it to the left as
long as the words agree gives the whole run, and squares of a multiple period end as the
same run. No tree is built: children are ranges between positions of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.llm.hashing import span_hashes, text_slices, words

RUN_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def suffix_ranks(values: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words; the last entry has no ties.

    Suffixes end with their row. Each array has one more entry, lower than all ranks.
    """
    n = len(values)
    _, known = np.unique(values, return_inverse=True)
    key = rows * (n + 1) + known
    order = np.argsort(key, kind="stable")
    rank = np.full(n + 1, -1, dtype=np.int64)
    levels, size, tied, key = [], 1, order, key[order]
    base = np.zeros(n, dtype=np.int64)
    while True:
        new = np.ones(len(tied), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (base[1:] != base[:-1])
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        inner = np.arange(len(tied)) - np.searchsorted(base, base)  # place within the group that was tied before
        rank = rank.copy()
        rank[tied] = base + inner[first][group]
        levels.append(rank)
        several = np.diff(np.append(first, len(tied)))[group] > 1
        tied = tied[several]
        if not len(tied):
            return levels
        after = np.minimum(tied + size, n)
        same = (after < n) & (rows[np.minimum(after, n - 1)] == rows[tied])
        base, key = rank[tied], np.where(same, rank[after], -1)
        by = np.lexsort((key, base))
        tied, base, key = tied[by], base[by], key[by]
        size *= 2


def common_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int = 1) -> np.ndarray:
    """Number of equal words from positions ``a`` and ``b`` on, or before them with ``step`` -1."""
    out = np.zeros(len(a), dtype=np.int64)
    last = len(levels[0]) - 1
    for level in range(len(levels) - 1, -1, -1):
        size = 1 << level
        x, y = (a + out, b + out) if step > 0 else (a - out - size, b - out - size)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < last)
        out += size * (inside & (levels[level][np.where(inside, x, 0)] == levels[level][np.where(inside, y, 0)]))
    return out


def _nearest(depth: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
    """For each boundary in ``at`` the next one in direction ``step`` that is less deep (to the right: not deeper)."""
    to = np.clip(np.arange(len(depth)) + step, 0, len(depth) - 1)
    open_ = at
    while len(open_):
        beyond = depth[to[open_]] >= depth[open_] if step < 0 else depth[to[open_]] > depth[open_]
        open_ = open_[beyond]
        to[open_] = to[to[open_]]
    return to[at]


def find_runs(values: np.ndarray, rows: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """All maximal runs as (start, end, period), ordered by start and period.

    A run has at least ``least`` words and ``times`` periods (two or more).
    """
    n = len(values)
    if n < least:
        return np.zeros((0, 3), dtype=np.int64)
    levels = suffix_ranks(values, rows)
    rank = levels[-1][:n]
    order = np.empty(n, dtype=np.int64)
    order[rank] = np.arange(n)
    depth = np.zeros(n + 1, dtype=np.int64)
    depth[[0, n]] = -1
    tied = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    depth[tied] = common_words(levels, order[tied - 1], order[tied])
    left, right = _nearest(depth, tied, -1), _nearest(depth, tied, 1)
    # The suffixes of a run that start one or more periods apart lie in one interval.
    wide = right - left >= times
    split, left, right = tied[wide], left[wide], right[wide]
    low = split - left <= right - split
    begin, size = np.where(low, left, split), np.minimum(split - left, right - split)
    node = np.repeat(np.arange(len(split)), size)
    member = order[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(len(node))]
    other_from, other_to = np.where(low, split, left), np.where(low, right, split)
    found = []
    for sign in (1, -1):
        partner = member + sign * depth[split][node]
        inside = (partner >= 0) & (partner < n)
        at = rank[np.where(inside, partner, 0)]
        hit = np.flatnonzero(inside & (at >= other_from[node]) & (at < other_to[node]))
        found.append((np.minimum(member[hit], partner[hit]), depth[split][node[hit]]))
    start, period = (np.concatenate(x) for x in zip(*found))
    end = start + 2 * period
    start = start - common_words(levels, start, start + period, -1)
    long = end - start >= np.maximum(least, times * period)
    start, end, period = start[long], end[long], period[long]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.stack((start[new], end[new], period[new]), 1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_batches(least: int, times: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offs in text_slices(batch.column(1)):
                starts, ends, rows = words(raw, offs)
                n = len(offs) - 1
                runs = find_runs(span_hashes(raw, starts, ends), rows, least, times)
                first = np.searchsorted(rows, np.arange(n + 1))
                of = rows[runs[:, 0]]
                change = np.zeros(len(rows) + 1, dtype=np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 1], -1)
                keep = np.cumsum(change[:-1]) == 0
                body, texts = raw.tobytes(), []
                partly = np.zeros(n, dtype=bool)
                partly[of] = True
                for i, (a, b) in enumerate(zip(offs[:-1].tolist(), offs[1:].tolist())):
                    parts = body[a:b].split()
                    texts.append(b" ".join(compress(parts, keep[first[i] : first[i + 1]].tolist()) if partly[i] else parts))
                fields = [runs[:, 0] - first[of], runs[:, 1] - runs[:, 0], runs[:, 2]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, n), pa.array(np.diff(first)),
                        pa.ListArray.from_arrays(
                            pa.array(np.searchsorted(of, np.arange(n + 1)).astype(np.int32)),
                            pa.StructArray.from_arrays([pa.array(x) for x in fields], ["start", "length", "period"]),
                        ),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return run


def periodic_runs(docs: DataFrame, least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """``doc_id, n_words, runs, collapsed``: repetitive stretches of every document and its text without them.

    ``runs`` has the start (word number), length and smallest period of every stretch of
    words that repeats with this period at least ``least_periods`` times (two or more) over
    at least ``least_words`` words and cannot be extended, by start and period. ``collapsed``
    joins by single spaces the words that no run repeats: of each run, its first period stays.

    Words are separated by ASCII white space and compared exactly. A null or blank text has
    no words, no runs and an empty ``collapsed``; repeated rows are each judged; other columns
    are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _runs_of_batches(least_words, least_periods), RUN_SCHEMA
    )
