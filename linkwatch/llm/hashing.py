"""Vectorised hashing of words, shingles and byte strings inside Arrow batches.

Everything works on the raw UTF-8 buffer of an Arrow string column, in slices of
a few megabytes, so memory does not depend on how many rows a batch holds. One
document is never cut: a slice holds at least one whole text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_rng = np.random.default_rng(20240229)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15 | 3
_BASE_INVERSE = pow(BASE, -1, 2**64)
_WORD_FACTORS = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LENGTH_FACTOR = np.uint64(0xD1342543DE82EF95)

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, base: int = BASE) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if n <= SLICE_BYTES + 1:
        return _slice_powers(base)[:n]
    return _powers(n, base)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@functools.lru_cache(maxsize=4)
def _slice_powers(base: int) -> np.ndarray:
    """Powers for any slice of the usual size, computed once in a process."""
    out = _powers(SLICE_BYTES + 1, base)
    out.flags.writeable = False
    return out


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of whole texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offs, offs[row] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(column))
        yield row, raw[offs[row] : offs[end]], offs[row : end + 1] - offs[row]
        row = end


def words(raw: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each word (a run without ASCII white space) of a slice."""
    solid = ~WHITE[raw]
    first = np.zeros(len(raw) + 1, dtype=bool)
    first[offs[:-1]] = True
    before = np.concatenate(([False], solid[:-1])) if len(raw) else solid
    starts = np.flatnonzero(solid & (~before | first[:-1]))
    after = np.concatenate((solid[1:], [False])) if len(raw) else solid
    last = np.zeros(len(raw) + 1, dtype=bool)
    last[offs[1:]] = True
    ends = np.flatnonzero(solid & (~after | last[1:])) + 1
    return starts, ends, np.searchsorted(offs, starts, side="right") - 1


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of each byte span ``raw[start:end]``; equal bytes give equal hashes."""
    codes = BYTE_CODES[LOWER] if lower else BYTE_CODES
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(codes[raw] * powers(len(raw)), out=total[1:])
    back = powers(len(raw) + 1, _BASE_INVERSE)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64) * _LENGTH_FACTOR)


def window_hashes(values: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``size`` values of a row; a shorter row gives one hash of all its values."""
    counts = np.bincount(rows, minlength=n_rows)
    begin = np.cumsum(counts) - counts
    n = len(values)
    total = np.zeros(max(n - size + 1, 0), dtype=np.uint64) + np.array([size], dtype=np.uint64) * _LENGTH_FACTOR
    for k in range(size):
        total += values[k : k + len(total)] * _WORD_FACTORS[k]
    whole = rows[: len(total)] == rows[size - 1 :][: len(total)]
    hashes, of = [total[whole]], [rows[: len(total)][whole]]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        part = np.zeros(len(short), dtype=np.uint64) + counts[short].astype(np.uint64) * _LENGTH_FACTOR
        for k in range(size - 1):
            has = counts[short] > k
            part[has] += values[begin[short[has]] + k] * _WORD_FACTORS[k]
        hashes.append(part)
        of.append(short)
    return mix(np.concatenate(hashes)), np.concatenate(of)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text in order, the sorted distinct hashes of its lower-cased word shingles."""
    for _, raw, offs in text_slices(column):
        starts, ends, rows = words(raw, offs)
        n_rows = len(offs) - 1
        hashes, of = window_hashes(span_hashes(raw, starts, ends, lower=True), rows, n_rows, size)
        order = np.argsort(of, kind="stable")  # nearly sorted already
        hashes, cuts = hashes[order], np.searchsorted(of[order], np.arange(n_rows + 1))
        for i in range(n_rows):
            own = np.sort(hashes[cuts[i] : cuts[i + 1]])
            new = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=new[1:])
            yield own[new]
