"""Removal of byte strings that an earlier document already holds.

Sorting every suffix of a corpus would shuffle each byte many times over. Instead,
each run of neighbouring ``length``-byte strings is represented by the rarest-looking
16 bytes they all contain (their anchor), chosen by content alone, so that equal strings
in different documents always carry the same anchor:

1. Runs are dealt by anchor as packed numbers. Equal runs form one class; only the copy
   in the smallest document has to be looked at further, and only if a run of another
   class shares more than the anchor's surroundings with it.
2. The suffixes of those remaining runs are ordered by deep-shallow sorting. Equal
   neighbours in suffix order that start in a smaller document mark the bytes to remove.

The result is exact for every string; no group of documents is held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.llm.hashing import _BASE_INVERSE, BYTE_CODES, mix, powers, span_hashes, text_slices
from linkwatch.llm.suffix_sort import sort_suffixes
from linkwatch.runtime import stored

ANCHOR = 16
BUCKET_BYTES = 16_000_000
# Text cut out at once, and strings sorted at once; both bound the memory of a task.
CUT_BYTES = 1_000_000
SORT_STRINGS = 250_000
RUNS = "bucket int, s binary, k1 binary, k2 binary, doc binary, run binary"
_SHIFT = np.int64(256)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have * 2 <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[: len(x) - (width - have)], x[width - have :]) if width > have else x


def anchored_runs(raw: np.ndarray, offs: np.ndarray, length: int):
    """Runs of neighbouring strings with one anchor: first string, number of strings, anchor's position, anchor's hash."""
    if len(raw) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[raw] * powers(len(raw)), out=total[1:])
    grams = mix((total[ANCHOR:] - total[:-ANCHOR]) * powers(len(raw) - ANCHOR + 1, _BASE_INVERSE))
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_sliding_min(ranked, length - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = np.zeros(len(anchor) + 1, dtype=np.int32)
    sizes = np.diff(offs)
    long_enough = sizes >= length
    np.add.at(valid, offs[:-1][long_enough], 1)
    np.add.at(valid, offs[1:][long_enough] - length + 1, -1)
    inside = np.flatnonzero(np.cumsum(valid[:-1]) > 0)
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    own = anchor[inside]
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (own[1:] != own[:-1]) | (inside[1:] != inside[:-1] + 1)
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(inside)))
    return inside[first], counts, own[first], grams[own[first]]


def _deal(length: int, buckets: int):
    side = (length - ANCHOR) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, raw, offs in text_slices(batch.column(1)):
                start, count, at, grams = anchored_runs(raw, offs, length)
                if not len(start):
                    continue
                of = np.searchsorted(offs, start, side="right") - 1
                s = span_hashes(raw, start, start + count + length - 1)
                # Any string around the anchor covers at least ``side`` more bytes on one of its sides.
                left = at - side >= offs[of]
                right = at + ANCHOR + side <= offs[of + 1]
                k1 = span_hashes(raw, np.where(left, at - side, at), at + ANCHOR).astype(np.uint32) | np.uint32(1)
                k2 = span_hashes(raw, at, np.where(right, at + ANCHOR + side, at)).astype(np.uint32) | np.uint32(1)
                k1[~left] = 0
                k2[~right] = 0
                doc = ids[row + of].astype(np.int64)
                packed = (start - offs[of]) * _SHIFT + count
                bucket = (grams % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                full = np.flatnonzero(np.diff(cuts))
                cut = lambda x: pa.array([x[order[cuts[b] : cuts[b + 1]]].tobytes() for b in full], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full.astype(np.int32)), cut(s), cut(k1), cut(k2), cut(doc), cut(packed)],
                    ["bucket", "s", "k1", "k2", "doc", "run"],
                )

    return run


def _by_document(doc: np.ndarray, values: np.ndarray, open_: np.ndarray) -> pa.Table:
    """Rows ``doc_id, runs, open_runs`` from parallel arrays."""
    order = np.lexsort((values, open_, doc))
    doc, values, open_ = doc[order], values[order], open_[order]
    ids, first = np.unique(doc, return_index=True)
    ends = np.append(first[1:], len(doc))
    split = first + np.add.reduceat(~open_, first) if len(ids) else first
    offsets = np.stack((first, split, ends), 1) if len(ids) else np.zeros((0, 3), np.int64)

    def lists(a: int, b: int) -> pa.Array:
        sizes = offsets[:, b] - offsets[:, a]
        keep = ~open_ if a == 0 else open_
        return pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(values[keep])
        )

    return pa.table({"doc_id": pa.array(ids, pa.int64()), "runs": lists(0, 1), "open_runs": lists(1, 2)})


def _classify(table: pa.Table) -> pa.Table:
    """Runs that an earlier document repeats as a whole, and those whose suffixes must be sorted."""
    take = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
    s, k1, k2 = take("s", np.uint64), take("k1", np.uint32), take("k2", np.uint32)
    doc, run = take("doc", np.int64), take("run", np.int64)
    order = np.lexsort((doc, s))
    s, k1, k2, doc, run = s[order], k1[order], k2[order], doc[order], run[order]
    new = np.ones(len(s), dtype=bool)
    new[1:] = s[1:] != s[:-1]
    cls = np.cumsum(new) - 1
    lowest = doc[new][cls]
    whole = doc > lowest
    kept = np.flatnonzero(~whole)
    open_ = np.zeros(len(s), dtype=bool)
    for key in (k1[kept], k2[kept]):
        by = np.lexsort((doc[kept], key))
        key, member = key[by], kept[by]
        head = np.ones(len(by), dtype=bool)
        head[1:] = key[1:] != key[:-1]
        group = np.cumsum(head) - 1
        first, last = np.flatnonzero(head), np.append(np.flatnonzero(head)[1:], len(by)) - 1
        several = (doc[member[first]] != doc[member[last]]) & (key[first] != 0)
        open_[member[several[group]]] = True
    keep = whole | open_
    return _by_document(doc[keep], run[keep], open_[keep])


def _cut_runs(length: int, buckets: int):
    """Text of the open runs with the bucket of their anchor."""

    def dealt(doc: list[int], begin: list[int], text: list[bytes]) -> pa.RecordBatch:
        raw = np.frombuffer(b"".join(text), dtype=np.uint8)
        offs = np.concatenate(([0], np.cumsum([len(t) for t in text])))
        _, _, _, grams = anchored_runs(raw, offs, length)
        where = (grams % np.uint64(buckets)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(where), pa.array(doc, pa.int64()), pa.array(begin, pa.int64()), pa.array(text, pa.binary())],
            ["bucket", "doc_id", "start", "piece"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, begin, text, size = [], [], [], 0
            for k in range(batch.num_rows):
                i, body, runs = (batch.column(c)[k].as_py() for c in range(3))
                body = (body or "").encode()
                for r in runs:
                    start, count = divmod(r, 256)
                    doc.append(i)
                    begin.append(start)
                    text.append(body[start : start + count + length - 1])
                    size += len(text[-1])
                    if size >= CUT_BYTES:
                        yield dealt(doc, begin, text)
                        doc, begin, text, size = [], [], [], 0
            if text:
                yield dealt(doc, begin, text)

    return run


def _string_parts(raw: np.ndarray, offs: np.ndarray, counts: np.ndarray, length: int, parts: int) -> np.ndarray:
    """Part of each string of the pieces, by its hash, so that equal strings share a part."""
    found = []
    ends = np.cumsum(counts)
    a = 0
    while a < len(counts):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + SORT_STRINGS)))
        first, last = offs[a], offs[b - 1] + counts[b - 1] + length - 1
        inner = np.arange(counts[a:b].sum()) - np.repeat(ends[a:b] - counts[a:b] - (ends[a] - counts[a]), counts[a:b])
        start = np.repeat(offs[a:b] - first, counts[a:b]) + inner
        found.append((span_hashes(raw[first:last], start, start + length) % np.uint64(parts)).astype(np.int32))
        a = b
    return np.concatenate(found)


def _sorted_repeats(length: int):
    """Strings of the open runs that also start in a smaller document, by suffix order.

    A passage that very many documents share brings all its strings to one bucket; they are
    sorted part by part, so that memory does not grow with their number.
    """

    def run(table: pa.Table) -> pa.Table:
        pieces = table.column("piece").to_pylist()
        raw = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sizes = np.array([len(p) for p in pieces])
        del pieces
        offs = np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        before = np.cumsum(counts) - counts
        docs, starts = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
        parts = int(counts.sum()) // SORT_STRINGS + 1
        part = _string_parts(raw, offs, counts, length, parts) if parts > 1 else np.zeros(int(counts.sum()), np.int32)
        found = []
        for p in range(parts):
            strings = np.flatnonzero(part == p)
            if not len(strings):
                continue
            of = np.searchsorted(before, strings, side="right") - 1
            inner = strings - before[of]
            order, group = sort_suffixes(raw, offs[of] + inner, length)
            doc = docs[of[order]]
            first = np.flatnonzero(np.diff(group, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(doc))))
            hit = doc > lowest
            start = (starts[of] + inner)[order][hit]
            found.append(_by_document(doc[hit], start * _SHIFT + 1, np.zeros(int(hit.sum()), dtype=bool)))
        return pa.concat_tables(found)

    return run


def _covered(runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal covered spans (start, end) of a document's repeated runs."""
    runs = np.sort(runs)
    start, end = runs // 256, runs // 256 + runs % 256 + length - 1
    end = np.maximum.accumulate(end)
    new = np.ones(len(start), dtype=bool)
    new[1:] = start[1:] > end[:-1]
    first = np.flatnonzero(new)
    return start[first], end[np.append(first[1:], len(start)) - 1]


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, runs``: packed runs of each document that earlier documents repeat.

    A run is ``start * 256 + count``: ``count`` strings of ``length`` bytes that start
    at byte ``start`` and after it. Documents without repeats have no row.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 12
    found = stored(
        docs.mapInArrow(_deal(length, buckets), RUNS)
        .groupBy("bucket")
        .applyInArrow(_classify, "doc_id long, runs array<long>, open_runs array<long>"),
        "runs",
    )
    wanted = found.where(F.size("open_runs") > 0).groupBy("doc_id").agg(
        F.flatten(F.collect_list("open_runs")).alias("open_runs")
    )
    edges = (
        docs.join(wanted, "doc_id").select("doc_id", "text", "open_runs")
        .mapInArrow(_cut_runs(length, 8 * buckets), "bucket int, doc_id long, start long, piece binary")
        .groupBy("bucket")
        .applyInArrow(_sorted_repeats(length), "doc_id long, runs array<long>, open_runs array<long>")
    )
    return found.union(edges).where(F.size("runs") > 0).groupBy("doc_id").agg(
        F.flatten(F.collect_list("runs")).alias("runs")
    )


def _apply(length: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = batch.column(2), batch.column(1)
            rows = []
            for k in range(batch.num_rows):
                body = (texts[k].as_py() or "").encode()
                removed = spans = 0
                if runs[k].is_valid and len(runs[k]):
                    start, end = _covered(runs[k].values.to_numpy(), length)
                    removed, spans = int((end - start).sum()), len(start)
                    cuts = [0, *np.stack((start, end), 1).ravel().tolist(), len(body)]
                    kept = b"".join(body[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                else:
                    kept = body
                rows.append((len(body), removed, spans, kept.decode(errors="ignore") if with_text else hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3)), pa.array([r[3] for r in rows], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def remove_repeats(docs: DataFrame, length: int = 50, with_text: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` per document.

    Every byte covered by a ``length``-byte string that also starts in a document with a
    smaller ``doc_id`` goes. Strings are judged on the input; repeats within one document
    and texts shorter than ``length`` stay. ``kept`` is the remaining text (characters
    that a cut leaves incomplete are left out) or, without ``with_text``, the lowercase
    SHA-256 of the remaining bytes. A null text counts as empty; other columns are ignored.
    """
    spans = repeated_spans(docs, length)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _apply(length, with_text), "doc_id long, n_bytes long, n_removed long, n_spans long, kept string"
    )


def _cut_rows(length: int, text_column: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, runs = batch.columns
            texts, removed = columns[text_column].to_pylist(), [0] * batch.num_rows
            for k in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)).tolist():
                body = (texts[k] or "").encode()
                start, end = _covered(runs[k].values.to_numpy(), length)
                cuts = [0, *np.stack((start, end), 1).ravel().tolist(), len(body)]
                texts[k] = b"".join(body[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode(errors="ignore")
                removed[k] = int((end - start).sum())
            columns[text_column] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*batch.schema.names[:-1], "n_removed"])

    return run


def cut_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with all its columns, repeats cut out of ``text`` as in :func:`remove_repeats`, and ``n_removed`` bytes.

    Only the places to cut travel to the documents, which are read once more for it.
    """
    columns = [c for c in docs.columns if c != "n_removed"]
    spans = repeated_spans(docs, length).select(F.col("doc_id").alias("_of"), "runs")
    joined = docs.join(spans, F.col("doc_id") == F.col("_of"), "left").select(*columns, "runs")
    schema = docs.select(*columns, F.lit(0).cast("long").alias("n_removed")).schema
    return joined.mapInArrow(_cut_rows(length, columns.index("text")), schema)
