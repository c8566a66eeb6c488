"""Packing of tokenised documents into sequences of a fixed capacity.

1. Every document is tokenised, closed by an end id and, only if it is longer than a
   sequence, cut into pieces. Each task numbers its pieces of every length.
2. The histogram of piece lengths, at most ``capacity`` numbers, gives the packing plan:
   patterns of up to three lengths with fitted repeat counts, and best fit for the rest.
3. Adding up the tasks' counts gives each piece its number among all pieces of its length,
   and the plan says which sequence and place belong to that number.

No group of documents is held together, however many share a length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwatch.llm.length_patterns import packing_plan
from linkwatch.llm.word_tokens import WordTokens
from linkwatch.runtime import stored


def _number_by_length(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Running number of each length, going on from the counts in ``seen``, which are updated."""
    order = np.argsort(lengths, kind="stable")
    kept = lengths[order]
    new = np.ones(len(kept), dtype=bool)
    new[1:] = kept[1:] != kept[:-1]
    first = np.flatnonzero(new)
    out = np.empty(len(lengths), dtype=np.int64)
    out[order] = np.arange(len(kept)) - first[np.cumsum(new) - 1] + seen[kept]
    seen += np.bincount(lengths, minlength=len(seen))
    return out


def _cut(tokenizer_file: str, capacity: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer_file)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            row = 0
            for body, offs in tokens.encode(batch.column(1)):
                n = len(offs) - 1
                ids = np.full(len(body) + n, end_id, dtype=np.uint32)
                inner = np.ones(len(ids), dtype=bool)
                inner[offs[1:] + np.arange(n)] = False
                ids[inner] = body
                size = np.diff(offs) + 1
                pieces = -(-size // capacity)
                of = np.repeat(np.arange(n), pieces)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(size[of] - piece * capacity, capacity)
                cuts = np.concatenate(([0], np.cumsum(length)))
                if with_ids:
                    content = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids.astype(np.int32)))
                else:
                    raw = memoryview(ids.astype("<u4").tobytes())
                    content = pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + of)), pa.array(piece.astype(np.int32)),
                        pa.array(piece * capacity), pa.array(length), content,
                        pa.array(np.full(len(of), task, dtype=np.int32)), pa.array(_number_by_length(length, seen)),
                    ],
                    ["doc_id", "piece", "start", "length", "content", "task", "nth"],
                )
                row += n

    return run


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """The plan as parallel arrays by length and number: key, first sequence and offset of each run of slots."""
    rows, sequence, used = [], 0, {}
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + n
            offset += length
        sequence += n
    length, first, sequences, offsets = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T
    return length, first, sequences, offsets


def _place(slots: tuple[np.ndarray, ...]):
    length, first, sequences, offsets = slots
    begin = np.searchsorted(length, np.arange(length.max(initial=0) + 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rank = (batch.column(k).to_numpy(zero_copy_only=False) for k in (3, 5))
            at = np.empty(len(sizes), dtype=np.int64)
            for size in np.unique(sizes):
                of = sizes == size
                a, b = begin[size], begin[size + 1]
                at[of] = a + np.searchsorted(first[a:b], rank[of], side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + rank - first[at]), pa.array(offsets[at])],
                ["doc_id", "piece", "start", "length", "content", "sequence_id", "offset"],
            )

    return run


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset``: where each piece of each document goes.

    ``start`` counts the document's ids before the piece, ``offset`` the ids before it in
    its sequence; pieces of a sequence follow each other without a gap. Without ``with_ids``
    the column ``ids_crc32`` (of the ids as little-endian 32-bit numbers) stands in for the ids.

    An empty or null text is a document of the end id alone. Repeated rows and rows without
    an id are packed like all others; other columns are ignored. ``tokenizer_file`` defaults
    to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``; every executor must have it.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind, name = ("array<int>", "ids") if with_ids else ("long", "ids_crc32")
    schema = f"doc_id long, piece int, start long, length long, content {kind}"
    pieces = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(_cut(path, capacity, end_id, with_ids), f"{schema}, task int, nth long"),
        "pieces",
    )
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(starts, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "content", (F.col("before") + F.col("nth")).alias("rank")
    )
    placed = ranked.mapInArrow(_place(_slots(packing_plan(histogram))), f"{schema}, sequence_id long, offset long")
    return placed.withColumnRenamed("content", name)
