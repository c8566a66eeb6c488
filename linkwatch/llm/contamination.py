"""Benchmark questions in documents, found even when numbers, names or units were changed.

Texts are reduced to templates: numbers, units after numbers and capitalised words inside
a sentence become typed placeholders, other words lose case and outer punctuation. Windows
of template words are joined by hash with those of the benchmark. Matches at one distance
between the places in document and item form a passage; in it the slot values must map
consistently, one value of the document for each value of the item, as they do in a copied
or re-parameterised question.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.llm.hashing import span_hashes, text_slices, window_hashes, words

# Units of measure and currency that are replaced when they follow a number.
UNITS = [
    "mm", "cm", "m", "km", "in", "ft", "yd", "mi", "g", "kg", "mg", "lb", "oz", "t", "l", "ml", "s", "min", "h",
    "metres", "meters", "miles", "feet", "inches", "kilometres", "kilometers", "grams", "kilograms", "pounds",
    "litres", "liters", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent", "degrees",
    "dollars", "cents", "euros", "usd", "eur", "gbp",
]
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
# Words in the bit filter that keeps windows without any benchmark match out of the join: 2 MB at any input size.
FILTER_WORDS = 2**18
# Items with fewer words than this are phrases that any text may hold.
PHRASE = 3


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(chars)] = True
    return out


DIGIT, UPPER = _table(b"0123456789"), _table(bytes(range(65, 91)))
LETTER = _table(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
OUTER = _table(b".,;:!?'\"()[]{}<>*#$%&|-_")
STOP = _table(b".!?:")


def _unit_hashes() -> np.ndarray:
    raw = np.frombuffer("".join(UNITS).encode(), dtype=np.uint8)
    ends = np.cumsum([len(u) for u in UNITS])
    return np.sort(span_hashes(raw, ends - [len(u) for u in UNITS], ends))


def template(raw: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template value, original value, slot mark and row of each word that holds more than punctuation."""
    starts, ends, rows = words(raw, offs)
    full_ends = ends.copy()
    for _ in range(4):
        more = (ends > starts) & OUTER[raw[np.maximum(ends - 1, 0)]]
        ends = ends - more
        more = (ends > starts) & OUTER[raw[np.minimum(starts, max(len(raw) - 1, 0))]]
        starts = starts + more
    solid = ends > starts
    starts, ends, full_ends, rows = starts[solid], ends[solid], full_ends[solid], rows[solid]
    own = span_hashes(raw, starts, ends, lower=True)
    if not len(own):
        return own, own, np.zeros(0, bool), rows
    seen = lambda kind: np.concatenate(([0], np.cumsum(kind[raw], dtype=np.int64)))
    digits, letters = seen(DIGIT), seen(LETTER)
    number = (digits[ends] > digits[starts]) & (letters[ends] == letters[starts])
    after = np.zeros(len(own), dtype=bool)
    after[1:] = number[:-1] & (rows[1:] == rows[:-1])
    unit = after & np.isin(own, _unit_hashes())
    # A sentence starts a text, and after a word that ends in a stop.
    inside = np.zeros(len(own), dtype=bool)
    inside[1:] = (rows[1:] == rows[:-1]) & ~STOP[raw[full_ends[:-1] - 1]]
    name = inside & UPPER[raw[starts]] & ~number & ~unit
    value = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, own)))
    return value, own, number | unit | name, rows


def _windows(sizes: list[int], literals: int, bits: np.ndarray | None):
    """Windows of ``sizes`` words, as they stand and as templates: ``id, place, width, exact, window, slots``.

    Templates need ``literals`` plain words. Without ``bits``, a text shorter than a window is one
    itself; with ``bits``, only windows in it are returned, and only texts under ``PHRASE`` words are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, raw, offs in text_slices(batch.column(1)):
                value, own, slot, rows = template(raw, offs)
                if not len(value):
                    continue
                counts = np.bincount(rows, minlength=len(offs) - 1)
                begin = np.cumsum(counts) - counts
                marks = np.concatenate(([0], np.cumsum(slot)))
                for size, exact in itertools.product(sizes, (False, True)):
                    hashes, of = window_hashes(own if exact else value, rows, len(offs) - 1, size)
                    if exact:
                        hashes = ~hashes  # never equal to a template's
                    # Whole windows come first and in order; shorter rows follow.
                    at = np.flatnonzero(rows[: max(len(rows) - size + 1, 0)] == rows[size - 1 :])
                    at = np.concatenate((at, begin[of[len(at) :]]))
                    width = np.minimum(counts[of], size)
                    slots = marks[at + width] - marks[at]
                    keep = np.full(len(at), True) if exact else width - slots >= np.minimum(literals, width)
                    if bits is not None:
                        keep &= (width == size) | ((width < PHRASE) & (size == sizes[0]))
                        word = (hashes >> np.uint64(6)) % np.uint64(FILTER_WORDS)
                        keep &= (bits[word.astype(np.int64)] >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)
                    keep = np.flatnonzero(keep)
                    if not len(keep):
                        continue
                    filled = [own[:0].view(np.int64) if exact else own[a : a + w][slot[a : a + w]].view(np.int64) for a, w in zip(at[keep], width[keep])]
                    offsets = np.concatenate(([0], np.cumsum([len(x) for x in filled]))).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[row + of[keep]], pa.int64()),
                            pa.array(at[keep] - begin[of[keep]], pa.int64()),
                            pa.array(width[keep], pa.int64()),
                            pa.array(np.full(len(keep), exact)),
                            pa.array(hashes[keep].view(np.int64)),
                            pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(filled))),
                        ],
                        ["id", "place", "width", "exact", "window", "slots"],
                    )

    return run


_SCHEMA = "id long, place long, width long, exact boolean, window long, slots array<long>"


def _bit_filter(windows: DataFrame) -> np.ndarray:
    """Bit set of window hashes, of fixed size; a fuller one only lets more windows into the join."""
    h = F.col("window")
    word = F.pmod(F.shiftrightunsigned(h, 6), F.lit(FILTER_WORDS))
    bit = F.expr("shiftleft(1L, cast(window & 63 as int))")
    bits = np.zeros(FILTER_WORDS, dtype=np.int64)
    for row in windows.groupBy(word.alias("w")).agg(F.bit_or(bit).alias("b")).toLocalIterator():
        bits[row["w"]] = row["b"]
    return bits.view(np.uint64)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, size: int = 8, literals: int = 5, min_share: float = 0.3, run_words: int = 13
) -> DataFrame:
    """One row per document and benchmark item it holds: ``doc_id, item_id, windows, share, consistent_slots``.

    ``windows`` counts the item's distinct windows found in the document, and ``share`` is their
    part of all the item's windows; both are taken for templates and for unchanged words, and the
    larger one is given. Templates need ``literals`` plain words and count only in passages with
    consistent slots. A pair is reported from a share of ``min_share``, or when the document holds
    ``run_words`` successive words of the item unchanged.

    An item of fewer than ``size`` words is one window of its own length. One or two words are no
    question but an ordinary phrase: such an item matches only a document with just these words.
    Null and empty texts match nothing; further columns are ignored, and repeated items give a row
    each per ``item_id``.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    known = items.mapInArrow(_windows([size], literals, None), _SCHEMA).select(
        F.col("id").alias("item_id"), F.col("place").alias("item_place"), "width", "exact", "window", F.col("slots").alias("item_slots")
    )
    bits = _bit_filter(known)
    short = known.where(F.col("width").between(PHRASE, size - 1)).select("width").distinct().collect()  # fewer than ``size`` rows
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _windows([size, *(r["width"] for r in short)], literals, bits), _SCHEMA
    ).select(F.col("id").alias("doc_id"), "place", "window", "slots")
    of_kind = lambda exact, name: F.when(F.col("exact") == exact, F.col(name))
    totals = known.groupBy("item_id").agg(
        F.count_distinct(of_kind(False, "window")).alias("all_templates"), F.count_distinct(of_kind(True, "window")).alias("all_exact")
    )
    passages = found.join(known, "window").groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.sort_array(F.collect_set(of_kind(False, "window"))).alias("templates"),
        F.sort_array(F.collect_set(of_kind(True, "window"))).alias("exact"),
        F.sort_array(F.collect_set(of_kind(True, "item_place"))).alias("places"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("slots"),
    )
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: s["item_slots"])))
    steps = run_words - size
    run = F.exists(F.transform("places", lambda p, i: F.get("places", i + steps) - p), lambda d: d.eqNullSafe(F.lit(steps)))
    distinct = lambda windows: F.size(F.array_distinct(F.flatten(F.collect_set(windows)))).cast("long")
    pairs = passages.groupBy("doc_id", "item_id").agg(
        distinct(F.when(consistent, F.col("templates"))).alias("templates"), distinct(F.col("exact")).alias("exact"),
        F.bool_or(run).alias("run"), F.bool_or(consistent).alias("consistent_slots"),
    )
    return (
        pairs.join(totals, "item_id")
        .withColumn("windows", F.greatest("templates", "exact"))
        .withColumn("share", F.greatest(F.try_divide("templates", "all_templates"), F.try_divide("exact", "all_exact")))
        .where((F.col("share") >= min_share) | F.col("run"))
        .select("doc_id", "item_id", "windows", "share", "consistent_slots")
    )
