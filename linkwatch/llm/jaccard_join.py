"""Exact near-duplicate join of documents by the Jaccard similarity of their word n-grams.

Jaccard distance is a metric, so documents can be joined region by region around
pivots. Nearly all documents lie at distance 1 from nearly all others, where a
region around an arbitrary pivot would take in everything; the regions are
therefore opened by shared n-grams, and pivots work inside them:

1. Documents with equal n-gram sets become one class.
2. Each class enters the region of every n-gram in its *prefix*: two sets at
   distance ``1 - t`` or less must share one of their first ``n - ceil(t*n) + 1``
   elements in any common order, so no link is lost. Ordering n-grams from rare to
   common takes apart families of texts that share a passage or an origin.
3. Each document is assigned to one pivot of its regions and compared with it. This
   brings most near copies into one component with one pair for each document,
   however large their group is. Those still outside try a few more pivots.
4. What is left are pairs within a region whose ends lie in different components. Set
   sizes, positions and the triangle inequality over the pivots settle most of them;
   the others are compared.

Every candidate pair is decided on the full sets. Nothing is capped or sampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwatch.llm.hashing import mix, shingle_sets
from linkwatch.operators.graph import component_labels
from linkwatch.runtime import checked_broadcast, discard, stored

FREQUENT = 12
PIVOTS = 8
FREQUENT_GRAMS = 500_000
PARTS = 4


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _needed(n: np.ndarray | int, percent: int):
    """Common elements that any partner at ``percent`` similarity shares with a set of ``n``."""
    return (percent * n + 99) // 100


def signature_table(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, s1, s2``: size and 128-bit signature of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums, xors = [], [], []
            for s in shingle_sets(batch.column(1), size):
                counts.append(len(s))
                sums.append(int(s.sum(dtype=np.uint64)))
                xors.append(int(np.bitwise_xor.reduce(mix(s))) if len(s) else 0)
            as_long = lambda x: pa.array(np.array(x, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), as_long(sums), as_long(xors)], ["doc_id", "n_shingles", "s1", "s2"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, s1 long, s2 long"
    )


def _frequent(docs: DataFrame, size: int) -> DataFrame:
    """``gram, members``: n-grams that more than ``FREQUENT`` documents hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_lists(list(shingle_sets(batch.column(0), size)))], ["grams"])

    grams = docs.select(F.col("text").cast("string")).mapInArrow(run, "grams array<long>").select(F.explode("grams").alias("gram"))
    return stored(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > FREQUENT), "frequent")


def _possible(percent: int):
    """Whether members ``a`` and ``b`` of a region can still reach the similarity, by set size and position."""
    need = F.ceil(F.lit(percent) * (F.col("a.n") + F.col("b.n")) / F.lit(100.0 + percent) - F.lit(1e-9))
    rest = F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos"))
    return rest >= need


def _pivot_pairs(regions: DataFrame, percent: int) -> DataFrame:
    """``x, y``: each document and the pivot ``y`` it is assigned to, the one with most members in its regions.

    A region's pivot is the member whose shared n-gram comes earliest, which lies nearest the
    middle. Documents of one family thus get the same pivot, and their distances to it can be compared.
    """
    firsts = regions.groupBy("gram").agg(F.min(F.struct("pos", "doc", "n")).alias("p"), F.count(F.lit(1)).alias("members"))
    firsts = firsts.select("gram", "p.*", "members")
    reach = firsts.groupBy("doc").agg(F.sum("members").alias("reach"))
    a, b = regions.alias("a"), firsts.drop("members").join(reach, "doc").alias("b")
    met = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.doc") != F.col("b.doc")) & _possible(percent))
    return met.groupBy(F.col("a.doc").alias("x")).agg(F.max(F.struct("b.reach", "b.doc"))["doc"].alias("y"))


def _open_pairs(regions: DataFrame, cells: DataFrame, percent: int, pivots: int | None = None) -> DataFrame:
    """``x, y``: all pairs within regions that may still join two components, or only those with a region's first ``pivots``.

    At least one end of such a pair lies outside the region's largest component, so the
    members of that one are never compared with each other. Two documents of one pivot
    whose distances ``gap`` to it differ by more than the join's radius cannot link.
    """
    parts = regions.groupBy("gram", "c").agg(F.count(F.lit(1)).alias("size"))
    largest = parts.groupBy("gram").agg(F.max(F.struct("size", "c"))["c"].alias("main"), F.count(F.lit(1)).alias("parts"))
    still = regions.join(largest.where("parts > 1").drop("parts"), "gram").join(cells, "doc", "left")
    once = (F.col("b.c") == F.col("b.main")) | (F.col("a.doc") < F.col("b.doc"))
    a, b = still.where("c != main").alias("a"), still.alias("b")
    if pivots is not None:
        place = F.row_number().over(Window.partitionBy("gram").orderBy("pos", "doc"))
        once, b = F.lit(True), still.withColumn("place", place).where(F.col("place") <= pivots).alias("b")
    apart = (F.col("a.pivot") == F.col("b.pivot")) & (F.abs(F.col("a.gap") - F.col("b.gap")) > 1 - percent / 100 + 1e-9)
    return a.join(
        b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.c") != F.col("b.c")) & once & _possible(percent) & ~F.coalesce(apart, F.lit(False))
    ).select(F.least("a.doc", "b.doc").alias("x"), F.greatest("a.doc", "b.doc").alias("y")).distinct()


def _of(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``doc_id`` is among the distinct ``ids``; a short list is broadcast, so texts and sets stay put."""
    return table.join(checked_broadcast(stored(ids, "ids")), "doc_id", "left_semi")


def _set_parts(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles`` and the whole set in ``PARTS`` columns, each with one range of hash values."""
    bounds = np.arange(1, PARTS, dtype=np.uint64) * np.uint64(2**64 // PARTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [np.split(s, np.searchsorted(s, bounds)) for s in shingle_sets(batch.column(1), size)]
            counts = pa.array([sum(map(len, parts)) for parts in cut], pa.int64())
            columns = [_lists([parts[k] for parts in cut]) for k in range(PARTS)]
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, *columns], names)

    names = ["doc_id", "n_shingles", *(f"part{k}" for k in range(PARTS))]
    schema = "doc_id long, n_shingles long, " + ", ".join(f"part{k} array<long>" for k in range(PARTS))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _measured(pairs: DataFrame, sets: DataFrame, percent: int = 0) -> DataFrame:
    """``x, y, common, joint``: sizes of intersection and union of each pair's full sets.

    One range of hash values is compared at a time, so only a part of the sets is
    ever shuffled. Pairs that can no longer reach ``percent`` similarity, even if all
    that remains of the smaller set is common, are left out.
    """
    zero = F.lit(0).cast("long")
    pairs = stored(pairs.select("x", "y", zero.alias("common"), zero.alias("seen_x"), zero.alias("seen_y")), "candidates")
    x = _of(sets, pairs.select(F.col("x").alias("doc_id")).distinct())
    y = _of(sets, pairs.select(F.col("y").alias("doc_id")).distinct())
    most = F.col("common") + F.least(F.col("nx") - F.col("seen_x"), F.col("ny") - F.col("seen_y"))
    for k in range(PARTS):
        gx = x.select(F.col("doc_id").alias("x"), F.col("n_shingles").alias("nx"), F.col(f"part{k}").alias("gx"))
        gy = y.select(F.col("doc_id").alias("y"), F.col("n_shingles").alias("ny"), F.col(f"part{k}").alias("gy"))
        compared = pairs.select("x", "y", "common", "seen_x", "seen_y").join(gx, "x").join(gy, "y").select(
            "x", "y", "nx", "ny",
            (F.col("common") + F.size(F.array_intersect("gx", "gy"))).alias("common"),
            (F.col("seen_x") + F.size("gx")).alias("seen_x"), (F.col("seen_y") + F.size("gy")).alias("seen_y"),
        )
        before, pairs = pairs, stored(compared.where(100 * most >= percent * (F.col("nx") + F.col("ny") - most)), "compared")
        discard(before)
    return pairs.select("x", "y", "common", (F.col("nx") + F.col("ny") - F.col("common")).alias("joint"))


def _linked(measured: DataFrame, percent: int) -> DataFrame:
    return measured.where(100 * F.col("common") >= percent * F.col("joint")).select("x", "y")


def _labels(links: DataFrame) -> DataFrame:
    """Component of every document with a link."""
    return stored(component_labels(links.select(F.col("x").alias("src"), F.col("y").alias("dst"))), "components")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer than ``size`` words is one n-gram of all of them; a null, empty or blank
    text has none and is linked with nothing. Two documents link when their sets'
    similarity is at least ``percent`` per cent; ``component_id`` is the smallest
    document id that can be reached over links.
    """
    docs = docs.select("doc_id", "text")
    table = stored(signature_table(docs, size), "signatures")
    classes = stored(
        table.where("n_shingles > 0").groupBy("s1", "s2", "n_shingles").agg(F.min("doc_id").alias("rep")), "classes"
    )
    first = _of(docs, classes.select(F.col("rep").alias("doc_id")))
    postings = _prefixes(first, _frequent(first, size), size, percent)
    regions = _shared(postings)
    sets = stored(_set_parts(_of(docs, regions.select(F.col("doc").alias("doc_id")).distinct()), size), "sets")
    labels = _joined(regions, sets, percent)
    for unused in (regions, sets):
        discard(unused)
    members = classes.join(labels, classes["rep"] == labels["vertex"], "left").select(
        "s1", "s2", "n_shingles", F.coalesce("component", "rep").alias("component_id")
    )
    return table.join(members, ["s1", "s2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _shared(postings: DataFrame) -> DataFrame:
    """Postings of n-grams that several documents hold."""
    postings = stored(postings, "postings")
    several = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("gram")
    regions = stored(postings.join(several, "gram").select("doc", "n", "pos", "gram"), "regions")
    discard(postings)
    return regions


def _prefixes(docs: DataFrame, frequent: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc, n, pos, gram``: the prefix of each document's set, with the n-grams ordered from rare to common.

    Any common order of n-grams keeps every link. This one puts the ``frequent`` ones last, by
    their ``members``. The list is bounded; an n-gram beyond it counts as rare, which costs time
    but no link.
    """
    listed = frequent.orderBy(F.desc("members"), "gram").limit(FREQUENT_GRAMS).toPandas().sort_values("gram")
    shared = docs.sparkSession.sparkContext.broadcast(
        (listed["gram"].to_numpy(dtype=np.int64), listed["members"].to_numpy(dtype=np.int64))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            doc, count, place, gram = [], [], [], []
            for i, s in zip(ids, shingle_sets(batch.column(1), size)):
                if not len(s):
                    continue
                k = len(s) - int(_needed(len(s), percent)) + 1
                s = s.view(np.int64)
                often = np.zeros(len(s), np.int64)
                if len(grams):
                    slot = np.minimum(np.searchsorted(grams, s), len(grams) - 1)
                    often = np.where(grams[slot] == s, counts[slot], 0)
                kept = s[np.argsort(often, kind="stable")[:k]]  # equally frequent ones stay in the order of their hashes
                doc.append(np.full(k, i))
                count.append(np.full(k, len(s)))
                place.append(np.arange(k))
                gram.append(kept)
            if doc:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).astype(np.int64)) for x in (doc, count, place, gram)], ["doc", "n", "pos", "gram"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc long, n long, pos long, gram long"
    )


def _joined(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Component labels of all links within regions: pivots first, then the pairs that may still join two components."""
    measured = stored(_measured(_pivot_pairs(regions, percent), sets), "distances")
    links = stored(_linked(measured, percent), "links")
    cells = measured.select(F.col("x").alias("doc"), F.col("y").alias("pivot"), (1 - F.col("common") / F.col("joint")).alias("gap"))
    for pivots in (PIVOTS, None):
        known = _labels(links).select(F.col("vertex").alias("doc"), "component")
        placed = regions.join(known, "doc", "left").withColumn("c", F.coalesce("component", "doc")).drop("component")
        found = _linked(_measured(_open_pairs(placed, cells, percent, pivots), sets, percent), percent)
        links = stored(links.union(found), "links")
    return _labels(links)
