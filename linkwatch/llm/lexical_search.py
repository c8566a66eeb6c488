"""Ranked search by weighted terms, term at a time with a limited number of accumulators.

Documents are scored where they lie, one Arrow batch after another, for every query of a
block. A query's terms are taken rarest first. Documents get an accumulator when one of
these terms meets them, until the terms still to come, each at its highest value in the
batch, could not lift a new document to the k-th best score known. From then on only the
accumulators that exist are updated, so common terms never open millions of them. The scores of all
documents that can reach the result are exact.

Corpus statistics are counted in a pass before, over all documents.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwatch.llm.hashing import LOWER, span_hashes, text_slices, words

QUERY_BLOCK = 2_000
_NO_ID = np.iinfo(np.int64).max
# Terms consist of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = np.where(np.arange(256) < 128, 32, np.arange(256)).astype(np.uint8)
for _span in (range(48, 58), range(65, 91), range(97, 123)):
    _TERM_BYTES[list(_span)] = LOWER[list(_span)]


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Yield (first row, term hashes, their rows, number of rows) for runs of whole texts."""
    for row, raw, offs in text_slices(column):
        plain = _TERM_BYTES[raw]
        starts, ends, rows = words(plain, offs)
        yield row, span_hashes(plain, starts, ends), rows, len(offs) - 1


def _find(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted vocabulary, and their places there."""
    at = np.searchsorted(vocabulary, hashes)
    at[at == len(vocabulary)] = 0
    hit = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), dtype=bool)
    return hit, at[hit]


def _count(vocabulary: np.ndarray):
    """Documents per term of the vocabulary; -1 stands for documents with a term, -2 for all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n_docs, n_terms = np.zeros(len(vocabulary), dtype=np.int64), 0, 0
        for batch in batches:
            for _, hashes, rows, n in _terms(batch.column(0)):
                n_terms += len(hashes)
                n_docs += len(np.unique(rows))
                hit, at = _find(vocabulary, hashes)
                found += np.bincount(np.unique(at * n + rows[hit]) // n, minlength=len(vocabulary))
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(some, [-1, -2])), pa.array(np.append(found[some], [n_docs, n_terms]))], ["term", "n"]
        )

    return run


def _postings(column: pa.Array, vocabulary: np.ndarray, n_docs: int, n_terms: int):
    """Rows and term values by place in the vocabulary: cuts, rows, values."""
    keys, values, total = [], [], len(column)
    for first, hashes, rows, n in _terms(column):
        sizes = np.bincount(rows, minlength=n).astype(np.int64)
        hit, at = _find(vocabulary, hashes)
        key, tf = np.unique(at * total + rows[hit], return_counts=True)
        long = 75 + 25 * sizes * n_docs // n_terms if n_terms else sizes
        keys.append(key + first)
        values.append(1_000_000_000 * tf // (1000 * tf + 12 * long[key % total]))
    key, value = np.concatenate(keys or [np.zeros(0, np.int64)]), np.concatenate(values or [np.zeros(0, np.int64)])
    order = np.argsort(key, kind="stable")
    key, value = key[order], value[order]
    return np.searchsorted(key, np.arange(len(vocabulary) + 1) * total), key % max(total, 1), value


def accumulate(
    terms: list[tuple[int, int]], cuts: np.ndarray, rows: np.ndarray, values: np.ndarray, n_rows: int, k: int, floor: int
) -> np.ndarray:
    """Scores of a batch's rows for one query; exact for every row that can reach both ``floor`` and the k best.

    ``terms`` are places in the vocabulary with their weights, rarest first.
    """
    score = np.zeros(n_rows, dtype=np.int64)
    highest = [int(values[cuts[t] : cuts[t + 1]].max(initial=0)) * w for t, w in terms]
    to_come = sum(highest)
    creating = True
    for (t, weight), most in zip(terms, highest):
        if creating:
            if to_come < floor:
                creating = False
            elif n_rows > k and to_come < score.max():
                creating = to_come >= np.partition(score, n_rows - k)[n_rows - k]
        at, add = rows[cuts[t] : cuts[t + 1]], values[cuts[t] : cuts[t + 1]] * weight
        if not creating:
            old = score[at] > 0
            at, add = at[old], add[old]
        score[at] += add
        to_come -= most
    return score


def _search(vocabulary: np.ndarray, queries: list[list[tuple[int, int]]], n_docs: int, n_terms: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            cuts, rows, values = _postings(batch.column(1), vocabulary, n_docs, n_terms)
            for q, terms in enumerate(queries):
                scores, docs = best[q]
                floor = int(scores[-1]) if len(scores) == k else 1
                score = accumulate(terms, cuts, rows, values, len(ids), k, floor)
                at = np.flatnonzero(score >= floor)
                if len(at):
                    scores, docs = np.append(scores, score[at]), np.append(docs, ids[at])
                    order = np.lexsort((docs, -scores))[:k]
                    best[q] = scores[order], docs[order]
        sizes = [len(scores) for scores, _ in best]
        if sum(sizes):
            docs = np.concatenate([d for _, d in best])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)),
                    pa.array(docs, mask=docs == _NO_ID), pa.array(np.concatenate([s for s, _ in best])),
                ],
                ["query", "doc_id", "score"],
            )

    return run


def _weight(n_docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def _search_block(docs: DataFrame, items: list[tuple[int | None, str]], k: int) -> DataFrame:
    spark = docs.sparkSession
    found = [Counter(h.tolist()) for _, text in items for h in [np.concatenate([t[1] for t in _terms(pa.array([text]))])]]
    vocabulary = np.unique(np.array([t for terms in found for t in terms], dtype=np.uint64))
    counted = {
        r["term"]: r["n"]
        for r in docs.select("text").mapInArrow(_count(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    }
    n_docs, n_terms = counted.get(-1, 0), counted.get(-2, 0)
    place = {t: i for i, t in enumerate(vocabulary.tolist())}
    queries = []
    for terms in found:
        known = sorted((counted[place[t]], place[t], n) for t, n in terms.items() if place[t] in counted)
        queries.append([(at, n * _weight(n_docs, df)) for df, at, n in known])
    names = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(items)], "query int, item_id long")
    hits = docs.mapInArrow(_search(vocabulary, queries, n_docs, n_terms, k), "query int, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Every task returns up to k rows of a query; parts of them are ranked first, so no task ranks those of all tasks.
    part = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(32))).orderBy(*order)
    whole = Window.partitionBy("query").orderBy(*order)
    return (
        hits.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
        .withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k)
        .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
    )


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for the text of every item.

    A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower
    case. Its weight falls with the number of documents that hold it; its value in a document
    rises with its occurrences and falls with the document's length. Documents without any of
    the terms are no results; equal scores are ordered by ``doc_id``, a missing one last.

    Identical rows of ``items`` count once; different texts with one ``item_id`` are ranked
    each for itself. An item without terms, with a null text or without a match has no rows.
    Items are searched in blocks of ``QUERY_BLOCK``, each of which reads the documents twice.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    blocks, block = [], []
    for row in items.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == QUERY_BLOCK:
            blocks.append(_search_block(docs, block, k))
            block = []
    if block or not blocks:
        blocks.append(_search_block(docs, block, k))
    return functools.reduce(DataFrame.unionAll, blocks)
