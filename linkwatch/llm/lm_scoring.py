"""Masked pseudo-likelihood of documents under a small bidirectional network.

The network predicts each word from the words on both sides of it. A document's score is
the sum of these conditional log-probabilities. The frequent words of the corpus have a
number of their own, all others share hashed numbers; a number is a cell of a square grid,
predicted as row and then column, so that a prediction costs two small softmaxes. A word's
probability is that of its number times the word's share of the number's occurrences.
Shares of usual words are looked up where a text is scored, those of all others are joined.

Every partition trains on its own documents from a common start; the weights are then
averaged by the number of positions trained on. Vocabulary counts cover all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.llm.hashing import mix, span_hashes, text_slices, words
from linkwatch.runtime import stored

SIDE = 64
FREQUENT = 3072
EDGE = SIDE * SIDE  # stands before and after a text
REACH = 2
WIDTH, HIDDEN = 16, 32
BATCH = 2048
PIECE = 4096
SLOTS = 2**20  # a power of two, and at least the count of shared numbers
SAFE_EXPONENT = 80  # exp of more than this may leave the range of 32-bit numbers
ROWS = 1024  # words that pass the network at once
ONES = np.ones(ROWS, np.float32)
HALVES = np.repeat(np.eye(2, dtype=np.float32), SIDE, axis=0)  # sums grid rows and columns apart


def _start() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(7)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    return {
        "embed": (rng.standard_normal((EDGE + 1, WIDTH)) * 0.3).astype(np.float32),
        "inner": draw(2 * REACH * WIDTH, HIDDEN), "inner_bias": np.zeros(HIDDEN, np.float32),
        "row": draw(HIDDEN, SIDE), "row_bias": np.zeros(SIDE, np.float32),
        "given_row": np.zeros((SIDE, HIDDEN), np.float32),
        "column": draw(HIDDEN, SIDE), "column_bias": np.zeros((SIDE, SIDE), np.float32),
    }


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word hash occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, offs in text_slices(batch.column(0)):
                starts, ends, _ = words(raw, offs)
                found, n = np.unique(span_hashes(raw, starts, ends, lower=True), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_shares(counts: DataFrame, frequent: DataFrame) -> DataFrame:
    """``word, log_share``: log of each word's part of the occurrences of its shared number; ``frequent`` words have none."""
    cell = F.pmod("word", F.lit(EDGE - FREQUENT))  # a power of two, so the sign of the hash does not matter
    rare = counts.join(F.broadcast(frequent.select("word")), "word", "left_anti").withColumn("cell", cell)
    cells = rare.groupBy("cell").agg(F.sum("n").alias("cell_n"))
    return rare.join(F.broadcast(cells), "cell").select("word", F.log(F.col("n") / F.col("cell_n")).alias("log_share"))


class UsualShares:
    """The ``log_share`` of the most frequent word of each of ``SLOTS`` ranges of hashes, to be looked up within a task.

    Its size is fixed. Words that it does not hold are joined to the table of all shares.
    """

    def __init__(self, shares: DataFrame) -> None:
        # Words of one slot also share their number, so the highest share is that of the most frequent word.
        found = shares.groupBy(F.pmod("word", F.lit(SLOTS)).alias("slot")).agg(
            F.max_by("word", "log_share").alias("word"), F.max("log_share").alias("log_share")
        ).toArrow()
        slot = found["slot"].to_numpy()
        self.word = np.arange(SLOTS, dtype=np.uint64) ^ np.uint64(1)  # no word of an empty slot equals this
        self.log_share = np.zeros(SLOTS)
        self.word[slot] = found["word"].to_numpy().view(np.uint64)
        self.log_share[slot] = found["log_share"].to_numpy()

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is held, and the shares of those that are."""
        slot = (hashes & np.uint64(len(self.word) - 1)).astype(np.int64)
        held = self.word[slot] == hashes
        return held, self.log_share[slot[held]]


class Vocabulary:
    """Numbers of words: by rank for frequent ones, by hash for the rest."""

    def __init__(self, ranked: np.ndarray) -> None:
        order = np.argsort(ranked)
        self.known, self.rank = ranked[order], order

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        shared = FREQUENT + (hashes % np.uint64(EDGE - FREQUENT)).astype(np.int64)
        if not len(self.known):
            return shared
        slot = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[slot] == hashes, self.rank[slot], shared)


def _contexts(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Numbers of the ``REACH`` words on each side of every word; texts end at an edge."""
    padded = np.concatenate((np.full(REACH, EDGE), ids, np.full(REACH, EDGE)))
    of = np.concatenate((np.full(REACH, -1), rows, np.full(REACH, -1)))
    out = np.empty((len(ids), 2 * REACH), dtype=np.int64)
    for k, shift in enumerate([*range(-REACH, 0), *range(1, REACH + 1)]):
        part = slice(REACH + shift, REACH + shift + len(ids))
        out[:, k] = np.where(of[part] == rows, padded[part], EDGE)
    return out


class Network:
    """One pass through the network with fixed weights, for up to ``ROWS`` words at a time.

    The arrays are made once and written again for every pass, small enough to stay in a core's cache.
    """

    def __init__(self) -> None:
        room = lambda width: np.empty((ROWS, width), np.float32)
        self._seen, self._hidden, self._out, self._bias = room(2 * REACH * WIDTH), room(HIDDEN), room(2 * SIDE), room(2 * SIDE)

    def load(self, w: dict[str, np.ndarray]) -> None:
        """Use ``w``: weights of the grid rows and columns stand side by side, with their bias for each grid row."""
        self.w = w
        self.weights = np.concatenate((w["row"], w["column"]), 1)
        self.bias = np.concatenate((np.broadcast_to(w["row_bias"], (SIDE, SIDE)), w["column_bias"] + w["given_row"] @ w["column"]), 1)
        # Hidden values lie between -1 and 1, which bounds the results.
        self.safe = np.abs(self.weights).sum(0).max() + np.abs(self.bias).max() < SAFE_EXPONENT

    def run(self, context: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs, hidden values and unscaled log-probabilities of all grid rows, then of all columns in ``row``."""
        n = len(row)
        seen, hidden, out, bias = self._seen[:n], self._hidden[:n], self._out[:n], self._bias[:n]
        self.w["embed"].take(context, 0, out=seen.reshape(n, 2 * REACH, WIDTH), mode="clip")
        np.matmul(seen, self.w["inner"], out=hidden)
        hidden += self.w["inner_bias"]
        np.tanh(hidden, out=hidden)
        np.matmul(hidden, self.weights, out=out)
        out += self.bias.take(row, 0, out=bias, mode="clip")
        if not self.safe:
            halves = out.reshape(n, 2, SIDE)
            halves -= halves.max(2, keepdims=True)
        return seen, hidden, out


def log_probabilities(w: dict[str, np.ndarray], ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log-probability of each word, given the words around it."""
    out = np.empty(len(ids), dtype=np.float64)
    context, network = _contexts(ids, rows), Network()
    network.load(w)
    for a in range(0, len(ids), ROWS):
        row, column = np.divmod(ids[a : a + ROWS], SIDE)
        at = np.arange(len(row))
        *_, logits = network.run(context[a : a + ROWS], row)
        own = logits[at, row] + logits[at, SIDE + column]
        out[a : a + ROWS] = own - np.log(np.exp(logits, out=logits) @ HALVES).sum(1)
    return out


class Trainer:
    """Stochastic gradient steps with per-weight step sizes (Adagrad)."""

    def __init__(self, rate: float = 0.1) -> None:
        self.w, self.rate, self.network = _start(), rate, Network()
        self.past = {k: np.full(v.shape, 1e-3, np.float32) for k, v in self.w.items()}
        self.d_seen = np.empty((BATCH, 2 * REACH * WIDTH), np.float32)
        self.places = np.arange(self.w["embed"].size).reshape(-1, WIDTH)
        self.cells = np.empty((BATCH * 2 * REACH, WIDTH), np.int64)

    def _move(self, name: str, gradient: np.ndarray) -> None:
        self.past[name] += gradient**2
        gradient *= self.rate
        gradient /= np.sqrt(self.past[name])
        self.w[name] -= gradient

    def step(self, context: np.ndarray, ids: np.ndarray) -> None:
        w, network, n = self.w, self.network, len(ids)
        network.load(w)
        order = np.argsort(ids.astype(np.uint16), kind="stable")  # words of one grid row stand together
        context, (rows, columns) = context.take(order, 0), np.divmod(ids[order], SIDE)
        d_weights, d_bias = np.zeros((HIDDEN, 2 * SIDE), np.float32), np.zeros((SIDE, 2 * SIDE), np.float32)
        d_inner, d_inner_bias = np.zeros_like(w["inner"]), np.zeros_like(w["inner_bias"])
        for a in range(0, n, ROWS):
            row = rows[a : a + ROWS]
            at = np.arange(len(row))
            seen, hidden, d_out = network.run(context[a : a + ROWS], row)
            np.exp(d_out, out=d_out)
            d_out.reshape(-1, 2, SIDE)[:] *= (1 / (d_out @ HALVES))[:, :, None]
            d_out[at, row] -= 1
            d_out[at, SIDE + columns[a : a + ROWS]] -= 1
            d_hidden = d_out @ network.weights.T
            d_weights += (d_out.T @ hidden).T
            d_hidden *= 1 - hidden**2
            d_inner += seen.T @ d_hidden
            d_inner_bias += ONES[: len(row)] @ d_hidden
            np.matmul(d_hidden, w["inner"].T, out=self.d_seen[a : a + len(row)])
            starts = [0, *(np.flatnonzero(row[1:] != row[:-1]) + 1).tolist(), len(row)]
            for first, end in zip(starts, starts[1:]):
                d_bias[row[first]] += ONES[: end - first] @ d_out[first:end]
        cells = self.places.take(context.ravel(), 0, out=self.cells[: context.size], mode="clip")
        d_embed = np.bincount(cells.ravel(), self.d_seen[:n].ravel(), w["embed"].size).astype(np.float32)
        d_column_bias = d_bias[:, SIDE:] / n
        d_given_row = d_column_bias @ w["column"].T
        self._move("column", d_weights[:, SIDE:] / n + w["given_row"].T @ d_column_bias)
        self._move("column_bias", d_column_bias)
        self._move("given_row", d_given_row)
        self._move("row", d_weights[:, :SIDE] / n)
        self._move("row_bias", d_bias[:, :SIDE].sum(0) / n)
        self._move("inner", d_inner / n)
        self._move("inner_bias", d_inner_bias / n)
        self._move("embed", d_embed.reshape(-1, WIDTH) / n)


def _flat(w: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w[k].ravel() for k in sorted(w)])


def _unflat(flat: np.ndarray) -> dict[str, np.ndarray]:
    w, at = _start(), 0
    for k in sorted(w):
        w[k] = flat[at : at + w[k].size].reshape(w[k].shape).astype(np.float32)
        at += w[k].size
    return w


def train(docs: DataFrame, vocabulary: Vocabulary, every: int = 1) -> dict[str, np.ndarray]:
    """Weights trained on every ``every``-th word of all documents, averaged over partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, seen = Trainer(), 0
        rng = np.random.default_rng(11)
        for batch in batches:
            for _, raw, offs in text_slices(batch.column(0)):
                starts, ends, rows = words(raw, offs)
                ids = vocabulary.numbers(span_hashes(raw, starts, ends, lower=True))
                context = _contexts(ids, rows)
                chosen = rng.permutation(np.arange(seen % every, len(ids), every))
                for a in range(0, len(chosen), BATCH):
                    part = chosen[a : a + BATCH]
                    trainer.step(context[part], ids[part])
                seen += len(ids)
        if seen:
            flat = _flat(trainer.w)
            parts = [flat[a : a + PIECE] for a in range(0, len(flat), PIECE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(parts)), pa.int32()), pa.array([seen] * len(parts), pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["piece", "seen", "weights"],
            )

    def mean(table: pa.Table) -> pa.Table:
        share = np.array(table["seen"].to_pylist(), dtype=np.float64)
        total = np.zeros(len(table["weights"][0].as_py()) // 4)
        for s, x in zip(share / share.sum(), table["weights"]):
            total += s * np.frombuffer(x.as_py(), np.float32)
        return pa.table({"piece": table["piece"][:1], "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    rows = (
        docs.select(F.col("text").cast("string")).mapInArrow(run, "piece int, seen long, weights binary")
        .groupBy("piece").applyInArrow(mean, "piece int, weights binary").collect()  # the network has a fixed size
    )
    if not rows:
        return _start()
    return _unflat(np.concatenate([np.frombuffer(r["weights"], np.float32) for r in sorted(rows, key=lambda r: r["piece"])]))


def score_documents(docs: DataFrame, every: int = 1) -> DataFrame:
    """``doc_id, n_words, log_prob, mean_log_prob`` under a network trained on ``docs``.

    ``log_prob`` sums the natural log-probability of each word given its neighbours;
    ``mean_log_prob`` divides it by ``n_words`` and is null for a text without words, which
    scores 0. Null texts count as empty; columns besides ``doc_id`` and ``text`` are ignored.
    """
    word_counts = stored(count_words(docs), "word-counts")
    top = word_counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    vocabulary = Vocabulary(np.array([r["word"] for r in top], dtype=np.int64).view(np.uint64))
    shares = word_shares(word_counts, docs.sparkSession.createDataFrame(top, word_counts.schema))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, train(docs, vocabulary, every), UsualShares(shares)))  # fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, usual = shared.value
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, raw, offs in text_slices(batch.column(2)):
                starts, ends, rows = words(raw, offs)
                hashes, size = span_hashes(raw, starts, ends, lower=True), len(offs) - 1
                ids = known.numbers(hashes)
                sums = np.bincount(rows, log_probabilities(weights, ids, rows), size)
                rare = np.flatnonzero(ids >= FREQUENT)
                held, found = usual.find(hashes[rare])
                sums += np.bincount(rows[rare[held]], found, size)
                rare = rare[~held]
                key = keys[first : first + size]
                # A text's own line has no word to look up; a hash of its key spreads these lines over the join.
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate((key, key[rows[rare]]))),
                        pa.concat_arrays([batch.column(1).slice(first, size), pa.nulls(len(rare), pa.int64())]),
                        pa.array(np.concatenate((np.bincount(rows, minlength=size), np.zeros(len(rare), np.int64)))),
                        pa.array(np.concatenate((sums, np.zeros(len(rare))))),
                        pa.array(np.concatenate((mix(key.astype(np.uint64)), hashes[rare])).view(np.int64)),
                        pa.array(np.arange(size + len(rare)) >= size),
                    ],
                    ["key", "doc_id", "n_words", "log_prob", "word", "rare"],
                )

    lines = docs.select(F.monotonically_increasing_id().alias("key"), F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "key long, doc_id long, n_words long, log_prob double, word long, rare boolean"
    )
    total = F.sum(F.col("log_prob") + F.when(F.col("rare"), F.col("log_share")).otherwise(0.0))
    return lines.join(shares, "word", "left").groupBy("key").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_words").alias("n_words"), total.alias("log_prob")
    ).select("doc_id", "n_words", "log_prob", F.when(F.col("n_words") > 0, F.col("log_prob") / F.col("n_words")).alias("mean_log_prob"))
