"""Sampled subword segmentations of whole texts with a SentencePiece vocabulary.

All segmentations of a text form a lattice. Giving each one its log-probability plus
Gumbel noise and taking the k largest draws k *distinct* segmentations without
replacement. The largest values are found without listing the lattice: a search keeps,
for every step of the segmentations found so far, the perturbed maximum of everything
that branches off there, and expands the best of them next (A* with exact bounds).

Two facts keep this fast. A text can be cut wherever no piece spans two neighbouring
bytes, so lattices are built once for each distinct span of a slice; and the noise comes
from a hash of the row's key and the position, so a row gets the same result in any
partition and on any retry.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.llm.hashing import BASE, BYTE_CODES, mix, powers, span_hashes, text_slices

SPACE = "▁"
NOISE_RANGE = 42.0


@dataclass
class Vocabulary:
    """Pieces of a SentencePiece model as lookup tables; a leading-space mark is a plain space byte."""

    prefixes: np.ndarray  # sorted hashes of all prefixes of pieces
    piece: np.ndarray  # id of the piece that a prefix is, or -1
    weight: np.ndarray  # log-weight per id
    byte_ids: np.ndarray  # id of each byte's own piece
    joined: np.ndarray  # [a, b]: some piece holds byte b after byte a
    text: list[bytes]  # bytes of each id
    longest: int
    pairs: np.ndarray  # [a, b]: place in ``prefixes`` of the two bytes, or -1


def load_vocabulary(model_file: str | None = None, flatness: float = 1.0) -> Vocabulary:
    """Read a model with byte pieces; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.

    A piece weighs 1 / (2 + its merge rank), to the power ``flatness``.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    n = model.get_piece_size()
    text, weight, byte_ids = [b""] * n, np.zeros(n), np.zeros(256, dtype=np.int64)
    joined, found, longest = np.zeros((256, 256), dtype=bool), {}, 0
    factors = [int(x) for x in powers(512)]
    codes = [int(x) for x in BYTE_CODES]
    for i in range(n):
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            continue
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            text[i], byte_ids[value], weight[i] = bytes([value]), i, -flatness * np.log(n)
            continue
        body = model.id_to_piece(i).replace(SPACE, " ").encode()
        text[i], weight[i] = body, -flatness * np.log(2 - model.get_score(i))
        longest = max(longest, len(body))
        h = 0
        for k, b in enumerate(body):
            h = (h + codes[b] * factors[k]) % 2**64
            found.setdefault(h, -1)
            if k:
                joined[body[k - 1], b] = True
        found[h] = i
    keys = np.array(sorted(found), dtype=np.uint64)
    two = (BYTE_CODES[:, None] + BYTE_CODES[None, :] * np.uint64(factors[1])).ravel()
    slot = np.minimum(np.searchsorted(keys, two), len(keys) - 1)
    pairs = np.where(keys[slot] == two, slot, -1).reshape(256, 256)
    return Vocabulary(keys, np.array([found[int(k)] for k in keys]), weight, byte_ids, joined, text, longest, pairs)


def _uniform(keys: np.ndarray, places: np.ndarray, draw: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on row key, place and draw only."""
    with np.errstate(over="ignore"):
        salt = np.uint64((draw + 1) * 0x9E3779B97F4A7C15 % 2**64)
        h = mix(keys + places.astype(np.uint64) * np.uint64(BASE) + salt)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def _uniform_one(key: int, place: int, draw: int) -> float:
    return float(_uniform(np.array([key], dtype=np.uint64), np.array([place]), draw)[0])


class Lattices:
    """Lattices of distinct spans, as edges sorted by their start, with normalised edge probabilities."""

    def __init__(self, raw: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> None:
        """``ends`` holds, for each byte of ``raw``, the end of its span."""
        v = vocabulary
        leads = np.flatnonzero((raw & 0xC0) != 0x80)
        width = np.diff(np.append(leads, len(raw)))
        known = np.zeros(len(raw), dtype=bool)
        char_end = np.zeros(len(raw), dtype=np.int64)
        char_end[leads] = np.minimum(leads + width, ends[leads])
        at, h = leads, np.zeros(len(leads), dtype=np.uint64)
        factors = powers(v.longest)
        starts, stops, ids = [], [], []
        for k in range(v.longest):
            fits = at + k < ends[at]
            at, h = at[fits], h[fits]
            if not len(at):
                break
            h = h + BYTE_CODES[raw[at + k]] * factors[k]
            if k == 1:
                slot = v.pairs[raw[at], raw[at + 1]]
                hit = slot >= 0
            else:
                slot = np.minimum(np.searchsorted(v.prefixes, h), len(v.prefixes) - 1)
                hit = v.prefixes[slot] == h
            at, h, slot = at[hit], h[hit], slot[hit]
            piece = v.piece[slot]
            whole = piece >= 0
            starts.append(at[whole])
            stops.append(at[whole] + k + 1)
            ids.append(piece[whole])
            known[at[whole][char_end[at[whole]] == at[whole] + k + 1]] = True
        # A character that is no piece of its own is spelt in bytes.
        spelt = np.flatnonzero(np.repeat(~known[leads], width)) + (leads[0] if len(leads) else 0)
        starts = np.concatenate([*starts, spelt]).astype(np.int64)
        stops = np.concatenate([*stops, spelt + 1]).astype(np.int64)
        ids = np.concatenate([*ids, v.byte_ids[raw[spelt]]]).astype(np.int64)
        order = np.argsort((ends[starts] - starts << 32) + starts, kind="stable")
        starts, stops, ids = starts[order], stops[order], ids[order]
        # Total weight of all segmentations from a byte to its span's end, nearest to the end first.
        total = np.full(len(raw) + 1, -np.inf)
        last = stops == ends[starts]
        weight = v.weight[ids]
        score = np.zeros(len(ids))
        far = ends[starts] - starts
        levels = np.append(np.flatnonzero(np.diff(far, prepend=-1)), len(far))
        for a, b in zip(levels[:-1], levels[1:]):
            score[a:b] = weight[a:b] + np.where(last[a:b], 0.0, total[stops[a:b]])
            node = np.flatnonzero(np.diff(starts[a:b], prepend=-1))
            top = np.maximum.reduceat(score[a:b], node)
            spread = np.exp(score[a:b] - np.repeat(top, np.diff(np.append(node, b - a))))
            total[starts[a:b][node]] = top + np.log(np.add.reduceat(spread, node))
        log_p = score - total[starts]
        # By start, the likeliest edge first: a draw then seldom looks past it.
        order = np.argsort(starts - np.maximum(np.exp(log_p) - 1e-9, 0.0))
        self.start, self.stop, self.id, self.last = starts[order], stops[order], ids[order], last[order]
        self.log_p = log_p[order]
        node = np.flatnonzero(np.diff(self.start, prepend=-1))
        size = np.diff(np.append(node, len(self.start)))
        self.first = np.zeros(len(raw) + 1, dtype=np.int64)
        self.first[self.start[node]] = node
        self.size = np.zeros(len(raw) + 1, dtype=np.int64)
        self.size[self.start[node]] = size
        p = np.exp(self.log_p)
        running = np.cumsum(p)
        self.cumulative = running - np.repeat(running[node] - p[node], size) if len(node) else running
        if len(node):
            self.cumulative[node + size - 1] = 1.0

    def choose(self, at: np.ndarray, u: np.ndarray) -> np.ndarray:
        """An edge out of each byte, drawn by its probability."""
        edge = self.first[at]
        ahead = np.flatnonzero(u > self.cumulative[edge])
        while len(ahead):
            edge[ahead] += 1
            ahead = ahead[u[ahead] > self.cumulative[edge[ahead]]]
        return edge


@dataclass
class Path:
    """A found segmentation and the steps at which others can still branch off."""

    edge: np.ndarray
    log_p: float
    steps: np.ndarray
    values: np.ndarray
    before: np.ndarray
    best: float
    last_step: int = 0
    taken: dict = field(default_factory=dict)


class Sampler:
    """Distinct sampled segmentations for the texts of one slice."""

    def __init__(self, raw: np.ndarray, offs: np.ndarray, keys: np.ndarray, vocabulary: Vocabulary) -> None:
        cut = np.ones(len(raw) + 1, dtype=bool)
        cut[1:-1] = ~vocabulary.joined[raw[:-1], raw[1:]] & ((raw[1:] & 0xC0) != 0x80)  # never inside a character
        cut[offs] = True
        edges = np.flatnonzero(cut)
        self.begin, end = edges[:-1], edges[1:]
        self.offs = offs
        self.row_keys = mix(keys.astype(np.int64).view(np.uint64))
        self.row = np.searchsorted(offs, self.begin, side="right") - 1
        _, first, inverse = np.unique(span_hashes(raw, self.begin, end), return_index=True, return_inverse=True)
        size = (end - self.begin)[first]
        into = np.cumsum(size) - size
        inner = np.arange(int(size.sum())) - np.repeat(into, size)
        self.lattices = Lattices(raw[np.repeat(self.begin[first], size) + inner], np.repeat(into + size, size), vocabulary)
        self.entry = into[inverse]

    def draw(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """One segmentation of every text: byte positions and edges of its pieces, in order."""
        lattices, chosen = self.lattices, np.full(int(self.offs[-1]) + 1, -1, dtype=np.int64)
        at, place, key = self.entry, self.begin - self.offs[self.row], self.row_keys[self.row]
        base = self.offs[self.row]
        while len(at):
            edge = lattices.choose(at, _uniform(key, place, number))
            chosen[base + place] = edge
            go = ~lattices.last[edge]
            edge = edge[go]
            place = place[go] + lattices.stop[edge] - lattices.start[edge]
            at, key, base = lattices.stop[edge], key[go], base[go]
        where = np.flatnonzero(chosen >= 0)
        return where, chosen[where]

    def segmentations(self, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
        """Up to ``k`` segmentations per text: piece ids, log-probability, log of the inclusion probability."""
        rows = np.arange(len(self.offs) - 1)
        where, edge = self.draw(0)
        cuts = np.searchsorted(where, self.offs)
        # Perturbed log-probability of the best segmentation of all: a plain Gumbel value.
        bound = -np.log(-np.log(_uniform(self.row_keys, np.full(len(rows), 2**40), 0)))
        first = [edge[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        paths = [[p] for p in self._frontiers(rows, first, np.zeros(len(rows), np.int64), bound, 1)]
        going = [r for r in range(len(rows)) if len(first[r])]
        for number in range(1, k):
            where, edge = self.draw(number)
            cuts = np.searchsorted(where, self.offs)
            branched, free, still = [], [], []
            for r in going:
                source = max(paths[r], key=lambda p: p.best)
                bound[r] = source.best
                if source.best == -np.inf:
                    continue
                head, place = self._branch(r, source, number)
                tail = cuts[r] + int(np.searchsorted(where[cuts[r] : cuts[r + 1]], place + self.offs[r]))
                branched.append(np.concatenate((head, edge[tail : cuts[r + 1]])))
                free.append(source.last_step + 1)
                still.append(r)
            going = still
            index = np.array(going, dtype=np.int64)
            for r, path in zip(going, self._frontiers(index, branched, np.array(free, np.int64), bound[index], number + 1)):
                paths[r].append(path)
        out = []
        for r in rows:
            # The first value left out is the threshold of the inclusion probabilities.
            limit = max(p.best for p in paths[r])
            found = []
            for p in paths[r]:
                x = p.log_p - limit
                inclusion = 0.0 if x > 5 else x if x < -30 else math.log(-math.expm1(-math.exp(x)))
                found.append((self.lattices.id[p.edge], p.log_p, inclusion))
            out.append(found)
        return out

    def _branch(self, row: int, source: Path, number: int) -> tuple[np.ndarray, int]:
        """Leave ``source`` at its best open step; the edges up to the end of that span, and the byte after it."""
        lattices, key = self.lattices, int(self.row_keys[row])
        slot = int(np.argmax(source.values))
        step = source.last_step = int(source.steps[slot])
        old = int(source.edge[step])
        node = int(lattices.start[old])
        taken = source.taken.setdefault(step, [old])
        edges = source.edge[:step]
        place = int((lattices.stop[edges] - lattices.start[edges]).sum())
        at, without, more = node, taken, []
        while True:
            begin = int(lattices.first[at])
            p = np.exp(lattices.log_p[begin : begin + int(lattices.size[at])]).tolist()
            for e in without:
                p[e - begin] = 0.0
            u = _uniform_one(key, place, number + 1000) * sum(p)
            pick = max(i for i, x in enumerate(p) if x > 0)
            for i, x in enumerate(p):
                u -= x
                if u <= 0 and x > 0:
                    pick = i
                    break
            if at == node and not more:
                left = sum(x for i, x in enumerate(p) if i != pick)
                without = []
            more.append(begin + pick)
            place += int(lattices.stop[more[-1]]) - at
            if lattices.last[more[-1]]:
                break
            at = int(lattices.stop[more[-1]])
        taken.append(more[0])
        # What else branches off at this step stays open, below the value just used.
        bound = source.best
        value = -math.inf
        if left > 0:
            noise = math.log(-math.log(_uniform_one(key, step, 2000 + number)))
            value = -float(np.logaddexp(-bound, noise - float(source.before[slot]) - math.log(left)))
        source.values[slot] = value
        source.best = float(source.values.max())
        return np.concatenate((edges, more)).astype(np.int64), place

    def _frontiers(self, rows: np.ndarray, edges: list[np.ndarray], free: np.ndarray, bound: np.ndarray, number: int) -> list[Path]:
        """The perturbed maximum of what branches off each text's segmentation, at each step from ``free`` on."""
        if not edges:
            return []
        lattices = self.lattices
        sizes = np.array([len(e) for e in edges])
        begin = np.cumsum(sizes) - sizes
        flat = np.concatenate(edges)
        of = np.repeat(np.arange(len(edges)), sizes)
        log_p = np.minimum(lattices.log_p[flat], 0.0)
        running = np.concatenate(([0.0], np.cumsum(log_p)))
        before = running[:-1] - running[begin][of]
        total = running[begin + sizes] - running[begin]
        step = np.arange(len(flat)) - begin[of]
        open_ = np.flatnonzero((lattices.size[lattices.start[flat]] > 1) & (step >= free[of]))
        mass = before[open_] + np.log(np.maximum(-np.expm1(log_p[open_]), 1e-300))
        # Noise of 53 bits lies within (-4, 38): steps further below the first cannot hold the maximum.
        group = of[open_]
        head = np.flatnonzero(np.diff(group, prepend=-1))
        top = np.full(len(edges), -np.inf)
        if len(head):
            top[group[head]] = np.maximum.reduceat(mass, head)
        near = mass >= top[group] - NOISE_RANGE
        open_, mass, group = open_[near], mass[near], group[near]
        noise = np.log(-np.log(_uniform(self.row_keys[rows][group], step[open_], 3000 + number)))
        values = -np.logaddexp(-bound[group], noise - mass)
        cuts = np.searchsorted(group, np.arange(len(edges) + 1))
        return [
            Path(e, float(t), step[open_[a:b]], values[a:b], before[open_[a:b]], float(values[a:b].max()) if b > a else -np.inf)
            for e, t, a, b in zip(edges, total, cuts[:-1], cuts[1:])
        ]


def sample_segmentations(
    docs: DataFrame, samples: int = 2, model_file: str | None = None, flatness: float = 1.0
) -> DataFrame:
    """``doc_id, sample, pieces, log_prob, log_inclusion``: up to ``samples`` distinct segmentations per text.

    They come in the order of their perturbed log-probability. ``log_inclusion`` is the
    log of the chance that a draw of this size holds the segmentation. A text with fewer
    segmentations gives all it has; a null or empty text gives one without pieces. Rows
    are seeded by ``doc_id``, which must be a number and not null; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file, flatness))  # fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, raw, offs in text_slices(batch.column(1)):
                filled = np.flatnonzero(np.diff(offs) > 0)
                raw = np.insert(raw, offs[:-1][filled], 0x20)
                offs = offs + np.concatenate(([0], np.cumsum(np.diff(offs) > 0)))
                keys = ids[row : row + len(offs) - 1]
                if not len(filled):
                    found = [[(np.zeros(0, np.int64), 0.0, 0.0)] for _ in keys]
                else:
                    found = Sampler(raw, offs, keys, vocabulary).segmentations(samples)
                flat = [(i, n, *s) for i, group in zip(keys, found) for n, s in enumerate(group)]
                sizes = np.concatenate(([0], np.cumsum([len(x[2]) for x in flat]))).astype(np.int32)
                pieces = np.concatenate([x[2] for x in flat]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([x[0] for x in flat], pa.int64()),
                        pa.array([x[1] for x in flat], pa.int32()),
                        pa.ListArray.from_arrays(pa.array(sizes), pa.array(pieces)),
                        pa.array([x[3] for x in flat], pa.float64()),
                        pa.array([x[4] for x in flat], pa.float64()),
                    ],
                    ["doc_id", "sample", "pieces", "log_prob", "log_inclusion"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, sample int, pieces array<int>, log_prob double, log_inclusion double"
    )


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``text``, restored from ``pieces``; it equals the encoded text byte for byte."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_file).text)  # fixed size

    def restore(pieces):
        import pandas as pd

        table = shared.value
        return pd.Series([None if x is None else b"".join([table[i] for i in x.tolist()])[1:].decode() for x in pieces])

    return encoded.withColumn("text", F.pandas_udf(restore, "string")("pieces"))
