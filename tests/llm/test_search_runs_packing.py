"""Ranked search, periodic runs and packing against brute-force versions, on small made-up documents with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkwatch.llm import lexical_search, packing, periodic_runs
from linkwatch.llm.length_patterns import packing_plan
from linkwatch.llm.queries import run_digests
from linkwatch.llm.word_tokens import WordTokens

SCHEMA = "doc_id long, text string, rank int, length long"


@pytest.fixture(scope="module")
def rows():
    """Skewed words, ties, repeated passages, nulls, blank and long texts; columns with clashing names."""
    rng = random.Random(11)
    vocabulary = [f"w{k}" for k in range(300)] + ["Été", "ß9", "日本", "it's", "a.b,"]
    text = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.02)), len(vocabulary) - 1)] for _ in range(n))
    texts = [text(rng.randint(1, 80)) for _ in range(150)] + [None, "", " \n", "...", "日本 " * 3000, "a b " * 4 + "c"]
    texts += ["x y z " * rng.randint(1, 9) + text(5) for _ in range(20)] + [texts[0]] * 5
    return [(i, t, 7, 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def test_ranking_equals_scoring_every_document(spark, docs, rows):
    items = [(1, "W1 w40 w200 unknown"), (1, "W1 w40 w200 unknown"), (2, "w0 w0 w1 w2 w3 w250"), (3, None), (4, "?!"), (5, "été 日本 w7")]
    held = {i: terms(t) for i, t, *_ in rows}
    n, total = sum(bool(t) for t in held.values()), sum(map(len, held.values()))
    df = Counter(t for own in held.values() for t in set(own))
    expected = set()
    for item, text in set(items):
        scores = []
        for i, own in held.items():
            tf, m = Counter(own), 75 + 25 * len(own) * n // total
            weigh = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weigh(t) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m)) for t in terms(text) if tf[t])
            if score > 0:
                scores.append((-score, i))
        expected |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:20])}
    got = lexical_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in got.collect()} == expected
    assert len(expected) > 50


def test_ranking_without_documents_or_items(spark, docs):
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def slow_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_runs_equal_brute_force(docs, rows):
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = slow_runs(words) if len(set(words)) > 1 else [(0, len(words), 1)] * (len(words) >= 6)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert sum(len(r.runs) for r in got.values()) > 10


def test_run_digest_names_the_most_repetitive_run(spark):
    text = "a b a b a b a b c d d d d d d d e f e f e f e f"
    row = run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 9, 7, 1, 7000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None) and row[1].runs_sha256 == row[1].collapsed_sha256


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_those_of_whole_texts(tokenizer_file, rows):
    tokens = WordTokens(tokenizer_file)
    odd = ["<|endoftext|>, <|ENDOFTEXT|> x.", "don't it’s é, É. 9, ½,½. 　a, ×, İ, é, ŉ.", "\x00a, ​."]
    texts = [t for _, t, *_ in rows] + odd
    got = [ids[a:b].tolist() for ids, offs in tokens.encode(pa.array(texts)) for a, b in zip(offs[:-1], offs[1:])]
    assert got == [e.ids for e in tokens.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_packing_round_trip(docs, rows, tokenizer_file):
    packed = packing.pack_documents(docs, tokenizer_file, capacity=64).collect()
    tokens, expected = WordTokens(tokenizer_file), {}
    for i, text, *_ in rows:
        expected[i] = tokens.tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    got, sequences = {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        own = got.setdefault(r.doc_id, [])
        assert r.start == len(own) == 64 * r.piece and r.length == len(r.ids)
        own += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == expected
    for places in sequences.values():
        ends = [0] + [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= 1.02 * -(-sum(map(len, expected.values())) // 64) + 1
    assert packing.pack_documents(docs.where(F.lit(False)), tokenizer_file).count() == 0


def test_plan_holds_every_length_once():
    rng = random.Random(2)
    for lengths in ([5] * 100, [33] * 9, [rng.randint(1, 64) for _ in range(5000)], [rng.randint(20, 45) for _ in range(999)], []):
        histogram = pa.array(range(65)).to_numpy() * 0
        for n in lengths:
            histogram[n] += 1
        plan = packing_plan(histogram)
        assert all(sum(kind) <= 64 for kind, _ in plan)
        assert Counter({n: k for n, k in Counter(lengths).items()}) == sum((Counter(list(kind) * n) for kind, n in plan), Counter())
