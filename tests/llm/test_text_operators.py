"""Operators on whole texts against brute-force versions, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkwatch.llm import contamination, jaccard_join, lm_scoring, piece_sampling, quality, repeated_text
from linkwatch.llm.hashing import span_hashes

SCHEMA = "doc_id long, text string, lang string, n long, pos long"


def prose(rng: random.Random, n: int) -> str:
    """Made-up prose over a small vocabulary."""
    words = ["river", "stone", "the", "of", "under", "Maria", "light", "42", "walks", "old", "and", "blue"]
    return " ".join(rng.choice(words) + rng.choice(["", "", ",", "."]) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, empty and blank texts; columns with clashing names."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(20, 200)) for _ in range(30)]
    passage = prose(rng, 30)
    texts += [texts[0], texts[0], texts[3].upper(), None, "", "  \n\t", "one two three", "One TWO three", "ü▁ß  é\r\n\x0b🙂"]
    base = prose(rng, 120).split(" ")
    for k in range(70):  # a family of near copies that is larger than a small region
        changed = list(base)
        for _ in range(rng.randint(0, 6)):
            changed[rng.randrange(len(changed))] = f"edit{rng.randint(0, 9)}"
        texts.append(" ".join(changed))
    texts += [prose(rng, 15) + " " + passage + " " + prose(rng, 15) for _ in range(5)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[k], "en" if i % 3 else None, 1, 2) for i, k in enumerate(order)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def lowered(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = lowered(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root(i)) for i, s in sets.items()}


def test_members_of_one_component_are_not_compared_again(spark):
    """300 linked members and 3 others share two n-grams: only pairs with one of the others are left."""
    rows = [(doc, 100, 0, gram, 0 if doc < 300 else doc) for doc in range(303) for gram in (7, 8)]
    regions = spark.createDataFrame(rows, "doc long, n long, pos long, gram long, c long")
    # Document 302 is too far from the common pivot to link with members that lie close to it.
    cells = spark.createDataFrame([(d, 0, 0.7 if d == 302 else 0.1) for d in range(1, 303)], "doc long, pivot long, gap double")
    pairs = {(r.x, r.y) for r in jaccard_join._open_pairs(regions, cells, 80).collect()}
    assert pairs == {(x, y) for y in (300, 301) for x in range(y)} | {(0, 302)}


def test_removed_bytes_equal_brute_force(docs, rows):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        body = (text or "").encode()
        mark = bytearray(len(body))
        own = {body[k : k + 50] for k in range(len(body) - 49)}
        for k in range(len(body) - 49):
            if body[k : k + 50] in seen:
                mark[k : k + 50] = b"\1" * 50
        seen |= own
        kept = bytes(c for c, m in zip(body, mark) if not m)
        expected[i] = (len(body), sum(mark), len(re.findall(b"\x01+", bytes(mark))), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: tuple(r)[1:] for r in repeated_text.remove_repeats(docs, with_text=False).collect()}
    assert got == expected
    assert sum(e[1] for e in expected.values()) > 1000


def test_cut_texts_keep_their_columns(docs):
    whole = {r.doc_id: r for r in docs.collect()}
    expected = {r.doc_id: r for r in repeated_text.remove_repeats(docs).collect()}
    rows = repeated_text.cut_repeats(docs).collect()
    assert len(rows) == len(whole) and rows[0].__fields__ == [*docs.columns, "n_removed"]
    for r in rows:
        assert r.n_removed == expected[r.doc_id].n_removed and r[2:-1] == whole[r.doc_id][2:]
        assert r.text == (expected[r.doc_id].kept if r.n_removed else whole[r.doc_id].text)


def test_quality_counts_equal_brute_force(docs, rows):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_quality_rejects_unusual_characters(spark):
    rng = random.Random(1)
    usual = [(i, "the river and the stone of the valley is old, " * 1 + prose(rng, 80), "en") for i in range(20)]
    odd = [(99, " ".join(f"%$#{k}#$%|" for k in range(80)), None)]
    verdicts = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(usual + odd, "doc_id long, text string, lang string")).collect()}
    assert not verdicts.pop(99) and all(verdicts.values())


def test_junk_with_a_language_of_its_own_is_rejected(spark):
    """Texts of symbols under an invented language, with good labels for prose only; all texts are made up."""
    rng = random.Random(6)
    texts = [(i, "the river and the stone of the valley is old, " + prose(rng, 80), "en") for i in range(40)]
    junk = lambda k: " ".join(f"%$#{rng.randint(0, 99)}#$%|{k}" for _ in range(80))
    texts += [(100 + k, junk(k), "zz" if k < 15 else None) for k in range(20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(100, 0)], "doc_id long, quality int")
    rejected = {r.doc_id for r in quality.judge_quality(docs, labels).where("not kept").collect()}
    assert rejected >= {100 + k for k in range(20)} and len(rejected) <= 22
    alone = spark.createDataFrame([t for t in texts if t[0] < 101], docs.schema)
    assert {r.doc_id for r in quality.judge_quality(alone).where("not kept").collect()} == {100}


def test_quality_rejects_long_lists_by_labelled_texts(spark):
    """Menu entries without function words lie near usual text, but too far for their length; all texts are made up."""
    rng = random.Random(4)
    nouns = ["river", "stone", "valley", "light", "bridge", "garden", "window", "letter"]
    clean = lambda n: " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.12 else rng.choice(nouns) for _ in range(n))
    texts = [(i, clean(rng.randint(50, 900)), "en") for i in range(300)]
    texts += [(900 + i, " ".join(rng.choice(nouns) for _ in range(400)), None) for i in range(5)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(200)] + [(900, 0)], "doc_id long, quality int")
    rejected = {r.doc_id for r in quality.judge_quality(docs, labels).where("not kept").collect()}
    assert rejected >= {900, 901, 902, 903, 904} and len(rejected) <= 8
    assert quality.judge_quality(docs, labels.limit(0)).where("not kept").count() == 0


def test_distance_of_histograms(spark):
    row = spark.range(1).select(
        quality.js_distance(F.array(F.lit(1.0), F.lit(1.0)), F.array(F.lit(3.0), F.lit(3.0))).alias("same"),
        quality.js_distance(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(2.0))).alias("apart"),
    ).first()
    assert row.same == pytest.approx(0) and row.apart == pytest.approx(1)


def test_contamination_finds_changed_questions_only(spark):
    """Benchmark questions made up for this test."""
    item = "A train leaves the station with 120 passengers and travels 300 km while Anna waits for it at the bridge over the river"
    other = "Which of these metals melts first when all of them are heated slowly in an open oven on a cold winter morning"
    bench = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    changed = item.replace("120", "95").replace("300", "410").replace("Anna", "Peter")
    texts = [(1, "Intro words here. " + item + " And more text."), (2, changed), (3, "Nothing of the kind stands in this text at all."), (4, None), (5, "")]
    docs = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, item_id int")
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, bench).collect()}
    assert found == {(1, 1), (2, 1)}
    assert contamination.contaminated(docs.limit(0), bench).count() == 0
    assert contamination.contaminated(docs, bench.limit(0)).count() == 0


def test_contamination_judges_each_passage_by_itself(spark):
    """Questions made up for this test: one repeats its template, and one stands in a text twice with other numbers."""
    twice = "Tom has 3 red apples in a small bag. Ann has 5 red apples in a small bag"
    once = "A baker sells 12 loaves of bread every morning and bakes 7 more after lunch for the village"
    bench = spark.createDataFrame([(1, twice), (2, once)], "item_id long, text string")
    texts = [(1, "Solve this now. " + twice), (2, once + ". Then again: " + once.replace("12", "30").replace("7", "9")), (3, twice + ". " + once)]
    found = {(r.doc_id, r.item_id): r.share for r in contamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()}
    assert found == {(1, 1): 1, (2, 2): 1, (3, 1): 1, (3, 2): 1}


def test_contamination_finds_short_slot_heavy_and_partial_copies(spark):
    """Benchmark items made up for this test."""
    short = "What is the capital of Norway?"
    names = "Call Anna 12 Peter 15 Maria 18 Paul 21 Laura 24 Simon 27"
    long = " ".join(f"{a}{b}" for a in ["stone", "river", "cloud", "field", "mount", "grass"] for b in "abcdefghij")
    bench = spark.createDataFrame([(1, short), (2, names), (3, long), (4, "the")], "item_id long, text string")
    part = lambda n: "we read " + " ".join(long.split()[20 : 20 + n]) + " and went on"
    texts = [(1, f"Somebody asked me the other day {short} I did not know."), (2, f"it says {names} on the wall"), (3, part(13)), (4, part(12)), (5, "the")]
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()}
    assert found == {(1, 1), (2, 2), (3, 3), (5, 4)}


def test_segmentations_decode_to_the_text_and_differ(docs, rows):
    encoded = piece_sampling.sample_segmentations(docs, samples=3)
    found = {}
    for r in piece_sampling.decode_pieces(encoded).collect():
        found.setdefault(r.doc_id, []).append(r)
    for i, text, *_ in rows:
        assert all(r.text == (text or "") for r in found[i])
        assert len({tuple(r.pieces) for r in found[i]}) == len(found[i]) == (3 if text and len(text) > 4 else len(found[i]))
        assert all(r.log_inclusion <= 0 for r in found[i])
    again = {(r.doc_id, r.sample): r.pieces for r in piece_sampling.sample_segmentations(docs.repartition(7), samples=3).collect()}
    assert all(again[i, r.sample] == r.pieces for i, group in found.items() for r in group)


def test_first_segmentation_follows_the_distribution(spark):
    same = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("than").alias("text"))
    rows = piece_sampling.sample_segmentations(same, samples=1).groupBy("pieces").agg(F.count("*").alias("n"), F.first("log_prob").alias("p")).collect()
    for r in rows:
        assert abs(r.n / 4000 - math.exp(r.p)) < 0.04


def test_scores_prefer_text_in_order(spark):
    """The network learns a made-up language in which each word fixes the next."""
    rng = random.Random(2)
    chain = [f"w{i}" for i in range(12)]
    ordered = lambda: " ".join(chain[(s + k) % 12] for s in [rng.randrange(12)] for k in range(400))
    shuffled = " ".join(rng.choice(chain) for _ in range(400))
    texts = [(i, ordered()) for i in range(300)] + [(900, shuffled), (901, None), (902, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(2)
    got = {r.doc_id: r for r in lm_scoring.score_documents(docs, every=1).collect()}
    assert len(got) == len(texts)
    assert got[0].mean_log_prob > math.log(1 / 12) + 1 > got[900].mean_log_prob + 1
    assert got[901].log_prob == 0 and got[902].mean_log_prob is None


def test_training_uses_every_word(spark):
    docs = spark.createDataFrame([("a b c d e f g h i j k l",)], "text string").coalesce(1)
    vocabulary = lm_scoring.Vocabulary(np.zeros(0, np.uint64))
    usual, full = lm_scoring.train(docs, vocabulary), lm_scoring.train(docs, vocabulary, every=1)
    assert all(np.array_equal(usual[k], full[k]) for k in full)


def test_words_with_a_shared_number_have_their_own_probability(spark):
    """Two made-up rare words with one shared number differ by how often they occur."""
    filler = " ".join(f"w{i}" for i in range(lm_scoring.FREQUENT))
    names = [f"rare{i}" for i in range(200)]
    raw = np.frombuffer("".join(names).encode(), np.uint8)
    ends = np.cumsum([len(x) for x in names])
    cells = span_hashes(raw, ends - [len(x) for x in names], ends, lower=True) % np.uint64(lm_scoring.EDGE - lm_scoring.FREQUENT)
    a, b = next((i, j) for i in range(200) for j in range(i) if cells[i] == cells[j])
    texts = [(i, filler) for i in range(4)] + [(10, f"w1 w2 {names[a]} w3"), (11, f"w1 w2 {names[b]} w3"), (12, f"{names[a]} {names[a]}")]
    got = {r.doc_id: r.log_prob for r in lm_scoring.score_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got[10] - got[11] == pytest.approx(math.log(3), abs=1e-4)


def test_shares_are_found_by_lookup_and_by_join(spark, monkeypatch):
    """A text's score is the same whether its rare words fit the lookup or, with few slots, mostly need the join."""
    rng = random.Random(4)
    known = [f"w{i}" for i in range(lm_scoring.FREQUENT)]
    texts = [(i, " ".join(known)) for i in range(3)]
    texts += [(10 + i, " ".join(f"rare{int(rng.paretovariate(0.5)) % 5000}" for _ in range(200))) for i in range(20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    usual = {r.doc_id: r.log_prob for r in lm_scoring.score_documents(docs).collect()}
    counts = lm_scoring.count_words(docs)
    shares = lm_scoring.word_shares(counts, counts.orderBy(F.desc("n"), "word").limit(lm_scoring.FREQUENT))
    words = np.array([r.word for r in shares.collect()], np.int64).view(np.uint64)
    assert lm_scoring.UsualShares(shares).find(words)[0].mean() > 0.99
    monkeypatch.setattr(lm_scoring, "SLOTS", lm_scoring.EDGE - lm_scoring.FREQUENT)
    assert 0 < lm_scoring.UsualShares(shares).find(words)[0].mean() < 0.9
    joined = {r.doc_id: r.log_prob for r in lm_scoring.score_documents(docs).collect()}
    assert joined == pytest.approx(usual, rel=1e-9)


@pytest.mark.parametrize("scale", [1, 60])
def test_probabilities_of_all_numbers_sum_to_one(scale):
    """Also with weights whose results are too large for a plain exponential."""
    rng = np.random.default_rng(5)
    w = {k: (scale * rng.normal(size=v.shape)).astype(np.float32) for k, v in lm_scoring._start().items()}
    network = lm_scoring.Network()
    network.load(w)
    assert network.safe == (scale == 1)
    ids = np.stack([np.full(lm_scoring.EDGE, 5), np.arange(lm_scoring.EDGE), np.full(lm_scoring.EDGE, 9)], 1).ravel()
    found = lm_scoring.log_probabilities(w, ids, np.repeat(np.arange(lm_scoring.EDGE), 3))[1::3]
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-3)


def test_training_steps_follow_the_slope():
    """The steepest weight of every part of the network against the difference of two losses."""
    rng = np.random.default_rng(6)
    ids, rows = rng.integers(0, 300, 1500), np.zeros(1500, np.int64)
    trainer = lm_scoring.Trainer()
    start = {k: v.copy() for k, v in trainer.w.items()}
    start["given_row"] += rng.normal(size=start["given_row"].shape).astype(np.float32) / 4
    trainer.w = {k: v.copy() for k, v in start.items()}
    trainer.step(lm_scoring._contexts(ids, rows), ids)
    for name, past in trainer.past.items():
        at = np.unravel_index(past.argmax(), past.shape)
        losses = []
        for move in (0.02, -0.02):
            w = {k: v.copy() for k, v in start.items()}
            w[name][at] += move
            losses.append(-lm_scoring.log_probabilities(w, ids, rows).mean())
        slope = (losses[0] - losses[1]) / 0.04
        assert slope**2 == pytest.approx(past[at] - 1e-3, rel=0.05), name
        assert (trainer.w[name][at] < start[name][at]) == (slope > 0)


@pytest.mark.parametrize("operator", [
    jaccard_join.near_duplicates, repeated_text.remove_repeats, quality.judge_quality,
    piece_sampling.sample_segmentations, lm_scoring.score_documents,
])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_passages_shared_by_many_documents_are_cut_and_sorted_in_parts(monkeypatch):
    """Neither step may hold all strings of a common passage, or of a batch of documents, at once."""
    rng = random.Random(8)
    shared = "a line that every document made up for this test holds"
    texts = [f"{prose(rng, 4)} {shared} {prose(rng, 4)}" for _ in range(300)] * 2
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(len(texts))), pa.array(texts), pa.array([[k * 256 + 1 for k in range(len(t) - 49)] for t in texts])],
        ["doc_id", "text", "open_runs"],
    )
    monkeypatch.setattr(repeated_text, "CUT_BYTES", 10_000)
    monkeypatch.setattr(repeated_text, "SORT_STRINGS", 2_000)
    cut = list(repeated_text._cut_runs(50, 1)([batch]))
    assert max(b.column("piece").nbytes for b in cut) < 12_000
    sizes = []
    sort = repeated_text.sort_suffixes
    monkeypatch.setattr(repeated_text, "sort_suffixes", lambda raw, starts, depth: sizes.append(len(starts)) or sort(raw, starts, depth))
    got = repeated_text._sorted_repeats(50)(pa.Table.from_batches(cut))
    first = {}
    for i, t in enumerate(texts):
        for k in range(len(t) - 49):
            first.setdefault(t[k : k + 50], i)
    expected = {(i, k * 256 + 1) for i, t in enumerate(texts) for k in range(len(t) - 49) if first[t[k : k + 50]] < i}
    found = [(i, r) for i, runs in zip(got["doc_id"].to_pylist(), got["runs"].to_pylist()) for r in runs]
    assert len(found) == len(expected) and set(found) == expected
    assert sum(sizes) == sum(len(t) - 49 for t in texts) and max(sizes) < 6_000


def test_limit_holds_for_all_texts_labelled_as_good(spark):
    """However many good texts there are, the one that strays furthest counts as well."""
    n = 20_400
    ids = spark.range(n).select(F.col("id").alias("doc_id"))
    odd = ids.orderBy(F.xxhash64("doc_id").desc()).first().doc_id
    usual = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(50) + F.col("doc_id") % 7), lambda i: F.concat(F.lit("the word"), i * (F.col("doc_id") + 1))), " ")
    strange = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(F.lit("ÄÖ!?"), i)), " ")
    docs = ids.select("doc_id", F.when(F.col("doc_id") == odd, strange).otherwise(usual).alias("text"), F.lit("en").alias("lang"))
    got = quality.judge_quality(docs, ids.withColumn("quality", F.lit(1)), good_share=1.0)
    assert got.where("not kept").count() == 0
