"""The whole preparation of a small corpus: what each stage takes out, and odd rows. All texts are made up."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def write_tables(spark, folder, documents, labels, benchmark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(documents, schema).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))


def test_stages_take_out_what_they_should(spark, tmp_path):
    rng = random.Random(9)
    syllables = ["ba", "ko", "ri", "ten", "mu", "sal", "vo", "lin", "der", "pa"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(3))
    prose = lambda n: " ".join("the" if rng.random() < 0.1 else word() for _ in range(n))
    texts = [prose(120) for _ in range(30)]
    passage, question = prose(40), prose(30)
    texts[10] = prose(60) + " " + passage
    texts[20] = passage + " " + prose(60)
    texts[21] = prose(60) + " " + question
    texts += [texts[0], texts[1] + " end", "short", None, "again and again " * 60]
    documents = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    write_tables(spark, str(tmp_path), documents, [(i, 1, 0) for i in range(30)], [(1, question), (2, None)])
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept.append({r.doc_id: r for r in docs.collect()})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    everything = set(range(35))
    assert set(kept[0]) == everything - {32, 33, 34}
    assert set(kept[1]) == set(range(30))
    assert set(kept[2]) == set(range(30)) and passage[:50] not in kept[2][20].text and passage in kept[2][10].text
    assert kept[2][20].n_chars == len(kept[2][20].text)
    assert set(kept[3]) == set(range(30)) - {21}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept[3])


def test_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
