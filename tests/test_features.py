"""Feature transforms against direct NumPy / Python computations on the same rows."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from linkwatch.plans import feature_jobs as fj


@pytest.fixture(scope="module")
def docs(sf001):
    return {r["doc_id"]: r["text"] for r in pq.read_table(sf001 + "/documents.parquet").to_pylist()}


@pytest.fixture(scope="module")
def vecs(sf001):
    rows = pq.read_table(sf001 + "/embeddings.parquet").to_pylist()
    return {r["vec_id"]: np.array([0.0 if x is None else float(np.float32(x)) for x in r["embedding"]]) for r in rows if r["embedding"] is not None}


def java_split(text, pattern):
    parts = re.split(pattern, text)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


def test_tokenizers(spark, sf001, docs):
    got = {r.doc_id: r.tokens for r in fj.tokenize(spark, sf001).collect()}
    for k, t in docs.items():
        exp = None if t is None else java_split(t.lower(), r"[ \t\n\x0b\f\r]")
        assert got[k] == exp, k
    got = {r.doc_id: (r.tokens, r["count"]) for r in fj.regex_tokenize(spark, sf001).collect()}
    for k, t in docs.items():
        exp = None if t is None else [w.lower() for w in re.findall(r"[A-Za-z0-9_]+", t)]
        assert got[k] == (exp, 0 if exp is None else len(exp)), k


def test_stop_words_and_ngrams(spark, sf001):
    toks = {r.doc_id: r.tokens for r in fj.tokenize(spark, sf001).collect()}
    from linkwatch.operators.features import DEFAULT_STOP_WORDS

    stop = set(DEFAULT_STOP_WORDS)
    for r in fj.remove_stop_words(spark, sf001).collect():
        t = toks[r.doc_id]
        assert r.filtered == (None if t is None else [w for w in t if w.lower() not in stop])
    for r in fj.ngrams(spark, sf001).collect():
        t = toks[r.doc_id]
        assert r.ngrams == (None if t is None else [" ".join(t[i : i + 2]) for i in range(len(t) - 1)])


def test_vector_transforms(spark, sf001, vecs):
    ids = sorted(vecs)
    m = np.stack([vecs[i] for i in ids])
    std = m.std(axis=0, ddof=1)
    lo, hi = m.min(axis=0), m.max(axis=0)
    for r in fj.standard_scale(spark, sf001).collect():
        exp = np.where(std == 0, 0.0, vecs[r.vec_id] / np.where(std == 0, 1, std))
        assert np.allclose(r.scaled, exp)
    for r in fj.min_max_scale(spark, sf001).collect():
        exp = np.where(hi == lo, 0.5, (vecs[r.vec_id] - lo) / np.where(hi == lo, 1, hi - lo))
        assert np.allclose(r.scaled, exp)
    for r in fj.normalize_vectors(spark, sf001).collect():
        v = vecs[r.vec_id]
        assert np.allclose(r.l1, v / np.abs(v).sum()) and np.allclose(r.linf, v / np.abs(v).max())
    n = m.shape[1]
    k = np.arange(n)[:, None]
    basis = np.sqrt(2 / n) * np.cos(np.pi * (np.arange(n)[None, :] + 0.5) * k / n)
    basis[0] /= math.sqrt(2)
    for r in fj.dct(spark, sf001).collect():
        assert np.allclose(r.coefficients, basis @ vecs[r.vec_id], atol=1e-9)


def test_pca_svd_similarities(spark, sf001, vecs):
    m = np.stack([vecs[i] for i in sorted(vecs)])
    cov = np.cov(m, rowvar=False)
    w, v = np.linalg.eigh(cov)
    order = np.argsort(w)[::-1][:3]
    comps, share = v[:, order], w[order] / w.sum()
    for r in fj.pca_projection(spark, sf001).collect():
        proj = vecs[r.vec_id] @ comps
        assert np.allclose(np.abs(r.projected), np.abs(proj), atol=1e-8)
        assert np.allclose(r.variance_share, share)
    svals = sorted((r["index"], r["value"]) for r in fj.svd_values(spark, sf001).collect())
    assert np.allclose([v for _, v in svals], np.linalg.svd(m, compute_uv=False), atol=1e-8)
    norms = np.linalg.norm(m, axis=0)
    got = {(r.i, r.j): r.similarity for r in fj.column_similarities(spark, sf001).collect()}
    for i in range(m.shape[1]):
        for j in range(i + 1, m.shape[1]):
            if norms[i] > 0 and norms[j] > 0:
                assert abs(got[(i, j)] - m[:, i] @ m[:, j] / (norms[i] * norms[j])) < 1e-9


def test_pair_affinity(spark, sf001, vecs):
    rows = fj.pair_affinity(spark, sf001).collect()
    ids = sorted(vecs)
    assert len(rows) == len(ids) * (len(ids) - 1) // 2
    for r in rows[:500]:
        d = ((vecs[r.src] - vecs[r.dst]) ** 2).sum()
        assert r.src < r.dst and abs(r.similarity - math.exp(-d / 2)) < 1e-12


def test_indexers(spark, sf001):
    part = pq.read_table(sf001 + "/part.parquet").to_pylist()
    counts = {}
    for r in part:
        if r["p_brand"] is not None:
            counts[r["p_brand"]] = counts.get(r["p_brand"], 0) + 1
    order = sorted(counts, key=lambda b: (-counts[b], b))
    got = {r.label: (r["count"], r["index"]) for r in fj.string_index(spark, sf001).collect()}
    assert got == {b: (counts[b], float(i)) for i, b in enumerate(order)}
    types = {}
    for r in part:
        if r["p_type"] is not None:
            types[r["p_type"]] = types.get(r["p_type"], 0) + 1
    torder = sorted(types, key=lambda b: (-types[b], b))
    ptype = {r["p_partkey"]: r["p_type"] for r in part}
    for r in fj.one_hot_encode(spark, sf001).collect():
        i = torder.index(ptype[r.p_partkey])
        assert r.category_index == i and len(r.one_hot) == len(torder) - 1
        assert r.one_hot == [1.0 if j == i else 0.0 for j in range(len(torder) - 1)]


def test_vector_index_and_quantiles(spark, sf001):
    li = pq.read_table(sf001 + "/lineitem.parquet").to_pandas()
    cols = ["l_quantity", "l_discount", "l_tax", "l_linenumber"]
    exp = {}
    for d, c in enumerate(cols):
        vals = sorted(set(li[c].fillna(0).astype(float)))
        if len(vals) <= 10:
            order = ([0.0] if 0.0 in vals else []) + [v for v in vals if v != 0.0]
            exp.update({(d, v): i for i, v in enumerate(order)})
    got = {(r.dim, r.value): r.category for r in fj.vector_index(spark, sf001).collect()}
    assert got == exp
    x = np.sort(li["l_extendedprice"].dropna().to_numpy())
    n = len(x)
    rows = sorted(fj.quantile_buckets(spark, sf001).collect(), key=lambda r: r.bucket)
    s1, s2 = rows[0].upper, rows[1].upper
    for s, q in ((s1, 1 / 3), (s2, 2 / 3)):
        lo, hi = np.searchsorted(x, s, "left"), np.searchsorted(x, s, "right")
        assert lo - 0.001 * n - 1 <= q * n <= hi + 0.001 * n + 1
    assert sum(r["count"] for r in rows) == n
    assert rows[0].lower is None and rows[2].upper is None


def test_ngrams_make_their_tokens_once_per_row(spark):
    """Random tokens differ each time they are made, so neighbouring pairs agree only if all come from one list."""
    from pyspark.sql import functions as F

    from linkwatch.operators import features as ft

    tokens = F.array(*[F.uuid() for _ in range(6)])
    pairs = [p.split(" ") for p in spark.range(1).select(ft.ngrams(tokens).alias("g")).first().g]
    assert len(pairs) == 5 and all(a[1] == b[0] for a, b in zip(pairs, pairs[1:]))


def test_chi_square_of_counts_in_the_millions(spark, tmp_path):
    rows = "SELECT if(id < 10, 'R', 'A') l_returnflag, int(id % 2) l_linenumber, 0.0D l_tax, 0.0D l_discount FROM range(5000000)"
    spark.sql(rows).write.parquet(str(tmp_path / "lineitem.parquet"))
    got = {r.feature: r for r in fj.chi_sq_select(spark, str(tmp_path)).collect()}
    assert got["l_linenumber"].df == 1 and abs(got["l_linenumber"].statistic) < 1e-6


def test_count_vectors_move_no_documents(spark, tmp_path):
    """Rows with one id are one document; no shuffle but those of ids, sums and vocabulary terms."""
    rows = [(1, "a a b c"), (1, "a d"), (2, "b c"), (3, "b d d"), (None, "c a"), (None, "c"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    counted = fj.count_vectors(spark, str(tmp_path), 3, 2)
    got = {(r.doc_id, r.term): (r.term_index, r["count"]) for r in counted.collect()}
    # Totals: a 4, c 4, b 3, d 3.
    assert got == {
        (1, "a"): (0, 3.0), (None, "a"): (0, 1.0), (1, "c"): (1, 1.0), (2, "c"): (1, 1.0), (None, "c"): (1, 2.0),
        (1, "b"): (2, 1.0), (2, "b"): (2, 1.0), (3, "b"): (2, 1.0),
    }
    # Terms are joined to the vocabulary before they are grouped by document.
    plan = counted._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert plan[0].startswith("Aggregate [doc_id") and "Join" in "".join(plan[1:3])


def test_pair_affinity_over_several_blocks(spark):
    from linkwatch.operators import features as ft

    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=4 if i % 7 else 3).tolist() for i in range(60)}
    df = spark.createDataFrame([*vectors.items(), (None, [0.0] * 4), (5, vectors[5])], "vec_id long, v array<double>")
    got = ft.pair_affinities(df, "vec_id", "v", 1.0, block_rows=9).collect()
    ids = [*vectors, 5]
    expected = sorted((a, b) for a in ids for b in ids if a < b)
    assert sorted((r.src, r.dst) for r in got) == expected
    for r in got:
        a, b = vectors[r.src], vectors[r.dst]
        if len(a) != len(b):
            assert r.similarity is None
        else:
            assert abs(r.similarity - math.exp(-sum((x - y) ** 2 for x, y in zip(a, b)) / 2)) < 1e-14
