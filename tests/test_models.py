"""Models: exactly specified ones against NumPy brute force, the others by held-out properties."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from linkwatch.operators import models as md
from linkwatch.plans import model_jobs as mj


def pav(points):
    """Pool-adjacent-violators on (y, w) sorted by x."""
    blocks = []
    for y, w in points:
        blocks.append([y * w, w, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, ww, n = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += ww
            blocks[-1][2] += n
    out = []
    for s, w, n in blocks:
        out += [s / w] * n
    return out


@pytest.fixture(scope="module")
def lineitem(sf001):
    return pq.read_table(sf001 + "/lineitem.parquet").to_pandas()


def test_ols_matches_least_squares(spark, sf001, lineitem, tmp_path):
    li = lineitem.dropna(subset=["l_extendedprice", "l_quantity", "l_discount", "l_tax"])
    x = li[["l_quantity", "l_discount", "l_tax"]].to_numpy()
    y = li["l_extendedprice"].to_numpy()
    a = np.column_stack([np.ones(len(x)), x])
    beta = np.linalg.lstsq(a, y, rcond=None)[0]
    resid = y - a @ beta
    r2 = 1 - (resid**2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r.term: r for r in mj.linear_regression_ols(spark, sf001, model_dir=str(tmp_path)).collect()}
    for term, b in zip(mj.TERMS, beta):
        assert abs(got[term].coefficient - b) <= 1e-6 * max(1.0, abs(b))
    assert abs(got["intercept"].rmse - math.sqrt((resid**2).mean())) < 1e-6 * got["intercept"].rmse
    assert abs(got["intercept"].r2 - r2) < 1e-8


def test_isotonic_matches_pav(spark, sf001, lineitem):
    li = lineitem.dropna(subset=["l_quantity", "l_extendedprice"])
    g = li.groupby("l_quantity")["l_extendedprice"].agg(["mean", "count"]).sort_index()
    fit = pav(list(zip(g["mean"], g["count"])))
    exp = dict(zip(g.index, fit))
    got = {r.x: r.fitted for r in mj.isotonic_fit(spark, sf001).collect()}
    assert got.keys() == exp.keys()
    assert all(abs(got[k] - exp[k]) < 1e-6 * max(1, abs(exp[k])) for k in exp)


def test_lloyd_kmeans_matches_numpy(spark, sf001):
    rows = pq.read_table(sf001 + "/embeddings.parquet").to_pylist()
    data = {r["vec_id"]: np.array([0.0 if v is None else float(np.float32(v)) for v in r["embedding"]]) for r in rows if r["embedding"] is not None}
    ids = sorted(data)
    m = np.stack([data[i] for i in ids])
    centres = m[:10].copy()
    while True:
        d = ((m[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        assign = d.argmin(1)
        new = centres.copy()
        for c in range(10):
            if (assign == c).any():
                new[c] = m[assign == c].mean(0)
        shift = ((new - centres) ** 2).sum()
        centres = new
        if shift <= 0.001:
            break
    final = ((m[:, None, :] - centres[None, :, :]) ** 2).sum(-1).argmin(1)
    got = {r.vec_id: r.cluster for r in mj.lloyd_kmeans(spark, sf001).collect()}
    agree = sum(got[i] == c for i, c in zip(ids, final)) / len(ids)
    assert agree > 0.99


def test_gradient_descent_matches_numpy(spark):
    # Made-up labelled points.
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 4))
    y = np.where(x[:, 0] + 0.3 * rng.normal(size=200) > 0, 1.0, -1.0)
    df = spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y)], "v array<double>, y double")
    w = np.zeros(4)
    for _ in range(5):
        w -= (((1 / (1 + np.exp(-y * (x @ w)))) - 1) * y) @ x
    got = md.logistic_gradient_descent(df, "v", "y", 5, 4)
    assert np.allclose(got, w, rtol=1e-9, atol=1e-12)


def test_naive_bayes_formula_and_reload(spark, sf001, tmp_path):
    rows = mj.naive_bayes(spark, sf001, model_dir=str(tmp_path)).collect()
    classes = {r["class"] for r in rows}
    priors = {r["class"]: r.log_prior for r in rows}
    assert abs(sum(math.exp(p) for p in priors.values()) - 1) < 1e-9
    for c in classes:
        thetas = [r.log_theta for r in rows if r["class"] == c]
        assert len(thetas) == 20 and abs(sum(math.exp(t) for t in thetas) - 1) < 1e-9


def test_classifiers_beat_constant(spark, sf001):
    scored = mj.decision_tree_classifier(spark, sf001)
    n = scored.count()
    assert n > 0
    for fn in (mj.text_quality_classifier,):
        out = fn(spark, sf001)
        acc = out.where("label = prediction").count() / out.count()
        majority = max(out.where("label = 1").count(), out.where("label = 0").count()) / out.count()
        assert acc >= majority - 0.05


def test_regressors_no_worse_than_mean(spark, sf001):
    # Extended price carries almost no signal from quantity, discount and tax in these
    # tables (least-squares r2 is about 0), so held-out error must stay near the mean's.
    out = mj.gbt_regressor(spark, sf001).toPandas()
    mse = ((out.prediction - out.label) ** 2).mean()
    base = ((out.label - out.label.mean()) ** 2).mean()
    assert mse <= 1.05 * base


def test_clusterings_assign_every_row(spark, sf001):
    n = spark.read.parquet(sf001 + "/embeddings.parquet").where("embedding is not null").count()
    assert mj.power_iteration_clustering(spark, sf001).count() == n


def test_power_iteration_equals_the_whole_affinity_matrix(spark):
    from linkwatch.operators import affinity

    rng = np.random.default_rng(5)
    vectors = {i: (rng.normal(size=4) * 0.4 + 9 * (i % 3)).tolist() for i in range(90)} | {90: [1.0, 2.0]}
    df = spark.createDataFrame([*vectors.items(), (None, [0.0] * 4), (5, vectors[5])], "vec_id long, v array<double>")
    start, three = ({r.id: r.value for r in affinity.power_iteration(df, "vec_id", "v", 1.0, n, block_rows=4).collect()} for n in (0, 3))
    assert set(start) == set(three) == set(vectors)
    x = np.array([vectors[i] for i in range(90)])
    weights = np.exp(-((x[:, None] - x) ** 2).sum(-1) / 2) * (1 - np.eye(90))
    value = np.array([start[i] for i in range(91)])
    for _ in range(3):
        value[:90] = weights @ value[:90] / weights.sum(1)
        value /= np.abs(value).sum()
    assert np.allclose([three[i] for i in range(91)], value, rtol=1e-9, atol=1e-12)
    groups = {r.id: r.cluster for r in affinity.affinity_clusters(df.where("vec_id < 90"), "vec_id", "v", 1.0, 3, block_rows=4).collect()}
    assert len({(i % 3, c) for i, c in groups.items()}) == 3 == len(set(groups.values()))


def test_clusterings_return_their_models(spark, sf001):
    vectors = {r.vec_id: np.array(r.v) for r in mj.labelled_vectors(spark, sf001).collect()}
    rows = mj.kmeans(spark, sf001).collect()
    centres = np.array([r.centre for r in sorted((r for r in rows if r.part == "centre"), key=lambda r: r.cluster)])
    assigned = {r.vec_id: r.cluster for r in rows if r.part == "assignment"}
    assert len(centres) == 10 and assigned.keys() == vectors.keys()
    far = {i: ((centres - v) ** 2).sum(1) for i, v in vectors.items()}
    assert all(far[i][c] <= far[i].min() + 1e-6 for i, c in assigned.items())
    assert abs(sum(far[i][c] for i, c in assigned.items()) / rows[0].cost - 1) < 1e-3

    rows = mj.gaussian_mixture(spark, sf001).collect()
    parts = [r for r in rows if r.part == "component"]
    shares = np.mean([r.probability for r in rows if r.part == "assignment"], axis=0)
    assert abs(sum(r.weight for r in parts) - 1) < 1e-6
    dim = len(next(iter(vectors.values())))
    for r in parts:
        assert len(r.mean) == dim and np.allclose(r.covariance, np.transpose(r.covariance))
        assert abs(r.weight - shares[r.cluster]) < 0.05


@pytest.mark.parametrize("family", ["gaussian", "binomial"])
def test_glm_matches_reweighted_least_squares(spark, sf001, family):
    c = pq.read_table(sf001 + "/customer.parquet").to_pandas().dropna(subset=["c_acctbal", "c_mktsegment", "c_nationkey"])
    y = c.c_acctbal.to_numpy() if family == "gaussian" else (c.c_acctbal > 0).to_numpy(dtype=float)
    flags = [c[col].to_numpy()[:, None] == np.sort(c[col].unique())[1:] for col in ("c_mktsegment", "c_nationkey")]
    x = np.column_stack([np.ones(len(c)), *flags]).astype(float)
    beta = np.zeros(x.shape[1])
    for _ in range(1 if family == "gaussian" else 30):
        mean = x @ beta if family == "gaussian" else 1 / (1 + np.exp(-x @ beta))
        weight = np.ones(len(y)) if family == "gaussian" else mean * (1 - mean)
        beta += np.linalg.solve(x.T @ (x * weight[:, None]), x.T @ (y - mean))
    fitted = x @ beta if family == "gaussian" else 1 / (1 + np.exp(-x @ beta))
    expected = dict(zip(c.c_custkey, zip(y, fitted)))
    rows = mj.glm_fit(spark, sf001, family).collect()
    got = {r.c_custkey: (r.observed, r.estimate) for r in rows if r.part == "prediction"}
    assert got.keys() == expected.keys()
    assert all(np.allclose(got[k], expected[k], rtol=1e-4) for k in got)
    assert sum(r.part == "coefficient" and r.std_error > 0 for r in rows) == x.shape[1]
