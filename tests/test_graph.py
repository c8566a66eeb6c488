"""Graph algorithms on small made-up graphs (with cycles and self-loops) against direct computations."""

from __future__ import annotations

import itertools
import random

import pytest

from linkwatch.operators import graph

random.seed(5)
# Made-up graph: a cycle, a self-loop, a second component and random extra edges.
EDGES = sorted({(0, 1), (1, 2), (2, 0), (3, 3), (4, 5), (5, 6), (7, 8)} | {(random.randrange(12), random.randrange(12)) for _ in range(25)})


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "src long, dst long")


def test_simple_pagerank(edges):
    out = {}
    for s, d in EDGES:
        out.setdefault(s, []).append(d)
    ranks = {s: 1.0 for s in out}
    for _ in range(10):
        recv = {}
        for s, r in ranks.items():
            for d in out.get(s, []):
                recv[d] = recv.get(d, 0.0) + r / len(out[s])
        ranks = {v: 0.15 + 0.85 * c for v, c in recv.items()}
    got = {r.vertex: r.rank for r in graph.simple_pagerank(edges, 10).collect()}
    assert got.keys() == ranks.keys()
    assert all(abs(got[v] - ranks[v]) < 1e-9 for v in ranks)


def test_pagerank(edges):
    verts = {v for e in EDGES for v in e}
    out = {}
    for s, d in EDGES:
        out.setdefault(s, []).append(d)
    ranks = {v: 1.0 for v in verts}
    for _ in range(10):
        recv = {v: 0.0 for v in verts}
        for s, ds in out.items():
            for d in ds:
                recv[d] += ranks[s] / len(ds)
        ranks = {v: 0.15 + 0.85 * recv[v] for v in verts}
    rows = graph.pagerank(edges, 10).collect()
    assert {r.vertex for r in rows} == verts
    assert all(abs(r.rank - ranks[r.vertex]) < 1e-9 for r in rows)
    assert all(abs(r.total_rank - sum(ranks.values())) < 1e-9 for r in rows)


def _components():
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for s, d in EDGES:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    verts = {v for e in EDGES for v in e}
    groups = {}
    for v in verts:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_connected_components(edges):
    exp = _components()
    rows = graph.connected_components(edges).collect()
    assert {r.vertex: r.component for r in rows} == exp
    assert rows[0].components == len(set(exp.values()))


def test_triangles(edges):
    und = {(min(a, b), max(a, b)) for a, b in EDGES if a != b}
    verts = {v for e in und for v in e}
    tri = {v: 0 for v in verts}
    for a, b, c in itertools.combinations(sorted(verts), 3):
        if (a, b) in und and (b, c) in und and (a, c) in und:
            for v in (a, b, c):
                tri[v] += 1
    rows = graph.triangle_count(edges).collect()
    assert {r.vertex: r.triangles for r in rows} == tri
    assert rows[0].total_triangles == sum(tri.values()) // 3


def test_transitive_closure(edges):
    reach = set(EDGES)
    while True:
        more = {(a, d) for a, b in reach for c, d in EDGES if b == c} - reach
        if not more:
            break
        reach |= more
    got = {(r.src, r.dst) for r in graph.transitive_closure(edges).collect()}
    assert got == reach


def test_degree_histogram(spark, edges):
    verts = spark.range(0, 15).withColumnRenamed("id", "vertex")
    deg = {v: 0 for v in range(15)}
    for s, d in EDGES:
        deg[s] += 1
        deg[d] += 1
    hist = {}
    for v in deg.values():
        hist[v] = hist.get(v, 0) + 1
    rows = graph.degree_histogram(verts, edges).collect()
    assert {r.degree: r.vertices for r in rows} == hist
    assert rows[0].total_vertices == 15 and rows[0].total_edges == len(EDGES)


@pytest.mark.parametrize("links_per_task", [2, 100_000])
def test_converged_pagerank_is_near_the_solution(edges, links_per_task):
    verts = sorted({v for e in EDGES for v in e})
    out = {v: [d for s, d in EDGES if s == v] for v in verts}
    ranks = dict.fromkeys(verts, 1.0)
    for _ in range(400):
        ranks = {v: 0.15 + 0.85 * sum(ranks[u] / len(out[u]) for u in verts if v in out[u]) for v in verts}
    rows = graph.converged_pagerank(edges, links_per_task=links_per_task).collect()
    assert {r.vertex for r in rows} == set(verts) and len(rows) == len(verts)
    assert all(abs(r.rank / ranks[r.vertex] - 1) < 0.001 / 0.15 for r in rows)
    assert all(abs(r.total_rank - sum(x.rank for x in rows)) < 1e-9 for r in rows)


def test_converged_pagerank_both_ways_takes_few_rounds(spark, monkeypatch):
    pairs = {(i, j) for i in range(0, 40, 2) for j in range(1, 30, 2) if (i * j + i) % 7 < 3} | {(50, 50), (50, 51)}
    links = pairs | {(b, a) for a, b in pairs}
    degree = {v: sum(a == v for a, _ in links) for v, _ in links}
    ranks = dict.fromkeys(degree, 1.0)
    for _ in range(400):
        ranks = {v: 0.15 + 0.85 * sum(ranks[a] / degree[a] for a, b in links if b == v) for v in ranks}
    rounds, store = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, label: rounds.append(label) or store(df, label))
    rows = graph.converged_pagerank(spark.createDataFrame([*pairs, *[(b, a) for a, b in pairs][:5], (None, 3)], "src long, dst long"), both_ways=True).collect()
    assert sorted(r.vertex for r in rows) == sorted(ranks)
    assert all(abs(r.rank / ranks[r.vertex] - 1) < 0.001 / 0.15 for r in rows)
    assert rounds.count("ranks") <= 14


def test_converged_pagerank_without_edges(edges):
    assert graph.converged_pagerank(edges.limit(0)).count() == 0
    assert graph.converged_pagerank(edges.limit(0), both_ways=True).count() == 0
