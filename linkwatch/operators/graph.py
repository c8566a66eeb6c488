"""Graph algorithms as iterative DataFrame jobs over an edge table ``(src, dst)``.

Every round is a join plus an aggregation; the state of each round is
checkpointed to the shared folder so lineage stays short and a lost
executor never forces a replay of earlier rounds.  Loops stop after the
asked rounds or when nothing changes (one small count per round on the driver).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwatch.runtime import cut_lineage, discard, stored

# Links of one source beyond this number are dealt to several tasks.
LINKS_PER_TASK = 100_000


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed edges with non-null ends."""
    return edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()


def simple_pagerank(edges: DataFrame, iters: int = 10) -> DataFrame:
    """Link rank: sources start at 1; rank = 0.15 + 0.85 * received, only for vertices that receive."""
    links = canonical_edges(edges)
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    links = cut_lineage(links.join(outdeg, "src"))
    ranks = outdeg.select(F.col("src").alias("vertex"), F.lit(1.0).alias("rank"))
    for i in range(iters):
        contrib = links.join(ranks, links["src"] == ranks["vertex"]).select(
            F.col("dst").alias("vertex"), (F.col("rank") / F.col("deg")).alias("c")
        )
        ranks = contrib.groupBy("vertex").agg((F.lit(0.15) + F.lit(0.85) * F.sum("c")).alias("rank"))
        ranks = cut_lineage(ranks)
    return ranks


def pagerank(edges: DataFrame, iters: int = 10, reset: float = 0.15) -> DataFrame:
    """Rank of every vertex after ``iters`` rounds; dangling mass is lost; adds ``total_rank``."""
    links = canonical_edges(edges)
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    links = cut_lineage(links.join(outdeg, "src"))
    vertices = cut_lineage(
        links.select(F.col("src").alias("vertex")).union(links.select(F.col("dst").alias("vertex"))).distinct()
    )
    ranks = vertices.select("vertex", F.lit(1.0).alias("rank"))
    for _ in range(iters):
        contrib = links.join(ranks, links["src"] == ranks["vertex"]).groupBy("dst").agg(
            F.sum(F.col("rank") / F.col("deg")).alias("c")
        )
        ranks = vertices.join(contrib, vertices["vertex"] == contrib["dst"], "left").select(
            "vertex", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank")
        )
        ranks = cut_lineage(ranks)
    total = ranks.agg(F.sum("rank").alias("total_rank"))
    return ranks.crossJoin(F.broadcast(total))


def _both_ways(edges: DataFrame) -> DataFrame:
    """Distinct links with every one of them also reversed."""
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ordered = canonical_edges(known.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")))
    ends = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return ordered.select(F.explode(F.array_distinct(ends)).alias("e")).select("e.*")


def _conjugate_ranks(state: DataFrame, received, reset: float, tol: float) -> DataFrame:
    """The ranks of a graph whose links all run both ways, by conjugate gradients.

    Divided by the degrees, the equations of such a graph are symmetric. ``rest`` is what the
    ranks so far miss in their equations; each round moves all ranks along one direction
    ``step``, as far as it helps, and never needs that direction again.
    """
    state, before = state.withColumn("step", F.col("rest")), None
    size = F.sum(F.col("rest") ** 2 / F.col("degree"))
    open_, left = state.agg(size, F.max(F.abs("rest"))).first()
    while left is not None and left > tol:
        share = F.col("step") * (1 - reset) / F.col("degree")
        got = received(state, share)
        change = (F.col("step") - F.coalesce("received", F.lit(0.0))).alias("change")
        moved = stored(state.join(got, state["vertex"] == got["dst"], "left").select(*state.columns, change), "ranks")
        if before is not None:
            discard(before)
        before = moved
        far = open_ / moved.agg(F.sum(F.col("step") * F.col("change") / F.col("degree"))).first()[0]
        state = moved.withColumns({"rank": F.col("rank") + far * F.col("step"), "rest": F.col("rest") - far * F.col("change")}).drop("change")
        last, (open_, left) = open_, state.agg(size, F.max(F.abs("rest"))).first()
        state = state.withColumn("step", F.col("rest") + open_ / last * F.col("step"))
    return state


def converged_pagerank(
    edges: DataFrame, tol: float = 1e-3, reset: float = 0.15, links_per_task: int = LINKS_PER_TASK, both_ways: bool = False
) -> DataFrame:
    """``vertex, rank, total_rank``: ranks within a share of ``tol / reset`` of the exact solution.

    The solution is ``rank(v) = reset + (1 - reset) * sum of rank(u) / outdegree(u)`` over the
    links ``u -> v``; mass of vertices without links is lost. Every vertex keeps its rank and what it
    has received but not passed on. As long as this exceeds ``tol`` anywhere, such
    vertices add it to their rank and pass it along their links. If all that remains is at
    most ``tol`` at each vertex, it could add no more than ``tol / reset`` times the rank
    itself, however the links run; so the loop needs no limit on its rounds.

    Links stay dealt to tasks by their source between rounds; only what is passed on moves.

    With ``both_ways`` every link also counts in reverse. Such graphs need far fewer rounds.
    """
    links = _both_ways(edges) if both_ways else canonical_edges(edges)
    degrees = links.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    degrees = degrees.withColumn("parts", F.ceil(F.col("degree") / links_per_task).cast("int"))
    vertices = links.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    state = stored(
        vertices.join(degrees, vertices["vertex"] == degrees["src"], "left").select(
            "vertex", "degree", "parts", F.lit(0.0).alias("rank"), F.lit(float(reset)).alias("rest")
        ),
        "ranks",
    )
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = links.join(degrees, "src").select("src", F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part"), "dst")
    dealt = stored(dealt, "links").repartition(n, "src", "part").sortWithinPartitions("src", "part").persist(StorageLevel.MEMORY_AND_DISK)
    moving = F.col("rest") > tol

    def received_from(senders: DataFrame, share: Column) -> DataFrame:
        passed = senders.where(F.col("parts").isNotNull()).select(
            F.col("vertex").alias("src"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), share.alias("share")
        )
        return dealt.join(passed, ["src", "part"]).groupBy("dst").agg(F.sum("share").alias("received"))

    try:
        if both_ways:
            state = _conjugate_ranks(state, received_from, reset, tol)
        while not both_ways and state.where(moving).limit(1).count():
            received = received_from(state.where(moving), F.col("rest") * (1 - reset) / F.col("degree"))
            kept = F.when(moving, 0.0).otherwise(F.col("rest"))
            before, state = state, stored(
                state.join(received, state["vertex"] == received["dst"], "left").select(
                    "vertex", "degree", "parts", (F.col("rank") + F.when(moving, F.col("rest")).otherwise(0.0)).alias("rank"),
                    (kept + F.coalesce("received", F.lit(0.0))).alias("rest"),
                ),
                "ranks",
            )
            discard(before)
    finally:
        dealt.unpersist()
    ranks = state.select("vertex", (F.col("rank") + F.col("rest")).alias("rank"))
    return ranks.crossJoin(F.broadcast(ranks.agg(F.sum("rank").alias("total_rank"))))


def component_labels(edges: DataFrame) -> DataFrame:
    """Smallest reachable vertex id per vertex, as ``(vertex, component)``; direction is ignored.

    Star contraction: each round links every vertex's larger neighbours, then
    its smaller ones, to the smallest neighbour. The number of rounds grows with
    the logarithm of the graph's size, not with its diameter; the loop ends only
    when a round changes nothing.
    """
    links = canonical_edges(edges)
    vertices = links.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    stars = cut_lineage(
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )
    state = _edge_state(stars)
    while state[0]:
        both = stars.union(stars.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = both.where(F.col("lo") > F.col("hi")).join(nearest, "hi").select(
            F.col("lo").alias("hi"), F.col("m").alias("lo")
        ).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi").select(
            F.explode(
                F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))
            ).alias("e")
        )
        stars = cut_lineage(small.select("e.hi", "e.lo").where(F.col("hi") != F.col("lo")).distinct())
        before, state = state, _edge_state(stars)
        if state == before:
            break
    return vertices.join(stars, vertices["vertex"] == stars["hi"], "left").select(
        "vertex", F.coalesce("lo", "vertex").alias("component")
    )


def _edge_state(stars: DataFrame) -> tuple:
    """Number of edges and an order-free fingerprint of them."""
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """:func:`component_labels` plus ``components``, the number of distinct components."""
    labels = cut_lineage(component_labels(edges))
    count = labels.agg(F.count_distinct("component").alias("components"))
    return labels.crossJoin(F.broadcast(count))


def triangle_count(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph, and the graph's total.

    Edges are oriented from the lower to the higher (degree, id) end; every
    vertex's out-neighbour list then has at most sqrt(2m) entries.  A triangle
    is found once, at its edge (u, v) from the lowest vertex, as a common
    out-neighbour of u and v (array intersection, no pair enumeration).
    """
    und = canonical_edges(edges).where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()
    und = cut_lineage(und)
    ends = und.select(F.col("a").alias("v")).union(und.select(F.col("b").alias("v")))
    deg = ends.groupBy("v").agg(F.count(F.lit(1)).alias("d"))
    da, db = deg.select(F.col("v").alias("a"), F.col("d").alias("da")), deg.select(F.col("v").alias("b"), F.col("d").alias("db"))
    rated = und.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = cut_lineage(
        rated.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                     F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("w"))
    )
    out = oriented.groupBy("u").agg(F.collect_set("w").alias("nbrs"))
    nu = out.select(F.col("u"), F.col("nbrs").alias("nu"))
    nw = out.select(F.col("u").alias("w"), F.col("nbrs").alias("nw"))
    common = oriented.join(nu, "u").join(nw, "w").select("u", "w", F.array_intersect("nu", "nw").alias("x"))
    common = common.where(F.size("x") > 0)
    hits = common.select(F.explode(F.array(F.col("u"), F.col("w"))).alias("vertex"), F.size("x").alias("t")).union(
        common.select(F.explode("x").alias("vertex"), F.lit(1).alias("t"))
    )
    per = hits.groupBy("vertex").agg(F.sum("t").cast("long").alias("triangles"))
    vertices = deg.select(F.col("v").alias("vertex"))
    counts = vertices.join(per, "vertex", "left").fillna(0, ["triangles"])
    total = counts.agg((F.sum("triangles") / 3).cast("long").alias("total_triangles"))
    return counts.crossJoin(F.broadcast(total))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (src, dst) joined by a directed path of one or more edges (semi-naive iteration)."""
    links = cut_lineage(canonical_edges(edges))
    closure = links
    delta = links
    while True:
        step = delta.join(links.select(F.col("src").alias("_m"), F.col("dst").alias("_d")), delta["dst"] == F.col("_m"))
        found = step.select("src", F.col("_d").alias("dst")).distinct()
        delta = cut_lineage(found.join(closure, ["src", "dst"], "left_anti"))
        if delta.limit(1).count() == 0:
            break
        closure = cut_lineage(closure.unionByName(delta))
    return closure


def degree_histogram(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices per degree (in + out, a self-loop counting twice), zero included; vertex and edge totals."""
    links = canonical_edges(edges)
    ends = links.select(F.col("src").alias("vertex")).unionAll(links.select(F.col("dst").alias("vertex")))
    deg = ends.groupBy("vertex").agg(F.count(F.lit(1)).alias("degree"))
    full = vertices.select("vertex").join(deg, "vertex", "left").fillna(0, ["degree"])
    hist = full.groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))
    totals = vertices.agg(F.count(F.lit(1)).alias("total_vertices")).crossJoin(
        links.agg(F.count(F.lit(1)).alias("total_edges"))
    )
    return hist.crossJoin(F.broadcast(totals)).select(
        F.col("degree").cast("long"), "vertices", "total_vertices", "total_edges"
    )
