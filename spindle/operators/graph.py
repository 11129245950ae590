"""Graph algorithms on edge and node DataFrames.

Graphs are ``edges(src, dst)`` (plus ``weight`` where used) and
``nodes(id)``. Iterative algorithms run their loop on the driver but keep all
data distributed: each round is a join and an aggregation, only a scalar
(a changed-row count or a norm) returns to the driver, and the round's result
is checkpointed to the shared checkpoint folder so plans do not grow with the
number of rounds and a lost executor only costs the current round.

Hubs: per-node sums use partially aggregated group-bys, so a node adjacent to a
third of the graph never forces its whole neighbourhood into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators.triangles import triangle_cells, triples
from spindle.session import checkpoint


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, self-loops removed, duplicates collapsed."""
    pairs = (edges.where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    way = lambda a, b: F.struct(F.col(a).alias("src"), F.col(b).alias("dst"))
    return pairs.select(F.inline(F.array(way("a", "b"), way("b", "a"))))


def degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Degree of every node (0 for isolated nodes); ``edges`` holds both directions."""
    d = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    return (nodes.select("id").join(d, nodes["id"] == d["src"], "left")
            .select("id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))


# ---------------------------------------------------------------- components


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                         max_rounds: int = 1000) -> DataFrame:
    """(id, component): every node labelled by the smallest id of its connected
    component. Each round offers every node its neighbours' smallest label
    (one join and one aggregation), then jumps each label to its own label's
    label, which halves path lengths; rounds stop when nothing changes."""
    e = checkpoint(spark, undirected(edges))
    labels = checkpoint(spark, nodes.select("id", F.col("id").alias("component")))
    for _ in range(max_rounds):
        offered = (e.join(labels, e["src"] == labels["id"])
                   .groupBy(e["dst"].alias("id")).agg(F.min("component").alias("offer")))
        step = (labels.join(offered, "id", "left")
                .select("id", F.least("component", F.coalesce("offer", "component")).alias("component")))
        hop = step.select(F.col("id").alias("component"), F.col("component").alias("hop"))
        new = (step.join(hop, "component", "left")
               .select("id", F.least("component", F.coalesce("hop", "component")).alias("component")))
        new = checkpoint(spark, new)
        changed = (new.join(labels.withColumnRenamed("component", "old"), "id")
                   .where(F.col("component") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError(f"components still changed after {max_rounds} rounds")


# ---------------------------------------------------------------- traversal


def bfs_levels(spark: SparkSession, edges: DataFrame, sources: DataFrame,
               max_depth: int | None = None) -> DataFrame:
    """Multi-source breadth-first search.

    ``sources`` has columns (source, node); the result (source, node, hops)
    holds every node reachable from each source with its least number of
    edges along ``edges`` (directed as given). The frontier of each level is
    anti-joined with the visited set, so every (source, node) is expanded once.
    """
    visited = checkpoint(spark, sources.select("source", "node", F.lit(0).alias("hops")))
    frontier = visited
    depth = 0
    while max_depth is None or depth < max_depth:
        step = (frontier.join(edges, frontier["node"] == edges["src"])
                .select("source", F.col("dst").alias("node")).distinct()
                .join(visited.select("source", "node"), ["source", "node"], "left_anti"))
        step = checkpoint(spark, step.select("source", "node", F.lit(depth + 1).alias("hops")))
        if step.limit(1).count() == 0:
            break
        visited = checkpoint(spark, visited.unionByName(step))
        frontier = step
        depth += 1
    return visited


#: Sources that search together, one bit each.
SOURCES_AT_ONCE = 63


def hop_counts(spark: SparkSession, edges: DataFrame, sources: list[int]) -> DataFrame:
    """(source, hops, nodes): how many nodes are that many edges away from each source, itself included.

    The sources search together. A node keeps one bit for each that has reached it, so
    a level joins every edge once, however many sources pass over it.
    """
    rows = [(s, 0, 1) for s in sources]
    for first in range(0, len(sources), SOURCES_AT_ONCE):
        group = sources[first:first + SOURCES_AT_ONCE]
        state = spark.createDataFrame([(s, 1 << i, 1 << i) for i, s in enumerate(group)], "node long, seen long, fresh long")
        found, hops = True, 0
        while found:
            hops += 1
            reached = (edges.join(state.where("fresh <> 0").select(F.col("node").alias("src"), "fresh"), "src")
                       .groupBy(F.col("dst").alias("node")).agg(F.bit_or("fresh").alias("bits")))
            seen, bits = F.coalesce("seen", F.lit(0)), F.coalesce("bits", F.lit(0))
            state = checkpoint(spark, state.join(reached, "node", "full").select(
                "node", seen.bitwiseOR(bits).alias("seen"), bits.bitwiseAND(F.bitwise_not(seen)).alias("fresh")))
            counts = state.agg(*[F.count_if(F.col("fresh").bitwiseAND(F.lit(1 << i)) != 0) for i in range(len(group))]).first()
            found = any(counts)
            rows += [(s, hops, n) for s, n in zip(group, counts) if n]
    return spark.createDataFrame(rows, "source long, hops int, nodes long")


def shortest_walk(spark: SparkSession, edges: DataFrame, source: int, target: int) -> list[int]:
    """Nodes of one shortest path from ``source`` to ``target`` along directed ``edges``;
    empty if there is none.

    Two searches grow towards each other, the second against the edges, and each step
    extends the one with fewer new nodes. They end where they first meet, so
    most of a large graph is never visited. Walking back reads one row of each level.
    """
    along = [edges.select(F.col("src").alias("pred"), F.col("dst").alias("node")),
             edges.select(F.col("dst").alias("pred"), F.col("src").alias("node"))]
    levels = [[spark.createDataFrame([(end, None)], "node bigint, pred bigint")] for end in (source, target)]
    seen = [start[0].select("node") for start in levels]
    fresh = [1, 1]
    meeting = source if source == target else None
    while meeting is None:
        side = 0 if fresh[0] <= fresh[1] else 1
        reached = (along[side].join(levels[side][-1].select(F.col("node").alias("pred")), "pred")
                   .groupBy("node").agg(F.min("pred").alias("pred")).join(seen[side], "node", "left_anti"))
        reached = checkpoint(spark, reached)
        fresh[side] = reached.count()
        if not fresh[side]:
            return []
        levels[side].append(reached)
        seen[side] = checkpoint(spark, seen[side].union(reached.select("node")))
        meeting = reached.join(levels[1 - side][-1].select("node"), "node").agg(F.min("node")).first()[0]

    def back(side: int) -> list[int]:
        nodes = [meeting]
        for level in reversed(levels[side][1:]):
            nodes.append(level.where(F.col("node") == nodes[-1]).first()["pred"])
        return nodes

    return back(0)[::-1] + back(1)[1:]


# ---------------------------------------------------------------- power iteration


def power_iteration(spark: SparkSession, nodes: DataFrame, edges: DataFrame, steps: int,
                    alpha: float = 1.0, beta: float = 0.0) -> DataFrame:
    """c <- alpha * (sum of neighbours' c) + beta, divided by its Euclidean
    norm after every step, from c = 1; ``edges`` carry (src, dst) and the sum
    for v runs over edges (u, v). Returns (id, centrality)."""
    ids = nodes.select("id")
    c = checkpoint(spark, ids.select("id", F.lit(1.0).alias("c")))
    for _ in range(steps):
        s = (edges.join(c, edges["src"] == c["id"])
             .groupBy(F.col("dst").alias("id")).agg(F.sum("c").alias("s")))
        raw = ids.join(s, "id", "left").select(
            "id", (F.lit(alpha) * F.coalesce("s", F.lit(0.0)) + F.lit(beta)).alias("c"))
        raw = checkpoint(spark, raw)
        norm = raw.agg(F.sqrt(F.sum(F.col("c") * F.col("c")))).first()[0] or 0.0
        c = checkpoint(spark, raw.select("id", (F.col("c") / norm if norm > 0 else F.lit(0.0)).alias("c")))
    return c.select("id", F.col("c").alias("centrality"))


# ---------------------------------------------------------------- triangles


def triangles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every triangle of ``nodes`` once as (a, b, c); ``edges`` holds both directions."""
    known = lambda end: nodes.select(F.col("id").alias(end))
    return triples(edges.join(known("src"), "src", "left_semi").join(known("dst"), "dst", "left_semi"))


# ---------------------------------------------------------------- spanning forest


def minimum_spanning_forest(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                            max_rounds: int = 64) -> DataFrame:
    """Borůvka rounds: every component takes its cheapest outgoing edge (ties by
    (weight, a, b), a total order, so no cycle can form), components joined by
    chosen edges merge, and rounds repeat until no edge leaves a component.
    ``edges`` are (a, b, weight) with a < b. Returns the chosen (a, b, weight)."""
    comp = checkpoint(spark, nodes.select("id", F.col("id").alias("comp")))
    chosen = None
    for _ in range(max_rounds):
        ca = comp.select(F.col("id").alias("a"), F.col("comp").alias("ca"))
        cb = comp.select(F.col("id").alias("b"), F.col("comp").alias("cb"))
        e = edges.join(ca, "a").join(cb, "b").where(F.col("ca") != F.col("cb"))
        cand = (e.select(F.col("ca").alias("c"), F.struct("weight", "a", "b", F.col("cb").alias("other")).alias("m"))
                .union(e.select(F.col("cb").alias("c"), F.struct("weight", "a", "b", F.col("ca").alias("other")).alias("m"))))
        best = checkpoint(spark, cand.groupBy("c").agg(F.min("m").alias("m")))
        if best.limit(1).count() == 0:
            break
        picked = best.select("m.a", "m.b", "m.weight").distinct()
        chosen = picked if chosen is None else chosen.union(picked)
        chosen = checkpoint(spark, chosen.distinct())
        merge = connected_components(
            spark, comp.select(F.col("comp").alias("id")).distinct(),
            best.select(F.col("c").alias("src"), F.col("m.other").alias("dst")))
        comp = checkpoint(spark, comp.join(merge.withColumnRenamed("id", "comp"), "comp")
                          .select("id", F.col("component").alias("comp")))
    else:
        raise RuntimeError(f"the spanning forest was not complete after {max_rounds} rounds")
    if chosen is None:
        return edges.limit(0).select("a", "b", "weight")
    return chosen


# ---------------------------------------------------------------- communities and propagation


def clique_percolation(spark: SparkSession, nodes: DataFrame, g: DataFrame) -> DataFrame:
    """k-clique percolation with k = 3: triangles sharing an edge belong together. The
    edges are joined within groups first (see ``triangles``), so only the few sets found
    there are left to join. Their nodes form a community named by its smallest id; nodes
    in no triangle form the remainder group -1. Returns (community, user_id)."""
    edges = triangle_cells(g)
    links = edges.select(F.col("cells")[0].alias("src"), F.explode("cells").alias("dst")).distinct()
    comp = connected_components(spark, links.select(F.col("dst").alias("id")).distinct(), links)
    members = checkpoint(spark, edges.select(F.col("cells")[0].alias("id"), F.explode(F.array("a", "b")).alias("user_id")).distinct()
                         .join(comp, "id").select("component", "user_id").distinct())
    names = members.groupBy("component").agg(F.min("user_id").alias("community"))
    out = members.join(names, "component").select("community", "user_id").distinct()
    rest = (nodes.select(F.col("id").alias("user_id")).join(out, "user_id", "left_anti")
            .select(F.lit(-1).cast("bigint").alias("community"), "user_id"))
    return out.unionByName(rest)


def label_propagation(spark: SparkSession, nodes: DataFrame, g: DataFrame, seeds: list[int],
                      tol: float = 1e-4, max_steps: int = 100) -> DataFrame:
    """Each seed is its own class; non-seed scores become the mean of their
    neighbours' scores, seeds are reset, until the largest change is below
    ``tol`` (or ``max_steps``). Returns (user_id, label, score) for non-seed
    nodes with a positive score, label = best class (ties to the smaller id)."""
    deg = degrees(nodes, g).select(F.col("id").alias("node"), "degree")
    seed_rows = (spark.createDataFrame([(s,) for s in seeds], "node bigint")
                 .join(nodes, F.col("node") == F.col("id"), "left_semi")
                 .select("node", F.col("node").alias("cls"), F.lit(1.0).alias("score")))
    seed_rows = checkpoint(spark, seed_rows)
    scores = seed_rows
    for _ in range(max_steps):
        spread = (g.join(scores, g["src"] == scores["node"])
                  .groupBy(F.col("dst").alias("node"), "cls").agg(F.sum("score").alias("s"))
                  .join(deg, "node")
                  .select("node", "cls", (F.col("s") / F.col("degree")).alias("score"))
                  .join(seed_rows.select("node"), "node", "left_anti"))
        new = checkpoint(spark, spread.unionByName(seed_rows))
        change = (new.alias("n").join(scores.alias("o"), ["node", "cls"], "full")
                  .agg(F.max(F.abs(F.coalesce(F.col("n.score"), F.lit(0.0))
                                   - F.coalesce(F.col("o.score"), F.lit(0.0))))).first()[0] or 0.0)
        scores = new
        if change < tol:
            break
    best = (scores.join(seed_rows.select("node"), "node", "left_anti").where(F.col("score") > 0)
            .groupBy("node").agg(F.max(F.struct("score", (-F.col("cls")).alias("neg"))).alias("m")))
    return best.select(F.col("node").alias("user_id"), (-F.col("m.neg")).alias("label"),
                       F.col("m.score").alias("score"))
