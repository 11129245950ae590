"""Follower-graph jobs.

Crawl documents are merged into one current follow list per account (the
latest crawl wins). The current lists give a directed follow edge list, and
the *induced graph* G keeps follows between crawled accounts, drops
self-follows and adds reverse edges. G's nodes are all crawled accounts,
including those without edges. The centrality, similarity and community jobs
all run on G.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml.clustering import PowerIterationClustering
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.operators import graph as gr
from spindle.operators.ranking import top_k, top_k_per_group, top_k_per_group_salted
from spindle.operators.triangles import triangle_counts
from spindle.operators.upsert import latest_per_key, upsert_into_folder
from spindle.session import cached, scratch_path
from spindle.sources.files import json_scan, json_sink
from spindle.sources.tables import read_table

CELEBRITIES = list(range(7000000001, 7000000026))
CRAWL_SEEDS = [7000000001, 7000000002]
FOLLOW_MAP = T.MapType(T.StringType(), T.ArrayType(T.LongType()))


def _friend_set(c: str = "friends_id"):
    """Distinct non-NULL ids ascending; a NULL list stays NULL."""
    return F.array_sort(F.array_distinct(F.filter(F.col(c), lambda x: x.isNotNull())))


def current_documents(docs: DataFrame) -> DataFrame:
    """One document per user_id: the greatest crawled_at wins."""
    norm = docs.select("user_id", "screen_name", "crawled_at", _friend_set().alias("friends_id"))
    return latest_per_key(norm, ["user_id"], ["crawled_at"])


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_documents(read_table(spark, data_dir, "follow_lists"))


def latest_follow_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current follow list per account, friends as a sorted set."""
    return _current(spark, data_dir).select("user_id", "screen_name", "crawled_at", "friends_id")


def merge_follow_batch(spark: SparkSession, table_dir: str, batch: DataFrame, version: int) -> str:
    """Upsert a batch of crawl documents into the current-documents table folder."""
    norm = batch.select("user_id", "screen_name", "crawled_at", _friend_set().alias("friends_id"))
    return upsert_into_folder(spark, table_dir, norm, ["user_id"], ["crawled_at"], version)


def write_current_documents(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    df = latest_follow_lists(spark, data_dir)
    json_sink(df, out_dir)
    return df


CURRENT_CTE = """
cur AS (
  SELECT user_id, screen_name, crawled_at, friends_id FROM (
    SELECT user_id, screen_name, crawled_at, list_sort(list_distinct(friends_id)) AS friends_id,
           row_number() OVER (PARTITION BY user_id ORDER BY crawled_at DESC, screen_name DESC,
                              list_sort(list_distinct(friends_id)) DESC) AS rn_
    FROM follow_lists) WHERE rn_ = 1),
fe AS (SELECT DISTINCT user_id AS src, unnest(friends_id) AS dst FROM cur),
g AS (SELECT src, dst FROM fe WHERE src <> dst AND dst IN (SELECT user_id FROM cur)
      UNION SELECT dst, src FROM fe WHERE src <> dst AND dst IN (SELECT user_id FROM cur)),
nodes AS (SELECT user_id AS id FROM cur)
"""

LATEST_FOLLOW_LISTS_SQL = f"WITH {CURRENT_CTE} SELECT user_id, screen_name, crawled_at, friends_id FROM cur"


# ---------------------------------------------------------------- edges and G


def follow_edges(current: DataFrame) -> DataFrame:
    """Directed (src follows dst) edges of current documents, self-follows kept."""
    return current.select(F.col("user_id").alias("src"), F.explode("friends_id").alias("dst"))


def follow_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_edges(_current(spark, data_dir)).distinct()


FOLLOW_EDGE_LIST_SQL = f"WITH {CURRENT_CTE} SELECT src, dst FROM fe"


def induced_graph(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes(id), edges(src, dst)) of G: follows between crawled accounts,
    self-follows dropped, both directions."""
    nodes = current.select(F.col("user_id").alias("id"))
    e = follow_edges(current)
    e = e.join(nodes, e["dst"] == nodes["id"], "left_semi")
    return nodes, gr.undirected(e)


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return induced_graph(_current(spark, data_dir))


def _materialised_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """G written to the checkpoint folder once, for jobs that iterate over it."""
    nodes, g = _graph(spark, data_dir)
    return gr.checkpoint(spark, nodes), gr.checkpoint(spark, g)


def follower_graph_induce(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir)[1]


def write_graph_documents(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write G as one JSON document per node with its sorted neighbour ids."""
    nodes, g = _graph(spark, data_dir)
    adj = g.groupBy(F.col("src").alias("id")).agg(F.array_sort(F.collect_list("dst")).alias("neighbors"))
    docs = (nodes.join(adj, "id", "left")
            .select(F.col("id").alias("user_id"),
                    F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors")))
    json_sink(docs, out_dir)
    return docs


FOLLOWER_GRAPH_INDUCE_SQL = f"WITH {CURRENT_CTE} SELECT src, dst FROM g"


def mutual_follow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs a < b that follow each other."""
    e = follow_edges(_current(spark, data_dir)).distinct()
    fwd = e.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    back = e.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return fwd.join(back, ["a", "b"], "left_semi")


MUTUAL_FOLLOW_PAIRS_SQL = f"""
WITH {CURRENT_CTE}
SELECT f.src AS a, f.dst AS b FROM fe f JOIN fe r ON f.src = r.dst AND f.dst = r.src WHERE f.src < f.dst
"""


def follower_crawl_k_hop(spark: SparkSession, data_dir: str, seeds: list[int] = CRAWL_SEEDS,
                         depth: int = 2) -> DataFrame:
    """Accounts within ``depth`` directed hops of any seed, with the hop count."""
    e = follow_edges(_current(spark, data_dir)).where(F.col("src") != F.col("dst")).distinct()
    src = spark.createDataFrame([(0, s) for s in seeds], "source int, node bigint")
    lv = gr.bfs_levels(spark, e, src, depth)
    return lv.groupBy(F.col("node").alias("user_id")).agg(F.min("hops").cast("int").alias("hops"))


FOLLOWER_CRAWL_K_HOP_SQL = f"""
WITH {CURRENT_CTE},
e AS (SELECT * FROM fe WHERE src <> dst),
h0 AS (SELECT unnest([{", ".join(map(str, CRAWL_SEEDS))}]::BIGINT[]) AS id),
h1 AS (SELECT DISTINCT dst AS id FROM e WHERE src IN (SELECT id FROM h0) AND dst NOT IN (SELECT id FROM h0)),
h2 AS (SELECT DISTINCT dst AS id FROM e WHERE src IN (SELECT id FROM h1)
       AND dst NOT IN (SELECT id FROM h0) AND dst NOT IN (SELECT id FROM h1))
SELECT id AS user_id, 0 AS hops FROM h0 UNION ALL SELECT id, 1 FROM h1 UNION ALL SELECT id, 2 FROM h2
"""


# ---------------------------------------------------------------- size and degree


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, g = _graph(spark, data_dir)
    n = nodes.agg(F.count(F.lit(1)).alias("nodes"))
    m = g.agg((F.count(F.lit(1)) / 2).cast("bigint").alias("edges"))
    j = n.crossJoin(m)
    return j.select("nodes", "edges",
                    F.when(F.col("nodes") >= 2, 2.0 * F.col("edges") / (F.col("nodes") * (F.col("nodes") - 1)))
                    .otherwise(0.0).alias("density"),
                    F.when(F.col("nodes") > 0, 2.0 * F.col("edges") / F.col("nodes")).alias("mean_degree"))


GRAPH_SUMMARY_SQL = f"""
WITH {CURRENT_CTE},
n AS (SELECT count(*) AS nodes FROM nodes), m AS (SELECT (count(*) // 2)::BIGINT AS edges FROM g)
SELECT nodes, edges, CASE WHEN nodes >= 2 THEN 2.0 * edges / (nodes * (nodes - 1)) ELSE 0 END AS density,
       2.0 * edges / nodes AS mean_degree FROM n, m
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, g = _graph(spark, data_dir)
    return gr.degrees(nodes, g).groupBy("degree").agg(F.count(F.lit(1)).alias("nodes"))


_DEG_CTE = "deg AS (SELECT id, (SELECT count(*) FROM g WHERE g.src = nodes.id) AS degree FROM nodes)"

DEGREE_DISTRIBUTION_SQL = f"WITH {CURRENT_CTE}, {_DEG_CTE} SELECT degree, count(*) AS nodes FROM deg GROUP BY degree"


def degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, g = _graph(spark, data_dir)
    n = nodes.agg(F.count(F.lit(1)).alias("_n"))
    d = gr.degrees(nodes, g).crossJoin(F.broadcast(n))
    return d.select(F.col("id").alias("user_id"), "degree",
                    F.when(F.col("_n") > 1, F.col("degree") / (F.col("_n") - 1)).otherwise(0.0).alias("centrality"))


DEGREE_CENTRALITY_SQL = f"""
WITH {CURRENT_CTE}, {_DEG_CTE}
SELECT id AS user_id, degree, CASE WHEN (SELECT count(*) FROM nodes) > 1
       THEN degree / ((SELECT count(*) FROM nodes) - 1) ELSE 0 END AS centrality FROM deg
"""


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering coefficient 2t / (d(d-1)) (0 below degree 2) and the mean."""
    nodes, g = _materialised_graph(spark, data_dir)
    d = gr.checkpoint(spark, gr.degrees(nodes, g).join(triangle_counts(g), "id", "left"))
    t = F.coalesce("triangles", F.lit(0)).cast("bigint")
    coef = F.when(F.col("degree") >= 2, 2.0 * t / (F.col("degree") * (F.col("degree") - 1))).otherwise(0.0)
    out = d.select(F.col("id").alias("user_id"), t.alias("triangles"), coef.alias("coefficient"))
    mean = out.agg(F.avg("coefficient").alias("mean_coefficient"))
    return out.crossJoin(F.broadcast(mean))


CLUSTERING_COEFFICIENT_SQL = f"""
WITH {CURRENT_CTE}, {_DEG_CTE},
t AS (SELECT g1.src AS a, g1.dst AS b, g2.dst AS c FROM g g1 JOIN g g2 ON g1.dst = g2.src
      JOIN g g3 ON g3.src = g1.src AND g3.dst = g2.dst WHERE g1.src < g1.dst AND g1.dst < g2.dst),
tn AS (SELECT id, count(*) AS triangles FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t
       UNION ALL SELECT c FROM t) GROUP BY id),
r AS (SELECT deg.id AS user_id, coalesce(tn.triangles, 0)::BIGINT AS triangles,
             CASE WHEN degree >= 2 THEN 2.0 * coalesce(tn.triangles, 0) / (degree * (degree - 1)) ELSE 0 END
             AS coefficient FROM deg LEFT JOIN tn USING (id))
SELECT *, avg(coefficient) OVER () AS mean_coefficient FROM r
"""


# ---------------------------------------------------------------- neighbour similarity


def common_neighbours(pairs: DataFrame, nodes: DataFrame, g: DataFrame) -> DataFrame:
    """(a, b, common, deg_a, deg_b) for given pairs: each pair scans the
    neighbours of its lower-degree endpoint and probes the other's."""
    deg = gr.degrees(nodes, g)
    p = (pairs.join(deg.select(F.col("id").alias("a"), F.col("degree").alias("deg_a")), "a")
         .join(deg.select(F.col("id").alias("b"), F.col("degree").alias("deg_b")), "b"))
    small_a = (F.col("deg_a") < F.col("deg_b")) | ((F.col("deg_a") == F.col("deg_b")) & (F.col("a") < F.col("b")))
    p = p.withColumn("x", F.when(small_a, F.col("a")).otherwise(F.col("b"))) \
         .withColumn("y", F.when(small_a, F.col("b")).otherwise(F.col("a")))
    nx = g.select(F.col("src").alias("x"), F.col("dst").alias("u"))
    ny = g.select(F.col("src").alias("y"), F.col("dst").alias("u"))
    hits = (p.select("a", "b", "x", "y").join(nx, "x").join(ny, ["y", "u"], "left_semi")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common")))
    return (p.join(hits, ["a", "b"], "left")
            .select("a", "b", F.coalesce("common", F.lit(0)).cast("bigint").alias("common"), "deg_a", "deg_b"))


def neighbor_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard and cosine similarity of neighbour sets for each mutual pair."""
    current = _current(spark, data_dir)
    nodes, g = induced_graph(current)
    pairs = mutual_follow_pairs(spark, data_dir)
    c = common_neighbours(pairs, nodes, g)
    union = F.col("deg_a") + F.col("deg_b") - F.col("common")
    return c.select("a", "b", "common",
                    F.when(union > 0, F.col("common") / union).alias("jaccard"),
                    F.when(F.col("deg_a") * F.col("deg_b") > 0,
                           F.col("common") / F.sqrt(F.col("deg_a") * F.col("deg_b"))).alias("cosine"))


NEIGHBOR_SIMILARITY_SQL = f"""
WITH {CURRENT_CTE}, {_DEG_CTE},
mp AS (SELECT f.src AS a, f.dst AS b FROM fe f JOIN fe r ON f.src = r.dst AND f.dst = r.src WHERE f.src < f.dst),
cm AS (SELECT mp.a, mp.b, count(g2.dst) AS common FROM mp LEFT JOIN g g1 ON g1.src = mp.a
       LEFT JOIN g g2 ON g2.src = mp.b AND g2.dst = g1.dst GROUP BY mp.a, mp.b)
SELECT cm.a, cm.b, cm.common, cm.common / (da.degree + db.degree - cm.common) AS jaccard,
       cm.common / sqrt(da.degree * db.degree) AS cosine
FROM cm JOIN deg da ON da.id = cm.a JOIN deg db ON db.id = cm.b
"""


def unlinked_similarities(spark: SparkSession, g: DataFrame, accounts: DataFrame, sources: DataFrame) -> DataFrame:
    """(s, v, jaccard) of ``sources`` (s, ds, least) and ``accounts`` (id, degree) without a link that share a
    neighbour. Pairs that cannot reach the source's ``least`` are left out: the smaller of two degrees
    divided by the larger is the most their similarity can be."""
    reaches = F.least("ds", "degree") / F.greatest("ds", "degree") >= F.col("least")
    able = gr.checkpoint(spark, accounts.join(F.broadcast(sources), reaches, "left_semi"))
    near = gr.checkpoint(spark, g.join(F.broadcast(sources), g["dst"] == sources["s"])
                         .select("s", "ds", "least", F.col("src").alias("u")))
    far = g.join(able, g["src"] == able["id"]).select(F.col("id").alias("v"), "degree", F.col("dst").alias("u"))
    common = (far.join(near, "u").where(reaches & (F.col("v") != F.col("s")))
              .groupBy("s", "v", "ds", "degree").agg(F.count(F.lit(1)).alias("common"))
              .join(near.select("s", F.col("u").alias("v")), ["s", "v"], "left_anti"))
    return common.select("s", "v", (F.col("common") / (F.col("ds") + F.col("degree") - F.col("common"))).alias("jaccard"))


def link_prediction(spark: SparkSession, data_dir: str, sources: list[int] = CELEBRITIES,
                    k: int = 10) -> DataFrame:
    """For each source, the k non-neighbours with the highest Jaccard similarity
    (> 0), ties by candidate id. The accounts with the most links are compared
    first; the k-th best of them is the least that others must be able to reach.
    The top k per source is taken in two salted stages so no task ranks a
    source's whole candidate list."""
    nodes, g = _materialised_graph(spark, data_dir)
    deg = gr.checkpoint(spark, gr.degrees(nodes, g))
    src = deg.where(F.col("id").isin(sources) & (F.col("degree") > 0)).select(F.col("id").alias("s"), F.col("degree").alias("ds"))
    best = [F.col("jaccard").desc(), F.col("v").asc()]
    hubs = top_k(deg, [F.col("degree").desc(), F.col("id").asc()], 20 * k)
    first = unlinked_similarities(spark, g, hubs, src.withColumn("least", F.lit(0.0)))
    least = top_k_per_group(first, ["s"], best, k).where(F.col("rank") == k).select("s", F.col("jaccard").alias("least"))
    src = gr.checkpoint(spark, src.join(least, "s", "left").fillna(0.0, ["least"]))
    j = unlinked_similarities(spark, g, deg, src)
    top = top_k_per_group_salted(j, ["s"], best, k, salt_of="v")
    return top.select(F.col("s").alias("source"), F.col("v").alias("candidate"), "jaccard",
                      F.col("rank").cast("int"))


LINK_PREDICTION_SQL = f"""
WITH {CURRENT_CTE}, {_DEG_CTE},
s AS (SELECT id AS s FROM nodes WHERE id BETWEEN 7000000001 AND 7000000025),
c AS (SELECT s.s, g2.dst AS v, count(*) AS common FROM s JOIN g g1 ON g1.src = s.s JOIN g g2 ON g2.src = g1.dst
      WHERE g2.dst <> s.s AND NOT EXISTS (SELECT 1 FROM g g3 WHERE g3.src = s.s AND g3.dst = g2.dst)
      GROUP BY 1, 2),
j AS (SELECT c.s, c.v, c.common / (ds.degree + dv.degree - c.common) AS jaccard
      FROM c JOIN deg ds ON ds.id = c.s JOIN deg dv ON dv.id = c.v),
r AS (SELECT s AS source, v AS candidate, jaccard,
             CAST(row_number() OVER (PARTITION BY s ORDER BY jaccard DESC, v) AS INTEGER) AS rank
      FROM j WHERE jaccard > 0)
SELECT * FROM r WHERE rank <= 10
"""


# ---------------------------------------------------------------- distances and centrality


def _target_distances(spark: SparkSession, data_dir: str, targets: list[int]):
    nodes, g = _materialised_graph(spark, data_dir)
    known = nodes.where(F.col("id").isin(targets)).distinct().collect()  # no more than the targets
    return nodes, gr.hop_counts(spark, g, sorted(r["id"] for r in known))


def closeness_centrality(spark: SparkSession, data_dir: str, targets: list[int] = CELEBRITIES) -> DataFrame:
    """((r-1)/S) * ((r-1)/(n-1)) on hop distances, r the reachable set size."""
    nodes, lv = _target_distances(spark, data_dir, targets)
    n = nodes.agg(F.count(F.lit(1)).alias("_n"))
    per = lv.groupBy("source").agg(F.sum("nodes").alias("reachable"), F.sum(F.col("hops") * F.col("nodes")).alias("_s"))
    r1 = F.col("reachable") - 1
    return per.crossJoin(F.broadcast(n)).select(
        F.col("source").alias("user_id"), "reachable",
        F.when((r1 > 0) & (F.col("_n") > 1), (r1 / F.col("_s")) * (r1 / (F.col("_n") - 1)))
        .otherwise(0.0).alias("closeness"))


def harmonic_centrality(spark: SparkSession, data_dir: str, targets: list[int] = CELEBRITIES) -> DataFrame:
    """Sum of 1 / hops to every other reachable node."""
    _, lv = _target_distances(spark, data_dir, targets)
    return lv.groupBy(F.col("source").alias("user_id")).agg(
        F.coalesce(F.sum(F.when(F.col("hops") > 0, F.col("nodes") / F.col("hops"))), F.lit(0.0)).alias("harmonic"))


def eigenvector_centrality(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    nodes, g = _materialised_graph(spark, data_dir)
    return gr.power_iteration(spark, nodes, g, steps).select(F.col("id").alias("user_id"), "centrality")


def katz_centrality(spark: SparkSession, data_dir: str, alpha: float = 0.85, beta: float = 0.15,
                    steps: int = 10) -> DataFrame:
    nodes, g = _materialised_graph(spark, data_dir)
    return gr.power_iteration(spark, nodes, g, steps, alpha, beta).select(
        F.col("id").alias("user_id"), "centrality")


def shortest_path(spark: SparkSession, data_dir: str, target: int = 7000000025) -> DataFrame:
    """One shortest path (by hops) from the smallest non-celebrity crawled
    account to ``target``, one row per edge (see ``graph.shortest_walk``)."""
    nodes, g = _materialised_graph(spark, data_dir)
    first = (nodes.where(~F.col("id").between(CELEBRITIES[0], CELEBRITIES[-1]))
             .agg(F.min("id")).first()[0])
    schema = "step int, from_id bigint, to_id bigint, distance int"
    if first is None or first == target:
        return spark.createDataFrame([], schema)
    nodes = gr.shortest_walk(spark, g, first, target)
    rows = [(i + 1, a, b, len(nodes) - 1) for i, (a, b) in enumerate(zip(nodes, nodes[1:]))]
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- communities


def clique_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-clique percolation with k = 3 on G (see ``graph.clique_percolation``)."""
    nodes, g = _materialised_graph(spark, data_dir)
    return gr.clique_percolation(spark, nodes, g)


def label_propagation(spark: SparkSession, data_dir: str, seeds: list[int] = CELEBRITIES,
                      tol: float = 1e-4, max_steps: int = 100) -> DataFrame:
    """Celebrity classes spread over G (see ``graph.label_propagation``)."""
    nodes, g = _materialised_graph(spark, data_dir)
    return gr.label_propagation(spark, nodes, g, seeds, tol, max_steps)


def spectral_clusters(spark: SparkSession, data_dir: str, k: int = 4, max_iter: int = 20) -> DataFrame:
    """Power iteration clustering (Lin and Cohen, 2010) of G into k groups. Accounts
    without a link are in a group of their own, -1."""
    nodes, g = _graph(spark, data_dir)
    half = g.where(F.col("src") < F.col("dst")).select("src", "dst", F.lit(1.0).alias("weight"))
    pic = PowerIterationClustering(k=k, maxIter=max_iter, weightCol="weight", initMode="degree")
    return (nodes.select("id").join(pic.assignClusters(half), "id", "left")
            .select(F.col("id").alias("user_id"), F.coalesce("cluster", F.lit(-1)).alias("cluster")))


def merge_step(links: DataFrame, shares: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """(gains, moves) of one round of greedy merging between communities.

    ``links`` (cs, cd, w) holds each linked pair's share of all edge ends in both
    directions, ``shares`` (c, a) each community's. A seeded hash makes half of
    the communities join their best neighbour, if that one stays. Those joining
    the same neighbour are taken best first while each still raises modularity
    beside the ones before it.
    """
    gains = (links.join(shares.select(F.col("c").alias("cs"), F.col("a").alias("as_")), "cs")
             .join(shares.select(F.col("c").alias("cd"), F.col("a").alias("ad")), "cd")
             .select("cs", "cd", "as_", (2.0 * F.col("w") - 2.0 * F.col("as_") * F.col("ad")).alias("dq"))
             .where(F.col("dq") > 1e-12))
    best = (gains.groupBy("cs").agg(F.max(F.struct("dq", (-F.col("cd")).alias("neg"), "as_")).alias("m"))
            .select("cs", (-F.col("m.neg")).alias("to"), "m.dq", "m.as_"))
    joins = lambda c: F.pmod(F.xxhash64(F.lit(turn), F.col(c)), F.lit(2)) == 1
    earlier = Window.partitionBy("to").orderBy(F.desc("dq"), "cs").rowsBetween(Window.unboundedPreceding, -1)
    moves = (best.where(joins("cs") & ~joins("to"))
             .withColumn("before", F.coalesce(F.sum("as_").over(earlier), F.lit(0.0)))
             .where(F.col("dq") > 2.0 * F.col("as_") * F.col("before")).select("cs", "to"))
    return gains, moves


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy modularity merging in parallel rounds (see ``merge_step``), carried
    on over the graph of communities until no merge of two raises modularity.
    Returns (user_id, community, modularity) with the final modularity."""
    nodes, g = _materialised_graph(spark, data_dir)
    m2 = g.count()
    if m2 == 0:
        return nodes.select(F.col("id").alias("user_id"), F.col("id").alias("community"),
                            F.lit(0.0).alias("modularity"))
    deg = gr.checkpoint(spark, gr.degrees(nodes, g))
    comm = gr.checkpoint(spark, nodes.select("id", F.col("id").alias("c")))
    links = g.select(F.col("src").alias("cs"), F.col("dst").alias("cd"), F.lit(1.0 / m2).alias("w"))
    shares = deg.select(F.col("id").alias("c"), (F.col("degree") / float(m2)).alias("a"))
    turn = 0
    while True:
        gains, moves = merge_step(links, shares, turn)
        moves = gr.checkpoint(spark, moves)
        turn += 1
        if moves.isEmpty():
            if gains.isEmpty():
                break
            continue
        renamed = lambda df, c: (df.join(moves.withColumnRenamed("cs", c), c, "left")
                                 .withColumn(c, F.coalesce("to", c)).drop("to"))
        links = gr.checkpoint(spark, renamed(renamed(links, "cs"), "cd").where(F.col("cs") != F.col("cd"))
                              .groupBy("cs", "cd").agg(F.sum("w").alias("w")))
        shares = gr.checkpoint(spark, renamed(shares, "c").groupBy("c").agg(F.sum("a").alias("a")))
        comm = gr.checkpoint(spark, renamed(comm, "c").select("id", "c"))
    cs = comm.select(F.col("id").alias("src"), F.col("c").alias("cs"))
    cd = comm.select(F.col("id").alias("dst"), F.col("c").alias("cd"))
    inside = g.join(cs, "src").join(cd, "dst").where(F.col("cs") == F.col("cd")).count()
    a = deg.join(comm, "id").groupBy("c").agg((F.sum("degree") / float(m2)).alias("a"))
    q = inside / m2 - (a.agg(F.sum(F.col("a") * F.col("a"))).first()[0] or 0.0)
    return comm.select(F.col("id").alias("user_id"), F.col("c").alias("community"),
                       F.lit(float(q)).alias("modularity"))


# ---------------------------------------------------------------- stored maps and reach


def write_follow_maps(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """One JSON document per account: a map from its id to the ids it follows."""
    lists = _current(spark, data_dir).select(F.create_map(F.col("user_id").cast("string"), "friends_id").alias("follows"))
    json_sink(lists, out_dir)


def read_map_links(spark: SparkSession, path: str) -> DataFrame:
    """``a_id, b_id``: undirected links from stored maps of account to followed accounts; a link in both directions is one."""
    maps = json_scan(spark, path, T.StructType([T.StructField("follows", FOLLOW_MAP)]))
    links = maps.select(F.explode("follows").alias("user", "friends")).select(
        F.col("user").cast("long").alias("user"), F.explode("friends").alias("friend"))
    return links.select(F.least("user", "friend").alias("a_id"), F.greatest("user", "friend").alias("b_id")).distinct()


def follow_map_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The follower network's links with both accounts' screen names, from its stored maps."""
    out = out_dir or scratch_path(spark, "follow-maps")
    write_follow_maps(spark, data_dir, out)
    links = read_map_links(spark, out)
    for side in "ab":
        names = _current(spark, data_dir).select(F.col("user_id").alias(f"{side}_id"), F.col("screen_name").alias(f"{side}_name"))
        links = links.join(names, f"{side}_id", "left")
    return links.select("a_id", "b_id", "a_name", "b_name")


FOLLOW_MAP_LINKS_SQL = f"""
WITH {CURRENT_CTE},
l AS (SELECT DISTINCT least(src, dst) AS a_id, greatest(src, dst) AS b_id FROM fe)
SELECT a_id, b_id, a.screen_name AS a_name, b.screen_name AS b_name
FROM l LEFT JOIN cur a ON a.user_id = a_id LEFT JOIN cur b ON b.user_id = b_id
"""


def widest_reach_accounts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` accounts chosen one by one, each with the most followers that the earlier ones don't reach.

    Every follower keeps its list in one row, so a round drops those already
    reached and counts the rest; nothing is joined.
    """
    lists = _current(spark, data_dir).select(F.array_except("friends_id", F.array("user_id")).alias("follows"))
    left = lists = cached(spark, lists.where(F.size("follows") > 0))
    chosen: list[tuple[int, int]] = []
    while len(chosen) < k:
        counts = left.select(F.explode("follows").alias("user_id")).groupBy("user_id").agg(F.count("*").alias("n"))
        best = counts.orderBy(F.desc("n"), "user_id").first()
        if best is None:
            break
        chosen.append(tuple(best))
        left = left.where(~F.array_contains("follows", F.lit(best["user_id"])))
    ids = [user for user, _ in chosen]
    followers = lists.agg(*[F.count_if(F.array_contains("follows", F.lit(user))) for user in ids]).first() if ids else []
    rows = zip(range(1, k + 1), ids, followers, [n for _, n in chosen], accumulate(n for _, n in chosen))
    lists.unpersist()
    return spark.createDataFrame([*rows], "rank int, user_id long, followers long, new_followers long, reached long")
