"""Graph operators against brute force on small generated graphs, and the
known answers: a spanning forest of weight 13 and neighbour similarity 5/11
and 0.625."""

import itertools
from collections import deque
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindle.operators import graph as gr
from spindle.operators import triangles as tr
from spindle.plans.bikes import trip_distances
from spindle.plans.follows import common_neighbours, link_prediction, unlinked_similarities


def _random_graph(n=30, p=0.12, seed=0):
    rng = np.random.default_rng(seed)
    return [(a, b) for a in range(n) for b in range(a + 1, n) if rng.random() < p]


def _frames(spark, n, edges):
    nodes = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    return nodes, gr.undirected(e)


def _adj(n, edges):
    adj = {i: set() for i in range(n)}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    return adj


def test_undirected_edges_send_each_pair_once(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 2), (3, 1), (4, 4), (None, 5), (5, None)], "src long, dst long")
    both = gr.undirected(edges)
    assert sorted(map(tuple, both.collect())) == [(1, 2), (1, 3), (2, 1), (3, 1)]
    assert "Union" not in both._jdf.queryExecution().executedPlan().toString()


def test_components_and_triangles(spark):
    n, edges = 30, _random_graph()
    nodes, g = _frames(spark, n, edges)
    comp = {r.id: r.component for r in gr.connected_components(spark, nodes, g).collect()}
    adj = _adj(n, edges)
    for v in range(n):
        seen, q = {v}, deque([v])
        while q:
            for w in adj[q.popleft()] - seen:
                seen.add(w)
                q.append(w)
        assert comp[v] == min(seen)
    tri = {tuple(sorted((r.a, r.b, r.c))) for r in gr.triangles(nodes, g).collect()}
    want = {t for t in itertools.combinations(range(n), 3)
            if t[1] in adj[t[0]] and t[2] in adj[t[0]] and t[2] in adj[t[1]]}
    assert tri == want


def test_bfs_levels(spark):
    n, edges = 30, _random_graph(seed=2)
    nodes, g = _frames(spark, n, edges)
    src = spark.createDataFrame([(0, 0), (5, 5)], "source long, node long")
    got = {(r.source, r.node): r.hops for r in gr.bfs_levels(spark, g, src).collect()}
    adj = _adj(n, edges)
    for s in (0, 5):
        dist, q = {s: 0}, deque([s])
        while q:
            v = q.popleft()
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
        assert {k[1]: v for k, v in got.items() if k[0] == s} == dist


def test_power_iteration_matches_numpy(spark):
    n, edges = 20, _random_graph(n=20, p=0.2, seed=4)
    nodes, g = _frames(spark, n, edges)
    got = {r.id: r.centrality for r in gr.power_iteration(spark, nodes, g, 10, 0.85, 0.15).collect()}
    a = np.zeros((n, n))
    for x, y in edges:
        a[x, y] = a[y, x] = 1
    c = np.ones(n)
    for _ in range(10):
        c = 0.85 * a @ c + 0.15
        c = c / np.linalg.norm(c)
    assert np.allclose([got[i] for i in range(n)], c)


def test_spanning_forest_known_answer(spark):
    w = {"ab": 2, "ac": 3, "bc": 5, "bd": 3, "be": 4, "ce": 4, "de": 2, "df": 3, "ef": 5}
    idx = {c: i for i, c in enumerate("abcdef")}
    edges = spark.createDataFrame([(idx[k[0]], idx[k[1]], float(v)) for k, v in w.items()],
                                  "a long, b long, weight double")
    nodes = spark.createDataFrame([(i,) for i in range(6)], "id long")
    mst = gr.minimum_spanning_forest(spark, nodes, edges).collect()
    assert len(mst) == 5 and sum(r.weight for r in mst) == 13


def test_neighbour_similarity_known_answer(spark):
    # Nodes 0 and 1 are adjacent; each has seven more neighbours, five shared.
    edges = [(0, 1)] + [(0, v) for v in [2, 3, 4, 5, 6, 7, 8]] + [(1, v) for v in [2, 3, 4, 5, 6, 9, 10]]
    nodes, g = _frames(spark, 11, edges)
    pairs = spark.createDataFrame([(0, 1)], "a long, b long")
    r = common_neighbours(pairs, nodes, g).first()
    union = r.deg_a + r.deg_b - r.common
    assert (r.common, r.deg_a, r.deg_b) == (5, 8, 8)
    assert r.common / union == pytest.approx(5 / 11)
    assert r.common / (r.deg_a * r.deg_b) ** 0.5 == pytest.approx(0.625)


def test_predicted_links_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(3)
    n, k, sources = 100, 2, [0, 1, 2, 98, 99, 500]
    edges = [(a, b) for a in range(98) for b in range(a + 1, 98) if rng.random() < (0.4 if a < 2 else 0.05)]
    lists = {a: [b for x, b in edges if x == a] + [a, None, 777] for a in range(n)}  # 98 and 99 have no link
    rows = [(a, "name", datetime(2024, 1, 1), friends) for a, friends in lists.items()] + [(100, "name", datetime(2024, 1, 1), None)]
    spark.createDataFrame(rows, "user_id long, screen_name string, crawled_at timestamp_ntz, friends_id array<long>").write.parquet(f"{tmp_path}/follow_lists.parquet")
    adj = _adj(n, edges)
    want = []
    for s in (0, 1, 2):
        found = sorted((-len(adj[s] & adj[v]) / len(adj[s] | adj[v]), v) for v in range(n) if v != s and v not in adj[s] and adj[s] & adj[v])
        want += [(s, v, -j, i) for i, (j, v) in enumerate(found[:k], 1)]
    assert sorted(map(tuple, link_prediction(spark, str(tmp_path), sources, k).collect())) == sorted(want)


def test_accounts_of_too_few_links_are_not_compared(spark):
    _, g = _frames(spark, 6, [(0, 2), (0, 3), (0, 4), (0, 5), (1, 2), (1, 3), (1, 4), (6, 2)])
    accounts = spark.createDataFrame([(1, 3), (6, 1)], "id long, degree long")
    source = lambda least: spark.createDataFrame([(0, 4, least)], "s long, ds long, least double")
    assert sorted(map(tuple, unlinked_similarities(spark, g, accounts, source(0.0)).collect())) == [(0, 1, 0.75), (0, 6, 0.25)]
    assert [tuple(r) for r in unlinked_similarities(spark, g, accounts, source(0.75)).collect()] == [(0, 1, 0.75)]


def test_trip_distance_haversine(spark):
    trips = spark.createDataFrame([(1, "A", "B"), (2, "A", None), (3, "A", "Z")], "trip_id long, sstation string, estation string")
    st = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 1.0)], "station_name string, lat double, lon double")
    got = {r.trip_id: r.distance_km for r in trip_distances(trips, st).collect()}
    assert got[1] == pytest.approx(6371 * np.pi / 180, rel=1e-9)
    assert got[2] is None and got[3] is None


def test_clique_percolation_brute_force(spark):
    n, edges = 24, _random_graph(n=24, p=0.25, seed=6)
    nodes, g = _frames(spark, n, edges)
    got = {}
    for r in gr.clique_percolation(spark, nodes, g).collect():
        got.setdefault(r.community, set()).add(r.user_id)
    adj = _adj(n, edges)
    tris = [t for t in itertools.combinations(range(n), 3)
            if t[1] in adj[t[0]] and t[2] in adj[t[0]] and t[2] in adj[t[1]]]
    parent = list(range(len(tris)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(range(len(tris)), 2):
        if len(set(tris[a]) & set(tris[b])) == 2:
            parent[find(a)] = find(b)
    comms = {}
    for i, t in enumerate(tris):
        comms.setdefault(find(i), set()).update(t)
    want = {min(c): c for c in comms.values()}
    rest = set(range(n)) - set().union(*comms.values()) if comms else set(range(n))
    if rest:
        want[-1] = rest
    assert got == want


def test_label_propagation_matches_numpy(spark):
    n, edges = 25, _random_graph(n=25, p=0.15, seed=8)
    nodes, g = _frames(spark, n, edges)
    seeds = [0, 1, 2]
    got = {r.user_id: (r.label, r.score) for r in gr.label_propagation(spark, nodes, g, seeds).collect()}
    a = np.zeros((n, n))
    for x, y in edges:
        a[x, y] = a[y, x] = 1
    deg = a.sum(1)
    f = np.zeros((n, len(seeds)))
    for k, s in enumerate(seeds):
        f[s, k] = 1.0
    for _ in range(100):
        new = np.zeros_like(f)
        nz = deg > 0
        new[nz] = (a[nz] @ f) / deg[nz, None]
        for k, s in enumerate(seeds):
            new[s] = 0.0
            new[s, k] = 1.0
        change = np.abs(new - f).max()
        f = new
        if change < 1e-4:
            break
    for v in range(n):
        if v in seeds:
            continue
        if f[v].max() > 0:
            k = int(np.argmax(f[v]))
            assert got[v][0] == seeds[k] and got[v][1] == pytest.approx(f[v, k], abs=1e-9)
        else:
            assert v not in got


def test_shortest_walk_in_directed_graphs(spark):
    rng = np.random.default_rng(4)
    pairs = {(int(a), int(b)) for a, b in rng.integers(0, 40, (70, 2)) if a != b} | {(100, 101), (101, 102), (102, 103), (103, 104)}
    edges = spark.createDataFrame(sorted(pairs), "src long, dst long")
    for source, target in [(0, 7), (3, 21), (100, 104), (104, 100), (5, 5)]:
        hops, frontier = {source: 0}, [source]
        while frontier:
            frontier = sorted({b for a, b in pairs if a in frontier} - hops.keys())
            hops |= dict.fromkeys(frontier, max(hops.values()) + 1)
        walk = gr.shortest_walk(spark, edges, source, target)
        if target not in hops:
            assert walk == []
        else:
            assert len(walk) == hops[target] + 1 and (walk[0], walk[-1]) == (source, target)
            assert all(step in pairs for step in zip(walk, walk[1:]))


def test_triangles_over_many_groups(spark, monkeypatch):
    n, edges = 24, _random_graph(n=24, p=0.25, seed=6)
    nodes, g = _frames(spark, n, edges)
    rows = lambda df: sorted(map(tuple, df.collect()))
    whole = [rows(f()) for f in (lambda: tr.triples(g), lambda: tr.triangle_counts(g), lambda: gr.clique_percolation(spark, nodes, g))]
    monkeypatch.setattr(tr, "GROUP_EDGES", 30)
    split = [rows(f()) for f in (lambda: tr.triples(g), lambda: tr.triangle_counts(g), lambda: gr.clique_percolation(spark, nodes, g))]
    assert split == whole
    assert dict(whole[1]) == {v: k for v in range(n) if (k := sum(v in t for t in whole[0]))}
    assert len(split[0]) == len(set(split[0])) > 10


def test_hop_counts_of_many_sources(spark, monkeypatch):
    monkeypatch.setattr(gr, "SOURCES_AT_ONCE", 2)
    n, edges = 30, _random_graph(seed=2)
    _, g = _frames(spark, n, edges)
    src = spark.createDataFrame([(s, s) for s in (0, 5, 9)], "source long, node long")
    want = gr.bfs_levels(spark, g, src).groupBy("source", "hops").count()
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(gr.hop_counts(spark, g, [0, 5, 9])) == rows(want)
