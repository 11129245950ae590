"""Nearest neighbours and density clusters against brute force."""

import numpy as np
import pytest

from spindle.operators import neighbors


def test_far_blocks_are_never_compared(spark):
    rng = np.random.default_rng(5)
    centres = rng.uniform(-100, 100, (12, 6))
    points = np.vstack([c + rng.normal(size=(60, 6)) for c in centres])
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, v array<double>")
    queries, stored = df.where("vec_id % 5 = 0"), df.where("vec_id % 5 != 0")
    pivots = neighbors.choose_pivots(stored, 24)
    asked, kept = neighbors.in_cells(queries, pivots, 20), neighbors.in_cells(stored, pivots, 24)
    first = neighbors.compare(neighbors.home_visits(asked, kept), kept, 4)
    more = neighbors.further_visits(asked, kept, first, pivots, 4).count()
    blocks = kept.select("cell", "part").distinct().count()
    assert more + queries.count() < queries.count() * blocks / 3

    ids, others = np.arange(0, len(points), 5), np.array([i for i in range(len(points)) if i % 5])
    want = {(int(q), r + 1): int(others[i]) for q in ids
            for r, i in enumerate(np.argsort(np.linalg.norm(points[others] - points[q], axis=1))[:4])}
    got = neighbors.knn_join(queries, stored, 4, query_block=20, stored_block=24).collect()
    assert {(r["query_id"], r["rank"]): r["neighbor_id"] for r in got} == want


def test_repeated_vectors_and_empty_sides(spark):
    stored = spark.createDataFrame([(i, [float(i % 2), 0.0]) for i in range(1, 41)], "vec_id long, v array<double>")
    queries = spark.createDataFrame([(0, [0.4, 0.0])], "vec_id long, v array<double>")
    got = neighbors.knn_join(queries, stored, 25, stored_block=4).orderBy("rank").collect()
    assert [r["neighbor_id"] for r in got] == [*range(2, 41, 2), 1, 3, 5, 7, 9]
    assert neighbors.knn_join(queries, stored.limit(0), 3).count() == 0
    assert neighbors.knn_join(queries.limit(0), stored, 3).count() == 0


def brute_force_clusters(points, eps, least):
    near = ((points[:, None] - points[None]) ** 2).sum(-1) <= eps * eps
    core = near.sum(1) >= least
    group = np.where(core, np.arange(len(points)), len(points))
    while True:
        new = np.where(core, np.where(near & core[None], group[None], len(points)).min(1), len(points))
        if (new == group).all():
            break
        group = new
    group = np.where(core, group, np.where(near & core[None], group[None], len(points)).min(1))
    names = {g: int(np.flatnonzero(group == g)[0]) for g in set(group.tolist()) if g < len(points)}
    return {i: (names.get(int(g), -1), bool(c)) for i, (g, c) in enumerate(zip(group, core))}
