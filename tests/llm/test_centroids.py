"""Exact k-means on vectors made up for these tests, against a plain version."""

import hashlib
import math

import numpy as np
import pytest

from spindle.llm.centroids import SCALE, Movement, centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster int, _id string, distance string"


def clustered_by_hand(rows, clusters, rounds, components, seed):
    usable = [(key, [math.floor(SCALE * float(np.float32(x))) for x in v]) for key, v in rows
              if v is not None and len(v) == components and all(x is not None and math.isfinite(x) and abs(x) < 1e5 for x in v)]
    usable.sort(key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest()))
    points = np.array([v for _, v in usable])
    now = points[:clusters]
    for r in range(rounds + 1):
        distances = ((points[:, None] - now[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if r < rounds:
            now = np.array([points[nearest == j].sum(axis=0) // (nearest == j).sum() if (nearest == j).any() else now[j]
                            for j in range(len(now))])
    own = distances.min(axis=1)
    return sorted((str(key), int(j), int(d), int(own[nearest == j].sum()), int(own.sum()), tuple(now[j].tolist()))
                  for (key, _), j, d in zip(usable, nearest, own))


def made_up_vectors(components):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(5, components))
    rows = [(i, (centres[i % 5] + draw.normal(scale=0.3, size=components)).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(60)]
    odd = [None, [], [1.0] * (components - 1), [None] + [1.0] * (components - 1), [math.nan] * components,
           [math.inf] * components, [3e38] * components, [0.0] * components]
    return rows + [(2000 + i, v) for i, v in enumerate(odd)] + [(None, [0.5] * components)]


@pytest.mark.parametrize("clusters", [1, 8])
def test_centroid_clusters(spark, clusters):
    rows = made_up_vectors(6)
    frame = spark.createDataFrame([(key, v, 1, "", "") for key, v in rows], SCHEMA).repartition(3)
    options = dict(clusters=clusters, rounds=10, components=6, seed=3)
    got = sorted((str(r["vec_id"]), r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], tuple(r["centroid"]))
                 for r in centroid_clusters(frame, **options).collect())
    assert got == clustered_by_hand(rows, **options)


def test_few_or_no_vectors(spark):
    assert centroid_clusters(spark.createDataFrame([], SCHEMA)).count() == 0
    few = spark.createDataFrame([(i, [float(i), 0.0], 0, "", "") for i in range(3)], SCHEMA)
    assert [r["distance"] for r in centroid_clusters(few, components=2).collect()] == [0, 0, 0]


def test_bounds_use_the_total_displacement():
    """A centroid that has come back to its old place loosens nothing, however far it has wandered."""
    here, away = np.array([[0, 0], [100, 0]]), np.array([[40, 0], [100, 50]])
    near, following, cluster, seen = np.array([10.0]), np.array([60.0]), np.array([0]), np.array([0])
    assert Movement([here, away, here]).settled(cluster, near, following, seen)
    assert not Movement([here, away]).settled(cluster, near, following, seen)
