"""Exact k-means over integer vectors that skips distances by bounds on the centroids' movement."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import cut
from spindle.sources.tables import read_table

CLUSTERS = 8
ROUNDS = 10
COMPONENTS = 64
#: Components are rounded down to multiples of one over this number.
SCALE = 1024
SEED = 3
#: Larger components would let squared distances outgrow 64 bits.
LARGEST = 2**27

STATE = "_id string, _vector binary, _cluster int, _before int, _near double, _next double, _seen int"


def integer_vectors(rows: DataFrame, key: str, vector: str, components: int) -> DataFrame:
    """``_id, _vector`` of the usable rows; ``_vector`` holds 32-bit integers."""
    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, v in batch.itertuples(index=False):
                v = np.floor(SCALE * np.array([] if v is None else v, dtype=np.float64))  # a null component becomes NaN
                if len(v) == components and (np.abs(v) < LARGEST).all():
                    out.append((name, v.astype("<i4").tobytes()))
            yield pd.DataFrame(out, columns=["_id", "_vector"])

    return rows.select(F.col(key).cast("string"), vector).mapInPandas(scale, "_id string, _vector binary")


def points_of(batch: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(batch["_vector"]), dtype="<i4").reshape(len(batch), -1).astype(np.int64)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid."""
    out = np.empty((len(points), len(centroids)), dtype=np.int64)
    for j, centroid in enumerate(centroids):
        off = points - centroid
        out[:, j] = np.einsum("ij,ij->i", off, off)
    return out


class Movement:
    """How far the centroids lie from where they were in every earlier round."""

    def __init__(self, history: list[np.ndarray]):
        past = np.stack(history).astype(np.float64)
        self.own = np.linalg.norm(past - past[-1], axis=2)
        others = np.repeat(self.own[:, None, :], len(past[-1]), axis=1)
        others[:, range(len(past[-1])), range(len(past[-1]))] = 0.0
        self.others = others.max(axis=2)  # the farthest move among all other centroids

    def settled(self, cluster: np.ndarray, near: np.ndarray, following: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Whether a point's cluster must still be the nearest one, by the distances found in round ``seen``."""
        return (near + self.own[seen, cluster]) * (1 + 1e-9) < (following - self.others[seen, cluster]) * (1 - 1e-9)


def assign(history: list[np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A step that moves every point to its nearest centroid of the last round in ``history``; ties go to the smaller number.

    A point keeps two distances from the round in which it was last measured: to
    its own centroid and to the next nearest. They are loosened by how far the
    centroids have moved since then, from that round's place to today's. Only
    points for which this leaves a doubt are measured again.
    """
    now, last = history[-1], len(history) - 1

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        movement = Movement(history)
        for batch in batches:
            cluster, near, following, seen = (batch[c].to_numpy(copy=True) for c in ("_cluster", "_near", "_next", "_seen"))
            before = cluster.copy()
            doubt = np.flatnonzero((seen < 0) | ~movement.settled(cluster, near, following, seen))
            if len(doubt):
                found = squared_distances(points_of(batch.iloc[doubt]), now)
                at = np.arange(len(doubt))
                cluster[doubt] = nearest = found.argmin(axis=1)
                near[doubt] = np.sqrt(found[at, nearest])
                found[at, nearest] = np.iinfo(np.int64).max
                following[doubt] = np.sqrt(found.min(axis=1)) if len(now) > 1 else np.inf
                seen[doubt] = last
            yield batch.assign(_cluster=cluster, _before=before, _near=near, _next=following, _seen=seen)

    return step


def changed_sums(clusters: int, components: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A step that adds up what the points that changed cluster bring to each cluster; place ``components`` holds their number."""
    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((clusters, components + 1), dtype=np.int64)
        for batch in batches:
            batch = batch[batch["_cluster"] != batch["_before"]]
            if len(batch):
                points = np.pad(points_of(batch), ((0, 0), (0, 1)), constant_values=1)
                for j in range(clusters):
                    sums[j] += (points[(batch["_cluster"] == j).to_numpy()].sum(axis=0)
                                - points[(batch["_before"] == j).to_numpy()].sum(axis=0))
        cluster, place = np.nonzero(sums)
        yield pd.DataFrame({"cluster": cluster, "place": place, "total": sums[cluster, place]})

    return step


def centroid_clusters(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
                      rounds: int = ROUNDS, components: int = COMPONENTS, seed: int = SEED) -> DataFrame:
    """Cluster vectors by ``rounds`` rounds of k-means in whole numbers, so that the result does not depend on the order of sums.

    Components are multiplied by ``SCALE`` and rounded down. The first centroids
    are vectors drawn by a hash of their key. A round sends each centroid to the
    tasks and brings back one sum per centroid and component. The points stay
    where they are, in memory or on the executors' disks; those of a lost executor
    are computed again.

    Returns ``key, cluster, distance, cluster_inertia, inertia, centroid``; distances
    are squared, and the inertias add them up over the cluster and over all.
    Left out are vectors that are null, of another length, or hold null or
    non-finite components or some of 131,072 or more. Equal vectors share a cluster. With
    fewer usable vectors than ``clusters`` each starts a cluster. An empty table gives an
    empty result. Keys may repeat or be null. Other columns are not read.
    """
    spark, kind = rows.sparkSession, rows.schema[key].dataType
    vectors = integer_vectors(rows, key, vector, components)
    state = vectors.select("*", F.lit(-1).alias("_cluster"), F.lit(-1).alias("_before"), F.lit(0.0).alias("_near"),
                           F.lit(0.0).alias("_next"), F.lit(-1).alias("_seen")).persist(StorageLevel.MEMORY_AND_DISK)
    first = (state.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("_id", F.lit(""))), 256), "_vector")
             .select("_vector").limit(clusters).toPandas())
    history = [points_of(first) if len(first) else np.zeros((1, components), dtype=np.int64)]
    totals = np.zeros((len(history[0]), components + 1), dtype=np.int64)
    for r in range(rounds + 1):
        earlier, state = state, state.mapInPandas(assign(history), STATE).persist(StorageLevel.MEMORY_AND_DISK)
        sums = state.mapInPandas(changed_sums(len(totals), components), "cluster int, place int, total long")
        for cluster, place, total in sums.groupBy("cluster", "place").agg(F.sum("total")).collect():
            totals[cluster, place] += total
        earlier.unpersist()
        if r < rounds:
            size = totals[:, components:]
            history.append(np.where(size > 0, totals[:, :components] // np.maximum(size, 1), history[-1]))
    now = history[-1]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            off = points_of(batch) - now[batch["_cluster"]] if len(batch) else np.zeros((0, components), dtype=np.int64)
            yield pd.DataFrame({"_id": batch["_id"], "cluster": batch["_cluster"], "distance": np.einsum("ij,ij->i", off, off)})

    measured = cut(state.mapInPandas(measure, "_id string, cluster int, distance long"))
    state.unpersist()
    inertia = dict(measured.groupBy("cluster").agg(F.sum("distance")).collect())
    about = spark.createDataFrame([(j, inertia[j], sum(inertia.values()), now[j].tolist()) for j in inertia],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (measured.join(F.broadcast(about), "cluster")
            .select(F.col("_id").cast(kind).alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all embedding vectors; each centroid is given by the SHA-256 of its components."""
    found = centroid_clusters(read_table(spark, data_dir, "embeddings"))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(components, 256)).drop("centroid")
