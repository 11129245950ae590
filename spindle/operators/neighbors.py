"""Exact nearest neighbours between two tables of vectors.

Vectors are grouped around pivots, a bounded sample of the stored rows. A query is
first compared with one block of its own cell; the distance of the k-th neighbour
found there rules out every cell that lies further away, by the triangle inequality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.session import checkpoint

QUERY_BLOCK = 4096
STORED_BLOCK = 16384
QUERY_SLICE = 256  # queries compared at once within a task
#: Most pivots; they travel to every task.
MAX_PIVOTS = 512
NEAR = "query_id long, neighbor_id long, distance double"
BLOCKS = ["cell", "part", "to_cell", "to_part"]


def _block_top_k(queries: pd.DataFrame, stored: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest rows of ``stored`` for each of ``queries``. The expanded distance form
    picks the candidates: every row that its rounding error allows to be among the k
    nearest or to tie with the last of them. They are measured exactly."""
    found = []
    if len(queries) and len(stored):
        rows, ids = np.stack(stored["vector"].to_numpy()), stored["id"].to_numpy()
        squares, nth = (rows * rows).sum(axis=1), min(k, len(rows)) - 1
        for start in range(0, len(queries), QUERY_SLICE):
            part = queries.iloc[start:start + QUERY_SLICE]
            points = np.stack(part["vector"].to_numpy())
            own = (points * points).sum(axis=1)
            approx = own[:, None] + squares[None, :] - 2.0 * points @ rows.T
            reach = np.partition(approx, nth, axis=1)[:, nth] + 1e-12 * rows.shape[1] * (own + squares.max())
            for i, query_id in enumerate(part["id"]):
                near = np.flatnonzero(approx[i] <= reach[i])
                distance = np.sqrt(((rows[near] - points[i]) ** 2).sum(axis=1))
                order = np.lexsort((ids[near], distance))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "neighbor_id": ids[near][order],
                                           "distance": distance[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "neighbor_id": [], "distance": []})


def _to_pivots(vectors: pd.Series, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot."""
    rows = np.stack(vectors.to_numpy())
    return np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def choose_pivots(stored: DataFrame, block: int) -> np.ndarray:
    """One stored vector for every ``block`` rows, at most ``MAX_PIVOTS``, chosen by a hash of the id."""
    wanted = min(MAX_PIVOTS, math.ceil(stored.count() / block))
    return np.array([r["v"] for r in stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).collect()])


def in_cells(vectors: DataFrame, pivots: np.ndarray, block: int) -> DataFrame:
    """(id, vector, cell, part, parts, radius): every vector in the cell of its nearest pivot.
    A cell is cut into ``parts`` of about ``block`` rows; ``radius`` is the distance of its farthest row."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                away = _to_pivots(batch["vector"], pivots)
                yield batch.assign(cell=away.argmin(axis=1), reach=away.min(axis=1))

    placed = checkpoint(vectors.sparkSession, vectors.select(F.col("vec_id").alias("id"), F.col("v").alias("vector")).mapInPandas(
        place, "id long, vector array<double>, cell int, reach double"))
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"), F.max("reach").alias("radius"))
    return (placed.join(F.broadcast(sizes), "cell")  # a row for each pivot at most
            .select("id", "vector", "cell", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), "parts", "radius"))


def cell_sizes(stored: DataFrame) -> DataFrame:
    return stored.groupBy(F.col("cell").alias("to_cell")).agg(F.max("parts").alias("to_parts"), F.max("radius").alias("to_radius"))


def home_visits(queries: DataFrame, stored: DataFrame) -> DataFrame:
    """Each query with one block of stored rows (``to_cell, to_part``) of its own cell."""
    return (queries.join(F.broadcast(cell_sizes(stored)), F.col("cell") == F.col("to_cell"))
            .select("id", "vector", "cell", "part", "to_cell", F.pmod("part", "to_parts").alias("to_part")))


def further_visits(queries: DataFrame, stored: DataFrame, found: DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    """Each query with every other block that may hold a row as near as the k-th of those ``found``."""
    sizes = cell_sizes(stored)
    radius = np.full(len(pivots), -np.inf)
    for r in sizes.collect():
        radius[r["to_cell"]] = r["to_radius"]
    bounds = found.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count(F.lit(1)) >= k, F.max("distance")).alias("bound"))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                away = _to_pivots(batch["vector"], pivots)
                # A row of another cell is nearer to that cell's pivot than to the query's own one.
                least = np.maximum(away - radius, (away - away.min(axis=1, keepdims=True)) / 2)
                bound = batch["bound"].astype(float).fillna(np.inf).to_numpy()[:, None]
                near = ~(least > bound + 1e-9 * away)
                yield batch.drop(columns="bound").assign(cells=[np.flatnonzero(row) for row in near])

    chosen = checkpoint(queries.sparkSession, queries.join(bounds, "id", "left").select("id", "vector", "cell", "part", "bound").mapInPandas(
        look, "id long, vector array<double>, cell int, part int, cells array<int>"))
    blocks = (chosen.withColumn("to_cell", F.explode("cells")).join(F.broadcast(sizes), "to_cell")
              .withColumn("to_part", F.explode(F.sequence(F.lit(0), F.col("to_parts") - 1))))
    seen = (F.col("to_cell") == F.col("cell")) & (F.col("to_part") == F.pmod("part", "to_parts"))
    return blocks.where(~seen).select("id", "vector", *BLOCKS)


def compare(visits: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """(query_id, neighbor_id, distance): the k nearest rows in every block that a query visits.
    A task holds one block of queries and one of stored rows."""
    met = visits.select(*[F.col(c).alias(c) for c in BLOCKS]).distinct()  # aliases keep the two sides' columns apart
    needed = (stored.select("id", "vector", F.col("cell").alias("to_cell"), F.col("part").alias("to_part"))
              .join(met, ["to_cell", "to_part"]).select("id", "vector", *BLOCKS))
    return (visits.groupBy(*BLOCKS).cogroup(needed.groupBy(*BLOCKS))
            .applyInPandas(lambda q, s: _block_top_k(q, s, k), NEAR))


def knn_join(queries: DataFrame, stored: DataFrame, k: int, query_block: int = QUERY_BLOCK,
             stored_block: int = STORED_BLOCK) -> DataFrame:
    """(query_id, rank, neighbor_id, distance): the k nearest stored rows of each
    query by Euclidean distance, ties by id. Both tables hold ``vec_id`` and ``v``, an
    array of doubles of one length. Blocks that can't hold a neighbour are never compared,
    and only the pivots pass through Spark's driver. An empty side gives an empty result."""
    pivots = choose_pivots(stored, stored_block)
    if len(pivots):
        asked, kept = in_cells(queries, pivots, query_block), in_cells(stored, pivots, stored_block)
        first = checkpoint(stored.sparkSession, compare(home_visits(asked, kept), kept, k))
        near = first.union(compare(further_visits(asked, kept, first, pivots, k), kept, k))
    else:
        near = stored.sparkSession.createDataFrame([], NEAR)
    w = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return (near.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("query_id", "rank", "neighbor_id", "distance"))
