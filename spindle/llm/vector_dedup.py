"""Near-duplicate vectors by sorted projection passes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import cut
from spindle.llm.components import connected_components
from spindle.sources.tables import read_table

MIN_COSINE = 0.9
#: Neighbours in sort order that each vector is compared with on either side.
WINDOW = 40
#: Share of the pairs at exactly ``MIN_COSINE`` that the passes may miss by expectation.
MISSED = 0.02
#: More passes follow until this share of the links of some sample vectors is found.
RECALL = 0.95
#: Vectors whose links are looked up among all vectors to measure that share.
MEASURED = 512
HASH_BITS = 62
SEED = 20_240
#: Vectors of one group that meet as one side of a matrix product.
BLOCK = 2048

KEYED = "_pass int, _size int, _hash long, _id long, _vector binary"


def passes_for(rows: int) -> int:
    """Sort orders needed so that a pair at ``MIN_COSINE`` meets in one of them.

    Two vectors lie within a window if their hashes agree until about ``WINDOW``
    rows are left; each hash agrees with a chance given by their angle.
    """
    bits = max(0.0, math.log2(max(rows, 2) / WINDOW))
    meet = (1 - math.acos(MIN_COSINE) / math.pi) ** bits
    return 1 if meet > 1 - MISSED else math.ceil(math.log(MISSED) / math.log(1 - meet))


def unit_vectors(column: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(v, dtype=np.float64) for v in column])


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """``_id, _size, _vector`` of the rows whose vector has a direction; ``_vector`` holds doubles of length one."""
    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, v in batch.itertuples(index=False):
                v = np.array([np.nan] if v is None else v, dtype=np.float64)  # a null component becomes NaN
                peak = np.abs(v).max(initial=0.0)
                if np.isfinite(peak) and peak > 0:
                    v = v / peak
                    out.append((key, len(v), (v / np.linalg.norm(v)).tobytes()))
            yield pd.DataFrame(out, columns=["_id", "_size", "_vector"])

    return rows.select("_id", vector).mapInPandas(scale, "_id long, _size int, _vector binary")


def hashed(vectors: DataFrame, passes: range) -> DataFrame:
    """One row per vector and pass; ``_hash`` joins the signs of random projections, first sign first."""
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby("_size"):
                units = unit_vectors(part["_vector"])
                for p in passes:
                    planes = np.random.default_rng([SEED, p, int(size)]).standard_normal((int(size), HASH_BITS))
                    signs = (units @ planes > 0).astype(np.int64)
                    yield pd.DataFrame({"_pass": p, "_size": part["_size"], "_hash": signs @ (1 << np.arange(HASH_BITS)[::-1]),
                                        "_id": part["_id"], "_vector": part["_vector"]})

    return vectors.mapInPandas(project, KEYED)


def window_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between sorted rows at most ``WINDOW`` apart: each linked vector with the smallest id of its local group."""
    ids, root = rows["_id"].to_numpy(), np.arange(len(rows))
    order, size = rows["_pass"].to_numpy(), rows["_size"].to_numpy()
    pairs = []
    for _, part in rows.reset_index(drop=True).groupby(["_pass", "_size"], sort=False):
        units, at = unit_vectors(part["_vector"]), part.index.to_numpy()
        for step in range(1, min(WINDOW, len(at) - 1) + 1):
            near = np.flatnonzero(np.einsum("ij,ij->i", units[:-step], units[step:]) >= MIN_COSINE)
            pairs.append(np.stack([at[near], at[near + step]]))
    a, b = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), dtype=np.int64)
    while True:  # the lowest row number spreads over each local group
        low = np.minimum(root[a], root[b])
        changed = root.copy()
        np.minimum.at(changed, a, low)
        np.minimum.at(changed, b, low)
        changed = changed[changed]
        if (changed == root).all():
            break
        root = changed
    linked = np.flatnonzero(root != np.arange(len(rows)))
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]}).drop_duplicates()


def sorted_pass_links(keyed: DataFrame, partitions: int) -> DataFrame:
    """Compare neighbours in every sort order, first inside each task, then across the borders between tasks."""
    empty = {"a": None, "b": None, "_border": None, "_place": None, "_pass": None, "_size": None, "_hash": None, "_id": None, "_vector": None}
    schema = f"a long, b long, _border int, _place int, {KEYED}"

    def border(rows: pd.DataFrame, number: int) -> pd.DataFrame:
        return rows.assign(a=None, b=None, _border=number, _place=TaskContext.get().partitionId())[list(empty)]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, tail, head = TaskContext.get().partitionId(), None, None
        for batch in batches:
            rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
            if head is None or len(head) < WINDOW:
                head = rows.head(WINDOW)
            yield window_links(rows).assign(**{c: None for c in list(empty)[2:]})
            tail = rows.tail(WINDOW)
        if tail is not None:
            yield border(head, number - 1)
            yield border(tail, number)

    found = cut(keyed.repartitionByRange(partitions, "_pass", "_size", "_hash", "_id")
                .sortWithinPartitions("_pass", "_size", "_hash", "_id").mapInPandas(compare, schema))
    borders = (found.where(F.col("_border").isNotNull()).groupBy("_border")
               .applyInPandas(lambda rows: window_links(rows.sort_values(["_place", "_pass", "_size", "_hash", "_id"])), "a long, b long"))
    return found.where(F.col("a").isNotNull()).select("a", "b").union(borders)


def measured_recall(vectors: DataFrame, groups: DataFrame) -> float:
    """The share of the links of ``MEASURED`` vectors, each compared with all vectors, that lie within the groups found."""
    some = vectors.orderBy(F.xxhash64(F.lit(SEED), "_id")).limit(MEASURED).toPandas()
    sides = {size: (part["_id"].to_numpy(), unit_vectors(part["_vector"])) for size, part in some.groupby("_size")}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby("_size"):
                if size in sides:
                    ids, units = sides[size]
                    row, column = np.nonzero(unit_vectors(part["_vector"]) @ units.T >= MIN_COSINE)
                    yield pd.DataFrame({"a": part["_id"].to_numpy()[row], "b": ids[column]})

    links = vectors.mapInPandas(compare, "a long, b long").where("a <> b")
    for side in "ab":
        links = links.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}")), side, "left")
    together = F.coalesce(F.col("group_a") == F.col("group_b"), F.lit(False))
    found = links.agg(F.avg(together.cast("double"))).first()[0]
    return 1.0 if found is None else found


def link_counts(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """``_id, n_links``: how many vectors of its group each vector is linked with, without pairing a tight group.

    Vectors within half the greatest angle of their group's mean are all linked
    with one another, so they are only counted. The others are compared with the
    whole group, block by block.
    """
    half = math.cos(math.acos(MIN_COSINE) / 2) + 1e-9
    members = cut(vectors.join(groups, vectors["_id"] == groups["node"]).select("component", "_id", "_vector"))

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(v) for v in rows["_vector"]], axis=0)
        return pd.DataFrame({"component": rows["component"].iloc[:1], "_vector": [total.tobytes()]})

    parts = (members.withColumn("_part", F.pmod(F.xxhash64("_id"), F.lit(64))).groupBy("component", "_part")
             .applyInPandas(add_up, "component long, _vector binary"))
    means = parts.groupBy("component").applyInPandas(add_up, "component long, _vector binary").withColumnRenamed("_vector", "_mean")

    def near_mean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                means = unit_vectors(batch["_mean"])
                length = np.maximum(np.linalg.norm(means, axis=1), 1e-300)
                cosine = np.einsum("ij,ij->i", unit_vectors(batch["_vector"]), means) / length
                yield batch.drop(columns="_mean").assign(_core=cosine >= half)

    placed = cut(members.join(means, "component").mapInPandas(near_mean, "component long, _id long, _vector binary, _core boolean"))
    sizes = placed.groupBy("component").agg(F.count("*").alias("_all"), F.sum(F.col("_core").cast("long")).alias("_cores"))
    inside = placed.where("_core").join(sizes, "component").select("_id", (F.col("_cores") - 1).alias("n_links"))

    loose = sizes.where("_cores < _all").select("component", F.ceil(F.col("_all") / BLOCK).alias("_blocks"),
                                                F.ceil((F.col("_all") - F.col("_cores")) / BLOCK).alias("_outer_blocks"))
    rows = placed.join(loose, "component")
    block = lambda n: F.pmod(F.xxhash64("_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    sides = (rows.where("not _core").select("component", "_id", "_vector", "_core", F.lit(True).alias("_outer"),
                                            block("_outer_blocks").alias("_i"), every("_blocks").alias("_j"))
             .union(rows.select("component", "_id", "_vector", "_core", F.lit(False), every("_outer_blocks"), block("_blocks"))))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        outer, all_ = rows[rows["_outer"]], rows[~rows["_outer"]]
        if outer.empty or all_.empty:
            return pd.DataFrame({"_id": [], "n_links": []})
        linked = unit_vectors(outer["_vector"]) @ unit_vectors(all_["_vector"]).T >= MIN_COSINE
        linked &= outer["_id"].to_numpy()[:, None] != all_["_id"].to_numpy()
        core = all_["_core"].to_numpy()
        return pd.DataFrame({"_id": np.r_[outer["_id"], all_["_id"][core]], "n_links": np.r_[linked.sum(1), linked[:, core].sum(0)]})

    outside = sides.groupBy("component", "_i", "_j").applyInPandas(count, "_id long, n_links long")
    return inside.union(outside).groupBy("_id").agg(F.sum("n_links").alias("n_links"))


def vector_duplicates(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least ``MIN_COSINE`` and keep the smallest id of each linked group.

    The vectors are sorted several times, each time by other random hashes, and
    compared with their neighbours in that order. Verified links of all passes
    form groups, and inside a group every link is counted. Where very many vectors
    are alike, neighbours in order are seldom the nearest ones. So the share of links
    found is measured, and the number of passes doubles until it is high enough.

    Returns ``key, n_links, component_id, kept``, one row per input row. Vectors
    that are null, zero, or hold null or non-finite components link with
    nothing, and so do vectors of different lengths. ``key`` must be an integer
    and unique. An empty table gives an empty result. Other columns are not read.
    """
    rows = rows.select(F.col(key).cast("long").alias("_id"), F.col(vector).alias("_raw"))
    vectors = cut(usable_vectors(rows, "_raw"))
    total = vectors.count()
    passes, groups = range(passes_for(total)), None
    while True:
        found = sorted_pass_links(hashed(vectors, passes), max(1, math.ceil(len(passes) * total / 50_000)))
        groups = cut(connected_components(found if groups is None else found.union(groups)))
        if measured_recall(vectors, groups) >= RECALL:
            break
        passes = range(passes.stop, 2 * passes.stop)
    counts = link_counts(vectors, groups)
    return (rows.select("_id").join(groups.withColumnRenamed("node", "_id"), "_id", "left").join(counts, "_id", "left")
            .select(F.col("_id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "_id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embedding vectors."""
    return vector_duplicates(read_table(spark, data_dir, "embeddings"))
