"""Balanced shards that keep copies of a text together."""

from __future__ import annotations

from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import buckets_for, cut, running_total
from spindle.sources.tables import read_table

SHARDS = 16


def placed_by(bounds: list[int], rank: Column) -> Column:
    """The number of the stretch that ``rank`` falls into; ``bounds`` are the stretches' ends."""
    return sum((F.when(rank >= end, 1).otherwise(0) for end in bounds[:-1]), F.lit(0))


def propagate(state: DataFrame, quotas: list[int]) -> DataFrame:
    """Move members of groups towards their group's fullest shard until no move is left.

    ``state`` has ``_group, _shard, _n``: how many of a group's rows lie in a
    shard. In each round the rows outside the group's fullest shard with room
    ask to move there, and a shard accepts them up to its quota. A move always
    goes to where the group has more rows, so the rounds come to an end.
    """
    shards = len(quotas)
    while True:
        held = {row["_shard"]: row["n"] for row in state.groupBy("_shard").agg(F.sum("_n").alias("n")).collect()}
        room = F.array(*[F.lit(quotas[s] - held.get(s, 0)) for s in range(shards)])
        here = F.struct("_n", F.xxhash64("_group", "_shard"), "_shard")
        best = F.max(F.when(room[F.col("_shard")] > 0, here)).over(Window.partitionBy("_group"))
        asking = (state.withColumn("_best", best).where(F.col("_best") > here)
                  .select("_group", "_shard", "_n", F.col("_best._shard").alias("_to"),
                          F.concat_ws(":", "_group", "_shard").alias("_row")))
        asking = cut(asking)
        rows = asking.count()
        if rows == 0:
            return state
        queue = running_total(asking, ["_to"], "_row", F.col("_n"), "_before", buckets_for(rows))
        moves = (queue.withColumn("_moved", F.least("_n", room[F.col("_to")] - F.col("_before")))
                 .where(F.col("_moved") > 0))
        state = cut(state.union(moves.select("_group", "_shard", -F.col("_moved")))
                    .union(moves.select("_group", "_to", "_moved"))
                    .groupBy("_group", "_shard").agg(F.sum("_n").alias("_n")).where(F.col("_n") > 0))


def regroup(state: DataFrame, quotas: list[int]) -> DataFrame:
    """Let the shards exchange the rows of all groups that lie in several of them.

    These groups leave their shards together and are laid end to end over the
    room that is then free. Every shard can be full before and after. Only a
    group across the border between two shards' room stays split, so fewer groups
    than shards do.
    """
    split = cut(state.groupBy("_group").agg(F.sum("_n").alias("_n"), F.count("*").alias("_parts")).where("_parts > 1")
                .select("_group", "_n", F.lit(0).alias("_all")))
    groups = split.count()
    if groups == 0:
        return state
    whole = state.join(split.select("_group"), "_group", "left_anti")
    held = {row["_shard"]: row["n"] for row in whole.groupBy("_shard").agg(F.sum("_n").alias("n")).collect()}
    ends = list(accumulate((quota - held.get(s, 0) for s, quota in enumerate(quotas)), initial=0))
    queue = running_total(split, ["_all"], "_group", F.col("_n"), "_before", buckets_for(groups))
    parts = [F.struct(F.lit(s).alias("_shard"), (F.least(F.lit(end), F.col("_before") + F.col("_n"))
                                                 - F.greatest(F.lit(start), "_before")).alias("_n"))
             for s, (start, end) in enumerate(pairwise(ends))]
    return cut(whole.unionByName(queue.select("_group", F.inline(F.array(*parts))).where(F.col("_n") > 0)))


def balanced_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal rows into ``shards`` parts whose row counts differ by at most one, splitting few groups of equal texts.

    Rows with equal texts are linked. They start evenly spread and then move by
    balanced label propagation (see ``propagate``). Where full shards keep groups
    apart, they exchange rows (see ``regroup``). A group larger than a shard fills
    several. Rows without a copy fill what room is left.

    Returns ``key, size, text_crc32, shard, slot``: ``size`` is the text's UTF-8
    bytes plus one and ``slot`` counts from 0 within the shard. A null text
    counts as empty. Rows that repeat a key are placed separately. An empty
    table gives an empty result. Other columns are not read.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = cut(docs.select(F.col(key).alias("_id"), (F.octet_length(content) + 1).cast("long").alias("size"),
                           F.crc32(content.cast("binary")).alias("text_crc32"), F.sha2(content, 256).alias("_group")))
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    buckets = buckets_for(total)

    groups = rows.groupBy("_group").count().where("count > 1").select("_group")
    linked = cut(running_total(rows.join(groups, "_group", "left_semi").select(*rows.columns).withColumn("_all", F.lit(0)),
                               ["_all"], "_id", F.lit(1), "_rank", buckets).drop("_all"))
    start = linked.groupBy("_group", F.pmod("_rank", F.lit(shards)).cast("int").alias("_shard")).agg(F.count("*").alias("_n"))
    state = propagate(regroup(propagate(cut(start), quotas), quotas), quotas)

    earlier = Window.partitionBy("_group").orderBy("_shard").rowsBetween(Window.unboundedPreceding, 0)
    spans = state.withColumn("_end", F.sum("_n").over(earlier)).withColumn("_start", F.col("_end") - F.col("_n")).drop("_n")
    member = running_total(linked.drop("_rank"), ["_group"], "_id", F.lit(1), "_rank", buckets)
    together = (member.join(spans, "_group").where((F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_end")))
                .select("_id", "size", "text_crc32", F.col("_shard").alias("shard")))

    held = {row["_shard"]: row["n"] for row in state.groupBy("_shard").agg(F.sum("_n").alias("n")).collect()}
    bounds = list(accumulate(quotas[s] - held.get(s, 0) for s in range(shards)))
    single = running_total(rows.join(groups, "_group", "left_anti").select("_id", "size", "text_crc32", F.lit(0).alias("_all")),
                           ["_all"], "_id", F.lit(1), "_rank", buckets)
    alone = single.select("_id", "size", "text_crc32", placed_by(bounds, F.col("_rank")).cast("int").alias("shard"))
    return (running_total(cut(together.union(alone)), ["shard"], "_id", F.lit(1), "slot", buckets)
            .select(F.col("_id").alias(key), "size", "text_crc32", "shard", "slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards under the law ``rows``: shard counts differ by at most one."""
    return balanced_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
