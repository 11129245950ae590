"""Ranks with averaged ties, top-k, row numbering and paging.

A rank within a group is computed without putting a whole group in one task:
rows are first reduced to (group, value, rows-with-that-value), which is
small even when one group holds a third of the data, and the running count
of strictly better values is taken over those distinct values only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.session import checkpoint


def rank_average(df: DataFrame, by: list[str], value: str, descending: bool = True,
                 out: str = "rank") -> DataFrame:
    """Rank rows by ``value`` within ``by``; tied rows share the mean of their ranks.

    (1, 2.5, 2.5, 4 ...). Uses a count of strictly better values, computed on
    the distinct values per group, then joined back on (group, value).
    """
    ties = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_ties"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = ties.select(
        *by, value,
        (F.coalesce(F.sum("_ties").over(w), F.lit(0)) + (F.col("_ties") + 1) / 2.0)
        .cast("double").alias(out))
    return df.join(ranks, on=[*by, value], how="inner") if by else df.join(ranks, on=value)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of a total ordering (a limit over a sort: Spark plans a
    per-partition top-k and merges k rows per task)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int,
                    out: str = "rank") -> DataFrame:
    """The first k rows per group with a 1-based rank; ``order`` must end with a
    unique tie-break so the result is deterministic."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def page(df: DataFrame, order: list[Column], start: int, limit: int,
         position: str = "position") -> DataFrame:
    """Offset pagination: rows start+1 .. start+limit of the ordering, with their
    1-based position. Only start+limit rows leave each partition."""
    rows = df.orderBy(*order).limit(start + limit)
    w = Window.orderBy(*order)
    return (rows.withColumn(position, F.row_number().over(w).cast("bigint"))
            .where(F.col(position) > start))


def top_k_per_group_salted(df: DataFrame, by: list[str], order: list[Column], k: int,
                           salt_of: str, salts: int = 64, out: str = "rank") -> DataFrame:
    """Top k per group in two stages for groups too large for one task: first
    within (group, hash(salt_of) mod salts), then over the at most k * salts
    survivors of each group. ``order`` must end with a unique tie-break."""
    salt = F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salts))
    w1 = Window.partitionBy(*by, "_salt").orderBy(*order)
    stage = (df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(w1))
             .where(F.col("_r") <= k).drop("_r", "_salt"))
    w2 = Window.partitionBy(*by).orderBy(*order)
    return stage.withColumn(out, F.row_number().over(w2)).where(F.col(out) <= k)


def row_index(df: DataFrame, *order: str | Column, out: str = "row_index") -> DataFrame:
    """Number all rows from 1 in ``order``, whatever its types; NULLs come first.

    The rows are sorted over many tasks and stored with their place in their task.
    Only the tasks' row counts meet in one place. ``order`` should end with a
    unique column, since rows that tie are numbered arbitrarily and by one task.
    """
    placed = checkpoint(df.sparkSession, df.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("_place", F.monotonically_increasing_id()))
    task = F.shiftright("_place", 33)  # the id joins the task's number and the row's place in it
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(task.alias("_task")).count()
              .select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    return (placed.withColumn("_task", task).join(F.broadcast(starts), "_task")
            .withColumn(out, F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1)
            .select(*df.columns, out))
