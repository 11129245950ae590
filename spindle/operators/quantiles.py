"""Exact, linearly interpolated quantiles that scale to hot groups.

``percentile`` keeps every distinct value of a group in one task's memory,
which fails when one group holds a third of a large table. Here each group's
values are first reduced to (value, count) pairs, stored once, spread over range buckets
chosen from approximate quantiles, and numbered with running counts inside
each bucket plus per-bucket offsets. The interpolation endpoints are then
picked by a join on their positions. Only the per-bucket totals and the
quantile positions are small tables; no task sees a whole group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.session import checkpoint


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (NULL is a group)."""
    if not keys:
        return left.crossJoin(right)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


ROWS_PER_BUCKET = 1_000_000


def bucket_count(largest_group: int, rows_per_bucket: int = ROWS_PER_BUCKET, minimum: int = 8) -> int:
    """Buckets needed so that the largest group's buckets hold about
    ``rows_per_bucket`` rows each."""
    return max(minimum, math.ceil(largest_group / rows_per_bucket))


def value_counts(df: DataFrame, by: list[str], value: str, weight: Column | None = None) -> DataFrame:
    """(by..., _v, _c): how often each non-NULL value occurs in its group. ``df`` is read
    once: the counts are stored for all that is taken from them. ``weight`` is the
    number of rows that a row stands for."""
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return checkpoint(df.sparkSession, df.where(F.col(value).isNotNull())
                      .groupBy(*by, F.col(value).cast("double").alias("_v")).agg(rows.alias("_c")))


def moments(counts: DataFrame, by: list[str]) -> DataFrame:
    """(by..., _n, _mean, _m2, _m3, _m4): size, mean and sums of powers of the distance
    from the mean, of each group of ``value_counts``."""
    means = counts.groupBy(*by).agg(F.sum("_c").alias("_n"), (F.sum(F.col("_c") * F.col("_v")) / F.sum("_c")).alias("_mean"))
    off = F.col("_v") - F.col("_mean")
    return join_null_safe(counts, means, by).groupBy(*by, "_n", "_mean").agg(
        *[F.sum(F.col("_c") * F.pow(off, k)).alias(f"_m{k}") for k in (2, 3, 4)])


def positioned_values(df: DataFrame, by: list[str], value: str, buckets: int | None = None) -> DataFrame:
    """Distinct non-NULL values per group with the 1-based position range they
    occupy in the group's sorted order: (by..., _v, _lo_pos, _hi_pos, _n)."""
    return positions(value_counts(df, by, value), by, buckets)


def positions(counts: DataFrame, by: list[str], buckets: int | None = None) -> DataFrame:
    """The same from ``value_counts``.

    When ``buckets`` is not given it is sized from the largest group's number
    of distinct values (one small aggregation), so no bucket of a hot group
    outgrows a task."""
    if buckets is None:
        largest = counts.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
        buckets = bucket_count(largest)
    qs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*by).agg(F.percentile_approx("_v", qs, max(1000, 10 * buckets)).alias("_b"),
                                     F.sum("_c").alias("_n"))
    j = join_null_safe(counts, bounds, by)
    j = j.withColumn("_k", F.size(F.filter("_b", lambda b: b < F.col("_v"))))
    within = Window.partitionBy(*by, "_k").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("_cum", F.sum("_c").over(within))
    before = Window.partitionBy(*by).orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (j.groupBy(*by, "_k").agg(F.sum("_c").alias("_bt"))
               .withColumn("_off", F.coalesce(F.sum("_bt").over(before), F.lit(0))))
    j = join_null_safe(j, offsets.select(*by, "_k", "_off"), [*by, "_k"])
    return j.select(*by, "_v", (F.col("_off") + F.col("_cum") - F.col("_c") + 1).alias("_lo_pos"),
                    (F.col("_off") + F.col("_cum")).alias("_hi_pos"), "_n")


def exact_quantiles(counts: DataFrame, by: list[str], probs: list[float],
                    buckets: int | None = None) -> DataFrame:
    """Long result (by..., p, q) from ``value_counts``: the quantile at each probability
    with linear interpolation between order statistics (position p * (n - 1))."""
    pos = positions(counts, by, buckets)
    groups = counts.groupBy(*by).agg(F.sum("_c").alias("_n"))
    h = F.col("p") * (F.col("_n") - 1)
    targets = (groups.select(*by, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
               .select(*by, "p", (h - F.floor(h)).alias("frac"),
                       F.explode(F.array(
                           F.struct(F.lit("lo").alias("side"), (F.floor(h) + 1).cast("long").alias("at")),
                           F.struct(F.lit("hi").alias("side"), (F.ceil(h) + 1).cast("long").alias("at"))))
                       .alias("t"))
               .select(*by, "p", "frac", "t.side", "t.at"))
    targets = targets.select(*[F.col(c).alias(f"_t_{c}") for c in by], "p", "frac", "side", "at")
    cond = [pos[c].eqNullSafe(targets[f"_t_{c}"]) for c in by] + [
        targets["at"] >= pos["_lo_pos"], targets["at"] <= pos["_hi_pos"]]
    # ``targets`` holds two rows per group and probability.
    hit = pos.join(F.broadcast(targets) if not by else targets, cond).select(
        *[targets[f"_t_{c}"].alias(c) for c in by], "p", "frac", "side", "_v")
    out = hit.groupBy(*by, "p", "frac").agg(
        F.max(F.when(F.col("side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("_v"))).alias("_hi"))
    return out.select(*by, "p", (F.col("_lo") + F.col("frac") * (F.col("_hi") - F.col("_lo"))).alias("q"))


def quantile_columns(df: DataFrame, by: list[str], value: str, probs: dict[str, float],
                     buckets: int | None = None) -> DataFrame:
    """One row per group with a column per named probability."""
    return quantiles_of_counts(value_counts(df, by, value), by, probs, buckets)


def quantiles_of_counts(counts: DataFrame, by: list[str], probs: dict[str, float],
                        buckets: int | None = None) -> DataFrame:
    """The same from ``value_counts``."""
    long = exact_quantiles(counts, by, list(probs.values()), buckets)
    return long.groupBy(*by).agg(*[F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(name)
                                   for name, p in probs.items()])
