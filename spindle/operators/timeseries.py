"""Point-in-time joins and expanding statistics over keyed time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_asof(left: DataFrame, right: DataFrame, by: list[str], left_time: str, right_time: str,
              value: str | list[str], out: str | list[str], delay: int = 0) -> DataFrame:
    """Attach to every left row the ``value`` of the latest right row of the
    same ``by`` key whose ``right_time + delay`` is at or before ``left_time``
    (NULL when none). With lists, each column of ``value`` gives one of ``out``,
    from the latest row where it is not NULL.

    Both sides are tagged and unioned, then one window per key carries the
    last right value forward (right rows sort before left rows at equal
    times). This is a single shuffle on the key with no inequality join; a
    key's rows are one entity's history, so no task sees more than one key's
    timeline.
    """
    values, names = ([value], [out]) if isinstance(value, str) else (value, out)
    others = [c for c in left.columns if c not in by]
    l_ = left.select(*by, *others, F.col(left_time).cast("long").alias("_t"), F.lit(1).alias("_side"),
                     *[F.lit(None).cast(right.schema[v].dataType).alias(f"_v_{v}") for v in values])
    r_ = right.select(*by, *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in others],
                      (F.col(right_time).cast("long") + delay).alias("_t"), F.lit(0).alias("_side"),
                      *[F.col(v).alias(f"_v_{v}") for v in values])
    w = Window.partitionBy(*by).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    latest = [F.last(f"_v_{v}", ignorenulls=True).over(w).alias(name) for v, name in zip(values, names)]
    return (l_.unionByName(r_).select(*left.columns, "_side", *latest)
            .where(F.col("_side") == 1).drop("_side"))


def expanding_prior_means(rows: DataFrame, by: list[str], time: str, stats: list[str],
                          spine: list[int]) -> DataFrame:
    """For every key and every time on ``spine`` (days without rows included),
    the count of rows at that time and strictly earlier, and the mean of each
    statistic over the earlier ones (NULLs skipped; NULL when there are none).

    Rows are first reduced to per-(key, time) sums and counts, and one running-sum
    window with a frame ending at the previous row gives every prefix at once. Each
    prefix holds for the times after the previous row up to its own; a last row
    without a time stands for those after all rows. Times that are not on ``spine``
    and keys with a NULL count no rows.
    """
    counts = F.col(time).isin(spine)
    for k in by:
        counts = counts & F.col(k).isNotNull()
    counted = rows.select(*by, *[F.when(counts, F.col(c)).alias(c) for c in [time, *stats]])
    ends = rows.select(*by, *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in [time, *stats]])
    sums = counted.union(ends).groupBy(*by, F.col(time).alias("_t")).agg(
        F.count(time).alias("_n"),
        *[F.sum(s).alias(f"_s_{s}") for s in stats], *[F.count(s).alias(f"_c_{s}") for s in stats])
    ordered = Window.partitionBy(*by).orderBy(F.col("_t").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    means = [(F.sum(f"_s_{s}").over(before) / F.sum(f"_c_{s}").over(before)).alias(f"mean_{s}") for s in stats]
    prefixes = sums.select(*by, "_t", "_n", F.lag("_t").over(ordered).alias("_after"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("n_prior"), *means)
    day = F.col(time)
    return (prefixes.withColumn(time, F.explode(F.array(*[F.lit(d) for d in spine])))
            .where((F.col("_after").isNull() | (day > F.col("_after"))) & (F.col("_t").isNull() | (day <= F.col("_t"))))
            .select(*by, day.cast("int").alias(time), F.when(day == F.col("_t"), F.col("_n")).otherwise(0).alias("n_now"),
                    "n_prior", *[f"mean_{s}" for s in stats]))
