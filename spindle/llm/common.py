"""Building blocks shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.session import ensure_checkpoint_dir

#: Rows that one bucket of a running total should hold.
BUCKET_ROWS = 10_000
#: Ids that may be sent to every executor (about 10 MB); larger sets are joined by shuffle.
BROADCAST_IDS = 500_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and continue from the stored rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def buckets_for(rows: int) -> int:
    """Number of buckets that keeps each near ``BUCKET_ROWS`` rows."""
    return max(1, -(-rows // BUCKET_ROWS))


def running_total(df: DataFrame, by: list[str], key: str, value: Column, out: str, buckets: int) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``by`` group that come before this one.

    Rows are ordered by a hash of ``key``, so with ``value`` 1 the result is a
    gapless index from 0 in an arbitrary but repeatable order. A group is spread
    over ``buckets`` tasks; only the buckets' sums meet in one place. ``by``
    columns must not be null. Rows that share a key are ordered by all columns.
    """
    rows = (df.withColumn("_hash", F.xxhash64(key)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
            .withColumn("_value", value.cast("long")))
    sums = rows.groupBy(*by, "_bucket").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*by, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = (Window.partitionBy(*by, "_bucket").orderBy("_hash", key, *[c for c in df.columns if c != key and c not in by])
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(starts, [*by, "_bucket"])
            .withColumn(out, F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .select(*df.columns, out))


def without_ids(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """Rows of ``docs`` whose ``key`` is not in ``dropped``.

    The ids travel to every executor only when they are few; a larger set is
    joined by shuffle.
    """
    ids = cut(dropped.select(key).distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, "left_anti").select(*docs.columns)
