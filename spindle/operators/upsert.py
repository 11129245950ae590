"""Keyed upserts: keep the latest version of each key.

The merge is an aggregation of ``max(struct(order..., payload...))`` per key,
which Spark runs with map-side partial aggregation, so a hot key costs one
partial row per task rather than a whole group in one task. Because max is
associative, commutative and idempotent, merging batches in any order, in
any split, or replaying a batch gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple."""
    payload = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + payload])
            .select(*df.columns))


def upsert(current: DataFrame | None, batch: DataFrame, keys: list[str],
           order: list[str]) -> DataFrame:
    """Merge a batch into the current table, latest ``order`` winning."""
    merged = batch if current is None else current.unionByName(batch)
    return latest_per_key(merged, keys, order)


def upsert_into_folder(spark: SparkSession, table_dir: str, batch: DataFrame,
                       keys: list[str], order: list[str], version: int) -> str:
    """Merge ``batch`` into the Parquet table kept under ``table_dir``.

    Each merge writes version ``version`` as a new folder next to the previous
    one (a table is never overwritten while it is being read); readers take
    the highest version. Returns the path written.
    """
    current = None
    if version > 1:
        try:
            current = spark.read.parquet(f"{table_dir.rstrip('/')}/v{version - 1:06d}")
        except AnalysisException:
            current = None
    out = f"{table_dir.rstrip('/')}/v{version:06d}"
    upsert(current, batch, keys, order).write.mode("overwrite").parquet(out)
    return out
