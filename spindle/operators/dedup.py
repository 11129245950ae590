"""De-duplication by key with a deterministic survivor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key. Rows sharing a key are expected to be copies; if they
    differ, the smallest remaining-column tuple (NULLs first) is kept, so the
    result does not depend on load order. Runs as a partially aggregated
    group-by on the key."""
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    best = F.min(F.struct(*[F.col(c) for c in rest])).alias("_row")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
            .select(*df.columns))


def first_by_key_sql(table: str, keys: list[str], rest: list[str]) -> str:
    """The same choice in DuckDB SQL, as a sub-query text."""
    order = ", ".join(f"{c} NULLS FIRST" for c in rest)
    return (f"(SELECT {', '.join(keys + rest)} FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {', '.join(keys)} ORDER BY {order}) AS rn_ FROM {table}) WHERE rn_ = 1)")


def drop_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key of a table whose rows are copies wherever they share a key.

    Unlike ``first_by_key`` it never compares the other columns, so the scan reads
    only those that are used later.
    """
    return df.dropDuplicates(keys)
