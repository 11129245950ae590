"""General table verbs used across jobs: search, canonicalisation, natural and
positional joins, histograms, shares, correlation matrices and grouped
pandas functions. All are compositions of DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.operators.ranking import row_index


def search_table(df: DataFrame, equals: dict[str, object] | None = None, search: str | None = None,
                 search_cols: list[str] | None = None, order_by: list[Column] | None = None,
                 start: int = 0, limit: int | None = None, mode: str = "rows") -> DataFrame:
    """AND of equality conditions combined with an OR of case-insensitive
    substring matches of ``search`` over ``search_cols`` (numbers matched on
    their decimal text). The keyword is a literal, never a pattern.
    ``mode`` is 'rows', 'first' or 'count'."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    if search:
        kw = F.lit(search.lower())
        hit = F.lit(False)
        for c in search_cols or []:
            hit = hit | F.contains(F.lower(F.col(c).cast("string")), kw)
        cond = cond & F.coalesce(hit, F.lit(False))
    out = df.where(cond)
    if mode == "count":
        return out.agg(F.count(F.lit(1)).alias("count"))
    if order_by:
        out = out.orderBy(*order_by)
    if mode == "first":
        return out.limit(1)
    if start:
        out = out.offset(start)
    return out.limit(limit) if limit is not None else out


def canonicalize(df: DataFrame, col: str, lookup: DataFrame, raw: str, clean: str) -> DataFrame:
    """Replace spelling variants through a lookup and drop rows whose value has no mapping.

    No row is repeated: where the lookup gives one spelling several clean forms, the smallest counts.
    """
    forms = lookup.groupBy(F.col(raw).alias("_raw")).agg(F.min(clean).alias("_clean"))
    return (df.join(forms, df[col] == forms["_raw"], "inner")
            .drop(col, "_raw").withColumnRenamed("_clean", col))


def join_natural(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every shared column name; NULL keys match each other."""
    keys = [c for c in left.columns if c in right.columns]
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    j = left.join(r, cond, how)
    if how in ("full", "outer", "right"):
        j = j.select(*[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) if k in keys else F.col(k) for k in left.columns],
                     *[F.col(c) for c in right.columns if c not in keys])
        return j
    return j.drop(*[f"_r_{k}" for k in keys])


def zip_columns(left: DataFrame, right: DataFrame, left_order: str, right_order: str) -> DataFrame:
    """Bind columns by row position: rows are paired by their place in an explicit order
    on each side (orders must be unique). Rows beyond the shorter table's end are dropped."""
    a, b = row_index(left, left_order, out="_pos"), row_index(right, right_order, out="_pos")
    return a.join(b, "_pos").drop("_pos")


def histogram(df: DataFrame, col: str, edges: list[float], by: list[str] | None = None,
              density: bool = False) -> DataFrame:
    """Counts over explicit bins [e_i, e_i+1), the last closed on both sides;
    every bin present (0 when empty); optional density (count / (n * width))."""
    by = by or []
    last = len(edges) - 2
    idx = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = (F.col(col) >= lo) & ((F.col(col) <= hi) if i == last else (F.col(col) < hi))
        idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
    counts = df.select(*by, idx.alias("bin")).where(F.col("bin").isNotNull()) \
        .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    bins = spark.createDataFrame([(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)],
                                 "bin int, low double, high double")
    groups = df.select(*by).distinct() if by else None
    grid = bins if groups is None else groups.crossJoin(F.broadcast(bins))
    out = grid.join(counts, [*by, "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    if density:
        n = Window.partitionBy(*by)
        out = out.withColumn("density", F.col("count") / (F.sum("count").over(n) * (F.col("high") - F.col("low"))))
    return out


def histogram_compare(sample: DataFrame, population: DataFrame, col: str, edges: list[float]) -> DataFrame:
    """Sample against population on shared bins: counts and shares side by side."""
    tagged = (sample.select(F.col(col), F.lit("sample").alias("_side"))
              .unionByName(population.select(F.col(col), F.lit("population").alias("_side"))))
    h = histogram(tagged, col, edges, by=["_side"])
    tot = Window.partitionBy("_side")
    h = h.withColumn("share", F.col("count") / F.sum("count").over(tot))
    return (h.groupBy("bin", "low", "high")
            .pivot("_side", ["population", "sample"]).agg(F.first("count"), F.first("share")))


def value_share(df: DataFrame, col: str) -> DataFrame:
    """Count and percentage of all rows for each value."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select(col, "n", (100.0 * F.col("n") / F.col("_t")).alias("pct"))


def share_of_parent(df: DataFrame, parent: str, child: str, value: str | None = None,
                    min_share: float = 0.0) -> DataFrame:
    """Each child's total (or row count) over its parent's total, kept above
    ``min_share``; the parent total is a second aggregation joined back."""
    v = F.col(value) if value else F.lit(1)
    c = df.groupBy(parent, child).agg(F.sum(v).alias("n"))
    p = c.groupBy(parent).agg(F.sum("n").alias("total"))
    return (c.join(p, parent).withColumn("share", F.col("n") / F.col("total"))
            .where(F.col("share") > min_share))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every pair of columns in one aggregation, long form."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    wide = df.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}") for a, b in pairs])
    return wide.select(F.explode(F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                                    F.col(f"{a}__{b}").alias("r")) for a, b in pairs])).alias("x")
                       ).select("x.*")


def apply_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """Apply a pandas function to each whole group (``applyInPandas``). Each
    group must fit in one task, so use it only for groups with a known bound."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def apply_rows(fn: Callable[..., pd.Series], return_type: str):
    """A vectorised scalar function of several columns (a pandas UDF)."""
    return F.pandas_udf(fn, return_type)
