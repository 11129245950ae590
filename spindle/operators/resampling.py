"""Permutation and bootstrap replicates without a copy of any row.

Rows are spread over buckets by a seeded hash. How many of a replicate's draws fall
into a bucket is found by halving the list of buckets again and again, with one
seeded draw at each halving, so the buckets agree on exact totals without talking to
each other. Each bucket then draws its rows with numpy and returns only sums. The
result depends on the seed and the row keys, not on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_ROWS = 50_000
HYPERGEOMETRIC_LIMIT = 1_000_000_000  # numpy draws from fewer rows than this


def _without_replacement(rng: np.random.Generator, left: int, right: int, drawn: np.ndarray) -> np.ndarray:
    """How many of ``drawn`` different rows lie among the ``left`` of ``left + right``
    rows. Beyond numpy's range the normal law is exact to within a few rows."""
    if max(left, right) < HYPERGEOMETRIC_LIMIT:
        return rng.hypergeometric(left, right, drawn)
    total = left + right
    mean = drawn * (left / total)
    sd = np.sqrt(mean * (right / total) * ((total - drawn) / (total - 1)))
    return np.clip(np.rint(rng.normal(mean, sd)), np.maximum(0, drawn - right), np.minimum(left, drawn)).astype("int64")


def draws_in_bucket(ends: list[int], bucket: int, drawn: int, replicates: int, seed: int,
                    replacement: bool) -> np.ndarray:
    """How many of the ``drawn`` rows each replicate takes from one bucket. Bucket i
    holds the rows from ``ends[i]`` to ``ends[i + 1]``."""
    lo, hi = 0, len(ends) - 1
    here = np.full(replicates, drawn, dtype="int64")
    while hi - lo > 1:
        middle = (lo + hi) // 2
        left, right = ends[middle] - ends[lo], ends[hi] - ends[middle]
        rng = np.random.default_rng([seed, lo, hi])
        taken = (rng.binomial(here, left / (left + right)) if replacement
                 else _without_replacement(rng, left, right, here))
        if bucket < middle:
            here, hi = taken, middle
        else:
            here, lo = here - taken, middle
    return here


def replicate_sums(df: DataFrame, key: str, values: list[str], rows: int, drawn: int, replicates: int, seed: int,
                   replacement: bool) -> DataFrame:
    """(rep, values...): each replicate draws ``drawn`` of the ``rows`` rows and adds
    up their ``values``. Keys must be unique."""
    buckets = -(-rows // BUCKET_ROWS)
    spread = df.select(key, *values, F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets)).cast("int").alias("_bucket"))
    sizes = dict(spread.groupBy("_bucket").count().collect())
    ends = [0, *accumulate(sizes.get(b, 0) for b in range(buckets))]

    def draw(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        bucket = int(group[0])
        numbers = pdf.sort_values(key)[values].to_numpy(dtype="float64")
        rng = np.random.default_rng([seed, bucket])
        sums = [(numbers[rng.integers(0, len(numbers), n)] if replacement
                 else numbers[rng.choice(len(numbers), n, replace=False, shuffle=False)]).sum(axis=0)
                for n in draws_in_bucket(ends, bucket, drawn, replicates, seed, replacement)]
        out = pd.DataFrame(sums, columns=values)
        out.insert(0, "rep", range(replicates))
        return out

    parts = spread.groupBy("_bucket").applyInPandas(draw, "rep int, " + ", ".join(f"{v} double" for v in values))
    return parts.groupBy("rep").agg(*[F.sum(v).alias(v) for v in values])


def permutation_mean_difference(df: DataFrame, key: str, group: str, value: str,
                                replicates: int, seed: int) -> DataFrame:
    """Observed difference of means (second group minus first, ascending group
    order; two groups) and the share of relabellings at or below it. Each relabelling
    keeps the group sizes. With fewer than two groups both are NULL."""
    base = df.select(key, group, F.col(value).cast("double").alias("_y")).where(F.col("_y").isNotNull())
    groups = base.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s")).orderBy(group).collect()
    if len(groups) != 2:
        return df.sparkSession.createDataFrame([(None, replicates, None)],
                                               "observed double, replicates int, p_value double")
    (_, n1, s1), (_, n2, s2) = groups
    observed = s2 / n2 - s1 / n1
    first = replicate_sums(base, key, ["_y"], n1 + n2, n1, replicates, seed, replacement=False)
    difference = (F.lit(s1 + s2) - F.col("_y")) / n2 - F.col("_y") / n1
    return first.agg(F.lit(observed).alias("observed"), F.lit(replicates).alias("replicates"),
                     F.avg((difference <= observed).cast("double")).alias("p_value"))


def bootstrap_lines(df: DataFrame, key: str, x: str, y: str, replicates: int, seed: int) -> DataFrame:
    """Least-squares intercept and slope of y on x: the full-data estimate and the
    population deviation over replicates, each of which draws as many rows as there
    are, with replacement. Rows with a missing x or y are left out."""
    base = df.select(key, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna(subset=["x", "y"])
    full = base.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                    F.regr_intercept("y", "x").alias("intercept"), F.regr_slope("y", "x").alias("slope")).first()
    schema = "coefficient string, estimate double, sd double"
    if not full.n:
        return df.sparkSession.createDataFrame([("intercept", None, None), ("slope", None, None)], schema)
    # Sums around the means keep their digits.
    dx, dy = F.col("x") - full.mx, F.col("y") - full.my
    terms = base.select(key, dx.alias("x"), dy.alias("y"), (dx * dx).alias("xx"), (dx * dy).alias("xy"))
    sums = replicate_sums(terms, key, ["x", "y", "xx", "xy"], full.n, full.n, replicates, seed, replacement=True)
    spread = full.n * F.col("xx") - F.col("x") * F.col("x")
    slope = F.when(spread > 0, (full.n * F.col("xy") - F.col("x") * F.col("y")) / spread)
    lines = sums.select(slope.alias("b"), "x", "y").select(
        "b", (F.col("y") / full.n + full.my - F.col("b") * (F.col("x") / full.n + full.mx)).alias("a"))
    return lines.agg(F.stddev_pop("a").alias("a"), F.stddev_pop("b").alias("b")).select(F.inline(F.array(
        F.struct(F.lit("intercept").alias("coefficient"), F.lit(full.intercept).cast("double").alias("estimate"),
                 F.col("a").alias("sd")),
        F.struct(F.lit("slope").alias("coefficient"), F.lit(full.slope).cast("double").alias("estimate"),
                 F.col("b").alias("sd")))))


def least_squares(products: np.ndarray, terms: int) -> np.ndarray:
    """Coefficients from the sums of products of each pair of terms, followed by those of each term with y.
    Terms that the rows cannot tell apart share their effect."""
    square = np.zeros((terms, terms))
    rows, columns = np.triu_indices(terms)
    square[rows, columns] = square[columns, rows] = products[:len(rows)]
    return np.linalg.lstsq(square, products[len(rows):], rcond=None)[0]


def bootstrap_regression(df: DataFrame, terms: list[str], y: str, key: str, replicates: int, seed: int) -> DataFrame:
    """``term, effect, error``: least squares of ``y`` on ``terms`` without intercept.

    ``error`` is the coefficient's population deviation over replicates, each of
    which draws as many rows as there are, with replacement. A replicate is
    reduced to its sums of products, so its rows are never written out. Keys must be
    unique. Without rows both are NULL, and without replicates ``error`` is.
    """
    products = {f"_{i}": F.col(a) * F.col(b) for i, (a, b) in
                enumerate([*combinations_with_replacement(terms, 2), *[(t, y) for t in terms]])}
    rows, names = df.select(key, *[c.cast("double").alias(name) for name, c in products.items()]), list(products)
    count, *sums = rows.agg(F.count("*"), *[F.sum(name) for name in names]).first()
    effects = least_squares(np.array(sums, dtype="float64"), len(terms)).tolist() if count else [None] * len(terms)
    found = df.sparkSession.createDataFrame([*zip(terms, effects)], "term string, effect double")
    if not count or not replicates:
        return found.withColumn("error", F.lit(None).cast("double"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for sums in batch[names].to_numpy():
                yield pd.DataFrame({"term": terms, "value": least_squares(sums, len(terms))})

    errors = (replicate_sums(rows, key, names, count, count, replicates, seed, replacement=True)
              .mapInPandas(solve, "term string, value double").groupBy("term").agg(F.stddev_pop("value").alias("error")))
    return found.join(errors, "term")
