"""Order-price statistics: a blocked two-factor ANOVA of cell mean prices,
model-based marginal means with Tukey contrasts, residual diagnostics and a
robust per-priority summary.

The design is priority (A) x status (B) with the order year as block; each
cell's observation is its mean order price. Cell means come from one Spark
aggregation over all orders; the cell table is bounded by the product of the
factor levels (a few hundred rows), so the least-squares fits of the ANOVA
run on that small summary.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.distributions import f_upper_p, normal_quantile, t_quantile, tukey_p
from spindle.operators.quantiles import join_null_safe, moments, quantiles_of_counts, value_counts
from spindle.sources.tables import read_table

TERMS = ["A", "B", "block", "A:B"]


def cell_means(spark: SparkSession, data_dir: str) -> DataFrame:
    o = read_table(spark, data_dir, "orders")
    return (o.where(F.col("o_totalprice").isNotNull() & F.col("o_orderpriority").isNotNull()
                    & F.col("o_orderstatus").isNotNull() & F.col("o_orderdate").isNotNull())
            .groupBy(F.col("o_orderpriority").alias("A"), F.col("o_orderstatus").alias("B"),
                     F.year("o_orderdate").alias("block"))
            .agg(F.avg("o_totalprice").alias("y")))


def _sum_contrasts(values: list, levels: list) -> np.ndarray:
    """Sum-to-zero coding: level i < last gets e_i, the last level gets -1s."""
    k = len(levels)
    idx = {lv: i for i, lv in enumerate(levels)}
    m = np.zeros((len(values), k - 1))
    for r, v in enumerate(values):
        i = idx[v]
        if i == k - 1:
            m[r, :] = -1.0
        else:
            m[r, i] = 1.0
    return m


def _design(rows: list[dict], levels: dict) -> dict[str, np.ndarray]:
    a = _sum_contrasts([r["A"] for r in rows], levels["A"])
    b = _sum_contrasts([r["B"] for r in rows], levels["B"])
    c = _sum_contrasts([r["block"] for r in rows], levels["block"])
    ab = np.hstack([a[:, [i]] * b[:, [j]] for i in range(a.shape[1]) for j in range(b.shape[1])]) \
        if a.shape[1] and b.shape[1] else np.zeros((len(rows), 0))
    return {"A": a, "B": b, "block": c, "A:B": ab}


def _fit(x: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return beta, float(resid @ resid)


class BlockedAnova:
    """Sequential (type I) sums of squares for A, B, block and A x B with
    sum-to-zero contrasts, fitted on the collected cell table."""

    def __init__(self, rows: list[dict]):
        self.rows = rows
        self.levels = {k: sorted({r[k] for r in rows}) for k in ["A", "B", "block"]}
        self.y = np.array([float(r["y"]) for r in rows])
        self.parts = _design(rows, self.levels)
        self.n = len(rows)
        x = np.ones((self.n, 1))
        _, rss_prev = _fit(x, self.y)
        self.table = []
        for t in TERMS:
            x = np.hstack([x, self.parts[t]])
            _, rss = _fit(x, self.y)
            self.table.append((t, self.parts[t].shape[1], rss_prev - rss))
            rss_prev = rss
        self.x = x
        self.beta, self.sse = _fit(x, self.y)
        self.df_res = self.n - np.linalg.matrix_rank(x)
        self.mse = self.sse / self.df_res if self.df_res > 0 else float("nan")

    def anova_rows(self):
        out = []
        for t, df, ss in self.table:
            ms = ss / df if df else float("nan")
            f = ms / self.mse if self.mse > 0 else float("nan")
            p = f_upper_p(f, df, self.df_res)
            eta = ss / (ss + self.sse)
            eps = (ss - df * self.mse) / (ss + self.sse)
            omega = (ss - df * self.mse) / (ss + (self.n - df) * self.mse)
            out.append((t, int(df), float(ss), float(ms), float(f), None if p is None else float(p),
                        float(eta), float(eps), float(omega)))
        out.append(("Residuals", int(self.df_res), float(self.sse), float(self.mse), None, None, None, None, None))
        return out

    def row_vector(self, a, b, block) -> np.ndarray:
        parts = _design([{"A": a, "B": b, "block": block}], self.levels)
        return np.hstack([np.ones(1)] + [parts[t][0] for t in TERMS])


def _anova(spark: SparkSession, data_dir: str) -> BlockedAnova:
    rows = [r.asDict() for r in cell_means(spark, data_dir).collect()]
    return BlockedAnova(rows)


def order_price_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked two-factor ANOVA of cell mean order price: df, sequential SS,
    MS, F, p and partial eta, epsilon and omega squared per term."""
    a = _anova(spark, data_dir)
    return spark.createDataFrame(a.anova_rows(), "term string, df bigint, ss double, ms double, f double, "
                                                 "p_value double, eta2 double, epsilon2 double, omega2 double")


def order_price_marginal_means(spark: SparkSession, data_dir: str, level: float = 0.85) -> DataFrame:
    """Model-based marginal means per priority (averaged over the status x year
    grid) with standard errors and 85% intervals, then Tukey-adjusted
    pairwise contrasts."""
    a = _anova(spark, data_dir)
    xtx_inv = np.linalg.pinv(a.x.T @ a.x)
    grid = list(itertools.product(a.levels["B"], a.levels["block"]))
    vecs = {lv: np.mean([a.row_vector(lv, b, c) for b, c in grid], axis=0) for lv in a.levels["A"]}
    tq = t_quantile(1 - (1 - level) / 2, a.df_res)
    rows = []
    for lv, v in vecs.items():
        est = float(v @ a.beta)
        se = float(math.sqrt(v @ xtx_inv @ v * a.mse))
        rows.append(("mean", str(lv), None, est, se, est - tq * se, est + tq * se, None))
    k = len(vecs)
    for x, y in itertools.combinations(a.levels["A"], 2):
        d = vecs[x] - vecs[y]
        est = float(d @ a.beta)
        se = float(math.sqrt(d @ xtx_inv @ d * a.mse))
        p = float(tukey_p(abs(est) / se * math.sqrt(2), k, a.df_res)) if se > 0 else None
        rows.append(("contrast", str(x), str(y), est, se, None, None, p))
    return spark.createDataFrame(rows, "kind string, level string, versus string, estimate double, se double, "
                                       "low double, high double, p_value double")


def order_price_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values and residuals of the blocked ANOVA per cell, with normal
    quantile pairs (sorted residuals against normal scores) for a Q-Q table."""
    a = _anova(spark, data_dir)
    fitted = a.x @ a.beta
    resid = a.y - fitted
    n = a.n
    off = 3.0 / 8 if n <= 10 else 0.5
    order = np.argsort(resid, kind="stable")
    theo = np.empty(n)
    for rank, i in enumerate(order, start=1):
        theo[i] = normal_quantile((rank - off) / (n + 1 - 2 * off))
    rows = [(str(r["A"]), str(r["B"]), int(r["block"]), float(a.y[i]), float(fitted[i]), float(resid[i]),
             float(theo[i])) for i, r in enumerate(a.rows)]
    return spark.createDataFrame(rows, "priority string, status string, year int, observed double, fitted double, "
                                       "residual double, normal_quantile double")


# ---------------------------------------------------------------- robust summary


def robust_summary(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """n, five-number summary (interpolated), scaled MAD, mean, sample
    deviation, skew g1((n-1)/n)^1.5 and kurtosis (g2+3)((n-1)/n)^2 - 3."""
    counts = value_counts(df, by, value)
    q = quantiles_of_counts(counts, by, {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0})
    off = join_null_safe(counts, q.select(*by, "median"), by).select(*by, F.abs(F.col("_v") - F.col("median")).alias("d"), "_c")
    mad = quantiles_of_counts(value_counts(off, by, "d", F.col("_c")), by, {"_mad": 0.5})
    j = join_null_safe(join_null_safe(moments(counts, by), q, by), mad, by)
    n, varies = F.col("_n"), F.col("_m2") > 0
    r = (n - 1) / n
    g1 = F.when(varies, F.sqrt(n) * F.col("_m3") / F.pow(F.col("_m2"), 1.5))
    g2 = F.when(varies, n * F.col("_m4") / F.pow(F.col("_m2"), 2) - 3)
    return j.select(*by, n.alias("n"), "min", "q1", "median", "q3", "max", (F.col("_mad") * 1.4826).alias("mad"),
                    F.col("_mean").alias("mean"), F.when(n > 1, F.sqrt(F.col("_m2") / (n - 1))).alias("sd"),
                    (g1 * F.pow(r, 1.5)).alias("skew"), ((g2 + 3) * F.pow(r, 2) - 3).alias("kurtosis"))


def price_robust_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    o = read_table(spark, data_dir, "orders").select(F.col("o_orderpriority").alias("priority"), "o_totalprice")
    return robust_summary(o, ["priority"], "o_totalprice")


PRICE_ROBUST_SUMMARY_SQL = """
WITH v AS (SELECT o_orderpriority AS priority, o_totalprice AS x FROM orders WHERE o_totalprice IS NOT NULL),
s AS (SELECT priority, count(*) AS n, quantile_cont(x, 0.0) AS min, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, quantile_cont(x, 1.0) AS max,
             avg(x) AS mean, stddev_samp(x) AS sd FROM v GROUP BY priority),
d AS (SELECT v.priority, abs(v.x - s.median) AS d, v.x - s.mean AS c FROM v JOIN s ON v.priority IS NOT DISTINCT FROM s.priority),
m AS (SELECT priority, quantile_cont(d, 0.5) AS mad, avg(c * c) AS m2, avg(c * c * c) AS m3, avg(c * c * c * c) AS m4
      FROM d GROUP BY priority)
SELECT s.priority, s.n, s.min, s.q1, s.median, s.q3, s.max, 1.4826 * m.mad AS mad, s.mean, s.sd,
       m.m3 / pow(m.m2, 1.5) * pow((s.n - 1) / s.n, 1.5) AS skew,
       (m.m4 / (m.m2 * m.m2)) * pow((s.n - 1) / s.n, 2) - 3 AS kurtosis
FROM s JOIN m ON s.priority IS NOT DISTINCT FROM m.priority
"""
