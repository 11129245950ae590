"""Cross-validated ridge logistic regression along a penalty path.

All (fold, lambda) models are fitted together by Newton's method. In each
iteration a task scores its rows with all models in one matrix product and adds
up every model's gradient and Hessian; rows are never repeated per model. Spark
adds the tasks' sums, and only (p + 1) + (p + 1)^2 numbers per model
return to the driver, where each model takes its Newton step. The
objective matches MLlib's: mean log loss + lambda / 2 * |beta|^2 with the
intercept unpenalised, on standardised features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _models_frame(spark: SparkSession, betas: dict, p: int) -> DataFrame:
    rows = [(int(k), int(j), *[float(x) for x in b]) for (k, j), b in betas.items()]
    schema = "k int, j int, " + ", ".join(f"b{i} double" for i in range(p + 1))
    return spark.createDataFrame(rows, schema)


def newton_sums(data: DataFrame, p: int, left_out: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and Hessian of every model's log loss, summed over the rows outside its fold.

    ``data`` holds ``x1`` to ``xp``, ``y`` and the fold ``f``; model m leaves out fold
    ``left_out[m]`` and has the coefficients ``beta[m]``, the intercept first.
    """
    models, width = len(beta), p + 1

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((models, width + width * width))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch[[f"x{i}" for i in range(1, width)]].to_numpy(float)])
            used = batch["f"].to_numpy()[:, None] != left_out
            chance = 1.0 / (1.0 + np.exp(-np.clip(x @ beta.T, -700, 700)))
            sums[:, :width] += (np.where(used, chance - batch["y"].to_numpy()[:, None], 0.0)).T @ x
            products = (x[:, :, None] * x[:, None, :]).reshape(len(x), width * width)
            sums[:, width:] += np.where(used, chance * (1.0 - chance), 0.0).T @ products
        yield pd.DataFrame({"place": np.arange(sums.size), "value": sums.ravel()})

    added = data.mapInPandas(add_up, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(models * (width + width * width))
    for r in added:
        total[r["place"]] = r["value"]
    total = total.reshape(models, -1)
    return total[:, :width], total[:, width:].reshape(models, width, width)


def cv_ridge_logistic(spark: SparkSession, df: DataFrame, features: list[str], label: str,
                      fold: str, folds: int, lambdas: list[float], iterations: int = 60):
    """Returns per lambda: (lambda, mean held-out log loss, standard error over
    folds) for models fitted on the other folds. ``df`` must hold standardised
    ``features``, a 0/1 ``label`` and an integer ``fold``."""
    p = len(features)
    data = df.select(*[F.col(c).cast("double").alias(f"x{i + 1}") for i, c in enumerate(features)],
                     F.col(label).cast("double").alias("y"), F.col(fold).cast("int").alias("f")).persist()
    sizes = {r["f"]: r["n"] for r in data.groupBy("f").agg(F.count(F.lit(1)).alias("n")).collect()}
    keys = [(k, j) for k in range(folds) for j in range(len(lambdas))]
    left_out = np.array([k for k, _ in keys])
    rows = np.array([max(1, sum(sizes.values()) - sizes.get(k, 0)) for k, _ in keys])
    penalty = np.array([[0.0] + [lambdas[j]] * p for _, j in keys])
    beta = np.zeros((len(keys), p + 1))
    for _ in range(iterations):
        gradient, hessian = newton_sums(data, p, left_out, beta)
        g = gradient / rows[:, None] + penalty * beta
        h = hessian / rows[:, None, None] + (penalty + 1e-10)[:, None, :] * np.eye(p + 1)
        step = np.linalg.solve(h, g[:, :, None])[:, :, 0]
        beta = beta - step
        if np.abs(step).max() < 1e-8:
            break
    else:
        raise RuntimeError(f"the ridge models had not settled after {iterations} Newton steps")
    betas = dict(zip(keys, beta))
    xs = [F.lit(1.0)] + [F.col(f"x{i}") for i in range(1, p + 1)]
    models = F.broadcast(_models_frame(spark, betas, p))
    held = data.join(models, data["f"] == models["k"])
    eta = sum((xs[i] * F.col(f"b{i}") for i in range(p + 1)), F.lit(0.0))
    prob = F.least(F.greatest(1.0 / (1.0 + F.exp(-eta)), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = -(F.col("y") * F.log(prob) + (1 - F.col("y")) * F.log(1 - prob))
    per = held.groupBy("k", "j").agg(F.avg(loss).alias("loss")).collect()
    data.unpersist()
    by_lambda: dict[int, list[float]] = {}
    for r in per:
        by_lambda.setdefault(r["j"], []).append(float(r["loss"]))
    out = []
    for j, lam in enumerate(lambdas):
        v = by_lambda.get(j, [])
        mean = float(np.mean(v)) if v else math.nan
        se = float(np.std(v, ddof=1) / math.sqrt(len(v))) if len(v) > 1 else 0.0
        out.append((lam, mean, se))
    return out


def one_se_choice(path: list[tuple[float, float, float]]) -> tuple[int, int]:
    """(best index, chosen index): the chosen lambda is the largest whose mean
    loss is within one standard error of the best mean."""
    best = min(range(len(path)), key=lambda i: path[i][1])
    limit = path[best][1] + path[best][2]
    chosen = max(i for i in range(len(path)) if path[i][1] <= limit)
    return best, chosen
