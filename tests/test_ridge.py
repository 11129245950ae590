"""The cross-validated ridge path against models fitted one by one."""

import numpy as np
import pytest

from spindle.models.ridge import cv_ridge_logistic, one_se_choice


def fit_alone(x, y, penalty):
    """Gradient descent, a plainer method than the one tested."""
    x = np.column_stack([np.ones(len(x)), x])
    beta, shrink = np.zeros(x.shape[1]), np.array([0.0] + [penalty] * (x.shape[1] - 1))
    for _ in range(20_000):
        beta -= 0.5 * (x.T @ (1 / (1 + np.exp(-x @ beta)) - y) / len(y) + shrink * beta)
    return beta


def test_path_equals_single_fits(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(240, 3))
    y = (x @ [1.5, -1.0, 0.0] + 0.4 + rng.logistic(size=240) > 0).astype(int)
    fold = np.arange(240) % 4
    df = spark.createDataFrame([(*map(float, a), int(b), int(f)) for a, b, f in zip(x, y, fold)],
                               "a double, b double, c double, y int, fold int").repartition(5)
    lambdas = [0.001, 0.1, 1.0]
    path = cv_ridge_logistic(spark, df, ["a", "b", "c"], "y", "fold", 4, lambdas)
    for (penalty, mean, error), wanted in zip(path, lambdas):
        losses = []
        for f in range(4):
            beta = fit_alone(x[fold != f], y[fold != f], wanted)
            chance = 1 / (1 + np.exp(-(beta[0] + x[fold == f] @ beta[1:])))
            losses.append(-np.mean(np.where(y[fold == f] == 1, np.log(chance), np.log(1 - chance))))
        assert penalty == wanted
        assert mean == pytest.approx(np.mean(losses), rel=1e-6)
        assert error == pytest.approx(np.std(losses, ddof=1) / 2, rel=1e-5)
    assert one_se_choice(path)[0] < 2
