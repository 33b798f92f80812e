"""Correlations of many columns, and models tuned over several parameters, against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from shopseg.operators import regression as RG
from shopseg.plans import regression


def brute_score(x: np.ndarray, y: np.ndarray, fold: np.ndarray, fit) -> float:
    errors = []
    for f in np.unique(fold):
        w = fit(x[fold != f], y[fold != f])
        errors.append(-np.mean((y[fold == f] - w[0] - x[fold == f] @ w[1:]) ** 2))
    return float(np.mean(errors))


def slow_elastic(x: np.ndarray, y: np.ndarray, penalty: float, mix: float) -> np.ndarray:
    """Proximal gradient steps on the rows themselves."""
    xc, yc = x - x.mean(0), y - y.mean()
    step = 1 / (np.linalg.norm(xc.T @ xc / len(x), 2) + penalty * (1 - mix))
    w = np.zeros(x.shape[1])
    for _ in range(4000):
        w = w - step * (xc.T @ (xc @ w - yc) / len(x) + penalty * (1 - mix) * w)
        w = np.sign(w) * np.maximum(np.abs(w) - step * penalty * mix, 0)
    return np.concatenate([[y.mean() - x.mean(0) @ w], w])


def test_two_parameters_searched_at_once(spark):
    chance = np.random.default_rng(4)
    x = chance.normal(size=(250, 4))
    y = x @ [1.5, 0.0, -0.4, 0.0] + 3 + chance.normal(0, 2, 250)
    fold = chance.integers(0, 5, 250)
    df = spark.createDataFrame([(*map(float, a), float(b), int(f)) for a, b, f in zip(x, y, fold)], "a double, b double, c double, d double, y double, fold int")
    folds = RG.grouped_moments(df, list("abcd"), "y", "fold")
    candidates = [c for name in ("ols", "lasso", "elastic_net") for c in regression.MODELS[name]]
    scores = [brute_score(x, y, fold, lambda u, v, c=c: slow_elastic(u, v, *c)) for c in candidates]
    best, score = RG.search(folds, candidates, lambda m, c: RG.solve_elastic(m, *c))
    assert score == pytest.approx(max(scores), rel=1e-6) and best == candidates[int(np.argmax(scores))]
    assert RG.first_best([1.0, 2.0, 2.0 + 1e-12, 0.5]) == 1


def test_random_search_tries_all_its_candidates(spark, small_dir):
    rows = regression._split(spark, small_dir).toPandas()
    train = rows[~rows.is_test]
    x, y = train[regression.RIDGE_FEATURES].to_numpy(float), train[regression.TARGET].to_numpy(float)

    def ridge(alpha: float):
        def fit(u: np.ndarray, v: np.ndarray) -> np.ndarray:
            centred = u - u.mean(0)
            w = np.linalg.solve(centred.T @ centred + alpha * np.eye(u.shape[1]), centred.T @ (v - v.mean()))
            return np.concatenate([[v.mean() - u.mean(0) @ w], w])
        return fit

    alphas = RG.random_alphas(10, 42)
    scores = [brute_score(x, y, train.fold.to_numpy(int), ridge(a)) for a in alphas]
    found = regression.random_search_cv(spark, small_dir).first()
    assert found.best_alpha == pytest.approx(alphas[int(np.argmax(scores))]) and found.cv_score == pytest.approx(max(scores), rel=1e-6)
