"""Searches over parameters of any estimator, against fits made one by one."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression

from shopseg.operators import model_search as MS
from shopseg.plans import regression


@pytest.fixture(scope="module")
def steps(spark):
    """A made-up label that falls in steps, and folds."""
    chance = np.random.default_rng(3)
    x = chance.uniform(0, 10, (600, 2))
    y = np.where(x[:, 0] > 7, 1.0, 4.0) + np.where(x[:, 1] > 5, 0.5, 0.0) + chance.normal(0, 0.3, 600)
    rows = [(float(a), float(b), float(c), i % 3) for i, ((a, b), c) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "a double, b double, y double, part int").coalesce(1)
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df).cache()


def test_each_candidate_is_scored_on_every_fold(steps):
    tree = DecisionTreeRegressor(labelCol="y", seed=1)
    error = RegressionEvaluator(labelCol="y", metricName="mse")
    candidates = MS.grid(maxDepth=[1, 3], minInstancesPerNode=[1, 150])
    expected = []
    for c in candidates:
        own = tree.copy({tree.getParam(k): v for k, v in c.items()})
        expected.append(np.mean([error.evaluate(own.fit(steps.where(f"part != {f}")).transform(steps.where(f"part = {f}"))) for f in range(3)]))
    found = MS.search_estimator(steps, tree, candidates, error, 3, fold="part")
    assert found.scores == pytest.approx(expected)
    assert found.params == candidates[int(np.argmin(expected))] == {"maxDepth": 3, "minInstancesPerNode": 1}
    assert found.score == min(found.scores) and found.model.depth == 3


def test_higher_scores_win_where_they_are_better_and_the_first_of_equal_ones(steps):
    fit = LinearRegression(labelCol="y", solver="normal")
    good = RegressionEvaluator(labelCol="y", metricName="r2")
    found = MS.search_estimator(steps, fit, [{"regParam": 9.0}, {}, {"regParam": 0.0}], good, 3, fold="part")
    assert found.params == {} and found.score == max(found.scores)
    with pytest.raises(AttributeError):
        MS.search_estimator(steps, fit, [{"noSuchParameter": 1}], good, 3, fold="part")


def test_candidates():
    every = MS.grid(a=[1, 2], b=["x", "y", "z"])
    assert every[0] == {"a": 1, "b": "x"} and every[1] == {"a": 1, "b": "y"} and len(every) == 6
    some = MS.drawn(every, 4, seed=5)
    assert len(some) == 4 and some == [c for c in every if c in some] == MS.drawn(every, 4, seed=5)
    assert MS.drawn(every, 9) == every


def test_tree_models_of_the_review_score(spark, small_dir):
    found = regression.tree_model_search(spark, small_dir).collect()
    assert [r.model for r in found] == list(regression.TREES)
    assert [r.is_best for r in found].count(True) == 1 and max(found, key=lambda r: r.cv_score).is_best
    for r in found:
        _, _, candidates = regression.TREES[r.model]
        assert json.loads(r.params) in candidates and r.candidates == len(candidates)
        assert r.cv_score < 0 < r.rmse and r.r2 <= 1
