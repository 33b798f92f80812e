"""Regression jobs on the customer features: a held-out least-squares fit of
review score on delivery time, and linear and tree models whose parameters are
chosen by five-fold cross-validation (grid or random candidates).

Persons are split by a seeded hash of their id: test when the hash is
divisible by 4, otherwise training, with fold ``(h div 4) mod 5``.
"""

from __future__ import annotations

import json

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.operators import features as FE
from shopseg.operators import model_search as MS
from shopseg.operators import regression as RG
from shopseg.operators.transforms import standard_scale
from shopseg.plans.features import build_customer_features, features_cte
from shopseg.sources.storage import materialize
from shopseg.sources.tables import load_tables

PERSON = FE.PERSON
TARGET = "mean_review_score"
OLS_FEATURES = ["mean_delay_delivery_time"]
RIDGE_FEATURES = [
    "mean_delay_delivery_time",
    "nb_orders",
    "total_spent",
    "mean_nb_products",
    "mean_count_payment_sequential",
    "mean_total_payment_installments",
]
GRID = [0.1, 1.0, 10.0, 100.0]
PENALTIES = [0.001, 0.01, 0.1, 1.0]
#: Penalty and share of its absolute part to try for each model, smaller ones first.
MODELS = {
    "ols": [(0.0, 0.0)],
    "ridge": [(p, 0.0) for p in PENALTIES],
    "lasso": [(p, 1.0) for p in PENALTIES],
    "elastic_net": [(p, mix) for p in PENALTIES for mix in (0.25, 0.5, 0.75)],
}

#: Tree models, their fixed parameters and those to try, simpler trees first; of the forests' only some are drawn.
TREES = {
    "decision_tree": (DecisionTreeRegressor, {}, MS.grid(maxDepth=[2, 4], minInstancesPerNode=[1, 20])),
    "random_forest": (RandomForestRegressor, {"numTrees": 20}, MS.drawn(MS.grid(maxDepth=[3, 5], minInstancesPerNode=[1, 5, 20]), 3)),
    "boosted_trees": (GBTRegressor, {"maxIter": 5}, MS.grid(maxDepth=[2, 3])),
}


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    features = build_customer_features(load_tables(spark, data_dir))
    split = RG.split_columns(PERSON)
    return features.withColumns(split).withColumn(
        "_set", F.when(F.col("is_test"), F.lit(-1)).otherwise(F.col("fold"))
    )


def _fit(rows: DataFrame, features: list[str], alphas: list[float] | None):
    """Training moments, test moments and the CV scores of ``alphas``, from one aggregation."""
    moments = RG.grouped_moments(rows, features, TARGET, "_set")
    test = moments.pop(-1, None)
    train = RG.total(moments.values())
    scores = RG.cross_validate(moments, alphas) if alphas else []
    return train, test, scores


def regression_evaluate(
    spark: SparkSession, data_dir: str, family: str = "ols", alpha: float = 1.0, l1_ratio: float = 0.5
) -> DataFrame:
    """Held-out R2 and RMSE of a linear model of review score on delivery time.

    ``family`` is ``ols`` or ``ridge`` (exact, from distributed moments) or
    ``lasso`` / ``elasticnet`` (MLlib's iterative solver); ``alpha`` and
    ``l1_ratio`` are the penalty and its L1 share.
    """
    rows = _split(spark, data_dir)
    schema = "model string, n_train bigint, n_test bigint, intercept double, coefficient double, r2 double, rmse double"
    if family in ("ols", "ridge"):
        train, test, _ = _fit(rows, OLS_FEATURES, None)
        beta = RG.solve(train, 0.0 if family == "ols" else alpha)
        r2, rmse = RG.held_out_scores(test, beta) if test else (None, None)
        row = (family, train.n, test.n if test else 0, float(beta[0]), float(beta[1]), r2, rmse)
        return spark.createDataFrame([row], schema)
    if family not in ("lasso", "elasticnet"):
        raise ValueError(f"unknown family {family!r}")
    ratio = 1.0 if family == "lasso" else l1_ratio
    model = RG.fit_penalised(rows.where(~F.col("is_test")), OLS_FEATURES, TARGET, alpha, ratio)
    test_rows = rows.where("is_test").dropna(subset=[*OLS_FEATURES, TARGET])
    predicted = F.lit(float(model.intercept)) + F.lit(float(model.coefficients[0])) * F.col(OLS_FEATURES[0])
    err = F.col(TARGET) - predicted
    stats = test_rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        (F.sum(F.col(TARGET) * F.col(TARGET)) - F.sum(TARGET) * F.sum(TARGET) / F.count(F.lit(1))).alias("sst"),
    )
    n_train = rows.where(~F.col("is_test")).dropna(subset=[*OLS_FEATURES, TARGET]).count()
    return stats.select(
        F.lit(family).alias("model"),
        F.lit(n_train).cast("long").alias("n_train"),
        F.col("n").cast("long").alias("n_test"),
        F.lit(float(model.intercept)).alias("intercept"),
        F.lit(float(model.coefficients[0])).alias("coefficient"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"),
        F.sqrt(F.try_divide(F.col("sse"), F.col("n").cast("double"))).alias("rmse"),
    )


def regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted review score of every test person."""
    rows = _split(spark, data_dir)
    train, _, _ = _fit(rows, OLS_FEATURES, None)
    beta = RG.solve(train)
    predicted = F.lit(float(beta[0])) + F.lit(float(beta[1])) * F.col(OLS_FEATURES[0])
    return rows.where("is_test").select(PERSON, F.col(TARGET).alias("actual"), predicted.alias("predicted"))


def _search(spark: SparkSession, data_dir: str, alphas: list[float]) -> DataFrame:
    train, test, scores = _fit(_split(spark, data_dir), RIDGE_FEATURES, alphas)
    alpha, cv = RG.best_alpha(scores)
    beta = RG.solve(train, alpha)
    r2, rmse = RG.held_out_scores(test, beta) if test else (None, None)
    return spark.createDataFrame(
        [(alpha, cv, r2, rmse, len(alphas))],
        "best_alpha double, cv_score double, r2 double, rmse double, candidates int",
    )


def grid_search_cv(spark: SparkSession, data_dir: str, grid: list[float] | None = None) -> DataFrame:
    """Ridge penalty chosen from a grid by five-fold CV, refit on all training persons."""
    return _search(spark, data_dir, grid or GRID).drop("candidates")


def random_search_cv(spark: SparkSession, data_dir: str, n_iter: int = 10, seed: int = 42) -> DataFrame:
    """Ridge penalty chosen from ``n_iter`` log-uniform draws by five-fold CV."""
    return _search(spark, data_dir, RG.random_alphas(n_iter, seed))


def model_selection_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four linear model families, each tuned by five-fold cross-validation, on persons held out.

    All fits come from the moments of the folds, which one pass over the
    standardised features yields however many parameters are tried.
    """
    features = build_customer_features(load_tables(spark, data_dir))
    scaled = standard_scale(features.withColumn("_target", F.col(TARGET)), RIDGE_FEATURES, keep=[PERSON, "_target"])
    split = scaled.withColumnRenamed("_target", TARGET).withColumns(RG.split_columns(PERSON))
    folds = RG.grouped_moments(split.withColumn("_set", F.when(F.col("is_test"), -1).otherwise(F.col("fold"))), RIDGE_FEATURES, TARGET, "_set")
    test = folds.pop(-1, None)
    found = []
    for model, candidates in MODELS.items():
        (penalty, mix), score = RG.search(folds, candidates, lambda m, c: RG.solve_elastic(m, *c))
        scores = RG.held_out_scores(test, RG.solve_elastic(RG.total(folds.values()), penalty, mix)) if test else (None, None)
        found.append((model, penalty, mix, score, *scores))
    best = RG.first_best([row[3] for row in found])
    rows = [(*row, i == best) for i, row in enumerate(found)]
    return spark.createDataFrame(rows, "model string, penalty double, mix double, cv_score double, r2 double, rmse double, is_best boolean")


def tree_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree models of the review score, each tuned by five-fold cross-validation, on persons held out.

    Trees can follow a score that falls only once deliveries are very late, which
    no linear model does.  Features, test persons, folds and score are those of
    `model_selection_cv`, so that both tables can be read together; ``params``
    has the chosen parameters as JSON.
    """
    complete = _split(spark, data_dir).dropna(subset=[*RIDGE_FEATURES, TARGET])
    columns = [F.col(c).cast("double").alias(c) for c in (*RIDGE_FEATURES, TARGET)]
    # Every fit reads these rows again.
    rows = materialize(complete.select("is_test", "fold", *columns), "tree_rows")
    rows = VectorAssembler(inputCols=RIDGE_FEATURES, outputCol="features").transform(rows).select("is_test", "fold", "features", TARGET)
    train, test = rows.where("not is_test"), rows.where("is_test")
    error = RegressionEvaluator(labelCol=TARGET, metricName="mse")
    found = []
    for name, (model, fixed, candidates) in TREES.items():
        best = MS.search_estimator(train, model(labelCol=TARGET, seed=42, **fixed), candidates, error, RG.FOLDS)
        predicted = best.model.transform(test)
        held_out = [error.evaluate(predicted, {error.metricName: metric}) for metric in ("r2", "rmse")]
        found.append((name, json.dumps(best.params), len(candidates), -best.score, *held_out))
    top = RG.first_best([row[3] for row in found])
    schema = "model string, params string, candidates int, cv_score double, r2 double, rmse double, is_best boolean"
    return spark.createDataFrame([(*row, i == top) for i, row in enumerate(found)], schema)


_SPLIT_CTE = features_cte() + """,
split AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || customer_unique_id), 1, 8)) AS UBIGINT) % 4 = 0 AS is_test
  FROM features),
fit AS (
  SELECT regr_intercept(mean_review_score, mean_delay_delivery_time) AS b0,
         regr_slope(mean_review_score, mean_delay_delivery_time) AS b1,
         count(*) AS n_train
  FROM split WHERE NOT is_test)
"""

REGRESSION_EVALUATE_SQL = _SPLIT_CTE + """,
scored AS (SELECT mean_review_score AS y, b0 + b1 * mean_delay_delivery_time AS p FROM split, fit WHERE is_test)
SELECT 'ols' AS model, (SELECT n_train FROM fit) AS n_train, count(*) AS n_test,
       (SELECT b0 FROM fit) AS intercept, (SELECT b1 FROM fit) AS coefficient,
       1 - sum((y - p) ^ 2) / sum((y - (SELECT avg(y) FROM scored)) ^ 2) AS r2,
       sqrt(sum((y - p) ^ 2) / count(*)) AS rmse
FROM scored
"""

REGRESSION_PREDICTIONS_SQL = _SPLIT_CTE + """
SELECT customer_unique_id, mean_review_score AS actual, b0 + b1 * mean_delay_delivery_time AS predicted
FROM split, fit WHERE is_test
"""
