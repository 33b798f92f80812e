"""Choosing, comparing and renewing segments, on invented points with known groups and on the small tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from shopseg.plans import backtest, modelling, segments
from shopseg.plans.features import build_customer_features
from shopseg.sources.storage import read_version
from shopseg.sources.tables import load_tables

PERSON = "customer_unique_id"


def points(spark, groups: int, seed: int, noise: float = 0.3):
    """40 persons around each of ``groups`` places that lie equally far from each other."""
    at = np.repeat(10 * np.eye(groups), 40, axis=0) + np.random.default_rng(seed).normal(0, noise, (40 * groups, groups))
    return spark.createDataFrame([(f"p{i}", Vectors.dense(x)) for i, x in enumerate(at.tolist())], [PERSON, "features"]).coalesce(1)


def last_job(spark) -> int:
    spark.range(1).collect()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup())


def test_succession_covers_all_persons_of_both_periods(spark, small_dir, tmp_path):
    rows = segments.segment_succession(spark, small_dir, location=str(tmp_path)).collect()
    t = load_tables(spark, small_dir)
    both = build_customer_features(t).select(PERSON).intersect(build_customer_features(t, segments.LATER_START, segments.LATER_END).select(PERSON))
    assert len(rows) == 16 and sum(r.persons for r in rows) == both.count()
    successor = {r.new_segment: r.old_segment for r in rows if r.is_successor}
    assert sorted(successor) == sorted(successor.values()) == [0, 1, 2, 3]
    stored = read_version(spark, str(tmp_path)).select("segment", "new_segment").distinct().collect()
    assert {r.new_segment: r.segment for r in stored} == successor


def test_chance_alone_moves_clear_groups_little_and_a_shift_is_due(spark):
    vectors = points(spark, 4, 5)
    own = segments.best_segments(vectors, 4, n_init=4)
    floor = backtest.noise_floor(vectors, own, draws=3)
    assert floor == pytest.approx(1.0)
    noisy = points(spark, 4, 6, noise=6.0)
    assert backtest.noise_floor(noisy, segments.best_segments(noisy, 4, n_init=4), draws=3) < 0.95
    agreement = spark.createDataFrame([(4, 0.2), (0, 1.0), (2, 0.7), (6, 0.9)], "offset int, ari double")
    assert {r.offset for r in backtest.mark_due(agreement, 0.8).collect() if r.is_due} == {2}
    assert not any(r.is_due for r in backtest.mark_due(agreement, 0.1).collect())


def test_copies_of_a_draw_follow_the_poisson_distribution(spark):
    copies = spark.range(20_000).select(backtest.poisson_copies("id", 3).alias("n")).groupBy("n").count().collect()
    share = {r.n: r["count"] / 20_000 for r in copies}
    assert share[0] == pytest.approx(0.368, abs=0.02) and share[1] == pytest.approx(0.368, abs=0.02) and share[2] == pytest.approx(0.184, abs=0.02)


def test_a_reloaded_matrix_model_gives_the_same_rows(spark, small_dir, tmp_path):
    features = build_customer_features(load_tables(spark, small_dir)).persist()
    fitted = modelling.build_feature_matrix(features)
    fitted.model.save(spark, str(tmp_path))
    model = modelling.MatrixModel.load(spark, str(tmp_path))
    expected = sorted(map(str, fitted.model.with_scores(fitted.rows).collect()))
    assert sorted(map(str, model.with_scores(model.encode(features)).collect())) == expected
    odd = features.limit(1).withColumn("main_favorite_category", F.lit("never seen")).withColumn("total_spent", F.lit(None).cast("double"))
    row = model.with_scores(model.encode(odd)).first()
    assert sum(v for name, v in row.asDict().items() if name.startswith("x0_")) == 0 and row.total_spent == 0
    assert row.main_favorite_category == "never seen" and len(row.pca) == fitted.kept()
    features.unpersist()
