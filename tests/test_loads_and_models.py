"""Loads that must not lose or mix rows, and models against closed forms."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from shopseg.operators import facts as FA
from shopseg.operators import features as FE
from shopseg.operators import regression as RE
from shopseg.plans import backtest, features, modelling, regression, segments, storage
from shopseg.sources import storage as ST
from shopseg.sources.schemas import SOURCE_SCHEMAS
from shopseg.sources.tables import csv_scan, load_tables, read_table
from shopseg.streaming import jobs as streaming

MONTH = dt.datetime(2018, 1, 1)


def test_reviews_a_microsecond_apart_both_count(spark, tmp_path):
    answered = [dt.datetime(2018, 1, 2, 3, 4, 5, micros) for micros in (1, 2, 2)]
    rows = [("r", "o", 5, None, None, MONTH, at) for at in answered]
    spark.createDataFrame(rows, SOURCE_SCHEMAS["order_reviews"]).write.parquet(f"{tmp_path}/order_reviews.parquet")
    assert streaming.streaming_review_scores(spark, str(tmp_path), f"{tmp_path}/out").first().reviews == 2


@pytest.mark.parametrize("job", [streaming.streaming_customer_spend, streaming.streaming_daily_orders, streaming.streaming_seller_revenue, streaming.streaming_review_scores])
def test_stream_restarted_over_more_files_equals_one_run(spark, small_dir, tmp_path, job):
    # Orders come in time: later ones may be dropped as too late only if they are 90 days behind.
    static = job is streaming.streaming_customer_spend
    bought = F.col("order_purchase_timestamp")
    when = F.when(bought < "2017-09-01", 0).when(bought < "2018-03-01", 1).otherwise(2)
    by_order = F.pmod(F.xxhash64("order_id"), F.lit(3))
    for part in (0, 1, 2):
        for name in ("order_items", "purchase_orders", "order_reviews"):
            rows = read_table(spark, small_dir, name)
            if name == "purchase_orders" and static:
                rows = rows.where(F.lit(part == 0))
            else:
                rows = rows.where((when if name == "purchase_orders" else by_order) == part)
            rows.coalesce(2).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        if part == 0:
            read_table(spark, small_dir, "customers").write.parquet(f"{tmp_path}/customers.parquet")
        steps = job(spark, str(tmp_path), f"{tmp_path}/steps")
    whole = job(spark, str(tmp_path), f"{tmp_path}/whole")
    assert sorted(map(str, steps.collect())) == sorted(map(str, whole.collect()))


def test_first_append_builds_both_batches_in_one_pass_and_later_ones_the_month_only(spark, small_dir, tmp_path, monkeypatch):
    windows = []
    build = FA.build_order_fact
    monkeypatch.setattr(FA, "build_order_fact", lambda t, *window: windows.append(window) or build(t, *window))
    # Orders moved for the test: to both bounds of both windows, between them and after them.
    instants = [FA.BASELINE_END, "2017-12-31 00:00:00.000001", "2017-12-31 23:59:59.999999", storage.JANUARY_START, storage.JANUARY_END, "2018-02-01 00:00:00"]
    t = load_tables(spark, small_dir)
    which = F.pmod(F.xxhash64("order_id"), F.lit(40)).cast("int")
    moved = F.element_at(F.array(*[FA.ts_lit(x) for x in instants]), which + 1)
    bought = F.when(which < len(instants), moved).otherwise(F.col("order_purchase_timestamp"))
    t = t.with_table("purchase_orders", t.purchase_orders.withColumn("order_purchase_timestamp", bought))
    monkeypatch.setattr(storage, "load_tables", lambda *_: t)
    expected = sorted(map(str, build(t).unionAll(build(t, storage.JANUARY_START, storage.JANUARY_END)).collect()))
    for _ in range(2):
        found = storage.order_fact_monthly_append(spark, small_dir, f"{tmp_path}/fact", validate=False)
        assert sorted(map(str, found.collect())) == expected and len(windows) == 1
        last = windows.pop()
    assert last == (storage.JANUARY_START, storage.JANUARY_END)
    assert {r.load_batch for r in spark.read.parquet(f"{tmp_path}/fact").select("load_batch").distinct().collect()} == {"baseline", "2018-01"}


def test_second_writer_of_a_version_fails(spark, tmp_path):
    place = str(tmp_path)
    ST.write_version(spark.range(1), place)
    seen = ST.current_sequence(spark, place)
    ST.write_version(spark.range(2), place, after=seen)
    with pytest.raises(Exception, match="(?i)exist"):
        ST.write_version(spark.range(3), place, after=seen)
    assert ST.read_version(spark, place).count() == 2


def test_csv_round_trip_keeps_blanks_empty_text_and_nulls(spark, tmp_path):
    rows = [(1, " lead"), (2, ""), (3, None), (4, 'a "quoted", \r\nline '), (5, "\t")]
    df = spark.createDataFrame(rows, "id int, text string")
    storage.csv_sink(df, f"{tmp_path}/csv")
    assert sorted(map(tuple, csv_scan(spark, f"{tmp_path}/csv", df.schema, multiline=True).collect())) == rows


def test_null_and_conflicting_keys_are_set_aside(spark):
    clean, aside = storage.split_keyed(spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e")], "k int, v string"), ["k"])
    assert [tuple(r) for r in clean.collect()] == [(1, "a")]
    assert sorted((r.v, r.reason) for r in aside.collect()) == [("b", "conflicting_key"), ("c", "conflicting_key"), ("d", "null_key"), ("e", "null_key")]


@pytest.mark.parametrize("l1", [0.0, 0.5, 1.0])
def test_elastic_net_of_one_feature(spark, l1):
    chance = np.random.default_rng(1)
    x = chance.normal(size=400)
    y = -4 * x + chance.normal(size=400) + 2
    alpha = 0.7
    model = RE.fit_penalised(spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double"), ["x"], "y", alpha, l1)
    xc, yc = x - x.mean(), y - y.mean()
    slope, size = (xc @ yc) / len(x), (xc @ xc) / len(x)
    expected = np.sign(slope) * max(abs(slope) - alpha * l1, 0) / (size + alpha * (1 - l1))
    assert model.coefficients[0] == pytest.approx(expected, abs=1e-3)


def test_drift_follows_the_baseline(spark, small_dir):
    rows = backtest.segment_drift(spark, small_dir).collect()
    assert rows and all(r.window_start >= dt.datetime.fromisoformat(backtest.ANCHOR) for r in rows)


def test_fact_filters_before_it_deduplicates(spark, small_dir):
    t = load_tables(spark, small_dir)
    plan = FA.build_order_fact(t)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftSemi") >= 3


def test_latest_review_matches_the_fact_rows(spark, small_dir):
    rows = features.customer_latest_review(spark, small_dir).collect()
    persons = features.customer_features(spark, small_dir).count()
    assert len(rows) == persons and all(r.has_reviewed_last or not r.last_review_score for r in rows)


def test_feature_matrix_holds_standardised_features_and_their_scores(spark, small_dir):
    rows = modelling.customer_feature_matrix(spark, small_dir).toPandas()
    assert len(rows) == rows["customer_unique_id"].nunique() == features.customer_features(spark, small_dir).count()
    scaled = rows[FE.SCALED_FEATURES].astype(float)
    assert np.allclose(scaled.mean(), 0, atol=1e-6)
    assert (rows.filter(regex="^x0_").sum(axis=1) == 1).all()
    scores = np.array(rows["pca"].tolist())
    inputs = rows.drop(columns=["customer_unique_id", "customer_state"], errors="ignore").drop(columns="pca").select_dtypes("number").astype(float)
    assert scores.var(axis=0).sum() > 0.95 * inputs.to_numpy().var(axis=0).sum()
    together = np.atleast_2d(np.cov(scores.T))
    assert np.allclose(together - np.diag(np.diag(together)), 0, atol=1e-6)


def test_segmentation_places_every_person_once(spark, small_dir):
    rows = segments.kmeans_segmentation(spark, small_dir, ks=[2, 3, 4, 5]).toPandas()
    assert len(rows) == rows["customer_unique_id"].nunique() == features.customer_features(spark, small_dir).count()
    assert rows["k"].nunique() == 1 and set(rows["segment"]) == set(range(rows["k"].iloc[0]))


def test_loadings_and_plane_match_numpy(spark, small_dir):
    m = modelling._matrix(load_tables(spark, small_dir))
    x = np.array([[float(r[c] or 0) for c in m.columns] for r in m.rows.collect()])
    _, _, axes = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    found = {(r.feature, r.component): r.loading for r in modelling.pca_loadings(spark, small_dir).collect()}
    for i, feature in enumerate(m.columns):
        assert abs(found[feature, 0]) == pytest.approx(abs(axes[0][i]), abs=1e-5)
    plane = modelling.pca_factor_plane(spark, small_dir).collect()
    assert np.sort(np.abs([r.x for r in plane])) == pytest.approx(np.sort(np.abs((x - x.mean(axis=0)) @ axes[0])), abs=1e-4)


def test_a_repeated_category_stops_the_job(spark):
    groups = spark.createDataFrame([("toys", "play"), ("food", "eat")], "category string, main_category string")
    products = spark.createDataFrame([("toys",), ("cars",), (None,)], "category string")
    assert sorted(map(tuple, FA.map_main_category(products, groups).collect()), key=str) == [("cars", None), ("toys", "play"), (None, None)]
    with pytest.raises(Exception, match="repeated category: food"):
        FA.map_main_category(products, groups.union(groups.where("category = 'food'"))).collect()


def test_a_stopped_ingest_leaves_the_old_table(spark, small_dir, tmp_path):
    place = f"{tmp_path}/items"
    before = storage.ingest_order_items(spark, small_dir, place).count()
    broken = read_table(spark, small_dir, "order_items").withColumn("price", F.when(F.col("order_item_id") > 1, F.raise_error(F.lit("made up"))).otherwise(F.col("price")))
    with pytest.raises(Exception, match="made up"):
        storage._write_and_read(broken, broken.limit(0), "unused", place, small_dir)
    assert spark.read.parquet(f"{ST.current_version(spark, place)}/clean").count() == before


def test_later_persons_are_scored_by_the_stored_segments(spark, small_dir, tmp_path):
    """Each gets the nearest baseline mean, with the baseline's scaling; all persons of both windows have a row."""
    cols = FE.SCALED_FEATURES
    found = segments.segment_rescoring(spark, small_dir, location=str(tmp_path / "model")).toPandas().set_index(FE.PERSON)
    t = load_tables(spark, small_dir)
    old = features.build_customer_features(t).toPandas().set_index(FE.PERSON)[cols].astype(float)
    new = features.build_customer_features(t, "2018-01-01 00:00:00", "2018-10-31 23:59:59").toPandas().set_index(FE.PERSON)[cols].astype(float)
    assert found.index.is_unique and set(found.index) == set(old.index) | set(new.index)
    assert set(found.index[found.baseline_segment.notna()]) == set(old.index)
    scale = lambda x: ((x - old.mean()) / old.std(ddof=0).replace(0, np.inf)).fillna(0)
    centres = scale(old).groupby(found.baseline_segment.loc[old.index]).mean()
    away = ((scale(new).to_numpy()[:, None] - centres.to_numpy()[None]) ** 2).sum(axis=2)
    got = found.current_segment.loc[new.index].astype(int).to_numpy()
    assert np.allclose(away[np.arange(len(got)), got], away.min(axis=1))
    assert found.current_segment.drop(new.index).isna().all()
