"""Properties of the model-based jobs, reruns of the loading jobs, and plan shape."""

from __future__ import annotations


import numpy as np
import pytest
from pyspark.sql import functions as F
from shopseg.operators import facts as FA
from shopseg.operators import features as FE
from shopseg.plans import backtest as PB
from shopseg.plans import features as PE
from shopseg.plans import modelling as PM
from shopseg.plans import segments as PS
from shopseg.plans import storage as PT
from shopseg.streaming import jobs as SJ


def test_kmeans_segments_is_a_valid_fixed_point(spark, small_dir):
    labels = PS.kmeans_segments(spark, small_dir).toPandas()
    scaled = PM.standard_scale_features(spark, small_dir).toPandas().fillna(0.0)
    data = scaled.merge(labels, on="customer_unique_id")
    assert len(data) == len(labels) == len(scaled)
    assert sorted(data.segment.unique()) == [0, 1, 2, 3]
    x = data[FE.SCALED_FEATURES].to_numpy()
    centres = np.array([x[data.segment == s].mean(0) for s in range(4)])
    spend = FE.SCALED_FEATURES.index("total_spent")
    assert list(np.argsort(centres[:, spend])) == [0, 1, 2, 3]
    dist = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    own = dist[np.arange(len(x)), data.segment.to_numpy()]
    assert np.all(own <= dist.min(1) * (1 + 1e-6) + 1e-12)


def test_elbow_table_marks_one_knee(spark, small_dir):
    rows = PS.kmeans_elbow(spark, small_dir, ks=[2, 3, 4, 5]).collect()
    assert [r.k for r in rows] == [2, 3, 4, 5]
    assert sum(r.is_knee for r in rows) <= 1
    assert all(r.distortion > 0 for r in rows)


def test_seed_stability_reports_each_run(spark, small_dir):
    rows = PS.kmeans_seed_stability(spark, small_dir, seeds=[42, 1, 2]).collect()
    assert [r.seed for r in rows] == [42, 1, 2]
    first = rows[0]
    # The seed-42 run converges to the frozen baseline up to the sweep tolerance.
    assert first.ari > 0.9
    for r in rows:
        assert -1.0 <= r.ari <= 1.0 and 0.0 <= r.v_measure <= 1.0 + 1e-9
        assert r.silhouette is None or -1.0 <= r.silhouette <= 1.0


def test_pca_scores_are_centred_and_uncorrelated(spark, small_dir):
    scores = PM.pca_projection(spark, small_dir).toPandas()
    wide = scores.pivot(index="customer_unique_id", columns="component", values="score")
    assert np.allclose(wide.mean().to_numpy(), 0.0, atol=1e-6 * max(1.0, float(wide.abs().max().max())))
    cov = np.cov(wide.to_numpy().T) if wide.shape[1] > 1 else np.zeros((1, 1))
    off = cov - np.diag(np.diag(cov))
    assert np.abs(off).max() <= 1e-6 * max(1.0, np.abs(np.diag(cov)).max())
    variance = PM.pca_explained_variance(spark, small_dir).toPandas()
    assert variance.cumulative_percent.iloc[-1] == pytest.approx(100.0)
    kept = scores.component.nunique()
    assert variance.cumulative_percent.iloc[kept - 1] > 95.0
    assert kept == 1 or variance.cumulative_percent.iloc[kept - 2] <= 95.0


def test_one_hots_sum_to_one(spark, small_dir):
    sums = PM.one_hot_main_category(spark, small_dir).groupBy("customer_unique_id").agg(F.sum("value").alias("s"))
    assert sums.where("s != 1.0").count() == 0


def test_scaled_features_have_unit_population_deviation(spark, small_dir):
    scaled = PM.standard_scale_features(spark, small_dir).toPandas()
    for c in FE.SCALED_FEATURES:
        col = scaled[c].dropna()
        assert col.mean() == pytest.approx(0.0, abs=1e-9)
        assert col.std(ddof=0) in (pytest.approx(1.0), pytest.approx(0.0))


def test_segment_drift_scores_every_window(spark, small_dir):
    drift = PB.segment_drift(spark, small_dir).collect()
    windows = PB.windowed_customer_features(spark, small_dir).groupBy("offset").count().collect()
    assert {r.offset for r in drift} <= {w.offset for w in windows}
    for r in drift:
        assert r.month == r.offset + 1 and -1.0 <= r.ari <= 1.0


def test_backward_windows_clip_to_month_end(spark, small_dir):
    from shopseg.sources.tables import load_tables

    rows = PB.backtest_windows(load_tables(spark, small_dir).purchase_orders).collect()
    bounds = {r.offset: (str(r.window_start), str(r.window_end)) for r in rows}
    assert bounds[0] == ("2017-12-31 00:00:00", "2018-02-28 00:00:00")
    assert bounds[6] == ("2017-06-30 00:00:00", "2017-08-30 00:00:00")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_monthly_append_is_idempotent(spark, small_dir, tmp_path):
    where = str(tmp_path / "fact")
    first = _rows(PT.order_fact_monthly_append(spark, small_dir, location=where))
    again = _rows(PT.order_fact_monthly_append(spark, small_dir, location=where))
    assert first == again


def test_upsert_is_idempotent_and_keeps_old_persons(spark, small_dir, tmp_path):
    where = str(tmp_path / "features")
    first = PT.customer_features_upsert(spark, small_dir, location=where)
    once = _rows(first)
    again = _rows(PT.customer_features_upsert(spark, small_dir, location=where))
    assert once == again
    baseline = {r.customer_unique_id for r in PE.customer_features(spark, small_dir).collect()}
    assert baseline <= {r[0] for r in once}


def test_export_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up rows for the test, with commas, quotes, line breaks and a null.
    rows = [("a,b", 1), ('say "hi"', 2), ("two\nlines", 3), (None, 4), ("plain", 5)]
    df = spark.createDataFrame(rows, "t string, n int")
    path = str(tmp_path / "csv")
    PT.csv_sink(df, path)
    PT.csv_sink(df, path)
    from pyspark.sql import types as T

    from shopseg.sources.tables import csv_scan

    back = csv_scan(spark, path, T.StructType([T.StructField("t", T.StringType()), T.StructField("n", T.IntegerType())]), multiline=True)
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)


def test_stream_restart_gives_same_result(spark, small_dir, tmp_path):
    where = str(tmp_path / "stream")
    first = _rows(SJ.streaming_seller_revenue(spark, small_dir, location=where))
    again = _rows(SJ.streaming_seller_revenue(spark, small_dir, location=where))
    assert first == again and len(first) > 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_and_prunes_columns(spark, small_dir):
    from shopseg.operators import facts as FA
    from shopseg.sources.tables import load_tables

    t = load_tables(spark, small_dir)
    fact = FA.build_order_fact(t)
    plan = _plan(FE.customer_features(fact, t.category_groups, FA.BASELINE_END))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp), GreaterThanOrEqual(order_purchase_timestamp" in plan
    orders_scan = [line for line in plan.splitlines() if "purchase_orders" in line and "ReadSchema" in line]
    for line in orders_scan:
        assert "order_status" not in line and "order_approved_at" not in line


def test_grid_search_matches_brute_force(spark, small_dir):
    import hashlib

    from shopseg.plans import regression as PR

    got = PR.grid_search_cv(spark, small_dir).first()
    feats = PE.customer_features(spark, small_dir).toPandas()
    h = feats.customer_unique_id.map(lambda k: int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16))
    test = (h % 4 == 0).to_numpy()
    fold = ((h // 4) % 5).to_numpy()
    x = np.column_stack([np.ones(len(feats))] + [feats[c].astype(float).to_numpy() for c in PR.RIDGE_FEATURES])
    y = feats[PR.TARGET].astype(float).to_numpy()

    def ridge(xm, ym, alpha):
        penalty = np.eye(xm.shape[1]) * alpha
        penalty[0, 0] = 0.0
        return np.linalg.solve(xm.T @ xm + penalty, xm.T @ ym)

    scores = []
    for alpha in PR.GRID:
        per = []
        for f in range(5):
            tr, va = (~test) & (fold != f), (~test) & (fold == f)
            b = ridge(x[tr], y[tr], alpha)
            per.append(-np.mean((y[va] - x[va] @ b) ** 2))
        scores.append((alpha, float(np.mean(per))))
    best = max(scores, key=lambda s: (s[1], -s[0]))
    b = ridge(x[~test], y[~test], best[0])
    err = y[test] - x[test] @ b
    assert got.best_alpha == best[0]
    assert got.cv_score == pytest.approx(best[1], rel=1e-9)
    assert got.rmse == pytest.approx(float(np.sqrt(np.mean(err**2))), rel=1e-9)


def test_lasso_matches_soft_threshold(spark):
    from shopseg.operators import regression as RG

    rng = np.random.default_rng(5)
    x = rng.normal(3.0, 2.0, 400)
    y = 1.5 - 0.7 * x + rng.normal(0, 0.5, 400)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    alpha = 0.3
    model = RG.fit_penalised(df, ["x"], "y", alpha, 1.0)
    sxy = np.mean((x - x.mean()) * (y - y.mean()))
    sxx = np.mean((x - x.mean()) ** 2)
    w = np.sign(sxy) * max(abs(sxy) - alpha, 0.0) / sxx
    assert float(model.coefficients[0]) == pytest.approx(w, rel=1e-5)
    assert float(model.intercept) == pytest.approx(y.mean() - w * x.mean(), rel=1e-5)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_window_persons_are_the_fact_persons(spark, data_root, folder):
    import os

    from shopseg.operators import facts as FA
    from shopseg.sources.tables import load_tables

    t = load_tables(spark, os.path.join(data_root, folder))
    lean = {r[0] for r in FA.window_persons(t).collect()}
    full = {r[0] for r in FA.build_order_fact(t).select("customer_unique_id").distinct().collect()}
    assert lean == full and lean


def test_audit_gate_stops_on_broken_sources(spark, small_dir):
    from shopseg.sources import audit as AU
    from shopseg.sources.tables import load_tables

    t = load_tables(spark, small_dir)
    report = AU.source_audit(t)
    AU.require_clean(report, max_dangling_fraction=1.0, max_repeated_fraction=1.0)
    # Made-up broken rows for the test: an order item without an order id.
    broken = t.with_table("order_items", t.order_items.unionByName(t.order_items.limit(1).withColumn("order_id", F.lit(None))))
    with pytest.raises(AU.SourceCheckError, match="order_items"):
        AU.require_clean(AU.source_audit(broken), max_dangling_fraction=1.0, max_repeated_fraction=1.0)


def test_audit_counts_a_table_in_one_scan(spark, small_dir):
    from shopseg.sources import audit as AU
    from shopseg.sources.tables import load_tables

    t = load_tables(spark, small_dir)
    plan = AU.table_audit(t, "geolocation")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation ") == 1
    # Made-up points for the test: two copies of one row, three of a row without a key, and a zero with either sign.
    rows = [(1, 2.0, 3.0, "a", "SP")] * 2 + [(None, 2.0, 3.0, None, "SP")] * 3 + [(2, 0.0, 1.0, "b", "SP"), (2, -0.0, 1.0, "b", "SP")]
    points = spark.createDataFrame(rows, t.geolocation.schema)
    assert tuple(AU.table_audit(t.with_table("geolocation", points), "geolocation").first()) == ("geolocation", 7, 4, 3, 0)
    for name in ("geolocation", "order_items"):
        empty = t.with_table(name, getattr(t, name).limit(0))
        assert tuple(AU.table_audit(empty, name).first()) == (name, 0, 0, 0, 0)


def test_tables_read_from_headed_csv(spark, small_dir, tmp_path):
    from shopseg.sources.tables import read_table

    folder = tmp_path / "csv_tables"
    folder.mkdir()
    rows = read_table(spark, small_dir, "category_translation").orderBy("product_category_name").collect()
    # A headed CSV as spreadsheets export it: byte-order mark, CRLF line ends, columns swapped.
    lines = ["product_category_name_english,product_category_name"] + [
        f"{r.product_category_name_english},{r.product_category_name}" for r in rows
    ]
    (folder / "category_translation.csv").write_bytes(("\ufeff" + "\r\n".join(lines)).encode("utf-8"))
    back = read_table(spark, str(folder), "category_translation").orderBy("product_category_name").collect()
    assert back == rows


def test_stream_resumes_across_batches_without_double_counting(spark, small_dir, tmp_path):
    import duckdb
    import pandas as pd

    from shopseg.sources.tables import read_table

    data = tmp_path / "stream_input"
    data.mkdir()
    for name in ["purchase_orders", "customers"]:
        read_table(spark, small_dir, name).write.parquet(str(data / f"{name}.parquet"))
    items = read_table(spark, small_dir, "order_items").orderBy("order_id", "order_item_id").toPandas()
    third = len(items) // 3
    parts = [items.iloc[:third], items.iloc[third : 2 * third], items.iloc[2 * third :]]
    # Repeat rows of the first file in the later ones, as a re-sent extract would.
    parts[1] = pd.concat([parts[1], parts[0].iloc[:5]])
    parts[2] = pd.concat([parts[2], parts[0].iloc[5:10]])
    folder = data / "order_items.parquet"
    folder.mkdir()
    schema = read_table(spark, small_dir, "order_items").schema

    def add(i):
        spark.createDataFrame(parts[i], schema).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        src = next((tmp_path / f"part{i}").glob("*.parquet"))
        src.rename(folder / f"part-{i}.parquet")

    where = str(tmp_path / "state")
    add(0)
    first = SJ.streaming_customer_spend(spark, str(data), location=where).count()
    assert first > 0
    add(1)
    add(2)
    got = _rows(SJ.streaming_customer_spend(spark, str(data), location=where))
    con = duckdb.connect()
    expected = con.execute(
        f"""
        WITH i AS (SELECT DISTINCT * FROM read_parquet('{folder}/*.parquet'))
        SELECT c.customer_unique_id, count(*), count(DISTINCT i.order_id), sum(i.price), sum(i.freight_value),
               max(o.order_purchase_timestamp)
        FROM i JOIN read_parquet('{data}/purchase_orders.parquet/*.parquet') o ON o.order_id = i.order_id
        JOIN read_parquet('{data}/customers.parquet/*.parquet') c ON c.customer_id = o.customer_id
        GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(expected)
    want = {r[0]: r for r in expected}
    for r in got:
        w = want[r[0]]
        assert (r[1], r[2], float(r[3]), float(r[4]), r[5]) == (w[1], w[2], float(w[3]), float(w[4]), w[5])


def test_features_with_one_person_holding_a_third_of_accounts(spark, small_dir, tmp_path):
    from shopseg.plans import features as PE2
    from shopseg.sources.schemas import SOURCE_SCHEMAS
    from shopseg.sources.tables import read_table
    from tests.oracle import assert_same_rows, duck

    folder = tmp_path / "hot"
    for name in SOURCE_SCHEMAS:
        df = read_table(spark, small_dir, name)
        if name == "customers":
            # Made-up skew for the test: every third account belongs to one person.
            hot = F.abs(F.hash("customer_id")) % 3 == 0
            df = df.withColumn("customer_unique_id", F.when(hot, F.lit("hot-person")).otherwise(F.col("customer_unique_id")))
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    for name in SOURCE_SCHEMAS:
        part = next((folder / f"{name}.parquet").glob("*.parquet"))
        part.rename(tmp_path / f"{name}.parquet")
    got = PE2.customer_features(spark, str(tmp_path))
    assert got.where("customer_unique_id = 'hot-person'").first().nb_orders > 50
    assert_same_rows(got, duck(str(tmp_path), PE2.CUSTOMER_FEATURES_SQL))


def test_a_crowded_zip_prefix_is_shared_among_tasks(spark):
    session = spark.newSession()
    for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        session.conf.set(key, -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    zips = [1000] * 20_000 + [2000, 3000, None]
    customers = session.createDataFrame(
        [(f"c{i}", f"p{i}", z, "SP") for i, z in enumerate(zips)],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_state string",
    )
    points = [(1000, -23.5, -46.6, "city", "SP"), (1000, -23.6, -46.6, "City", "SP"), (2000, 1.0, 2.0, None, None), (None, 5.0, 6.0, "x", "RJ")]
    geolocation = session.createDataFrame(
        points + points[:1],
        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string",
    )
    rows = FA.join_customer_geolocation(customers, geolocation).withColumn("task", F.spark_partition_id()).collect()
    expected = [
        (f"c{i}", f"p{i}", z, "SP", *point)
        for i, z in enumerate(zips)
        for point in [p[1:] for p in dict.fromkeys(points) if z is not None and p[0] == z] or [(None,) * 4]
    ]
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)[:-1]) for r in rows)
    tasks = [r.task for r in rows]
    assert max(map(tasks.count, set(tasks))) < len(rows) / 2
