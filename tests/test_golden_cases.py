"""Worked cases computed by hand from the feature and metric definitions."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as d

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopseg.functions import columns as C
from shopseg.operators import features as FE
from shopseg.operators import transforms as TR
from shopseg.plans.features import build_customer_features
from shopseg.sources import schemas as S
from shopseg.sources.tables import load_tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, S.SOURCE_SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    # Made-up orders for the test: five orders of four persons (A, B, C, D).
    folder = str(tmp_path_factory.mktemp("golden"))
    orders = [
        ("o1", "c1", "delivered", ts("2017-03-01"), None, None, ts("2017-03-05"), ts("2017-03-20")),
        ("o2", "c2", "delivered", ts("2017-12-01"), None, None, ts("2017-12-11"), ts("2017-12-20")),
        ("o3", "c3", "shipped", ts("2017-12-30 12:00"), None, None, None, ts("2018-01-20")),
        ("o4", "c4", "delivered", ts("2017-12-31"), None, None, ts("2018-01-02"), ts("2018-01-20")),
        ("o5", "c5", "shipped", ts("2017-12-31 08:00"), None, None, None, ts("2018-01-20")),
    ]
    customers = [
        ("c1", "A", 1000, "city", "SP"),
        ("c2", "A", 2000, "city", "RJ"),
        ("c3", "B", 1000, "city", "SP"),
        ("c4", "C", 3000, "city", "MG"),
        ("c5", "D", 1000, "city", "SP"),
    ]
    shipped = ts("2017-01-01")
    items = [
        ("o1", 1, "p1", "s1", shipped, d("10.00"), d("1.00")),
        ("o1", 2, "p1", "s1", shipped, d("20.00"), d("2.00")),
        ("o2", 1, "p2", "s1", shipped, d("30.00"), d("3.00")),
        ("o3", 1, "p2", "s1", shipped, d("40.00"), d("4.00")),
        ("o3", 2, "p3", "s1", shipped, d("99.00"), d("9.00")),
        ("o4", 1, "p1", "s1", shipped, d("50.00"), d("5.00")),
        ("o5", 1, "p1", "s1", shipped, d("60.00"), d("6.00")),
    ]
    reviews = [
        ("r1", "o1", 5, None, None, ts("2017-03-06"), ts("2017-03-07")),
        ("r2", "o2", 2, None, None, ts("2017-12-12"), ts("2017-12-13")),
        ("r4a", "o4", 4, None, None, ts("2018-01-03"), ts("2018-01-04")),
        ("r4b", "o4", 2, None, None, ts("2018-01-03"), ts("2018-01-05")),
    ]
    payments = [
        ("o1", 1, "credit_card", 3, d("20.00")),
        ("o1", 2, "voucher", 1, d("13.00")),
        ("o2", 1, "credit_card", 1, d("33.00")),
        ("o3", 1, "bank_slip", 2, d("152.00")),
        ("o5", 1, "credit_card", 1, d("66.00")),
    ]
    products = [
        ("p1", "brinquedos", 10, 100, 1, 500, 10.0, 10.0, 10.0),
        ("p2", "automotivo", 10, 100, 1, 500, 20.0, 10.0, 5.0),
        ("p3", None, None, None, None, 500, 1.0, 1.0, 1.0),
    ]
    translation = [("brinquedos", "toys"), ("automotivo", "auto")]
    groups = [("toys", "toys_and_game_gift"), ("auto", "automobile")]
    return write_tables(
        spark,
        folder,
        {
            "purchase_orders": orders,
            "customers": customers,
            "order_items": items,
            "order_reviews": reviews,
            "order_payments": payments,
            "products": products,
            "category_translation": translation,
            "category_groups": groups,
            "sellers": [("s1", 1000, "city", "SP")],
            "geolocation": [(1000, -23.5, -46.6, "city", "SP")],
        },
    )


EXPECTED = {
    "A": dict(nb_orders=3, mean_nb_products=1.5, total_price_spent=60.0, total_freight_value_spent=6.0,
              total_spent=66.0, mean_delay_delivery_time=6.0, mean_review_score=4.0,
              mean_count_payment_sequential=5 / 3, mean_total_payment_installments=3.0, favorite_month=3,
              main_favorite_category="toys_and_game_gift", last_review_score=4.0, has_reviewed_last=1,
              customer_state="SP", is_from_most_orders_state=1, last_order_delay=30.0),
    "B": dict(nb_orders=1, mean_nb_products=1.0, total_price_spent=40.0, total_freight_value_spent=4.0,
              total_spent=44.0, mean_delay_delivery_time=4.4, mean_review_score=3.6,
              mean_count_payment_sequential=1.0, mean_total_payment_installments=2.0, favorite_month=12,
              main_favorite_category="automobile", last_review_score=0.0, has_reviewed_last=0,
              customer_state="SP", is_from_most_orders_state=1, last_order_delay=0.5),
    "C": dict(nb_orders=2, mean_nb_products=2.0, total_price_spent=100.0, total_freight_value_spent=10.0,
              total_spent=110.0, mean_delay_delivery_time=2.0, mean_review_score=3.0,
              mean_count_payment_sequential=1.5, mean_total_payment_installments=2.75, favorite_month=12,
              main_favorite_category="toys_and_game_gift", last_review_score=3.0, has_reviewed_last=1,
              customer_state="MG", is_from_most_orders_state=0, last_order_delay=0.0),
}


def test_customer_features_golden_case(spark, golden_dir):
    t = load_tables(spark, golden_dir)
    rows = build_customer_features(t, "2017-01-01 00:00:00", "2017-12-31 00:00:00").collect()
    got = {r.customer_unique_id: r.asDict() for r in rows}
    assert set(got) == set(EXPECTED), "D lies outside the window; the p3 item is dropped"
    for person, expected in EXPECTED.items():
        for column, value in expected.items():
            actual = got[person][column]
            if isinstance(value, float):
                assert actual == pytest.approx(value, abs=1e-9), (person, column)
            else:
                assert actual == value, (person, column)


def test_customer_features_schema(spark, golden_dir):
    df = build_customer_features(load_tables(spark, golden_dir), "2017-01-01 00:00:00", "2017-12-31 00:00:00")
    assert df.schema == FE.FEATURE_SCHEMA or [f.dataType for f in df.schema] == [f.dataType for f in FE.FEATURE_SCHEMA]
    assert df.columns == FE.FEATURE_COLUMNS


def test_empty_window_gives_no_rows(spark, golden_dir):
    t = load_tables(spark, golden_dir)
    assert build_customer_features(t, "2010-01-01 00:00:00", "2010-12-31 00:00:00").count() == 0


def test_features_do_not_depend_on_partitioning(spark, golden_dir):
    t = load_tables(spark, golden_dir)
    base = sorted(map(tuple, build_customer_features(t, "2017-01-01", "2017-12-31").collect()))
    spread = t.with_table("order_items", t.order_items.repartition(5)).with_table(
        "order_reviews", t.order_reviews.repartition(3)
    )
    again = sorted(map(tuple, build_customer_features(spread, "2017-01-01", "2017-12-31").collect()))
    assert base == again


def _labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "k int, label int")


def test_standard_scale_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "k int, x double, y double")
    rows = {r.k: r for r in TR.standard_scale(df, ["x", "y"], keep=["k"]).collect()}
    assert [rows[i].x for i in (1, 2, 3)] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [rows[i].y for i in (1, 2, 3)] == [0.0, 0.0, 0.0]


def test_pca_worked_case_and_numpy(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "k int, x double, y double")
    fit = TR.fit_pca(df, ["x", "y"])
    assert fit.kept() == 1
    scores = sorted(r.pca_0 for r in TR.pca_scores(df, fit, ["k"], 1).collect())
    assert scores == pytest.approx([-1.0, 0.0, 1.0])
    rng = np.random.default_rng(3)
    m = rng.normal(size=(200, 4)) @ np.array([[3, 0, 0, 0], [1, 2, 0, 0], [0, 1, 1, 0], [0, 0, 0.5, 0.2]])
    df2 = spark.createDataFrame([tuple(map(float, r)) for r in m], "a double, b double, c double, d double")
    fit2 = TR.fit_pca(df2, ["a", "b", "c", "d"])
    eig, vec = np.linalg.eigh(np.cov(m.T))
    order = np.argsort(eig)[::-1]
    assert fit2.share == pytest.approx(eig[order] / eig.sum(), abs=1e-9)
    for j, col in enumerate(order):
        v = vec[:, col] * np.sign(vec[np.argmax(np.abs(vec[:, col])), col])
        assert fit2.components[:, j] == pytest.approx(v, abs=1e-6)
    centred = (m - m.mean(0)) @ fit2.components
    got = np.array([[r[f"pca_{j}"] for j in range(4)] for r in TR.pca_scores(df2, fit2, [], 4).collect()])
    assert got == pytest.approx(centred, abs=1e-9)


def test_favorite_month_tie_goes_to_lowest(spark):
    fact = spark.createDataFrame([("A", m) for m in [3, 3, 1, 1, 9, 9]], "customer_unique_id string, purchase_month int")
    assert fact.groupBy("customer_unique_id").agg(F.mode("purchase_month", True).alias("m")).first().m == 1


def test_log_factorial_series(spark):
    ns = [0, 1, 2, 5, 10, 20, 21, 100, 12345, 10**7]
    rows = spark.createDataFrame([(n,) for n in ns], "n long").select("n", C.log_factorial("n").alias("lf")).collect()
    for r in rows:
        assert r.lf == pytest.approx(math.lgamma(r.n + 1), rel=1e-12, abs=1e-9)
