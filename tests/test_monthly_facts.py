"""The fact table by month: what a window reads, what a rerun changes, and the features that come of it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopseg.operators import facts as FA
from shopseg.plans import backtest, monthly
from shopseg.sources.tables import load_tables

START, END = "2017-05-31 00:00:00", "2017-07-31 00:00:00"


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_a_window_reads_only_its_months(spark, small_dir, tmp_path):
    t, location = load_tables(spark, small_dir), str(tmp_path / "facts")
    monthly.refresh_months(t, location, "2017-01-01", "2017-12-31")
    found = monthly.stored_fact(spark, location, START, END)
    assert rows_of(found) == rows_of(FA.build_order_fact(t, START, END).select(*FA.FACT_COLUMNS))
    # What the scan itself reports: of twelve months it opened three.
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert len([p for p in (tmp_path / "facts").iterdir() if p.is_dir()]) == 12
    assert scan.metrics().apply("numPartitions").value() == 3


def test_a_refresh_replaces_its_months_and_no_others(spark, small_dir, tmp_path):
    t, location = load_tables(spark, small_dir), str(tmp_path / "facts")
    monthly.refresh_months(t, location, "2017-06-01", "2017-08-31")
    count = lambda: {str(r[0]): r[1] for r in spark.read.parquet(location).groupBy(monthly.MONTH).count().collect()}
    before = count()
    dearer = t.with_table("order_items", t.order_items.withColumn("price", F.col("price") + 1000))
    monthly.refresh_months(dearer, location, "2017-07-15", "2017-07-20")
    assert count() == before and len(before) == 3
    prices = spark.read.parquet(location).groupBy(monthly.MONTH).agg(F.min("price").alias("least")).collect()
    assert {str(r[0]) for r in prices if r.least >= 1000} == {"2017-07-01"}


def test_features_of_the_newest_window_equal_those_from_the_sources(spark, small_dir, tmp_path):
    t = load_tables(spark, small_dir)
    location = str(tmp_path / "facts")
    first, again = (monthly.latest_window_features(spark, small_dir, location) for _ in range(2))
    newest = max(backtest.backtest_windows(t.purchase_orders, direction="forward").collect(), key=lambda r: r.offset)
    expected = backtest.build_cohort_features(t, str(newest.window_start), str(newest.window_end), backtest.baseline_cohort(t))
    by_person = {r.customer_unique_id: r for r in expected.collect()}
    for found in (first.collect(), again.collect()):
        assert {(r.window_start, r.window_end) for r in found} <= {(newest.window_start, newest.window_end)}
        assert len(found) == len(by_person)
        for r in found:
            for name, value in by_person[r.customer_unique_id].asDict().items():
                assert r[name] == (pytest.approx(value) if isinstance(value, float) else value), name
