"""Raw CSV files become typed tables unchanged, or not at all."""

from __future__ import annotations

import datetime as dt

import pytest

from shopseg.plans.storage import csv_sink
from shopseg.sources import storage as ST
from shopseg.sources.csv_load import BadValue, column_catalogue, load_csv_tables
from shopseg.sources.schemas import SOURCE_SCHEMAS

TABLES = ["sellers", "order_reviews"]
DAY = dt.datetime(2018, 1, 1)
#: Invented reviews with everything that CSV has to quote.
REVIEWS = [
    (f"r{i}", f"o{i}", i % 5 + 1, title, message, DAY, dt.datetime(2018, 1, 2, 3, 4, 5, i))
    for i, (title, message) in enumerate([("", None), (None, ""), ('say "hi", she said', "one\r\ntwo\n\nthree"), ("  padded ", "naïve 🙂"), ("\\", ",")])
]


def write(spark, folder, reviews=REVIEWS) -> str:
    sellers = [("s1", 1000, "São Paulo", "SP"), ("s2", None, "", None), ("s2", None, "", None)]
    for name, rows in zip(TABLES, (sellers, reviews)):
        csv_sink(spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1), f"{folder}/{name}.csv")
    return str(folder)


def test_every_value_comes_through(spark, tmp_path):
    folder = load_csv_tables(spark, write(spark, tmp_path / "csv"), f"{tmp_path}/tables", TABLES)
    reviews = spark.read.parquet(f"{folder}/order_reviews.parquet")
    assert reviews.schema == SOURCE_SCHEMAS["order_reviews"]
    assert sorted(map(tuple, reviews.collect())) == sorted(REVIEWS)
    held = {r.column_name: r[2:] for r in column_catalogue(reviews, "order_reviews").collect()}
    assert held["review_score"] == (5, 5, None, 15.0, None, None)
    assert held["review_comment_message"] == (5, 4, 0 + 15 + 7 + 1, None, None, None)
    assert held["review_answer_timestamp"][-2:] == (REVIEWS[0][-1], REVIEWS[4][-1])
    assert spark.read.parquet(f"{folder}/sellers.parquet").count() == 3


@pytest.mark.parametrize("good,bad", [("2018-01-02T03:04:05.000003", "2018-02-30 03:04:05"), (",5,\\", ",5.5,\\"), (",4,", ",four,")])
def test_bad_text_stops_the_load_and_leaves_the_old_tables(spark, tmp_path, good, bad):
    source = write(spark, tmp_path / "csv")
    old = load_csv_tables(spark, source, f"{tmp_path}/tables", TABLES)
    part = next((tmp_path / "csv" / "order_reviews.csv").glob("part-*"))
    where = next(i for i, content in enumerate(part.read_text(newline="").split("\n"), 1) if good in content)
    (tmp_path / "bad").mkdir()
    for name in TABLES:
        content = next((tmp_path / "csv" / f"{name}.csv").glob("part-*")).read_bytes()
        (tmp_path / "bad" / f"{name}.csv").write_bytes(content.replace(good.encode(), bad.encode(), 1))
    with pytest.raises(BadValue, match=rf"order_reviews\.csv, line {where}: \w+ is '{bad.strip(',').split(',')[0]}"):
        load_csv_tables(spark, f"{tmp_path}/bad", f"{tmp_path}/tables", TABLES)
    assert ST.current_version(spark, f"{tmp_path}/tables") == old


def test_a_missing_column_is_named(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text("seller_id,seller_city\ns1,x\n")
    with pytest.raises(ValueError, match="no column seller_zip_code_prefix, seller_state"):
        load_csv_tables(spark, str(tmp_path), f"{tmp_path}/tables", ["sellers"])
