"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "purchase_orders", "customers", "order_items", "order_payments", "order_reviews",
    "products", "sellers", "geolocation", "category_translation", "category_groups",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if s.dtype == object and any(isinstance(v, decimal.Decimal) for v in s.dropna().head(5)):
            s = s.map(lambda v: None if v is None else float(v)).astype("float64")
        if pd.api.types.is_bool_dtype(s):
            s = s.astype("Int64")
        if pd.api.types.is_numeric_dtype(s):
            s = pd.to_numeric(s, errors="coerce").astype("float64").round(digits)
            s = s.where(~np.isnan(s), None)
        elif pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        else:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        out[c] = s.astype(object).where(s.notna(), None)
    return out


def _sorted(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    """Rows ordered by their values rounded to ``digits`` places (unrounded values kept)."""
    keys = _normalise(df, digits).astype(str)
    order = keys.sort_values(list(keys.columns)).index
    return _normalise(df, 12).loc[order].reset_index(drop=True)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return str(a) == str(b)


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6, rel: float = 1e-9) -> None:
    """Multiset equality of rows; numbers agree to a relative ``rel``, rows are matched by rounded values."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs sql {len(expected)}"
    left, right = _sorted(got, digits), _sorted(expected, digits)
    for i in range(len(left)):
        lrow, rrow = left.iloc[i].to_dict(), right.iloc[i].to_dict()
        if not all(_same(lrow[c], rrow[c], rel) for c in left.columns):
            raise AssertionError(f"first differing row {i}:\nspark {lrow}\nsql   {rrow}")
