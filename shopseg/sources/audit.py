"""Validation of the raw source tables before any feature is built.

``source_audit`` reports, per table, its rows, exact repeated rows, rows
with a null first column and rows whose reference points at no parent row.
``require_clean`` turns the report into a gate: it raises with the failing
tables so that a scheduled feature build stops before reading bad input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.sources.schemas import SOURCE_SCHEMAS
from shopseg.sources.tables import Tables

# Child table -> list of (child column, parent table, parent column).
REFERENCES: dict[str, list[tuple[str, str, str]]] = {
    "purchase_orders": [("customer_id", "customers", "customer_id")],
    "order_items": [
        ("order_id", "purchase_orders", "order_id"),
        ("product_id", "products", "product_id"),
        ("seller_id", "sellers", "seller_id"),
    ],
    "order_payments": [("order_id", "purchase_orders", "order_id")],
    "order_reviews": [("order_id", "purchase_orders", "order_id")],
    "products": [("product_category_name", "category_translation", "product_category_name")],
}


class SourceCheckError(ValueError):
    """Raised when source tables break the checks a feature build relies on."""


def _dangling(t: Tables, name: str) -> Column:
    """Number of rows of table ``name`` that refer to a missing parent row."""
    refs = REFERENCES.get(name, [])
    if not refs:
        return F.lit(0)
    flagged = getattr(t, name)
    misses = []
    for i, (col, parent, parent_col) in enumerate(refs):
        keys = getattr(t, parent).select(F.col(parent_col).alias(f"_k{i}")).distinct().withColumn(f"_hit{i}", F.lit(True))
        flagged = flagged.join(keys, F.col(col) == F.col(f"_k{i}"), "left")
        misses.append(F.col(col).isNotNull() & F.col(f"_hit{i}").isNull())
    any_miss = reduce(lambda a, b: a | b, misses)
    return flagged.agg(F.count_if(any_miss)).scalar()


def table_audit(t: Tables, name: str) -> DataFrame:
    """One audit row for source table ``name``.

    All counts but that of dangling references come from one scan: equal rows
    are counted together, and their counts add up to the table's rows.
    """
    df = getattr(t, name)
    # Rows are compared by digest: 16 bytes each to shuffle, whatever their width.
    # Adding 0 makes a negative zero the same as zero.
    values = [(F.col(c) + F.lit(0.0) if kind == "double" else F.col(c)).cast("string") for c, kind in df.dtypes]
    digest = F.unhex(F.md5(F.to_json(F.array(*values), {"ignoreNullFields": "false"})))
    distinct = df.groupBy(digest.alias("_row")).agg(
        F.count(F.lit(1)).alias("_copies"), F.count_if(F.col(df.columns[0]).isNull()).alias("_null_keys")
    )
    rows = F.coalesce(F.sum("_copies"), F.lit(0))
    return distinct.agg(
        F.lit(name).alias("table_name"),
        rows.cast("long").alias("row_count"),
        (rows - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum("_null_keys"), F.lit(0)).cast("long").alias("null_key_rows"),
    ).withColumn("dangling_rows", _dangling(t, name).cast("long"))


def source_audit(t: Tables) -> DataFrame:
    """Audit rows for all ten source tables."""
    parts = [table_audit(t, name) for name in SOURCE_SCHEMAS]
    return reduce(DataFrame.unionByName, parts)


def require_clean(
    audit: DataFrame,
    max_null_key_rows: int = 0,
    max_dangling_fraction: float = 0.05,
    max_repeated_fraction: float = 0.25,
) -> DataFrame:
    """Raise ``SourceCheckError`` when a table breaks the limits; return the audit otherwise.

    The audit has one row per source table, so collecting it is bounded.
    """
    rows = audit.collect()
    broken = []
    for r in rows:
        n = max(r.row_count, 1)
        if r.null_key_rows > max_null_key_rows:
            broken.append(f"{r.table_name}: {r.null_key_rows} rows with a null key")
        if r.dangling_rows / n > max_dangling_fraction:
            broken.append(f"{r.table_name}: {r.dangling_rows} dangling references")
        if r.repeated_rows / n > max_repeated_fraction:
            broken.append(f"{r.table_name}: {r.repeated_rows} repeated rows")
    if broken:
        raise SourceCheckError("; ".join(broken))
    return audit
