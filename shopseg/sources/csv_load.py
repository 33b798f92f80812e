"""Strict loading of the raw CSV files into typed tables.

Every field is checked while its table is written.  If one isn't what its
column declares, nothing is replaced and the error names the file and line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopseg.sources.schemas import SOURCE_SCHEMAS
from shopseg.sources.storage import commit_version, new_version
from shopseg.sources.tables import QUOTED_EMPTY, csv_text

#: The tables that come as CSV files; the grouping of categories is kept by hand elsewhere.
CSV_TABLES = [name for name in SOURCE_SCHEMAS if name != "category_groups"]
#: Tables whose text holds line breaks.
FREE_TEXT_TABLES = {"order_reviews"}

WHOLE_NUMBER = r"[+-]?\d+"
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
MONEY = r"[+-]?\d+(\.\d{1,2}0*)?"
TIMESTAMP = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?"


class BadValue(ValueError):
    """A field of a CSV file that isn't what its column declares."""


def _parsed(field: T.StructField) -> tuple[Column, Column]:
    """The field's value, and whether its text is none of the declared type."""
    raw = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return F.when(raw == QUOTED_EMPTY, "").otherwise(raw), F.lit(False)
    form = {T.TimestampNTZType: TIMESTAMP, T.DoubleType: NUMBER, T.DecimalType: MONEY}.get(type(field.dataType), WHOLE_NUMBER)
    value = raw.try_cast(field.dataType)
    return value, raw.isNotNull() & (~raw.rlike(f"^{form}$") | value.isNull())


def _line(spark: SparkSession, bad: Row) -> int | None:
    """Number of the line with a bad value: the first with that value and the fields beside it.

    Lines are counted by split, so that a large file isn't read by one task.
    """
    texts = ["" if x in (None, QUOTED_EMPTY) else x for x in bad.fields]
    on_line = [texts[bad.at]]
    for side in (texts[: bad.at][::-1], texts[bad.at + 1 :]):
        for text in side:
            if re.search(r"[\r\n]", text):
                break
            on_line.append(text)
    lines = spark.read.option("lineSep", "\n").text(bad.file).select(
        "value", F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("id")
    )
    match = F.lit(True)
    for text in on_line:
        match = match & F.col("value").contains(text.replace('"', '""'))
    splits = lines.groupBy("split").agg(F.count("*").alias("n"), F.min("id").alias("first"), F.min(F.when(match, F.col("id"))).alias("hit"))
    before = 0
    for split in splits.orderBy("split").collect():
        if split.hit is not None:
            return before + split.hit - split.first + 1
        before += split.n
    return None


def load_csv_table(spark: SparkSession, path: str, schema: T.StructType, target: str, multiline: bool = False) -> None:
    """Write the CSV file or folder at ``path`` to ``target`` as a typed table.

    Raises `BadValue` for the first field, by file and place, that isn't a valid
    number or timestamp of its column; a row with too many or too few fields fails too.
    """
    columns = schema.fieldNames()
    place = {"_file": F.col("_metadata.file_path"), "_split": F.col("_metadata.file_block_start"), "_row": F.monotonically_increasing_id()}
    raw = csv_text(spark, path, columns, multiline, "FAILFAST", place)
    parsed = [_parsed(field) for field in schema.fields]
    at = F.coalesce(*[F.when(wrong, i) for i, (_, wrong) in enumerate(parsed)])
    record = F.struct(F.col("_file").alias("file"), "_split", "_row", at.alias("at"), F.array(*[F.col(f"`{c}`") for c in columns]).alias("fields"))
    checked = raw.withColumn("_bad", F.when(at.isNotNull(), record))
    seen = Observation()
    observed = checked.observe(seen, F.min("_bad").alias("first"), F.count("*").alias("rows"))
    observed.select(*[value.alias(c) for c, (value, _) in zip(columns, parsed)]).write.parquet(target)
    if bad := seen.get["first"]:
        raise BadValue(f"{bad.file}, line {_line(spark, bad)}: {columns[bad.at]} is {bad.fields[bad.at]!r}")


def load_csv_tables(spark: SparkSession, csv_dir: str, location: str, tables: list[str] | None = None) -> str:
    """Load ``<table>.csv`` of every table and return the folder with ``<table>.parquet`` of each.

    The tables are replaced together: the new folder counts once all are written
    (see `shopseg.sources.storage.current_version`), and a failed load leaves the old ones.
    """
    seq, folder = new_version(spark, location)
    for name in tables or CSV_TABLES:
        load_csv_table(spark, f"{csv_dir.rstrip('/')}/{name}.csv", SOURCE_SCHEMAS[name], f"{folder}/{name}.parquet", name in FREE_TEXT_TABLES)
    return commit_version(spark, location, seq, folder)


def column_catalogue(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, rows with a value, and by type the characters, the sum, or the first and last time."""
    aggregates, cells = [F.count("*").alias("n")], []
    for i, field in enumerate(df.schema.fields):
        value, kind = F.col(f"`{field.name}`"), field.dataType
        found = {
            "characters": F.sum(F.char_length(value)) if isinstance(kind, T.StringType) else None,
            "total": F.sum(value).cast("double") if isinstance(kind, T.NumericType) else None,
            "earliest": F.min(value) if isinstance(kind, T.TimestampNTZType) else None,
            "latest": F.max(value) if isinstance(kind, T.TimestampNTZType) else None,
        }
        aggregates += [F.count(value).alias(f"v{i}"), *[x.alias(f"{name}{i}") for name, x in found.items() if x is not None]]
        types = {"characters": "long", "total": "double", "earliest": "timestamp_ntz", "latest": "timestamp_ntz"}
        rest = [(F.lit(None) if x is None else F.col(f"{name}{i}")).cast(types[name]).alias(name) for name, x in found.items()]
        cells.append(F.struct(F.lit(field.name).alias("column_name"), F.col("n").alias("row_count"), F.col(f"v{i}").alias("non_null_rows"), *rest))
    return df.agg(*aggregates).select(F.lit(table_name).alias("table_name"), F.inline(F.array(*cells)))
