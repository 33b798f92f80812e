"""Typed readers for the marketplace source tables.

A table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part
files) or, for CSV exports, at ``<data_dir>/<name>.csv``.  Readers select the
declared columns by name and cast them, so the plan's ``ReadSchema`` holds only
the columns a query uses once Catalyst prunes the projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopseg.sources.schemas import SOURCE_SCHEMAS
from shopseg.sources.storage import path_exists


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name and cast each to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``; Parquet is preferred over CSV."""
    base = data_dir.rstrip("/")
    parquet = f"{base}/{name}.parquet"
    csv = f"{base}/{name}.csv"
    return csv if not path_exists(spark, parquet) and path_exists(spark, csv) else parquet


#: What the reader makes of a quoted empty field, to tell it from a missing value.
QUOTED_EMPTY = "\x01empty\x01"


def csv_text(spark: SparkSession, path: str, columns: list[str], multiline: bool = False, mode: str = "PERMISSIVE", extra: dict[str, Column] | None = None) -> DataFrame:
    """The named columns of a headed CSV file or folder as text, matched by header name.

    An empty field is null; a quoted empty one is `QUOTED_EMPTY`.  ``multiline``
    is only needed for free text with line breaks inside quotes: such files
    can't be split.  ``extra`` adds columns, for instance of the file's metadata.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("enforceSchema", False)
        .option("emptyValue", QUOTED_EMPTY)
        .option("mode", mode)
        .csv(path)
    )
    # Header names come without a UTF-8 byte-order mark and blanks.
    found = {c.lstrip("\ufeff").strip(): c for c in raw.columns}
    if missing := [c for c in columns if c not in found]:
        raise ValueError(f"{path}: no column {', '.join(missing)}")
    return raw.select(*[F.col(f"`{found[c]}`").alias(c) for c in columns], *[value.alias(name) for name, value in (extra or {}).items()])


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read a headed CSV file or folder and conform it to ``schema``.

    Every field is read as text first and then cast, so a malformed value
    fails loudly under ANSI mode instead of silently shifting columns.
    """
    raw = csv_text(spark, path, schema.fieldNames(), multiline)
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    empty = {c: F.when(F.col(c) == QUOTED_EMPTY, F.lit("") if c in texts else F.lit(None)).otherwise(F.col(c)) for c in schema.fieldNames()}
    return conform(raw.withColumns(empty), schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` with its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    path = table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return csv_scan(spark, path, schema, multiline=(name == "order_reviews"))
    return conform(spark.read.parquet(path), schema)


@dataclass
class Tables:
    """Lazily read source tables of one data folder.

    Each attribute is a DataFrame over the declared columns; reading is lazy
    in Spark anyway, the cache only avoids re-resolving the file listing.
    """

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this set with ``name`` replaced by ``df`` (conformed)."""
        copy = Tables(self.spark, self.data_dir, dict(self._cache))
        copy._cache[name] = conform(df, SOURCE_SCHEMAS[name])
        return copy


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
