"""Loading and keeping tables: ingest with quarantine, incremental fact
loads, keyed feature upserts and CSV exports.

Written tables live under the shared folder of ``spark.checkpoint.dir``
(``<shared>/tables/<name>``) unless a location is passed.  Every job can be
rerun: ingest and export replace their output, the monthly fact load
overwrites only its own month's partition, and the feature upsert commits a
complete new version of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.operators import facts as FA
from shopseg.operators import features as FE
from shopseg.plans.facts import fact_cte
from shopseg.plans.features import LATER_END, LATER_START, build_customer_features, features_cte
from shopseg.sources import storage as ST
from shopseg.sources.audit import require_clean, source_audit
from shopseg.sources.csv_load import CSV_TABLES, column_catalogue, load_csv_tables
from shopseg.sources.schemas import ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS
from shopseg.sources.tables import conform, csv_scan, load_tables, read_table

# ---------------------------------------------------------------------------
# The raw CSV files, loaded as they are.
# ---------------------------------------------------------------------------


def source_csv_load(spark: SparkSession, csv_dir: str, location: str | None = None) -> DataFrame:
    """Load the nine raw CSV files of a folder as typed tables and report what each column holds.

    All tables are replaced in one step.  Text that is no valid number or
    timestamp stops the load with its file and line, and the old tables stay.
    """
    folder = load_csv_tables(spark, csv_dir, ST.table_location(spark, "source_tables", location, scope=csv_dir))
    return reduce(DataFrame.unionByName, [column_catalogue(spark.read.parquet(f"{folder}/{name}.parquet"), name) for name in CSV_TABLES])


# ---------------------------------------------------------------------------
# Ingest: typed, exact repeats collapsed, bad keys set aside with a reason.
# ---------------------------------------------------------------------------


def split_keyed(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of a table whose ``keys`` should identify one content.

    Exact repeats count once; they collapse map-side before the shuffle.
    Rows with a null key column are quarantined as ``null_key``; every
    distinct row of a key seen with two or more contents is quarantined as
    ``conflicting_key``.  The per-key count is a window over the distinct
    rows, whose partitions hold at most the few contents of each key.
    """
    has_null = None
    for k in keys:
        cond = F.col(k).isNull()
        has_null = cond if has_null is None else has_null | cond
    distinct = df.dropDuplicates()
    # Rows with null keys would all meet in one window group; they need no count.
    keyed = distinct.where(~has_null).withColumn("_contents", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    clean = keyed.where("_contents = 1").drop("_contents")
    conflicting = keyed.where("_contents > 1").drop("_contents").withColumn("reason", F.lit("conflicting_key"))
    return clean, conflicting.unionByName(distinct.where(has_null).withColumn("reason", F.lit("null_key")))


def _write_and_read(clean: DataFrame, quarantine: DataFrame, name: str, location: str | None, scope: str) -> DataFrame:
    """Both tables go to a new folder that counts once they are written, so a stopped run leaves the old ones."""
    spark = clean.sparkSession
    base = ST.table_location(spark, name, location, scope=scope)
    seq, folder = ST.new_version(spark, base)
    clean.write.parquet(f"{folder}/clean")
    quarantine.write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{ST.commit_version(spark, base, seq, folder)}/clean")


def ingest_order_items(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Typed order items, one row per (order_id, order_item_id); bad keys quarantined."""
    clean, quarantine = split_keyed(read_table(spark, data_dir, "order_items"), ["order_id", "order_item_id"])
    return conform(_write_and_read(clean, quarantine, "order_items_clean", location, data_dir), ORDER_ITEMS)


def ingest_order_payments(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Typed payments, one row per (order_id, payment_sequential); bad keys quarantined."""
    clean, quarantine = split_keyed(read_table(spark, data_dir, "order_payments"), ["order_id", "payment_sequential"])
    return conform(_write_and_read(clean, quarantine, "order_payments_clean", location, data_dir), ORDER_PAYMENTS)


def ingest_order_reviews(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Distinct review rows, text kept byte for byte; rows without review or order id quarantined."""
    reviews = FA.distinct_reviews(read_table(spark, data_dir, "order_reviews"))
    missing = F.col("review_id").isNull() | F.col("order_id").isNull()
    clean = reviews.where(~missing)
    quarantine = reviews.where(missing).withColumn("reason", F.lit("null_id"))
    return conform(_write_and_read(clean, quarantine, "order_reviews_clean", location, data_dir), ORDER_REVIEWS)


_KEYED_SQL = """
WITH d AS (SELECT DISTINCT * FROM {table}),
ok AS (SELECT {keys} FROM d WHERE {not_null} GROUP BY {keys} HAVING count(*) = 1)
SELECT d.* FROM d JOIN ok USING ({keys})
"""

INGEST_ORDER_ITEMS_SQL = _KEYED_SQL.format(
    table="order_items", keys="order_id, order_item_id", not_null="order_id IS NOT NULL AND order_item_id IS NOT NULL"
)

INGEST_ORDER_PAYMENTS_SQL = _KEYED_SQL.format(
    table="order_payments",
    keys="order_id, payment_sequential",
    not_null="order_id IS NOT NULL AND payment_sequential IS NOT NULL",
)

INGEST_ORDER_REVIEWS_SQL = """
SELECT DISTINCT * FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
"""

# ---------------------------------------------------------------------------
# Incremental fact load: one partition per load batch, overwritten on rerun.
# ---------------------------------------------------------------------------

JANUARY_START = "2018-01-01 00:00:00"
JANUARY_END = "2018-01-31 23:59:59.999999"


def load_fact_batch(fact: DataFrame, location: str, batch: str | Column) -> None:
    """Write ``fact`` as load batch ``batch``, replacing only that batch's partition.

    Dynamic partition overwrite stages the batch and then swaps its
    partition in; rerunning or resuming the same batch replaces it rather
    than adding its rows twice.  A column as ``batch`` loads several at once.
    """
    (
        fact.withColumn("load_batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_batch")
        .parquet(location)
    )


def order_fact_monthly_append(spark: SparkSession, data_dir: str, location: str | None = None, validate: bool = True) -> DataFrame:
    """The baseline fact table extended by January 2018, loaded idempotently by batch.

    The source audit runs first unless ``validate`` is off.  A marker tells that
    the baseline was loaded in full; a folder that a stopped run left doesn't.
    Without it both batches are loaded, from one pass over the source tables.
    """
    t = load_tables(spark, data_dir)
    if validate:
        require_clean(source_audit(t))
    base = ST.table_location(spark, "order_fact", location, scope=data_dir)
    if ST.path_exists(spark, f"{base}/_loaded/baseline"):
        load_fact_batch(FA.build_order_fact(t, JANUARY_START, JANUARY_END), base, "2018-01")
    else:
        bought = F.col("order_purchase_timestamp")
        batch = F.when(bought <= FA.ts_lit(FA.BASELINE_END), "baseline").when(bought >= FA.ts_lit(JANUARY_START), "2018-01")
        # Purchases between the two windows belong to neither.  Rebalanced, a task's joins don't also sort rows by batch.
        fact = FA.build_order_fact(t, FA.BASELINE_START, JANUARY_END).withColumn("load_batch", batch).where("load_batch IS NOT NULL")
        load_fact_batch(fact.hint("rebalance", F.col("load_batch")), base, F.col("load_batch"))
        ST.create_marker(spark, f"{base}/_loaded/baseline", "baseline")
    return spark.read.parquet(base).select(*FA.FACT_COLUMNS)


ORDER_FACT_MONTHLY_APPEND_SQL = (
    fact_cte()
    + fact_cte(JANUARY_START, JANUARY_END, prefix="jan_", lead=",")
    + "SELECT * FROM fact UNION ALL SELECT * FROM jan_fact"
)

# ---------------------------------------------------------------------------
# Keyed upsert of the per-person feature table.
# ---------------------------------------------------------------------------

def upsert_by_key(stored: DataFrame, update: DataFrame, key: str) -> DataFrame:
    """Rows of ``update`` plus the rows of ``stored`` whose key the update lacks."""
    kept = stored.join(update.select(key), key, "left_anti")
    return update.unionByName(kept)


def customer_features_upsert(spark: SparkSession, data_dir: str, location: str | None = None, validate: bool = True) -> DataFrame:
    """The stored baseline feature table refreshed with the 2018 window by person.

    The first run stores the baseline features as version 1.  Each run
    merges the update into the current version and commits the result as a
    new version, so applying the same update again gives the same rows and
    a stopped run leaves the previous version current.  Of two runs at once the
    second to finish fails.  The source audit runs first unless ``validate`` is off.
    """
    t = load_tables(spark, data_dir)
    if validate:
        require_clean(source_audit(t))
    base = ST.table_location(spark, "customer_features", location, scope=data_dir)
    if not ST.current_sequence(spark, base):
        ST.write_version(build_customer_features(t), base, after=0)
    version = ST.current_sequence(spark, base)
    stored = ST.read_version(spark, base)
    update = build_customer_features(t, LATER_START, LATER_END)
    ST.write_version(upsert_by_key(stored, update, FE.PERSON), base, after=version)
    return ST.read_version(spark, base).select(*FE.FEATURE_COLUMNS)


CUSTOMER_FEATURES_UPSERT_SQL = (
    "SELECT * FROM ("
    + features_cte(LATER_START, LATER_END)
    + " SELECT * FROM features) u\nUNION ALL\nSELECT * FROM ("
    + features_cte()
    + " SELECT * FROM features) s\nWHERE s.customer_unique_id NOT IN (SELECT customer_unique_id FROM ("
    + features_cte(LATER_START, LATER_END)
    + " SELECT * FROM features))"
)

# ---------------------------------------------------------------------------
# CSV export for notebooks, verified by reading it back.
# ---------------------------------------------------------------------------

def csv_sink(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder (one header per part file, no index column), replacing it.

    Quotes are doubled inside quoted fields, so commas, quotes and line
    breaks in text survive a read with ``multiLine``.  Nulls are empty
    fields and empty text is a quoted one; blanks around text and microseconds stay.
    """
    stamp = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    writer = df.write.mode("overwrite").option("header", True).option("escape", '"').option("timestampNTZFormat", stamp)
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def customer_features_export(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Write the baseline features as CSV and return the rows read back with the declared types."""
    features = build_customer_features(load_tables(spark, data_dir))
    path = ST.table_location(spark, "customer_features_csv", location, scope=data_dir)
    csv_sink(features, path)
    return csv_scan(spark, path, FE.FEATURE_SCHEMA, multiline=True)


CUSTOMER_FEATURES_EXPORT_SQL = features_cte() + "SELECT * FROM features"
