"""Structured Streaming jobs over the order tables read as streams of files.

Every job runs a stateful streaming aggregation in update mode with a
checkpoint.  Each micro-batch's updated rows are written by
``foreachBatch`` into a folder named after the batch id, overwriting it, so
a batch replayed after a restart rewrites the same folder instead of adding
rows twice.  After each run the new updates are merged into a versioned table
of the latest row per key, so a run reads that table and its own updates, not
all earlier ones.  Rerunning a finished job processes nothing new and returns
the same rows; a run stopped midway resumes from its checkpoint.

Exact repeats are dropped with streaming deduplication.  Distinct counts,
which streaming aggregations do not support directly, are expressed as a
second deduplicated branch (one marker row per distinct key) unioned into
the same aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopseg.functions import columns as C
from shopseg.sources import storage as ST
from shopseg.sources.schemas import SOURCE_SCHEMAS
from shopseg.sources.tables import read_table, table_path

MONEY_SUM = "decimal(22,2)"
LATENESS = "90 days"


def stream_table(spark: SparkSession, data_dir: str, name: str, bytes_per_batch: str | None = None) -> DataFrame:
    """Read source table ``name`` as a stream of Parquet files with its declared schema.

    All files that are new make one micro-batch unless ``bytes_per_batch`` (such
    as ``"500g"``) bounds it.
    """
    path = table_path(spark, data_dir, name)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if ST.is_file(spark, path):
        folder, _, file_name = path.rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def stream_static(spark: SparkSession, data_dir: str, name: str, cols: list[str]) -> DataFrame:
    """A static side of a stream-static join, read with its declared schema."""
    return read_table(spark, data_dir, name).select(*cols)


def event_time(ntz: str) -> Column:
    """A TIMESTAMP for watermarks carrying the zone-less wall-clock time as if it were UTC."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ntz))
    return F.timestamp_micros(micros)


def run_update_stream(
    aggregated: DataFrame, keys: list[str], name: str, location: str | None = None, scope: str | None = None
) -> DataFrame:
    """Run ``aggregated`` (update mode) over all available input; return the latest row per key."""
    spark = aggregated.sparkSession
    base = ST.table_location(spark, f"streams/{name}", location, scope=scope)
    updates = f"{base}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{base}/checkpoint")
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_updates(spark, base, T.StructType([*aggregated.schema.fields, T.StructField("batch_id", T.LongType())]), keys)
    current = ST.read_version(spark, f"{base}/current")
    return spark.createDataFrame([], aggregated.schema) if current is None else current.select(*aggregated.columns)


def merge_updates(spark: SparkSession, base: str, schema: T.StructType, keys: list[str]) -> None:
    """Commit a new version of ``current`` with the latest row per key, if batches came since the last one."""
    if not ST.path_exists(spark, f"{base}/updates"):
        return
    current = ST.read_version(spark, f"{base}/current")
    merged = None if current is None else current.agg(F.max("batch_id")).first()[0]
    rows = spark.read.schema(schema).parquet(f"{base}/updates").where(F.col("batch_id") > (-1 if merged is None else merged))
    if rows.isEmpty():
        return
    if current is not None:
        rows = rows.unionByName(current)
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    ST.write_version(rows.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").drop("_rn"), f"{base}/current")


def streaming_customer_spend(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Running lifetime items, orders, spend and last purchase per person from streamed items."""
    items = stream_table(spark, data_dir, "order_items")
    orders = stream_static(spark, data_dir, "purchase_orders", ["order_id", "customer_id", "order_purchase_timestamp"])
    customers = stream_static(spark, data_dir, "customers", ["customer_id", "customer_unique_id"])
    per_item = items.dropDuplicates(["order_id", "order_item_id"]).select(
        "order_id", "price", "freight_value", F.lit(1).alias("is_item"), F.lit(0).alias("is_order")
    )
    per_order = items.dropDuplicates(["order_id"]).select(
        "order_id",
        F.lit(None).cast("decimal(12,2)").alias("price"),
        F.lit(None).cast("decimal(12,2)").alias("freight_value"),
        F.lit(0).alias("is_item"),
        F.lit(1).alias("is_order"),
    )
    rows = per_item.unionByName(per_order).join(orders, "order_id").join(customers, "customer_id")
    totals = rows.groupBy("customer_unique_id").agg(
        F.sum("is_item").cast("long").alias("item_rows"),
        F.sum("is_order").cast("long").alias("order_count"),
        F.sum("price").cast(MONEY_SUM).alias("total_price"),
        F.sum("freight_value").cast(MONEY_SUM).alias("total_freight"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    return run_update_stream(totals, ["customer_unique_id"], "customer_spend", location, scope=data_dir)


def streaming_daily_orders(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Orders, delivered and undelivered orders per purchase day, tolerating rows 90 days late."""
    orders = stream_table(spark, data_dir, "purchase_orders").where(F.col("order_purchase_timestamp").isNotNull())
    timed = orders.withColumn("_event", event_time("order_purchase_timestamp")).withWatermark("_event", LATENESS)
    unique = timed.dropDuplicatesWithinWatermark(["order_id"])
    daily = unique.groupBy(F.window("_event", "1 day"), F.to_date("order_purchase_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered"),
        F.count_if(F.col("order_delivered_customer_date").isNull()).alias("undelivered"),
    )
    result = daily.select("day", "orders", "delivered", "undelivered")
    return run_update_stream(result, ["day"], "daily_orders", location, scope=data_dir)


def streaming_seller_revenue(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Items, orders, revenue and freight per seller and shipping month from streamed items.

    The hot seller's rows are combined map-side by the streaming partial
    aggregation before the state store, so its share of rows does not land
    whole on one task.
    """
    items = stream_table(spark, data_dir, "order_items").withColumn("month", C.month_start("shipping_limit_date"))
    per_item = items.dropDuplicates(["order_id", "order_item_id"]).select(
        "seller_id", "month", "price", "freight_value", F.lit(1).alias("is_item"), F.lit(0).alias("is_order")
    )
    per_order = items.dropDuplicates(["seller_id", "month", "order_id"]).select(
        "seller_id",
        "month",
        F.lit(None).cast("decimal(12,2)").alias("price"),
        F.lit(None).cast("decimal(12,2)").alias("freight_value"),
        F.lit(0).alias("is_item"),
        F.lit(1).alias("is_order"),
    )
    monthly = per_item.unionByName(per_order).groupBy("seller_id", "month").agg(
        F.sum("is_item").cast("long").alias("item_rows"),
        F.sum("is_order").cast("long").alias("orders"),
        F.sum("price").cast(MONEY_SUM).alias("revenue"),
        F.sum("freight_value").cast(MONEY_SUM).alias("freight"),
    )
    return run_update_stream(monthly, ["seller_id", "month"], "seller_revenue", location, scope=data_dir)


def has_text(c: str) -> Column:
    """Non-null and not empty once leading and trailing white space is removed."""
    return F.col(c).isNotNull() & (F.regexp_replace(F.col(c), r"^\s+|\s+$", "") != "")


def streaming_review_scores(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Distinct reviews, mean score, low scores and reviews with a message per creation month."""
    reviews = stream_table(spark, data_dir, "order_reviews")
    keyed = reviews.withColumn("_row", C.row_fingerprint(*SOURCE_SCHEMAS["order_reviews"].fieldNames()))
    unique = keyed.dropDuplicates(["_row"])
    monthly = unique.groupBy(C.month_start("review_creation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("mean_score"),
        F.count_if(F.col("review_score").isin(1, 2)).alias("low_scores"),
        F.count_if(has_text("review_comment_message")).alias("with_message"),
    )
    return run_update_stream(monthly, ["month"], "review_scores", location, scope=data_dir)


STREAMING_CUSTOMER_SPEND_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT c.customer_unique_id, count(*) AS item_rows, count(DISTINCT i.order_id) AS order_count,
       CAST(sum(i.price) AS DECIMAL(22,2)) AS total_price, CAST(sum(i.freight_value) AS DECIMAL(22,2)) AS total_freight,
       max(o.order_purchase_timestamp) AS last_purchase
FROM i JOIN purchase_orders o ON o.order_id = i.order_id JOIN customers c ON c.customer_id = o.customer_id
GROUP BY c.customer_unique_id
"""

STREAMING_DAILY_ORDERS_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered,
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS undelivered
FROM (SELECT DISTINCT * FROM purchase_orders) WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""

STREAMING_SELLER_REVENUE_SQL = """
WITH i AS (SELECT DISTINCT *, CAST(date_trunc('month', shipping_limit_date) AS DATE) AS month FROM order_items)
SELECT seller_id, month, count(*) AS item_rows, count(DISTINCT order_id) AS orders,
       CAST(sum(price) AS DECIMAL(22,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight
FROM i GROUP BY seller_id, month
"""

STREAMING_REVIEW_SCORES_SQL = """
SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS month, count(*) AS reviews,
       avg(review_score) AS mean_score,
       count(*) FILTER (WHERE review_score IN (1, 2)) AS low_scores,
       count(*) FILTER (WHERE review_comment_message IS NOT NULL
                        AND regexp_replace(review_comment_message, '^\\s+|\\s+$', '', 'g') <> '') AS with_message
FROM (SELECT DISTINCT * FROM order_reviews)
GROUP BY 1
"""
