"""The cleaned order fact table and its building blocks.

A *fact row* is one order item crossed with one review of its order: an
order with two items and two reviews gives four rows, and an order without a
review gives one row per item with null review columns.  Counts, sums and
means of the customer features run over these rows, so a second review of an
order doubles that order's weight.  That is the defined behaviour of the
features, kept on purpose.

Physical layout: exact repeated rows are removed with map-side partial
aggregation, so a large group of copies collapses before any shuffle.  The
windowed orders are joined to customers first (the small side); items meet
the categorised products (broadcast when small, otherwise a sort-merge join
whose hot products adaptive execution splits); then every ``order_id`` join
(items, reviews, per-order payments) shares one hash partitioning on
``order_id``.  The fact leaves partitioned by ``order_id``, so per-person
aggregation only shuffles per-order partials.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.functions import columns as C
from shopseg.sources.tables import Tables

BASELINE_START = "2016-01-01 00:00:00"
BASELINE_END = "2017-12-31 00:00:00"

FACT_COLUMNS = [
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "customer_id",
    "customer_unique_id",
    "customer_state",
    "order_purchase_timestamp",
    "price",
    "freight_value",
    "delay_delivery_time",
    "purchase_hour",
    "purchase_weekday",
    "purchase_month",
    "category",
    "product_volume_cm3",
    "review_id",
    "review_score",
    "count_payment_sequential",
    "total_payment_installments",
]


def ts_lit(value: str | dt.datetime | Column) -> Column:
    """A zone-less timestamp literal from text or a ``datetime``."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def filter_purchase_window(
    orders: DataFrame, start, end, ts_col: str = "order_purchase_timestamp"
) -> DataFrame:
    """Orders bought in ``[start, end]``, both bounds inclusive instants.

    The end is an instant, not a day: an end of ``2017-12-31 00:00:00`` keeps
    an order at exactly midnight and drops one at 08:00 that day.  The
    predicate is a plain range on the column, so it reaches the Parquet scan
    as pushed filters.
    """
    ts = F.col(ts_col)
    return orders.where((ts >= ts_lit(start)) & (ts <= ts_lit(end)))


def parse_timestamps(df: DataFrame, cols: list[str], fmt: str | None = None) -> DataFrame:
    """Cast text columns to zone-less timestamps; nulls stay null, malformed text fails under ANSI mode."""
    return df.withColumns({c: F.to_timestamp_ntz(F.col(c), F.lit(fmt)) if fmt else F.col(c).cast("timestamp_ntz") for c in cols})


def select_feature_columns(
    df: DataFrame,
    exclude: list[str] | None = None,
    prefix: str | None = None,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Keep the columns that start with ``prefix`` (all when None), drop ``exclude``, then rename."""
    keep = [c for c in df.columns if (prefix is None or c.startswith(prefix)) and c not in set(exclude or [])]
    return df.select(*keep).withColumnsRenamed(rename or {})


def unique_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``value`` of a lookup table; a job that reads it fails if a key has several rows.

    A repeated category, for instance, would count its products and persons twice.
    """
    repeated = F.raise_error(F.concat(F.lit(f"repeated {key}: "), F.coalesce(F.first(key), F.lit("null"))))
    return df.groupBy(key).agg(F.when(F.count("*") > 1, repeated.cast(df.schema[value].dataType)).otherwise(F.first(value)).alias(value))


def filter_required_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every column of ``cols`` is non-null."""
    return df.dropna(how="any", subset=cols)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once (all columns compared, nulls equal).

    Copies collapse map-side before the shuffle (partial aggregation), so
    even a group of copies holding a large share of the table leaves each
    mapper as one row instead of landing whole on one task.
    """
    return df.dropDuplicates()


def distinct_reviews(reviews: DataFrame, comment_text: bool = True) -> DataFrame:
    """Distinct review rows, comparing comment text by SHA-256 fingerprint.

    Comments run to thousands of characters; the deduplication keys on a
    fixed-width digest instead of the text, and copies collapse map-side
    before the shuffle.  Text columns are carried along unchanged, or, without
    ``comment_text``, as true where there is text and null elsewhere.
    """
    text = ["review_comment_title", "review_comment_message"]
    other = [c for c in reviews.columns if c not in text]
    keyed = reviews.withColumn("_text_fp", C.row_fingerprint(*text))
    if not comment_text:
        keyed = keyed.withColumns({c: F.when(F.col(c).isNotNull(), True) for c in text})
    return keyed.dropDuplicates(other + ["_text_fp"]).drop("_text_fp")


def payments_per_order(payments: DataFrame, distinct: bool = True) -> DataFrame:
    """Number of payments and total instalments of each paid order.

    ``count_payment_sequential`` counts non-null sequence numbers and
    ``total_payment_installments`` sums instalments, 0 when all are null.
    Orders without a payment row are absent.
    """
    src = payments.select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
    if distinct:
        src = distinct_rows(src)
    return src.groupBy("order_id").agg(
        F.count("payment_sequential").alias("count_payment_sequential"),
        F.coalesce(F.sum("payment_installments"), F.lit(0)).cast("long").alias("total_payment_installments"),
    )


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Categorised products with their English category name (null when untranslated).

    The translation is a small fixed lookup; the planner broadcasts it from
    its file statistics.
    """
    named = products.where(F.col("product_category_name").isNotNull())
    lookup = translation.select(
        "product_category_name", F.col("product_category_name_english").alias("category")
    )
    return named.join(lookup, "product_category_name", "left")


def map_main_category(df: DataFrame, groups: DataFrame, category_col: str = "category", out_col: str = "main_category") -> DataFrame:
    """Add the main group of ``category_col`` from the category-group table; null when unknown."""
    lookup = unique_lookup(groups, "category", "main_category").select(F.col("category").alias("_grp_category"), F.col("main_category").alias(out_col))
    joined = df.join(lookup, F.col(category_col) == F.col("_grp_category"), "left")
    return joined.drop("_grp_category")


def delivery_delay_days(orders: DataFrame) -> DataFrame:
    """Delivery time of each order in fractional days; negatives kept, null if undelivered."""
    return orders.select(
        "order_id",
        C.days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("delay_delivery_time"),
    )


def purchase_calendar_parts(orders: DataFrame) -> DataFrame:
    """Hour, full weekday name and month of each order's purchase time."""
    ts = "order_purchase_timestamp"
    return orders.select(
        "order_id",
        C.purchase_hour(ts).alias("purchase_hour"),
        C.weekday_name(ts).alias("purchase_weekday"),
        C.purchase_month(ts).alias("purchase_month"),
    )


def product_volume(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        C.product_volume("product_length_cm", "product_height_cm", "product_width_cm").alias("product_volume_cm3"),
    )


def review_response_days(reviews: DataFrame) -> DataFrame:
    """Answer time minus creation time of every distinct review row, in fractional days."""
    return distinct_reviews(reviews).select(
        "review_id",
        "order_id",
        "review_creation_date",
        "review_answer_timestamp",
        C.days_between("review_answer_timestamp", "review_creation_date").alias("delay_answer_review"),
    )


def cohort_semi_join(df: DataFrame, cohort: DataFrame, key: str = "customer_unique_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``cohort``; the cohort is never collected."""
    return df.join(cohort.select(key), key, "left_semi")


def join_customer_geolocation(customers: DataFrame, geolocation: DataFrame, slice_rows: int = 1000) -> DataFrame:
    """Customers left-joined to the distinct location points of their zip prefix.

    A prefix gives as many rows as it has customers times points.  So that no
    single task makes all rows of a crowded prefix, its customers are dealt to
    slices of about ``slice_rows``, and each slice meets all points of the prefix.
    The result is far larger than the input, so the number of tasks is not left to
    the input's size.
    """
    tasks = 4 * customers.sparkSession.sparkContext.defaultParallelism
    zip_code = F.col("customer_zip_code_prefix")
    crowded = F.broadcast(
        customers.groupBy(zip_code.alias("_zip"))
        .agg(F.ceil(F.count("*") / slice_rows).alias("_slices"))
        .filter(F.col("_zip").isNotNull() & (F.col("_slices") > 1))
    )
    slices = F.coalesce("_slices", F.lit(1))
    points = (
        geolocation.dropDuplicates()
        .select(
            F.col("geolocation_zip_code_prefix").alias("_zip"),
            F.col("geolocation_lat").alias("customer_lat"),
            F.col("geolocation_lng").alias("customer_lng"),
            F.col("geolocation_city").alias("geo_city"),
            F.col("geolocation_state").alias("geo_state"),
        )
        .join(crowded, "_zip", "left")
        .withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
        .drop("_slices")
        .repartition(tasks, "_zip", "_slice")
    )
    dealt = (
        customers.withColumn("_zip", zip_code)
        .join(crowded, "_zip", "left")
        .withColumn("_slice", F.pmod(F.xxhash64("customer_id"), slices))
        .repartition(tasks, "_zip", "_slice")
    )
    return dealt.join(points, ["_zip", "_slice"], "left").select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_state",
        "customer_lat",
        "customer_lng",
        "geo_city",
        "geo_state",
    )


def _order_customers(t: Tables, orders: DataFrame, cohort: DataFrame | None, all_columns: bool = False, carry=()) -> DataFrame:
    customers = t.customers
    if cohort is not None:
        customers = cohort_semi_join(customers, cohort)
    if not all_columns:
        orders = orders.select(
            *carry, "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date"
        )
        customers = customers.select("customer_id", "customer_unique_id", "customer_state")
    return orders.join(customers, "customer_id")


def build_order_fact(t: Tables, start=BASELINE_START, end=BASELINE_END, cohort: DataFrame | None = None) -> DataFrame:
    """The cleaned item-by-review fact table of orders bought in ``[start, end]``.

    Keeps items whose order lies in the window, whose ``customer_id`` exists
    in customers (and, with ``cohort``, whose person is in the cohort), and
    whose product has a translated category.  Exact repeated rows of items,
    payments and reviews count once.  Payments are aggregated per order
    before the join, so they never fan rows out.
    """
    return build_fact_from_orders(t, filter_purchase_window(t.purchase_orders, start, end), cohort)


def build_fact_from_orders(
    t: Tables, orders: DataFrame, cohort: DataFrame | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Fact rows of the given (already windowed) orders.

    ``carry`` names extra columns of ``orders``, such as a window id, that
    are kept on every fact row; an order present under two window ids
    gives its fact rows once per window.
    """
    order_cust = _order_customers(t, orders, cohort, carry=carry)
    products = (
        translate_categories(t.products, t.category_translation)
        .where(F.col("category").isNotNull())
        .select(
            "product_id",
            "category",
            C.product_volume("product_length_cm", "product_height_cm", "product_width_cm").alias("product_volume_cm3"),
        )
    )
    # Only rows of the given orders are deduplicated, so a month's load does
    # not shuffle the whole history.  The order joins leave the fact
    # hash-partitioned by order_id, which already clusters the per-person
    # distinct-order count.
    wanted = orders.select("order_id")
    items = distinct_rows(t.order_items.join(wanted, "order_id", "left_semi")).join(products, "product_id")
    reviews = distinct_reviews(t.order_reviews.join(wanted, "order_id", "left_semi")).select("order_id", "review_id", "review_score")
    payments = payments_per_order(t.order_payments.join(wanted, "order_id", "left_semi"))
    fact = (
        items.join(order_cust, "order_id")
        .join(reviews, "order_id", "left")
        .join(payments, "order_id", "left")
    )
    ts = "order_purchase_timestamp"
    derived = {
        "delay_delivery_time": C.days_between("order_delivered_customer_date", ts),
        "purchase_hour": C.purchase_hour(ts),
        "purchase_weekday": C.weekday_name(ts),
        "purchase_month": C.purchase_month(ts),
    }
    return fact.select(*carry, *[derived[c].alias(c) if c in derived else F.col(c) for c in FACT_COLUMNS])


def build_joined_orders(t: Tables, start=BASELINE_START, end=BASELINE_END, comment_text: bool = True) -> DataFrame:
    """Every column of the windowed order join, before the category filter.

    Items, orders, customers, products, reviews and sellers under their source
    names (join keys once), plus the derived fact columns.  Products without
    a category or translation are kept, so column fill rates can be profiled
    the way the raw join would show them.  Counting nulls needs no
    ``comment_text``; see `distinct_reviews`.
    """
    order_cust = _order_customers(t, filter_purchase_window(t.purchase_orders, start, end), None, all_columns=True)
    items = distinct_rows(t.order_items)
    reviews = distinct_reviews(t.order_reviews, comment_text)
    payments = payments_per_order(t.order_payments)
    lookup = t.category_translation.select(
        "product_category_name", F.col("product_category_name_english").alias("category")
    )
    products = t.products.join(lookup, "product_category_name", "left")
    joined = (
        items.join(order_cust, "order_id")
        .join(reviews, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(products, "product_id", "left")
        .join(t.sellers, "seller_id", "left")
    )
    ts = "order_purchase_timestamp"
    return joined.select(
        "*",
        C.days_between("order_delivered_customer_date", ts).alias("delay_delivery_time"),
        C.purchase_hour(ts).alias("purchase_hour"),
        C.weekday_name(ts).alias("purchase_weekday"),
        C.purchase_month(ts).alias("purchase_month"),
        C.product_volume("product_length_cm", "product_height_cm", "product_width_cm").alias("product_volume_cm3"),
    )


def window_orders(t: Tables, start=BASELINE_START, end=BASELINE_END) -> DataFrame:
    """Person, order and purchase time of orders with fact rows in ``[start, end]``, without building the fact table.

    An order has a fact row exactly when it lies in the window and has an
    item whose product has a translated category; reviews and payments never
    remove rows, so they are not joined.  Semi joins keep it to key columns.
    """
    categorised = translate_categories(t.products, t.category_translation).where(F.col("category").isNotNull())
    items = t.order_items.select("order_id", "product_id").join(categorised.select("product_id"), "product_id", "left_semi")
    orders = filter_purchase_window(t.purchase_orders, start, end).select("order_id", "customer_id", "order_purchase_timestamp")
    with_items = orders.join(items.select("order_id"), "order_id", "left_semi")
    persons = with_items.join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
    return persons.select("customer_unique_id", "order_id", "order_purchase_timestamp")


def window_persons(t: Tables, start=BASELINE_START, end=BASELINE_END) -> DataFrame:
    """Persons with at least one fact row in ``[start, end]``."""
    return window_orders(t, start, end).select("customer_unique_id").distinct()


def latest_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """The score each person gave to their latest order, 0 if they gave none.

    The latest order is that with the highest purchase time, then id; its
    latest review that answered last, then with the highest score.
    """
    last = orders.groupBy("customer_unique_id").agg(F.max(F.struct("order_purchase_timestamp", "order_id"))["order_id"].alias("last_order_id"))
    scores = reviews.groupBy("order_id").agg(F.max(F.struct("review_answer_timestamp", "review_score"))["review_score"].alias("score"), F.lit(1).alias("reviewed"))
    joined = last.join(scores, F.col("last_order_id") == F.col("order_id"), "left")
    return joined.select(
        "customer_unique_id", "last_order_id", F.coalesce("reviewed", F.lit(0)).alias("has_reviewed_last"),
        F.coalesce(F.col("score").cast("int"), F.lit(0)).alias("last_review_score"),
    )
