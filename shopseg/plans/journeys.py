"""Jobs on where and how long orders go: buying again by cohort, shipping distance, and promised dates by route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.functions import columns as C
from shopseg.operators.facts import distinct_reviews
from shopseg.sources.tables import load_tables

EARTH_RADIUS_KM = 6371.0


def retention(purchases: DataFrame, person: str, at: str) -> DataFrame:
    """For each month of first purchase, how many persons bought in it and in each later month.

    A person's months collapse before the shuffle, so one with very many
    purchases weighs no more than any other.  Rows without a person or a time
    don't count.
    """
    months = purchases.dropna(subset=[person, at]).groupBy(person).agg(F.collect_set(C.month_start(at)).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counted = active.groupBy("cohort_month", "month").agg(F.count("*").alias("active_persons"))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_month",
        (12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")).cast("int").alias("months_after"),
        "cohort_size", "active_persons", (100 * F.col("active_persons") / F.col("cohort_size")).alias("retention_percent"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many persons of each first-purchase month order again in later months."""
    t = load_tables(spark, data_dir)
    orders = t.purchase_orders.select("customer_id", "order_purchase_timestamp")
    return retention(orders.join(t.customers.select("customer_id", "customer_unique_id"), "customer_id"), "customer_unique_id", "order_purchase_timestamp")


COHORT_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT c.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
  FROM purchase_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
firsts AS (SELECT person, min(month) AS cohort_month FROM months GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT s.cohort_month, CAST(datediff('month', s.cohort_month, m.month) AS INTEGER) AS months_after,
       s.cohort_size, count(*) AS active_persons, 100.0 * count(*) / s.cohort_size AS retention_percent
FROM months m JOIN firsts f ON f.person = m.person JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY s.cohort_month, m.month, s.cohort_size
"""


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance of two points given in degrees (haversine formula)."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))

    chord = half_sine(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_sine(lng_a, lng_b)
    # Rounding may put the chord of opposite points above 1; least() alone would turn null into 1.
    return F.when(chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))


def zip_places(geolocation: DataFrame) -> DataFrame:
    """``zip``, ``lat`` and ``lng``: the medians over the distinct points of each zip prefix."""
    points = geolocation.select(F.col("geolocation_zip_code_prefix").alias("zip"), "geolocation_lat", "geolocation_lng").distinct()
    return points.groupBy("zip").agg(F.median("geolocation_lat").alias("lat"), F.median("geolocation_lng").alias("lng"))


def item_shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each ordered item travels, with its freight and delivery time.

    Places join the accounts and sellers, not the items.  An item whose order,
    customer, seller or place is unknown keeps its row, without a distance.
    """
    t = load_tables(spark, data_dir)
    places = zip_places(t.geolocation)

    def placed(df: DataFrame, key: str, zip_: str, side: str) -> DataFrame:
        found = df.select(key, F.col(zip_).alias("zip")).join(places, "zip")
        return found.select(key, F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))

    buyers = placed(t.customers, "customer_id", "customer_zip_code_prefix", "buyer")
    sellers = placed(t.sellers, "seller_id", "seller_zip_code_prefix", "seller")
    orders = t.purchase_orders.select(
        "order_id", "customer_id", C.days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("delay_delivery_time")
    ).join(buyers, "customer_id", "left")
    items = t.order_items.select("order_id", "order_item_id", "seller_id", "freight_value").distinct()
    return items.join(orders, "order_id", "left").join(sellers, "seller_id", "left").select(
        "order_id", "order_item_id", distance_km(*map(F.col, ("seller_lat", "seller_lng", "buyer_lat", "buyer_lng"))).alias("distance_km"),
        "freight_value", "delay_delivery_time",
    )


ITEM_SHIPPING_DISTANCE_SQL = """
WITH places AS (
  SELECT zip, median(lat) AS lat, median(lng) AS lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation)
  GROUP BY zip)
SELECT i.order_id, i.order_item_id,
       2 * 6371 * asin(sqrt(CASE WHEN a.lat IS NOT NULL AND b.lat IS NOT NULL THEN least(1.0,
         pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)) END)) AS distance_km,
       i.freight_value,
       (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS delay_delivery_time
FROM (SELECT DISTINCT order_id, order_item_id, seller_id, freight_value FROM order_items) i
LEFT JOIN purchase_orders o ON o.order_id = i.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN places a ON a.zip = s.seller_zip_code_prefix
LEFT JOIN places b ON b.zip = c.customer_zip_code_prefix
"""


def delivery_promise_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late deliveries and review scores by the states of seller and customer.

    An order counts once on each route that its items take.  It is late from the
    day after the promised one.  Reviews collapse to a sum and a count per order
    before they meet the routes.
    """
    t = load_tables(spark, data_dir)
    sold = t.order_items.select("order_id", "seller_id").distinct().join(t.sellers.select("seller_id", "seller_state"), "seller_id")
    routes = sold.select("order_id", "seller_state").distinct()
    scores = distinct_reviews(t.order_reviews, comment_text=False).groupBy("order_id").agg(
        F.sum("review_score").alias("score"), F.count("review_score").alias("reviews")
    )
    days = F.date_diff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    delivered = t.purchase_orders.where(F.col("order_delivered_customer_date").isNotNull()).select("order_id", "customer_id", days.alias("days"))
    orders = delivered.join(t.customers.select("customer_id", "customer_state"), "customer_id")
    late = F.col("days") > 0
    on_route = routes.join(orders, "order_id").join(scores, "order_id", "left").groupBy("seller_state", "customer_state")

    def mean_score(those: Column) -> Column:
        return F.try_divide(F.sum(F.when(those, F.col("score"))), F.sum(F.when(those, F.col("reviews"))))

    return on_route.agg(
        F.count("*").alias("orders"), F.count_if(late).alias("late_orders"), (100 * F.count_if(late) / F.count("*")).alias("late_percent"),
        F.avg(F.when(late, F.col("days"))).alias("mean_days_late"), mean_score(late).alias("score_late"), mean_score(~late).alias("score_punctual"),
    )


DELIVERY_PROMISE_BY_ROUTE_SQL = """
WITH routes AS (SELECT DISTINCT i.order_id, s.seller_state FROM order_items i JOIN sellers s ON s.seller_id = i.seller_id),
late AS (
  SELECT o.order_id, c.customer_state,
         datediff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS days
  FROM purchase_orders o JOIN customers c ON c.customer_id = o.customer_id WHERE o.order_delivered_customer_date IS NOT NULL),
scores AS (SELECT order_id, sum(review_score) AS score, count(review_score) AS reviews
           FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id)
SELECT r.seller_state, l.customer_state, count(*) AS orders, count(*) FILTER (WHERE days > 0) AS late_orders,
       100.0 * count(*) FILTER (WHERE days > 0) / count(*) AS late_percent, avg(days) FILTER (WHERE days > 0) AS mean_days_late,
       sum(score) FILTER (WHERE days > 0) / nullif(sum(reviews) FILTER (WHERE days > 0), 0) AS score_late,
       sum(score) FILTER (WHERE NOT days > 0) / nullif(sum(reviews) FILTER (WHERE NOT days > 0), 0) AS score_punctual
FROM routes r JOIN late l ON l.order_id = r.order_id LEFT JOIN scores s ON s.order_id = r.order_id
GROUP BY r.seller_state, l.customer_state
"""
