"""Customer-feature jobs: the seventeen-column feature table and each of its parts.

All jobs read the fact rows of a purchase window (by default the baseline
window, 2016-01-01 to 2017-12-31 00:00:00, both inclusive) and aggregate
them per person (``customer_unique_id``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.operators import facts as FA
from shopseg.operators import features as FE
from shopseg.plans.facts import fact_cte
from shopseg.sources.audit import require_clean, source_audit
from shopseg.sources.storage import materialize
from shopseg.sources.tables import Tables, load_tables


def baseline_fact(t: Tables, start=FA.BASELINE_START, end=FA.BASELINE_END, cohort=None) -> DataFrame:
    """Fact rows of ``[start, end]`` (the baseline window by default), optionally for a cohort."""
    return FA.build_order_fact(t, start, end, cohort)


#: The purchases after the baseline.
LATER_START = "2018-01-01 00:00:00"
LATER_END = "2018-10-31 23:59:59"


def build_customer_features(t: Tables, start=FA.BASELINE_START, end=FA.BASELINE_END, cohort=None) -> DataFrame:
    """Features of one window computed from the tables in ``t``; recency runs to ``end``.

    The fact rows feed three aggregations (per person, per state and the
    group-wide means), so they are written once to the shared folder and
    read back rather than joined three times, with the columns that features need.
    """
    fact = materialize(baseline_fact(t, start, end, cohort).select(*FE.FACT_INPUTS), "order_fact")
    return FE.customer_features(fact, t.category_groups, end)


def build_period_features(t: Tables, *periods: tuple) -> list[DataFrame]:
    """`build_customer_features` of each ``(start, end)``, with the fact rows of all periods from one pass over the source tables."""
    orders = [FA.filter_purchase_window(t.purchase_orders, *period).withColumn("period", F.lit(i)) for i, period in enumerate(periods)]
    rows = FA.build_fact_from_orders(t, reduce(DataFrame.unionAll, orders), carry=("period",))
    fact = materialize(rows.select("period", *FE.FACT_INPUTS), "order_fact", by=["period"])
    return [FE.customer_features(fact.where(F.col("period") == i), t.category_groups, end) for i, (_, end) in enumerate(periods)]


def customer_features(
    spark: SparkSession, data_dir: str, start=FA.BASELINE_START, end=FA.BASELINE_END, validate: bool = False
) -> DataFrame:
    """One row of seventeen features per person with a fact row in the window.

    With ``validate`` the source audit runs first and a broken source
    (null keys, too many dangling references or repeats) stops the build.
    """
    t = load_tables(spark, data_dir)
    if validate:
        require_clean(source_audit(t))
    return build_customer_features(t, start, end)


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per person (item-by-review rows, not distinct orders): the frequency feature."""
    return FE.customer_frequency(baseline_fact(load_tables(spark, data_dir)))


def customer_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per distinct order of each person: the basket-size feature."""
    return FE.customer_basket_size(baseline_fact(load_tables(spark, data_dir)))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decimal price, freight and total spend per person over fact rows."""
    return FE.customer_spend(baseline_fact(load_tables(spark, data_dir)))


def customer_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery days per person over fact rows, before any imputation."""
    return FE.customer_delivery_delay(baseline_fact(load_tables(spark, data_dir)))


def customer_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per person after unreviewed fact rows take the window mean score."""
    return FE.customer_review_score(materialize(baseline_fact(load_tables(spark, data_dir)), "order_fact"))


def customer_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean payment count and instalments per person over fact rows, before imputation."""
    return FE.customer_payment_profile(baseline_fact(load_tables(spark, data_dir)))


def customer_favorite_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent purchase month per person (ties to the lowest month)."""
    return FE.customer_favorite_month(baseline_fact(load_tables(spark, data_dir)))


def customer_favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent category per person (ties to the lowest name) and its main group."""
    t = load_tables(spark, data_dir)
    return FE.customer_favorite_category(baseline_fact(t), t.category_groups)


def customer_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last purchase time, the reviewed-last flag and the last review score per person."""
    return FE.customer_last_activity(materialize(baseline_fact(load_tables(spark, data_dir)), "order_fact"))


def customer_latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score each person of the baseline window gave to their latest order, 0 without a review."""
    t = load_tables(spark, data_dir)
    return FA.latest_review(FA.window_orders(t), t.order_reviews)


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each person's last purchase to the window end: the recency feature."""
    return FE.customer_recency(baseline_fact(load_tables(spark, data_dir)), FA.BASELINE_END)


def impute_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row's score, or the window mean score where the row has no review."""
    return FE.impute_review_score(baseline_fact(load_tables(spark, data_dir)))


def impute_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery and payment means per person, gaps filled with the nb_orders-weighted mean."""
    return FE.impute_feature_means(materialize(baseline_fact(load_tables(spark, data_dir)), "order_fact"))


def orders_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per customer state, the basis of the most-orders-state flag."""
    return FE.orders_per_state(baseline_fact(load_tables(spark, data_dir)))


def top_state_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's earliest-row state and whether it is the state with most fact rows."""
    return FE.top_state_flag(materialize(baseline_fact(load_tables(spark, data_dir)), "order_fact"))


# ---------------------------------------------------------------------------
# The same results stated in SQL over the source tables.
# ---------------------------------------------------------------------------

# Per-person aggregates over the fact CTE; `m` is the mean score over fact rows.
_PERSON_CTE = """,
m AS (SELECT avg(review_score) AS m FROM fact),
month_counts AS (SELECT customer_unique_id, purchase_month, count(*) AS n FROM fact GROUP BY ALL),
fav_month AS (SELECT customer_unique_id, arg_min(purchase_month, (-n, purchase_month)) AS favorite_month
              FROM month_counts GROUP BY ALL),
cat_counts AS (SELECT customer_unique_id, category, count(*) AS n FROM fact GROUP BY ALL),
fav_cat AS (SELECT customer_unique_id, arg_min(category, (-n, category)) AS favorite_category
            FROM cat_counts GROUP BY ALL),
top_state AS (SELECT customer_state FROM fact WHERE customer_state IS NOT NULL
              GROUP BY customer_state ORDER BY count(*) DESC, customer_state LIMIT 1),
person AS (
  SELECT customer_unique_id,
         count(*) AS nb_orders,
         count(*) / count(DISTINCT order_id) AS mean_nb_products,
         sum(price) AS price_sum, sum(freight_value) AS freight_sum,
         avg(delay_delivery_time) AS raw_delay,
         avg(CASE WHEN review_id IS NULL THEN (SELECT m FROM m) ELSE review_score END) AS mean_review_score,
         avg(count_payment_sequential) AS raw_payments,
         avg(total_payment_installments) AS raw_installments,
         max(order_purchase_timestamp) AS last_purchase,
         arg_min(customer_state, (order_purchase_timestamp, order_id, customer_state)) AS customer_state,
         CASE WHEN count(*) = 1 AND count(*) FILTER (WHERE review_id IS NULL) = 1 THEN 0 ELSE 1 END
           AS has_reviewed_last
  FROM fact GROUP BY customer_unique_id),
fill AS (
  SELECT sum(nb_orders * raw_delay) FILTER (WHERE raw_delay IS NOT NULL)
           / sum(nb_orders) FILTER (WHERE raw_delay IS NOT NULL) AS f_delay,
         sum(nb_orders * raw_payments) FILTER (WHERE raw_payments IS NOT NULL)
           / sum(nb_orders) FILTER (WHERE raw_payments IS NOT NULL) AS f_payments,
         sum(nb_orders * raw_installments) FILTER (WHERE raw_installments IS NOT NULL)
           / sum(nb_orders) FILTER (WHERE raw_installments IS NOT NULL) AS f_installments
  FROM person),
features AS (
  SELECT p.customer_unique_id, p.nb_orders, CAST(p.mean_nb_products AS DOUBLE) AS mean_nb_products,
         CAST(p.price_sum AS DOUBLE) AS total_price_spent,
         CAST(p.freight_sum AS DOUBLE) AS total_freight_value_spent,
         CAST(p.price_sum + p.freight_sum AS DOUBLE) AS total_spent,
         coalesce(p.raw_delay, fill.f_delay) AS mean_delay_delivery_time,
         p.mean_review_score,
         coalesce(p.raw_payments, fill.f_payments) AS mean_count_payment_sequential,
         coalesce(p.raw_installments, fill.f_installments) AS mean_total_payment_installments,
         CAST(fm.favorite_month AS INTEGER) AS favorite_month,
         g.main_category AS main_favorite_category,
         CASE WHEN p.has_reviewed_last = 1 THEN p.mean_review_score ELSE 0.0 END AS last_review_score,
         CAST(p.has_reviewed_last AS INTEGER) AS has_reviewed_last,
         p.customer_state,
         CAST(CASE WHEN p.customer_state = (SELECT customer_state FROM top_state) THEN 1 ELSE 0 END AS INTEGER)
           AS is_from_most_orders_state,
         (epoch_us(TIMESTAMP '{end}') - epoch_us(p.last_purchase)) / 86400000000.0 AS last_order_delay
  FROM person p CROSS JOIN fill
  JOIN fav_month fm USING (customer_unique_id)
  JOIN fav_cat fc USING (customer_unique_id)
  LEFT JOIN category_groups g ON g.category = fc.favorite_category)
"""


def features_cte(start: str = FA.BASELINE_START, end: str = FA.BASELINE_END, customers: str = "customers", lead: str = "WITH") -> str:
    """SQL defining ``fact``, ``person`` and ``features`` for one window."""
    return fact_cte(start, end, customers, lead=lead) + _PERSON_CTE.format(end=end)


# The baseline cohort as SQL: customers rows of persons with a baseline fact row.
COHORT_CTE = fact_cte(prefix="b_") + """,
cohort_customers AS (
  SELECT * FROM customers WHERE customer_unique_id IN (SELECT customer_unique_id FROM b_fact))
"""


def cohort_features_cte(start: str, end: str) -> str:
    """SQL defining ``features`` of ``[start, end]`` for the baseline cohort."""
    return COHORT_CTE + features_cte(start, end, customers="cohort_customers", lead=",")


CUSTOMER_FEATURES_SQL = features_cte() + "SELECT * FROM features"

CUSTOMER_FREQUENCY_SQL = features_cte() + "SELECT customer_unique_id, nb_orders FROM person"

CUSTOMER_BASKET_SIZE_SQL = features_cte() + (
    "SELECT customer_unique_id, CAST(mean_nb_products AS DOUBLE) AS mean_nb_products FROM person"
)

CUSTOMER_SPEND_SQL = features_cte() + """
SELECT customer_unique_id, CAST(price_sum AS DECIMAL(22,2)) AS total_price_spent,
       CAST(freight_sum AS DECIMAL(22,2)) AS total_freight_value_spent,
       CAST(price_sum + freight_sum AS DECIMAL(22,2)) AS total_spent
FROM person"""

CUSTOMER_DELIVERY_DELAY_SQL = features_cte() + (
    "SELECT customer_unique_id, raw_delay AS mean_delay_delivery_time FROM person"
)

CUSTOMER_REVIEW_SCORE_SQL = features_cte() + "SELECT customer_unique_id, mean_review_score FROM person"

CUSTOMER_PAYMENT_PROFILE_SQL = features_cte() + """
SELECT customer_unique_id, raw_payments AS mean_count_payment_sequential,
       raw_installments AS mean_total_payment_installments
FROM person"""

CUSTOMER_FAVORITE_MONTH_SQL = features_cte() + (
    "SELECT customer_unique_id, CAST(favorite_month AS INTEGER) AS favorite_month FROM fav_month"
)

CUSTOMER_FAVORITE_CATEGORY_SQL = features_cte() + """
SELECT fc.customer_unique_id, fc.favorite_category, g.main_category AS main_favorite_category
FROM fav_cat fc LEFT JOIN category_groups g ON g.category = fc.favorite_category"""

CUSTOMER_LAST_ACTIVITY_SQL = features_cte() + """
SELECT customer_unique_id, last_purchase AS last_order_purchase_timestamp,
       CAST(has_reviewed_last AS INTEGER) AS has_reviewed_last,
       CASE WHEN has_reviewed_last = 1 THEN mean_review_score ELSE 0.0 END AS last_review_score
FROM person"""

CUSTOMER_RECENCY_SQL = features_cte() + """
SELECT customer_unique_id,
       (epoch_us(TIMESTAMP '2017-12-31 00:00:00') - epoch_us(last_purchase)) / 86400000000.0 AS last_order_delay
FROM person"""

IMPUTE_REVIEW_SCORE_SQL = features_cte() + """
SELECT order_id, order_item_id, review_id,
       CASE WHEN review_id IS NULL THEN (SELECT m FROM m) ELSE CAST(review_score AS DOUBLE) END
         AS review_score_filled
FROM fact"""

IMPUTE_FEATURE_MEANS_SQL = features_cte() + """
SELECT customer_unique_id, mean_delay_delivery_time, mean_count_payment_sequential,
       mean_total_payment_installments
FROM features"""

ORDERS_PER_STATE_SQL = fact_cte() + """
SELECT customer_state, count(*) AS nb_orders_by_state FROM fact
WHERE customer_state IS NOT NULL GROUP BY customer_state"""

TOP_STATE_FLAG_SQL = features_cte() + """
SELECT customer_unique_id, customer_state, is_from_most_orders_state FROM features"""

CUSTOMER_LATEST_REVIEW_SQL = fact_cte() + """,
last AS (
    SELECT customer_unique_id, order_id AS last_order_id FROM fact
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp DESC, order_id DESC) = 1
),
latest AS (
    SELECT order_id, review_score FROM order_reviews
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_score DESC NULLS LAST) = 1
)
SELECT customer_unique_id, last_order_id, CASE WHEN l.order_id IS NULL THEN 0 ELSE 1 END AS has_reviewed_last,
       coalesce(l.review_score, 0) AS last_review_score
FROM last LEFT JOIN latest l ON l.order_id = last.last_order_id"""
