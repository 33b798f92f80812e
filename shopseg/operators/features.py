"""Per-person recency, frequency, monetary, delivery, review, payment, taste
and state features, computed from fact rows in one grouped aggregation.

All per-person values come from a single ``groupBy(person).agg(...)``:
sums, counts and means combine map-side, and the two modes and the
earliest-row state are bounded per group (at most one counter per month or
category), so a very hot person still aggregates in parallel before the
shuffle.  The statistics that span all persons (the overall review mean,
the weighted imputation means and the state with most fact rows) are
computed from the small per-person and per-state tables and attached as
scalar subqueries, or, when features are computed for several windows at
once, as a per-window table joined on the window key.

``group_cols`` lets every function run for many windows in one plan: the
window columns become part of every grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopseg.functions import columns as C
from shopseg.operators.facts import map_main_category, ts_lit

PERSON = "customer_unique_id"

FEATURE_COLUMNS = [
    "customer_unique_id",
    "nb_orders",
    "mean_nb_products",
    "total_price_spent",
    "total_freight_value_spent",
    "total_spent",
    "mean_delay_delivery_time",
    "mean_review_score",
    "mean_count_payment_sequential",
    "mean_total_payment_installments",
    "favorite_month",
    "main_favorite_category",
    "last_review_score",
    "has_reviewed_last",
    "customer_state",
    "is_from_most_orders_state",
    "last_order_delay",
]

_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(), "int": T.IntegerType()}
_FEATURE_TYPES = [
    "string", "bigint", "double", "double", "double", "double", "double", "double", "double", "double",
    "int", "string", "double", "int", "string", "int", "double",
]
# Declared schema of the feature table, in column order.
FEATURE_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[t], True) for name, t in zip(FEATURE_COLUMNS, _FEATURE_TYPES)]
)

# Features that stay numeric and can be correlated, profiled or clustered.
NUMERIC_FEATURES = [
    "nb_orders",
    "mean_nb_products",
    "total_price_spent",
    "total_freight_value_spent",
    "total_spent",
    "mean_delay_delivery_time",
    "mean_review_score",
    "mean_count_payment_sequential",
    "mean_total_payment_installments",
    "favorite_month",
    "last_review_score",
    "has_reviewed_last",
    "is_from_most_orders_state",
    "last_order_delay",
]

# The nine volume, spend, delivery, review and payment features that are standardised.
SCALED_FEATURES = NUMERIC_FEATURES[:9]

# What the features read of a fact row.
FACT_INPUTS = [
    "order_id",
    PERSON,
    "customer_state",
    "order_purchase_timestamp",
    "price",
    "freight_value",
    "delay_delivery_time",
    "purchase_month",
    "category",
    "review_id",
    "review_score",
    "count_payment_sequential",
    "total_payment_installments",
]

# Features whose missing values are filled with an nb_orders-weighted mean.
IMPUTED_FEATURES = [
    "mean_delay_delivery_time",
    "mean_count_payment_sequential",
    "mean_total_payment_installments",
]


def person_aggregates(fact: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Raw per-person aggregates of fact rows, before imputation.

    Internal partial columns start with ``_``; they let later steps fill
    unreviewed rows with a group-wide mean without a second pass over the
    fact rows.
    """
    keys = [*group_cols, PERSON]
    reviewed = F.col("review_id").isNotNull()
    reviewed_score = F.when(reviewed, F.col("review_score"))
    earliest = F.min(F.struct("order_purchase_timestamp", "order_id", "customer_state"))
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nb_orders"),
        F.count_distinct("order_id").alias("_distinct_orders"),
        F.sum("price").alias("_price_sum"),
        F.sum("freight_value").alias("_freight_sum"),
        F.avg("delay_delivery_time").alias("_mean_delay"),
        F.sum(reviewed_score).alias("_reviewed_score_sum"),
        F.count(reviewed_score).alias("_reviewed_score_n"),
        F.count_if(~reviewed).alias("_unreviewed_rows"),
        F.sum("review_score").alias("_score_sum"),
        F.count("review_score").alias("_score_n"),
        F.avg("count_payment_sequential").alias("_mean_payments"),
        F.avg("total_payment_installments").alias("_mean_installments"),
        F.mode("purchase_month", True).alias("favorite_month"),
        F.mode("category", True).alias("favorite_category"),
        F.max("order_purchase_timestamp").alias("last_order_purchase_timestamp"),
        earliest.getField("customer_state").alias("customer_state"),
    )


def state_counts(fact: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Fact rows per non-null customer state (per group)."""
    return (
        fact.where(F.col("customer_state").isNotNull())
        .groupBy(*group_cols, "customer_state")
        .agg(F.count(F.lit(1)).alias("nb_orders_by_state"))
    )


def _top_state(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Most rows first, then the lowest name.
    best = F.min(F.struct((-F.col("nb_orders_by_state")).alias("neg"), F.col("customer_state").alias("state")))
    return counts.groupBy(*group_cols).agg(best.getField("state").alias("_top_state"))


def _weighted_mean(value: str) -> Column:
    has = F.col(value).isNotNull()
    weight = F.when(has, F.col("nb_orders"))
    return F.try_divide(F.sum(weight * F.col(value)), F.sum(weight).cast("double"))


def _person_stats(persons: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return persons.groupBy(*group_cols).agg(
        F.try_divide(F.sum("_score_sum").cast("double"), F.sum("_score_n")).alias("_score_mean"),
        _weighted_mean("_mean_delay").alias("_fill_delay"),
        _weighted_mean("_mean_payments").alias("_fill_payments"),
        _weighted_mean("_mean_installments").alias("_fill_installments"),
    )


def attach_group_stats(df: DataFrame, stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Attach per-group statistics to every row of ``df``.

    Without groups the one-row ``stats`` becomes a scalar subquery (no join,
    nothing collected).  With groups, ``stats`` holds one row per window,
    whose count is fixed by the calendar rather than the data, so it is
    broadcast.
    """
    names = [c for c in stats.columns if c not in group_cols]
    if not group_cols:
        # One subquery for the whole struct; fields are read from the column.
        packed = stats.select(F.struct(*names).alias("s")).scalar()
        with_stats = df.withColumn("_stats", packed)
        return with_stats.withColumns({n: F.col("_stats").getField(n) for n in names}).drop("_stats")
    return df.join(F.broadcast(stats), list(group_cols), "left")


def filled_review_mean(score_mean: Column) -> Column:
    """Per-person mean score after unreviewed rows take ``score_mean``."""
    reviewed_sum = F.coalesce(F.col("_reviewed_score_sum").cast("double"), F.lit(0.0))
    unreviewed = F.col("_unreviewed_rows")
    with_fill = F.try_divide(reviewed_sum + unreviewed * score_mean, F.col("_reviewed_score_n") + unreviewed)
    without_fill = F.try_divide(F.col("_reviewed_score_sum").cast("double"), F.col("_reviewed_score_n"))
    return F.when(score_mean.isNull(), without_fill).otherwise(with_fill)


def has_reviewed_last() -> Column:
    """0 only for a person with exactly one fact row and no review on it."""
    single_unreviewed = (F.col("nb_orders") == 1) & (F.col("_unreviewed_rows") == 1)
    return F.when(single_unreviewed, 0).otherwise(1).cast("int")


def recency_days(as_of) -> Column:
    """Days from the person's last purchase to ``as_of``: a timestamp literal, or a Column."""
    return C.days_between(ts_lit(as_of), "last_order_purchase_timestamp")


def with_global_stats(fact: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Person aggregates joined with their group's review mean, fill means and top state."""
    persons = person_aggregates(fact, group_cols)
    stats = _person_stats(persons, group_cols)
    persons = attach_group_stats(persons, stats, group_cols)
    top = _top_state(state_counts(fact, group_cols), group_cols)
    return attach_group_stats(persons, top, group_cols)


def customer_features(
    fact: DataFrame,
    category_groups: DataFrame,
    as_of,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """The seventeen features per person, one row per person with a fact row.

    ``as_of`` is the window end that recency is measured from: a timestamp
    literal, or a Column such as ``F.col("window_end")`` when ``group_cols``
    hold several windows.  An empty input gives no rows, and the result does
    not depend on row order or partitioning.
    """
    p = with_global_stats(fact, group_cols)
    review_mean = filled_review_mean(F.col("_score_mean"))
    flag = has_reviewed_last()
    price = F.col("_price_sum").cast("double")
    freight = F.col("_freight_sum").cast("double")
    out = p.select(
        *group_cols,
        PERSON,
        F.col("nb_orders").cast("long").alias("nb_orders"),
        (F.col("nb_orders") / F.col("_distinct_orders")).cast("double").alias("mean_nb_products"),
        price.alias("total_price_spent"),
        freight.alias("total_freight_value_spent"),
        (F.col("_price_sum") + F.col("_freight_sum")).cast("double").alias("total_spent"),
        F.coalesce("_mean_delay", "_fill_delay").alias("mean_delay_delivery_time"),
        review_mean.alias("mean_review_score"),
        F.coalesce("_mean_payments", "_fill_payments").alias("mean_count_payment_sequential"),
        F.coalesce("_mean_installments", "_fill_installments").alias("mean_total_payment_installments"),
        F.col("favorite_month").cast("int").alias("favorite_month"),
        "favorite_category",
        F.when(flag == 1, review_mean).otherwise(F.lit(0.0)).alias("last_review_score"),
        flag.alias("has_reviewed_last"),
        "customer_state",
        F.when(F.col("customer_state") == F.col("_top_state"), 1).otherwise(0).cast("int").alias("is_from_most_orders_state"),
        recency_days(as_of).alias("last_order_delay"),
    )
    out = map_main_category(out, category_groups, "favorite_category", "main_favorite_category")
    return out.select(*group_cols, *FEATURE_COLUMNS)


# ---------------------------------------------------------------------------
# Single features, as separate reports over the same fact rows.
# ---------------------------------------------------------------------------


def customer_frequency(fact: DataFrame) -> DataFrame:
    """``nb_orders``: the person's fact rows (item-by-review rows, not distinct orders)."""
    return person_aggregates(fact).select(PERSON, F.col("nb_orders").cast("long"))


def customer_basket_size(fact: DataFrame) -> DataFrame:
    """``mean_nb_products``: fact rows divided by distinct orders."""
    return person_aggregates(fact).select(
        PERSON, (F.col("nb_orders") / F.col("_distinct_orders")).cast("double").alias("mean_nb_products")
    )


def customer_spend(fact: DataFrame) -> DataFrame:
    """Exact decimal price, freight and total spend per person."""
    money = "decimal(22,2)"
    return person_aggregates(fact).select(
        PERSON,
        F.col("_price_sum").cast(money).alias("total_price_spent"),
        F.col("_freight_sum").cast(money).alias("total_freight_value_spent"),
        (F.col("_price_sum") + F.col("_freight_sum")).cast(money).alias("total_spent"),
    )


def customer_delivery_delay(fact: DataFrame) -> DataFrame:
    """Mean delivery days per person over fact rows, before imputation."""
    return person_aggregates(fact).select(PERSON, F.col("_mean_delay").alias("mean_delay_delivery_time"))


def customer_payment_profile(fact: DataFrame) -> DataFrame:
    """Mean payment count and instalments per person, before imputation."""
    return person_aggregates(fact).select(
        PERSON,
        F.col("_mean_payments").alias("mean_count_payment_sequential"),
        F.col("_mean_installments").alias("mean_total_payment_installments"),
    )


def customer_review_score(fact: DataFrame) -> DataFrame:
    """Mean score per person after unreviewed rows take the overall mean score."""
    p = with_global_stats(fact)
    return p.select(PERSON, filled_review_mean(F.col("_score_mean")).alias("mean_review_score"))


def customer_favorite_month(fact: DataFrame) -> DataFrame:
    return person_aggregates(fact).select(PERSON, F.col("favorite_month").cast("int"))


def customer_favorite_category(fact: DataFrame, category_groups: DataFrame) -> DataFrame:
    """Most frequent category (ties to the lowest name) and its main group."""
    fav = person_aggregates(fact).select(PERSON, "favorite_category")
    return map_main_category(fav, category_groups, "favorite_category", "main_favorite_category")


def customer_last_activity(fact: DataFrame) -> DataFrame:
    p = with_global_stats(fact)
    flag = has_reviewed_last()
    return p.select(
        PERSON,
        "last_order_purchase_timestamp",
        flag.alias("has_reviewed_last"),
        F.when(flag == 1, filled_review_mean(F.col("_score_mean"))).otherwise(F.lit(0.0)).alias("last_review_score"),
    )


def customer_recency(fact: DataFrame, as_of) -> DataFrame:
    return person_aggregates(fact).select(PERSON, recency_days(as_of).alias("last_order_delay"))


def impute_feature_means(fact: DataFrame) -> DataFrame:
    """Missing delivery and payment means filled with the nb_orders-weighted mean of persons that have them."""
    p = with_global_stats(fact)
    return p.select(
        PERSON,
        F.coalesce("_mean_delay", "_fill_delay").alias("mean_delay_delivery_time"),
        F.coalesce("_mean_payments", "_fill_payments").alias("mean_count_payment_sequential"),
        F.coalesce("_mean_installments", "_fill_installments").alias("mean_total_payment_installments"),
    )


def impute_review_score(fact: DataFrame) -> DataFrame:
    """Each fact row's score, or the window's mean score where the row has no review."""
    mean_score = fact.agg(F.avg("review_score")).scalar()
    filled = F.when(F.col("review_id").isNotNull(), F.col("review_score").cast("double")).otherwise(mean_score)
    return fact.select("order_id", "order_item_id", "review_id", filled.alias("review_score_filled"))


def orders_per_state(fact: DataFrame) -> DataFrame:
    return state_counts(fact)


def top_state_flag(fact: DataFrame) -> DataFrame:
    """Each person's earliest-row state and whether it is the state with most fact rows."""
    p = with_global_stats(fact)
    return p.select(
        PERSON,
        "customer_state",
        F.when(F.col("customer_state") == F.col("_top_state"), 1).otherwise(0).cast("int").alias("is_from_most_orders_state"),
    )
