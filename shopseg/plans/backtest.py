"""Back-test jobs: follow the baseline cohort through later purchase windows.

The cohort is the set of persons with a fact row in the baseline window; it
stays a DataFrame and restricts the customers table by a semi join before
anything else is computed.  All windows are computed in one plan: orders are
matched to the (few) calendar windows that contain them, and every feature
aggregation groups by the window id as well as the person.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.functions import columns as C
from shopseg.operators import clustering as CL
from shopseg.operators import facts as FA
from shopseg.operators import features as FE
from shopseg.operators import metrics as ME
from shopseg.plans.features import COHORT_CTE, build_customer_features, cohort_features_cte, features_cte
from shopseg.plans.modelling import build_feature_matrix
from shopseg.plans.segments import SEGMENTS, best_segments, spend_bands
from shopseg.sources.storage import materialize
from shopseg.sources.tables import Tables, load_tables

PERSON = FE.PERSON
ANCHOR = "2017-12-31 00:00:00"
NEXT_START = "2018-01-01 00:00:00"
NEXT_END = "2018-03-01 00:00:00"
#: Resampled fits that show how far segments differ by chance.
NOISE_DRAWS = 20
WINDOW_KEYS = ["offset", "window_start", "window_end"]


def baseline_cohort(t: Tables, start=FA.BASELINE_START, end=FA.BASELINE_END) -> DataFrame:
    """Persons with a fact row in the baseline window (one column, never collected)."""
    return FA.window_persons(t, start, end)


def build_cohort_features(t: Tables, start, end, cohort: DataFrame) -> DataFrame:
    """Features of ``[start, end]`` computed over cohort persons only."""
    return build_customer_features(t, start, end, cohort)


def cohort_customer_features(spark: SparkSession, data_dir: str, start=NEXT_START, end=NEXT_END) -> DataFrame:
    """Features of the later window for the persons seen in the baseline window."""
    t = load_tables(spark, data_dir)
    return build_cohort_features(t, start, end, baseline_cohort(t))


def backtest_windows(
    orders: DataFrame, anchor: str = ANCHOR, months: int = 2, direction: str = "backward"
) -> DataFrame:
    """Calendar windows of ``months`` months around ``anchor``.

    ``m`` = whole average months (30.436875 days) from the anchor to the
    latest purchase.  For ``p = 0, months, 2*months, ... < m``: backward
    windows start at ``anchor - p`` months, forward ones at ``anchor + p``;
    each ends ``months`` calendar months after its start (days clipped to the
    month end).  The table is derived from the orders by Spark and has
    about ``m / months`` rows.
    """
    latest = orders.agg(F.max("order_purchase_timestamp").alias("latest"))
    micros = F.timestamp_diff("MICROSECOND", FA.ts_lit(anchor), F.col("latest"))
    m = F.floor(micros / F.lit(C.SECONDS_PER_AVERAGE_MONTH * 1_000_000)).cast("int")
    steps = F.when(m > 0, F.sequence(F.lit(0), m - 1, F.lit(months))).otherwise(F.array().cast("array<int>"))
    offsets = latest.select(F.explode(steps).alias("offset"))
    sign = -1 if direction == "backward" else 1
    start = FA.ts_lit(anchor) + F.make_ym_interval(F.lit(0), F.col("offset") * sign)
    return offsets.select(
        F.col("offset").cast("int").alias("offset"),
        start.alias("window_start"),
        (start + F.make_ym_interval(F.lit(0), F.lit(months))).alias("window_end"),
    )


def windowed_fact(t: Tables, windows: DataFrame, cohort: DataFrame | None) -> DataFrame:
    """Fact rows of every window, tagged with the window keys.

    Orders are matched to windows by a range condition against the window
    table, which holds one row per window (calendar-bounded), so it is
    broadcast and the orders are never shuffled for the match.
    """
    orders = t.purchase_orders
    ts = F.col("order_purchase_timestamp")
    tagged = orders.join(
        F.broadcast(windows), (ts >= F.col("window_start")) & (ts <= F.col("window_end"))
    )
    return FA.build_fact_from_orders(t, tagged, cohort, carry=tuple(WINDOW_KEYS))


def build_windowed_features(
    t: Tables,
    anchor: str = ANCHOR,
    months: int = 2,
    direction: str = "backward",
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Cohort features per window, each window with its own means, top state and recency date.

    ``cohort`` defaults to the persons of the baseline window; callers that
    already hold the baseline features pass their person column instead.
    """
    windows = backtest_windows(t.purchase_orders, anchor, months, direction)
    cohort = baseline_cohort(t) if cohort is None else cohort
    fact = materialize(windowed_fact(t, windows, cohort), "windowed_fact")
    return FE.customer_features(fact, t.category_groups, F.col("window_end"), group_cols=WINDOW_KEYS)


def windowed_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline-cohort features in two-month windows stepping backwards from the anchor."""
    return build_windowed_features(load_tables(spark, data_dir))


def segment_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per (spend band in the baseline, spend band in the next two months)."""
    t = load_tables(spark, data_dir)
    baseline = build_customer_features(t)
    before = spend_bands(baseline).withColumnRenamed("label", "band_before")
    after = spend_bands(build_cohort_features(t, NEXT_START, NEXT_END, baseline.select(PERSON))).withColumnRenamed(
        "label", "band_after"
    )
    return before.join(after, PERSON).groupBy("band_before", "band_after").agg(F.count(F.lit(1)).alias("persons"))


def segment_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and feature: the cohort's mean, its baseline mean, and the shift in baseline deviations."""
    t = load_tables(spark, data_dir)
    baseline = materialize(build_customer_features(t))
    windowed = build_windowed_features(t, cohort=baseline.select(PERSON))
    cols = FE.SCALED_FEATURES
    base = baseline.select(PERSON, *[F.col(c).alias(f"_b{i}") for i, c in enumerate(cols)])
    joined = windowed.select("offset", PERSON, *cols).join(base, PERSON)
    aggs = [F.count(F.lit(1)).alias("persons")]
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"_w{i}"), F.avg(f"_b{i}").alias(f"_bm{i}")]
    per_window = joined.groupBy("offset").agg(*aggs)
    stds = baseline.agg(*[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(cols)])
    packed = stds.select(F.struct(*stds.columns).alias("s")).scalar()
    rows = ", ".join(f"'{c}', _w{i}, _bm{i}, _sd{i}" for i, c in enumerate(cols))
    with_sd = per_window.withColumn("_stds", packed)
    with_sd = with_sd.withColumns({f"_sd{i}": F.col("_stds").getField(f"_s{i}") for i in range(len(cols))})
    long = with_sd.selectExpr(
        "offset", "persons", f"stack({len(cols)}, {rows}) AS (feature, window_mean, baseline_mean, sd)"
    )
    shift = F.when(F.col("sd") != 0, (F.col("window_mean") - F.col("baseline_mean")) / F.col("sd"))
    return long.select(
        F.col("offset").cast("int"), "feature", F.col("persons").cast("long"), "window_mean", "baseline_mean", shift.alias("shift")
    )


@dataclass
class Baseline:
    """The baseline persons' component scores and the segments found among them."""

    features: DataFrame
    vectors: DataFrame
    segments: DataFrame


def baseline_segments(t: Tables, k: int = SEGMENTS, seed: int = 42) -> Baseline:
    features = materialize(build_customer_features(t))
    vectors = build_feature_matrix(features).vectors()
    return Baseline(features, vectors, materialize(best_segments(vectors, k, seed), "baseline_segments"))


def window_agreement(t: Tables, baseline: Baseline, k: int = SEGMENTS, seed: int = 42, direction: str = "forward") -> DataFrame:
    """Per window with at least k persons: its keys, ``persons`` and ``ari``.

    Each window gets a feature matrix, components and segments of its own, like
    the baseline's; the adjusted Rand index compares both segments of the same persons.
    """
    windowed = build_windowed_features(t, direction=direction, cohort=baseline.features.select(PERSON))
    windowed = materialize(windowed, "windowed_features", by=["offset"])
    windows = windowed.groupBy(*WINDOW_KEYS).count().where(F.col("count") >= k).orderBy("offset").collect()
    if not windows:
        return t.spark.createDataFrame([], "offset int, window_start timestamp_ntz, window_end timestamp_ntz, persons bigint, ari double")
    with ThreadPoolExecutor(max_workers=CL.MAX_PARALLEL_FITS) as pool:
        vectors = list(pool.map(lambda w: build_feature_matrix(windowed.where(F.col("offset") == w.offset)).vectors(), windows))
    fits = CL.best_fits([(v, k, seed) for v in vectors])
    labelled = [
        CL.ordered_labels(fit, v, [PERSON], 0).withColumns({c: F.lit(w[c]) for c in WINDOW_KEYS}) for w, v, fit in zip(windows, vectors, fits)
    ]
    labels = materialize(reduce(DataFrame.unionByName, labelled))
    cells = materialize(ME.contingency(baseline.segments, labels, PERSON, "segment", "segment", group_cols=WINDOW_KEYS))
    return ME.adjusted_rand_index(cells, WINDOW_KEYS).withColumn("offset", F.col("offset").cast("int"))


def segment_drift(spark: SparkSession, data_dir: str, k: int = SEGMENTS, seed: int = 42, direction: str = "forward") -> DataFrame:
    """Re-segment the cohort in every window and score agreement with the baseline segments.

    ``month`` = offset + 1.  Windows follow the baseline unless ``direction`` is
    ``backward``: where the index falls, it is time to segment anew.
    """
    t = load_tables(spark, data_dir)
    found = window_agreement(t, baseline_segments(t, k, seed), k, seed, direction)
    return found.select("offset", (F.col("offset") + 1).cast("int").alias("month"), "window_start", "window_end", "persons", "ari").orderBy("offset")


def poisson_copies(key: str, draw: int) -> Column:
    """How often a row enters a draw with replacement: Poisson with mean 1, fixed by key and draw."""
    chance = F.pmod(F.xxhash64(key, F.lit(draw)), F.lit(1 << 53)) / float(1 << 53)
    below = list(accumulate(math.exp(-1) / math.factorial(n) for n in range(12)))
    return sum(((chance >= limit).cast("int") for limit in below), F.lit(0))


def noise_floor(vectors: DataFrame, segments: DataFrame, k: int = SEGMENTS, seed: int = 42, draws: int = NOISE_DRAWS) -> float:
    """The lowest adjusted Rand index that chance alone gives.

    Each draw resamples the persons with replacement, finds segments among
    them and places every person by these; agreement is with ``segments``.
    """
    copies = [poisson_copies(PERSON, i) for i in range(draws)]
    fits = CL.best_starts(vectors, [(k, seed)] * draws, finish=False, copies=copies)
    placed = vectors.select(PERSON, CL.label_runs(fits, 0).alias("segments"))
    cells = materialize(ME.contingency_of_runs(segments, placed, PERSON, "segment", "segments", "draw"))
    return ME.adjusted_rand_index(cells, ["draw"]).agg(F.min("ari")).first()[0]


def mark_due(agreement: DataFrame, floor: float) -> DataFrame:
    """Window rows with ``noise_floor``, and ``is_due`` on the first below it and no other."""
    first = agreement.where(F.col("ari") < floor).agg(F.min("offset")).scalar()
    return agreement.withColumns({"noise_floor": F.lit(floor), "is_due": F.coalesce(F.col("offset") == first, F.lit(False))})


def resegmentation_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first window after the baseline in which segments differ by more than chance, so that new ones are due."""
    t = load_tables(spark, data_dir)
    baseline = baseline_segments(t)
    agreement = materialize(window_agreement(t, baseline))
    return mark_due(agreement, noise_floor(baseline.vectors, baseline.segments))


COHORT_CUSTOMER_FEATURES_SQL = cohort_features_cte(NEXT_START, NEXT_END) + "SELECT * FROM features"

SEGMENT_MIGRATION_MATRIX_SQL = cohort_features_cte(NEXT_START, NEXT_END) + """,
base AS (""" + features_cte().replace("WITH ", "SELECT * FROM (WITH ", 1) + """ SELECT * FROM features))
SELECT CASE WHEN b.total_spent < 100 THEN 0 WHEN b.total_spent < 300 THEN 1 ELSE 2 END AS band_before,
       CASE WHEN f.total_spent < 100 THEN 0 WHEN f.total_spent < 300 THEN 1 ELSE 2 END AS band_after,
       count(*) AS persons
FROM base b JOIN features f USING (customer_unique_id)
GROUP BY ALL
"""

# All backward windows of the baseline cohort, each with its own statistics.
_WINDOWED_CTE = COHORT_CTE + """,
span AS (
  SELECT CAST(floor((epoch_us(max(order_purchase_timestamp)) - epoch_us(TIMESTAMP '2017-12-31 00:00:00'))
                    / (2629746 * 1000000.0)) AS INTEGER) AS m
  FROM purchase_orders),
steps AS (SELECT CAST(unnest(range(0, greatest(m, 0), 2)) AS INTEGER) AS p FROM span),
wins AS (
  SELECT p AS "offset", TIMESTAMP '2017-12-31 00:00:00' - to_months(p) AS window_start,
         TIMESTAMP '2017-12-31 00:00:00' - to_months(p) + INTERVAL 2 MONTH AS window_end
  FROM steps),
wo AS (
  SELECT w."offset", w.window_start, w.window_end, o.*
  FROM purchase_orders o JOIN wins w ON o.order_purchase_timestamp BETWEEN w.window_start AND w.window_end),
fact AS (
  SELECT o."offset", o.window_start, o.window_end, i.order_id, c.customer_unique_id, c.customer_state,
         o.order_purchase_timestamp, i.price, i.freight_value,
         (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0
           AS delay_delivery_time,
         CAST(month(o.order_purchase_timestamp) AS INTEGER) AS purchase_month,
         prod.category, r.review_id, r.review_score,
         pay.count_payment_sequential, pay.total_payment_installments
  FROM b_items i
  JOIN wo o ON o.order_id = i.order_id
  JOIN cohort_customers c ON c.customer_id = o.customer_id
  LEFT JOIN b_reviews r ON r.order_id = i.order_id
  LEFT JOIN b_pay pay ON pay.order_id = i.order_id
  JOIN b_prod prod ON prod.product_id = i.product_id),
m AS (SELECT "offset", avg(review_score) AS m FROM fact GROUP BY ALL),
month_counts AS (SELECT "offset", customer_unique_id, purchase_month, count(*) AS n FROM fact GROUP BY ALL),
fav_month AS (SELECT "offset", customer_unique_id, arg_min(purchase_month, (-n, purchase_month)) AS favorite_month
              FROM month_counts GROUP BY ALL),
cat_counts AS (SELECT "offset", customer_unique_id, category, count(*) AS n FROM fact GROUP BY ALL),
fav_cat AS (SELECT "offset", customer_unique_id, arg_min(category, (-n, category)) AS favorite_category
            FROM cat_counts GROUP BY ALL),
state_counts AS (SELECT "offset", customer_state, count(*) AS n FROM fact WHERE customer_state IS NOT NULL GROUP BY ALL),
top_state AS (SELECT "offset", arg_min(customer_state, (-n, customer_state)) AS top FROM state_counts GROUP BY ALL),
person AS (
  SELECT f."offset", f.window_start, f.window_end, f.customer_unique_id,
         count(*) AS nb_orders,
         count(*) / count(DISTINCT f.order_id) AS mean_nb_products,
         sum(f.price) AS price_sum, sum(f.freight_value) AS freight_sum,
         avg(f.delay_delivery_time) AS raw_delay,
         avg(CASE WHEN f.review_id IS NULL THEN m.m ELSE f.review_score END) AS mean_review_score,
         avg(f.count_payment_sequential) AS raw_payments,
         avg(f.total_payment_installments) AS raw_installments,
         max(f.order_purchase_timestamp) AS last_purchase,
         arg_min(f.customer_state, (f.order_purchase_timestamp, f.order_id, f.customer_state)) AS customer_state,
         CASE WHEN count(*) = 1 AND count(*) FILTER (WHERE f.review_id IS NULL) = 1 THEN 0 ELSE 1 END
           AS has_reviewed_last
  FROM fact f JOIN m USING ("offset")
  GROUP BY f."offset", f.window_start, f.window_end, f.customer_unique_id),
fill AS (
  SELECT "offset",
         sum(nb_orders * raw_delay) FILTER (WHERE raw_delay IS NOT NULL)
           / sum(nb_orders) FILTER (WHERE raw_delay IS NOT NULL) AS f_delay,
         sum(nb_orders * raw_payments) FILTER (WHERE raw_payments IS NOT NULL)
           / sum(nb_orders) FILTER (WHERE raw_payments IS NOT NULL) AS f_payments,
         sum(nb_orders * raw_installments) FILTER (WHERE raw_installments IS NOT NULL)
           / sum(nb_orders) FILTER (WHERE raw_installments IS NOT NULL) AS f_installments
  FROM person GROUP BY ALL),
wfeatures AS (
  SELECT p."offset", p.window_start, p.window_end, p.customer_unique_id, p.nb_orders,
         CAST(p.mean_nb_products AS DOUBLE) AS mean_nb_products,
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
         CAST(CASE WHEN p.customer_state = ts.top THEN 1 ELSE 0 END AS INTEGER) AS is_from_most_orders_state,
         (epoch_us(p.window_end) - epoch_us(p.last_purchase)) / 86400000000.0 AS last_order_delay
  FROM person p
  JOIN fill USING ("offset")
  LEFT JOIN top_state ts USING ("offset")
  JOIN fav_month fm USING ("offset", customer_unique_id)
  JOIN fav_cat fc USING ("offset", customer_unique_id)
  LEFT JOIN category_groups g ON g.category = fc.favorite_category)
"""

WINDOWED_CUSTOMER_FEATURES_SQL = _WINDOWED_CTE + "SELECT * FROM wfeatures"

SEGMENT_PROFILE_DRIFT_SQL = _WINDOWED_CTE + """,
base AS (""" + features_cte().replace("WITH ", "SELECT * FROM (WITH ", 1) + """ SELECT * FROM features)),
sd AS (SELECT """ + ", ".join(f"stddev_pop({c}) AS s_{c}" for c in FE.SCALED_FEATURES) + """ FROM base),
joined AS (SELECT w.*, """ + ", ".join(f"b.{c} AS b_{c}" for c in FE.SCALED_FEATURES) + """
           FROM wfeatures w JOIN base b USING (customer_unique_id))
""" + "\nUNION ALL\n".join(
    f"""SELECT "offset", '{c}' AS feature, count(*) AS persons, avg({c}) AS window_mean, avg(b_{c}) AS baseline_mean,
       CASE WHEN any_value(sd.s_{c}) <> 0 THEN (avg({c}) - avg(b_{c})) / any_value(sd.s_{c}) END AS shift
FROM joined, sd GROUP BY 1"""
    for c in FE.SCALED_FEATURES
)
