"""Modelling, segmentation, back-test, regression, storage and streaming jobs
against their SQL statements."""

from __future__ import annotations

import os

import pytest

from shopseg.plans import backtest as PB
from shopseg.plans import modelling as PM
from shopseg.plans import regression as PR
from shopseg.plans import segments as PS
from shopseg.plans import storage as PT
from shopseg.streaming import jobs as SJ
from tests.oracle import assert_same_rows, duck

CASES = [
    (PM.standard_scale_features, PM.STANDARD_SCALE_FEATURES_SQL),
    (PM.one_hot_main_category, PM.ONE_HOT_MAIN_CATEGORY_SQL),
    (PS.cluster_inertia, PS.CLUSTER_INERTIA_SQL),
    (PS.cluster_profiles, PS.CLUSTER_PROFILES_SQL),
    (PS.cluster_profiles_minmax, PS.CLUSTER_PROFILES_MINMAX_SQL),
    (PS.intercluster_distances, PS.INTERCLUSTER_DISTANCES_SQL),
    (PS.adjusted_rand_index, PS.ADJUSTED_RAND_INDEX_SQL),
    (PS.homogeneity_completeness_v, PS.HOMOGENEITY_COMPLETENESS_V_SQL),
    (PS.adjusted_mutual_info, PS.ADJUSTED_MUTUAL_INFO_SQL),
    (PS.silhouette_sampled, PS.SILHOUETTE_SAMPLED_SQL),
    (PB.cohort_customer_features, PB.COHORT_CUSTOMER_FEATURES_SQL),
    (PB.segment_migration_matrix, PB.SEGMENT_MIGRATION_MATRIX_SQL),
    (PB.windowed_customer_features, PB.WINDOWED_CUSTOMER_FEATURES_SQL),
    (PB.segment_profile_drift, PB.SEGMENT_PROFILE_DRIFT_SQL),
    (PR.regression_evaluate, PR.REGRESSION_EVALUATE_SQL),
    (PR.regression_predictions, PR.REGRESSION_PREDICTIONS_SQL),
    (PT.ingest_order_items, PT.INGEST_ORDER_ITEMS_SQL),
    (PT.ingest_order_payments, PT.INGEST_ORDER_PAYMENTS_SQL),
    (PT.ingest_order_reviews, PT.INGEST_ORDER_REVIEWS_SQL),
    (PT.order_fact_monthly_append, PT.ORDER_FACT_MONTHLY_APPEND_SQL),
    (PT.customer_features_upsert, PT.CUSTOMER_FEATURES_UPSERT_SQL),
    (PT.customer_features_export, PT.CUSTOMER_FEATURES_EXPORT_SQL),
    (SJ.streaming_customer_spend, SJ.STREAMING_CUSTOMER_SPEND_SQL),
    (SJ.streaming_daily_orders, SJ.STREAMING_DAILY_ORDERS_SQL),
    (SJ.streaming_seller_revenue, SJ.STREAMING_SELLER_REVENUE_SQL),
    (SJ.streaming_review_scores, SJ.STREAMING_REVIEW_SCORES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))
