"""A fact table kept by month of purchase, for back-tests that run as months arrive.

Each run writes the newest months again and leaves the others as they are.
A window then opens only the files of its own months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.operators import facts as FA
from shopseg.operators import features as FE
from shopseg.plans.backtest import NEXT_END, NEXT_START, backtest_windows
from shopseg.sources import storage as ST
from shopseg.sources.tables import Tables, load_tables

#: First day of the month of purchase; the table has a folder for each.
MONTH = "bought_in"
PURCHASED = "order_purchase_timestamp"


def month_of(time: Column) -> Column:
    return F.trunc(time, "month")


def refresh_months(t: Tables, location: str, start, end) -> None:
    """Write the fact rows of all months from that of ``start`` to that of ``end``, each in place of the month's old rows.

    Other months stay, and so does a month in which the orders no longer have any fact row.
    Small months take one file; large ones are split between tasks.
    """
    first, last = month_of(FA.ts_lit(start)), month_of(FA.ts_lit(end))
    bought = F.col(PURCHASED)
    orders = t.purchase_orders.where((bought >= first.cast("timestamp_ntz")) & (bought < F.add_months(last, 1).cast("timestamp_ntz")))
    fact = FA.build_fact_from_orders(t, orders).withColumn(MONTH, month_of(bought))
    writer = fact.hint("rebalance", F.col(MONTH)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(MONTH).parquet(location)


def stored_fact(spark: SparkSession, location: str, start, end) -> DataFrame:
    """Stored fact rows bought in ``[start, end]``, read from these months' files only."""
    months = F.col(MONTH).between(month_of(FA.ts_lit(start)), month_of(FA.ts_lit(end)))
    return FA.filter_purchase_window(spark.read.parquet(location).where(months), start, end).select(*FA.FACT_COLUMNS)


def latest_window_features(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Features of the baseline's customers in the newest two-month window, as a monthly job would compute them.

    The first run stores the facts of all months.  Later ones store those from the
    last stored month on, or from the window's start if that is earlier.  Without
    purchases after the baseline there are no rows.
    """
    t = load_tables(spark, data_dir)
    base = ST.table_location(spark, "fact_months", location, scope=data_dir)
    newest = backtest_windows(t.purchase_orders, direction="forward").orderBy(F.desc("offset")).first()
    start, end = (str(newest.window_start), str(newest.window_end)) if newest else (NEXT_START, NEXT_END)
    complete = f"{base}/_loaded/history"
    if ST.path_exists(spark, complete):
        stored = str(spark.read.parquet(base).agg(F.max(MONTH)).first()[0])
        refresh_months(t, base, min(start, stored), end)
    else:
        refresh_months(t, base, FA.BASELINE_START, end)
        ST.create_marker(spark, complete, "history")
    cohort = stored_fact(spark, base, FA.BASELINE_START, FA.BASELINE_END).select(FE.PERSON).distinct()
    # Written, since three aggregations read it and the next run replaces its months.
    fact = ST.materialize(stored_fact(spark, base, start, end).join(cohort, FE.PERSON, "left_semi"), "window_fact")
    window = {"window_start": FA.ts_lit(start), "window_end": FA.ts_lit(end)}
    return FE.customer_features(fact, t.category_groups, end).select(*[value.alias(name) for name, value in window.items()], *FE.FEATURE_COLUMNS)
