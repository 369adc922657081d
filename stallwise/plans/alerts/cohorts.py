"""Cohort retention of buyers acquired through discounts.

Lines are pre-aggregated per buyer and day, so the window has at most one row per calendar day,
even for the most active buyer.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    get,
    isnotnull,
    lit,
    min_by,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import to_date_column, days_before, truncate_to_month
from stallwise.functions.measures import (
    MONEY_TYPE,
    to_reporting_currency,
    safe_divide,
    total,
)
from stallwise.operators.dedupe import deduplicate_lines
from stallwise.plans.alerts.rule import is_alerting, is_referral, price_gap
from stallwise.plans.conditions import is_retail_sale
from stallwise.settings import AlertRule
from stallwise.sources.warehouse import Warehouse

# Acquisition incentives. If several apply on the same day, the first listed takes precedence.
INCENTIVES = ("deep_discount", "referral", "voucher", "none")


def _aggregate_buyer_days(lines_df: DataFrame, rule: AlertRule) -> DataFrame:
    """Aggregate the ``incentive`` index, ``discount`` and ``nmv`` per buyer and order ``day``."""
    has_voucher = col("voucher_code") != ""
    incentive_index = (
        when(is_alerting(rule), 0).when(is_referral(rule), 1).when(has_voucher, 2)
    )
    sales_df = deduplicate_lines(
        lines_df.filter(is_retail_sale() & isnotnull("buyer_id")),
        "buyer_id",
        to_date_column("order_create_date").alias("day"),
        incentive_index.otherwise(3).alias("incentive"),
        to_reporting_currency(price_gap()).alias("discount"),
        to_reporting_currency("nmv").alias("nmv"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("discount", "nmv")]
    return sales_df.groupBy("buyer_id", "day").agg(
        F.min("incentive").alias("incentive"), *sum_exprs
    )


def discount_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
    horizon_days: int = 30,
) -> DataFrame:
    """Compute buyer retention and repeat spend by first-purchase month and incentive.

    A returning buyer has a fulfilled retail order within ``horizon_days`` after the first purchase
    day. Buyers are included only once that horizon has elapsed. Purchases that predate the
    snapshot's history are unknown, so its first month also includes existing buyers. ``payback``
    is subsequent NMV divided by the first-day discount. Buyers self-select their incentives, so
    differences between cohorts don't establish causation.
    """
    if horizon_days < 1:
        raise ValueError(f"horizon_days must be at least 1, not {horizon_days}")
    as_of = as_of or today()
    tenure_days = date_diff("day", "first_day")
    buyers_df = (
        _aggregate_buyer_days(Warehouse(spark, data_dir).latest_snapshot(as_of), rule)
        .withColumn("first_day", F.min("day").over(Window.partitionBy("buyer_id")))
        .filter(
            (col("first_day") < days_before(as_of, horizon_days))
            & (tenure_days <= horizon_days)
        )
        .groupBy("buyer_id", truncate_to_month("first_day").alias("cohort_month"))
        .agg(
            get(lit(list(INCENTIVES)), min_by("incentive", "day")).alias("incentive"),
            bool_or(tenure_days > 0).alias("returned"),
            F.sum(when(tenure_days == 0, col("discount"))).alias("first_discount"),
            F.sum(when(tenure_days > 0, col("nmv"))).alias("later_nmv"),
        )
    )
    sum_exprs = [
        total(name, MONEY_TYPE).alias(name) for name in ("first_discount", "later_nmv")
    ]
    return (
        buyers_df.groupBy("cohort_month", "incentive")
        .agg(
            count("*").alias("buyers"),
            count_if("returned").alias("returning_buyers"),
            *sum_exprs,
        )
        .withColumn("return_rate", safe_divide("returning_buyers", "buyers"))
        .withColumn("payback", safe_divide("later_nmv", "first_discount"))
    )
