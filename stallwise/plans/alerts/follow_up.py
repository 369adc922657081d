"""Alert breakdowns: per-seller summary, daily trend and a sample for manual audit.

These jobs deduplicate order lines, keeping the record from the latest hourly load.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from stallwise.clock import today
from stallwise.functions.days import DayRange, to_date_column
from stallwise.functions.measures import (
    MONEY_TYPE,
    to_reporting_currency,
    safe_divide,
    total,
)
from stallwise.functions.text import fill_name_columns
from stallwise.operators.dedupe import filter_latest_lines, top_n_per_group
from stallwise.operators.grids import fill_with_zeros
from stallwise.operators.ranking import rank_descending
from stallwise.plans.alerts.rule import is_alerting, price_gap
from stallwise.plans.conditions import is_retail
from stallwise.settings import AlertRule
from stallwise.sources.scratch import stage
from stallwise.sources.warehouse import Warehouse


def alert_seller_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Rank sellers by the total price gap of the day's alerting lines.

    ``top_voucher`` is the most frequent code on a seller's alerting lines; ties go to the smallest.
    """
    as_of = as_of or today()
    is_alert = is_alerting(rule)
    lines = filter_latest_lines(
        Warehouse(spark, data_dir).loads(as_of),
        DayRange(as_of, as_of).holds("order_create_date") & is_retail(),
        *fill_name_columns("seller_name"),
        when(is_alert, col("voucher_code")).alias("code"),
        when(is_alert, col("order_id")).alias("order_id"),
        when(is_alert, to_reporting_currency(price_gap())).alias("gap"),
    )
    # Non-alerting lines have a null code and order_id, so they collapse to one row per seller
    # in each grouping set.
    by_code_and_by_order = lines.groupingSets(
        [["seller_name", "code"], ["seller_name", "order_id"]],
        "seller_name",
        "code",
        "order_id",
    ).agg(
        (grouping("code") == 0).alias("is_by_code"),
        count("*").alias("lines"),
        F.sum("gap").alias("gap"),
    )
    has_code = col("code").isNotNull()
    voucher_sort_key = when(has_code, struct(-col("lines"), "code"))
    seller_totals = by_code_and_by_order.groupBy("seller_name").agg(
        total(when(col("is_by_code"), col("lines"))).alias("line_count"),
        total(when(has_code, col("lines"))).alias("alert_lines"),
        count("order_id").alias("alert_orders"),
        total(when(has_code, col("gap")), MONEY_TYPE).alias("price_gap"),
        min_by("code", voucher_sort_key).alias("top_voucher"),
    )
    alerting_sellers = seller_totals.filter(col("alert_lines") > 0).select(
        "seller_name",
        "line_count",
        "alert_lines",
        "alert_orders",
        safe_divide("alert_lines", "line_count").alias("alert_rate"),
        "price_gap",
        "top_voucher",
    )
    return rank_descending(alerting_sellers, [], "price_gap", "gap_rank")


def alert_rate_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
    trend_days: int = 30,
    baseline_days: int = 7,
) -> DataFrame:
    """Compare each category's daily alert rate with its trailing baseline to reveal spikes.

    Days without lines are zero-filled. The baseline uses only days inside the range.
    """
    as_of = as_of or today()
    days = DayRange.ending(as_of, trend_days)
    lines = filter_latest_lines(
        Warehouse(spark, data_dir).loads(as_of),
        days.holds("order_create_date") & is_retail(),
        *fill_name_columns("cat1"),
        to_date_column("order_create_date").alias("order_day"),
        is_alerting(rule).alias("alerts"),
    )
    counts = lines.groupBy("cat1", "order_day").agg(
        count("*").alias("line_count"), count_if("alerts").alias("alert_lines")
    )
    window = (
        Window.partitionBy("cat1").orderBy("order_day").rowsBetween(-baseline_days, -1)
    )
    rates = {
        "alert_rate": safe_divide("alert_lines", "line_count"),
        "baseline_rate": safe_divide(
            F.sum("alert_lines").over(window), F.sum("line_count").over(window)
        ),
    }
    daily = fill_with_zeros(counts, ["cat1"], "order_day", days.each_day())
    return daily.withColumns(rates).withColumn(
        "lift", safe_divide("alert_rate", "baseline_rate")
    )


def alert_audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
    sample_size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample the day's alerting lines for manual audit, stratified by category.

    Lines are selected by a seeded hash of their id, so the sample is independent of row order.
    Weight findings by ``sample_weight`` to extrapolate them to all alerting lines.
    """
    as_of = as_of or today()
    lines = filter_latest_lines(
        Warehouse(spark, data_dir).loads(as_of),
        DayRange(as_of, as_of).holds("order_create_date") & is_alerting(rule),
        *fill_name_columns("cat1"),
        "order_id",
        "sku",
        "unit_price",
        "paid_price",
    )
    lines = stage(lines)
    sample_hash = xxhash64(lit(seed), "line_id")
    sample = top_n_per_group(
        lines, ["cat1"], [sample_hash, "line_id"], sample_size, "draw_no"
    )
    strata = lines.groupBy("cat1").agg(count("*").alias("stratum_lines"))
    weight = safe_divide("stratum_lines", least("stratum_lines", lit(sample_size)))
    return sample.join(strata, "cat1").select(
        *lines.columns, "stratum_lines", weight.alias("sample_weight")
    )
