"""Coverage and threshold sensitivity analysis for the alert rule."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    grouping,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import (
    DayRange,
    to_date_column,
    elapsed_time,
    truncate_to_month,
)
from stallwise.functions.measures import (
    CENTS_TYPE,
    MONEY_TYPE,
    to_reporting_currency,
    is_ratio_below,
    safe_divide,
    total,
)
from stallwise.functions.text import fill_name_columns, concat_matching_names
from stallwise.operators.dedupe import (
    deduplicate_lines,
    first_row_per_key,
    filter_latest_lines,
)
from stallwise.plans.alerts.rule import (
    is_alerting,
    is_deep_discount,
    is_in_scope,
    price_gap,
    scope_conditions,
)
from stallwise.plans.conditions import is_retail
from stallwise.settings import AlertRule
from stallwise.sources.warehouse import Warehouse

QUANTILES = {"p01": 0.01, "p05": 0.05, "p25": 0.25, "p50": 0.5}


def alert_filter_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Count the rows that each alert condition filters out, separating false from null results.

    Conditions apply in sequence to all rows of the feed, and all counts come from a single scan.
    """
    as_of = as_of or today()
    conditions = {
        "same_day": DayRange(as_of, as_of).holds("order_create_date"),
        "deep_discount": is_deep_discount(rule),
        **scope_conditions(rule),
    }
    loads = Warehouse(spark, data_dir).loads(as_of)
    outcomes = loads.select(
        [condition.alias(name) for name, condition in conditions.items()]
    )

    steps, reaches_step = [], lit(True)
    for step_no, name in enumerate(conditions, start=1):
        passes_step = col(name)
        steps.append(
            struct(
                lit(step_no).alias("step_no"),
                lit(name).alias("step_name"),
                count_if(reaches_step).alias("rows_in"),
                count_if(reaches_step & passes_step.isNull()).alias("rows_unknown"),
                count_if(reaches_step & ~passes_step).alias("rows_failed"),
                count_if(reaches_step & passes_step).alias("rows_out"),
            )
        )
        reaches_step &= passes_step
    return outcomes.agg(array(*steps).alias("steps")).select(inline("steps"))


def alert_blind_spots(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """List the day's deeply discounted lines that fail to alert only because of null values.

    Uses the latest state of each line. ``missing_fields`` names the null columns.
    """
    as_of = as_of or today()
    is_today = DayRange(as_of, as_of).holds("order_create_date")
    null_checks = {name: col(name).isNull() for name in ("b2b", "cat3", "voucher_code")}
    return filter_latest_lines(
        Warehouse(spark, data_dir).loads(as_of),
        is_today & is_deep_discount(rule) & is_in_scope(rule).isNull(),
        "order_id",
        "sku",
        "seller_name",
        "unit_price",
        "paid_price",
        price_gap().cast(CENTS_TYPE).alias("price_gap"),
        concat_matching_names(null_checks).alias("missing_fields"),
    )


def alert_delay_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
    order_days: int = 29,
) -> DataFrame:
    """Profile the ingestion delay of alerting lines, to help decide when to replay a day.

    Each line from the past ``order_days`` is counted at its first alerting load, grouped by
    business type and whole hours since the order. ``missed_lines`` arrived after their order day,
    too late for any alert run on that day, and ``missed_gap`` is their total price gap.
    """
    as_of = as_of or today()
    in_range = DayRange.before(as_of, order_days).holds("order_create_date")
    loads = Warehouse(spark, data_dir).loads(as_of).filter(in_range & is_alerting(rule))
    hours = elapsed_time("hour", col("order_create_date"), col("loaded_at"))
    delay = greatest(hours, lit(0))
    is_late = to_date_column("loaded_at") > to_date_column("order_create_date")
    delays = (
        first_row_per_key(loads, ["line_id"], ["loaded_at"])
        .groupBy(*fill_name_columns("business_type"), delay.alias("delay_hours"))
        .agg(
            count("*").alias("alert_lines"),
            count_if(is_late).alias("missed_lines"),
            total(when(is_late, to_reporting_currency(price_gap())), MONEY_TYPE).alias(
                "missed_gap"
            ),
        )
    )
    line_count = F.sum("alert_lines")
    window = Window.partitionBy("business_type")
    cumulative_share = safe_divide(
        line_count.over(window.orderBy("delay_hours")), line_count.over(window)
    )
    return delays.withColumn("arrived_share", cumulative_share)


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
    percents: Sequence[int] = (10, 20, 30, 40, 50, 60, 70, 80, 90),
) -> DataFrame:
    """Compute the lines, orders and total price gap that each threshold would flag per category.

    A line or order flagged at one threshold is flagged at all higher ones. Each is therefore
    counted once, at its lowest matching threshold, and only the totals are exploded per threshold.
    """
    as_of = as_of or today()
    percents = sorted(set(percents))
    min_threshold = coalesce(
        *[
            when(
                is_ratio_below("paid_price", "unit_price", Decimal(percent) / 100),
                percent,
            )
            for percent in percents
        ]
    )
    is_eligible = (
        is_in_scope(rule) & col("paid_price").isNotNull() & (col("unit_price") != 0)
    )
    eligible = Warehouse(spark, data_dir).latest_snapshot(as_of).filter(is_eligible)
    is_ever_flagged = col("lowest").isNotNull()
    lines = deduplicate_lines(
        eligible.withColumn("lowest", min_threshold),
        *fill_name_columns("cat1"),
        "lowest",
        when(is_ever_flagged, col("order_id")).alias("order_id"),
        when(is_ever_flagged, to_reporting_currency(price_gap())).alias("gap"),
    )

    by_threshold_and_by_order = lines.groupingSets(
        [["cat1", "lowest"], ["cat1", "order_id"]], "cat1", "lowest", "order_id"
    ).agg(
        (grouping("order_id") == 0).alias("is_order"),
        F.min("lowest").alias("flagged_from"),
        count("*").alias("lines"),
        F.sum("gap").alias("gap"),
    )
    is_threshold_group = ~col("is_order")
    threshold_totals = by_threshold_and_by_order.groupBy("cat1", "flagged_from").agg(
        count_if("is_order").alias("orders"),
        F.sum(when(is_threshold_group, col("lines"))).alias("lines"),
        F.sum(when(is_threshold_group, col("gap"))).alias("gap"),
    )

    is_flagged = col("flagged_from") <= col("threshold_pct")
    return (
        threshold_totals.withColumn("threshold_pct", explode(lit(percents)))
        .groupBy("cat1", "threshold_pct")
        .agg(
            F.sum("lines").alias("eligible_lines"),
            total(when(is_flagged, col("lines"))).alias("alert_lines"),
            total(when(is_flagged, col("orders"))).alias("alert_orders"),
            total(when(is_flagged, col("gap")), MONEY_TYPE).alias("price_gap"),
        )
    )


def approx_discount_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate lower quantiles of the paid-to-unit price ratio, per category and order month.

    Each estimate is an observed ratio with a relative rank error of at most ``1 / accuracy``.
    """
    as_of = as_of or today()
    is_priced = (col("unit_price") > 0) & col("paid_price").isNotNull()
    lines = deduplicate_lines(
        Warehouse(spark, data_dir)
        .latest_snapshot(as_of)
        .filter(is_retail() & is_priced),
        *fill_name_columns("cat1"),
        truncate_to_month("order_create_date").alias("order_month"),
        safe_divide("paid_price", "unit_price").alias("ratio"),
    )
    estimates = percentile_approx("ratio", list(QUANTILES.values()), accuracy)
    return lines.groupBy("cat1", "order_month").agg(
        count("*").alias("line_count"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )
