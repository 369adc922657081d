"""Sales filters and the four measures used by the category target jobs.

The jobs in this package first sum order lines per category, in one pass with partial aggregation.
Downstream steps process at most one row per category and day, so window sizes are bounded by the
number of categories and days, regardless of order line volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stallwise.functions.days import DayRange, to_date_column, truncate_to_month
from stallwise.functions.measures import (
    ITEMS_TYPE,
    MONEY_TYPE,
    ORDERS_TYPE,
    to_reporting_currency,
    total,
)
from stallwise.plans.conditions import is_fulfilled
from stallwise.settings import TargetRule
from stallwise.sources.warehouse import Warehouse

CATEGORY_LEVELS = ("cat1", "cat2", "cat3")

MEASURE_TYPES = {
    "orders": ORDERS_TYPE,
    "net_items": ITEMS_TYPE,
    "nmv": MONEY_TYPE,
    "gmv": MONEY_TYPE,
}


def target_window(as_of: date, rule: TargetRule) -> DayRange:
    return DayRange.before(as_of, rule.window_days)


def filter_sales(
    order_lines: DataFrame, date_range: DayRange, rule: TargetRule
) -> DataFrame:
    """Keep paid lines in non-test categories fulfilled in ``date_range``, without deduplicating."""
    return order_lines.filter(
        is_fulfilled()
        & date_range.holds("fulfillment_create_date")
        & col("payment_method").isNotNull()
        & ~col("cat1").contains(rule.test_marker)
    )


def target_sales(warehouse: Warehouse, as_of: date, rule: TargetRule) -> DataFrame:
    """Read the sales in the target window from the latest snapshot."""
    return filter_sales(
        warehouse.latest_snapshot(as_of), target_window(as_of, rule), rule
    )


def sales_day() -> Column:
    return to_date_column("fulfillment_create_date").alias("sales_day")


def sales_month() -> Column:
    return truncate_to_month("fulfillment_create_date").alias("month_start")


def line_measure_exprs() -> dict[str, Column]:
    """Return the line-level expression for each measure."""
    return {
        "orders": col("net_order"),
        "net_items": col("net_item"),
        "nmv": to_reporting_currency("nmv"),
        "gmv": to_reporting_currency("gmv"),
    }


def sum_line_measures(*measures: str) -> list[Column]:
    """Return expressions that sum the given measures (all four by default) over order lines."""
    exprs = line_measure_exprs()
    return [
        total(exprs[name], MEASURE_TYPES[name]).alias(name)
        for name in measures or exprs
    ]


def sum_measures() -> list[Column]:
    """Return expressions that sum the four precomputed measure columns."""
    return [
        total(name, data_type).alias(name) for name, data_type in MEASURE_TYPES.items()
    ]
