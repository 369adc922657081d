"""Order backlog: unfulfilled orders that are not yet included in the target file.

An open line's fulfillment probability is estimated from its category's life table (Kaplan and
Meier, "Nonparametric estimation from incomplete observations", 1958). The table has one row per
category and wait time in days, so window partition sizes are bounded by the date range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    desc,
    greatest,
    isnotnull,
    lit,
    product,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import to_date_column, days_before, moment
from stallwise.functions.measures import (
    MONEY_TYPE,
    to_reporting_currency,
    safe_divide,
    total,
)
from stallwise.operators.dedupe import deduplicate_lines
from stallwise.plans.conditions import is_fulfilled
from stallwise.settings import TargetRule
from stallwise.sources.warehouse import Warehouse


def _line_counts_by_wait_days(
    lines: DataFrame, as_of: date, rule: TargetRule
) -> DataFrame:
    """Aggregate total lines, open lines and open GMV by category and days ``waited``."""
    is_fulfilled_with_date = is_fulfilled() & isnotnull("fulfillment_create_date")
    has_known_status = is_fulfilled_with_date | (col("is_fulfilled") == 0)
    in_scope = isnotnull("payment_method") & ~col("cat1").contains(rule.test_marker)
    is_closed = is_fulfilled() & (col("fulfillment_create_date") < moment(as_of))
    end_date = when(is_closed, to_date_column("fulfillment_create_date")).otherwise(
        days_before(as_of, 1)
    )
    wait_times = deduplicate_lines(
        lines.filter(
            has_known_status & in_scope & (col("order_create_date") < moment(as_of))
        ),
        "cat1",
        greatest(
            date_diff(end_date, to_date_column("order_create_date")), lit(0)
        ).alias("waited"),
        (~is_closed).alias("is_open"),
        when(~is_closed, to_reporting_currency("gmv")).alias("open_gmv"),
    )
    return wait_times.groupBy("cat1", "waited").agg(
        count("*").alias("lines"),
        count_if("is_open").alias("open_lines"),
        F.sum("open_gmv").alias("open_gmv"),
    )


def category_open_gmv(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Estimate how much open-order GMV will be fulfilled in each top-level category.

    A line is open unless it was fulfilled before ``as_of``. Its fulfillment probability is based on
    lines in the category that waited as long, so old orders contribute little. Lines with an
    unknown status, or fulfilled without a date, are excluded. Negative wait times are clamped to 0.
    """
    as_of = as_of or today()
    at_risk_window = Window.partitionBy("cat1").orderBy(desc("waited"))
    longer_wait_window = at_risk_window.rowsBetween(Window.unboundedPreceding, -1)
    hazard = safe_divide(
        col("lines") - col("open_lines"), F.sum("lines").over(at_risk_window)
    )
    return (
        _line_counts_by_wait_days(
            Warehouse(spark, data_dir).latest_snapshot(as_of), as_of, rule
        )
        .withColumn("stays_open", 1 - hazard)
        .withColumn("chance", 1 - product("stays_open").over(longer_wait_window))
        .groupBy("cat1")
        .agg(
            total("open_lines").alias("open_lines"),
            total("open_gmv", MONEY_TYPE).alias("open_gmv"),
            total(col("chance") * col("open_lines")).alias("expected_lines"),
            total(col("chance") * col("open_gmv")).alias("expected_gmv"),
        )
    )
