"""Distinct order, buyer and SKU counts per category, which additive measures cannot provide.

Order lines are aggregated in one scan into HyperLogLog sketches at the finest grain. Coarser levels
and longer periods are unions of those sketches, so raw IDs are never shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    row_number,
    unix_date,
    when,
    xxhash64,
)

from stallwise.clock import today
from stallwise.functions.days import to_date_column, days_before, moment
from stallwise.functions.measures import or_zero, total
from stallwise.functions.text import fill_name_columns
from stallwise.operators.grids import group_by_levels
from stallwise.plans.conditions import is_retail_sale
from stallwise.plans.targets.sales import CATEGORY_LEVELS, target_sales, target_window
from stallwise.settings import TargetRule
from stallwise.sources.warehouse import Warehouse

# 2**14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
HLL_LG_CONFIG_K = 14


def _estimate_distinct_count(merged_sketch: Column) -> Column:
    return or_zero(hll_sketch_estimate(merged_sketch))


def approx_category_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Estimate distinct order, buyer and SKU counts at every category level and overall."""
    as_of = as_of or today()
    # HLL sketches ignore empty strings, so hash the SKUs first.
    id_columns = {
        "order_count": "order_id",
        "buyer_count": "buyer_id",
        "sku_count": xxhash64("sku"),
    }
    path_sketches = (
        target_sales(Warehouse(spark, data_dir), as_of, rule)
        .groupBy(fill_name_columns(*CATEGORY_LEVELS))
        .agg(
            count("*").alias("row_count"),
            *[
                hll_sketch_agg(column, HLL_LG_CONFIG_K).alias(name)
                for name, column in id_columns.items()
            ],
        )
    )
    return group_by_levels(
        path_sketches, CATEGORY_LEVELS, [0, 1, 2, 3], "cat_level"
    ).agg(
        total("row_count").alias("row_count"),
        *[
            _estimate_distinct_count(hll_union_agg(name, True)).alias(name)
            for name in id_columns
        ],
    )


def approx_rolling_buyers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Estimate each category's distinct retail buyers over the trailing 7 and 60 days.

    Returns a row for every day in the target window. Lookbacks can include sales before the window.
    """
    as_of = as_of or today()
    lookback_days = (7, 60)
    date_range = target_window(as_of, rule)
    sales = (
        Warehouse(spark, data_dir)
        .latest_snapshot(as_of)
        .filter(is_retail_sale() & col("buyer_id").isNotNull())
        .filter(col("fulfillment_create_date") < moment(as_of))
    )
    # Older sales only keep their category in the output, so clamp them to a date before any lookback.
    floor_date = lit(days_before(date_range.first, max(lookback_days)))
    clamped_day = greatest(to_date_column("fulfillment_create_date"), floor_date).alias(
        "sales_day"
    )
    sketches = sales.groupBy(*fill_name_columns("cat1"), clamped_day).agg(
        hll_sketch_agg("buyer_id", HLL_LG_CONFIG_K).alias("buyers")
    )

    # Build a date spine from each category's first row, with one extra row per reporting day.
    daily_window = Window.partitionBy("cat1").orderBy(unix_date("sales_day"))
    spine_days = when(
        row_number().over(daily_window) == 1, date_range.as_array()
    ).otherwise(array())
    exploded = sketches.withColumn(
        "days", array_prepend(spine_days, col("sales_day"))
    ).select("cat1", "buyers", posexplode("days").alias("position", "sales_day"))
    is_spine_row = col("position") > 0
    merged_sketch = hll_union_agg(when(~is_spine_row, col("buyers")), True)
    estimates = {
        f"buyers_{days}d": _estimate_distinct_count(
            merged_sketch.over(daily_window.rangeBetween(1 - days, 0))
        )
        for days in lookback_days
    }
    return (
        exploded.withColumns(estimates)
        .filter(is_spine_row)
        .select("cat1", "sales_day", *estimates)
    )
