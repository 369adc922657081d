"""Sales breakdowns for the target window: category rollup, long format and SKU ABC classes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, month, when

from stallwise.clock import today
from stallwise.functions.days import to_month_name
from stallwise.functions.measures import MONEY_TYPE, safe_divide
from stallwise.functions.text import fill_name_columns
from stallwise.operators.grids import (
    group_by_levels,
    fill_with_zeros,
    with_level_totals,
)
from stallwise.operators.ranking import with_running_totals
from stallwise.plans.targets.sales import (
    MEASURE_TYPES,
    CATEGORY_LEVELS,
    sum_line_measures,
    sales_month,
    sum_measures,
    target_sales,
    target_window,
)
from stallwise.settings import TargetRule
from stallwise.sources.warehouse import Warehouse


def category_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Sum sales at all three category levels and overall, with each row's share of its parent.

    Categories with the same name under different parents are grouped separately, so children sum
    exactly to their parent.
    """
    as_of = as_of or today()
    sales = target_sales(Warehouse(spark, data_dir), as_of, rule)
    totals = sales.groupBy(fill_name_columns(*CATEGORY_LEVELS)).agg(
        *sum_line_measures()
    )
    rollup = group_by_levels(totals, CATEGORY_LEVELS, [0, 1, 2, 3], "cat_level").agg(
        *sum_measures()
    )

    # Sibling rows sum to their parent, and the rows of each level sum to the grand total.
    level = col("cat_level")
    parent_keys = [
        when(level > depth, col(name))
        for depth, name in enumerate(CATEGORY_LEVELS[:-1], start=1)
    ]
    parent_gmv = F.sum("gmv").over(Window.partitionBy(level, *parent_keys))
    return with_level_totals(rollup, "cat_level", "gmv").select(
        *rollup.columns,
        when(level > 0, safe_divide("gmv", parent_gmv)).alias("gmv_parent_share"),
        safe_divide("gmv", "level_total.gmv").alias("gmv_total_share"),
    )


def category_sheet_unpivot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Return one row per category path, month and measure for planning tools, zero-filling gaps."""
    as_of = as_of or today()
    sales = target_sales(Warehouse(spark, data_dir), as_of, rule)
    totals = sales.groupBy(*fill_name_columns(*CATEGORY_LEVELS), sales_month()).agg(
        *sum_line_measures()
    )
    monthly = fill_with_zeros(
        totals, CATEGORY_LEVELS, "month_start", target_window(as_of, rule).each_month()
    )
    return monthly.unpivot(
        [
            *CATEGORY_LEVELS,
            to_month_name(month("month_start")).alias("month_name"),
            "month_start",
        ],
        [col(measure).cast(MONEY_TYPE).alias(measure) for measure in MEASURE_TYPES],
        "measure_name",
        "amount",
    )


def sku_abc_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Classify SKUs as A, B or C by their cumulative share of category sales.

    A SKU is in class A if higher-ranked SKUs account for less than ``a_percent`` of category GMV,
    and in B if they account for less than ``b_percent``. SKUs without positive GMV are excluded.
    """
    as_of = as_of or today()
    sales = target_sales(Warehouse(spark, data_dir), as_of, rule)
    skus = (
        sales.groupBy("cat1", "sku")
        .agg(*sum_line_measures("gmv"))
        .filter(col("gmv") > 0)
    )
    measures = {"gmv": col("gmv"), "skus": lit(1)}
    preceding_gmv = col("gmv_before")
    category_gmv = col("gmv_total")
    return with_running_totals(skus, ["cat1"], [desc("gmv"), "sku"], measures).select(
        "cat1",
        "sku",
        "gmv",
        (col("skus_before") + 1).alias("sku_rank"),
        safe_divide("gmv", category_gmv).alias("gmv_share"),
        safe_divide(preceding_gmv + col("gmv"), category_gmv).alias("cumulative_share"),
        when(preceding_gmv * 100 < category_gmv * a_percent, "A")
        .when(preceding_gmv * 100 < category_gmv * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
