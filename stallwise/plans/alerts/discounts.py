"""Discount funding and unit price outlier reports that complement the alert rule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from stallwise.clock import today
from stallwise.functions.days import truncate_to_month
from stallwise.functions.measures import (
    MONEY_TYPE,
    sum_columns,
    to_reporting_currency,
    is_ratio_below,
    or_zero,
    safe_divide,
    total,
)
from stallwise.functions.text import fill_name_columns
from stallwise.operators.dedupe import deduplicate_lines
from stallwise.operators.joins import join_lookup
from stallwise.operators.ranking import exact_medians
from stallwise.plans.conditions import is_retail, is_retail_sale
from stallwise.settings import AlertRule
from stallwise.sources.schemas import DISCOUNT_COLUMNS
from stallwise.sources.scratch import stage
from stallwise.sources.warehouse import Warehouse


def discount_funding_split(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Break down each category's monthly discount spend by the six discount types.

    ``stacked_lines`` counts the lines on which the discount was combined with another.
    """
    as_of = as_of or today()
    lines_df = deduplicate_lines(
        Warehouse(spark, data_dir).latest_snapshot(as_of).filter(is_retail_sale()),
        *fill_name_columns("cat1"),
        truncate_to_month("order_create_date").alias("order_month"),
        "exchange_rate",
        *DISCOUNT_COLUMNS,
    )
    discount_flags = {kind: or_zero(kind) != 0 for kind in DISCOUNT_COLUMNS}
    is_stacked = (
        sum_columns(is_applied.cast("int") for is_applied in discount_flags.values())
        > 1
    )
    agg_exprs = [
        struct(
            lit(kind).alias("discount_kind"),
            count_if(is_applied).alias("line_count"),
            count_if(is_applied & col("is_stacked")).alias("stacked_lines"),
            total(when(is_applied, to_reporting_currency(kind)), MONEY_TYPE).alias(
                "amount"
            ),
        ).alias(kind)
        for kind, is_applied in discount_flags.items()
    ]
    wide_df = (
        lines_df.withColumn("is_stacked", is_stacked)
        .groupBy("cat1", "order_month")
        .agg(*agg_exprs)
    )
    total_spend = sum_columns(col(kind)["amount"] for kind in DISCOUNT_COLUMNS)
    long_df = wide_df.select(
        "cat1",
        "order_month",
        total_spend.alias("spend"),
        inline(array(*DISCOUNT_COLUMNS)),
    )
    return long_df.withColumn("amount_share", safe_divide("amount", "spend")).drop(
        "spend"
    )


def unit_price_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Find listing errors: lines whose unit price is far below the SKU's median price.

    The alert misses these because its baseline is the unit price. The same threshold applies here.
    """
    as_of = as_of or today()
    snapshot_df = Warehouse(spark, data_dir).latest_snapshot(as_of)
    priced_df = snapshot_df.filter(is_retail() & (col("unit_price") > 0))
    lines_df = stage(
        deduplicate_lines(
            priced_df, "order_id", "sku", "order_create_date", "unit_price"
        )
    )
    median_prices_df = exact_medians(lines_df, ["sku"], "unit_price").select(
        "sku",
        col("median").cast("decimal(19,3)").alias("median_price"),
        col("group_size").alias("sku_lines"),
    )
    return (
        join_lookup(lines_df, median_prices_df, ["sku"])
        .filter(is_ratio_below("unit_price", "median_price", rule.threshold))
        .select(*lines_df.columns, "median_price", "sku_lines")
        .withColumn("price_ratio", safe_divide("unit_price", "median_price"))
    )
