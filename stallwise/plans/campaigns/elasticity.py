"""Price elasticity of demand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, regr_sxx, regr_sxy, trunc

from stallwise.clock import today
from stallwise.functions.days import to_date_column
from stallwise.functions.measures import to_scaled_integer, safe_divide, divide_half_up
from stallwise.functions.text import fill_name_columns
from stallwise.operators.dedupe import deduplicate_lines
from stallwise.plans.conditions import is_retail_sale
from stallwise.sources.warehouse import Warehouse

# Unit prices below this fraction of the list price, or above the list price, are treated as typos.
MIN_PLAUSIBLE_PRICE_RATIO = Decimal("0.4")


def has_plausible_price() -> Column:
    min_price = col("list_price") * lit(MIN_PLAUSIBLE_PRICE_RATIO)
    return (col("unit_price") > 0) & col("unit_price").between(
        min_price, col("list_price")
    )


def price_elasticity(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Estimate the price elasticity of weekly unit sales per category.

    The elasticity is the slope of log units on log price, with SKU fixed effects. The fit needs
    only each SKU's centered sums of squares and cross products, which are summed per category.
    """
    as_of = as_of or today()
    sales = Warehouse(spark, data_dir).latest_snapshot(as_of)
    lines = deduplicate_lines(
        sales.filter(is_retail_sale() & (col("net_item") > 0) & has_plausible_price()),
        *fill_name_columns("cat1"),
        "sku",
        trunc(to_date_column("order_create_date"), "week").alias("week"),
        "unit_price",
        "net_item",
    )
    mean_cents = divide_half_up(to_scaled_integer(F.sum("unit_price"), 2), count("*"))
    weekly_sales = lines.groupBy("cat1", "sku", "week").agg(
        mean_cents.cast("bigint").alias("cents"),
        log(F.sum("net_item")).alias("log_units"),
    )
    log_price = log(col("cents") / 100)
    sku_stats = weekly_sales.groupBy("cat1", "sku").agg(
        (F.min("cents") < F.max("cents")).alias("has_two_prices"),
        count("*").alias("weeks"),
        regr_sxy("log_units", log_price).alias("products"),
        regr_sxx("log_units", log_price).alias("squares"),
    )
    return (
        sku_stats.filter("has_two_prices")
        .groupBy("cat1")
        .agg(
            count("*").alias("sku_count"),
            F.sum("weeks").alias("week_count"),
            F.round(safe_divide(F.sum("products"), F.sum("squares")), 6).alias(
                "elasticity"
            ),
        )
    )
