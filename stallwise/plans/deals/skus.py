"""Deduplicated SKU metrics, and reports on SKUs that the deal ranking distorts or excludes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from stallwise.clock import today
from stallwise.functions.measures import (
    ITEMS_TYPE,
    MONEY_TYPE,
    ORDERS_TYPE,
    or_zero,
    total,
)
from stallwise.functions.text import clean_name
from stallwise.operators.dedupe import deduplicate_lines
from stallwise.plans.conditions import is_retail_sale
from stallwise.plans.deals.candidates import (
    reported_metrics,
    campaign_offers,
    has_min_volume,
    page_views_per_sku,
    ratio_metrics,
    get_recent_sales,
    get_recent_traffic,
    sales_per_listing,
    sales_start,
    sales_terms,
    sellable_skus,
)
from stallwise.settings import DealRule
from stallwise.sources.warehouse import Warehouse

# Order-line columns required to compute the six sales metrics.
SALES_COLUMNS = (
    "net_order",
    "net_item",
    "nmv",
    "gmv",
    "cart_rule_discount",
    "voucher_discount",
    "exchange_rate",
)


def sales_totals(condition: Column | None = None) -> list[Column]:
    """Build unrounded sums for the six sales metrics, optionally filtered by ``condition``."""
    types = {"orders": ORDERS_TYPE, "items_sold": ITEMS_TYPE}
    return [
        total(
            expr if condition is None else when(condition, expr),
            types.get(name, MONEY_TYPE),
        ).alias(name)
        for name, expr in sales_terms().items()
    ]


def with_page_views(skus: DataFrame, traffic: DataFrame) -> DataFrame:
    joined = skus.join(page_views_per_sku(traffic), "sku", "left")
    return joined.withColumn("page_views", or_zero("page_views"))


def recent_sku_totals(warehouse: Warehouse, as_of: date, rule: DealRule) -> DataFrame:
    """Aggregate sales and page views per recently sold SKU, using deduplicated order lines."""
    sales = get_recent_sales(warehouse, as_of, rule)
    totals = (
        deduplicate_lines(sales, "sku", *SALES_COLUMNS)
        .groupBy("sku")
        .agg(*sales_totals())
    )
    return with_page_views(totals, get_recent_traffic(warehouse, as_of, rule))


def sku_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
) -> DataFrame:
    """Compute the eleven deal metrics for sellable SKUs with recent sales, regardless of volume.

    Unlike in the ranking, duplicate order lines and dimension rows don't inflate the metrics.
    """
    as_of = as_of or today()
    totals = recent_sku_totals(Warehouse(spark, data_dir), as_of, rule)
    sellable = totals.join(sellable_skus(spark, data_dir), "sku", "left_semi")
    return sellable.withColumns(ratio_metrics())


def deal_exclusion_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
) -> DataFrame:
    """Report whether each SKU with order lines was ranked, or which filter excluded it."""
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    snapshot_skus = warehouse.latest_snapshot(as_of).select("sku").distinct()
    is_eligible_category = ~clean_name("cat1").isin(*rule.dropped_categories)
    eligibility_flags = (
        sales_per_listing(get_recent_sales(warehouse, as_of, rule))
        .join(sellable_skus(spark, data_dir), "sku", "left")
        .withColumns(reported_metrics())
        .groupBy("sku")
        .agg(
            F.sum("recent_rows").alias("recent_rows"),
            (count("sellable_rows") > 0).alias("is_sellable"),
            (count_if(has_min_volume()) > 0).alias("has_volume"),
            (count_if(has_min_volume() & is_eligible_category) > 0).alias("is_ranked"),
        )
    )
    viewed = get_recent_traffic(warehouse, as_of, rule).select("sku").distinct()
    outcome = (
        when(col("recent_rows").isNull(), "no_recent_sales")
        .when(col("has_traffic").isNull(), "no_traffic")
        .when(~col("is_sellable"), "not_sellable")
        .when(~col("has_volume"), "low_volume")
        .when(~col("is_ranked"), "dropped_category")
        .otherwise("ranked")
    )
    return (
        snapshot_skus.join(eligibility_flags, "sku", "left")
        .join(viewed.withColumn("has_traffic", lit(True)), "sku", "left")
        .select(
            "sku", outcome.alias("outcome"), or_zero("recent_rows").alias("recent_rows")
        )
    )


def viewed_unsold_skus(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
) -> DataFrame:
    """List sellable SKUs with page views but no recent sales, which the ranking excludes."""
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    view_date = when(col("page_views") > 0, col("ds"))
    viewed = (
        get_recent_traffic(warehouse, as_of, rule)
        .groupBy("sku")
        .agg(
            F.sum("page_views").alias("page_views"),
            count_distinct(view_date).alias("view_days"),
        )
        .filter(col("page_views") > 0)
    )
    sales = warehouse.latest_snapshot(as_of).filter(is_retail_sale())
    last_sales = sales.groupBy("sku").agg(
        F.max("fulfillment_create_date").alias("last_fulfilled")
    )
    offer_counts = campaign_offers(spark, data_dir, rule=rule).groupBy("sku").count()
    last_sale = col("last_fulfilled")
    return (
        viewed.join(sellable_skus(spark, data_dir), "sku", "left_semi")
        .join(last_sales, "sku", "left")
        .filter(last_sale.isNull() | (last_sale < sales_start(as_of, rule)))
        .join(offer_counts, "sku", "left")
        .select(
            *viewed.columns, last_sale, col("count").isNotNull().alias("in_campaign")
        )
    )
