"""Deal candidates: sellable SKUs with recent sales and traffic, and their campaign status.

Every source is aggregated before joining, so skew in the order lines never reaches a join. Even a
SKU with a third of all sales has just one row per listing (a description it was sold under).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from stallwise.clock import today
from stallwise.functions.days import days_before, moment, format_date_key
from stallwise.functions.measures import (
    CENTS_TYPE,
    ITEMS_TYPE,
    to_reporting_currency,
    from_minor_units,
    safe_divide,
)
from stallwise.functions.text import clean_name, clean_text
from stallwise.plans.conditions import is_approved_for, is_retail_sale, is_sellable
from stallwise.settings import DealRule
from stallwise.sinks.csv_files import read_csv, write_csv
from stallwise.sources.scratch import resolve_output_folder
from stallwise.sources.warehouse import Warehouse

# Placeholder shown in the ranking when a SKU has no campaign name or price.
NO_CAMPAIGN = "NOT IN BOWL"

CAMPAIGN_COLUMNS = ("campaign_name", "campaign_price")
CATEGORY_COLUMNS = ("cat1", "cat2", "cat3", "cat4")
PRODUCT_COLUMNS = ("sku", "product_id", "product_name", "business_type")


def sales_terms() -> dict[str, Column]:
    """Return the line-level expression for each of the six sales metrics."""
    return {
        "orders": col("net_order"),
        "items_sold": col("net_item"),
        "nmv": to_reporting_currency("nmv"),
        "gmv": to_reporting_currency("gmv"),
        "cart": to_reporting_currency("cart_rule_discount"),
        "coupon": to_reporting_currency("voucher_discount"),
    }


def ratio_metrics() -> dict[str, Column]:
    """Return conversion rate, average item value, average order value and gross-to-net ratio."""
    return {
        "cr": safe_divide("items_sold", "page_views"),
        "aiv": safe_divide("nmv", "items_sold"),
        "aov": safe_divide("nmv", "orders"),
        "g2n": safe_divide("nmv", "gmv"),
    }


def sales_start(as_of: date, rule: DealRule) -> Column:
    return moment(days_before(as_of, rule.sales_days))


def get_recent_sales(warehouse: Warehouse, as_of: date, rule: DealRule) -> DataFrame:
    """Return retail sales fulfilled since the start of the lookback window.

    There is no upper bound because a snapshot also includes lines fulfilled early the next morning.
    """
    is_recent = col("fulfillment_create_date") >= sales_start(as_of, rule)
    return warehouse.latest_snapshot(as_of).filter(is_retail_sale() & is_recent)


def get_recent_traffic(warehouse: Warehouse, as_of: date, rule: DealRule) -> DataFrame:
    first_day = format_date_key(days_before(as_of, rule.traffic_days))
    traffic = warehouse.traffic(as_of)
    return traffic.filter(col("sku").isNotNull() & (col("ds") >= first_day))


def page_views_per_sku(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy("sku").agg(F.sum("page_views").alias("page_views"))


def recent_page_views(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
) -> DataFrame:
    """Return page views per SKU over the deal ranking's traffic lookback window."""
    as_of = as_of or today()
    return page_views_per_sku(
        get_recent_traffic(Warehouse(spark, data_dir), as_of, rule)
    )


def sellable_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visible, purchasable, in-stock SKUs with their count of matching dimension rows."""
    sellable_rows = Warehouse(spark, data_dir).table("sku_dim").filter(is_sellable())
    return sellable_rows.groupBy("sku").agg(count("*").alias("sellable_rows"))


def campaign_offers(
    spark: SparkSession, data_dir: str, *, rule: DealRule = DealRule()
) -> DataFrame:
    """Return distinct approved campaign names and prices per SKU in the current master campaign."""
    entries = Warehouse(spark, data_dir).table("campaign_sku_dim")
    price = from_minor_units("promo_price_minor").alias("campaign_price")
    approved = entries.filter(is_approved_for(rule.master_campaign_id))
    return approved.select("sku", "campaign_name", price).distinct()


def sales_per_listing(lines: DataFrame) -> DataFrame:
    """Aggregate sales by SKU and its attributes at the time of sale, which can change over time."""
    agg_exprs = [F.sum(expr).alias(name) for name, expr in sales_terms().items()]
    listings = lines.groupBy(*PRODUCT_COLUMNS, *CATEGORY_COLUMNS)
    return listings.agg(*agg_exprs, count("*").alias("recent_rows"))


def reported_metrics() -> dict[str, Column]:
    """Return a listing's reported totals: multiplied by its sellable row count, then rounded.

    A SKU duplicated in the product dimension has its sales counted once per row. Multiplying
    gives the same result as joining each order line to each of those rows, without the fan-out.
    """
    totals = {name: col(name) * col("sellable_rows") for name in sales_terms()}
    return {
        **{name: F.round(value, 2).cast(CENTS_TYPE) for name, value in totals.items()},
        "orders": F.round(totals["orders"]).cast("bigint"),
        "items_sold": totals["items_sold"].cast(ITEMS_TYPE),
    }


def has_min_volume() -> Column:
    """Check the minimum sales volume. Applied to rounded metrics, so 1.5 orders qualify."""
    return (col("orders") > 1) & (col("items_sold") > 1)


def find_candidates(
    warehouse: Warehouse, rule: DealRule, sales: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Return listings meeting the minimum volume, left-joined to offers, with text cleaned."""
    spark = warehouse.spark
    data_dir = warehouse.data_dir
    skus = sellable_skus(spark, data_dir).join(page_views_per_sku(traffic), "sku")
    listings = (
        sales_per_listing(sales).join(skus, "sku").withColumns(reported_metrics())
    )
    offers = campaign_offers(spark, data_dir, rule=rule)
    placeholder = lit(NO_CAMPAIGN)
    return (
        listings.filter(has_min_volume())
        .join(offers, "sku", "left")
        .select(
            coalesce(clean_text("campaign_name"), placeholder).alias("campaign_name"),
            coalesce(col("campaign_price").cast("string"), placeholder).alias(
                "campaign_price"
            ),
            *[clean_name(name).alias(name) for name in CATEGORY_COLUMNS],
            *[clean_text(name).alias(name) for name in PRODUCT_COLUMNS],
            *sales_terms(),
            "page_views",
            safe_divide("items_sold", "page_views").alias("cr"),
        )
    )


def deal_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
) -> DataFrame:
    """Return unscored candidates in all categories, with sales, traffic and campaign status."""
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    sales = get_recent_sales(warehouse, as_of, rule)
    traffic = get_recent_traffic(warehouse, as_of, rule)
    return find_candidates(warehouse, rule, sales, traffic)


def deal_candidate_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
) -> DataFrame:
    """Export the unscored deal candidates to CSV and return the rows read back from the export."""
    as_of = as_of or today()
    candidates = deal_candidates(spark, data_dir, as_of=as_of, rule=rule)
    folder = resolve_output_folder(spark, output_dir) / "deal_candidates_csv"
    write_csv(candidates, folder)
    return read_csv(folder, candidates.schema)
