"""Campaign planning from the deal ranking: invitation shortlists, coverage and slot allocation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
)

from stallwise.clock import today
from stallwise.functions.measures import safe_divide
from stallwise.functions.text import clean_text, fill_name_columns
from stallwise.operators.dedupe import first_row_per_key, top_n_per_group
from stallwise.operators.quotas import Quota, select_within_quotas
from stallwise.operators.ranking import number_rows
from stallwise.plans.deals.candidates import NO_CAMPAIGN
from stallwise.plans.deals.report import ranking_order, score_deals
from stallwise.plans.targets.sales import CATEGORY_LEVELS
from stallwise.settings import DealRule
from stallwise.sources.warehouse import Warehouse


def mark_top_skus(skus: DataFrame, percent: int) -> DataFrame:
    """Add ``deal_rank`` and an ``is_top`` flag for the ``top_count`` highest-ranked SKUs."""
    top_count = ceil(col("group_size") * percent / 100)
    ranked = number_rows(skus, [], ranking_order(), "deal_rank").withColumn(
        "top_count", top_count
    )
    return ranked.withColumn("is_top", col("deal_rank") <= top_count).drop("group_size")


def top_deals_per_category(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
    reports_dir: str | None = None,
    top: int = 10,
) -> DataFrame:
    """List SKUs to invite: the top scorers per top-level category not yet in the campaign."""
    as_of = as_of or today()
    scored = score_deals(spark, data_dir, as_of, rule, reports_dir).scored_rows()
    has_offer = (col("campaign_name") != NO_CAMPAIGN) | (
        col("campaign_price") != NO_CAMPAIGN
    )
    skus_without_offers = (
        scored.filter(~has_offer)
        .groupBy("cat1", "sku")
        .agg(
            F.max("score").alias("score"),
            F.sum("orders").alias("orders"),
            F.sum("nmv").alias("nmv"),
        )
        .join(scored.filter(has_offer).select("sku").distinct(), "sku", "left_anti")
    )
    top_skus = top_n_per_group(
        skus_without_offers, ["cat1"], ranking_order(), top, "deal_rank"
    )
    return top_skus.select("cat1", "sku", "deal_rank", "score", "orders", "nmv")


def campaign_deal_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
    reports_dir: str | None = None,
    top_percent: int = 10,
) -> DataFrame:
    """Measure how many of the top candidates are in each campaign, and how many are in none.

    A SKU is counted under each of its campaign names, so coverage can sum to more than 1.
    """
    as_of = as_of or today()
    deals = score_deals(spark, data_dir, as_of, rule, reports_dir)
    campaign_skus = deals.rows.select("campaign_name", "sku").distinct()
    return (
        campaign_skus.join(mark_top_skus(deals.per_sku(), top_percent), "sku")
        .groupBy("campaign_name")
        .agg(
            count("*").alias("sku_count"),
            count_if("is_top").alias("top_skus"),
            safe_divide(count_if("is_top"), F.max("top_count")).alias("top_coverage"),
            avg("score").alias("mean_score"),
            F.max("score").alias("best_score"),
        )
    )


def _get_seller_per_sku(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return the first seller by name for each SKU, with SKUs normalized as in the ranking."""
    sku_sellers = (
        warehouse.latest_snapshot(as_of).select("sku", "seller_name").distinct()
    )
    cleaned = sku_sellers.withColumn("sku", clean_text("sku"))
    deduplicated = first_row_per_key(cleaned, ["sku"], [asc_nulls_last("seller_name")])
    return deduplicated.select("sku", *fill_name_columns("seller_name"))


def deal_slot_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
    reports_dir: str | None = None,
    per_category: int = 20,
    per_seller: int = 3,
) -> DataFrame:
    """Allocate deal slots to the top SKUs, subject to quotas per category path and per seller.

    Equivalent to greedily selecting, in rank order, every SKU that fits within both quotas. A SKU
    with multiple sellers is attributed to the first seller by name.
    """
    as_of = as_of or today()
    scored = score_deals(spark, data_dir, as_of, rule, reports_dir).scored_rows()
    best_per_sku = first_row_per_key(
        scored.select("sku", *CATEGORY_LEVELS, "score"),
        ["sku"],
        [desc("score"), *CATEGORY_LEVELS],
    )
    selected = select_within_quotas(
        best_per_sku.join(
            _get_seller_per_sku(Warehouse(spark, data_dir), as_of), "sku"
        ),
        struct((lit(0.0) - col("score")).alias("shortfall"), "sku"),
        Quota(CATEGORY_LEVELS, per_category),
        Quota(["seller_name"], per_seller),
    )
    slots = top_n_per_group(
        selected, CATEGORY_LEVELS, ranking_order(), per_category, "slot_no"
    )
    return slots.select("sku", *CATEGORY_LEVELS, "seller_name", "score", "slot_no")
