"""Validate approved campaign prices against each other and against the prices charged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, struct

from stallwise.clock import today
from stallwise.functions.measures import CENTS_TYPE, from_minor_units
from stallwise.operators.dedupe import deduplicate_lines, first_row_per_key
from stallwise.operators.joins import spread_join
from stallwise.operators.periods import CELL_COLUMNS, PeriodIndex, split_into_cells
from stallwise.plans.conditions import has_valid_period, is_approved, is_retail
from stallwise.sources.scratch import stage
from stallwise.sources.warehouse import Warehouse

_OFFER_COLUMNS = ("promo_price_minor", "campaign_id", "starts_at", "ends_at")


def get_approved_offers(warehouse: Warehouse) -> DataFrame:
    """Return distinct approved prices and their periods across all master campaigns."""
    entries = warehouse.table("campaign_sku_dim").filter(
        is_approved() & has_valid_period()
    )
    return entries.select("sku", *_OFFER_COLUMNS).dropna().distinct()


def campaign_price_breaches(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return retail lines whose unit price differs from the campaign price active at order time.

    If several approved prices were active, the lowest applies.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    price_order = ["promo_price_minor", "campaign_id"]
    cells = split_into_cells(
        get_approved_offers(warehouse), "starts_at", "ends_at"
    ).drop("starts_at", "ends_at")
    index = PeriodIndex(
        first_row_per_key(cells, ["sku", *CELL_COLUMNS], price_order), "sku"
    )

    priced_lines = warehouse.latest_snapshot(as_of).filter(
        is_retail() & col("unit_price").isNotNull()
    )
    lines = stage(
        deduplicate_lines(
            priced_lines, "order_id", "sku", "order_create_date", "unit_price"
        )
    )
    matched_lines = index.match(lines, "order_create_date")
    campaign_price = from_minor_units("promo_price_minor")
    return (
        first_row_per_key(matched_lines, ["line_id"], price_order)
        .filter(col("unit_price") != campaign_price)
        .select(
            "line_id",
            "order_id",
            "sku",
            "campaign_id",
            "unit_price",
            campaign_price.alias("campaign_price"),
            (col("unit_price") - campaign_price).cast(CENTS_TYPE).alias("price_diff"),
        )
    )


def campaign_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of approved offers for the same SKU with overlapping periods and different prices.

    Two periods overlap if and only if one starts within the other. Each start time is joined first
    to the other distinct prices active at that time, and then to the offers with those prices. The
    cost therefore scales with the number of conflicts instead of quadratically with offers per SKU.
    """
    offers = get_approved_offers(Warehouse(spark, data_dir))
    index = PeriodIndex(split_into_cells(offers, "starts_at", "ends_at"), "sku")
    price_keys = [*index.cell_keys, "promo_price_minor"]
    active_offers = index.cells.rows.select(
        *price_keys, struct(*_OFFER_COLUMNS).alias("running")
    )

    offer_starts = offers.select(
        "sku", "starts_at", struct(*_OFFER_COLUMNS).alias("starting")
    )
    prices = active_offers.select(price_keys).distinct()
    conflicts = spread_join(
        index.locate(offer_starts, "starts_at"), prices, index.cell_keys
    ).filter(col("promo_price_minor") != col("starting.promo_price_minor"))
    pairs = spread_join(stage(conflicts), active_offers, price_keys)

    # Offers with the same start match in both directions; keep only the higher-priced offer's row.
    starts_later = col("starts_at") > col("running.starts_at")
    low_offer = least("starting", "running")
    high_offer = greatest("starting", "running")
    return pairs.filter(starts_later | (col("starting") > col("running"))).select(
        "sku",
        low_offer["campaign_id"].alias("low_campaign_id"),
        from_minor_units(low_offer["promo_price_minor"]).alias("low_price"),
        high_offer["campaign_id"].alias("high_campaign_id"),
        from_minor_units(high_offer["promo_price_minor"]).alias("high_price"),
        col("starts_at").alias("overlap_from"),
        least("starting.ends_at", "running.ends_at").alias("overlap_to"),
    )
