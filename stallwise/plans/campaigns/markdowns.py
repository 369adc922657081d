"""Check whether campaign prices are real markdowns from each SKU's earlier prices.

Order lines are aggregated to one price per SKU and day before the join with offers, so the size
of a SKU's history is bounded by the number of days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    date_diff,
    get,
    isnull,
    min_by,
    shiftright,
    sort_array,
    struct,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import to_date_column
from stallwise.functions.measures import from_minor_units, or_zero, safe_divide
from stallwise.operators.dedupe import deduplicate_lines
from stallwise.operators.joins import join_lookup
from stallwise.plans.campaigns.price_checks import get_approved_offers
from stallwise.plans.conditions import is_retail
from stallwise.sources.warehouse import Warehouse


def _build_price_history(lines: DataFrame) -> DataFrame:
    """Build each SKU's ``history``: one shelf ``price`` per ``day`` with orders, lowest first."""
    priced_lines = lines.filter(is_retail() & (col("unit_price") > 0))
    modal_price = min_by("unit_price", struct(-col("count"), "unit_price"))
    return (
        deduplicate_lines(
            priced_lines,
            "sku",
            to_date_column("order_create_date").alias("day"),
            "unit_price",
        )
        .groupBy("sku", "day", "unit_price")
        .count()
        .groupBy("sku", "day")
        .agg(modal_price.alias("price"))
        .groupBy("sku")
        .agg(sort_array(collect_list(struct("price", "day"))).alias("history"))
    )


def campaign_markdown_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    lookback_days: int = 30,
) -> DataFrame:
    """Compare each approved campaign price with the SKU's pre-campaign shelf prices.

    The daily price is the mode across retail lines; ties go to the lowest. ``usual_price`` is the
    lower median over the ``lookback_days`` before the start. The verdict is 'not_cheaper' if the
    offer is at or above that price, 'seen_before' if any daily price was at or below the offer,
    and otherwise 'new_low'. It is 'unknown' if the lookback window has no prices.
    """
    if lookback_days < 1:
        raise ValueError(f"lookback_days must be at least 1, not {lookback_days}")
    warehouse = Warehouse(spark, data_dir)
    offers = get_approved_offers(warehouse).select(
        "sku",
        "campaign_id",
        to_date_column("starts_at").alias("start_day"),
        from_minor_units("promo_price_minor").alias("campaign_price"),
    )
    history = _build_price_history(warehouse.latest_snapshot(as_of or today()))
    lookback_history = F.filter(
        "history",
        lambda entry: date_diff("start_day", entry["day"]).between(1, lookback_days),
    )
    day_count = or_zero(array_size("prices"))
    price = col("campaign_price")
    verdict = (
        when(isnull("usual_price"), "unknown")
        .when(price >= col("usual_price"), "not_cheaper")
        .when(price >= col("lowest_price"), "seen_before")
        .otherwise("new_low")
    )
    return (
        join_lookup(offers.distinct(), history, ["sku"], "left")
        .withColumn("prices", lookback_history["price"])
        .select(
            *offers.columns,
            day_count.alias("priced_days"),
            get("prices", 0).alias("lowest_price"),
            get("prices", shiftright(day_count - 1, 1)).alias("usual_price"),
        )
        .withColumns(
            {"markdown": 1 - safe_divide(price, "usual_price"), "verdict": verdict}
        )
    )
