"""Recommend campaign prices that maximize expected net sales for the top deal candidates.

The model assumes that at discount ``d`` a SKU sells ``1 + response * d`` times its baseline volume
at ``1 - d`` times its baseline item value. Baselines come from the SKU's non-campaign days. The
response is estimated per top-level category from campaign days.
``campaign_response_backtest`` validates this assumption on held-out campaigns.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import DayRange, to_date_column, elapsed_time, moment
from stallwise.functions.measures import (
    CENTS_TYPE,
    to_reporting_currency,
    or_zero,
    safe_divide,
    total,
)
from stallwise.functions.text import clean_name, clean_text
from stallwise.operators.dedupe import deduplicate_lines
from stallwise.operators.joins import join_lookup
from stallwise.plans.campaigns.elasticity import has_plausible_price
from stallwise.plans.campaigns.price_checks import get_approved_offers
from stallwise.plans.conditions import is_approved_for, is_retail_sale, is_sellable
from stallwise.plans.deals.report import score_deals
from stallwise.plans.deals.shortlists import mark_top_skus
from stallwise.session import run_concurrently
from stallwise.settings import DealRule
from stallwise.sources.scratch import stage
from stallwise.sources.warehouse import Warehouse

# Weight of the prior that shrinks each category's response toward the marketplace-wide response.
# Equivalent to observing 500 items at 20% off.
PRIOR_EXPOSURE = 100.0

# Floating-point tolerance for zero exposure, as with an offer at the regular price.
EPSILON = 1e-9

_SECONDS_PER_DAY = 86_400


def _daily_scale_factor(sales: DataFrame, date_range: DayRange) -> Column:
    """Return the factor that scales marketplace activity on a row's ``day`` to the daily median."""
    counts = dict(sales.groupBy("day").count().collect())
    median_count = np.median(list(counts.values()) or [1])
    factors = np.array(
        [median_count / counts.get(day, median_count) for day in date_range.days()]
    )
    return lit(factors)[date_diff("day", lit(date_range.first))]


def _get_normalized_sales(
    warehouse: Warehouse, as_of: date, date_range: DayRange
) -> DataFrame:
    """Return deduplicated retail sales in range, normalizing ``items`` for marketplace peaks."""
    snapshot = warehouse.latest_snapshot(as_of).withColumn(
        "day", to_date_column("order_create_date")
    )
    sales = snapshot.filter(is_retail_sale() & date_range.holds("order_create_date"))
    lines = deduplicate_lines(
        sales,
        "sku",
        "day",
        when(has_plausible_price(), col("unit_price")).alias("unit_price"),
        col("net_item").cast("double"),
        to_reporting_currency("nmv").cast("double").alias("nmv"),
    )
    return lines.withColumn(
        "items", col("net_item") * _daily_scale_factor(sales, date_range)
    )


def _explode_offer_days(warehouse: Warehouse, date_range: DayRange) -> DataFrame:
    """Explode offers to one row per active day in range; ``covers`` is the fraction of that day."""
    first_day = greatest(to_date_column("starts_at"), lit(date_range.first))
    last_day = least(to_date_column("ends_at"), lit(date_range.last))
    start = greatest("starts_at", col("day").cast("timestamp_ntz"))
    end = least("ends_at", date_add("day", 1).cast("timestamp_ntz"))
    return (
        get_approved_offers(warehouse)
        .withColumn(
            "day", explode(when(first_day <= last_day, sequence(first_day, last_day)))
        )
        .filter(start < end)
        .select(
            "sku",
            "day",
            "campaign_id",
            (col("promo_price_minor") / 100).alias("offer_price"),
            (elapsed_time("second", start, end) / _SECONDS_PER_DAY).alias("covers"),
        )
    )


def sku_days(warehouse: Warehouse, as_of: date, date_range: DayRange) -> DataFrame:
    """Return sales totals and the lowest offer price for each SKU and day with a sale or offer."""
    return (
        _get_normalized_sales(warehouse, as_of, date_range)
        .unionByName(
            _explode_offer_days(warehouse, date_range), allowMissingColumns=True
        )
        .groupBy("sku", "day")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("unit_price", "net_item", "nmv", "items")
            ],
            count("unit_price").alias("priced_lines"),
            F.min("offer_price").alias("offer_price"),
            F.max("covers").alias("covers"),
            F.min("campaign_id").alias("campaign_id"),
        )
    )


def summarize_sku_history(sku_days: DataFrame, date_range: DayRange) -> DataFrame:
    """Compute each SKU's baseline price, item value and daily volume, and its campaign uplift.

    ``extra`` is the volume above baseline on campaign days. ``exposure`` is the baseline volume of
    those days multiplied by their discount. SKUs sold only in campaigns fall back to those sales.
    """
    is_baseline_day = col("covers").isNull()

    def baseline_sum(name: str) -> Column:
        return F.sum(when(is_baseline_day, col(name)))

    def baseline_ratio(numerator: str, denominator: str) -> Column:
        ratio = try_divide(baseline_sum(numerator), baseline_sum(denominator))
        return coalesce(ratio, try_divide(F.sum(numerator), F.sum(denominator)))

    price = baseline_ratio("unit_price", "priced_lines").cast(CENTS_TYPE)
    baseline_items = safe_divide(
        baseline_sum("items"), len(date_range) - count("covers")
    )
    discount_weighted_days = (
        F.sum("covers") - F.sum(col("covers") * col("offer_price")) / price
    )
    return sku_days.groupBy("sku").agg(
        price.alias("regular_price"),
        baseline_ratio("nmv", "net_item").alias("item_value"),
        baseline_items.alias("plain_items"),
        coalesce(baseline_items, F.sum("items") / len(date_range)).alias("daily_items"),
        (
            total(when(~is_baseline_day, col("items")))
            - baseline_items * count("covers")
        ).alias("extra"),
        (baseline_items * discount_weighted_days).alias("exposure"),
    )


def _build_sku_features(
    warehouse: Warehouse, as_of: date, date_range: DayRange
) -> DataFrame:
    """Join each SKU's history with its stock, category and category-level ``response``."""
    products = (
        warehouse.table("sku_dim")
        .groupBy("sku")
        .agg(
            F.min("cat1").alias("cat1"),
            F.min(when(is_sellable(), col("stock_available"))).alias("stock_available"),
        )
        .withColumn("cat1", clean_name("cat1"))
    )
    histories = summarize_sku_history(
        sku_days(warehouse, as_of, date_range), date_range
    )
    skus = stage(products.join(histories, "sku", "left"))
    exposed_skus = skus.filter(col("exposure") > EPSILON)
    incremental_items = F.sum("extra")
    exposure = F.sum("exposure")
    global_response = exposed_skus.agg(or_zero(incremental_items / exposure)).first()[0]
    smoothed = (incremental_items + global_response * PRIOR_EXPOSURE) / (
        exposure + PRIOR_EXPOSURE
    )
    responses = exposed_skus.groupBy("cat1").agg(smoothed.alias("response"))
    return join_lookup(skus, responses, ["cat1"], "left").fillna(
        global_response, "response"
    )


def _get_days_remaining(warehouse: Warehouse, as_of: date, rule: DealRule) -> int:
    """Return the most common days remaining among current campaign entries, or 7 if none remain."""
    entries = warehouse.table("campaign_sku_dim").filter(
        is_approved_for(rule.master_campaign_id)
    )
    seconds = elapsed_time("second", moment(as_of), col("ends_at"))
    grouped = entries.filter(seconds > 0).groupBy(
        ceil(seconds / _SECONDS_PER_DAY).alias("days")
    )
    mode_row = grouped.count().orderBy(desc("count"), "days").first()
    return mode_row.days if mode_row else 7


def optimal_discount(
    response: Column, demand: Column, stock: Column, max_discount: float
) -> Column:
    """Return the discount ``d`` maximizing ``(1 - d) * min(stock, demand * (1 + response * d))``.

    The optimum is the vertex of the parabola, unless a smaller discount already sells all stock.
    """
    vertex = try_divide(response - 1, 2 * response)
    sellout_discount = try_divide(stock - demand, demand * response)
    discount = least(vertex, sellout_discount, lit(max_discount))
    return when((response > 1) & (demand > 0) & (discount > 0), discount).otherwise(0.0)


def campaign_price_recommendation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
    reports_dir: str | None = None,
    top_percent: int = 10,
    campaign_days: int | None = None,
    history_days: int = 120,
    max_discount: float = 0.6,
) -> DataFrame:
    """Recommend the campaign price that maximizes each top candidate's net sales given its stock.

    The regular price is recommended if a discount would not increase net sales or the stock would
    sell out anyway. ``expected_nmv`` and ``regular_nmv`` are forecasts at the recommended and
    regular price over ``campaign_days``, which defaults to the days left in the current campaign.
    The price is null for SKUs with no plausible price on any order line.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    horizon_days, sku_features, deals = run_concurrently(
        spark,
        lambda: campaign_days or _get_days_remaining(warehouse, as_of, rule),
        lambda: _build_sku_features(
            warehouse, as_of, DayRange.before(as_of, history_days)
        ),
        lambda: score_deals(spark, data_dir, as_of, rule, reports_dir),
    )
    ranked = mark_top_skus(deals.per_sku(), top_percent)
    top_skus = ranked.filter("is_top").select(
        col("sku").alias("ranked_as"), "deal_rank"
    )

    response = col("response")
    stock = col("stock_available")
    discount = col("discount")
    demand = greatest(col("daily_items") * horizon_days, lit(0.0))
    expected_items = least(stock, demand * (1 + response * discount))
    return (
        sku_features.filter(stock.isNotNull())
        .withColumn("ranked_as", clean_text("sku"))
        .join(top_skus, "ranked_as")
        .withColumn("discount", optimal_discount(response, demand, stock, max_discount))
        .select(
            "sku",
            "cat1",
            "deal_rank",
            "stock_available",
            "regular_price",
            "response",
            "discount",
            (col("regular_price") * (1 - discount))
            .cast(CENTS_TYPE)
            .alias("recommended_price"),
            expected_items.alias("expected_items"),
            (expected_items * or_zero("item_value") * (1 - discount)).alias(
                "expected_nmv"
            ),
            (least(stock, demand) * or_zero("item_value")).alias("regular_nmv"),
        )
    )
