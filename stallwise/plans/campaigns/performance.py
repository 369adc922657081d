"""Campaign performance: sales uplift of finished campaigns and stock cover for the current one."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_diff,
    inline,
    lit,
    struct,
    timestamp_add,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import DayRange, to_date_column, to_epoch_micros, moment
from stallwise.functions.measures import (
    ITEMS_TYPE,
    MONEY_TYPE,
    to_reporting_currency,
    or_zero,
    safe_divide,
    total,
)
from stallwise.operators.dedupe import deduplicate_lines
from stallwise.operators.periods import PeriodIndex, split_into_cells
from stallwise.plans.conditions import (
    has_valid_period,
    is_approved,
    is_approved_for,
    is_retail_sale,
)
from stallwise.settings import DealRule
from stallwise.sources.warehouse import Warehouse


def _get_finished_periods(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return the overall approved period per campaign and SKU, if it ended by ``as_of``."""
    return (
        warehouse.table("campaign_sku_dim")
        .filter(is_approved() & has_valid_period())
        .groupBy("campaign_id", "sku")
        .agg(F.min("starts_at").alias("starts_at"), F.max("ends_at").alias("ends_at"))
        .filter(col("ends_at") <= moment(as_of))
    )


def _explode_phases(periods: DataFrame) -> DataFrame:
    """Explode each period into a 'during' phase and a preceding 'before' phase of equal length."""
    duration_micros = to_epoch_micros("ends_at") - to_epoch_micros("starts_at")
    start, end = col("starts_at"), col("ends_at")
    bounds = {
        "before": (timestamp_add("MICROSECOND", -duration_micros, start), start),
        "during": (start, end),
    }
    phases = [
        struct(
            lit(phase).alias("phase"), lower.alias("starts_at"), upper.alias("ends_at")
        )
        for phase, (lower, upper) in bounds.items()
    ]
    return periods.select("campaign_id", "sku", inline(array(*phases)))


def campaign_uplift(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compare each finished campaign's SKU sales with the preceding period of equal length.

    An order line is attributed to every campaign whose period contains its order timestamp.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    periods = _get_finished_periods(warehouse, as_of)
    cells = split_into_cells(_explode_phases(periods), "starts_at", "ends_at").drop(
        "starts_at", "ends_at"
    )
    sales = warehouse.latest_snapshot(as_of).filter(is_retail_sale())
    phase_totals = PeriodIndex(cells, "sku").totals(
        deduplicate_lines(
            sales, "sku", "order_create_date", "net_item", "nmv", "exchange_rate"
        ),
        "order_create_date",
        ["campaign_id", "phase"],
        {"items": col("net_item"), "nmv": to_reporting_currency("nmv")},
    )
    agg_exprs = [
        total(when(col("phase") == phase, col(name)), data_type).alias(
            f"{name}_{phase}"
        )
        for name, data_type in {"items": ITEMS_TYPE, "nmv": MONEY_TYPE}.items()
        for phase in ("before", "during")
    ]
    return (
        phase_totals.unionByName(
            periods.select("campaign_id", "sku"), allowMissingColumns=True
        )
        .groupBy("campaign_id")
        .agg(count("sku").alias("sku_count"), *agg_exprs)
        .withColumn("item_lift", safe_divide("items_during", "items_before"))
        .withColumn("nmv_lift", safe_divide("nmv_during", "nmv_before"))
    )


def _get_min_stock(warehouse: Warehouse) -> DataFrame:
    """Return stock per SKU, conservatively taking the minimum across duplicate dimension rows."""
    min_stock = F.min("stock_available").alias("stock_available")
    return warehouse.table("sku_dim").groupBy("sku").agg(min_stock)


def campaign_stock_cover(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
) -> DataFrame:
    """Flag SKUs that will sell out before the current campaign ends at their recent sales rate."""
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    is_active = is_approved_for(rule.master_campaign_id) & (
        col("ends_at") > moment(as_of)
    )
    last_active_at = timestamp_add("MICROSECOND", lit(-1), F.max("ends_at"))
    active_skus = (
        warehouse.table("campaign_sku_dim")
        .filter(is_active)
        .groupBy("sku")
        .agg(last_active_at.alias("last_moment"))
        .select(
            "sku",
            (date_diff(to_date_column("last_moment"), lit(as_of)) + 1).alias(
                "days_left"
            ),
        )
    )
    is_recent = DayRange.before(as_of, rule.sales_days).holds("fulfillment_create_date")
    sales = warehouse.latest_snapshot(as_of).filter(is_retail_sale() & is_recent)
    lines = deduplicate_lines(sales, "sku", "net_item")
    sku_sales = lines.groupBy("sku").agg(F.sum("net_item").alias("items_sold"))

    stock = col("stock_available")
    items_sold = col("items_sold")
    stock_days = stock.cast("decimal(20,0)") * rule.sales_days
    status = (
        when(stock.isNull(), "unknown")
        .when(stock <= 0, "out")
        .when(stock_days < items_sold * col("days_left"), "short")
        .otherwise("ok")
    )
    return (
        active_skus.join(_get_min_stock(warehouse), "sku", "left")
        .join(sku_sales, "sku", "left")
        .withColumn("items_sold", or_zero(items_sold).cast(ITEMS_TYPE))
        .withColumn(
            "cover_days", when(items_sold > 0, safe_divide(stock_days, items_sold))
        )
        .withColumn("stock_status", status)
    )
