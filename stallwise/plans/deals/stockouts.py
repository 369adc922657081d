"""Stockout periods, which the deal ranking cannot distinguish from periods without demand.

Before the union, stock levels are reduced to status changes (stockouts and restocks) and sales are
aggregated per SKU and day. Each SKU's window partition therefore has at most two rows per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    asc_nulls_last,
    col,
    collect_set,
    count_if,
    date_add,
    date_diff,
    explode,
    get,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import DayRange, to_date_column, format_date_key
from stallwise.functions.measures import to_reporting_currency, or_zero, safe_divide
from stallwise.operators.dedupe import deduplicate_lines, first_row_per_key
from stallwise.plans.conditions import is_retail_sale
from stallwise.settings import DealRule
from stallwise.sources.warehouse import Warehouse


def _stock_status_changes(stock_levels: DataFrame) -> DataFrame:
    """Return each SKU's first stock status and every subsequent stockout or restock.

    With partial aggregation, each task shuffles one row per SKU. The collected sets hold each
    ``ds`` once, even if the input has duplicate rows.
    """

    def is_stocked(ds: Column) -> Column:
        return ~array_contains("out_on", ds)

    def is_status_change(ds: Column, index: Column) -> Column:
        return (index == 0) | (is_stocked(ds) != is_stocked(get("read_on", index - 1)))

    return (
        stock_levels.groupBy("sku")
        .agg(
            sort_array(collect_set("ds")).alias("read_on"),
            collect_set(when(~col("is_stocked"), col("ds"))).alias("out_on"),
        )
        .withColumn("ds", explode(F.filter("read_on", is_status_change)))
        .select("sku", "ds", is_stocked(col("ds")).alias("is_stocked"))
    )


def _daily_stock_status(warehouse: Warehouse, period: DayRange) -> DataFrame:
    """Return ``is_stocked`` for each SKU and ``day_no`` on which a stock level takes effect.

    A level takes effect on the first day whose date key is at or after its ``ds``. Levels from
    before the period therefore map to day 0, where the latest is kept. After day 0, only status
    changes are needed.
    """
    date_keys = [format_date_key(day) for day in period.days()]
    ds, calendar = col("ds"), lit(date_keys)
    day_no = (
        when(ds <= date_keys[0], 0)
        .when(ds.isin(date_keys), array_position(calendar, ds) - 1)
        .otherwise(size(F.filter(calendar, lambda date_key: date_key < ds)))
    )
    stock_levels = (
        warehouse.table("sku_stock_daily")
        .filter(isnotnull("opening_stock") & (ds <= date_keys[-1]))
        .select("sku", "ds", (col("opening_stock") > 0).alias("is_stocked"))
    )
    # Deduplicate older levels separately so the collected sets don't grow with the table's history.
    initial_status = first_row_per_key(
        stock_levels.filter(ds <= date_keys[0]), ["sku"], [ds.desc()]
    )
    return (
        initial_status.unionByName(
            _stock_status_changes(stock_levels.filter(ds > date_keys[0]))
        )
        .groupBy("sku", day_no.cast("int").alias("day_no"))
        .agg(max_by("is_stocked", "ds").alias("is_stocked"))
    )


def _daily_sales(warehouse: Warehouse, as_of: date, period: DayRange) -> DataFrame:
    in_period = is_retail_sale() & period.holds("order_create_date")
    lines = deduplicate_lines(
        warehouse.latest_snapshot(as_of).filter(in_period),
        "sku",
        date_diff(to_date_column("order_create_date"), lit(period.first)).alias(
            "day_no"
        ),
        "net_item",
        to_reporting_currency("nmv").alias("nmv"),
    )
    aggregates = [F.sum("net_item").alias("items"), F.sum("nmv").alias("nmv")]
    return lines.groupBy("sku", "day_no").agg(*aggregates)


def stockout_lost_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
) -> DataFrame:
    """List each SKU's stockouts during the ranking period, with estimated lost sales.

    Missing stock levels are forward-filled. Lost sales are the SKU's average sales per in-stock
    day times the stockout duration, or null if the SKU had no in-stock days.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    period = DayRange.before(as_of, rule.sales_days)
    # Stock status is partitioned by SKU. Co-partition the sales so the union needs no shuffle.
    events = _daily_stock_status(warehouse, period).unionByName(
        _daily_sales(warehouse, as_of, period).repartition("sku"),
        allowMissingColumns=True,
    )
    sku_window = Window.partitionBy("sku")
    # Sort each day's stock status before its sales.
    event_window = sku_window.orderBy("day_no", asc_nulls_last("is_stocked"))
    intervals = events.withColumns(
        {
            "has_stock": last("is_stocked", ignorenulls=True).over(event_window),
            "days": lead("day_no", default=len(period)).over(event_window)
            - col("day_no"),
            "spell": count_if("is_stocked").over(event_window),
        }
    )
    in_stock_totals = {
        f"stocked_{name}": or_zero(
            F.sum(when(col("has_stock"), col(name))).over(sku_window)
        )
        for name in ("days", "items", "nmv")
    }
    first_day = date_add(lit(period.first), "day_no")
    lost_sales = [
        (safe_divide(f"stocked_{name}", "stocked_days") * col("out_days")).alias(
            f"lost_{name}"
        )
        for name in ("items", "nmv")
    ]
    return (
        intervals.withColumns(in_stock_totals)
        .filter(~col("has_stock"))
        .groupBy("sku", "spell", *in_stock_totals)
        .agg(
            F.min("day_no").alias("day_no"), F.sum("days").cast("int").alias("out_days")
        )
        .select(
            "sku",
            first_day.alias("first_day"),
            date_add(first_day, col("out_days") - 1).alias("last_day"),
            "out_days",
            col("stocked_days").cast("int"),
            *lost_sales,
        )
    )
