"""Category sales trends: daily, month over month and between snapshots."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lag,
    lit,
    map_from_arrays,
    rank,
    row_number,
    trunc,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import DayRange, days_before, shift_month, format_date_key
from stallwise.functions.measures import (
    CENTS_TYPE,
    MONEY_TYPE,
    from_minor_units,
    to_scaled_integer,
    safe_divide,
    divide_half_up,
    total,
)
from stallwise.functions.text import fill_name_columns
from stallwise.operators.grids import fill_with_zeros
from stallwise.plans.targets.sales import (
    MEASURE_TYPES,
    CATEGORY_LEVELS,
    sum_line_measures,
    sales_day,
    filter_sales,
    sales_month,
    target_sales,
    target_window,
)
from stallwise.settings import TargetRule
from stallwise.sources.warehouse import Warehouse

_CATEGORY_KEYS = ("cat1", "cat2")


def _total_where(condition: Column, measure: str) -> Column:
    return total(when(condition, col(measure)), MEASURE_TYPES[measure])


def category_daily_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Return each category's daily GMV with rolling 7-day and month-to-date totals.

    ``week_factor`` is the week-over-week ratio, null until both weeks are fully inside the window.
    """
    as_of = as_of or today()
    sales = target_sales(Warehouse(spark, data_dir), as_of, rule)
    daily_gmv = sales.groupBy(*fill_name_columns(*_CATEGORY_KEYS), sales_day()).agg(
        *sum_line_measures("gmv")
    )
    zero_filled = fill_with_zeros(
        daily_gmv, _CATEGORY_KEYS, "sales_day", target_window(as_of, rule).each_day()
    )

    daily_window = Window.partitionBy(*_CATEGORY_KEYS).orderBy("sales_day")
    mtd_window = Window.partitionBy(
        *_CATEGORY_KEYS, trunc("sales_day", "month")
    ).orderBy("sales_day")
    week_factor = safe_divide("gmv_7d", lag("gmv_7d", 7).over(daily_window))
    return zero_filled.withColumns(
        {
            "gmv_7d": F.sum("gmv").over(daily_window.rowsBetween(-6, 0)),
            "gmv_mtd": F.sum("gmv").over(mtd_window),
        }
    ).withColumn(
        "week_factor", when(row_number().over(daily_window) >= 14, week_factor)
    )


def category_month_growth(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Compute each category's month-over-month growth and rank within its top-level category.

    Growth uses GMV per day so that the window's partial first and last months are comparable.
    """
    as_of = as_of or today()
    date_range = target_window(as_of, rule)
    day_counts = Counter(shift_month(day, 0) for day in date_range.days())
    day_count_map = map_from_arrays(
        lit(list(day_counts)), lit(list(day_counts.values()))
    )
    sales = target_sales(Warehouse(spark, data_dir), as_of, rule)
    monthly_gmv = sales.groupBy(*fill_name_columns(*_CATEGORY_KEYS), sales_month()).agg(
        *sum_line_measures("gmv")
    )

    monthly_window = Window.partitionBy(*_CATEGORY_KEYS).orderBy("month_start")
    rank_window = Window.partitionBy("cat1", "month_start").orderBy(desc("gmv"))
    return (
        fill_with_zeros(
            monthly_gmv, _CATEGORY_KEYS, "month_start", date_range.each_month()
        )
        .select(
            *_CATEGORY_KEYS,
            "month_start",
            day_count_map[col("month_start")].alias("day_count"),
            "gmv",
        )
        .withColumn("gmv_per_day", safe_divide("gmv", "day_count"))
        .withColumn(
            "growth_factor",
            safe_divide("gmv_per_day", lag("gmv_per_day").over(monthly_window)),
        )
        .withColumn("gmv_rank", rank().over(rank_window).cast("bigint"))
    )


def category_nmv_bridge(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Decompose each category's NMV change between the last two full months into two effects.

    ``volume_effect`` is the change in items multiplied by the earlier month's value per item,
    rounded to cents. ``value_effect`` is the residual, so the two sum exactly to the NMV change.
    """
    as_of = as_of or today()
    old_month = shift_month(as_of, -2)
    new_month = shift_month(as_of, -1)
    date_range = DayRange(old_month, DayRange.month(new_month).last)
    sales = filter_sales(
        Warehouse(spark, data_dir).latest_snapshot(as_of), date_range, rule
    )
    is_old_month = col("month_start") == old_month
    path_totals = (
        sales.groupBy(*fill_name_columns(*CATEGORY_LEVELS), sales_month())
        .agg(*sum_line_measures("net_items", "nmv"))
        .groupBy(*CATEGORY_LEVELS)
        .agg(
            _total_where(is_old_month, "net_items").alias("items_old"),
            _total_where(~is_old_month, "net_items").alias("items_new"),
            _total_where(is_old_month, "nmv").alias("nmv_old"),
            _total_where(~is_old_month, "nmv").alias("nmv_new"),
        )
    )

    # Fixed-point arithmetic: scale 6 times scale 2, divided by scale 6, gives scale 2 (cents).
    scaled_items_delta = to_scaled_integer(col("items_new") - col("items_old"), 2)
    volume_cents = divide_half_up(
        to_scaled_integer("nmv_old", 6) * scaled_items_delta,
        to_scaled_integer("items_old", 6),
    )
    nmv_delta = col("nmv_new") - col("nmv_old")
    volume_effect = when(
        col("items_old") > 0, from_minor_units(volume_cents)
    ).otherwise(nmv_delta.cast(CENTS_TYPE))
    return path_totals.withColumn("volume_effect", volume_effect).withColumn(
        "value_effect", (nmv_delta - col("volume_effect")).cast(MONEY_TYPE)
    )


def category_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
    days_back: int = 2,
) -> DataFrame:
    """Show how late-arriving lines, returns and corrections changed reported monthly totals.

    Compares the latest snapshot with the one ``days_back`` days earlier, over the part of the
    target window that both cover. Only categories and months that changed are returned.
    """
    as_of = as_of or today()
    new_day = days_before(as_of, 1)
    old_day = days_before(as_of, 1 + days_back)
    snapshots = Warehouse(spark, data_dir).snapshots(old_day, new_day)
    sales = filter_sales(
        snapshots, DayRange(target_window(as_of, rule).first, old_day), rule
    )
    snapshot_totals = sales.groupBy(
        *fill_name_columns(*_CATEGORY_KEYS), sales_month(), "ds"
    ).agg(*sum_line_measures())

    is_old_snapshot = col("ds") == format_date_key(old_day)
    old_totals = {
        measure: _total_where(is_old_snapshot, measure) for measure in MEASURE_TYPES
    }
    deltas = {
        measure: _total_where(~is_old_snapshot, measure) - old_totals[measure]
        for measure in MEASURE_TYPES
    }
    changes = snapshot_totals.groupBy(*_CATEGORY_KEYS, "month_start").agg(
        old_totals["gmv"].alias("gmv_old"),
        deltas["gmv"].alias("gmv_delta"),
        old_totals["nmv"].alias("nmv_old"),
        deltas["nmv"].alias("nmv_delta"),
        deltas["orders"].alias("orders_delta"),
        deltas["net_items"].alias("net_items_delta"),
    )
    return changes.filter(
        greatest(*[col(f"{measure}_delta") != 0 for measure in deltas])
    )
