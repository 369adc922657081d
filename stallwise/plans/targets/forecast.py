"""A two-week forecast of daily category sales, backtested on the most recent two weeks.

The model is multiplicative: category level times marketplace trend times weekly seasonality.
Trend and seasonality are estimated from daily totals across all categories, which are the least
noisy, using medians for robustness to promotional spikes. The level is the category's mean share
of recent daily marketplace sales, winsorized at an upper quantile. Unlike a median, this stays
above zero for a category that has sales on fewer than half of the days.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    date_diff,
    greatest,
    lit,
    percentile,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import DayRange, days_before
from stallwise.functions.measures import or_zero, safe_divide
from stallwise.operators.grids import fill_with_zeros
from stallwise.plans.targets.sales import (
    sum_line_measures,
    sales_day,
    target_sales,
    target_window,
)
from stallwise.settings import TargetRule
from stallwise.sources.scratch import stage
from stallwise.sources.warehouse import Warehouse

BASELINE_DAYS = 28
LEVEL_DAYS = 42

# A category's daily share is capped at this quantile, computed over the days it had sales.
GOOD_DAY_QUANTILE = 0.9


def forecast_daily_series(history: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast a daily series as a linear trend times weekly seasonality, both median-based."""
    weeks = history[len(history) % 7 :].reshape(-1, 7)
    week_means = weeks.mean(axis=1, keepdims=True)
    has_sales = week_means[:, 0] > 0
    if not has_sales.any():
        return np.zeros(horizon_days)
    seasonality = np.median(weeks[has_sales] / week_means[has_sales], axis=0)
    if (seasonality <= 0).any():
        seasonality = np.ones(7)

    # Theil-Sen estimator: the median of the slopes between all pairs of days.
    deseasonalized = (weeks / seasonality).ravel()
    earlier, later = np.triu_indices(len(deseasonalized), k=1)
    slope = np.median(
        (deseasonalized[later] - deseasonalized[earlier]) / (later - earlier)
    )
    intercept = np.median(deseasonalized - slope * np.arange(len(deseasonalized)))
    future_steps = len(deseasonalized) + np.arange(horizon_days)
    return (
        np.maximum(intercept + slope * future_steps, 0) * seasonality[future_steps % 7]
    )


def category_gmv_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
    horizon_days: int = 14,
) -> DataFrame:
    """Backtest a daily GMV forecast per category, holding out the window's last ``horizon_days``.

    Each row has the forecast, the actual GMV and a naive baseline, which is the category's mean
    over the last four weeks of the training period.
    """
    as_of = as_of or today()
    period = target_window(as_of, rule)
    train_period = DayRange(period.first, days_before(period.last, horizon_days))
    if len(train_period) < BASELINE_DAYS:
        raise ValueError(
            f"the window must hold {BASELINE_DAYS} days before the forecast starts"
        )
    sales = target_sales(Warehouse(spark, data_dir), as_of, rule)
    category_totals = sales.groupBy("cat1", sales_day()).agg(
        *sum_line_measures("gmv"), count("*").alias("lines")
    )
    daily = stage(
        fill_with_zeros(category_totals, ["cat1"], "sales_day", period.each_day())
    )

    # Daily marketplace GMV: actuals for the training period, followed by the forecast.
    day = col("sales_day")
    totals = dict(
        daily.filter(day <= train_period.last).groupBy(day).agg(F.sum("gmv")).collect()
    )
    history = np.array(
        [totals.get(train_day, 0) for train_day in train_period.days()], dtype=float
    )
    series = np.concatenate([history, forecast_daily_series(history, horizon_days)])
    marketplace_gmv = lit(series)[date_diff(day, lit(period.first))]

    def in_lookback(num_days: int):
        return day.between(
            days_before(train_period.last, num_days - 1), train_period.last
        )

    category_window = Window.partitionBy("cat1")
    day_share = when(in_lookback(LEVEL_DAYS), safe_divide("gmv", marketplace_gmv))
    share_cap = percentile(when(day_share > 0, day_share), GOOD_DAY_QUANTILE).over(
        category_window
    )
    mean_share = avg(
        when(day_share > col("good_day"), col("good_day")).otherwise(day_share)
    )
    baseline_sum = F.sum(when(in_lookback(BASELINE_DAYS), col("gmv")))
    return (
        daily.withColumn("good_day", share_cap)
        .select(
            "cat1",
            "sales_day",
            col("gmv").alias("actual_gmv"),
            (baseline_sum.over(category_window).cast("double") / BASELINE_DAYS).alias(
                "baseline_gmv"
            ),
            greatest(
                or_zero(mean_share.over(category_window)) * marketplace_gmv, lit(0)
            ).alias("forecast_gmv"),
            bool_or((day <= train_period.last) & (col("lines") > 0))
            .over(category_window)
            .alias("is_known"),
        )
        .filter(col("is_known") & (day > train_period.last))
        .drop("is_known")
    )
