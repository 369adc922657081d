"""Streaming page view aggregation over the daily traffic increments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stallwise.clock import is_replay, today
from stallwise.functions.days import DayRange, days_before, format_date_key
from stallwise.functions.measures import safe_divide, total
from stallwise.settings import DealRule
from stallwise.sinks.upserts import Partitioning, UpsertTable, make_sum_merge
from stallwise.sources.scratch import resolve_output_folder
from stallwise.sources.warehouse import Warehouse
from stallwise.streaming.runner import Pace, run_streams


def stream_sku_page_views(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Track each SKU's page views in the current and prior periods for the daily deal ranking.

    The ``live_page_views/views`` table stores totals by ``sku`` and ``ds``. The period filters are
    applied at read time, so a run for a new day processes only new files.
    """
    as_of = as_of or today()
    traffic = Warehouse(spark, data_dir).stream(
        "sku_traffic_daily", pace.files_per_batch
    )
    views = traffic.filter(col("sku").isNotNull())
    folder = resolve_output_folder(spark, output_dir) / "live_page_views"
    keys = ["sku", "ds"]
    partitioning = Partitioning("day", col("ds").try_cast("bigint"))
    table = UpsertTable(
        folder / "views", views.schema, keys, make_sum_merge(*keys), partitioning
    )
    run_streams(folder, pace, views=(views, table.upsert))

    first_day = days_before(as_of, rule.traffic_days)
    prior_days = DayRange.before(first_day, rule.traffic_days + 1)
    recent_views = total(
        when(col("ds") >= format_date_key(first_day), col("page_views"))
    )
    prior_views = total(when(prior_days.holds_stamp(), col("page_views")))
    daily_views = (
        table.read().filter(col("ds") <= format_date_key(as_of))
        if is_replay(as_of)
        else table.read()
    )
    return daily_views.groupBy("sku").agg(
        recent_views.alias("page_views"),
        prior_views.alias("prior_views"),
        safe_divide(recent_views, prior_views).alias("view_factor"),
        F.max("ds").alias("last_ds"),
    )
