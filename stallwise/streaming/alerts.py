"""Streaming deep-discount alerts and two abuse signals: seller alert rates and voucher bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    collect_set,
    current_timestamp,
    flatten,
    inline,
    lit,
    struct,
    timestamp_add,
    transform,
)
from pyspark.sql.types import StructType

from stallwise.functions.days import to_date_column, truncate_to_hour
from stallwise.functions.measures import safe_divide
from stallwise.functions.text import fill_name_columns
from stallwise.operators.spans import merge_spans
from stallwise.plans.alerts.report import ALERT_COLUMNS
from stallwise.plans.alerts.rule import is_alerting
from stallwise.plans.conditions import is_retail
from stallwise.settings import AlertRule
from stallwise.sinks.tables import read_table, overwrite_partitions
from stallwise.sinks.upserts import UpsertTable, partition_by_day, partition_by_hash
from stallwise.sources.scratch import resolve_output_folder, stage_and_measure
from stallwise.sources.warehouse import Warehouse
from stallwise.streaming.runner import Pace, deduplicate_stream, run_streams

_BYTES_PER_TASK = 64 * 2**20


def stream_discount_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rule: AlertRule = AlertRule(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit deep-discount alerts as loads arrive, and return all alert rows so far.

    Each distinct row is appended once, with its raw text, to a table partitioned by order day.
    An order line triggers another alert only if it has changed.
    """
    loads = Warehouse(spark, data_dir).stream("trade_hourly", pace.files_per_batch)
    order_day = to_date_column("order_create_date").alias("order_day")
    alerts = deduplicate_stream(
        loads.filter(is_alerting(rule)).select(order_day, *ALERT_COLUMNS)
    )
    folder = resolve_output_folder(spark, output_dir) / "live_alerts"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Size-based range partitioning writes few files per day but still splits skewed days.
        staged_df, size_bytes = stage_and_measure(batch_df)
        num_partitions = 1 + size_bytes // _BYTES_PER_TASK
        partitioned_df = staged_df.repartitionByRange(
            num_partitions, "order_day", "order_id", "sku"
        )
        output_df = partitioned_df.withColumn("batch", lit(batch_id))
        overwrite_partitions(output_df, folder / "alerts", "order_day", "batch")

    run_streams(folder, pace, alerts=(alerts, write_batch))
    return read_table(folder / "alerts", alerts.schema)


def _compute_alert_rates(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("order_count", "alert_orders")]
    period_totals = counts.groupBy("seller_name", "period_start").agg(*sums)
    return period_totals.withColumn(
        "alert_rate", safe_divide("alert_orders", "order_count")
    )


def _first_seen_order_counts(
    loads: DataFrame, rule: AlertRule, period_hours: int
) -> DataFrame:
    """Emit a count of 1 the first time a seller's order appears, or alerts, in a sliding window.

    The state has one entry per seller and order, listing its order hours and the micro-batches
    they arrived in. The windows are derived from that state after the aggregation.
    """
    observation = struct(
        "batch",
        truncate_to_hour("order_create_date").alias("hour"),
        is_alerting(rule).eqNullSafe(True).alias("alerts"),
    )
    timestamped_df = loads.filter(is_retail()).withColumn("batch", current_timestamp())
    orders = timestamped_df.groupBy(*fill_name_columns("seller_name"), "order_id")

    def expand_to_windows(obs: Column) -> Column:
        starts = [
            timestamp_add("HOUR", lit(-offset), obs.hour)
            for offset in range(period_hours)
        ]
        return array(
            [
                struct(start.alias("period_start"), is_alert.alias("alerts"))
                for start in starts
                for is_alert in (lit(False), obs.alerts)
            ]
        )

    prior_observations = F.filter("sightings", lambda obs: obs.batch < F.col("batch"))
    all_windows, prior_windows = (
        flatten(transform(col, expand_to_windows))
        for col in ("sightings", prior_observations)
    )
    return (
        orders.agg(
            collect_set(observation).alias("sightings"), F.max("batch").alias("batch")
        )
        .select("seller_name", inline(array_except(all_windows, prior_windows)))
        .select(
            "seller_name",
            "period_start",
            (~F.col("alerts")).cast("bigint").alias("order_count"),
            F.col("alerts").cast("bigint").alias("alert_orders"),
        )
    )


def stream_seller_alert_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rule: AlertRule = AlertRule(),
    period_hours: int = 3,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track each seller's share of retail orders with an alert, over windows that slide hourly.

    The ``seller_alert_rates/rates`` table stores every window with an order. Only windows with an
    alert are returned.
    """
    loads = Warehouse(spark, data_dir).stream("trade_hourly", pace.files_per_batch)
    counts = _first_seen_order_counts(loads, rule, period_hours)
    folder = resolve_output_folder(spark, output_dir) / "seller_alert_rates"
    schema = StructType(list(counts.schema)).add("alert_rate", "double")
    keys = ["seller_name", "period_start"]
    table = UpsertTable(
        folder / "rates",
        schema,
        keys,
        _compute_alert_rates,
        partition_by_day("period_start"),
    )
    run_streams(folder, pace, rates=(counts, table.upsert))
    return table.read().filter(F.col("alert_orders") > 0)


def stream_voucher_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rule: AlertRule = AlertRule(),
    gap_minutes: int = 30,
    pace: Pace = Pace(),
) -> DataFrame:
    """Detect leaked voucher codes as bursts of alerting orders at most ``gap_minutes`` apart.

    A late redemption can bridge two stored bursts. Spark's session windows would either drop it
    or re-emit every burst in each micro-batch, so bursts are merged in the table instead.
    """
    loads = Warehouse(spark, data_dir).stream("trade_hourly", pace.files_per_batch)
    alerts = loads.filter(is_alerting(rule))
    redemptions = deduplicate_stream(
        alerts.select("voucher_code", "order_id", "order_create_date")
    ).select(
        "voucher_code",
        F.col("order_create_date").alias("first_used"),
        F.col("order_create_date").alias("last_used"),
        lit(1).cast("bigint").alias("use_count"),
    )

    def merge_bursts(spans: DataFrame) -> DataFrame:
        gap = timedelta(minutes=gap_minutes)
        return merge_spans(
            spans, "voucher_code", "first_used", "last_used", "use_count", gap
        )

    folder = resolve_output_folder(spark, output_dir) / "voucher_bursts"
    buckets = partition_by_hash("voucher_code", 16)
    table = UpsertTable(
        folder / "bursts", redemptions.schema, ["voucher_code"], merge_bursts, buckets
    )
    run_streams(folder, pace, bursts=(redemptions, table.upsert))
    return table.read()
