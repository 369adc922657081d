"""Streaming sales jobs: latest order line state, hourly totals, and campaign sell-through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    timestamp_add,
)
from pyspark.sql.types import StructType

from stallwise.functions.days import to_date_column, truncate_to_hour
from stallwise.functions.measures import ITEMS_TYPE, MONEY_TYPE, to_reporting_currency
from stallwise.functions.text import fill_name_columns
from stallwise.operators.dedupe import latest_lines
from stallwise.operators.periods import CELL_COLUMNS, PeriodIndex, split_into_cells
from stallwise.plans.conditions import has_valid_period, is_approved_for, is_retail
from stallwise.settings import DealRule
from stallwise.sinks.tables import replace_table
from stallwise.sinks.upserts import (
    UpsertTable,
    partition_by_day,
    partition_by_hash,
    partition_by_id_range,
    make_sum_merge,
)
from stallwise.sources.scratch import resolve_output_folder, stage
from stallwise.sources.warehouse import Warehouse
from stallwise.streaming.runner import Pace, deduplicate_stream, run_streams

# Number of consecutive IDs in each partition of an order line table.
IDS_PER_PARTITION = 2**24

_LINE_STATE_COLUMNS = (
    "order_id",
    "sku",
    "fulfillment_create_date",
    "paid_price",
    "nmv",
    "net_item",
    "is_fulfilled",
)

_SOLD_LINE_COLUMNS = (
    "line_id",
    "loaded_at",
    "sku",
    "order_create_date",
    "b2b",
    "net_item",
    "nmv",
    "exchange_rate",
)


def _merge_latest_states(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("line_id").agg(
        max_by(struct(*_LINE_STATE_COLUMNS), "last_loaded_at").alias("state"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    return merged.select("line_id", "state.*", "first_loaded_at", "last_loaded_at")


def stream_order_line_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest state of each order line and return the resulting table.

    Versions are ordered by load time, so a late-arriving older row never overwrites a newer one.
    """
    loads = Warehouse(spark, data_dir).stream("trade_hourly", pace.files_per_batch)
    load_times = [
        col("loaded_at").alias(f"{prefix}_loaded_at") for prefix in ("first", "last")
    ]
    states = loads.select("line_id", *_LINE_STATE_COLUMNS, *load_times)
    folder = resolve_output_folder(spark, output_dir) / "live_order_lines"
    id_ranges = partition_by_id_range("line_id", IDS_PER_PARTITION)
    table = UpsertTable(
        folder / "lines", states.schema, ["line_id"], _merge_latest_states, id_ranges
    )
    run_streams(folder, pace, lines=(states, table.upsert))
    return table.read()


def stream_hourly_category_gmv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_delay_hours: int = 48,
    pace: Pace = Pace(),
) -> DataFrame:
    """Aggregate retail GMV by order hour and top-level category, deduplicating reloaded lines.

    Rows loaded more than ``max_delay_hours`` after order creation are excluded from the totals
    and written to ``hourly_gmv/late_rows``.
    """
    loads = Warehouse(spark, data_dir).stream("trade_hourly", pace.files_per_batch)
    deadline = timestamp_add("HOUR", lit(max_delay_hours), "order_create_date")
    is_late = col("loaded_at") > deadline
    retail = loads.filter(is_retail())
    lines = retail.filter(~is_late).select(
        "line_id", "order_create_date", "cat1", "gmv", "exchange_rate"
    )
    sales = deduplicate_stream(lines).select(
        truncate_to_hour("order_create_date").alias("hour_start"),
        *fill_name_columns("cat1"),
        lit(1).cast("bigint").alias("line_count"),
        to_reporting_currency("gmv").cast(MONEY_TYPE).alias("gmv"),
    )
    folder = resolve_output_folder(spark, output_dir) / "hourly_gmv"
    keys = ["hour_start", "cat1"]
    table = UpsertTable(
        folder / "totals",
        sales.schema,
        keys,
        make_sum_merge(*keys),
        partition_by_day("hour_start"),
    )

    def write_late_rows(batch_df: DataFrame, batch_id: int) -> None:
        replace_table(batch_df, folder / "late_rows" / f"batch={batch_id}")

    run_streams(
        folder,
        pace,
        totals=(sales, table.upsert),
        late_rows=(retail.filter(is_late), write_late_rows),
    )
    return table.read()


def _campaign_index(entries: DataFrame, master_campaign_id: int) -> PeriodIndex:
    """Index the active periods per campaign and SKU, trimming overlaps to avoid double counting.

    Periods are partitioned by start date so that no single task processes all periods of a SKU.
    """
    periods = (
        entries.filter(is_approved_for(master_campaign_id) & has_valid_period())
        .groupBy(
            "campaign_id", "sku", to_date_column("starts_at").alias("day"), "starts_at"
        )
        .agg(F.max("ends_at").alias("ends_at"))
    )

    def get_max_preceding_end(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy("campaign_id", "sku", *partition_cols).orderBy(
            order_col
        )
        return F.max("ends_at").over(window.rowsBetween(Window.unboundedPreceding, -1))

    day_keys = ["campaign_id", "sku", "day"]
    daily_ends = periods.groupBy(day_keys).agg(F.max("ends_at").alias("ends_at"))
    prior_ends = daily_ends.select(
        *day_keys, get_max_preceding_end("day").alias("carried_end")
    )
    start = greatest(
        "starts_at", "carried_end", get_max_preceding_end("starts_at", "day")
    )
    disjoint_periods = periods.join(prior_ends, day_keys).withColumn("starts_at", start)
    cells = split_into_cells(disjoint_periods, "starts_at", "ends_at")
    return PeriodIndex(cells.select("campaign_id", "sku", *CELL_COLUMNS), "sku")


def _signed_changes(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return new or updated lines with ``sign`` 1, and the versions they supersede with -1.

    Both inputs must be unique on ``line_id``.
    """

    def pack_with_sign(df: DataFrame, sign: int, alias: str) -> DataFrame:
        version = struct(*df.columns, lit(sign).alias("sign"))
        return df.select("line_id", version.alias(alias))

    return (
        pack_with_sign(incoming_df, 1, "new")
        .join(pack_with_sign(existing_df, -1, "old"), "line_id", "left")
        .filter(col("old").isNull() | (col("new.loaded_at") > col("old.loaded_at")))
        .select(inline(array("new", "old")))
        .filter(col("sign").isNotNull())
    )


def _merge_campaign_totals(rows: DataFrame) -> DataFrame:
    """Sum by campaign and SKU, dropping pairs whose totals are all zero after retractions."""
    sums = make_sum_merge("campaign_id", "sku")(rows)
    return sums.filter(greatest(*[col(name) != 0 for name in sums.columns[2:]]))


def stream_campaign_sell_through(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rule: DealRule = DealRule(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Track retail sales, net of returns, for each SKU in the current campaign.

    When a newer version of a line arrives, its amounts are added to the totals and the stored
    version's are retracted. Campaign entries must not change for the lifetime of the output.
    """
    warehouse = Warehouse(spark, data_dir)
    index = _campaign_index(
        warehouse.table("campaign_sku_dim"), rule.master_campaign_id
    )
    loads = warehouse.stream("trade_hourly", pace.files_per_batch).select(
        *_SOLD_LINE_COLUMNS
    )
    keys = ["campaign_id", "sku"]
    schema = f"campaign_id bigint, sku string, line_count bigint, net_items {ITEMS_TYPE}, nmv {MONEY_TYPE}"
    folder = resolve_output_folder(spark, output_dir) / "campaign_sell_through"
    buckets = partition_by_hash("sku", 16)
    id_ranges = partition_by_id_range("line_id", IDS_PER_PARTITION)
    totals = UpsertTable(
        folder / "totals",
        StructType.fromDDL(schema),
        keys,
        _merge_campaign_totals,
        buckets,
    )
    lines = UpsertTable(
        folder / "lines", loads.schema, ["line_id"], latest_lines, id_ranges
    )
    sign = col("sign")
    amounts = {
        "line_count": sign,
        "net_items": sign * col("net_item"),
        "nmv": sign * to_reporting_currency("nmv"),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = stage(latest_lines(batch_df))
        changes = _signed_changes(incoming_df, lines.rows_for(incoming_df))
        deltas = index.totals(
            changes.filter(is_retail()), "order_create_date", keys, amounts
        )
        # Upsert the totals first, so that retrying them still diffs against the old lines.
        totals.upsert(deltas, batch_id)
        lines.upsert(incoming_df, batch_id)

    run_streams(folder, pace, totals=(loads, write_batch))
    return totals.read()
