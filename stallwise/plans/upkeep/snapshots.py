"""Daily order line snapshots: publishing, incremental merges and change data capture."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    any_value,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from stallwise.clock import is_replay, today
from stallwise.functions.days import (
    days_before,
    to_epoch_micros,
    moment,
    format_date_key,
)
from stallwise.functions.measures import MONEY_TYPE, sum_in_reporting_currency, or_zero
from stallwise.functions.text import concat_matching_names
from stallwise.operators.dedupe import latest_lines, deduplicate_lines_for_join
from stallwise.operators.joins import join_lookup
from stallwise.settings import SNAPSHOT_HOUR
from stallwise.sinks.tables import read_table, overwrite_partitions, replace_table
from stallwise.sources.schemas import ORDER_LINE_COLUMNS
from stallwise.sources.scratch import resolve_output_folder
from stallwise.sources.warehouse import Warehouse

SNAPSHOT_TABLE = "trade_snapshots"

_VALUE_COLUMNS = [name for name in ORDER_LINE_COLUMNS if name != "line_id"]


def join_line_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two sets of order lines on line_id, aliased as ``old`` and ``new``.

    Each input must be unique on line_id. ``in_old`` and ``in_new`` flag which sides have the line.
    """
    old, new = (df.withColumn("is_present", lit(True)) for df in (old, new))
    joined = old.alias("old").join(new.alias("new"), "line_id", "full")
    flags = {
        f"in_{side}": col(f"{side}.is_present").isNotNull() for side in ("old", "new")
    }
    return joined.withColumns(flags)


def differs(column: str) -> Column:
    return expr(f"old.{column} IS DISTINCT FROM new.{column}")


def nmv_change() -> Column:
    """Return new minus old NMV in the reporting currency, treating a missing side as 0."""
    old, new = (
        col(f"{side}.nmv") * col(f"{side}.exchange_rate") for side in ("old", "new")
    )
    return (or_zero(new) - or_zero(old)).cast(MONEY_TYPE)


def _latest_value(column: str) -> Column:
    return expr(f"if(in_new, new.{column}, old.{column}) AS {column}")


def _control_totals(snapshots: DataFrame) -> DataFrame:
    # Aggregate separately: a single aggregation would shuffle all the sums with every distinct ID.
    by_ds = snapshots.groupBy("ds")
    line_counts = by_ds.agg(
        count("*").alias("row_count"), count_distinct("line_id").alias("line_count")
    )
    order_counts = by_ds.agg(count_distinct("order_id").alias("order_count"))
    sums = by_ds.agg(
        count_if(col("voucher_code").isNull()).alias("null_voucher_rows"),
        sum_in_reporting_currency("gmv").alias("gmv"),
        sum_in_reporting_currency("nmv").alias("nmv"),
    )
    return line_counts.join(order_counts, "ds").join(sums, "ds")


def trade_snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    republish_newest: bool = True,
) -> DataFrame:
    """Write the snapshots to a table partitioned by ds, and return its control totals per ds.

    Publishing a snapshot overwrites only its own partition. With ``republish_newest``, the latest
    snapshot is published twice, so the totals also verify that reruns are idempotent.
    """
    snapshots = Warehouse(spark, data_dir).table("trade_daily")
    table_folder = resolve_output_folder(spark, output_dir) / SNAPSHOT_TABLE
    overwrite_partitions(snapshots, table_folder, "ds")
    if republish_newest:
        latest = snapshots.select("ds").distinct().orderBy(desc("ds")).first()
        if latest:
            overwrite_partitions(
                snapshots.filter(col("ds") == latest.ds), table_folder, "ds"
            )
    return _control_totals(read_table(table_folder, snapshots.schema))


def trade_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Build the day's snapshot by upserting its hourly loads into the previous day's snapshot.

    A line's latest load replaces its entire row or inserts it; nothing is deleted. All order line
    columns are written to the day's partition, and the main ones are returned. Replaying a past
    day uses that snapshot's cutoff: lines ordered by the end of the day, as of the next morning.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    loads = warehouse.table("trade_hourly").filter(col("loaded_at") >= moment(as_of))
    if is_replay(as_of):
        next_day = as_of + timedelta(days=1)
        loaded_by_cutoff = col("loaded_at") <= moment(next_day, SNAPSHOT_HOUR)
        loads = loads.filter(
            loaded_by_cutoff & (col("order_create_date") < moment(next_day))
        )
    lines = join_line_versions(
        deduplicate_lines_for_join(warehouse.latest_snapshot(as_of)),
        latest_lines(loads),
    )
    action = (
        when(~col("in_new"), "keep").when(col("in_old"), "update").otherwise("insert")
    )
    merged = lines.select(
        "line_id", *map(_latest_value, _VALUE_COLUMNS), action.alias("merge_action")
    )
    partition = (
        resolve_output_folder(spark, output_dir)
        / SNAPSHOT_TABLE
        / f"ds={format_date_key(as_of)}"
    )
    return replace_table(merged, partition).select(
        "line_id",
        "order_id",
        "sku",
        "order_create_date",
        "fulfillment_create_date",
        "paid_price",
        "nmv",
        "net_item",
        "is_fulfilled",
        "merge_action",
        lit(format_date_key(as_of)).alias("ds"),
    )


def changed_line_ids(snapshots: DataFrame, is_new: Column) -> DataFrame:
    """Return the IDs of lines that differ between two snapshots, shuffling hashes, not full rows.

    Rows are hashed as JSON, whose field names distinguish nulls, empty strings and values shifted
    between columns. Timestamps are converted to epoch microseconds, as JSON would truncate them.
    """
    values = [
        to_epoch_micros(n).alias(n) if n.endswith("_date") else n
        for n in _VALUE_COLUMNS
    ]
    row_hash = unhex(sha2(to_json(struct(*values)), 256)).alias("digest")
    in_both = (bool_or(is_new) & bool_or(~is_new)).alias("in_both")
    versions = snapshots.groupBy("line_id", row_hash).agg(in_both)
    return versions.filter(~col("in_both")).select("line_id").distinct()


def _diff_snapshots(snapshots: DataFrame, is_new: Column) -> DataFrame:
    """Return the lines that differ between two snapshots, in :func:`join_line_versions` format.

    Full rows are fetched and paired by line_id only for the few lines whose hashes differ.
    """
    changed = join_lookup(
        snapshots, changed_line_ids(snapshots, is_new), ["line_id"], "left_semi"
    )
    flagged = changed.withColumns(
        {"in_old": ~is_new, "in_new": is_new, "line": struct(*_VALUE_COLUMNS)}
    )
    agg_exprs = []
    for side in ("old", "new"):
        version = any_value(when(col(f"in_{side}"), col("line")), ignoreNulls=True)
        agg_exprs += [version.alias(side), bool_or(f"in_{side}").alias(f"in_{side}")]
    return flagged.groupBy("line_id").agg(*agg_exprs)


def trade_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Diff the two latest snapshots into a change feed of order line inserts, updates and deletes.

    The feed is written under the newer snapshot's ds. Updates list the changed columns.
    """
    as_of = as_of or today()
    old_day = days_before(as_of, 2)
    new_day = days_before(as_of, 1)
    snapshots = Warehouse(spark, data_dir).snapshots(old_day, new_day)
    change_flags = {name: differs(name) for name in sorted(_VALUE_COLUMNS)}
    in_both = col("in_old") & col("in_new")
    change_kind = (
        when(in_both, "update").when(col("in_new"), "insert").otherwise("delete")
    )
    changes = _diff_snapshots(snapshots, col("ds") == format_date_key(new_day)).select(
        "line_id",
        change_kind.alias("change_kind"),
        _latest_value("order_id"),
        _latest_value("sku"),
        when(in_both, concat_matching_names(change_flags)).alias("changed_columns"),
        nmv_change().alias("nmv_delta"),
    )
    feed_folder = resolve_output_folder(spark, output_dir) / "trade_changes"
    return replace_table(changes, feed_folder / f"ds={format_date_key(new_day)}")


def order_line_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each order line's status, paid price and net items.

    A version is valid from the load that introduced its values until the next load that changes
    them. Rows are deduplicated first, so a line's window has at most one row per load.
    """
    tracked_columns = ["is_fulfilled", "paid_price", "net_item"]
    loads = Warehouse(spark, data_dir).table("trade_hourly")
    line_window = Window.partitionBy("line_id").orderBy("loaded_at")
    state = struct(*tracked_columns)
    valid_to = lead("loaded_at").over(line_window)
    versions = (
        loads.select("line_id", "loaded_at", *tracked_columns)
        .distinct()
        .withColumn("starts_version", ~state.eqNullSafe(lag(state).over(line_window)))
        .filter("starts_version")
        .select(
            "line_id",
            row_number().over(line_window).alias("version_no"),
            *tracked_columns,
            col("loaded_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
    return replace_table(
        versions, resolve_output_folder(spark, output_dir) / "order_line_history"
    )
