"""Data quality checks for source completeness and the assumptions the reports rely on."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    size,
    struct,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import (
    DayRange,
    to_date_column,
    moment,
    format_date_key,
    to_date_key,
)
from stallwise.functions.measures import (
    MONEY_TYPE,
    sum_columns,
    or_zero,
    safe_divide,
    total,
)
from stallwise.operators.dedupe import (
    first_row_per_key,
    latest_lines,
    deduplicate_lines_for_join,
)
from stallwise.operators.joins import join_lookup
from stallwise.plans.conditions import is_fulfilled, is_sellable
from stallwise.plans.upkeep.snapshots import differs, nmv_change, join_line_versions
from stallwise.settings import SNAPSHOT_HOUR
from stallwise.sinks.tables import replace_table
from stallwise.sources.literals import literal_table
from stallwise.sources.schemas import DISCOUNT_COLUMNS
from stallwise.sources.scratch import resolve_output_folder
from stallwise.sources.warehouse import Warehouse

# The rule violated by each duplicate row of an order line, excluding the first occurrence.
DUPLICATE_LINE_RULE = "repeated_line"


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _row_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each row-level rule. A null result is not a violation."""

    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    fulfilled_at = col("fulfillment_create_date")
    expected_price = col("unit_price") - sum_columns(map(or_zero, DISCOUNT_COLUMNS))
    return {
        "missing_category": isnull("cat1") | isnull("cat2") | isnull("cat3"),
        "bad_rate": is_not_true(col("exchange_rate") > 0),
        "bad_unit_price": is_not_true(col("unit_price") > 0),
        "bad_flag": is_not_true(col("is_fulfilled").isin(0, 1) & col("b2b").isin(0, 1)),
        "fulfilled_without_date": is_fulfilled() & fulfilled_at.isNull(),
        "fulfilled_before_order": fulfilled_at < col("order_create_date"),
        "unexplained_price": expected_price != col("paid_price"),
    }


def _failing_rows(snapshots: DataFrame, violations: dict[str, Column]) -> DataFrame:
    """Return full failing rows with ``broken_rules``; each represents ``row_count`` equal rows."""
    line_keys = ["ds", "line_id"]
    duplicate_counts = snapshots.groupBy(line_keys).agg(
        (F.count("*") - 1).alias("surplus")
    )
    with_counts = join_lookup(
        snapshots, duplicate_counts.filter(col("surplus") > 0), line_keys, "left"
    )
    failing = with_counts.filter(greatest(isnotnull("surplus"), *violations.values()))

    violated_rules = array_compact(
        array(*[when(cond, name) for name, cond in violations.items()])
    )
    first_and_duplicates = [
        struct(
            rule_names.alias("broken_rules"), count.cast("bigint").alias("row_count")
        )
        for rule_names, count in [
            (violated_rules, lit(1)),
            (array_prepend(violated_rules, DUPLICATE_LINE_RULE), col("surplus")),
        ]
    ]
    return (
        first_row_per_key(failing, line_keys, line_keys)
        .select(*snapshots.columns, inline(array(*first_and_duplicates)))
        .filter((size("broken_rules") > 0) & isnotnull("row_count"))
    )


def trade_quality_checks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count violations of each of eight rules per snapshot, and quarantine the failing rows.

    Failing rows are written in full to ``trade_quarantine`` with all their ``broken_rules``. A
    line's duplicates are identical, so they are stored once with a ``row_count``. Only keys and
    failing rows are shuffled, provided the duplicate keys are few enough to broadcast.
    """
    snapshots = Warehouse(spark, data_dir).table("trade_daily")
    violations = _row_violation_conditions()
    folder = resolve_output_folder(spark, output_dir) / "trade_quarantine"
    failures = replace_table(_failing_rows(snapshots, violations), folder).select(
        "ds",
        explode("broken_rules").alias("rule_name"),
        col("row_count").alias("failed_rows"),
    )
    row_counts = snapshots.groupBy("ds").agg(F.count("*").alias("checked_rows"))
    rule_name = explode(lit([DUPLICATE_LINE_RULE, *violations]))
    return (
        _union_by_name(row_counts.withColumn("rule_name", rule_name), failures)
        .groupBy("ds", "rule_name")
        .agg(*[total(name).alias(name) for name in ("checked_rows", "failed_rows")])
        .withColumn("failed_share", safe_divide("failed_rows", "checked_rows"))
    )


def source_partition_check(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    feed_days: int = 30,
    snapshot_days: int = 3,
) -> DataFrame:
    """Flag days that are missing from a source or whose row count dropped by more than half.

    Each day is compared with the most recent earlier expected day that has rows.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    feed_range = DayRange.ending(as_of, feed_days)
    snapshot_range = DayRange.before(as_of, snapshot_days)
    expected_ranges = {
        "sku_traffic_daily": feed_range,
        "trade_daily": snapshot_range,
        "trade_hourly": feed_range,
    }
    calendar = [
        {"source_name": source, "ds": format_date_key(day), "load_day": day}
        for source, day_range in expected_ranges.items()
        for day in day_range.days()
    ]

    def count_rows_per_day(source: str) -> DataFrame:
        df = warehouse.table(source)
        if "ds" in df.columns:
            counts = (
                df.filter(expected_ranges[source].holds_stamp()).groupBy("ds").count()
            )
        else:
            loads = df.filter(expected_ranges[source].holds("loaded_at"))
            counts = loads.groupBy(to_date_column("loaded_at").alias("day")).count()
            counts = counts.select(to_date_key("day").alias("ds"), "count")
        return counts.withColumn("source_name", lit(source))

    expected_days = literal_table(
        spark, calendar, "source_name string, ds string, load_day date"
    )
    daily_counts = (
        _union_by_name(expected_days, *map(count_rows_per_day, expected_ranges))
        .groupBy("source_name", "ds")
        .agg(F.max("load_day").alias("load_day"), total("count").alias("row_count"))
        .filter(col("load_day").isNotNull())
        .drop("ds")
    )
    count = col("row_count")
    source_window = Window.partitionBy("source_name").orderBy("load_day")
    preceding_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_count = last(when(count > 0, count), ignorenulls=True).over(preceding_window)
    status = (
        when(count == 0, "missing").when(2 * count < prev_count, "thin").otherwise("ok")
    )
    return daily_counts.withColumns(
        {"previous_count": prev_count, "load_status": status}
    )


def sku_reference_audit(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Find SKUs missing from or duplicated in the product dimension, and their ranking impact.

    ``surplus_rows`` is the join fan-out: the extra order lines that a join to the sellable rows
    would produce.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    one = lit(1)
    sellable_flag = is_sellable().cast("int").alias("sellable_rows")
    sku_references = _union_by_name(
        warehouse.table("sku_dim").select("sku", one.alias("dim_rows"), sellable_flag),
        warehouse.latest_snapshot(as_of).select("sku", one.alias("trade_rows")),
        warehouse.table("sku_traffic_daily").select("sku", one.alias("traffic_rows")),
        warehouse.table("campaign_sku_dim").select("sku", one.alias("campaign_rows")),
    )
    count_columns = sku_references.columns[1:]
    sellable_duplicates = greatest(col("sellable_rows") - 1, lit(0))
    problem = (
        when(col("dim_rows") == 0, "missing")
        .when(sellable_duplicates > 0, "multiplies")
        .otherwise("repeated")
    )
    return (
        sku_references.filter(col("sku").isNotNull())
        .groupBy("sku")
        .agg(*[total(name).alias(name) for name in count_columns])
        .filter(col("dim_rows") != 1)
        .select("sku", problem.alias("problem"), *count_columns)
        .withColumn("surplus_rows", col("trade_rows") * sellable_duplicates)
    )


def hourly_daily_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    order_days: int = 29,
) -> DataFrame:
    """Reconcile the hourly feed with the latest snapshot for each order day.

    The feed is read as of the snapshot time. ``nmv_gap`` is the snapshot's NMV minus the
    feed's NMV.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    compared_columns = ["paid_price", "nmv", "exchange_rate", "is_fulfilled"]
    columns = ["line_id", "order_create_date", *compared_columns]
    loads = warehouse.table("trade_hourly").select(*columns, "loaded_at")
    lines = join_line_versions(
        old=latest_lines(
            loads.filter(col("loaded_at") <= moment(as_of, SNAPSHOT_HOUR))
        ),
        new=deduplicate_lines_for_join(
            warehouse.latest_snapshot(as_of).select(columns)
        ),
    )
    in_feed = col("in_old")
    in_snapshot = col("in_new")
    is_different = greatest(*map(differs, compared_columns))
    return (
        lines.withColumn(
            "ordered_at", coalesce("new.order_create_date", "old.order_create_date")
        )
        .filter(DayRange.before(as_of, order_days).holds("ordered_at"))
        .groupBy(to_date_column("ordered_at").alias("order_day"))
        .agg(
            count_if(in_feed & in_snapshot & ~is_different).alias("agreeing"),
            count_if(in_feed & in_snapshot & is_different).alias("differing"),
            count_if(~in_feed).alias("daily_only"),
            count_if(~in_snapshot).alias("hourly_only"),
            total(nmv_change(), MONEY_TYPE).alias("nmv_gap"),
        )
    )
