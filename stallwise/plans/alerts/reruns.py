"""Incremental intraday alert runs, each reporting only the rows added since the previous run.

A run is named after its load cutoff and writes two sheets under
``alert_runs/run_date=<yyyyMMdd>/run=<name>``: the full report as ``sheet=Output`` and the new rows
as ``sheet=New``. It is compared with the preceding published run in name order, so a rerun finds
the same predecessor and never compares a sheet with itself.
"""

from __future__ import annotations

import re
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from stallwise.clock import today
from stallwise.functions.days import DayRange, format_date_key
from stallwise.plans.alerts.report import (
    ALERT_COLUMNS,
    ALERT_SCHEMA,
    build_daily_alerts,
)
from stallwise.settings import AlertRule
from stallwise.sinks.reports import MAIN_SHEET, is_published, publishing
from stallwise.sinks.tables import empty_dataframe, read_table, replace_table
from stallwise.sources.files import Location
from stallwise.sources.scratch import resolve_output_folder
from stallwise.sources.warehouse import Warehouse

NEW_SHEET = "New"

# Appended to the name of a run without a cutoff, so it sorts after a run with the same timestamp.
_OPEN_ENDED_SUFFIX = "-all"


def new_rows(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return alert rows in ``current`` but not in ``previous``, ignoring fulfillment status."""
    key_columns = [name for name in ALERT_COLUMNS if name != "is_fulfilled"]
    combined = current.withColumn("is_known", lit(False)).unionByName(
        previous.withColumn("is_known", lit(True))
    )
    return (
        combined.groupBy(key_columns)
        .agg(
            F.max("is_fulfilled").alias("is_fulfilled"),
            bool_or("is_known").alias("is_known"),
        )
        .filter(~col("is_known"))
        .select(*ALERT_COLUMNS)
    )


def _list_published_runs(day_folder: Location) -> list[str]:
    runs = [name for name in day_folder.names() if name.startswith("run=")]
    return [run for run in runs if is_published(day_folder / run)]


def _format_run_name(timestamp: str) -> str:
    """Build a run name from a timestamp's digits, padded to microseconds to sort by time."""
    return "run=" + re.sub(r"\D", "", timestamp).ljust(20, "0")


def _get_open_ended_run_name(day_folder: Location, loads: DataFrame) -> str:
    """Name an open-ended run after the latest load or published cutoff, whichever is later."""
    max_loaded_at = loads.agg(F.max("loaded_at").cast("string")).first()[0] or ""
    cutoffs = [
        run.removesuffix(_OPEN_ENDED_SUFFIX) for run in _list_published_runs(day_folder)
    ]
    return max([_format_run_name(max_loaded_at), *cutoffs]) + _OPEN_ENDED_SUFFIX


def _publish_run(day_folder: Location, run: str, rows: DataFrame) -> DataFrame:
    previous_run = max(
        (name for name in _list_published_runs(day_folder) if name < run), default=None
    )
    previous = empty_dataframe(day_folder.spark, ALERT_SCHEMA)
    if previous_run:
        previous = read_table(
            day_folder / previous_run / f"sheet={MAIN_SHEET}", ALERT_SCHEMA
        )
    with publishing([day_folder / run]):
        current = replace_table(rows, day_folder / run / f"sheet={MAIN_SHEET}")
        return replace_table(
            new_rows(current, previous), day_folder / run / f"sheet={NEW_SHEET}"
        )


def alert_new_since_last_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
    earlier_cutoff: time | None = time(12),
    cutoff: time | None = None,
) -> DataFrame:
    """Rerun the alert and publish the rows that are new since the day's previous run.

    The run covers loads up to and including ``cutoff``, or all loads by default. The day's regular
    run up to ``earlier_cutoff`` is published first, unless that is None or already published. With
    no previous run, every row is new. A line that was only reloaded or fulfilled is not new.
    """
    as_of = as_of or today()
    day = DayRange(as_of, as_of)
    loads = (
        Warehouse(spark, data_dir).loads(as_of).filter(day.holds("order_create_date"))
    )
    day_folder = (
        resolve_output_folder(spark, output_dir)
        / "alert_runs"
        / f"run_date={format_date_key(as_of)}"
    )

    def build_run(run_cutoff: time | None) -> tuple[str, DataFrame]:
        if run_cutoff is None:
            name = _get_open_ended_run_name(day_folder, loads)
            run_loads = loads
        else:
            timestamp = datetime.combine(as_of, run_cutoff).isoformat()
            is_within_cutoff = col("loaded_at") <= lit(timestamp).cast("timestamp_ntz")
            name = _format_run_name(timestamp)
            run_loads = loads.filter(is_within_cutoff)
        return name, build_daily_alerts(run_loads, day, rule).drop("run_date")

    if earlier_cutoff is not None and (cutoff is None or earlier_cutoff < cutoff):
        name, alerts = build_run(earlier_cutoff)
        if not is_published(day_folder / name):
            _publish_run(day_folder, name, alerts)
    return _publish_run(day_folder, *build_run(cutoff))
