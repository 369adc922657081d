"""Daily job that publishes all three reports for one day. Safe to rerun after an interruption."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stallwise.clock import today
from stallwise.functions.days import format_date_key
from stallwise.plans.alerts import report as alerts
from stallwise.plans.deals import report as deals
from stallwise.plans.targets import report as targets
from stallwise.session import run_concurrently
from stallwise.settings import AlertRule, DealRule, TargetRule
from stallwise.sinks.reports import MAIN_SHEET, ReportFolder
from stallwise.sinks.tables import replace_table
from stallwise.sources.files import Location
from stallwise.sources.literals import literal_table
from stallwise.sources.scratch import resolve_output_folder
from stallwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SOURCE_TABLES = (
    "trade_hourly",
    "trade_daily",
    "sku_traffic_daily",
    "sku_dim",
    "campaign_sku_dim",
)

SHEETS = {
    alerts.REPORT_NAME: [MAIN_SHEET],
    targets.REPORT_NAME: targets.SHEETS,
    deals.REPORT_NAME: [MAIN_SHEET],
}

_MANIFEST_SCHEMA = "report_name string, sheet string, run_date string, row_count bigint"


def _count_sheet_rows(output: Location, run_date: date) -> DataFrame:
    """Count the rows in each stored sheet for ``run_date``."""
    # Seed every sheet with a zero count so that empty sheets are included.
    zero_counts = [
        {
            "report_name": name,
            "sheet": sheet,
            "run_date": format_date_key(run_date),
            "row_count": 0,
        }
        for name, sheets in SHEETS.items()
        for sheet in sheets
    ]
    counts = literal_table(output.spark, zero_counts, _MANIFEST_SCHEMA)
    for name, sheets in SHEETS.items():
        stored_rows = ReportFolder(output, name).read([run_date], sheets, StructType())
        tagged_rows = stored_rows.withColumns(
            {"report_name": lit(name), "row_count": lit(1)}
        )
        counts = counts.unionByName(tagged_rows)
    return counts.groupBy("report_name", "sheet", "run_date").agg(
        F.sum("row_count").alias("row_count")
    )


def daily_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    alert_rule: AlertRule = AlertRule(),
    target_rule: TargetRule = TargetRule(),
    deal_rule: DealRule = DealRule(),
    csv_copy: bool = False,
    redo: bool = False,
) -> DataFrame:
    """Publish the alert, target and deal ranking reports, and return the run's manifest.

    Source tables are validated before anything is written. The reports then run concurrently, and
    a failure in one does not block the others. Reports already published for the day are skipped
    unless ``redo`` is set. The manifest is written last and has one row per stored sheet with its
    row count. The alert report is always exported as CSV too; ``csv_copy`` enables the same export
    for the other two reports.
    """
    as_of = as_of or today()
    Warehouse(spark, data_dir).check(*SOURCE_TABLES)
    output = resolve_output_folder(spark, output_dir)
    reports = {
        alerts.REPORT_NAME: partial(alerts.discount_alert_report, rule=alert_rule),
        targets.REPORT_NAME: partial(
            targets.category_target_report, rule=target_rule, csv_copy=csv_copy
        ),
        deals.REPORT_NAME: partial(
            deals.deal_ranking_report, rule=deal_rule, csv_copy=csv_copy
        ),
    }
    pending = [
        name
        for name in reports
        if redo or not ReportFolder(output, name).is_published(as_of)
    ]
    log.info("reports to publish for %s: %s", as_of, ", ".join(pending) or "none")

    manifest = output / "manifest" / format_date_key(as_of)
    if pending and manifest.exists():
        # Clear the previous manifest so that sheets being overwritten are not listed as complete.
        replace_table(literal_table(spark, [], _MANIFEST_SCHEMA), manifest)
    options = {"output_dir": output.path, "as_of": as_of}
    run_concurrently(
        spark, *[partial(reports[name], spark, data_dir, **options) for name in pending]
    )
    return replace_table(_count_sheet_rows(output, as_of), manifest)
