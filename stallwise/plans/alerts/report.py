"""Daily report of retail order lines that sold far below their unit price."""

from __future__ import annotations

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import StructType

from stallwise.clock import today
from stallwise.functions.days import DayRange, format_date_key, to_date_key
from stallwise.functions.measures import CENTS_TYPE, total
from stallwise.functions.text import clean_text
from stallwise.plans.alerts.rule import is_alerting
from stallwise.settings import AlertRule
from stallwise.sinks.reports import MAIN_SHEET, ReportFolder
from stallwise.sources.literals import literal_table
from stallwise.sources.schemas import SCHEMAS
from stallwise.sources.scratch import resolve_output_folder
from stallwise.sources.warehouse import Warehouse

REPORT_NAME = "alert"

# Alert sheet columns, in output order.
ALERT_COLUMNS = (
    "sku",
    "product_name",
    "cat1",
    "cat2",
    "cat3",
    "promotion_amount",
    "unit_price",
    "paid_price",
    "list_price",
    "voucher_discount",
    "platform_discount",
    "seller_collectible_discount",
    "platform_collectible_discount",
    "cart_rule_discount",
    "order_id",
    "bundle_discount",
    "seller_name",
    "is_fulfilled",
    "voucher_code",
)
ALERT_SCHEMA = StructType([SCHEMAS["trade_hourly"][name] for name in ALERT_COLUMNS])

_TEXT_COLUMNS = (
    "sku",
    "product_name",
    "cat1",
    "cat2",
    "cat3",
    "seller_name",
    "voucher_code",
)


def build_daily_alerts(loads: DataFrame, days: DayRange, rule: AlertRule) -> DataFrame:
    """Build the rows of each day's alert sheet, with the order date in ``run_date``.

    Rows are deduplicated before their text is cleaned, so rows that differ only in punctuation
    are both kept, and cleaning runs only on the few alerting rows.
    """
    alerting = loads.filter(days.holds("order_create_date") & is_alerting(rule))
    alerts = alerting.select(
        *ALERT_COLUMNS, to_date_key("order_create_date").alias("run_date")
    )
    return alerts.distinct().withColumns(
        {name: clean_text(name) for name in _TEXT_COLUMNS}
    )


def alert_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Return the day's current alerting rows without publishing them.

    All loads are included, so a line fulfilled between two loads appears in both states.
    """
    as_of = as_of or today()
    loads = Warehouse(spark, data_dir).loads(as_of)
    return build_daily_alerts(loads, DayRange(as_of, as_of), rule).drop("run_date")


def discount_alert_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Publish the day's deeply discounted retail lines as a dated sheet and as CSV."""
    as_of = as_of or today()
    alerts = alert_lines(spark, data_dir, as_of=as_of, rule=rule)
    report = ReportFolder(resolve_output_folder(spark, output_dir), REPORT_NAME)
    with report.publishing([as_of]):
        sheet = report.write_sheet(as_of, MAIN_SHEET, alerts)
        report.write_csv_copy(as_of, sheet)
    return sheet


def discount_alert_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_day: date | None = None,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
    days_per_pass: int = 31,
    redo: bool = False,
) -> DataFrame:
    """Backfill the alert report from ``first_day`` through ``as_of`` and return daily totals.

    The range defaults to 30 days. Each batch of ``days_per_pass`` days scans the feed once and is
    published before the next starts. Published days are skipped unless ``redo`` is set, so an
    interrupted run resumes where it left off. Totals are computed from the stored sheets.
    Unlike a replay of one day's report, a backfill includes late-arriving lines.
    """
    as_of = as_of or today()
    days = (
        DayRange(first_day, as_of) if first_day else DayRange.ending(as_of, 30)
    ).days()
    loads = Warehouse(spark, data_dir).table("trade_hourly")
    report = ReportFolder(resolve_output_folder(spark, output_dir), REPORT_NAME)
    pending_days = [day for day in days if redo or not report.is_published(day)]
    for batch_days in batched(pending_days, days_per_pass):
        alerts = build_daily_alerts(
            loads, DayRange(batch_days[0], batch_days[-1]), rule
        )
        with report.publishing(batch_days):
            report.write_days(batch_days, MAIN_SHEET, alerts)

    # Add a placeholder row per day to keep days without alerts. Real rows never have a null
    # order_id, so counting it excludes only the placeholders.
    calendar = literal_table(
        spark, [{"run_date": format_date_key(day)} for day in days], "run_date string"
    )
    stored = report.read(days, [MAIN_SHEET], ALERT_SCHEMA)
    return (
        stored.unionByName(calendar, allowMissingColumns=True)
        .groupBy("run_date")
        .agg(
            count("order_id").alias("alert_rows"),
            count_distinct("order_id").alias("order_count"),
            total("paid_price", CENTS_TYPE).alias("paid_total"),
        )
    )
