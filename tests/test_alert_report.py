"""Tests for the deep-discount alert and its backfill, using hand-computed expected results."""

from __future__ import annotations

from datetime import date, time
from decimal import Decimal
from pathlib import Path

import pytest

from stallwise.plans.alerts import reruns
from stallwise.plans.alerts.report import (
    ALERT_COLUMNS,
    alert_lines,
    discount_alert_backfill,
    discount_alert_report,
)
from stallwise.plans.alerts.reruns import alert_new_since_last_run
from stallwise.settings import AlertRule
from stallwise.sinks.reports import ReportFolder
from tests.support import read_csv_rows, list_data_files, read_parquet_rows, values
from tests.tables import make_alert_line

ALERT_CASES = {
    "just below the threshold": {"paid_price": "3.99"},
    "refunded": {"paid_price": -1},
    "negative unit price": {"unit_price": -10, "paid_price": 5},
    "empty voucher": {"voucher_code": ""},
    "lower-case referral": {"voucher_code": "ref1"},
    "referral after a space": {"voucher_code": " REF1"},
    "first moment of the day": {"order_create_date": "2024-03-15 00:00"},
    "last moment of the day": {"order_create_date": "2024-03-15 23:59:59.999999"},
}
NO_ALERT_CASES = {
    "exactly at the threshold": {"unit_price": "0.35", "paid_price": "0.14"},
    "free of charge": {"unit_price": 0, "paid_price": -1},
    "no paid price": {"paid_price": None},
    "no voucher": {"voucher_code": None},
    "referral": {"voucher_code": "REF1"},
    "no category": {"cat3": None},
    "packaging": {"cat3": "Packaging Material"},
    "business order": {"b2b": 1},
    "unknown kind of order": {"b2b": None},
    "yesterday": {"order_create_date": "2024-03-14 23:59:59.999999"},
    "tomorrow": {"order_create_date": "2024-03-16 00:00"},
}


def sheet(output_dir: str, run_date: str) -> Path:
    return Path(output_dir, "alert", f"run_date={run_date}", "sheet=Output")


def test_alerts_only_on_lines_matching_default_rule(spark, tables):
    hourly_rows = [
        make_alert_line(sku=case, **overrides)
        for case, overrides in (ALERT_CASES | NO_ALERT_CASES).items()
    ]
    assert values(
        alert_lines(spark, tables(trade_hourly=hourly_rows)), "sku"
    ) == sorted(ALERT_CASES)


def test_applies_custom_alert_rule(spark, tables):
    hourly_rows = [
        make_alert_line(sku=case, **overrides)
        for case, overrides in NO_ALERT_CASES.items()
    ]
    rule = AlertRule(threshold=0.5, excluded_categories=[], referral_prefix="FRIEND")
    alerts_df = alert_lines(spark, tables(trade_hourly=hourly_rows), rule=rule)
    assert values(alerts_df, "sku") == [
        "exactly at the threshold",
        "packaging",
        "referral",
    ]


def test_deduplicates_rows_before_cleaning(spark, tables):
    original = make_alert_line(line_id=1, product_name="Lamp (Red)", is_fulfilled=0)
    reloaded = original | {"loaded_at": "2024-03-15 12:00"}
    fulfilled = original | {"loaded_at": "2024-03-15 13:00", "is_fulfilled": 1}
    name_variant = original | {"line_id": 2, "product_name": " Lamp, Red"}
    data_dir = tables(
        trade_hourly=[original, original, reloaded, fulfilled, name_variant]
    )
    actual = values(alert_lines(spark, data_dir), "product_name", "is_fulfilled")
    assert actual == [("Lamp Red", 0), ("Lamp Red", 0), ("Lamp Red", 1)]


def test_rerun_overwrites_only_its_run_date_partition(spark, tables, output_dir):
    yesterday_line = make_alert_line(
        sku="old", order_create_date="2024-03-14", loaded_at="2024-03-14 01:00"
    )
    initial_data_dir = tables(
        trade_hourly=[yesterday_line, make_alert_line(sku="withdrawn")]
    )
    discount_alert_report(
        spark, initial_data_dir, output_dir=output_dir, as_of=date(2024, 3, 14)
    )
    discount_alert_report(spark, initial_data_dir, output_dir=output_dir)
    discount_alert_report(
        spark, tables(trade_hourly=[make_alert_line(sku="new")]), output_dir=output_dir
    )

    assert [row["sku"] for row in read_parquet_rows(sheet(output_dir, "20240314"))] == [
        "old"
    ]
    assert [row["sku"] for row in read_parquet_rows(sheet(output_dir, "20240315"))] == [
        "new"
    ]
    (row,) = read_csv_rows(Path(output_dir, "alert_csv", "run_date=20240315"))
    assert (tuple(row), row["sku"]) == (ALERT_COLUMNS, "new")


def test_resumed_backfill_processes_only_unpublished_days(
    spark, tables, output_dir, monkeypatch
):
    data_dir = tables(
        trade_hourly=[
            make_alert_line(order_create_date="2024-03-12 08:00", order_id=1),
            make_alert_line(
                order_create_date="2024-03-12 08:00", order_id=1, paid_price=2
            ),
            make_alert_line(),
        ]
    )
    options = {
        "output_dir": output_dir,
        "first_day": date(2024, 3, 12),
        "days_per_pass": 2,
    }
    original_write_days = ReportFolder.write_days

    def fail_before_publishing_today(report, days, *args):
        original_write_days(report, days, *args)
        if date(2024, 3, 15) in days:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ReportFolder, "write_days", fail_before_publishing_today)
        discount_alert_backfill(spark, data_dir, **options)
    published_files, unpublished_files = (
        list_data_files(sheet(output_dir, day)) for day in ("20240312", "20240315")
    )

    result_df = discount_alert_backfill(spark, data_dir, **options)
    assert values(result_df, *result_df.columns) == [
        ("20240312", 2, 1, Decimal(3)),
        ("20240313", 0, 0, Decimal(0)),
        ("20240314", 0, 0, Decimal(0)),
        ("20240315", 1, 1, Decimal(1)),
    ]
    assert list_data_files(sheet(output_dir, "20240312")) == published_files
    assert list_data_files(sheet(output_dir, "20240315")) != unpublished_files


def test_backfill_redo_clears_partition_when_no_alerts_remain(
    spark, tables, output_dir
):
    options = {"output_dir": output_dir, "first_day": date(2024, 3, 15)}
    discount_alert_backfill(spark, tables(trade_hourly=[make_alert_line()]), **options)
    result_df = discount_alert_backfill(spark, tables(), redo=True, **options)
    assert values(result_df, "alert_rows") == [0]
    assert read_parquet_rows(sheet(output_dir, "20240315")) == []


def loaded_at_hour(hour: int) -> dict:
    return {"loaded_at": f"2024-03-15 {hour}:00"}


def test_incremental_run_returns_only_new_alerts(spark, tables):
    fulfilled = make_alert_line(sku="fulfilled", is_fulfilled=0)
    repriced = make_alert_line(sku="repriced")
    renamed = make_alert_line(sku="respelt", product_name="Lamp (Red)", cat2=None)
    hourly_rows = [
        *[fulfilled, fulfilled | loaded_at_hour(13) | {"is_fulfilled": 1}],
        *[repriced, repriced | loaded_at_hour(13) | {"paid_price": 2}],
        *[renamed, renamed | loaded_at_hour(13) | {"product_name": "Lamp Red"}],
        make_alert_line(sku="at noon", **loaded_at_hour(12)),
        make_alert_line(sku="loaded late", **loaded_at_hour(13)),
    ]
    data_dir = tables(trade_hourly=hourly_rows)
    assert values(alert_new_since_last_run(spark, data_dir), "sku") == [
        "loaded late",
        "repriced",
    ]
    assert alert_new_since_last_run(spark, data_dir, earlier_cutoff=None).count() == 6
    morning_df = alert_new_since_last_run(
        spark, data_dir, earlier_cutoff=time(11), cutoff=time(12)
    )
    assert values(morning_df, "sku") == ["at noon"]
    assert alert_new_since_last_run(
        spark, tables(trade_hourly=[make_alert_line()])
    ).isEmpty()


def test_incremental_runs_are_idempotent_across_retries(
    spark, tables, output_dir, monkeypatch
):
    hourly_rows = [
        make_alert_line(sku=f"at {hour}", **loaded_at_hour(hour))
        for hour in (11, 14, 17)
    ]

    def run(num_loads: int) -> list[str]:
        data_dir = tables(trade_hourly=hourly_rows[:num_loads])
        return values(
            alert_new_since_last_run(spark, data_dir, output_dir=output_dir), "sku"
        )

    def raise_interrupted(*args):
        raise InterruptedError

    assert run(2) == run(2) == ["at 14"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reruns, "new_rows", raise_interrupted)
        run(3)
    assert run(3) == run(3) == ["at 17"]
