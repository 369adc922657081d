"""Tests for the daily run: upfront source validation and recovery after an interruption."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stallwise.plans.daily_run import SHEETS, daily_report_run
from stallwise.sinks.reports import ReportFolder
from stallwise.sources.files import Location
from stallwise.sources.warehouse import SourceError
from tests.support import assert_matches_definition, list_data_files, read_parquet_rows
from tests.tables import TODAY


def test_source_schema_mismatch_fails_before_writing(spark, tables, output_dir):
    data_dir = tables()
    invalid_traffic = pa.table({"sku": ["S1"], "page_views": ["many"]})
    pq.write_table(invalid_traffic, Path(data_dir, "sku_traffic_daily.parquet"))
    with pytest.raises(
        SourceError, match="page_views is string, not bigint.*has no column ds"
    ):
        daily_report_run(spark, data_dir, output_dir=output_dir)
    assert not Path(output_dir).exists()


@pytest.fixture
def stopped_run(spark, messy_dir, output_dir, monkeypatch):
    """Return a function that starts a daily run and interrupts it while writing the target report."""

    def fail_after_first_sheet(report, run_date, sheets, df):
        report.write_sheet(run_date, sheets[0], df.limit(1).drop("sheet"))
        raise InterruptedError

    def run(**options) -> None:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(ReportFolder, "write_sheets", fail_after_first_sheet)
            daily_report_run(spark, messy_dir, output_dir=output_dir, **options)

    return run


def list_published_reports(spark, output_dir: str) -> list[str]:
    output = Location(spark, output_dir)
    return [name for name in SHEETS if ReportFolder(output, name).is_published(TODAY)]


def test_restart_rewrites_only_incomplete_report(
    spark, messy_dir, output_dir, stopped_run
):
    stopped_run()
    assert list_published_reports(spark, output_dir) == ["alert", "deals"]
    assert not Path(output_dir, "manifest").exists()
    published_files = list_data_files(Path(output_dir, "alert")) | list_data_files(
        Path(output_dir, "deals")
    )

    for _ in range(2):
        manifest_df = daily_report_run(spark, messy_dir, output_dir=output_dir)
        assert_matches_definition(manifest_df, "daily_report_run", messy_dir)
    assert list_published_reports(spark, output_dir) == ["alert", "targets", "deals"]
    assert published_files < list_data_files(output_dir)


def test_interrupted_redo_unpublishes_report_and_clears_manifest(
    spark, empty_dir, output_dir, stopped_run
):
    daily_report_run(spark, empty_dir, output_dir=output_dir)
    stopped_run(redo=True)
    assert list_published_reports(spark, output_dir) == ["alert", "deals"]
    assert read_parquet_rows(Path(output_dir, "manifest", "20240315")) == []
