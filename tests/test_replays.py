"""Test that replays are point-in-time correct and that jobs validate sources before writing."""

from __future__ import annotations

import inspect
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallwise import clock
from stallwise.catalog import JOBS
from stallwise.plans.alerts.report import alert_lines, discount_alert_report
from stallwise.plans.daily_run import daily_report_run
from stallwise.plans.deals.report import deal_ranking_report
from stallwise.plans.deals.skus import sku_performance
from stallwise.plans.upkeep.snapshots import trade_snapshot_merge
from stallwise.sources.schemas import SCHEMAS
from stallwise.sources.warehouse import SourceError
from tests.messy import generate_messy_tables
from tests.support import assert_same_rows, sql_rows, values
from tests.tables import make_alert_line, make_order_line, write_rows, write_tables

YESTERDAY = date(2024, 3, 14)

WRITING_JOBS = [
    n for n, job in JOBS.items() if "output_dir" in inspect.signature(job).parameters
]


def test_run_date_defaults_to_current_date_when_not_pinned(spark, tables, monkeypatch):
    monkeypatch.setattr(clock, "_pinned", None)
    lines = [
        make_alert_line(sku="then"),
        make_alert_line(sku="now", order_create_date=str(date.today())),
    ]
    assert values(alert_lines(spark, tables(trade_hourly=lines)), "sku") == ["now"]


def test_replayed_ranking_matches_old_scores_in_rank_movement(spark, messy_dir):
    replayed_df = deal_ranking_report(spark, messy_dir, as_of=YESTERDAY)
    scores = replayed_df.groupBy("sku").agg(F.round(F.max("score"), 6)).collect()
    old_scores_sql = (
        "SELECT sku, old_score FROM deal_rank_movement WHERE old_rank IS NOT NULL"
    )
    assert len(scores) > 10
    assert_same_rows(scores, sql_rows(old_scores_sql, messy_dir, "deal_rank_movement"))


@pytest.mark.parametrize(
    "job", [daily_report_run, deal_ranking_report, sku_performance]
)
def test_replay_ignores_traffic_and_loads_after_as_of_date(
    spark, tables, messy_dir, job
):
    history = generate_messy_tables(seed=1)
    history["sku_traffic_daily"] = [
        r for r in history["sku_traffic_daily"] if r["ds"] <= "20240314"
    ]
    history["trade_hourly"] = [
        r for r in history["trade_hourly"] if r["loaded_at"].date() <= YESTERDAY
    ]
    actual, expected = (
        job(spark, d, as_of=YESTERDAY).collect() for d in (messy_dir, tables(**history))
    )
    assert_same_rows(actual, expected)


def test_replayed_snapshot_uses_next_morning_load_cutoff(spark, tables):
    lines = [
        make_order_line(line_id=1, nmv=1, loaded_at="2024-03-15 06:00"),
        make_order_line(line_id=1, nmv=2, loaded_at="2024-03-15 07:00"),
        make_order_line(
            line_id=2,
            order_create_date=datetime(2024, 3, 15),
            loaded_at="2024-03-15 01:00",
        ),
    ]
    merged_df = trade_snapshot_merge(spark, tables(trade_hourly=lines), as_of=YESTERDAY)
    assert values(merged_df, "line_id", "nmv") == [(1, 1)]


@pytest.fixture(scope="module")
def broken_dir(tmp_path_factory):
    """Return a data directory in which every table is missing its last column."""
    data_dir = write_tables(tmp_path_factory.mktemp("broken"))
    for name, schema in SCHEMAS.items():
        path = Path(data_dir, f"{name}.parquet")
        pq.write_table(pq.read_table(path).drop_columns(schema.names[-1]), path)
    return data_dir


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_missing_column_fails_job_before_write(spark, broken_dir, output_dir, name):
    with pytest.raises(SourceError, match="has no column"):
        JOBS[name](spark, broken_dir, output_dir=output_dir)
    assert not Path(output_dir).exists()


def test_detects_column_missing_only_from_latest_load(spark, tmp_path, output_dir):
    data_dir = tmp_path / "50% off"
    files = [
        data_dir / "trade_hourly.parquet" / f"{hour}.parquet" for hour in (10, 11, 12)
    ]
    for file in files:
        write_rows(file, "trade_hourly", [make_alert_line()])
    assert alert_lines(spark, str(data_dir)).count() == 3
    pq.write_table(pq.read_table(files[-1]).drop_columns("b2b"), files[-1])
    with pytest.raises(SourceError, match="trade_hourly has no column b2b"):
        discount_alert_report(spark, str(data_dir), output_dir=output_dir)
    assert not Path(output_dir).exists()
