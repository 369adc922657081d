"""Test the query plan properties that determine whether a job scales on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from stallwise.functions.days import DayRange, format_date_key
from stallwise.plans.alerts.anomalies import discount_anomaly_scores
from stallwise.plans.alerts.discounts import discount_funding_split
from stallwise.plans.alerts.report import alert_lines
from stallwise.plans.alerts.tuning import alert_blind_spots, alert_filter_funnel
from stallwise.plans.alerts.vouchers import voucher_exposure
from stallwise.plans.campaigns.elasticity import price_elasticity
from stallwise.plans.deals.candidates import deal_candidates
from stallwise.plans.deals.stockouts import stockout_lost_sales
from stallwise.plans.targets.report import target_base
from stallwise.plans.upkeep.snapshots import changed_line_ids
from stallwise.sources.warehouse import Warehouse
from tests.support import explain_plan
from tests.tables import TODAY, make_order_line


def extract_plan_entries(plan: str, heading: str) -> list[str]:
    return re.findall(rf"^{heading}: (.*)$", plan, re.MULTILINE)


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("job", [alert_lines, alert_filter_funnel, target_base])
def test_plan_has_one_scan_and_one_shuffle(spark, messy_dir, job):
    plan_nodes = operators(explain_plan(job(spark, messy_dir)))
    assert (plan_nodes.count("Scan"), plan_nodes.count("Exchange")) == (1, 1)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, messy_dir):
    plan = explain_plan(target_base(spark, messy_dir))
    (filters,), (read_schema,) = extract_plan_entries(
        plan, "PushedFilters"
    ), extract_plan_entries(plan, "ReadSchema")
    assert "EqualTo(ds,20240314)" in filters
    assert "GreaterThanOrEqual(fulfillment_create_date,2023-11-16" in filters
    assert "LessThan(fulfillment_create_date,2024-03-15" in filters
    assert read_schema.count(":") == 12 and "product_name" not in read_schema


def test_stale_line_versions_are_dropped_before_shuffle(spark, messy_dir):
    plan_nodes = operators(explain_plan(alert_blind_spots(spark, messy_dir)))
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")


@pytest.mark.parametrize("job", [alert_blind_spots, discount_anomaly_scores])
def test_single_day_feed_read_uses_two_pruned_scans(spark, messy_dir, job):
    plan = explain_plan(job(spark, messy_dir))
    scans = zip(
        *[
            extract_plan_entries(plan, heading)
            for heading in ("Location", "PushedFilters", "ReadSchema")
        ]
    )
    (_, day_filters, _), (_, update_filters, read_schema) = [
        s for s in scans if "trade_hourly" in s[0]
    ]
    assert "GreaterThanOrEqual(order_create_date,2024-03-15" in day_filters
    assert "LessThan(order_create_date,2024-03-16" in day_filters
    assert (
        "GreaterThan(loaded_at," in update_filters
        and "LessThanOrEqual(line_id," in update_filters
    )
    assert read_schema == "struct<line_id:bigint,loaded_at:timestamp_ntz>"


def test_snapshot_diff_shuffles_only_required_columns(spark, messy_dir):
    snapshots_df = Warehouse(spark, messy_dir).table("trade_daily")
    plan = explain_plan(changed_line_ids(snapshots_df, col("ds") == "20240314"))
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", plan) == ["4", "1"]


def test_voucher_exposure_shuffles_only_lines_with_alerting_vouchers(spark, messy_dir):
    plan = explain_plan(voucher_exposure(spark, messy_dir))
    plan_nodes = operators(plan)
    assert (
        sum("trade_daily" in path for path in extract_plan_entries(plan, "Location"))
        == 1
    )
    assert plan_nodes.index("BroadcastHashJoin") < plan_nodes.index("Exchange")
    assert plan_nodes.count("Exchange") == 4


def test_stockout_job_does_not_shuffle_daily_stock_rows(spark, tables, as_if_large):
    stock = [
        {"sku": "S1", "opening_stock": day.day % 10, "ds": format_date_key(day)}
        for day in DayRange.before(TODAY, 120).days()
    ]
    stockouts_df = stockout_lost_sales(
        spark, tables(sku_stock_daily=stock * 3, trade_daily=[make_order_line()])
    )
    assert len(stockouts_df.collect()) == 5
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=(\d+)", explain_plan(stockouts_df)
    )
    # One row per shuffle: initial stock, all later stock levels, and the sale by line, day and SKU.
    assert shuffle_row_counts == ["1"] * 5


@pytest.fixture(scope="module")
def bucketed(spark, messy_dir):
    spark.sql("CREATE DATABASE bucketed")
    writer = Warehouse(spark, messy_dir).table("trade_daily").write
    writer.partitionBy("ds").bucketBy(2, "line_id").saveAsTable("bucketed.trade_daily")
    return "catalog:bucketed"


@pytest.mark.parametrize(
    "job", [discount_funding_split, price_elasticity, voucher_exposure]
)
def test_bucketed_lines_are_deduplicated_without_shuffle(
    spark, messy_dir, bucketed, job
):
    line_shuffle_pattern = re.compile(r"hashpartitioning\(.*line_id")
    assert line_shuffle_pattern.search(explain_plan(job(spark, messy_dir)))
    assert not line_shuffle_pattern.search(explain_plan(job(spark, bucketed)))


def test_order_lines_are_aggregated_before_joins(spark, messy_dir, as_if_large):
    plan = explain_plan(deal_candidates(spark, messy_dir))
    plan_nodes = [
        name for name in operators(plan) if name not in ("Filter", "Project", "Sort")
    ]
    assert "trade_daily" in extract_plan_entries(plan, "Location")[0]
    assert plan_nodes[:4] == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]
    assert "BroadcastExchange" not in plan_nodes
