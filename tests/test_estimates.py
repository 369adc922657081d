"""Check approximate and sampling jobs against exact results, within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from stallwise.plans.alerts.follow_up import alert_audit_sample
from stallwise.plans.alerts.tuning import QUANTILES, approx_discount_quantiles
from stallwise.plans.targets.reach import approx_category_reach, approx_rolling_buyers
from stallwise.plans.upkeep.hot_values import approx_frequent_values
from tests.support import sql_rows, values
from tests.tables import make_alert_line


@pytest.fixture(params=["dirty", "sf0.1"])
def data_dir(request, messy_dir, sample_dir):
    return messy_dir if request.param == "dirty" else sample_dir(request.param)


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_category_reach(spark, data_dir):
    sql = """
        SELECT cat1, cat2, cat3, count(*), count(DISTINCT COLUMNS(['order_id', 'buyer_id', 'sku']))
        FROM target_sales GROUP BY ROLLUP (cat1, cat2, cat3)
    """
    exact = {row[:3]: row[3:] for row in sql_rows(sql, data_dir, "target_sales")}
    for _, *path, row_count, orders, buyers, skus in approx_category_reach(
        spark, data_dir
    ).collect():
        exact_row_count, *exact_distinct_counts = exact.pop(tuple(path))
        assert row_count == exact_row_count
        assert all(map(is_close_count, (orders, buyers, skus), exact_distinct_counts))
    assert not exact


def test_rolling_buyers(spark, data_dir):
    sql = """
        SELECT coalesce(cat1, 'None'), fulfillment_create_date::DATE AS sales_day, list(buyer_id)
        FROM snapshot_lines
        WHERE is_fulfilled = 1 AND b2b = 0 AND buyer_id IS NOT NULL AND sales_day < '2024-03-15'
        GROUP BY ALL
    """
    buyers = {
        (cat1, day): ids for cat1, day, ids in sql_rows(sql, data_dir, "snapshot_lines")
    }
    rows = approx_rolling_buyers(spark, data_dir).collect()
    days = [date(2023, 11, 16) + timedelta(offset) for offset in range(120)]
    categories = sorted({cat1 for cat1, _ in buyers})
    assert sorted(row[:2] for row in rows) == [
        (cat1, day) for cat1 in categories for day in days
    ]
    for cat1, day, *estimates in rows:
        for window_days, estimate in zip((7, 60), estimates):
            daily_ids = [
                buyers.get((cat1, day - timedelta(lag)), [])
                for lag in range(window_days)
            ]
            assert is_close_count(estimate, len(set().union(*daily_ids)))


def test_discount_quantiles(spark, data_dir):
    sql = """
        SELECT
            coalesce(cat1, 'None'), date_trunc('month', order_create_date)::DATE,
            list_sort(list(paid_price::DOUBLE / unit_price::DOUBLE))
        FROM snapshot_lines WHERE b2b = 0 AND unit_price > 0 AND paid_price IS NOT NULL
        GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in sql_rows(sql, data_dir, "snapshot_lines")}
    for cat1, month, line_count, *estimates in approx_discount_quantiles(
        spark, data_dir
    ).collect():
        ratios = exact.pop((cat1, month))
        assert line_count == len(ratios) and estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert estimate in ratios
            assert bisect_left(ratios, estimate) <= (quantile + 0.002) * line_count
            assert bisect_right(ratios, estimate) >= (quantile - 0.002) * line_count
    assert not exact


def assert_frequent_values(spark, data_dir: str) -> None:
    sql = """
        SELECT kind, value, count(*), max(total)
        FROM (SELECT *, count(*) OVER () AS total FROM trade_daily WHERE ds = '20240314')
        UNPIVOT (value FOR kind IN (sku, seller_name, voucher_code))
        GROUP BY ALL
    """
    reported = {
        row[:2]: row[2:] for row in approx_frequent_values(spark, data_dir).collect()
    }
    for column, value, count, total in sql_rows(sql, data_dir):
        if (column, value) in reported:
            estimate, reported_total = reported.pop((column, value))
            assert count >= 0.004 * total and abs(estimate - count) <= 0.001 * total
            assert reported_total == total
        else:
            assert count <= 0.005 * total
    assert not reported


def test_frequent_values(spark, data_dir):
    assert_frequent_values(spark, data_dir)


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark, tables):
    skus = ["frequent"] * 210 + ["almost"] * 155 + [f"S{i}" for i in range(40_000)]
    rows = [{"sku": sku, "ds": "20240314"} for sku in skus]
    assert_frequent_values(spark, tables(trade_daily=rows))


def test_audit_sample_depends_on_seed_not_row_order(spark, tables):
    lines = [make_alert_line(line_id=line_id) for line_id in range(1, 401)]
    lines += [
        make_alert_line(line_id=line_id, cat1=None) for line_id in (500, 501, 501)
    ]
    original_dir = tables(trade_hourly=lines)
    reversed_dir = tables(trade_hourly=lines[::-1])

    def draw_sample(data_dir: str, seed: int) -> list[tuple]:
        sample_df = alert_audit_sample(spark, data_dir, seed=seed)
        return values(sample_df, "line_id", "cat1", "stratum_lines", "sample_weight")

    sample = draw_sample(original_dir, 0)
    assert sample == draw_sample(reversed_dir, 0) != draw_sample(original_dir, 1)
    assert [row[1:] for row in sample] == [("Home", 400, 20)] * 20 + [
        ("None", 2, 1)
    ] * 2
    assert len({row[0] for row in sample}) == 22
    assert 0.2 * 400 < sum(row[0] for row in sample[:20]) / 20 < 0.8 * 400
