"""Tests for the report follow-up jobs on small inputs with hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from stallwise.catalog import JOBS
from stallwise.settings import DEAL_METRICS, DealRule
from tests.support import assert_same_rows, values
from tests.tables import (
    make_alert_line,
    make_campaign_entry,
    make_order_line,
    product,
    views,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tables):
    return lambda name, options=None, **rows_by_table: JOBS[name](
        spark, tables(**rows_by_table), **options or {}
    )


@pytest.fixture
def run_on_ranking(run):
    """Return a job runner with SKUs A, B and C, which have 2, 3 and 4 orders and score -1, 0 and 1."""
    rule = DealRule(weights=dict.fromkeys(DEAL_METRICS, 0) | {"orders": 1})
    ranking_tables = {
        "trade_daily": [
            make_order_line(sku=sku, net_order=n, net_item=2)
            for n, sku in enumerate("ABC", 2)
        ],
        "sku_dim": list(map(product, "ABC")),
        "sku_traffic_daily": list(map(views, "ABC")),
    }
    return lambda name, **rows_by_table: run(
        name, {"rule": rule}, **ranking_tables, **rows_by_table
    )


def make_line_ordered_on(month_day: str, **overrides) -> dict:
    return make_order_line(order_create_date=f"2024-{month_day}", **overrides)


def make_line_fulfilled_on(month_day: str, gmv: int, **overrides) -> dict:
    return make_order_line(
        fulfillment_create_date=f"2024-{month_day}", gmv=gmv, **overrides
    )


def test_price_increase_just_before_campaign_does_not_create_markdown(run):
    prices = {
        "02-08": [1],
        "02-09": [9],
        "02-20": [10, 10, 1],
        "03-08": [20],
        "03-09": [20, 0],
    }
    lines = [
        make_line_ordered_on(day, unit_price=price)
        for day in prices
        for price in prices[day]
    ]
    lines += [
        make_line_ordered_on("03-10", unit_price=2),
        *[make_line_ordered_on("03-08", unit_price=30)] * 3,
    ]
    offers = [
        make_campaign_entry(promo_price_minor=price) for price in (800, 800, 900, 1500)
    ] + [make_campaign_entry("New")]
    audit = run("campaign_markdown_audit", trade_daily=lines, campaign_sku_dim=offers)
    assert_same_rows(
        audit.drop("campaign_id", "start_day").collect(),
        [
            ("S1", 8, 4, 9, 10, 0.2, "new_low"),
            ("S1", 9, 4, 9, 10, 0.1, "seen_before"),
            ("S1", 15, 4, 9, 10, -0.5, "not_cheaper"),
            ("New", 8, 0, None, None, None, "unknown"),
        ],
    )


def test_retention_requires_repeat_purchase_on_later_day_within_horizon(run):
    deep_discount = {"paid_price": 2, "voucher_code": "SAVE"}
    lines = [
        *[
            make_line_ordered_on("01-01", buyer_id=1, **deep_discount),
            make_line_ordered_on("01-31", buyer_id=1, nmv=24),
        ]
        * 2,
        *[make_line_ordered_on(day, buyer_id=2) for day in ("01-01", "02-01")],
        make_line_ordered_on("01-01 23:00", buyer_id=2, **deep_discount),
        make_line_ordered_on("02-13", buyer_id=3, paid_price=2, voucher_code="REF1"),
        make_line_ordered_on("02-14", buyer_id=4),
        make_line_ordered_on("01-01", buyer_id=None),
    ]
    assert_same_rows(
        run("discount_cohort_retention", trade_daily=lines).collect(),
        [
            (JANUARY, "deep_discount", 2, 1, 16, 24, 0.5, 1.5),
            (FEBRUARY, "referral", 1, 0, 8, 0, 0.0, 0.0),
        ],
    )


def test_fulfillment_probability_is_conditional_on_open_line_age(run):
    # Of the four March 1 order lines still open after one day, three were fulfilled.
    lines = [
        make_line_fulfilled_on(day, 10)
        for day in ("02-01", "03-02", "03-03", "03-03", "03-06")
    ]
    lines += [
        make_order_line(is_fulfilled=0, gmv=1000),
        make_order_line(fulfillment_create_date=None),
    ]
    lines += [
        make_line_ordered_on("03-13", is_fulfilled=0, gmv=50, exchange_rate=2)
    ] * 2
    result = run("category_open_gmv", trade_daily=lines)
    assert_same_rows(result.collect(), [("Home", 2, 1100, 0.75, 75.0)])


def test_partition_check_flags_row_count_below_half_of_previous_non_empty_day(run):
    row_counts = {"20240215": 6, "20240217": 3, "20240218": 1}
    traffic = [views(ds=ds) for ds, count in row_counts.items() for _ in range(count)]
    result = run("source_partition_check", sku_traffic_daily=traffic)
    actual = values(result, *result.columns)
    assert len(actual) == 63
    expected = [(6, None, "ok"), (0, 6, "missing"), (3, 6, "ok"), (1, 3, "thin")]
    assert [row[2:] for row in actual[:4]] == expected


def test_only_sellable_duplicates_cause_join_fanout(run):
    products = [product("once"), *[product("thrice")] * 3, product("old")]
    products.append(product("old", is_visible=0))
    lines = [
        make_order_line(sku=sku) for sku in ("once", "thrice", "thrice", "old", "lost")
    ]
    assert_same_rows(
        run("sku_reference_audit", sku_dim=products, trade_daily=lines).collect(),
        [
            ("thrice", "multiplies", 3, 3, 2, 0, 0, 4),
            ("old", "repeated", 2, 1, 1, 0, 0, 0),
            ("lost", "missing", 0, 0, 1, 0, 0, 0),
        ],
    )


def test_same_name_leaf_categories_show_combined_total(run):
    category_sales = [("A", "(x)", 10), ("B", "x", 15), ("B", "y", 75)]
    lines = [
        make_order_line(cat1=cat1, cat2=cat2, gmv=gmv)
        for cat1, cat2, gmv in category_sales
    ]
    assert_same_rows(
        run("category_leaf_totals", trade_daily=lines)
        .filter("cat_level = 2")
        .collect(),
        [
            (2, "A", "x", None, 2, 10, 25, 0.1, 0.2),
            (2, "B", "x", None, 2, 15, 25, 0.15, 0.2),
            (2, "B", "y", None, 1, 75, 75, 0.75, 0.6),
        ],
    )


def test_unpivot_returns_twenty_cells_per_category_path_regardless_of_sales(run):
    cells = run(
        "category_sheet_unpivot",
        trade_daily=[make_line_fulfilled_on("02-29", 7, exchange_rate=2)],
    )
    actual = values(cells, "month_start", "measure_name", "amount")
    expected_nonzero = [("gmv", 14), ("net_items", 1), ("nmv", 20), ("orders", 1)]
    assert len(actual) == 20
    assert [cell for cell in actual if cell[2] != 0] == [
        (FEBRUARY, *cell) for cell in expected_nonzero
    ]


def test_alert_rate_is_compared_with_previous_seven_days(run):
    prior_week = [
        make_alert_line(order_create_date="2024-03-08"),
        *[make_line_ordered_on("03-14") for _ in range(3)],
    ]
    hourly = [
        make_alert_line(order_create_date="2024-03-07"),
        *prior_week,
        make_alert_line(),
        make_line_ordered_on("03-15"),
    ]
    trend_rows = sorted(run("alert_rate_trend", trade_hourly=hourly).collect())
    assert len(trend_rows) == 30
    assert trend_rows[-1] == ("Home", date(2024, 3, 15), 2, 1, 0.5, 0.25, 2.0)


def test_partial_month_growth_uses_gmv_per_day(run):
    lines = [make_line_fulfilled_on("02-10", 29), make_line_fulfilled_on("03-10", 28)]
    monthly_growth = run("category_month_growth", trade_daily=lines)
    actual = values(
        monthly_growth, "month_start", "day_count", "gmv_per_day", "growth_factor"
    )
    assert actual[2:] == [
        (JANUARY, 31, 0, None),
        (FEBRUARY, 29, 1, None),
        (MARCH, 14, 2, 2),
    ]


def test_current_month_projection_is_compared_with_summed_targets(run):
    target = {
        "target_month": MARCH,
        "target_kind": "cat1",
        "target_name": "Home",
        "gmv_target": 50,
    }
    lines = [make_line_fulfilled_on("02-10", 5), make_line_fulfilled_on("03-10", 28)]
    assert_same_rows(
        run(
            "category_target_attainment", trade_daily=lines, gmv_targets=[target] * 2
        ).collect(),
        [
            ("Home", FEBRUARY, 5, None, 5.0, None, None),
            ("Home", MARCH, 28, 100, 62.0, 0.28, 0.62),
        ],
    )


def test_trailing_week_window_spans_month_boundary(run):
    lines = [
        make_line_fulfilled_on("02-23", 4),
        make_line_fulfilled_on("02-24", 5),
        make_line_fulfilled_on("03-01", 7),
    ]
    trend_rows = run("category_daily_trend", trade_daily=lines).collect()
    assert len(trend_rows) == 120
    assert [row[3:] for row in trend_rows if row.sales_day == MARCH] == [
        (7, 12, 7, 3.0)
    ]


def test_constant_metric_has_zero_stddev_and_no_influence_on_score(run_on_ranking):
    moments = run_on_ranking("deal_metric_moments").filter(
        "metric_name IN ('orders', 'nmv')"
    )
    assert_same_rows(
        moments.collect(),
        [
            ("orders", 1.0, 3, 3.0, 1.0, 2.0, 4.0, 1.0),
            ("nmv", 0.0, 3, 10.0, 0.0, 10.0, 10.0, None),
        ],
    )


def test_campaign_without_top_sku_has_zero_coverage(run_on_ranking):
    assert_same_rows(
        run_on_ranking(
            "campaign_deal_coverage", campaign_sku_dim=[make_campaign_entry("A")]
        ).collect(),
        [("Spring", 1, 0, 0.0, -1.0, -1.0), ("NOT IN BOWL", 2, 1, 1.0, 0.5, 1.0)],
    )


def test_reports_first_matching_exclusion_reason_per_sku(run):
    overrides_by_sku = {
        "no_recent_sales": {"fulfillment_create_date": "2024-01-14"},
        "no_traffic": {},
        "not_sellable": {"net_order": 1},
        "low_volume": {"net_order": 1.4999, "cat1": "Motors"},
        "dropped_category": {"cat1": " (Motors)"},
        "ranked": {"cat1": None},
    }
    qualifying_volume = {"net_order": 1.5, "net_item": 2}
    result = run(
        "deal_exclusion_reasons",
        trade_daily=[
            make_order_line(sku=sku, **qualifying_volume | overrides)
            for sku, overrides in overrides_by_sku.items()
        ],
        sku_traffic_daily=list(map(views, overrides_by_sku))[2:],
        sku_dim=list(map(product, overrides_by_sku))[3:],
    )
    assert values(result, "sku", "outcome") == [
        (sku, sku) for sku in sorted(overrides_by_sku)
    ]


def test_viewed_sku_is_unsold_if_last_sale_precedes_lookback_window(run):
    result = run(
        "viewed_unsold_skus",
        trade_daily=[
            make_line_fulfilled_on("01-14", 1, sku="A"),
            make_line_fulfilled_on("01-15", 1, sku="B"),
        ],
        sku_traffic_daily=[
            *map(views, "AAB"),
            views("A", 0, "20240310"),
            views("C", 0),
        ],
        sku_dim=list(map(product, "AABC")),
        campaign_sku_dim=[make_campaign_entry("A")] * 2,
    )
    assert result.collect() == [("A", 20, 1, datetime(2024, 1, 14), True)]


def test_referral_ring_links_buyers_transitively_through_shared_codes(run):
    redemptions = [
        (9, "REF1"),
        (5, "REF1"),
        (5, "REF2"),
        (7, "REF2"),
        (8, "REF3"),
        (8, "ref1"),
    ]
    lines = [
        make_order_line(buyer_id=buyer, voucher_code=code, voucher_discount=2)
        for buyer, code in redemptions
    ]
    assert_same_rows(
        run("referral_rings", trade_daily=lines * 2).collect(),
        [*[(buyer, 5, 3, 2, 4, 8) for buyer in (5, 7, 9)], (8, 8, 1, 1, 1, 2)],
    )
