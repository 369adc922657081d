"""Job tests on small inputs, with results calculated by hand independently of the jobs' SQL."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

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

# Under this rule, SKUs with 2, 3 and 4 orders score -1, 0 and 1.
ORDERS_ONLY_RULE = DealRule(weights=dict.fromkeys(DEAL_METRICS, 0) | {"orders": 1})


@pytest.fixture
def run(spark, tables):
    """Return a job runner. By default, every SKU in trade_daily is sellable and has page views."""

    def run_job(name: str, options: dict | None = None, **rows_by_table):
        skus = {row["sku"] for row in rows_by_table.get("trade_daily", [])}
        traffic = [views(sku, ds=ds) for sku in skus for ds in ("20240228", "20240314")]
        default_tables = {
            "sku_dim": list(map(product, skus)),
            "sku_traffic_daily": traffic,
        }
        return JOBS[name](
            spark, tables(**default_tables | rows_by_table), **options or {}
        )

    return run_job


def make_sale(sku: str, orders: int = 2, **overrides) -> dict:
    return make_order_line(sku=sku, net_order=orders, net_item=2, **overrides)


def test_rollup_separates_same_name_categories_and_computes_subtotals(run):
    lines = [
        make_order_line(cat1="A", cat2="x", cat3=None, gmv=10),
        make_order_line(cat1="A", cat2="y", cat3="l", gmv=15, exchange_rate=2),
        make_order_line(cat1="B", cat2="x", cat3="l", gmv=60),
    ]
    rollup = run("category_rollup", trade_daily=lines).drop(
        "orders", "net_items", "nmv"
    )
    assert_same_rows(
        rollup.collect(),
        [
            (0, None, None, None, 100, None, 1.0),
            (1, "A", None, None, 40, 0.4, 0.4),
            (1, "B", None, None, 60, 0.6, 0.6),
            (2, "A", "x", None, 10, 0.25, 0.1),
            (2, "A", "y", None, 30, 0.75, 0.3),
            (2, "B", "x", None, 60, 1.0, 0.6),
            (3, "A", "x", "None", 10, 1.0, 0.1),
            (3, "A", "y", "l", 30, 1.0, 0.3),
            (3, "B", "x", "l", 60, 1.0, 0.6),
        ],
    )


def test_restatement_reports_returns_and_recategorizations_but_not_new_days(run):
    old_snapshot = [
        make_order_line(cat2=name, ds="20240312")
        for name in ("returned", "moved", "steady")
    ]
    new_snapshot = [
        make_order_line(cat2="returned", nmv=0, net_item=0),
        make_order_line(cat2=None),
        make_order_line(cat2="steady"),
    ]
    new_snapshot.append(
        make_order_line(cat2="steady", fulfillment_create_date="2024-03-13")
    )
    march = date(2024, 3, 1)
    assert_same_rows(
        run("category_restatement", trade_daily=old_snapshot + new_snapshot).collect(),
        [
            ("Home", "returned", march, 10, 0, 10, -10, 0, -1),
            ("Home", "moved", march, 10, -10, 10, -10, -1, -1),
            ("Home", "None", march, 0, 10, 0, 10, 1, 1),
        ],
    )


def test_rank_movement_labels_skus_as_entered_left_up_or_down(run):
    old_snapshot = [
        make_sale(sku, n, ds="20240313")
        for sku, n in {"fell": 4, "left": 3, "rose": 2}.items()
    ]
    new_snapshot = [
        make_sale(sku, n) for sku, n in {"rose": 4, "fell": 3, "entered": 2}.items()
    ]
    movement = run(
        "deal_rank_movement",
        {"rule": ORDERS_ONLY_RULE},
        trade_daily=old_snapshot + new_snapshot,
    )
    assert_same_rows(
        movement.collect(),
        [
            ("rose", -1.0, 1.0, 3, 1, 2, "up"),
            ("fell", 1.0, 0.0, 1, 2, -1, "down"),
            ("left", 0.0, None, 2, None, None, "left"),
            ("entered", None, -1.0, None, 3, None, "entered"),
        ],
    )


def test_clipping_removes_masked_outlier_in_second_iteration(run):
    lines = [
        make_sale(f"S{n}", nmv=nmv)
        for n, nmv in enumerate([9, 11] * 8 + [10, 100, 10_000])
    ]
    moments = run("clipped_metric_moments", trade_daily=lines)
    assert_same_rows(
        moments.filter("metric_name IN ('nmv', 'orders')").collect(),
        [("nmv", 2, 17, 2, 10.0, 1.0), ("orders", 0, 19, 0, 2.0, 0.0)],
    )


def test_stock_is_short_only_when_cover_is_below_remaining_campaign_days(run):
    stock_by_sku = {"short": 9, "just enough": 10, "out": 0, "unknown": None}
    stock_cover = run(
        "campaign_stock_cover",
        trade_daily=[make_order_line(sku=sku, net_item=120) for sku in stock_by_sku]
        * 2,
        sku_dim=[
            product(sku, stock_available=n)
            for sku, n in [*stock_by_sku.items(), ("short", 99)]
        ],
        campaign_sku_dim=[
            make_campaign_entry(sku, ends_at="2024-03-19 00:01") for sku in stock_by_sku
        ]
        + [make_campaign_entry("over", ends_at="2024-03-15")],
    )
    assert_same_rows(
        stock_cover.collect(),
        [
            ("short", 5, 9, 120, 4.5, "short"),
            ("just enough", 5, 10, 120, 5.0, "ok"),
            ("out", 5, 0, 120, 0.0, "out"),
            ("unknown", 5, None, 120, None, "unknown"),
        ],
    )


def test_reconciliation_uses_hourly_feed_as_of_6am(run):
    daily = [
        make_order_line(line_id=1, paid_price=None),
        make_order_line(line_id=2, nmv=7),
        *[make_order_line(line_id=3)] * 2,
    ]
    hourly = [
        make_order_line(line_id=1, paid_price=None, loaded_at="2024-03-15 06:00"),
        make_order_line(line_id=1, nmv=0, loaded_at="2024-03-15 07:00"),
        make_order_line(line_id=2, nmv=5, order_create_date="2024-03-02"),
        make_order_line(
            line_id=4, nmv=3, exchange_rate=2, order_create_date="2024-03-02"
        ),
    ]
    result = run("hourly_daily_reconciliation", trade_daily=daily, trade_hourly=hourly)
    expected = [(date(2024, 3, 1), 1, 1, 1, 0, 12), (date(2024, 3, 2), 0, 0, 0, 1, -6)]
    assert values(result, *result.columns) == expected


def test_delay_profile_reports_200_hour_delay_exactly(run):
    def make_version(line_id: int, loaded_at: str) -> dict:
        return make_alert_line(
            line_id=line_id, order_create_date="2024-03-05 10:30", loaded_at=loaded_at
        )

    hourly = [make_version(n, "2024-03-05 11:00") for n in (1, 2, 3)]
    hourly += [make_version(1, "2024-03-07 11:00"), make_version(4, "2024-03-13 19:00")]
    delays = run("alert_delay_profile", trade_hourly=hourly).drop("business_type")
    assert values(delays, *delays.columns) == [(0, 3, 0, 0, 0.75), (200, 1, 1, 9, 1.0)]


def test_backtest_ranks_by_total_nmv_despite_split_listings_and_duplicates(run):
    past_fields = {"fulfillment_create_date": "2024-02-20"}
    lines = [
        *[
            make_sale("split", 2, nmv=60, cat4=listing, **past_fields)
            for listing in ("old", "new")
        ],
        make_sale("repeated", 3, nmv=100, **past_fields),
        make_order_line(sku="split", nmv=30),
        make_order_line(sku="repeated", nmv=10),
    ]
    products = [product("split"), product("repeated"), product("repeated")]
    options = {"rule": ORDERS_ONLY_RULE, "bands": 2}
    bands = run("deal_ranking_backtest", options, trade_daily=lines, sku_dim=products)
    assert values(bands, "ranked_by", "band", "later_nmv", "cumulative_share") == [
        ("deal_score", 1, 10, 0.25),
        ("deal_score", 2, 30, 1.0),
        ("nmv_alone", 1, 30, 0.75),
        ("nmv_alone", 2, 10, 1.0),
    ]


def test_blind_spots_exclude_line_updated_to_another_order_date(run):
    redated_line, same_day_line = (
        make_alert_line(line_id=n, voucher_code=None) for n in (1, 2)
    )
    later_load = {"loaded_at": "2024-03-15 12:00"}
    hourly = [
        redated_line,
        redated_line | later_load | {"order_create_date": "2024-03-14"},
        same_day_line,
        same_day_line | later_load,
    ]
    blind_spots = run("alert_blind_spots", trade_hourly=hourly)
    assert values(blind_spots, "line_id", "missing_fields") == [(2, "voucher_code")]


def test_voucher_exposure_includes_non_alerting_lines(run):
    small_discount = {"paid_price": 8, "voucher_discount": 2}
    lines = [
        *[make_alert_line(order_id=1, buyer_id=7)] * 2,
        make_alert_line(order_id=1, buyer_id=8, **small_discount),
        make_alert_line(order_id=2, buyer_id=7, exchange_rate=3, **small_discount),
        *[
            make_alert_line(order_id=order_id, buyer_id=None, **small_discount)
            for order_id in (3, 4, 5)
        ],
        make_alert_line(voucher_code="HARMLESS", **small_discount),
    ]
    exposure = run("voucher_exposure", trade_daily=lines).drop(
        "first_used", "last_used"
    )
    assert exposure.collect() == [("SAVE", 6, 1, 5, 2, 2, 23)]


def test_review_precision_uses_latest_non_null_verdict(run):
    hourly = [make_alert_line(line_id=n) for n in (1, 2, 3, 4)] + [
        make_alert_line(line_id=5, paid_price=6)
    ]
    verdicts = {1: [1], 2: [1, 0], 3: [0, 1, None], 5: [1], 99: [1]}
    reviews = [
        {
            "line_id": line_id,
            "reviewed_at": f"2024-03-15 1{hour}:00",
            "is_abuse": verdict,
        }
        for line_id, verdict_history in verdicts.items()
        for hour, verdict in enumerate(verdict_history)
    ]
    weekly_precision = run(
        "alert_review_precision", trade_hourly=hourly, discount_reviews=reviews * 2
    )
    expected = (date(2024, 3, 11), "Home", 4, 2, 1, 1, Decimal(4), 2 / 3, 2 / 3)
    assert_same_rows(weekly_precision.collect(), [expected])


def test_stockout_forward_fills_levels_and_estimates_loss_from_in_stock_average(run):
    levels = {
        "20231001": 0,
        "20231201": 5,
        "20240201": 0,
        "20240205": None,
        "20240208": -1,
    }
    levels |= {"20240211": 3, "20240305": 0, "20240315": 9}
    stock = [
        {"sku": "S1", "opening_stock": units, "ds": ds} for ds, units in levels.items()
    ]
    stock.append({"sku": "never", "opening_stock": 0, "ds": "20240313"})
    lines = [make_order_line(net_item=8, nmv=80)] * 2 + [
        make_order_line(order_create_date="2024-02-03", net_item=99)
    ]
    stockouts = run("stockout_lost_sales", trade_daily=lines, sku_stock_daily=stock * 2)
    assert values(stockouts, *stockouts.columns) == [
        ("S1", date(2024, 2, 1), date(2024, 2, 10), 10, 40, 2.0, 20.0),
        ("S1", date(2024, 3, 5), date(2024, 3, 14), 10, 40, 2.0, 20.0),
        ("never", date(2024, 3, 13), date(2024, 3, 14), 2, 0, None, None),
    ]


def stock_levels(sku: str | None, levels: dict) -> list[dict]:
    return [
        {"sku": sku, "opening_stock": units, "ds": ds} for ds, units in levels.items()
    ]


def test_stockout_spans_repeated_levels_gaps_and_period_start(run, as_if_large):
    stock = [
        *stock_levels(
            "across", {"20240114": 5, "20240115": 0, "20240116": 0, "20240119": 2}
        ),
        *stock_levels(
            "flicker", {"20240311": 1, "20240312": 0, "20240313": 1, "20240314": -1}
        ),
        *stock_levels("old", {"20200101": 4, "20200102": 0, "20200103": None}),
        *stock_levels("refilled", {"20231231": 0, "20240116": 3, "20240117": 2}),
        *stock_levels("steady", {"20231230": 0, "20231231": 7, "20240201": 7}),
        *stock_levels("unknown", {"20240201": None}),
    ]
    stockouts = run("stockout_lost_sales", sku_stock_daily=stock + stock[::-1])
    assert values(stockouts, *stockouts.columns) == [
        ("across", date(2024, 1, 15), date(2024, 1, 18), 4, 56, 0.0, 0.0),
        ("flicker", date(2024, 3, 12), date(2024, 3, 12), 1, 2, 0.0, 0.0),
        ("flicker", date(2024, 3, 14), date(2024, 3, 14), 1, 2, 0.0, 0.0),
        ("old", date(2024, 1, 15), date(2024, 3, 14), 60, 0, None, None),
        ("refilled", date(2024, 1, 15), date(2024, 1, 15), 1, 59, 0.0, 0.0),
    ]


def test_stockout_sorts_invalid_partition_dates_lexicographically(run):
    # The malformed ds values are synthetic test data.
    levels = {None: 0, "": 0, "2024-02-20": 5, "20240132": 0, "20240201": 5}
    levels |= {"20240210": 5, "20240210a": 5, "20240210b": 0, "20240213": 1}
    levels |= {"20240229": 1, "20240230": 0, "20240301": 1, "20240314x": 0}
    stockouts = run("stockout_lost_sales", sku_stock_daily=stock_levels("S1", levels))
    assert values(stockouts, "first_day", "last_day", "stocked_days") == [
        (date(2024, 2, 11), date(2024, 2, 12), 58)
    ]


def test_stockout_treats_null_and_empty_skus_as_distinct_keys(run):
    levels = {"20240301": 1, "20240302": 1, "20240305": 0}
    stock = stock_levels(None, levels) + stock_levels("", levels)
    lines = [
        make_order_line(sku=None, net_item=2),
        make_order_line(sku="", net_item=None, nmv=6),
        make_order_line(sku="unlisted"),
    ]
    stockouts = run("stockout_lost_sales", trade_daily=lines * 2, sku_stock_daily=stock)
    assert values(
        stockouts, "sku", "out_days", "stocked_days", "lost_items", "lost_nmv"
    ) == [
        (None, 10, 4, 5.0, 25.0),
        ("", 10, 4, 0.0, 15.0),
    ]


def test_abuse_risk_is_estimated_per_voucher_family_from_prior_reviews(run):
    def make_past_alert(line_id: int, code: str) -> dict:
        return make_alert_line(
            line_id=line_id, voucher_code=code, order_create_date="2024-03-10"
        )

    hourly = [
        make_past_alert(1, "LEAK1"),
        make_past_alert(2, "OK1"),
        make_past_alert(3, "OK2"),
        make_alert_line(line_id=9, paid_price=10),
    ]
    hourly += [
        make_alert_line(line_id=n, voucher_code=code)
        for n, code in {4: "LEAK7", 5: "OK"}.items()
    ]
    hourly.append(make_alert_line(line_id=6, voucher_code=None, paid_price=8))
    earlier_date, today = "2024-03-11", "2024-03-15"
    verdicts = {
        1: (1, earlier_date),
        2: (0, earlier_date),
        3: (1, today),
        5: (1, today),
    }
    reviews = [
        {"line_id": n, "is_abuse": verdict, "reviewed_at": reviewed_at}
        for n, (verdict, reviewed_at) in verdicts.items()
    ]
    queue = run("abuse_review_queue", trade_hourly=hourly, discount_reviews=reviews)
    assert_same_rows(
        values(queue, "line_id", "abuse_risk", "expected_loss", "is_abuse"),
        [(4, 3.5 / 6, 5.25, None), (5, 2.5 / 6, 3.75, True), (6, 0.5, 1.0, None)],
    )
