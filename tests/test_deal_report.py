"""Tests for deal ranking and its downstream jobs, against hand-computed or brute-force results."""

from __future__ import annotations

import inspect
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest

from stallwise.catalog import JOBS
from stallwise.plans.deals.candidates import deal_candidates
from stallwise.plans.deals.comparisons import deal_weight_scenarios
from stallwise.plans.deals.metrics import deal_weight_fit
from stallwise.plans.deals.report import deal_ranking, deal_ranking_report
from stallwise.plans.deals.shortlists import deal_slot_selection
from stallwise.settings import DEAL_METRICS, DealRule
from stallwise.sources.warehouse import SourceError
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    read_csv_rows,
    list_data_files,
    sql_rows,
    read_parquet_rows,
    values,
)
from tests.tables import make_campaign_entry, make_order_line, product, views

TOP_ROWS_WITH_SELLERS_SQL = """
    SELECT sku, cat1, cat2, cat3, coalesce(seller_name, 'None'), round(score, 6) AS rounded
    FROM deal_ranking JOIN (
        SELECT
            regexp_replace(trade_daily.sku, '^[[:space:]()'',]+|[()'',]', '', 'g') AS sku,
            min(seller_name) AS seller_name
        FROM trade_daily WHERE ds = '20240314' GROUP BY 1
    ) USING (sku)
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY rounded DESC, cat1, cat2, cat3) = 1
"""

PAST_METRICS_AND_LATER_SALES_SQL = """
    SELECT
        sum(net_order) FILTER (is_past), sum(net_item) FILTER (is_past),
        sum(nmv * exchange_rate) FILTER (is_past), sum(gmv * exchange_rate) FILTER (is_past),
        sum(cart_rule_discount * exchange_rate) FILTER (is_past),
        sum(voucher_discount * exchange_rate) FILTER (is_past),
        (SELECT sum(page_views) FROM sku_traffic_daily AS traffic
            WHERE traffic.sku = lines.sku AND traffic.ds BETWEEN '20240222' AND '20240229'),
        sum(net_item) FILTER (NOT is_past)
    FROM (SELECT *, fulfillment_create_date < '2024-03-01' AS is_past FROM snapshot_lines) AS lines
    WHERE is_fulfilled = 1 AND b2b = 0
        AND fulfillment_create_date >= '2024-01-01' AND fulfillment_create_date < '2024-03-15'
    GROUP BY sku
    HAVING bool_or(is_past)
"""


@pytest.fixture
def shop(tables):
    """Return a source table factory that makes each line's SKU sellable with page views by default."""

    def build_tables(lines: list[dict], **overrides: list[dict]) -> str:
        skus = {row["sku"] for row in lines}
        defaults = {
            "sku_dim": list(map(product, skus)),
            "sku_traffic_daily": list(map(views, skus)),
        }
        return tables(trade_daily=lines, **defaults | overrides)

    return build_tables


def make_sale(sku: str, **overrides) -> dict:
    return make_order_line(**{"sku": sku, "net_order": 2, "net_item": 2} | overrides)


def test_volume_filter_uses_rounded_orders_and_exact_items(spark, shop):
    lines = [
        make_sale("rounded down", net_order="1.4999"),
        make_sale("rounded up", net_order="1.5", nmv="2.01", exchange_rate="0.5"),
        make_sale("one item", net_item=1),
        make_sale("too old", fulfillment_create_date="2024-01-14 23:59:59"),
    ]
    actual = values(deal_candidates(spark, shop(lines)), "sku", "orders", "nmv")
    assert actual == [("rounded up", 2, Decimal("1.01"))]


def test_duplicate_dimension_rows_multiply_sales(spark, shop):
    products = [
        product("twice"),
        product("twice"),
        product("sold out", stock_available=0),
    ]
    lines = [make_order_line(sku="twice"), make_sale("sold out"), make_sale("unknown")]
    candidates_df = deal_candidates(spark, shop(lines, sku_dim=products))
    assert values(candidates_df, "sku", "orders", "gmv", "page_views") == [
        ("twice", 2, 20, 10)
    ]


def test_returns_one_row_per_sku_and_distinct_offer(spark, shop):
    entries = [
        make_campaign_entry("in", campaign_id=1),
        make_campaign_entry("in", campaign_id=2),
        make_campaign_entry("in", campaign_name=None, promo_price_minor=10**10),
        make_campaign_entry("out", sku_status=1),
        make_campaign_entry("out", master_campaign_id=9),
    ]
    candidates_df = deal_candidates(
        spark, shop([make_sale("in"), make_sale("out")], campaign_sku_dim=entries)
    )
    assert values(candidates_df, "sku", "campaign_name", "campaign_price") == [
        ("in", "NOT IN BOWL", "100000000.00"),
        ("in", "Spring", "8.00"),
        ("out", "NOT IN BOWL", "NOT IN BOWL"),
    ]


def test_scores_are_weighted_z_scores_excluding_dropped_categories(spark, shop):
    lines = [
        make_sale("a", net_order=2),
        make_sale("b", net_order=3, cat1=None),
        make_sale("c", net_order=4),
        make_sale("dropped", net_order=1000, cat1=" Motors"),
    ]
    rule = DealRule(
        weights=dict.fromkeys(DEAL_METRICS, 0) | {"orders": 0.6, "gmv": 0.4}
    )
    actual = values(
        deal_ranking(spark, shop(lines), rule=rule), "sku", "gmv_score", "score"
    )
    assert_same_rows(actual, [("a", 0.0, -0.6), ("b", 0.0, 0.0), ("c", 0.0, 0.6)])


def test_single_candidate_with_zero_denominators_scores_zero(spark, shop):
    data_dir = shop(
        [make_sale("S1", gmv=0)], sku_traffic_daily=[views(page_views=None)]
    )
    assert values(
        deal_ranking(spark, data_dir), "page_views", "cr", "g2n", "score"
    ) == [(0,) * 4]


def test_report_sorts_by_score_desc_and_preserves_other_partitions(
    spark, messy_dir, output_dir
):
    deal_ranking_report(
        spark, messy_dir, output_dir=output_dir, as_of=date(2024, 3, 14)
    )
    previous_day_files = list_data_files(output_dir)
    row_count = deal_ranking_report(spark, messy_dir, output_dir=output_dir).count()
    deal_ranking_report(spark, messy_dir, output_dir=output_dir, csv_copy=True)

    sheet_path = Path(output_dir, "deals", "run_date=20240315", "sheet=Output")
    scores = [row["score"] for row in read_parquet_rows(sheet_path)]
    assert len(scores) == row_count > 10
    assert scores == sorted(scores, reverse=True)
    csv_rows = read_csv_rows(Path(output_dir, "deals_csv", "run_date=20240315"))
    assert [float(row["score"]) for row in csv_rows] == scores
    assert previous_day_files < list_data_files(output_dir)


def test_downstream_jobs_can_read_published_reports(
    spark, messy_dir, empty_dir, output_dir
):
    assert (
        sum("reports_dir" in inspect.signature(job).parameters for job in JOBS.values())
        == 9
    )
    deal_ranking_report(spark, messy_dir, output_dir=output_dir)
    with pytest.raises(SourceError, match="no published ranking for 2024-03-14"):
        JOBS["deal_rank_movement"](spark, empty_dir, reports_dir=output_dir)
    deal_ranking_report(
        spark, messy_dir, output_dir=output_dir, as_of=date(2024, 3, 14)
    )
    for job_name in ("deal_rank_movement", "top_deals_per_category"):
        result_df = JOBS[job_name](spark, empty_dir, reports_dir=output_dir)
        assert assert_matches_definition(result_df, job_name, messy_dir) > 0


def test_quarantines_invalid_weight_profiles_with_reason(spark, messy_dir, output_dir):
    result_df = deal_weight_scenarios(spark, messy_dir, output_dir=output_dir, top=1)
    assert values(result_df, "profile_name") == ["contrarian", "standard"]
    invalid_profiles = read_parquet_rows(Path(output_dir, "invalid_weight_profiles"))
    assert {row["profile_name"]: row["reason"] for row in invalid_profiles} == {
        "short": "missing_metric",
        "repeated": "repeated_metric",
        "misspelt": "unknown_metric",
        "nameless": "unknown_metric",
        "blank": "null_weight",
        "heavy": "sum_is_not_1",
    }


@pytest.mark.parametrize(
    ("scale", "per_category", "per_seller"),
    [(None, 2, 1), ("sf0.1", 20, 3), ("sf0.01", 1, 1)],
)
def test_slot_selection_matches_greedy_reference(
    spark, messy_dir, sample_dir, scale, per_category, per_seller
):
    data_dir = sample_dir(scale) if scale else messy_dir
    candidates = sql_rows(TOP_ROWS_WITH_SELLERS_SQL, data_dir, "deal_ranking")
    slot_counts, expected = Counter(), []
    for row in sorted(candidates, key=lambda row: (-row[-1], row[0])):
        category_path, seller = row[1:4], row[4]
        if (
            slot_counts[category_path] < per_category
            and slot_counts[seller] < per_seller
        ):
            slot_counts.update([category_path, seller])
            expected.append((*row, slot_counts[category_path]))

    slots_df = deal_slot_selection(
        spark, data_dir, per_category=per_category, per_seller=per_seller
    )
    assert 0 < len(expected) < len(candidates)
    assert_same_rows(slots_df.collect(), expected)


@pytest.mark.parametrize("scale", [None, "sf0.01"])
def test_fitted_weights_match_numpy_ridge_regression(
    spark, messy_dir, sample_dir, scale
):
    data_dir = sample_dir(scale) if scale else messy_dir
    rows = sql_rows(PAST_METRICS_AND_LATER_SALES_SQL, data_dir, "snapshot_lines")
    *sums, label = np.nan_to_num(np.array(rows, dtype=float)).T
    orders, items, nmv, gmv, _, _, page_views = sums
    ratios = [
        np.divide(
            numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
        )
        for numerator, denominator in [
            (items, page_views),
            (nmv, items),
            (nmv, orders),
            (nmv, gmv),
        ]
    ]
    matrix = np.column_stack([*sums, *ratios, label])
    matrix = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0, ddof=1)
    augmented_matrix = np.vstack([matrix, np.sqrt(0.1 * len(matrix)) * np.eye(11, 12)])
    coefficients = np.linalg.lstsq(augmented_matrix[:, :-1], augmented_matrix[:, -1])[0]
    weights = coefficients.clip(min=0) / coefficients.clip(min=0).sum()

    expected = zip(DEAL_METRICS, coefficients, weights)
    assert_same_rows(deal_weight_fit(spark, data_dir).collect(), expected)
