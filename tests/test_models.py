"""Test the modeling jobs for accuracy on held-out data and for target leakage."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from stallwise.plans.alerts.anomalies import discount_anomaly_scores
from stallwise.plans.alerts.fulfillment import fulfillment_risk
from stallwise.plans.alerts.reviews import abuse_review_queue
from stallwise.plans.campaigns.elasticity import price_elasticity
from stallwise.plans.campaigns.recommendation import (
    optimal_discount,
    campaign_price_recommendation,
)
from stallwise.plans.campaigns.response_backtest import campaign_response_backtest
from stallwise.plans.deals.segments import FEATURES, sku_segments
from stallwise.plans.targets.forecast import (
    category_gmv_forecast,
    forecast_daily_series,
)
from stallwise.plans.upkeep.products import missing_category_prediction
from tests.messy import generate_messy_tables
from tests.support import assert_same_rows, sql_rows, values
from tests.tables import (
    make_alert_line,
    make_campaign_entry,
    make_order_line,
    product,
    views,
    write_rows,
)


def as_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    mean_rank = scores.rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def test_series_forecast_is_robust_to_sale_day_outlier():
    series = (1000 + 2 * np.arange(120)) * np.resize(
        [1.2, 0.9, 0.8, 0.8, 0.9, 1.1, 1.3], 120
    )
    history = series[:106].copy()
    history[90] *= 5
    assert forecast_daily_series(history, 14) == pytest.approx(series[106:], rel=0.01)


def test_forecast_beats_baseline(spark, sample_dir):
    pdf = as_pandas(category_gmv_forecast(spark, sample_dir("sf0.1")))
    actual = pdf.actual_gmv.astype(float)
    assert (pdf.forecast_gmv - actual).abs().sum() < 0.9 * (
        pdf.baseline_gmv - actual
    ).abs().sum()


def test_forecast_beats_baseline_on_large_synthetic_dataset(spark, tables):
    rng = np.random.default_rng(5)
    weekday_factors = np.resize([1.0, 1.1, 1.3, 1.2, 0.8, 0.8, 0.8], 120)
    sale_factors = np.where(np.isin(np.arange(120), [26, 56, 85]), 3, 1)
    day_weights = weekday_factors * sale_factors * np.linspace(1, 1.25, 120)
    days = rng.choice(120, 125_000, p=day_weights / day_weights.sum())
    assert (days < 106).sum() > 100_000
    base_line = make_order_line()
    dates = pd.date_range("2023-11-16", periods=120).to_pydatetime()
    lines = [
        base_line
        | {"cat1": f"c{cat}", "gmv": gmv, "fulfillment_create_date": dates[day]}
        for day, cat, gmv in zip(
            days.tolist(),
            rng.zipf(1.6, len(days)) % 30,
            rng.lognormal(3, 1, len(days)).round(2),
        )
    ]
    pdf = as_pandas(category_gmv_forecast(spark, tables(trade_daily=lines)))
    actual = pdf.actual_gmv.astype(float)
    errors = pdf[["forecast_gmv", "baseline_gmv"]].sub(actual, axis=0).abs().sum()
    assert errors.forecast_gmv < 0.9 * errors.baseline_gmv
    assert pdf.forecast_gmv.sum() == pytest.approx(actual.sum(), rel=0.1)


def test_forecast_is_nonzero_for_intermittent_demand(spark, tables):
    days = pd.date_range(end="2024-03-14", periods=120).to_pydatetime()
    lines = [make_order_line(gmv=1000, fulfillment_create_date=day) for day in days]
    lines += [
        make_order_line(cat1="Rare", gmv=40, fulfillment_create_date=day)
        for day in days[::4]
    ]
    forecast_df = category_gmv_forecast(spark, tables(trade_daily=lines)).where(
        "cat1 = 'Rare'"
    )
    assert values(forecast_df, "forecast_gmv") == pytest.approx([10] * 14, rel=0.1)


def test_forecast_has_no_leakage_from_holdout_period(spark, tables):
    lines = generate_messy_tables(seed=3)["trade_daily"]
    cutoff = datetime(2024, 3, 1)
    train_lines = [
        row for row in lines if (row["fulfillment_create_date"] or cutoff) < cutoff
    ]
    data_dir = tables(trade_daily=[*lines, make_order_line(cat1="New in March")])
    forecast_df = category_gmv_forecast(spark, data_dir)
    train_only_forecast_df = category_gmv_forecast(
        spark, tables(trade_daily=train_lines)
    )
    columns = ["forecast_gmv", "cat1", "sales_day"]
    assert values(forecast_df, *columns) == values(train_only_forecast_df, *columns)
    assert values(forecast_df, "forecast_gmv")[0] >= 0

    sql = """
        SELECT
            cat1, day, coalesce(sum(gmv) FILTER (sales_day = day), 0),
            coalesce(sum(gmv) FILTER (sales_day BETWEEN '2024-02-02' AND '2024-02-29'), 0) / 28e0
        FROM (SELECT *, DATE '2024-03-01' + unnest(range(14))::INT AS day FROM target_sales)
        GROUP BY cat1, day HAVING min(sales_day) < '2024-03-01'
    """
    expected = sql_rows(sql, data_dir, "target_sales")
    assert_same_rows(forecast_df.drop("forecast_gmv").collect(), expected)


def test_fulfillment_risk_is_discriminative_and_calibrated(spark, sample_dir):
    pdf = as_pandas(fulfillment_risk(spark, sample_dir("sf0.1")))
    is_unfulfilled = pdf.is_unfulfilled == 1
    assert area_under_curve(pdf.risk, is_unfulfilled) > 0.75
    assert pdf.risk.mean() == pytest.approx(is_unfulfilled.mean(), abs=0.02)


def test_abuse_risk_beats_alert_rule_on_current_day_reviews(spark, sample_dir):
    pdf = as_pandas(
        abuse_review_queue(spark, sample_dir("sf0.1")).dropna(subset="is_abuse")
    )
    alert_auc = area_under_curve(pdf.is_alerting, pdf.is_abuse)
    assert (
        len(pdf) > 400
        and area_under_curve(pdf.abuse_risk, pdf.is_abuse) > alert_auc + 0.05
    )


def test_fulfillment_risk_has_no_target_leakage(spark, tables):
    lines = generate_messy_tables(seed=3)["trade_daily"]

    def flip_outcome(row: dict) -> dict:
        if row["order_create_date"] < datetime(2024, 2, 1) or row[
            "is_fulfilled"
        ] not in (0, 1):
            return row
        null_fields = dict.fromkeys(
            ["fulfillment_create_date", "nmv", "net_order", "net_item"]
        )
        return row | null_fields | {"is_fulfilled": 1 - row["is_fulfilled"]}

    data_dir = tables(trade_daily=lines)
    scored_df = fulfillment_risk(spark, data_dir)
    flipped_df = fulfillment_risk(
        spark, tables(trade_daily=list(map(flip_outcome, lines)))
    )
    assert_same_rows(
        values(scored_df, "line_id", "risk"), values(flipped_df, "line_id", "risk")
    )
    assert all(0 < risk < 1 for risk in values(scored_df, "risk"))

    sql = """
        SELECT line_id, 1 - is_fulfilled FROM snapshot_lines
        WHERE b2b = 0 AND is_fulfilled IN (0, 1) AND strftime(order_create_date, '%Y%m') = '202402'
    """
    expected = sql_rows(sql, data_dir, "snapshot_lines")
    assert_same_rows(values(scored_df, "line_id", "is_unfulfilled"), expected)


def test_category_prediction_is_accurate_on_held_out_skus(spark, sample_dir):
    pdf = as_pandas(missing_category_prediction(spark, sample_dir("sf0.1")))
    assert pdf.predicted_cat1.notna().all()
    labeled_pdf = pdf.dropna()
    assert (labeled_pdf.predicted_cat1 == labeled_pdf.known_cat1).mean() > 0.9


def test_category_prediction_depends_only_on_product_name(spark, tables):
    train_rows = [
        product("1", product_name="Desk Lamp", cat1="Home", updated_at="2024-03-07"),
        product("2", product_name="Toy Train", cat1="", updated_at="2024-03-07"),
    ]
    inference_rows = [
        product("a", product_name="TRAIN set", cat1="Home", updated_at="2024-03-08"),
        product("b", product_name="train SET", cat1=None, updated_at="2024-01-01"),
        product("c", product_name="lamp", cat1="Garden"),
        product("d", product_name="", cat1=None),
        product("nameless", product_name=None, cat1=None),
    ]

    def predict_categories(rows: list[dict]) -> dict[str, str]:
        predictions_df = missing_category_prediction(spark, tables(sku_dim=rows))
        return dict(values(predictions_df, "sku", "predicted_cat1"))

    predictions = predict_categories(train_rows + inference_rows)
    assert predictions.pop("d") in ("Home", "")
    assert predictions == {"a": "", "b": "", "c": "Home"}
    assert predict_categories(train_rows[:1] + inference_rows) == dict.fromkeys(
        "abcd", "Home"
    )
    assert predict_categories(inference_rows) == dict.fromkeys("abcd", None)


def test_token_features_do_not_collide_with_many_categories(spark, tables):
    words = [
        "".join(letters) for letters in itertools.product("abcdefghijklmnop", repeat=3)
    ]
    rows = [product(w, product_name=w, cat1=w, updated_at="2024-01-01") for w in words]
    rows += [
        product(f"{word}?", product_name=f"{word} unseen", cat1=word) for word in words
    ]
    predictions_df = missing_category_prediction(spark, tables(sku_dim=rows))
    assert values(predictions_df, "known_cat1", "predicted_cat1") == list(
        zip(words, words)
    )


def test_segments_are_compact_and_assign_skus_to_nearest_centroid(spark, sample_dir):
    pdf = as_pandas(sku_segments(spark, sample_dir("sf0.1")))
    features = np.log1p(pdf[list(FEATURES)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(pdf.segment_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[pdf.index, pdf.segment_no - 1]
    assert (assigned_distances == distances.min(axis=1)).mean() > 0.97
    assert assigned_distances.sum() < 0.4 * (features.to_numpy() ** 2).sum()


def test_skus_with_identical_features_share_segment_on_small_input(spark, tables):
    lines = [
        make_order_line(sku="a"),
        make_order_line(sku="b"),
        make_order_line(sku="c", nmv=500),
    ]
    actual = values(sku_segments(spark, tables(trade_daily=lines)), "sku", "segment_no")
    assert actual == [("a", 2), ("b", 2), ("c", 1)]


def test_discount_anomaly_score_is_relative_to_sku_history(spark, tables):
    bundled = {
        "bundle_discount": 3,
        "paid_price": 7,
        "voucher_discount": 0,
        "voucher_code": None,
    }
    history = [make_order_line(sku="plain") for _ in range(200)]
    history += [make_order_line(sku="bundled", **bundled) for _ in range(200)]
    today_lines = [
        make_alert_line(line_id=1, sku="bundled", **bundled),
        make_alert_line(line_id=2, sku="plain", **bundled),
        make_alert_line(line_id=3, sku="plain", **bundled | {"bundle_discount": 0}),
    ]
    scores_df = discount_anomaly_scores(
        spark, tables(trade_daily=history, trade_hourly=today_lines)
    )
    ranked = values(scores_df, "anomaly_score", "line_id", "main_cause", "is_alerting")
    assert [row[1] for row in ranked] == [1, 2, 3]
    assert [row[2:] for row in ranked[1:]] == [
        ("bundle_discount", False),
        ("unexplained", False),
    ]


def test_anomaly_score_scales_linearly_for_extreme_discounts(spark, tables):
    today_lines = [
        make_alert_line(line_id=n, voucher_discount=10 * n, paid_price=10 - 10 * n)
        for n in (2, 100)
    ]
    data_dir = tables(
        trade_daily=[make_order_line() for _ in range(20)], trade_hourly=today_lines
    )
    (_, score_2x), (_, score_100x) = values(
        discount_anomaly_scores(spark, data_dir), "line_id", "anomaly_score"
    )
    assert score_100x == pytest.approx(50 * score_2x)


def test_recovers_known_price_elasticity(spark, tables):
    weekly_sales = {"2024-03-03": (10, 4), "2024-03-04": (5, 16)}
    lines = [
        make_order_line(
            sku=sku,
            order_create_date=day,
            unit_price=price,
            net_item=items * popularity,
        )
        for sku, popularity in {"slow": 1, "fast": 50}.items()
        for day, (price, items) in weekly_sales.items()
    ]
    result_df = price_elasticity(
        spark, tables(trade_daily=[*lines, make_order_line(sku="one price")])
    )
    assert result_df.collect() == [("Home", 2, 4, -2.0)]


def test_optimal_discount_maximizes_revenue(frame):
    cases = itertools.product([0, 0.5, 1, 1.5, 4, 50], [0, 3, 10], [1, 11, 1000])
    df = frame(cases, "response double, demand double, stock bigint")
    discount_col = optimal_discount(col("response"), col("demand"), col("stock"), 0.4)
    for response, demand, stock, discount in df.select("*", discount_col).collect():
        candidates = np.array([discount, *np.linspace(0, 0.4, 401)])
        revenue = (1 - candidates) * np.minimum(
            stock, demand * (1 + response * candidates)
        )
        assert 0 <= discount <= 0.4 and revenue[0] == pytest.approx(revenue.max())


def test_recommends_discount_given_past_uplift_and_sufficient_stock(spark, tables):
    lines, entries = [], []
    for i, sku in enumerate(["ample", "scarce"]):
        start = datetime(2024, 2, 1 + 14 * i)
        entries.append(
            make_campaign_entry(sku, starts_at=start, ends_at=start + timedelta(7))
        )
        for day in pd.date_range(end="2024-03-14", periods=120).to_pydatetime():
            items = 16 if start <= day < start + timedelta(7) else 10
            lines.append(
                make_order_line(
                    sku=sku, order_create_date=day, net_item=items, nmv=10 * items
                )
            )
    data_dir = tables(
        trade_daily=lines,
        campaign_sku_dim=entries,
        sku_dim=[
            product("ample", stock_available=9999),
            product("scarce", stock_available=50),
        ],
        sku_traffic_daily=[views("ample"), views("scarce")],
    )
    result_df = campaign_price_recommendation(spark, data_dir, top_percent=100)
    assert_same_rows(
        values(
            result_df,
            "sku",
            "response",
            "recommended_price",
            "expected_items",
            "expected_nmv",
        ),
        [
            ("ample", 3.0, Decimal("6.67"), 140.0, 2800 / 3),
            ("scarce", 3.0, 10, 50.0, 500.0),
        ],
    )

    new_entries = [
        make_campaign_entry("other", ends_at=end)
        for end in ["2024-03-17 06:00"] * 2 + ["2999-01-01"]
    ]
    write_rows(
        Path(data_dir, "campaign_sku_dim.parquet"),
        "campaign_sku_dim",
        entries + new_entries,
    )
    three_day_df = campaign_price_recommendation(spark, data_dir, top_percent=100)
    assert values(three_day_df, "regular_nmv") == pytest.approx([300, 300])


def test_price_response_beats_constant_uplift_on_held_out_campaigns(spark, sample_dir):
    bands_pdf = as_pandas(campaign_response_backtest(spark, sample_dir("sf0.1")))
    predictions = bands_pdf[["by_response", "by_constant_uplift"]]
    errors = predictions.sub(bands_pdf.actual_items, axis=0).abs().sum()
    assert errors.by_response < 0.8 * errors.by_constant_uplift


def test_campaign_backtest_uses_leave_one_out_predictions(spark, tables):
    promo_sales = {"2024-02-01": (900, 12), "2024-02-10": (600, 30)}
    lines = [
        make_order_line(
            order_create_date=day, net_item=promo_sales.get(f"{day:%F}", (0, 10))[1]
        )
        for day in pd.date_range(end="2024-03-14", periods=120).to_pydatetime()
    ]
    entries = [
        make_campaign_entry(
            campaign_id=price,
            promo_price_minor=price,
            starts_at=day,
            ends_at=day + timedelta(1),
        )
        for day, (price, _) in zip(
            map(datetime.fromisoformat, promo_sales), promo_sales.values()
        )
    ]
    bands_df = campaign_response_backtest(
        spark, tables(trade_daily=lines, campaign_sku_dim=entries)
    )
    assert_same_rows(
        bands_df.collect(),
        [(900, 0, 1, 10.0, 12.0, 15.0, 30.0), (600, 40, 1, 10.0, 30.0, 18.0, 12.0)],
    )
