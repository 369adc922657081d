"""Anomaly scores for an order line's discount mix, relative to the history of similar lines.

A line's mix consists of seven shares of its unit price: one per discount type, and one for the
part of the price gap that no discount explains. Each SKU, seller and voucher has a profile: the
mean and variance of every share over its lines from the preceding days. A line's distance from a
profile is the root mean square of its seven z-scores, so typical lines score about 1.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import DayRange
from stallwise.functions.measures import sum_columns, or_zero, safe_divide
from stallwise.operators.dedupe import deduplicate_lines, filter_latest_lines
from stallwise.operators.joins import Lookup
from stallwise.plans.alerts.rule import is_alerting, price_gap
from stallwise.plans.conditions import is_retail
from stallwise.settings import AlertRule
from stallwise.sources.schemas import DISCOUNT_COLUMNS
from stallwise.sources.warehouse import Warehouse

SHARES = (*DISCOUNT_COLUMNS, "unexplained")

# Maps each distance score to the column that its profiles are grouped by.
PROFILES = {
    "sku_score": "sku",
    "seller_score": "seller_name",
    "voucher_score": "voucher_code",
}

# Weight, in lines, of the marketplace-wide prior that smooths every profile. A new SKU or voucher
# is scored against the marketplace, and one with a long history against its own lines.
PRIOR_LINES = 10

# Added to every variance so that a deviation of two percent of the price is never anomalous.
MIN_VARIANCE = 0.02**2


def _discount_share_columns() -> list[Column]:
    amounts = {kind: or_zero(kind) for kind in DISCOUNT_COLUMNS}
    amounts["unexplained"] = price_gap() - sum_columns(amounts.values())
    return [
        safe_divide(amount, "unit_price").alias(share)
        for share, amount in amounts.items()
    ]


def _clip_shares(history_df: DataFrame) -> DataFrame:
    """Clip historical shares to [-1, 1] so one mistyped price can't inflate a profile's variance."""
    return history_df.withColumns(
        {share: greatest(lit(-1.0), least(lit(1.0), share)) for share in SHARES}
    )


def _explode_by_profile(lines_df: DataFrame) -> DataFrame:
    """Explode each line into one row per profile key, such as ``voucher_code=SAVE``."""
    profile_keys = [concat_ws("=", lit(column), column) for column in PROFILES.values()]
    return lines_df.select(
        "*", posexplode(array(*profile_keys)).alias("position", "profile")
    )


def _aggregate_profiles(history_df: DataFrame) -> DataFrame:
    """Compute each profile's count of ``lines`` and the sum and sum of squares of every share."""
    return (
        _explode_by_profile(_clip_shares(history_df))
        .groupBy("profile")
        .agg(
            count("*").alias("lines"),
            *[F.sum(share).alias(f"{share}_sum") for share in SHARES],
            *[
                F.sum(expr(f"{share} * {share}")).alias(f"{share}_squares")
                for share in SHARES
            ],
        )
    )


def _marketplace_means(profiles_df: DataFrame) -> dict[str, float]:
    """Return the marketplace-wide mean per line for each of the profile sum columns."""
    sum_cols = [
        name for name in profiles_df.columns if name not in ("profile", "lines")
    ]
    mean_exprs = [
        expr(f"coalesce(sum({name}) / sum(lines), 0) AS {name}") for name in sum_cols
    ]
    return profiles_df.agg(*mean_exprs).first().asDict()


def _squared_z_scores(prior_means: Mapping[str, float]) -> dict[str, Column]:
    """Return each share's squared z-score against the profile joined to the line."""
    total_weight = or_zero("lines") + PRIOR_LINES

    def smoothed_mean(name: str) -> Column:
        return (or_zero(name) + PRIOR_LINES * prior_means[name]) / total_weight

    scores = {}
    for share in SHARES:
        mean = smoothed_mean(f"{share}_sum")
        variance = smoothed_mean(f"{share}_squares") - mean * mean + MIN_VARIANCE
        deviation = col(share) - mean
        scores[share] = deviation * deviation / variance
    return scores


def discount_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
    history_days: int = 60,
) -> DataFrame:
    """Score the day's retail lines for discount anomalies against SKU, seller and voucher history.

    ``anomaly_score`` is the mean of the three distances, and ``main_cause`` is the share that
    contributes most. Lines without a voucher share one profile, as do lines without a seller.
    Lines missing either price have no discount mix and aren't scored.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    share_cols = _discount_share_columns()
    is_scorable = is_retail() & (col("unit_price") > 0) & col("paid_price").isNotNull()
    in_lookback = DayRange.before(as_of, history_days).holds("order_create_date")
    history_df = warehouse.latest_snapshot(as_of).filter(is_scorable & in_lookback)
    profiles = Lookup(
        _aggregate_profiles(
            deduplicate_lines(history_df, *PROFILES.values(), *share_cols)
        ),
        ["profile"],
    )

    output_cols = ["order_id", *PROFILES.values(), "unit_price", "paid_price"]
    lines_df = filter_latest_lines(
        warehouse.loads(as_of),
        is_scorable & DayRange(as_of, as_of).holds("order_create_date"),
        *output_cols,
        is_alerting(rule).eqNullSafe(True).alias("is_alerting"),
        *share_cols,
    )
    scored_df = (
        profiles.attach(_explode_by_profile(lines_df), "left")
        .withColumns(_squared_z_scores(_marketplace_means(profiles.rows)))
        .withColumn("distance", sqrt(sum_columns(map(col, SHARES)) / len(SHARES)))
    )
    distances = [
        F.max(when(col("position") == position, col("distance"))).alias(score_col)
        for position, score_col in enumerate(PROFILES)
    ]
    contributions = [
        struct(F.round(F.sum(share), 6).alias("size"), lit(share).alias("share"))
        for share in SHARES
    ]
    return scored_df.groupBy("line_id", *output_cols, "is_alerting").agg(
        *distances,
        avg("distance").alias("anomaly_score"),
        greatest(*contributions)["share"].alias("main_cause"),
    )
