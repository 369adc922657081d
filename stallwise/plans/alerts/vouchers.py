"""Voucher abuse analysis: cost of vouchers that trigger alerts, and referral ring detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, when

from stallwise.clock import today
from stallwise.functions.measures import (
    MONEY_TYPE,
    to_reporting_currency,
    sum_in_reporting_currency,
    or_zero,
    total,
)
from stallwise.operators.components import connected_components
from stallwise.operators.dedupe import deduplicate_lines
from stallwise.operators.joins import join_lookup
from stallwise.plans.alerts.rule import is_alerting, is_referral
from stallwise.plans.conditions import is_retail
from stallwise.settings import AlertRule
from stallwise.sources.scratch import stage
from stallwise.sources.warehouse import Warehouse


def voucher_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Compute total cost, usage and maximum orders per buyer for each voucher with an alert.

    The metrics cover all retail lines with the code, whether or not they alert. A semi join on
    the alerting codes runs first, so lines with other vouchers are never shuffled.
    """
    as_of = as_of or today()
    snapshot = Warehouse(spark, data_dir).latest_snapshot(as_of)
    alerting_codes = (
        snapshot.filter(is_alerting(rule)).select("voucher_code").distinct()
    )
    redemptions = snapshot.filter(is_retail() & ~is_referral(rule))
    lines = deduplicate_lines(
        join_lookup(redemptions, alerting_codes, ["voucher_code"], "left_semi"),
        "voucher_code",
        "buyer_id",
        "order_id",
        "order_create_date",
        "voucher_discount",
        "exchange_rate",
        is_alerting(rule).alias("alerts"),
    )
    orders = lines.groupBy("voucher_code", "buyer_id", "order_id").agg(
        count("*").alias("line_count"),
        count_if("alerts").alias("alert_lines"),
        sum_in_reporting_currency("voucher_discount").alias("voucher_cost"),
        F.min("order_create_date").alias("first_used"),
        F.max("order_create_date").alias("last_used"),
    )
    period_aggs = [
        F.min("first_used").alias("first_used"),
        F.max("last_used").alias("last_used"),
    ]
    by_buyer_and_by_order = orders.groupingSets(
        [["voucher_code", "buyer_id"], ["voucher_code", "order_id"]],
        *orders.columns[:3],
    ).agg(
        count("*").alias("orders"),
        *[
            F.sum(name).alias(name)
            for name in ("line_count", "alert_lines", "voucher_cost")
        ],
        *period_aggs,
    )

    def get_order_metric(name: str) -> Column:
        return when(isnotnull("order_id"), col(name))

    return by_buyer_and_by_order.groupBy("voucher_code").agg(
        total(get_order_metric("line_count")).alias("line_count"),
        total(get_order_metric("alert_lines")).alias("alert_lines"),
        count("order_id").alias("order_count"),
        count("buyer_id").alias("buyer_count"),
        or_zero(F.max(when(isnotnull("buyer_id"), col("orders")))).alias(
            "max_buyer_orders"
        ),
        total(get_order_metric("voucher_cost"), MONEY_TYPE).alias("voucher_cost"),
        *period_aggs,
    )


def referral_rings(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Find connected components of buyers who share referral codes, which the alert excludes.

    Returns each buyer with their ring's totals; the ring id is its smallest buyer_id. Edges link
    each user of a code to its smallest buyer_id rather than to every other user, so the edge count
    grows linearly with redemptions, not quadratically.
    """
    as_of = as_of or today()
    snapshot = Warehouse(spark, data_dir).latest_snapshot(as_of)
    referrals = snapshot.filter(is_referral(rule) & col("buyer_id").isNotNull())
    redemptions = stage(
        deduplicate_lines(
            referrals, "buyer_id", "voucher_code", "voucher_discount", "exchange_rate"
        )
        .groupBy("buyer_id", "voucher_code")
        .agg(
            count("*").alias("lines"),
            F.sum(to_reporting_currency("voucher_discount")).alias("cost"),
        )
    )
    anchors = redemptions.groupBy("voucher_code").agg(F.min("buyer_id").alias("anchor"))
    edges = join_lookup(redemptions, anchors, ["voucher_code"])
    components = connected_components(edges, "buyer_id", "anchor")

    # Count each code only for its anchor buyer, so it counts once per ring.
    buyers = edges.groupBy("buyer_id").agg(
        count_if(col("buyer_id") == col("anchor")).alias("codes"),
        F.sum("lines").alias("lines"),
        F.sum("cost").alias("cost"),
    )
    members = buyers.join(
        components.withColumnRenamed("node", "buyer_id"), "buyer_id", "left"
    )
    members = stage(members.withColumn("component", coalesce("component", "buyer_id")))
    rings = members.groupBy("component").agg(
        F.min("buyer_id").alias("ring_id"),
        count("*").alias("ring_buyers"),
        F.sum("codes").alias("ring_codes"),
        F.sum("lines").alias("ring_lines"),
        total("cost", MONEY_TYPE).alias("ring_voucher_cost"),
    )
    return join_lookup(
        members.select("buyer_id", "component"), rings, ["component"]
    ).drop("component")
