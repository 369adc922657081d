"""Evaluate alerts against manual review verdicts and prioritize lines for review.

Reviewed lines aren't a random sample, so these metrics describe the reviewed lines only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    regexp_replace,
    trunc,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import DayRange, to_date_column, moment
from stallwise.functions.measures import (
    MONEY_TYPE,
    to_reporting_currency,
    safe_divide,
    total,
)
from stallwise.functions.text import fill_name_columns
from stallwise.operators.dedupe import latest_lines, filter_latest_lines
from stallwise.operators.joins import Lookup
from stallwise.plans.alerts.rule import is_alerting, price_gap
from stallwise.plans.conditions import is_retail
from stallwise.settings import AlertRule
from stallwise.sources.scratch import stage
from stallwise.sources.warehouse import Warehouse

# Prior weight, in reviews, used to smooth a group's abuse rate toward its parent group's rate.
PRIOR_REVIEWS = 5


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest ``is_abuse`` verdict per line_id, ignoring undecided reviews."""
    decided = reviews.filter(col("is_abuse").isin(0, 1))
    latest_verdict = max_by("is_abuse", "reviewed_at") == 1
    return decided.groupBy("line_id").agg(latest_verdict.alias("is_abuse"))


def alert_review_precision(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Compute alert precision and recall per week and category.

    Each line counts once, in its latest state and with its latest decided review. ``missed_gap``
    is the total price gap of false negatives: confirmed abuse that didn't alert.
    """
    warehouse = Warehouse(spark, data_dir)
    loads = warehouse.table("trade_hourly").select(
        "line_id",
        "loaded_at",
        trunc(to_date_column("order_create_date"), "week").alias("week_start"),
        *fill_name_columns("cat1"),
        is_alerting(rule).eqNullSafe(True).alias("alerts"),
        to_reporting_currency(price_gap()).alias("gap"),
    )
    is_alert = col("alerts")
    is_abuse = col("is_abuse")
    true_positives = count_if(is_alert & is_abuse)
    false_positives = count_if(is_alert & ~is_abuse)
    false_negatives = count_if(~is_alert & is_abuse)
    return (
        latest_lines(loads)
        .join(
            get_latest_verdicts(warehouse.table("discount_reviews")), "line_id", "left"
        )
        .groupBy("week_start", "cat1")
        .agg(
            count_if(is_alert).alias("alert_lines"),
            true_positives.alias("confirmed_alerts"),
            false_positives.alias("false_alerts"),
            false_negatives.alias("missed_abuse"),
            total(when(~is_alert & is_abuse, col("gap")), MONEY_TYPE).alias(
                "missed_gap"
            ),
            safe_divide(true_positives, true_positives + false_positives).alias(
                "alert_precision"
            ),
            safe_divide(true_positives, true_positives + false_negatives).alias(
                "reviewed_recall"
            ),
        )
    )


def _smoothed_abuse_rate(prior_rate: Column) -> Column:
    return (F.sum("abused") + PRIOR_REVIEWS * prior_rate) / (
        F.sum("reviewed") + PRIOR_REVIEWS
    )


def abuse_review_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: AlertRule = AlertRule(),
    history_days: int = 60,
) -> DataFrame:
    """Score the day's discounted retail lines for abuse risk, whether or not they alert.

    The risk is the smoothed abuse rate of previously reviewed lines with the same discount bucket
    (in tenths) and voucher family (the code without digits). Reviewing by ``expected_loss``
    surfaces the largest losses first. Training uses only reviews from before the day, so
    ``is_abuse``, where a verdict has since been recorded, is a holdout label for the risk.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    reviews = warehouse.table("discount_reviews")
    is_today = col("is_today")
    is_priced = is_retail() & (col("unit_price") > 0) & isnotnull("paid_price")
    voucher_family = regexp_replace("voucher_code", "[0-9]", "")
    lines = filter_latest_lines(
        warehouse.loads(as_of),
        is_priced & DayRange.ending(as_of, history_days + 1).holds("order_create_date"),
        "order_id",
        "sku",
        "voucher_code",
        is_alerting(rule).eqNullSafe(True).alias("is_alerting"),
        (col("order_create_date") >= moment(as_of)).alias("is_today"),
        expr("least(greatest(10 * paid_price div unit_price, 0), 10)").alias("tenths"),
        concat_ws(":", lit("voucher"), voucher_family).alias("family"),
        to_reporting_currency(price_gap()).alias("gap"),
    )
    lines = stage(lines)

    labels = get_latest_verdicts(reviews.filter(col("reviewed_at") < moment(as_of)))
    group_keys = ["tenths", "family"]
    count_aggs = [count_if("is_abuse").alias("abused"), count("*").alias("reviewed")]
    counts = stage(
        lines.filter(~is_today)
        .join(labels, "line_id")
        .groupBy(group_keys)
        .agg(*count_aggs)
    )
    global_rate = lit(
        counts.agg((total("abused") + 1) / (total("reviewed") + 2)).first()[0]
    )
    depth_rate = _smoothed_abuse_rate(global_rate).alias("by_depth")
    depth_lookup = Lookup(counts.groupBy("tenths").agg(depth_rate), ["tenths"])
    family_rate = _smoothed_abuse_rate(F.max("by_depth")).alias("by_family")
    family_lookup = Lookup(
        depth_lookup.attach(counts).groupBy(group_keys).agg(family_rate), group_keys
    )

    risk = coalesce("by_family", "by_depth", global_rate)
    discounted = lines.filter(is_today & (col("tenths") < 10))
    return (
        family_lookup.attach(depth_lookup.attach(discounted, "left"), "left")
        .join(get_latest_verdicts(reviews), "line_id", "left")
        .select(
            *["line_id", "order_id", "sku", "voucher_code", "is_alerting"],
            risk.alias("abuse_risk"),
            (risk * col("gap").cast("double")).alias("expected_loss"),
            "is_abuse",
        )
    )
