"""Model the risk that an order line is never fulfilled, using features known at order time.

Lines are segmented by payment method, business type and discount depth. A segment's risk is its
historical rate, shrunk toward its payment method's rate, more strongly for small segments. A
per-seller effect then adjusts the log odds by how the seller's lines compare with their segments.
Both parts use grouped sums, so fitting takes one pass and scales to any number of sellers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, floor, greatest, least, lit

from stallwise.clock import today
from stallwise.functions.days import DayRange, moment, shift_month
from stallwise.functions.measures import or_zero, safe_divide, total
from stallwise.functions.text import fill_name_columns
from stallwise.operators.dedupe import deduplicate_lines
from stallwise.operators.joins import Lookup
from stallwise.plans.conditions import is_retail
from stallwise.sources.scratch import stage
from stallwise.sources.warehouse import Warehouse

SEGMENT_COLUMNS = ("payment_method", "business_type", "paid_tenths")

# Prior weight, in lines, used to smooth a group's rate toward its parent group's rate.
PRIOR_LINES = 30

# Prior variance of seller effects relative to their segments, on the log-odds scale.
SELLER_VARIANCE = 0.25


def _get_labeled_lines(snapshot: DataFrame) -> DataFrame:
    paid_ratio = greatest(
        lit(0.0), least(lit(1.0), safe_divide("paid_price", "unit_price"))
    )
    return deduplicate_lines(
        snapshot.filter(is_retail() & col("is_fulfilled").isin(0, 1)),
        *fill_name_columns("payment_method", "business_type", "seller_name"),
        floor(paid_ratio * 10).alias("paid_tenths"),
        (1 - col("is_fulfilled")).alias("is_unfulfilled"),
    )


def _smoothed_rate(prior_rate: Column) -> Column:
    return (total("unfulfilled") + PRIOR_LINES * prior_rate) / (
        total("lines") + PRIOR_LINES
    )


def fulfillment_risk(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Predict the probability that each of last month's retail lines is never fulfilled.

    Training uses only lines before that month, so ``is_unfulfilled`` is a holdout label for
    evaluating ``risk``.
    """
    as_of = as_of or today()
    snapshot = Warehouse(spark, data_dir).latest_snapshot(as_of)
    month = DayRange.month(shift_month(as_of, -1))
    training = _get_labeled_lines(
        snapshot.filter(col("order_create_date") < moment(month.first))
    )
    counts = stage(
        training.groupBy(*SEGMENT_COLUMNS, "seller_name").agg(
            count("*").alias("lines"), F.sum("is_unfulfilled").alias("unfulfilled")
        )
    )

    global_rate = lit(
        counts.agg((total("unfulfilled") + 1) / (total("lines") + 2)).first()[0]
    )
    method_rates = Lookup(
        counts.groupBy("payment_method").agg(
            _smoothed_rate(global_rate).alias("method_rate")
        ),
        ["payment_method"],
    )
    by_segment = method_rates.attach(counts).groupBy(*SEGMENT_COLUMNS)
    segment_rates = Lookup(
        by_segment.agg(_smoothed_rate(F.max("method_rate")).alias("rate")),
        SEGMENT_COLUMNS,
    )

    # One Newton step of a penalized logistic regression with the segment's log odds as offset.
    rate, line_count = col("rate"), col("lines")
    gradient = F.sum(col("unfulfilled") - line_count * rate)
    information = F.sum(line_count * rate * (1 - rate)) + 1 / SELLER_VARIANCE
    by_seller = segment_rates.attach(counts).groupBy("seller_name")
    seller_effects = Lookup(
        by_seller.agg((gradient / information).alias("shift")), ["seller_name"]
    )

    scored = _get_labeled_lines(snapshot.filter(month.holds("order_create_date")))
    for lookup in (seller_effects, method_rates, segment_rates):
        scored = lookup.attach(scored, "left")
    base_rate = coalesce("rate", "method_rate", global_rate)
    risk = 1 / (1 + (1 - base_rate) / base_rate * exp(-or_zero("shift")))
    return scored.select("line_id", "is_unfulfilled", risk.alias("risk"))
