"""Whether deeper discounts really sell more, as the price recommendation assumes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from stallwise.clock import today
from stallwise.functions.days import DayRange
from stallwise.functions.measures import safe_divide, total
from stallwise.plans.campaigns.recommendation import (
    EPSILON,
    sku_days,
    summarize_sku_history,
)
from stallwise.sources.scratch import stage
from stallwise.sources.warehouse import Warehouse


def campaign_response_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    history_days: int = 120,
    band_percent: int = 20,
) -> DataFrame:
    """Predict each past campaign's sales from all the others, by price and by a constant uplift.

    There is a row per campaign and band of discounts. ``by_response`` lets the extra items grow
    with the discount, as the price recommendation does, while ``by_constant_uplift`` credits them
    to being in a campaign at all. Price advice is worth following if the first lies nearer to
    ``actual_items``. Where a sku's offers overlap, the lowest price and campaign_id count.
    """
    as_of = as_of or today()
    days = DayRange.before(as_of, history_days)
    daily = stage(sku_days(Warehouse(spark, data_dir), as_of, days))
    usual = summarize_sku_history(daily, days).select(
        "sku", "regular_price", "plain_items"
    )
    discount = F.round(1 - safe_divide("offer_price", "regular_price"), 9)
    band = floor(F.round(discount * 100, 6) / band_percent) * band_percent
    bands = stage(
        daily.join(usual, "sku")
        .filter((discount > 0) & (col("plain_items") > 0))
        .groupBy("campaign_id", band.cast("int").alias("discount_from_pct"))
        .agg(
            count("*").alias("sku_days"),
            F.sum("plain_items").alias("usual_items"),
            total("items").alias("actual_items"),
            F.sum(col("plain_items") * col("covers")).alias("presence"),
            F.sum(col("plain_items") * col("covers") * discount).alias("exposure"),
        )
        .withColumn("extra", col("actual_items") - col("usual_items"))
    )

    evidence = ["extra", "presence", "exposure"]
    overall = bands.agg(*[total(name).alias(name) for name in evidence]).first()
    extra, presence, exposure = (overall[name] - F.sum(name) for name in evidence)
    from_others = bands.groupBy("campaign_id").agg(
        when(exposure > EPSILON, extra / exposure).alias("response"),
        when(presence > EPSILON, extra / presence).alias("uplift"),
    )
    return bands.join(from_others, "campaign_id").select(
        *bands.drop(*evidence).columns,
        (col("usual_items") + col("response") * col("exposure")).alias("by_response"),
        (col("usual_items") + col("uplift") * col("presence")).alias(
            "by_constant_uplift"
        ),
    )
