"""Backtest how well the deal score predicts subsequent SKU sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, when

from stallwise.clock import today
from stallwise.functions.days import DayRange, format_date_key
from stallwise.functions.measures import (
    MONEY_TYPE,
    to_reporting_currency,
    safe_divide,
    total,
)
from stallwise.functions.text import clean_text
from stallwise.operators.dedupe import deduplicate_lines
from stallwise.operators.ranking import number_rows
from stallwise.plans.conditions import is_retail_sale
from stallwise.plans.deals.candidates import find_candidates, get_recent_traffic
from stallwise.plans.deals.report import DealScores, ranking_order
from stallwise.settings import DealRule
from stallwise.sources.warehouse import Warehouse


def deal_ranking_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
    horizon_days: int = 14,
    bands: int = 10,
) -> DataFrame:
    """Rank SKUs as of ``horizon_days`` ago and report subsequent sales per rank band.

    Candidates are ranked twice: by deal score and, as a baseline, by the NMV of their deduplicated
    lines. Each ranking is split into ``bands`` quantiles. The score outperforms the baseline if its
    ``cumulative_share`` of later sales rises faster. History is rebuilt from the latest snapshot
    and current dimensions, so it includes later returns and excludes SKUs that have since sold out.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    horizon = DayRange.before(as_of, horizon_days)
    lookback = DayRange.before(horizon.first, rule.sales_days)
    sales = warehouse.latest_snapshot(as_of).filter(is_retail_sale())
    lookback_sales = sales.filter(lookback.holds("fulfillment_create_date"))
    traffic = get_recent_traffic(warehouse, horizon.first, rule).filter(
        col("ds") <= format_date_key(lookback.last)
    )
    deals = DealScores(find_candidates(warehouse, rule, lookback_sales, traffic), rule)

    periods = {"nmv_alone": lookback, "later_nmv": horizon}
    backtest_sales = sales.filter(
        DayRange(lookback.first, horizon.last).holds("fulfillment_create_date")
    )
    agg_exprs = [
        total(
            when(period.holds("fulfillment_create_date"), to_reporting_currency("nmv"))
        ).alias(name)
        for name, period in periods.items()
    ]
    outcomes = (
        deduplicate_lines(
            backtest_sales, "sku", "fulfillment_create_date", "nmv", "exchange_rate"
        )
        .groupBy(clean_text("sku").alias("sku"))
        .agg(*agg_exprs)
        .withColumn("nmv_alone", col("nmv_alone").cast("double"))
    )
    rankings = (
        deals.per_sku()
        .withColumnRenamed("score", "deal_score")
        .join(outcomes, "sku")
        .unpivot(
            ["sku", "later_nmv"], ["deal_score", "nmv_alone"], "ranked_by", "score"
        )
    )

    band = ceil(col("place") * bands / col("group_size")).alias("band")
    window = Window.partitionBy("ranked_by")
    nmv_sum = F.sum("later_nmv")
    cumulative_share = safe_divide(
        nmv_sum.over(window.orderBy("band")), nmv_sum.over(window)
    )
    return (
        number_rows(rankings, ["ranked_by"], ranking_order(), "place")
        .groupBy("ranked_by", band)
        .agg(
            count("*").alias("sku_count"),
            count_if(col("later_nmv") > 0).alias("selling_skus"),
            total("later_nmv", MONEY_TYPE).alias("later_nmv"),
        )
        .withColumn("cumulative_share", cumulative_share)
    )
