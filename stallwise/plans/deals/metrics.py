"""Summary statistics, score correlations and fitted weights for the eleven deal metrics."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    covar_samp,
    lit,
    posexplode,
    try_divide,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import DayRange
from stallwise.functions.measures import or_zero, total
from stallwise.operators.dedupe import deduplicate_lines
from stallwise.operators.scoring import stable_stddev, compute_z_scores, weighted_sum
from stallwise.plans.conditions import is_retail_sale
from stallwise.plans.deals.candidates import ratio_metrics
from stallwise.plans.deals.report import score_deals
from stallwise.plans.deals.skus import SALES_COLUMNS, sales_totals, with_page_views
from stallwise.settings import DEAL_METRICS, DealRule
from stallwise.sources.literals import literal_struct_array, literal_table
from stallwise.sources.scratch import stage
from stallwise.sources.warehouse import Warehouse


def _unpivot_metrics(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the metric columns into ``position`` (index in the metric list) and ``value``."""
    values = array([col(metric).cast("double") for metric in DEAL_METRICS])
    return df.select(*id_columns, posexplode(values).alias("position", "value"))


def deal_metric_moments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
    reports_dir: str | None = None,
) -> DataFrame:
    """Compute each deal metric's summary statistics and its correlation with the score.

    The metrics are correlated, so ``score_correlation`` can be far from what the weight suggests.
    """
    as_of = as_of or today()
    deals = score_deals(spark, data_dir, as_of, rule, reports_dir)
    scored = deals.rows.withColumn(
        "score", weighted_sum(deals.standardized, rule.weights)
    )
    # A null placeholder row keeps each metric in the result when there are no candidates.
    positions = spark.range(len(DEAL_METRICS), numPartitions=1).toDF("position")
    unpivoted = _unpivot_metrics(scored, "score").unionByName(
        positions, allowMissingColumns=True
    )
    stddev_product = stable_stddev("value") * stable_stddev("score")
    return (
        unpivoted.groupBy("position")
        .agg(
            lit(list(DEAL_METRICS))[col("position")].alias("metric_name"),
            lit(list(rule.weights.values()))[col("position")].alias("weight"),
            F.count("value").alias("row_count"),
            avg("value").alias("mean_value"),
            stable_stddev("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            try_divide(covar_samp("value", "score"), stddev_product).alias(
                "score_correlation"
            ),
        )
        .drop("position")
    )


@dataclass
class _ClippingState:
    """Sigma-clipping state for one metric. Values from ``low`` to ``high`` inclusive are kept."""

    metric_name: str
    round_count: int = 0
    kept_rows: int = 0
    dropped_rows: int = 0
    mean_value: float | None = None
    std_value: float | None = None
    low: float = -math.inf
    high: float = math.inf

    def record(self, count: int, mean: float, std: float | None) -> bool:
        """Store the statistics of the remaining values and return whether the row count changed."""
        count_changed = count != self.kept_rows
        if count < self.kept_rows:
            self.round_count += 1
            self.dropped_rows += self.kept_rows - count
        self.kept_rows, self.mean_value, self.std_value = count, mean, std
        return count_changed

    def narrow(self, deviations: float) -> None:
        self.low = max(self.low, self.mean_value - deviations * self.std_value)
        self.high = min(self.high, self.mean_value + deviations * self.std_value)


def compute_clipped_moments(
    df: DataFrame, deviations: float, max_passes: int
) -> DataFrame:
    """Compute summary statistics for each deal metric in ``df`` after iterative sigma clipping.

    The remaining values always lie in one interval, so the only state is two bounds per metric,
    and a single aggregation per pass covers all metrics that are still active.
    """
    states = [_ClippingState(metric) for metric in DEAL_METRICS]
    unpivoted = _unpivot_metrics(df)
    position = col("position")
    moments = [F.count("value"), avg("value"), stable_stddev("value")]
    active_states = states
    while active_states:
        # Finished metrics get null bounds, which filters out all of their values.
        intervals = [
            asdict(state) if state in active_states else {} for state in states
        ]
        bounds = literal_struct_array(intervals, "low double, high double")[position]
        inliers = unpivoted.filter(col("value").between(bounds["low"], bounds["high"]))
        active_states = []
        for index, count, mean, std in (
            inliers.groupBy(position).agg(*moments).collect()
        ):
            state = states[index]
            if (
                state.record(count, mean, std)
                and std
                and state.round_count < max_passes
            ):
                state.narrow(deviations)
                active_states.append(state)

    schema = (
        "metric_name string, round_count int, kept_rows bigint, dropped_rows bigint, "
        "mean_value double, std_value double"
    )
    return literal_table(df.sparkSession, map(asdict, states), schema)


def clipped_metric_moments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
    reports_dir: str | None = None,
    deviations: float = 3.0,
    max_passes: int = 30,
) -> DataFrame:
    """Compute an outlier-robust mean and standard deviation for each deal metric.

    Each pass drops values more than ``deviations`` standard deviations from the mean of the
    remaining values, until no outliers remain or ``max_passes`` passes have dropped values.
    """
    as_of = as_of or today()
    candidates = score_deals(spark, data_dir, as_of, rule, reports_dir).rows
    return compute_clipped_moments(candidates, deviations, max_passes)


def deal_weight_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
    horizon_days: int = 14,
    penalty: float = 0.1,
) -> DataFrame:
    """Fit deal metric weights based on how well the metrics predicted subsequent sales.

    Runs ridge regression on z-scores, with the metrics as of ``horizon_days`` ago as features and
    the items sold since then as the label. Weights are the positive coefficients, normalized to
    sum to 1. Spark aggregates the SKUs into the 12x12 Gram matrix for the normal equations.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    horizon = DayRange.before(as_of, horizon_days)
    lookback = DayRange.before(horizon.first, rule.sales_days)
    is_past = col("is_past")
    sales = warehouse.latest_snapshot(as_of).filter(
        is_retail_sale()
        & DayRange(lookback.first, horizon.last).holds("fulfillment_create_date")
    )
    in_lookback = lookback.holds("fulfillment_create_date").alias("is_past")
    sku_totals = (
        deduplicate_lines(sales, "sku", in_lookback, *SALES_COLUMNS)
        .groupBy("sku")
        .agg(
            *sales_totals(is_past),
            total(when(~is_past, col("net_item"))).alias("label"),
            bool_or(is_past).alias("was_sold"),
        )
        .filter("was_sold")
    )
    traffic_period = DayRange.before(horizon.first, rule.traffic_days + 1)
    traffic = warehouse.table("sku_traffic_daily").filter(traffic_period.holds_stamp())
    columns = [*DEAL_METRICS, "label"]
    metrics = with_page_views(sku_totals, traffic).withColumns(ratio_metrics())
    training = stage(
        metrics.select([or_zero(name).cast("double").alias(name) for name in columns])
    )

    standardized = training.withColumns(compute_z_scores(training, columns))
    factors = standardized.select(
        "*", posexplode(array(*columns)).alias("position", "factor")
    )
    mean_products = [avg(col("factor") * col(name)) for name in columns]
    gram_matrix = np.zeros((len(columns), len(columns)))
    for position, *row in factors.groupBy("position").agg(*mean_products).collect():
        gram_matrix[position] = row
    regularized_gram = gram_matrix[:-1, :-1] + penalty * np.eye(len(DEAL_METRICS))
    coefficients = np.linalg.solve(regularized_gram, gram_matrix[:-1, -1])

    positive_sum = coefficients.clip(min=0).sum()
    weights = [
        {
            "metric_name": metric,
            "coefficient": coefficient,
            "weight": max(coefficient, 0.0) / positive_sum if positive_sum else None,
        }
        for metric, coefficient in zip(DEAL_METRICS, coefficients)
    ]
    return literal_table(
        spark, weights, "metric_name string, coefficient double, weight double"
    )
