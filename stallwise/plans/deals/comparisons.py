"""Compare the deal ranking day over day, within categories and under alternative weights."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import days_before
from stallwise.operators.dedupe import top_n_per_group
from stallwise.operators.joins import join_lookup
from stallwise.operators.ranking import number_rows, rank_descending
from stallwise.operators.scoring import moment_columns, z_score, weighted_sum
from stallwise.plans.deals.candidates import CAMPAIGN_COLUMNS
from stallwise.plans.deals.report import ranking_order, round_score, score_deals
from stallwise.session import run_concurrently
from stallwise.settings import DEAL_METRICS, DealRule
from stallwise.sinks.tables import replace_table
from stallwise.sources.literals import collect_bounded, literal_struct_array
from stallwise.sources.scratch import resolve_output_folder
from stallwise.sources.warehouse import Warehouse

# Analysts enter profiles manually. Each is embedded in the query plan as eleven numeric literals.
MAX_PROFILES = 10_000


def deal_score_within_category(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
    reports_dir: str | None = None,
) -> DataFrame:
    """Rescore and rank candidates within their top-level category.

    The overall ranking is dominated by high-priced or high-volume categories.
    """
    as_of = as_of or today()
    deals = score_deals(spark, data_dir, as_of, rule, reports_dir)
    category_stats = deals.rows.groupBy("cat1").agg(*moment_columns(DEAL_METRICS))
    standardized = {m: z_score(m, f"{m}_mean", f"{m}_std") for m in DEAL_METRICS}
    rescored = join_lookup(deals.scored_rows(), category_stats, ["cat1"]).select(
        "cat1",
        "cat4",
        "sku",
        *CAMPAIGN_COLUMNS,
        "score",
        round_score(weighted_sum(standardized, rule.weights)).alias("category_score"),
    )
    return rank_descending(rescored, ["cat1"], "category_score", "category_rank")


def deal_rank_movement(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
    reports_dir: str | None = None,
) -> DataFrame:
    """Report which SKUs entered, left or moved up or down the ranking since the previous day.

    The previous ranking is recomputed from that day's snapshot and the traffic available then.
    """
    as_of = as_of or today()
    scoring_tasks = [
        partial(score_deals, spark, data_dir, day, rule, reports_dir)
        for day in (days_before(as_of, 1), as_of)
    ]
    old, new = (deals.per_sku() for deals in run_concurrently(spark, *scoring_tasks))
    scores = old.withColumn("side", lit("old")).unionByName(
        new.withColumn("side", lit("new"))
    )

    pivot_exprs = [
        F.max(when(col("side") == side, col(metric))).alias(f"{side}_{metric}")
        for metric in ("score", "rank")
        for side in ("old", "new")
    ]
    rank_change = col("old_rank") - col("new_rank")
    movement = (
        when(col("old_rank").isNull(), "entered")
        .when(col("new_rank").isNull(), "left")
        .when(rank_change > 0, "up")
        .when(rank_change < 0, "down")
        .otherwise("same")
    )
    ranks = (
        rank_descending(scores, ["side"], "score", "rank")
        .groupBy("sku")
        .agg(*pivot_exprs)
    )
    return ranks.withColumns({"rank_change": rank_change, "movement": movement})


def validate_profiles(score_weights: DataFrame) -> DataFrame:
    """Return one row per profile, with ``weights`` in metric order and a ``reason`` if invalid."""
    name = col("metric_name")
    weight = col("weight")
    distinct_metrics = count_distinct(name)
    reason = (
        when(count_if(name.isin(*DEAL_METRICS)) < count("*"), "unknown_metric")
        .when(distinct_metrics < count("*"), "repeated_metric")
        .when(distinct_metrics < len(DEAL_METRICS), "missing_metric")
        .when(count(weight) < count("*"), "null_weight")
        .when(F.sum(weight) != 1, "sum_is_not_1")
    )
    weights = array([F.max(when(name == metric, weight)) for metric in DEAL_METRICS])
    return score_weights.groupBy("profile_name").agg(
        reason.alias("reason"), weights.cast("array<double>").alias("weights")
    )


def deal_weight_scenarios(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
    reports_dir: str | None = None,
    top: int = 100,
) -> DataFrame:
    """Return the ``top`` SKUs for each valid weight profile, along with their standard rank.

    Invalid profiles are written to ``invalid_weight_profiles`` with the rejection reason.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    profiles = validate_profiles(warehouse.table("score_weights"))
    is_valid = col("reason").isNull()
    invalid_profiles = profiles.filter(~is_valid).drop("weights")
    replace_table(
        invalid_profiles,
        resolve_output_folder(spark, output_dir) / "invalid_weight_profiles",
    )
    valid_profiles = collect_bounded(
        profiles.filter(is_valid).drop("reason"), MAX_PROFILES, "weight profiles"
    )
    exploded_profiles = inline(
        literal_struct_array(
            [row.asDict() for row in valid_profiles],
            "profile_name string, weights array<double>",
        )
    )

    deals = score_deals(spark, data_dir, as_of, rule, reports_dir)
    weights = {
        metric: col("weights")[index] for index, metric in enumerate(DEAL_METRICS)
    }
    scores = (
        deals.rows.select("*", exploded_profiles)
        .groupBy("profile_name", "sku")
        .agg(
            round_score(F.max(weighted_sum(deals.standardized, weights))).alias("score")
        )
    )
    top_skus = top_n_per_group(
        scores, ["profile_name"], ranking_order(), top, "deal_rank"
    )
    standard_ranks = number_rows(deals.per_sku(), [], ranking_order(), "standard_rank")
    return top_skus.join(standard_ranks.select("sku", "standard_rank"), "sku").select(
        "profile_name", "sku", "score", col("deal_rank").cast("bigint"), "standard_rank"
    )
