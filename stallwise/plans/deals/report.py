"""The deal ranking: candidates scored on eleven weighted, standardized metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from stallwise.clock import today
from stallwise.functions.measures import sum_columns
from stallwise.operators.scoring import compute_z_scores, weighted_sum
from stallwise.plans.deals.candidates import (
    CAMPAIGN_COLUMNS,
    CATEGORY_COLUMNS,
    deal_candidates,
    ratio_metrics,
)
from stallwise.settings import DEAL_METRICS, DealRule
from stallwise.sinks.reports import MAIN_SHEET, ReportFolder
from stallwise.sources.files import Location
from stallwise.sources.scratch import resolve_output_folder, stage
from stallwise.sources.warehouse import SourceError

REPORT_NAME = "deals"

# Tie-breaker columns that give rows of the same SKU a deterministic sort order.
_ROW_KEY = (
    *CAMPAIGN_COLUMNS,
    *CATEGORY_COLUMNS,
    "business_type",
    "product_id",
    "product_name",
)


def round_score(score: Column) -> Column:
    """Round a score to six decimal places so that floating-point noise can't affect the ranking."""
    return F.round(score, 6)


def ranking_order() -> list[Column]:
    return [desc("score"), asc("sku")]


class DealScores:
    """Materialized ranking rows and the expressions that score them.

    ``rows`` holds the candidates outside the dropped categories, with null metrics filled with 0.
    ``standardized`` maps each metric to its z-score over those rows, so a SKU with multiple
    listings or offers is counted multiple times.
    """

    def __init__(self, candidates: DataFrame, rule: DealRule) -> None:
        eligible = candidates.filter(~col("cat1").isin(*rule.dropped_categories))
        self.weights = rule.weights
        self.rows = stage(eligible.withColumns(ratio_metrics()).fillna(0, DEAL_METRICS))
        self.standardized = compute_z_scores(self.rows, DEAL_METRICS)

    def sheet(self) -> DataFrame:
        """Return the rows with per-metric score terms and the total score, highest first."""
        terms = {
            f"{metric}_score": z_score * self.weights[metric]
            for metric, z_score in self.standardized.items()
        }
        scored = self.rows.withColumns(terms).withColumn(
            "score", sum_columns(map(col, terms))
        )
        return scored.orderBy(*ranking_order(), *_ROW_KEY)

    def scored_rows(self) -> DataFrame:
        """Return the rows with a ``score`` column, rounded for stable comparison."""
        score = round_score(weighted_sum(self.standardized, self.weights))
        return self.rows.withColumn("score", score)

    def per_sku(self) -> DataFrame:
        """Return the maximum rounded ``score`` for each SKU."""
        return self.scored_rows().groupBy("sku").agg(F.max("score").alias("score"))


def _read_published_candidates(report: ReportFolder, as_of: date) -> DataFrame:
    if not report.is_published(as_of):
        raise SourceError(f"{report.folder.path} has no published ranking for {as_of}")
    sheet = report.folder.spark.read.parquet(
        report.sheet_folder(as_of, MAIN_SHEET).path
    )
    return sheet.drop("score", *[f"{metric}_score" for metric in DEAL_METRICS])


def score_deals(
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    rule: DealRule,
    reports_dir: str | None = None,
) -> DealScores:
    """Score the deal candidates for ``as_of``.

    If ``reports_dir`` is set, read the candidates from the sheet published there to avoid
    scanning the order lines.
    """
    if reports_dir:
        report = ReportFolder(Location(spark, reports_dir), REPORT_NAME)
        return DealScores(_read_published_candidates(report, as_of), rule)
    return DealScores(deal_candidates(spark, data_dir, as_of=as_of, rule=rule), rule)


def deal_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
) -> DataFrame:
    """Return the scored deal candidates, highest score first, without publishing them."""
    as_of = as_of or today()
    return score_deals(spark, data_dir, as_of, rule).sheet()


def deal_ranking_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
    csv_copy: bool = False,
) -> DataFrame:
    """Publish the ranking of sellable SKUs as deal candidates, with their campaign status.

    ``rule`` defines the master campaign, the dropped categories and the weights, and rejects
    weights that omit a metric or don't sum to 1. ``csv_copy`` also writes the sheet as CSV.
    """
    as_of = as_of or today()
    sheet = deal_ranking(spark, data_dir, as_of=as_of, rule=rule)
    report = ReportFolder(resolve_output_folder(spark, output_dir), REPORT_NAME)
    with report.publishing([as_of]):
        if csv_copy:
            report.write_csv_copy(as_of, sheet)
        return report.write_sheet(as_of, MAIN_SHEET, sheet)
