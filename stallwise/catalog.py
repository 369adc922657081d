"""Registry of all jobs, indexed by topic and by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from stallwise.plans import daily_run
from stallwise.plans.alerts import (
    anomalies,
    cohorts,
    discounts,
    follow_up,
    fulfillment,
    reruns,
    reviews,
    tuning,
    vouchers,
)
from stallwise.plans.alerts import report as alert_report
from stallwise.plans.campaigns import (
    elasticity,
    markdowns,
    performance,
    price_checks,
    recommendation,
    response_backtest,
)
from stallwise.plans.deals import (
    backtest,
    bundles,
    candidates,
    comparisons,
    metrics,
    segments,
    shortlists,
    skus,
    stockouts,
)
from stallwise.plans.deals import report as deal_report
from stallwise.plans.targets import (
    backlog,
    breakdowns,
    forecast,
    planning,
    reach,
    trends,
)
from stallwise.plans.targets import report as target_report
from stallwise.plans.upkeep import exports, hot_values, products, quality, snapshots
from stallwise.streaming import alerts, sales, traffic

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, list[Job]] = {
    "Reports": [
        daily_run.daily_report_run,
        alert_report.discount_alert_report,
        reruns.alert_new_since_last_run,
        alert_report.discount_alert_backfill,
        target_report.category_target_report,
        target_report.target_sheet_export,
        target_report.category_month_extract,
        deal_report.deal_ranking_report,
        candidates.deal_candidate_extract,
    ],
    "Steps of the reports": [
        alert_report.alert_lines,
        target_report.target_base,
        target_report.target_level1,
        target_report.target_level2,
        target_report.target_level3,
        target_report.category_sheet_formatted,
        candidates.recent_page_views,
        candidates.sellable_skus,
        candidates.campaign_offers,
        candidates.deal_candidates,
        deal_report.deal_ranking,
    ],
    "Alerts and discounts": [
        tuning.alert_filter_funnel,
        tuning.alert_blind_spots,
        tuning.alert_delay_profile,
        tuning.alert_threshold_sweep,
        tuning.approx_discount_quantiles,
        follow_up.alert_seller_summary,
        follow_up.alert_rate_trend,
        follow_up.alert_audit_sample,
        reviews.alert_review_precision,
        reviews.abuse_review_queue,
        vouchers.voucher_exposure,
        vouchers.referral_rings,
        cohorts.discount_cohort_retention,
        discounts.discount_funding_split,
        discounts.unit_price_outliers,
        anomalies.discount_anomaly_scores,
        fulfillment.fulfillment_risk,
    ],
    "Categories and targets": [
        target_report.category_leaf_totals,
        breakdowns.category_rollup,
        breakdowns.category_sheet_unpivot,
        breakdowns.sku_abc_classes,
        trends.category_daily_trend,
        trends.category_month_growth,
        trends.category_nmv_bridge,
        trends.category_restatement,
        planning.category_target_attainment,
        planning.category_target_allocation,
        planning.target_balancing,
        reach.approx_category_reach,
        reach.approx_rolling_buyers,
        forecast.category_gmv_forecast,
        backlog.category_open_gmv,
    ],
    "Deals": [
        skus.sku_performance,
        skus.deal_exclusion_reasons,
        skus.viewed_unsold_skus,
        stockouts.stockout_lost_sales,
        metrics.deal_metric_moments,
        metrics.clipped_metric_moments,
        metrics.deal_weight_fit,
        backtest.deal_ranking_backtest,
        comparisons.deal_score_within_category,
        comparisons.deal_rank_movement,
        comparisons.deal_weight_scenarios,
        shortlists.top_deals_per_category,
        shortlists.campaign_deal_coverage,
        shortlists.deal_slot_selection,
        bundles.deal_bundle_pairs,
        segments.sku_segments,
    ],
    "Campaigns": [
        price_checks.campaign_price_breaches,
        price_checks.campaign_price_conflicts,
        markdowns.campaign_markdown_audit,
        performance.campaign_uplift,
        performance.campaign_stock_cover,
        elasticity.price_elasticity,
        recommendation.campaign_price_recommendation,
        response_backtest.campaign_response_backtest,
    ],
    "Table upkeep": [
        exports.trade_export_load,
        snapshots.trade_snapshot_publish,
        snapshots.trade_snapshot_merge,
        snapshots.trade_snapshot_changes,
        snapshots.order_line_history,
        products.sku_dim_upsert,
        products.product_text_cleanup,
        products.missing_category_prediction,
        quality.trade_quality_checks,
        quality.source_partition_check,
        quality.sku_reference_audit,
        quality.hourly_daily_reconciliation,
        hot_values.approx_frequent_values,
    ],
    "Streams": [
        alerts.stream_discount_alert,
        alerts.stream_seller_alert_rate,
        alerts.stream_voucher_bursts,
        sales.stream_order_line_upsert,
        sales.stream_hourly_category_gmv,
        sales.stream_campaign_sell_through,
        traffic.stream_sku_page_views,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}


def get_job_summary(job: Job) -> str:
    return job.__doc__.splitlines()[0]
