"""Compare each job with its reference SQL definition on dirty, empty and sample tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from stallwise.catalog import JOBS, JOBS_BY_TOPIC
from stallwise.definitions import has_definition
from tests.support import assert_matches_definition

JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_definition(name)]

# Jobs that switch join or ranking strategy when their input tables are large.
SIZE_DEPENDENT_JOBS = [
    "alert_seller_summary",
    "campaign_markdown_audit",
    "campaign_price_breaches",
    "campaign_price_conflicts",
    "campaign_uplift",
    "deal_bundle_pairs",
    "deal_score_within_category",
    "discount_anomaly_scores",
    "product_text_cleanup",
    "sku_abc_classes",
    "stream_campaign_sell_through",
    "unit_price_outliers",
]


def submit_selected_jobs(spark, request, test_func, data_dir: str) -> dict[str, Future]:
    """Run the jobs for a test's selected cases concurrently, as one job leaves most cores idle."""

    def run_job(name: str):
        result_df = JOBS[name](spark, data_dir)
        result_df.collect()
        return result_df

    cases = [item for item in request.session.items if item.function is test_func]
    job_names = [case.callspec.params["name"] for case in cases]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def dirty_runs(spark, request, messy_dir):
    return submit_selected_jobs(spark, request, test_dirty_tables, messy_dir)


@pytest.fixture(scope="module")
def empty_runs(spark, request, empty_dir):
    return submit_selected_jobs(spark, request, test_empty_tables, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_dirty_tables(dirty_runs, messy_dir, name):
    assert assert_matches_definition(dirty_runs[name].result(), name, messy_dir) > 0


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_dirty_tables_with_large_table_strategies(spark, messy_dir, as_if_large, name):
    assert_matches_definition(JOBS[name](spark, messy_dir), name, messy_dir)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(empty_runs, empty_dir, name):
    result_df = empty_runs[name].result()
    if has_definition(name):
        assert_matches_definition(result_df, name, empty_dir)
    else:
        fixed_row_counts = {"approx_category_reach": 1, "deal_weight_fit": 11}
        assert len(result_df.collect()) == fixed_row_counts.get(name, 0)


@pytest.mark.parametrize("name", [job.__name__ for job in JOBS_BY_TOPIC["Reports"]])
def test_reports_on_sample_tables(spark, sample_dir, name):
    data_dir = sample_dir("sf0.01")
    assert assert_matches_definition(JOBS[name](spark, data_dir), name, data_dir) > 0
