"""Tests that streaming results are independent of row order, batch boundaries and restarts."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stallwise.catalog import JOBS_BY_TOPIC
from stallwise.streaming import runner, sales
from stallwise.streaming.alerts import stream_seller_alert_rate, stream_voucher_bursts
from stallwise.streaming.runner import Pace
from stallwise.streaming.sales import (
    stream_campaign_sell_through,
    stream_hourly_category_gmv,
)
from stallwise.streaming.traffic import stream_sku_page_views
from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    list_data_files,
    values,
)
from tests.tables import (
    make_alert_line,
    make_campaign_entry,
    make_order_line,
    views,
    write_rows,
)

# Output path and result filter for each job that returns rows from its stored table.
TABLES = {
    "stream_seller_alert_rate": ("seller_alert_rates/rates", "alert_orders > 0"),
    "stream_voucher_bursts": ("voucher_bursts/bursts", "true"),
    "stream_order_line_upsert": ("live_order_lines/lines", "true"),
    "stream_hourly_category_gmv": ("hourly_gmv/totals", "true"),
    "stream_campaign_sell_through": ("campaign_sell_through/totals", "true"),
    "stream_discount_alert": ("live_alerts/alerts", "true"),
}


class IncrementalFileSource:
    """A directory of source tables to which Parquet files are added incrementally."""

    def __init__(self, folder: Path) -> None:
        self.data_dir = str(folder)
        self._deliveries = 0

    def deliver(self, **tables: list[dict]) -> None:
        self._deliveries += 1
        for name, rows in tables.items():
            path = Path(self.data_dir, f"{name}.parquet", f"{self._deliveries}.parquet")
            # Write to a hidden path and rename, so a running stream never reads a partial file.
            temp_path = path.with_name(f"_{path.name}")
            write_rows(temp_path, name, rows)
            temp_path.rename(path)


@pytest.fixture
def feed(tmp_path):
    return IncrementalFileSource(tmp_path / "feed")


def inject_failure_before_commit(patch: pytest.MonkeyPatch, failing_batch: int) -> None:
    """Make streams fail after the given batch is written but before it is committed."""
    original_start = runner._start

    def start_with_failure(stream, write_batch, *args):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == failing_batch:
                raise RuntimeError("stopped by the test")

        return original_start(stream, write_then_fail, *args)

    patch.setattr(runner, "_start", start_with_failure)


@pytest.mark.parametrize("job", JOBS_BY_TOPIC["Streams"], ids=lambda job: job.__name__)
def test_result_is_unaffected_by_row_order_and_restart(
    spark, feed, output_dir, monkeypatch, job
):
    rows_by_table = generate_messy_tables(seed=2)
    streamed_tables = ["trade_hourly", "sku_traffic_daily"]
    for name in streamed_tables:
        random.Random(0).shuffle(rows_by_table[name])
    feed.deliver(campaign_sku_dim=rows_by_table["campaign_sku_dim"])
    for offset in (0, 1):
        feed.deliver(
            **{name: rows_by_table[name][offset::3] for name in streamed_tables}
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        inject_failure_before_commit(patch, failing_batch=1)
        job(spark, feed.data_dir, output_dir=output_dir, pace=Pace(files_per_batch=1))
    assert not spark.streams.active

    feed.deliver(**{name: rows_by_table[name][2::3] for name in streamed_tables})
    result = job(spark, feed.data_dir, output_dir=output_dir)
    assert assert_matches_definition(result, job.__name__, feed.data_dir) > 0
    if job.__name__ in TABLES:
        folder, result_filter = TABLES[job.__name__]
        stored_df = spark.read.parquet(f"{output_dir}/{folder}").filter(result_filter)
        assert_same_rows(stored_df.select(result.columns).collect(), result.collect())


def test_totals_are_correct_across_multiple_partitions(
    spark, feed, output_dir, monkeypatch
):
    monkeypatch.setattr(sales, "IDS_PER_PARTITION", 500)
    rows_by_table = generate_messy_tables(seed=4)
    feed.deliver(campaign_sku_dim=rows_by_table["campaign_sku_dim"])
    for offset in range(3):
        feed.deliver(trade_hourly=rows_by_table["trade_hourly"][offset::3])
    options = {"output_dir": output_dir, "pace": Pace(files_per_batch=1)}
    stream_campaign_sell_through(spark, feed.data_dir, **options)

    lines_dir = Path(output_dir, "campaign_sell_through", "lines")
    files_before = list_data_files(lines_dir)
    late_fields = {"order_create_date": "2024-03-12", "loaded_at": "2024-04-30"}
    feed.deliver(
        trade_hourly=[
            make_order_line(line_id=4, **late_fields),
            make_order_line(line_id=2400, **late_fields),
        ]
    )
    totals = stream_campaign_sell_through(spark, feed.data_dir, **options)
    assert_matches_definition(totals, "stream_campaign_sell_through", feed.data_dir)
    rewritten_partitions = {
        Path(file).parent.name for file in list_data_files(lines_dir) - files_before
    }
    assert rewritten_partitions == {"id_range=0", "id_range=4"}


def test_next_day_run_processes_only_new_traffic(spark, feed, output_dir):
    feed.deliver(
        sku_traffic_daily=[views("S1", 3, "20240307"), views("S1", 4, "20240314")]
    )
    yesterday_df = stream_sku_page_views(
        spark, feed.data_dir, output_dir=output_dir, as_of=date(2024, 3, 14)
    )
    assert values(yesterday_df, "page_views", "prior_views") == [(7, 0)]
    table_dir = Path(output_dir, "live_page_views", "views")
    files_before = list_data_files(table_dir)

    feed.deliver(sku_traffic_daily=[views("S1", 5, "20240315")])
    today_df = stream_sku_page_views(spark, feed.data_dir, output_dir=output_dir)
    assert values(today_df, "page_views", "prior_views") == [(9, 3)]
    assert [
        Path(file).parent.name for file in list_data_files(table_dir) ^ files_before
    ] == ["day=20240315"]


def test_alert_rate_counts_distinct_orders_per_period_and_later_alerts(
    spark, feed, output_dir
):
    def ingest_and_get_rates(*rows: dict) -> list[tuple]:
        feed.deliver(trade_hourly=list(rows))
        rates = stream_seller_alert_rate(spark, feed.data_dir, output_dir=output_dir)
        rate_rows = values(rates, "period_start", "order_count", "alert_rate")
        return [(start.hour, orders, rate) for start, orders, rate in rate_rows]

    assert (
        ingest_and_get_rates(
            *[make_alert_line(order_id=order_id, paid_price=10) for order_id in (1, 2)]
        )
        == []
    )
    later_line = make_alert_line(order_id=1, order_create_date="2024-03-15 11:00")
    assert ingest_and_get_rates(later_line) == [(9, 2, 0.5), (10, 2, 0.5), (11, 1, 1.0)]


def test_polling_stream_processes_new_files_until_stopped(spark, feed, output_dir):
    feed.deliver(sku_traffic_daily=[views(page_views=3)])
    options = {"output_dir": output_dir, "pace": Pace(poll_seconds=1)}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream_sku_page_views, spark, feed.data_dir, **options)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            feed.deliver(sku_traffic_daily=[views(page_views=4)])
            # The first call may return after a trigger that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "page_views") == [7]


def test_late_voucher_use_merges_two_bursts(spark, feed, output_dir):
    def ingest_and_get_bursts(*order_times: str) -> list[tuple]:
        feed.deliver(
            trade_hourly=[
                make_alert_line(order_create_date=f"2024-03-15 {order_time}")
                for order_time in order_times
            ]
        )
        bursts = stream_voucher_bursts(spark, feed.data_dir, output_dir=output_dir)
        return values(bursts, "first_used", "use_count")

    ten_am = datetime(2024, 3, 15, 10)
    eleven_am = datetime(2024, 3, 15, 11)
    assert ingest_and_get_bursts("10:00", "11:00") == [(ten_am, 1), (eleven_am, 1)]
    assert ingest_and_get_bursts("10:30") == [(ten_am, 3)]


def test_newer_line_version_retracts_previous_contribution(spark, feed, output_dir):
    def ingest_and_get_totals(load_hour: int, **overrides) -> list[tuple]:
        ordered_at = "2024-03-12 08:00"
        loaded_at = f"2024-03-12 {load_hour}:00"
        version = make_order_line(
            line_id=1, order_create_date=ordered_at, loaded_at=loaded_at, **overrides
        )
        feed.deliver(trade_hourly=[version])
        totals = stream_campaign_sell_through(
            spark, feed.data_dir, output_dir=output_dir
        )
        return values(totals, "line_count", "nmv")

    feed.deliver(
        campaign_sku_dim=[
            make_campaign_entry(),
            make_campaign_entry(starts_at="2024-03-12"),
        ]
    )
    assert ingest_and_get_totals(11, nmv=7) == [(1, 7)]
    assert ingest_and_get_totals(10, nmv=99) == [(1, 7)]
    assert ingest_and_get_totals(12, b2b=1) == []


def test_rows_past_allowed_lateness_are_quarantined_once(spark, feed, output_dir):
    on_time_line = make_order_line(line_id=1, loaded_at="2024-03-03 10:00")
    late_line = make_order_line(line_id=2, loaded_at="2024-03-03 10:00:00.000001")
    feed.deliver(trade_hourly=[on_time_line, late_line])
    for _ in range(2):
        totals = stream_hourly_category_gmv(spark, feed.data_dir, output_dir=output_dir)
        assert values(totals, "hour_start", "line_count") == [
            (datetime(2024, 3, 1, 10), 1)
        ]
    assert values(
        spark.read.parquet(f"{output_dir}/hourly_gmv/late_rows"), "line_id"
    ) == [2]
