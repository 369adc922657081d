"""Tests for sources, staging tables, CSV exports and upsert tables."""

from __future__ import annotations

import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stallwise.plans.targets.report import target_base
from stallwise.session import run_concurrently
from stallwise.sinks.csv_files import read_csv, write_csv
from stallwise.sinks.upserts import UpsertTable, partition_by_id_range, make_sum_merge
from stallwise.sources.files import Location
from stallwise.sources.literals import collect_bounded
from stallwise.sources.scratch import (
    get_scratch_folder,
    short_lived_stages,
    stage,
    stage_result,
)
from stallwise.sources.warehouse import SourceError, Warehouse
from stallwise.streaming.traffic import stream_sku_page_views
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    list_data_files,
    explain_plan,
    values,
)

EDGE_CASE_TEXTS = [
    *[None, "", " ", '"', '""', "\\", '\\"', "a,b", "007", "#1", "null"],
    *["\n", "\r", "a\r\nb\r", "\t", "\0", "a\0", "\N{BYTE ORDER MARK}"],
]


def test_partitioned_source_passes_validation_and_is_pruned(spark, messy_dir, tmp_path):
    snapshots = Warehouse(spark, messy_dir).table("trade_daily")
    snapshots.write.partitionBy("ds").parquet(str(tmp_path / "trade_daily.parquet"))
    Warehouse(spark, str(tmp_path)).check("trade_daily")
    totals = target_base(spark, str(tmp_path))
    assert (
        "20240314"
        in explain_plan(totals).partition("PartitionFilters:")[2].splitlines()[0]
    )
    assert_matches_definition(totals, "target_base", messy_dir)


def test_reads_catalog_tables_with_extra_columns(spark, messy_dir):
    spark.sql("CREATE DATABASE shop")
    for name in ("trade_daily", "sku_traffic_daily"):
        df = Warehouse(spark, messy_dir).table(name).selectExpr("1 AS extra", "*")
        df.write.saveAsTable(f"shop.{name}")
    for job in (target_base, stream_sku_page_views):
        assert_matches_definition(job(spark, "catalog:shop"), job.__name__, messy_dir)
    with pytest.raises(SourceError, match="^catalog:shop lacks sku_dim$"):
        Warehouse(spark, "catalog:shop").check("trade_daily", "sku_dim")


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(spark)


def test_short_lived_stages_removes_only_tables_staged_in_scope(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = stage(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with short_lived_stages():
        stage(spark.range(1))
        run_concurrently(spark, lambda: stage(spark.range(2)))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert values(outer_df, "id") == [0, 1, 2]


def test_stage_result_keeps_result_and_removes_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    result = stage_result(lambda: stage(stage_result(lambda: stage(spark.range(3)))))
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert values(result, "id") == [0, 1, 2]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_csv_export_round_trips_and_overwrites_previous_export(
    spark, frame, output_dir
):
    amount = Decimal("-12345678901234567890123456789012.000001")
    rows = [
        (first, amount, last) for first in EDGE_CASE_TEXTS for last in EDGE_CASE_TEXTS
    ]
    rows += [(None, None, None), ("商品😀" * 50_000, Decimal(0), "x")]
    schema = "first string, amount decimal(38,6), last string"
    folder = Location(spark, output_dir)
    for _ in range(2):
        write_csv(frame(rows, schema), folder)
    assert_same_rows(read_csv(folder, schema).collect(), rows)


@pytest.fixture
def batch_of(frame):
    return lambda *rows: frame(rows, "key bigint, amount bigint")


@pytest.fixture
def sums(spark, batch_of, output_dir):
    """Return an upsert table of non-zero sums by key, with ten keys per partition."""

    def merge(df):
        return make_sum_merge("key")(df).filter("amount <> 0")

    folder = Location(spark, output_dir) / "sums"
    return UpsertTable(
        folder, batch_of().schema, ["key"], merge, partition_by_id_range("key", 10)
    )


def read_raw_parquet(table: UpsertTable) -> list[tuple]:
    return values(table.folder.spark.read.parquet(table.folder.path), "key", "amount")


def test_repeated_upserts_leave_one_row_per_key_and_no_stale_files(
    sums, batch_of, output_dir
):
    assert sums.read().isEmpty()
    for batch_id in (0, *range(30), 29):
        sums.upsert(batch_of((1, 1), (1, 1), (10 + batch_id % 2, batch_id)), batch_id)
    assert read_raw_parquet(sums) == [(1, 60), (10, 210), (11, 225)]
    assert values(sums.read(), "key", "amount") == read_raw_parquet(sums)
    row_counts = [
        pq.ParquetFile(file).metadata.num_rows for file in list_data_files(output_dir)
    ]
    assert sum(row_counts) == 2 * 3
    with pytest.raises(ValueError, match="is at batch 29"):
        sums.upsert(batch_of((1, 1)), 28)


def test_upsert_rewrites_only_affected_partitions_and_can_empty_one(sums, batch_of):
    sums.upsert(batch_of((1, 5), (10, 5), (11, 5), (20, 5)))
    unaffected_files = list_data_files(Path(sums.folder.path, "id_range=0"))
    sums.upsert(batch_of((10, 1), (20, -5)))
    sums.upsert(batch_of())
    assert read_raw_parquet(sums) == [(1, 5), (10, 6), (11, 5)]
    assert list_data_files(Path(sums.folder.path, "id_range=0")) == unaffected_files


def test_key_lookup_uses_partition_pruning_and_broadcast_join(spark, sums, batch_of):
    sums.upsert(batch_of(*[(key, 1) for key in range(40)]))
    matched_df = sums.rows_for(stage(batch_of((2, 1), (35, 1))))
    assert values(matched_df, "key") == [2, 35]
    plan = explain_plan(matched_df)
    assert re.search(r"PartitionFilters: \[id_range#\d+L IN \((0,3|3,0)\)", plan)
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("note", ["_COMPLETE", "_APPLIED"])
@pytest.mark.parametrize("leaves_it_empty", [False, True])
def test_retried_upsert_applies_exactly_once(
    sums, batch_of, monkeypatch, note, leaves_it_empty
):
    original_write_note = Location.write_note

    def fail_on_marker_write(location, text):
        if not location.path.endswith(note):
            return original_write_note(location, text)
        if leaves_it_empty:
            original_write_note(location, "")
        raise InterruptedError

    sums.upsert(batch_of((1, 1), (2, 1), (10, 1)), 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_note", fail_on_marker_write)
        sums.upsert(batch_of((1, 10), (20, 10)), 1)
    sums.upsert(batch_of((1, 10), (20, 10)), 1)
    assert read_raw_parquet(sums) == [(1, 11), (2, 1), (10, 1), (20, 10)]
