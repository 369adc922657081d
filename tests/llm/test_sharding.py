"""Test Hilbert curve properties, shard balance and file skipping."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from stallwise.llm.jobs import hilbert_shards
from stallwise.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, values


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 5), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def check_and_group_by_shard(sharded_df) -> list[list]:
    """Assert that slots are contiguous and in curve order, then return each shard's sorted rows."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    shards = defaultdict(list)
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return list(shards.values())


@pytest.mark.parametrize("law", ["rows", "bytes"])
def test_shards_are_balanced_despite_data_skew(spark, corpus, rng, as_if_large, law):
    rows = [(n, "same", "en", "hot") for n in range(400)]
    for doc_id in range(400, 1003):
        text = rng.choice([*EDGE_CASE_TEXTS, "x" * rng.randrange(300)])
        source = rng.choice([*"abcdé", "", None])
        rows.append((doc_id, text, rng.choice(["en", "de", None]), source))
    sharded_df = hilbert_shards(spark, corpus(documents=rows), law=law)
    shards = check_and_group_by_shard(sharded_df)
    assert [shard[0].shard for shard in shards] == list(range(24))
    if law == "rows":
        assert set(map(len, shards)) == {41, 42}
    else:
        sizes = np.array([sum(row.size for row in shard) for shard in shards])
        assert np.abs(sizes - sizes.mean()).max() < 308

    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    assert_same_rows(
        values(sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"),
        [(doc_id, len(raw) + 8, zlib.crc32(raw), law, None) for doc_id, raw in encoded],
    )


def test_shard_assignment_is_independent_of_partitioning(documents, rng):
    docs_df = documents(
        [(n, "t", rng.choice("ab"), "s", rng.randrange(9)) for n in range(200)]
    )
    partitioned_df, coalesced_df = (
        assign_shards(df, ["lang", "n_chars"], 7)
        for df in (docs_df, docs_df.coalesce(1))
    )
    assert_same_rows(partitioned_df.collect(), coalesced_df.collect())


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(documents):
    docs_df = documents(
        [(None, None)] * 2 + [(1, "a", "en", "s", 5)] * 3 + [(2, "b", "", "", -4)]
    )
    docs_df = docs_df.withColumn("rows", expr("if(doc_id = 1, double('NaN'), doc_id)"))
    sharded_df = assign_shards(docs_df, ["lang", "rows", "count"], 50, weight="n_chars")
    added_cols = ["curve_index", "shard", "slot"]
    assert sharded_df.columns == [*docs_df.drop(*added_cols).columns, *added_cols]
    assert sum(map(len, check_and_group_by_shard(sharded_df))) == 6
    assert_same_rows(
        sharded_df.drop(*added_cols, "rows").collect(),
        docs_df.drop(*added_cols, "rows").collect(),
    )


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "exp(id div 64) AS y"
    )
    path = str(tmp_path / "shards")
    manifest_df = write_shards(assign_shards(grid_df, ["x", "y"], 16), ["x", "y"], path)
    assert sum(values(manifest_df, "rows")) == spark.read.parquet(path).count() == 4096
    for predicate in ("20 BETWEEN x_min AND x_max", "exp(40) BETWEEN y_min AND y_max"):
        assert len(set(values(manifest_df.filter(predicate), "shard"))) == 4


def test_empty_table_returns_no_rows(spark, corpus):
    assert hilbert_shards(spark, corpus()).isEmpty()
