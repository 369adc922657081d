"""Shard a table along a Hilbert curve so that filters on multiple columns can skip files.

Each dimension is quantized by rank into equal-frequency bins. The curve only moves between
adjacent cells of the resulting grid, so a contiguous range of it covers a compact bounding box.
Rows are sorted by Hilbert index and split into ranges of equal weight.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    count,
    expr,
    floor,
    greatest,
    grouping,
    lit,
)

from stallwise.llm.batches import ship_package
from stallwise.operators.ranking import with_running_totals
from stallwise.sources.scratch import stage

_SHARD_COLUMNS = ["curve_index", "shard", "slot"]


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``cells``, which has one row per dimension.

    Based on Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = cells.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _compute_cell_boundaries(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[pa.Table]:
    """Return each non-empty ``cell`` and its minimum (``least``) per dimension; nulls sort last."""
    counts = df.groupingSets([[name] for name in dimensions], *dimensions).agg(
        array_position(array(*map(grouping, dimensions)), 0).alias("axis"),
        count("*").alias("rows"),
    )
    order_by = [asc_nulls_last(name) for name in dimensions]
    ranked = with_running_totals(counts, ["axis"], order_by, {"rank": col("rows")})
    mid_quantile = (col("rank_before") + col("rows") / 2) / col("rank_total")
    # Collects at most 2 ** bits rows per dimension, regardless of cardinality.
    cells = (
        ranked.groupBy("axis", floor(mid_quantile * 2**bits).alias("cell"))
        .agg(*[F.min(name).alias(name) for name in dimensions])
        .toArrow()
        .sort_by("cell")
    )
    return [
        pa.table({"least": cells[name], "cell": cells["cell"]}).filter(
            pc.equal(cells["axis"], axis)
        )
        for axis, name in enumerate(dimensions, start=1)
    ]


def _assign_cells(values: pa.Array, boundaries: pa.Table) -> np.ndarray:
    """Map each value, of any orderable type, to the last cell whose minimum does not exceed it."""
    merged = pa.chunked_array([*boundaries["least"].cast(values.type).chunks, values])
    sort_indices = pc.sort_indices(merged).to_numpy()
    boundary_indices = np.empty(len(merged), np.int64)
    boundary_indices[sort_indices] = np.cumsum(sort_indices < len(boundaries)) - 1
    return boundaries["cell"].to_numpy()[boundary_indices[len(boundaries) :]]


def _curve_index(df: DataFrame, dimensions: Sequence[str], bits: int) -> Column:
    cell_boundaries = _compute_cell_boundaries(df, dimensions, bits)

    def compute_index(*columns):
        cells = np.array(
            [
                _assign_cells(values, boundaries)
                for values, boundaries in zip(columns, cell_boundaries)
            ]
        )
        return pa.array(hilbert_index(cells, bits))

    ship_package(df.sparkSession)
    return arrow_udf(compute_index, "long")(*dimensions)


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    weight: str | None = None,
    key: str = "doc_id",
    bits: int = 10,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and a zero-based ``slot`` within the shard.

    Without ``weight``, shard row counts differ by at most one. With it, each shard's sum of that
    column is within one row's weight of the mean; a weight that is null or below 1 counts as 1.
    Rows within a cell are ordered by ``key``, so even a heavily skewed cell is split evenly.
    Null is a distinct value that sorts last, duplicate rows each get their own slot, and existing
    columns named like the three new ones are replaced.
    """
    if num_shards < 1 or not 1 <= bits <= 16 or not 1 <= len(dimensions) * bits <= 63:
        raise ValueError(
            "sharding needs a shard, a dimension, and at most 16 bits each, 63 in all"
        )
    # Use positional aliases internally to avoid collisions with the caller's column names.
    aliases = {name: f"c{i}" for i, name in enumerate(df.columns)}
    output_aliases = {
        name: alias
        for name, alias in aliases.items()
        if name.lower() not in _SHARD_COLUMNS
    }
    df = df.toDF(*aliases.values())
    index = _curve_index(df, [aliases[name] for name in dimensions], bits)

    one = lit(1)
    amounts = {"row": one, "weight": greatest(aliases[weight], one) if weight else one}
    order_by = ["curve_index", aliases[key]]
    ordered = with_running_totals(
        stage(df.withColumn("curve_index", index)), [], order_by, amounts
    )
    shard = expr(
        f"cast(weight_before as decimal(28)) * {num_shards} div cast(weight_total as long)"
    )
    sharded = stage(ordered.withColumn("shard", shard.cast("int")))
    # Safe to broadcast: one row per shard.
    shard_offsets = broadcast(
        sharded.groupBy("shard").agg(F.min("row_before").alias("start"))
    )
    with_slots = sharded.join(shard_offsets, "shard").withColumn(
        "slot", col("row_before") - col("start")
    )
    return with_slots.select(*output_aliases.values(), *_SHARD_COLUMNS).toDF(
        *output_aliases, *_SHARD_COLUMNS
    )


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to new ``shard=<n>`` partitions in curve order.

    A large shard is written by multiple tasks, with each file covering a contiguous curve range.
    Returns a manifest for file pruning: each ``file``, its ``shard``, its row count (``rows``)
    and the min and max of each dimension.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.mode("errorifexists").partitionBy("shard").parquet(path)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    min_max_aggs = [
        agg_fn(name).alias(f"{name}_{agg_fn.__name__}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    by_file = written.groupBy(
        written.metadataColumn("_metadata")["file_path"].alias("file"), "shard"
    )
    return by_file.agg(count("*").alias("rows"), *min_max_aggs)
