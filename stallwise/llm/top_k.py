"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are packed into blocks, and each pass scores every pair of blocks with a
matrix multiplication. Scores are never stored or shuffled. Each pass only builds per-query score
histograms; Spark sums them, and the bin containing the kth score becomes the search range for the
next pass. Once a bin covers a single value, a final pass keeps the scores at or above it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from stallwise.llm.batches import flatten_lists, map_batches
from stallwise.operators.joins import get_shuffle_partitions
from stallwise.sources.scratch import stage

# Approximate maximum number of elements per block: 32,000 vectors of 64 dimensions. Each block is
# replicated once per block of the other side, so larger blocks reduce shuffle volume.
BLOCK_NUMBERS = 1 << 21

# Candidates are split into smaller blocks to keep all tasks busy, down to this minimum size.
_MIN_BLOCK_SIZE = 1 << 16

# A histogram has 2 ** BIN_BITS bins, so each pass resolves BIN_BITS bits of the kth score.
BIN_BITS = 10

# Approximate number of scores and bins that a task holds in memory at a time.
_CHUNK_ELEMENTS = 1 << 19


class _ScoreChunk(NamedTuple):
    """Scores for a chunk of queries against a block of candidates sorted by id.

    ``excess`` is each score minus its query's threshold (``floors``); self-matches are negative.
    """

    query_ids: np.ndarray
    floors: np.ndarray
    vec_ids: np.ndarray
    excess: np.ndarray


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of floor(scale * x) for each x in ``embedding``.

    Embeddings that are null or have a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(isnotnull("vec_id") & forall("vector", isnotnull))
    vector = F.min(col("vector").cast("array<long>")).alias("vector")
    return stage(
        valid_vectors.groupBy(col("vec_id").cast("long").alias("id")).agg(vector)
    )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, float]:
    """Return the total element count, including ids, and the maximum L2 norm."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    num_elements, max_norm = vectors.agg(
        F.sum(size("vector") + 1), sqrt(F.max(squared_norm))
    ).first()
    return num_elements or 0, max_norm or 0.0


def _choose_grid_shape(
    query_elements: int, candidate_elements: int, num_partitions: int
) -> tuple[int, int]:
    """Return the number of query blocks and the number of candidate blocks."""
    grid_rows = query_elements // BLOCK_NUMBERS + 1
    min_grid_cols = min(
        math.ceil(num_partitions / grid_rows), candidate_elements // _MIN_BLOCK_SIZE
    )
    return grid_rows, max(candidate_elements // BLOCK_NUMBERS + 1, min_grid_cols)


def _pack_blocks(vectors: DataFrame, num_blocks: int) -> DataFrame:
    block_id = pmod(xxhash64("id"), lit(num_blocks)).cast("int").alias("block")
    return vectors.groupBy(block_id).agg(
        collect_list(struct(*vectors.columns)).alias("members")
    )


def _build_tiles(
    queries: DataFrame, candidates: DataFrame, shape: tuple[int, int]
) -> DataFrame:
    """Pair every query block with every candidate block, distributed across all partitions."""
    rows, columns = (
        explode(sequence(lit(0), lit(num_blocks - 1))) for num_blocks in shape
    )
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    join_keys = ["row", "column"]
    left = queries.select("block", columns, "members").toDF(*join_keys, "queries")
    right = candidates.select(rows, "block", "members").toDF(*join_keys, "candidates")
    left = left.repartition(num_partitions, *join_keys)
    right = right.repartition(num_partitions, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop(*join_keys)


def _to_matrix(block: pa.StructArray, dtype: type) -> np.ndarray:
    values, offsets = flatten_lists(block.field("vector"))
    lengths = np.diff(offsets)
    matrix = np.zeros((len(block), lengths.max()), dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def _iter_score_chunks(
    batches: Iterator[pa.RecordBatch], score_bound: int
) -> Iterator[_ScoreChunk]:
    # Doubles multiply much faster than longs, and are exact as long as sums stay below 2 ** 53.
    dtype = np.float64 if score_bound < 2**53 else np.int64
    for batch in batches:
        for queries, candidates in zip(
            batch.column("queries"), batch.column("candidates")
        ):
            queries, candidates = queries.values, candidates.values.sort(by="id")
            left = _to_matrix(queries, dtype)
            right = _to_matrix(candidates, dtype)
            common_dims = min(left.shape[1], right.shape[1])
            query_ids, thresholds = (
                queries.field(name).to_numpy() for name in ("id", "floor")
            )
            vec_ids = candidates.field("id").to_numpy()
            chunk_rows = 1 + _CHUNK_ELEMENTS // (len(candidates) + 2**BIN_BITS)
            for start in range(0, len(queries), chunk_rows):
                query_slice = slice(start, start + chunk_rows)
                excess = (
                    left[query_slice, :common_dims] @ right[:, :common_dims].T
                ).astype(np.int64)
                excess -= thresholds[query_slice, None]
                excess[query_ids[query_slice, None] == vec_ids] = -1
                yield _ScoreChunk(
                    query_ids[query_slice], thresholds[query_slice], vec_ids, excess
                )


def _build_score_histograms(
    tiles: DataFrame, k: int, shift: int, score_bound: int
) -> DataFrame:
    """Count scores per query and ``bin`` of width 2 ** shift, starting at the query's threshold.

    The top bin is open-ended. A tile omits a bin if it already has k scores in higher bins.
    """
    num_bins = 1 << BIN_BITS

    def count_scores(batches):
        for chunk in _iter_score_chunks(batches, score_bound):
            # Each query has an extra underflow bin, at index 0, for scores below its threshold.
            bin_indices = np.clip(chunk.excess >> shift, -1, num_bins - 1)
            bin_indices += 1 + (num_bins + 1) * np.arange(len(bin_indices))[:, None]
            counts = np.bincount(
                bin_indices.ravel(), minlength=len(bin_indices) * (num_bins + 1)
            )
            counts = counts.reshape(len(bin_indices), -1)[:, 1:]
            counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            rows, bins = np.nonzero((counts > 0) & (counts_above < k))
            columns = [chunk.query_ids[rows], bins, counts[rows, bins]]
            yield pa.record_batch(columns, ["id", "bin", "count"])

    counts = map_batches(tiles, count_scores, "id long, bin long, count long")
    return counts.groupBy("id", "bin").agg(F.sum("count").alias("count"))


def _raise_score_thresholds(
    queries: DataFrame, histograms: DataFrame, k: int, shift: int
) -> DataFrame:
    """Raise each query's threshold to the bin of its kth score, or its lowest if it has fewer."""
    bin_window = Window.partitionBy("id").orderBy(desc("bin"))
    threshold_bins = (
        histograms.withColumn("above", F.sum("count").over(bin_window) - col("count"))
        .filter(col("above") < k)
        .groupBy("id")
        .agg(F.min("bin").alias("bin"))
    )
    threshold = col("floor") + shiftleft("bin", shift)
    return queries.join(threshold_bins, "id").select(
        "id", "vector", threshold.alias("floor")
    )


def _filter_by_threshold(tiles: DataFrame, k: int, score_bound: int) -> DataFrame:
    """Keep scores above each query's threshold, plus the k ties with the smallest ids per tile."""

    def filter_scores(batches):
        for chunk in _iter_score_chunks(batches, score_bound):
            is_tied = chunk.excess == 0
            first_ties = is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= k)
            rows, candidate_indices = np.nonzero((chunk.excess > 0) | first_ties)
            scores = chunk.excess[rows, candidate_indices] + chunk.floors[rows]
            columns = [chunk.query_ids[rows], chunk.vec_ids[candidate_indices], scores]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    return map_batches(tiles, filter_scores, "query_id long, vec_id long, score long")


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the top k matches per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id, and
    the candidate with the query's own id is excluded. A query with fewer than k candidates gets
    all of them. Shorter vectors are zero-padded. Rows with a null id, vector or component are
    ignored, and ids are deduplicated by keeping the lexicographically smallest vector. Raises
    ``ValueError`` if the vector norms are large enough for a score to reach 2 ** 62.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _deduplicate_vectors(queries)
    candidates = _deduplicate_vectors(candidates)
    query_elements, max_query_norm = _compute_vector_stats(queries)
    candidate_elements, max_candidate_norm = _compute_vector_stats(candidates)
    score_bound = math.ceil(max_query_norm * max_candidate_norm * (1 + 1e-9))
    if score_bound >= 2**62:
        raise ValueError(
            "the scores could overflow a long; quantize with a smaller scale"
        )

    num_partitions = get_shuffle_partitions(queries.sparkSession)
    grid_rows, grid_cols = _choose_grid_shape(
        query_elements, candidate_elements, num_partitions
    )
    candidate_blocks = stage(_pack_blocks(candidates, grid_cols))
    queries = queries.withColumn("floor", lit(-score_bound).cast("long"))
    for shift in reversed(range(0, (2 * score_bound).bit_length(), BIN_BITS)):
        tiles = _build_tiles(
            _pack_blocks(queries, grid_rows), candidate_blocks, (grid_rows, grid_cols)
        )
        queries = stage(
            _raise_score_thresholds(
                queries, _build_score_histograms(tiles, k, shift, score_bound), k, shift
            )
        )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        _filter_by_threshold(
            _build_tiles(
                _pack_blocks(queries, grid_rows),
                candidate_blocks,
                (grid_rows, grid_cols),
            ),
            k,
            score_bound,
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
