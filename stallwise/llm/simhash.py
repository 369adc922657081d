"""Near-duplicate detection using SimHash and an exact, tiled comparison of fingerprints.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, as
is the sum of those differences over their halves, quarters or bytes. Distinct fingerprints are
therefore bucketed into cells by popcount, and cells are split into tiles of bounded size. Only
tiles whose popcounts are within the radius are compared, using XOR and a bit count.

No match is missed, but the cost remains a fraction of all pairs: at radius 4, about 57% with one
segment, 32% with two, 8% with four and 0.4% with eight. Larger inputs can use finer cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from stallwise.llm.batches import as_bytes, map_batches, map_texts
from stallwise.llm.decisions import document_key, min_document_key, join_decisions
from stallwise.operators.components import connected_components
from stallwise.operators.joins import join_lookup, get_shuffle_partitions
from stallwise.sources.scratch import stage

HASH_SEED = 42

# Approximate maximum number of fingerprints per tile (128 KB).
TILE_SIZE = 16_384

# Use finer cells only if a typical cell still has this many fingerprints; smaller tiles cost more
# to shuffle than to compare.
MIN_CELL_SIZE = 2_000

# Number of distances computed per block, sized to fit in the CPU cache.
_BLOCK_PAIRS = 1 << 16

# A cell id has one digit per segment popcount. The base leaves room for any neighbor offset.
_CELL_BASE = 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the text's SimHash, the bitwise majority of its shingle hashes, as a signed long."""
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _segments(num_fingerprints: int) -> int:
    """Choose the number of popcount segments per fingerprint. This only affects performance."""
    for num_segments in (8, 4, 2):
        bits = 64 // num_segments
        collision_prob = math.comb(2 * bits, bits) / 4**bits
        if num_fingerprints * collision_prob**num_segments >= MIN_CELL_SIZE:
            return num_segments
    return 1


def _cell_id(num_segments: int) -> Column:
    bits = 64 // num_segments
    segments = [
        shiftrightunsigned(shiftleft("fingerprint", i * bits), 64 - bits)
        for i in range(num_segments)
    ]
    popcounts = [bit_count(segment).cast("long") for segment in segments]
    return sum(popcount * _CELL_BASE**i for i, popcount in enumerate(popcounts))


def _neighbor_cell_offsets(num_segments: int, radius: int) -> list[int]:
    """Return the id offsets from a cell to all cells whose popcounts are within the radius."""
    if not num_segments:
        return [0]
    return [
        delta + _CELL_BASE * remaining_offset
        for delta in range(-radius, radius + 1)
        for remaining_offset in _neighbor_cell_offsets(
            num_segments - 1, radius - abs(delta)
        )
    ]


def build_tile_pairs(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each candidate tile pair once, as the fingerprint arrays ``left`` and ``right``."""
    num_segments = _segments(distinct_fingerprints.count())
    bucketed = distinct_fingerprints.select(
        "fingerprint", _cell_id(num_segments).alias("cell")
    )
    tile_counts = bucketed.groupBy("cell").agg(
        ceil(count("*") / TILE_SIZE).alias("parts")
    )
    tile_key = struct("cell", pmod(xxhash64("fingerprint"), col("parts")).alias("part"))
    tiles = stage(
        join_lookup(bucketed, tile_counts, ["cell"])
        .groupBy(tile_key.alias("tile"))
        .agg(collect_list("fingerprint").alias("values"))
    )

    offsets = lit(
        [
            offset
            for offset in _neighbor_cell_offsets(num_segments, radius)
            if offset >= 0
        ]
    )
    other_tiles = tiles.select(col("tile").alias("other"))
    pairs = (
        tiles.select("tile", explode(offsets).alias("step"))
        .join(other_tiles, col("tile.cell") + col("step") == col("other.cell"))
        .filter(col("tile") <= col("other"))
    )
    # Use a fixed partition count, because a pair takes far more compute than its size suggests.
    num_partitions = get_shuffle_partitions(distinct_fingerprints.sparkSession)
    for key, side in (("tile", "left"), ("other", "right")):
        pairs = pairs.repartition(num_partitions, key).join(
            tiles.toDF(key, side).hint("merge"), key
        )
    return pairs.select("left", "right", (col("tile") == col("other")).alias("same"))


def _iter_close_pairs(
    left: np.ndarray, right: np.ndarray, same_tile: bool, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``left`` and ``right`` indices of pairs within the radius, block by block."""
    block_rows = max(1, _BLOCK_PAIRS // len(right))
    for row_start in range(0, len(left), block_rows):
        column_start = row_start if same_tile else 0
        distances = np.bitwise_count(
            left[row_start : row_start + block_rows, None] ^ right[column_start:]
        )
        if same_tile:
            np.fill_diagonal(distances, 255)
        if distances.min() <= radius:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), distances.shape[1]
            )
            yield rows + row_start, columns + column_start


def _union_trees(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the union-find trees connected by these edges in place, with full path compression."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def build_fingerprint_edges(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connectivity as all pairs within ``radius``.

    Each tile pair emits a spanning forest, avoiding quadratic output for near-duplicate clusters.
    """

    def build_spanning_forests(batches):
        for batch in batches:
            for left, right, same_tile in zip(*batch.columns):
                left, right = (
                    tile.values.to_numpy().view(np.uint64) for tile in (left, right)
                )
                nodes = (
                    left if same_tile.as_py() else np.concatenate([left, right])
                ).view(np.int64)
                roots = np.arange(len(nodes))
                for src, dst in _iter_close_pairs(
                    left, right, same_tile.as_py(), radius
                ):
                    _union_trees(roots, src, dst + len(nodes) - len(right))
                has_parent = roots != np.arange(len(nodes))
                yield pa.record_batch(
                    {"one": nodes[has_parent], "other": nodes[roots[has_parent]]}
                )

    return map_batches(
        build_tile_pairs(distinct_fingerprints, radius),
        build_spanning_forests,
        "one long, other long",
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and group's minimum key (``first``)."""
    if shingle_words < 1 or not 0 <= radius <= 64:
        raise ValueError(
            "a shingle needs a word, and the radius is a number of bits up to 64"
        )

    def compute_fingerprints(texts):
        return [[fingerprint(text, shingle_words) for text in as_bytes(texts)]]

    keyed = documents.select(document_key().alias("document"), "text")
    fingerprinted = stage(
        map_texts(keyed, ["document"], compute_fingerprints, "fingerprint long")
    )
    # Exact duplicates share a fingerprint, so any number of them collapses to a single row.
    distinct_fingerprints = stage(
        fingerprinted.groupBy("fingerprint").agg(
            min_document_key("document").alias("first")
        )
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, radius), "one", "other"
    )
    matched = stage(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint"
        )
    )
    canonical_keys = matched.groupBy("component").agg(
        min_document_key("first").alias("first")
    )
    groups = distinct_fingerprints.join(
        matched, "fingerprint", "left_anti"
    ).unionByName(
        join_lookup(matched.drop("first"), canonical_keys, ["component"]).drop(
            "component"
        )
    )
    return join_lookup(fingerprinted, groups, ["fingerprint"])


def find_near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and group's minimum id (``component_id``).

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms
    a single shingle, and a null or blank text has fingerprint zero. Documents match if their
    fingerprints differ in at most ``radius`` bits, and groups are the connected components of
    those matches. Duplicate rows are preserved. ``component_id`` is null only if every id in the
    group is null.
    """
    return _assign_duplicate_groups(documents, shingle_words, radius).select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def find_originals(
    documents: DataFrame, *, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Map each ``document`` to its group's canonical text hash (``original``), if it differs."""
    return (
        _assign_duplicate_groups(documents, shingle_words, radius)
        .select("document", col("first.text_hash").alias("original"))
        .filter(col("document.text_hash") != col("original"))
        .distinct()
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. If that row is duplicated, only one copy is kept.
    """
    is_canonical = bool_or(col("document") == col("first"))
    decisions = stage(
        _assign_duplicate_groups(documents, shingle_words, radius)
        .groupBy("document")
        .agg(
            when(~is_canonical, "goes")
            .when(count("*") > 1, "stays once")
            .alias("decision")
        )
        .dropna(subset=["decision"])
    )
    with_decisions, decision_col = join_decisions(documents, decisions)
    deduplicated = with_decisions.filter(isnull(decision_col))
    if not decisions.filter(col("decision") == "stays once").isEmpty():
        exact_duplicates = with_decisions.filter(col(decision_col) == "stays once")
        deduplicated = deduplicated.union(
            exact_duplicates.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(decision_col)
