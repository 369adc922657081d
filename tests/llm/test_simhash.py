"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from itertools import combinations

import pytest
import xxhash

from stallwise.llm import simhash
from stallwise.llm.jobs import simhash_groups
from stallwise.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    build_tile_pairs,
)
from tests.llm.texts import EDGE_CASE_TEXTS, random_text, words
from tests.support import assert_same_rows


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        tokens[start : start + 4] for start in range(max(len(tokens) - 3, 1)) if tokens
    ]
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def to_signed_rows(fingerprints) -> list[tuple[int]]:
    return [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints]


@pytest.mark.parametrize(
    ("segments", "radius"), [(1, 4), (2, 4), (4, 6), (8, 3), (2, 0)]
)
def test_tiled_edges_give_same_components_as_brute_force(
    frame, rng, monkeypatch, segments, radius
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 12)
    monkeypatch.setattr(simhash, "_segments", lambda fingerprints: segments)
    fingerprints = [0, 2**64 - 1, 2**63, *[rng.getrandbits(64) for _ in range(60)]]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([radius, radius + 1]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    nodes = set(fingerprints)
    close_pairs = [
        (a, b) for a, b in combinations(nodes, 2) if (a ^ b).bit_count() <= radius
    ]
    edges = build_fingerprint_edges(
        frame(to_signed_rows(nodes), "fingerprint long"), radius
    ).collect()
    edges = [(src % 2**64, dst % 2**64) for src, dst in edges]
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, close_pairs)


def test_prunes_tile_pairs_with_distant_popcounts(frame):
    fingerprints_df = frame(
        to_signed_rows(2**bits - 1 for bits in (0, 4, 9, 64)), "fingerprint long"
    )
    pairs = [
        (*left, *right)
        for left, right, _ in build_tile_pairs(fingerprints_df, 4).collect()
    ]
    assert sorted(pairs) == [(-1, -1), (0, 0), (0, 15), (15, 15), (511, 511)]


def test_edge_count_is_linear_for_dense_near_duplicate_cluster(frame):
    cluster = [1 << i | 1 << j for i, j in combinations(range(64), 2)]
    assert (
        build_fingerprint_edges(
            frame(to_signed_rows(cluster), "fingerprint long"), 4
        ).count()
        == len(cluster) - 1
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_transitive_near_duplicate_groups_match_brute_force(
    spark, corpus, rng, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    edited_words = words(rng, 400)
    texts = [*EDGE_CASE_TEXTS, "WORD", "a b c", "a b c d", "a b c d e"]
    for _ in range(60):
        edited_words[rng.randrange(400)] = "changed"
        texts += [
            " ".join(edited_words),
            random_text(rng, 30),
            "one text with very many copies",
        ]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    groups = reference_connected_components(fingerprints, close_pairs)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[group_id]).bit_count() > 4
        for doc_id, group_id in groups.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(simhash_groups(spark, corpus(documents=rows)).collect(), expected)


def test_keeps_exactly_one_row_per_group(documents, rng):
    long_text = random_text(rng, 300_000)
    expected_rows = [
        (1, None),
        (3, "twice"),
        (3, "same id"),
        (None, "no id"),
        (5, "has id"),
        (7, long_text),
    ]
    duplicate_rows = [
        (2, " "),
        (3, "twice"),
        (4, "TWICE"),
        (None, "no id"),
        (None, "has id"),
    ]
    docs_df = documents([*duplicate_rows, (8, f"{long_text} more"), *expected_rows])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.collect(), documents(expected_rows).collect())


def test_empty_table_returns_no_rows(spark, corpus):
    assert simhash_groups(spark, corpus()).isEmpty()
