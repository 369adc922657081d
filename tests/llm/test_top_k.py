"""Tests for top-k search, checked against a brute-force reference implementation."""

from __future__ import annotations

import math

import duckdb
import pytest

from stallwise.definitions import build_definition_sql
from stallwise.llm import top_k as search
from stallwise.llm.jobs import top_k_search
from stallwise.llm.top_k import top_k
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, n + 1, i, -score)
            for n, (score, i) in enumerate(sorted(scores)[:k])
        ]
    return results


@pytest.mark.parametrize(
    "reach", [2, 300, 10**9], ids=["many ties", "usual", "beyond doubles"]
)
def test_blockwise_search_matches_brute_force(frame, rng, monkeypatch, reach):
    monkeypatch.setattr(search, "BLOCK_NUMBERS", 150)
    repeated_vector = [reach] * 3
    vectors = {
        vec_id: (
            repeated_vector
            if rng.random() < 0.4
            else [rng.randint(-reach, reach) for _ in range(3)]
        )
        for vec_id in rng.sample(range(-500, 500), 200)
    }
    queries = dict(list(vectors.items())[:70])
    result_df = top_k(
        frame(queries.items(), VECTOR_SCHEMA), frame(vectors.items(), VECTOR_SCHEMA), 7
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(queries, vectors, 7))


def test_handles_more_queries_than_batch_size(frame, rng):
    queries = {
        vec_id: [rng.randint(-9, 9), rng.randint(-9, 9)] for vec_id in range(1500)
    }
    candidates = dict(list(queries.items())[::100])
    result_df = top_k(
        frame(queries.items(), VECTOR_SCHEMA),
        frame(candidates.items(), VECTOR_SCHEMA),
        2,
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(queries, candidates, 2))


def test_handles_edge_case_vectors_and_fewer_candidates_than_k(frame):
    valid_vectors = {1: [3, -1], 2: [], 3: [-2], 4: [1, 1, 9]}
    ignored_rows = [(None, [5]), (5, None), (6, [1, None]), (1, [3, -1]), (3, [7])]
    df = frame([*valid_vectors.items(), *ignored_rows], VECTOR_SCHEMA).selectExpr(
        "*", "0 id", "0 floor", "0 block"
    )
    assert_same_rows(
        top_k(df, df, 5).collect(), brute_force_top_k(valid_vectors, valid_vectors, 5)
    )


def test_handles_empty_inputs_and_zero_vectors(frame):
    empty_df = frame([], VECTOR_SCHEMA)
    zeros_df = frame([(n, [0]) for n in range(4)], VECTOR_SCHEMA)
    assert (
        top_k(empty_df, zeros_df, 2).isEmpty()
        and top_k(zeros_df, empty_df, 2).isEmpty()
    )
    assert_same_rows(
        top_k(zeros_df.limit(1), zeros_df, 2).collect(), [(0, 1, 1, 0), (0, 2, 2, 0)]
    )


def test_raises_if_scores_could_overflow(frame):
    df = frame([(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(ValueError, match="overflow"):
        top_k(df, df, 1)


def test_quantizes_embeddings_by_flooring_and_skips_invalid_ones(spark, corpus):
    invalid_embeddings = [None, [math.nan], [1.0, math.inf], [-math.inf], [None]]
    rows = [
        (0, [1.0]),
        (1, [-0.001]),
        (2, [0.5]),
        *[(50 * n, v) for n, v in enumerate(invalid_embeddings, 1)],
    ]
    result_df = top_k_search(spark, corpus(embeddings=rows))
    assert_same_rows(result_df.collect(), [(0, 1, 2, 256 * 128), (0, 2, 1, -256)])


def test_matches_sql_definition_on_sample_data(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(build_definition_sql("top_k_search")).fetchall()
    assert_same_rows(top_k_search(spark, data_dir).collect(), expected)
