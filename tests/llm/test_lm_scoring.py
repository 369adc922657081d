"""Test language model scoring: exact counts against a SQL reference, and held-out likelihood."""

from __future__ import annotations

import math
import zlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, reverse, shuffle, split

from stallwise.definitions import build_definition_sql
from stallwise.llm import lm_scoring
from stallwise.llm.jobs import lm_scores, read_table
from stallwise.llm.lm_scoring import score_documents, train_model
from tests.llm.texts import EDGE_CASE_TEXTS, random_text
from tests.support import assert_same_rows, values


def unigram_scores(data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        documents = connection.read_parquet(f"{data_dir}/documents.parquet")
        documents.create_view("documents")
        ids = [doc_id for (doc_id,) in documents.select("doc_id").fetchall()]
        held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
        connection.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
        return connection.sql(build_definition_sql("unigram_scores")).fetchall()


@pytest.mark.parametrize(
    "frequent_bytes", [0, 3_000, 10**7], ids=["none", "some", "all"]
)
def test_counts_are_exact_regardless_of_broadcast_size(
    spark, corpus, rng, monkeypatch, as_if_large, frequent_bytes
):
    monkeypatch.setattr(lm_scoring, "FREQUENT_BYTES", frequent_bytes)
    texts = [
        *EDGE_CASE_TEXTS * 4,
        *[random_text(rng, 60) for _ in range(40)],
        "hot " * 3_000,
        "x" * 50_000,
    ]
    data_dir = corpus(documents=list(enumerate(texts)))
    scored_rows = lm_scores(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in scored_rows], unigram_scores(data_dir))
    assert all(
        -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens
        for row in scored_rows
    )


def test_held_out_score_exceeds_untrained_and_reversed_text_baselines(
    spark, sample_dir, ranks_path
):
    docs_df = read_table(spark, sample_dir("sf0.01"), "documents")
    train_df = docs_df.filter("doc_id >= 100")
    held_out_df = docs_df.filter("doc_id < 100")
    trained_model = train_model(train_df.repartition(3, "source"), ranks_path)
    untrained_model = train_model(train_df, ranks_path, epochs=0)

    def score_per_subword(df, model) -> float:
        scores_df = score_documents(df, model)
        return scores_df.agg(F.sum("score") / F.sum("n_subwords")).first()[0]

    reversed_df = held_out_df.withColumn("text", reverse("text"))
    held_out_score = score_per_subword(held_out_df, trained_model)
    assert held_out_score > 0.9 * score_per_subword(held_out_df, untrained_model)
    assert held_out_score > 0.7 * score_per_subword(reversed_df, trained_model)


def test_held_out_text_scores_higher_than_word_shuffled_text(
    spark, sample_dir, ranks_path
):
    docs_df = read_table(spark, sample_dir("sf0.1"), "documents")
    model = train_model(docs_df.filter("doc_id >= 300"), ranks_path)
    held_out_df = docs_df.filter("doc_id < 300 AND length(text) > 500")
    shuffled_text = array_join(shuffle(split("text", r"\s+"), seed=1), " ")
    original_scores, shuffled_scores = (
        dict(values(score_documents(df, model), "doc_id", "score"))
        for df in (held_out_df, held_out_df.withColumn("text", shuffled_text))
    )
    assert sum(
        original_scores[doc_id] > shuffled_scores[doc_id] for doc_id in original_scores
    ) > 0.9 * len(original_scores)


def test_bigrams_are_counted_once_regardless_of_partitioning(
    documents, rng, ranks_path
):
    docs_df = documents(
        enumerate([*EDGE_CASE_TEXTS, *[random_text(rng, 80) for _ in range(30)]])
    )
    coalesced_lifts = train_model(docs_df.coalesce(1), ranks_path).log_lifts.value
    partitioned_lifts = train_model(docs_df, ranks_path, epochs=2).log_lifts.value
    assert coalesced_lifts.any() and (coalesced_lifts == partitioned_lifts).all()


def test_scores_duplicate_null_id_and_very_long_rows_in_full(
    documents, rng, ranks_path
):
    rows = [
        (1, "same text"),
        (1, "same text"),
        (None, "SAME\ntext"),
        (2, random_text(rng, 700_000)),
    ]
    model = train_model(documents(rows), ranks_path)
    assert model.tokens == 9 + 700_001
    scored_rows = values(
        score_documents(documents(rows), model), "n_tokens", "n_known", "score"
    )
    assert [row[:2] for row in scored_rows] == [(3, 3)] * 3 + [(700_001, 700_001)]
    assert scored_rows[0][2] == pytest.approx(scored_rows[2][2], rel=1e-5)


def test_model_trained_on_empty_corpus_is_uniform(spark, corpus, documents, ranks_path):
    model = train_model(documents([]), ranks_path)
    (row,) = score_documents(documents([(1, "the")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.n_subwords) == (2, 0, 0, 2)
    assert row.score == pytest.approx(-2 * math.log10(50_257))
    assert lm_scores(spark, corpus()).isEmpty()
