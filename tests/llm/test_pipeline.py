"""Test that each corpus pipeline stage takes effect and that clean documents pass every stage."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, run
from stallwise.llm.byte_bpe import decode_documents
from tests.llm.texts import EDGE_CASE_TEXTS, random_text
from tests.support import values


def test_drops_injected_bad_documents_and_keeps_clean_ones(
    spark, corpus, rng, ranks_path
):
    clean_texts = {doc_id: random_text(rng, 2000, "north") for doc_id in range(12)}
    item = random_text(rng, 20, "north")
    texts = {
        doc_id: f"{text}\nViewed {doc_id} times" for doc_id, text in clean_texts.items()
    } | {
        20: None,
        21: "404 !!!",
        22: clean_texts[3],
        23: f"{clean_texts[4]} ulak",
        24: f"{random_text(rng, 80)} {item.upper()} {random_text(rng, 80)}",
    }
    rows = [(doc_id, text, "north") for doc_id, text in texts.items()]
    rows.append((25, "これは学習していない言語の文章です" * 20, None))
    tokens_df = run(spark, corpus(documents=rows, benchmark=[(1, item)]))
    decoded = dict(values(decode_documents(tokens_df, ranks_path), "doc_id", "text"))
    assert decoded == clean_texts | {0: texts[0]}


def test_keeps_shared_paragraph_once_and_drops_near_duplicate_entirely(
    spark, corpus, rng, ranks_path
):
    shared_text = random_text(rng, 60)
    unique_text = random_text(rng, 80)
    first_text = "\n".join([shared_text, *(random_text(rng, 100) for _ in range(20))])
    rows = [
        (1, first_text, "north"),
        (2, f"{unique_text}\n{shared_text}", "north"),
        (3, f"{first_text} ulak", "north"),
    ]
    tokens_df = run(spark, corpus(documents=rows))
    assert values(decode_documents(tokens_df, ranks_path), "doc_id", "text") == [
        (1, first_text),
        (2, unique_text),
    ]


def test_detects_contamination_when_line_dedup_removes_inner_item_lines(
    spark, corpus, rng
):
    item = "\n".join(random_text(rng, 12) for _ in range(4))
    texts = [
        f"{random_text(rng, 50)} {item} {random_text(rng, 50)}" for _ in range(12)
    ] + [random_text(rng, 50)]
    rows = [(doc_id, text, "north") for doc_id, text in enumerate(texts)]
    assert values(
        run(spark, corpus(documents=rows, benchmark=[(1, item)])), "doc_id"
    ) == [12]


@pytest.mark.parametrize(("name", "apply"), STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_case_rows_in_isolation(
    spark, corpus, documents, name, apply
):
    rows = [
        (doc_id, text, "north", None, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = documents([*rows, *rows, (None, "Word and word", None), (None, None)])
    result_df = apply(spark, docs_df, corpus(benchmark=[(None, None)]))
    if name == "byte_bpe":
        assert set(values(result_df, "is_lossless")) == {True}
    else:
        assert result_df.columns == docs_df.columns
    assert result_df.count() == {"language_id": 9, "simhash_near_dedup": 7}.get(
        name, 18
    )
    if name == "line_dedup":
        assert result_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert run(spark, corpus()).isEmpty()
