"""Test language ID: cross-parsing against naive substring search, and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from stallwise.llm import language_id
from stallwise.llm.jobs import language_predictions, read_table
from stallwise.llm.language_id import (
    CrossParser,
    identify_languages,
    filter_identified_documents,
    train_language_model,
)
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, random_text
from tests.support import assert_same_rows, values

# Synthetic test data: Italian, Dutch, Indonesian and placeholder text.
UNSEEN_LANGUAGE_TEXTS = [
    "Il fiume è salito per tutta la notte e al mattino la città bassa era sommersa dall'acqua.",
    "De rivier steeg de hele nacht en tegen de ochtend stond de benedenstad volledig onder water.",
    "Sungai itu naik sepanjang malam dan pada pagi hari kota bagian bawah sudah terendam air.",
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt.",
]


def count_greedy_phrases(text: str, reference: str) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None, max_examples=500, database=None)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=60))
def test_cross_parser_matches_greedy_phrase_count(reference, text):
    byte_column = np.frombuffer(text.encode() + b"\xff\xff", np.uint8)[:, None]
    assert CrossParser(reference.encode()).count_phrases(byte_column) == [
        count_greedy_phrases(text, reference)
    ]


@pytest.fixture
def labelled(rng):
    """Return class-imbalanced labelled rows, with one majority and two minority languages."""
    languages = ["north"] * 900 + ["south"] * 12 + ["east"] * 6
    return [
        (doc_id, random_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    held_out_df = language_predictions(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    accuracy_df = labelled_df.groupBy("lang").agg(
        avg((col("lang") == col("lang_pred")).cast("int"))
    )
    assert [accuracy > 0.99 for _, accuracy in accuracy_df.collect()] == [True] * 4


def test_held_out_labels_do_not_affect_predictions(spark, corpus, labelled):
    def corrupt_held_out_label(doc_id, text, lang):
        return (
            doc_id,
            text,
            "wrong" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else lang,
        )

    baseline_df = language_predictions(spark, corpus(documents=labelled))
    corrupted_df = language_predictions(
        spark,
        corpus(documents=[corrupt_held_out_label(*row) for row in labelled[::-1]]),
    )
    assert_same_rows(baseline_df.collect(), corrupted_df.collect())
    assert values(baseline_df, "doc_id", "lang_pred") == [
        (row[0], row[2]) for row in labelled
    ]


def test_classifies_on_full_text_and_marks_edge_cases_undetermined(
    documents, labelled, rng
):
    model = train_language_model(
        documents([*labelled, (None, None, "void"), (None, "text", None)])
    )
    assert list(model.parsers) == sorted(SYLLABLES)
    mixed_text = (
        f"{random_text(rng, 200_000, 'north')} {random_text(rng, 500_000, 'south')}"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, mixed_text),
        *[(None, random_text(rng, 5, "east").upper())] * 2,
    ]
    predictions = values(
        identify_languages(documents(rows), model), "doc_id", "lang_pred", "score"
    )
    assert [row[0] for row in predictions if row[1:] == ("und", 0)] == [0, 1, 2, 7]
    assert [row[1] for row in (predictions[0], predictions[1], predictions[-1])] == [
        "east",
        "east",
        "south",
    ]
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for _, _, score in predictions
    )


def test_drops_documents_without_a_known_language(documents, labelled, rng):
    valid_rows = [
        (1, random_text(rng, 3, "south")),
        *[(None, random_text(rng, 50, "east"))] * 2,
    ]
    invalid_rows = [
        (3, None),
        (4, "123 !!!"),
        (5, "これは学習していない言語の文章です" * 20),
    ]
    filtered_df = filter_identified_documents(
        documents(valid_rows + invalid_rows), train_language_model(documents(labelled))
    )
    assert_same_rows(filtered_df.collect(), documents(valid_rows).collect())


def test_drops_unseen_languages_in_known_script_and_keeps_short_texts(
    documents, labelled, rng
):
    valid_texts = [
        random_text(rng, n, lang)
        for lang in SYLLABLES
        for n in (1, 2, 3, 10, 400)
        for _ in range(9)
    ]
    model = train_language_model(documents(labelled))
    filtered_df = filter_identified_documents(
        documents(enumerate(valid_texts + UNSEEN_LANGUAGE_TEXTS)), model
    )
    assert values(filtered_df, "doc_id", "text") == [*enumerate(valid_texts)]


def test_sample_model_keeps_only_training_languages(spark, sample_dir, documents):
    sample_df = read_table(spark, sample_dir("sf0.1"), "documents")
    model = train_language_model(sample_df)
    assert filter_identified_documents(
        documents(enumerate(UNSEEN_LANGUAGE_TEXTS)), model
    ).isEmpty()
    assert (
        filter_identified_documents(sample_df, model).count()
        > 0.998 * sample_df.count()
    )


def test_duplicate_texts_do_not_skew_training_sample(documents, labelled):
    duplicates = [
        (doc_id, "the same banner again", "south") for doc_id in range(1000, 1400)
    ]
    baseline_model, duplicates_model = (
        train_language_model(documents(labelled + rows))
        for rows in (duplicates[:1], duplicates)
    )
    assert (
        baseline_model.parsers["south"].phrase_bits
        == duplicates_model.parsers["south"].phrase_bits
    )


def test_breaks_ties_alphabetically(documents):
    docs_df = documents([(1, "same words", "b"), (2, "same words", "a")] * 700)
    predictions_df = identify_languages(docs_df.limit(1), train_language_model(docs_df))
    assert values(predictions_df, "lang_pred", "score") == [("a", 0.5)]


def test_handles_missing_labels_and_empty_table(spark, corpus):
    predictions_df = language_predictions(
        spark, corpus(documents=[(None, "some text")])
    )
    assert values(predictions_df, "held_out", "lang_pred", "score") == [
        (False, "und", 0)
    ]
    assert language_predictions(spark, corpus()).isEmpty()


def test_raises_when_model_is_too_large_to_broadcast(documents, labelled, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="3 languages don't fit"):
        train_language_model(documents(labelled))
