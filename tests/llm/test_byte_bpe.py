"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

from __future__ import annotations

import sys
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stallwise.llm.byte_bpe import (
    codec,
    decode_documents,
    encode_documents,
    parse_ranks,
)
from stallwise.llm.jobs import bpe_round_trip
from tests.llm.texts import EDGE_CASE_TEXTS, random_text
from tests.support import assert_same_rows, values

# The pre-tokenization regex that corresponds to the rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    "  \n\t\x1c\x85\N{NO-BREAK SPACE}\N{EM SPACE}'stla1.é—ж商😀", max_size=30
)


@pytest.fixture(scope="module")
def vocabulary(ranks_path):
    return codec(Path(ranks_path).read_bytes())


@pytest.fixture(scope="module")
def expected_ids(ranks_path):
    ranks = parse_ranks(Path(ranks_path).read_bytes())
    encoding = tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=5))
def test_batch_encoding_matches_tiktoken_and_round_trips(
    vocabulary, expected_ids, texts
):
    encoded = vocabulary.encode(pa.array(["before", *texts], pa.string())[1:])
    assert encoded.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_across_unicode_planes(vocabulary, expected_ids):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 53),
    ]
    texts = [f"a{char}'s {char}  {char}" for char in map(chr, code_points)]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_edge_case_long_and_duplicate_rows_round_trip(
    documents, rng, ranks_path, expected_ids
):
    texts = [*EDGE_CASE_TEXTS, random_text(rng, 600_000), "ab" * 50_000, " " * 20_000]
    rows = [*enumerate(texts), (3, "Word"), (None, "no id")]
    decoded = decode_documents(
        encode_documents(documents(rows), ranks_path), ranks_path
    )
    actual = decoded.select("doc_id", "text", "ids").toArrow().to_pylist()
    assert_same_rows(
        [(row["doc_id"], row["text"], tuple(row["ids"])) for row in actual],
        [(doc_id, text or "", tuple(expected_ids(text))) for doc_id, text in rows],
    )


def test_tokens_that_split_a_character_share_its_span(documents, ranks_path):
    text = "é the 𐍈 end"
    rows = encode_documents(
        documents([(1, "商"), (2, text)]).coalesce(1), ranks_path
    ).collect()
    (row,) = [row for row in rows if row.doc_id == 2]
    token_texts = [text[start:end] for start, end in zip(row.starts, row.ends)]
    assert token_texts == ["é", " the", " ", "𐍈", "𐍈", "𐍈", "𐍈", " end"]


def test_truncated_characters_and_unknown_ids_decode_to_replacements(
    frame, ranks_path, expected_ids
):
    rows = [(1, expected_ids("a𐍈")[:-1]), (2, [-1, None, 10**6]), (3, None)]
    encoded = frame(rows, "doc_id long, ids array<int>")
    encoded = encoded.selectExpr("*", "1 text", "2 bytes", "3 `a.b`")
    decoded = values(decode_documents(encoded, ranks_path), "doc_id", "text", "bytes")
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert [text for _, text, _ in decoded] == [
        f"a{replacement_char}",
        replacement_char * 3,
        "",
    ]
    assert decoded[0][2] == "a𐍈".encode()[:-1]


def test_round_trip_digests_for_sample_and_empty_tables(
    spark, sample_dir, corpus, expected_ids
):
    data_dir, expected = sample_dir("sf0.01"), []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = expected_ids(row["text"])
        digests = [
            sha256(t.encode()).hexdigest()
            for t in (",".join(map(str, ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(bpe_round_trip(spark, data_dir).collect(), expected)
    assert bpe_round_trip(spark, corpus()).isEmpty()
