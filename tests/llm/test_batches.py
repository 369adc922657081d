"""Tests for Arrow batch slicing and text normalization."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import lit, unhex

from stallwise.llm import batches
from stallwise.llm.batches import flatten_bytes, map_texts, iter_text_slices
from stallwise.llm.folding import normalize_text
from tests.support import values


def test_slices_are_bounded_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["four", None, "sixsix", "x" * 35, "", "end"]
    batch = pa.record_batch({"id": range(6), "text": texts})
    slices = list(iter_text_slices([batch, batch[:0]]))
    assert [rows["id"].to_pylist() for rows, _ in slices] == [[0, 1, 2], [3], [4, 5]]
    slice_bytes = [flatten_bytes(slice_texts)[0].tobytes() for _, slice_texts in slices]
    assert slice_bytes == [b"foursixsix", b"x" * 35, b"end"]


def test_invalid_utf8_becomes_replacement_characters(spark):
    df = spark.range(1).withColumn("text", unhex(lit("61FF62")).cast("string"))
    result = map_texts(df, ["id"], lambda texts: [texts.to_pylist()], "seen string")
    assert values(result, "seen") == ["a\N{REPLACEMENT CHARACTER}b"]


def test_normalize_text_keeps_only_words():
    assert (
        normalize_text("  Don't—STRAßE,\nｆｕｌｌ_width 3.0! ")
        == " don t strasse full width 3 0 "
    )
    assert normalize_text("") == normalize_text("?! \n") == " "
    assert normalize_text("हिन्दी") == " हिन्दी "
