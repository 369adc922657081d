"""Pipeline that chains the ``stallwise.llm`` operators to turn raw documents into token ids.

Every stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the source table
directory. Each stage consumes the full output of the previous one, and all but the last preserve
their input columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from stallwise.llm.byte_bpe import encode_documents
from stallwise.llm.decontamination import drop_contaminated
from stallwise.llm.jobs import default_ranks_path, read_table
from stallwise.llm.language_id import filter_identified_documents, train_language_model
from stallwise.llm.line_templates import TemplateRule, drop_recurring_lines
from stallwise.llm.simhash import drop_near_duplicates, find_originals
from stallwise.sources.scratch import stage_result

_NEAR_DEDUP_PARAMS = {"shingle_words": 4, "radius": 4}


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only documents written in a language found among the labelled documents.

    Texts that are null or contain no letters are dropped. With no labels, the result is empty.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that match a recurring template and recompute ``n_chars``.

    Each template is kept in the first document that contains it; otherwise a text with many
    near-duplicates would be erased entirely. No rows are dropped here. Documents that end up
    empty are deduplicated by the next stage.

    A long line counts as recurring once it appears in two texts, unless they are near-duplicates.
    The next stage drops the whole near-duplicate and could not detect it from its edited lines
    alone.
    """
    originals = stage_result(partial(find_originals, docs, **_NEAR_DEDUP_PARAMS))
    cleaned = drop_recurring_lines(
        docs, TemplateRule(keep_first=True), originals=originals
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the lowest id in each group."""
    return drop_near_duplicates(docs, **_NEAR_DEDUP_PARAMS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table or a long excerpt of one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` per ``doc_id``, with a round-trip decoding check in ``is_lossless``.

    Null text is treated as empty and produces no tokens.
    """
    encoded = encode_documents(
        docs, default_ranks_path(), with_offsets=False, verify=True
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in shared cluster storage.

    Only the final stage's output is retained, and only until the application ends.
    """

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage_fn in STAGES[:-1]:
            docs = stage_result(partial(stage_fn, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return stage_result(run_stages)
