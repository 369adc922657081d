"""Jobs that run each corpus operator on a directory of Parquet tables: ``job(spark, data_dir)``.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from stallwise.llm.byte_bpe import decode_documents, encode_documents
from stallwise.llm.decontamination import MatchRule, find_contamination
from stallwise.llm.html_text import extract_main_text
from stallwise.llm.language_id import identify_languages, train_language_model
from stallwise.llm.licenses import find_licenses
from stallwise.llm.line_templates import TemplateRule, drop_recurring_lines
from stallwise.llm.lm_scoring import score_documents, train_model
from stallwise.llm.sharding import assign_shards
from stallwise.llm.simhash import find_near_duplicate_groups
from stallwise.llm.top_k import quantize, top_k

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def default_ranks_path() -> str:
    """Return the path to the multilingual BPE vocabulary under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder of {RANKS_FILE}, or pass ranks_path"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def top_k_search(
    spark: SparkSession, data_dir: str, *, k: int = 5, scale: int = 256
) -> DataFrame:
    """Find the top k neighbors of every 50th embedding by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale)
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks_path = ranks_path or default_ranks_path()
    documents = read_table(spark, data_dir, "documents")
    encoded = encode_documents(documents, ranks_path, with_offsets=False)
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    return decode_documents(encoded, ranks_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("bytes", 256).alias("decoded_sha256"),
    )


def line_dedup(
    spark: SparkSession, data_dir: str, *, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Remove lines whose template recurs across documents from each document's text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(documents, rule, count_as="lines_dropped")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding menus, ads and comments."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Find the benchmark items in each document, including fuzzy matches and long excerpts."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, rule)


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        documents, shingle_words=shingle_words, radius=radius
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 3)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def lm_scores(
    spark: SparkSession, data_dir: str, *, ranks_path: str | None = None
) -> DataFrame:
    """Score all documents with a language model, holding out a seventh of them from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 7)
    model = train_model(
        documents.filter(~is_held_out), ranks_path or default_ranks_path()
    )
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices in the documents, with their differences from the matched template."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def hilbert_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 24, law: str = "rows"
) -> DataFrame:
    """Assign documents to shards, clustered by language, source and size.

    ``law`` selects whether shards are balanced by ``rows`` or ``bytes``. A document's size is its
    text's UTF-8 length plus 8 bytes for the id. Adding a shard moves every shard boundary, so
    incremental resharding doesn't apply and ``grown_shard`` is always null.
    """
    weight_cols = {"rows": None, "bytes": "size"}
    if law not in weight_cols:
        raise ValueError(f"law must be one of {sorted(weight_cols)}")
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(
        metadata, ["lang", "source", "size"], shards, weight=weight_cols[law]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit(law).alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


JOBS = [
    top_k_search,
    bpe_round_trip,
    line_dedup,
    page_texts,
    benchmark_contamination,
    simhash_groups,
    language_predictions,
    lm_scores,
    license_findings,
    hilbert_shards,
]
