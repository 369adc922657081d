"""Product dimension maintenance: SKU deduplication, name cleaning and category prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
)

from stallwise.clock import today
from stallwise.functions.days import days_before, moment, shift_month
from stallwise.functions.text import clean_text
from stallwise.operators.dedupe import first_row_per_key
from stallwise.operators.joins import join_lookup
from stallwise.plans.conditions import is_sellable
from stallwise.sinks.upserts import UpsertTable, partition_by_hash
from stallwise.sources.scratch import resolve_output_folder, stage
from stallwise.sources.warehouse import Warehouse

# Additive smoothing that the classifier applies to every (word, category) count.
SMOOTHING = 0.02

# Matches words, or single characters in scripts that are written without spaces.
_WORD_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[\p{L}\p{M}&&[^\p{IsHan}]]+"


def current_sku_rows(rows: DataFrame) -> DataFrame:
    """Return the latest row per SKU. Ties prefer lowest stock, then hidden, then unpurchasable."""
    sort_order = [
        desc_nulls_last("updated_at"),
        "stock_available",
        "is_visible",
        "is_purchasable",
    ]
    return first_row_per_key(rows, ["sku"], sort_order)


def sku_dim_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Upsert the latest row per SKU so that duplicate SKUs do not inflate sales in joins.

    Rows from before the month of ``as_of`` are loaded first, then later changes are upserted.
    An older row never overwrites a newer one, so loads are idempotent and order-independent.
    The output table is ``current_skus``; ``buckets`` must stay the same across runs.
    """
    as_of = as_of or today()
    sku_rows = (
        Warehouse(spark, data_dir)
        .table("sku_dim")
        .select("sku", "is_visible", "is_purchasable", "stock_available", "updated_at")
        .withColumn("is_sellable", is_sellable().eqNullSafe(True))
    )
    folder = resolve_output_folder(spark, output_dir) / "current_skus"
    table = UpsertTable(
        folder,
        sku_rows.schema,
        ["sku"],
        current_sku_rows,
        partition_by_hash("sku", buckets),
    )
    is_incremental = col("updated_at") >= moment(shift_month(as_of, 0))
    table.upsert(sku_rows.filter(is_incremental.isNull() | ~is_incremental))
    table.upsert(sku_rows.filter(is_incremental))
    return table.read()


def product_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the reports' text cleaning to all product names and show the resulting collisions.

    ``spelling_count`` is the number of distinct raw names that map to the same clean name.
    """
    products = (
        Warehouse(spark, data_dir)
        .table("sku_dim")
        .filter(col("product_name").isNotNull())
    )
    names = stage(
        products.groupBy("product_name")
        .agg(count_distinct("sku").alias("sku_count"))
        .withColumn("clean_name", clean_text("product_name"))
    )
    collisions = names.groupBy("clean_name").count().filter(col("count") > 1)
    return join_lookup(names, collisions, ["clean_name"], "left").select(
        "product_name",
        "clean_name",
        (col("clean_name") != col("product_name")).alias("is_changed"),
        "sku_count",
        coalesce("count", lit(1)).alias("spelling_count"),
    )


def _to_decimal(log_value: Column) -> Column:
    """Cast to decimal so that sums are independent of row order and ties stay deterministic."""
    return log_value.cast("decimal(18,9)")


def _classify(training_skus: DataFrame, scoring_skus: DataFrame) -> DataFrame:
    """Predict a naive Bayes ``label`` for each SKU in ``scoring_skus`` with an in-vocabulary word.

    The model is a table of counts per word and label, and stays distributed. Candidate labels are
    limited to those that share at least one word with the product name.
    """
    training_words = training_skus.select(
        col("known_cat1").alias("label"), explode("words").alias("word")
    )
    word_counts = stage(training_words.groupBy("word", "label").count())
    vocab_size = word_counts.select("word").distinct().count()
    unseen_log_prob = log(SMOOTHING / (F.sum("count") + SMOOTHING * vocab_size))
    priors = training_skus.groupBy(col("known_cat1").alias("label")).agg(
        _to_decimal(log(count("*"))).alias("prior")
    )
    label_stats = (
        word_counts.groupBy("label")
        .agg(_to_decimal(unseen_log_prob).alias("unseen"))
        .join(priors, "label")
    )

    scoring_words = scoring_skus.select("sku", explode("words").alias("word"))
    matched_words = stage(join_lookup(scoring_words, word_counts, ["word"]))
    known_word_counts = matched_words.groupBy("sku").agg(
        count_distinct("word").cast("int").alias("known")
    )
    log_likelihood_gain = F.sum(_to_decimal(log1p(col("count") / SMOOTHING))).alias(
        "gain"
    )
    candidates = stage(
        matched_words.groupBy("sku", "label")
        .agg(log_likelihood_gain)
        .join(known_word_counts, "sku")
    )
    score = col("prior") + col("known") * col("unseen") + col("gain")
    predictions = first_row_per_key(
        join_lookup(candidates, label_stats, ["label"]),
        ["sku"],
        [score.desc(), "label"],
    )
    return predictions.select("sku", "label")


def missing_category_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    holdout_days: int = 7,
) -> DataFrame:
    """Predict the top-level category of uncategorized SKUs from their product names.

    A naive Bayes classifier is trained on the words in the names of categorized SKUs. SKUs updated
    in the last ``holdout_days`` are held out from training and also scored, so comparing their
    ``known_cat1`` with the prediction measures accuracy. Names with no in-vocabulary words fall
    back to the most common category.
    """
    as_of = as_of or today()
    newest_first = [
        desc_nulls_last("updated_at"),
        asc_nulls_last("product_name"),
        asc_nulls_last("cat1"),
    ]
    is_before_holdout = col("updated_at") < moment(days_before(as_of, holdout_days))
    products = first_row_per_key(
        Warehouse(spark, data_dir).table("sku_dim"), ["sku"], newest_first
    )
    words = regexp_extract_all(lower("product_name"), lit(_WORD_PATTERN), 0)
    skus = stage(
        products.filter(col("product_name").isNotNull()).select(
            "sku",
            col("cat1").alias("known_cat1"),
            array_distinct(words).alias("words"),
            (col("cat1").isNotNull() & is_before_holdout)
            .eqNullSafe(True)
            .alias("is_example"),
        )
    )
    training_skus = skus.filter("is_example")
    scoring_skus = skus.filter(~col("is_example"))
    label_counts = training_skus.groupBy("known_cat1").count()
    majority_class = label_counts.orderBy(desc("count"), "known_cat1").first()
    fallback = lit(majority_class.known_cat1 if majority_class else None)
    return scoring_skus.join(
        _classify(training_skus, scoring_skus), "sku", "left"
    ).select("sku", "known_cat1", coalesce("label", fallback).alias("predicted_cat1"))
