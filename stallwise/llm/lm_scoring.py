"""Score documents with a self-attention language model trained on the corpus itself.

Spark first counts all tokens in the training texts. These counts provide a unigram baseline with
add-one smoothing, and the subword counts for the model in ``stallwise.llm.attention``.

Training uses every text. Each task trains a model replica on its own partition, and Spark averages
the replicas (McDonald, Hall and Mann, "Distributed training strategies for the structured
perceptron", 2010). The same pass counts subword pairs. Only data of bounded size is broadcast: the
weights, the pair table, and the most frequent words. All other words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from stallwise.llm.attention import AttentionModel, ModelShape
from stallwise.llm.batches import (
    unflatten_lists,
    flatten_lists,
    map_batches,
    map_texts,
    iter_text_slices,
)
from stallwise.llm.byte_bpe import broadcast_ranks
from stallwise.llm.subwords import SubwordEncoder, speller, tokenize
from stallwise.sources.scratch import stage

# Size limit, in bytes, for the broadcast table of the most frequent words.
FREQUENT_BYTES = 16 << 20

# Replicas are averaged after these fractions of the texts. They diverge most early in training.
_AVERAGE_AFTER = (1 / 64, 1 / 16, 1 / 4, 1)
_LEARNING_RATES = (0.02, 0.02, 0.01, 0.005)


@dataclass(frozen=True)
class _TextEncoder:
    """Encodes texts on executors, using the counts and subword ids of the ``frequent`` words."""

    ranks: bytes
    frequent: pa.StructArray
    model: AttentionModel

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in ``frequent``, or -1 if absent. Words must be distinct."""
        # Look up in this direction so that the hash table is built from the shorter list.
        word_indices = pc.fill_null(
            pc.index_in(self.frequent.field("word"), words), len(words)
        )
        frequent_indices = np.full(len(words) + 1, -1)
        frequent_indices[word_indices.to_numpy()] = np.arange(len(word_indices))
        return frequent_indices[:-1]

    def counts(self, indices: np.ndarray) -> np.ndarray:
        return np.append(self.frequent.field("count").to_numpy(), 0)[indices]

    def windows(
        self, tokens: pa.DictionaryArray, offsets: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert tokenized texts to model input windows. Only rare words still need encoding."""
        is_rare = indices < 0
        rare_ids = speller(self.ranks).spell(tokens.dictionary.filter(is_rare))
        encodings = pa.concat_arrays(
            [self.frequent.field("ids").cast(rare_ids.type), rare_ids]
        )
        indices = np.where(is_rare, len(self.frequent) - 1 + is_rare.cumsum(), indices)
        ids, id_offsets = flatten_lists(
            encodings.take(indices[tokens.indices.to_numpy()])
        )
        return self.model.windows(ids, id_offsets[offsets])

    def training_windows(
        self, batches: Iterable[pa.RecordBatch], pair_counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the windows for each slice of texts, updating ``pair_counts`` in place."""
        for _, texts in iter_text_slices(batches):
            tokens, offsets = tokenize(texts)
            windows, _ = self.windows(tokens, offsets, self.find(tokens.dictionary))
            self.model.count_pairs(windows, pair_counts)
            yield windows


@dataclass(frozen=True)
class CorpusModel:
    """A trained model. ``rare_words`` has the ``count`` of each ``word`` that isn't broadcast."""

    reader: Broadcast[_TextEncoder]
    weights: np.ndarray
    log_lifts: Broadcast[np.ndarray]
    rare_words: DataFrame
    tokens: int
    distinct_tokens: int


def _count_words(documents: DataFrame, ranks: Broadcast[bytes]) -> DataFrame:
    """Return each distinct token as ``word``, with its ``count`` and subword ``ids``."""

    def count_slice(texts):
        tokens, _ = tokenize(texts)
        return pa.table(
            {"word": tokens.dictionary, "n": np.bincount(tokens.indices.to_numpy())}
        )

    def count_partition(batches):
        for tables in batched(
            (count_slice(texts) for _, texts in iter_text_slices(batches)), 16
        ):
            grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
            yield from grouped.aggregate([("n", "sum")]).to_batches()

    def encode_words(words):
        return [speller(ranks.value).spell(words)]

    # Tasks have pre-aggregated their counts, so repartition first to skip map-side aggregation.
    partial_counts = map_batches(
        documents.select("text"), count_partition, "word string, n_sum long"
    )
    counts = (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("n_sum").alias("count"))
    )
    return stage(
        map_texts(
            counts, ["word", "count"], encode_words, "ids array<int>", text="word"
        )
    )


def _compute_word_stats(words: DataFrame) -> tuple[int, int, float]:
    """Return the total and distinct token counts, and the minimum count of a frequent word."""
    size_bytes = octet_length("word") + 4 * size("ids") + 16
    # Log-scale buckets: four rows per doubling of the count.
    buckets = words.groupBy(floor(4 * log2("count"))).agg(
        F.min("count"), F.sum("count"), count("*"), F.sum(size_bytes)
    )
    num_tokens = 0
    num_distinct = 0
    total_bytes = 0
    min_count = math.inf
    for _, bucket_min, bucket_tokens, bucket_words, bucket_bytes in sorted(
        buckets.collect(), reverse=True
    ):
        num_tokens = num_tokens + bucket_tokens
        num_distinct = num_distinct + bucket_words
        total_bytes = total_bytes + bucket_bytes
        min_count = bucket_min if total_bytes <= FREQUENT_BYTES else min_count
    return num_tokens, num_distinct, min_count


def _init_model(
    words: DataFrame, vocabulary: SubwordEncoder, shape: ModelShape
) -> AttentionModel:
    # Collects at most one row per vocabulary id.
    id_counts = (
        words.select(explode("ids").alias("id"), "count")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocabulary.size)
    counts[id_counts.column(0).to_numpy()] = id_counts.column(1).to_numpy()
    return AttentionModel(counts, vocabulary.alphabetical, shape)


def _train_and_average(
    texts: DataFrame,
    encoder_bc: Broadcast[_TextEncoder],
    weights: np.ndarray,
    rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Train one replica per partition and average the replicas, weighted by window count.

    Also returns the subword pair counts. Spark sums a single sparse vector for both results: the
    pair counts, then the weights scaled by the window count, and finally the window count itself.
    """
    pair_table_size = encoder_bc.value.model.pair_kinds

    def train_partition(batches):
        pair_counts = np.zeros(pair_table_size, np.int64)
        windows = encoder_bc.value.training_windows(batches, pair_counts)
        local_weights, num_windows = encoder_bc.value.model.train(
            weights, windows, rate
        )
        for offset, values in (
            (0, pair_counts),
            (pair_table_size, np.append(local_weights, 1.0) * num_windows),
        ):
            nonzero = np.flatnonzero(values)
            yield pa.record_batch(
                {"place": offset + nonzero, "value": values[nonzero].astype(float)}
            )

    partial_sums = map_batches(texts, train_partition, "place long, value double")
    # A task emits each index at most once, so map-side aggregation would not help.
    totals = partial_sums.repartition("place").groupBy("place").sum("value").toArrow()
    sums = np.zeros(pair_table_size + len(weights) + 1)
    sums[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    pair_counts = sums[:pair_table_size]
    weighted_sum = sums[pair_table_size:-1]
    num_windows = sums[-1]
    return (
        (weighted_sum / num_windows).astype(weights.dtype) if num_windows else weights
    ), pair_counts


def train_model(
    documents: DataFrame,
    ranks_path: str,
    *,
    shape: ModelShape = ModelShape(),
    epochs: int = 1,
) -> CorpusModel:
    """Count the tokens in ``documents`` and train on each full text once per epoch.

    ``ranks_path`` points to the subword vocabulary. A null text is treated as empty, so it has only
    the end token, and duplicate rows are all counted. The counts are exact. Because of parameter
    averaging, the weights depend on the partitioning, but a retried task produces the same replica.
    """
    ranks = broadcast_ranks(documents.sparkSession, ranks_path)
    words = _count_words(documents, ranks)
    num_tokens, num_distinct, min_count = _compute_word_stats(words)
    model = _init_model(words, speller(ranks.value), shape)
    frequent_words = (
        words.filter(col("count") >= min_count).select(struct("*")).toArrow().column(0)
    )
    encoder = _TextEncoder(ranks.value, frequent_words.combine_chunks(), model)
    broadcast = documents.sparkSession.sparkContext.broadcast
    encoder_bc = broadcast(encoder)

    weights = model.initial_weights()
    pair_counts = np.zeros(model.pair_kinds)
    for epoch in range(epochs):
        hash_fraction = pmod(xxhash64("doc_id", lit(epoch)), lit(2**20)) / 2**20
        for (low, high), rate in zip(pairwise([0, *_AVERAGE_AFTER]), _LEARNING_RATES):
            texts = documents.filter(
                (hash_fraction >= low) & (hash_fraction < high)
            ).select("text")
            weights, round_counts = _train_and_average(
                texts, encoder_bc, weights, rate / math.sqrt(epoch + 1)
            )
            if epoch == 0:
                pair_counts += round_counts
    rare_words = words.filter(col("count") < min_count).select("word", "count")
    log_lifts = broadcast(model.log_lifts(pair_counts))
    return CorpusModel(
        encoder_bc, weights, log_lifts, rare_words, num_tokens, num_distinct
    )


def score_documents(documents: DataFrame, model: CorpusModel) -> DataFrame:
    """Return each row's ``doc_id`` and the log10 probabilities of its full text.

    ``score`` is the attention model's score over ``n_subwords``. ``base_score`` is the add-one
    unigram score over ``n_tokens``, of which ``n_known`` were seen in training. A null text is
    scored as empty, and duplicate rows are preserved. A model trained on an empty corpus assigns
    the same probability to all subwords.
    """
    encoder_bc = model.reader
    weights = model.weights
    log_lifts = model.log_lifts

    def score_texts(texts):
        encoder = encoder_bc.value
        tokens, offsets = tokenize(texts)
        frequent_indices = encoder.find(tokens.dictionary)
        windows, window_offsets = encoder.windows(tokens, offsets, frequent_indices)
        scores = encoder.model.log_probabilities(weights, windows, log_lifts.value)
        target_mask = windows[:, -encoder.model.shape.stride :] != encoder.model.padding

        log_counts = np.log10(encoder.counts(frequent_indices) + 1.0)[
            tokens.indices.to_numpy()
        ]
        rare_positions = np.flatnonzero(log_counts == 0)
        rare_words = tokens.dictionary.take(tokens.indices.take(rare_positions))
        return [
            np.diff(offsets),
            np.add.reduceat(target_mask.sum(axis=1), window_offsets),
            np.add.reduceat(scores, window_offsets) / math.log(10),
            np.add.reduceat(log_counts, offsets[:-1]),
            unflatten_lists(rare_words, np.searchsorted(rare_positions, offsets)),
        ]

    score_schema = (
        "n_tokens long, n_subwords long, score double, logs double, rare array<string>"
    )
    scored = map_texts(documents, ["doc_id"], score_texts, score_schema)
    # Stage to keep the row ids stable. They distinguish otherwise identical rows.
    scored = stage(scored.withColumn("row", monotonically_increasing_id()))
    rare_tokens = scored.select("row", explode("rare").alias("word"))
    rare_log_sum = F.sum(log10(col("count") + 1))
    # Hot keys are covered by the broadcast frequent words. AQE splits any skew from new texts.
    rare_sums = (
        rare_tokens.join(model.rare_words.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(count("*").alias("rare_known"), rare_log_sum.alias("rare_logs"))
    )
    log_normalizer = col("n_tokens") * math.log10(
        model.tokens + model.distinct_tokens + 1
    )
    return (
        scored.withColumn("n_frequent", col("n_tokens") - size("rare"))
        .join(rare_sums, "row", "left")
        .fillna(0, ["rare_known", "rare_logs"])
        .select(
            "doc_id",
            "n_tokens",
            (col("n_frequent") + col("rare_known")).alias("n_known"),
            (col("logs") + col("rare_logs") - log_normalizer).alias("base_score"),
            "score",
            "n_subwords",
        )
    )
