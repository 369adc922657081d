"""Language identification by cross-parsing entropy.

A text is greedily parsed into the longest phrases that occur in a language's training sample.
Encoding a phrase costs log2(sample length) bits, so the total cost per byte estimates the cross
entropy (Ziv and Merhav, "A measure of relative entropy between individual sequences with
application to universal classification", 1993). The language with the lowest one is predicted.

The suffix automaton of a sample accepts exactly its substrings, so parsing takes one table
lookup per byte and language. Texts are normalized and parsed as UTF-8 to support any script.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from stallwise.llm.batches import filter_texts, map_texts, lengths_to_offsets
from stallwise.llm.folding import normalize_text
from stallwise.operators.joins import join_lookup
from stallwise.sources.literals import collect_bounded

UNDETERMINED = "und"

# The model is broadcast, so training fails if it exceeds these limits.
MAX_LANGUAGES = 500
MAX_MODEL_BYTES = 512 << 20

# Texts are split into lanes of this many bytes for vectorized parsing. Phrases can't span lanes.
LANE_BYTES = 256

# Pads a text's last lane. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"

# Matches up to 200 characters, plus up to 50 more to complete the last word.
_PASSAGE_PATTERN = r"(?s).{1,200}\S{0,50}"


def text_to_symbols(text: str) -> bytes:
    """Normalize ``text`` and return its UTF-8 bytes with ASCII digits removed."""
    return normalize_text(text).encode().translate(None, b"0123456789")


def build_suffix_automaton(sample: Sequence[int]) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 are exactly the sample's substrings."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in sample:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


class CrossParser:
    """Table-driven suffix automaton of a sample. A missing transition starts a new phrase."""

    def __init__(self, sample: bytes) -> None:
        self.sample = sample
        # A phrase is encoded as an offset into the sample, or as a literal byte not in the sample.
        self.phrase_bits = math.log2(len(sample) + 256)
        alphabet = sorted(set(sample))
        unknown_id = len(alphabet)
        padding_id = len(alphabet) + 1
        width = len(alphabet) + 2
        self._columns = np.full(256, unknown_id, np.intp)
        self._columns[[*alphabet, *_PADDING]] = [*range(len(alphabet)), padding_id]
        transitions = build_suffix_automaton(self._columns[list(sample)].tolist())

        # Row layout: one phrase-start state per symbol, then the automaton's states, then the idle
        # state that a lane is in before its first byte and after its last.
        table = np.tile(
            np.arange(width, dtype=np.int32), (width + len(transitions) + 1, 1)
        )
        for state, state_transitions in enumerate(transitions, start=width):
            for symbol, target in state_transitions.items():
                table[state, symbol] = width + target
        table[:unknown_id] = table[table[width, :unknown_id]]
        table[:, padding_id] = len(table) - 1
        self.table = (table * width).ravel()
        self._waiting = (len(table) - 1) * width
        self._beginnings = width * width

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each lane (column) of a byte matrix."""
        states = np.full(lanes.shape[1], self._waiting)
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        for byte_row in lanes:
            states = self.table.take(self._columns.take(byte_row) + states)
            phrase_counts += states < self._beginnings
        return phrase_counts


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one parser per trained language, sorted by language label."""

    parsers: dict[str, CrossParser]

    def bits(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return encoding costs in bits, with one row per language and one column per text."""
        lane_counts = [len(text) // LANE_BYTES + 1 for text in texts]
        padded = [
            text.ljust(n * LANE_BYTES, _PADDING) for text, n in zip(texts, lane_counts)
        ]
        lanes = (
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, LANE_BYTES).T.copy()
        )
        lane_offsets = lengths_to_offsets(lane_counts)[:-1]
        return np.array(
            [
                np.add.reduceat(parser.count_phrases(lanes), lane_offsets)
                * parser.phrase_bits
                for parser in self.parsers.values()
            ]
        )

    def predict(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ma.MaskedArray]:
        """Return each text's predicted language, score and entropy."""
        return self.measure(texts)[:3]

    def measure(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ma.MaskedArray, np.ma.MaskedArray]:
        """Return each text's language, with its score, entropy and phrase count in that language."""
        texts = texts.to_pylist()
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        entropies = np.ma.masked_all(len(texts))
        phrase_counts = np.ma.array(np.ones(len(texts)), mask=True)
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_indices and self.parsers:
            encoded = [text_to_symbols(texts[i]) for i in valid_indices]
            bits = self.bits(encoded)
            labels[valid_indices] = np.array(list(self.parsers), object)[
                bits.argmin(axis=0)
            ]
            # Each additional phrase that a language needs divides its likelihood by four.
            max_phrase_bits = max(
                parser.phrase_bits for parser in self.parsers.values()
            )
            likelihoods = 0.25 ** ((bits - bits.min(axis=0)) / max_phrase_bits)
            scores[valid_indices] = 1 / likelihoods.sum(axis=0)
            entropies[valid_indices] = bits.min(axis=0) / [
                len(text) for text in encoded
            ]
            phrase_bits = np.array(
                [parser.phrase_bits for parser in self.parsers.values()]
            )
            phrase_counts[valid_indices] = (
                bits.min(axis=0) / phrase_bits[bits.argmin(axis=0)]
            )
        return labels, scores, entropies, phrase_counts


def _compute_chunk_entropies(parser: CrossParser, text: bytes) -> np.ndarray:
    """Split ``text`` evenly into chunks of at most one lane and return each one's bits per byte."""
    chunks = np.array_split(np.frombuffer(text, np.uint8), len(text) // LANE_BYTES + 1)
    bits = LanguageModel({UNDETERMINED: parser}).bits(
        [chunk.tobytes() for chunk in chunks]
    )
    return bits[0] / [len(chunk) for chunk in chunks]


def compute_entropy_threshold(parser: CrossParser) -> float:
    """Return the maximum bits per byte allowed for a long text in the parser's language.

    The threshold is the midpoint between the median entropies of held-out text and of the randomly
    permuted sample, but at least the 95th percentile of the held-out entropies. Those come from
    two-fold cross-validation on the halves of the sample.
    """
    midpoint = len(parser.sample) // 2
    left = parser.sample[:midpoint]
    right = parser.sample[midpoint:]
    held_out = np.append(
        _compute_chunk_entropies(CrossParser(left), right),
        _compute_chunk_entropies(CrossParser(right), left),
    )
    permuted_chars = np.random.default_rng(0).permutation(list(parser.sample.decode()))
    random_baseline = _compute_chunk_entropies(parser, "".join(permuted_chars).encode())
    return max(
        (np.median(held_out) + np.median(random_baseline)) / 2,
        np.quantile(held_out, 0.95),
    )


def _sample_passages(labelled_docs: DataFrame, max_passages: int) -> DataFrame:
    """Hash-sample distinct passages for each ``lang`` from as many documents as possible."""
    sampling_key = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    eligible = labelled_docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    eligible = eligible.select("lang", "text", sampling_key.alias("draw"))
    # Downsample first to limit the windows below to about 2 * max_passages documents per language.
    fraction = greatest(2 * max_passages / count("*"), F.min("draw"))
    fractions = eligible.groupBy("lang").agg(fraction.alias("share"))
    sampled = join_lookup(eligible, fractions, ["lang"]).filter(
        col("draw") <= col("share")
    )

    passage_col = explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias(
        "passage"
    )
    document_window = Window.partitionBy("lang", "draw").orderBy(xxhash64("passage"))
    language_window = Window.partitionBy("lang").orderBy("turn", "draw")
    return (
        sampled.select("lang", "draw", passage_col)
        .filter(col("passage").rlike(r"\p{L}"))
        .groupBy("lang", "passage")
        .agg(F.min("draw").alias("draw"))
        .withColumn("turn", row_number().over(document_window))
        .withColumn("place", row_number().over(language_window))
        .filter(col("place") <= max_passages)
        .groupBy("lang")
        .agg(array_join(array_sort(collect_list("passage")), " ").alias("sample"))
    )


def train_language_model(
    labelled_docs: DataFrame, *, max_passages: int = 256
) -> LanguageModel:
    """Train on the documents that have a ``lang`` label and at least one letter in ``text``.

    Each language's sample has up to ``max_passages`` passages of about 200 characters, taken from
    at most that many rows. Sampling doesn't depend on partitioning.
    """
    samples = collect_bounded(
        _sample_passages(labelled_docs, max_passages), MAX_LANGUAGES, "languages"
    )
    parsers: dict[str, CrossParser] = {}
    for language, sample in sorted(samples):
        parsers[language] = CrossParser(text_to_symbols(sample))
        if sum(parser.table.nbytes for parser in parsers.values()) > MAX_MODEL_BYTES:
            raise ValueError(
                f"{len(samples)} languages don't fit with {max_passages} passages each"
            )
    return LanguageModel(parsers)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` with ``lang_pred``, ``score`` and ``entropy`` for its full text.

    The score is the predicted language's normalized likelihood (0 to 1), and the entropy is in bits
    per byte. Ties resolve to the first label in sort order. A text that is null or has no letters
    gets ``und``, score 0 and null entropy, as does every text if the model has no languages.
    Requires no shuffle.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, entropy double"
    return map_texts(
        documents,
        ["doc_id"],
        lambda texts: broadcast_model.value.predict(texts),
        schema,
    )


def filter_identified_documents(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.4,
    max_entropy: float = 8.0,
) -> DataFrame:
    """Keep the documents written in one of the model's languages, with all columns unchanged.

    Drops documents that are ``und``, match three or more languages about equally (``min_score``),
    or compress no better than raw bytes in any language (``max_entropy``). Also drops those above
    :func:`compute_entropy_threshold` for the predicted language. That check excludes the last
    phrase, which is truncated by the end of the text and would otherwise penalize short texts.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    thresholds = {
        language: compute_entropy_threshold(parser)
        for language, parser in model.parsers.items()
    }

    def is_identified(texts):
        labels, scores, entropies, phrase_counts = broadcast_model.value.measure(texts)
        within_threshold = entropies * (1 - 1 / phrase_counts) <= [
            thresholds.get(label, 0) for label in labels
        ]
        return (scores >= min_score) & (
            within_threshold & (entropies <= max_entropy)
        ).filled(False)

    return filter_texts(documents, is_identified)
