"""Benchmark contamination detection and removal using approximate string matching.

An item that allows k edits is split into k + 1 segments. Each edit affects at most one segment,
so every match contains at least one segment verbatim. An Aho-Corasick automaton finds all
segments in a single pass over the text, and only the window around each hit is verified with
bit-parallel edit distance. This filtering produces no false negatives.

The same hits are used to detect long verbatim excerpts, such as the remainder of an item after
boilerplate removal has dropped some of its lines.

Texts and items are compared as normalized words. An edit inserts, deletes or replaces one word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby, pairwise

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, isnull, octet_length

from stallwise.llm.batches import filter_texts, map_texts
from stallwise.llm.decisions import document_key, join_decisions
from stallwise.llm.edit_distance import find_closest_match, find_match_start
from stallwise.llm.folding import normalize_text
from stallwise.operators.ranking import with_running_totals
from stallwise.sources.scratch import stage

# Items are broadcast in chunks of about this size. Each chunk requires one scan of the documents.
PART_BYTES = 4 << 20

# Thai, kana and CJK ideographs are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_PATTERN = re.compile(r"[฀-๿぀-ヿ㐀-鿿]")

_MATCH_SCHEMA = "item_id long, item_words int, kind string, distance int, first_word int, end_word int"


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a text contains a benchmark item.

    A whole-item match allows ``floor(error_rate * word count)`` edits. Otherwise, a verbatim run
    of ``excerpt_words`` words counts as an excerpt match; set it to None to disable this. Items
    shorter than ``min_words`` words are ignored because they often match by chance.
    """

    error_rate: float = 0.2
    excerpt_words: int | None = 9
    min_words: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1:
            raise ValueError("the error rate must be from 0 to below 1")
        if (
            self.min_words < 1
            or self.excerpt_words is not None
            and self.excerpt_words < 1
        ):
            raise ValueError("an item and an excerpt need at least one word")

    def budget(self, num_words: int) -> int:
        return int(num_words * self.error_rate)

    def pieces(self, num_words: int) -> int:
        """Return the segment count: max edits plus one, or more so every excerpt contains one."""
        max_segment_words = (
            (self.excerpt_words + 1) // 2 if self.excerpt_words else num_words
        )
        return max(self.budget(num_words) + 1, -(-num_words // max_segment_words))


def normalize_for_matching(text: str) -> str:
    """Normalize ``text`` to space-separated words with one leading and one trailing space."""
    return normalize_text(
        text if text.isascii() else _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text)
    )


def _merge_windows(starts: Iterable[int], length: int) -> Iterator[tuple[int, int]]:
    """Merge fixed-length windows into non-overlapping intervals, clamping starts to 0."""
    merged_start, *remaining_starts = sorted(starts)
    merged_end = merged_start + length
    for start in remaining_starts:
        if start > merged_end:
            yield max(merged_start, 0), merged_end
            merged_start = start
        merged_end = start + length
    yield max(merged_start, 0), merged_end


def _find_best_match(
    pattern: Sequence[str], words: Sequence[str], starts: set[int], max_edits: int
) -> tuple[int, int]:
    """Return (distance, end) of the best match starting within ``max_edits`` of any of ``starts``."""
    candidates = []
    for window_start, window_end in _merge_windows(
        [start - max_edits for start in starts], len(pattern) + 2 * max_edits
    ):
        distance, relative_end = find_closest_match(
            pattern, words[window_start:window_end]
        )
        candidates.append((distance, window_start + relative_end))
    return min(candidates)


def _find_longest_run(
    pattern: Sequence[str], words: Sequence[str], starts: set[int]
) -> tuple[int, int]:
    """Return the span of the longest exact word run with ``pattern`` aligned at any of ``starts``."""
    runs = []
    for start in starts:
        overlap = range(max(start, 0), min(start + len(pattern), len(words)))
        for is_equal, positions in groupby(
            overlap, lambda i: words[i] == pattern[i - start]
        ):
            if is_equal:
                run_start, *rest = positions
                runs.append((-len(rest) - 1, run_start))
    neg_length, run_start = min(runs)
    return run_start, run_start - neg_length


class ItemMatcher:
    """Matches texts against benchmark items. The automaton is built lazily in each process."""

    def __init__(self, items: Iterable[tuple[int, str]], rule: MatchRule) -> None:
        tokenized = [
            (item_id, normalize_for_matching(text).split()) for item_id, text in items
        ]
        self.items = [
            (item_id, words)
            for item_id, words in tokenized
            if len(words) >= rule.min_words
        ]
        self.rule = rule

    @cached_property
    def _pieces(self) -> ahocorasick.Automaton:
        """Automaton mapping each segment to its (item index, end word offset) pairs."""
        segment_index = defaultdict(list)
        for item_index, (_, words) in enumerate(self.items):
            num_segments = self.rule.pieces(len(words))
            boundaries = [
                len(words) * i // num_segments for i in range(num_segments + 1)
            ]
            for start, end in pairwise(boundaries):
                segment_index[f" {' '.join(words[start:end])} "].append(
                    (item_index, end)
                )
        automaton = ahocorasick.Automaton()
        for segment, postings in segment_index.items():
            automaton.add_word(segment, postings)
        automaton.make_automaton()
        return automaton

    def _hits(self, normalized: str) -> dict[int, set[int]]:
        """Map each item with a segment hit to its candidate start offsets, assuming no edits."""
        starts = defaultdict(set)
        word_offset = 0
        char_offset = 0
        for last_space, postings in self._pieces.iter(normalized) if self.items else ():
            word_offset += normalized.count(" ", char_offset, last_space)
            char_offset = last_space
            for item_index, end in postings:
                starts[item_index].add(word_offset - end)
        return starts

    def matches(self, text: str) -> list[tuple[int, int, str, int, int, int]]:
        """Return the closest match of each item in ``text``, falling back to its longest excerpt."""
        normalized = normalize_for_matching(text)
        hits = self._hits(normalized)
        words = normalized.split() if hits else []
        results = []
        for item_index, starts in hits.items():
            item_id, pattern = self.items[item_index]
            max_edits = self.rule.budget(len(pattern))
            distance, end = _find_best_match(pattern, words, starts, max_edits)
            if distance <= max_edits:
                start = find_match_start(pattern, words, end)
                results.append((item_id, len(pattern), "whole", distance, start, end))
            elif self.rule.excerpt_words:
                start, end = _find_longest_run(pattern, words, starts)
                if end - start >= self.rule.excerpt_words:
                    results.append((item_id, len(pattern), "excerpt", 0, start, end))
        return results


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Yield deduplicated items in one or more chunks of at most ``PART_BYTES`` plus one item."""
    items_df = benchmark.select("item_id", "text").dropna(subset=["text"]).distinct()
    item_bytes = octet_length("text") + 8
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= PART_BYTES:
        yield items_df.collect()
        return
    items_df = stage(
        with_running_totals(items_df, [], ["item_id", "text"], {"bytes": item_bytes})
    )
    for start in range(0, total_bytes, PART_BYTES):
        in_chunk = col("bytes_before").between(start, start + PART_BYTES - 1)
        yield items_df.filter(in_chunk).select("item_id", "text").collect()


def _scan_documents(documents: DataFrame, matcher: ItemMatcher) -> DataFrame:
    keyed_df = documents.select(document_key().alias("document"), "text")
    matcher_broadcast = documents.sparkSession.sparkContext.broadcast(matcher)

    def match_texts(texts):
        return [[matcher_broadcast.value.matches(text) for text in texts.to_pylist()]]

    scanned_df = map_texts(
        keyed_df, ["document"], match_texts, f"matches array<struct<{_MATCH_SCHEMA}>>"
    )
    matches_df = stage(scanned_df.select("document", inline("matches")))
    matcher_broadcast.destroy()
    return matches_df


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document and matching benchmark item (``item_id``, ``text``).

    ``kind`` is either ``whole``, with the edit ``distance`` of the closest match, or ``excerpt``.
    The match spans ``first_word`` to ``end_word`` (exclusive); ties go to the earliest match.
    Null and empty texts never match, and duplicate rows are counted once.
    """
    match_dfs = [
        _scan_documents(documents, ItemMatcher(chunk, rule))
        for chunk in _parts(benchmark)
    ]
    matches_df = reduce(DataFrame.union, match_dfs).distinct()
    return matches_df.select("document.doc_id", *matches_df.columns[1:])


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` would flag, preserving all columns.

    The first benchmark chunk is applied as a map-side filter, so documents are shuffled only if
    there are more chunks. Null and empty texts are kept; duplicates are kept or dropped together.
    """
    matchers = (ItemMatcher(chunk, rule) for chunk in _parts(benchmark))
    matcher_broadcast = documents.sparkSession.sparkContext.broadcast(next(matchers))
    if match_dfs := [_scan_documents(documents, matcher) for matcher in matchers]:
        matches_df = reduce(DataFrame.union, match_dfs)
        decisions_df = matches_df.groupBy("document").agg(count("*").alias("decision"))
        joined_df, match_count_col = join_decisions(documents, decisions_df)
        documents = joined_df.filter(isnull(match_count_col)).drop(match_count_col)

    def is_clean(texts):
        return [not matcher_broadcast.value.matches(text) for text in texts.to_pylist()]

    return filter_texts(documents, is_clean)
