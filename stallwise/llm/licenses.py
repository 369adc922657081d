"""License notice detection by conditional compression.

A candidate block is a span of text with closely spaced word bigrams from the templates. It is
compressed once with each template as a raw zstandard dictionary, and the bytes saved measure how
much of that template the block contains. Templates are ranked by these savings. Compression can't
distinguish "version 2" from "version 3", so the candidate templates are then aligned with the
block word by word, and their exact differences determine the match.
"""

from __future__ import annotations

import re
import tomllib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property
from importlib.resources import files
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from stallwise.llm.batches import map_texts
from stallwise.llm.edit_distance import find_closest_match, find_match_start
from stallwise.llm.folding import normalize_text

# The templates are broadcast, so their total size is limited.
MAX_TEMPLATE_CHARS = 4 << 20

# A block ends after this many characters without a bigram from any template.
_GAP_CHARS = 120

# A candidate template must save more than this fraction of the bytes it saves on its own text.
_MIN_SAVINGS_RATIO = 0.25

_NEGATIONS = frozenset(["neither", "never", "no", "nor", "not"])

# Allow three-byte matches, and keep the compression tables no larger than a block needs.
_COMPRESSION_PARAMS = {"source_size": 4096, "dict_size": 2048, "min_match": 3}

# Appended to every block. The zeros prevent short blocks from being stored uncompressed, and the
# other bytes prevent entropy coding from being applied with some dictionaries but not others.
_COMPRESSION_PADDING = bytes(range(256)) + bytes(64)

_FINDING_SCHEMA = (
    "license string, verdict string, first_line int, last_line int, saved_bytes int, "
    "edits int, differences array<struct<expected string, found string>>"
)


class Template(NamedTuple):
    """One variant of a license notice. Words in [brackets] must match exactly."""

    license: str
    text: str


def standard_templates() -> list[Template]:
    """Load tags, notices, titles and headers of common open licenses, and "all rights reserved"."""
    config = tomllib.loads(
        files(__package__).joinpath("license_templates.toml").read_text("utf-8")
    )
    notices = [
        Template(license_id, f"{prefix} {name}")
        for license_id, names in config["names"].items()
        for name in names
        for prefix in config["openings"]
    ]
    spdx_tags = [
        Template(name, f"SPDX-License-[Identifier: {name}]") for name in config["names"]
    ]
    excerpts = [
        Template(*entry)
        for kind in ("titles", "texts")
        for entry in config[kind].items()
    ]
    return [*spdx_tags, *notices, *excerpts]


class _Compressor:
    def __init__(self, dictionary: Sequence[str] = ()) -> None:
        # zstandard never starts a match in the last 8 bytes of a dictionary, so pad it.
        content = f" {' '.join(dictionary)} ".encode() + b"\n" * 8
        raw_dict = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters.from_level(
            9, **_COMPRESSION_PARAMS
        )
        self._zstd = zstandard.ZstdCompressor(
            dict_data=raw_dict, compression_params=params
        )

    def size(self, words: Sequence[str]) -> int:
        return len(
            self._zstd.compress(f" {' '.join(words)} ".encode() + _COMPRESSION_PADDING)
        )


class _CompiledTemplate:
    """A tokenized template with its compressor and maximum edit distance."""

    def __init__(
        self, template: Template, error_rate: float, baseline: _Compressor
    ) -> None:
        self.license = template.license
        self.words = normalize_text(template.text).split()
        self.required = [
            normalize_text(phrase)
            for phrase in re.findall(r"\[([^\]]*)\]", template.text)
        ]
        self.budget = int(len(self.words) * error_rate)
        self.compressor = _Compressor(self.words)
        self.own_saving = baseline.size(self.words) - self.compressor.size(self.words)

    def occurrences(self, words: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (edits, start, end) for matches within the edit budget with all required words."""
        pending_ranges = [(0, len(words))]
        while pending_ranges:
            low, high = pending_ranges.pop()
            segment = words[low:high]
            edits, end = find_closest_match(self.words, segment)
            if edits <= self.budget:
                start = find_match_start(self.words, segment, end)
                if all(
                    phrase in f" {' '.join(segment[start:end])} "
                    for phrase in self.required
                ):
                    yield edits, low + start, low + end
                pending_ranges += [(low, low + start), (low + end, high)]


class _Match(NamedTuple):
    wording: _CompiledTemplate
    saved: int
    edits: int
    start: int
    end: int

    def differences(self, words: Sequence[str]) -> list[tuple[str, str]]:
        expected = self.wording.words
        actual = words[self.start : self.end]
        opcodes = SequenceMatcher(None, expected, actual, autojunk=False).get_opcodes()
        return [
            (" ".join(expected[start:end]), " ".join(actual[actual_start:actual_end]))
            for tag, start, end, actual_start, actual_end in opcodes
            if tag != "equal"
        ]


class LicenseScanner:
    """Matches text against license templates. Compressors are built lazily in each process."""

    def __init__(self, templates: Sequence[Template], error_rate: float) -> None:
        if not 0 <= error_rate <= 0.3:
            raise ValueError("the error rate must lie between 0 and 0.3")
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"the templates may have {MAX_TEMPLATE_CHARS:,} characters at most"
            )
        if not templates or any(
            len(normalize_text(text).split()) < 2 for _, text in templates
        ):
            raise ValueError(
                "there must be a template, and each needs at least two words"
            )
        self.templates = list(templates)
        self.error_rate = error_rate

    @cached_property
    def _plain(self) -> _Compressor:
        return _Compressor()

    @cached_property
    def _wordings(self) -> list[_CompiledTemplate]:
        return [
            _CompiledTemplate(template, self.error_rate, self._plain)
            for template in self.templates
        ]

    @cached_property
    def _pairs(self) -> ahocorasick.Automaton:
        """Automaton mapping each template bigram to the minimum hits in a match containing it."""
        automaton = ahocorasick.Automaton()
        for template in self._wordings:
            # Each edit breaks at most two bigrams.
            min_hits = len(template.words) - 1 - 2 * template.budget
            for left, right in pairwise(template.words):
                bigram = f" {left} {right} "
                automaton.add_word(
                    bigram, min(min_hits, automaton.get(bigram, min_hits))
                )
        automaton.make_automaton()
        return automaton

    def _blocks(self, normalized: str) -> Iterator[tuple[int, int]]:
        """Yield word ranges with enough bigram hits to match a template, padded by one word."""
        hits = list(self._pairs.iter(normalized))
        gap_indices = [
            i for i in range(1, len(hits)) if hits[i][0] - hits[i - 1][0] > _GAP_CHARS
        ]
        word_offset = char_offset = 0
        for start, end in pairwise([0, *gap_indices, len(hits)]):
            if any(min_hits <= end - start for _, min_hits in hits[start:end]):
                word_offset += normalized.count(" ", char_offset, hits[start][0])
                char_offset = hits[start][0]
                word_count = normalized.count(" ", char_offset, hits[end - 1][0])
                yield max(word_offset - 3, 0), word_offset + word_count + 1

    def ranking(self, block: Sequence[str]) -> list[tuple[int, _CompiledTemplate]]:
        """Return (bytes saved, template) for the block's candidates, by descending savings."""
        baseline_size = self._plain.size(block)
        savings = [
            (baseline_size - t.compressor.size(block), t) for t in self._wordings
        ]
        candidates = [
            (saved, t)
            for saved, t in savings
            if saved > _MIN_SAVINGS_RATIO * t.own_saving
        ]
        return sorted(candidates, key=lambda candidate: -candidate[0])

    def _confirmed(
        self, words: Sequence[str], block_start: int, block_end: int
    ) -> Iterator[_Match]:
        """Yield a block's verified matches, using overlapping windows so any match fits in one.

        Each edit can leave a matching word outside every bigram hit, so the search extends past the
        window by twice the template's edit budget. Ranking excludes this margin because the extra
        text would obscure a short notice.
        """
        stride = max(
            len(template.words) + template.budget for template in self._wordings
        )
        for window_start in range(block_start, block_end, stride):
            window_end = min(window_start + 2 * stride, block_end)
            for saved_bytes, template in self.ranking(words[window_start:window_end]):
                low = max(window_start - 2 * template.budget, 0)
                high = window_end + 2 * template.budget
                for edits, start, end in template.occurrences(words[low:high]):
                    yield _Match(template, saved_bytes, edits, low + start, low + end)

    def findings(self, text: str) -> list[tuple]:
        """Return the notices in text order, keeping the most complete of overlapping matches."""
        normalized = normalize_text(text)
        blocks = list(self._blocks(normalized))
        if not blocks:
            return []
        words = normalized.split()
        matches = [
            match for block in blocks for match in self._confirmed(words, *block)
        ]
        matches.sort(key=lambda match: 2 * match.edits - len(match.wording.words))
        covered = bytearray(len(words))
        selected_matches = []
        for match in matches:
            if not any(covered[match.start : match.end]):
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                selected_matches.append(match)

        line_ends = list(
            accumulate(len(normalize_text(line).split()) for line in text.split("\n"))
        )
        results = []
        for match in sorted(selected_matches, key=lambda match: match.start):
            first_line, last_line = (
                bisect_right(line_ends, i) for i in (match.start, match.end - 1)
            )
            differences = match.differences(words)
            line_start = line_ends[first_line - 1] if first_line else 0
            left_context = words[max(match.start - 1, line_start) : match.start]
            changed_words = " ".join(
                phrase for pair in differences for phrase in pair
            ).split()
            verdict = "reworded" if differences else "exact"
            if not _NEGATIONS.isdisjoint([*left_context, *changed_words]):
                verdict = "negated"
            details = match.saved, match.edits, differences
            results.append(
                (
                    match.wording.license,
                    verdict,
                    first_line + 1,
                    last_line + 1,
                    *details,
                )
            )
        return results


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    *,
    error_rate: float = 0.2,
) -> DataFrame:
    """Return one row per license notice, with its ``doc_id`` and 1-based line range.

    Matching ignores case, punctuation and line breaks, and up to ``error_rate`` of a template's
    words may differ. The ``verdict`` is ``exact``, ``reworded``, or ``negated`` if a word such as
    "not" precedes the notice or appears in its ``differences``. ``saved_bytes`` is the template's
    compression gain. Ties are broken by higher gain, then by template order. Null or empty texts
    produce no rows, and duplicate input rows produce duplicate findings. Requires no shuffle.
    """
    scanner = LicenseScanner(
        standard_templates() if templates is None else templates, error_rate
    )
    broadcast_scanner = documents.sparkSession.sparkContext.broadcast(scanner)

    def scan_batch(texts):
        return [[broadcast_scanner.value.findings(text) for text in texts.to_pylist()]]

    scanned = map_texts(
        documents, ["doc_id"], scan_batch, f"findings array<struct<{_FINDING_SCHEMA}>>"
    )
    return scanned.select("doc_id", inline("findings"))
