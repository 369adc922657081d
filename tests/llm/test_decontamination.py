"""Test decontamination against a dynamic-programming edit distance reference."""

from __future__ import annotations

from difflib import SequenceMatcher
from string import ascii_lowercase as LETTERS

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallwise.llm import decontamination
from stallwise.llm.decontamination import (
    ItemMatcher,
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from stallwise.llm.edit_distance import find_closest_match
from stallwise.llm.jobs import benchmark_contamination, read_table
from tests.llm.texts import EDGE_CASE_TEXTS, random_text, words
from tests.support import assert_same_rows, explain_plan, values

BENCHMARK_ITEM = "Which of these rivers flows through the most capital cities?"


def reference_edit_distances(
    pattern: list[str], text: list[str], start_anywhere: bool = True
) -> list[int]:
    """Return the pattern's minimum edit distance to a span ending at each exclusive offset."""
    row = [0 if start_anywhere else position for position in range(len(text) + 1)]
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for position, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[position] + (pattern_word != text_word),
                    prev_row[position + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def word_list_strategy(min_size: int, max_size: int):
    return st.lists(
        st.sampled_from(["a", "b", "ab"]), min_size=min_size, max_size=max_size
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    word_list_strategy(1, 8) | word_list_strategy(60, 80), word_list_strategy(0, 100)
)
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    distances = reference_edit_distances(pattern, text)
    assert find_closest_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(word_list_strategy(4, 16), max_size=4),
    word_list_strategy(10, 80),
    st.sampled_from([0, 0.2, 0.45]),
)
def test_piece_prefilter_has_no_false_negatives(items, text, error_rate):
    rule = MatchRule(error_rate, excerpt_words=6, min_words=1)
    matcher = ItemMatcher(enumerate(map(" ".join, items)), rule)
    matches = {match[0]: match[2:] for match in matcher.matches(" ".join(text))}
    for item_id, item in enumerate(items):
        distances = reference_edit_distances(item, text)
        offset, _, length = SequenceMatcher(
            None, text, item, autojunk=False
        ).find_longest_match()
        if min(distances) <= int(len(item) * error_rate):
            kind, distance, start, end = matches[item_id]
            assert (kind, distance, end) == (
                "whole",
                min(distances),
                distances.index(min(distances)),
            )
            assert (
                reference_edit_distances(item, text[start:end], start_anywhere=False)[
                    -1
                ]
                == distance
            )
        else:
            assert matches.get(item_id) == (
                ("excerpt", 0, offset, offset + length) if length >= 6 else None
            )


def test_default_rule_splits_item_into_max_edits_plus_one_pieces():
    assert all(
        MatchRule().pieces(n_words) == n_words // 5 + 1 for n_words in range(1, 2000)
    )


def test_finds_items_within_max_edit_distance(documents, frame):
    texts = [
        f"Quiz:\n{BENCHMARK_ITEM.upper().replace(' THE ', ' -- the\n')} Danube.",
        BENCHMARK_ITEM.replace("these", "those").replace("most", "very most"),
        BENCHMARK_ITEM.replace("these", "those")
        .replace("most", "very most")
        .replace("flows ", ""),
        "他问道：哪条河流经过的首都最多呢？没有人知道。",
        f"Recite: {' '.join(LETTERS[3:12])}",
        f"Recite: {' '.join(LETTERS[3:11])}",
    ]
    items = [
        (7, BENCHMARK_ITEM),
        (8, "哪条河流经过的首都最多"),
        (9, "Danube"),
        (10, " ".join(LETTERS)),
    ]
    benchmark_df = frame(items, "item_id int, text string")
    matches_df = find_contamination(documents(enumerate(texts)), benchmark_df)
    assert values(matches_df, *matches_df.columns) == [
        (0, 7, 10, "whole", 0, 1, 11),
        (1, 7, 10, "whole", 2, 0, 11),
        (3, 8, 11, "whole", 0, 3, 14),
        (4, 10, 26, "excerpt", 0, 1, 10),
    ]


def test_multi_part_benchmark_finds_all_matches(documents, frame, rng, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_BYTES", 700)
    items = [words(rng, count) for count in [12] * 12 + [150]]
    texts = [f"{random_text(rng, 30)} {' '.join(item[1:])}" for item in items] + [
        random_text(rng, 500)
    ]
    benchmark_df = frame(enumerate(map(" ".join, items)), "item_id long, text string")
    matches_df = find_contamination(documents(enumerate(texts)), benchmark_df)
    assert values(matches_df, "doc_id", "item_id", "distance") == [
        (n, n, 1) for n in range(13)
    ]
    clean_df = drop_contaminated(documents(enumerate(texts)), benchmark_df)
    assert_same_rows(clean_df.collect(), documents([(13, texts[13])]).collect())


def test_single_part_benchmark_filters_in_one_scan_without_shuffle(spark, corpus):
    data_dir = corpus(
        documents=[(1, BENCHMARK_ITEM), (2, "Clean")], benchmark=[(1, BENCHMARK_ITEM)]
    )
    clean_df = drop_contaminated(
        *(read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    )
    assert values(clean_df, "doc_id") == [2]
    assert (
        "Exchange" not in explain_plan(clean_df)
        and explain_plan(clean_df).count("Location:") == 1
    )


@pytest.mark.parametrize(
    "items",
    [
        [],
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (2, None),
            (3, "?"),
        ],
    ],
)
def test_keeps_edge_case_rows_unless_contaminated(documents, frame, rng, items):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
    ]
    contaminated_rows = [
        (None, BENCHMARK_ITEM),
        (20, BENCHMARK_ITEM),
        (20, BENCHMARK_ITEM),
        (21, f"{random_text(rng, 600_000)} {BENCHMARK_ITEM}"),
    ]
    contaminated_rows.append((22, f"{BENCHMARK_ITEM} " * 5_000))
    docs_df = documents(clean_rows + contaminated_rows)
    clean_df = drop_contaminated(docs_df, frame(items, "item_id long, text string"))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.collect(), (documents(clean_rows) if items else docs_df).collect()
    )


def test_empty_table_returns_no_rows(spark, corpus):
    assert benchmark_contamination(
        spark, corpus(benchmark=[(1, BENCHMARK_ITEM)])
    ).isEmpty()
