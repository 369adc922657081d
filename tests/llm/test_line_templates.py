"""Test line deduplication against hand-computed cases and a pure Python reference."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from stallwise.llm.jobs import line_dedup
from stallwise.llm.line_templates import (
    TemplateRule,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm.texts import EDGE_CASE_TEXTS, random_text, words
from tests.support import assert_same_rows, values

RULE = TemplateRule(min_documents=3)


def reference_remove_templates(texts: list[str], rule: TemplateRule) -> list[str]:
    def extract_fields(line: str) -> list[tuple]:
        tokens = [
            "<*>" if re.search("[0-9]", token) else token for token in line.split()
        ]
        field_values = (
            line.split() if tokens.count("<*>") > 2 * len(tokens) / 3 else tokens
        )
        return [
            (len(tokens), *tokens[: rule.depth], *field)
            for field in enumerate(field_values)
        ]

    support = Counter(
        f for text in texts for line in text.split("\n") for f in extract_fields(line)
    )

    def build_template(line: str) -> tuple | None:
        field_support = {
            f: support[f] * (support[f] >= rule.min_documents)
            for f in extract_fields(line)
        }
        literal_support = sorted(
            (n for f, n in field_support.items() if f[-1] != "<*>"), reverse=True
        ) or [1]
        cutoff_support = literal_support[
            math.ceil(len(literal_support) * rule.similarity - 1e-9) - 1
        ]
        if field_support and cutoff_support:
            return tuple(
                f[-1] if 2 * n > cutoff_support else "<*>"
                for f, n in field_support.items()
            )

    texts_by_template = defaultdict(set)
    texts_by_long_line = defaultdict(set)
    for text in texts:
        for template in filter(None, map(build_template, text.split("\n"))):
            texts_by_template[template].add(text)
        for tokens in map(str.split, text.split("\n")):
            if (
                len(tokens) >= rule.long_tokens
                or len(" ".join(tokens)) >= rule.long_chars
            ):
                texts_by_long_line[tuple(tokens)].add(text)

    def should_keep(line: str) -> bool:
        is_repeated = len(texts_by_long_line[tuple(line.split())]) > 1
        return (
            len(texts_by_template[build_template(line)]) < rule.min_documents
            and not is_repeated
        )

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def test_names_and_numbers_become_wildcards(documents, rng):
    bodies = [random_text(rng, 12) for _ in range(4)]
    names = ["Ann", "Bo", "Cyd", "Dee"]
    texts = [
        f"Posted by {name} on 2024-03-0{day} in the general forum\n{body}\n\n  Page {day}  of 9\r"
        for day, (name, body) in enumerate(zip(names, bodies))
    ]
    texts.append("Posted by mistake and then never seen or heard")
    docs_df = documents(enumerate(texts))
    templates_df = (
        find_recurring_lines(docs_df, RULE).select("template", "documents").distinct()
    )
    assert values(templates_df, "template", "documents") == [
        ("Page <*> of <*>", 4),
        ("Posted by <*> on <*> in the general forum", 4),
    ]
    cleaned_df = drop_recurring_lines(docs_df, RULE, count_as="dropped")
    expected = [
        *[(n, f"{body}\n", 2) for n, body in enumerate(bodies)],
        (4, texts[4], 0),
    ]
    assert values(cleaned_df, "doc_id", "text", "dropped") == expected


def test_duplicate_documents_and_repeats_within_a_document_count_once(documents):
    texts = ["copied text"] * 9 + [
        "chorus\n" * 9,
        "chorus",
        "menu",
        "menu\na",
        "b\nmenu",
    ]
    cleaned_df = drop_recurring_lines(documents(enumerate(texts)), RULE)
    assert values(cleaned_df, "doc_id", "text") == [
        *enumerate([*texts[:11], "", "a", "b"])
    ]


@pytest.mark.parametrize("block_rows", [1, 100])
def test_drops_long_lines_shared_by_two_documents(
    documents, rng, monkeypatch, block_rows
):
    monkeypatch.setattr("stallwise.llm.line_templates.BLOCK_ROWS", block_rows)
    shared_lines = [
        random_text(rng, 60),
        "one two and 3 more",
        "空白のない長い行です" * 4,
    ]
    bodies = [
        f"just four short words\nThe invoice came to {n} crowns" for n in (10, 20)
    ]
    texts = [
        "\n".join([*shared_lines, bodies[0]]),
        "\n ".join([bodies[1], *shared_lines]),
    ]
    duplicates = ["\n".join([random_text(rng, 9)] * 2)] * 3
    docs_df = documents(enumerate(texts + duplicates))
    assert values(drop_recurring_lines(docs_df), "doc_id", "text") == [
        *enumerate(bodies + duplicates)
    ]
    recurring_lines = values(find_recurring_lines(docs_df), "template", "documents")
    assert recurring_lines == sorted((line, 2) for line in shared_lines * 2)


def test_drops_numeric_lines_only_when_numbers_match(documents):
    texts = [f"{n} {n}.5 x{n} Total\n1/2" for n in range(5)]
    cleaned_df = drop_recurring_lines(documents(enumerate(texts)), RULE)
    assert values(cleaned_df, "text") == [text.removesuffix("\n1/2") for text in texts]


def test_keep_first_preserves_recurring_lines_in_first_text(documents):
    rows = [(None, "menu\na"), (5, "menu\nb"), (6, "menu\nc"), (7, "menu\nb")]
    cleaned_df = drop_recurring_lines(
        documents(rows), TemplateRule(min_documents=3, keep_first=True)
    )
    assert values(cleaned_df, "doc_id", "text") == [
        (None, "a"),
        rows[1],
        (6, "c"),
        rows[3],
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_skewed_corpus_matches_reference(documents, rng, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")

    def random_line() -> str:
        tokens = rng.choices(["a", "b", "c", "7", *words(rng, 1)], k=rng.randrange(8))
        return rng.choice(
            [
                f"Sent from my {random_text(rng, 1)} phone",
                " ".join(tokens),
                random_text(rng, 5),
            ]
        )

    texts = ["\n".join(random_line() for _ in range(6)) for _ in range(300)]
    cleaned_df = drop_recurring_lines(documents(enumerate(texts)), RULE)
    assert values(cleaned_df, "doc_id", "text") == [
        *enumerate(reference_remove_templates(texts, RULE))
    ]


def test_preserves_edge_case_rows_and_columns(documents, rng):
    long_text = "\n".join(random_text(rng, 9) for _ in range(30_000))
    unchanged_rows = [*enumerate(EDGE_CASE_TEXTS), (50, "x" * 300_000)]
    trimmed_rows = [
        (None, "one"),
        (None, "two"),
        (60, "three"),
        (60, "three"),
        (60, long_text),
    ]
    docs_df = documents(
        [
            *unchanged_rows,
            *[(doc_id, f"{text}\nFooter") for doc_id, text in trimmed_rows],
        ]
    )
    cleaned_df = drop_recurring_lines(docs_df, RULE)
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df.collect(), documents(unchanged_rows + trimmed_rows).collect()
    )


def test_drops_very_long_recurring_lines(documents, rng):
    shared_prefix = random_text(rng, 50_000)
    docs_df = documents(
        [
            (n, f"{shared_prefix} {suffix}\nown {suffix}")
            for n, suffix in enumerate("abc")
        ]
    )
    assert values(drop_recurring_lines(docs_df, RULE), "text") == [
        "own a",
        "own b",
        "own c",
    ]


def test_empty_table_returns_no_rows(spark, corpus):
    cleaned_df = line_dedup(spark, corpus())
    assert (
        cleaned_df.columns == ["doc_id", "text", "lines_dropped"]
        and cleaned_df.isEmpty()
    )
