"""Test license detection on synthetic documents containing public license notices."""

from __future__ import annotations

import re
import textwrap

import pyarrow.parquet as pq
import pytest

from stallwise.llm.folding import normalize_text
from stallwise.llm.jobs import license_findings
from stallwise.llm.licenses import (
    LicenseScanner,
    Template,
    find_licenses,
    standard_templates,
)
from tests.llm.texts import EDGE_CASE_TEXTS, random_text
from tests.support import assert_same_rows, values

TEMPLATES = standard_templates()

# The longest template text for each license.
TEXTS = {name: re.sub(r"[][]", "", text) for name, text in TEMPLATES}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, error_rate=0.2)


def scan_licenses(scanner, text: str) -> list[tuple[str, str]]:
    return [finding[:2] for finding in scanner.findings(text)]


def test_distinguishes_similar_templates_regardless_of_context(scanner, rng):
    for name, text in TEMPLATES:
        comment = textwrap.indent(
            textwrap.fill(re.sub(r"[][]", "", text).upper(), 60), " * "
        )
        prefix, suffix = (
            f"{random_text(rng, 5)} of the {random_text(rng, rng.randrange(14))}"
            for _ in "12"
        )
        for document in (comment, f"{prefix}\n{comment}\n{suffix}"):
            assert scan_licenses(scanner, document) == [(name, "exact")], document


def test_matching_dictionary_gives_best_compression(scanner):
    for name in ("MIT", "ISC", "Apache-2.0", "BSD-3-Clause", "Unlicense"):
        (best_savings, best_match), *others = scanner.ranking(
            normalize_text(TEXTS[name]).split()
        )
        assert best_match.license == name and all(
            best_savings > savings for savings, _ in others
        )


def test_reports_line_range_and_differences_for_reworded_license(scanner):
    reworded = (
        TEXTS["MIT"].replace("and/or sell ", "").replace("any person", "any company")
    )
    ((*finding, savings, edits, differences),) = scanner.findings(
        f"Title\n\n{reworded}\nEnd"
    )
    assert (finding, edits) == (["MIT", "reworded", 3, 9], 4) and savings > 200
    assert differences == [("person", "company"), ("and or sell", "")]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("This is not licensed under the MIT License.", [("MIT", "negated")]),
        ("Like it or not\nLicensed under the MIT License.", [("MIT", "exact")]),
        (TEXTS["ISC"].replace("is hereby", "is not"), [("ISC", "negated")]),
        ("Released under the Acme License.", []),
        ("Licensed under the GNU General Public License, version 9.", []),
        ("All rights of the tenant are reserved under the terms of the lease.", []),
        (
            "All rights reserved. Licensed under CC BY-SA 4.0 or released under the GPLv2",
            [
                (n, "exact")
                for n in ("LicenseRef-All-Rights-Reserved", "CC-BY-SA-4.0", "GPL-2.0")
            ],
        ),
    ],
)
def test_distinguishes_exact_negated_and_unknown_notices(scanner, text, expected):
    assert scan_licenses(scanner, text) == expected


def test_match_includes_words_outside_matching_bigrams(scanner, rng):
    for notice in (
        "Licensed per the MIT License",
        "Licensed under the MIT software License",
    ):
        for document in (
            notice,
            f"{random_text(rng, 90)}\n{notice}\n{random_text(rng, 90)}",
        ):
            assert scan_licenses(scanner, document) == [("MIT", "reworded")], document
    edited_words = normalize_text(TEXTS["MIT"]).split()
    edited_words[1:4:2], edited_words[-16::2] = ["other"] * 2, ["other"] * 8
    (finding,) = scanner.findings(
        f"{random_text(rng, 90)} {' '.join(edited_words)} {random_text(rng, 90)}"
    )
    assert (finding[0], finding[5]) == ("MIT", 10)


def test_reports_each_consecutive_notice_once(scanner):
    findings = scanner.findings(
        "\n".join([TEXTS["MIT"], "Released under the ISC License."] * 40)
    )
    assert [finding[:2] for finding in findings] == [
        ("MIT", "exact"),
        ("ISC", "exact"),
    ] * 40


def test_custom_templates_on_edge_case_rows(documents, rng):
    custom_templates = [
        Template("House", "For use inside the [Acme] group of companies only")
    ]
    notice = "for use within the ACME group of companies only"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, notice)] * 2,
        (20, f"{random_text(rng, 600_000)}\n{notice}"),
    ]
    findings = values(
        find_licenses(documents(rows), custom_templates),
        "doc_id",
        "first_line",
        "differences",
    )
    assert findings == [
        (*location, [("inside", "within")])
        for location in [(None, 1), (None, 1), (20, 2)]
    ]


def test_matches_substring_search_on_sample_and_handles_empty_table(
    spark, sample_dir, corpus
):
    phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    data_dir = sample_dir("sf0.1")
    expected = [
        (row["doc_id"], name)
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        for name, phrase in phrases.items()
        for _ in range(row["text"].count(phrase))
    ]
    assert_same_rows(
        values(license_findings(spark, data_dir), "doc_id", "license"), expected
    )
    assert license_findings(spark, corpus()).isEmpty()
