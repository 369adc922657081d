"""Synthetic text data for tests."""

from __future__ import annotations

import random

# Covers null, empty, blank and single-word texts, unusual whitespace, multiple scripts, and
# markup resembling special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "Word",
    "E e\x00 \x1c\x85\N{NO-BREAK SPACE} x \N{IDEOGRAPHIC SPACE}\r\n\r\n  y  ",
    "İstanbul STRAßE Привет 商品です 😀👩‍👩‍👧 e\N{COMBINING ACUTE ACCENT}",
    "it's I'LL 12,345.6 <|endoftext|> <*> ",
    "123 !!! 456",
]

SYLLABLES = {
    "north": "sk ul bjor ny gg ak tor ve ei ru",
    "south": "ma lo ni ta re chi sa pu do ve",
    "east": "жи ва ко ле мо ну да ри",
}


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    syllables = SYLLABLES[language].split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int, language: str = "north") -> str:
    return " ".join(words(rng, count, language))
