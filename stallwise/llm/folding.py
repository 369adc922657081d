"""Text normalization for matching that ignores case, punctuation and whitespace differences."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import regex


@cache
def _build_word_char_table() -> np.ndarray:
    """Build a code point lookup table that keeps word characters and maps the rest to a space."""
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = table.tobytes().decode("utf-32-le", "surrogatepass")
    for match in regex.finditer(r"[^\p{L}\p{M}\p{N}]+", all_chars):
        table[match.start() : match.end()] = ord(" ")
    return table


def normalize_text(text: str) -> str:
    """Return the case-folded words of ``text``, separated and surrounded by single spaces."""
    padded = f" {unicodedata.normalize('NFKC', text).casefold()} "
    code_points = _build_word_char_table().take(
        np.frombuffer(padded.encode("utf-32-le"), "<u4")
    )
    is_word_char = code_points != ord(" ")
    return " " + code_points[1:][is_word_char[1:] | is_word_char[:-1]].tobytes().decode(
        "utf-32-le"
    )
