"""Word-level approximate matching using bit-parallel edit distance, one DP column per word.

Based on Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic
programming", 1999. Python integers are used as arbitrary-length bit vectors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def find_closest_match(pattern: Sequence[str], words: Sequence[str]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``words``."""
    word_masks: dict[str, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        word_masks[word] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    # Bit i of `v_pos` / `v_neg` marks a vertical delta of +1 / -1 from row i to i + 1 of a column.
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, word in enumerate(words, start=1):
        match_mask = word_masks.get(word, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def find_match_start(pattern: Sequence[str], words: Sequence[str], end: int) -> int:
    """Return the start offset of the shortest best match, given the first best match's ``end``."""
    window = words[max(end - 2 * len(pattern), 0) : end]
    return end - find_closest_match(pattern[::-1], window[::-1])[1]
