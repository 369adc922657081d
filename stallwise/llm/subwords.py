"""Word tokenization and subword encoding for the language models."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from stallwise.llm.batches import unflatten_lists, flatten_bytes, lengths_to_offsets
from stallwise.llm.byte_bpe import parse_ranks

# The end token is an uppercase letter, so it cannot collide with a lowercased word.
END_TOKEN = "E"

# BPE merges run on pieces of bounded length, so very long words are encoded in linear time.
_PIECE_PATTERN = r" ?[^ ]{1,64}"


def tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened tokens of all texts, and the offsets of the texts.

    Each text is split on ASCII whitespace, with A-Z lowercased, and terminated with the end
    token.
    """
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), END_TOKEN, " ")
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return tokens.flatten().dictionary_encode(), lengths_to_offsets(
        tokens.value_lengths().to_numpy()
    )


class SubwordEncoder:
    """Encodes tokens as subword ids using a BPE rank file. The end token has id ``size - 1``."""

    def __init__(self, ranks: bytes) -> None:
        subword_ranks = parse_ranks(ranks)
        self.size = max(subword_ranks.values()) + 2
        subwords = [b""] * self.size
        for subword, rank in subword_ranks.items():
            subwords[rank] = subword
        self.alphabetical = np.array(sorted(range(self.size), key=subwords.__getitem__))
        self._lengths = np.array([len(subword) for subword in subwords])
        self._encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PIECE_PATTERN,
            mergeable_ranks=subword_ranks,
            special_tokens={},
        )

    def spell(self, tokens: pa.Array) -> pa.ListArray:
        """Return the subword ids of each token, encoded with a leading space."""
        data, offsets = flatten_bytes(pc.binary_join_element_wise("", tokens, " "))
        ids = self._encoding.encode_to_numpy(data.tobytes().decode()).astype(np.int32)
        encoded = unflatten_lists(
            ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)
        )
        return pc.if_else(
            pc.equal(tokens, END_TOKEN),
            pa.scalar([self.size - 1], encoded.type),
            encoded,
        )


@lru_cache(maxsize=1)
def speller(ranks: bytes) -> SubwordEncoder:
    """Return the subword encoder for a rank file, cached per process."""
    return SubwordEncoder(ranks)
