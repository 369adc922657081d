"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

The vocabulary is loaded from a file of ranked byte strings. The library operates on characters,
so each byte is mapped to a printable character, and decoding inverts that mapping. Tokens are
byte sequences and may end inside a multi-byte character; offsets and decoding both handle this.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from contextlib import closing
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from stallwise.llm.batches import (
    rename_by_position,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    map_batches,
    map_texts,
    lengths_to_offsets,
)
from stallwise.sources.files import Location

# Printable bytes map to themselves. The rest map to consecutive code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE} | {
    byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Rank files are broadcast, so their size is capped. The limit still allows millions of token ids.
MAX_RANKS_BYTES = 64 << 20

# Limit memory use: the library holds several hundred bytes per token until a call returns.
_WORDS_PER_CALL = 2_000


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """Parse a rank file (one base64 token and its rank per line) into a token-to-id mapping."""
    lines = map(bytes.split, ranks.strip().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """Byte-level BPE tokenizer for Arrow arrays, built from a rank file."""

    def __init__(self, ranks: bytes) -> None:
        self.ids = {
            token.decode("latin-1").translate(BYTE_TO_CHARACTER): rank
            for token, rank in parse_ranks(ranks).items()
        }
        id_to_bytes = [b""] * (max(self.ids.values()) + 1)
        for token, rank in self.ids.items():
            id_to_bytes[rank] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
        self.size = len(id_to_bytes)
        self._lengths = np.array(
            [len(token_bytes) for token_bytes in id_to_bytes], np.int32
        )
        self._spellings = pa.array(
            [*id_to_bytes, "\N{REPLACEMENT CHARACTER}".encode()], pa.binary()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Rank files don't list merges, so derive every pair that forms a token, in rank order.
        merges = [
            (token[:split], token[split:])
            for token in sorted(self.ids, key=self.ids.get)
            for split in range(1, len(token))
            if token[:split] in self.ids and token[split:] in self.ids
        ]
        tokenizer = Tokenizer(models.BPE(self.ids, merges, ignore_merges=True))
        # Split into contractions, letters, digits, symbols and whitespace; map bytes to characters.
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        return tokenizer

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        id_chunks = [np.empty(0, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL].to_pylist()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [chunk], is_pretokenized=True
            )
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)
        return unflatten_lists(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._lengths[ids]), flatten_bytes(words)[1]
            ),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids.

        A space followed by a visible character always starts a new pre-token. Splitting there
        doesn't change the ids, and lets each distinct word in the batch be encoded only once.
        """
        data, text_offsets = flatten_bytes(texts)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[text_offsets] = True
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start = is_text_start.copy()
        is_word_start[
            spaces[
                ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]] & ~is_text_start[spaces + 1]
            ]
        ] = True
        word_offsets = np.flatnonzero(is_word_start)

        words = unflatten_bytes(data, word_offsets, pa.string()).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return unflatten_lists(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def character_spans(
        self, texts: pa.Array, encoded: pa.ListArray
    ) -> list[pa.ListArray]:
        """Return the start (inclusive) and end (exclusive) character offsets of each token."""
        data, text_offsets = flatten_bytes(texts)
        ids, id_offsets = flatten_lists(encoded)
        cumulative_chars = lengths_to_offsets(data & 0xC0 != 0x80)
        token_offsets = lengths_to_offsets(self._lengths[ids])
        text_starts = np.repeat(
            cumulative_chars[text_offsets[:-1]], np.diff(id_offsets)
        )
        spans = (
            cumulative_chars[token_offsets[:-1] + 1] - 1,
            cumulative_chars[token_offsets[1:]],
        )
        return [
            unflatten_lists((offsets - text_starts).astype(np.int32), id_offsets)
            for offsets in spans
        ]

    def decode(self, encoded: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids, id_offsets = flatten_lists(encoded)
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.size).astype(np.int32)
        data, token_offsets = flatten_bytes(self._spellings.take(ids))
        return unflatten_bytes(data, token_offsets[id_offsets], pa.binary())


@lru_cache(maxsize=1)
def codec(ranks: bytes) -> ByteBpe:
    """Return the tokenizer for a rank file, cached per process."""
    return ByteBpe(ranks)


def broadcast_ranks(spark: SparkSession, ranks_path: str) -> Broadcast[bytes]:
    """Broadcast a rank file to the executors. Paths without a URI scheme are treated as local."""
    if ":/" not in ranks_path:
        ranks_path = f"file://{os.path.abspath(ranks_path)}"
    ranks_file = Location(spark, ranks_path)
    if ranks_file.size() > MAX_RANKS_BYTES:
        raise ValueError(f"{ranks_path} is too large for a rank file")
    file_system, path = ranks_file.resolve()
    with closing(file_system.open(path)) as stream:
        return spark.sparkContext.broadcast(bytes(stream.readAllBytes()))


def encode_documents(
    documents: DataFrame,
    ranks_path: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    with_offsets: bool = True,
    verify: bool = False,
) -> DataFrame:
    """Tokenize each document's full text, returning the ``keep`` columns and the token ``ids``.

    No special tokens are added. ``with_offsets`` adds ``starts`` and ``ends``, each token's span
    in code points. A character split across tokens is included in each of their spans. ``verify``
    runs a round-trip check and adds the result as ``is_lossless``. Null and empty texts produce
    no tokens, and duplicate rows are preserved. Does not shuffle.
    """
    ranks_broadcast = broadcast_ranks(documents.sparkSession, ranks_path)

    def encode_texts(texts):
        tokenizer = codec(ranks_broadcast.value)
        ids = tokenizer.encode(texts)
        columns = (
            [ids, *tokenizer.character_spans(texts, ids)] if with_offsets else [ids]
        )
        if verify:
            columns.append(pc.equal(tokenizer.decode(ids), texts.cast(pa.binary())))
        return columns

    offsets_ddl = ", starts array<int>, ends array<int>" if with_offsets else ""
    verify_ddl = ", is_lossless boolean" if verify else ""
    return map_texts(
        documents, keep, encode_texts, f"ids array<int>{offsets_ddl}{verify_ddl}"
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids`` into ``bytes`` and ``text`` columns, replacing any existing ones.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    A character truncated at either end of the list becomes U+FFFD in ``text``. Null and unknown
    ids decode to U+FFFD, and a null list is treated as empty.
    """
    ranks_broadcast = broadcast_ranks(encoded_df.sparkSession, ranks_path)
    encoded_df = encoded_df.drop("bytes", "text")

    def decode_batches(batches):
        for batch in batches:
            yield batch.append_column(
                "bytes", codec(ranks_broadcast.value).decode(batch.column("ids"))
            )

    renamed_df = rename_by_position(encoded_df, "ids")
    schema = StructType([*renamed_df.schema, StructField("bytes", BinaryType())])
    decoded_df = map_batches(renamed_df, decode_batches, schema).toDF(
        *encoded_df.columns, "bytes"
    )
    return decoded_df.withColumn("text", make_valid_utf8(col("bytes").cast("string")))
