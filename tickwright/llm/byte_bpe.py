"""Byte-level BPE encoding and decoding using a token rank file."""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickwright.llm.batches import to_list_array, map_texts, flatten_text_bytes
from tickwright.llm.pair_merging import PairMerger
from tickwright.llm.pre_tokens import PatternSplitter, too_new_characters

# The pre-tokenization pattern that the GPT-2 family of vocabularies was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteVocabulary:
    """A byte-level BPE vocabulary. A token's rank is both its ID and its merge priority."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        split_pattern: str = SPLIT_PATTERN,
        newer_unicode_chars: str = "",
    ):
        self._splitter = PatternSplitter(split_pattern, newer_unicode_chars)
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("The vocabulary must rank all 256 single bytes")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merger = PairMerger(
            (ranks[token[:split_index]], ranks[token[split_index:]], rank, rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as token IDs, merging each distinct pre-token only once per batch."""
        pre_tokens = self._splitter.split(texts)
        dict_array = pre_tokens.values.cast(pa.binary()).dictionary_encode()
        ids = self._encode_pieces(dict_array.dictionary).take(dict_array.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        return pc.binary_join(to_list_array(tokens, counts), b"")

    def _encode_pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        # An in-vocabulary pre-token maps directly to its ID, even if no merges produce it.
        vocab_ids = pc.index_in(pre_tokens, self._tokens)
        data, lengths = flatten_text_bytes(pre_tokens.filter(vocab_ids.is_null()))
        merged_ids = self._merger.merge(self._byte_ids[data], lengths)
        matched_ids = to_list_array(
            vocab_ids.drop_null(), np.ones(len(pre_tokens) - len(merged_ids), int)
        )
        order = np.argsort(
            vocab_ids.is_null().to_numpy(zero_copy_only=False), kind="stable"
        )
        return pa.concat_arrays([matched_ids, merged_ids]).take(np.argsort(order))


def load_vocabulary(
    path: str | Path, split_pattern: str = SPLIT_PATTERN
) -> ByteVocabulary:
    """Load a rank file with one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return ByteVocabulary(ranks, split_pattern, too_new_characters())


def encode(text: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Encode each full text as an `array<int>` of token IDs, without special tokens.

    Each pre-token is merged independently, lowest rank first and leftmost on ties. Null or empty
    text returns an empty array. Rows are independent, and no other column is read.
    """
    return map_texts(text, vocabulary.encode, "array<int>", once=True)


def decode(ids: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Decode each array of token IDs to bytes.

    A null or empty array returns empty bytes. An array with a null or unknown ID returns null.
    """

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return arrow_udf(decode_ids, "binary")(ids)


def round_trip(text: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Encode and decode in a single UDF, returning a struct of `ids` and `decoded`.

    Chaining `encode` and `decode` would use two Python workers per task.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    return map_texts(
        text, encode_and_decode, "struct<ids: array<int>, decoded: binary>", once=True
    )
