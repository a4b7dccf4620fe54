"""Count the tokens of a SentencePiece BPE model without encoding most of the text.

Two properties are derived from the vocabulary before any text is read. First, no merge can span
two bytes that are never adjacent in a piece, so text can be split there into pre-tokens. Second,
some pieces encode to themselves, so a pre-token that matches one is a single token. BPE merges
are applied only to the remaining pre-tokens.
"""

import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from tickwright.llm.batches import (
    map_texts,
    counts_to_offsets,
    flatten_text_bytes,
    segment_sums,
)
from tickwright.llm.pair_merging import PairMerger

# SentencePiece's whitespace marker. It is converted back to a space, which takes only one byte.
_SPACE_MARK = "▁"
# A character's symbol id is its code point; ids for multi-character pieces start here.
_FIRST_PIECE_ID = sys.maxunicode + 1


class TokenCounter:
    """Counts the tokens that the model would produce, excluding BOS and EOS."""

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        scores = _piece_scores(model)
        symbol_ids = {char: ord(char) for piece in scores for char in piece}
        symbol_ids |= {
            p: _FIRST_PIECE_ID + index for index, p in enumerate(scores) if len(p) > 1
        }
        scores_desc = sorted(set(scores.values()), reverse=True)
        ranks = {score: rank for rank, score in enumerate(scores_desc)}
        self._merger = PairMerger(
            (
                symbol_ids[piece[:split]],
                symbol_ids[piece[split:]],
                ranks[score],
                symbol_ids[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        )

        # Byte fallback: an out-of-vocabulary character costs one token per UTF-8 byte.
        all_symbol_ids = np.arange(_FIRST_PIECE_ID + len(scores))
        self._costs = np.digitize(all_symbol_ids, [0, 0x80, 0x800, 0x10000]).astype(
            np.uint8
        )
        self._costs[[symbol_ids[piece] for piece in scores]] = 1

        self._parted = np.ones((256, 256), bool)
        self._parted[:, 0x80:0xC0] = False
        for piece_bytes in map(str.encode, scores):
            self._parted[list(piece_bytes[:-1]), list(piece_bytes[1:])] = False

        pieces = pa.array(list(scores))
        self.whole_tokens = pieces.filter(self._count_by_merging(pieces) == 1)

    def count(self, texts: pa.Array) -> pa.Array:
        normalised = [
            self._model.normalize(t).replace(_SPACE_MARK, " ")
            for t in texts.to_pylist()
        ]
        pre_tokens, pre_token_counts = self._split(pa.array(normalised, pa.string()))
        encoded = pre_tokens.dictionary_encode()
        needs_merge = ~pc.is_in(encoded.dictionary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(needs_merge), np.int64)
        token_counts[needs_merge] = self._count_by_merging(
            encoded.dictionary.filter(needs_merge)
        )
        return pa.array(
            segment_sums(token_counts[encoded.indices.to_numpy()], pre_token_counts)
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and the number of pre-tokens in each text."""
        data, lengths = flatten_text_bytes(texts)
        text_offsets = counts_to_offsets(lengths)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._parted.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        pre_tokens = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return pre_tokens, np.diff(np.searchsorted(offsets, text_offsets))

    def _count_by_merging(self, pre_tokens: pa.Array) -> np.ndarray:
        concatenated = flatten_text_bytes(pre_tokens)[0].tobytes().decode()
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<i4")
        merged = self._merger.merge(code_points, pc.utf8_length(pre_tokens).to_numpy())
        costs = self._costs[merged.values.to_numpy()].astype(np.int64)
        return segment_sums(costs, merged.value_lengths().to_numpy())


def _piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Map each mergeable piece to its score, excluding control, unknown, unused and byte tokens."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    return {
        model.id_to_piece(token_id).replace(_SPACE_MARK, " "): model.get_score(token_id)
        for token_id in range(model.get_piece_size())
        if not any(is_special(token_id) for is_special in special_checks)
    }


def load_token_counter(path: str | Path) -> TokenCounter:
    """Load a token counter from the `.model` file of a BPE model with byte fallback.

    The counter is validated against the model on its own pieces, both individually and
    concatenated in pairs. Raises `ValueError` if the token counts differ.
    """
    model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
    counter = TokenCounter(model)
    pieces = list(_piece_scores(model))
    validation_texts = [
        *pieces,
        *map(str.__add__, pieces[::2], pieces[1::2]),
        chr(sys.maxunicode),
    ]
    expected = [len(ids) for ids in model.encode(validation_texts, num_threads=1)]
    if counter.count(pa.array(validation_texts)).to_pylist() != expected:
        raise ValueError(f"{path} is not a plain BPE model with byte fallback")
    return counter


def count_tokens(text: Column | str, counter: TokenCounter) -> Column:
    """Return the number of tokens in each full text, as `bigint`.

    Null and empty texts have 0 tokens. Special-token strings such as `<s>` are treated as plain
    text. Rows are processed independently, and no other column is read.
    """
    return map_texts(text, counter.count, "bigint")
