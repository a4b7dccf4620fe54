"""Random-indexing word vectors, pooled into one vector per text.

Any hashable value has a sparse index vector: a few +1 and -1 entries at positions set by its hash.
A word vector has two parts. The context vector sums the index vectors of adjacent words. The form
vector sums those of the word's shape features, such as case and ending, so that out-of-vocabulary
words still have a vector.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, make_valid_utf8

from tickwright.llm.batches import (
    Words,
    list_array_to_matrix,
    matrix_to_list_array,
    counts_to_offsets,
    flatten_text_bytes,
    splitmix64,
    split_words,
    iter_text_slices,
)

CONTEXT_DIM = 32
FORM_DIM = 64
POOLED_DIM = CONTEXT_DIM + FORM_DIM + 3

_NONZEROS = 4
_CHUNK_WORDS = 4096

# Byte classes for word shape features. In `_BYTE_FORMS`, each ASCII symbol keeps its own value.
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_PAUSE = 8
_SYMBOL = 16
_BYTE_KINDS = np.full(256, _SYMBOL, np.uint8)
_BYTE_KINDS[ord("a") : ord("z") + 1] = _BYTE_KINDS[128:] = _LOWER
_BYTE_KINDS[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_KINDS[list(b".,;:'\"()-")] = _PAUSE
_BYTE_FORMS = np.where(
    _BYTE_KINDS < _PAUSE, 256 + _BYTE_KINDS.astype(int), np.arange(256)
)


class WordVectors:
    """Context vectors keyed by word hash. Out-of-vocabulary words have only a form vector.

    Every worker holds a copy, so context vectors are stored as int8.
    """

    def __init__(self, hashes: np.ndarray, contexts: np.ndarray):
        self._known = pd.Index(hashes)
        self._contexts = np.vstack([contexts, np.zeros(CONTEXT_DIM, np.int8)])

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, followed by three features that averaging loses.

        These are the fraction of distinct words, the fraction that repeat the previous word, and
        the scaled log word count.
        """
        words = split_words(texts)
        vectors = self._vectors(words)
        text_ids = np.repeat(np.arange(len(texts)), words.counts)
        text_word_keys = text_ids << 32 | words.codes
        unique_keys, term_freqs = np.unique(text_word_keys, return_counts=True)
        n_distinct = np.bincount(unique_keys >> 32, minlength=len(texts))
        codes = unique_keys & 0xFFFFFFFF
        term_freqs = term_freqs.astype(float)
        offsets = counts_to_offsets(n_distinct)

        sums = np.zeros((len(texts), vectors.shape[1]))
        for total, text_start, text_end in zip(sums, offsets, offsets[1:]):
            for chunk_start in range(text_start, text_end, _CHUNK_WORDS):
                chunk = slice(chunk_start, min(chunk_start + _CHUNK_WORDS, text_end))
                total += term_freqs[chunk] @ vectors[codes[chunk]]
        n_repeats = np.bincount(
            text_ids[1:][np.diff(text_word_keys) == 0], minlength=len(texts)
        )
        means = (
            np.column_stack([sums, n_distinct, n_repeats])
            / np.maximum(words.counts, 1)[:, None]
        )
        return np.column_stack([means, np.log1p(words.counts) / 10])

    def _vectors(self, words: Words) -> np.ndarray:
        vectors = np.zeros((len(words.hashes), CONTEXT_DIM + FORM_DIM), np.float32)
        vocab_indices = self._known.get_indexer(words.hashes.view(np.int64))
        contexts = self._contexts[vocab_indices].astype(np.float32)
        norms = np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
        vectors[:, :CONTEXT_DIM] = contexts / norms
        if len(vectors):
            vectors[:, CONTEXT_DIM:] = _form_vectors(words.distinct)
        return vectors


def _index_entries(hashes: np.ndarray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-zero positions and signs of each hash's index vector, one per quarter."""
    hash_bytes = (
        hashes[:, None] >> np.arange(0, 64, 64 // _NONZEROS, dtype=np.uint64)
    ).astype(np.uint8)
    span = dim // _NONZEROS
    return (hash_bytes >> 1) % span + span * np.arange(_NONZEROS), 1 - 2 * (
        hash_bytes & 1
    ).astype(np.int8)


def _form_vectors(words: pa.Array) -> np.ndarray:
    data, lengths = flatten_text_bytes(words)
    offsets = counts_to_offsets(lengths)
    features = (
        np.bitwise_or.reduceat(_BYTE_KINDS[data], offsets[:-1]),
        _BYTE_FORMS[data[offsets[:-1]]],
        _BYTE_FORMS[data[offsets[1:] - 1]],
        np.frexp(lengths)[1],
    )
    # There are few distinct forms, so build each form vector only once.
    form_ids, forms = pd.factorize(
        np.column_stack(features).astype(np.uint16).view(np.uint64).ravel()
    )
    vectors = np.zeros((len(forms), FORM_DIM), np.float32)
    for feature_id, values in enumerate(
        forms.view(np.uint16).reshape(-1, len(features)).T, 1
    ):
        positions, signs = _index_entries(
            splitmix64(values + np.uint64(feature_id << 16)), FORM_DIM
        )
        vectors[np.arange(len(forms))[:, None], positions] += signs / 2
    return vectors[form_ids]


def learn_word_vectors(texts: DataFrame) -> WordVectors:
    """Learn a context vector for every word in a DataFrame's `text` column.

    The full vocabulary is collected to the driver at 40 bytes per word, so sample a large corpus.
    """
    context_sum = array(*(F.sum(col("context")[i]) for i in range(CONTEXT_DIM)))
    vocabulary = (
        texts.select(make_valid_utf8("text").alias("text"))
        .mapInArrow(_sum_contexts, "word bigint, context array<int>")
        .groupBy("word")
        .agg(context_sum.alias("context"))
        .withColumn(
            "context", arrow_udf(_quantise_contexts, "array<tinyint>")("context")
        )
        .toArrow()
    )
    contexts = vocabulary["context"].combine_chunks().flatten().to_numpy()
    return WordVectors(vocabulary["word"].to_numpy(), contexts.reshape(-1, CONTEXT_DIM))


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of texts, yield each word's hash and its neighbours' summed index vectors."""
    for words in (
        split_words(texts)
        for batch in batches
        for texts in iter_text_slices(batch["text"])
    ):
        positions, signs = _index_entries(words.hashes, CONTEXT_DIM)
        text_ids = np.repeat(np.arange(len(words.counts)), words.counts)
        bigram_starts = np.flatnonzero(text_ids[:-1] == text_ids[1:])
        left = words.codes[bigram_starts]
        right = words.codes[bigram_starts + 1]
        sums = np.zeros(len(words.hashes) * CONTEXT_DIM, np.int32)
        for word, neighbour in ((left, right), (right, left)):
            flat_indices = (
                word[:, None].astype(np.int64) * CONTEXT_DIM + positions[neighbour]
            )
            np.add.at(
                sums, flat_indices.ravel(), signs[neighbour].ravel().astype(np.int32)
            )
        contexts = matrix_to_list_array(sums.reshape(-1, CONTEXT_DIM))
        yield pa.record_batch(
            {"word": words.hashes.view(np.int64), "context": contexts}
        )


def _quantise_contexts(contexts: pa.Array) -> pa.Array:
    """Quantise context vectors to int8. Only direction matters, so large ones are scaled to fit."""
    sums = list_array_to_matrix(contexts)
    scale = np.maximum(
        np.abs(sums).max(axis=1, keepdims=True) / np.iinfo(np.int8).max, 1
    )
    return matrix_to_list_array(np.rint(sums / scale).astype(np.int8))
