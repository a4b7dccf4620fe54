"""Task-local operations on word n-gram sets: MinHash banding and exact Jaccard similarity."""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from tickwright.llm.batches import (
    counts_to_offsets,
    splitmix64,
    slice_by_size,
    split_words,
)

_CHUNK_NGRAMS = 1 << 15
_CHUNK_COLUMNS = 2048
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the longest bands that reach `recall` at `threshold`, minimising false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        if Banding(max_hashes // rows, rows).recall(threshold) >= recall:
            miss_prob = 1 - threshold**rows
            return Banding(
                math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1, rows
            )
    raise ValueError(f"{max_hashes} hashes can't reach recall {recall} at {threshold}")


def compute_ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct word n-grams as sorted 64-bit hashes.

    A text with fewer than `n` words yields one n-gram of all its words; one with no words yields
    an empty set.
    """
    words = split_words(texts)
    # Zero-pad after each text so that n-grams don't cross text boundaries.
    starts = counts_to_offsets(words.counts + n)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[np.arange(len(text_indices)) + n * text_indices] = words.hashes[words.codes]
    grams = padded[:-n].copy()
    for offset in range(1, n):
        grams = grams * _GOLDEN_RATIO + padded[offset : offset - n]
    grams = splitmix64(grams)
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    sorted_grams = (
        np.sort(grams[start : start + count]) for start, count in zip(starts, counts)
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_grams
    ]


def fingerprint(grams: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(grams) if len(grams) else None


def compute_band_hashes(
    ngram_sets: list[np.ndarray], banding: Banding, seed: int
) -> np.ndarray:
    """Return one hash per set and band, salted by band index. Empty sets produce zeros."""
    rng = np.random.default_rng(seed)
    multipliers = (
        rng.integers(1 << 32, size=banding.bands * banding.rows, dtype=np.uint32) | 1
    )
    sizes = np.array([len(grams) for grams in ngram_sets])
    non_empty = np.flatnonzero(sizes)
    signatures = np.empty((len(multipliers), len(non_empty)), np.uint32)
    for chunk in slice_by_size(sizes[non_empty], _CHUNK_NGRAMS):
        grams = (
            np.concatenate([ngram_sets[index] for index in non_empty[chunk]]).astype(
                np.uint32
            )
            | 1
        )
        starts = counts_to_offsets(sizes[non_empty[chunk]])[:-1]
        permuted = np.empty_like(grams)
        for multiplier, min_hashes in zip(multipliers, signatures):
            min_hashes[chunk] = np.minimum.reduceat(
                np.multiply(grams, multiplier, out=permuted), starts
            )

    bands = np.arange(1, banding.bands + 1, dtype=np.uint64)[:, None] * _GOLDEN_RATIO
    for row in signatures.reshape(banding.rows, banding.bands, len(non_empty)):
        bands = splitmix64(bands + row)
    hashes = np.zeros((len(ngram_sets), banding.bands), np.int64)
    hashes[non_empty] = bands.view(np.int64).T
    return hashes


def jaccard_matrix(left: pa.ListArray, right: pa.ListArray | None = None) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity between the `left` and `right` sets.

    If `right` is omitted, `left` is compared with itself and the diagonal is zero.

    N-grams found on only one side are in no intersection, and those in every set are in all of
    them. Only the rest enter the incidence matrix product, and near-duplicates have few of those.
    """
    sides = [left] if right is None else [left, right]
    sizes = [side.value_lengths().to_numpy() for side in sides]
    codes, vocabulary = pd.factorize(
        np.concatenate([side.flatten().to_numpy() for side in sides])
    )
    codes = np.split(codes, [sizes[0].sum()])[: len(sides)]
    doc_freqs = [
        np.bincount(side_codes, minlength=len(vocabulary)) for side_codes in codes
    ]
    in_all = (doc_freqs[0] == len(sides[0])) & (doc_freqs[-1] == len(sides[-1]))
    partly_shared = (
        doc_freqs[0] > 1 if right is None else doc_freqs[0] * doc_freqs[1] > 0
    ) & ~in_all
    gram_indices = np.cumsum(partly_shared) - 1

    entries = []
    for side_codes, set_sizes in zip(codes, sizes):
        mask = partly_shared[side_codes]
        set_indices = np.repeat(np.arange(len(set_sizes), dtype=np.int32), set_sizes)[
            mask
        ]
        entries.append(
            np.sort(gram_indices[side_codes[mask]] * len(set_sizes) + set_indices)
        )

    intersections = np.full((len(sides[0]), len(sides[-1])), float(in_all.sum()))
    for start in range(0, total := int(partly_shared.sum()), _CHUNK_COLUMNS):
        count = min(_CHUNK_COLUMNS, total - start)
        matrices = [
            _build_incidence_matrix(indices, len(side), start, count)
            for indices, side in zip(entries, sides)
        ]
        intersections += matrices[0].T @ matrices[-1]
    if right is None:
        np.fill_diagonal(intersections, 0)
    return intersections / (sizes[0][:, None] + sizes[-1] - intersections)


def _build_incidence_matrix(
    flat_indices: np.ndarray, num_sets: int, start_row: int, num_rows: int
) -> np.ndarray:
    """Build a row slice of the (n-gram, set) matrix that has ones at the sorted `flat_indices`."""
    start, stop = np.searchsorted(
        flat_indices, [start_row * num_sets, (start_row + num_rows) * num_sets]
    )
    matrix = np.zeros(num_rows * num_sets, np.float32)
    matrix[flat_indices[start:stop] - start_row * num_sets] = 1
    return matrix.reshape(num_rows, num_sets)
