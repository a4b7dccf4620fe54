"""Rank-ordered merging of adjacent symbols, the inner loop of byte-pair encoding (BPE).

Each sequence has a segment tree over its positions. A leaf holds the rank of the pair that starts
there, with the position in its low bits, so the root is the leftmost pair of minimum rank. A merge
updates three leaves, its own and those of its active neighbours, and each update propagates to the
root. A sequence of n symbols therefore takes O(n log n) time.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa

from tickwright.llm.batches import (
    to_list_array,
    counts_to_offsets,
    segment_positions,
    segment_sums,
    slice_by_size,
)

# Sentinel for padding and for positions removed by a merge. It never matches a merge rule.
_NO_SYMBOL = (1 << 31) - 1
_NO_RANK = 1 << 30

_CHUNK_TREE_LEAVES = 1 << 16
_MIN_VECTORISED_BATCH = 8


class PairMerger:
    """Applies (left symbol, right symbol, rank, merged symbol) merge rules until none matches."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]):
        left, right, rank, merged = np.array(list(rules), np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        # Unknown pairs get rule index -1, which selects the appended sentinel rank.
        self._ranks = np.append(rank, _NO_RANK)
        self._merged = merged.copy()

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Apply the merge rules to each of the sequences concatenated in `symbols`."""
        symbols = symbols.astype(np.int32)
        starts = counts_to_offsets(lengths)
        depths = np.frexp(lengths)[1]
        for depth in map(int, np.unique(depths[lengths > 1])):
            same_depth = np.flatnonzero(depths == depth)
            for chunk in slice_by_size(
                np.full(len(same_depth), 1 << depth), _CHUNK_TREE_LEAVES
            ):
                seq_indices = same_depth[chunk]
                row, col = segment_positions(lengths[seq_indices])
                flat_indices = starts[seq_indices][row] + col
                padded = np.full((len(seq_indices), 1 << depth), _NO_SYMBOL)
                padded[row, col] = symbols[flat_indices]
                if len(padded) >= _MIN_VECTORISED_BATCH:
                    self._merge_in_step(padded.ravel(), depth)
                else:
                    padded[:] = [
                        self._merge_alone(sequence, depth)
                        for sequence in padded.tolist()
                    ]
                symbols[flat_indices] = padded[row, col]
        is_active = symbols != _NO_SYMBOL
        return to_list_array(
            symbols[is_active], segment_sums(is_active.astype(np.int32), lengths)
        )

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _plant(self, symbols: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
        """Build neighbour pointers, rule indices and a segment tree per row of `2 ** depth` symbols.

        Each row ends in at least one padding position, which wraps around to precede its first.
        """
        width = 1 << depth
        positions = np.arange(len(symbols)).reshape(-1, width)
        prev_pos, next_pos = (
            np.roll(positions, shift, axis=1).ravel() for shift in (1, -1)
        )
        rules = self._rules(symbols, symbols[next_pos])
        trees = np.zeros((len(positions), 2 * width), np.int64)
        trees[:, width:] = self._ranks[rules].reshape(-1, width) << depth | np.arange(
            width
        )
        for level_size in (1 << level for level in reversed(range(depth))):
            children = trees[:, 2 * level_size : 4 * level_size]
            trees[:, level_size : 2 * level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return prev_pos, next_pos, rules, trees.ravel()

    def _merge_in_step(self, symbols: np.ndarray, depth: int) -> None:
        """Merge a batch of rows in place, vectorising each step across all unfinished rows."""
        width = 1 << depth
        prev_pos, next_pos, rules, trees = self._plant(symbols, depth)
        row_starts = np.arange(0, len(symbols), width)
        while len(
            row_starts := row_starts[trees[2 * row_starts + 1] >> depth < _NO_RANK]
        ):
            pos = row_starts + (trees[2 * row_starts + 1] & (width - 1))
            left, removed = prev_pos[pos], next_pos[pos]
            right = next_pos[removed]
            symbols[pos] = merged = self._merged[rules[pos]]
            symbols[removed], next_pos[pos], prev_pos[right] = _NO_SYMBOL, right, pos
            rules[left] = self._rules(symbols[left], merged)
            rules[pos] = self._rules(merged, symbols[right])
            rules[removed] = -1

            tree_offsets = 2 * row_starts
            for leaf in (left, pos, removed):
                node = leaf - row_starts + width
                min_key = self._ranks[rules[leaf]] << depth | (node - width)
                for _ in range(depth):
                    flat_idx = tree_offsets + node
                    trees[flat_idx] = min_key
                    np.minimum(min_key, trees.take(flat_idx ^ 1), out=min_key)
                    node >>= 1
                trees[tree_offsets + 1] = min_key

    def _merge_alone(self, symbols: list[int], depth: int) -> list[int]:
        """Merge a single row using Python lists, avoiding NumPy overhead on small batches."""
        width = 1 << depth
        prev_pos, next_pos, rules, tree = (
            a.tolist() for a in self._plant(np.array(symbols), depth)
        )
        while tree[1] >> depth < _NO_RANK:
            pos = tree[1] & (width - 1)
            left, removed = prev_pos[pos], next_pos[pos]
            right = next_pos[removed]
            symbols[pos] = self._merged.item(rules[pos])
            symbols[removed], next_pos[pos], prev_pos[right] = _NO_SYMBOL, right, pos
            for leaf in (left, pos, removed):
                pair = symbols[leaf] << 32 | symbols[next_pos[leaf]]
                rules[leaf] = self._pairs.get_loc(pair) if pair in self._pairs else -1
                node = leaf + width
                min_key = self._ranks.item(rules[leaf]) << depth | leaf
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])
        return symbols
