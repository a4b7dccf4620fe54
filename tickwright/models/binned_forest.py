"""Random forests for datasets too large to cache a record per (row, tree) pair.

Each row is cached once, using one byte per feature. Its bootstrap count is derived from a hash of
its key and its node from the partially built tree, so neither is stored. Each batch of trees grows
one level per Spark job: tasks build histograms by node, feature and bin, the histograms are
shuffled by tree, and only the chosen splits are collected. Only the lower-weight node of each
sibling pair is aggregated; the other's histogram is obtained by subtraction from the parent's.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, xxhash64

from tickwright.schemas import FEATURES, PRICE_KEY

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, the split candidates are 31 quantiles of each feature, estimated from a sample.
NUM_BINS = 32
_QUANTILE_ROWS = 100_000

# Each task holds its partition in memory (about 150 MB) and processes blocks that fit the CPU cache.
_PARTITION_ROWS = 1 << 22
_BLOCK_ROWS = 1 << 15

# Each data shard shuffles one partial histogram per tree (about 1 MB at depth 10), which stays on
# disk until the level is split. More shards therefore mean smaller tree batches, down to a minimum
# size that justifies a pass over the data.
_GROVE_SHARES = 400
_LEAST_GROVE = 50

# `sums` is weight + 1j * weight * label, so that one addition accumulates both.
_ROW_DTYPE = np.dtype([("bins", "u1", len(FEATURES)), ("sums", "c16"), ("draw", "u8")])
# Rows with a bin above `cut` go to node `left + 1`, the rest to `left`. A leaf points to itself.
NODE_DTYPE = np.dtype(
    [("feature", "u1"), ("cut", "u1"), ("left", "i4"), ("value", "f8")]
)

# Lookup table from 16 random bits to a row's bootstrap count: the inverse CDF of Poisson(1).
_POISSON_COUNTS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_IN_BAG_THRESHOLD = np.uint64(int(np.count_nonzero(_POISSON_COUNTS == 0)) << 48)


@dataclass(frozen=True)
class TreeSettings:
    """Forest hyperparameters. Splits minimise weighted squared error (Gini for 0/1 labels)."""

    trees: int
    max_depth: int
    seed: int
    features_per_node: int = len(FEATURES)
    min_leaf_weight: float = 0.0


@dataclass(frozen=True, eq=False)
class BinnedForest:
    """A fitted forest: bin edges per feature and a level-order `NODE_DTYPE` array per tree."""

    edges: np.ndarray
    trees: list[np.ndarray]

    def mean_vote(self) -> Column:
        """Return a column that averages the trees' predictions for a row's twelve features."""

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tree_arrays = [_TreeArrays(nodes) for nodes in self.trees]
            values = np.concatenate([nodes["value"] for nodes in self.trees])
            for features in batches:
                bins, row_indices = _bin_features(
                    features.flatten(), self.edges
                ), np.arange(len(features))
                total = sum(
                    tree.value.take(tree.leaves(bins, row_indices))
                    for tree in tree_arrays
                )
                yield pa.array(
                    np.clip(total / len(tree_arrays), values.min(), values.max())
                )

        return arrow_udf(predict, "double")(struct(*FEATURES))


def fit_binned_forest(
    train_df: DataFrame,
    label: str,
    weight: Column,
    settings: TreeSettings,
    partitions: int | None = None,
) -> BinnedForest:
    """Fit each tree on a bootstrap sample of the full dataset. Scans `train_df` three times."""
    input_df = train_df.select(
        *FEATURES,
        col(label).cast("double").alias("label"),
        weight.cast("double").alias("weight"),
        xxhash64(lit("bootstrap"), *PRICE_KEY).alias("draw"),
    )
    row_count, mean_label, min_label, max_label, min_weight = input_df.selectExpr(
        "count(*)",
        "sum(weight * label) / sum(weight)",
        "min(label)",
        "max(label)",
        "min(weight)",
    ).first()
    edges = _compute_bin_edges(input_df, row_count)

    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    shard_counts = count(math.ceil(row_count / _PARTITION_ROWS))
    num_shards = partitions or next(
        n for n in shard_counts if num_cores % n == 0 or n % num_cores == 0
    )
    # Fewer shards shuffle fewer histograms. Spare cores process shard replicas, each of which
    # handles a subset of the trees.
    num_replicas = max(1, num_cores // num_shards)
    trees_per_batch = max(_LEAST_GROVE, _GROVE_SHARES // num_shards)
    trees = [
        np.array([(0, NUM_BINS, 0, mean_label)], NODE_DTYPE)
        for _ in range(settings.trees)
    ]

    def fit_tree_batch(blocks_df: DataFrame, tree_ids: range) -> None:
        active_trees = {
            tree_id: _PartialTree(trees[tree_id], np.array([True]))
            for tree_id in tree_ids
        }
        level_dfs: list[DataFrame] = []
        with ExitStack() as stack:
            while active_trees and len(level_dfs) < settings.max_depth:
                hist_df = _aggregate_level_histograms(
                    blocks_df, active_trees, settings.seed, num_replicas
                )
                if level_dfs:
                    hist_df = hist_df.union(
                        level_dfs[-1].selectExpr("tree", "-1 AS task", "filled", "sums")
                    )
                by_tree_df = hist_df.repartitionById(num_cores, "tree")
                next_level_df = _split_level(
                    by_tree_df, active_trees, settings, min_weight
                )
                level_dfs.append(stack.enter_context(_cache_rows(next_level_df)))
                active_trees = {}
                for tree_id, nodes, summed in (
                    level_dfs[-1].select("tree", "nodes", "summed").collect()
                ):
                    trees[tree_id] = np.frombuffer(nodes, NODE_DTYPE).copy()
                    active_trees[tree_id] = _PartialTree(
                        trees[tree_id], np.array(summed)
                    )

    # If an executor is lost, its cached partitions are recomputed from the materialised training data.
    with _cache_rows(
        _build_blocks(input_df, edges, num_shards, num_replicas)
    ) as blocks_df:
        for start in range(0, settings.trees, trees_per_batch):
            fit_tree_batch(
                blocks_df, range(start, min(start + trees_per_batch, settings.trees))
            )
    for nodes in trees:
        nodes["value"] = nodes["value"].clip(min_label, max_label)
    return BinnedForest(edges, trees)


@contextmanager
def _cache_rows(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and clean up its upstream shuffle files.

    The result is built on the input's RDD, whose lineage can still recompute lost partitions.
    Building on the query plan would double the plan string that Spark generates and logs with
    each chained cache.
    """
    rdd = rows.rdd
    cached_df = rows.sparkSession.createDataFrame(
        rdd, rows.schema, verifySchema=False
    ).persist()
    try:
        cached_df.write.format("noop").mode("overwrite").save()
        rdd.cleanShuffleDependencies(blocking=True)
        yield cached_df
    finally:
        cached_df.unpersist()


class _PartialTree(NamedTuple):
    """A partially built tree. `summed` marks the last-level nodes to aggregate from the data."""

    nodes: np.ndarray
    summed: np.ndarray


class _TreeArrays:
    """A tree stored as flat arrays for vectorised, level-by-level traversal of a block of rows."""

    def __init__(self, nodes: np.ndarray):
        self.feature = nodes["feature"].astype(np.intp)
        self.left = nodes["left"].astype(np.intp)
        self.cut = nodes["cut"].copy()
        self.value = nodes["value"].copy()
        self.depth, last_node_id = 0, 0
        while last_node_id < len(nodes) - 1:
            self.depth, last_node_id = (
                self.depth + 1,
                self.left[: last_node_id + 1].max() + 1,
            )

    def leaves(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        offsets = rows * len(FEATURES)
        node_ids = self.left[0] + (bins.take(offsets + self.feature[0]) > self.cut[0])
        for _ in range(1, self.depth):
            go_right = bins.take(offsets + self.feature.take(node_ids)) > self.cut.take(
                node_ids
            )
            node_ids = self.left.take(node_ids) + go_right
        return node_ids


def _compute_bin_edges(rows: DataFrame, size: int) -> np.ndarray:
    sample_df = rows.filter(col("draw") % math.ceil(size / _QUANTILE_ROWS) == 0)
    features = [
        column.to_numpy() for column in sample_df.select(*FEATURES).toArrow().columns
    ]
    return np.quantile(
        features, np.arange(1, NUM_BINS) / NUM_BINS, axis=1, method="lower"
    ).T


def _bin_features(features: Sequence[pa.Array], edges: np.ndarray) -> np.ndarray:
    values = (column.to_numpy(zero_copy_only=False) for column in features)
    return np.column_stack(list(map(np.searchsorted, edges, values))).astype(np.uint8)


def _build_blocks(
    rows: DataFrame, edges: np.ndarray, parts: int, lanes: int
) -> DataFrame:
    """Pack rows into binary blocks, hash-partitioned by key into `parts` shards.

    Each shard has `lanes` replicas, with one Spark partition per replica.
    """

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = np.empty(len(batch), _ROW_DTYPE)
            packed["bins"] = _bin_features(batch.select(FEATURES).columns, edges)
            packed["sums"] = batch["weight"].to_numpy() * (
                1 + 1j * batch["label"].to_numpy()
            )
            packed["draw"] = batch["draw"].to_numpy().view(np.uint64)
            # A stable sort keeps each ticker in date order, where bins change slowly and compress well.
            packed = packed[np.argsort(packed["draw"] % parts, kind="stable")]
            shard_ids, offsets = np.unique(packed["draw"] % parts, return_index=True)
            chunks = [_compress(chunk, "u1") for chunk in np.split(packed, offsets[1:])]
            yield pa.record_batch({"part": shard_ids.astype(np.int32), "rows": chunks})

    def sort_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A fixed summation order makes the trees deterministic regardless of input order.
        buffer = bytearray()
        for batch in batches:
            task_id = batch["task"][:1]
            for chunk in batch["rows"].to_pylist():
                buffer += _decompress(chunk, _ROW_DTYPE, "u1").tobytes()
        packed = np.frombuffer(buffer, _ROW_DTYPE)
        order = np.argsort(packed["draw"])
        for start in range(0, len(order), _BLOCK_ROWS):
            block = packed[order[start : start + _BLOCK_ROWS]]
            yield pa.record_batch({"task": task_id, "rows": [block.tobytes()]})

    task_expr = f"explode(sequence(part * {lanes}, (part + 1) * {lanes} - 1)) AS task"
    return (
        rows.mapInArrow(pack_rows, "part int, rows binary")
        .selectExpr(task_expr, "rows")
        .repartitionById(parts * lanes, "task")
        .mapInArrow(sort_into_blocks, "task int, rows binary")
    )


def _aggregate_level_histograms(
    blocks_df: DataFrame, growing: dict[int, _PartialTree], seed: int, lanes: int
) -> DataFrame:
    """Return a sparse (node, feature, bin) histogram of the current level per task and tree."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = []
        for batch in batches:
            task_id = np.int32(batch["task"][0].as_py())
            for block in batch["rows"]:
                packed = np.frombuffer(block.as_buffer(), _ROW_DTYPE)
                bins, sums, row_hashes = (
                    packed[name].copy() for name in _ROW_DTYPE.names
                )
                # `np.add.at` is about 20x slower on a dtype that has been pickled.
                blocks.append((bins, sums.view(complex), row_hashes))
        for tree_id, tree in growing.items():
            if blocks and tree_id % lanes == task_id % lanes:
                hist = _compute_histograms(blocks, tree, _create_rng(seed, tree_id, 0))
                yield pa.record_batch(
                    {
                        "tree": [np.int32(tree_id)],
                        "task": [task_id],
                        **_encode_sparse(hist),
                    }
                )

    return blocks_df.mapInArrow(
        aggregate_partition, "tree int, task int, filled binary, sums binary"
    )


def _compute_histograms(
    blocks: Sequence[Sequence[np.ndarray]], tree: _PartialTree, rng: np.random.Generator
) -> np.ndarray:
    """Aggregate a tree's bootstrap sample by last-level node, feature and bin."""
    multiplier = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
    tree_arrays = _TreeArrays(tree.nodes)
    level_start = len(tree.nodes) - len(tree.summed)
    is_summed = np.append(np.zeros(level_start, bool), tree.summed)
    hist = np.zeros((len(FEATURES), len(tree.summed) * NUM_BINS), complex)
    for bins, sums, row_hashes in blocks:
        random_bits = row_hashes * multiplier
        in_bag = np.flatnonzero(random_bits >= _IN_BAG_THRESHOLD)
        leaves = tree_arrays.leaves(bins, in_bag)
        selected = np.flatnonzero(is_summed.take(leaves))
        in_bag = in_bag.take(selected)
        offsets = (leaves.take(selected) - level_start) * NUM_BINS
        bootstrap_counts = _POISSON_COUNTS.take(
            (random_bits.take(in_bag) >> np.uint64(48)).view(np.int64)
        )
        increments = sums.take(in_bag) * bootstrap_counts
        for feature_hist, feature_bins in zip(hist, bins.take(in_bag, axis=0).T):
            np.add.at(feature_hist, offsets + feature_bins, increments)
    return hist.reshape(len(FEATURES), -1, NUM_BINS).transpose(1, 0, 2)


def _split_level(
    sums: DataFrame,
    growing: dict[int, _PartialTree],
    settings: TreeSettings,
    least_weight: float,
) -> DataFrame:
    """Split each tree's last level and return the trees that grew.

    `sums` must be partitioned by tree. Each output row includes the parent histograms, stored at
    the positions of the children whose histograms will be derived by subtraction.
    """

    def split_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for tree_id, tree_records in groupby(records, itemgetter("tree")):
            nodes, summed = growing[tree_id]
            hist = np.zeros((len(summed), len(FEATURES), NUM_BINS), complex)
            for record in tree_records:
                nonempty_mask = np.unpackbits(
                    np.frombuffer(record["filled"], np.uint8)
                ).view(bool)
                hist[nonempty_mask.reshape(hist.shape)] += _decompress(
                    record["sums"], complex, "f8"
                )
            if len(summed) > 1:
                hist[~summed] -= hist[summed]
                # Anything well below the minimum row weight is floating-point error.
                hist[hist.real < least_weight / 2] = 0
            rng = _create_rng(settings.seed, tree_id, len(nodes))
            new_tree, parents = _split_leaves(nodes, hist, settings, rng)
            if len(parents):
                parent_hist = np.zeros((len(new_tree.summed), *hist.shape[1:]), complex)
                parent_hist[~new_tree.summed] = hist[parents]
                state = {
                    "nodes": [new_tree.nodes.tobytes()],
                    "summed": [new_tree.summed],
                }
                yield pa.record_batch(
                    {
                        "tree": [np.int32(tree_id)],
                        **state,
                        **_encode_sparse(parent_hist),
                    }
                )

    schema = "tree int, nodes binary, summed array<boolean>, filled binary, sums binary"
    return sums.sortWithinPartitions("tree", "task").mapInArrow(split_trees, schema)


def _split_leaves(
    nodes: np.ndarray,
    hist: np.ndarray,
    settings: TreeSettings,
    rng: np.random.Generator,
) -> tuple[_PartialTree, np.ndarray]:
    """Split each last-level node whose best split has positive gain.

    Return the updated tree and the indices of the split nodes within their level.
    """
    feature_subsets = rng.random(hist.shape[:2]).argsort()[
        :, : settings.features_per_node
    ]
    hist = hist[np.arange(len(hist))[:, None], feature_subsets]
    left = hist[..., :-1].cumsum(-1).reshape(len(hist), -1)
    right = hist[..., :0:-1].cumsum(-1)[..., ::-1].reshape(len(hist), -1)
    min_child_weight = np.minimum(left.real, right.real)
    with np.errstate(all="ignore"):
        left_mean = left.imag / left.real
        right_mean = right.imag / right.real
        gain = (
            left.real
            * right.real
            / (left.real + right.real)
            * (left_mean - right_mean) ** 2
        )
    gain[(min_child_weight <= 0) | (min_child_weight < settings.min_leaf_weight)] = 0
    split_nodes = np.flatnonzero(gain.max(axis=1) > 0)
    best_splits = split_nodes, gain.argmax(axis=1)[split_nodes]

    leaves = np.zeros(2 * len(split_nodes), NODE_DTYPE)
    leaves["cut"], leaves["left"] = NUM_BINS, len(nodes) + np.arange(len(leaves))
    leaves["value"] = np.column_stack(
        [left_mean[best_splits], right_mean[best_splits]]
    ).ravel()
    new_nodes = np.concatenate([nodes, leaves])
    parents = len(nodes) - len(hist) + split_nodes
    subset_indices, new_nodes["cut"][parents] = np.divmod(best_splits[1], NUM_BINS - 1)
    new_nodes["feature"][parents] = feature_subsets[split_nodes, subset_indices]
    new_nodes["left"][parents] = leaves["left"][::2]
    left_is_smaller = left[best_splits].real <= right[best_splits].real
    return (
        _PartialTree(
            new_nodes, np.column_stack([left_is_smaller, ~left_is_smaller]).ravel()
        ),
        split_nodes,
    )


def _encode_sparse(hist: np.ndarray) -> dict[str, list[bytes]]:
    nonempty_mask = hist.real > 0
    return {
        "filled": [np.packbits(nonempty_mask).tobytes()],
        "sums": [_compress(hist[nonempty_mask], "f8")],
    }


def _compress(records: np.ndarray, plane_dtype: str) -> bytes:
    """Transpose records into planes of `plane_dtype` values and compress losslessly with zstd."""
    planes = (
        records.view(plane_dtype)
        .reshape(-1, records.itemsize // np.dtype(plane_dtype).itemsize)
        .T
    )
    return records.nbytes.to_bytes(8) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def _decompress(
    compressed: bytes, record_dtype: np.dtype | type, plane_dtype: str
) -> np.ndarray:
    raw_bytes = pa.decompress(
        compressed[8:], int.from_bytes(compressed[:8]), "zstd", asbytes=True
    )
    num_planes = np.dtype(record_dtype).itemsize // np.dtype(plane_dtype).itemsize
    return (
        np.frombuffer(raw_bytes, plane_dtype)
        .reshape(num_planes, -1)
        .T.ravel()
        .view(record_dtype)
    )


def _create_rng(seed: int, tree: int, step: int) -> np.random.Generator:
    return np.random.default_rng([seed % 2**64, tree, step])
