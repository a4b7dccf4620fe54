"""Test that training minimises disk usage without changing the fitted models."""

import re
import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tests import helpers
from tickwright.models import binned_forest
from tickwright.models.datasets import build_features
from tickwright.models.estimators import (
    ForestReturnEstimator,
    ForestTuning,
    LogisticDirectionEstimator,
)
from tickwright.models.tasks import DIRECTION, RETURN
from tickwright.plans import training
from tickwright.plans.indicators import read_feature_rows, update_indicators
from tickwright.schemas import FEATURES, PRICE_FEED, TECHNICAL_FEATURES, TICKER_PRICES
from tickwright.sources import scratch

PRICE_SERIES = {
    f"T{seed}": helpers.random_walk(seed, 230, momentum=0.8) for seed in range(10)
}


@pytest.fixture
def features(spark):
    return build_features(helpers.make_price_df(spark, **PRICE_SERIES))


@pytest.fixture
def copies(monkeypatch) -> list[Path]:
    """Record the scratch directories where features are materialised for training."""
    scratch_dirs = []

    def spy_write_parquet(df, path, write=scratch.write_parquet, **options):
        if {DIRECTION.label, RETURN.label, "next_date"}.intersection(df.columns):
            scratch_dirs.append(Path(urlparse(path).path))
        write(df, path, **options)

    monkeypatch.setattr(scratch, "write_parquet", spy_write_parquet)
    return scratch_dirs


def test_tree_batching_gives_same_trees_and_histogram_shuffle_files_are_removed(
    spark, features, monkeypatch
):
    dataset = training.split_dataset(features, RETURN)
    estimator = ForestReturnEstimator(
        trees=12, max_depth=4, tuning=ForestTuning(cache_mb=0, partitions=2)
    )
    before = helpers.get_shuffle_file_sizes(spark)
    unbatched_trees = estimator.fit(dataset).forest.trees
    assert helpers.shuffle_bytes_since(spark, before) < 10_000

    monkeypatch.setattr(binned_forest, "_GROVE_SHARES", 14)
    monkeypatch.setattr(binned_forest, "_LEAST_GROVE", 1)
    batched_trees = estimator.fit(dataset).forest.trees
    assert [nodes.tobytes() for nodes in batched_trees] == [
        nodes.tobytes() for nodes in unbatched_trees
    ]


@pytest.mark.parametrize("size", [0, 1, 500])
def test_histogram_compression_is_lossless(size):
    histogram = np.arange(size) + 1j * np.random.default_rng(1).normal(size=size)
    compressed = binned_forest._compress(histogram, "f8")
    assert (
        binned_forest._decompress(compressed, complex, "f8").tobytes()
        == histogram.tobytes()
    )


def test_classification_rows_are_packed_compactly_without_data_loss(spark, features):
    labelled = training.split_dataset(features, DIRECTION).coalesce(1)
    df = labelled.selectExpr(
        *FEATURES,
        "double(target) AS label",
        "IF(target = 1, 0.93D, 1.08D) AS weight",
        "xxhash64(ticker, price_date) AS draw",
    )
    arrow_table = df.toArrow()
    edges = binned_forest._compute_bin_edges(df, len(arrow_table))
    before = helpers.get_shuffle_file_sizes(spark)
    blocks = binned_forest._build_blocks(df, edges, parts=1, lanes=1)
    packed = np.frombuffer(
        b"".join(block.rows for block in blocks.collect()), binned_forest._ROW_DTYPE
    )
    assert 0 < helpers.shuffle_bytes_since(spark, before) < 20 * len(arrow_table)

    arrow_table = arrow_table.take(
        np.argsort(arrow_table["draw"].to_numpy().view("u8"))
    )
    bins = [
        np.searchsorted(feature_edges, arrow_table[name])
        for feature_edges, name in zip(edges, FEATURES)
    ]
    assert (packed["bins"] == np.column_stack(bins)).all()
    assert (packed["sums"] == np.where(arrow_table["label"], 0.93 + 0.93j, 1.08)).all()


def test_training_deletes_materialised_dataset_and_keeps_scores(
    store, features, copies
):
    candidates = [LogisticDirectionEstimator()]
    scores = training.train_models(
        store, DIRECTION, features, helpers.RUN_AT, candidates
    )
    assert [(path.parent.exists(), path.exists()) for path in copies] == [(True, False)]
    assert helpers.collect_sorted_tuples(scores, "dataset_rows", "is_best") == [
        (2000, True)
    ]


def test_retraining_features_match_stored_indicators_without_shuffling_them(
    spark, store
):
    store.replace(TICKER_PRICES, helpers.make_price_df(spark, **PRICE_SERIES))
    update_indicators(store, None, helpers.RUN_AT)
    features_df = read_feature_rows(store)
    stored = store.read(TECHNICAL_FEATURES).drop("created_at")
    exchanges = re.findall(
        r"\) Exchange\nInput.*", helpers.get_physical_plan(features_df)
    )
    assert len(exchanges) == 1 and "macd" not in exchanges[0]
    helpers.assert_same_rows(features_df.select(*stored.columns), stored)


def test_shuffle_files_and_lineage_do_not_accumulate_across_tree_levels(
    spark, features, monkeypatch
):
    dataset = training.split_dataset(features, RETURN)
    before = helpers.get_shuffle_file_sizes(spark)
    level_stats = []

    def spy_split_level(histograms, *args, split=binned_forest._split_level):
        level_stats.append(
            (
                helpers.shuffle_bytes_since(spark, before),
                len(helpers.get_physical_plan(histograms)),
            )
        )
        return split(histograms, *args)

    monkeypatch.setattr(binned_forest, "_split_level", spy_split_level)
    ForestReturnEstimator(
        trees=4, max_depth=4, tuning=ForestTuning(cache_mb=0, partitions=2)
    ).fit(dataset)
    shuffle_bytes, plan_sizes = zip(*level_stats)
    assert len(level_stats) == 4 and max(shuffle_bytes) < 10_000
    assert plan_sizes[3] < 1.1 * plan_sizes[1]


def test_evicted_caches_are_recomputed_without_their_shuffle_files(
    spark, features, monkeypatch
):
    dataset = training.split_dataset(features, RETURN)
    estimator = ForestReturnEstimator(
        trees=4, max_depth=3, tuning=ForestTuning(cache_mb=0, partitions=2)
    )
    expected = [nodes.tobytes() for nodes in estimator.fit(dataset).forest.trees]

    def clear_cache_then_split(*args, split=binned_forest._split_level):
        spark.catalog.clearCache()
        return split(*args)

    monkeypatch.setattr(binned_forest, "_split_level", clear_cache_then_split)
    assert [
        nodes.tobytes() for nodes in estimator.fit(dataset).forest.trees
    ] == expected
