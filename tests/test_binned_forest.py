from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline

from tests.helpers import RUN_AT, assert_same_rows, make_price_df, random_walk
from tests.plain_forest import reference_forest_scores
from tickwright.models import binned_forest
from tickwright.models.datasets import build_features
from tickwright.models.estimators import (
    ForestDirectionEstimator,
    ForestReturnEstimator,
    ForestTuning,
)
from tickwright.models.forecasters import load_forecaster
from tickwright.models.splits import get_train_split
from tickwright.models.tasks import DIRECTION, RETURN
from tickwright.plans.training import split_dataset, train_models
from tickwright.schemas import FEATURES, TICKER_PRICES
from tickwright.sources.scratch import materialise

NO_CACHE = ForestTuning(cache_mb=0)


@pytest.fixture(scope="module")
def trending(spark):
    """Feature rows built from synthetic prices with strong momentum."""
    series = {f"T{seed}": random_walk(seed, 230, momentum=0.8) for seed in range(10)}
    return materialise(build_features(make_price_df(spark, **series)))


@pytest.fixture(autouse=True)
def no_record_per_row_and_tree(monkeypatch):
    monkeypatch.setattr(
        Pipeline, "fit", lambda *_: pytest.fail("MLlib cached the rows")
    )


def to_feature_matrix(pdf) -> np.ndarray:
    return pdf[list(FEATURES)].to_numpy()


def test_large_training_sets_are_not_cached_per_tree():
    assert ForestTuning().fits_cache(10_000, 300) and not ForestTuning().fits_cache(
        10**6, 200
    )


def test_return_forest_matches_reference_accuracy(spark, trending, tmp_path):
    split_df = split_dataset(trending, RETURN)
    model = ForestReturnEstimator(trees=40, tuning=replace(NO_CACHE, partitions=2)).fit(
        get_train_split(split_df)
    )
    scored_df = model.score(split_df).selectExpr(
        "*", "xxhash64('bootstrap', ticker, price_date) AS draw"
    )
    (_, test_pdf), (_, train_pdf) = scored_df.toPandas().groupby("split")
    train_labels = train_pdf.next_day_return.to_numpy()
    test_labels = test_pdf.next_day_return
    reference_scores = reference_forest_scores(
        to_feature_matrix(train_pdf),
        train_labels,
        np.ones(len(train_labels)),
        to_feature_matrix(test_pdf),
        40,
        12,
        5,
    )
    assert np.linalg.norm(test_pdf.score - test_labels) < 1.03 * np.linalg.norm(
        reference_scores - test_labels
    )

    # Each leaf value is the mean label of at least five rows from its tree's bootstrap sample.
    bins = np.column_stack(
        list(map(np.searchsorted, model.forest.edges, to_feature_matrix(train_pdf).T))
    )
    assert len({nodes.tobytes() for nodes in model.forest.trees}) == 40
    for tree_idx, nodes in enumerate(model.forest.trees):
        multiplier = (
            binned_forest._create_rng(42, tree_idx, 0).integers(2**64, dtype=np.uint64)
            | 1
        )
        bootstrap_counts = binned_forest._POISSON_COUNTS[
            train_pdf.draw.to_numpy().view("u8") * multiplier >> 48
        ]
        tree = binned_forest._TreeArrays(nodes)
        leaves = tree.leaves(bins, np.arange(len(bins)))
        leaf_sizes, label_sums = (
            np.bincount(leaves, weights)[leaves]
            for weights in (bootstrap_counts, bootstrap_counts * train_labels)
        )
        assert (
            tree.depth == 10
            and leaf_sizes.min() >= 5
            and 0.9 < bootstrap_counts.mean() < 1.1
        )
        np.testing.assert_allclose(
            tree.value[leaves], label_sums / leaf_sizes, atol=1e-12
        )

    model.save(spark, str(tmp_path / "model"))
    assert_same_rows(
        load_forecaster(spark, str(tmp_path / "model")).score(split_df),
        model.score(split_df),
    )


def test_direction_forest_balances_class_weights(trending):
    imbalanced_df = split_dataset(trending, DIRECTION).where(
        "target = 1 OR day(price_date) % 3 = 0"
    )
    model = ForestDirectionEstimator(trees=40, tuning=NO_CACHE).fit(
        get_train_split(imbalanced_df)
    )
    (_, test_pdf), (_, train_pdf) = (
        model.score(imbalanced_df).toPandas().groupby("split")
    )
    labels = train_pdf.target.to_numpy()
    weights = 1 / np.bincount(labels)[labels]
    reference_scores = reference_forest_scores(
        to_feature_matrix(train_pdf),
        labels,
        weights,
        to_feature_matrix(test_pdf),
        40,
        features_per_node=4,
    )
    assert (
        test_pdf.score.between(0, 1).all()
        and np.corrcoef(test_pdf.score, reference_scores)[0, 1] > 0.9
    )
    assert test_pdf.score.mean() == pytest.approx(reference_scores.mean(), abs=0.03)
