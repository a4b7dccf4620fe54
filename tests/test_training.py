from pathlib import Path

import pytest

from tests.helpers import (
    RUN_AT,
    date_at,
    collect_by_key,
    make_price_df,
    random_walk,
    collect_sorted_tuples,
)
from tickwright.models.estimators import (
    RIDGE,
    ForestDirectionEstimator,
    LinearReturnEstimator,
    LogisticDirectionEstimator,
)
from tickwright.models.tasks import DIRECTION, RETURN
from tickwright.plans.indicators import read_feature_rows
from tickwright.plans.lookups import model_status
from tickwright.plans.training import train_models
from tickwright.queries.datasets_sql import DIRECTION_DATASET, RETURN_DATASET
from tickwright.queries.market_sql import LATEST_FEATURES
from tickwright.schemas import (
    MODEL_PREDICTIONS,
    MODEL_RUNS,
    TEST_RETURNS,
    TICKER_PRICES,
)
from tickwright.sources.store import Store

CANDIDATES = {
    DIRECTION: (
        LogisticDirectionEstimator(),
        ForestDirectionEstimator(trees=5, max_depth=3),
    ),
    RETURN: (RIDGE, LinearReturnEstimator("flattened", alpha=1e9)),
}


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Train both tasks and return the store with each task's scores keyed by model name."""
    store = Store(spark, str(tmp_path_factory.mktemp("trained")))
    series = {f"T{seed}": random_walk(seed, 130, momentum=0.8) for seed in range(5)}
    store.replace(
        TICKER_PRICES, make_price_df(spark, **series, TWIN=series["T0"], YOUNG=[1.0])
    )
    features = read_feature_rows(store)
    scores = {
        task: collect_by_key(
            train_models(store, task, features, RUN_AT, candidates), "model_name"
        )
        for task, candidates in CANDIDATES.items()
    }
    return store, scores


def test_regressors_write_test_returns_and_reports(trained):
    store, scores = trained
    ridge = scores[RETURN][RIDGE.name]
    over_regularised = scores[RETURN]["flattened"]
    assert (
        ridge.is_best
        and not over_regularised.is_best
        and ridge.rmse < over_regularised.rmse
    )
    assert store.read(TEST_RETURNS).count() == 2 * ridge.test_rows
    (report,) = Path(store.export_path("return_model_reports")).glob(
        "*=ridge_regression/*.txt"
    )
    assert f"rmse = {ridge.rmse:.8f}" in report.read_text()


def test_runs_are_recorded_with_params_metrics_and_model(trained):
    store, scores = trained
    run = collect_by_key(store.read(MODEL_RUNS), "model_name")["random_forest"]
    assert dict(run.params).items() >= {"trees": "5", "dataset_rows": "600"}.items()
    assert dict(run.metrics)["recall"] == scores[DIRECTION]["random_forest"].recall
    assert run.created_at == RUN_AT and Path(run.model_path).is_dir()
    assert collect_sorted_tuples(model_status(store), "model_saved") == [(True,)] * 4


@pytest.mark.parametrize("task", CANDIDATES, ids=lambda task: task.name)
def test_cutoff_splits_train_and_test_sets_by_date(spark, store, task):
    store.replace(TICKER_PRICES, make_price_df(spark, A=random_walk(1, 100)))
    features = read_feature_rows(store)
    candidates = CANDIDATES[task][:1]
    scores = train_models(store, task, features, RUN_AT, candidates, cutoff=date_at(80))
    # Train on days 30 to 78 (labels known before the cutoff) and test on labelled days 80 to 98.
    assert collect_sorted_tuples(scores, "train_rows", "test_rows") == [(49, 19)]
    assert (
        dict(store.read(MODEL_RUNS).first().params)["split"]
        == f"tested from {date_at(80)}"
    )
