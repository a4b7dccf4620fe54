import math
from datetime import date

import numpy as np
import pytest

from tests.helpers import (
    assert_same_rows,
    collect_column,
    collect_by_key,
    make_price_df,
    make_price_rows,
    random_walk,
    run_sql,
    collect_sorted_tuples,
    write_table,
)
from tickwright.models.datasets import (
    compute_class_distribution,
    describe_returns,
    build_direction_dataset,
    build_features,
    build_return_dataset,
    compute_approx_profile,
)
from tickwright.models.estimators import (
    RIDGE,
    ForestDirectionEstimator,
    ForestReturnEstimator,
    ForestTuning,
    LinearReturnEstimator,
    LogisticDirectionEstimator,
)
from tickwright.models.forecasters import load_forecaster
from tickwright.models.moments import NoTrainingRowsError
from tickwright.models.splits import (
    get_test_split,
    get_train_split,
    with_random_split,
    with_stratified_split,
)
from tickwright.models.tasks import DIRECTION, RETURN
from tickwright.plans.training import split_dataset
from tickwright.queries import datasets
from tickwright.queries.market_sql import (
    IS_COMPLETE,
    LATEST_FEATURES,
    STORED_INDICATORS,
)
from tickwright.schemas import FEATURES, TICKER_PRICES
from tickwright.sources.scratch import materialise

KEY_COLUMNS = ["ticker", "price_date"]


@pytest.fixture(scope="module")
def sample(small_data):
    """Sample rows with complete features and both labels, computed in DuckDB as a reference."""
    sql = f"""
        SELECT *, (next_adjusted_close > adjusted_close IS TRUE)::INT AS rises,
               next_adjusted_close / adjusted_close - 1 AS change
        FROM ({STORED_INDICATORS}) WHERE {IS_COMPLETE}"""
    return run_sql(sql, small_data).to_pandas()


@pytest.fixture(scope="module")
def trending(spark):
    """Feature rows built from synthetic prices with strong momentum."""
    series = {f"T{seed}": random_walk(seed, 230, momentum=0.8) for seed in range(10)}
    return materialise(build_features(make_price_df(spark, **series)))


def to_feature_matrix(pdf) -> np.ndarray:
    return pdf[list(FEATURES)].to_numpy()


def fit_reference_model(train_pdf, label_col: str, l2_penalty: float = 1.0):
    """Fit a ridge regression (logistic for the `rises` label) and return its scoring function."""
    features = train_pdf[list(FEATURES)]
    mean = features.mean()
    scale = features.std(ddof=0).where(features.nunique() > 1, 1.0)

    def build_design_matrix(pdf):
        return np.column_stack(
            [np.ones(len(pdf)), (pdf[list(FEATURES)] - mean) / scale]
        )

    x = build_design_matrix(train_pdf)
    y = train_pdf[label_col].to_numpy()
    penalty_matrix = np.diag([0.0] + [l2_penalty] * len(FEATURES))
    if label_col != "rises":
        coefficients = np.linalg.solve(x.T @ x + penalty_matrix, x.T @ y)
        return lambda pdf: build_design_matrix(pdf) @ coefficients
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + penalty_matrix,
            x.T @ (p - y) + penalty_matrix @ weights,
        )
    return lambda pdf: 1 / (1 + np.exp(-build_design_matrix(pdf) @ weights))


def test_labels_are_derived_from_next_row(spark):
    features_df = build_features(
        make_price_df(spark, A=[100.0 + n for n in range(32)] + [131.0, 65.5])
    )
    assert collect_column(build_direction_dataset(features_df), "target") == [
        1,
        0,
        0,
        0,
    ]
    assert collect_column(
        build_direction_dataset(features_df, drop_unlabelled=True), "target"
    ) == [1, 0, 0]
    assert collect_column(build_return_dataset(features_df), "next_day_return") == [
        1 / 130,
        0,
        -0.5,
    ]


def test_empty_dataset_has_empty_statistics_and_raises_on_fit(spark):
    features_df = materialise(build_features(make_price_df(spark, FLAT=[100.0] * 40)))
    assert compute_class_distribution(build_direction_dataset(features_df)).isEmpty()
    assert collect_sorted_tuples(
        describe_returns(build_return_dataset(features_df))
    ) == [(0, *[None] * 7)]
    assert collect_sorted_tuples(
        compute_approx_profile(build_return_dataset(features_df), ["macd"])
    ) == [("macd", 0, *[None] * 7)]
    with pytest.raises(NoTrainingRowsError):
        RIDGE.fit(build_return_dataset(features_df))
    with pytest.raises(NoTrainingRowsError):
        ForestDirectionEstimator().fit(build_direction_dataset(features_df))


def test_profile_quantiles_are_within_rank_error_bound(spark, small_data, sample):
    reference_pdf = sample.dropna(subset="change").rename(
        columns={"change": "next_day_return"}
    )
    profile = collect_by_key(
        datasets.approx_training_profile(spark, small_data), "column_name"
    )
    assert set(profile) == {*FEATURES, "next_day_return"}
    for column, stats in profile.items():
        expected_stats = (
            len(reference_pdf),
            reference_pdf[column].min(),
            reference_pdf[column].max(),
        )
        assert (stats.row_count, stats.min_value, stats.max_value) == pytest.approx(
            expected_stats
        )
        for p in (0.01, 0.25, 0.5, 0.75, 0.99):
            low, high = reference_pdf[column].quantile([p - 0.001, p + 0.001])
            assert low - 1e-9 <= stats[f"p{round(100 * p):02d}"] <= high + 1e-9


@pytest.mark.parametrize("size", [3, 57, 50_000])
def test_stratified_split_preserves_class_proportions(spark, size):
    df = spark.range(size).selectExpr(
        "string(id % 50) AS ticker",
        "date_add(DATE'2020-01-01', int(id DIV 50)) AS price_date",
        "int(id % 7 = 0) AS target",
    )
    split_df = with_stratified_split(df)
    split_pdf = split_df.toPandas().assign(test=lambda pdf: pdf.split == "test")
    for _, is_test in split_pdf.groupby("target").test:
        assert abs(is_test.sum() - 0.2 * len(is_test)) <= 1 + 0.001 * len(is_test)
    for _, is_test in [
        *split_pdf.groupby("ticker").test,
        *split_pdf.groupby("price_date").test,
    ]:
        assert abs(is_test.sum() - 0.2 * len(is_test)) <= 2 + 2.5 * math.sqrt(
            len(is_test)
        )
    assert_same_rows(with_stratified_split(df.repartition(5)), split_df)


def test_random_split_depends_only_on_key_and_seed(spark, small_data):
    split_df = materialise(datasets.random_split(spark, small_data))
    assert get_test_split(split_df).count() / split_df.count() == pytest.approx(
        0.2, abs=0.03
    )
    assert_same_rows(with_random_split(split_df.repartition(3)), split_df)
    assert not with_random_split(split_df, seed=7).exceptAll(split_df).isEmpty()


def test_class_weights_balance_training_set(spark, small_data, sample):
    class_stats = collect_by_key(datasets.class_weights(spark, small_data), "target")
    train_count = sum(row.train_rows for row in class_stats.values())
    for target, row in class_stats.items():
        assert (
            row.dataset_rows
            == row.train_rows + row.test_rows
            == (sample.rises == target).sum()
        )
        assert row.class_weight * row.train_rows == pytest.approx(train_count / 2)


def test_features_are_standardised_with_training_statistics(spark, small_data, sample):
    scaled_pdf = datasets.standardise_features(spark, small_data).toPandas()
    raw_pdf = scaled_pdf[KEY_COLUMNS].merge(sample)[list(FEATURES)]
    train_pdf = raw_pdf[scaled_pdf.split == "train"]
    expected_pdf = (raw_pdf - train_pdf.mean()) / train_pdf.std(ddof=0)
    np.testing.assert_allclose(scaled_pdf[list(FEATURES)], expected_pdf, atol=1e-9)


def test_linear_models_handle_constant_and_collinear_features(spark):
    features_df = materialise(
        build_features(make_price_df(spark, RAMP=[100.0 + n for n in range(60)]))
    )
    returns_df = build_return_dataset(features_df)
    directions_df = build_direction_dataset(features_df, drop_unlabelled=True)
    scored_pdf = LinearReturnEstimator().fit(returns_df).score(returns_df).toPandas()
    np.testing.assert_allclose(scored_pdf.score, scored_pdf.next_day_return, rtol=1e-3)
    assert set(
        collect_column(
            LogisticDirectionEstimator().fit(directions_df).score(directions_df),
            "score",
        )
    ) == {1.0}


@pytest.mark.parametrize(
    "task, forest",
    [
        (DIRECTION, ForestDirectionEstimator(trees=30)),
        (RETURN, ForestReturnEstimator(trees=30)),
    ],
)
def test_forests_learn_synthetic_signal_and_match_after_reload(
    spark, trending, tmp_path, task, forest
):
    split_df = split_dataset(trending, task)
    model = forest.fit(get_train_split(split_df))
    assert sum(subforest.stages[0].getNumTrees for subforest in model.groves) == 30
    scored_df = model.score(get_test_split(split_df))
    threshold = 0.5 if task == DIRECTION else 0
    accuracy_df = scored_df.selectExpr(
        f"avg(int((score > {threshold}) = ({task.label} > {threshold})))"
    )
    assert accuracy_df.first()[0] > 0.72

    model.save(spark, str(tmp_path / "model"))
    reloaded_model = load_forecaster(spark, str(tmp_path / "model"))
    assert_same_rows(
        reloaded_model.score(get_test_split(split_df)), scored_df, tolerance=1e-12
    )


def test_fixed_partition_count_makes_forest_independent_of_input_partitioning(trending):
    train_df = get_train_split(split_dataset(trending, RETURN))
    tuning = ForestTuning(trees_per_grove=3, partitions=2, checkpoint_interval=2)
    estimator = ForestReturnEstimator(trees=5, max_depth=4, tuning=tuning)
    coalesced_model = estimator.fit(train_df.coalesce(1))
    repartitioned_model = estimator.fit(train_df.repartition(7))
    assert len(coalesced_model.groves) == 2
    assert_same_rows(
        coalesced_model.score(train_df), repartitioned_model.score(train_df)
    )


def test_label_queries_exclude_rows_with_missing_features(spark, tmp_path):
    # Synthetic close prices large enough to overflow the Bollinger bands but not the returns.
    series = {
        "HUGE": [close * 1e160 for close in random_walk(1, 50)],
        "FINE": random_walk(2, 50),
    }
    write_table(tmp_path, TICKER_PRICES, make_price_rows(**series))
    for query in (datasets.direction_training_set, datasets.stratified_split):
        assert (
            collect_sorted_tuples(query(spark, str(tmp_path)), "ticker")
            == [("FINE",)] * 20
        )
