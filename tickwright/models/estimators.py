"""Estimators and hyperparameters for the candidate models, fitted across all tickers.

MLlib makes several passes over the training data, so materialise it before fitting.
"""

import math
import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, when

from tickwright.models.binned_forest import TreeSettings, fit_binned_forest
from tickwright.models.forecasters import (
    BinnedForecaster,
    Forecaster,
    ForestForecaster,
    LinearForecaster,
    with_feature_vector,
)
from tickwright.models.moments import (
    Moments,
    NoTrainingRowsError,
    scale_features,
    compute_training_moments,
)
from tickwright.models.splits import SEED, balanced_weight
from tickwright.models.tasks import DIRECTION, RETURN, Task
from tickwright.schemas import FEATURES, PRICE_KEY
from tickwright.session import run_concurrently

# Variances below this fraction of the largest are treated as floating-point error.
_VARIANCE_TOLERANCE = 1e-13

# Approximate bytes MLlib caches per (row, tree): a bootstrap count, node ids and amortised row data.
_CACHED_BYTES = 20


@dataclass(frozen=True)
class ForestTuning:
    """Parallelism and memory settings for forest training. Trees always sample from all rows.

    A forest is fitted as concurrent MLlib sub-forests of `trees_per_grove` trees. Small sub-forests
    keep their split histograms in the CPU cache, but each scans the data once per level.

    Rows are hash-partitioned by key into `partitions`, by default enough for the sub-forests
    together to saturate the cluster. Bootstrap samples are drawn per partition, so set it
    explicitly for reproducible trees across clusters. The node id cache is checkpointed every
    `checkpoint_interval` iterations.

    MLlib caches a record per (row, tree) pair, hundreds of times the size of the price data. If
    that would exceed `cache_mb`, `fit_binned_forest` fits the same kind of trees without those
    records. Of the other settings, only `partitions` applies in that case.
    """

    trees_per_grove: int = 25
    histogram_mb: int = 32
    partitions: int | None = None
    checkpoint_interval: int = 8
    cache_mb: int = 256

    def fits_cache(self, row_count: int, num_trees: int) -> bool:
        return row_count * num_trees * _CACHED_BYTES <= self.cache_mb << 20


@dataclass(frozen=True)
class LogisticDirectionEstimator:
    """L2-regularised logistic regression on standardised features.

    Minimises the total log loss plus `penalty / 2` times the sum of squared coefficients.
    """

    name: str = "logistic_regression"
    penalty: float = 1.0
    max_iterations: int = 1000

    def fit(self, train_df: DataFrame) -> LinearForecaster:
        moments = compute_training_moments(train_df)
        # The moving averages and bands are nearly collinear, so the optimiser needs about 60
        # passes. Rotating onto the principal axes cuts that to about 10 and changes neither the
        # loss nor the penalty. Zero-variance axes are dropped, as they can't contribute to the fit.
        variances, axes = np.linalg.eigh(moments.scaled_covariance)
        axes = axes[:, variances >= variances.max() * _VARIANCE_TOLERANCE]
        rotated_df = scale_features(train_df, moments.mean, moments.scale).select(
            DIRECTION.label,
            array_to_vector(array(*map(_project_features, axes.T))).alias("features"),
        )
        model = LogisticRegression(
            labelCol=DIRECTION.label,
            family="binomial",
            maxIter=self.max_iterations,
            regParam=self.penalty / moments.rows,
            standardization=False,
        ).fit(rotated_df)
        weights = axes @ model.coefficients.toArray()
        return LinearForecaster(
            moments.mean.tolist(),
            moments.scale.tolist(),
            weights.tolist(),
            model.intercept,
            logistic=True,
            train_rows=int(moments.rows),
        )


@dataclass(frozen=True)
class LinearReturnEstimator:
    """Least squares regression on standardised features, with an L2 penalty of strength `alpha`."""

    name: str = "linear_regression"
    alpha: float = 0.0

    def fit(self, train_df: DataFrame) -> LinearForecaster:
        return self.solve(compute_training_moments(train_df, [*FEATURES, RETURN.label]))

    def solve(self, moments: Moments) -> LinearForecaster:
        """Solve the normal equations from the moments of the features and the label (last column).

        The moments take a single aggregation, leaving only a 12x12 linear system. If features are
        collinear, the minimum-norm solution is returned.
        """
        covariance = moments.scaled_covariance
        scale = moments.scale
        penalised_cov = covariance[:-1, :-1] + self.alpha / moments.rows * np.eye(
            len(FEATURES)
        )
        weights, *_ = np.linalg.lstsq(
            penalised_cov, covariance[:-1, -1] * scale[-1], _VARIANCE_TOLERANCE
        )
        return LinearForecaster(
            moments.mean[:-1].tolist(),
            scale[:-1].tolist(),
            weights.tolist(),
            intercept=float(moments.mean[-1]),
            train_rows=int(moments.rows),
        )


@dataclass(frozen=True)
class ForestDirectionEstimator:
    """Random forest classifier on unscaled features, with Gini impurity and balanced class weights."""

    name: str = "random_forest"
    trees: int = 200
    max_depth: int = 10
    seed: int = SEED
    tuning: ForestTuning = ForestTuning()

    def fit(self, train_df: DataFrame) -> Forecaster:
        class_counts_df = train_df.groupBy(DIRECTION.label).count()
        weights = dict(
            class_counts_df.select(
                DIRECTION.label, balanced_weight(col("count"))
            ).collect()
        )
        weight = when(col(DIRECTION.label) == 1, weights.get(1)).otherwise(
            weights.get(0)
        )
        if not self.tuning.fits_cache(train_df.count(), self.trees):
            subset_size = math.ceil(math.sqrt(len(FEATURES)))
            settings = TreeSettings(
                self.trees, self.max_depth, self.seed, features_per_node=subset_size
            )
            label = DIRECTION.label
            partitions = self.tuning.partitions
            forest = fit_binned_forest(train_df, label, weight, settings, partitions)
            return BinnedForecaster(forest)
        # Declaring both classes saves a pass per sub-forest and handles single-class training data.
        weighted_df = train_df.withColumn("weight", weight).withMetadata(
            DIRECTION.label, {"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
        estimator_factory = partial(
            RandomForestClassifier,
            labelCol=DIRECTION.label,
            weightCol="weight",
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
        )
        return _fit_forest(
            weighted_df, estimator_factory, self.trees, self.seed, self.tuning
        )


@dataclass(frozen=True)
class ForestReturnEstimator:
    """Random forest regressor on unscaled features that considers every feature at each split."""

    name: str = "random_forest_regressor"
    trees: int = 300
    max_depth: int = 10
    min_rows_per_leaf: int = 5
    seed: int = SEED
    tuning: ForestTuning = ForestTuning()

    def fit(self, train_df: DataFrame) -> Forecaster:
        if not self.tuning.fits_cache(train_df.count(), self.trees):
            settings = TreeSettings(
                self.trees,
                self.max_depth,
                self.seed,
                min_leaf_weight=self.min_rows_per_leaf,
            )
            label = RETURN.label
            partitions = self.tuning.partitions
            forest = fit_binned_forest(train_df, label, lit(1), settings, partitions)
            return BinnedForecaster(forest)
        estimator_factory = partial(
            RandomForestRegressor,
            labelCol=RETURN.label,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_rows_per_leaf,
            featureSubsetStrategy="all",
        )
        return _fit_forest(
            train_df, estimator_factory, self.trees, self.seed, self.tuning
        )


Candidate = (
    LogisticDirectionEstimator
    | LinearReturnEstimator
    | ForestDirectionEstimator
    | ForestReturnEstimator
)

RIDGE = LinearReturnEstimator("ridge_regression", alpha=1.0)


def build_candidates(
    task: Task, tuning: ForestTuning = ForestTuning()
) -> tuple[Candidate, ...]:
    """Return the candidate estimators for a task."""
    if task == DIRECTION:
        return LogisticDirectionEstimator(), ForestDirectionEstimator(tuning=tuning)
    return LinearReturnEstimator(), RIDGE, ForestReturnEstimator(tuning=tuning)


def _project_features(axis: np.ndarray) -> Column:
    return expr(
        " + ".join(
            f"{name} * double('{loading}')" for name, loading in zip(FEATURES, axis)
        )
    )


def _fit_forest(
    train_df: DataFrame,
    estimator_factory: Callable[..., Estimator],
    num_trees: int,
    seed: int,
    tuning: ForestTuning,
) -> ForestForecaster:
    """Fit sub-forests concurrently. Trees are independent, so this is equivalent to one large fit."""
    spark = train_df.sparkSession
    max_size = tuning.trees_per_grove
    tree_counts = [
        min(max_size, num_trees - start) for start in range(0, num_trees, max_size)
    ]
    partitions = tuning.partitions or math.ceil(
        spark.sparkContext.defaultParallelism / len(tree_counts)
    )
    partitioned_df = train_df.repartition(partitions, *PRICE_KEY)
    # If an executor is lost, its cached partitions are recomputed from the materialised training data.
    vectors_df = (
        with_feature_vector(partitioned_df, *PRICE_KEY)
        .drop(*PRICE_KEY, *FEATURES)
        .persist()
    )

    rng = random.Random(seed)
    create_estimator = partial(
        estimator_factory,
        cacheNodeIds=True,
        checkpointInterval=tuning.checkpoint_interval,
        maxMemoryInMB=tuning.histogram_mb,
    )
    estimators = [
        create_estimator(numTrees=count, seed=rng.getrandbits(31))
        for count in tree_counts
    ]
    fit_jobs = [
        partial(Pipeline(stages=[estimator]).fit, vectors_df)
        for estimator in estimators
    ]
    try:
        if not vectors_df.count():
            raise NoTrainingRowsError()
        return ForestForecaster(run_concurrently(spark, *fit_jobs))
    finally:
        vectors_df.unpersist()
