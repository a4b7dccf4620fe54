"""Queries that build, profile and split the labelled training datasets."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.models.datasets import (
    compute_class_distribution,
    describe_returns,
    build_direction_dataset,
    build_features,
    build_return_dataset,
    compute_approx_profile,
)
from tickwright.models.moments import scale_features, compute_training_moments
from tickwright.models.splits import (
    compute_class_weights,
    get_train_split,
    with_random_split,
    with_stratified_split,
)
from tickwright.models.tasks import DIRECTION, RETURN
from tickwright.plans.training import split_dataset
from tickwright.schemas import FEATURES, PRICE_KEY, TICKER_PRICES
from tickwright.sources.scratch import materialise
from tickwright.sources.tables import read_table


def direction_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with all twelve features, labelled with whether the next close is higher."""
    return build_direction_dataset(_load_features(spark, data_dir)).drop("next_date")


def return_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with all twelve features, labelled with the next day's return."""
    return build_return_dataset(_load_features(spark, data_dir)).drop("next_date")


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the up/down direction labels."""
    return compute_class_distribution(_load_direction_labels(spark, data_dir))


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of the return labels."""
    return describe_returns(materialise(_load_return_labels(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the direction dataset 80/20, stratified by class."""
    return with_stratified_split(materialise(_load_direction_labels(spark, data_dir)))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the return dataset 80/20."""
    return with_random_split(_load_return_labels(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test row counts and balanced class weight for each direction."""
    return compute_class_weights(stratified_split(spark, data_dir))


def standardise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the return dataset's features using statistics from the training split only."""
    dataset = split_dataset(_load_features(spark, data_dir), RETURN)
    moments = compute_training_moments(get_train_split(dataset))
    scaled = scale_features(dataset, moments.mean, moments.scale)
    return scaled.select(*PRICE_KEY, "split", *FEATURES, RETURN.label)


def approx_training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate quantiles of each feature and the return label."""
    return compute_approx_profile(
        return_training_set(spark, data_dir), [*FEATURES, RETURN.label]
    )


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features(read_table(spark, data_dir, TICKER_PRICES))


def _load_direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_direction_dataset(_load_features(spark, data_dir)).select(
        *PRICE_KEY, DIRECTION.label
    )


def _load_return_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_return_dataset(_load_features(spark, data_dir)).select(
        *PRICE_KEY, RETURN.label
    )
