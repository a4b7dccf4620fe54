"""Means and covariances of numeric columns: the sufficient statistics for linear regression."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr, lit, posexplode

from tickwright.schemas import FEATURES


class NoTrainingRowsError(ValueError):
    def __init__(self) -> None:
        super().__init__(
            "No training rows: a ticker needs over 30 unbroken prices to give any"
        )


@dataclass(frozen=True)
class Moments:
    rows: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """Return the moments of the two datasets combined."""
        total_rows = self.rows + other.rows
        w_self = self.rows / total_rows
        w_other = other.rows / total_rows
        delta = other.mean - self.mean
        return Moments(
            total_rows,
            self.mean + w_other * delta,
            w_self * self.covariance
            + w_other * other.covariance
            + w_self * w_other * np.outer(delta, delta),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def scale(self) -> np.ndarray:
        """The population standard deviation of each column, or 1 for constant columns."""
        return np.where(self.low < self.high, np.sqrt(np.diag(self.covariance)), 1.0)

    @property
    def scaled_covariance(self) -> np.ndarray:
        return self.covariance / np.outer(self.scale, self.scale)


def compute_grouped_moments(
    df: DataFrame, group_key: Column, columns: Sequence[str]
) -> dict[Any, Moments]:
    """Compute the moments of non-null columns for a bounded number of groups in a single pass.

    Each row of the covariance matrix is aggregated as a separate group. Aggregating the whole
    matrix at once would generate a method too large for the JVM to JIT-compile, and run 10x slower.
    """
    covariance_sql = ", ".join(f"covar_pop(value, {name})" for name in columns)
    stats_df = (
        df.select(group_key.alias("group"), posexplode(array(*columns)), *columns)
        .withColumnRenamed("col", "value")
        .groupBy("group", "pos")
        .agg(
            count("*").alias("rows"),
            avg("value").alias("mean"),
            expr(f"array({covariance_sql}) AS covariance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    rows_by_group = defaultdict(list)
    for row in sorted(stats_df.collect(), key=lambda row: row.pos):
        rows_by_group[row.group].append(row)
    fields = ("mean", "covariance", "low", "high")
    return {
        key: Moments(
            group_rows[0].rows,
            *(np.array([row[name] for row in group_rows]) for name in fields),
        )
        for key, group_rows in rows_by_group.items()
    }


def compute_training_moments(
    train_df: DataFrame, columns: Sequence[str] = FEATURES
) -> Moments:
    moments = compute_grouped_moments(train_df, lit("all"), columns)
    if not moments:
        raise NoTrainingRowsError()
    return moments["all"]


def scale_features(
    df: DataFrame, mean: Sequence[float], scale: Sequence[float]
) -> DataFrame:
    """Standardise the feature columns, which must not contain nulls.

    The `nvl` default is never used. It marks the columns as non-nullable, so that Spark generates
    no null checks downstream.
    """
    return df.withColumns(
        {
            name: expr(
                f"nvl(({name} - double('{feature_mean}')) / double('{feature_std}'), 0)"
            )
            for name, feature_mean, feature_std in zip(FEATURES, mean, scale)
        }
    )
