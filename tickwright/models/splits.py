"""Train/test splits for labelled datasets.

The random and stratified splits hash each row's key with the seed. Unlike `randomSplit`, this is
deterministic across partitionings and task retries. Both leak future data into training, so their
scores aren't evidence of forecasting skill; use `with_time_split` to measure that.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from tickwright.schemas import PRICE_KEY

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2
SEED = 42

_HASH_BUCKETS = 2**14


def with_random_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `split`, assigning each row to the test set with probability `test_fraction`."""
    return df.withColumn(
        "split", _split(_hash_bucket(seed) < test_fraction * _HASH_BUCKETS)
    )


def with_stratified_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `split`, assigning `test_fraction` of each direction class to the test set.

    To avoid sorting the rows, each class's threshold comes from a fixed-size histogram of hash
    buckets, so the split is off by at most half a bucket. Building the histogram eagerly scans
    `df` once.
    """
    class_window = Window.partitionBy("target")
    bucket_midpoint = (
        F.sum("count").over(class_window.orderBy("draw")) - col("count") / 2
    )
    thresholds_df = (
        df.groupBy("target", _hash_bucket(seed).alias("draw"))
        .count()
        .withColumn(
            "is_test",
            bucket_midpoint <= test_fraction * F.sum("count").over(class_window),
        )
        .groupBy("target")
        .agg(expr("max(draw) FILTER (WHERE is_test)"))
    )
    max_test_bucket = dict(thresholds_df.collect())
    threshold = when(col("target") == 1, max_test_bucket.get(1)).otherwise(
        max_test_bucket.get(0)
    )
    return df.withColumn("split", _split(_hash_bucket(seed) <= threshold))


def with_time_split(df: DataFrame, cutoff: date) -> DataFrame:
    """Add `split`: train if the label is known before `cutoff`, test if dated on or after it.

    Rows that meet neither condition are dropped.
    """
    split = when(col("next_date") < cutoff, TRAIN).when(
        col("price_date") >= cutoff, TEST
    )
    return df.withColumn("split", split).filter("split IS NOT NULL")


def get_train_split(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == TRAIN)


def get_test_split(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == TEST)


def compute_class_weights(df: DataFrame) -> DataFrame:
    """Return each direction class's row counts and the weight that balances the training set."""
    counts_df = df.groupBy("target").agg(
        count("*").alias("dataset_rows"),
        count_if(col("split") == TRAIN).alias("train_rows"),
        count_if(col("split") == TEST).alias("test_rows"),
    )
    return counts_df.withColumn("class_weight", balanced_weight(col("train_rows")))


def balanced_weight(class_size: Column) -> Column:
    """Return total rows / (non-empty classes * `class_size`). Expects one row per class."""
    global_window = Window.partitionBy()
    return try_divide(
        F.sum(class_size).over(global_window),
        count_if(class_size > 0).over(global_window) * class_size,
    )


def _hash_bucket(seed: int) -> Column:
    return pmod(xxhash64(lit(seed), *PRICE_KEY), lit(_HASH_BUCKETS))


def _split(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN)
