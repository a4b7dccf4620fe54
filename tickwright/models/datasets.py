"""Build and profile labelled training datasets pooled across all tickers.

Labels are computed on the full price history before incomplete rows are dropped,
so a label always refers to the immediately following price row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    inline,
    spark_partition_id,
    stddev_samp,
    struct,
)

from tickwright.functions.numbers import safe_divide
from tickwright.operators.indicators import (
    select_close_prices,
    with_indicators,
    with_next_close,
)
from tickwright.operators.ordering import compute_exact_quantiles
from tickwright.schemas import FEATURES, PRICE_KEY

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_PROFILE_QUANTILES = {"p01": 0.01, **_QUARTILES, "p99": 0.99}
# Keeps the rank error within 0.02% at 99% confidence, using about 400 kB per sketch.
_SKETCH_SIZE = 16_384
_MERGE_GROUPS = 256


def build_features(prices_df: DataFrame) -> DataFrame:
    """Compute the twelve features for each price row, plus the ticker's next date and close."""
    df = with_indicators(with_next_close(select_close_prices(prices_df)))
    return df.select(
        *PRICE_KEY, "adjusted_close", *FEATURES, "next_date", "next_adjusted_close"
    )


def build_direction_dataset(
    features_df: DataFrame, drop_unlabelled: bool = False
) -> DataFrame:
    """Return complete rows, with `target` set to 1 if the next close is strictly higher, else 0.

    Rows without a next close are also labelled 0, or dropped if `drop_unlabelled` is set.
    """
    target = expr("IF(next_adjusted_close > adjusted_close, 1, 0)")
    required_columns = ["next_adjusted_close"] if drop_unlabelled else []
    return _drop_incomplete_rows(
        features_df.withColumn("target", target), required_columns
    )


def build_return_dataset(features_df: DataFrame) -> DataFrame:
    """Return complete rows with a non-null `next_day_return` label. Outliers are kept."""
    next_return = safe_divide(
        expr("next_adjusted_close - adjusted_close"), col("adjusted_close")
    )
    return _drop_incomplete_rows(
        features_df.withColumn("next_day_return", next_return), ["next_day_return"]
    )


def compute_class_distribution(df: DataFrame) -> DataFrame:
    """Return the row count and proportion of each direction class (at most two)."""
    counts_df = df.groupBy("target").agg(count("*").alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts_df.withColumn("share", col("row_count") / total)


def describe_returns(df: DataFrame) -> DataFrame:
    """Return the label's count, mean, stddev, min, max and exact quartiles. Scans `df` three times."""
    quartiles_df = compute_exact_quantiles(df, "next_day_return", PRICE_KEY, _QUARTILES)
    return (
        df.agg(
            count("*").alias("row_count"),
            avg("next_day_return").alias("mean_return"),
            stddev_samp("next_day_return").alias("std_return"),
            F.min("next_day_return").alias("min_return"),
            F.max("next_day_return").alias("max_return"),
        )
        .withColumn("middle", quartiles_df.select(struct(*_QUARTILES)).scalar())
        .select(
            "row_count",
            "mean_return",
            "std_return",
            "min_return",
            "middle.*",
            "max_return",
        )
    )


def compute_approx_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its exact count, min and max, and approximate quantiles.

    KLL sketches are built in a single pass and merged in two stages, so that no task has to
    receive all of them.
    """
    sketch_exprs = [
        expr(
            f"struct(count({name}) AS rows, min({name}) AS low, max({name}) AS high, "
            f"kll_sketch_agg_double({name}, {_SKETCH_SIZE}) AS sketch) AS {name}"
        )
        for name in columns
    ]
    merge_sql = ", ".join(
        f"""struct('{name}' AS column_name, nvl(sum({name}.rows), 0) AS row_count,
            min({name}.low) AS min_value, max({name}.high) AS max_value,
            kll_merge_agg_double({name}.sketch, {_SKETCH_SIZE}) AS sketch)"""
        for name in columns
    )
    quantile_exprs = [
        f"IF(row_count > 0, kll_sketch_get_quantile_double(sketch, {probability}), NULL) AS {name}"
        for name, probability in _PROFILE_QUANTILES.items()
    ]
    return (
        df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(*sketch_exprs)
        .agg(expr(f"array({merge_sql}) AS profiles"))
        .select(inline("profiles"))
        .selectExpr(
            "column_name", "row_count", "min_value", *quantile_exprs, "max_value"
        )
    )


def _drop_incomplete_rows(
    df: DataFrame, extra_required_columns: Sequence[str]
) -> DataFrame:
    return df.dropna(subset=[*FEATURES, *extra_required_columns])
