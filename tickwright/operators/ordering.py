"""Distributed ranking, lead and exact quantiles for groups of any size.

A standard window sends an entire group to one task. These operators range-partition the rows
into evenly sized partitions (identified by `slice`), run the windows within each partition, and
use one summary row per partition to carry state across partition boundaries.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tickwright.operators.keyed import Order, first_per_key
from tickwright.sources.scratch import materialise


def with_rank(df: DataFrame, key_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Add a 1-based `row_no` and the `total_rows` count for each non-null key."""
    partitioned_df = _range_partition(df, key_cols, order_by)
    return _assign_row_numbers(
        partitioned_df,
        _compute_partition_offsets(partitioned_df, key_cols),
        key_cols,
        order_by,
    ).select(*df.columns, "row_no", "total_rows")


def with_next_row(
    df: DataFrame, key_cols: Sequence[str], order_by: Order, value_cols: Sequence[str]
) -> DataFrame:
    """Add `next_row`: the `value_cols` of the next row with the same non-null key, or null."""
    partitioned_df = _range_partition(df, key_cols, order_by)
    value_struct = struct(*value_cols)
    boundary_window = Window.partitionBy(*key_cols).orderBy("slice")
    boundary_df = first_per_key(partitioned_df, [*key_cols, "slice"], order_by).select(
        *key_cols,
        "slice",
        lead(value_struct).over(boundary_window).alias("next_slice_row")
    )
    local_lead = lead(value_struct).over(
        Window.partitionBy(*key_cols, "slice").orderBy(*order_by)
    )
    return partitioned_df.join(boundary_df, [*key_cols, "slice"]).select(
        *df.columns, coalesce(local_lead, "next_slice_row").alias("next_row")
    )


def compute_exact_quantiles(
    df: DataFrame,
    value_col: str,
    tiebreak_cols: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row of named quantiles for a non-null column, interpolated at rank p(n - 1).

    Spark's `percentile` holds every distinct value in one task. This sorts only the partitions
    that contain a target rank, and `tiebreak_cols` lets equal values span multiple partitions.
    """
    values_df = df.select(value_col, xxhash64(*tiebreak_cols).alias("tie"))
    partitioned_df = _range_partition(values_df, [], [value_col, "tie"])
    target_ranks = {
        name: p * (col("total_rows") - 1) + 1 for name, p in probabilities.items()
    }
    lower_bound = col("rows_before")
    upper_bound = col("rows_before") + col("slice_rows") + 1
    has_target_rank = reduce(
        or_, [rank.between(lower_bound, upper_bound) for rank in target_ranks.values()]
    )
    ranked_df = _assign_row_numbers(
        partitioned_df,
        _compute_partition_offsets(partitioned_df, []).filter(has_target_rank),
        [],
        [value_col],
    )

    def interpolate(rank):
        weight = 1 - F.abs(col("row_no") - rank)
        return F.sum(when(weight > 0, weight * col(value_col)))

    return ranked_df.agg(
        *(interpolate(rank).alias(name) for name, rank in target_ranks.items())
    )


def _range_partition(
    df: DataFrame, key_cols: Sequence[str], order_by: Order
) -> DataFrame:
    # Range bounds are resampled on each evaluation, so materialise to keep partition IDs stable.
    partitioned_df = df.repartitionByRange(*key_cols, *order_by)
    return materialise(partitioned_df.withColumn("slice", spark_partition_id()))


def _compute_partition_offsets(
    partitioned_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    key_window = Window.partitionBy(*key_cols)
    cumulative_rows = F.sum("slice_rows").over(key_window.orderBy("slice"))
    return (
        partitioned_df.groupBy(*key_cols, "slice")
        .agg(count("*").alias("slice_rows"))
        .withColumn("rows_before", cumulative_rows - col("slice_rows"))
        .withColumn("total_rows", F.sum("slice_rows").over(key_window))
    )


def _assign_row_numbers(
    partitioned_df: DataFrame,
    offsets_df: DataFrame,
    key_cols: Sequence[str],
    order_by: Order,
) -> DataFrame:
    local_row_number = row_number().over(
        Window.partitionBy(*key_cols, "slice").orderBy(*order_by)
    )
    return partitioned_df.join(offsets_df, [*key_cols, "slice"]).withColumn(
        "row_no", col("rows_before") + local_row_number
    )
