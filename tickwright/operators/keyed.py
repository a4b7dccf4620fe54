"""Key-based filtering, deduplication, upserts and change detection."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode_outer, expr, lit, struct

from tickwright.operators.skew import repartition_by_key

Order = Sequence[Column | str]
Tickers = Collection[str] | str | None


def normalise_tickers(tickers: Collection[str] | str) -> list[str]:
    return [
        ticker.upper()
        for ticker in ([tickers] if isinstance(tickers, str) else tickers)
    ]


def filter_by_tickers(df: DataFrame, tickers: Tickers) -> DataFrame:
    """Filter to the given tickers after upper-casing them. None disables the filter."""
    return (
        df
        if tickers is None
        else df.filter(col("ticker").isin(normalise_tickers(tickers)))
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    """Semi-join `df` to `keys_df` on all columns of `keys_df`. None disables the filter."""
    return df if keys_df is None else df.join(keys_df, keys_df.columns, "left_semi")


def filter_by_date_range(
    df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter to `start <= price_date < end`. None leaves that side unbounded."""
    if start:
        df = df.filter(col("price_date") >= start)
    if end:
        df = df.filter(col("price_date") < end)
    return df


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `row_no`.

    Spark applies the limit in every map task before the shuffle (a partial WindowGroupLimit),
    so even a hot key shuffles at most `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("row_no", row_number).filter(col("row_no") <= limit)


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate to the first row per key, with the same map-side limit as `top_n_per_key`."""
    return top_n_per_key(df, key_cols, order_by, 1).drop("row_no")


def top_n_overall(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first `limit` rows overall. Only those rows move to one task for numbering."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("row_no"), "*")


def upsert_rows(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert `source_df` into `target_df`. Both must have the same columns and unique keys.

    A source row overwrites every column of its match except `created_at`, even with nulls.

    The merge uses a sorted window partitioned by the first key column. This keeps related rows
    together, such as a ticker's history, whereas a join would scatter them across all files.
    """
    key_struct = f"struct({', '.join(key_cols)})"
    over_clause = f"OVER (PARTITION BY {key_cols[0]} ORDER BY {', '.join([*key_cols[1:], 'is_incoming'])})"
    merge_exprs = {
        "is_replaced": expr(f"lead({key_struct}) {over_clause} <=> {key_struct}")
    }
    if "created_at" in target_df.columns:
        is_update = f"lag({key_struct}) {over_clause} <=> {key_struct}"
        merge_exprs["created_at"] = expr(
            f"IF({is_update}, lag(created_at) {over_clause}, created_at)"
        )
    return (
        target_df.withColumn("is_incoming", lit(False))
        .unionByName(source_df.withColumn("is_incoming", lit(True)))
        .withColumns(merge_exprs)
        .filter("NOT is_replaced")
        .select(*target_df.columns)
    )


def find_changed_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    tolerance: float = 0.0,
) -> DataFrame:
    """Return new or changed source rows, with the target's values in `stored` (null if new).

    Numbers are treated as equal if they differ by at most `tolerance * max(abs(source_value), 1)`.

    As in `upsert_rows`, both inputs are partitioned by the first key column. An input already
    partitioned on it by `repartition_by_key` isn't reshuffled, and the result keeps that
    partitioning.
    """
    equality_checks = [f"{name} <=> stored.{name}" for name in value_cols]
    if tolerance:
        tolerance_sql = "abs({0} - stored.{0}) <= {1} * greatest(abs({0}), 1)"
        equality_checks = [
            f"({check} OR {tolerance_sql.format(name, tolerance)})"
            for check, name in zip(equality_checks, value_cols)
        ]
    existing_df = repartition_by_key(target_df, key_cols[0]).select(
        *key_cols, struct(*value_cols).alias("known")
    )
    combined_df = repartition_by_key(source_df, key_cols[0]).unionByName(
        existing_df.dropna(subset=key_cols), allowMissingColumns=True
    )
    return (
        combined_df.withColumn(
            "matches", collect_list("known").over(Window.partitionBy(*key_cols))
        )
        .filter("known IS NULL")
        .select(*source_df.columns, explode_outer("matches").alias("stored"))
        .filter(f"stored IS NULL OR ({' AND '.join(equality_checks)}) IS NOT TRUE")
    )
