"""Build and update the stored indicators, and read them joined with prices."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when

from tickwright.functions.dates import timestamp_literal
from tickwright.models.datasets import build_features
from tickwright.operators.indicators import (
    select_close_prices,
    compute_recent_indicators,
    with_indicators,
)
from tickwright.operators.keyed import (
    Tickers,
    filter_by_date_range,
    find_changed_rows,
    filter_by_tickers,
    filter_by_keys,
    top_n_per_key,
)
from tickwright.operators.market import (
    join_recent_prices_and_features,
    get_latest_per_ticker,
    join_prices_and_features,
)
from tickwright.schemas import (
    FEATURES,
    INDICATORS,
    PRICE_KEY,
    PRICE_VALUES,
    TECHNICAL_FEATURES,
    TICKER_PRICES,
)
from tickwright.session import run_concurrently
from tickwright.sources.exports import write_csv
from tickwright.sources.scratch import broadcast_if_small, in_memory, materialise
from tickwright.sources.store import Store

# The last digits of the exponential moving averages depend on the batch boundaries.
_ROUNDING_TOLERANCE = 1e-13


def compute_indicators(store: Store) -> DataFrame:
    """Compute all 14 indicators for every stored price row."""
    return with_indicators(select_close_prices(store.read(TICKER_PRICES))).select(
        *PRICE_KEY, *INDICATORS
    )


def build_indicators(
    store: Store, run_time: datetime, indicators: DataFrame | None = None
) -> None:
    """Export all 14 indicators as gzipped CSV, and upsert changed rows, excluding momentum.

    The indicators are cached for both the export and the comparison, which avoids a scratch
    copy of the full history. Pass `indicators` to reuse an existing result.
    """
    with in_memory(
        compute_indicators(store) if indicators is None else indicators
    ) as cached:
        run_concurrently(
            store.spark,
            lambda: _upsert_changed_indicators(store, cached, run_time),
            lambda: write_csv(
                cached, store.export_path(TECHNICAL_FEATURES.name), gzipped=True
            ),
        )


def update_indicators(
    store: Store, changes: DataFrame | None, run_time: datetime
) -> None:
    """Update the stored indicators to match the prices, without exporting them.

    `changes` holds one `recompute_from` date per `ticker` whose prices changed; None recomputes
    everything. Changed tickers are recomputed over their full history, since exponential moving
    averages depend on all earlier prices, but only rows from that date onwards are replaced.
    Only keys, closes and timestamps are shuffled: indicators are written by the task that
    computed or read them.
    """
    if changes is None:
        _upsert_changed_indicators(store, compute_indicators(store), run_time)
        return
    key = list(PRICE_KEY)
    is_stale = expr("price_date >= recompute_from")
    changes = broadcast_if_small(changes.select("ticker", "recompute_from").dropna())
    prices = store.read(TICKER_PRICES, only=changes.select("ticker")).join(
        changes, "ticker"
    )

    def replace_stale_rows(stored: DataFrame) -> DataFrame:
        with_cutoff = stored.join(changes, "ticker", "left")
        aligned = stack.enter_context(
            in_memory(
                _align_with_stored_timestamps(prices, with_cutoff.filter(is_stale))
            )
        )
        unchanged_rows = with_cutoff.filter(~is_stale.eqNullSafe(True)).select(
            *stored.columns
        )
        orphaned_keys = broadcast_if_small(aligned.filter("NOT is_priced").select(*key))
        if not orphaned_keys.isEmpty():
            unchanged_rows = unchanged_rows.unionByName(
                filter_by_keys(stored, orphaned_keys)
            )
        recomputed = with_indicators(aligned.filter("is_priced")).filter(is_stale)
        stored_created_at = when(col("is_stored"), col("created_at"))
        updated_rows = recomputed.withColumn(
            "created_at", stored_created_at.otherwise(timestamp_literal(run_time))
        )
        return unchanged_rows.union(updated_rows.select(*stored.columns))

    with ExitStack() as stack:
        store.rewrite(TECHNICAL_FEATURES, prices.filter(is_stale), replace_stale_rows)


def read_market(
    store: Store,
    tickers: Tickers = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Join stored prices with stored indicators. Filters are pushed down to both Parquet scans."""
    joined = join_prices_and_features(
        store.read(TICKER_PRICES), store.read(TECHNICAL_FEATURES)
    )
    return filter_by_date_range(filter_by_tickers(joined, tickers), start, end)


def read_recent_market(
    store: Store,
    num_rows: int,
    tickers: Tickers = None,
    value_columns: Sequence[str] = (*PRICE_VALUES, *FEATURES),
) -> DataFrame:
    """Read `value_columns` for each ticker's latest `num_rows` dates with prices and indicators.

    Both tables are limited to their latest rows before any shuffle. Full histories are joined
    only for tickers whose latest dates differ between the tables, such as when indicators lag.
    If the indicators were never built, they are computed on the fly.
    """
    columns = (*PRICE_KEY, *value_columns)
    prices = store.read_tickers(TICKER_PRICES, tickers)
    if store.is_empty(TECHNICAL_FEATURES):
        return compute_recent_indicators(
            select_close_prices(prices, *PRICE_VALUES), num_rows
        ).select(*columns)

    features = store.read_tickers(TECHNICAL_FEATURES, tickers)
    recent_rows = materialise(
        join_recent_prices_and_features(prices, features, num_rows).select(
            *columns, "in_both"
        )
    )
    unmatched = recent_rows.filter("NOT in_both").select("ticker")
    if unmatched.isEmpty():
        return recent_rows.select(*columns)
    lagging_tickers = broadcast_if_small(unmatched.distinct())
    histories = (
        store.read(table, only=lagging_tickers)
        for table in (TICKER_PRICES, TECHNICAL_FEATURES)
    )
    joined = join_prices_and_features(*histories)
    fallback_rows = top_n_per_key(
        joined, ["ticker"], [desc("price_date")], num_rows
    ).select(*columns)
    return (
        recent_rows.join(lagging_tickers, "ticker", "left_anti")
        .select(*columns)
        .union(fallback_rows)
    )


def read_latest_features(store: Store, tickers: Tickers = None) -> DataFrame:
    """Read each ticker's latest model features, computing them if the feature table is empty."""
    if store.is_empty(TECHNICAL_FEATURES):
        latest_features = compute_recent_indicators(
            select_close_prices(store.read_tickers(TICKER_PRICES, tickers))
        )
    else:
        latest_features = get_latest_per_ticker(
            store.read_tickers(TECHNICAL_FEATURES, tickers)
        )
    return latest_features.select(*PRICE_KEY, *FEATURES)


def read_feature_rows(store: Store) -> DataFrame:
    """Apply `build_features` to the stored prices.

    Computing the features reuses the three-column shuffle that the labels already need. Joining
    the stored indicators to the labels would shuffle ten times as much data.
    """
    return build_features(store.read(TICKER_PRICES))


def _align_with_stored_timestamps(prices: DataFrame, stored: DataFrame) -> DataFrame:
    """Combine closes and stored `created_at` timestamps into one row per ticker and date.

    `is_priced` and `is_stored` flag whether a price row and a stored indicator row exist.
    """
    closes = prices.selectExpr(
        *PRICE_KEY, "adjusted_close", "recompute_from", "true AS priced"
    )
    timestamps = stored.selectExpr(*PRICE_KEY, "created_at", "false AS priced")
    combined = closes.unionByName(timestamps, allowMissingColumns=True)
    return (
        select_close_prices(combined, *combined.columns)
        .groupBy(*PRICE_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("adjusted_close", "recompute_from")),
            F.max("created_at").alias("created_at"),
            expr("any(priced) AS is_priced"),
            expr("any(NOT priced) AS is_stored"),
        )
    )


def _upsert_changed_indicators(
    store: Store, indicators: DataFrame, run_time: datetime
) -> None:
    updates = indicators.select(*PRICE_KEY, *FEATURES)
    if not store.is_empty(TECHNICAL_FEATURES):
        stored = store.read(TECHNICAL_FEATURES)
        changed_rows = find_changed_rows(
            updates, stored, PRICE_KEY, FEATURES, _ROUNDING_TOLERANCE
        )
        updates = materialise(changed_rows.drop("stored"))
    store.upsert(TECHNICAL_FEATURES, updates, run_time)
