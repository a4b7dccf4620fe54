"""Queries for technical indicators and each ticker's latest market data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators.indicators import (
    select_close_prices,
    compute_recent_indicators,
    with_rolling_indicators,
)
from tickwright.operators.keyed import Tickers, filter_by_tickers
from tickwright.operators.macd import MACD_COLUMNS, with_macd
from tickwright.operators.market import is_complete, compute_latest_indicator_rows
from tickwright.operators.price_checks import summarise_indicators
from tickwright.operators.price_feed import (
    HISTORY_START,
    accepted_rows,
    summarise_corrections,
    deduplicate_prices,
)
from tickwright.plans import lookups
from tickwright.plans.indicators import (
    build_indicators,
    compute_indicators,
    read_market,
    update_indicators,
)
from tickwright.plans.publishing import publish_lookups
from tickwright.queries.workspace import EARLIER_RUN_TIME, RUN_TIME, create_seeded_store
from tickwright.schemas import (
    FEATURES,
    PRICE_FEED,
    PRICE_KEY,
    TECHNICAL_FEATURES,
    TICKER_PRICES,
)
from tickwright.session import run_concurrently
from tickwright.sources.scratch import materialise
from tickwright.sources.tables import read_table


def build_technical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, export and store the indicators for every ticker and date, and return all 14."""
    store = create_seeded_store(spark, data_dir)
    indicators = compute_indicators(store)
    build_indicators(store, RUN_TIME, indicators)
    return indicators


def upsert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicators, upsert the price feed, then update only the stale indicator rows."""
    store = create_seeded_store(spark, data_dir)
    deduplicated_prices, _ = run_concurrently(
        spark,
        lambda: materialise(
            deduplicate_prices(accepted_rows(read_table(spark, data_dir, PRICE_FEED)))
        ),
        lambda: update_indicators(store, None, EARLIER_RUN_TIME),
    )
    corrections = summarise_corrections(deduplicated_prices, store.read(TICKER_PRICES))
    changes, _ = run_concurrently(
        spark,
        lambda: materialise(corrections.select("ticker", "recompute_from")),
        lambda: store.upsert(TICKER_PRICES, deduplicated_prices, RUN_TIME),
    )
    update_indicators(store, changes, RUN_TIME)
    return store.read(TECHNICAL_FEATURES)


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD and its exponential moving averages over each ticker's full history."""
    return with_macd(select_close_prices(_prices(spark, data_dir))).select(
        *PRICE_KEY, *MACD_COLUMNS
    )


def latest_market(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return each ticker's latest prices with nine indicators."""
    return lookups.latest_market(create_seeded_store(spark, data_dir), tickers)


def latest_features(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return each ticker's latest twelve model features and whether all are present for scoring."""
    latest_indicators = compute_recent_indicators(
        select_close_prices(_prices(spark, data_dir, tickers))
    )
    return latest_indicators.select(
        *PRICE_KEY, *FEATURES, is_complete().alias("is_complete")
    )


def market_snapshot(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return each ticker's latest row with its mean return and volatility over the last 30 rows."""
    return lookups.market_snapshot(create_seeded_store(spark, data_dir), tickers)


def price_history(
    spark: SparkSession, data_dir: str, tickers: Tickers = None, limit: int = 100
) -> DataFrame:
    """Return the latest `limit` price rows for each ticker."""
    return lookups.price_history(create_seeded_store(spark, data_dir), tickers, limit)


def publish_ticker_lookups(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Export each stock's lookup results as a JSON line, sorted by ticker, and read them back."""
    return publish_lookups(create_seeded_store(spark, data_dir), limit)


def price_features(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    start: date = HISTORY_START,
    end: date = RUN_TIME.date(),
) -> DataFrame:
    """Store the indicators and return them joined to the prices from `start` up to `end`."""
    store = create_seeded_store(spark, data_dir)
    update_indicators(store, None, RUN_TIME)
    return read_market(store, tickers, start, end)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ticker's indicators to validate a build.

    Includes the row count, date range, and average return, volatility and RSI.
    """
    return summarise_indicators(
        with_rolling_indicators(select_close_prices(_prices(spark, data_dir)))
    )


def newest_feature_rows(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the latest `limit` indicator rows across all tickers to spot-check a build."""
    return compute_latest_indicator_rows(_prices(spark, data_dir), limit)


def _prices(spark: SparkSession, data_dir: str, tickers: Tickers = None) -> DataFrame:
    return filter_by_tickers(read_table(spark, data_dir, TICKER_PRICES), tickers)
