"""Views of each ticker's latest prices and indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, count, desc, expr, max_by

from tickwright.functions.numbers import nullify_non_finite
from tickwright.operators.indicators import with_indicators
from tickwright.operators.keyed import first_per_key, top_n_overall, top_n_per_key
from tickwright.schemas import FEATURES, PRICE_KEY, PRICE_VALUES

# Indicators shown in lookups and reports.
HEADLINE_INDICATORS = (
    "daily_return",
    "moving_avg_7",
    "moving_avg_30",
    "volatility_30",
    "rsi_14",
    "macd",
    "signal_line",
    "bollinger_upper",
    "bollinger_lower",
)
SNAPSHOT_ROWS = 30
SNAPSHOT_VALUES = ("adjusted_close", "volume", *HEADLINE_INDICATORS)


def is_complete() -> Column:
    """Return a predicate that is true when all twelve model features are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))


def get_latest_per_ticker(df: DataFrame) -> DataFrame:
    """Return each ticker's latest row, with no fallback to older rows if it is incomplete."""
    return first_per_key(df, ["ticker"], [desc("price_date")])


def get_recent_prices(prices: DataFrame, limit: int) -> DataFrame:
    """Return each ticker's latest `limit` price rows, where `row_no` 1 is the most recent."""
    recent_df = top_n_per_key(prices, ["ticker"], [desc("price_date")], limit)
    return nullify_non_finite(recent_df.select(*PRICE_KEY, "row_no", *PRICE_VALUES))


def join_prices_and_features(prices: DataFrame, features: DataFrame) -> DataFrame:
    """Inner-join stored prices and indicators on ticker and date."""
    joined_df = prices.join(features.select(*PRICE_KEY, *FEATURES), list(PRICE_KEY))
    return nullify_non_finite(joined_df.select(*PRICE_KEY, *PRICE_VALUES, *FEATURES))


def join_recent_prices_and_features(
    prices: DataFrame, features: DataFrame, num_rows: int
) -> DataFrame:
    """Full-outer-join each table's latest `num_rows` rows per ticker. `in_both` flags matches."""

    def select_recent_rows(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        recent_df = top_n_per_key(df, ["ticker"], [desc("price_date")], num_rows)
        return recent_df.select(*PRICE_KEY, *value_cols)

    # Comparing dates with `=` would add the date to the join key and lose the ticker partitioning.
    join_condition = expr(
        "p.ticker = f.ticker AND datediff(p.price_date, f.price_date) = 0"
    )
    return (
        select_recent_rows(prices, PRICE_VALUES)
        .alias("p")
        .join(select_recent_rows(features, FEATURES).alias("f"), join_condition, "full")
        .selectExpr(
            *(f"nvl(p.{name}, f.{name}) AS {name}" for name in PRICE_KEY),
            *PRICE_VALUES,
            *FEATURES,
            "p.ticker IS NOT NULL AND f.ticker IS NOT NULL AS in_both",
        )
    )


def build_snapshots(recent_df: DataFrame) -> DataFrame:
    """Aggregate each ticker's recent rows to its latest values, mean return and mean volatility."""
    return recent_df.groupBy("ticker").agg(
        F.max("price_date").alias("price_date"),
        *(max_by(name, "price_date").alias(name) for name in SNAPSHOT_VALUES),
        count("*").alias("recent_rows"),
        avg("daily_return").alias("avg_daily_return"),
        avg("volatility_30").alias("avg_volatility_30"),
    )


def get_latest_across_tickers(indicators: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` indicator rows across all tickers, numbered in `row_no`."""
    headline_df = indicators.select(*PRICE_KEY, *HEADLINE_INDICATORS)
    return top_n_overall(headline_df, _latest_date_order(), limit)


def compute_latest_indicator_rows(prices: DataFrame, limit: int) -> DataFrame:
    """Compute the `get_latest_across_tickers` output directly from prices.

    The price keys determine the output rows, so indicators are computed only for those tickers.
    """
    latest_keys = prices.select(*PRICE_KEY).orderBy(*_latest_date_order()).limit(limit)
    price_history = prices.select(*PRICE_KEY, "adjusted_close").join(
        latest_keys, "ticker", "left_semi"
    )
    return get_latest_across_tickers(with_indicators(price_history), limit)


def _latest_date_order() -> list[Column]:
    return [desc("price_date"), asc("ticker")]
