"""Data quality reports to review after loading prices or building indicators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lag,
    lead,
    row_number,
)

from tickwright.functions.numbers import nullify_non_finite
from tickwright.schemas import PRICE_KEY

_QUALITY_CHECKS = {
    "missing_close_rows": "adjusted_close IS NULL",
    "nonpositive_close_rows": "adjusted_close <= 0",
    "inverted_rows": "high_price < low_price",
    "bad_volume_rows": "volume IS NULL OR volume < 0",
}


def compute_price_quality(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Report coverage, gaps and invalid values for every registered or priced ticker.

    A day is missing if it is within the ticker's date range and only other tickers have a row.
    """
    ticker_stats = (
        nullify_non_finite(prices)
        .groupBy("ticker")
        .agg(
            count("*").alias("total_rows"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("latest_date"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _QUALITY_CHECKS.items()
            ),
        )
    )
    calendar = _get_trading_days(prices).select("price_date", "day_no")
    with_day_numbers = ticker_stats.join(
        broadcast(calendar.toDF("first_date", "first_no")), "first_date", "left"
    ).join(broadcast(calendar.toDF("latest_date", "latest_no")), "latest_date", "left")
    registered_tickers = stocks.selectExpr("ticker", "true AS is_registered")
    return with_day_numbers.join(registered_tickers, "ticker", "full").selectExpr(
        "ticker",
        "coalesce(is_registered, false) AS is_registered",
        "coalesce(total_rows, 0) AS total_rows",
        "first_date",
        "latest_date",
        "coalesce(latest_no - first_no + 1 - total_rows, 0) AS missing_days",
        *(f"coalesce({name}, 0) AS {name}" for name in _QUALITY_CHECKS),
    )


def find_price_gaps(prices: DataFrame) -> DataFrame:
    """Find each ticker's gaps, from `gap_start` (inclusive) to `resumed_on` (exclusive).

    These are the missing days counted by `compute_price_quality`, as date ranges to backfill.
    Days after a ticker's last price are not a gap, since it may have been delisted; check its
    `latest_date` instead.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("price_date")
    missing_days = col("day_no") - lag("day_no").over(ticker_window) - 1
    return (
        prices.select(*PRICE_KEY)
        .join(broadcast(_get_trading_days(prices)), "price_date")
        .select(
            "ticker",
            lag("next_day").over(ticker_window).alias("gap_start"),
            col("price_date").alias("resumed_on"),
            missing_days.alias("missing_days"),
        )
        .filter("missing_days > 0")
    )


def summarise_indicators(indicators: DataFrame) -> DataFrame:
    """Summarise the row count, date range and mean return, volatility and RSI per ticker."""
    return indicators.groupBy("ticker").agg(
        count("*").alias("total_rows"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("latest_date"),
        F.round(avg("daily_return"), 6).alias("avg_daily_return"),
        F.round(avg("volatility_30"), 6).alias("avg_volatility_30"),
        F.round(avg("rsi_14"), 2).alias("avg_rsi_14"),
    )


def _get_trading_days(prices: DataFrame) -> DataFrame:
    """Return the distinct price dates, each with its sequence number and next trading day.

    With one row per date, the result is small enough to sort in one partition and broadcast.
    """
    date_window = Window.orderBy("price_date")
    return (
        prices.select("price_date")
        .distinct()
        .withColumn("day_no", row_number().over(date_window))
        .withColumn("next_day", lead("price_date").over(date_window))
    )
