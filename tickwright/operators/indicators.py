"""Technical indicators computed from adjusted close prices.

Windows are measured in rows per ticker, not calendar days, and gaps are never filled. Prices are
keyed by ticker and date, so each window partition is bounded by the number of dates, and
parallelism scales with the number of tickers. All indicators share one shuffle and one sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tickwright.functions.numbers import safe_divide, nullify_non_finite
from tickwright.operators.macd import with_macd
from tickwright.operators.skew import repartition_by_key

# Window lengths, in rows.
MOVING_AVERAGE_ROWS = (7, 14, 30)
VOLATILITY_ROWS = (7, 30)
MOMENTUM_ROWS = (7, 14)
RSI_ROWS = 14
BOLLINGER_ROWS = 20
BOLLINGER_DEVIATIONS = 2

# Maximum number of preceding rows that a rolling indicator depends on.
LOOKBACK_ROWS = max(
    *MOVING_AVERAGE_ROWS, *VOLATILITY_ROWS, *MOMENTUM_ROWS, RSI_ROWS, BOLLINGER_ROWS
)

_TICKER_WINDOW = "PARTITION BY ticker ORDER BY price_date"


def select_close_prices(prices: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the indicator input columns plus `extra_cols`, and repartition by ticker."""
    columns = dict.fromkeys(("ticker", "price_date", "adjusted_close", *extra_cols))
    return repartition_by_key(prices.select(*columns), "ticker")


def with_daily_return(prices: DataFrame) -> DataFrame:
    """Add `daily_return`, the relative change since the ticker's previous row."""
    previous_close = expr(f"lag(adjusted_close) OVER ({_TICKER_WINDOW})")
    return (
        nullify_non_finite(prices)
        .withColumn("previous_close", previous_close)
        .withColumn("daily_return", safe_divide("adjusted_close", "previous_close") - 1)
        .drop("previous_close")
    )


def with_next_close(prices: DataFrame) -> DataFrame:
    """Add `next_date` and `next_adjusted_close` from the ticker's next row."""
    return nullify_non_finite(prices).selectExpr(
        "*",
        f"lead(price_date) OVER ({_TICKER_WINDOW}) AS next_date",
        f"lead(adjusted_close) OVER ({_TICKER_WINDOW}) AS next_adjusted_close",
    )


def with_rolling_indicators(prices: DataFrame) -> DataFrame:
    """Add all indicators except MACD and its signal line. Runs entirely in the JVM.

    Moving averages, volatility and Bollinger Bands require a complete window. Spark's aggregates
    skip nulls, so missing inputs are replaced with NaN, which propagates to every frame containing
    it and is then converted to null. This is twice as fast as counting each frame's inputs.
    """
    input_df = nullify_non_finite(prices).selectExpr(
        "*",
        f"row_number() OVER ({_TICKER_WINDOW}) AS rows_so_far",
        f"adjusted_close - lag(adjusted_close) OVER ({_TICKER_WINDOW}) AS change",
        f"try_divide(adjusted_close, lag(adjusted_close) OVER ({_TICKER_WINDOW})) AS growth",
    )
    close = "nvl(adjusted_close, double('NaN'))"
    daily_return = "nvl(growth - 1, double('NaN'))"
    indicator_exprs = {"daily_return": "growth - 1", "log_return": "ln(growth)"}
    for window_size in MOVING_AVERAGE_ROWS:
        indicator_exprs[f"moving_avg_{window_size}"] = (
            _rolling_aggregate_sql(window_size, f"sum({close})") + f" / {window_size}"
        )
    for window_size in VOLATILITY_ROWS:
        indicator_exprs[f"volatility_{window_size}"] = _rolling_aggregate_sql(
            window_size, f"stddev_samp({daily_return})"
        )
    for window_size in MOMENTUM_ROWS:
        lagged_close = f"lag(adjusted_close, {window_size}) OVER ({_TICKER_WINDOW})"
        indicator_exprs[f"momentum_{window_size}"] = f"adjusted_close - {lagged_close}"
    helper_exprs = {
        "band_middle": _rolling_aggregate_sql(BOLLINGER_ROWS, f"sum({close})")
        + f" / {BOLLINGER_ROWS}",
        "band_deviation": _rolling_aggregate_sql(
            BOLLINGER_ROWS, f"stddev_samp({close})"
        ),
        # `greatest` skips nulls, so a null change counts as zero gain and zero loss.
        "rises": _rolling_aggregate_sql(RSI_ROWS, "sum(greatest(change, 0))"),
        "falls": _rolling_aggregate_sql(RSI_ROWS, "sum(greatest(-change, 0))"),
    }
    windowed_df = input_df.selectExpr(
        "*",
        *(f"{sql} AS {name}" for name, sql in (indicator_exprs | helper_exprs).items()),
    )
    indicators = windowed_df.selectExpr(
        *prices.columns,
        *indicator_exprs,
        # RSI uses simple sums, not Wilder's smoothing: 100 with no losses, null for flat prices.
        f"100 * try_divide(rises, rises + falls) AS rsi_{RSI_ROWS}",
        f"band_middle + {BOLLINGER_DEVIATIONS} * band_deviation AS bollinger_upper",
        f"band_middle - {BOLLINGER_DEVIATIONS} * band_deviation AS bollinger_lower",
    )
    return nullify_non_finite(indicators)


def with_indicators(prices: DataFrame) -> DataFrame:
    """Add all 14 indicators to every price row. Warm-up rows are kept, with nulls.

    This step blocks predicate pushdown, so filter tickers before it and dates after it.
    """
    return with_macd(with_rolling_indicators(prices)).drop("ema_12", "ema_26")


def compute_recent_indicators(prices: DataFrame, num_rows: int = 1) -> DataFrame:
    """Compute the `with_indicators` output for each ticker's latest `num_rows` rows.

    Only the EMAs need the full history. The much more expensive rolling windows run over just
    the requested rows and their lookback.
    """
    flagged_df = prices.withColumn(
        "is_recent", _is_in_latest_rows(num_rows + LOOKBACK_ROWS)
    )
    recent_df = repartition_by_key(with_macd(flagged_df).filter("is_recent"), "ticker")
    return (
        with_rolling_indicators(
            recent_df.withColumn("is_recent", _is_in_latest_rows(num_rows))
        )
        .filter("is_recent")
        .drop("is_recent", "ema_12", "ema_26")
    )


def _is_in_latest_rows(num_rows: int) -> Column:
    return expr(f"lead(price_date, {num_rows}) OVER ({_TICKER_WINDOW}) IS NULL")


def _rolling_aggregate_sql(window_size: int, aggregate: str) -> str:
    """Build SQL for a rolling aggregate that is null until the ticker has `window_size` rows."""
    frame = f"{_TICKER_WINDOW} ROWS {window_size - 1} PRECEDING"
    return f"IF(rows_so_far >= {window_size}, {aggregate} OVER ({frame}), NULL)"
