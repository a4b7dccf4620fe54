"""DuckDB SQL for the indicator and market queries, run against views of the input tables."""

from tickwright.operators.market import HEADLINE_INDICATORS
from tickwright.queries.prices_sql import MERGED_PRICES, STORED_PRICES, VALUES
from tickwright.queries.workspace import EARLIER_RUN_TIME, RUN_TIME
from tickwright.schemas import FEATURES

FEATURE_LIST = ", ".join(FEATURES)
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)

_HEADLINE_COLUMNS = ", ".join(HEADLINE_INDICATORS)


def _ema_step_sql(column: str, span: int) -> str:
    alpha = f"(2e0 / {span + 1})"
    decay = f"pow(1 - {alpha}, gap + 1)"
    return f"coalesce(({decay} * {column} + {alpha} * x) / ({decay} + {alpha}), {column}, x)"


def _full_window_aggregate_sql(aggregate: str, expr: str, window_size: int) -> str:
    frame = f"(history ROWS {window_size - 1} PRECEDING)"
    return f"if(count({expr}) OVER {frame} = {window_size}, {aggregate}({expr}) OVER {frame}, NULL)"


def build_indicators_sql(prices_sql: str) -> str:
    """Build SQL that adds all indicators, `age` (in rows) and the next close to each price row."""
    return f"""
    WITH RECURSIVE series AS MATERIALIZED (
        SELECT *, adjusted_close AS x, row_number() OVER history AS n,
               count(*) OVER (PARTITION BY ticker) - row_number() OVER history AS age,
               adjusted_close - lag(adjusted_close) OVER history AS change,
               adjusted_close / nullif(lag(adjusted_close) OVER history, 0) AS growth
        FROM ({prices_sql}) WINDOW history AS (PARTITION BY ticker ORDER BY price_date)
    ),
    averages (ticker, n, gap, ema_12, ema_26, signal_line) AS (
        SELECT DISTINCT ticker, 0::BIGINT, 0, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM series
        UNION ALL
        SELECT ticker, n, gap, fast, slow,
               coalesce(0.8 * signal_line + 0.2 * (fast - slow), fast - slow)
        FROM (
            SELECT s.ticker, s.n, if(x IS NULL, gap + 1, 0) AS gap, signal_line,
                   {_ema_step_sql("ema_12", 12)} AS fast, {_ema_step_sql("ema_26", 26)} AS slow
            FROM averages a JOIN series s ON s.ticker = a.ticker AND s.n = a.n + 1
        )
    )
    SELECT ticker, price_date, {VALUES}, age, ema_12, ema_26,
           lead(price_date) OVER history AS next_date,
           lead(x) OVER history AS next_adjusted_close,
           growth - 1 AS daily_return,
           ln(if(growth > 0, growth, NULL)) AS log_return,
           {_full_window_aggregate_sql("avg", "x", 7)} AS moving_avg_7,
           {_full_window_aggregate_sql("avg", "x", 14)} AS moving_avg_14,
           {_full_window_aggregate_sql("avg", "x", 30)} AS moving_avg_30,
           {_full_window_aggregate_sql("stddev_samp", "growth - 1", 7)} AS volatility_7,
           {_full_window_aggregate_sql("stddev_samp", "growth - 1", 30)} AS volatility_30,
           if(n >= 14, 100 * sum(if(change > 0, change, 0)) OVER (history ROWS 13 PRECEDING)
               / nullif(sum(abs(change)) OVER (history ROWS 13 PRECEDING), 0), NULL) AS rsi_14,
           ema_12 - ema_26 AS macd, signal_line,
           {_full_window_aggregate_sql("avg", "x", 20)} + 2 * {_full_window_aggregate_sql("stddev_samp", "x", 20)} AS bollinger_upper,
           {_full_window_aggregate_sql("avg", "x", 20)} - 2 * {_full_window_aggregate_sql("stddev_samp", "x", 20)} AS bollinger_lower,
           x - lag(x, 7) OVER history AS momentum_7,
           x - lag(x, 14) OVER history AS momentum_14
    FROM series JOIN averages USING (ticker, n)
    WINDOW history AS (PARTITION BY ticker ORDER BY price_date)"""


STORED_INDICATORS = build_indicators_sql(STORED_PRICES)

TECHNICAL_INDICATORS = f"""
SELECT ticker, price_date, {FEATURE_LIST}, momentum_7, momentum_14 FROM ({STORED_INDICATORS})
"""

MERGED_FEATURES = f"SELECT ticker, price_date, {FEATURE_LIST} FROM ({build_indicators_sql(MERGED_PRICES)})"

UPSERTED_FEATURES = f"""
SELECT features.*,
       if(created_at IS NULL, TIMESTAMP '{RUN_TIME}', TIMESTAMP '{EARLIER_RUN_TIME}') AS created_at
FROM ({MERGED_FEATURES}) features LEFT JOIN ticker_prices USING (ticker, price_date)
"""

EXPONENTIAL_AVERAGES = f"""
SELECT ticker, price_date, ema_12, ema_26, macd, signal_line FROM ({STORED_INDICATORS})
"""

LATEST_MARKET = f"""
SELECT ticker, price_date, {VALUES}, {_HEADLINE_COLUMNS} FROM ({STORED_INDICATORS}) WHERE age = 0
"""

LATEST_FEATURES = f"""
SELECT ticker, price_date, {FEATURE_LIST}, {IS_COMPLETE} AS is_complete
FROM ({STORED_INDICATORS}) WHERE age = 0
"""

MARKET_SNAPSHOTS = f"""
SELECT ticker, price_date, adjusted_close, volume, {_HEADLINE_COLUMNS},
       count(*) OVER recent AS recent_rows,
       avg(daily_return) OVER recent AS avg_daily_return,
       avg(volatility_30) OVER recent AS avg_volatility_30
FROM ({STORED_INDICATORS}) WHERE age < 30
WINDOW recent AS (PARTITION BY ticker)
QUALIFY age = 0
"""

PRICE_HISTORY = f"""
SELECT ticker, price_date,
       row_number() OVER (PARTITION BY ticker ORDER BY price_date DESC)::INT AS row_no, {VALUES}
FROM ({STORED_PRICES}) QUALIFY row_no <= 100
"""

PRICES_WITH_FEATURES = f"""
SELECT ticker, price_date, {VALUES}, {FEATURE_LIST} FROM ({STORED_INDICATORS})
WHERE price_date >= DATE '2020-01-01' AND price_date < DATE '{RUN_TIME.date()}'
"""

FEATURE_SUMMARY = f"""
SELECT ticker, count(*) AS total_rows,
       min(price_date) AS first_date, max(price_date) AS latest_date,
       round(avg(daily_return), 6) + 0 AS avg_daily_return,
       round(avg(volatility_30), 6) AS avg_volatility_30,
       round(avg(rsi_14), 2) AS avg_rsi_14
FROM ({STORED_INDICATORS}) GROUP BY ticker
"""

LATEST_FEATURE_ROWS = f"""
SELECT row_number() OVER (ORDER BY price_date DESC, ticker)::INT AS row_no,
       ticker, price_date, {_HEADLINE_COLUMNS}
FROM ({STORED_INDICATORS}) QUALIFY row_no <= 20
"""
