"""DuckDB SQL for the portfolio queries, run against views of the input tables."""

from tickwright.queries.prices_sql import STORED_PRICES, nullify_non_finite
from tickwright.schemas import RISK_MEASURES

WEIGHTS = """
SELECT portfolio_name, ticker, count(*) OVER whole AS holding_count,
       if(bool_and(usable) OVER whole AND round(sum(amount) OVER whole, 12) > 0,
          amount / sum(amount) OVER whole, 1 / count(*) OVER whole) AS weight
FROM (
    SELECT portfolio_name, upper(ticker) AS ticker, sum(weight) AS amount,
           bool_and(coalesce(isfinite(weight), false)) AS usable
    FROM holdings WHERE portfolio_name IS NOT NULL AND ticker IS NOT NULL GROUP BY 1, 2
)
WINDOW whole AS (PARTITION BY portfolio_name)
"""

MEASURES = """count(portfolio_return) AS observations,
    252 * avg(portfolio_return) AS annualized_return,
    sqrt(252) * stddev_samp(portfolio_return) AS annualized_volatility,
    annualized_return / nullif(annualized_volatility, 0) AS sharpe_ratio,
    min(drawdown) AS max_drawdown,
    quantile_cont(portfolio_return, 0.05) AS value_at_risk_95,
    quantile_cont(portfolio_return, 0.01) AS value_at_risk_99"""


def _build_ticker_returns_sql(prices_sql: str) -> str:
    return f"""
    SELECT ticker, price_date, adjusted_close
           / nullif(lag(adjusted_close) OVER (PARTITION BY ticker ORDER BY price_date), 0) - 1 AS r
    FROM ({prices_sql}) QUALIFY r IS NOT NULL"""


def _build_portfolio_returns_sql(prices_sql: str) -> str:
    return f"""
    SELECT portfolio_name, price_date, sum(weight * r) AS portfolio_return
    FROM ({WEIGHTS}) JOIN ({_build_ticker_returns_sql(prices_sql)}) USING (ticker)
    GROUP BY portfolio_name, price_date HAVING count(*) = max(holding_count)"""


def build_wealth_curves_sql(prices_sql: str) -> str:
    """Build SQL for each portfolio's daily return, wealth, peak and drawdown from `prices_sql`."""
    return f"""
    SELECT *, greatest(1, max(wealth) OVER (PARTITION BY portfolio_name ORDER BY price_date))
              AS peak, wealth / peak - 1 AS drawdown
    FROM (
        SELECT *, product(greatest(1 + portfolio_return, 0))
                  OVER (PARTITION BY portfolio_name ORDER BY price_date) AS wealth
        FROM ({_build_portfolio_returns_sql(prices_sql)})
    )"""


DAILY_RETURNS = _build_portfolio_returns_sql(STORED_PRICES)
WEALTH_CURVES = build_wealth_curves_sql(STORED_PRICES)

DRAWDOWN_EPISODES = f"""
SELECT portfolio_name, min(price_date) AS started_on,
       first(price_date ORDER BY round(drawdown, 12), price_date) AS trough_date, recovered_on,
       min(drawdown) AS depth, count(*) AS days_below_peak
FROM (
    SELECT *, min(if(round(drawdown, 12) = 0, price_date, NULL))
              OVER (PARTITION BY portfolio_name ORDER BY price_date DESC) AS recovered_on
    FROM ({WEALTH_CURVES})
)
WHERE round(drawdown, 12) < 0 GROUP BY portfolio_name, recovered_on
"""

MONTH_END_RISK = f"""
WITH curves AS ({WEALTH_CURVES})
SELECT portfolio_name, calculation_date, {MEASURES}
FROM (
    SELECT portfolio_name, max(price_date) AS calculation_date
    FROM curves GROUP BY portfolio_name, last_day(price_date)
)
JOIN curves USING (portfolio_name) WHERE price_date <= calculation_date
GROUP BY portfolio_name, calculation_date
"""

VALUE_AT_RISK_BREACHES = f"""
SELECT portfolio_name, count(*) AS tested_days,
       count(*) FILTER (portfolio_return < value_at_risk_95) AS breaches_95,
       count(*) FILTER (portfolio_return < value_at_risk_99) AS breaches_99,
       breaches_95 / tested_days AS breach_rate_95, breaches_99 / tested_days AS breach_rate_99
FROM (
    SELECT * FROM ({DAILY_RETURNS}) JOIN ({MONTH_END_RISK}) USING (portfolio_name)
    WHERE price_date > calculation_date
    QUALIFY calculation_date = max(calculation_date) OVER (PARTITION BY portfolio_name, price_date)
)
WHERE observations >= 60 GROUP BY portfolio_name
"""

HOLDING_CORRELATIONS = f"""
WITH held AS ({WEIGHTS}), returns AS ({_build_ticker_returns_sql(STORED_PRICES)}),
pairs AS (
    SELECT portfolio_name, a.ticker AS ticker_a, b.ticker AS ticker_b
    FROM held a JOIN held b USING (portfolio_name) WHERE a.ticker < b.ticker
),
measured AS (
    SELECT ticker_a, ticker_b, count(*) AS days,
           if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
    FROM (SELECT DISTINCT ticker_a, ticker_b FROM pairs)
    JOIN returns a ON a.ticker = ticker_a
    JOIN returns b ON b.ticker = ticker_b AND b.price_date = a.price_date
    GROUP BY ALL
)
SELECT pairs.*, coalesce(days, 0) AS shared_days, correlation
FROM pairs LEFT JOIN measured USING (ticker_a, ticker_b)
"""

HOLDING_CONTRIBUTIONS = f"""
WITH measured AS (
    SELECT portfolio_name, ticker, weight, count(portfolio_return) AS observations,
           252 * weight * avg(r) AS return_contribution,
           if(min(portfolio_return) < max(portfolio_return),
              weight * covar_samp(r, portfolio_return) / var_samp(portfolio_return), NULL) AS share,
           sqrt(252) * stddev_samp(portfolio_return) AS volatility
    FROM ({WEIGHTS})
    LEFT JOIN ({DAILY_RETURNS}) USING (portfolio_name)
    LEFT JOIN ({_build_ticker_returns_sql(STORED_PRICES)}) USING (ticker, price_date)
    GROUP BY portfolio_name, ticker, weight
)
SELECT * EXCLUDE (share, volatility),
       share * volatility AS volatility_contribution, share AS volatility_share
FROM measured
"""

LATEST_RISK_ROW = f"""
SELECT * REPLACE ({nullify_non_finite(*RISK_MEASURES, "risk_score")}) FROM risk_history
ORDER BY created_at DESC, risk_id DESC LIMIT 1
"""

ROLLED_UP_FORECASTS = f"""
SELECT portfolio_name, count(*) AS holding_count, count(forecast) AS covered_count,
       coalesce(sum(weight) FILTER (forecast IS NOT NULL), 0) AS covered_weight,
       sum(weight * forecast) AS predicted_return, min(prediction_date) AS oldest_prediction_date
FROM ({WEIGHTS})
LEFT JOIN (
    SELECT ticker, prediction_date, predicted_return AS forecast FROM model_predictions
    WHERE prediction_date IS NOT NULL AND isfinite(predicted_return)
    QUALIFY row_number() OVER (
        PARTITION BY ticker ORDER BY prediction_date DESC, created_at DESC, prediction_id DESC) = 1
) USING (ticker)
GROUP BY portfolio_name
"""
