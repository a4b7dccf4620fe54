"""DuckDB SQL equivalents of the training dataset queries, run on views of the input tables."""

from tickwright.queries.market_sql import FEATURE_LIST, IS_COMPLETE, STORED_INDICATORS

_COMPLETE_ROWS = f"""
SELECT ticker, price_date, adjusted_close, {FEATURE_LIST}, next_adjusted_close
FROM ({STORED_INDICATORS}) WHERE {IS_COMPLETE}
"""

DIRECTION_DATASET = f"""
SELECT *, if(next_adjusted_close > adjusted_close, 1, 0) AS target FROM ({_COMPLETE_ROWS})
"""

RETURN_DATASET = f"""
SELECT *, (next_adjusted_close - adjusted_close) / nullif(adjusted_close, 0) AS next_day_return
FROM ({_COMPLETE_ROWS}) WHERE isfinite(next_day_return)
"""

CLASS_DISTRIBUTION = f"""
SELECT target, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM ({DIRECTION_DATASET}) GROUP BY target
"""

RETURN_SUMMARY = f"""
SELECT count(*) AS row_count, avg(y) AS mean_return, stddev_samp(y) AS std_return,
       min(y) AS min_return, quantile_cont(y, 0.25) AS p25, quantile_cont(y, 0.5) AS p50,
       quantile_cont(y, 0.75) AS p75, max(y) AS max_return
FROM (SELECT next_day_return AS y FROM ({RETURN_DATASET}))
"""
