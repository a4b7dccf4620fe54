"""DuckDB SQL for the price queries, run against views of the input tables."""

from tickwright.queries.workspace import RUN_TIME
from tickwright.schemas import PRICE_VALUES

VALUES = ", ".join(PRICE_VALUES)

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def nullify_non_finite(*columns: str) -> str:
    """Build a select list that replaces non-finite values in `columns` with null."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def _parse_number_sql(column: str, sql_type: str = "DOUBLE") -> str:
    return f"CASE WHEN regexp_full_match({column}, '{_NUMBER_PATTERN}') THEN try_cast({column} AS {sql_type}) END"


STORED_PRICES = (
    f"SELECT * REPLACE ({nullify_non_finite(*PRICE_VALUES[:-1])}) FROM ticker_prices"
)

TYPED_FEED = f"""
SELECT ingest_seq, run_date, nullif(upper(raw_ticker), '') AS ticker, price_date,
       {nullify_non_finite(*PRICE_VALUES[:-1])},
       CASE WHEN amount = floor(amount) THEN try_cast(amount AS BIGINT) END AS volume,
       raw_ticker, raw_date,
       CASE WHEN coalesce(raw_ticker, '') = '' THEN 'no_ticker'
            WHEN price_date IS NULL THEN 'bad_date'
            WHEN price_date < DATE '2020-01-01' THEN 'before_start'
            WHEN price_date >= run_date THEN 'not_before_run' END AS reason
FROM (
    SELECT ingest_seq, run_date, ticker AS raw_ticker, raw_date,
           CASE WHEN regexp_full_match(raw_date[:10], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_cast(raw_date[:10] AS DATE) END AS price_date,
           {_parse_number_sql("raw_open")} AS open_price,
           {_parse_number_sql("raw_high")} AS high_price,
           {_parse_number_sql("raw_low")} AS low_price,
           {_parse_number_sql("raw_close")} AS close_price,
           {_parse_number_sql("raw_adj_close")} AS adjusted_close,
           {_parse_number_sql("raw_volume", "DECIMAL(38, 15)")} AS amount
    FROM price_feed
)"""

ACCEPTED_FEED = f"SELECT * FROM ({TYPED_FEED}) WHERE reason IS NULL"

DEDUPLICATED_PRICES = f"""
SELECT * FROM ({ACCEPTED_FEED})
QUALIFY row_number() OVER (PARTITION BY ticker, price_date ORDER BY run_date DESC, ingest_seq) = 1
"""


def build_prices_upsert_sql(updates_sql: str) -> str:
    return f"""
    WITH winners AS ({updates_sql})
    SELECT * FROM ({STORED_PRICES}) ANTI JOIN winners USING (ticker, price_date)
    UNION ALL
    SELECT ticker, price_date, {VALUES}, coalesce(created_at, TIMESTAMP '{RUN_TIME}')
    FROM winners
    LEFT JOIN (SELECT ticker, price_date, created_at FROM ticker_prices)
    USING (ticker, price_date)"""


MERGED_PRICES = build_prices_upsert_sql(DEDUPLICATED_PRICES)

FIRST_DELIVERIES = f"""
SELECT run_date, ticker, price_date, ingest_seq, {VALUES},
       count(DISTINCT ingest_seq) OVER day AS deliveries,
       count(DISTINCT ({VALUES})) OVER day > 1 AS has_conflict
FROM ({ACCEPTED_FEED})
WINDOW day AS (PARTITION BY run_date, ticker, price_date)
QUALIFY row_number() OVER (day ORDER BY ingest_seq) = 1
"""

REJECTED_ROWS = f"""
SELECT DISTINCT ingest_seq, run_date, raw_ticker AS ticker, raw_date, reason
FROM ({TYPED_FEED}) WHERE reason IS NOT NULL
"""

REGISTERED_STOCKS = f"""
SELECT *, false AS is_new FROM stocks
UNION ALL
SELECT DISTINCT ticker, NULL, NULL, NULL, TIMESTAMP '{RUN_TIME}', true
FROM ({ACCEPTED_FEED}) ANTI JOIN stocks USING (ticker)
"""

PRICE_CORRECTIONS = f"""
SELECT ticker,
       count(*) FILTER (old IS NULL) AS inserted_rows,
       count(*) FILTER (old IS NOT NULL AND old IS DISTINCT FROM new) AS changed_rows,
       count(*) FILTER (old IS NOT DISTINCT FROM new) AS unchanged_rows,
       min(price_date) FILTER (
           old IS NULL OR old.adjusted_close IS DISTINCT FROM new.adjusted_close
       ) AS recompute_from
FROM (SELECT ticker, price_date, struct_pack({VALUES}) AS new FROM ({DEDUPLICATED_PRICES}))
LEFT JOIN (SELECT ticker, price_date, struct_pack({VALUES}) AS old FROM ({STORED_PRICES}))
USING (ticker, price_date)
GROUP BY ticker
"""

PRICE_QUALITY = f"""
WITH prices AS ({STORED_PRICES}),
counted AS (
    SELECT ticker, ticker IN (SELECT ticker FROM stocks) AS is_registered,
           count(price_date) AS total_rows,
           min(price_date) AS first_date, max(price_date) AS latest_date,
           count(price_date) FILTER (adjusted_close IS NULL) AS missing_close_rows,
           count(price_date) FILTER (adjusted_close <= 0) AS nonpositive_close_rows,
           count(price_date) FILTER (high_price < low_price) AS inverted_rows,
           count(price_date) FILTER (volume IS NULL OR volume < 0) AS bad_volume_rows
    FROM (SELECT ticker FROM stocks UNION SELECT ticker FROM prices) LEFT JOIN prices USING (ticker)
    GROUP BY ticker
)
SELECT ticker, is_registered, total_rows, first_date, latest_date,
       (SELECT count(*) FROM (SELECT DISTINCT price_date FROM prices)
        WHERE price_date BETWEEN first_date AND latest_date) - total_rows AS missing_days,
       missing_close_rows, nonpositive_close_rows, inverted_rows, bad_volume_rows
FROM counted
"""

PRICE_GAPS = """
SELECT ticker, min(day) AS gap_start, resumed_on, count(*)::INT AS missing_days
FROM (
    SELECT ticker, price_date AS resumed_on,
           lag(price_date) OVER (PARTITION BY ticker ORDER BY price_date) AS stopped_on
    FROM ticker_prices
)
JOIN (SELECT DISTINCT price_date AS day FROM ticker_prices) ON day > stopped_on AND day < resumed_on
GROUP BY ticker, resumed_on
"""

NUMBERED_PRICES = f"""
SELECT row_number() OVER (ORDER BY ticker, price_date) AS line_no, * EXCLUDE (created_at)
FROM ({STORED_PRICES})
"""
