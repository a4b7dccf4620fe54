"""DuckDB SQL for each stream's expected final output, run against views of the input tables."""

from tickwright.queries.evaluation_sql import OUTCOMES
from tickwright.queries.filings_sql import (
    KEY,
    build_figures_sql,
    build_filings_upsert_sql,
)
from tickwright.queries.operations_sql import VALID_LOG_ENTRIES
from tickwright.queries.portfolios_sql import MEASURES, WEIGHTS, build_wealth_curves_sql
from tickwright.queries.prices_sql import (
    ACCEPTED_FEED,
    MERGED_PRICES,
    STORED_PRICES,
    VALUES,
)

LATEST_QUOTES = f"""
SELECT ticker, price_date, {VALUES}, run_date
FROM (({STORED_PRICES}) UNION ALL BY NAME ({ACCEPTED_FEED}))
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY price_date DESC, run_date DESC NULLS LAST, ingest_seq) = 1
"""

FILINGS_FROM_ALL_DOCUMENTS = build_filings_upsert_sql(
    f"""
    SELECT * FROM ({build_figures_sql("SELECT * FROM company_facts")})
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY fetched_at DESC, doc_id DESC) = 1"""
)

CURRENT_RISK = f"""
SELECT portfolio_name, max(price_date) AS last_return_date, {MEASURES}
FROM (SELECT DISTINCT portfolio_name FROM ({WEIGHTS}))
LEFT JOIN ({build_wealth_curves_sql(MERGED_PRICES)}) USING (portfolio_name)
GROUP BY portfolio_name
"""

WEEKLY_ACCURACY = f"""
SELECT model_name, date_trunc('week', prediction_date)::DATE AS week_start,
       count(*) AS scored_rows,
       count(*) FILTER (predicted_direction = actual_direction) AS correct_rows,
       correct_rows / scored_rows AS accuracy
FROM ({OUTCOMES}) WHERE predicted_direction IS NOT NULL GROUP BY 1, 2
"""

JOB_STATUS = f"""
SELECT job_name, last(status ORDER BY created_at, log_id) AS last_status,
       max(created_at) AS last_seen_at,
       max(created_at) FILTER (status = 'SUCCESS') AS last_success_at,
       count(*) FILTER (status = 'STARTED') AS started_rows,
       count(*) FILTER (status = 'SUCCESS') AS success_rows,
       count(*) FILTER (status = 'FAILED') AS failed_rows
FROM ({VALID_LOG_ENTRIES}) GROUP BY job_name
"""
