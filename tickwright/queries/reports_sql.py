"""DuckDB SQL for the report context, run against views of the input tables."""

from tickwright.models.tasks import DIRECTION, RETURN, Task
from tickwright.queries.evaluation_sql import CANDIDATE_RUNS
from tickwright.queries.filings_sql import RATIOS, RECENT_FILINGS
from tickwright.queries.market_sql import MARKET_SNAPSHOTS
from tickwright.queries.portfolios_sql import LATEST_RISK_ROW


def _best_model_sql(task: Task, alias: str) -> str:
    metric_columns = ", ".join(f'"{metric}"' for metric in task.metrics)
    return f"""
    SELECT model_name AS {alias}, {metric_columns} FROM ({CANDIDATE_RUNS}) WHERE task = '{task.name}'
    ORDER BY loss, model_name NULLS LAST, run_id LIMIT 1"""


REPORT_CONTEXT = f"""
SELECT * EXCLUDE (recent_rows, row_no, risk_id, tickers, weights, created_at)
FROM (SELECT ticker FROM stocks)
LEFT JOIN ({MARKET_SNAPSHOTS}) USING (ticker)
LEFT JOIN (SELECT *, {RATIOS} FROM ({RECENT_FILINGS}) WHERE row_no = 1) USING (ticker)
LEFT JOIN ({_best_model_sql(DIRECTION, "direction_model")}) ON true
LEFT JOIN ({_best_model_sql(RETURN, "return_model")}) ON true
LEFT JOIN ({LATEST_RISK_ROW}) ON true
"""
