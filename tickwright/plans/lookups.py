"""Read-only queries against a store, for a serving layer or the `show` command.

All `tickers` arguments are upper-cased before matching. None selects all tickers, and an
unknown ticker returns no rows.
"""

from pyspark.sql import DataFrame

from tickwright.models.metrics import (
    confusion_counts,
    return_scores,
    with_direction_scores,
)
from tickwright.models.outcomes import FORECAST_KEY, get_latest_forecasts, with_outcomes
from tickwright.models.runs import best_runs, leaderboard, task_status
from tickwright.models.tasks import DIRECTION
from tickwright.operators.directory import enrich_stock_names
from tickwright.operators.fundamentals import (
    first_filings,
    newest_report_ratios,
    recent_filings,
)
from tickwright.operators.keyed import Tickers, filter_by_tickers
from tickwright.operators.market import (
    HEADLINE_INDICATORS,
    SNAPSHOT_ROWS,
    SNAPSHOT_VALUES,
    get_latest_across_tickers,
    get_recent_prices,
    build_snapshots,
)
from tickwright.operators.price_checks import (
    find_price_gaps,
    summarise_indicators,
    compute_price_quality,
)
from tickwright.operators.risk import get_latest_risk_row, find_drawdown_episodes
from tickwright.operators.run_logs import newest_lines, paired_runs
from tickwright.plans.indicators import read_recent_market
from tickwright.plans.saved_models import exported_scores
from tickwright.schemas import (
    COMPANY_FUNDAMENTALS,
    MODEL_PREDICTIONS,
    MODEL_RUNS,
    PORTFOLIO_CURVES,
    PRICE_KEY,
    PRICE_VALUES,
    RISK_HISTORY,
    RUN_LOGS,
    SAVED_MODELS,
    SEC_COMPANY_METADATA,
    STOCKS,
    TECHNICAL_FEATURES,
    TICKER_PRICES,
)
from tickwright.sources.store import Store


def stock_directory(store: Store, tickers: Tickers = None) -> DataFrame:
    """List registered stocks in ticker order, with the best available name, sector and industry."""
    stocks = store.read_tickers(STOCKS, tickers)
    return enrich_stock_names(stocks, store.read(SEC_COMPANY_METADATA)).orderBy(
        "ticker"
    )


def latest_market(store: Store, tickers: Tickers = None) -> DataFrame:
    """Return each ticker's latest prices with the nine headline indicators."""
    latest_rows = read_recent_market(store, 1, tickers)
    return latest_rows.select(*PRICE_KEY, *PRICE_VALUES, *HEADLINE_INDICATORS)


def price_history(store: Store, tickers: Tickers = None, limit: int = 100) -> DataFrame:
    """Return each ticker's latest `limit` price rows, ordered by ticker and descending date."""
    prices = store.read_tickers(TICKER_PRICES, tickers)
    return get_recent_prices(prices, limit).orderBy("ticker", "row_no")


def check_prices(store: Store, tickers: Tickers = None) -> DataFrame:
    """Report coverage, gaps and invalid values in each ticker's stored prices."""
    return filter_by_tickers(
        compute_price_quality(store.read(TICKER_PRICES), store.read(STOCKS)), tickers
    )


def price_gaps(store: Store, tickers: Tickers = None) -> DataFrame:
    """Return the date ranges missing from each ticker's stored prices."""
    return filter_by_tickers(find_price_gaps(store.read(TICKER_PRICES)), tickers)


def check_indicators(store: Store, tickers: Tickers = None) -> DataFrame:
    """Summarise stored indicators by ticker: count, date range, mean return, volatility and RSI."""
    return summarise_indicators(store.read_tickers(TECHNICAL_FEATURES, tickers))


def newest_indicators(store: Store, limit: int = 20) -> DataFrame:
    """Return the latest stored indicator rows across all tickers."""
    return get_latest_across_tickers(store.read(TECHNICAL_FEATURES), limit)


def market_snapshot(store: Store, tickers: Tickers = None) -> DataFrame:
    """Return each ticker's latest row, with mean return and volatility over the last 30 rows."""
    return build_snapshots(
        read_recent_market(store, SNAPSHOT_ROWS, tickers, SNAPSHOT_VALUES)
    )


def fundamentals_listing(store: Store, limit: int = 40) -> DataFrame:
    """Return the first `limit` stored filings, ordered by ticker and descending period."""
    return first_filings(store.read(COMPANY_FUNDAMENTALS), limit)


def newest_ratios(store: Store, tickers: Tickers = None) -> DataFrame:
    """Return each ticker's latest annual or quarterly report, with its financial ratios."""
    return newest_report_ratios(store.read_tickers(COMPANY_FUNDAMENTALS, tickers))


def recent_fundamentals(
    store: Store, tickers: Tickers = None, limit: int = 5
) -> DataFrame:
    """Return each ticker's latest stored filings."""
    return recent_filings(store.read_tickers(COMPANY_FUNDAMENTALS, tickers), limit)


def prediction_outcomes(store: Store, tickers: Tickers = None) -> DataFrame:
    """Return the latest version of each forecast with the actual direction and return."""
    forecasts = get_latest_forecasts(store.read_tickers(MODEL_PREDICTIONS, tickers))
    return with_outcomes(forecasts, store.read_tickers(TICKER_PRICES, tickers)).select(
        *FORECAST_KEY,
        "outcome_date",
        "predicted_direction",
        "actual_direction",
        "confidence",
        "predicted_return",
        "actual_return",
    )


def classification_metrics(store: Store, tickers: Tickers = None) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each model's stored direction forecasts."""
    scores = with_direction_scores(
        confusion_counts(prediction_outcomes(store, tickers))
    )
    return scores.select("model_name", "scored_rows", *DIRECTION.metrics)


def regression_metrics(store: Store, tickers: Tickers = None) -> DataFrame:
    """Compute errors, explained variance and hit rate for each model's stored return forecasts."""
    return return_scores(prediction_outcomes(store, tickers))


def best_models(store: Store) -> DataFrame:
    """Return each experiment's highest-F1 classifier and lowest-RMSE regressor."""
    return best_runs(store.read(MODEL_RUNS)).drop("metrics")


def model_status(store: Store) -> DataFrame:
    """Report the candidates in each task's score file and whether a model is saved."""
    model_records = store.read(MODEL_RUNS).unionByName(
        store.read(SAVED_MODELS), allowMissingColumns=True
    )
    return task_status(model_records, exported_scores(store))


def run_leaderboard(store: Store) -> DataFrame:
    """Return every experiment's direction runs, ranked by F1."""
    return leaderboard(store.read(MODEL_RUNS), DIRECTION)


def latest_portfolio_risk(store: Store) -> DataFrame:
    """Return the most recently stored risk row across all portfolios."""
    return get_latest_risk_row(store.read(RISK_HISTORY))


def drawdown_episodes(store: Store) -> DataFrame:
    """Return the drawdown episodes in the stored wealth curves, deepest first."""
    return find_drawdown_episodes(store.read(PORTFOLIO_CURVES)).orderBy("depth")


def recent_run_logs(store: Store, limit: int = 20) -> DataFrame:
    """Return the latest status log entries of the scheduled jobs."""
    return newest_lines(store.read(RUN_LOGS), limit)


def run_outcomes(store: Store) -> DataFrame:
    """Pair each run's start and end log entries to identify failed and interrupted runs."""
    return paired_runs(store.read(RUN_LOGS))
