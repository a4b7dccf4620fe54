"""Run the equity analytics jobs on a store. Scheduling them is left to the caller."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame

from tickwright import schemas
from tickwright.functions.dates import utc_now
from tickwright.functions.numbers import nullify_non_finite
from tickwright.models.estimators import ForestTuning, build_candidates
from tickwright.models.tasks import DIRECTION, RETURN
from tickwright.operators.risk import RiskSettings
from tickwright.plans import (
    filings,
    forecasts,
    indicators,
    lookups,
    prices,
    reports,
    risk,
)
from tickwright.plans.publishing import publish_lookups
from tickwright.plans.refresh import RefreshOptions, refresh
from tickwright.plans.saved_models import served_model, serving_status
from tickwright.plans.tables import create_core_tables
from tickwright.plans.training import serve_linear_models, train_models
from tickwright.session import start_session
from tickwright.sources.landing import Downloads, Landing, read_landed
from tickwright.sources.scratch import scratch_scope
from tickwright.sources.store import Store
from tickwright.sources.tables import stream_table
from tickwright.sources.vendor_files import read_vendor_files
from tickwright.streaming.filings import start_filings_stream
from tickwright.streaming.monitoring import (
    start_accuracy_stream,
    start_job_status_stream,
)
from tickwright.streaming.price_views import (
    indicator_view,
    return_forecast_view,
    risk_view,
)
from tickwright.streaming.prices import start_latest_quotes_stream, start_prices_stream

Arguments = argparse.Namespace

_TASKS = {"direction": DIRECTION, "return": RETURN}
_TABLES = {t.name: t for t in vars(schemas).values() if isinstance(t, schemas.Table)}
_EXPORTS = {
    "prices": prices.export_prices,
    "filings": filings.export_filing_records,
    "lookups": publish_lookups,
    "reports": reports.export_reports,
}
_LOOKUPS = {
    "stocks": lookups.stock_directory,
    "market": lookups.latest_market,
    "snapshot": lookups.market_snapshot,
    "history": lookups.price_history,
    "price-checks": lookups.check_prices,
    "price-gaps": lookups.price_gaps,
    "indicator-checks": lookups.check_indicators,
    "newest-indicators": lookups.newest_indicators,
    "filings": lookups.fundamentals_listing,
    "fundamentals": lookups.recent_fundamentals,
    "ratios": lookups.newest_ratios,
    "direction": forecasts.forecast_direction,
    "return": forecasts.forecast_return,
    "outcomes": lookups.prediction_outcomes,
    "direction-scores": lookups.classification_metrics,
    "return-scores": lookups.regression_metrics,
    "models": lookups.model_status,
    "served": serving_status,
    "best-models": lookups.best_models,
    "leaderboard": lookups.run_leaderboard,
    "risk": lookups.latest_portfolio_risk,
    "drawdowns": lookups.drawdown_episodes,
    "report": reports.read_reports,
    "log": lookups.recent_run_logs,
    "runs": lookups.run_outcomes,
}
# Lookup results are sorted by whichever of these columns they contain.
_SORT_COLUMNS = (
    "depth experiment ticker row_no task model_name job_name prediction_date gap_start started_at"
).split()
# These lookups assign row numbers globally rather than per ticker.
_LISTINGS = (
    lookups.newest_indicators,
    lookups.fundamentals_listing,
    lookups.recent_run_logs,
)

_BOOLEAN_FLAG = {"action": "store_true"}
_RISK_OPTIONS = {
    f"--{setting.name.replace('_', '-')}": {
        "type": setting.type,
        "default": setting.default,
        "metavar": "N",
        "help": "default: %(default)s",
    }
    for setting in fields(RiskSettings)
}
_FOREST_OPTIONS = {
    f"--{setting.name.replace('_', '-')}": {
        "type": int,
        "default": setting.default,
        "metavar": "N",
        "help": "divides the forests' work (default: %(default)s)",
    }
    for setting in fields(ForestTuning)
}
_OPTIONS = {
    "task": {"choices": _TASKS},
    "table": {"choices": _TABLES, "metavar": "table", "help": "name of a stored table"},
    "export": {"choices": _EXPORTS},
    "stream": {"choices": ("prices", "quotes", "filings", "accuracy", "job-status")},
    "--landing": {
        "required": True,
        "help": "folder of input tables, each as <name>.parquet",
    },
    "--files": {
        **_BOOLEAN_FLAG,
        "help": "read downloads in prices/, directory/ and documents/",
    },
    "--feed-files": {
        **_BOOLEAN_FLAG,
        "help": "read CSV files with ticker, run_date and ingest_seq",
    },
    "--tickers": {"nargs": "+", "help": "only these tickers (default: all)"},
    "--start": {"type": date.fromisoformat, "help": "first price date"},
    "--end": {"type": date.fromisoformat, "help": "first price date to leave out"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "identifies the run (default: now)",
    },
    "--independent-fields": {
        **_BOOLEAN_FLAG,
        "help": "keep figures that a restatement left out",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "help": "test from this day on, not on shuffled rows",
    },
    "--changed-only": {
        **_BOOLEAN_FLAG,
        "help": "store just the rows that the feed made stale",
    },
    "--retrain": {**_BOOLEAN_FLAG, "help": "train new models before forecasting"},
    "--no-forecasts": {**_BOOLEAN_FLAG, "help": "skip scoring"},
    "--no-reports": {**_BOOLEAN_FLAG, "help": "skip the reports"},
    "--no-ticker-files": {
        **_BOOLEAN_FLAG,
        "help": "skip the export of one filings file per ticker",
    },
    "--views": {
        "nargs": "+",
        "choices": ("indicators", "forecasts", "risk"),
        "default": (),
        "help": "what the prices stream also keeps current",
    },
    "--interval": {
        "help": "keep running, e.g. '1 minute' (default: drain the input and end)"
    },
    "--files-per-batch": {"type": int, "help": "most input files in one micro-batch"},
    "--limit": {
        "type": int,
        "default": argparse.SUPPRESS,
        "help": "rows to look back over",
    },
    "--rows": {"type": int, "help": "most rows to print (default: all)"},
    **_FOREST_OPTIONS,
    **_RISK_OPTIONS,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.run_time = getattr(arguments, "run_time", None) or utc_now()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickwright").setLevel(logging.INFO)
    store = Store(start_session(), arguments.store, arguments.seed, arguments.buckets)
    with scratch_scope(store.spark):
        arguments.run(store, arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickwright", description=__doc__)
    parser.add_argument(
        "--store", required=True, help="folder of the tables, exports and models"
    )
    parser.add_argument(
        "--seed", help="read-only folder of tables that the store starts from"
    )
    parser.add_argument(
        "--buckets", type=int, default=Store.buckets, help="of each large table"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    _add_subcommand(commands, "init", _init_tables)
    load_options = ("--landing", "--files", "--tickers", "--run-time")
    _add_subcommand(
        commands,
        "load-prices",
        _load_prices,
        *load_options,
        "--feed-files",
        "--start",
        "--end",
    )
    _add_subcommand(commands, "build-indicators", _build_indicators, "--run-time")
    filing_options = ("--independent-fields", "--no-ticker-files")
    _add_subcommand(
        commands, "load-filings", _load_filings, *load_options, *filing_options
    )
    _add_subcommand(commands, "summarise-filings", _summarise_filings)
    _add_subcommand(
        commands, "train", _train, "task", "--run-time", "--cutoff", *_FOREST_OPTIONS
    )
    _add_subcommand(commands, "first-models", _bootstrap_models, "--run-time")
    _add_subcommand(commands, "forecast", _forecast, "--run-time")
    _add_subcommand(
        commands, "risk", _compute_risk, "--landing", "--run-time", *_RISK_OPTIONS
    )
    _add_subcommand(commands, "curves", _build_curves, "--landing")
    _add_subcommand(commands, "reports", _write_reports, "--tickers")
    skip_flags = ("--no-forecasts", "--no-reports", "--no-ticker-files")
    refresh_options = (
        "--files",
        "--retrain",
        "--changed-only",
        *skip_flags,
        *_FOREST_OPTIONS,
    )
    _add_subcommand(
        commands,
        "refresh",
        _refresh,
        "--landing",
        "--run-time",
        *refresh_options,
        *_RISK_OPTIONS,
    )
    stream_options = ("--landing", "--views", "--interval", "--files-per-batch")
    _add_subcommand(commands, "follow", _run_streams, "stream", *stream_options)
    _add_subcommand(commands, "export", _export, "export")
    _add_subcommand(commands, "compact", _compact, "table")

    show_parser = commands.add_parser("show", help="Print a lookup as JSON lines.")
    show_commands = show_parser.add_subparsers(required=True, metavar="subject")
    for name, lookup in _LOOKUPS.items():
        options = [
            f"--{option}" for option in list(inspect.signature(lookup).parameters)[1:]
        ]
        _add_subcommand(show_commands, name, lookup, *options, "--rows").set_defaults(
            run=_show_lookup, lookup=lookup
        )
    _add_subcommand(show_commands, "table", _show_table, "table", "--rows")
    return parser


def _add_subcommand(
    subparsers, name: str, handler: Callable, *options: str
) -> argparse.ArgumentParser:
    description = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for option in options:
        parser.add_argument(option, **_OPTIONS[option])
    parser.set_defaults(run=handler)
    return parser


def _init_tables(store: Store, _: Arguments) -> None:
    """Create the core tables if they do not exist."""
    create_core_tables(store)


def _load_prices(store: Store, arguments: Arguments) -> None:
    """Load the raw price feed, or with --files the vendor's CSV files in prices/ticker=<name>/."""
    if arguments.feed_files:
        feed_df = read_vendor_files(store.spark, arguments.landing)
    else:
        feed_df = _read_landing_table(store, arguments, schemas.PRICE_FEED)
    prices.load_prices(
        store,
        feed_df,
        arguments.run_time,
        arguments.tickers,
        arguments.start,
        arguments.end,
    )


def _build_indicators(store: Store, arguments: Arguments) -> None:
    """Compute, export and store the technical indicators."""
    indicators.build_indicators(store, arguments.run_time)


def _load_filings(store: Store, arguments: Arguments) -> None:
    """Load the ticker directory and company facts documents, then export the filings."""
    directory_df = _read_landing_table(store, arguments, schemas.TICKER_DIRECTORY)
    documents_df = _read_landing_table(store, arguments, schemas.COMPANY_FACTS)
    batch = filings.load_filings(
        store,
        directory_df,
        documents_df,
        arguments.run_time,
        arguments.tickers,
        arguments.independent_fields,
    )
    filings.export_filings(store, batch, ticker_files=not arguments.no_ticker_files)


def _summarise_filings(store: Store, _: Arguments) -> None:
    """Export each ticker's latest filing with its financial ratios."""
    filings.summarise_filings(store)


def _train(store: Store, arguments: Arguments) -> None:
    """Train a task's candidate models, log the runs and serve the best model."""
    features_df = indicators.read_feature_rows(store)
    task = _TASKS[arguments.task]
    candidates = build_candidates(task, _build_settings(ForestTuning, arguments))
    scores_df = train_models(
        store, task, features_df, arguments.run_time, candidates, arguments.cutoff
    )
    scores_df.show(truncate=False)


def _bootstrap_models(store: Store, arguments: Arguments) -> None:
    """Bootstrap forecasting by serving logistic and ridge models fitted on all rows."""
    serve_linear_models(store, arguments.run_time)


def _forecast(store: Store, arguments: Arguments) -> None:
    """Score every ticker with the served models and store the forecasts."""
    forecasts.append_forecasts(store, arguments.run_time)


def _compute_risk(store: Store, arguments: Arguments) -> None:
    """Compute and store risk metrics and grades for every portfolio."""
    holdings_df = _read_landing_table(store, arguments, schemas.HOLDINGS)
    risk.measure_risk(
        store, holdings_df, arguments.run_time, _build_settings(RiskSettings, arguments)
    )


def _build_curves(store: Store, arguments: Arguments) -> None:
    """Store every portfolio's wealth and drawdown series."""
    holdings_df = _read_landing_table(store, arguments, schemas.HOLDINGS)
    risk.store_curves(store, risk.read_returns(store, holdings_df))


def _write_reports(store: Store, arguments: Arguments) -> None:
    """Write a Markdown report per ticker."""
    reports.write_reports(store, arguments.tickers)


def _refresh(store: Store, arguments: Arguments) -> None:
    """Run all jobs in order. Pass a failed run's --run-time to resume it."""
    options = RefreshOptions(
        retrain=arguments.retrain,
        changed_only=arguments.changed_only,
        forecasts=not arguments.no_forecasts,
        reports=not arguments.no_reports,
        ticker_files=not arguments.no_ticker_files,
        risk=_build_settings(RiskSettings, arguments),
        forests=_build_settings(ForestTuning, arguments),
    )
    refresh(store, _resolve_landing(arguments), arguments.run_time, options)


def _run_streams(store: Store, arguments: Arguments) -> None:
    """Update stored tables incrementally as Parquet files arrive in the landing directory."""

    def read_stream(table: schemas.Table) -> DataFrame:
        return stream_table(
            store.spark, arguments.landing, table, arguments.files_per_batch
        )

    view_factories = {
        "indicators": indicator_view,
        "forecasts": lambda: return_forecast_view(served_model(store, RETURN)[1]),
        "risk": lambda: risk_view(
            _read_landing_table(store, arguments, schemas.HOLDINGS)
        ),
    }
    interval = arguments.interval
    match arguments.stream:
        case "prices":
            views = [view_factories[name]() for name in arguments.views]
            for view in views:
                view.ensure_built(store, arguments.run_time)
            query = start_prices_stream(
                store, read_stream(schemas.PRICE_FEED), views, interval=interval
            )
        case "quotes":
            query = start_latest_quotes_stream(
                store, read_stream(schemas.PRICE_FEED), interval
            )
        case "filings":
            directory_df = _read_landing_table(
                store, arguments, schemas.TICKER_DIRECTORY
            )
            documents_df = read_stream(schemas.COMPANY_FACTS)
            query = start_filings_stream(
                store, directory_df, documents_df, interval=interval
            )
        case "accuracy":
            query = start_accuracy_stream(
                store, read_stream(schemas.MODEL_PREDICTIONS), interval
            )
        case "job-status":
            query = start_job_status_stream(
                store, read_stream(schemas.RUN_LOGS), interval
            )
    query.awaitTermination()


def _export(store: Store, arguments: Arguments) -> None:
    """Publish the prices as CSV, the filings or lookups as JSON lines, or the reports as text."""
    _EXPORTS[arguments.export](store)


def _compact(store: Store, arguments: Arguments) -> None:
    """Compact a table and print its superseded directories."""
    table = _TABLES[arguments.table]
    store.compact(table)
    for directory in store.superseded(table):
        print(directory)


def _show_lookup(store: Store, arguments: Arguments) -> None:
    kwargs = {
        name: value
        for name, value in vars(arguments).items()
        if name in ("tickers", "limit")
    }
    df = arguments.lookup(store, **kwargs)
    sort_columns = ["row_no"] if arguments.lookup in _LISTINGS else _SORT_COLUMNS
    _print_rows(
        df, [name for name in sort_columns if name in df.columns], arguments.rows
    )


def _show_table(store: Store, arguments: Arguments) -> None:
    """Print a stored table, such as price_quarantine or current_risk, sorted by key."""
    table = _TABLES[arguments.table]
    _print_rows(store.read(table), table.key, arguments.rows)


def _print_rows(df: DataFrame, sort_columns: Sequence[str], limit: int | None) -> None:
    """Print sorted rows as JSON, fetching one partition at a time. Other columns break ties."""
    sorted_df = df.orderBy(*dict.fromkeys([*sort_columns, *df.columns]))
    output_df = nullify_non_finite(
        sorted_df if limit is None else sorted_df.limit(limit)
    )
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false'))"
    for (line,) in output_df.selectExpr(json_expr).toLocalIterator():
        print(line)


def _resolve_landing(arguments: Arguments) -> Landing:
    use_downloads = getattr(arguments, "files", False)
    return Downloads.under(arguments.landing) if use_downloads else arguments.landing


def _read_landing_table(
    store: Store, arguments: Arguments, table: schemas.Table
) -> DataFrame:
    return read_landed(store, _resolve_landing(arguments), table, arguments.run_time)


def _build_settings(settings_cls: type, arguments: Arguments):
    return settings_cls(
        **{
            setting.name: getattr(arguments, setting.name)
            for setting in fields(settings_cls)
        }
    )
