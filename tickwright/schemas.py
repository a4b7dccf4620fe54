"""Schemas and keys for every table that the jobs read or write."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

PRICE_KEY = ("ticker", "price_date")
PRICE_VALUES = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adjusted_close",
    "volume",
)

# Stored indicators, in the feature order that the models expect.
FEATURES = (
    "daily_return",
    "log_return",
    "moving_avg_7",
    "moving_avg_14",
    "moving_avg_30",
    "volatility_7",
    "volatility_30",
    "rsi_14",
    "macd",
    "signal_line",
    "bollinger_upper",
    "bollinger_lower",
)
INDICATORS = (*FEATURES, "momentum_7", "momentum_14")

FILING_KEY = ("ticker", "fiscal_year", "fiscal_period", "form_type")
FINANCIAL_METRICS = (
    "revenue",
    "net_income",
    "assets",
    "liabilities",
    "stockholders_equity",
    "operating_cash_flow",
    "eps_basic",
    "eps_diluted",
)

RISK_MEASURES = (
    "annualized_return",
    "annualized_volatility",
    "sharpe_ratio",
    "max_drawdown",
    "value_at_risk_95",
    "value_at_risk_99",
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, primary key and SQL column types.

    A store partitions a `bucketed` table by a hash of its first key column.
    """

    name: str
    key: tuple[str, ...]
    types: Mapping[str, str]
    bucketed: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.types.items()
        )

    def without(self, *columns: str) -> "Table":
        remaining_types = {
            name: sql_type
            for name, sql_type in self.types.items()
            if name not in columns
        }
        return Table(self.name, self.key, remaining_types)


def columns_of_type(sql_type: str, columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to the given SQL type."""
    return dict.fromkeys(columns, sql_type)


_PRICE_DAY = {"ticker": "string", "price_date": "date"}
_PRICE_TYPES = {**columns_of_type("double", PRICE_VALUES), "volume": "bigint"}
_CREATED_AT = {"created_at": "timestamp_ntz"}

# Raw input tables.

PRICE_FEED = Table(
    "price_feed",
    key=("ingest_seq",),
    types={
        "ingest_seq": "bigint",
        "run_date": "date",
        "landed_at": "timestamp_ntz",
        "ticker": "string",
        "raw_date": "string",
        "raw_open": "string",
        "raw_high": "string",
        "raw_low": "string",
        "raw_close": "string",
        "raw_adj_close": "string",
        "raw_volume": "string",
    },
)
TICKER_DIRECTORY = Table(
    "ticker_directory",
    key=("page_no",),
    types={"page_no": "bigint", "body": "string"},
)
COMPANY_FACTS = Table(
    "company_facts",
    key=("doc_id",),
    types={
        "doc_id": "bigint",
        "cik": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
)
HOLDINGS = Table(
    "holdings",
    key=(),
    types={"portfolio_name": "string", "ticker": "string", "weight": "double"},
)

# Core store tables.

STOCKS = Table(
    "stocks",
    key=("ticker",),
    types={
        **columns_of_type("string", ("ticker", "company_name", "sector", "industry")),
        **_CREATED_AT,
    },
)
TICKER_PRICES = Table(
    "ticker_prices",
    key=PRICE_KEY,
    types={**_PRICE_DAY, **_PRICE_TYPES, **_CREATED_AT},
    bucketed=True,
)
TECHNICAL_FEATURES = Table(
    "technical_features",
    key=PRICE_KEY,
    types={**_PRICE_DAY, **columns_of_type("double", FEATURES), **_CREATED_AT},
    bucketed=True,
)
SEC_COMPANY_METADATA = Table(
    "sec_company_metadata",
    key=("ticker",),
    types={
        **columns_of_type("string", ("ticker", "cik", "company_name")),
        **_CREATED_AT,
    },
)
COMPANY_FUNDAMENTALS = Table(
    "company_fundamentals",
    key=FILING_KEY,
    types={
        **columns_of_type("string", ("ticker", "cik", "company_name")),
        "fiscal_year": "int",
        "fiscal_period": "string",
        "form_type": "string",
        "filed_date": "date",
        **columns_of_type("double", FINANCIAL_METRICS),
        **_CREATED_AT,
    },
    bucketed=True,
)
MODEL_PREDICTIONS = Table(
    "model_predictions",
    key=("prediction_id",),
    types={
        "prediction_id": "bigint",
        "ticker": "string",
        "prediction_date": "date",
        "model_name": "string",
        "predicted_direction": "string",
        "confidence": "double",
        "predicted_return": "double",
        **_CREATED_AT,
    },
)
RISK_HISTORY = Table(
    "risk_history",
    key=("risk_id",),
    types={
        "risk_id": "bigint",
        "portfolio_name": "string",
        "calculation_date": "date",
        "tickers": "string",
        "weights": "string",
        **columns_of_type("double", RISK_MEASURES),
        "risk_score": "double",
        "risk_level": "string",
        **_CREATED_AT,
    },
)
RUN_LOGS = Table(
    "run_logs",
    key=("log_id",),
    types={
        "log_id": "bigint",
        **columns_of_type("string", ("job_name", "status", "message")),
        **_CREATED_AT,
    },
)
CORE_TABLES = (
    STOCKS,
    TICKER_PRICES,
    TECHNICAL_FEATURES,
    SEC_COMPANY_METADATA,
    COMPANY_FUNDAMENTALS,
    MODEL_PREDICTIONS,
    RISK_HISTORY,
    RUN_LOGS,
)

# Quarantine, change tracking and archive tables written during ingestion.

PRICE_QUARANTINE = Table(
    "price_quarantine",
    # In downloaded files, `ingest_seq` is only unique within a ticker and run.
    key=("ingest_seq", "run_date", "ticker"),
    types={**PRICE_FEED.types, "reason": "string"},
    bucketed=True,
)
SKIPPED_TICKERS = Table(
    "skipped_tickers",
    key=("ticker", "stage"),
    types=columns_of_type("string", ("ticker", "stage", "reason")),
)
# Price changes from the latest load, and whether they have been applied to downstream tables.
PRICE_CHANGES = Table(
    "price_changes",
    key=("ticker",),
    types={
        "ticker": "string",
        "stale_price_rows": "bigint",
        "recompute_from": "date",
        "is_applied": "boolean",
    },
)
DOCUMENT_ARCHIVE = Table(
    "document_archive", key=("cik",), types=COMPANY_FACTS.types, bucketed=True
)
UNREADABLE_DOCUMENTS = Table(
    "unreadable_documents", key=("doc_id",), types=COMPANY_FACTS.types
)

# Training records.

MODEL_RUNS = Table(
    "model_runs",
    key=("run_id",),
    types={
        **columns_of_type("string", ("run_id", "experiment", "task", "model_name")),
        "params": "array<struct<name: string, val: string>>",
        "metrics": "array<struct<name: string, val: double>>",
        "model_path": "string",
        **_CREATED_AT,
    },
)
SAVED_MODELS = Table(
    "saved_models",
    key=("task",),
    types={
        **columns_of_type("string", ("task", "model_name", "model_path", "run_id")),
        "saved_at": "timestamp_ntz",
        "train_rows": "bigint",
    },
)
TEST_CONFUSION = Table(
    "test_confusion",
    key=("model_name", "actual_direction", "predicted_direction"),
    types={
        **columns_of_type(
            "string", ("model_name", "actual_direction", "predicted_direction")
        ),
        "row_count": "bigint",
    },
)
TEST_CLASS_REPORT = Table(
    "test_class_report",
    key=("model_name", "label"),
    types={
        **columns_of_type("string", ("model_name", "label")),
        **columns_of_type("double", ("precision", "recall", "f1_score")),
        "support": "bigint",
    },
)
TEST_RETURNS = Table(
    "test_returns",
    key=("model_name", *PRICE_KEY),
    types={
        "model_name": "string",
        **_PRICE_DAY,
        **columns_of_type("double", ("actual_return", "predicted_return")),
    },
)

# Portfolio time series and reports.

PORTFOLIO_RETURNS = Table(
    "portfolio_returns",
    key=("portfolio_name", "price_date"),
    types={
        "portfolio_name": "string",
        "price_date": "date",
        "portfolio_return": "double",
    },
)
PORTFOLIO_CURVES = Table(
    "portfolio_curves",
    key=PORTFOLIO_RETURNS.key,
    types={
        **PORTFOLIO_RETURNS.types,
        **columns_of_type("double", ("wealth", "peak", "drawdown")),
    },
)
PORTFOLIO_CORRELATIONS = Table(
    "portfolio_correlations",
    key=("portfolio_name", "ticker_a", "ticker_b"),
    types={
        **columns_of_type("string", ("portfolio_name", "ticker_a", "ticker_b")),
        "shared_days": "bigint",
        "correlation": "double",
    },
)
TICKER_REPORTS = Table(
    "ticker_reports",
    key=("ticker",),
    types={
        "ticker": "string",
        "has_market": "boolean",
        "has_fundamentals": "boolean",
        "has_direction_model": "boolean",
        "has_return_model": "boolean",
        "has_risk": "boolean",
        "report_markdown": "string",
    },
)

# Tables maintained by the streaming jobs.

_VERSION_TYPES = {"run_date": "date", "ingest_seq": "bigint"}

PRICE_VERSIONS = Table(
    "price_versions",
    key=PRICE_KEY,
    types={**_PRICE_DAY, **_VERSION_TYPES},
    bucketed=True,
)
STREAMED_CHANGES = Table(
    "streamed_changes", key=PRICE_CHANGES.key, types=PRICE_CHANGES.types
)
LATEST_QUOTES = Table(
    "latest_quotes",
    key=("ticker",),
    types={**_PRICE_DAY, **_PRICE_TYPES, **_VERSION_TYPES},
)
FILING_VERSIONS = Table(
    "filing_versions",
    key=FILING_KEY,
    types={
        **{name: COMPANY_FUNDAMENTALS.types[name] for name in FILING_KEY},
        "fetched_at": "timestamp_ntz",
        "doc_id": "bigint",
    },
    bucketed=True,
)
LATEST_RETURN_FORECASTS = Table(
    "latest_return_forecasts",
    key=("ticker",),
    types={
        "ticker": "string",
        "feature_date": "date",
        "is_complete": "boolean",
        "predicted_return": "double",
        "predicted_direction": "string",
    },
)
CURRENT_RISK = Table(
    "current_risk",
    key=("portfolio_name",),
    types={
        "portfolio_name": "string",
        "last_return_date": "date",
        "observations": "bigint",
        **columns_of_type("double", RISK_MEASURES),
    },
)
FORECAST_OUTCOMES = Table(
    "forecast_outcomes",
    key=("ticker", "prediction_date", "model_name"),
    types={
        "ticker": "string",
        "prediction_date": "date",
        **columns_of_type(
            "string", ("model_name", "predicted_direction", "actual_direction")
        ),
        # The forecast's `created_at`, renamed so that upserts overwrite it.
        "forecast_at": "timestamp_ntz",
        "prediction_id": "bigint",
    },
    bucketed=True,
)
# The version of `ticker_prices` that forecasts without an outcome were last evaluated against.
EVALUATED_PRICE_VERSION = Table("judged_prices", key=(), types={"version": "bigint"})
WEEKLY_ACCURACY = Table(
    "weekly_accuracy",
    key=("model_name", "week_start"),
    types={
        "model_name": "string",
        "week_start": "date",
        **columns_of_type("bigint", ("scored_rows", "correct_rows")),
        "accuracy": "double",
    },
)
JOB_STATUS = Table(
    "job_status",
    key=("job_name",),
    types={
        **columns_of_type("string", ("job_name", "last_status")),
        **columns_of_type("timestamp_ntz", ("last_seen_at", "last_success_at")),
        **columns_of_type("bigint", ("started_rows", "success_rows", "failed_rows")),
    },
)
