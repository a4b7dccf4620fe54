"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.models.estimators import RIDGE
from tickwright.models.tasks import RETURN
from tickwright.plans.indicators import read_feature_rows
from tickwright.plans.saved_models import served_model
from tickwright.plans.training import fit_on_full_dataset
from tickwright.queries.workspace import EARLIER_RUN_TIME, RUN_TIME, create_seeded_store
from tickwright.schemas import (
    COMPANY_FACTS,
    COMPANY_FUNDAMENTALS,
    CURRENT_RISK,
    HOLDINGS,
    JOB_STATUS,
    LATEST_QUOTES,
    LATEST_RETURN_FORECASTS,
    MODEL_PREDICTIONS,
    PRICE_FEED,
    RUN_LOGS,
    TECHNICAL_FEATURES,
    TICKER_DIRECTORY,
    TICKER_PRICES,
    WEEKLY_ACCURACY,
)
from tickwright.sources.store import Store
from tickwright.sources.tables import read_table, stream_table
from tickwright.streaming.filings import start_filings_stream
from tickwright.streaming.monitoring import (
    start_accuracy_stream,
    start_job_status_stream,
)
from tickwright.streaming.price_views import (
    PriceView,
    indicator_view,
    return_forecast_view,
    risk_view,
)
from tickwright.streaming.prices import start_latest_quotes_stream, start_prices_stream


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streaming feed into the prices table."""
    store = create_seeded_store(spark, data_dir)
    _process_available_feed(store, data_dir)
    return store.read(TICKER_PRICES)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored indicators incrementally from the feed, matching a full rebuild."""
    store = create_seeded_store(spark, data_dir)
    view = indicator_view()
    view.ensure_built(store, EARLIER_RUN_TIME)
    _process_available_feed(store, data_dir, view)
    return store.read(TECHNICAL_FEATURES).drop("created_at")


def stream_return_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each ticker's return forecast with a saved ridge model when its prices change."""
    store = create_seeded_store(spark, data_dir)
    fit_on_full_dataset(
        store, RETURN, read_feature_rows(store), RIDGE, EARLIER_RUN_TIME
    )
    _, model = served_model(store, RETURN)
    _process_available_feed(store, data_dir, return_forecast_view(model))
    return store.read(LATEST_RETURN_FORECASTS)


def stream_portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each portfolio's risk measures as new and corrected prices arrive."""
    store = create_seeded_store(spark, data_dir)
    _process_available_feed(
        store, data_dir, risk_view(read_table(spark, data_dir, HOLDINGS))
    )
    return store.read(CURRENT_RISK)


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each ticker's latest quote from the streaming feed."""
    store = create_seeded_store(spark, data_dir)
    start_latest_quotes_stream(
        store, stream_table(spark, data_dir, PRICE_FEED)
    ).awaitTermination()
    return store.read(LATEST_QUOTES).drop("ingest_seq")


def stream_fundamentals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fundamentals from the stream of company facts documents."""
    store = create_seeded_store(spark, data_dir)
    directory_df = read_table(spark, data_dir, TICKER_DIRECTORY)
    documents_df = stream_table(spark, data_dir, COMPANY_FACTS)
    start_filings_stream(store, directory_df, documents_df, RUN_TIME).awaitTermination()
    return store.read(COMPANY_FUNDAMENTALS)


def stream_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's weekly accuracy from the stream of forecasts."""
    store = create_seeded_store(spark, data_dir)
    start_accuracy_stream(
        store, stream_table(spark, data_dir, MODEL_PREDICTIONS)
    ).awaitTermination()
    return store.read(WEEKLY_ACCURACY)


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each scheduled job's status and counts from the stream of log entries."""
    store = create_seeded_store(spark, data_dir)
    start_job_status_stream(
        store, stream_table(spark, data_dir, RUN_LOGS)
    ).awaitTermination()
    return store.read(JOB_STATUS)


def _process_available_feed(store: Store, data_dir: str, *views: PriceView) -> None:
    feed_df = stream_table(store.spark, data_dir, PRICE_FEED)
    start_prices_stream(store, feed_df, views, RUN_TIME).awaitTermination()
    for view in views:
        view.ensure_built(store, RUN_TIME)
