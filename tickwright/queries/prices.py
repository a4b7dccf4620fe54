"""Queries that load, validate and export daily prices."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators.price_feed import (
    accepted_rows,
    summarise_corrections,
    estimate_coverage_by_run,
    get_first_deliveries,
    deduplicate_prices,
)
from tickwright.plans import lookups
from tickwright.plans.prices import (
    export_prices,
    load_prices,
    quarantine,
    register_tickers,
)
from tickwright.queries.workspace import RUN_TIME, create_seeded_store
from tickwright.schemas import PRICE_FEED, PRICE_QUARANTINE, STOCKS, TICKER_PRICES
from tickwright.sources.exports import with_line_numbers
from tickwright.sources.tables import read_validated_table, read_table


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed and return the updated prices table."""
    store = create_seeded_store(spark, data_dir)
    load_prices(store, read_validated_table(spark, data_dir, PRICE_FEED), RUN_TIME)
    return store.read(TICKER_PRICES)


def clean_price_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each refresh run's batch by ticker and date, keeping the first delivery."""
    return get_first_deliveries(accepted_rows(read_table(spark, data_dir, PRICE_FEED)))


def price_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed rows and return them with their rejection reasons."""
    store = create_seeded_store(spark, data_dir)
    quarantine(store, read_validated_table(spark, data_dir, PRICE_FEED))
    rejected_df = store.read(PRICE_QUARANTINE)
    return rejected_df.select("ingest_seq", "run_date", "ticker", "raw_date", "reason")


def register_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new tickers from the feed and return the stocks table with an `is_new` flag."""
    store = create_seeded_store(spark, data_dir)
    existing_df = store.read(STOCKS).selectExpr("ticker", "false AS is_new")
    register_tickers(
        store, accepted_rows(read_table(spark, data_dir, PRICE_FEED)), RUN_TIME
    )
    return (
        store.read(STOCKS).join(existing_df, "ticker", "left").fillna({"is_new": True})
    )


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rows a load would insert or update for each ticker, as a dry run."""
    deduplicated_df = deduplicate_prices(
        accepted_rows(read_table(spark, data_dir, PRICE_FEED))
    )
    return summarise_corrections(
        deduplicated_df, read_table(spark, data_dir, TICKER_PRICES)
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct tickers and ticker-days in each run, as a pre-load check."""
    return estimate_coverage_by_run(read_table(spark, data_dir, PRICE_FEED))


def check_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, gaps and invalid values in the stored prices for each ticker."""
    return lookups.check_prices(create_seeded_store(spark, data_dir))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each ticker's stored prices, for backfilling."""
    return lookups.price_gaps(create_seeded_store(spark, data_dir))


def export_prices_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored prices as sorted CSV and read them back with a `line_no` column."""
    return with_line_numbers(export_prices(create_seeded_store(spark, data_dir)))
