"""Queries that derive financial metrics, ratios and listings from the SEC directory and filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickwright.operators.directory import (
    get_latest_metadata,
    parse_directory_entries,
    resolve_companies,
    get_ticker_universe,
)
from tickwright.operators.facts import (
    select_preferred_series,
    join_figures_to_tickers,
    flatten_facts,
    get_latest_documents,
    pivot_figures,
    find_restatements,
    find_tickers_without_figures,
    find_malformed_documents,
)
from tickwright.operators.fundamentals import (
    FILING_IDENTITY,
    RATIOS,
    filings_as_of,
    with_ratios,
)
from tickwright.operators.keyed import Tickers
from tickwright.operators.price_feed import accepted_rows, find_tickers_without_prices
from tickwright.plans import lookups
from tickwright.plans.filings import (
    export_directory,
    export_filing_records,
    export_filings,
    load_filings,
    summarise_filings,
)
from tickwright.queries.workspace import RUN_TIME, create_seeded_store
from tickwright.schemas import (
    COMPANY_FACTS,
    COMPANY_FUNDAMENTALS,
    PRICE_FEED,
    SEC_COMPANY_METADATA,
    SKIPPED_TICKERS,
    STOCKS,
    TICKER_DIRECTORY,
    TICKER_PRICES,
    UNREADABLE_DOCUMENTS,
)
from tickwright.sources.exports import write_csv
from tickwright.sources.store import Store
from tickwright.sources.tables import read_validated_table, read_table


def ingest_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and export the directory and documents, then return the stored fundamentals."""
    store = create_seeded_store(spark, data_dir)
    export_filings(store, _load_raw_filings(store, data_dir))
    return store.read(COMPANY_FUNDAMENTALS)


def fundamental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return each ticker's latest stored report with four ratios."""
    return summarise_filings(create_seeded_store(spark, data_dir))


def filings_to_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw documents, then summarise each ticker's latest report."""
    store = create_seeded_store(spark, data_dir)
    _load_raw_filings(store, data_dir)
    return summarise_filings(store)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return registered tickers that price or filing ingestion would skip, and why."""
    store = create_seeded_store(spark, data_dir)
    valid_prices = accepted_rows(read_table(spark, data_dir, PRICE_FEED))
    missing_prices = find_tickers_without_prices(
        get_ticker_universe(store.read(STOCKS)), valid_prices
    )
    missing_filings = find_tickers_without_figures(
        resolve_cik(spark, data_dir), _read_preferred_series(spark, data_dir)
    )
    skipped = missing_prices.withColumn("stage", lit("prices")).union(
        missing_filings.withColumn("stage", lit("filings"))
    )
    store.replace(SKIPPED_TICKERS, skipped)
    return store.read(SKIPPED_TICKERS)


def ticker_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the directory as rows of ticker, zero-padded CIK and company name."""
    entries = _read_directory_entries(spark, data_dir)
    export_directory(create_seeded_store(spark, data_dir), entries)
    return entries


def resolve_cik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each registered ticker's CIK and company name from its first directory entry."""
    tickers = get_ticker_universe(read_table(spark, data_dir, STOCKS))
    return resolve_companies(tickers, _read_directory_entries(spark, data_dir))


def upsert_company_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each registered ticker's CIK and official name, then return the metadata table."""
    store = create_seeded_store(spark, data_dir)
    metadata = get_latest_metadata(
        get_ticker_universe(store.read(STOCKS)),
        _read_directory_entries(spark, data_dir),
    )
    store.upsert(SEC_COMPANY_METADATA, metadata, RUN_TIME)
    return store.read(SEC_COMPANY_METADATA)


def flatten_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each company's latest document into fact rows and quarantine malformed documents."""
    documents = _read_latest_documents(spark, data_dir)
    create_seeded_store(spark, data_dir).replace(
        UNREADABLE_DOCUMENTS, find_malformed_documents(documents)
    )
    return flatten_facts(documents)


def select_fact_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected tag, unit and fact count for each company and financial metric."""
    preferred_series = _read_preferred_series(spark, data_dir).filter(
        "field IS NOT NULL"
    )
    count_expr = "bigint(coalesce(array_size(facts), 0)) AS fact_count"
    return preferred_series.selectExpr("cik", "field", "tag", "unit", count_expr)


def pivot_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot facts into eight metrics per ticker and filing period, preferring the latest filing."""
    return _pivot_by_ticker(spark, data_dir, independent_fields=False)


def pivot_fundamentals_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each metric independently so that a partial restatement preserves the others."""
    return _pivot_by_ticker(spark, data_dir, independent_fields=True)


def filing_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's metrics restated by a later filing, with the old and new values."""
    restatements = find_restatements(
        select_preferred_series(
            _read_latest_documents(spark, data_dir), with_spans=True
        )
    )
    return join_figures_to_tickers(resolve_cik(spark, data_dir), restatements)


def fundamental_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin, leverage, return and equity ratios for every stored filing."""
    return with_ratios(_read_filings(spark, data_dir)).select(
        "ticker", *FILING_IDENTITY, *RATIOS
    )


def point_in_time_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join prices to the latest report and ratios as of each date, avoiding look-ahead bias."""
    return filings_as_of(
        read_table(spark, data_dir, TICKER_PRICES), _read_filings(spark, data_dir)
    )


def recent_fundamentals(
    spark: SparkSession, data_dir: str, tickers: Tickers = None, limit: int = 5
) -> DataFrame:
    """Return the latest `limit` stored filings for each ticker."""
    return lookups.recent_fundamentals(
        create_seeded_store(spark, data_dir), tickers, limit
    )


def fundamentals_listing(
    spark: SparkSession, data_dir: str, limit: int = 40
) -> DataFrame:
    """Export company metadata and return the first `limit` stored filings to spot-check a load."""
    store = create_seeded_store(spark, data_dir)
    output_path = store.export_path(SEC_COMPANY_METADATA.name)
    write_csv(store.read(SEC_COMPANY_METADATA), output_path, order=["ticker"])
    return lookups.fundamentals_listing(store, limit)


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored filings as JSON lines with explicit nulls, and read them back."""
    return export_filing_records(create_seeded_store(spark, data_dir))


def stock_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered stock's name (preferring the SEC name), sector and industry."""
    return lookups.stock_directory(create_seeded_store(spark, data_dir))


def _load_raw_filings(store: Store, data_dir: str) -> DataFrame:
    pages = read_validated_table(store.spark, data_dir, TICKER_DIRECTORY)
    return load_filings(
        store,
        pages,
        read_validated_table(store.spark, data_dir, COMPANY_FACTS),
        RUN_TIME,
    )


def _read_directory_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_directory_entries(read_table(spark, data_dir, TICKER_DIRECTORY))


def _read_latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_documents(read_table(spark, data_dir, COMPANY_FACTS))


def _read_preferred_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_preferred_series(_read_latest_documents(spark, data_dir))


def _pivot_by_ticker(
    spark: SparkSession, data_dir: str, independent_fields: bool
) -> DataFrame:
    figures = pivot_figures(_read_preferred_series(spark, data_dir), independent_fields)
    return join_figures_to_tickers(
        resolve_cik(spark, data_dir), figures.drop("fetched_at", "doc_id")
    )


def _read_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMPANY_FUNDAMENTALS)
