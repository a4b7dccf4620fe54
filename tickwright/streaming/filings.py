"""Stream company documents into the fundamentals table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tickwright.functions.dates import utc_now
from tickwright.operators.directory import (
    parse_directory_entries,
    resolve_companies,
    get_ticker_universe,
)
from tickwright.operators.facts import (
    select_preferred_series,
    join_figures_to_tickers,
    pivot_figures,
)
from tickwright.operators.keyed import first_per_key
from tickwright.operators.skew import repartition_by_key
from tickwright.schemas import (
    COMPANY_FUNDAMENTALS,
    FILING_KEY,
    FILING_VERSIONS,
    STOCKS,
    UNREADABLE_DOCUMENTS,
)
from tickwright.session import run_concurrently
from tickwright.sources.scratch import materialise
from tickwright.sources.store import Store
from tickwright.streaming.batches import drop_stale_rows, start_stream


def start_filings_stream(
    store: Store,
    directory_pages: DataFrame,
    documents: DataFrame,
    run_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert figures from incoming documents, keeping the latest fetched version of each filing.

    `filing_versions` tracks each filing's source document, so an older fetch that arrives late
    only adds filings that are missing from newer ones. Unreadable documents are written to
    `unreadable_documents`. Tickers and their CIKs are resolved once, when the stream starts.
    """
    tickers = get_ticker_universe(store.read(STOCKS))
    companies = materialise(
        resolve_companies(tickers, parse_directory_entries(directory_pages))
    )

    def process_batch(batch: DataFrame) -> None:
        version = struct("fetched_at", "doc_id")
        series = materialise(
            select_preferred_series(repartition_by_key(batch, "doc_id"))
        )
        dedup_key = ["cik", *FILING_KEY[1:]]
        latest_filings = first_per_key(
            pivot_figures(series), dedup_key, [version.desc()]
        )
        figures = materialise(join_figures_to_tickers(companies, latest_filings))
        updates = drop_stale_rows(figures, store, FILING_VERSIONS, version)
        unreadable = batch.join(series.filter("NOT is_readable"), "doc_id", "left_semi")
        run_concurrently(
            store.spark,
            lambda: store.upsert(COMPANY_FUNDAMENTALS, updates, run_time or utc_now()),
            lambda: store.upsert(FILING_VERSIONS, updates),
            lambda: store.upsert(UNREADABLE_DOCUMENTS, unreadable),
        )

    return start_stream(
        store, COMPANY_FUNDAMENTALS.name, documents, process_batch, interval
    )
