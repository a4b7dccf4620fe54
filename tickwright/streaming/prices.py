"""Stream the price feed into the price table and its derived tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from tickwright.functions.dates import utc_now
from tickwright.operators.market import get_latest_per_ticker
from tickwright.operators.price_feed import (
    accepted_rows,
    delivery_precedence,
    get_latest_quotes,
    deduplicate_prices,
)
from tickwright.plans.prices import (
    mark_applied,
    merge_changed_prices,
    pending_changes,
    quarantine,
    register_tickers,
)
from tickwright.schemas import (
    LATEST_QUOTES,
    PRICE_VERSIONS,
    STREAMED_CHANGES,
    TICKER_PRICES,
)
from tickwright.session import run_concurrently
from tickwright.sources.scratch import materialise
from tickwright.sources.store import Store
from tickwright.streaming.batches import drop_stale_rows, start_stream
from tickwright.streaming.price_views import PriceView


def start_prices_stream(
    store: Store,
    feed: DataFrame,
    views: Sequence[PriceView] = (),
    run_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming feed into `ticker_prices`, with the same result as a single batch load.

    `price_versions` tracks each price's source delivery, so a late row from an older run never
    overwrites a newer one. Redelivering unchanged values neither writes prices nor refreshes
    views. Views are refreshed on every change; pass the same `views` on every restart. New rows
    are timestamped with `run_time`, defaulting to the batch's processing time.
    """

    def process_batch(batch: DataFrame) -> None:
        batch_time = run_time or utc_now()
        _merge_batch(store, batch, batch_time)
        if not views:
            return
        changes = pending_changes(store, STREAMED_CHANGES).filter(
            "recompute_from IS NOT NULL"
        )
        has_changes = not changes.isEmpty()
        for view in views:
            if store.is_empty(view.table):
                view.update(store, None, batch_time)
            elif has_changes:
                view.update(store, changes, batch_time)
        mark_applied(store, STREAMED_CHANGES)

    return start_stream(store, TICKER_PRICES.name, feed, process_batch, interval)


def start_latest_quotes_stream(
    store: Store, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's latest price row in `latest_quotes`, seeded from the stored prices.

    Price history is read only for seeding, so this stream can use a much shorter trigger interval.
    """
    if not store.exists(LATEST_QUOTES):
        latest_prices = get_latest_per_ticker(store.read(TICKER_PRICES))
        # With null delivery metadata, a seeded row ranks below any feed row for the same date.
        initial_quotes = latest_prices.withColumns(
            {"run_date": lit(None), "ingest_seq": lit(None)}
        )
        store.replace(LATEST_QUOTES, initial_quotes)

    def process_batch(batch: DataFrame) -> None:
        version = struct("price_date", delivery_precedence().alias("delivery"))
        quotes = materialise(get_latest_quotes(accepted_rows(batch)))
        store.upsert(
            LATEST_QUOTES, drop_stale_rows(quotes, store, LATEST_QUOTES, version)
        )

    return start_stream(store, LATEST_QUOTES.name, feed, process_batch, interval)


def _merge_batch(store: Store, batch: DataFrame, run_time: datetime) -> None:
    """Upsert a batch's prices, skipping any already stored from a higher-precedence delivery."""

    def select_updates() -> DataFrame:
        deduplicated = materialise(deduplicate_prices(accepted_rows(batch)))
        return drop_stale_rows(
            deduplicated, store, PRICE_VERSIONS, delivery_precedence()
        )

    updates, _ = run_concurrently(
        store.spark, select_updates, lambda: quarantine(store, batch)
    )
    run_concurrently(
        store.spark,
        lambda: merge_changed_prices(store, updates, run_time, STREAMED_CHANGES),
        lambda: store.upsert(PRICE_VERSIONS, updates),
        lambda: register_tickers(store, updates, run_time),
    )
