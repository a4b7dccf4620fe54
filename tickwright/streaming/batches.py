"""Helpers for writing a stream to the store in micro-batches.

Spark replays any batch that was in progress when a stream stopped, so every handler is
idempotent. The streams use no watermarks, so corrections are applied however late they arrive.
Per-key state is kept in stored tables rather than in executor memory.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from tickwright.schemas import Table
from tickwright.sources.scratch import materialise, scratch_scope
from tickwright.sources.store import Store


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream `name`, checkpointing in the same store as its target tables.

    With a trigger `interval` such as "1 minute", the query keeps running. Otherwise it processes
    all available data and stops.
    """

    def process_batch_with_cleanup(batch: DataFrame, _: int) -> None:
        with scratch_scope(store.spark):
            process_batch(batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.path("checkpoints", name))
        .foreachBatch(process_batch_with_cleanup)
        .trigger(**trigger)
        .start()
    )


def drop_stale_rows(
    batch: DataFrame, store: Store, table: Table, version: Column
) -> DataFrame:
    """Drop rows of a materialised batch whose key is already stored with a greater `version`.

    Rows with an equal version are kept, so a replayed batch is fully reprocessed.
    """
    if not store.exists(table):
        return batch
    existing_rows = store.read(table, only=batch.select(*table.key))
    stored_versions = existing_rows.select(*table.key, version.alias("stored_version"))
    is_current = isnull("stored_version") | (version >= col("stored_version"))
    current_rows = batch.join(stored_versions, list(table.key), "left").filter(
        is_current
    )
    return materialise(current_rows.select(*batch.columns))
