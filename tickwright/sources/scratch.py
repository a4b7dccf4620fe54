"""Persist intermediate results in the shared checkpoint folder or in executor memory."""

import gc
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit

from tickwright.session import is_local
from tickwright.sources import files
from tickwright.sources.tables import write_parquet

MAX_BROADCAST_BYTES = 64 << 20

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Estimated size of a row with a few numeric columns in a broadcast hash table.
_ROW_BYTES = 64
# Python reports released DataFrame references to the JVM once per second.
_RELEASE_SECONDS = 1.5

_scoped_folders: ContextVar[list[str]] = ContextVar("folders made by materialise")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to every executor."""
    return f"{_get_checkpoint_dir(spark)}/tickwright-{label}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once so that several consumers can reuse it.

    The result is written as Parquet to the shared checkpoint folder, so it survives executor loss,
    supports column pruning, and gives later joins accurate size statistics. It is deleted when the
    enclosing `scratch_scope` exits or, outside a scope, when the application ends.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    # Avoid LZ4: with that codec, Parquet's row group filter fails on dictionaries over 8 kB.
    write_parquet(rows, folder, compression="zstd")
    if (scratch_folders := _scoped_folders.get(None)) is not None:
        scratch_folders.append(folder)
    else:
        file_system, path = files.resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def in_memory(rows: DataFrame, spill: bool = False) -> Iterator[DataFrame]:
    """Cache a DataFrame in memory for a few reads within the block, preserving its partitioning.

    Partitions that are lost or don't fit in executor memory are recomputed on read.
    For many reads, set `spill` to keep partitions that don't fit on the executors' disks instead.
    """
    try:
        yield rows.persist(
            StorageLevel.MEMORY_AND_DISK if spill else StorageLevel.MEMORY_ONLY
        )
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Materialise one side of a join and add a broadcast hint if its estimated size is small.

    `extra_bytes` is the size of a row's strings and arrays. Above `MAX_BROADCAST_BYTES` the side
    is shuffled; as it is a plain scan, adaptive query execution can still split skewed join keys.
    """
    rows = materialise(rows)
    total_extra_bytes = (
        lit(0) if extra_bytes is None else coalesce(F.sum(extra_bytes), lit(0))
    )
    estimated_bytes = rows.agg(count("*") * _ROW_BYTES + total_extra_bytes).first()[0]
    return broadcast(rows) if estimated_bytes <= MAX_BROADCAST_BYTES else rows


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the folders that `materialise` created within the block.

    Wrap work that commits its results before exiting, such as a stage or a micro-batch.
    To keep a result longer, pass it to the yielded function, which materialises in the outer scope.
    """
    scratch_folders: list[str] = []
    outer_context = copy_context()
    token = _scoped_folders.set(scratch_folders)
    try:
        yield lambda rows: outer_context.copy().run(materialise, rows)
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            file_system, path = files.resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files that are no longer referenced by any DataFrame.

    Spark detects them only on garbage collection, which it otherwise triggers every 30 minutes.
    """
    gc.collect()
    time.sleep(_RELEASE_SECONDS)
    spark._jvm.System.gc()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickwright-"))
    return context.getCheckpointDir()
