"""Storage for the jobs' Parquet tables, exports and models.

Parquet can't be updated in place, and a Spark job must not overwrite its own input. Every write
therefore goes to a new folder, and is committed only once a versioned marker lists it as active:

    tables/ticker_prices/commit=00000002-<id>/bucket=7/year=2021/
    tables/ticker_prices/_committed/00000002

Partial writes are never visible, and concurrent readers are unaffected. Large tables are
partitioned, and an upsert rewrites only the partitions affected by its batch. Each table supports
one writer at a time. This module deletes nothing; `superseded` lists the folders that can expire.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    pmod,
    year,
)

from tickwright.functions.dates import timestamp_literal
from tickwright.functions.numbers import nullify_non_finite
from tickwright.operators.keyed import (
    Tickers,
    filter_by_tickers,
    filter_by_keys,
    upsert_rows,
    normalise_tickers,
)
from tickwright.schemas import Table
from tickwright.sources import files
from tickwright.sources.tables import (
    conform_to_schema,
    create_dataframe,
    table_path,
    write_parquet,
)

_SEED = "(seed)"


def sanitize_folder_name(label: str) -> str:
    """Convert a label, such as a run time, to a folder name that is valid on any file system."""
    return re.sub(r"[^0-9A-Za-z]", "_", label)


@dataclass(frozen=True)
class _CommitMarker:
    """A table version's active folders, bucket count (0 if unpartitioned) and labelled appends."""

    version: int
    folders: list[str]
    buckets: int = 0
    labels: dict[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class Store:
    """Versioned tables under `root`, optionally seeded from the read-only tables in `seed`.

    A seed table, `<seed>/<name>.parquet`, is read in place and never modified. `buckets` applies
    when a bucketed table is written in full. Use about one bucket per gigabyte, and choose a
    divisor of the shuffle partition count so that each task writes to a single bucket.
    """

    spark: SparkSession
    root: str
    seed: str | None = None
    buckets: int = 8

    def path(self, *parts: str) -> str:
        return "/".join((self.root.rstrip("/"), *parts))

    def export_path(self, name: str) -> str:
        return self.path("exports", name)

    def version(self, table: Table) -> int:
        """Return the commit count. Markers are binary-searched, as listing them scales poorly."""

        def is_marker_missing(version: int) -> bool:
            return not files.exists(self.spark, self._marker_path(table, version))

        upper_bound = 1
        while not is_marker_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_marker_missing
            )
            - 1
        )

    def exists(self, table: Table) -> bool:
        marker = self._marker(table)
        return bool(marker.version or marker.folders)

    def is_empty(self, table: Table) -> bool:
        folders = self._marker(table).folders
        return not folders or self._scan(table, folders).isEmpty()

    def read(self, table: Table, only: DataFrame | None = None) -> DataFrame:
        """Read a snapshot that is unaffected by later writes. A missing table reads as empty.

        NaN and infinities read as null. `only` holds the keys to filter by, must include the first
        key column, and is evaluated twice. Only the buckets for those keys are listed and scanned.
        """
        return filter_by_keys(self._read_buckets(table, only), only).select(
            *table.columns
        )

    def read_tickers(self, table: Table, tickers: Tickers) -> DataFrame:
        """Read a table with `filter_by_tickers` applied, scanning only the matching buckets."""
        if tickers is None:
            return self.read(table)
        ticker_keys = create_dataframe(
            self.spark, table, [{"ticker": t} for t in normalise_tickers(tickers)]
        )
        return filter_by_tickers(self._read_buckets(table, ticker_keys), tickers)

    def written_since(self, table: Table, version: int) -> DataFrame:
        """Read the active folders committed after `version`, a superset of the changed rows."""
        new_folders = [
            f for f in self._marker(table).folders if f >= _commit_prefix(version + 1)
        ]
        return nullify_non_finite(self._scan(table, new_folders).select(*table.columns))

    def appended_for(self, table: Table, label: str) -> DataFrame:
        """Read the rows that were appended with `once_for=label`."""
        return nullify_non_finite(
            self._scan(table, self._marker(table).labels.get(label, []))
        )

    def stored_types(self, table: Table) -> list[tuple[str, str]]:
        """Return column names and types from the table's files rather than its declared schema."""
        paths = self._paths(table, self._marker(table).folders)
        return (
            self.spark.read.parquet(paths[0]).dtypes
            if paths
            else self.read(table).dtypes
        )

    def row_counts(self, tables: Iterable[Table]) -> DataFrame:
        """Return one row per table with its `table_name` and `row_count`."""
        counts = [
            self.read(table).selectExpr(
                f"'{table.name}' AS table_name", "count(*) AS row_count"
            )
            for table in tables
        ]
        return reduce(DataFrame.union, counts)

    def create(self, table: Table) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists(table):
            self._commit(
                table, create_dataframe(self.spark, table), self._marker(table)
            )

    def replace(self, table: Table, rows: DataFrame) -> None:
        buckets = self.buckets if table.bucketed else 0
        self._commit(
            table, rows, replace(self._marker(table), folders=[], buckets=buckets)
        )

    def append(
        self, table: Table, rows: DataFrame, once_for: str | None = None
    ) -> None:
        """Append rows. `once_for` is an idempotency key: a second append with it is a no-op."""
        marker = self._marker(table)
        if once_for not in marker.labels:
            self._commit(table, rows, marker, once_for)

    def append_numbered(
        self, table: Table, rows: DataFrame, once_for: str | None = None
    ) -> None:
        """Append rows with unique surrogate ids above all existing ones. Ids may have gaps."""
        (id_column,) = table.key
        max_id = self.read(table).agg(coalesce(F.max(id_column), lit(0))).scalar()
        new_id = max_id + 1 + monotonically_increasing_id()
        self.append(table, rows.withColumn(id_column, new_id), once_for)

    def upsert(
        self, table: Table, batch: DataFrame, run_time: datetime | None = None
    ) -> None:
        """Upsert a batch by key using `upsert_rows`. Existing keys keep their `created_at`.

        New keys take `created_at` from `run_time` if given, otherwise from the batch. For a
        partitioned table the batch is evaluated twice, so materialise it first if it is expensive.
        """
        if run_time:
            batch = batch.withColumn("created_at", timestamp_literal(run_time))
        batch = conform_to_schema(batch, table)
        if not self._marker(table).buckets and self.is_empty(table):
            self.replace(table, batch)
        else:
            self.rewrite(
                table, batch, lambda existing: upsert_rows(existing, batch, table.key)
            )

    def rewrite(
        self, table: Table, keys: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions containing `keys` by applying `merge` to their existing rows.

        `merge` may only insert or update rows with those keys. Any rows it returns for other
        partitions are assumed to be stored already and are skipped. The commit is atomic.
        """
        marker = self._marker(table)

        def read_and_merge(folders: Sequence[str]) -> DataFrame:
            return merge(self._scan(table, folders).select(*table.columns))

        if not marker.buckets:
            self.replace(table, read_and_merge(marker.folders))
            return
        partition_cols = _partition_columns(table, marker.buckets)
        segments = (
            concat_ws("=", lit(name), value) for name, value in partition_cols.items()
        )
        partition_path = concat_ws("/", *segments)
        if affected_partitions := {
            value for (value,) in keys.select(partition_path).distinct().collect()
        }:
            outdated_folders = _filter_partition_folders(
                marker.folders, affected_partitions, depth=len(partition_cols)
            )
            retained_folders = sorted(set(marker.folders).difference(outdated_folders))
            rows = read_and_merge(outdated_folders).filter(
                partition_path.isin(affected_partitions)
            )
            self._commit(table, rows, replace(marker, folders=retained_folders))

    def compact(self, table: Table) -> None:
        """Rewrite the table as a single commit, using the current `buckets` setting."""
        rows = self.read(table)
        self.replace(table, rows.repartition(table.key[0]) if table.bucketed else rows)

    def superseded(self, table: Table) -> list[str]:
        """List the folders that are no longer active, for a retention job to expire."""
        marker = self._marker(table)
        commits = files.list_names(self.spark, self._folder(table))
        past_commits = [
            c
            for c in commits
            if _commit_prefix(1) <= c < _commit_prefix(marker.version + 1)
        ]
        written_folders = {
            folder
            for commit in past_commits
            for folder in self._leaves(table, commit) or [commit]
        }
        return self._paths(table, sorted(written_folders.difference(marker.folders)))

    def _folder(self, table: Table, *parts: str) -> str:
        return self.path("tables", table.name, *parts)

    def _marker_path(self, table: Table, version: int) -> str:
        return self._folder(table, "_committed", f"{version:08d}")

    def _marker(self, table: Table) -> _CommitMarker:
        if version := self.version(table):
            marker_json = files.read_text(self.spark, self._marker_path(table, version))
            return _CommitMarker(**json.loads(marker_json))
        is_seeded = self.seed and files.exists(self.spark, table_path(self.seed, table))
        return _CommitMarker(0, [_SEED] if is_seeded else [])

    def _paths(self, table: Table, folders: Sequence[str]) -> list[str]:
        seed_paths = (
            [table_path(self.seed, table)] if self.seed and _SEED in folders else []
        )
        return seed_paths + [
            self._folder(table, folder) for folder in folders if folder != _SEED
        ]

    def _leaves(self, table: Table, commit: str) -> list[str]:
        segments = [f"{name}=*" for name in _partition_columns(table, self.buckets)]
        return files.glob_paths(
            self.spark, self._folder(table), "/".join([commit, *segments])
        )

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not (paths := self._paths(table, folders)):
            return create_dataframe(self.spark, table)
        read_options = {"basePath": self._folder(table)} if "/" in folders[0] else {}
        return self.spark.read.schema(table.ddl).options(**read_options).parquet(*paths)

    def _read_buckets(self, table: Table, keys: DataFrame | None) -> DataFrame:
        marker = self._marker(table)
        if keys is None or not marker.buckets:
            rows = self._scan(table, marker.folders)
        else:
            bucket = _partition_columns(table, marker.buckets)["bucket"]
            bucket_ids = [
                value for (value,) in keys.select(bucket).distinct().collect()
            ]
            folders = _filter_partition_folders(
                marker.folders, {f"bucket={value}" for value in bucket_ids}, depth=1
            )
            rows = self._scan(table, folders)
            rows = rows.filter(col("bucket").isin(bucket_ids)) if folders else rows
        return nullify_non_finite(rows.select(*table.columns))

    def _commit(
        self,
        table: Table,
        rows: DataFrame,
        base: _CommitMarker,
        label: str | None = None,
    ) -> None:
        """Write rows to a new folder and commit a marker that adds it to the folders in `base`."""
        commit = f"{_commit_prefix(base.version + 1)}-{uuid.uuid4().hex}"
        partition_cols = _partition_columns(table, base.buckets)
        rows = conform_to_schema(rows, table)
        if partition_cols:
            rows = rows.withColumns(partition_cols).sortWithinPartitions(
                *partition_cols, *table.key
            )
        write_parquet(
            rows, self._folder(table, commit), "zstd", partition_by=list(partition_cols)
        )

        new_folders = self._leaves(table, commit) if partition_cols else [commit]
        labels = base.labels if label is None else base.labels | {label: new_folders}
        marker = _CommitMarker(
            base.version + 1, base.folders + new_folders, base.buckets, labels
        )
        marker_json = json.dumps(asdict(marker))
        files.write_text_atomically(
            self.spark, self._marker_path(table, marker.version), marker_json
        )


def _commit_prefix(version: int) -> str:
    return f"commit={version:08d}"


def _partition_columns(table: Table, buckets: int) -> dict[str, Column]:
    """Return the partition columns: bucket (Spark's shuffle hash) and, for daily tables, year."""
    if not buckets:
        return {}
    bucket = {"bucket": pmod(F.hash(table.key[0]), lit(buckets))}
    return (
        bucket | {"year": year("price_date")} if "price_date" in table.key else bucket
    )


def _filter_partition_folders(
    folders: Sequence[str], partitions: set[str], depth: int
) -> list[str]:
    """Return the folders whose first `depth` partition levels are in `partitions`."""
    return [f for f in folders if "/".join(f.split("/")[1 : depth + 1]) in partitions]
