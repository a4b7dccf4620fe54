"""Read and write Parquet tables using their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickwright.schemas import PRICE_VALUES, Table
from tickwright.sources import files


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its schema."""


def require_columns(
    source: str, available: Sequence[str], required: Iterable[str]
) -> None:
    missing = [column for column in required if column not in available]
    if missing:
        raise MissingColumnsError(f"{source} lacks {missing}; it has {list(available)}")


def table_path(folder: str, table: Table) -> str:
    """Return a table's path in an input folder, either a Parquet file or a folder of them."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(table_path(folder, table))


def read_validated_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read external input, failing on a missing column instead of loading it as nulls."""
    path = table_path(folder, table)
    require_columns(path, spark.read.parquet(path).columns, table.columns)
    return read_table(spark, folder, table)


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, table)
    if files.is_file(spark, path):
        # The file stream source requires a folder or a glob, so match the single file with a glob.
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def write_parquet(
    rows: DataFrame,
    folder: str,
    compression: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write rows as Parquet to a new folder, defaulting to the session's compression codec."""
    # Skip dictionary encoding for computed doubles: unlike prices, they rarely repeat.
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False
        for name, sql_type in rows.dtypes
        if sql_type == "double" and name not in PRICE_VALUES
    }
    rows.write.options(**encoding_options).partitionBy(*partition_by).parquet(
        folder, compression=compression
    )


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in table.types.items()
        )
    )


def create_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[Mapping[str, Any]] = ()
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a log entry. Empty by default."""
    columns = {name: [row.get(name) for row in rows] for name in table.columns}
    return spark.createDataFrame(pa.table(columns), table.ddl)
