"""CSV, JSON and text exports that round-trip without data loss.

Each export overwrites its output folder, so use a separate folder per export.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    monotonically_increasing_id,
    octet_length,
    substring_index,
    url_encode,
)

from tickwright.functions.numbers import nullify_non_finite
from tickwright.operators.skew import get_shuffle_partitions, repartition_by_key
from tickwright.schemas import Table
from tickwright.sources import files
from tickwright.sources.scratch import broadcast_if_small, materialise
from tickwright.sources.subfolders import write_subfolders
from tickwright.sources.tables import create_dataframe

# RFC 4180 quoting, preserving leading and trailing whitespace and embedded line breaks.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An empty field still reads as null; a custom null marker preserves "" as an empty string.
_UNUSED_NULL_MARKER = "\0null\0"

# In numeric data, short matches are coincidental and cost more bits than they save, so skip them.
_GZIP = {
    "compression": "gzip",
    "zlib.compress.strategy": "FILTERED",
    "zlib.compress.level": "FOUR",
}

# Spark zero-pads part file numbers to five digits, so more files would sort incorrectly by name.
_MAX_ORDERED_FILES = 100_000


def sort_for_export(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows so that the output is globally ordered when read in filename order."""
    if get_shuffle_partitions(rows.sparkSession) <= _MAX_ORDERED_FILES:
        return rows.orderBy(*order)
    return rows.repartitionByRange(_MAX_ORDERED_FILES, *order).sortWithinPartitions(
        *order
    )


def write_csv(
    rows: DataFrame, folder: str, order: Sequence[str] = (), gzipped: bool = False
) -> None:
    """Write CSV with a header. If `order` is set, rows are sorted across files in name order."""
    output_df = sort_for_export(rows, order) if order else rows
    options = CSV_DIALECT | (_GZIP if gzipped else {})
    nullify_non_finite(output_df).write.options(**options).csv(folder, mode="overwrite")


def write_csv_per_ticker(rows: DataFrame, folder: str) -> None:
    """Write one CSV file with a header per ticker, under `symbol=<ticker>/`."""
    write_subfolders(
        _repartition_by_symbol(nullify_non_finite(rows)),
        folder,
        ["symbol"],
        CSV_DIALECT,
    )


def read_csv(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a CSV export, or return an empty DataFrame if the folder does not exist."""
    if not files.exists(spark, folder):
        return create_dataframe(spark, table)
    reader = spark.read.schema(table.ddl).options(**CSV_DIALECT)
    return reader.csv(folder, nullValue=_UNUSED_NULL_MARKER)


def with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` to a file scan, numbering rows across files in name order."""
    return assign_line_numbers(with_file_position(scan_df)).select(
        "line_no", *scan_df.columns
    )


def with_file_position(scan_df: DataFrame) -> DataFrame:
    """Add each row's source `file`, input `split` offset and position in the split (`place`)."""
    return scan_df.withColumns(
        {
            "file": files.input_file_path(),
            "split": col("_metadata.file_block_start"),
            "place": monotonically_increasing_id(),
        }
    )


def assign_line_numbers(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based `line_no` per `partition_by` group to the output of `with_file_position`.

    `place` values are consecutive within a split, but their starting value depends on how the
    scan packs files into tasks, so the scan is materialised once. Only one row per split then
    needs to be sorted.
    """
    df = materialise(df)
    file_window = Window.partitionBy(*partition_by).orderBy(
        substring_index("file", "/", -1), "file", "split"
    )
    offsets_df = (
        df.groupBy(*partition_by, "file", "split")
        .agg(count("*").alias("rows"), F.max("place").alias("last_place"))
        .select(
            "file",
            "split",
            (F.sum("rows").over(file_window) - col("last_place")).alias("shift"),
        )
    )
    joined_df = df.join(
        broadcast_if_small(offsets_df, octet_length("file")), ["file", "split"]
    )
    return joined_df.withColumn("line_no", col("place") + col("shift")).drop("shift")


def write_json_lines(rows: DataFrame, folder: str) -> None:
    """Write one JSON object per row, with missing values as explicit nulls."""
    nullify_non_finite(rows).write.json(
        folder, mode="overwrite", ignoreNullFields=False
    )


def read_json_lines(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read JSON lines using the table's schema, keeping each raw line in `record`."""
    lines_df = spark.read.text(folder).toDF("record")
    return lines_df.withColumn("parsed", from_json("record", table.ddl)).select(
        "parsed.*", "record"
    )


def write_text(rows: DataFrame, text: str, folder: str, name: str) -> None:
    """Write the `text` column as text files partitioned by `name`, under `<name>=<value>/`."""
    write_subfolders(rows.select(name, text), folder, [name])


def write_text_per_ticker(rows: DataFrame, text: str, folder: str) -> None:
    """Write the `text` column as one text file per ticker, under `symbol=<ticker>/`."""
    write_text(_repartition_by_symbol(rows), text, folder, "symbol")


def _repartition_by_symbol(rows: DataFrame) -> DataFrame:
    # Partition by a URL-encoded copy so that paths are always valid and `ticker` stays in the file.
    return repartition_by_key(rows.withColumn("symbol", url_encode("ticker")), "symbol")
