"""File system utilities for any storage supported by the session's Hadoop configuration."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
    when,
)

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_TASKS_PER_CORE = 4


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def is_local_path(spark: SparkSession, location: str) -> bool:
    """Return whether a location is on the local file system, not HDFS or an object store."""
    file_system, _ = resolve_hadoop_path(spark, location)
    return file_system.getUri().getScheme() == "file"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob such as `a=*/b=*`, relative to `folder`."""
    file_system, path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    matches = (
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )
    return sorted(
        "/".join(match.split("/")[-1 - pattern.count("/") :]) for match in matches
    )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write a small file atomically by renaming a temporary file. The target must not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    _, temp_path = resolve_hadoop_path(spark, f"{location}.draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"Another writer has created {location}")


def limit_listing_tasks(spark: SparkSession) -> None:
    """Cap partition discovery parallelism to avoid one task per folder, unless already set."""
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is None:
        max_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        spark.conf.set(_LISTING_TASKS_SETTING, max_tasks)


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan to a few tasks per core, as Spark costs each small file at megabytes."""
    return df.coalesce(
        _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )


def input_file_path() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return _url_decode(col("_metadata.file_path"))


def extract_partition_value(path: Column, name: str) -> Column:
    """Extract the value of the last `<name>=<value>` folder in a path, or null if there is none."""
    pattern = rf"(?s).*/{name}=([^/]*)/"
    value = regexp_extract(path, pattern, 1)
    # Spark and Hive use this placeholder for an empty partition value.
    decoded = when(value == "__HIVE_DEFAULT_PARTITION__", "").otherwise(
        _url_decode(value)
    )
    return when(path.rlike(pattern), decoded)


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
