"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files.

All I/O goes through Spark, so any file system it supports works, and a failed task leaves no
partial output. A task holds one compressed file, which must be under 2 GB, and one record at a
time. The conversion reads each file twice, so that only a narrow index is shuffled by digest.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    struct,
    to_json,
    to_timestamp,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwright.llm import archive_records as records
from tickwright.llm.batches import SLICE_BYTES
from tickwright.sources import files
from tickwright.sources.scratch import broadcast_if_small, materialise

_RECORD_SCHEMA = """path string, offset bigint, record_id string, record_type string, url string,
    date string, http_head string, payload_bytes bigint, payload_digest string, error string"""

# Target output file size, kept small because a reader holds several copies of a file in memory.
FILE_BYTES = 16 << 20
_ROWS_PER_FILE = 16


def get_http_header(name: str) -> Column:
    """Extract a header's value from a record's `http_head`, or null if it is missing or empty."""
    value = regexp_extract("http_head", rf"(?im)^\Q{name}\E:[ \t]*(.*)$", 1)
    return nullif(value, lit(""))


def index_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record in the ARC files under a folder (v1 or v2, optionally gzipped).

    A corrupt segment produces a row with only `path`, `offset` and `error`, and the surrounding
    records are still read. An empty file or folder produces no rows.
    """

    def parse_file(path: str, content: bytes) -> Iterator[dict]:
        for record in records.read_arc_records(content, path):
            row = {"path": path, **record._asdict()}
            if isinstance(record, records.ArcRecord):
                row["http_head"] = record.http_head.decode("latin-1")
                row["payload_bytes"] = len(record.payload)
                row["payload_digest"] = hashlib.sha1(row.pop("payload")).hexdigest()
            yield row

    return _map_files(_read_archive_files(spark, folder), parse_file, _RECORD_SCHEMA)


def convert_arc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 1000,
    preference: Column | None = None,
) -> DataFrame:
    """Write every readable ARC record as a WARC record in a new folder. Returns `index_arc`'s rows.

    HTTP and DNS captures become `response` records, other captures become `resource` records, and
    version blocks become `metadata` records. Record ids and digests are derived from the input,
    so a rerun writes the same records.

    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: one keeps
    its payload and the others become `revisit` records that refer to it. The original is the one
    with the highest `preference`, an expression over the index in which nulls rank lowest. By
    default, the earliest capture is preferred. Ties are broken by the highest record id.
    """

    def convert_file(
        path: str, content: bytes, revisits: list[dict] | None
    ) -> Iterator[dict]:
        originals_by_offset = {revisit["offset"]: revisit for revisit in revisits or ()}
        for record in records.read_arc_records(content, path):
            if isinstance(record, records.ArcRecord):
                warc_record = records.to_warc_record(
                    record, originals_by_offset.get(record.offset)
                )
                yield {"members": records.compress_gzip_member(warc_record)}

    if preference is None:
        preference = -unix_seconds(to_timestamp("date"))
    index = materialise(index_arc(spark, arc_folder))
    revisits = _find_revisits_by_file(index, min_revisit_bytes, preference)
    archives = _read_archive_files(spark, arc_folder).join(revisits, "path", "left")
    write_gzip_members(
        _map_files(archives, convert_file, "members binary"), warc_folder, ".warc.gz"
    )
    return index


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Return one row per record in the WARC files under a folder (optionally gzipped).

    The schema is that of `index_arc`, plus `refers_to` and, if `payloads` is true, `payload`. A
    revisit record has the digest of the payload it refers to and a payload size of 0. Corruption,
    including a block digest mismatch, is reported as in `index_arc`.
    """

    def parse_file(path: str, content: bytes) -> Iterator[dict]:
        for record in records.read_warc_records(content):
            if isinstance(record, records.CorruptSegment):
                yield {"path": path, **record._asdict()}
                continue
            get_header = record.headers.get
            if get_header("warc-type") == "revisit":
                digest = records.parse_sha1_digest(get_header("warc-payload-digest"))
            else:
                digest = hashlib.sha1(record.payload).hexdigest()
            yield {
                "path": path,
                "offset": record.offset,
                "record_id": get_header("warc-record-id"),
                "record_type": get_header("warc-type"),
                "url": get_header("warc-target-uri"),
                "date": get_header("warc-date"),
                "http_head": record.http_head.decode("latin-1"),
                "payload_bytes": len(record.payload),
                "payload_digest": digest,
                "refers_to": get_header("warc-refers-to"),
                "payload": record.payload if payloads else None,
            }

    schema = f"{_RECORD_SCHEMA}, refers_to string" + (
        ", payload binary" if payloads else ""
    )
    return _map_files(_read_archive_files(spark, folder), parse_file, schema)


def write_gzip_members(rows: DataFrame, folder: str, suffix: str) -> None:
    """Concatenate a column of `compress_gzip_member` values into files of about `FILE_BYTES`.

    Spark limits file size by row count, so the members are first packed into rows of similar size.
    The text writer passes bytes through but appends a line separator to each row. Every member
    ends in a zero byte, so that byte is stripped from each row and used as the separator.
    """
    target_row_bytes = FILE_BYTES // _ROWS_PER_FILE

    def pack_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        for batch in batches:
            for member in batch[0].to_pylist():
                if buffer and len(buffer) + len(member) > target_row_bytes:
                    yield pa.record_batch({"members": [bytes(buffer[:-1])]})
                    buffer.clear()
                buffer += member
        if buffer:
            yield pa.record_batch({"members": [bytes(buffer[:-1])]})

    packed = rows.mapInArrow(pack_members, "members binary").select(
        col("members").cast("string")
    )
    writer = packed.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.text(folder, compression="none", lineSep="\0")
    spark = rows.sparkSession
    for name in files.list_names(spark, folder):
        if name.endswith(".txt"):
            file_system, src_path = files.resolve_hadoop_path(spark, f"{folder}/{name}")
            _, dst_path = files.resolve_hadoop_path(
                spark, f"{folder}/{name.removesuffix('.txt')}{suffix}"
            )
            if not file_system.rename(src_path, dst_path):
                raise OSError(f"Could not give {folder}/{name} the suffix {suffix}")


def _find_revisits_by_file(
    index: DataFrame, min_bytes: int, preference: Column
) -> DataFrame:
    """Return, per file, the offsets of the records that become revisits and their originals.

    Each collected list is bounded by the number of records in its file.
    """
    is_large_response = (col("record_type") == "response") & (
        col("payload_bytes") >= min_bytes
    )
    eligible = index.where(is_large_response)
    original = F.max(struct(preference.alias("preference"), "record_id", "url", "date"))
    duplicate_payloads = materialise(
        eligible.groupBy("payload_digest", "payload_bytes")
        .agg(original.alias("original"), count("*").alias("captures"))
        .where("captures > 1")
    )
    revisit = struct("offset", "original.record_id", "original.url", "original.date")
    revisits_by_file = (
        eligible.join(duplicate_payloads, ["payload_digest", "payload_bytes"])
        .where("record_id != original.record_id")
        .groupBy("path")
        .agg(collect_list(revisit).alias("revisits"))
    )
    return broadcast_if_small(revisits_by_file, octet_length(to_json("revisits")))


def _read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(folder).select("path", "content")


def _map_files(
    archives: DataFrame, process_file: Callable[..., Iterable[dict]], columns: str
) -> DataFrame:
    """Call `process_file` with each file's column values and emit its rows in batches of a few MB."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for values in zip(*batch.columns):
                for row in process_file(*(value.as_py() for value in values)):
                    buffer.append(row)
                    buffered_bytes += sum(
                        len(v) for v in row.values() if isinstance(v, (bytes, str))
                    )
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return archives.mapInArrow(process_partition, columns)
