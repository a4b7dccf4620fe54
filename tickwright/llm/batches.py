"""Working on Arrow batches of texts inside a task, a bounded slice at a time."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# A word is a run of anything but ASCII white space, in Spark and in `split_words` alike.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Have Spark hand Python about a slice at a time, unless the session sets its own limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES * 7 // 8)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to at most `limit`; a larger item stands alone."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        reach = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, reach, "right")))
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of whole texts, with null as the empty text."""
    texts = texts.cast(pa.string()).fill_null("")
    for part in slice_by_size(pc.binary_length(texts).to_numpy()):
        yield texts[part]
        # Python workers outlive their tasks, and Arrow would hold on to what it has freed.
        pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    once: bool = False,
) -> Column:
    """A column computed from slices of whole texts, with null as the empty text.

    Bytes that aren't UTF-8 reach the function as replacement characters. Spark repeats a Python
    function inside every other one that reads its result, which `once` forbids.
    """

    def by_slice(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(part) for part in iter_text_slices(texts)])

    by_slice.__name__ = function.__name__
    udf = arrow_udf(by_slice, result_type)
    return (udf.asNondeterministic() if once else udf)(make_valid_utf8(text))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of consecutive runs, the number of its run and its place in that run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - counts_to_offsets(counts)[run]


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each of consecutive runs of rows, which is zero for an empty run."""
    sums = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    filled = counts > 0
    sums[filled] = np.add.reduceat(values, counts_to_offsets(counts)[:-1][filled])
    return sums


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and how many each text has."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


class Words(NamedTuple):
    """The words of some texts: `codes` index `distinct` in reading order, `counts` per text."""

    distinct: pa.Array
    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    coded = lists.flatten().dictionary_encode()
    spelled = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled)
    )
    counts = lists.value_lengths().fill_null(0).to_numpy()
    return Words(coded.dictionary, hashes, coded.indices.to_numpy(), counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers one to one, with the SplitMix64 constants."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
