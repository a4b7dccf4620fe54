"""Near-duplicate document detection using Jaccard similarity over word n-grams.

1. Deduplicate documents with identical n-gram sets, keeping one representative and a count.
2. Shuffle the MinHash band hashes to find LSH buckets that contain more than one text.
3. Pack those texts into size-bounded blocks, co-locating likely matches.
4. Pair up blocks that share a bucket. Each block pair is one unit of work, which verifies
   candidates on their full n-gram sets and emits one row per text, never one per text pair.
5. Group the links into duplicate classes with connected components.

Bucket sizes are not capped. A near-duplicate group that overflows a block is first compared with
its centroid. Jaccard distance is a metric, so the texts within half the maximum distance of the
centroid (the group's core) are all linked to each other. Their links are counted without pairwise
comparison, which keeps the work on such a group linear.

A group may also overflow because unrelated texts share a passage. To handle this, we count each
text's exclusive n-grams: those found in no other text of the oversized groups. This gives an upper
bound on its similarity to the others, and block pairs whose bound is below the threshold are pruned.

The texts are scanned twice: to compute sketches and to pack blocks. All later steps read the blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tickwright.llm import minhash
from tickwright.llm.batches import (
    to_list_array,
    map_texts,
    matrix_to_list_array,
    iter_text_slices,
)
from tickwright.llm.duplicate_classes import (
    group_exact_duplicates,
    connected_components,
    build_clique_links,
    assign_duplicate_classes,
    local_connected_components,
)
from tickwright.operators.skew import repartition_by_key
from tickwright.sources.scratch import broadcast_if_small, materialise

_SKETCH_TYPE = "struct<fingerprint: binary, n_grams: bigint, buckets: array<bigint>>"
_BLOCK_SCHEMA = "home bigint, parts bigint, side bigint, tier int, packed binary"


class _PruningTier(IntEnum):
    """Tier based on exclusive n-grams. Two tiers can link if their sum is below `ISOLATED`."""

    UNCOUNTED = -1
    CLOSE = 0
    DISTANT = 1
    ISOLATED = 2


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard similarity join.

    `recall` is the probability of finding a pair exactly at `threshold`, and is higher for more
    similar pairs. A block holds about `block_texts` texts or `block_grams` n-grams, whichever
    limit is reached first.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 1024
    block_grams: int = 1 << 20
    seed: int = 0


def jaccard_classes(
    documents_df: DataFrame,
    settings: JoinSettings = JoinSettings(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its integer key, `class_id`, `n_links` and `kept`.

    Documents are linked if their similarity is at least the threshold. `n_links` counts a
    document's direct matches, `class_id` is the minimum key in its connected component, and the
    document with that key is kept. Case and punctuation are not normalised.

    A text shorter than an n-gram only matches texts with the same words, and a null or blank text
    matches nothing. Rows with a null key are dropped. Rows that share a key count as one document;
    if their texts differ, one is chosen by hash. No other column is read.
    """
    members_df = _cluster_texts(
        documents_df.select(key_col, text_col).toDF("id", "text"), settings
    )
    return members_df.select(col("id").alias(key_col), "class_id", "n_links", "kept")


def drop_near_duplicates(
    documents_df: DataFrame,
    settings: JoinSettings = JoinSettings(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that `jaccard_classes` keeps, with all their columns.

    Rows with a null key are retained. Rows that share a kept key are deduplicated to the one that
    sorts first.
    """
    members_df = _cluster_texts(
        documents_df.select(key_col, text_col).toDF("id", "text"), settings
    )
    keyed_df = documents_df.select(
        col(key_col).alias("id"), struct("*").alias("document")
    )
    duplicates_df = broadcast_if_small(
        members_df.filter("NOT kept OR n_rows > 1").select("id", "kept")
    )
    result_df = keyed_df.join(duplicates_df, "id", "left_anti")
    repeated_keys_df = duplicates_df.filter("kept")
    if not repeated_keys_df.isEmpty():
        first_document = min_by("document", to_json("document")).alias("document")
        result_df = result_df.union(
            keyed_df.join(repeated_keys_df, "id", "left_semi")
            .groupBy("id")
            .agg(first_document)
        )
    return result_df.select("document.*")


def _cluster_texts(texts_df: DataFrame, settings: JoinSettings) -> DataFrame:
    texts_df = texts_df.withColumn("id", col("id").cast("bigint"))
    exact_groups = group_exact_duplicates(
        materialise(_compute_sketches(texts_df, settings))
    )
    postings_df = _find_shared_buckets(exact_groups.originals)
    # Almost all near-duplicates share a bucket with their group's minimum id, used as their `home`.
    defaults = {"is_core": False, "tier": _PruningTier.UNCOUNTED.value}
    homes_df = postings_df.groupBy("id").agg(
        F.min("first").alias("home"),
        *(lit(value).alias(c) for c, value in defaults.items())
    )
    assignments_df = _assign_blocks(
        exact_groups.originals.drop("buckets").join(homes_df, "id"), settings
    )
    blocks_df = _pack_blocks(texts_df, assignments_df, settings)

    oversized_df = blocks_df.filter("parts > 1")
    if not oversized_df.isEmpty():
        tiers_df = _assign_cores_and_tiers(
            assignments_df.filter("parts > 1"), oversized_df, settings.threshold
        )
        annotated_df = (
            assignments_df.drop(*defaults).join(tiers_df, "id", "left").fillna(defaults)
        )
        assignments_df = _assign_blocks(annotated_df, settings)
        blocks_df = blocks_df.filter("parts = 1").union(
            _repack_blocks(oversized_df, assignments_df)
        )

    block_pairs_df = _build_candidate_block_pairs(
        postings_df, assignments_df, blocks_df
    )
    core_links_df = build_clique_links(assignments_df.filter("is_core"), "home")
    links_df = materialise(
        _verify_block_pairs(block_pairs_df, settings.threshold).union(core_links_df)
    )
    return assign_duplicate_classes(
        exact_groups.members, connected_components(links_df), links_df
    )


def _compute_sketches(texts_df: DataFrame, settings: JoinSettings) -> DataFrame:
    banding = minhash.choose_banding(
        settings.threshold, settings.recall, settings.max_hashes
    )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        ngram_sets = minhash.compute_ngram_sets(texts, settings.n)
        columns = {
            "fingerprint": pa.array(map(minhash.fingerprint, ngram_sets), pa.binary()),
            "n_grams": pa.array(map(len, ngram_sets), pa.int64()),
            "buckets": matrix_to_list_array(
                minhash.compute_band_hashes(ngram_sets, banding, settings.seed)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    sketches_df = texts_df.select(
        "id", map_texts("text", sketch_batch, _SKETCH_TYPE).alias("sketch")
    )
    return sketches_df.select("id", "sketch.*")


def _find_shared_buckets(originals_df: DataFrame) -> DataFrame:
    """Return `id`, `bucket` and `first` (the bucket's minimum id) for buckets with multiple texts."""
    postings_df = originals_df.select("id", explode("buckets").alias("bucket"))
    shared_buckets_df = (
        postings_df.groupBy("bucket")
        .agg(F.min("id").alias("first"), count("*").alias("texts"))
        .filter("texts > 1")
    )
    return materialise(
        postings_df.join(broadcast_if_small(shared_buckets_df.drop("texts")), "bucket")
    )


def _assign_blocks(candidates_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each text a `block`, splitting each (`home`, `is_core`, `tier`) group into `parts`.

    Blocks with the same `side` are never paired. All blocks of a core share one side, and every
    other block has its own.
    """
    group_cols = ["home", "is_core", "tier"]
    candidates_df = materialise(
        candidates_df.select("id", "fingerprint", "n_grams", "copies", *group_cols)
    )
    effective_size = greatest(
        "n_grams", lit(settings.block_grams // settings.block_texts)
    )
    num_parts = ceil(F.sum(effective_size) / settings.block_grams).alias("parts")
    oversized_df = broadcast_if_small(
        candidates_df.groupBy(*group_cols).agg(num_parts).filter("parts > 1")
    )
    return broadcast_if_small(
        candidates_df.join(oversized_df, group_cols, "left")
        .fillna({"parts": 1})
        .withColumn("block", xxhash64(*group_cols, pmod(xxhash64("id"), "parts")))
        .withColumn(
            "side", when(col("is_core"), xxhash64("home")).otherwise(col("block"))
        ),
        extra_bytes=lit(64),
    )


def _pack_blocks(
    texts_df: DataFrame, assignments_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Pack the texts' n-gram sets into one row per block.

    The sorted sets of near-duplicates compress to roughly the size of their differences.
    """

    def pack(rows: pa.Table) -> pa.Table:
        chunks = iter_text_slices(rows["text"].combine_chunks())
        ngram_sets = [
            grams
            for chunk in chunks
            for grams in minhash.compute_ngram_sets(chunk, settings.n)
        ]
        # Deduplicate by id, keeping a row whose text matches the sketch's fingerprint.
        records = zip(
            rows["id"].to_pylist(), rows["fingerprint"].to_pylist(), ngram_sets
        )
        index_by_id = {
            doc_id: index
            for index, (doc_id, expected, grams) in enumerate(records)
            if minhash.fingerprint(grams) == expected
        }
        indices = list(index_by_id.values())
        ngram_sets = [ngram_sets[index] for index in indices]
        grams = to_list_array(
            np.concatenate(ngram_sets),
            np.array([len(ngram_set) for ngram_set in ngram_sets]),
        )
        return rows.select(["id", "copies"]).take(indices).append_column("grams", grams)

    return _aggregate_blocks(
        texts_df.join(assignments_df, "id").withColumn("text", make_valid_utf8("text")),
        pack,
    )


def _repack_blocks(blocks_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Repack n-gram sets into their newly assigned blocks. Hashes pass through Spark as signed."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in map(_deserialise, batch["packed"].to_pylist()):
                grams = block["grams"].view(pa.list_(pa.int64()))
                yield pa.record_batch({"id": block["id"], "grams": grams})

    def pack(rows: pa.Table) -> pa.Table:
        grams = rows["grams"].combine_chunks().view(pa.list_(pa.uint64()))
        return rows.select(["id", "copies"]).append_column("grams", grams)

    ngram_sets_df = blocks_df.select("packed").mapInArrow(
        unpack, "id bigint, grams array<bigint>"
    )
    return _aggregate_blocks(ngram_sets_df.join(assignments_df, "id"), pack)


def _aggregate_blocks(
    members_df: DataFrame, pack: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Return one row per `block`, serialising the `id`, `copies` and `grams` built by `pack`."""

    def build_block_row(rows: pa.Table) -> pa.Table:
        metadata = rows.select(["home", "parts", "side", "tier"])[:1]
        return metadata.append_column("packed", [[_serialise(pack(rows))]])

    by_block = repartition_by_key(members_df, "block").groupBy("block")
    return materialise(by_block.applyInArrow(build_block_row, _BLOCK_SCHEMA))


def _assign_cores_and_tiers(
    members_df: DataFrame, blocks_df: DataFrame, threshold: float
) -> DataFrame:
    """Return `id`, `is_core` and `tier` for each member of the given blocks.

    Exclusive n-grams add to every union but to no intersection. An `ISOLATED` text has too many to
    reach the threshold with any text in these blocks, and a `DISTANT` text has too many to reach
    it with another `DISTANT` text.
    """
    exclusive_count = col("own_grams")
    is_core = col("is_core")
    shared_count = col("n_grams") - exclusive_count
    tier = (
        when(is_core, _PruningTier.CLOSE.value)
        .when(
            shared_count / (shared_count + exclusive_count) < threshold,
            _PruningTier.ISOLATED.value,
        )
        .when(
            shared_count / (shared_count + 2 * exclusive_count) < threshold,
            _PruningTier.DISTANT.value,
        )
        .otherwise(_PruningTier.CLOSE.value)
    )
    return (
        members_df.select("id", "n_grams")
        .join(_find_core_ids(blocks_df, threshold), "id", "left")
        .join(_count_exclusive_ngrams(blocks_df), "id", "left")
        .fillna({"is_core": False, "own_grams": 0})
        .select("id", "is_core", tier.alias("tier"))
    )


def _count_exclusive_ngrams(blocks_df: DataFrame) -> DataFrame:
    """Count the n-grams unique to each `id` in these blocks. Each block emits an n-gram only once."""

    def emit_ngram_owners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in map(_deserialise, batch["packed"].to_pylist()):
                ngram_sets = block["grams"]
                grams, first_indices, counts = np.unique(
                    ngram_sets.values, return_index=True, return_counts=True
                )
                ids = np.repeat(
                    block["id"].to_numpy(), ngram_sets.value_lengths().to_numpy()
                )
                owner_ids = pa.array(ids[first_indices], mask=counts > 1)
                yield pa.record_batch({"gram": grams.view(np.int64), "id": owner_ids})

    return (
        blocks_df.select("packed")
        .mapInArrow(emit_ngram_owners, "gram bigint, id bigint")
        .groupBy("gram")
        .agg(F.min("id").alias("id"), count("*").alias("blocks"))
        .filter("blocks = 1 AND id IS NOT NULL")
        .groupBy("id")
        .agg(count("*").alias("own_grams"))
    )


def _find_core_ids(blocks_df: DataFrame, threshold: float) -> DataFrame:
    """Find the texts close to the centroid of their `home` group.

    The centroid is the set of n-grams present in a majority of the texts in one sample block.
    """

    def get_ids_near_centroid(packed: bytes, packed_sample: bytes) -> np.ndarray:
        block = _deserialise(packed)
        sample_sets = _deserialise(packed_sample)["grams"]
        grams, counts = np.unique(sample_sets.values, return_counts=True)
        centroid = matrix_to_list_array(grams[None, 2 * counts > len(sample_sets)])
        similarities = minhash.jaccard_matrix(block["grams"], centroid)[:, 0]
        return block["id"].to_numpy()[similarities > (1 + threshold) / 2]

    def find_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in map(
                get_ids_near_centroid,
                batch["packed"].to_pylist(),
                batch["sample"].to_pylist(),
            ):
                yield pa.record_batch({"id": ids, "is_core": np.ones(len(ids), bool)})

    samples_df = materialise(
        blocks_df.groupBy("home").agg(min_by("packed", "side").alias("sample"))
    )
    with_samples_df = repartition_by_key(blocks_df.join(samples_df, "home"), "side")
    return with_samples_df.mapInArrow(find_cores, "id bigint, is_core boolean")


def _build_candidate_block_pairs(
    postings_df: DataFrame, assignments_df: DataFrame, blocks_df: DataFrame
) -> DataFrame:
    """Return packed `left` and `right` blocks whose sides share a bucket and whose tiers can link.

    A block whose internal pairs still need verification is also emitted with a null `right`.
    """
    bucket_sides_df = materialise(
        postings_df.join(assignments_df, "id")
        .select("bucket", "tier", "side")
        .distinct()
    )
    # The lower tier is part of the join key, so pairs pruned by tier are never generated.
    max_right_tier = least("tier", _PruningTier.ISOLATED.value - 1 - col("tier"))
    right_tiers = explode(sequence(lit(_PruningTier.UNCOUNTED.value), max_right_tier))
    left_df = bucket_sides_df.withColumnRenamed("side", "left_side").withColumn(
        "right_tier", right_tiers
    )
    packed_df = blocks_df.select("side", "packed")
    pairs_df = (
        left_df.join(
            bucket_sides_df.toDF("bucket", "right_tier", "right_side"),
            ["bucket", "right_tier"],
        )
        .filter("right_tier < tier OR left_side < right_side")
        .select("left_side", "right_side")
        .distinct()
        .join(packed_df.toDF("left_side", "left"), "left_side")
        .join(packed_df.toDF("right_side", "right"), "right_side")
        .select("left", "right")
    )
    needs_self_join = (col("side") != xxhash64("home")) & (
        col("tier") < _PruningTier.DISTANT.value
    )
    self_pairs_df = blocks_df.filter(needs_self_join).select(
        "packed", lit(None).cast("binary")
    )
    return repartition_by_key(pairs_df, "left", "right").union(self_pairs_df)


def _verify_block_pairs(block_pairs_df: DataFrame, threshold: float) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["left"].to_pylist(), batch["right"].to_pylist())
            links = pa.concat_tables(
                _find_block_links(*pair, threshold) for pair in pairs
            )
            yield from links.combine_chunks().to_batches()

    return block_pairs_df.mapInArrow(verify, "id bigint, other bigint, links bigint")


def _find_block_links(left: bytes, right: bytes | None, threshold: float) -> pa.Table:
    """Return each linked text's local document link count and component representative, `other`."""
    blocks = [_deserialise(packed) for packed in (left, right) if packed]
    adjacency = (
        minhash.jaccard_matrix(*(block["grams"] for block in blocks)) >= threshold
    )
    ids = np.concatenate([block["id"].to_numpy() for block in blocks])
    link_counts = adjacency @ blocks[-1]["copies"].to_numpy()
    rows, columns = np.nonzero(adjacency)
    if right:
        link_counts = np.append(link_counts, blocks[0]["copies"].to_numpy() @ adjacency)
        columns = columns + len(adjacency)
    component_ids = ids[local_connected_components(len(ids), rows, columns)]
    has_links = link_counts > 0
    return pa.table(
        {
            "id": ids[has_links],
            "other": component_ids[has_links],
            "links": link_counts[has_links],
        }
    )


def _serialise(block: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_table(block.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialise(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()
