"""Near-duplicate embedding detection by cosine similarity, using random-hyperplane LSH.

Each pass hashes every vector by the signs of its random projections, sorts the vectors by hash
code, and compares each with a sliding window of its successors. The verified pairs from all passes
are merged into connected components.

The passes shuffle an int8-quantised copy of each vector. Angles obey the triangle inequality, so
the angular quantisation error bounds the error for a pair, and most pairs can be accepted or
rejected from the quantised copies. Only ambiguous pairs are fetched and compared at full precision.

The number of passes is chosen so that a similar pair is likely to share a bucket (the vectors with
the same hash prefix) in at least one. Where directions cluster, a bucket can exceed the window.
These oversized buckets are detected and compared exhaustively in tiles, so recall holds for any
distribution. Only pairs within a bucket's largest component are skipped, as they are already
connected.

A group of near duplicates may be larger than any window, so links are then counted exactly within
each component. Its core, the vectors within half the threshold angle of its centroid, forms a
clique and needs no comparisons. Non-core vectors are compared with the rest of the component in
tiles of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tickwright.llm.batches import (
    to_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
    counts_to_offsets,
    segment_sums,
)
from tickwright.llm.duplicate_classes import (
    group_exact_duplicates,
    connected_components,
    build_clique_links,
    assign_duplicate_classes,
    local_connected_components,
)
from tickwright.operators.ordering import with_rank
from tickwright.operators.skew import repartition_by_key
from tickwright.sources.scratch import broadcast_if_small, materialise

_CODE_BITS = 63
_CHUNK_ROWS = 256
_ROUNDING_TOLERANCE = 1e-9
# Covers the floating-point error of an angle computed from a cosine near 1.
_ANGLE_TOLERANCE = 1e-6

_BUCKET_KEY = ["space", "pass_no", "prefix"]
_POSITION_COLUMNS = ("id", "pass_no", "stretch", "place")
_COMPARISON_SCHEMA = "id bigint, pass_no int, stretch bigint, place bigint, other bigint, in_doubt boolean"


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Settings for embedding deduplication.

    `recall` is the probability of finding an isolated pair exactly at `threshold`, and determines
    the number of passes.

    A task compares a range of `stretch_rows` sorted vectors, about as many from one oversized
    bucket, or two blocks of about `block_rows` vectors from one component. Neither size affects
    the result.
    """

    threshold: float = 0.93
    recall: float = 0.999
    window: int = 1024
    stretch_rows: int = 8192
    block_rows: int = 1024
    seed: int = 0

    def prefix_bits(self, vectors: int) -> int:
        """Return the prefix length that splits this many uniform vectors into half-window buckets."""
        return (
            0
            if vectors <= self.window + 1
            else math.ceil(math.log2(2 * vectors / self.window))
        )

    def passes(self, vectors: int) -> int:
        """Return the passes needed to reach `recall` for a label with this many distinct vectors."""
        bits = self.prefix_bits(vectors)
        if not bits or self.threshold >= 1:
            return 1
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))


def embedding_components(
    embeddings: DataFrame,
    settings: EmbeddingDedupSettings = EmbeddingDedupSettings(),
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return one row per vector with its integer key, `n_links`, `component_id` and `kept`.

    Vectors with the same label and dimension are linked if their double-precision cosine
    similarity is at least the threshold. `n_links` counts a vector's direct neighbours,
    `component_id` is the minimum key in its component, and the vector with that key is kept.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has
    a null label. Rows with a null key are dropped. Rows that share a key count as one vector; if
    they differ, one is chosen by hash. No other column is read.
    """
    df = embeddings.select(col(key_col).cast("bigint"), vector_col, label_col).toDF(
        "id", "vector", "label"
    )
    exact_groups = group_exact_duplicates(_with_fingerprints(df))
    sort_keys = _compute_sort_keys(exact_groups.originals, settings)
    components = connected_components(
        _find_neighbour_links(exact_groups.originals, sort_keys, settings)
    )
    components = _merge_oversized_bucket_components(
        exact_groups.originals, sort_keys, components, settings
    )
    members = _with_core_flag(exact_groups.originals, components, settings.threshold)
    core_link_counts = build_clique_links(members.filter("is_core"), "class_id").drop(
        "other"
    )
    link_counts = _count_links_by_tile(members, settings).union(core_link_counts)
    return assign_duplicate_classes(
        exact_groups.members, components, link_counts
    ).select(
        col("id").alias(key_col),
        "n_links",
        col("class_id").alias("component_id"),
        "kept",
    )


def _with_fingerprints(df: DataFrame) -> DataFrame:
    """Add `space`, a blocking key shared by comparable vectors, and a 128-bit `fingerprint`."""
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    hashes = [
        xxhash64(lit(salt), "label", "vector").alias(salt) for salt in ("high", "low")
    ]
    return df.select(
        "id",
        "vector",
        xxhash64("label", size("vector")).alias("space"),
        when(is_valid, struct(*hashes)).alias("fingerprint"),
    )


def _find_neighbour_links(
    originals: DataFrame, sort_keys: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Return (`id`, `other`) links with the same connectivity as all similar pairs in a window."""
    quantised_col = arrow_udf(_quantise_vectors, "vector array<tinyint>, slack double")(
        "vector"
    )
    quantised = materialise(
        originals.select("id", "space", inline(array(quantised_col)))
    )
    positions = _assign_sorted_ranges(sort_keys, settings)
    quantised_matches = materialise(
        _compare_neighbours(positions.join(quantised, "id"), settings)
    )

    full_precision = originals.select("id", "space", "vector", lit(0.0).alias("slack"))
    ambiguous = quantised_matches.filter("in_doubt").select(*_POSITION_COLUMNS)
    exact_matches = _compare_neighbours(ambiguous.join(full_precision, "id"), settings)
    return quantised_matches.union(exact_matches).select("id", "other")


def _quantise_vectors(vectors: pa.Array) -> pa.Array:
    """Quantise each vector to int8 and return it with `slack`, its angular quantisation error."""
    dims = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    max_abs = np.maximum.reduceat(np.abs(values), counts_to_offsets(dims)[:-1])
    scaled = values / np.repeat(max_abs, dims) * np.iinfo(np.int8).max
    rounded = np.rint(scaled)
    norms = np.sqrt(segment_sums(scaled**2, dims) * segment_sums(rounded**2, dims))
    angle_error = (
        np.arccos(np.minimum(segment_sums(scaled * rounded, dims) / norms, 1))
        + _ANGLE_TOLERANCE
    )
    columns = {
        "vector": to_list_array(rounded.astype(np.int8), dims),
        "slack": angle_error,
    }
    return pa.record_batch(columns).to_struct_array()


def _compute_sort_keys(
    originals: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Compute each vector's LSH `code` per pass, and the `prefix` that identifies its bucket."""
    max_space_size = (
        originals.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    num_passes = settings.passes(max_space_size)

    def compute_hash_codes(vectors: pa.Array) -> pa.Array:
        codes = np.empty((len(vectors), num_passes), np.int64)
        dims = vectors.value_lengths().to_numpy()
        for dim in np.unique(dims):
            dim_mask = dims == dim
            unit_vectors = _l2_normalise(vectors.filter(dim_mask))
            rng = np.random.default_rng(settings.seed)
            for pass_no in range(num_passes):
                sign_bits = unit_vectors @ rng.normal(size=(dim, _CODE_BITS)) > 0
                codes[dim_mask, pass_no] = sign_bits @ (1 << np.arange(_CODE_BITS))
        return matrix_to_list_array(codes)

    codes = arrow_udf(compute_hash_codes, "array<bigint>")("vector").alias("codes")
    sort_keys = materialise(originals.select("id", "space", codes)).select(
        "id", "space", posexplode("codes").alias("pass_no", "code")
    )
    prefix = shiftright("code", _CODE_BITS - settings.prefix_bits(max_space_size))
    return sort_keys.withColumn("prefix", prefix)


def _assign_sorted_ranges(
    sort_keys: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Assign each vector its sort position per pass and the overlapping ranges that include it."""
    # Ranges are split by rank, so rows with equal codes are divided like any others. Each range
    # also includes the window of rows that follows it.
    position = col("row_no") - 1
    first_range, last_range = (
        floor(greatest(position - lookback, lit(0)) / settings.stretch_rows)
        for lookback in (settings.window, 0)
    )
    return with_rank(
        sort_keys.drop("prefix"), ["pass_no"], ["space", "code", "id"]
    ).select(
        "id",
        "pass_no",
        position.alias("place"),
        explode(sequence(first_range, last_range)).alias("stretch"),
    )


def _compare_neighbours(
    ranges: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Return each row's position, its root via confirmed pairs (`other`), and `in_doubt`.

    `in_doubt` is set if the row has a pair that is ambiguous within `slack` and could connect it
    to another component. Rows with neither a link nor this flag are dropped.
    """

    def compare_range(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        roots = np.arange(len(table))
        is_ambiguous = np.zeros(len(table), bool)
        boundaries = np.flatnonzero(np.diff(table["space"].to_numpy())) + 1
        for start, stop in zip([0, *boundaries], [*boundaries, len(table)]):
            local_roots, is_ambiguous[start:stop] = _connect_neighbours(
                table[start:stop], settings
            )
            roots[start:stop] = start + local_roots
        ids = table["id"].to_numpy()
        columns = {name: table[name] for name in _POSITION_COLUMNS} | dict(
            other=ids[roots], in_doubt=is_ambiguous
        )
        return pa.table(columns).filter(is_ambiguous | (ids != ids[roots]))

    by_range = repartition_by_key(ranges, "pass_no", "stretch").groupBy(
        "pass_no", "stretch"
    )
    return by_range.applyInArrow(compare_range, _COMPARISON_SCHEMA)


def _connect_neighbours(
    table: pa.Table, settings: EmbeddingDedupSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the confirmed component root and ambiguity flag for each sorted row of one space."""
    candidate_threshold = confirm_threshold = settings.threshold
    if max_error := 2 * table["slack"].to_numpy().max():
        max_angle = math.acos(settings.threshold)
        candidate_threshold = math.cos(min(max_angle + max_error, math.pi))
        confirm_threshold = (
            math.cos(max_angle - max_error) if max_error < max_angle else math.inf
        )

    roots, ambiguous_pairs = np.arange(len(table)), []
    for left, right, cosines in _find_window_pairs(
        table, candidate_threshold, settings
    ):
        confirmed = cosines >= confirm_threshold
        roots = local_connected_components(
            len(table), roots[left[confirmed]], roots[right[confirmed]]
        )[roots]
        ambiguous_pairs.append(np.int32([left[~confirmed], right[~confirmed]]))
    is_ambiguous = np.zeros(len(table), bool)
    for pairs in ambiguous_pairs:
        is_ambiguous[pairs[:, roots[pairs[0]] != roots[pairs[1]]]] = True
    return roots, is_ambiguous


def _find_window_pairs(
    table: pa.Table, min_cosine: float, settings: EmbeddingDedupSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield similar pairs that start in the range and span at most a window, with their cosines."""
    unit_vectors = _l2_normalise(table["vector"])
    positions = table["place"].to_numpy()
    range_end = np.searchsorted(
        positions, (table["stretch"][0].as_py() + 1) * settings.stretch_rows
    )
    for start in range(0, range_end, _CHUNK_ROWS):
        stop = min(start + _CHUNK_ROWS, range_end)
        cosines = (
            unit_vectors[start:stop] @ unit_vectors[start : stop + settings.window].T
        )
        matches = np.flatnonzero(cosines >= min_cosine)
        left, right = (
            start + offsets for offsets in np.divmod(matches, cosines.shape[1])
        )
        in_window = (left < right) & (
            positions[right] <= positions[left] + settings.window
        )
        yield left[in_window], right[in_window], cosines.ravel()[matches[in_window]]


def _merge_oversized_bucket_components(
    originals: DataFrame,
    sort_keys: DataFrame,
    components: DataFrame,
    settings: EmbeddingDedupSettings,
) -> DataFrame:
    """Merge `components` using the similar pairs in buckets that exceed the window."""
    oversized_buckets = materialise(
        sort_keys.groupBy(_BUCKET_KEY)
        .count()
        .filter(col("count") > settings.window + 1)
    )
    if oversized_buckets.isEmpty():
        return components

    def link_components(tile: pa.Table) -> pa.Table:
        unit_vectors = _l2_normalise(tile["vector"])
        class_ids, class_indices = np.unique(
            tile["class_id"].to_numpy(), return_inverse=True
        )
        left, right = (np.flatnonzero(mask) for mask in _tile_masks(tile))
        roots = np.arange(len(class_ids))
        right_transposed = unit_vectors[right].T
        for start in range(0, len(left), _CHUNK_ROWS):
            chunk = left[start : start + _CHUNK_ROWS]
            left_roots = roots[class_indices[chunk]]
            right_roots = roots[class_indices[right]]
            is_new = (unit_vectors[chunk] @ right_transposed >= settings.threshold) & (
                left_roots[:, None] != right_roots
            )
            left_idx, right_idx = np.divmod(np.flatnonzero(is_new), len(right))
            roots = local_connected_components(
                len(roots), left_roots[left_idx], right_roots[right_idx]
            )[roots]
        root_ids = class_ids[roots]
        return pa.table({"id": class_ids, "other": root_ids}).filter(
            class_ids != root_ids
        )

    members = _get_oversized_bucket_members(
        sort_keys, oversized_buckets, components
    ).join(originals.select("id", "vector"), "id")
    tiles = _group_by_tile(
        materialise(members), _BUCKET_KEY, math.ceil(settings.stretch_rows / 2)
    )
    links = materialise(tiles.applyInArrow(link_components, "id bigint, other bigint"))
    return (
        components if links.isEmpty() else connected_components(links.union(components))
    )


def _get_oversized_bucket_members(
    sort_keys: DataFrame, oversized_buckets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each oversized bucket's ids with `class_id`; `is_core` marks its largest component.

    If a space's oversized buckets hold more candidate pairs in total than the space itself, the
    whole space is treated as a single bucket instead.
    """
    is_whole_space = col("pass_no") < 0
    whole_space_key = {"pass_no": lit(-1), "prefix": lit(0)}
    candidate_buckets = (
        oversized_buckets.union(oversized_buckets.withColumns(whole_space_key))
        .select(_BUCKET_KEY)
        .distinct()
    )
    members = materialise(
        sort_keys.union(sort_keys.filter("pass_no = 0").withColumns(whole_space_key))
        .join(broadcast_if_small(candidate_buckets), _BUCKET_KEY)
        .join(components, "id", "left")
        .select(*_BUCKET_KEY, "id", coalesce("class_id", "id").alias("class_id"))
    )
    pair_count = F.sum("count") ** 2 - F.max("count") ** 2
    largest_component = F.max(struct("count", "class_id"))["class_id"]
    component_sizes = members.groupBy(*_BUCKET_KEY, "class_id").count()
    bucket_stats = materialise(
        component_sizes.groupBy(_BUCKET_KEY).agg(
            pair_count.alias("pairs"), largest_component.alias("core")
        )
    )
    pairs_saved = F.sum(when(is_whole_space, -col("pairs")).otherwise(col("pairs")))
    selected_buckets = (
        bucket_stats.join(
            bucket_stats.groupBy("space").agg(pairs_saved.alias("saved")), "space"
        )
        .filter((is_whole_space == (col("saved") > 0)) & (col("pairs") > 0))
        .select(*_BUCKET_KEY, "core")
    )
    joined = members.join(broadcast_if_small(selected_buckets), _BUCKET_KEY)
    return joined.withColumn("is_core", col("class_id") == col("core")).drop("core")


def _with_core_flag(
    originals: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return each component's unit vectors, with `is_core` marking those close to its centroid."""

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda x, y: x * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    def normalise_vectors(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [_l2_normalise(vectors[i : i + 1])[0] for i in range(len(vectors))]
        )

    ids = components.union(components.select("class_id", "class_id").distinct())
    unit_vector = arrow_udf(normalise_vectors, "array<double>")("vector").alias("unit")
    members = materialise(
        originals.join(ids, "id").select("id", "class_id", "copies", unit_vector)
    )
    # Summing each coordinate separately allows partial aggregation for components of any size.
    centroids = (
        members.select("class_id", posexplode("unit"))
        .groupBy("class_id", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("class_id")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("centre"))
    )
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    is_core = dot("unit", "centre") > min_cosine * sqrt(dot("centre", "centre"))
    joined = members.join(broadcast_if_small(centroids, 8 * size("centre")), "class_id")
    return materialise(joined.withColumn("is_core", is_core).drop("centre"))


def _count_links_by_tile(
    members: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Count `links` per `id` and tile, skipping core-core pairs. Each pair is in exactly one tile."""

    def count_links(tile: pa.Table) -> pa.Table:
        unit_vectors = list_array_to_matrix(tile["unit"])
        copies = tile["copies"].to_numpy()
        left, right = _tile_masks(tile)
        adjacency = unit_vectors[left] @ unit_vectors[right].T >= settings.threshold
        if np.array_equal(left, right):
            adjacency = np.triu(adjacency, 1)
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[left] += adjacency @ copies[right]
        link_counts[right] += copies[left] @ adjacency
        return pa.table({"id": tile["id"], "links": link_counts})

    tiles = _group_by_tile(members, ["class_id"], settings.block_rows)
    return tiles.applyInArrow(count_links, "id bigint, links bigint")


def _group_by_tile(
    members: DataFrame, group_cols: list[str], block_rows: int
) -> GroupedData:
    """Split each group into tiles, or (`low`, `high`) block pairs, skipping core-core pairs."""
    # Within a group, non-core (`outer`) blocks are numbered first, then core (`inner`) blocks.
    is_core = col("is_core")
    block_counts = members.groupBy(group_cols).agg(
        ceil(count_if(~is_core) / block_rows).alias("outer"),
        ceil(count_if(is_core) / block_rows).alias("inner"),
    )
    num_outer = col("outer")
    num_inner = col("inner")
    id_hash = xxhash64("id")
    block = when(is_core, num_outer + pmod(id_hash, num_inner)).otherwise(
        pmod(id_hash, num_outer)
    )
    num_partners = when(is_core, num_outer).otherwise(num_outer + num_inner)
    tiles = (
        members.join(broadcast_if_small(block_counts.filter(num_outer > 0)), group_cols)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    tile_key = (*group_cols, "low", "high")
    return repartition_by_key(tiles, *tile_key).groupBy(*tile_key)


def _tile_masks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    blocks = tile["block"].to_numpy()
    return blocks == tile["low"][0].as_py(), blocks == tile["high"][0].as_py()


def _l2_normalise(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = list_array_to_matrix(vectors).astype(np.float64)
    # Scale first so that squaring very large or small values doesn't overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
