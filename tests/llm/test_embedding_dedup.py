import math

import numpy as np
import pytest

from tests.helpers import collect_by_key, collect_sorted_tuples
from tests.llm.helpers import brute_force_components, read_table_by_key, table
from tickwright.llm.embedding_dedup import EmbeddingDedupSettings, embedding_components
from tickwright.llm.queries import embedding_duplicates

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def rotate_to_cosine(vector: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(unit))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def close(one: tuple, other: tuple) -> bool:
    (a, a_label), (b, b_label) = one, other
    return a_label == b_label and np.dot(a, b) >= 0.93 * math.sqrt(
        np.dot(a, a) * np.dot(b, b)
    )


def collect_components(df) -> dict:
    return {
        key: (row.component_id, row.n_links)
        for key, row in collect_by_key(df, "vec_id").items()
    }


def test_components_larger_than_window_match_brute_force(spark, many_slices):
    rng = np.random.default_rng(0)
    anchors = list(rng.normal(size=(150, 32)))
    chain = [anchors[2]]
    for _ in range(15):
        chain.append(rotate_to_cosine(chain[-1], 0.95, rng))
    cluster = [
        rotate_to_cosine(anchors[0], rng.uniform(0.94, 1), rng) for _ in range(120)
    ]
    near_misses = [rotate_to_cosine(vector, 0.929, rng) for vector in anchors[10:30]]
    vectors = np.float32(
        anchors + chain + cluster + near_misses + [anchors[1]] * 100
    ).astype(float)
    items = {
        int(key): (vector, int(key) % 5 // 4)
        for key, vector in zip(rng.permutation(len(vectors)), vectors)
    }
    df = table(
        spark,
        EMBEDDING_SCHEMA,
        [(key, list(v), label) for key, (v, label) in items.items()],
    )
    settings = EmbeddingDedupSettings(window=16, stretch_rows=40, block_rows=25)
    assert collect_components(
        embedding_components(df, settings)
    ) == brute_force_components(items, close)


def test_isolated_pairs_near_threshold_meet_target_recall(spark):
    rng = np.random.default_rng(1)
    anchors = rng.normal(size=(1000, 64))
    vectors = [
        vector
        for anchor in anchors
        for vector in (anchor, rotate_to_cosine(anchor, 0.931, rng))
    ]
    df = table(
        spark,
        EMBEDDING_SCHEMA,
        [(key, list(vector), 0) for key, vector in enumerate(vectors)],
    )
    actual = collect_components(
        embedding_components(df, EmbeddingDedupSettings(recall=0.9, window=16))
    )
    assert all(value in ((key, 0), (key - key % 2, 1)) for key, value in actual.items())
    assert 0.9 <= sum(n_links for _, n_links in actual.values()) / len(actual) < 1
    resized_settings = EmbeddingDedupSettings(recall=0.9, window=16, stretch_rows=50)
    assert (
        collect_components(embedding_components(df.repartition(3), resized_settings))
        == actual
    )


@pytest.mark.parametrize("spread_out", [0, 2500], ids=["dense_label", "dense_region"])
def test_pairs_in_dense_clusters_meet_target_recall(spark, spread_out):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=128)
    anchors = [rotate_to_cosine(centre, 0.93, rng) for _ in range(400)]
    vectors = [
        vector
        for anchor in anchors
        for vector in (anchor, rotate_to_cosine(anchor, 0.931, rng))
    ]
    vectors += list(rng.normal(size=(spread_out, len(centre))))
    df = table(
        spark,
        EMBEDDING_SCHEMA,
        [(key, list(vector), 0) for key, vector in enumerate(vectors)],
    )
    settings = EmbeddingDedupSettings(recall=0.99, window=8, stretch_rows=300)
    actual = collect_components(embedding_components(df, settings))
    assert all(value in ((key, 0), (key - key % 2, 1)) for key, value in actual.items())
    assert (
        sum(n_links for _, n_links in actual.values()) / (2 * len(anchors))
        >= settings.recall
    )


def test_borderline_pairs_are_verified_at_full_precision(spark):
    rng = np.random.default_rng(2)
    cosines = 0.93 + rng.choice([-1, 1], 150) * 10 ** rng.uniform(-6, -1.5, 150)
    anchors = rng.standard_t(2, size=(len(cosines), 48))
    pairs = [
        (anchor, rotate_to_cosine(anchor, cosine, rng))
        for anchor, cosine in zip(anchors, cosines)
    ]
    vectors = np.float32(pairs).reshape(-1, 48).astype(float)
    df = table(
        spark,
        EMBEDDING_SCHEMA,
        [(key, list(vector), 0) for key, vector in enumerate(vectors)],
    )
    expected = brute_force_components(
        {key: (v, 0) for key, v in enumerate(vectors)}, close
    )
    assert (
        collect_components(
            embedding_components(df, EmbeddingDedupSettings(stretch_rows=70))
        )
        == expected
    )


def test_invalid_or_incomparable_vectors_are_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    cases = [(vector, 1) for vector in invalid_vectors * 2] + [([1.0, 1.0], None)] * 2
    cases += [([1.0, 1.0], 2), ([1.0, 1.0, 0.0], 1)]
    linked_rows = [
        (100, [3e38, 3e38], 1),
        (101, [1e-40, 1e-40], 1),
        (101, [1e-40, 1e-40], 1),
    ]
    rows = (
        [(n, *case) for n, case in enumerate(cases)]
        + linked_rows
        + [(None, [1.0, 1.0], 1)]
    )
    df = table(
        spark,
        f"{EMBEDDING_SCHEMA}, id int, vector int, kept int",
        [(*r, 1, 2, 3) for r in rows],
    )
    expected = [(n, 0, n, True) for n in range(len(cases))]
    expected += [(100, 1, 100, True), (101, 1, 100, False)]
    assert sorted(collect_sorted_tuples(embedding_components(df))) == expected


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(table(spark, EMBEDDING_SCHEMA, [])).collect() == []


def test_sample_matches_brute_force(spark, sample):
    embeddings = read_table_by_key(sample, "embeddings", "vec_id")
    items = {
        key: (np.array(row["embedding"]), row["label"])
        for key, row in embeddings.items()
    }
    assert collect_components(
        embedding_duplicates(spark, sample)
    ) == brute_force_components(items, close)
