import math
import re
from collections import Counter, defaultdict

import pytest

from tests.helpers import collect_by_key, get_physical_plan, collect_sorted_tuples
from tests.llm.helpers import evaluate_expression, read_table_by_key, table
from tickwright.llm.mixing import (
    resample_documents,
    compute_source_sizes,
    with_sampling_rates,
    with_round_robin_weights,
    word_count,
)
from tickwright.llm.queries import source_mix
from tickwright.sources import scratch

SOURCES_SCHEMA = "source string, source_size bigint, weight double"
RATES_SCHEMA = "source string, rate double"


def reference_targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Allocate by weight, capping one source at a time at 3x its size and redistributing excess."""
    targets = [0.0] * len(sizes)
    uncapped = set(range(len(sizes)))
    budget = sum(sizes)
    while uncapped:
        for i in uncapped:
            targets[i] = budget * weights[i] / sum(weights[j] for j in uncapped)
        over_cap = next((i for i in uncapped if targets[i] > 3 * sizes[i]), None)
        if over_cap is None:
            break
        targets[over_cap] = 3 * sizes[over_cap]
        budget -= targets[over_cap]
        uncapped.remove(over_cap)
    return targets


@pytest.mark.parametrize(
    "sizes", [[10, 1000, 50, 140, 0, 900], [7], [0, 0], [5, 5, 5], []]
)
def test_excess_over_cap_is_fully_redistributed(spark, sizes):
    weights = [(5.0, 2.0, 1.0)[n % 3] for n in range(len(sizes))]
    sources_df = table(spark, SOURCES_SCHEMA, list(zip("abcdef", sizes, weights)))
    actual = [
        target
        for _, target in collect_sorted_tuples(
            with_sampling_rates(sources_df), "source", "target"
        )
    ]
    assert actual == pytest.approx(reference_targets(sizes, weights))


def test_source_with_invalid_weight_has_zero_sampling_rate(spark):
    weights = {"a": 1.0, "b": None, "c": math.nan, "d": -1.0}
    sources_df = table(
        spark, SOURCES_SCHEMA, [(name, 10, weight) for name, weight in weights.items()]
    )
    assert dict(
        collect_sorted_tuples(with_sampling_rates(sources_df), "source", "rate")
    ) == {"a": 3, "b": 0, "c": 0, "d": 0}


def test_round_robin_weights_follow_code_point_order_with_nulls_last(
    spark, many_slices
):
    names = ["", "Z", "a", "￿", "😀", None]
    df = table(
        spark, "source string, size bigint", [(name, 1) for name in names[::-1] * 2]
    )
    actual = collect_by_key(
        with_round_robin_weights(compute_source_sizes(df, "size"), [5, 2, 1]), "source"
    )
    assert [(actual[n].weight, actual[n].source_size) for n in names] == [
        (5, 2),
        (2, 2),
        (1, 2),
    ] * 2


def test_word_count_uses_full_text(spark):
    texts = [None, "", " a\tb\xa0c\n", "word " * 300_000]
    assert evaluate_expression(spark, texts, word_count("text")) == [0, 0, 2, 300_000]


def test_resampling_follows_rates_regardless_of_join_strategy(spark, monkeypatch):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "array('up', NULL, 'x')[id % 3] AS source"
    )
    rates_df = table(spark, RATES_SCHEMA, [("up", 2.25), (None, 0.5)])
    copy_counts = Counter(collect_sorted_tuples(resample_documents(docs_df, rates_df)))
    upsampled_counts = [
        count for (_, source), count in copy_counts.items() if source == "up"
    ]
    assert len(upsampled_counts) == 3000 and set(upsampled_counts) == {2, 3}
    assert Counter(source for _, source in copy_counts.elements()) == pytest.approx(
        {"up": 6750, None: 1500}, abs=100
    )
    assert (
        Counter(collect_sorted_tuples(resample_documents(docs_df, rates_df, seed=1)))
        != copy_counts
    )
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    assert (
        Counter(
            collect_sorted_tuples(resample_documents(docs_df.repartition(5), rates_df))
        )
        == copy_counts
    )


def test_resampling_preserves_conflicting_columns_null_keys_and_duplicates(spark):
    ddl = "doc_id bigint, source string, rate string, draw int, document int, `a.b` int"
    row = (None, "a", "mine", 1, 2, 3)
    docs_df = table(spark, ddl, [row] * 2)
    rates_df = table(spark, RATES_SCHEMA, [("a", 2.0)])
    assert resample_documents(docs_df, rates_df).columns == docs_df.columns
    assert collect_sorted_tuples(resample_documents(docs_df, rates_df)) == [row] * 4
    assert resample_documents(docs_df.limit(0), rates_df.limit(0)).collect() == []


def test_source_mix_approximates_targets_without_python_udfs(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    mixed_df = source_mix(spark, data_dir)
    docs = read_table_by_key(data_dir, "documents", "doc_id")
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))
    by_source = defaultdict(list)
    for doc_id, row in collect_by_key(mixed_df, "doc_id").items():
        assert (
            row.size == len(docs.pop(doc_id)["text"].split())
            and row.taken <= 3 * row.size
        )
        by_source[row.source].append(row)
    assert not docs
    groups = [by_source[name] for name in sorted(by_source)]
    sizes = [sum(row.size for row in rows) for rows in groups]
    for rows, size, target in zip(
        groups, sizes, reference_targets(sizes, [5, 2, 1] * len(groups))
    ):
        assert (rows[0].source_size, rows[0].target) == (size, pytest.approx(target))
        max_stddev = math.hypot(*(row.size for row in rows)) / 2
        assert abs(sum(row.taken for row in rows) - target) < 4 * max_stddev
