import math
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import input_file_name, lit, raise_error

from tests.helpers import (
    RUN_AT,
    assert_same_rows,
    make_df,
    collect_by_key,
    get_physical_plan,
    make_price_df,
    make_price_rows,
    collect_sorted_tuples,
    write_table,
)
from tickwright.schemas import RUN_LOGS, TICKER_PRICES
from tickwright.session import run_concurrently
from tickwright.sources import files, scratch
from tickwright.sources.scratch import broadcast_if_small, materialise, scratch_scope
from tickwright.sources.store import Store


@pytest.mark.parametrize("run_time", [RUN_AT, None], ids=["run_time", "own_stamps"])
@pytest.mark.parametrize("start", ["seeded", "whole", "one_bucket", "many_buckets"])
def test_every_write_and_read_path_gives_the_same_rows(
    spark, tmp_path, start, run_time
):
    table = replace(TICKER_PRICES, bucketed=start != "whole")
    initial_rows = make_price_rows(A=[10.0], B=[math.nan] + [20.0] * 400)
    store = Store(
        spark, str(tmp_path / "store"), str(tmp_path), 1 if start == "one_bucket" else 8
    )
    if start == "seeded":
        write_table(tmp_path, table, initial_rows)
    else:
        store.replace(table, make_df(spark, table, *initial_rows))

    batch_created_at = RUN_AT.replace(day=9)
    for closes in ([None], [None, math.inf] + [12.0] * 500):
        batch = [
            row | {"created_at": batch_created_at} for row in make_price_rows(A=closes)
        ]
        store.upsert(table, make_df(spark, table, *batch), run_time)
        merged = make_price_rows(
            A=[None, None, *closes[2:]][: len(closes)], B=[None] + [20.0] * 400
        )
        for row in merged[1 : len(closes)]:
            row["created_at"] = run_time or batch_created_at
        expected = make_df(spark, table, *merged)
        assert_same_rows(store.read(table), expected)
        assert_same_rows(store.read(table, only=expected.select("ticker")), expected)
    replace(store, buckets=3).compact(table)
    assert_same_rows(store.read(table, only=expected.select("ticker")), expected)


def test_single_ticker_batch_reads_and_rewrites_only_its_partitions(spark, store):
    series = {f"T{number}": [1.0] * 400 for number in range(30)}
    store.replace(TICKER_PRICES, make_price_df(spark, **series).repartition("ticker"))
    files_before = set(store.read(TICKER_PRICES).inputFiles())
    batch = make_price_df(spark, T0=[2.0])
    store.upsert(TICKER_PRICES, batch, RUN_AT)

    (superseded_file,) = files_before - set(store.read(TICKER_PRICES).inputFiles())
    assert store.superseded(TICKER_PRICES) == [
        str(Path(urlparse(superseded_file).path).parent)
    ]
    assert ("T0",) in collect_sorted_tuples(
        store.written_since(TICKER_PRICES, 1), "ticker"
    )
    assert store.written_since(TICKER_PRICES, 2).isEmpty()
    pruned_df = store.read(TICKER_PRICES, only=batch.select("ticker"))
    assert (pruned_df.count(), len(pruned_df.inputFiles()), len(files_before)) == (
        400,
        2,
        16,
    )
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(pruned_df)
    ticker_df = store.read_tickers(TICKER_PRICES, "t0")
    assert (ticker_df.count(), len(ticker_df.inputFiles())) == (400, 2)

    store.upsert(TICKER_PRICES, batch.limit(0), RUN_AT)
    assert store.version(TICKER_PRICES) == 2


def test_latest_commit_is_found_with_few_probes_and_no_directory_listing(
    spark, store, monkeypatch
):
    store.replace(RUN_LOGS, make_df(spark, RUN_LOGS, {"log_id": 1}))
    marker_dir = Path(store.path("tables", RUN_LOGS.name, "_committed"))
    for version in range(2, 10_001):
        (marker_dir / f"{version:08d}").hardlink_to(marker_dir / "00000001")
    probed_paths = []

    def spy_exists(spark, location, exists=files.exists):
        probed_paths.append(location)
        return exists(spark, location)

    monkeypatch.setattr(files, "exists", spy_exists)
    monkeypatch.delattr(files, "list_names")
    assert store.read(RUN_LOGS).count() == 1 and len(probed_paths) < 30
    assert store.version(RUN_LOGS) == 10_000


@pytest.mark.parametrize("write", [Store.upsert, Store.replace, Store.append])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    before = make_price_df(spark, A=[1.0, 2.0])
    store.replace(TICKER_PRICES, before)
    failing_df = store.read(TICKER_PRICES).withColumn(
        "volume", raise_error(lit("disk full"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        write(store, TICKER_PRICES, failing_df)
    assert_same_rows(store.read(TICKER_PRICES), before)
    store.upsert(TICKER_PRICES, make_price_df(spark, B=[3.0]), RUN_AT)
    assert store.read(TICKER_PRICES).count() == 3


def test_upsert_keeps_each_ticker_year_in_one_file(spark, tmp_path, many_slices):
    rows = make_price_rows(**{f"T{number}": [1.0] * 20 for number in range(10)})
    for part in range(4):
        write_table(tmp_path, TICKER_PRICES, rows[part::4], part=f"part-{part}")
    store = Store(spark, str(tmp_path / "store"), str(tmp_path), buckets=2)
    store.upsert(TICKER_PRICES, make_price_df(spark, T0=[2.0] * 30), RUN_AT)
    ticker_files = store.read(TICKER_PRICES).select(
        "ticker", input_file_name().alias("file")
    )
    assert len(collect_by_key(ticker_files.distinct(), "ticker")) == 10
    assert ticker_files.select("file").distinct().count() > 2


def test_files_without_a_commit_marker_are_not_read(spark, store):
    store.replace(TICKER_PRICES, make_price_df(spark, A=[1.0]))
    orphan_path = store.path(
        "tables", TICKER_PRICES.name, "commit=00000002-x/bucket=0/year=2021"
    )
    make_price_df(spark, B=[2.0]).write.parquet(orphan_path)
    assert collect_sorted_tuples(store.read(TICKER_PRICES), "ticker") == [("A",)]


def test_labelled_append_is_idempotent_after_compaction(spark, store):
    store.replace(RUN_LOGS, make_df(spark, RUN_LOGS, {"log_id": 50}))
    logs = make_df(spark, RUN_LOGS, {"status": "a"}, {"status": "b"}).repartition(2)
    store.append_numbered(RUN_LOGS, logs, once_for="first")
    store.compact(RUN_LOGS)
    store.append_numbered(RUN_LOGS, logs, once_for="first")
    store.append_numbered(RUN_LOGS, logs, once_for="second")
    ids = sorted(collect_by_key(store.read(RUN_LOGS), "log_id"))
    assert (len(ids), ids[0]) == (5, 50)


def test_seed_tables_are_read_in_place_and_never_changed(spark, tmp_path):
    seed_dir = tmp_path / "seed"
    write_table(seed_dir, TICKER_PRICES, make_price_rows(A=[1.0]))
    store = Store(spark, str(tmp_path / "store"), str(seed_dir))
    seed_df = store.read(TICKER_PRICES)
    store.upsert(TICKER_PRICES, make_price_df(spark, A=[2.0]), RUN_AT)
    assert collect_sorted_tuples(store.read(TICKER_PRICES), "adjusted_close") == [
        (2.0,)
    ]
    assert collect_sorted_tuples(seed_df, "adjusted_close") == [(1.0,)]


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialise(spark.range(3)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialise(spark.range(3)))
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_broadcast_if_small_respects_size_threshold(spark, monkeypatch, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 1000)

    def is_broadcast(row_count: int, extra_bytes=None) -> bool:
        right_df = broadcast_if_small(spark.range(row_count), extra_bytes)
        return "BroadcastHashJoin" in get_physical_plan(
            spark.range(9).join(right_df, "id")
        )

    assert is_broadcast(5) and not is_broadcast(50) and not is_broadcast(5, lit(500))


def test_materialised_rows_can_be_filtered_on_a_column_with_many_duplicates(spark):
    df = spark.range(0, 100_000, 1, 1).selectExpr("xxhash64(id % 3000) AS size")
    assert (
        materialise(df).filter("size >= 1000").count()
        == df.filter("size >= 1000").count()
    )
