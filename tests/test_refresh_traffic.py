"""Test that the refresh stages minimise shuffles and copies without changing their output."""

import re
from pathlib import Path

import pytest

from tests import helpers
from tests.helpers import (
    RUN_AT,
    assert_same_rows,
    date_at,
    make_price_df,
    collect_sorted_tuples,
)
from tickwright import schemas
from tickwright.operators import price_feed
from tickwright.operators.keyed import find_changed_rows
from tickwright.operators.market import join_recent_prices_and_features
from tickwright.operators.skew import repartition_by_key
from tickwright.plans.indicators import update_indicators
from tickwright.plans.training import serve_linear_models
from tickwright.schemas import TICKER_PRICES
from tickwright.sources import scratch

PRICE_SERIES = {f"T{seed}": helpers.random_walk(seed, 400) for seed in range(6)}


def measure_shuffle_bytes(spark, action) -> int:
    before = helpers.get_shuffle_file_sizes(spark)
    action()
    return helpers.shuffle_bytes_since(spark, before)


def measure_single_shuffle_bytes(df, key: str) -> int:
    writer = repartition_by_key(df, key).write.format("noop").mode("overwrite")
    return measure_shuffle_bytes(df.sparkSession, writer.save)


def test_initial_models_train_without_materialising_features(spark, store, monkeypatch):
    store.replace(TICKER_PRICES, make_price_df(spark, **PRICE_SERIES))
    monkeypatch.delattr(scratch, "write_parquet")
    serve_linear_models(store, RUN_AT)
    assert len(list(Path(store.path("models")).rglob("coefficients"))) == 2


def test_changed_rows_match_left_join_on_duplicate_and_null_keys(spark):
    schema = "name string, slot int, size int"
    stored = [
        ("A", 1, 5),
        ("A", 1, 6),
        ("A", None, 7),
        (None, 1, 7),
        ("B", 1, None),
        ("C", 1, 1),
    ]
    batch = [
        ("A", 1, 7),
        ("A", None, 7),
        (None, 1, 7),
        ("B", 1, None),
        ("B", 2, 1),
        ("B", 2, 1),
    ]
    batch, stored = (spark.createDataFrame(rows, schema) for rows in (batch, stored))
    stored_values = stored.selectExpr("name", "slot", "struct(size) AS stored")
    joined = batch.join(stored_values, ["name", "slot"], "left")
    expected = joined.filter("stored IS NULL OR NOT size <=> stored.size")
    assert collect_sorted_tuples(
        find_changed_rows(batch, stored, ["name", "slot"], ["size"])
    ) == collect_sorted_tuples(expected)


def test_hot_ticker_is_deduplicated_before_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(price_feed, "_HOT_TICKER_DELIVERIES", 10)
    hot_rows = [
        helpers.make_feed_row(n, "hot", str(date_at(n % 3)), str(n), 17 + n % 2)
        for n in range(60)
    ]
    feed = helpers.make_feed_df(
        spark, *hot_rows, helpers.make_feed_row(70), helpers.make_feed_row(71)
    )
    accepted = price_feed.accepted_rows(feed)
    deliveries = price_feed.repartition_deliveries(accepted)
    assert collect_sorted_tuples(deliveries.groupBy("ticker").count()) == [
        ("AAA", 2),
        ("HOT", 3),
    ]
    assert_same_rows(
        price_feed.deduplicate_prices(deliveries),
        price_feed.deduplicate_prices(accepted),
    )


def test_recent_prices_and_features_join_without_an_extra_shuffle(
    spark, store, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    store.replace(TICKER_PRICES, make_price_df(spark, A=[1.0, 2.0]))
    update_indicators(store, None, RUN_AT)
    prices = make_price_df(spark, A=[1.0, 2.0, 3.0])
    joined = join_recent_prices_and_features(
        prices, store.read(schemas.TECHNICAL_FEATURES), 2
    )
    assert len(re.findall(r"\) Exchange", helpers.get_physical_plan(joined))) == 2
    assert helpers.collect_column(joined, "in_both") == [False, True, False]
