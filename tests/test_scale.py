"""Test the correctness of the skew-handling helpers and the scalability of physical plans."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, desc, lead, row_number

from tests.helpers import assert_same_rows, get_physical_plan, make_price_df
from tickwright.operators import skew
from tickwright.operators.indicators import select_close_prices, with_indicators
from tickwright.operators.ordering import (
    compute_exact_quantiles,
    with_next_row,
    with_rank,
)
from tickwright.operators.skew import SaltingPlan, skew_join, repartition_by_key
from tickwright.queries import datasets, evaluation, filings, market, prices, reports
from tickwright.schemas import TICKER_PRICES


@pytest.fixture
def skewed(spark):
    """Return 600 rows with many tied values, where half the rows share one hot key."""
    return spark.range(600).selectExpr(
        "id",
        "IF(id % 2 = 0, 'hot', string(id % 37)) AS key",
        "pmod(hash(id), 9) AS value",
    )


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_with_rank_matches_window_row_number(skewed, many_slices):
    order_by = [desc("value"), "id"]
    key_window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {
            "row_no": row_number().over(key_window.orderBy(*order_by)).cast("bigint"),
            "total_rows": count("*").over(key_window),
        }
    )
    assert_same_rows(with_rank(skewed, ["key"], order_by), expected)


def test_with_next_row_matches_window_lead(skewed, many_slices):
    next_id = lead("id").over(Window.partitionBy("key").orderBy("value", "id"))
    actual = with_next_row(skewed, ["key"], ["value", "id"], ["id"])
    assert_same_rows(
        actual.selectExpr("id", "next_row.id AS next"),
        skewed.select("id", next_id.alias("next")),
    )


@pytest.mark.parametrize("size", [1, 2, 9, 1000])
def test_exact_quantiles_match_numpy(spark, many_slices, size):
    rng = random.Random(size)
    values = [rng.choice([0.0, rng.gauss(0, 1), rng.gauss(0, 1)]) for _ in range(size)]
    df = spark.createDataFrame(pd.DataFrame({"id": range(size), "value": values}))
    probabilities = {"low": 0.0, "a": 0.25, "b": 0.5, "c": 0.9, "high": 1.0}
    actual = compute_exact_quantiles(df, "value", ["id"], probabilities).first()
    assert list(actual) == pytest.approx(
        np.quantile(values, list(probabilities.values()))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(spark, skewed, how):
    small_df = spark.range(30).selectExpr(
        "IF(id < 2, 'hot', string(id)) AS key", "id AS other"
    )
    assert_same_rows(
        skew_join(skewed, small_df, ["key"], "id", 20, how),
        skewed.join(small_df, "key", how),
    )


@pytest.mark.parametrize("broadcast_keys", [10, 0], ids=["broadcast", "in_lanes"])
def test_all_hot_keys_and_no_others_are_salted(skewed, monkeypatch, broadcast_keys):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    groups = (
        SaltingPlan(skewed, ["key"], 30)
        .assign(skewed, "id")
        .groupBy("key", "salt")
        .count()
        .collect()
    )
    assert max(group["count"] for group in groups) < 60
    assert sum(group["count"] for group in groups) == 600
    assert {group.key for group in groups if group.salt} == {"hot"}


def test_repartition_by_key_uses_aqe_initial_partition_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 37)
    assert ", 37), REPARTITION_BY_NUM" in get_physical_plan(
        repartition_by_key(session.range(9), "id")
    )


def test_features_and_labels_share_one_shuffle_and_one_sort(spark, small_data):
    plan = get_plan_operators(datasets.direction_training_set(spark, small_data))
    assert (
        plan.count("Exchange"),
        plan.count("Sort"),
        plan.count("ArrowEvalPython"),
    ) == (1, 1, 1)


def test_upsert_adds_no_shuffle_to_indicator_plan(spark, store):
    store.replace(TICKER_PRICES, make_price_df(spark, A=[1.0] * 9, B=[1.0]))
    store.upsert(TICKER_PRICES, make_price_df(spark, A=[2.0]))
    plan = get_plan_operators(
        with_indicators(select_close_prices(store.read(TICKER_PRICES)))
    )
    assert (plan.count("Scan"), plan.count("Exchange")) == (1, 1)


def test_python_udf_is_skipped_when_macd_is_not_needed(spark, small_data):
    assert "ArrowEvalPython" not in get_plan_operators(
        market.feature_summary(spark, small_data)
    )


def test_scan_applies_ticker_filter_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(market.latest_features(spark, small_data, tickers=["zq"]))
    assert re.search(r"PushedFilters: .*EqualTo\(ticker,ZQ\)", plan)
    assert (
        "ReadSchema: struct<ticker:string,price_date:date,adjusted_close:double>"
        in plan
    )


def test_document_bodies_are_parsed_without_a_shuffle(spark, small_data, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 1024)
    plan = get_plan_operators(filings.select_fact_series(spark, small_data))
    assert "Exchange" not in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "query", [prices.price_corrections, evaluation.prediction_outcomes]
)
def test_duplicate_keys_are_dropped_before_the_shuffle(spark, small_data, query):
    assert re.search(
        r"row_number\(\), 1, Partial", get_physical_plan(query(spark, small_data))
    )


@pytest.mark.parametrize(
    "query",
    [
        filings.point_in_time_fundamentals,
        reports.report_context,
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(spark, small_data, query):
    plan = get_plan_operators(query(spark, small_data))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(plan)
