import math
import random
import re

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    RUN_AT,
    CREATED_AT,
    assert_same_rows,
    collect_column,
    date_at,
    make_df,
    collect_by_key,
    get_physical_plan,
    make_price_df,
    random_walk,
    collect_sorted_tuples,
)
from tickwright.operators.indicators import (
    select_close_prices,
    compute_recent_indicators,
    with_indicators,
)
from tickwright.operators.keyed import top_n_per_key
from tickwright.operators.macd import with_macd
from tickwright.operators.market import (
    join_recent_prices_and_features,
    compute_latest_indicator_rows,
    build_snapshots,
)
from tickwright.plans.indicators import build_indicators, read_recent_market
from tickwright.schemas import INDICATORS, TECHNICAL_FEATURES, TICKER_PRICES
from tickwright.sources.scratch import materialise


def compute_indicators(spark, **series):
    return with_indicators(select_close_prices(make_price_df(spark, **series)))


def random_walk_with_bad_values(seed: int, days: int) -> list:
    """Return a random walk with scattered invalid values and one long run of nulls."""
    rng = random.Random(seed)
    bad_values = [None, None, math.nan, math.inf, 0.0, -5.0]
    series = [
        rng.choice(bad_values) if rng.random() < 0.02 else x
        for x in random_walk(seed, days)
    ]
    gap_start = rng.randrange(days)
    series[gap_start : gap_start + 25] = [None] * len(
        series[gap_start : gap_start + 25]
    )
    return series


def brute_force_indicators(series: list) -> pd.DataFrame:
    """Compute each indicator for one price series, row by row from its definition."""
    x = np.array(
        [v if v is not None and math.isfinite(v) else math.nan for v in series]
    )

    def lag(periods):
        return np.concatenate([np.full(periods, math.nan), x])[: len(x)]

    def rolling_apply(values, window, agg_func):
        ends = range(1, len(values) + 1)
        return np.array(
            [
                agg_func(values[e - window : e]) if e >= window else math.nan
                for e in ends
            ]
        )

    def sample_std(values):
        return np.std(values, ddof=1)

    def compute_ema(values, span):
        alpha = 2 / (span + 1)
        ema = math.nan
        decay = 1.0
        ema_values = []
        for value in values:
            decay *= 1 - alpha
            if not math.isnan(value):
                weighted_avg = (decay * ema + alpha * value) / (decay + alpha)
                ema = value if math.isnan(ema) else weighted_avg
                decay = 1.0
            ema_values.append(ema)
        return np.array(ema_values)

    with np.errstate(all="ignore"):
        returns = x / lag(1) - 1
        deltas = np.nan_to_num(x - lag(1))
        macd = compute_ema(x, 12) - compute_ema(x, 26)
        indicators = {
            "daily_return": returns,
            "log_return": np.log(returns + 1),
            **{f"moving_avg_{n}": rolling_apply(x, n, np.mean) for n in (7, 14, 30)},
            **{
                f"volatility_{n}": rolling_apply(returns, n, sample_std)
                for n in (7, 30)
            },
            "rsi_14": rolling_apply(
                deltas, 14, lambda d: 100 * d[d > 0].sum() / abs(d).sum()
            ),
            "macd": macd,
            "signal_line": compute_ema(macd, 9),
            "bollinger_upper": rolling_apply(
                x, 20, lambda v: v.mean() + 2 * sample_std(v)
            ),
            "bollinger_lower": rolling_apply(
                x, 20, lambda v: v.mean() - 2 * sample_std(v)
            ),
            **{f"momentum_{n}": x - lag(n) for n in (7, 14)},
        }
    return pd.DataFrame(indicators).replace([math.inf, -math.inf], math.nan)


@pytest.mark.parametrize("batch_rows", [1, 37, 10_000])
def test_matches_brute_force_for_any_arrow_batch_size(spark, set_conf, batch_rows):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    set_conf("spark.sql.shuffle.partitions", 2)
    series = {f"T{seed}": random_walk_with_bad_values(seed, 150) for seed in range(8)}
    series |= {
        "ONE": [5.0],
        "EMPTY": [None] * 20,
        "LATE": [None] * 5 + random_walk(9, 50),
    }
    actual_pdf = (
        compute_indicators(spark, **series).toPandas().sort_values("price_date")
    )
    for ticker, ticker_pdf in actual_pdf.groupby("ticker"):
        expected_pdf = brute_force_indicators(series[ticker])[list(INDICATORS)]
        np.testing.assert_allclose(
            ticker_pdf[list(INDICATORS)], expected_pdf, atol=1e-9, err_msg=ticker
        )


def test_macd_preserves_precision_over_long_history(spark):
    series = random_walk_with_bad_values(3, 25_000)
    actual_pdf = (
        with_macd(select_close_prices(make_price_df(spark, A=series)))
        .toPandas()
        .sort_values("price_date")
    )
    columns = ["macd", "signal_line"]
    np.testing.assert_allclose(
        actual_pdf[columns], brute_force_indicators(series)[columns], atol=1e-10
    )


def test_first_non_null_values_for_linear_prices(spark):
    rows = collect_by_key(
        compute_indicators(spark, A=[100.0 + n for n in range(35)]), "price_date"
    )
    first_row_and_value = {
        "macd": (1, 0),
        "daily_return": (2, 0.01),
        "log_return": (2, 0.009950),
        "moving_avg_7": (7, 103),
        "momentum_7": (8, 7),
        "volatility_7": (8, 0.000204),
        "moving_avg_14": (14, 106.5),
        "rsi_14": (14, 100),
        "momentum_14": (15, 14),
        "bollinger_upper": (20, 121.332160),
        "bollinger_lower": (20, 97.667840),
        "moving_avg_30": (30, 114.5),
        "volatility_30": (31, 0.000680),
    }
    for name, (row_number, value) in first_row_and_value.items():
        assert rows[date_at(row_number - 1)][name] == pytest.approx(
            value, abs=1e-6
        ), name
        assert all(rows[date_at(n)][name] is None for n in range(row_number - 1)), name


def test_rsi_uses_unsmoothed_sums(spark):
    zigzag = [100.0 + n // 2 + 2 * (n % 2) for n in range(15)]
    series = {
        "ZIGZAG": zigzag,
        "FALL": [100.0 - n for n in range(15)],
        "FLAT": [0.1] * 25,
    }
    rows = collect_by_key(compute_indicators(spark, **series), "ticker", "price_date")
    assert [rows["ZIGZAG", date_at(n)].rsi_14 for n in (13, 14)] == pytest.approx(
        [70, 200 / 3]
    )
    assert rows["FALL", date_at(14)].rsi_14 == 0
    flat_row = rows["FLAT", date_at(24)]
    assert (
        flat_row.rsi_14,
        flat_row.macd,
        flat_row.signal_line,
        flat_row.volatility_7,
    ) == (None, 0, 0, 0)


def test_ema_carries_over_null_prices_but_returns_do_not(spark):
    prices_df = select_close_prices(make_price_df(spark, A=[10.0, None, 12.0]))
    assert collect_column(with_macd(prices_df), "ema_12") == pytest.approx(
        [10, 10, 10.353741]
    )
    assert collect_column(with_indicators(prices_df), "daily_return") == [
        None,
        None,
        None,
    ]


def test_downstream_filters_and_joins_do_not_truncate_macd_history(spark):
    series = {"A": random_walk_with_bad_values(1, 90), "B": random_walk(2, 90)}
    lazy_df = with_macd(make_price_df(spark, **series).repartition(3))
    materialised_df = materialise(lazy_df)
    dates_df = (
        make_price_df(spark, ANY=[1.0] * 90)
        .where("day(price_date) = 20")
        .select("price_date")
    )
    for apply_filter in (
        lambda df: df.where("price_date > '2021-03-01' AND macd IS NOT NULL"),
        lambda df: df.join(dates_df, "price_date", "left_semi"),
        lambda df: df.join(dates_df, "price_date"),
    ):
        assert_same_rows(apply_filter(lazy_df), apply_filter(materialised_df))


def test_overflow_does_not_affect_other_tickers(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 1)
    normal_closes = random_walk(1, 40)
    combined_df = compute_indicators(spark, A=[1.7e308, -1.7e308] * 20, B=normal_closes)
    assert_same_rows(
        combined_df.where("ticker = 'B'"), compute_indicators(spark, B=normal_closes)
    )


@pytest.mark.parametrize("rows", [1, 30])
def test_recent_indicators_match_full_build(spark, rows):
    series = {
        f"T{days}": random_walk(days, days) for days in (1, 13, 14, 30, 31, 60, 61, 200)
    }
    prices_df = select_close_prices(
        make_price_df(spark, **series, ODD=random_walk_with_bad_values(5, 90))
    )
    full_df = with_indicators(prices_df)
    expected_df = top_n_per_key(
        full_df, ["ticker"], [full_df.price_date.desc()], rows
    ).drop("row_no")
    assert_same_rows(
        compute_recent_indicators(prices_df, rows).select(*expected_df.columns),
        expected_df,
    )


def test_snapshot_uses_latest_row_even_if_price_is_null(spark):
    prices_df = make_price_df(spark, A=[10.0, 11.0, 13.2, None])
    snapshot = build_snapshots(
        compute_recent_indicators(select_close_prices(prices_df, "volume"), 30)
    ).first()
    assert (snapshot.price_date, snapshot.adjusted_close, snapshot.recent_rows) == (
        date_at(3),
        None,
        4,
    )
    assert snapshot.avg_daily_return == pytest.approx(0.15)
    assert snapshot.avg_volatility_30 is None


def test_latest_indicator_rows_span_multiple_dates(spark):
    prices_df = make_price_df(spark, B=[1.0, 2.0, 4.0], A=[1.0, 3.0], C=[1.0])
    rows = collect_by_key(compute_latest_indicator_rows(prices_df, 3), "row_no")
    actual = [
        (rows[n].ticker, rows[n].price_date, rows[n].daily_return) for n in (1, 2, 3)
    ]
    assert actual == [
        ("B", date_at(2), 1.0),
        ("A", date_at(1), 2.0),
        ("B", date_at(1), 1.0),
    ]


def test_rebuild_updates_values_and_preserves_created_at(spark, store):
    store.replace(TICKER_PRICES, make_price_df(spark, A=[10.0, 11.0]))
    build_indicators(store, CREATED_AT)
    store.upsert(TICKER_PRICES, make_price_df(spark, A=[None, 11.0, 22.0]), RUN_AT)
    build_indicators(store, RUN_AT)
    assert collect_sorted_tuples(
        store.read(TECHNICAL_FEATURES), "price_date", "daily_return", "created_at"
    ) == [
        (date_at(0), None, CREATED_AT),
        (date_at(1), None, CREATED_AT),
        (date_at(2), 1.0, RUN_AT),
    ]


def test_rebuild_preserves_unmatched_rows_and_writes_only_changes(spark, store):
    orphan_row = {"ticker": "GONE", "price_date": date_at(0), "macd": 1.5}
    store.replace(TECHNICAL_FEATURES, make_df(spark, TECHNICAL_FEATURES, orphan_row))
    store.replace(TICKER_PRICES, make_price_df(spark, A=random_walk(1, 40)))
    for _ in range(2):
        build_indicators(store, RUN_AT)
        stored_rows = collect_by_key(
            store.read(TECHNICAL_FEATURES), "ticker", "price_date"
        )
        assert (len(stored_rows), stored_rows["GONE", date_at(0)].macd) == (41, 1.5)
        assert store.version(TECHNICAL_FEATURES) == 2


def test_lookups_use_latest_dates_present_in_both_tables(spark, store):
    store.replace(
        TICKER_PRICES,
        make_price_df(spark, EVEN=[1.0] * 3, LAGS=[1.0] * 3, FAR=[1.0] * 3),
    )
    build_indicators(store, RUN_AT)
    store.upsert(
        TICKER_PRICES, make_price_df(spark, LAGS=[1.0] * 4, FAR=[1.0] * 9, NEW=[1.0])
    )
    actual = collect_sorted_tuples(
        read_recent_market(store, 2), "ticker", "price_date", "adjusted_close", "macd"
    )
    assert actual == [
        (ticker, date_at(n), 1.0, 0.0)
        for ticker in ("EVEN", "FAR", "LAGS")
        for n in (1, 2)
    ]


def test_lookups_limit_both_tables_before_shuffle(spark, store, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    store.replace(TICKER_PRICES, make_price_df(spark, A=[1.0]))
    build_indicators(store, RUN_AT)
    joined_df = join_recent_prices_and_features(
        store.read(TICKER_PRICES), store.read(TECHNICAL_FEATURES), 30
    )
    plan_nodes = re.findall(
        r"^\(\d+\) (Scan|WindowGroupLimit|Exchange)", get_physical_plan(joined_df), re.M
    )
    assert [
        next_node
        for node, next_node in zip(plan_nodes, plan_nodes[1:])
        if node == "Scan"
    ] == ["WindowGroupLimit"] * 2
