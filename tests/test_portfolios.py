import math
from datetime import date
from itertools import accumulate, pairwise

import pandas as pd
import pytest

from tests.helpers import (
    RUN_AT,
    assert_same_rows,
    collect_column,
    date_at,
    make_df,
    collect_by_key,
    make_price_df,
    random_walk,
    collect_sorted_tuples,
)
from tickwright.operators import portfolios
from tickwright.operators.portfolios import (
    build_compositions,
    compute_daily_returns,
    build_holding_return_series,
    compute_holding_contributions,
    aggregate_positions,
    aggregate_portfolio_forecasts,
)
from tickwright.operators.risk import (
    compute_month_end_risk,
    find_drawdown_episodes,
    count_value_at_risk_breaches,
    with_wealth_curve,
)
from tickwright.schemas import (
    HOLDINGS,
    MODEL_PREDICTIONS,
    PORTFOLIO_RETURNS,
    TICKER_PRICES,
)


def make_holdings_df(spark, **lots):
    """Build a holdings DataFrame from a list of (ticker, weight) lots per portfolio."""
    rows = [
        dict(zip(HOLDINGS.columns, (name, *lot))) for name in lots for lot in lots[name]
    ]
    return make_df(spark, HOLDINGS, *rows)


def compute_portfolio_returns(holdings, prices):
    positions = aggregate_positions(holdings)
    return compute_daily_returns(
        positions, build_holding_return_series(positions, prices)
    )


def make_returns_df(spark, returns):
    rows = [
        dict(zip(PORTFOLIO_RETURNS.columns, ("P", date_at(n), r)))
        for n, r in enumerate(returns)
    ]
    return make_df(spark, PORTFOLIO_RETURNS, *rows)


def test_invalid_weights_fall_back_to_equal_weighting(spark):
    holdings = make_holdings_df(
        spark,
        lots=[("A", 20.0), ("a", 20.0), ("B", 10.0), (None, 50.0)],
        short=[("A", 2.0), ("B", -1.0)],
        missing=[("A", 9.0), ("B", 1.0), ("B", None)],
        broken=[("A", math.nan), ("B", 1.0)],
        hedged=[("A", 0.1), ("A", 0.2), ("B", -0.3)],
        unpriced=[("A", 1.0), ("NONE", 0.0)],
    )
    returns = compute_portfolio_returns(
        holdings, make_price_df(spark, A=[10.0, 11.0], B=[10.0, 8.0])
    )
    expected = {
        "lots": 0.04,
        "short": 0.4,
        "missing": -0.05,
        "broken": -0.05,
        "hedged": -0.05,
    }
    assert dict(
        collect_sorted_tuples(returns, "portfolio_name", "portfolio_return")
    ) == pytest.approx(expected)
    compositions = collect_by_key(
        build_compositions(aggregate_positions(holdings)), "portfolio_name"
    )
    assert compositions["lots"][1:] == ("A,B", "0.8,0.2")
    assert compositions["missing"][1:] == ("A,B", "0.5,0.5")


def test_daily_return_requires_a_return_for_every_holding(spark):
    prices = make_price_df(
        spark, A=[1.0, 1.0, None, 1.0, 1.0, 1.0], B=[1.0, 1.0, 1.0, 1.0, 0.0, 1.0]
    )
    returns = compute_portfolio_returns(
        make_holdings_df(spark, P=[("A", 1.0), ("B", 1.0)]), prices
    )
    assert collect_sorted_tuples(returns, "price_date", "portfolio_return") == [
        (date_at(1), 0.0),
        (date_at(4), -0.5),
    ]


def test_salting_hot_tickers_and_portfolios_preserves_results(spark, monkeypatch):
    series = {f"T{n}": random_walk(n, 380) for n in range(9)}
    lots = {f"P{n}": [("T0", 1.0), (f"T{n}", 2.0)] for n in range(9)}
    holdings = make_holdings_df(spark, **lots, ALL=[(ticker, 1.0) for ticker in series])
    prices = make_price_df(spark, **series)
    unsalted = compute_portfolio_returns(holdings, prices)
    monkeypatch.setattr(portfolios, "_SERIES_PER_SALT", 2)
    assert unsalted.count() == 10 * 379
    assert_same_rows(compute_portfolio_returns(holdings, prices), unsalted)


def test_wealth_curve_includes_first_day_loss_and_stays_zero_after_total_loss(spark):
    curve = with_wealth_curve(make_returns_df(spark, [-0.5, 3.0, -1.5, -3.0]))
    assert collect_column(curve, "wealth") == [0.5, 2.0, 0.0, 0.0]
    assert collect_column(curve, "drawdown") == [-0.5, 0.0, -1.0, -1.0]


def test_drawdown_episode_ends_on_recovery_date(spark):
    closes = [3.0, 2.9, 2.3, 2.3, 3.0, 3.3, 3.1]
    returns = make_returns_df(
        spark, [close / prev_close - 1 for prev_close, close in pairwise(closes)]
    )
    assert collect_sorted_tuples(
        find_drawdown_episodes(with_wealth_curve(returns))
    ) == [
        ("P", date_at(0), date_at(1), date_at(3), pytest.approx(2.3 / 3 - 1), 3),
        ("P", date_at(5), date_at(5), None, pytest.approx(3.1 / 3.3 - 1), 1),
    ]


def test_month_end_risk_uses_an_expanding_window(spark):
    months = collect_by_key(
        compute_month_end_risk(make_returns_df(spark, [0.01] * 31 + [-0.5])),
        "calculation_date",
    )
    january = months[date(2021, 1, 31)]
    february = months[date(2021, 2, 1)]
    assert (january.observations, january.sharpe_ratio, january.max_drawdown) == (
        31,
        None,
        0,
    )
    assert (february.observations, february.max_drawdown) == (32, pytest.approx(-0.5))


def test_portfolio_forecasts_are_aggregated_without_rescaling_weights(spark):
    forecasts = [
        {
            "prediction_id": 1,
            "ticker": "A",
            "prediction_date": date_at(1),
            "predicted_return": 0.1,
        },
        {
            "prediction_id": 2,
            "ticker": "A",
            "prediction_date": date_at(2),
            "predicted_return": 0.2,
        },
        {
            "prediction_id": 3,
            "ticker": "A",
            "prediction_date": date_at(3),
            "predicted_return": 1e400,
        },
    ]
    holdings = make_holdings_df(spark, HALF=[("A", 1.0), ("B", 3.0)], NONE=[("B", 1.0)])
    actual = aggregate_portfolio_forecasts(
        aggregate_positions(holdings), make_df(spark, MODEL_PREDICTIONS, *forecasts)
    )
    assert collect_sorted_tuples(actual) == [
        ("HALF", 2, 1, 0.25, 0.05, date_at(2)),
        ("NONE", 1, 0, 0.0, None, None),
    ]


def test_breaches_are_counted_against_prior_month_value_at_risk(spark):
    # January's 21 returns range from -0.10 to 0.10, so the 5% and 1% quantiles are -0.09 and -0.098.
    returns_by_day = {n: (n - 10) / 100 for n in range(21)} | {
        31: -0.085,
        32: -0.095,
        33: -0.2,
        34: 0.3,
    }
    rows = [
        dict(zip(PORTFOLIO_RETURNS.columns, ("P", date_at(n), r)))
        for n, r in returns_by_day.items()
    ]
    returns = make_df(spark, PORTFOLIO_RETURNS, *rows)
    assert collect_sorted_tuples(count_value_at_risk_breaches(returns, 21)) == [
        ("P", 4, 2, 1, 0.5, 0.25)
    ]
    assert count_value_at_risk_breaches(returns, 22).isEmpty()


def test_hedge_has_negative_volatility_contribution(spark):
    lots = [
        ("P", "A", 3.0),
        ("P", "B", 1.0),
        ("STILL", "FLAT", 1.0),
        ("UNPRICED", "X", None),
    ]
    positions = aggregate_positions(spark.createDataFrame(lots, HOLDINGS.ddl))
    prices = make_price_df(
        spark, A=[100.0, 120.0, 108.0, 5.0], B=[100.0, 80.0, 88.0], FLAT=[1.0] * 3
    )
    series = build_holding_return_series(positions, prices)
    actual = collect_sorted_tuples(
        compute_holding_contributions(
            positions, series, compute_daily_returns(positions, series), 2
        )
    )
    # P's returns are 0.1 and -0.05 (half of A's), giving a volatility of 0.15 over two periods.
    assert actual[0] == pytest.approx(("P", "A", 0.75, 2, 0.075, 0.225, 1.5))
    assert actual[1] == pytest.approx(("P", "B", 0.25, 2, -0.025, -0.075, -0.5))
    assert actual[2] == ("STILL", "FLAT", 1, 2, 0, None, None)
    assert actual[3] == ("UNPRICED", "X", 1, 0, None, None, None)
