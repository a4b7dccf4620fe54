"""Materialised views over prices, refreshed incrementally with each micro-batch.

Given the changed tickers, a view recomputes only the rows that depend on them. It uses their full
stored history, so the result always matches a full rebuild.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tickwright.models.forecasters import Forecaster
from tickwright.models.scoring import with_return_forecast
from tickwright.operators.indicators import (
    select_close_prices,
    compute_recent_indicators,
)
from tickwright.operators.portfolios import (
    compute_daily_returns,
    filter_portfolios_by_tickers,
    aggregate_positions,
)
from tickwright.operators.risk import RiskSettings, compute_current_risk
from tickwright.plans.indicators import update_indicators
from tickwright.plans.risk import read_held_series
from tickwright.schemas import (
    CURRENT_RISK,
    LATEST_RETURN_FORECASTS,
    TECHNICAL_FEATURES,
    TICKER_PRICES,
    Table,
)
from tickwright.sources.scratch import materialise
from tickwright.sources.store import Store


@dataclass(frozen=True)
class PriceView:
    """A table derived from prices and the function that refreshes it.

    `update` takes `changes` as `update_indicators` does; None triggers a full rebuild.
    """

    table: Table
    update: Callable[[Store, DataFrame | None, datetime], None]

    def ensure_built(self, store: Store, run_time: datetime) -> None:
        """Build the view now if it is empty, instead of waiting for the next batch."""
        if store.is_empty(self.table):
            self.update(store, None, run_time)


def indicator_view() -> PriceView:
    """Return the view that maintains the technical indicators."""
    return PriceView(TECHNICAL_FEATURES, update_indicators)


def return_forecast_view(model: Forecaster) -> PriceView:
    """Return a view of each ticker's next-day return forecast from a fixed model.

    The forecast is null if the ticker's latest row has missing features.
    """

    def update(store: Store, changes: DataFrame | None, _: datetime) -> None:
        prices = store.read(
            TICKER_PRICES, None if changes is None else changes.select("ticker")
        )
        forecasts = with_return_forecast(
            compute_recent_indicators(select_close_prices(prices)), model
        )
        forecast_updates = forecasts.withColumnRenamed("price_date", "feature_date")
        store.upsert(LATEST_RETURN_FORECASTS, forecast_updates)

    return PriceView(LATEST_RETURN_FORECASTS, update)


def risk_view(
    holdings: DataFrame, settings: RiskSettings = RiskSettings()
) -> PriceView:
    """Return a view of each portfolio's risk metrics, assuming static holdings."""
    all_positions = materialise(aggregate_positions(holdings))

    def update(store: Store, changes: DataFrame | None, _: datetime) -> None:
        positions = all_positions
        if changes is not None:
            positions = materialise(
                filter_portfolios_by_tickers(all_positions, changes)
            )
        returns = compute_daily_returns(positions, read_held_series(store, positions))
        portfolios = positions.select("portfolio_name").distinct()
        store.upsert(CURRENT_RISK, compute_current_risk(portfolios, returns, settings))

    return PriceView(CURRENT_RISK, update)
