"""Risk measures computed from daily portfolio returns.

A portfolio has at most one return per day, so group sizes are bounded by the number of days.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    flatten,
    greatest,
    last_day,
    lead,
    lit,
    max_by,
    percentile_approx,
    product,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    when,
)

from tickwright.functions.numbers import safe_divide, sorted_quantile, has_variation
from tickwright.operators.portfolios import build_compositions
from tickwright.schemas import RISK_MEASURES


@dataclass(frozen=True)
class RiskSettings:
    """Settings for annualising returns and deriving the risk score and level.

    The score is 100 times the weighted mean of volatility, drawdown and 95% value at risk,
    each divided by its cap and clamped to [0, 1].
    """

    periods_per_year: int = 252
    risk_free_rate: float = 0.0
    volatility_weight: float = 0.4
    volatility_cap: float = 0.40
    drawdown_weight: float = 0.4
    drawdown_cap: float = 0.50
    value_at_risk_weight: float = 0.2
    value_at_risk_cap: float = 0.05
    medium_from: float = 33.0
    high_from: float = 66.0


def with_wealth_curve(returns: DataFrame) -> DataFrame:
    """Add `wealth` (starting from 1), its running `peak` and the `drawdown`.

    Once wealth reaches zero, it stays at zero.
    """
    growth = expr("greatest(1 + portfolio_return, 0)")
    return (
        returns.withColumn("wealth", product(growth).over(_cumulative_window()))
        .withColumn(
            "peak", greatest(F.max("wealth").over(_cumulative_window()), lit(1.0))
        )
        .withColumn("drawdown", expr("wealth / peak - 1"))
    )


def find_drawdown_episodes(curves: DataFrame) -> DataFrame:
    """Return one row per continuous drawdown in the output of `with_wealth_curve`.

    `recovered_on` is the date wealth regained its peak, or null if the drawdown is ongoing.
    Wealth is a cumulative product, so differences under 1e-12 are treated as floating-point error.
    """
    rounded_curves = curves.withColumn("level", F.round("drawdown", 12))
    preceding_window = _cumulative_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        rounded_curves.withColumn(
            "spell", count_if(col("level") == 0).over(preceding_window)
        )
        .groupBy("portfolio_name", "spell")
        .agg(
            F.min("price_date").alias("started_on"),
            F.min(struct("level", "price_date")).price_date.alias("trough_date"),
            expr("max(price_date) FILTER (WHERE level = 0) AS recovered_on"),
            F.min("drawdown").alias("depth"),
            expr("count_if(level < 0) AS days_below_peak"),
        )
        .filter("days_below_peak > 0")
        .drop("spell")
    )


def compute_current_risk(
    portfolios: DataFrame, returns: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Add `last_return_date`, `observations` and the risk measures to each portfolio's row."""
    # Exactly 0 for constant returns, and still null for a single observation.
    stddev = stddev_samp("portfolio_return") * has_variation("portfolio_return").cast(
        "int"
    )
    statistics = (
        with_wealth_curve(returns)
        .groupBy("portfolio_name")
        .agg(
            F.max("price_date").alias("last_return_date"),
            count("*").alias("observations"),
            avg("portfolio_return").alias("mean"),
            stddev.alias("deviation"),
            F.min("drawdown").alias("max_drawdown"),
            sort_array(collect_list("portfolio_return")).alias("ascending"),
        )
    )
    risk_measures = _with_risk_measures(statistics, settings)
    return portfolios.join(risk_measures, "portfolio_name", "left").selectExpr(
        *portfolios.columns,
        "last_return_date",
        "coalesce(observations, 0) AS observations",
        *RISK_MEASURES,
    )


def compute_risk_ratings(
    positions: DataFrame,
    returns: DataFrame,
    prices: DataFrame,
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Compute portfolio composition, risk measures, score and level as of the latest price date."""
    latest_date = prices.agg(F.max("price_date")).scalar()
    score = col("risk_score")
    level = (
        when(score < settings.medium_from, "LOW")
        .when(score < settings.high_from, "MEDIUM")
        .when(score.isNotNull(), "HIGH")
    )
    return (
        compute_current_risk(build_compositions(positions), returns, settings)
        .select(
            "portfolio_name",
            latest_date.alias("calculation_date"),
            "tickers",
            "weights",
            "observations",
            *RISK_MEASURES,
            _risk_score(settings).alias("risk_score"),
        )
        .withColumn("risk_level", level)
    )


def compute_month_end_risk(
    returns: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Compute the risk measures as of each portfolio's last return date in every month."""
    window = _cumulative_window()
    running_stats = struct(
        count("*").over(window).alias("observations"),
        avg("portfolio_return").over(window).alias("mean"),
        stddev_samp("portfolio_return").over(window).alias("deviation"),
        F.min("drawdown").over(window).alias("max_drawdown"),
    )
    # Quantiles can't be computed incrementally, so sort the returns per month rather than per day.
    sorted_returns = sort_array(flatten(collect_list("month_returns").over(window)))
    statistics = (
        with_wealth_curve(returns)
        .withColumn("running", running_stats)
        .groupBy("portfolio_name", last_day("price_date"))
        .agg(
            F.max("price_date").alias("price_date"),
            max_by("running", "price_date").alias("running"),
            collect_list("portfolio_return").alias("month_returns"),
        )
        .select(
            "portfolio_name",
            "price_date",
            "running.*",
            sorted_returns.alias("ascending"),
        )
    )
    return _with_risk_measures(statistics, settings).selectExpr(
        "portfolio_name",
        "price_date AS calculation_date",
        "observations",
        *RISK_MEASURES,
    )


def count_value_at_risk_breaches(
    returns: DataFrame, min_observations: int = 60
) -> DataFrame:
    """Count the days each portfolio lost more than the previous month-end's value at risk.

    Well-calibrated 95% and 99% estimates are breached on about 5% and 1% of days. Estimates
    based on fewer than `min_observations` returns are skipped. Reads `returns` twice.
    """
    month = trunc("calculation_date", "month")
    portfolio_window = Window.partitionBy("portfolio_name").orderBy("calculation_date")
    estimates = (
        compute_month_end_risk(returns)
        .withColumn("tested_month", lead(month).over(portfolio_window))
        .filter(col("observations") >= min_observations)
    )
    return (
        returns.withColumn("tested_month", trunc("price_date", "month"))
        .join(estimates, ["portfolio_name", "tested_month"])
        .groupBy("portfolio_name")
        .agg(
            count("*").alias("tested_days"),
            expr("count_if(portfolio_return < value_at_risk_95) AS breaches_95"),
            expr("count_if(portfolio_return < value_at_risk_99) AS breaches_99"),
        )
        .selectExpr(
            "*",
            "breaches_95 / tested_days AS breach_rate_95",
            "breaches_99 / tested_days AS breach_rate_99",
        )
    )


def compute_approx_value_at_risk(
    returns: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate value at risk from a fixed-size sketch, with relative rank error <= `rank_error`."""
    tail_quantiles = percentile_approx(
        "portfolio_return", [0.05, 0.01], math.ceil(1 / rank_error)
    )
    return returns.groupBy("portfolio_name").agg(
        count("*").alias("observations"),
        tail_quantiles[0].alias("value_at_risk_95"),
        tail_quantiles[1].alias("value_at_risk_99"),
    )


def get_latest_risk_row(risk_history: DataFrame) -> DataFrame:
    """Return the most recently stored row across all portfolios."""
    return risk_history.orderBy(desc("created_at"), desc("risk_id")).limit(1)


def _cumulative_window() -> WindowSpec:
    portfolio_window = Window.partitionBy("portfolio_name").orderBy("price_date")
    return portfolio_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_risk_measures(statistics: DataFrame, settings: RiskSettings) -> DataFrame:
    annual_return = col("mean") * settings.periods_per_year
    volatility = col("deviation") * math.sqrt(settings.periods_per_year)
    return statistics.withColumns(
        {
            "annualized_return": annual_return,
            "annualized_volatility": volatility,
            "sharpe_ratio": safe_divide(
                annual_return - settings.risk_free_rate, volatility
            ),
            "value_at_risk_95": sorted_quantile(col("ascending"), 0.05),
            "value_at_risk_99": sorted_quantile(col("ascending"), 0.01),
        }
    )


def _risk_score(settings: RiskSettings) -> Column:
    components = (
        (
            settings.volatility_weight,
            col("annualized_volatility") / settings.volatility_cap,
        ),
        (settings.drawdown_weight, -col("max_drawdown") / settings.drawdown_cap),
        (
            settings.value_at_risk_weight,
            -col("value_at_risk_95") / settings.value_at_risk_cap,
        ),
    )
    # Clamp with `when` to propagate nulls, which `least` and `greatest` would skip.
    weighted_sum = sum(
        weight * when(ratio < 0, 0.0).when(ratio > 1, 1.0).otherwise(ratio)
        for weight, ratio in components
    )
    return 100 * (weighted_sum / sum(weight for weight, _ in components))
