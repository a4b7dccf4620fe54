"""Portfolio weights, daily returns and aggregated forecasts.

Holdings are skewed on both keys: one ticker may be in most portfolios, and one portfolio may
hold most tickers. Joins on the ticker are salted. Weighted sums are normalised after
aggregation, because normalising each row's weight would need a window over the portfolio.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from tickwright.functions.numbers import finite_or_null, has_variation
from tickwright.functions.text import normalise_ticker
from tickwright.operators.indicators import select_close_prices, with_daily_return
from tickwright.operators.keyed import first_per_key
from tickwright.operators.skew import SaltingPlan, skew_join, repartition_by_key

# A year of returns takes 3 kB, so each salt bucket holds about 15 MB per year of history.
_SERIES_PER_SALT = 5_000
_POSITIONS_PER_SALT = 1_000_000


def aggregate_positions(holdings: DataFrame) -> DataFrame:
    """Aggregate lots into one row per portfolio and upper-cased ticker.

    `amount` is the sum of the lot weights and `gross_amount` the sum of their absolute values.
    `amount` is null if any lot has a null or non-finite weight.
    """
    weight = finite_or_null(col("weight"))
    return (
        holdings.filter("portfolio_name IS NOT NULL AND ticker IS NOT NULL")
        .groupBy("portfolio_name", normalise_ticker(col("ticker")).alias("ticker"))
        .agg(
            when(count(weight) == count("*"), F.sum(weight)).alias("amount"),
            F.sum(F.abs(weight)).alias("gross_amount"),
        )
    )


def filter_portfolios_by_tickers(positions: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return all positions of portfolios that hold any of `tickers`, which must be distinct."""
    matched_positions = skew_join(
        positions,
        tickers.select("ticker"),
        ["ticker"],
        "portfolio_name",
        _POSITIONS_PER_SALT,
    )
    portfolio_names = matched_positions.select("portfolio_name").distinct()
    return skew_join(
        positions, portfolio_names, ["portfolio_name"], "ticker", _POSITIONS_PER_SALT
    )


def build_compositions(positions: DataFrame) -> DataFrame:
    """Return each portfolio's `tickers` and `weights` as comma-separated strings, in ticker order.

    This is the only place that collects all of a portfolio's positions into one row, because
    the stored risk row holds each list as a single value.
    """
    holdings = sort_array(collect_list(struct("ticker", "amount"))).alias("held")
    weights = transform(
        "held", lambda x: _weighted_sum(x.amount, lit(1)).cast("string")
    )
    return (
        positions.groupBy("portfolio_name")
        .agg(holdings, *_position_aggregates())
        .select(
            "portfolio_name",
            array_join("held.ticker", ",").alias("tickers"),
            array_join(weights, ",").alias("weights"),
        )
    )


def build_holding_return_series(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per priced position and `year`, with `days` and `returns` arrays.

    Shuffling two arrays of at most 366 values is far cheaper than a row per position and day.
    """
    return_series = (
        with_daily_return(select_close_prices(prices))
        .filter("daily_return IS NOT NULL")
        .groupBy("ticker", year("price_date").alias("year"))
        .agg(collect_list(struct("price_date", "daily_return")).alias("rows"))
        .selectExpr(
            "ticker", "year", "rows.price_date AS days", "rows.daily_return AS returns"
        )
    )
    holdings = positions.select("portfolio_name", "ticker", "amount")
    return skew_join(
        holdings, return_series, ["ticker"], "portfolio_name", _SERIES_PER_SALT
    )


def compute_daily_returns(positions: DataFrame, return_series: DataFrame) -> DataFrame:
    """Compute each portfolio's weighted daily return, assuming daily rebalancing.

    Only days on which all of the portfolio's tickers have a return are included.
    `return_series` comes from `build_holding_return_series`. It is repartitioned by portfolio,
    with large portfolios salted, before the arrays are exploded and summed, so at most the
    daily sums are shuffled as individual rows.
    """
    salting = SaltingPlan(positions, ["portfolio_name"], _SERIES_PER_SALT)
    extra_keys = ("year", "salt") if salting.splits_any else ()
    daily_sums = (
        repartition_by_key(
            salting.assign(return_series, "ticker"), "portfolio_name", *extra_keys
        )
        .select(
            "portfolio_name",
            "days",
            "amount",
            posexplode("returns").alias("slot", "value"),
        )
        .groupBy("portfolio_name", expr("days[slot] AS price_date"))
        .agg(
            count("*").alias("priced_count"),
            expr("sum(amount * value) AS by_amount"),
            F.sum("value").alias("plain_sum"),
        )
    )
    weighted_return = _weighted_sum(col("by_amount"), col("plain_sum"))
    return (
        daily_sums.join(
            positions.groupBy("portfolio_name").agg(*_position_aggregates()),
            "portfolio_name",
        )
        # Avoid `=`, which would become a join key and force a reshuffle of the portfolio partitions.
        .filter("priced_count >= holding_count").select(
            "portfolio_name", "price_date", weighted_return.alias("portfolio_return")
        )
    )


def compute_holding_contributions(
    positions: DataFrame,
    return_series: DataFrame,
    returns: DataFrame,
    periods_per_year: int = 252,
) -> DataFrame:
    """Compute each holding's contribution to its portfolio's annualised return and volatility.

    `return_series` comes from `build_holding_return_series` and `returns` from
    `compute_daily_returns`. Only days present in `returns` are used. A holding's
    `volatility_share` is its weight times its covariance with the portfolio, divided by the
    portfolio's variance, so the shares sum to 1. It is null if the portfolio return is constant.
    """
    portfolio_window = Window.partitionBy("portfolio_name")
    deviation = col("portfolio_return") - avg("portfolio_return").over(portfolio_window)
    centred_returns = returns.withColumn("deviation", deviation)
    sum_of_squares = when(
        has_variation("portfolio_return"), expr("sum(deviation * deviation)")
    )
    return_stats = centred_returns.groupBy("portfolio_name").agg(
        count("*").alias("observations"), sum_of_squares.alias("squares")
    )
    portfolios = positions.groupBy("portfolio_name").agg(*_position_aggregates())
    portfolios = portfolios.join(return_stats, "portfolio_name", "left")

    # Pack each year's deviations into one map, so the join to holdings doesn't shuffle daily rows.
    yearly_deviations = centred_returns.groupBy(
        "portfolio_name", year("price_date").alias("year")
    ).agg(
        expr(
            "map_from_entries(collect_list(struct(price_date, deviation))) AS deviations"
        )
    )
    pairs_sql = """filter(map_values(map_zip_with(map_from_arrays(days, returns), deviations,
        (day, own, deviation) -> struct(own, deviation))), pair -> pair.deviation IS NOT NULL)"""
    holding_sums = (
        skew_join(
            return_series,
            yearly_deviations,
            ["portfolio_name", "year"],
            "ticker",
            _SERIES_PER_SALT,
        )
        .withColumn("pairs", expr(pairs_sql))
        .groupBy("portfolio_name", "ticker")
        .agg(
            expr("sum(reduce(pairs, 0D, (sum, pair) -> sum + pair.own)) AS own_sum"),
            expr(
                "sum(reduce(pairs, 0D, (sum, p) -> sum + p.own * p.deviation)) AS products"
            ),
        )
    )
    holding_stats = positions.join(holding_sums, ["portfolio_name", "ticker"], "left")
    volatility_sql = f"sqrt({periods_per_year} * try_divide(squares, observations - 1))"
    return (
        skew_join(
            holding_stats, portfolios, ["portfolio_name"], "ticker", _POSITIONS_PER_SALT
        )
        .withColumn("weight", _weighted_sum(col("amount"), lit(1)))
        .withColumn("volatility_share", expr("weight * try_divide(products, squares)"))
        .selectExpr(
            "portfolio_name",
            "ticker",
            "weight",
            "coalesce(observations, 0) AS observations",
            f"{periods_per_year} * weight * own_sum / observations AS return_contribution",
            f"volatility_share * {volatility_sql} AS volatility_contribution",
            "volatility_share",
        )
    )


def aggregate_portfolio_forecasts(
    positions: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Combine each holding's latest return forecast into a weighted forecast per portfolio.

    Weights are not rescaled when some holdings have no forecast.
    """
    valid_predictions = predictions.filter(
        col("prediction_date").isNotNull()
        & finite_or_null(col("predicted_return")).isNotNull()
    )
    latest_first = [desc("prediction_date"), desc("created_at"), desc("prediction_id")]
    forecasts = first_per_key(valid_predictions, ["ticker"], latest_first).selectExpr(
        "ticker", "prediction_date", "predicted_return AS forecast"
    )
    portfolio_sums = (
        skew_join(
            positions,
            forecasts,
            ["ticker"],
            "portfolio_name",
            _POSITIONS_PER_SALT,
            "left",
        )
        .groupBy("portfolio_name")
        .agg(
            *_position_aggregates(),
            count("forecast").alias("covered_count"),
            expr("sum(amount) FILTER (WHERE forecast IS NOT NULL) AS covered_amount"),
            expr("sum(amount * forecast) AS by_amount"),
            F.sum("forecast").alias("plain_sum"),
            F.min("prediction_date").alias("oldest_prediction_date"),
        )
    )
    return portfolio_sums.select(
        "portfolio_name",
        "holding_count",
        "covered_count",
        _weighted_sum(col("covered_amount"), col("covered_count")).alias(
            "covered_weight"
        ),
        _weighted_sum(col("by_amount"), col("plain_sum")).alias("predicted_return"),
        "oldest_prediction_date",
    )


def _position_aggregates() -> list[Column]:
    """Build the `holding_count` and `total_amount` aggregates over positions.

    `total_amount` is null unless all weights are non-null and their sum is positive. The
    tolerance ignores the floating-point error left when long and short weights cancel out.
    """
    has_valid_weights = (
        "count(amount) = count(*) AND sum(amount) > 1e-14 * sum(gross_amount)"
    )
    return [
        count("*").alias("holding_count"),
        expr(f"IF({has_valid_weights}, sum(amount), NULL) AS total_amount"),
    ]


def _weighted_sum(amount_weighted_sum: Column, unweighted_sum: Column) -> Column:
    """Normalise a weighted sum, falling back to equal weights if the portfolio's are invalid."""
    return coalesce(
        amount_weighted_sum / col("total_amount"), unweighted_sum / col("holding_count")
    )
