"""Evaluate stored forecasts against actual price movements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, expr, when

from tickwright.functions.dates import week_start
from tickwright.functions.numbers import finite_or_null
from tickwright.functions.text import DOWN, UP, direction_label
from tickwright.operators.indicators import select_close_prices, with_next_close
from tickwright.operators.keyed import first_per_key

FORECAST_KEY = ("ticker", "prediction_date", "model_name")


def get_latest_forecasts(predictions_df: DataFrame) -> DataFrame:
    """Return the latest forecast per ticker, date and model, even if its values are invalid."""
    latest_first = [desc("created_at"), desc("prediction_id")]
    return first_per_key(
        predictions_df.dropna(subset=list(FORECAST_KEY)), FORECAST_KEY, latest_first
    )


def compute_next_day_outcomes(prices_df: DataFrame) -> DataFrame:
    """Compute each known move to the next price row, keyed by ticker and `prediction_date`."""
    return (
        with_next_close(select_close_prices(prices_df))
        .filter("adjusted_close != 0 AND next_adjusted_close IS NOT NULL")
        .select(
            "ticker",
            col("price_date").alias("prediction_date"),
            col("next_date").alias("outcome_date"),
            direction_label(expr("next_adjusted_close > adjusted_close")).alias(
                "actual_direction"
            ),
            expr(
                "(next_adjusted_close - adjusted_close) / adjusted_close AS actual_return"
            ),
        )
    )


def with_outcomes(forecasts_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Add the `outcome_date`, `actual_direction` and `actual_return` of the next price row.

    Forecasts without a known outcome are dropped. Invalid forecast values are set to null.
    """
    predicted = col("predicted_direction")
    return forecasts_df.join(
        compute_next_day_outcomes(prices_df), ["ticker", "prediction_date"]
    ).withColumns(
        {
            "predicted_direction": when(predicted.isin(UP, DOWN), predicted),
            "confidence": finite_or_null(col("confidence")),
            "predicted_return": finite_or_null(col("predicted_return")),
        }
    )


def with_week_start(forecasts_df: DataFrame) -> DataFrame:
    return forecasts_df.withColumn("week_start", week_start(col("prediction_date")))


def compute_weekly_accuracy(outcomes_df: DataFrame) -> DataFrame:
    """Compute accuracy per model and week over the rows with a valid predicted direction."""
    return (
        with_week_start(outcomes_df.filter(col("predicted_direction").isin(UP, DOWN)))
        .groupBy("model_name", "week_start")
        .agg(
            count("*").alias("scored_rows"),
            expr("count_if(predicted_direction = actual_direction) AS correct_rows"),
        )
        .withColumn("accuracy", expr("correct_rows / scored_rows"))
    )


def compute_accuracy_by_confidence(
    outcomes_df: DataFrame, bands: int = 20
) -> DataFrame:
    """Compute each classifier's accuracy and mean confidence per confidence bin.

    The two match for a well-calibrated model. The range [0, 1] is divided into `bands` equal-width
    bins, the last of which includes 1. Confidences outside that range are excluded.
    """
    bin_start = expr(
        f"least(floor(confidence * {bands}), {bands - 1}) / {bands} AS confidence_from"
    )
    return (
        outcomes_df.filter(
            "predicted_direction IS NOT NULL AND confidence BETWEEN 0 AND 1"
        )
        .groupBy("model_name", bin_start)
        .agg(
            count("*").alias("scored_rows"),
            avg("confidence").alias("mean_confidence"),
            expr("avg(int(predicted_direction = actual_direction)) AS accuracy"),
        )
    )
