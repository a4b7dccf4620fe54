import math

import pytest

from tests.helpers import (
    collect_column,
    date_at,
    make_df,
    make_price_df,
    collect_sorted_tuples,
)
from tickwright.models.outcomes import (
    compute_accuracy_by_confidence,
    get_latest_forecasts,
    with_outcomes,
)
from tickwright.models.tasks import DIRECTION
from tickwright.plans.lookups import model_status
from tickwright.schemas import MODEL_PREDICTIONS, RUN_LOGS


def run(run_id, model_name, *scores, task=DIRECTION, **overrides) -> dict:
    metrics = [{"name": task.deciding_metric, "val": score} for score in scores]
    id_fields = {
        "run_id": run_id,
        "experiment": "x",
        "task": task.name,
        "model_name": model_name,
    }
    return {**id_fields, "metrics": metrics or None, **overrides}


def test_keeps_latest_forecast_even_if_invalid(spark):
    def make_forecast(prediction_id, day_offset, direction):
        id_fields = {"prediction_id": prediction_id, "ticker": "A", "model_name": "m"}
        return {
            **id_fields,
            "prediction_date": date_at(day_offset),
            "predicted_direction": direction,
        }

    rows = [
        make_forecast(1, 0, "UP"),
        make_forecast(2, 0, "up"),
        *(make_forecast(n, n, "UP") for n in (3, 4, 5)),
    ]
    prices_df = make_price_df(spark, A=[10.0, 10.0, 1.0, 0.0, 2.0, math.nan])
    outcomes_df = with_outcomes(
        get_latest_forecasts(make_df(spark, MODEL_PREDICTIONS, *rows)), prices_df
    )
    actual = collect_sorted_tuples(
        outcomes_df, "prediction_id", "predicted_direction", "actual_direction"
    )
    assert actual == [(2, None, "DOWN")]


def test_confidence_bands_include_lower_bound_and_last_includes_upper_bound(spark):
    predictions = [
        ("UP", 0.5),
        ("DOWN", 0.625),
        ("UP", 0.75),
        ("UP", 1.0),
        ("UP", 1.5),
        (None, 0.5),
    ]
    outcomes_df = spark.createDataFrame(
        predictions, "predicted_direction string, confidence double"
    )
    outcomes_df = outcomes_df.selectExpr(
        "*", "'m' AS model_name", "'UP' AS actual_direction"
    )
    bands = collect_sorted_tuples(compute_accuracy_by_confidence(outcomes_df, bands=4))
    assert bands == [("m", 0.5, 2, 0.5625, 0.5), ("m", 0.75, 2, 0.875, 1.0)]
