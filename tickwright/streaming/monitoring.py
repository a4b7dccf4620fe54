"""Streams that monitor model accuracy and scheduled job status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tickwright.models.outcomes import (
    compute_next_day_outcomes,
    get_latest_forecasts,
    compute_weekly_accuracy,
    with_week_start,
)
from tickwright.operators.keyed import upsert_rows
from tickwright.operators.run_logs import job_status
from tickwright.schemas import (
    FORECAST_OUTCOMES,
    JOB_STATUS,
    EVALUATED_PRICE_VERSION,
    TICKER_PRICES,
    WEEKLY_ACCURACY,
)
from tickwright.sources.scratch import materialise
from tickwright.sources.store import Store
from tickwright.sources.tables import create_dataframe
from tickwright.streaming.batches import drop_stale_rows, start_stream


def start_accuracy_stream(
    store: Store, predictions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each model's weekly hit rate in `weekly_accuracy` as forecasts arrive.

    A newer forecast supersedes an older one, so counts can fall as well as rise. The latest
    forecasts are therefore stored in `forecast_outcomes`, and the weeks affected by a batch are
    recomputed. A forecast whose next price isn't available yet is stored with a null outcome, and
    is re-evaluated only after a write to a price partition containing its ticker.
    """
    forecast_key = list(FORECAST_OUTCOMES.key)
    forecast_cols = FORECAST_OUTCOMES.without("actual_direction").columns

    def process_batch(batch: DataFrame) -> None:
        price_version = store.version(TICKER_PRICES)
        latest_forecasts = get_latest_forecasts(batch).withColumnRenamed(
            "created_at", "forecast_at"
        )
        version = struct("forecast_at", "prediction_id")
        new_forecasts = drop_stale_rows(
            materialise(latest_forecasts), store, FORECAST_OUTCOMES, version
        )
        pending_forecasts = _read_repriced_pending_forecasts(store).join(
            new_forecasts, forecast_key, "left_anti"
        )
        unevaluated = new_forecasts.selectExpr(*forecast_cols, "true AS is_new").union(
            pending_forecasts.selectExpr(*forecast_cols, "false AS is_new")
        )
        actuals = compute_next_day_outcomes(
            store.read(TICKER_PRICES, only=unevaluated.select("ticker").distinct())
        )
        with_actuals = unevaluated.join(actuals, ["ticker", "prediction_date"], "left")
        updates = with_actuals.filter("is_new OR actual_direction IS NOT NULL")
        outcomes = materialise(updates.select(*FORECAST_OUTCOMES.columns))
        # Update accuracy first, so a replay still finds the forecasts whose weeks need recomputing.
        _recompute_weekly_accuracy(store, outcomes)
        store.upsert(FORECAST_OUTCOMES, outcomes)
        evaluated_version = create_dataframe(
            store.spark, EVALUATED_PRICE_VERSION, [{"version": price_version}]
        )
        store.replace(EVALUATED_PRICE_VERSION, evaluated_version)

    return start_stream(
        store, WEEKLY_ACCURACY.name, predictions, process_batch, interval
    )


def start_job_status_stream(
    store: Store, logs: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each job's current status and counts in `job_status` as log entries arrive.

    The counts are kept in Spark's state store, one row per job, so a replay can't double-count.
    """

    def process_batch(changed_jobs: DataFrame) -> None:
        store.upsert(JOB_STATUS, changed_jobs)

    return start_stream(
        store, JOB_STATUS.name, job_status(logs), process_batch, interval
    )


def _read_repriced_pending_forecasts(store: Store) -> DataFrame:
    last_evaluated = store.read(EVALUATED_PRICE_VERSION).first()
    updated_prices = store.written_since(
        TICKER_PRICES, last_evaluated.version if last_evaluated else 0
    )
    updated_tickers = materialise(updated_prices.select("ticker").distinct())
    return store.read(FORECAST_OUTCOMES, only=updated_tickers).filter(
        "actual_direction IS NULL"
    )


def _recompute_weekly_accuracy(store: Store, outcomes: DataFrame) -> None:
    week_key = list(WEEKLY_ACCURACY.key)
    affected_weeks = materialise(with_week_start(outcomes).select(*week_key).distinct())
    # Aggregate before joining to avoid skew from weeks with many forecasts.
    earliest_week = affected_weeks.agg(F.min("week_start")).scalar()
    recent_outcomes = store.read(FORECAST_OUTCOMES).filter(
        col("prediction_date") >= earliest_week
    )
    evaluated = upsert_rows(recent_outcomes, outcomes, FORECAST_OUTCOMES.key).dropna(
        subset="actual_direction"
    )
    recomputed_weeks = compute_weekly_accuracy(evaluated).join(affected_weeks, week_key)
    unchanged_weeks = store.read(WEEKLY_ACCURACY).join(
        affected_weeks, week_key, "left_anti"
    )
    store.replace(WEEKLY_ACCURACY, unchanged_weeks.unionByName(recomputed_weeks))
