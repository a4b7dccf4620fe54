"""Train a task's candidate models, record the runs and serve the best model."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, format_string, lit

from tickwright.functions.text import direction_label
from tickwright.models.datasets import build_direction_dataset, build_return_dataset
from tickwright.models.estimators import (
    RIDGE,
    Candidate,
    LinearReturnEstimator,
    LogisticDirectionEstimator,
    build_candidates,
)
from tickwright.models.forecasters import Forecaster, LinearForecaster
from tickwright.models.metrics import (
    class_report,
    confusion_cells,
    confusion_counts,
    return_scores,
    with_direction_scores,
)
from tickwright.models.runs import candidate_scores
from tickwright.models.scoring import with_direction_forecast, with_return_forecast
from tickwright.models.splits import (
    get_test_split,
    get_train_split,
    with_random_split,
    with_stratified_split,
    with_time_split,
)
from tickwright.models.tasks import DIRECTION, RETURN, Task
from tickwright.plans.indicators import read_feature_rows
from tickwright.plans.saved_models import export_scores, save_model, serve_model
from tickwright.schemas import (
    FEATURES,
    MODEL_RUNS,
    PRICE_KEY,
    TEST_CLASS_REPORT,
    TEST_CONFUSION,
    TEST_RETURNS,
)
from tickwright.session import run_concurrently
from tickwright.sources.exports import write_text
from tickwright.sources.scratch import in_memory, materialise, scratch_scope
from tickwright.sources.store import Store
from tickwright.sources.tables import create_dataframe


def split_dataset(
    features: DataFrame,
    task: Task,
    cutoff: date | None = None,
    materialised: bool = False,
) -> DataFrame:
    """Label the output of `build_features` for a task and add a train/test `split` column.

    The split is random, or time-based if `cutoff` is given. A time-based split drops rows whose
    next close is unknown, which the direction task otherwise labels as down. The labelled rows
    are materialised unless `materialised` indicates that the features already are.
    """
    ensure_materialised = (lambda rows: rows) if materialised else materialise
    if cutoff:
        split_df = with_time_split(
            features.dropna(subset=["next_adjusted_close"]), cutoff
        )
        return ensure_materialised(_build_labelled_dataset(split_df, task, "split"))
    dataset = ensure_materialised(_build_labelled_dataset(features, task))
    return (
        with_stratified_split(dataset)
        if task == DIRECTION
        else with_random_split(dataset)
    )


def train_models(
    store: Store,
    task: Task,
    features: DataFrame,
    run_time: datetime,
    candidates: Sequence[Candidate] | None = None,
    cutoff: date | None = None,
    materialised: bool = False,
) -> DataFrame:
    """Fit every candidate on the same split of `features` and serve the best without refitting.

    Each run is upserted into `model_runs` with its parameters, split sizes, metrics and model
    path, so rerunning with the same `run_time` replaces the records. The best model is served only
    after everything else is stored. With a `cutoff`, candidates are trained on earlier dates and
    tested on the rest. Set `materialised` to avoid copying features that are already materialised.
    Returns one row of split sizes and scores per candidate.
    """
    spark = store.spark
    candidates = candidates or build_candidates(task)
    evaluate = _evaluate_direction if task == DIRECTION else _evaluate_returns

    def fit_and_save(
        candidate: Candidate, dataset: DataFrame
    ) -> tuple[Forecaster, str]:
        model = candidate.fit(get_train_split(dataset))
        return model, save_model(store, task, candidate.name, model)

    # The labelled dataset is several times larger than the prices, so release it after scoring.
    with scratch_scope(spark) as retain:
        dataset = split_dataset(features, task, cutoff, materialised)
        fitted = run_concurrently(
            spark, *(partial(fit_and_save, c, dataset) for c in candidates)
        )
        models = {
            candidate.name: model for candidate, (model, _) in zip(candidates, fitted)
        }
        paths = {
            candidate.name: path for candidate, (_, path) in zip(candidates, fitted)
        }
        scores = retain(
            _with_split_sizes(
                evaluate(store, get_test_split(dataset), models), dataset.count()
            )
        )

    scores_by_model = {row.model_name: row for row in scores.collect()}
    if not scores_by_model:
        raise ValueError(
            f"Too few {task.name} rows: none was left to test the models on"
        )
    best_name = min(
        scores_by_model,
        key=lambda name: (task.loss(scores_by_model[name][task.deciding_metric]), name),
    )

    records = [
        _build_run_record(
            task, c, scores_by_model[c.name], paths[c.name], run_time, cutoff
        )
        for c in candidates
    ]
    runs = create_dataframe(spark, MODEL_RUNS, records)
    store.upsert(MODEL_RUNS, runs)
    export_scores(store, task, candidate_scores(runs))
    run_id = _run_id(task, best_name, run_time)
    serve_model(
        store,
        task,
        best_name,
        paths[best_name],
        run_time,
        scores_by_model[best_name].train_rows,
        run_id,
    )
    return scores.withColumn("is_best", col("model_name") == best_name)


def fit_on_full_dataset(
    store: Store,
    task: Task,
    features: DataFrame,
    candidate: Candidate,
    run_time: datetime,
) -> None:
    """Fit the given candidate on all labelled rows, without a test split, and serve it."""
    dataset = _build_labelled_dataset(features, task)
    # A least-squares fit scans its input only once, so it does not need materialising.
    dataset = (
        dataset
        if isinstance(candidate, LinearReturnEstimator)
        else materialise(dataset)
    )
    model = candidate.fit(dataset)
    train_rows = (
        model.train_rows if isinstance(model, LinearForecaster) else dataset.count()
    )
    path = save_model(store, task, candidate.name, model)
    serve_model(store, task, candidate.name, path, run_time, train_rows)


def serve_linear_models(store: Store, run_time: datetime) -> None:
    """Fit and serve initial logistic and ridge models without waiting for the random forests."""
    estimators = {DIRECTION: LogisticDirectionEstimator(), RETURN: RIDGE}
    with in_memory(read_feature_rows(store)) as features:
        fit_jobs = [
            partial(estimators[task].fit, _build_labelled_dataset(features, task))
            for task in estimators
        ]
        models = run_concurrently(store.spark, *fit_jobs)
    for (task, candidate), model in zip(estimators.items(), models):
        path = save_model(store, task, candidate.name, model)
        serve_model(store, task, candidate.name, path, run_time, model.train_rows)


def _build_labelled_dataset(
    features: DataFrame, task: Task, *extra_columns: str
) -> DataFrame:
    dataset = (
        build_direction_dataset(features)
        if task == DIRECTION
        else build_return_dataset(features)
    )
    return dataset.select(*PRICE_KEY, *FEATURES, task.label, *extra_columns)


def _evaluate_direction(
    store: Store, rows: DataFrame, models: dict[str, Forecaster]
) -> DataFrame:
    actuals = rows.withColumn(
        "actual_direction", direction_label(col(DIRECTION.label) == 1)
    )
    counts = materialise(
        confusion_counts(_union_forecasts(actuals, models, with_direction_forecast))
    )
    run_concurrently(
        store.spark,
        lambda: store.replace(TEST_CONFUSION, confusion_cells(counts)),
        lambda: store.replace(TEST_CLASS_REPORT, class_report(counts)),
    )
    return with_direction_scores(counts)


def _evaluate_returns(
    store: Store, rows: DataFrame, models: dict[str, Forecaster]
) -> DataFrame:
    actuals = rows.withColumnRenamed(RETURN.label, "actual_return")
    store.replace(TEST_RETURNS, _union_forecasts(actuals, models, with_return_forecast))
    scores = materialise(return_scores(store.read(TEST_RETURNS)))
    template = "%s on %d test rows" + "".join(
        f"\n{name} = %.8f" for name in RETURN.metrics
    )
    report_text = format_string(template, "model_name", "scored_rows", *RETURN.metrics)
    output_path = store.export_path("return_model_reports")
    write_text(
        scores.withColumn("text", report_text), "text", output_path, "model_name"
    )
    return scores


def _union_forecasts(
    rows: DataFrame, models: dict[str, Forecaster], forecast_fn
) -> DataFrame:
    """Score `rows` with each model and union the forecasts, tagged with `model_name`."""
    forecasts = [
        forecast_fn(rows, m).withColumn("model_name", lit(name))
        for name, m in models.items()
    ]
    return reduce(DataFrame.union, forecasts)


def _with_split_sizes(scores: DataFrame, dataset_rows: int) -> DataFrame:
    return scores.selectExpr(
        "model_name",
        f"bigint({dataset_rows}) AS dataset_rows",
        f"{dataset_rows} - scored_rows AS train_rows",
        "scored_rows AS test_rows",
        *scores.drop("model_name", "scored_rows").columns,
    )


def _run_id(task: Task, model_name: str, run_time: datetime) -> str:
    """Return a deterministic run ID so that a rerun overwrites the earlier record."""
    return uuid.uuid5(
        uuid.NAMESPACE_OID, f"{task.name}/{model_name}/{run_time.isoformat()}"
    ).hex


def _build_run_record(
    task: Task,
    candidate: Candidate,
    scores: Row,
    model_path: str,
    run_time: datetime,
    cutoff: date | None,
) -> dict:
    params = {
        **asdict(candidate),
        **{
            column: scores[column]
            for column in ("dataset_rows", "train_rows", "test_rows")
        },
        "split": f"tested from {cutoff}" if cutoff else "shuffled",
        "target": task.name,
        "features": ",".join(FEATURES),
    }
    return {
        "run_id": _run_id(task, candidate.name, run_time),
        "experiment": f"{task.name}_candidates",
        "task": task.name,
        "model_name": candidate.name,
        "params": [{"name": name, "val": str(value)} for name, value in params.items()],
        "metrics": [{"name": name, "val": scores[name]} for name in task.metrics],
        "model_path": model_path,
        "created_at": run_time,
    }
