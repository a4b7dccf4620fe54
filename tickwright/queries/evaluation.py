"""Queries that evaluate stored forecasts and compare recorded training runs."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.models.metrics import class_report, confusion_cells, confusion_counts
from tickwright.models.outcomes import compute_accuracy_by_confidence
from tickwright.models.runs import candidate_scores
from tickwright.models.tasks import TASKS
from tickwright.plans import lookups
from tickwright.plans.saved_models import export_scores
from tickwright.queries.workspace import create_seeded_store
from tickwright.schemas import MODEL_RUNS


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest forecast per ticker, date and model to its actual outcome."""
    return lookups.prediction_outcomes(create_seeded_store(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each model's stored direction forecasts."""
    return lookups.classification_metrics(create_seeded_store(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's stored forecasts by actual and predicted direction."""
    return confusion_cells(confusion_counts(prediction_outcomes(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision, recall, F1 and support per class, with overall averages."""
    return class_report(confusion_counts(prediction_outcomes(spark, data_dir)))


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy per confidence bin to assess calibration."""
    return compute_accuracy_by_confidence(prediction_outcomes(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors, R2 and directional accuracy for each model's stored return forecasts."""
    return lookups.regression_metrics(create_seeded_store(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-F1 classifier and lowest-RMSE regressor for each experiment."""
    return lookups.best_models(create_seeded_store(spark, data_dir))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's direction runs by F1."""
    return lookups.run_leaderboard(create_seeded_store(spark, data_dir))


def model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each task's scores, then return its candidates and whether a model is saved."""
    store = create_seeded_store(spark, data_dir)
    scores = candidate_scores(store.read(MODEL_RUNS))
    for task in TASKS:
        export_scores(store, task, scores)
    return lookups.model_status(store)
