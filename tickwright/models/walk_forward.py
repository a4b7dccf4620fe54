"""Weekly walk-forward validation of the ridge model.

A ridge fit depends on the training data only through its moments, which are additive. Instead
of refitting every week on an expanding window, one pass computes the moments per label week and
a second scores each row with its week's model. Only one row per calendar week is collected and
broadcast, regardless of the number of tickers.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr

from tickwright.functions.dates import week_start
from tickwright.models.estimators import RIDGE, LinearReturnEstimator
from tickwright.models.metrics import return_scores
from tickwright.models.moments import compute_grouped_moments
from tickwright.models.tasks import RETURN
from tickwright.schemas import FEATURES, Table, columns_of_type
from tickwright.sources.tables import create_dataframe

_WEEKLY_MODELS = Table(
    "weekly_models",
    key=("trained_through",),
    types={
        **columns_of_type("date", ("trained_through", "used_through")),
        "train_rows": "bigint",
        **columns_of_type("array<double>", ("mean", "slopes")),
        "intercept": "double",
    },
)


def walk_forward(df: DataFrame, estimator: LinearReturnEstimator = RIDGE) -> DataFrame:
    """Compute weekly error metrics, training on the labels known before each week's Monday.

    `df` is the output of `build_return_dataset` and is scanned twice.
    """
    models = _fit_weekly_models(df, estimator)
    terms = [
        f"({name} - get(mean, {i})) * get(slopes, {i})"
        for i, name in enumerate(FEATURES)
    ]
    predictions = (
        df.withColumn("week_start", week_start(col("price_date")))
        .join(broadcast(models), "week_start")
        .selectExpr(
            "struct(week_start, train_rows) AS week",
            f"{RETURN.label} AS actual_return",
            # The `nvl` default is never used. It avoids a second evaluation for Spark's null check.
            f"nvl(intercept + {' + '.join(terms)}, 0) AS predicted_return",
        )
    )
    return return_scores(predictions, by="week").selectExpr(
        "week.*", "scored_rows AS test_rows", "mae", "rmse", "directional_accuracy"
    )


def _fit_weekly_models(df: DataFrame, estimator: LinearReturnEstimator) -> DataFrame:
    weekly_moments = compute_grouped_moments(
        df, week_start(col("next_date")), [*FEATURES, RETURN.label]
    )
    weeks = sorted(weekly_moments)
    cumulative_moments = accumulate(weekly_moments[week] for week in weeks)
    models = []
    for week, next_week, moments in zip(weeks, weeks[1:], cumulative_moments):
        model = estimator.solve(moments)
        values = (
            week,
            next_week,
            moments.rows,
            model.mean,
            model.slopes,
            model.intercept,
        )
        models.append(dict(zip(_WEEKLY_MODELS.columns, values)))
    # Reuse each model through the next week that has new labels.
    scoring_weeks = expr(
        "sequence(date_add(trained_through, 7), used_through, INTERVAL 7 DAYS)"
    )
    models_df = create_dataframe(df.sparkSession, _WEEKLY_MODELS, models)
    return models_df.withColumn("week_start", explode(scoring_weeks))
