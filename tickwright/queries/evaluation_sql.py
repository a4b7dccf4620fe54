"""DuckDB SQL equivalents of the evaluation queries, run on views of the input tables."""

from tickwright.models.runs import METRICS
from tickwright.queries.prices_sql import STORED_PRICES, nullify_non_finite

_METRICS = [f'"{name}"' for name in METRICS]
_LATEST_METRIC_COLUMNS = ", ".join(
    f"""list_filter(metrics, lambda m: m.name = '{name}')[-1].val AS "{name}" """
    for name in METRICS
)

OUTCOMES = f"""
SELECT ticker, prediction_date, model_name, outcome_date,
       if(predicted_direction IN ('UP', 'DOWN'), predicted_direction, NULL) AS predicted_direction,
       if(y > x, 'UP', 'DOWN') AS actual_direction,
       {nullify_non_finite("confidence", "predicted_return")}, (y - x) / x AS actual_return
FROM (
    SELECT * FROM model_predictions WHERE model_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, prediction_date, model_name
                               ORDER BY created_at DESC, prediction_id DESC) = 1
)
JOIN (
    SELECT ticker, price_date AS prediction_date, adjusted_close AS x,
           lead(adjusted_close) OVER history AS y, lead(price_date) OVER history AS outcome_date
    FROM ({STORED_PRICES}) WINDOW history AS (PARTITION BY ticker ORDER BY price_date)
) USING (ticker, prediction_date)
WHERE x <> 0 AND y IS NOT NULL
"""

_DIRECTION_OUTCOMES = (
    f"SELECT * FROM ({OUTCOMES}) WHERE predicted_direction IS NOT NULL"
)

_CLASS_SCORES = f"""
SELECT *, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score
FROM (
    SELECT model_name, label, count(*) AS scored_rows, avg(is_right) AS accuracy,
           coalesce(avg(is_right) FILTER (predicted_direction = label), 0) AS "precision",
           coalesce(avg(is_right) FILTER (actual_direction = label), 0) AS recall,
           count(*) FILTER (actual_direction = label) AS support
    FROM (
        SELECT *, unnest(['DOWN', 'UP']) AS label,
               (predicted_direction = actual_direction)::INT AS is_right
        FROM ({_DIRECTION_OUTCOMES})
    )
    GROUP BY ALL
)"""

DIRECTION_SCORES = f"""
SELECT model_name, scored_rows, accuracy, "precision", recall, f1_score
FROM ({_CLASS_SCORES}) WHERE label = 'UP'
"""

CLASS_REPORT = f"""
WITH classes AS ({_CLASS_SCORES})
SELECT model_name, label, "precision", recall, f1_score, support FROM classes
UNION ALL
SELECT model_name, 'macro_avg', avg("precision"), avg(recall), avg(f1_score), max(scored_rows)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', weighted_avg("precision", support),
       weighted_avg(recall, support), weighted_avg(f1_score, support), max(scored_rows)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, accuracy, scored_rows FROM classes WHERE label = 'UP'
"""

CONFUSION_MATRIX = f"""
SELECT model_name, actual AS actual_direction, predicted AS predicted_direction,
       count(*) FILTER (d.actual_direction = actual AND d.predicted_direction = predicted)
       AS row_count
FROM (
    SELECT *, unnest(['DOWN', 'DOWN', 'UP', 'UP']) AS actual,
           unnest(['DOWN', 'UP', 'DOWN', 'UP']) AS predicted
    FROM ({_DIRECTION_OUTCOMES})
) d
GROUP BY model_name, actual, predicted
"""

ACCURACY_BY_CONFIDENCE = f"""
SELECT model_name, least(floor(confidence * 20), 19) / 20 AS confidence_from,
       count(*) AS scored_rows, avg(confidence) AS mean_confidence,
       count(*) FILTER (predicted_direction = actual_direction) / count(*) AS accuracy
FROM ({_DIRECTION_OUTCOMES}) WHERE confidence BETWEEN 0 AND 1 GROUP BY 1, 2
"""

RETURN_SCORES = f"""
SELECT model_name, count(*) AS scored_rows, avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
       sqrt(mse) AS rmse,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN min(actual_return) = max(actual_return) THEN if(mse = 0, 1, 0)
            ELSE 1 - mse / var_pop(actual_return) END AS r2_score,
       avg(((actual_return > 0) = (predicted_return > 0))::INT) AS directional_accuracy
FROM (SELECT *, predicted_return - actual_return AS miss FROM ({OUTCOMES}))
WHERE predicted_return IS NOT NULL GROUP BY model_name
"""

_SCORED_RUNS = f"""
SELECT * REPLACE ({nullify_non_finite(*_METRICS)}) FROM (SELECT *, {_LATEST_METRIC_COLUMNS} FROM model_runs)
"""

CANDIDATE_RUNS = f"""
SELECT *, CASE task WHEN 'next_day_direction' THEN -f1_score
                    WHEN 'next_day_return' THEN rmse END AS loss
FROM ({_SCORED_RUNS}) WHERE loss IS NOT NULL
"""

BEST_RUNS = f"""
SELECT experiment, task, run_id, model_name, model_path,
       if(task = 'next_day_return', 'rmse', 'f1_score') AS metric_name,
       if(task = 'next_day_return', rmse, f1_score) AS metric_value,
       count(*) OVER field AS candidates
FROM ({CANDIDATE_RUNS}) WINDOW field AS (PARTITION BY experiment, task)
QUALIFY row_number() OVER (field ORDER BY loss, model_name NULLS LAST, run_id) = 1
"""

LEADERBOARD = f"""
SELECT experiment,
       row_number() OVER (field ORDER BY f1_score DESC NULLS LAST, model_name NULLS LAST, run_id)
       AS row_no,
       run_id, model_name, accuracy, "precision", recall, f1_score,
       count(*) OVER field AS total_runs
FROM ({_SCORED_RUNS}) WHERE task = 'next_day_direction'
WINDOW field AS (PARTITION BY experiment)
"""

TASK_STATUS = f"""
SELECT task, model_name, count(model_path) OVER (PARTITION BY task) > 0 AS model_saved,
       run_id, {", ".join(_METRICS)}
FROM (VALUES ('next_day_direction'), ('next_day_return')) tasks (task)
LEFT JOIN (SELECT * FROM ({_SCORED_RUNS}) WHERE model_name IS NOT NULL) USING (task)
QUALIFY row_number() OVER (PARTITION BY task, model_name ORDER BY created_at DESC, run_id DESC) = 1
"""
