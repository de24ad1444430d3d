"""DuckDB reference SQL for the ``runs`` queries."""


def _pivot_sql(keys: str) -> str:
    return ", ".join(
        f"max(value) FILTER (key = '{key}') AS {key}" for key in keys.split()
    )


# Detect NaN by casting to a string, because DuckDB optimizes away an isnan filter based on Parquet statistics.
_SCORED_RUNS_CTE = f"""
last_values AS (
    FROM run_metrics WHERE value::VARCHAR NOT LIKE '%nan'
    QUALIFY row_number() OVER (PARTITION BY run_uuid, key ORDER BY logged_at DESC, value DESC) = 1),
metrics AS (
    SELECT run_uuid, {_pivot_sql("train_accuracy test_accuracy test_precision test_recall test_f1")}
    FROM last_values GROUP BY run_uuid),
scored AS (
    SELECT *, status = 'FINISHED' AND test_f1 NOTNULL AS ranked
    FROM training_runs LEFT JOIN metrics USING (run_uuid))"""

RECENT_RUNS = """
SELECT (row_number() OVER (ORDER BY start_time DESC, run_uuid))::INT AS position,
    run_uuid, start_time, end_time, status
FROM training_runs QUALIFY position <= 5"""

RECENT_METRICS = """
SELECT (row_number() OVER (ORDER BY start_time DESC, run_uuid, key, logged_at DESC, value DESC))::INT
    AS position, run_uuid, key, value
FROM training_runs JOIN run_metrics USING (run_uuid) QUALIFY position <= 20"""

RECENT_PARAMETERS = """
SELECT (row_number() OVER (ORDER BY start_time DESC, run_uuid, key))::INT AS position, run_uuid, key, value
FROM training_runs JOIN run_params USING (run_uuid) QUALIFY position <= 20"""

EXPERIMENT_SUMMARY = """
SELECT experiment_id, name, lifecycle_stage, count(run_uuid) AS runs,
    (SELECT count(*) FROM training_runs) AS total_runs
FROM experiments LEFT JOIN training_runs USING (experiment_id) GROUP BY experiment_id, name, lifecycle_stage"""

RUN_COMPARISON = f"""
WITH {_SCORED_RUNS_CTE},
settings AS (SELECT run_uuid, {_pivot_sql("model_type n_estimators max_depth")} FROM run_params GROUP BY run_uuid)
SELECT run_uuid, experiment_id, name AS experiment_name, status, model_type, n_estimators, max_depth,
    train_accuracy, test_accuracy, test_precision, test_recall, test_f1,
    if(ranked, rank() OVER (PARTITION BY experiment_id, ranked ORDER BY test_f1 DESC), NULL) AS f1_rank
FROM scored LEFT JOIN experiments USING (experiment_id) LEFT JOIN settings USING (run_uuid)"""

DAILY_TREND = f"""
WITH {_SCORED_RUNS_CTE}
SELECT experiment_id, make_timestamp(epoch_us(start_time))::DATE AS run_date, count(*) AS runs,
    count(*) FILTER (status = 'FINISHED') AS finished, count(*) FILTER (status = 'FAILED') AS failed,
    avg(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS avg_duration_seconds,
    avg(test_accuracy) FILTER (status = 'FINISHED') AS avg_test_accuracy,
    avg(test_f1) FILTER (ranked) AS avg_test_f1
FROM scored GROUP BY ALL"""

PROMOTIONS = f"""
WITH RECURSIVE {_SCORED_RUNS_CTE},
queue AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time, run_uuid) AS turn
    FROM scored WHERE ranked),
promoted AS (
    SELECT experiment_id, 1 AS version, run_uuid, start_time, test_f1, NULL::VARCHAR AS replaced_run, turn
    FROM queue WHERE turn = 1
    UNION ALL
    SELECT later.experiment_id, version + 1, later.run_uuid, later.start_time, later.test_f1, serving.run_uuid,
        later.turn
    FROM promoted serving JOIN queue later ON later.experiment_id = serving.experiment_id
        AND later.turn > serving.turn AND later.test_f1 > serving.test_f1 + 0.02::DOUBLE
    QUALIFY later.turn = min(later.turn) OVER (PARTITION BY later.experiment_id))
SELECT * EXCLUDE (turn) FROM promoted"""
