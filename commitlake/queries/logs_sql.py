"""DuckDB reference SQL for the exact (non-approximate) ``logs`` queries."""

from commitlake.queries.shared_sql import (
    LOG_HEADER_PATTERN,
    LOG_ENTRIES_CTE,
    parse_timestamp_sql,
    to_utc_sql,
)

_LAST_HOUR_FILTER = "ts >= TIMESTAMPTZ '2025-06-30 23:00:00Z' AND ts < TIMESTAMPTZ '2025-07-01 00:00:00Z'"

_TEXT_LINES_CTE = f"""
text_lines AS (
    SELECT *, regexp_matches(line, {LOG_HEADER_PATTERN}) AS parsed, nullif(regexp_extract(line, {LOG_HEADER_PATTERN}, 1), '') AS level,
        regexp_replace(line, {LOG_HEADER_PATTERN}, '') AS message
    FROM container_logs)"""

PARSED_TEXT = f"""
WITH {_TEXT_LINES_CTE}
SELECT entry_id, parsed,
    ifnull(if(parsed, {parse_timestamp_sql("replace(line[:19], ' ', 'T') || 'Z'")}, NULL), arrived_at) AS ts, level, message
FROM text_lines"""

DROP_REPORT = f"""
WITH {LOG_ENTRIES_CTE}
SELECT container_name, count(*) AS received, count(*) FILTER (NOT ours) AS foreign_lines,
    count(*) FILTER (ours AND NOT in_time) AS too_old, count(*) FILTER (ours AND in_time) AS stored
FROM received GROUP BY ALL"""

MULTILINE_RECORDS = f"""
WITH {_TEXT_LINES_CTE},
numbered AS (
    SELECT *, count_if(parsed) OVER (PARTITION BY container_id ORDER BY arrived_at, entry_id) AS record
    FROM (SELECT DISTINCT * FROM text_lines))
SELECT max(entry_id) FILTER (parsed) AS entry_id, container_id, min(arrived_at) AS arrived_at,
    max(level) AS level, count(*) AS line_count,
    string_agg(message, chr(10) ORDER BY numbered.arrived_at, numbered.entry_id) AS record_text
FROM numbered WHERE record > 0 GROUP BY container_id, record"""

STAGE_RUNS = f"""
WITH {_TEXT_LINES_CTE},
numbered AS (
    SELECT *, starts_with(message, 'Starting ') AS is_start,
        count_if(is_start) OVER (PARTITION BY container_id ORDER BY arrived_at, entry_id) AS run
    FROM (SELECT DISTINCT * FROM text_lines WHERE parsed)),
endings AS (
    SELECT container_id, run, arrived_at AS ended_at, if(level = 'ERROR', 'failed', 'succeeded') AS outcome
    FROM numbered WHERE NOT is_start AND (level = 'ERROR' OR contains(message, 'Completed Successfully'))
    QUALIFY row_number() OVER (PARTITION BY container_id, run ORDER BY arrived_at, entry_id) = 1)
SELECT entry_id, container_id, message[10:] AS stage, arrived_at AS started_at, ended_at,
    ifnull(outcome, 'unfinished') AS outcome,
    (epoch_us(ended_at) - epoch_us(arrived_at)) / 1e6 AS duration_seconds
FROM numbered LEFT JOIN endings USING (container_id, run) WHERE is_start"""

STAGE_DURATIONS = f"""
SELECT stage, {to_utc_sql("started_at")}::DATE AS run_date, count(*) AS runs,
    count(*) FILTER (outcome = 'succeeded') AS succeeded, count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (ended_at ISNULL) AS unfinished,
    avg(duration_seconds) FILTER (outcome = 'succeeded') AS avg_seconds,
    max(duration_seconds) FILTER (outcome = 'succeeded') AS max_seconds
FROM ({STAGE_RUNS}) GROUP BY ALL"""

DASHBOARD_PANELS = f"""
WITH {LOG_ENTRIES_CTE}
SELECT container_name,
    (row_number() OVER (PARTITION BY container_name ORDER BY ts DESC, entry_id DESC))::INT AS position,
    entry_id, ts, level, message
FROM entries
WHERE {_LAST_HOUR_FILTER} AND regexp_full_match(container_name, 'analytics-(postgres|minio|mlflow|pipeline|dbt|loki)')
QUALIFY position <= 1000"""

RANGE_TAIL = f"""
WITH {LOG_ENTRIES_CTE}
SELECT (row_number() OVER (ORDER BY ts DESC, entry_id DESC))::INT AS position,
    entry_id, ts, container_name, message
FROM entries WHERE {_LAST_HOUR_FILTER} AND contains(container_name, 'pipeline') QUALIFY position <= 1000"""

SAVED_SEARCHES = f"""
WITH {LOG_ENTRIES_CTE},
searches(search_name, container, wanted) AS (VALUES
    ('errors', 'pipeline', 'ERROR'), ('completions', 'pipeline', 'Completed Successfully'),
    ('validation', 'pipeline', 'Data Quality Validation'), ('training', 'pipeline', 'Model Training Results'),
    ('model_builds', 'dbt', 'Completed successfully'))
SELECT search_name, entry_id, ts, container_name, message
FROM entries JOIN searches ON contains(container_name, container) AND contains(message, wanted)"""
