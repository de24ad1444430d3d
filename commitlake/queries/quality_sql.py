"""DuckDB reference SQL for the exact (non-approximate) ``quality`` queries."""

from commitlake.queries.shared_sql import (
    IS_INVALID_EMAIL,
    IS_INVALID_SHA,
    CLEANED_CTE,
    AS_OF_TIMESTAMP,
    STAGED_CTE,
    WHITE_SPACE,
    percent_sql,
    strip_sql,
)

_CRITICAL_COLUMNS = """
    commit_sha author_name author_email author_date committer_name committer_email committer_date commit_message"""

_NULL_COUNTS_CTE = "null_counts(column_name, null_count, total_rows) AS ({})".format(
    "\nUNION ALL ".join(
        f"SELECT '{column}', count(*) - count({column}), count(*) FROM commit_rows"
        for column in _CRITICAL_COLUMNS.split()
    )
)
_DUPLICATE_COUNT_SQL = "count(*) - count(DISTINCT [commit_sha])"


def _not_blank_check_sql(column: str) -> str:
    return f"if({strip_sql(column, WHITE_SPACE)} != '', NULL, '{column}')"


GATE_CHECKS = f"""
WITH {_NULL_COUNTS_CTE},
checks(check_name, status, observed) AS (
    SELECT 'schema_validation', if(count(*) > 0, 'FAILED', 'PASSED'), count(*) FROM commit_rows WHERE {IS_INVALID_SHA}
    UNION ALL
    SELECT 'null_validation', if(20 * max(null_count) > max(total_rows), 'FAILED', 'PASSED'), max(null_count)
    FROM null_counts
    UNION ALL SELECT 'duplicate_detection', if({_DUPLICATE_COUNT_SQL} > 0, 'WARNING', 'PASSED'), {_DUPLICATE_COUNT_SQL} FROM commit_rows
    UNION ALL SELECT 'row_count_validation', if(count(*) < 10, 'FAILED', 'PASSED'), count(*) FROM commit_rows)
SELECT *, (SELECT count(*) FROM commit_rows) AS total_rows,
    (count_if(status = 'PASSED') OVER ())::INT AS passed, (count_if(status = 'FAILED') OVER ())::INT AS failed,
    (count_if(status = 'WARNING') OVER ())::INT AS warnings, 100 * passed / 4 AS success_rate,
    failed = 0 AS gate_passed
FROM checks"""

NULL_RATES = f"""
WITH {_NULL_COUNTS_CTE}
SELECT *, {percent_sql("null_count", "total_rows", 2)} AS null_percentage,
    if(20 * null_count > total_rows, 'FAILED', 'PASSED') AS status
FROM null_counts"""

DUPLICATES = f"""
WITH repeated AS (SELECT commit_sha FROM commit_rows GROUP BY ALL HAVING count(commit_sha) > 1)
SELECT count(*) AS total_rows, {_DUPLICATE_COUNT_SQL} AS duplicate_count,
    {percent_sql("duplicate_count", "total_rows", 2)} AS duplicate_percentage,
    if(duplicate_count > 0, 'WARNING', 'PASSED') AS status,
    (SELECT ifnull(min(commit_sha, 5), []) FROM repeated) AS sample_duplicates
FROM commit_rows"""

GATE_REPORT = f"""
SELECT TIMESTAMPTZ '2025-07-01 00:00:00Z' AS checked_at, 'raw.commits' AS table_name, total_rows,
    max(observed) FILTER (check_name = 'schema_validation') AS invalid_shas,
    max(observed) FILTER (check_name = 'null_validation') AS worst_null_count,
    duplicate_count, sample_duplicates, passed, failed, warnings, success_rate, gate_passed
FROM ({GATE_CHECKS}) JOIN ({DUPLICATES}) USING (total_rows) GROUP BY ALL"""

MALFORMED_SHAS = f"""
SELECT source_repository,
    CASE WHEN commit_sha ISNULL THEN 'missing' WHEN {strip_sql("commit_sha")} != commit_sha THEN 'padded'
        WHEN regexp_full_match(commit_sha, '[[:xdigit:]]{{40}}') THEN 'upper_case'
        WHEN length(commit_sha) = 40 THEN 'not_hex' ELSE 'wrong_length' END AS defect,
    count(*) AS commits, min(commit_sha) AS example
FROM commit_rows WHERE {IS_INVALID_SHA} GROUP BY ALL"""

NEGATIVE_SCORES = f"""
WITH {STAGED_CTE}
SELECT commit_sha, author_email, loaded_at, comment_count, engagement_score FROM staged
WHERE engagement_score < 0"""

REPEATED_SHAS = """
SELECT commit_sha, count(*) AS occurrences, count(DISTINCT source_repository) AS repositories,
    count(DISTINCT loaded_at) AS loads
FROM commit_rows GROUP BY ALL HAVING occurrences > 1"""

RULE_VIOLATIONS = f"""
SELECT commit_sha, source_repository, loaded_at, [name FOR name IN [
    if(length({strip_sql("commit_sha", WHITE_SPACE)}) = 40, NULL, 'commit_sha'),
    {_not_blank_check_sql("author_name")}, {_not_blank_check_sql("author_email")}, if(author_date ISNULL, 'author_date', NULL),
    {_not_blank_check_sql("committer_name")}, {_not_blank_check_sql("committer_email")}, if(committer_date ISNULL, 'committer_date', NULL),
    {_not_blank_check_sql("commit_message")}, if(comment_count >= 0, NULL, 'comment_count')] IF name NOTNULL] AS violations
FROM commit_rows WHERE len(violations) > 0"""

INVALID_EMAILS = f"""
SELECT author_email, count(*) AS commits, (sum(count(*)) OVER ())::BIGINT AS invalid_total,
    invalid_total < 10 AS check_passed
FROM commit_rows WHERE {IS_INVALID_EMAIL} GROUP BY author_email"""

REPOSITORY_FRESHNESS = f"""
SELECT source_repository, max(loaded_at) AS last_loaded_at,
    floor((epoch_us({AS_OF_TIMESTAMP}) - epoch_us(last_loaded_at)) / 86400e6)::BIGINT AS age_days,
    age_days <= 1 AS is_fresh
FROM commit_rows GROUP BY source_repository"""

SNAPSHOT_REPORTS = f"""
WITH {CLEANED_CTE}
SELECT object_name, count(record_id) AS total_rows, count(record_id) FILTER ({IS_INVALID_SHA}) AS invalid_shas,
    total_rows - least(count(commit_sha), count(author_date), count(committer_date)) AS worst_null_count,
    total_rows - count(DISTINCT [commit_sha]) FILTER (record_id NOTNULL) AS duplicate_count,
    (invalid_shas = 0)::INT + (20 * worst_null_count <= total_rows)::INT + (duplicate_count = 0)::INT
        + (total_rows >= 10)::INT AS passed,
    4 - passed - (duplicate_count > 0)::INT AS failed, (duplicate_count > 0)::INT AS warnings,
    100 * passed / 4 AS success_rate, failed = 0 AS gate_passed
FROM snapshot_objects LEFT JOIN cleaned USING (object_name) GROUP BY object_name"""
