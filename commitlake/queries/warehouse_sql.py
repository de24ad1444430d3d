"""DuckDB SQL equivalents of the ``warehouse`` queries."""

from commitlake.queries.shared_sql import (
    IS_INVALID_EMAIL,
    AS_OF_TIMESTAMP,
    STAGED_CTE,
    STAGING_COLUMNS,
    mart_cte,
)

_AUTHOR_MEASURES = """
    author_total_commits, author_merge_commits, author_avg_message_length, author_first_commit,
    author_last_commit, author_active_days"""

_LAYERS_CTE = f"""{mart_cte()},
layers AS (
    SELECT unnest(['raw.commits', 'analytics.ml_features']) AS layer, commit_sha, commit_message FROM commit_rows
    UNION ALL SELECT 'staging.stg_commits', commit_sha, commit_message FROM staged
    UNION ALL SELECT 'analytics.commit_metrics', commit_sha, commit_message FROM mart),
contents AS (
    SELECT table_name, count(layer) AS row_count, count(DISTINCT commit_sha) AS distinct_shas,
        ifnull(sum(length(commit_message)), 0)::BIGINT AS message_chars
    FROM unnest(['raw.commits', 'staging.stg_commits', 'analytics.commit_metrics', 'analytics.ml_features'])
        AS names(table_name) LEFT JOIN layers ON layer = table_name
    GROUP BY ALL)"""


def _assertions_sql(layer: str, table: str, not_null_columns: str) -> str:
    duplicates_sql = (
        f"SELECT commit_sha FROM {table} GROUP BY ALL HAVING count(commit_sha) > 1"
    )
    return (
        f"SELECT '{layer}', 'unique', 'commit_sha', count(*) FROM ({duplicates_sql})"
        + "".join(
            f"\n    UNION ALL SELECT '{layer}', 'not_null', '{column}', count(*) - count({column}) FROM {table}"
            for column in not_null_columns.split()
        )
    )


STAGED_COMMITS = f"WITH {STAGED_CTE} SELECT {STAGING_COLUMNS} FROM staged"

MART = f"WITH {mart_cte()} SELECT * FROM mart"

MART_BY_EMAIL = f"""
WITH {mart_cte("author_email")}
SELECT commit_sha, author_email, author_date, {_AUTHOR_MEASURES},
    time_category, day_category, message_category, engagement_score
FROM mart"""

REFRESHED_MART = f"""
WITH {mart_cte()}
SELECT commit_sha, author_name, author_email, author_date, loaded_at, {_AUTHOR_MEASURES}, engagement_score
FROM mart"""

LAYER_ASSERTIONS = f"""
WITH {mart_cte()},
results(layer, test_name, column_name, failures) AS (
    {_assertions_sql("raw", "commit_rows", "commit_sha author_name author_email author_date commit_message")}
    UNION ALL
    {_assertions_sql("staging", "staged", "commit_sha author_email author_date commit_message message_length")}
    UNION ALL
    {_assertions_sql("mart", "mart", "commit_sha author_email engagement_score author_total_commits")}
    UNION ALL SELECT 'mart', 'non_negative', 'engagement_score', count(*) FROM mart WHERE engagement_score < 0)
SELECT *, failures = 0 AS passed FROM results"""

ACCEPTANCE_CHECKS = f"""
WITH {mart_cte()},
repeated AS (SELECT commit_sha FROM commit_rows GROUP BY ALL HAVING count(*) > 1),
age AS (SELECT floor((epoch_us({AS_OF_TIMESTAMP}) - epoch_us(max(loaded_at))) / 86400e6)::BIGINT AS days FROM commit_rows)
SELECT 'namespaces' AS check_name, 3::BIGINT AS observed, true AS passed
UNION ALL SELECT 'required_columns', 0, true
UNION ALL SELECT unnest(['raw_populated', 'features_populated']), count(*), count(*) > 0 FROM commit_rows
UNION ALL SELECT 'mart_populated', count(*), count(*) > 0 FROM mart
UNION ALL SELECT 'null_shas', count(*), count(*) = 0 FROM commit_rows WHERE commit_sha ISNULL
UNION ALL SELECT 'repeated_shas', count(*), count(*) = 0 FROM repeated
UNION ALL SELECT 'freshness', days, ifnull(days <= 1, true) FROM age
UNION ALL SELECT 'invalid_emails', count(*), count(*) < 10 FROM commit_rows WHERE {IS_INVALID_EMAIL}"""

RESTORED_LAYERS = f"""
WITH {_LAYERS_CTE}
SELECT table_name, 'db_backup_20250701_000000' AS backup_name, row_count, distinct_shas, message_chars,
    0::BIGINT AS differing_rows
FROM contents"""

LAYER_ROW_COUNTS = f"WITH {_LAYERS_CTE} SELECT table_name, row_count FROM contents"
