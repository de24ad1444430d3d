"""DuckDB reference SQL for the exact (non-approximate) queries in ``activity``."""

from commitlake.queries.shared_sql import AUTHOR_AGGREGATES, STAGED_CTE, percent_sql

MERGE_DISTRIBUTION = f"""
SELECT count(*) AS total_commits, count(*) FILTER (num_parents > 1) AS merge_commits,
    total_commits - merge_commits AS regular_commits,
    {percent_sql("merge_commits", "total_commits", 1)} AS merge_pct,
    {percent_sql("regular_commits", "total_commits", 1)} AS regular_pct
FROM commit_rows"""

MERGE_RATES = f"""
SELECT source_repository, count(*) AS commits, count(*) FILTER (num_parents > 1) AS merges,
    {percent_sql("merges", "commits", 1)} AS merge_pct
FROM commit_rows GROUP BY source_repository"""

AUTHOR_METRICS = f"WITH {STAGED_CTE} SELECT author_email, author_name, {AUTHOR_AGGREGATES} FROM staged GROUP BY ALL"

HOURLY_ACTIVITY = f"""
WITH {STAGED_CTE}
SELECT commit_date, commit_hour, day_of_week, count(*) AS commits_count,
    count(*) FILTER (is_merge_commit) AS merge_commits_count, avg(message_length) AS avg_message_length,
    avg(comment_count) AS avg_comments
FROM staged GROUP BY ALL"""

ENGAGEMENT_BY_CATEGORY = f"""
WITH {STAGED_CTE}
SELECT time_category, day_category, message_category, count(*) AS commits,
    count(*) FILTER (is_merge_commit) AS merge_commits, count(DISTINCT author_email) AS authors,
    avg(engagement_score) AS avg_engagement
FROM staged GROUP BY ALL"""

MOST_ENGAGED = f"""
WITH {STAGED_CTE},
best AS (
    SELECT source_repository, commit_sha, max(engagement_score) AS engagement_score
    FROM staged WHERE commit_message NOTNULL GROUP BY ALL)
SELECT source_repository,
    (row_number() OVER (PARTITION BY source_repository ORDER BY engagement_score DESC, commit_sha))::INT
        AS position,
    commit_sha, engagement_score
FROM best QUALIFY position <= 10"""

MULTIPLIED_EMAILS = f"""
WITH {STAGED_CTE}
SELECT author_email, count(DISTINCT [author_name]) AS names, count(*) AS staged_rows,
    names * staged_rows AS mart_rows, mart_rows - staged_rows AS surplus_rows
FROM staged WHERE author_email NOTNULL GROUP BY author_email HAVING names > 1"""
