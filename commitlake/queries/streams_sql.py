"""DuckDB batch SQL that exactly reproduces the results of the ``streams`` queries."""

from commitlake.queries.shared_sql import (
    AUTHOR_AGGREGATES,
    CLEANED_CTE,
    LOG_HEADER_PATTERN,
    LOG_ENTRIES_CTE,
    STAGED_CTE,
    strip_sql,
)

LOG_STORE = f"WITH {LOG_ENTRIES_CTE} SELECT * FROM entries"

ERRORS = f"""
WITH {LOG_ENTRIES_CTE}
SELECT entry_id, ts, container_name, message FROM entries WHERE level ILIKE 'error'
UNION
SELECT entry_id, ts, container_name, regexp_replace(message, {LOG_HEADER_PATTERN}, '')
FROM entries WHERE level ISNULL AND regexp_extract(message, {LOG_HEADER_PATTERN}, 1) = 'ERROR'"""

ERROR_RATES = f"""
WITH {LOG_ENTRIES_CTE}
SELECT container_name, to_timestamp(floor(epoch_us(ts) / 300e6) * 300) AS window_start, count(*) AS entries,
    count(*) FILTER (if(level ISNULL, contains(message, 'ERROR'), level ILIKE 'error')) AS errors,
    errors / count(*) AS error_rate
FROM entries GROUP BY container_name, window_start"""

ROUTED_COMMITS = f"""
WITH {CLEANED_CTE}
SELECT record_id,
    if(length({strip_sql("commit_sha")}) = 40 AND author_date NOTNULL AND committer_date NOTNULL
        AND '' NOT IN (author_name, author_email, committer_name, committer_email, commit_message)
        AND comment_count >= 0, 'commits', 'quarantine') AS destination,
    commit_sha, author_name, author_email, author_date, committer_name, committer_email, committer_date,
    commit_message, comment_count, source_repository, num_parents
FROM cleaned"""

DAILY_ACTIVITY = f"""
WITH {STAGED_CTE}
SELECT source_repository, commit_date, count(*) AS commits, count(*) FILTER (num_parents > 1) AS actual_merges,
    count(*) FILTER (is_merge_commit) AS keyword_merges, sum(comment_count)::BIGINT AS comments
FROM staged GROUP BY ALL"""

AUTHOR_METRICS = f"""
WITH {STAGED_CTE} SELECT author_email, {AUTHOR_AGGREGATES} FROM staged WHERE author_email NOTNULL GROUP BY ALL"""
