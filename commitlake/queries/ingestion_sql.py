"""DuckDB reference SQL for the ``ingestion`` queries."""

from commitlake.queries.shared_sql import (
    CLEANED_CTE,
    AS_OF_TIMESTAMP,
    percent_sql,
    to_utc_sql,
)

_REQUESTS_CTE = """
requests AS (
    SELECT *, CASE WHEN status_code ISNULL THEN 'no_answer' WHEN status_code >= 400 THEN 'http_error'
        WHEN body ISNULL OR NOT json_valid(body) THEN 'bad_body'
        WHEN json_type(body) != 'ARRAY' THEN 'bad_body' END AS reason
    FROM commit_pages)"""

_LOADABLE_CTE = "loadable AS (FROM snapshot_objects WHERE regexp_matches(object_name, '^github-commits(-multi)?/'))"

LANDED_COMMITS = f"""
WITH {_REQUESTS_CTE},
documents AS (SELECT *, unnest(json_extract(if(reason ISNULL, body, '[]'), '$[*]')) AS doc FROM requests)
SELECT doc ->> '$.sha' AS sha,
    doc ->> '$.commit.author.name' AS author_name, doc ->> '$.commit.author.email' AS author_email,
    doc ->> '$.commit.author.date' AS author_date, doc ->> '$.commit.committer.name' AS committer_name,
    doc ->> '$.commit.committer.email' AS committer_email, doc ->> '$.commit.committer.date' AS committer_date,
    doc ->> '$.commit.message' AS message, (doc ->> '$.commit.comment_count')::BIGINT AS comment_count,
    CASE WHEN json_type(doc, '$.parents') = 'ARRAY'
        THEN [parent ->> '$.sha' FOR parent IN json_extract(doc, '$.parents[*]')] END AS parent_shas,
    repository AS source_repository,
    strftime({to_utc_sql("fetched_at")}, '%Y-%m-%dT%H:%M:%S.%f') AS ingestion_timestamp
FROM documents"""

FAILED_REQUESTS = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, repository, status_code, reason,
    repository IN (SELECT repository FROM requests WHERE reason ISNULL) AS recovered
FROM requests WHERE reason NOTNULL"""

SNAPSHOT_STATISTICS = f"""
WITH counts AS (
    SELECT object_name, ifnull(source_repository, 'unknown') AS repository, count(*) AS commits,
        count(*) FILTER (len(parents) > 1) AS merges
    FROM commit_docs GROUP BY ALL)
SELECT object_name, repository, commits, (sum(commits) OVER snapshot)::BIGINT AS total_commits,
    (sum(merges) OVER snapshot)::BIGINT AS merge_commits, total_commits - merge_commits AS regular_commits,
    {percent_sql("merge_commits", "total_commits", 1)} AS merge_pct,
    {percent_sql("regular_commits", "total_commits", 1)} AS regular_pct, count(*) OVER snapshot AS repositories
FROM counts WINDOW snapshot AS (PARTITION BY object_name)"""

LATEST_SNAPSHOT = f"""
WITH {CLEANED_CTE}, {_LOADABLE_CTE}
SELECT * EXCLUDE (record_id, object_name), {AS_OF_TIMESTAMP} AS loaded_at, 'github_api' AS source
FROM cleaned WHERE object_name = (
    SELECT object_name FROM loadable
    ORDER BY object_name LIKE 'github-commits/%', last_modified DESC, object_name DESC LIMIT 1)"""

ARCHIVE = f"WITH {CLEANED_CTE}, {_LOADABLE_CTE} SELECT * FROM cleaned SEMI JOIN loadable USING (object_name)"

COMMIT_HISTORY = f"""
WITH {CLEANED_CTE}, {_LOADABLE_CTE}
SELECT commit_sha, record_id, source_repository, author_name, author_email, author_date, commit_message,
    comment_count, num_parents, last(object_name) OVER newest_first AS first_snapshot,
    object_name AS last_snapshot, count(DISTINCT object_name) OVER newest_first AS snapshots
FROM cleaned SEMI JOIN loadable USING (object_name) WHERE commit_sha NOTNULL
WINDOW newest_first AS (
    PARTITION BY commit_sha
    ORDER BY regexp_replace(object_name, '^[^/]*/', '') DESC, object_name DESC, record_id DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER newest_first = 1"""

SNAPSHOT_CHANGES = """
WITH pairs AS (
    SELECT object_name, lag(object_name) OVER (ORDER BY object_name) AS previous_object
    FROM snapshot_objects WHERE starts_with(object_name, 'github-commits-multi/')),
commits AS (
    SELECT object_name AS snapshot, sha, max(ifnull(commit.comment_count, 0)) AS comments
    FROM commit_docs WHERE sha NOTNULL GROUP BY ALL),
shared AS (
    SELECT object_name, previous_object, count(newer.sha) AS size, count(older.sha) AS kept,
        count(*) FILTER (newer.comments != older.comments) AS comments_changed
    FROM pairs LEFT JOIN commits newer ON newer.snapshot = object_name
        LEFT JOIN commits older ON older.snapshot = previous_object AND older.sha = newer.sha
    GROUP BY ALL)
SELECT object_name, previous_object, size - kept AS added,
    (SELECT count(*) FROM commits WHERE snapshot = previous_object) - kept AS dropped, kept, comments_changed
FROM shared"""
