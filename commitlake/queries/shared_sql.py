"""DuckDB common table expressions and SQL fragments shared by the ``*_sql`` modules."""

# Regex character class contents for Unicode whitespace. STRIP_CHARS adds the four information separators.
WHITE_SPACE = r"\t-\r\x{85}\pZ"
STRIP_CHARS = WHITE_SPACE + r"\x1c-\x1f"

AS_OF_TIMESTAMP = "TIMESTAMP '2025-07-01 00:00:00'"
HAS_MERGE_KEYWORD = "coalesce(commit_message ILIKE '%merge%', false)"
IS_INVALID_SHA = (
    r"NOT coalesce(regexp_full_match(commit_sha, '[0-9a-f]{40}\n?'), false)"
)
IS_INVALID_EMAIL = "NOT regexp_full_match(author_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Z|a-z]{2,}')"


def strip_sql(expr: str, chars: str = STRIP_CHARS) -> str:
    """Return SQL that strips leading and trailing ``chars`` from ``expr``."""
    return f"regexp_replace({expr}, '^[{chars}]+|[{chars}]+$', '', 'g')"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an RFC 3339 string as a timestamp, or yields null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"
    truncated = rf"regexp_replace({expr}, '(\.\d{{6}})\d+', '\1')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({truncated} AS TIMESTAMPTZ) END"


def to_utc_sql(timestamp: str) -> str:
    """Return SQL that converts ``timestamp`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def percent_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL for the ratio of two counts as a percentage, rounded half up."""
    return f"floor({100 * 10**decimals} * ({numerator}) / nullif({denominator}, 0) + 0.5) / {10**decimals}"


def _person_columns_sql(role: str) -> str:
    return f"""
        {strip_sql(f"coalesce(commit.{role}.name, '')")} AS {role}_name,
        {strip_sql(f"coalesce(commit.{role}.email, '')")} AS {role}_email,
        {parse_timestamp_sql(f"commit.{role}.date")} AS {role}_date"""


CLEANED_CTE = f"""
flat AS (
    SELECT record_id, object_name, sha AS commit_sha, {_person_columns_sql("author")}, {_person_columns_sql("committer")},
        {strip_sql("coalesce(commit.message, '')")} AS commit_message,
        coalesce(commit.comment_count, 0) AS comment_count, source_repository, ingestion_timestamp,
        coalesce(len(parents), 0) AS num_parents
    FROM commit_docs),
cleaned AS (
    SELECT *, num_parents > 1 AS is_actual_merge, length(commit_message) AS message_length,
        {HAS_MERGE_KEYWORD} AS is_merge_commit, {to_utc_sql("author_date")}::DATE AS commit_date,
        hour({to_utc_sql("author_date")})::INT AS commit_hour, (isodow({to_utc_sql("author_date")}) - 1)::INT AS day_of_week
    FROM flat)"""

STAGED_CTE = f"""
measured AS (
    SELECT *, {HAS_MERGE_KEYWORD} AS is_merge_commit, length(commit_message) AS message_length,
        {to_utc_sql("author_date")}::DATE AS commit_date, hour({to_utc_sql("author_date")})::INT AS commit_hour,
        dayofweek({to_utc_sql("author_date")})::INT AS day_of_week
    FROM commit_rows WHERE commit_sha NOTNULL AND author_date NOTNULL),
staged AS (
    SELECT * REPLACE (
            trim(author_name, ' ') AS author_name, lower(trim(author_email, ' ')) AS author_email,
            trim(committer_name, ' ') AS committer_name, lower(trim(committer_email, ' ')) AS committer_email,
            trim(commit_message, ' ') AS commit_message, ifnull(comment_count, 0) AS comment_count),
        if(commit_hour < 9, 'night_early_morning', if(commit_hour < 18, 'business_hours', 'evening'))
            AS time_category,
        if(isodow(commit_date) > 5, 'weekend', 'weekday') AS day_category,
        if(message_length < 50, 'short', if(message_length < 200, 'medium', 'long')) AS message_category,
        (200 * ifnull(comment_count, 0) + 100 * is_merge_commit::INT + message_length) / 100
            AS engagement_score
    FROM measured)"""

STAGING_COLUMNS = """
    commit_sha, author_name, author_email, author_date, committer_name, committer_email, committer_date,
    commit_message, comment_count, is_merge_commit, message_length, commit_date, commit_hour, day_of_week,
    loaded_at, source"""

AUTHOR_AGGREGATES = """
    count(*) AS total_commits, count(*) FILTER (is_merge_commit) AS merge_commits,
    avg(message_length) AS avg_message_length, avg(comment_count) AS avg_comments,
    min(author_date) AS first_commit_date, max(author_date) AS last_commit_date,
    count(DISTINCT commit_date) AS active_days"""


def mart_cte(grain: str = "author_email, author_name") -> str:
    """Return the staging CTEs and the ``mart`` CTE, with author measures aggregated at ``grain``."""
    return f"""{STAGED_CTE},
authors AS (
    SELECT author_email AS email, count(*) AS author_total_commits,
        count(*) FILTER (is_merge_commit) AS author_merge_commits,
        avg(message_length) AS author_avg_message_length, min(author_date) AS author_first_commit,
        max(author_date) AS author_last_commit, count(DISTINCT commit_date) AS author_active_days
    FROM staged GROUP BY {grain}),
mart AS (
    SELECT {STAGING_COLUMNS}, authors.* EXCLUDE (email),
        time_category, day_category, message_category, engagement_score
    FROM staged LEFT JOIN authors ON email = author_email)"""


def features(source: str = "commit_rows") -> str:
    """Return the ``features`` CTE, which adds the feature and label columns to ``source``."""
    return rf"""
features AS (
    SELECT *, length(commit_message) AS message_length,
        len(regexp_extract_all(commit_message, '[^{STRIP_CHARS}]+')) AS message_word_count,
        if(regexp_matches(commit_message, '#\p{{Nd}}'), 1, 0) AS has_issue_ref,
        if(commit_message ILIKE '%pr%' OR commit_message ILIKE '%pull request%', 1, 0) AS has_pr_ref,
        {HAS_MERGE_KEYWORD}::INT AS is_merge,
        hour({to_utc_sql("author_date")})::INT AS hour_of_day, (isodow({to_utc_sql("author_date")}) - 1)::INT AS day_of_week,
        if(day_of_week > 4, 1, 0) AS is_weekend, if(hour_of_day BETWEEN 9 AND 17, 1, 0) AS is_business_hours,
        nullif(array_to_string(string_split(author_email, '@')[2:], '@'), '') AS author_domain,
        if(author_domain LIKE '%python_org%' OR author_domain LIKE '%github_com%', 1, 0) AS is_company_email,
        if(comment_count > 0, 1, 0) AS has_comments,
        if(author_email ISNULL, NULL, count(commit_sha) OVER author) AS author_commit_count,
        if(author_email ISNULL, NULL, avg(comment_count) OVER author) AS author_avg_comments
    FROM {source} WINDOW author AS (PARTITION BY author_email))"""


def _json_string_field_sql(field: str) -> str:
    return f"CASE WHEN json_type(document, '$.{field}') = 'VARCHAR' THEN document ->> '$.{field}' END"


LOG_HEADER_PATTERN = r"'^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d \| ([A-Z]+) \| '"

LOG_ENTRIES_CTE = f"""
members AS (
    SELECT *, {_json_string_field_sql("level")} AS level, ifnull({_json_string_field_sql("message")}, line) AS message,
        {_json_string_field_sql("time")} AS written
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS document FROM container_logs)),
received AS (
    SELECT *, ifnull({parse_timestamp_sql("written")}, arrived_at) AS ts,
        ifnull(regexp_matches(container_name,
            'analytics|platform|pipeline|dbt|mlflow|postgres|minio|grafana|loki|promtail'), false) AS ours,
        epoch_us(ts) >= epoch_us(arrived_at) - 168 * 3600000000 AS in_time
    FROM members),
entries AS (
    SELECT entry_id, ts, arrived_at, regexp_replace(container_name, '^/', '') AS container_name, image,
        container_id, stream, 'docker' AS job, level, message
    FROM received WHERE ours AND in_time)"""
