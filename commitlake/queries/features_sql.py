"""DuckDB reference SQL for the queries in ``features``."""

from commitlake.queries.shared_sql import (
    HAS_MERGE_KEYWORD,
    features,
    mart_cte,
    percent_sql,
)

_INPUT_FEATURES = """
    message_length message_word_count has_issue_ref has_pr_ref hour_of_day day_of_week is_weekend
    is_business_hours is_company_email has_comments comment_count author_commit_count author_avg_comments
    """.split()

_FEATURE_VALUES_CTE = f"""{features()},
cells AS MATERIALIZED (
    SELECT id, loaded_at, is_merge, unnest({_INPUT_FEATURES}) AS feature,
        unnest([{", ".join(_INPUT_FEATURES)}]::DOUBLE[]) AS value
    FROM (SELECT row_number() OVER () AS id, * FROM features)),
filled AS (SELECT * REPLACE (ifnull(value, 0) AS value) FROM cells),
names AS (SELECT unnest({_INPUT_FEATURES}) AS feature)"""

FEATURE_TABLE = f"WITH {features()} SELECT * FROM features"

FEATURES_OF_MART = f"""
WITH {mart_cte()},
{features("(SELECT commit_sha, author_email, comment_count, commit_message, author_date FROM mart)")}
SELECT * EXCLUDE (commit_message, author_date) FROM features"""

FEATURE_MATRIX = f"""
WITH {features()}
SELECT commit_sha, {", ".join(f"ifnull({name}, 0)::DOUBLE AS {name}" for name in _INPUT_FEATURES)}, is_merge
FROM features"""

POINT_IN_TIME_FEATURES = f"""
WITH versions AS (
    SELECT author_email, loaded_at AS known_at, (sum(count(commit_sha)) OVER so_far)::BIGINT AS author_commit_count,
        sum(sum(comment_count)) OVER so_far / nullif(sum(count(comment_count)) OVER so_far, 0) AS author_avg_comments
    FROM commit_rows GROUP BY author_email, loaded_at
    WINDOW so_far AS (PARTITION BY author_email ORDER BY loaded_at))
SELECT commit_sha, commit_rows.author_email, loaded_at, ({HAS_MERGE_KEYWORD})::INT AS is_merge,
    known_at, author_commit_count, author_avg_comments
FROM commit_rows ASOF LEFT JOIN versions ON commit_rows.author_email = versions.author_email AND loaded_at > known_at"""

AUTHOR_STATISTICS = """
SELECT author_email, count(*) AS author_rows, count(commit_sha) AS author_commit_count,
    avg(comment_count) AS author_avg_comments
FROM commit_rows WHERE author_email NOTNULL GROUP BY ALL"""

CLASS_SHARES = f"""
SELECT {HAS_MERGE_KEYWORD}::INT AS is_merge, count(*) AS row_count,
    {percent_sql("row_count", "(SELECT count(*) FROM commit_rows)", 2)} AS percentage
FROM commit_rows GROUP BY is_merge"""

FEATURE_SUMMARY = f"""
WITH {_FEATURE_VALUES_CTE}
SELECT feature, avg(value) AS mean, count(value) AS non_null, count(id) AS total_records
FROM names LEFT JOIN cells USING (feature) GROUP BY ALL"""

DAILY_STATISTICS = f"""
WITH {_FEATURE_VALUES_CTE}
SELECT loaded_at::DATE AS load_date, feature, count(*) AS row_count, count(*) - count(value) AS null_count,
    avg(value) AS mean, stddev_pop(value) AS deviation, min(value) AS minimum, max(value) AS maximum
FROM cells GROUP BY ALL"""

DRIFT = f"""
WITH {_FEATURE_VALUES_CTE},
shares AS (
    SELECT feature, count(old) OVER whole AS n, count(new) OVER whole AS m,
        abs(count(old) OVER so_far / nullif(n, 0) - count(new) OVER so_far / nullif(m, 0)) AS gap
    FROM (SELECT *, if(loaded_at < '2025-06-01', id, NULL) AS old, if(old ISNULL, id, NULL) AS new
          FROM names LEFT JOIN filled USING (feature))
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value))
SELECT feature, n AS baseline_rows, m AS recent_rows, max(gap) AS ks_statistic,
    ks_statistic > 1.358 * sqrt((n + m) / nullif(n * m, 0)) AS drifted
FROM shares GROUP BY feature, n, m"""

OUT_OF_RANGE = f"""
WITH {_FEATURE_VALUES_CTE},
compared AS (
    SELECT *, loaded_at >= '2025-06-01' AS new,
        min(value) FILTER (NOT new) OVER whole AS minimum, max(value) FILTER (NOT new) OVER whole AS maximum
    FROM cells WINDOW whole AS (PARTITION BY feature))
SELECT feature, minimum, maximum, count(*) FILTER (new) AS recent_rows,
    count(*) FILTER (new AND value ISNULL) AS missing, count(*) FILTER (new AND value < minimum) AS below,
    count(*) FILTER (new AND value > maximum) AS above
FROM compared GROUP BY ALL"""

CORRELATIONS = f"""
WITH {_FEATURE_VALUES_CTE},
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS correlation
    FROM filled a JOIN filled b USING (id)
    GROUP BY ALL HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value))
SELECT * FROM names a(feature_a) JOIN names b(feature_b) ON feature_a < feature_b
    LEFT JOIN measured USING (feature_a, feature_b)"""

SELECTION_SCORES = f"""
WITH {_FEATURE_VALUES_CTE},
centred AS (
    SELECT *, avg(value) OVER (PARTITION BY feature) AS overall, avg(value) OVER class AS own,
        value != min(value) OVER class AS varies
    FROM filled WINDOW class AS (PARTITION BY feature, is_merge)),
scores AS (
    SELECT feature, avg(value) FILTER (is_merge = 0) AS mean_regular,
        avg(value) FILTER (is_merge = 1) AS mean_merge,
        CASE WHEN count(DISTINCT is_merge) = 2 AND bool_or(varies)
            THEN sum((own - overall) ^ 2) / (sum((value - own) ^ 2) / (count(*) - 2)) END AS f_score
    FROM names LEFT JOIN centred USING (feature) GROUP BY feature)
SELECT *, (row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature))::INT AS position FROM scores"""
