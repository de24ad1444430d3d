"""The staging layer: valid commits with normalised names and emails, plus derived date and time columns.

The layer is published as a view, so it is defined as SQL expressions; ``stage_commits`` applies the same
expressions to any batch or streaming DataFrame.
"""

from pyspark.sql import DataFrame

from commitlake.functions.text import mentions_merge_sql
from commitlake.functions.times import utc_date_sql, utc_hour_sql

_VALID_COMMIT_FILTER = "commit_sha IS NOT NULL AND author_date IS NOT NULL"

# message_length is computed on the untrimmed message, and day_of_week starts at Sunday = 0.
_STAGING_COLUMNS = (
    "commit_sha",
    "trim(author_name) AS author_name",
    "lower(trim(author_email)) AS author_email",
    "author_date",
    "trim(committer_name) AS committer_name",
    "lower(trim(committer_email)) AS committer_email",
    "committer_date",
    "trim(commit_message) AS commit_message",
    "coalesce(comment_count, 0) AS comment_count",
    f"{mentions_merge_sql('commit_message')} AS is_merge_commit",
    "bigint(length(commit_message)) AS message_length",
    f"{utc_date_sql('author_date')} AS commit_date",
    f"{utc_hour_sql('author_date')} AS commit_hour",
    f"dayofweek({utc_date_sql('author_date')}) - 1 AS day_of_week",
    "loaded_at",
    "source",
)


def stage_commits(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop raw commits with a null SHA or author date, and select the staging columns plus ``extra_columns``."""
    return raw_df.filter(_VALID_COMMIT_FILTER).selectExpr(
        *_STAGING_COLUMNS, *extra_columns
    )


def staging_sql(raw_table: str) -> str:
    """Return the query that defines the staging view over ``raw_table``."""
    return f"SELECT {', '.join(_STAGING_COLUMNS)} FROM {raw_table} WHERE {_VALID_COMMIT_FILTER}"
