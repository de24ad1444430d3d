"""Flatten and clean nested commit documents into rows for the raw table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.text import mentions_merge, strip
from commitlake.functions.times import (
    parse_rfc3339,
    utc_date,
    utc_hour,
    utc_ntz_literal,
)
from commitlake.operators.reshaping import flatten, select_renamed

SOURCE = "github_api"

# Maps the document field paths stored in the warehouse to their column names.
_FIELD_MAPPING = {
    "sha": "commit_sha",
    "commit.author.name": "author_name",
    "commit.author.email": "author_email",
    "commit.author.date": "author_date",
    "commit.committer.name": "committer_name",
    "commit.committer.email": "committer_email",
    "commit.committer.date": "committer_date",
    "commit.message": "commit_message",
    "commit.comment_count": "comment_count",
    "source_repository": "source_repository",
    "ingestion_timestamp": "ingestion_timestamp",
    "parents": "parents",
}
_TEXT_COLUMNS = (
    "author_name",
    "author_email",
    "committer_name",
    "committer_email",
    "commit_message",
)
_DATE_COLUMNS = ("author_date", "committer_date")


def parent_count() -> Column:
    """Return a document's number of parent commits, or 0 if ``parents`` is null."""
    return F.expr("bigint(coalesce(array_size(parents), 0))")


def has_multiple_parents() -> Column:
    """Return whether a flattened commit has more than one parent, regardless of its message."""
    return F.expr("coalesce(num_parents > 1, false)")


def flatten_documents(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by the flattened document fields, leaving values unchanged."""
    return select_renamed(
        flatten(documents), {column: column for column in keep} | _FIELD_MAPPING
    )


def clean_documents(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten and clean each document, placing the ``keep`` columns first. No rows are dropped or shuffled.

    Text is trimmed, null text becomes an empty string, unparseable dates become null, and a null comment count
    becomes 0. Weekdays start at Monday = 0.
    """
    cleaned_columns = {
        **{name: strip(F.coalesce(name, F.lit(""))) for name in _TEXT_COLUMNS},
        **{name: parse_rfc3339(F.col(name)) for name in _DATE_COLUMNS},
        "comment_count": F.coalesce("comment_count", F.lit(0)),
        "num_parents": parent_count(),
    }
    commits = (
        flatten_documents(documents, keep).withColumns(cleaned_columns).drop("parents")
    )
    return commits.withColumns(
        {
            "is_actual_merge": has_multiple_parents(),
            "message_length": F.length("commit_message").cast("long"),
            "is_merge_commit": mentions_merge("commit_message"),
            "commit_date": utc_date("author_date"),
            "commit_hour": utc_hour("author_date"),
            "day_of_week": F.weekday(utc_date("author_date")),
        }
    )


def with_load_metadata(commits: DataFrame, now: datetime) -> DataFrame:
    """Add the load timestamp and source to every row."""
    return commits.withColumns(
        {"loaded_at": utc_ntz_literal(now), "source": F.lit(SOURCE)}
    )
