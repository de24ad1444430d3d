"""Feature engineering and labeling for the merge commit classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.columns import flag
from commitlake.functions.text import email_domain, mentions_merge, word_count
from commitlake.functions.times import utc_date, utc_hour
from commitlake.operators.lookup import LookupTable

LABEL_COLUMN = "is_merge"

# Input features, in the order the model expects.
FEATURE_COLUMNS = (
    "message_length",
    "message_word_count",
    "has_issue_ref",
    "has_pr_ref",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "is_business_hours",
    "is_company_email",
    "has_comments",
    "comment_count",
    "author_commit_count",
    "author_avg_comments",
)

# Regex for company email domains. It is unanchored, and the unescaped dots match any character.
COMPANY_DOMAINS = "python.org|github.com"


def merge_label() -> Column:
    """Return 1 if the message mentions "merge" and 0 otherwise, regardless of parent count."""
    return flag(mentions_merge("commit_message"))


def author_statistics(commits: DataFrame) -> DataFrame:
    """Count commits with a non-null SHA and average the non-null comment counts, grouped by exact author email."""
    aggs_by_column = {
        "commit_sha": F.count("commit_sha").alias("author_commit_count"),
        "comment_count": F.avg("comment_count").alias("author_avg_comments"),
    }
    agg_exprs = [
        expr for column, expr in aggs_by_column.items() if column in commits.columns
    ]
    by_author = commits.filter("author_email IS NOT NULL").groupBy("author_email")
    return by_author.agg(F.count("*").alias("author_rows"), *agg_exprs)


def build_author_lookup(author_stats: DataFrame) -> LookupTable:
    """Materialize the output of ``author_statistics`` as a lookup table for joining to commits."""
    return LookupTable(
        author_stats, ["author_email"], load="author_rows", broadcast_busiest=True
    )


def engineer_features(
    commits: DataFrame, author_lookup: LookupTable | None = None
) -> DataFrame:
    """Add the label and features to each commit, skipping feature groups whose input column is missing.

    ``author_lookup`` is an optional result of ``build_author_lookup``; by default it is built from ``commits``.
    """
    feature_builders = {
        "commit_message": _message_features,
        "author_date": _time_features,
        "author_email": _email_features,
        "comment_count": _comment_features,
    }
    feature_exprs: dict[str, Column] = {}
    for column, build_features in feature_builders.items():
        if column in commits.columns:
            feature_exprs |= build_features()
    features = commits.withColumns(feature_exprs)
    if "author_email" not in commits.columns:
        return features

    author_lookup = author_lookup or build_author_lookup(author_statistics(commits))
    # The features already read these columns, so salting on them does not interfere with column pruning.
    salt_columns = [
        column
        for column in ("author_email", "author_date")
        if column in commits.columns
    ]
    return author_lookup.attach_to(features, salt_columns).drop("author_rows")


def available_features(df: DataFrame) -> list[str]:
    """Return the feature columns present in ``df``, in model input order."""
    return [name for name in FEATURE_COLUMNS if name in df.columns]


def build_feature_matrix(features: DataFrame, *keep: str) -> DataFrame:
    """Select the ``keep`` columns, the available features as doubles (nulls become 0), and the label if present."""
    feature_exprs = [
        f"coalesce(double({name}), 0d) AS {name}"
        for name in available_features(features)
    ]
    label_columns = [LABEL_COLUMN] if LABEL_COLUMN in features.columns else []
    return features.selectExpr(*keep, *feature_exprs, *label_columns)


def _message_features() -> dict[str, Column]:
    message = F.col("commit_message")
    message_lower = F.lower(message)
    return {
        "message_length": F.length(message).cast("long"),
        "message_word_count": word_count(message),
        "has_issue_ref": flag(message.rlike(r"#\p{Nd}")),
        # Plain substring match, so "improve" matches too. Trained models depend on this behavior.
        "has_pr_ref": flag(
            message_lower.contains("pr") | message_lower.contains("pull request")
        ),
        LABEL_COLUMN: merge_label(),
    }


def _time_features() -> dict[str, Column]:
    hour = utc_hour("author_date")
    weekday = F.weekday(utc_date("author_date"))
    return {
        "hour_of_day": hour,
        "day_of_week": weekday,
        "is_weekend": flag(weekday >= 5),
        "is_business_hours": flag(hour.between(9, 17)),
    }


def _email_features() -> dict[str, Column]:
    domain = email_domain("author_email")
    return {
        "author_domain": domain,
        "is_company_email": flag(domain.rlike(f"(?s){COMPANY_DOMAINS}")),
    }


def _comment_features() -> dict[str, Column]:
    return {"has_comments": flag(F.col("comment_count") > 0)}
