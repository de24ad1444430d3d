"""Build the analytics mart and its reports. Every function takes staged commits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.operators.lookup import LookupTable
from commitlake.operators.skew import get_top_n

EMAIL_NAME_GRAIN = ("author_email", "author_name")
EMAIL_GRAIN = ("author_email",)

_CATEGORY_EXPRS = {
    "time_category": """
        CASE WHEN commit_hour >= 18 THEN 'evening'
             WHEN commit_hour >= 9 THEN 'business_hours'
             ELSE 'night_early_morning' END""",
    "day_category": "if(day_of_week BETWEEN 1 AND 5, 'weekday', 'weekend')",
    "message_category": "if(message_length < 50, 'short', if(message_length < 200, 'medium', 'long'))",
}
# Weights: 2 per comment, 1 per merge and 0.01 per character. Sum in hundredths so rounding cannot break ties.
_ENGAGEMENT_SCORE_SQL = (
    "(200d * comment_count + if(is_merge_commit, 100, 0) + message_length) / 100"
)
ENGAGEMENT_COLUMNS = (
    *(f"{expr} AS {name}" for name, expr in _CATEGORY_EXPRS.items()),
    f"{_ENGAGEMENT_SCORE_SQL} engagement_score",
)

# Rolls up ``compute_author_totals`` rows into the columns of ``compute_author_metrics``.
AUTHOR_ROLLUP_SQL = """
    sum(commits) AS total_commits, sum(merges) AS merge_commits,
    try_divide(sum(characters), sum(messages)) AS avg_message_length, sum(comments) / sum(commits) AS avg_comments,
    min(earliest) AS first_commit_date, max(latest) AS last_commit_date, count(DISTINCT commit_date) AS active_days"""
# Author metrics included in the mart, mapped to their mart column names.
MART_MEASURES = {
    "total_commits": "author_total_commits",
    "merge_commits": "author_merge_commits",
    "avg_message_length": "author_avg_message_length",
    "first_commit_date": "author_first_commit",
    "last_commit_date": "author_last_commit",
    "active_days": "author_active_days",
}


def compute_author_metrics(
    staged: DataFrame, grain: Sequence[str] = EMAIL_NAME_GRAIN
) -> DataFrame:
    """Compute each author's commit and merge counts, average message length and comment count, and active period."""
    return staged.groupBy(*grain).agg(
        F.count("*").alias("total_commits"),
        F.count_if("is_merge_commit").alias("merge_commits"),
        F.avg("message_length").alias("avg_message_length"),
        F.avg("comment_count").alias("avg_comments"),
        F.min("author_date").alias("first_commit_date"),
        F.max("author_date").alias("last_commit_date"),
        F.count_distinct("commit_date").alias("active_days"),
    )


def compute_author_totals(staged: DataFrame, *keys: str) -> DataFrame:
    """Compute partial aggregates per ``keys`` and commit date that roll up to the ``compute_author_metrics`` output."""
    return (
        staged.filter("author_email IS NOT NULL")
        .groupBy(*keys, "commit_date")
        .agg(
            F.count("*").alias("commits"),
            F.count_if("is_merge_commit").alias("merges"),
            F.count("message_length").alias("messages"),
            F.sum("message_length").alias("characters"),
            F.sum("comment_count").alias("comments"),
            F.min("author_date").alias("earliest"),
            F.max("author_date").alias("latest"),
        )
    )


def compute_temporal_metrics(staged: DataFrame) -> DataFrame:
    """Aggregate commit activity per UTC date and hour."""
    return staged.groupBy("commit_date", "commit_hour", "day_of_week").agg(
        F.count("*").alias("commits_count"),
        F.count_if("is_merge_commit").alias("merge_commits_count"),
        F.avg("message_length").alias("avg_message_length"),
        F.avg("comment_count").alias("avg_comments"),
    )


def with_engagement(staged: DataFrame) -> DataFrame:
    """Add the time, day and message categories and the engagement score."""
    return staged.selectExpr("*", *ENGAGEMENT_COLUMNS)


def commit_metrics(
    staged: DataFrame,
    grain: Sequence[str] = EMAIL_NAME_GRAIN,
    salt: Sequence[Column] = (),
) -> DataFrame:
    """Build the mart by enriching each commit with author metrics, categories and an engagement score.

    Metrics are joined on email, so at the default grain an email with k author names fans out to k rows per
    commit. ``EMAIL_GRAIN`` avoids the fan-out. ``salt`` is passed to ``LookupTable.attach_to``.
    """
    author_metrics = compute_author_metrics(
        staged.filter("author_email IS NOT NULL"), grain
    ).selectExpr(
        "author_email",
        *(f"{metric} AS {alias}" for metric, alias in MART_MEASURES.items()),
    )
    # An email has far fewer names than mart rows, so this window is cheap compared to the join.
    email_window = "OVER (PARTITION BY author_email)"
    load = f"sum(author_total_commits) {email_window}"
    repeats = f"count(*) {email_window}"
    author_lookup = LookupTable(
        author_metrics, EMAIL_GRAIN, load, repeats, broadcast_busiest=True
    )
    return with_engagement(author_lookup.attach_to(staged, salt))


def find_fanout_emails(staged: DataFrame) -> DataFrame:
    """Find emails with multiple author names and count the extra mart rows each one produces."""
    authors = (
        staged.filter("author_email IS NOT NULL").groupBy(*EMAIL_NAME_GRAIN).count()
    )
    emails = authors.groupBy("author_email").agg(
        F.count("*").alias("names"), F.sum("count").alias("staged_rows")
    )
    return emails.filter("names > 1").selectExpr(
        "*",
        "names * staged_rows AS mart_rows",
        "(names - 1) * staged_rows AS surplus_rows",
    )


def summarize_engagement_by_category(staged: DataFrame) -> DataFrame:
    """Compute commit, merge and distinct author counts and the average score per category combination."""
    return (
        with_engagement(staged)
        .groupBy(*_CATEGORY_EXPRS)
        .agg(
            F.count("*").alias("commits"),
            F.count_if("is_merge_commit").alias("merge_commits"),
            F.count_distinct("author_email").alias("authors"),
            F.avg("engagement_score").alias("avg_engagement"),
        )
    )


def get_top_commits_by_engagement(staged: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top-scoring commits per ``source_repository``. Duplicate commits keep their highest score."""
    scores = (
        with_engagement(staged.filter("commit_message IS NOT NULL"))
        .groupBy("source_repository", "commit_sha")
        .agg(F.max("engagement_score").alias("engagement_score"))
    )
    top_commits = get_top_n(
        scores,
        [F.desc("engagement_score"), "commit_sha"],
        limit,
        by=["source_repository"],
    )
    return top_commits.select(
        "source_repository", "position", "commit_sha", "engagement_score"
    )
