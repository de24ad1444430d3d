"""Commit activity queries: authors, merges, timing and engagement."""

from pyspark.sql import DataFrame, SparkSession

from commitlake.operators import marts, profiles
from commitlake.operators.staging import stage_commits
from commitlake.queries.inputs import commits


def merge_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merge and regular commits, where a merge has more than one parent."""
    return profiles.merge_distribution(commits(spark, data_dir))


def repo_merge_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commit count and percentage of merge (multi-parent) commits per repository."""
    return profiles.compute_merge_rates(commits(spark, data_dir))


def author_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commit, merge, message, comment and active-day metrics by author email and name."""
    return marts.compute_author_metrics(_load_staged_commits(spark, data_dir))


def temporal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commit activity by UTC date and hour."""
    return marts.compute_temporal_metrics(_load_staged_commits(spark, data_dir))


def engagement_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commits and engagement by time of day, day type and message length category."""
    return marts.summarize_engagement_by_category(_load_staged_commits(spark, data_dir))


def top_engaged_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten commits by engagement score in each repository."""
    return marts.get_top_commits_by_engagement(_load_staged_commits(spark, data_dir))


def mart_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List emails with multiple author names, whose join fan-out gives the mart more rows than staging."""
    return marts.find_fanout_emails(_load_staged_commits(spark, data_dir))


def approx_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly active authors, per repository and overall."""
    return profiles.estimate_monthly_active_authors(
        _load_staged_commits(spark, data_dir)
    )


def approx_message_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of message length per repository."""
    return profiles.compute_message_length_quantiles(commits(spark, data_dir))


def _load_staged_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_commits(commits(spark, data_dir), "source_repository")
