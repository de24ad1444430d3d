"""Data quality queries for flattened commits and snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from commitlake.operators import audits, gate, marts, profiles
from commitlake.operators.staging import stage_commits
from commitlake.plans import quality
from commitlake.queries.inputs import AS_OF, commits, create_lake_over_commits
from commitlake.sources.tables import read_table


def validate_commits(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the quality gate's schema, null, duplicate and row-count checks on the raw table in report-only mode."""
    return quality.validate(
        create_lake_over_commits(spark, data_dir).warehouse, now, report_only=True
    )


def dq_report(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Run the quality gate and return its saved report: one timestamped row of check results."""
    warehouse = create_lake_over_commits(spark, data_dir).warehouse
    quality.validate(warehouse, now, report_only=True)
    return warehouse.read(quality.REPORTS_TABLE).select(
        "checked_at",
        "table_name",
        "total_rows",
        "invalid_shas",
        "worst_null_count",
        "duplicate_count",
        "sample_duplicates",
        "passed",
        "failed",
        "warnings",
        "success_rate",
        "gate_passed",
    )


def dq_sha_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the malformed SHAs that fail the quality gate by repository and defect type."""
    return audits.find_malformed_shas(commits(spark, data_dir))


def dq_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commits that fail the mart's range assertion because their engagement score is negative."""
    scored = marts.with_engagement(stage_commits(commits(spark, data_dir)))
    failing_rows = audits.find_failing_rows(scored, "engagement_score >= 0")
    return failing_rows.select(
        "commit_sha", "author_email", "loaded_at", "comment_count", "engagement_score"
    )


def dq_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null rate of each critical column against the quality gate's threshold."""
    return gate.check_null_rates(commits(spark, data_dir))


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows beyond the first for each SHA and return a sample of duplicate SHAs."""
    return gate.check_duplicates(commits(spark, data_dir))


def dq_repeated_shas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every duplicate SHA with its repository and load counts, to distinguish forks from reloads."""
    return audits.find_duplicate_shas(commits(spark, data_dir))


def dq_row_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the commits that fail row-level validation and return them with their violations."""
    quarantined = quality.quarantine(
        create_lake_over_commits(spark, data_dir).warehouse
    )
    return quarantined.select(
        "commit_sha", "source_repository", "loaded_at", "violations"
    )


def dq_invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed author emails with their commit counts."""
    return audits.find_invalid_emails(commits(spark, data_dir))


def dq_repo_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Check data freshness per repository to identify stale sources."""
    return audits.check_freshness(commits(spark, data_dir), now)


def dq_snapshot_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored snapshot would pass the quality gate."""
    listing, documents = (
        read_table(spark, data_dir, table)
        for table in ("snapshot_objects", "commit_docs")
    )
    return gate.build_snapshot_reports(listing, documents)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the flattened commits: null, empty string and approximate distinct counts."""
    return profiles.profile_columns(commits(spark, data_dir))
