"""Queries that build and monitor the classifier's features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from commitlake.operators import feature_reports, profiles
from commitlake.operators.features import (
    LABEL_COLUMN,
    author_statistics,
    build_feature_matrix,
    merge_label,
)
from commitlake.plans import feature_store, modelling
from commitlake.plans.training import RECENT_WINDOW, is_recent
from commitlake.queries.inputs import AS_OF, commits, features, create_lake_over_commits


def ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the raw table: text, time, author and comment features, and the label."""
    return modelling.build_features(create_lake_over_commits(spark, data_dir).warehouse)


def ml_features_from_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, then build the feature table from it. The mart takes precedence over the raw table."""
    warehouse = create_lake_over_commits(spark, data_dir).warehouse
    modelling.build_mart(warehouse)
    return modelling.build_features(warehouse).select(
        "commit_sha",
        "author_email",
        "comment_count",
        "message_length",
        "message_word_count",
        "has_issue_ref",
        "has_pr_ref",
        LABEL_COLUMN,
        "hour_of_day",
        "day_of_week",
        "is_weekend",
        "is_business_hours",
        "author_domain",
        "is_company_email",
        "has_comments",
        "author_commit_count",
        "author_avg_comments",
    )


def ml_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's numeric feature matrix, including the label."""
    return build_feature_matrix(features(spark, data_dir), "commit_sha")


def author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-email statistics that are used for author features and saved with each model."""
    return author_statistics(commits(spark, data_dir))


def author_feature_store(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Store per-load author features in two incremental runs, then point-in-time join them to the commits."""
    warehouse = create_lake_over_commits(spark, data_dir).warehouse
    feature_store.add_loads(warehouse, before=now - RECENT_WINDOW)
    feature_store.add_loads(warehouse)
    return feature_store.build_training_set(
        commits(spark, data_dir), warehouse.read(feature_store.VERSIONS_TABLE)
    )


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the training label."""
    return profiles.compute_class_distribution(
        commits(spark, data_dir), merge_label().alias(LABEL_COLUMN)
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and non-null count of each feature."""
    return feature_reports.summarize_features(features(spark, data_dir))


def feature_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature by load date."""
    return feature_reports.daily_statistics(features(spark, data_dir))


def feature_drift(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Test each feature for distribution drift between the last 30 days and the earlier baseline."""
    return feature_reports.compute_drift(
        build_feature_matrix(features(spark, data_dir), "loaded_at"), is_recent(now)
    )


def feature_out_of_range(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count each feature's values from the last 30 days that are null or outside its historical range."""
    return feature_reports.count_out_of_range(features(spark, data_dir), is_recent(now))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features."""
    return feature_reports.compute_correlations(
        build_feature_matrix(features(spark, data_dir))
    )


def feature_selection_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their univariate ANOVA F-score against the merge label."""
    return feature_reports.selection_scores(
        build_feature_matrix(features(spark, data_dir))
    )
