"""Streaming jobs for incoming commit documents and flattened commits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitlake.functions.text import EXTENDED_WHITESPACE
from commitlake.lake import Lake
from commitlake.operators.audits import with_violations
from commitlake.operators.cleaning import clean_documents, has_multiple_parents
from commitlake.operators.features import (
    LABEL_COLUMN,
    build_author_lookup,
    engineer_features,
    build_feature_matrix,
)
from commitlake.operators.marts import AUTHOR_ROLLUP_SQL, compute_author_totals
from commitlake.operators.skew import repartition_for_parallelism
from commitlake.operators.staging import stage_commits
from commitlake.streaming.sinks import (
    IncrementalAggregation,
    start_aggregation_stream,
    start_deduplicated_stream,
    start_append_stream,
)

CHECKED_COMMITS = "live.checked_commits"
COMMITS = "live.commits"
QUARANTINE = "live.quarantine"
NEW_COMMITS = "live.new_commits"
DAILY_ACTIVITY = "live.repo_daily_activity"
AUTHOR_METRICS = "live.author_metrics"
PREDICTIONS = "live.merge_predictions"

_DAILY_COUNT_COLUMNS = ("commits", "actual_merges", "keyword_merges", "comments")
# Each batch's emails are hashed into at most this many buckets, so the bucket list is always small enough to broadcast.
_EMAIL_BUCKETS = 1 << 21


def load(documents: DataFrame, lake: Lake, follow: bool = False) -> StreamingQuery:
    """Clean and validate documents, appending valid records to the commits and quarantining the rest.

    Both outputs are partitions of a single sink, each exposed as a view. Each document is therefore read and
    cleaned once, and a batch is committed to both outputs atomically.
    """
    validated_df = with_violations(
        clean_documents(documents, keep=["record_id", "object_name"]),
        EXTENDED_WHITESPACE,
    )
    routed_df = validated_df.selectExpr(
        "*", "if(size(violations) = 0, 'commits', 'quarantine') AS destination"
    )
    query = start_append_stream(
        lake.warehouse, CHECKED_COMMITS, routed_df, follow, partition_by=["destination"]
    )
    destination_clause = f"FROM {{{CHECKED_COMMITS}}} WHERE destination ="
    lake.warehouse.create_view(
        COMMITS,
        f"SELECT * EXCEPT (violations, destination) {destination_clause} 'commits'",
    )
    lake.warehouse.create_view(
        QUARANTINE, f"SELECT * EXCEPT (destination) {destination_clause} 'quarantine'"
    )
    return query


def announce(documents: DataFrame, lake: Lake, follow: bool = False) -> StreamingQuery:
    """Append new commits, deduplicated by repository and SHA regardless of how late duplicates arrive."""
    commits_df = documents.filter("sha IS NOT NULL").selectExpr(
        "source_repository", "sha AS commit_sha", "record_id", "object_name"
    )
    return start_deduplicated_stream(
        lake.warehouse,
        NEW_COMMITS,
        commits_df,
        follow,
        key=["source_repository", "commit_sha"],
    )


def track_daily_activity(
    commits: DataFrame, lake: Lake, follow: bool = False
) -> StreamingQuery:
    """Incrementally aggregate commit, merge and comment counts per repository and UTC day."""
    increments_df = stage_commits(commits, "source_repository", "num_parents").select(
        "source_repository",
        "commit_date",
        F.lit(1).alias("commits"),
        has_multiple_parents().cast("int").alias("actual_merges"),
        F.col("is_merge_commit").cast("int").alias("keyword_merges"),
        F.col("comment_count").alias("comments"),
    )
    sums_sql = ", ".join(
        f"sum({column}) AS {column}" for column in _DAILY_COUNT_COLUMNS
    )
    view_sql = (
        f"SELECT source_repository, commit_date, {sums_sql} FROM {{parts}} GROUP BY ALL"
    )
    return start_aggregation_stream(
        lake.warehouse,
        DAILY_ACTIVITY,
        increments_df,
        follow,
        IncrementalAggregation(_sum_daily_counts, _sum_daily_counts, view_sql),
    )


def track_authors(
    commits: DataFrame, lake: Lake, follow: bool = False
) -> StreamingQuery:
    """Incrementally aggregate activity metrics per author email."""
    aggregation = IncrementalAggregation(
        summarize=lambda batch_df: compute_author_totals(batch_df, "author_email"),
        combine=_merge_author_totals,
        view=f"SELECT author_email, {AUTHOR_ROLLUP_SQL} FROM {{parts}} GROUP BY author_email",
    )
    input_columns = [
        "author_email",
        "author_date",
        "commit_date",
        "is_merge_commit",
        "message_length",
        "comment_count",
    ]
    return start_aggregation_stream(
        lake.warehouse,
        AUTHOR_METRICS,
        stage_commits(commits).select(*input_columns),
        follow,
        aggregation,
    )


def score(commits: DataFrame, lake: Lake, follow: bool = False) -> StreamingQuery:
    """Append a prediction for each commit, using the active model and the author statistics saved with it.

    Authors are filtered to the batch's email buckets on read, so a small batch avoids shuffling the other authors.
    """
    version = lake.models.in_service
    model = lake.models.load(version)
    email_bucket = F.pmod(F.hash("author_email"), F.lit(_EMAIL_BUCKETS))

    def predict(batch_df: DataFrame) -> DataFrame:
        buckets_df = F.broadcast(
            batch_df.select(email_bucket.alias("wanted")).distinct()
        )
        authors_df = lake.models.load_authors(version, batch_df.sparkSession).join(
            buckets_df, email_bucket == F.col("wanted"), "semi"
        )
        features_df = engineer_features(
            repartition_for_parallelism(batch_df), build_author_lookup(authors_df)
        )
        return select_prediction_columns(
            model.score(build_feature_matrix(features_df, "commit_sha", "loaded_at"))
        )

    # The combine step only compacts the small per-batch files into larger ones.
    aggregation = IncrementalAggregation(
        predict,
        lambda df: df.hint("rebalance"),
        "SELECT * EXCEPT (first_batch) FROM {parts}",
    )
    input_columns = [
        "commit_sha",
        "loaded_at",
        "author_email",
        "author_date",
        "commit_message",
        "comment_count",
    ]
    return start_aggregation_stream(
        lake.warehouse, PREDICTIONS, commits.select(*input_columns), follow, aggregation
    )


def select_prediction_columns(scored_df: DataFrame) -> DataFrame:
    """Select the columns of the live predictions table from a scored feature matrix."""
    commit_count_expr = "bigint(author_commit_count) AS author_commit_count"
    return scored_df.selectExpr(
        "commit_sha",
        "loaded_at",
        commit_count_expr,
        LABEL_COLUMN,
        "probability",
        "prediction",
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("source_repository", "commit_date").agg(
        *_sum_columns(*_DAILY_COUNT_COLUMNS)
    )


def _merge_author_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("author_email", "commit_date").agg(
        *_sum_columns("commits", "merges", "messages", "characters", "comments"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )
