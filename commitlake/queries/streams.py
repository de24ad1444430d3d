"""Queries that stream all available data from an input table and return the contents of the sink."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitlake.lake import Lake
from commitlake.ml.classifier import empty_predictions
from commitlake.operators.features import engineer_features
from commitlake.operators.log_search import DAY_COLUMN
from commitlake.plans import training
from commitlake.queries import inputs
from commitlake.sources.tables import stream_table
from commitlake.sources.warehouse import Warehouse
from commitlake.streaming import commits, logs
from commitlake.streaming.sinks import await_termination


def collect_logs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest platform logs into the log store, parsing JSON and dropping lines more than a week late."""
    return (
        _run_streaming_job(spark, data_dir, "container_logs", logs.collect)
        .read(logs.ENTRIES)
        .drop(DAY_COLUMN)
    )


def stream_error_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit deduplicated errors from both JSON and pipe-delimited log lines."""
    return _run_streaming_job(spark, data_dir, "container_logs", logs.tail_errors).read(
        logs.ERRORS
    )


def stream_log_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and errors per container in five-minute windows."""
    return _run_streaming_job(
        spark, data_dir, "container_logs", logs.track_error_rates
    ).read(logs.ERROR_RATES)


def stream_load_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming commit documents and report whether each was loaded or quarantined."""
    warehouse = _run_streaming_job(spark, data_dir, "commit_docs", commits.load)

    def read_with_destination(table: str, destination: str) -> DataFrame:
        return warehouse.read(table).select(
            "record_id",
            F.lit(destination).alias("destination"),
            "commit_sha",
            "author_name",
            "author_email",
            "author_date",
            "committer_name",
            "committer_email",
            "committer_date",
            "commit_message",
            "comment_count",
            "source_repository",
            "num_parents",
        )

    return read_with_destination(commits.COMMITS, "commits").union(
        read_with_destination(commits.QUARANTINE, "quarantine")
    )


def stream_new_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each commit once per repository, deduplicating across snapshots."""
    return _run_streaming_job(spark, data_dir, "commit_docs", commits.announce).read(
        commits.NEW_COMMITS
    )


def stream_repo_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily commit, merge and comment counts per repository, including late commits."""
    return _run_streaming_job(
        spark, data_dir, "commit_rows", commits.track_daily_activity
    ).read(commits.DAILY_ACTIVITY)


def stream_author_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each author's activity metrics as commits arrive."""
    return _run_streaming_job(
        spark, data_dir, "commit_rows", commits.track_authors
    ).read(commits.AUTHOR_METRICS)


def stream_score_commits(
    spark: SparkSession, data_dir: str, now: datetime = inputs.AS_OF
) -> DataFrame:
    """Deploy a random forest and author statistics from all but the last 30 days, then score the commit stream."""
    lake = Lake.scratch(spark)
    training_df = engineer_features(
        inputs.commits(spark, data_dir).filter(~training.is_recent(now))
    )
    if training.deploy(lake, training_df) is None:
        return commits.select_prediction_columns(empty_predictions(training_df))
    await_termination(commits.score(stream_table(spark, data_dir, "commit_rows"), lake))
    return lake.warehouse.read(commits.PREDICTIONS)


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame, Lake], StreamingQuery],
) -> Warehouse:
    lake = Lake.scratch(spark)
    await_termination(job(stream_table(spark, data_dir, table), lake))
    return lake.warehouse
