"""CLI command handlers. A handler returns False if its checks fail."""

from argparse import Namespace
from datetime import timedelta
from inspect import signature

from pyspark.sql import DataFrame

from commitlake.errors import LakeError
from commitlake.lake import FEATURE_TABLE, Lake
from commitlake.ml import tracking
from commitlake.ml.classifier import ForestSettings
from commitlake.operators import log_search, profiles
from commitlake.plans import (
    erasure,
    feature_store,
    loading,
    maintenance,
    modelling,
    quality,
    reports,
    rollout,
    training,
)
from commitlake.plans.mart_refresh import refresh_mart
from commitlake.plans.refresh import RefreshPipeline
from commitlake.queries.catalog import QUERIES
from commitlake.sources.commit_api import Retries, fetch_pages
from commitlake.sources.raw_store import SnapshotStore, SnapshotTables
from commitlake.sources.tables import read_table, create_local_df, stream_table
from commitlake.streaming import commits as commit_streams
from commitlake.streaming import logs as log_streams
from commitlake.streaming.sinks import await_termination

# Maps each stream name to its input table and job.
STREAMS = {
    "collect-logs": ("container_logs", log_streams.collect),
    "tail-errors": ("container_logs", log_streams.tail_errors),
    "error-rates": ("container_logs", log_streams.track_error_rates),
    "load-commits": ("commit_docs", commit_streams.load),
    "new-commits": ("commit_docs", commit_streams.announce),
    "daily-activity": ("commit_rows", commit_streams.track_daily_activity),
    "author-metrics": ("commit_rows", commit_streams.track_authors),
    "score-commits": ("commit_rows", commit_streams.score),
}


def refresh(lake: Lake, args: Namespace) -> bool:
    """Run all five pipeline stages, from API ingestion to model training, or only the selected ones."""
    results_df = RefreshPipeline(
        lake,
        lambda: _fetch_commit_pages(lake, args),
        args.now,
        _get_forest_settings(args),
    ).run(args.stages, args.resume)
    results_df.show()
    return results_df.filter("status != 'ok'").isEmpty()


def ingest(lake: Lake, args: Namespace) -> None:
    """Fetch each repository's latest commits and land them as one snapshot."""
    loading.ingest(lake.raw_store, _fetch_commit_pages(lake, args), args.now)


def load(lake: Lake, args: Namespace) -> None:
    """Overwrite the raw table with the cleaned commits from the latest snapshot."""
    loading.load_snapshot(
        _get_snapshot_store(lake, args), lake.warehouse, args.now, args.snapshot
    )


def validate(lake: Lake, args: Namespace) -> None:
    """Run data quality checks on a table and save a report."""
    quality.validate(lake.warehouse, args.now, args.table, args.report_only).show()


def quarantine(lake: Lake, args: Namespace) -> None:
    """Write rows that fail record-level validation to the quarantine table, with their violations."""
    print(
        f"{quality.quarantine(lake.warehouse, args.table).count()} rows in {quality.QUARANTINE_TABLE}"
    )


def build_mart(lake: Lake, args: Namespace) -> None:
    """Publish the staging view and build the mart from it."""
    if args.incremental:
        refresh_mart(lake.warehouse)
    elif args.by_email:
        modelling.build_mart_by_email(lake.warehouse)
    else:
        modelling.build_mart(lake.warehouse)


def check_layers(lake: Lake, args: Namespace) -> bool:
    """Run the declared assertions on the raw, staging and mart layers."""
    return not modelling.failed_assertions(lake.warehouse)


def build_features(lake: Lake, args: Namespace) -> None:
    """Rebuild the feature table."""
    modelling.build_features(lake.warehouse, args.sources)


def update_author_features(lake: Lake, args: Namespace) -> None:
    """Add new loads to the author feature history."""
    feature_store.add_loads(lake.warehouse)


def import_runs(lake: Lake, args: Namespace) -> None:
    """Initialize the lake's tracking store from externally recorded experiments and runs."""
    tracking.import_runs(lake.warehouse, args.data_dir)


def train(lake: Lake, args: Namespace) -> None:
    """Rebuild the features, then train, log and deploy the merge classifier."""
    features_df, author_stats_df = training.build_features_and_author_stats(
        lake, args.table
    )
    training.train(
        lake,
        features_df,
        _get_forest_settings(args),
        upload_to=args.upload_to,
        authors=author_stats_df,
    )


def predict(lake: Lake, args: Namespace) -> None:
    """Score the feature table with a saved model, without training."""
    training.predict(lake, lake.warehouse.read(FEATURE_TABLE), args.version)


def monitor(lake: Lake, args: Namespace) -> bool:
    """Check the production model for missed targets and drift; fail if it needs retraining."""
    triggers_df = training.monitor(lake, lake.warehouse.read(FEATURE_TABLE), args.now)
    triggers_df.show()
    return triggers_df.filter("fired").isEmpty()


def retrain(lake: Lake, args: Namespace) -> None:
    """Retrain on the last 30 days and replace the production model if the new one is clearly better."""
    training.retrain(
        lake,
        modelling.build_features(lake.warehouse, [args.table]),
        args.now,
        _get_forest_settings(args),
    ).show()


def canary(lake: Lake, args: Namespace) -> None:
    """Score a fraction of recent commits with a saved model version and compare it with the production model."""
    start = args.now - timedelta(hours=args.hours)
    rollout.run_canary(
        lake,
        lake.warehouse.read(FEATURE_TABLE),
        args.version,
        start,
        args.now,
        args.share,
    ).show()


def release(lake: Lake, args: Namespace) -> bool:
    """Validate the last 30 days of data, then retrain, compare, stage and run a one-day canary before promoting."""
    result = rollout.release_cycle(
        lake,
        *training.build_features_and_author_stats(lake),
        args.now,
        _get_forest_settings(args),
    )
    print(result)
    return result.gate_passed


def roll_back(lake: Lake, args: Namespace) -> None:
    """Roll back to the previous production model."""
    print(f"Version {lake.models.roll_back()} is in service")


def backfill(lake: Lake, args: Namespace) -> None:
    """Clean all unarchived snapshots and load them into the archive table."""
    loading.backfill(_get_snapshot_store(lake, args), lake.warehouse, args.again)


def update_history(lake: Lake, args: Namespace) -> None:
    """Upsert new snapshots into the history table, keeping one current row per commit."""
    loading.update_history(_get_snapshot_store(lake, args), lake.warehouse)


def backup(lake: Lake, args: Namespace) -> None:
    """Write a timestamped backup of the whole warehouse."""
    print(maintenance.backup(lake.warehouse, args.backups or lake.backups, args.now))


def restore(lake: Lake, args: Namespace) -> None:
    """Restore the warehouse from a backup."""
    maintenance.restore(lake.warehouse, args.backups or lake.backups, args.name)


def erase(lake: Lake, args: Namespace) -> bool:
    """Erase the listed people's data from snapshots and tables; fail and list the paths if residual data may remain."""
    emails_df = lake.spark.read.text(args.email_list).toDF("email")
    erasure.erase(lake, emails_df, args.now)
    residual_paths = erasure.find_residual_paths(lake, emails_df)
    if residual_paths:
        print("The erasure is not complete until these are removed:")
    for path, reason in residual_paths.items():
        print(f"{reason}\t{path}")
    return not residual_paths


def accept(lake: Lake, args: Namespace) -> bool:
    """Check that all layers are populated and that raw commits pass freshness, key and sanity checks."""
    results_df = quality.acceptance_checks(lake.warehouse, args.now)
    results_df.show()
    return results_df.filter("NOT passed").isEmpty()


def inspect(lake: Lake, args: Namespace) -> None:
    """List the warehouse's relations with their row counts, and its tables with their sizes."""
    names = lake.warehouse.names()
    if not names:
        raise LakeError(f"The warehouse in {lake.root.path} is empty")
    profiles.count_table_rows({name: lake.warehouse.read(name) for name in names}).show(
        len(names), truncate=False
    )
    maintenance.get_table_sizes(lake.warehouse).show(len(names), truncate=False)


def unused_folders(lake: Lake, args: Namespace) -> None:
    """List warehouse folders that no table references, for cleanup while no jobs are running."""
    for name in lake.warehouse.names():
        for folder in lake.warehouse.unused_folders(
            name
        ) + lake.warehouse.replaced_partitions(name):
            print(folder)


def sql(lake: Lake, args: Namespace) -> None:
    """Run Spark SQL on the warehouse."""
    lake.warehouse.attach()
    _write_or_show(lake.spark.sql(args.statement), args)


def report(lake: Lake, args: Namespace) -> None:
    """Run one of the standard reports on the lake's data."""
    _write_or_show(reports.build_report(lake, args.name, args.now), args)


def stream(lake: Lake, args: Namespace) -> None:
    """Run a streaming job, such as the log collector, resuming from its last checkpoint."""
    table, job = STREAMS[args.name]
    if args.data_dir:
        stream_df = stream_table(lake.spark, args.data_dir, table)
    elif table == "commit_docs":
        stream_df = lake.raw_store.stream()
    else:
        raise LakeError(f"The stream {args.name} needs --data-dir")
    await_termination(job(stream_df, lake, args.follow))


def logs(lake: Lake, args: Namespace) -> None:
    """Search the log store and print the latest entries."""
    search = log_search.LogSearch(dict(args.label), dict(args.match), args.contains)
    start = args.now - timedelta(hours=args.hours)
    entries_df = log_search.tail_entries(
        lake.warehouse.read(log_streams.ENTRIES), search, start, args.now, args.limit
    )
    entries_df.show(args.limit, truncate=False)


def query(lake: Lake, args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    query_fn = QUERIES[args.name]
    query_kwargs = {"now": args.now} if "now" in signature(query_fn).parameters else {}
    _write_or_show(query_fn(lake.spark, args.data_dir, **query_kwargs), args)


def _fetch_commit_pages(lake: Lake, args: Namespace) -> DataFrame:
    if args.data_dir:
        return read_table(lake.spark, args.data_dir, "commit_pages")
    if args.repositories:
        repositories_df = create_local_df(
            lake.spark, zip(args.repositories), "repository STRING"
        )
    elif args.repository_list:
        repositories_df = lake.spark.read.text(args.repository_list).selectExpr(
            "nullif(trim(value), '') AS repository"
        )
    else:
        raise LakeError(
            "Ingestion needs --repositories, --repository-list or --data-dir"
        )
    return fetch_pages(
        repositories_df, args.url, retries=Retries(args.attempts, args.wait)
    )


def _get_snapshot_store(lake: Lake, args: Namespace) -> SnapshotStore:
    return (
        SnapshotTables(lake.spark, args.data_dir) if args.data_dir else lake.raw_store
    )


def _get_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(args.trees, args.depth)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)
