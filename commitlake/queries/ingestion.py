"""Queries over API responses and raw snapshots, plus the end-to-end refresh pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.lake import RAW_TABLE, Lake
from commitlake.operators import pages, snapshots
from commitlake.operators.cleaning import flatten_documents
from commitlake.plans import loading
from commitlake.plans.refresh import RefreshPipeline
from commitlake.queries.inputs import AS_OF
from commitlake.sources.raw_store import (
    CURRENT_PREFIX,
    SnapshotTables,
    list_loadable_snapshots,
)
from commitlake.sources.tables import read_table


def ingest_commits(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Ingest the recorded API responses as one snapshot and return its flattened documents with values unchanged."""
    store = Lake.scratch(spark).raw_store
    snapshot = loading.ingest(store, read_table(spark, data_dir, "commit_pages"), now)
    return flatten_documents(store.read([snapshot.name])).selectExpr(
        "commit_sha AS sha",
        "author_name",
        "author_email",
        "author_date",
        "committer_name",
        "committer_email",
        "committer_date",
        "commit_message AS message",
        "comment_count",
        "parents.sha AS parent_shas",
        "source_repository",
        "ingestion_timestamp",
    )


def ingest_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests that ingestion skips, and whether another request for the repository succeeded."""
    return pages.get_failed_requests(
        pages.parse_pages(read_table(spark, data_dir, "commit_pages"))
    )


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commit counts per repository and the merge commit percentage for each snapshot."""
    return snapshots.compute_snapshot_statistics(
        read_table(spark, data_dir, "commit_docs")
    )


def load_latest_snapshot(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Flatten and clean the latest snapshot and load it into the raw table."""
    warehouse = Lake.scratch(spark).warehouse
    loading.load_snapshot(SnapshotTables(spark, data_dir), warehouse, now)
    return warehouse.read(RAW_TABLE)


def backfill_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and clean all loadable snapshots and backfill them into the archive table."""
    warehouse = Lake.scratch(spark).warehouse
    loading.backfill(SnapshotTables(spark, data_dir), warehouse)
    return warehouse.read(loading.ARCHIVE_TABLE)


def upsert_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert snapshots into the history table in two batches, older half first, keeping the latest row per commit."""
    store = SnapshotTables(spark, data_dir)
    warehouse = Lake.scratch(spark).warehouse
    loading.update_history(
        store, warehouse, at_most=list_loadable_snapshots(store).count() // 2
    )
    loading.update_history(store, warehouse)
    return warehouse.read(loading.HISTORY_TABLE)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the commits added, dropped and changed between consecutive snapshots."""
    has_current_prefix = F.col("object_name").startswith(CURRENT_PREFIX)
    listing, documents = (
        read_table(spark, data_dir, table)
        for table in ("snapshot_objects", "commit_docs")
    )
    return snapshots.diff_snapshots(
        listing.filter(has_current_prefix), documents.filter(has_current_prefix)
    )


def full_refresh(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run all five stages, from recorded API responses to a trained model, and return a per-stage report."""
    return RefreshPipeline(
        Lake.scratch(spark), lambda: read_table(spark, data_dir, "commit_pages"), now
    ).run()
