"""Ingest API responses into the raw store, and load its snapshots into the warehouse's raw layer."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.errors import NoCommitsError, SnapshotNotFoundError
from commitlake.lake import RAW_TABLE
from commitlake.operators.cleaning import clean_documents, with_load_metadata
from commitlake.operators.pages import build_landing_lines, parse_pages
from commitlake.operators.snapshots import merge_history, snapshot_sort_key
from commitlake.plans.stage_log import log, stage
from commitlake.sources.raw_store import (
    LandingResult,
    SnapshotFolder,
    SnapshotStore,
    get_latest_snapshot,
    list_loadable_snapshots,
)
from commitlake.sources.warehouse import Warehouse

ARCHIVE_TABLE = "raw.commit_archive"
HISTORY_TABLE = "raw.commit_history"

# A snapshot backlog is committed in batches of this size to limit the work lost on interruption.
SNAPSHOTS_PER_BATCH = 32

_MAX_LOGGED_FAILURES = 20


@stage("Data Ingestion")
def ingest(store: SnapshotFolder, pages: DataFrame, now: datetime) -> LandingResult:
    """Land the commits in ``pages`` as one snapshot. Failed requests are skipped and recorded alongside it."""
    landing = store.land(build_landing_lines(parse_pages(pages)), now)
    if landing.failures:
        log.warning(
            "%d requests failed; all of them are listed under %s",
            landing.failures,
            landing.name,
        )
        for failure in store.failures(landing).take(_MAX_LOGGED_FAILURES):
            log.warning("Skipped request %s for %s (status %s): %s", *failure)
    if not landing.commits:
        raise NoCommitsError(landing.failures)
    log.info(
        "Landed %d commits, %d of them merges, as %s",
        landing.commits,
        landing.merges,
        landing.name,
    )
    return landing


@stage("Data Transformation")
def load_snapshot(
    store: SnapshotStore, warehouse: Warehouse, now: datetime, name: str | None = None
) -> int:
    """Overwrite the raw table with a cleaned snapshot (the latest by default) and return the row count."""
    if name is None:
        name = get_latest_snapshot(store)
    elif store.listing().filter(F.col("object_name") == name).isEmpty():
        raise SnapshotNotFoundError(f"The raw store has no complete snapshot {name}")
    row_count = warehouse.replace(
        RAW_TABLE, with_load_metadata(clean_documents(store.read([name])), now)
    ).count()
    log.info("Loaded %d commits from %s", row_count, name)
    return row_count


@stage("Snapshot Backfill")
def backfill(
    store: SnapshotStore,
    warehouse: Warehouse,
    again: Sequence[str] = (),
    step_size: int = SNAPSHOTS_PER_BATCH,
) -> None:
    """Clean each snapshot that is new, modified or listed in ``again``, and overwrite its archive partition."""
    archived = warehouse.progress(ARCHIVE_TABLE)
    mtimes = _get_modification_times(store)
    pending = [
        name
        for name, mtime in mtimes.items()
        if archived.get(name) != mtime or name in again
    ]
    for batch in _steps(
        pending, step_size, at_least_one=not warehouse.exists(ARCHIVE_TABLE)
    ):
        commits_df = clean_documents(
            store.read_numbered(batch), keep=["record_id", "object_name"]
        )
        archived |= {name: mtimes[name] for name in batch}
        warehouse.replace_partitions(
            ARCHIVE_TABLE, commits_df, "object_name", batch, progress=archived
        )
        log.info("Archived %d snapshots", len(batch))


@stage("Commit History Update")
def update_history(
    store: SnapshotStore,
    warehouse: Warehouse,
    at_most: int | None = None,
    step_size: int = SNAPSHOTS_PER_BATCH,
) -> None:
    """Upsert all pending snapshots, or the oldest ``at_most`` of them, into the history table.

    The table is partitioned by the snapshot in which a commit first appeared. Overlap is mostly between
    consecutive snapshots, so only a few recent partitions are rewritten.
    """
    applied = warehouse.progress(HISTORY_TABLE)
    mtimes = _get_modification_times(store)
    pending = [name for name in mtimes if name not in applied][:at_most]
    for batch in _steps(
        pending, step_size, at_least_one=not warehouse.exists(HISTORY_TABLE)
    ):
        documents_df = store.read_numbered(batch)
        partitions = []
        existing_df = None
        if warehouse.exists(HISTORY_TABLE):
            history_df = warehouse.read(HISTORY_TABLE)
            partitions = _find_affected_partitions(history_df, documents_df)
            existing_df = history_df.filter(F.col("first_snapshot").isin(*partitions))
        applied |= {name: mtimes[name] for name in batch}
        warehouse.replace_partitions(
            HISTORY_TABLE,
            merge_history(documents_df, existing_df),
            "first_snapshot",
            partitions,
            applied,
        )
        log.info(
            "Applied %d snapshots, rewriting %d earlier partitions",
            len(batch),
            len(partitions),
        )


def _find_affected_partitions(
    history_df: DataFrame, documents_df: DataFrame
) -> list[str]:
    """Return the history partitions (at most one per snapshot) that contain a commit from ``documents_df``."""
    matched_df = history_df.join(
        documents_df.selectExpr("sha AS commit_sha").distinct(),
        "commit_sha",
        "left_semi",
    )
    return [
        row.first_snapshot
        for row in matched_df.select("first_snapshot").distinct().collect()
    ]


def _get_modification_times(store: SnapshotStore) -> dict[str, int]:
    """Map each loadable snapshot to its modification time in epoch microseconds, oldest snapshot first."""
    listing_df = list_loadable_snapshots(store).select(
        snapshot_sort_key("object_name"), F.unix_micros("last_modified")
    )
    return {sort_key.name: mtime for sort_key, mtime in sorted(listing_df.collect())}


def _steps(
    names: Sequence[str], batch_size: int, at_least_one: bool
) -> list[Sequence[str]]:
    """Split ``names`` into batches. ``at_least_one`` allows an empty batch, so a first run still creates its table."""
    return [
        names[start : start + batch_size]
        for start in range(0, max(len(names), at_least_one), batch_size)
    ]
