"""Process data subject erasure requests across a lake.

``erase`` logically removes the subjects from snapshots and tables. Like all jobs, it never deletes files, so an
erasure is complete only after the paths returned by ``find_residual_paths`` have been deleted separately.
"""

from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.concurrency import MAX_JOBS, parallel_map
from commitlake.lake import FEATURE_TABLE, MART_TABLE, RAW_TABLE, Lake
from commitlake.operators.erasure import (
    ERASURE_COUNT_EXPRS,
    EMAIL_COLUMNS,
    ErasureList,
    erase_documents,
    erase_rows,
)
from commitlake.operators.features import engineer_features
from commitlake.operators.marts import MART_MEASURES
from commitlake.plans import mart_refresh, modelling
from commitlake.plans.stage_log import log, stage
from commitlake.sources.tables import create_local_df
from commitlake.sources.warehouse import Warehouse
from commitlake.streaming.commits import AUTHOR_METRICS
from commitlake.streaming.sinks import (
    read_appended_rows,
    has_checkpoint,
    get_partials_table_name,
)

ERASURES_TABLE = "quality.erasures"
RAW_STORE = "raw_store"
_AUDIT_SCHEMA = (
    "erased_at TIMESTAMP, table_name STRING, deleted BIGINT, anonymized BIGINT"
)
# Tables derived from the raw table, in rebuild order.
_TABLES_TO_REBUILD = (MART_TABLE, modelling.MART_BY_EMAIL, FEATURE_TABLE)
# Other tables whose emails are normalised as in staging.
_STAGED_PART_TABLES = (
    mart_refresh.COMMITS_TABLE,
    mart_refresh.AUTHORS_TABLE,
    get_partials_table_name(AUTHOR_METRICS),
)


@stage("Contributor Erasure")
def erase(lake: Lake, emails: DataFrame, now: datetime) -> None:
    """Erase the subjects in the ``email`` column from all snapshots and all tables except streaming sinks.

    Only data containing a subject is rewritten, so the job is idempotent and a rerun resumes an interrupted erasure.
    Each completed step is audited with ``now`` and its row counts. No other job may write concurrently.
    """
    warehouse = lake.warehouse
    raw_subjects = ErasureList(emails)
    normalized_subjects = _with_normalized_emails(emails)
    _erase_snapshots(lake, raw_subjects, now)
    for table in _find_tables_with_emails(warehouse):
        if table not in _TABLES_TO_REBUILD and not has_checkpoint(warehouse, table):
            people = (
                normalized_subjects if table in _STAGED_PART_TABLES else raw_subjects
            )
            if any(counts := people.count(warehouse.read(table))):
                _erase_from_table(warehouse, table, people)
                _record_erasure(warehouse, now, table, *counts)
    for table in filter(warehouse.exists, _TABLES_TO_REBUILD):
        if any(counts := normalized_subjects.count(warehouse.read(table))):
            _rebuild_table(warehouse, table)
            _record_erasure(warehouse, now, table, *counts)


def find_residual_paths(lake: Lake, emails: DataFrame) -> dict[str, str]:
    """Return the lake paths that may still contain the subjects after ``erase``, each mapped to a reason.

    Superseded files are listed without being read. Backups, saved models and streaming sinks are scanned.
    """
    warehouse = lake.warehouse
    people = _with_normalized_emails(emails)
    residuals = dict.fromkeys(lake.raw_store.replaced_paths(), "replaced snapshot")
    for table in _find_tables_with_emails(warehouse):
        residuals |= dict.fromkeys(
            warehouse.unused_folders(table) + warehouse.replaced_partitions(table),
            "replaced rows",
        )
        if has_checkpoint(warehouse, table):
            # A restored table points to a copy, but the rows the stream appended reappear when it restarts.
            versions = warehouse.read(table), read_appended_rows(warehouse, table)
            if any(any(people.count(df)) for df in versions):
                residuals[warehouse.path(table, "")] = "table of a stream"
    if warehouse.exists(MART_TABLE):
        # The mart may now be a view but still have data folders from when it was a table.
        residuals |= dict.fromkeys(
            warehouse.unused_folders(MART_TABLE), "replaced rows"
        )
    for pattern, reason in (
        ("backups/*/*.*", "backup"),
        ("models/*/authors", "authors of a saved model"),
    ):
        folders = [
            lake.root / entry.name
            for entry in lake.root.find(pattern)
            if not entry.is_file
        ]
        matches = parallel_map(
            lake.spark, partial(_may_contain_subjects, lake, people), folders
        )
        residuals |= {
            folder: reason
            for folder, is_match in zip(folders, matches, strict=True)
            if is_match
        }
    return residuals


def _with_normalized_emails(emails: DataFrame) -> ErasureList:
    """Build an erasure list that adds each email's staging form, which also lowercases non-ASCII letters."""
    return ErasureList(
        emails.selectExpr("explode(array(email, lower(email))) AS email")
    )


def _find_tables_with_emails(warehouse: Warehouse) -> list[str]:
    tables = (name for name in warehouse.names() if not warehouse.describe(name).view)
    return [
        table
        for table in tables
        if set(EMAIL_COLUMNS) & set(warehouse.read(table).columns)
    ]


def _erase_snapshots(lake: Lake, people: ErasureList, now: datetime) -> None:
    store = lake.raw_store
    marked_df = people.mark_documents(
        store.texts([snapshot.object_name for snapshot in store.listing().collect()])
    )
    affected = (
        marked_df.groupBy("object_name")
        .agg(*map(F.expr, ERASURE_COUNT_EXPRS))
        .filter("deleted + anonymized > 0")
        .collect()
    )
    for start in range(0, len(affected), MAX_JOBS):
        names, deleted_counts, anonymized_counts = zip(
            *affected[start : start + MAX_JOBS], strict=True
        )
        erased_dfs = {
            name: erase_documents(people.mark_documents(store.texts([name])))
            for name in names
        }
        store.revise(
            {name: df.orderBy("split", "place") for name, df in erased_dfs.items()}, now
        )
        _record_erasure(
            lake.warehouse, now, RAW_STORE, sum(deleted_counts), sum(anonymized_counts)
        )


def _erase_from_table(warehouse: Warehouse, table: str, people: ErasureList) -> None:
    """Rewrite a table, or only its affected partitions, without the subjects. Progress metadata is preserved."""
    relation = warehouse.describe(table)
    marked_df = people.mark(warehouse.read(table))
    if not (partition_col := relation.partition_column):
        warehouse.replace(table, erase_rows(marked_df), relation.progress)
        return
    partitions = [
        value
        for (value,) in marked_df.filter("to_delete OR to_anonymize")
        .select(partition_col)
        .distinct()
        .collect()
    ]
    affected_df = people.mark(
        warehouse.read(table).filter(F.col(partition_col).isin(partitions))
    )
    warehouse.replace_partitions(
        table, erase_rows(affected_df), partition_col, partitions, relation.progress
    )


def _rebuild_table(warehouse: Warehouse, table: str) -> None:
    if table == MART_TABLE:
        modelling.build_mart(warehouse)
    elif table == modelling.MART_BY_EMAIL:
        modelling.build_mart_by_email(warehouse)
    else:
        built_from_mart = set(MART_MEASURES.values()) <= set(
            warehouse.read(table).columns
        )
        warehouse.replace(
            table,
            engineer_features(
                warehouse.read(MART_TABLE if built_from_mart else RAW_TABLE)
            ),
        )


def _record_erasure(
    warehouse: Warehouse, now: datetime, table: str, deleted: int, anonymized: int
) -> None:
    warehouse.append(
        ERASURES_TABLE,
        create_local_df(
            warehouse.spark, [(now, table, deleted, anonymized)], _AUDIT_SCHEMA
        ),
    )
    log.info("Deleted %d and anonymized %d rows of %s", deleted, anonymized, table)


def _may_contain_subjects(lake: Lake, people: ErasureList, folder: str) -> bool:
    try:
        df = lake.spark.read.parquet(folder)
    except AnalysisException:
        # An incomplete write cannot be scanned, so assume it contains a subject.
        return True
    return any(people.count(df))
