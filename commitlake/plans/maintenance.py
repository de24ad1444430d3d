"""Warehouse maintenance: backup, restore, data reconciliation and table size reporting."""

from dataclasses import asdict
from datetime import UTC, datetime
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.concurrency import parallel_map
from commitlake.errors import LakeError, BackupNotFoundError
from commitlake.functions.columns import row_digest
from commitlake.plans.stage_log import log, stage
from commitlake.sources.files import Folder
from commitlake.sources.tables import create_local_df
from commitlake.sources.warehouse import Relation, Warehouse, get_view_dependencies

# The manifest is written last, so a backup without one is incomplete.
_MANIFEST_FILE = "contents.json"


@stage("Warehouse Backup")
def backup(warehouse: Warehouse, backups: str, now: datetime) -> str:
    """Copy all tables, schemas and view definitions into a new backup, and return its name."""
    name = now.astimezone(UTC).strftime("db_backup_%Y%m%d_%H%M%S")
    if Folder(warehouse.spark, backups).exists(name):
        raise LakeError(f"{backups} already has a {name}")
    folder = Folder(warehouse.spark, f"{backups}/{name}")
    relations = {
        relation_name: warehouse.describe(relation_name)
        for relation_name in warehouse.names()
    }
    table_dfs = {
        table: warehouse.read(table)
        for table, relation in relations.items()
        if not relation.view
    }
    parallel_map(
        warehouse.spark,
        lambda table: table_dfs[table].write.parquet(folder / table),
        table_dfs,
    )
    folder.create_json(
        _MANIFEST_FILE,
        {
            relation_name: asdict(relation)
            for relation_name, relation in relations.items()
        },
    )
    log.info("Saved %d relations as %s", len(relations), name)
    return name


@stage("Warehouse Restore")
def restore(warehouse: Warehouse, backups: str, name: str) -> None:
    """Restore every table and view in the named backup, overwriting existing ones. Only backup data is read."""
    if not name:
        raise BackupNotFoundError("Name the backup to restore")
    folder = Folder(warehouse.spark, f"{backups}/{name}")
    if not folder.exists(_MANIFEST_FILE):
        raise BackupNotFoundError(f"There is no finished backup {name} in {backups}")
    relations = {
        relation_name: Relation(**metadata)
        for relation_name, metadata in folder.read_json(_MANIFEST_FILE).items()
    }
    views = {
        relation_name: relation.view
        for relation_name, relation in relations.items()
        if relation.view
    }

    def restore_table(table: str) -> None:
        relation = relations[table]
        df = warehouse.spark.read.schema(relation.columns).parquet(folder / table)
        if relation.partition_column:
            existing_partitions = (
                warehouse.describe(table).partitions if warehouse.exists(table) else ()
            )
            warehouse.replace_partitions(
                table,
                df,
                relation.partition_column,
                existing_partitions,
                relation.progress,
            )
        else:
            warehouse.replace(table, df, relation.progress)

    parallel_map(warehouse.spark, restore_table, relations.keys() - views.keys())
    for relation_name in TopologicalSorter(
        {view: get_view_dependencies(sql) for view, sql in views.items()}
    ).static_order():
        if relation_name in views:
            warehouse.create_view(relation_name, views[relation_name])


def count_differing_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return a single row with the size of the inputs' symmetric difference, counting duplicates.

    Rows are compared by a null-aware 64-bit digest, so only digests are shuffled.
    """
    if left_df.dtypes != right_df.dtypes:
        raise ValueError(
            f"Cannot compare columns {left_df.dtypes} with {right_df.dtypes}"
        )
    digest = row_digest(left_df.columns).alias("digest")
    signed_df = left_df.select(digest, F.lit(1).alias("sign")).union(
        right_df.select(digest, F.lit(-1))
    )
    count_diffs_df = signed_df.groupBy("digest").agg(F.sum("sign").alias("balance"))
    return count_diffs_df.selectExpr("coalesce(sum(abs(balance)), 0) AS differing_rows")


def get_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the total size in bytes of each table's current data files, without opening them."""
    size_dfs = [
        create_local_df(
            warehouse.spark,
            [],
            "schema_name STRING, table_name STRING, size_bytes BIGINT",
        )
    ]
    for name in warehouse.names():
        relation = warehouse.describe(name)
        if not relation.view:
            folders = (
                list(relation.partitions.values())
                if relation.partition_column
                else [relation.location]
            )
            files_df = warehouse.spark.read.format("binaryFile").load(folders)
            size_dfs.append(
                files_df.agg(
                    *map(F.lit, name.split(".")), F.expr("coalesce(sum(length), 0)")
                )
            )
    return reduce(DataFrame.union, size_dfs).orderBy("schema_name", "table_name")
