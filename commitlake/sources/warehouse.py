"""Parquet tables and views in the Spark catalog that keep their data if an overwrite fails.

``INSERT OVERWRITE`` deletes a Parquet table's data before writing the new rows. This module writes to a new
folder first and then updates the table location. The location is also recorded alongside the data, so a new
session can find the warehouse with or without a metastore. Each table supports one writer at a time.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Table
from pyspark.sql.types import StructType

from commitlake.errors import LakeError, RelationNotFoundError
from commitlake.sources.files import Folder, Journal

_RELATION_NAME_PATTERN = re.compile(r"[a-z]\w*\.[a-z]\w*")
_RELATION_PLACEHOLDER_PATTERN = re.compile(rf"\{{({_RELATION_NAME_PATTERN.pattern})\}}")
# Comment prefix that marks catalog entries created by a warehouse; other entries are never modified.
_OWNER_PREFIX = "commitlake state "


@dataclass(frozen=True)
class Relation:
    """The current state of a table or view."""

    columns: str | None = None
    location: str | None = None
    partition_column: str | None = None
    partitions: dict[str, str] = field(default_factory=dict)
    view: str | None = None
    # Progress of an incremental job, committed atomically with the data.
    progress: dict = field(default_factory=dict)

    @property
    def stamp(self) -> str:
        """Fingerprint of this state, stored as the catalog entry's comment."""
        return _OWNER_PREFIX + hashlib.sha1(repr(self).encode()).hexdigest()


class Warehouse:
    """Manages relations named ``namespace.name`` under ``root``.

    ``prefix`` is prepended to each catalog namespace so that multiple warehouses can share a session.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self._root = Folder(spark, root)
        self._prefix = prefix

    def create_namespace(self, namespace: str) -> None:
        """Create a namespace and its folder if they do not exist."""
        folder = _quote_sql_string(self._root / namespace)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.catalog_name(namespace)} LOCATION {folder}"
        )

    def has_namespace(self, namespace: str) -> bool:
        """Return whether the namespace was created by this or an earlier session."""
        return self._root.exists(namespace)

    def names(self) -> list[str]:
        """Return the sorted names of all tables and views."""
        journals = [entry.name.split("/") for entry in self._root.find("*/*/_journal")]
        return sorted(
            filter(
                self.exists, (f"{namespace}.{name}" for namespace, name, _ in journals)
            )
        )

    def exists(self, name: str) -> bool:
        """Return whether a table or view with this name has been published."""
        return self._journal(name).latest() is not None

    def describe(self, name: str) -> Relation:
        """Return the current state of a relation."""
        state = self._journal(name).latest()
        if state is None:
            raise RelationNotFoundError(
                f"The warehouse at {self._root.path} has no {name}"
            )
        return Relation(**state)

    def progress(self, name: str) -> dict:
        """Return the progress recorded by the job that maintains ``name``; empty before its first run."""
        return (self._journal(name).latest() or {}).get("progress", {})

    def catalog_name(self, name: str) -> str:
        """Return the prefixed, quoted SQL identifier of a relation or namespace."""
        return ".".join(f"`{part}`" for part in (self._prefix + name).split("."))

    def path(self, name: str, child: str) -> str:
        """Return the path of ``child`` inside the folder of relation ``name``."""
        return self._root / f"{_relation_folder(name)}/{child}"

    def unused_folders(self, name: str) -> list[str]:
        """List a table's unreferenced folders from superseded, failed or in-progress writes.

        The warehouse never deletes them because it cannot tell whether they still have active readers.
        """
        relation = self.describe(name)
        in_use = {
            relation.location,
            *(folder.rpartition("/")[0] for folder in relation.partitions.values()),
        }
        version_folders = (
            self._root / entry.name
            for entry in self._root.find(f"{_relation_folder(name)}/rows-*")
        )
        return [folder for folder in version_folders if folder not in in_use]

    def replaced_partitions(self, name: str) -> list[str]:
        """List superseded partition folders from writes that still have other partitions in use."""
        in_use = set(self.describe(name).partitions.values())
        active_versions = {folder.rpartition("/")[0] for folder in in_use}
        partition_folders = (
            self._root / entry.name
            for entry in self._root.find(f"{_relation_folder(name)}/rows-*/*=*")
        )
        return [
            folder
            for folder in partition_folders
            if folder not in in_use and folder.rpartition("/")[0] in active_versions
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a relation. The result stays readable after the relation is replaced."""
        relation = self.describe(name)
        self._register(name, relation)
        df = self.spark.table(self.catalog_name(name))
        # Restore the column order, since the catalog moves the partition column to the end.
        return (
            df.select(*StructType.fromDDL(relation.columns).names)
            if relation.partition_column
            else df
        )

    def attach(self) -> None:
        """Register every relation in this session's catalog so it can be queried with SQL."""
        for name in self.names():
            self._register(name, self.describe(name))

    def replace(
        self, name: str, df: DataFrame, progress: dict | None = None
    ) -> DataFrame:
        """Overwrite a table's data and schema and return the stored table. ``df`` may read the previous version."""
        location = self.path(name, f"rows-{uuid.uuid4().hex}")
        df.write.parquet(location)
        self._publish(
            name,
            Relation(_to_nullable_ddl(df.schema), location, progress=progress or {}),
        )
        return self.spark.table(self.catalog_name(name))

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        replaced_values: Iterable = (),
        progress: dict | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``replaced_values``.

        The remaining partitions are not rewritten. ``partition_column`` must not contain null or empty values.
        """
        version_folder = f"{_relation_folder(name)}/rows-{uuid.uuid4().hex}"
        df.write.partitionBy(partition_column).parquet(self._root / version_folder)
        values_to_drop = {str(value) for value in replaced_values}
        existing_partitions = (
            self.describe(name).partitions if self.exists(name) else {}
        )
        partitions = {
            value: location
            for value, location in existing_partitions.items()
            if value not in values_to_drop
        }
        for entry in self._root.find(f"{version_folder}/{partition_column}=*"):
            partitions[unquote(entry.name.rpartition("=")[2])] = self._root / entry.name
        base_path = self.path(name, "partitioned")
        self._publish(
            name,
            Relation(
                _to_nullable_ddl(df.schema),
                base_path,
                partition_column,
                partitions,
                progress=progress or {},
            ),
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if it does not exist."""
        if not self.exists(name):
            self.replace(name, df)
            return
        relation = self.describe(name)
        if relation.partition_column or relation.columns != _to_nullable_ddl(df.schema):
            raise ValueError(
                f"{name} is partitioned or has other columns than the rows to append"
            )
        df.write.mode("append").parquet(relation.location)

    def link(self, name: str, location: str, schema: StructType) -> None:
        """Publish externally written Parquet data as a table without copying it."""
        self._publish(
            name, Relation(_to_nullable_ddl(schema), Folder(self.spark, location).path)
        )

    def create_view(self, name: str, sql: str) -> DataFrame:
        """Create or replace a view. ``sql`` references other relations with placeholders such as ``{raw.commits}``."""
        view = Relation(view=sql)
        self._register(name, view)
        if self._journal(name).latest() != asdict(view):
            self._journal(name).record(asdict(view))
        return self.spark.table(self.catalog_name(name))

    def _journal(self, name: str) -> Journal:
        return Journal(self._root, f"{_relation_folder(name)}/_journal")

    def _publish(self, name: str, relation: Relation) -> None:
        previous_state = (
            self._journal(name).latest() if relation.partition_column else None
        )
        self._journal(name).record(asdict(relation))
        self._register(name, relation, previous_state and Relation(**previous_state))

    def _register(
        self, name: str, relation: Relation, previous: Relation | None = None
    ) -> None:
        """Sync the catalog with ``relation``. The entry's comment identifies the currently registered state."""
        for dependency in get_view_dependencies(relation.view or ""):
            self._register(dependency, self.describe(dependency))
        catalog = self.spark.catalog
        target = self.catalog_name(name)
        entry = catalog.getTable(target) if catalog.tableExists(target) else None
        if entry is None:
            self.create_namespace(name.partition(".")[0])
        elif entry.description == relation.stamp:
            catalog.refreshTable(target)
            return
        elif not (entry.description or "").startswith(_OWNER_PREFIX):
            raise LakeError(
                f"The catalog already has a {target} that does not belong to a warehouse"
            )
        elif not self._can_alter(entry, target, relation, previous):
            # Tables are external, so dropping one keeps its files. It is briefly unavailable to other sessions.
            self.spark.sql(
                f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {target}"
            )
            entry = None

        if relation.view:
            sql = _RELATION_PLACEHOLDER_PATTERN.sub(
                lambda match: self.catalog_name(match[1]), relation.view
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {target} COMMENT '{relation.stamp}' AS {sql}"
            )
            return
        location_clause = f"LOCATION {_quote_sql_string(relation.location)}"
        partition_column = relation.partition_column
        if entry is None:
            partition_clause = (
                f"PARTITIONED BY ({partition_column})" if partition_column else ""
            )
            self.spark.sql(
                f"CREATE TABLE {target} ({relation.columns}) USING parquet {partition_clause} {location_clause} COMMENT '{_OWNER_PREFIX}'"
            )
        elif not partition_column:
            self.spark.sql(f"ALTER TABLE {target} SET {location_clause}")
        self._alter_partitions(
            target,
            relation,
            shown=previous.partitions if entry and partition_column else {},
        )
        self.spark.sql(f"COMMENT ON TABLE {target} IS '{relation.stamp}'")

    def _can_alter(
        self, entry: Table, target: str, relation: Relation, previous: Relation | None
    ) -> bool:
        """Return whether a catalog entry is structurally compatible with ``relation`` and its partitions, if any, are known."""
        if relation.view or entry.tableType == "VIEW":
            return bool(relation.view) and entry.tableType == "VIEW"
        if relation.partition_column:
            signature = relation.columns, relation.partition_column, entry.description
            return previous is not None and signature == (
                previous.columns,
                previous.partition_column,
                previous.stamp,
            )
        return _to_nullable_ddl(self.spark.table(target).schema) == relation.columns

    def _alter_partitions(
        self, target: str, relation: Relation, shown: dict[str, str]
    ) -> None:
        """Add, relocate or drop only the partitions that differ between ``relation`` and the catalog (``shown``)."""
        desired = relation.partitions
        specs = {
            value: f"PARTITION ({relation.partition_column} = {_quote_sql_string(value)})"
            for value in shown | desired
        }
        if to_add := [
            f"{specs[value]} LOCATION {_quote_sql_string(desired[value])}"
            for value in desired.keys() - shown
        ]:
            self.spark.sql(f"ALTER TABLE {target} ADD {' '.join(to_add)}")
        for value in (
            value for value in desired.keys() & shown if desired[value] != shown[value]
        ):
            self.spark.sql(
                f"ALTER TABLE {target} {specs[value]} SET LOCATION {_quote_sql_string(desired[value])}"
            )
        if to_drop := [specs[value] for value in shown.keys() - desired]:
            self.spark.sql(f"ALTER TABLE {target} DROP {', '.join(to_drop)}")


def get_view_dependencies(sql: str) -> list[str]:
    """Return the names of the relations referenced in a view's SQL."""
    return _RELATION_PLACEHOLDER_PATTERN.findall(sql)


def _relation_folder(name: str) -> str:
    if not _RELATION_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"Expected a name like raw.commits, got {name!r}")
    return name.replace(".", "/")


def _to_nullable_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
