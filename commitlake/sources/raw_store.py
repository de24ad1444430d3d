"""Raw storage layer: one snapshot of nested commit documents per ingestion run.

Snapshots are named ``<prefix>/YYYY-MM-DD/HH-MM-SS``. They are stored either as JSON files or in a pair of
tables; jobs access both backends through ``SnapshotStore``.
"""

import itertools
import uuid
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from commitlake import schemas
from commitlake.concurrency import parallel_map
from commitlake.errors import CorruptSnapshotError, SnapshotNotFoundError
from commitlake.functions.columns import evaluate_once
from commitlake.functions.strict_json import extract_json_objects, with_strict_json
from commitlake.operators.lookup import LookupTable
from commitlake.operators.skew import running_sum
from commitlake.scratch import materialize
from commitlake.sources.files import Folder, Journal
from commitlake.sources.json_arrays import read_array_chunks
from commitlake.sources.tables import BYTES_PER_BATCH, read_table, create_local_df

# Prefixes of loadable snapshots, in order of preference.
CURRENT_PREFIX = "github-commits-multi/"
LEGACY_PREFIX = "github-commits/"

# Parsing needs many times the input size in memory, so array files above this threshold are split into chunks first.
WHOLE_FILE_BYTES = 4 << 20

# Success marker: a folder only counts as a snapshot once this file exists.
_LANDED_MARKER = "_LANDED"
_COMMITS_PARTITION = f"kind={schemas.COMMITS}"
# Contains one subfolder per snapshot revision.
_REVISED = "_revised"
# Parents are cast after reading: one malformed entry would make the JSON reader drop the rest of the document.
_STORED_DOCUMENT_SCHEMA = f"""
    sha STRING, commit {schemas.COMMIT_TYPE}, parents VARIANT, source_repository STRING, ingestion_timestamp STRING"""
_SNAPSHOT_TIME_FORMAT = "%Y-%m-%d/%H-%M-%S"
# Epoch for the record IDs of file-based snapshots. Each second has ID ranges for eight snapshots; if there is only
# one snapshot in that second, it can use all IDs up to the start of the next one.
_ID_EPOCH = datetime(2000, 1, 1)
IDS_PER_RANGE, _RANGES_PER_SECOND = 1 << 29, 8


@dataclass(frozen=True)
class LandingResult:
    """Result of an ingestion run: the snapshot name and counts of commits, actual merges and failed requests."""

    name: str
    commits: int
    merges: int
    failures: int


class SnapshotStore(Protocol):
    """Read access to snapshots."""

    def listing(self) -> DataFrame:
        """Return the ``object_name`` and ``last_modified`` of every complete snapshot."""

    def read(self, names: Sequence[str]) -> DataFrame:
        """Read documents from the given snapshots only, including their ``object_name``."""

    def read_numbered(self, names: Sequence[str]) -> DataFrame:
        """Like ``read``, but include a ``record_id`` that is unique across snapshots and stable across reads."""


def list_loadable_snapshots(store: SnapshotStore) -> DataFrame:
    """List the snapshots under the current or legacy prefix."""
    name = F.col("object_name")
    return store.listing().filter(
        name.startswith(CURRENT_PREFIX) | name.startswith(LEGACY_PREFIX)
    )


def get_latest_snapshot(store: SnapshotStore) -> str:
    """Return the name of the most recently written snapshot, always preferring the current prefix to the legacy one."""
    name = F.col("object_name")
    sort_order = [
        name.startswith(CURRENT_PREFIX).desc(),
        F.desc("last_modified"),
        name.desc(),
    ]
    latest = list_loadable_snapshots(store).orderBy(*sort_order).select(name).first()
    if latest is None:
        raise SnapshotNotFoundError(
            f"No snapshot under {CURRENT_PREFIX} or {LEGACY_PREFIX}"
        )
    return latest.object_name


@dataclass(frozen=True)
class SnapshotTables:
    """A raw store backed by the input tables ``snapshot_objects`` and ``commit_docs``."""

    spark: SparkSession
    data_dir: str

    def listing(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "snapshot_objects")

    def read(self, names: Sequence[str]) -> DataFrame:
        return read_table(self.spark, self.data_dir, "commit_docs").filter(
            F.col("object_name").isin(*names)
        )

    def read_numbered(self, names: Sequence[str]) -> DataFrame:
        return self.read(names)


class SnapshotFolder:
    """A raw store backed by JSON files.

    A name ending in ``.json`` refers to a single JSON array file. New snapshots are folders of JSON Lines
    instead, which tasks can write and read in parallel. A revised snapshot is read from the folder recorded in the
    revision journal.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self._journal = Journal(self._root, "_revisions")

    def listing(self) -> DataFrame:
        array_files = [
            (entry.name, entry.modified)
            for entry in self._root.find("*/*/*.json")
            if entry.is_file
        ]
        markers = self._root.find(f"*/*/*/{_LANDED_MARKER}")
        folders = [
            (marker.name.rpartition("/")[0], marker.modified) for marker in markers
        ]
        revised = [
            (name, datetime.fromisoformat(revision["modified"]))
            for name, revision in self._revisions().items()
        ]
        return create_local_df(
            self.spark,
            dict(array_files + folders + revised).items(),
            schemas.TABLE_SCHEMAS["snapshot_objects"],
        )

    def read(self, names: Sequence[str]) -> DataFrame:
        """Read snapshots, raising ``CorruptSnapshotError`` if any is corrupt. Non-object array elements get null fields."""
        return _parse_documents(self.texts(names)).drop("split", "place")

    def read_numbered(self, names: Sequence[str]) -> DataFrame:
        """Read snapshots with record IDs ordered by the timestamp in the snapshot name, then by file and document."""
        documents_df = materialize(_parse_documents(self.texts(names)))
        split_key = ["object_name", "split"]
        splits_df = documents_df.groupBy(split_key).agg(
            F.min("place").alias("first_place"), F.count("*").alias("documents")
        )
        cumulative_df = running_sum(
            splits_df,
            {"earlier": F.col("documents")},
            ["object_name"],
            ["split"],
            include_current=False,
        )
        first_ids = [(name, _first_record_id(name)) for name in names]
        ranges_df = create_local_df(
            self.spark, first_ids, "object_name STRING, first BIGINT"
        )
        offsets_df = cumulative_df.join(ranges_df, "object_name").selectExpr(
            *split_key, "documents", "first + earlier - first_place shift"
        )
        joined_df = LookupTable(offsets_df, split_key, load="documents").attach_to(
            documents_df, salt=["place"]
        )
        return joined_df.selectExpr(
            "place + shift AS record_id", *documents_df.drop("split", "place").columns
        )

    def stream(self) -> DataFrame:
        """Stream the documents landed by past and future ingestion runs.

        A run's files appear only when its write completes. A stream cannot number rows, so ``record_id`` is null.
        """
        reader = self.spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        landed_df = reader.text(
            self._root / f"{CURRENT_PREFIX}*/*/{_COMMITS_PARTITION}"
        ).select(_snapshot_name(), "value")
        return _parse_documents(landed_df).selectExpr("bigint(NULL) AS record_id", "*")

    def land(self, lines_df: DataFrame, now: datetime) -> LandingResult:
        """Write an ingestion run's JSON lines, partitioned by ``kind``, to a new folder named after ``now``.

        The folder becomes a snapshot only if the write completes and contains at least one commit.
        """
        observation = Observation()
        name = self._free_name(
            CURRENT_PREFIX + now.astimezone(UTC).strftime(_SNAPSHOT_TIME_FORMAT)
        )
        counts = [
            F.count_if(F.col("kind") == kind).alias(kind)
            for kind in (schemas.COMMITS, schemas.FAILURES)
        ]
        merge_count = F.expr("count_if(array_size(document.parents) > 1) AS merges")
        lines_df.observe(observation, *counts, merge_count).select(
            "kind", "line"
        ).write.partitionBy("kind").text(self._root / name)
        result = LandingResult(name, **observation.get)
        if result.commits:
            size_bytes = self._root.size(f"{name}/{_COMMITS_PARTITION}")
            self._root.create_json(
                f"{name}/{_LANDED_MARKER}", {**asdict(result), "bytes": size_bytes}
            )
        return result

    def failures(self, result: LandingResult) -> DataFrame:
        """Return the failed requests of an ingestion run."""
        folders = (
            [self._root / f"{result.name}/kind={schemas.FAILURES}"]
            if result.failures
            else []
        )
        return self.spark.read.schema(schemas.FAILURE_SCHEMA).json(folders)

    def revise(self, json_by_snapshot: Mapping[str, DataFrame], now: datetime) -> None:
        """Atomically replace the contents of the given snapshots with the documents in ``value``.

        Existing snapshots keep their name and modification time; new ones use ``now``. Superseded files are not
        deleted (see ``replaced_paths``). Revisions are not included in ``stream``.
        """
        listing = self.listing().toArrow().to_pydict()
        modified_times = dict(
            zip(listing["object_name"], listing["last_modified"], strict=True)
        )

        def write_revision(name: str) -> tuple[str, dict]:
            folder = f"{_REVISED}/{uuid.uuid4().hex}"
            json_by_snapshot[name].select("value").write.text(self._root / folder)
            modified_at = modified_times.get(name, now).isoformat()
            return name, {
                "folder": folder,
                "bytes": self._root.size(folder),
                "modified": modified_at,
            }

        self._journal.record(
            self._revisions()
            | dict(parallel_map(self.spark, write_revision, json_by_snapshot))
        )

    def replaced_paths(self) -> list[str]:
        """List the data files and folders superseded by revisions or orphaned by failed revisions."""
        revisions = self._revisions()
        in_use = {revision["folder"] for revision in revisions.values()}
        landed = [
            entry.name
            for pattern in ("*/*/*.json", f"*/*/*/{_COMMITS_PARTITION}")
            for entry in self._root.find(pattern)
        ]
        replaced = [
            path
            for path in landed
            if path.removesuffix(f"/{_COMMITS_PARTITION}") in revisions
        ]
        unreferenced = [
            entry.name
            for entry in self._root.find(f"{_REVISED}/*")
            if entry.name not in in_use
        ]
        return [self._root / path for path in replaced + unreferenced]

    def texts(self, names: Sequence[str]) -> DataFrame:
        """Return each document's raw JSON as ``value``, with its file ``split`` and its position there (``place``)."""
        revisions = self._revisions()
        landed_df = self._landed_texts(
            [name for name in names if name not in revisions]
        )
        folders = {
            name: revisions[name]["folder"] for name in names if name in revisions
        }
        if not folders:
            return landed_df
        paths = [
            self._whole(name, folder, revisions[name])
            for name, folder in folders.items()
        ]
        lines_df = self._lines(
            paths, F.substring_index("_metadata.file_path", "/", -3).alias("file")
        )
        # Small enough to broadcast: one row per requested snapshot.
        lookup_df = F.broadcast(
            create_local_df(
                self.spark, folders.items(), "object_name STRING, folder STRING"
            )
        )
        revised_df = lines_df.withColumn(
            "folder", F.substring_index("file", "/", 2)
        ).join(lookup_df, "folder")
        return landed_df.union(revised_df.select(*landed_df.columns))

    def _revisions(self) -> dict[str, dict]:
        return self._journal.latest() or {}

    def _free_name(self, base_name: str) -> str:
        candidates = itertools.chain(
            [base_name],
            (f"{base_name}_{attempt:03d}" for attempt in itertools.count(2)),
        )
        return next(name for name in candidates if not self._root.exists(name))

    def _whole(self, name: str, folder: str, metadata: dict) -> str:
        """Return the path of a snapshot's data folder, raising if it is smaller than the size in ``metadata``."""
        if self._root.size(folder) < metadata.get("bytes", 0):
            raise CorruptSnapshotError(f"Files of {name} are missing or cut off")
        return self._root / folder

    def _lines(self, folders: list[str], source_column: Column) -> DataFrame:
        position = F.monotonically_increasing_id().alias("place")
        return self.spark.read.text(folders).select(
            source_column, _file_split_key(), position, "value"
        )

    def _landed_texts(self, names: Sequence[str]) -> DataFrame:
        markers = {
            name: self._root.read_json(f"{name}/{_LANDED_MARKER}")
            for name in names
            if not name.endswith(".json")
        }
        folders = [
            self._whole(name, f"{name}/{_COMMITS_PARTITION}", marker)
            for name, marker in markers.items()
        ]
        lines_df = self._lines(folders, _snapshot_name())

        files = [name for name in names if name.endswith(".json")]
        if not files:
            return lines_df
        text_without_bom = F.ltrim("text", F.lit("\N{BYTE ORDER MARK}"))
        chunks_df = self._array_chunks(files).withColumn("text", text_without_bom)
        arrays_df = with_strict_json(
            chunks_df, "elements", F.col("text"), "ARRAY<STRING>"
        )
        # An empty chunk in a multi-chunk file indicates an extra comma.
        is_valid = F.expr(
            "every(elements IS NOT NULL) AND (count(*) = 1 OR min(array_size(elements)) > 0) AS intact"
        )
        valid_files = {
            row.object_name
            for row in arrays_df.groupBy("object_name").agg(is_valid).collect()
            if row.intact
        }
        if corrupt_files := sorted(set(files) - valid_files):
            raise CorruptSnapshotError(
                f"Not one complete JSON array: {', '.join(corrupt_files)}"
            )
        elements = F.posexplode(extract_json_objects(F.col("text"), F.col("elements")))
        documents_df = arrays_df.select("object_name", "split", "first", elements)
        return lines_df.union(
            documents_df.selectExpr("object_name", "split", "first + pos", "col")
        )

    def _array_chunks(self, files: Sequence[str]) -> DataFrame:
        """Read array files as small JSON arrays in ``text``, each with its ``split`` and starting index (``first``)."""
        file_sizes = {self._root / name: self._root.size(name) for name in files}
        chunk_dfs = []
        if small_files := [
            path for path, size in file_sizes.items() if size <= WHOLE_FILE_BYTES
        ]:
            whole_files_df = self.spark.read.text(small_files, wholetext=True)
            chunk_dfs.append(
                whole_files_df.select(
                    _snapshot_name(),
                    _file_split_key(),
                    F.expr("0L AS first"),
                    F.col("value").alias("text"),
                )
            )
        if large_files := [
            path for path, size in file_sizes.items() if size > WHOLE_FILE_BYTES
        ]:
            chunked_df = read_array_chunks(self.spark, large_files, _snapshot_name())
            chunk_dfs.append(
                chunked_df.selectExpr(
                    "object_name",
                    "format_string('%020d', start) AS split",
                    "first",
                    "text",
                )
            )
        return reduce(DataFrame.union, chunk_dfs)


def _file_split_key() -> Column:
    """Return a ``split`` string that identifies a row's file split and sorts by file name, then byte offset."""
    return F.expr(
        "format_string('%s %020d', _metadata.file_name, _metadata.file_block_start) AS split"
    )


def _snapshot_name() -> Column:
    """Extract ``object_name`` from a row's source file path."""
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return F.substring_index(
        F.regexp_replace(path, f"/{_COMMITS_PARTITION}/[^/]+$", ""), "/", -3
    ).alias("object_name")


def _parse_documents(json_df: DataFrame) -> DataFrame:
    """Parse the JSON in ``value`` and replace that column with the document's fields."""
    documents_df = json_df.withColumn(
        "document", evaluate_once(F.from_json("value", _STORED_DOCUMENT_SCHEMA))
    )
    # VARIANT cannot hold objects with duplicate keys, so fall back to parsing each parent individually.
    entries = F.from_json("value", "parents ARRAY<STRING>")["parents"]
    fallback_parents = F.transform(
        entries, lambda entry: F.from_json(entry, "sha STRING")
    )
    parents = F.coalesce(
        F.try_variant_get("parents", "$", schemas.PARENTS_TYPE), fallback_parents
    )
    return (
        documents_df.select("*", "document.*")
        .withColumn("parents", parents)
        .drop("value", "document")
    )


def _first_record_id(name: str) -> int:
    """Return a snapshot's first record ID. Names without a timestamp are hashed to a negative ID range."""
    timestamp, _, attempt = name.partition("/")[2].removesuffix(".json").partition("_")
    try:
        epoch_seconds = (
            datetime.strptime(timestamp, _SNAPSHOT_TIME_FORMAT) - _ID_EPOCH
        ) // timedelta(seconds=1)
        # Ranges follow name order: folder, current-prefix file, legacy-prefix file, then folders from later attempts.
        range_index = (
            int(attempt) + 1
            if attempt
            else name.endswith(".json") + name.startswith(LEGACY_PREFIX)
        )
    except ValueError:
        epoch_seconds, range_index = -1 - zlib.crc32(name.encode()) // 4, 0
    return (epoch_seconds * _RANGES_PER_SECOND + range_index) * IDS_PER_RANGE
