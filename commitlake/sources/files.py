"""Lightweight metadata operations on any Hadoop file system (local, HDFS or an object store)."""

import bisect
import itertools
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder, named relative to the folder that was searched."""

    name: str
    is_file: bool
    modified: datetime


class Folder:
    """A handle to a folder that may not exist yet. Existing entries are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(path)
        self._system = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(root_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._system.exists(self._hadoop_path(self / name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._system.getContentSummary(
            self._hadoop_path(self / name)
        ).getLength()

    def find(self, pattern: str) -> list[FileEntry]:
        """Return the entries that match a glob pattern, sorted by name."""
        return [
            self._entry(status)
            for status in self._system.globStatus(self._hadoop_path(self / pattern))
            or []
        ]

    def move(self, source: str, target: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target exists or the rename fails."""
        destination = self._hadoop_path(self / target)
        self._system.mkdirs(destination.getParent())
        if self.exists(target) or not self._system.rename(
            self._hadoop_path(self / source), destination
        ):
            raise FileExistsError(f"Cannot move {self / source} to {self / target}")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it on exit."""
        temp_path = self._hadoop_path(self / f"run-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._system.delete(temp_path, True)

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Atomically create a small JSON file by writing a temporary file and renaming it."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._system.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(bytearray(json.dumps(value, indent=1).encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def _entry(self, status) -> FileEntry:
        name = status.getPath().toString().removeprefix(self / "")
        return FileEntry(
            name,
            status.isFile(),
            datetime.fromtimestamp(status.getModificationTime() / 1000, UTC),
        )


class Journal:
    """Stores a small state value as versioned JSON files. The highest version is current. Assumes a single writer."""

    def __init__(self, folder: Folder, name: str):
        self._folder = folder
        self._name = name

    def latest(self) -> Any:
        """Return the latest state, or None if the journal is empty."""
        latest_version = self._length()
        return (
            self._folder.read_json(self._file(latest_version))
            if latest_version
            else None
        )

    def record(self, state: Any) -> None:
        """Atomically commit ``state`` as the next version."""
        self._folder.create_json(self._file(self._length() + 1), state)

    def _file(self, version: int) -> str:
        return f"{self._name}/{version:010d}.json"

    def _length(self) -> int:
        """Return the latest version number, using binary search to avoid listing a long journal."""

        def is_unused(version: int) -> bool:
            return not self._folder.exists(self._file(version))

        upper_bound = next(
            filter(is_unused, (1 << power for power in itertools.count()))
        )
        return (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
