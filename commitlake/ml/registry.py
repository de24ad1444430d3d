"""Model registry for the merge classifier: versioning, promotion and rollback."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from commitlake.errors import ModelNotFoundError
from commitlake.ml.classifier import MergeClassifier
from commitlake.sources.files import Folder, Journal
from commitlake.sources.tables import create_local_df


class ModelRegistry:
    """Stores immutable model versions under ``root``, numbered from 1."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self._journal = Journal(self._root, "_journal")

    @property
    def in_service(self) -> int | None:
        """The active version used for scoring, or None if no version has been promoted."""
        promoted = self._state()["promoted"]
        return promoted[-1] if promoted else None

    def versions(self) -> DataFrame:
        """List each saved version with its run UUID, training row count, data window and whether it is active."""
        active_version = self.in_service
        rows = [
            (
                version,
                entry["run_uuid"],
                entry["train_size"],
                entry.get("window"),
                version == active_version,
            )
            for version, entry in enumerate(self._state()["versions"], start=1)
        ]
        schema = "version INT, run_uuid STRING, train_size BIGINT, data_window STRING, in_service BOOLEAN"
        return create_local_df(self.spark, rows, schema)

    def save(
        self,
        model: MergeClassifier,
        author_stats: DataFrame,
        run_uuid: str | None = None,
        window: tuple[datetime, datetime] | None = None,
    ) -> int:
        """Save a model and a snapshot of its author statistics as a new version, without promoting it.

        Optionally tag the version with its tracked run and the ``window`` in which its training data was loaded.
        """
        folder = uuid.uuid4().hex
        model.save(self.spark, self._root / folder)
        author_stats.write.parquet(self._root / f"{folder}/authors")
        state = self._state()
        iso_interval = window and "/".join(
            timestamp.isoformat() for timestamp in window
        )
        entry = {
            "folder": folder,
            "run_uuid": run_uuid,
            "train_size": model.train_size,
            "window": iso_interval,
        }
        self._journal.record({**state, "versions": [*state["versions"], entry]})
        return len(state["versions"]) + 1

    def promote(self, version: int) -> None:
        """Make a saved version the active one."""
        self._folder(version)
        state = self._state()
        self._journal.record({**state, "promoted": [*state["promoted"], version]})

    def roll_back(self) -> int:
        """Roll back to the previously active version and return its number."""
        state = self._state()
        if len(state["promoted"]) < 2:
            raise ModelNotFoundError("No earlier version has been in service")
        self._journal.record({**state, "promoted": state["promoted"][:-1]})
        return state["promoted"][-2]

    def load(self, version: int | None = None) -> MergeClassifier:
        """Load a saved model, defaulting to the active version."""
        return MergeClassifier.load(self.spark, self._folder(version))

    def load_authors(
        self, version: int | None = None, session: SparkSession | None = None
    ) -> DataFrame:
        """Load the author statistics of a version (default: active). Streaming callers pass their own ``session``."""
        return (session or self.spark).read.parquet(f"{self._folder(version)}/authors")

    def _state(self) -> dict:
        return self._journal.latest() or {"versions": [], "promoted": []}

    def _folder(self, version: int | None) -> str:
        if version is None and (version := self.in_service) is None:
            raise ModelNotFoundError(f"No model is in service under {self._root.path}")
        entries = self._state()["versions"]
        if not 1 <= version <= len(entries):
            raise ModelNotFoundError(
                f"No model version {version} under {self._root.path}"
            )
        return self._root / entries[version - 1]["folder"]
