"""Data lake layout: a raw store, a warehouse, saved models and backups under one root."""

from typing import Self

from pyspark.sql import SparkSession

from commitlake.ml.registry import ModelRegistry
from commitlake.scratch import new_scratch_path
from commitlake.sources.files import Folder
from commitlake.sources.raw_store import SnapshotFolder
from commitlake.sources.warehouse import Warehouse

# The four layers and their namespaces.
NAMESPACES = ("raw", "staging", "analytics")
RAW_TABLE = "raw.commits"
STAGING_TABLE = "staging.stg_commits"
MART_TABLE = "analytics.commit_metrics"
FEATURE_TABLE = "analytics.ml_features"
LAYERS = (RAW_TABLE, STAGING_TABLE, MART_TABLE, FEATURE_TABLE)


class Lake:
    """Access to all data that the jobs store under ``root``, on any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root)
        self.raw_store = SnapshotFolder(spark, self.root / "raw-data")
        self.warehouse = Warehouse(spark, self.root / "warehouse", catalog_prefix)
        self.models = ModelRegistry(spark, self.root / "models")
        self.backups = self.root / "backups"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the shared scratch folder, with isolated catalog namespaces."""
        root = new_scratch_path(spark, "lake")
        return cls(spark, root, catalog_prefix=f"lake_{root[-12:]}_")
