"""Shared query inputs: the default as-of timestamp and scratch lakes built on the input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from commitlake.concurrency import run_concurrently
from commitlake.lake import RAW_TABLE, Lake
from commitlake.operators.features import engineer_features
from commitlake.plans import modelling
from commitlake.sources.tables import read_table, table_path

# Default as-of timestamp for queries, fixed so that results are reproducible.
AS_OF = datetime(2025, 7, 1, tzinfo=UTC)


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened commits table."""
    return read_table(spark, data_dir, "commit_rows")


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened commits with feature and label columns."""
    return engineer_features(commits(spark, data_dir))


def create_lake_over_commits(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake whose raw table links to the flattened commits without copying them."""
    lake = Lake.scratch(spark)
    lake.warehouse.link(
        RAW_TABLE, table_path(data_dir, "commit_rows"), commits(spark, data_dir).schema
    )
    return lake


def create_populated_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with a copy of the flattened commits and build all downstream layers."""
    lake = Lake.scratch(spark)
    lake.warehouse.replace(RAW_TABLE, commits(spark, data_dir))
    return build_layers(lake)


def build_layers(lake: Lake) -> Lake:
    """Build the staging layer, mart and feature table from the lake's raw table."""
    run_concurrently(
        lake.spark,
        lambda: modelling.build_mart(lake.warehouse),
        lambda: modelling.build_features(lake.warehouse, sources=[RAW_TABLE]),
    )
    return lake
