"""Graph queries: commit ancestry and author identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from commitlake.graph import ancestry, identities, merges
from commitlake.queries.inputs import commits
from commitlake.sources.tables import read_table


def dq_missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent commits that are referenced but missing from every snapshot."""
    return ancestry.find_missing_parents(read_table(spark, data_dir, "commit_docs"))


def commit_history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each commit's oldest known ancestor and its depth along the first-parent chain."""
    return ancestry.compute_history_depth(read_table(spark, data_dir, "commit_docs"))


def merge_commit_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the commits each multi-parent merge introduces: ancestors not reachable from its first parent."""
    return merges.compute_merge_sizes(read_table(spark, data_dir, "commit_docs"))


def author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve emails connected by shared author names into one identity per person."""
    return identities.resolve_author_identities(commits(spark, data_dir))
