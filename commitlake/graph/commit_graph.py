"""Build a commit graph with numeric node IDs, which are far cheaper join keys than repository and SHA."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators.lookup import LookupTable
from commitlake.scratch import materialize


def assign_node_ids(documents_df: DataFrame, block_size: int) -> DataFrame:
    """Deduplicate commits per repository, keeping the latest ``parents``, then assign ``node`` IDs and materialize.

    Related commits arrive together, so assigning IDs in ingestion order preserves locality.
    """
    latest_df = (
        documents_df.filter("sha IS NOT NULL")
        .groupBy("source_repository", F.col("sha").alias("commit_sha"))
        .agg(
            F.max("record_id").alias("record_id"),
            F.max_by("parents.sha", "record_id").alias("parents"),
        )
    )
    block_id = F.expr(f"record_id div {block_size}")
    sorted_df = latest_df.repartition(
        "source_repository", block_id
    ).sortWithinPartitions("source_repository", "record_id")
    return materialize(
        sorted_df.withColumn("node", F.monotonically_increasing_id()).drop("record_id")
    )


def build_parent_edges(commits_df: DataFrame) -> DataFrame:
    """Return ``node``, ``parent`` and ``is_first`` for each parent reference to a commit in the same repository."""
    # Treat null as its own repository by encoding it, since null join keys never match.
    repository_key = "coalesce('/' || source_repository, '') AS repository"
    parent_refs_df = commits_df.selectExpr(
        "node", repository_key, "posexplode(parents) AS (position, commit_sha)"
    )
    parent_lookup = LookupTable(
        commits_df.selectExpr("node AS parent", repository_key, "commit_sha"),
        ["repository", "commit_sha"],
    )
    matched_df = parent_lookup.attach_to(parent_refs_df, salt=["node"], how="inner")
    return matched_df.selectExpr("node", "parent", "position = 0 AS is_first")


def build_first_parent_links(commits_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return every ``node`` with its first ``parent``, or null if that parent is not a known commit."""
    return commits_df.join(edges_df.filter("is_first"), "node", "left").select(
        "node", "parent"
    )
