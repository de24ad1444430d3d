"""Completeness of the ingested commit history: missing parents and the ancestry depth of each commit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.graph.commit_graph import (
    build_first_parent_links,
    assign_node_ids,
    build_parent_edges,
)
from commitlake.graph.parent_walks import BLOCK_SIZE, ParentTraversal
from commitlake.operators.lookup import LookupTable


def find_missing_parents(documents_df: DataFrame) -> DataFrame:
    """Return parent SHAs that have no commit document, with their child count and smallest child SHA.

    Each document also emits its own SHA with a null child, so an aggregation can identify the SHAs that exist.
    This avoids a skewed join, which would send all children of one parent to a single task.
    """
    references_df = documents_df.filter("sha IS NOT NULL").selectExpr(
        "sha",
        "posexplode(array(sha) || coalesce(parents.sha, array())) AS (position, parent_sha)",
    )
    edges_df = references_df.filter("parent_sha IS NOT NULL").selectExpr(
        "parent_sha", "if(position = 0, NULL, sha) AS child"
    )
    sha_stats_df = (
        edges_df.distinct()
        .groupBy("parent_sha")
        .agg(
            F.count("child").alias("children"),
            F.min("child").alias("first_child"),
            F.bool_or(F.isnull("child")).alias("is_held"),
        )
    )
    return sha_stats_df.filter("NOT is_held").drop("is_held")


def compute_history_depth(
    documents_df: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Traverse each commit's first-parent chain within its repository to the oldest known ancestor.

    ``complete`` is true if that ancestor is a true root commit. All results are null if the chain enters a cycle.
    """
    commits_df = assign_node_ids(documents_df, block_size)
    first_parent_edges_df = build_parent_edges(
        commits_df.withColumn("parents", F.slice("parents", 1, 1))
    )
    traversal = ParentTraversal(
        build_first_parent_links(commits_df, first_parent_edges_df), block_size
    )
    roots_df = commits_df.join(traversal.root_nodes(), "node").selectExpr(
        "node AS root",
        "commit_sha AS root_sha",
        "coalesce(array_size(parents) = 0, false) AS complete",
    )
    # The join key can be skewed: all commits in a repository may share one root.
    enriched_df = (
        LookupTable(roots_df, ["root"])
        .attach_to(traversal.roots(), salt=["node"])
        .join(commits_df, "node")
    )
    return enriched_df.select(
        "source_repository", "commit_sha", "root_sha", "depth", "complete"
    )
