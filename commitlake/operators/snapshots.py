"""Statistics, diffs and commit history for raw snapshots. Inputs are nested documents with their ``object_name``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.operators.cleaning import clean_documents, parent_count
from commitlake.operators.lookup import LookupTable
from commitlake.operators.profiles import with_merge_shares
from commitlake.operators.skew import running_max
from commitlake.scratch import materialize

# History table columns populated from a commit's latest document.
_CURRENT_COLUMNS = (
    "record_id",
    "source_repository",
    "author_name",
    "author_email",
    "author_date",
    "commit_message",
    "comment_count",
    "num_parents",
)
HISTORY_COLUMNS = (
    "commit_sha",
    *_CURRENT_COLUMNS,
    "first_snapshot",
    "last_snapshot",
    "snapshots",
)


def compute_snapshot_statistics(documents_df: DataFrame) -> DataFrame:
    """Count commits per snapshot and repository, and attach snapshot-level totals and merge percentages."""
    grouped = documents_df.groupBy(
        "object_name", F.expr("coalesce(source_repository, 'unknown') AS repository")
    )
    count_exprs = [
        F.count("*").alias("commits"),
        F.count_if(parent_count() > 1).alias("merges"),
    ]
    repository_counts_df = materialize(grouped.agg(*count_exprs))
    totals_df = repository_counts_df.groupBy("object_name").agg(
        F.sum("commits").alias("total_commits"),
        F.sum("merges").alias("merge_commits"),
        F.count("*").alias("repositories"),
    )
    snapshot_lookup = LookupTable(
        with_merge_shares(totals_df), ["object_name"], load="repositories"
    )
    return snapshot_lookup.attach_to(repository_counts_df, salt=["repository"]).select(
        "object_name",
        "repository",
        "commits",
        "total_commits",
        "merge_commits",
        "regular_commits",
        "merge_pct",
        "regular_pct",
        "repositories",
    )


def diff_snapshots(listing_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Count the commits added, dropped, kept and changed in each listed snapshot versus the previous one by name.

    Each document is joined to its own snapshot as the current side and to the next as the previous side, so a
    single shuffle compares all consecutive pairs.
    """
    name_col = F.col("object_name")
    pairs_df = running_max(
        listing_df.select(name_col),
        {"previous_object": name_col},
        [],
        [name_col],
        include_current=False,
    )
    unpivoted_pairs_df = pairs_df.selectExpr(
        "object_name AS compared",
        "stack(2, object_name, true, previous_object, false) AS (object_name, is_current)",
    )
    commits_df = documents_df.filter("sha IS NOT NULL").selectExpr(
        "object_name", "sha", "coalesce(commit.comment_count, 0) AS comments"
    )
    comparison_df = (
        LookupTable(unpivoted_pairs_df, ["object_name"])
        .attach_to(commits_df, how="inner")
        .groupBy("compared", "sha")
        .agg(
            F.expr("max(comments) FILTER (WHERE is_current) AS now"),
            F.expr("max(comments) FILTER (WHERE NOT is_current) AS before"),
        )
    )
    changes_df = comparison_df.groupBy(F.col("compared").alias("object_name")).agg(
        F.expr("count_if(before IS NULL) AS added"),
        F.expr("count_if(now IS NULL) AS dropped"),
        F.expr("count(now, before) AS kept"),
        F.expr("count_if(now != before) AS comments_changed"),
    )
    return pairs_df.join(changes_df, "object_name", "left").fillna(0)


def merge_history(
    documents_df: DataFrame, history_df: DataFrame | None = None
) -> DataFrame:
    """Upsert a small batch of snapshots not yet in ``history_df``, returning one history row per commit.

    Each commit takes its values from its last document in the latest snapshot that contains it. This requires one
    shuffle, and the result does not depend on how snapshots are batched or ordered.
    """
    records_df = clean_documents(
        documents_df.filter("sha IS NOT NULL"), keep=["record_id", "object_name"]
    ).selectExpr(
        "commit_sha",
        *_CURRENT_COLUMNS,
        "object_name",
        "object_name AS first_snapshot",
        "object_name AS last_snapshot",
        "0L AS snapshots",
    )
    if history_df is not None:
        records_df = records_df.unionByName(history_df, allowMissingColumns=True)
    recency_key = F.struct(snapshot_sort_key("last_snapshot"), "record_id")
    merged_df = records_df.groupBy("commit_sha").agg(
        F.max_by(F.struct(*_CURRENT_COLUMNS, "last_snapshot"), recency_key).alias(
            "newest"
        ),
        F.min_by("first_snapshot", snapshot_sort_key("first_snapshot")).alias(
            "first_snapshot"
        ),
        (F.sum("snapshots") + F.size(F.collect_set("object_name"))).alias("snapshots"),
    )
    return merged_df.select("*", "newest.*").select(*HISTORY_COLUMNS)


def snapshot_sort_key(name_col: str) -> Column:
    """Return a key that sorts snapshot names by the timestamp after their prefix, then by full name."""
    return F.expr(
        f"struct(substring({name_col}, instr({name_col}, '/') + 1) AS taken, {name_col} AS name)"
    )
