"""Exact deduplication that avoids shuffling heavily duplicated texts, using only built-in functions.

Texts are duplicates if their SHA-256 digests match after lowercasing ASCII letters.
The row with the largest ``doc_id`` in each duplicate group is kept.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.llm.documents import with_row_struct, deduplicate_by_key, row_hash
from commitlake.operators.skew import tree_aggregation_key
from commitlake.scratch import materialize

# A digest is guaranteed to be detected as a heavy hitter if its share of rows exceeds 6 / MAX_COUNTERS.
MAX_COUNTERS = 12_000


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the text with ASCII letters lowercased. Null is treated as empty."""
    text = F.coalesce(text, F.lit(""))
    # ``lower`` is much faster but also changes non-ASCII letters, so use it only for pure ASCII text.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text))
    return F.sha2(
        lowered.otherwise(
            F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
        ),
        256,
    )


def mark_exact_duplicates(
    documents: DataFrame, num_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, a ``kept`` flag and ``text_sha256``.

    Heavy hitters are resolved with a broadcast join; only the remaining rows are shuffled. ``num_counters`` affects
    which path a row takes, but never its result.

    Null and empty texts form one group, and long texts are compared in full. Null ids rank last. Duplicate rows
    are each counted and returned, and rows that tie on the largest id are all marked as kept. Empty input returns
    no rows. Other columns are ignored regardless of name.
    """
    digests = _compute_digests(documents)
    joined = digests.join(
        F.broadcast(find_heavy_hitters(digests, num_counters)), "text_sha256", "left"
    )
    digest_window = Window.partitionBy("text_sha256")
    infrequent = joined.filter("group_size IS NULL").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    marked = joined.filter("group_size IS NOT NULL").unionByName(infrequent)
    return marked.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, num_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Keep one row per distinct text, preserving all columns regardless of name.

    Duplicates of heavy hitters are dropped map-side, before the shuffle. Edge cases are handled as in
    ``mark_exact_duplicates``, except that exactly one row is kept when rows are identical or tie on the id.
    """
    hot_keys = find_heavy_hitters(_compute_digests(documents), num_counters)
    rows = with_row_struct(
        documents, "doc_id", text_digest(F.col("text")).alias("text_sha256")
    )
    filtered = rows.join(F.broadcast(hot_keys), "text_sha256", "left").filter(
        "group_size IS NULL OR doc_id <=> keep_id"
    )
    return deduplicate_by_key(
        filtered, "text_sha256", F.desc("doc_id"), row_hash()
    ).select("row.*")


def find_heavy_hitters(
    digests: DataFrame, num_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return up to ``num_counters`` frequent ``text_sha256`` values with their exact ``keep_id`` and ``group_size``.

    Each task builds a fixed-size Misra-Gries sketch, and the sketches are merged in a two-level tree aggregation.
    Spark's ``approx_top_k`` functions implement the variant from Anderson et al., "A high-performance algorithm
    for identifying frequent items in data streams". A second pass computes exact counts for the candidates.
    """
    keyed = digests.withColumn("key", F.xxhash64("text_sha256"))
    sketches = keyed.groupBy(tree_aggregation_key()).agg(
        F.expr(f"approx_top_k_accumulate(key, {num_counters}) AS summary"),
        F.count("*").alias("total"),
    )
    # Group by a constant so that empty input produces no row; combining requires at least one sketch.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(summary, {num_counters}) AS summary"),
        F.sum("total").alias("total"),
    )
    candidates = merged.selectExpr(
        f"explode(approx_top_k_estimate(summary, {num_counters}).item) AS key", "total"
    )
    exact_counts = (
        keyed.join(F.broadcast(candidates), "key")
        .groupBy("text_sha256", "total")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(
        exact_counts.filter(
            f"group_size > 1 AND group_size * {num_counters} >= total"
        ).drop("total")
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    return materialize(
        documents.select("doc_id", text_digest(F.col("text")).alias("text_sha256"))
    )
