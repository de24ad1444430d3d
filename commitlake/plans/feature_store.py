"""Author features versioned per load, and point-in-time correct training sets that avoid data leakage."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.times import utc_ntz_literal
from commitlake.lake import RAW_TABLE
from commitlake.operators.features import LABEL_COLUMN, merge_label
from commitlake.operators.lookup import LookupTable
from commitlake.operators.skew import running_max, running_sum
from commitlake.plans.stage_log import log, stage
from commitlake.scratch import materialize_with_count
from commitlake.sources.warehouse import Warehouse

VERSIONS_TABLE = "analytics.author_feature_versions"

# Running totals stored with each version, so the next one can be computed incrementally from a single load.
_TOTAL_EXPRS = {
    "author_commit_count": "count(commit_sha)",
    "comments": "coalesce(sum(comment_count), 0)",
    "commented_rows": "count(comment_count)",
}


@stage("Author Feature Update")
def add_loads(warehouse: Warehouse, before: datetime | None = None) -> None:
    """Append a feature version per email and load past the high-water mark, with the load time as ``known_at``.

    Loads at or after ``before`` are deferred to a later run. Each run writes its own partition without reprocessing
    earlier commits. Stored versions are immutable, and a run with no new loads is a no-op.
    """
    commits_df = warehouse.read(RAW_TABLE).filter("author_email IS NOT NULL")
    loaded_at = F.col("loaded_at")
    if watermark := warehouse.progress(VERSIONS_TABLE).get("last_load"):
        commits_df = commits_df.filter(
            loaded_at > utc_ntz_literal(datetime.fromisoformat(watermark))
        )
    if before:
        commits_df = commits_df.filter(loaded_at < utc_ntz_literal(before))
    grouped = commits_df.groupBy("author_email", loaded_at.alias("known_at"))
    increments_df, new_watermark = materialize_with_count(
        grouped.agg(
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, agg_expr in _TOTAL_EXPRS.items()
            )
        ),
        "string(max(known_at))",
    )
    if not new_watermark and warehouse.exists(VERSIONS_TABLE):
        log.info("The author features are up to date")
        return

    increments_df = increments_df.withColumn(
        "added_through", F.lit(new_watermark or "nothing")
    )
    if watermark:
        latest_df = (
            warehouse.read(VERSIONS_TABLE)
            .groupBy("author_email")
            .agg(F.max(F.struct("known_at", *_TOTAL_EXPRS)).alias("it"))
        )
        baseline_df = latest_df.join(
            increments_df.select("author_email").distinct(), "author_email"
        ).select("author_email", "it.*")
        increments_df = increments_df.unionByName(baseline_df, allowMissingColumns=True)
    totals_df = running_sum(
        increments_df,
        {name: F.col(name) for name in _TOTAL_EXPRS},
        ["author_email"],
        ["known_at"],
    )
    versions_df = totals_df.filter("added_through IS NOT NULL").selectExpr(
        "author_email",
        "known_at",
        *_TOTAL_EXPRS,
        "try_divide(comments, commented_rows) AS author_avg_comments",
        "added_through",
    )
    warehouse.replace_partitions(
        VERSIONS_TABLE,
        versions_df,
        "added_through",
        progress={"last_load": new_watermark or None},
    )


def build_training_set(commits_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Label each commit and as-of join it to the latest author feature version strictly before its load time.

    If no version matches, for example for a null email, ``known_at`` and both features are null.
    """
    join_keys = ["author_email", "loaded_at"]
    feature_cols = ["known_at", "author_commit_count", "author_avg_comments"]
    spine_df = commits_df.filter("author_email IS NOT NULL").groupBy(join_keys).count()
    features_df = versions_df.select(
        "author_email",
        F.expr("known_at AS loaded_at"),
        F.struct(*feature_cols).alias("version"),
    )
    # On equal timestamps, sort the spine row before the feature version to prevent leakage.
    timeline_df = spine_df.unionByName(features_df, allowMissingColumns=True)
    as_of_df = running_max(
        timeline_df,
        {"latest": F.col("version")},
        ["author_email"],
        ["loaded_at", F.isnull("count")],
    )
    lookup = LookupTable(
        as_of_df.filter("count IS NOT NULL").select(*join_keys, "count", "latest.*"),
        join_keys,
        load="count",
    )
    return lookup.attach_to(
        commits_df.select("commit_sha", *join_keys, merge_label().alias(LABEL_COLUMN))
    ).drop("count")
