"""Profile commit tables with counts, distributions and sketch-based estimates."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.columns import percentage
from commitlake.operators.cleaning import has_multiple_parents
from commitlake.operators.skew import tree_aggregation_key
from commitlake.sources.tables import create_local_df

# The Theta sketch keeps the 2^14 smallest hashes. Distinct counts are exact up to that cardinality, have about
# 0.8% error above it, and are unaffected by row order or duplicates.
_SKETCH_LG_NOM_ENTRIES = 14


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
    name_column: str = "column_name",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and column, with the SQL aggregates from ``build_aggregates(column)``.

    All columns are aggregated in a single pass, and only the aggregated rows are unpivoted.
    """

    def build_struct_sql(column: str) -> str:
        fields = {name_column: f"'{column}'", **build_aggregates(column)}
        return (
            "named_struct("
            + ", ".join(f"'{field}', {sql}" for field, sql in fields.items())
            + ")"
        )

    records = F.expr(f"array({', '.join(map(build_struct_sql, columns))}) AS records")
    return df.groupBy(*by).agg(records).select(*by, F.inline("records"))


def with_merge_shares(counts: DataFrame) -> DataFrame:
    """Add the regular commit count and merge/regular percentages from ``total_commits`` and ``merge_commits``."""
    return counts.selectExpr(
        "*", "total_commits - merge_commits AS regular_commits"
    ).withColumns(
        {
            "merge_pct": percentage("merge_commits", "total_commits", 1),
            "regular_pct": percentage("regular_commits", "total_commits", 1),
        }
    )


def merge_distribution(commits: DataFrame) -> DataFrame:
    """Return a single-row summary of merge and regular commits, classified by parent count."""
    return with_merge_shares(
        commits.agg(
            F.count("*").alias("total_commits"),
            F.count_if(has_multiple_parents()).alias("merge_commits"),
        )
    )


def compute_merge_rates(commits: DataFrame) -> DataFrame:
    """Compute each repository's commit count and merge rate (by parent count), in descending order of commits."""
    counts = commits.groupBy("source_repository").agg(
        F.count("*").alias("commits"),
        F.count_if(has_multiple_parents()).alias("merges"),
    )
    return counts.withColumn("merge_pct", percentage("merges", "commits", 1)).orderBy(
        F.desc("commits")
    )


def compute_class_distribution(df: DataFrame, label: Column | str) -> DataFrame:
    """Compute the row count and percentage for each value of a low-cardinality ``label``, largest class first."""
    counts = df.groupBy(label).agg(F.count("*").alias("row_count"))
    with_total = counts.withColumn(
        "total", F.sum("row_count").over(Window.partitionBy())
    )
    distribution = with_total.withColumn(
        "percentage", percentage("row_count", "total", 2)
    ).drop("total")
    return distribution.orderBy(F.desc("row_count"))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null and empty-string counts and an approximate distinct count per column in a single pass."""
    dtypes = dict(df.dtypes)

    def build_aggregates(column: str) -> dict[str, str]:
        return {
            "total_rows": "count(*)",
            "null_count": f"count_if(`{column}` IS NULL)",
            "empty_count": (
                f"count_if(`{column}` = '')" if dtypes[column] == "string" else "0L"
            ),
            "sketch": _distinct_sketch(column),
        }

    partials = aggregate_per_column(
        df.withColumn("_part", tree_aggregation_key()),
        df.columns,
        build_aggregates,
        by=["_part"],
    )
    profile = partials.groupBy("column_name").agg(
        *(
            F.sum(name).alias(name)
            for name in ("total_rows", "null_count", "empty_count")
        ),
        _estimate_distinct_count("sketch").alias("distinct_values"),
    )
    column_positions = create_local_df(
        df.sparkSession, enumerate(df.columns), "position INT, column_name STRING"
    )
    return (
        column_positions.join(profile, "column_name", "left")
        .fillna(0)
        .orderBy("position")
        .drop("position")
    )


def estimate_monthly_active_authors(staged: DataFrame) -> DataFrame:
    """Count commits and estimate distinct authors per month, for each ``source_repository`` and overall.

    Commits are scanned once: the overall estimate comes from the union of the per-repository sketches.
    """
    sketches = (
        staged.filter("author_email IS NOT NULL")
        .groupBy(
            "source_repository",
            F.trunc("commit_date", "month").alias("month_start"),
            tree_aggregation_key(),
        )
        .agg(
            F.count("*").alias("commits"),
            F.expr(_distinct_sketch("author_email")).alias("sketch"),
        )
    )
    keys = ["source_repository", "month_start"]
    monthly_counts = sketches.groupingSets([keys, ["month_start"]], *keys).agg(
        F.expr("if(grouping(source_repository) = 1, 'all', 'repository') AS scope"),
        F.sum("commits").alias("commits"),
        _estimate_distinct_count("sketch").alias("authors"),
    )
    return monthly_counts.select("scope", *keys, "commits", "authors")


def compute_message_length_quantiles(
    commits: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute the minimum, maximum and percentiles of message length per repository.

    Lengths have low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    length = F.length("commit_message").cast("long").alias("length")
    histogram = (
        commits.filter("commit_message IS NOT NULL")
        .groupBy("source_repository", length)
        .count()
    )
    repo_window = Window.partitionBy("source_repository")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(repo_window.orderBy("length")),
            "total": F.sum("count").over(repo_window),
        }
    )
    return cumulative.groupBy("source_repository").agg(
        F.sum("count").alias("messages"),
        F.min("length").alias("min_length"),
        *(
            F.expr(f"min(length) FILTER (WHERE 100 * so_far >= {p} * total) AS p{p}")
            for p in percentiles
        ),
        F.max("length").alias("max_length"),
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    return F.theta_sketch_estimate(
        F.theta_union_agg(sketch_column, _SKETCH_LG_NOM_ENTRIES)
    )


def _distinct_sketch(column: str) -> str:
    # Hash first so the sketch accepts any data type and counts empty strings, which it would otherwise skip.
    return f"theta_sketch_agg(if(`{column}` IS NULL, NULL, xxhash64(`{column}`)), {_SKETCH_LG_NOM_ENTRIES})"
