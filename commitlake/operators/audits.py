"""Data quality audits beyond the quality gate: row-level validation, table assertions and invalid record reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.columns import evaluate_once
from commitlake.functions.text import (
    EMAIL_PATTERN,
    SHA_PATTERN,
    WHITESPACE,
    is_full_match,
    strip,
)
from commitlake.functions.times import whole_days_since
from commitlake.operators.gate import is_malformed_sha
from commitlake.operators.lookup import LookupTable

# Limits on the number of rows with a malformed email (exclusive) and on the last load's age in whole days (inclusive).
INVALID_EMAIL_LIMIT = 10
MAX_AGE_DAYS = 1


@dataclass(frozen=True)
class TableAssertions:
    """The columns of a table that must be unique, non-null or non-negative."""

    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    non_negative: Sequence[str] = ()


def run_assertions(
    layers: Mapping[str, tuple[DataFrame, TableAssertions]],
) -> DataFrame:
    """Return one row per layer and assertion with its failure count.

    Uniqueness assertions count duplicated non-null values; the others count failing rows in one pass per layer.
    """
    results = []
    for layer, (df, assertions) in layers.items():
        for column in assertions.unique:
            duplicates = (
                df.filter(F.col(column).isNotNull())
                .groupBy(column)
                .count()
                .filter("count > 1")
            )
            results.append(
                duplicates.selectExpr(
                    f"'{layer}'", "'unique'", f"'{column}'", "count(*)"
                )
            )
        row_checks = [("not_null", column, "IS NULL") for column in assertions.not_null]
        row_checks += [
            ("non_negative", column, "< 0") for column in assertions.non_negative
        ]
        count_exprs = [
            f"('{layer}', '{test}', '{column}', count_if({column} {sql}))"
            for test, column, sql in row_checks
        ]
        if count_exprs:
            results.append(
                df.selectExpr(f"array({', '.join(count_exprs)}) AS counts").select(
                    F.inline("counts")
                )
            )
    failures = reduce(DataFrame.union, results).toDF(
        "layer", "test_name", "column_name", "failures"
    )
    return failures.selectExpr("*", "failures = 0 AS passed")


def with_violations(commits: DataFrame, trim_chars: str = WHITESPACE) -> DataFrame:
    """Add ``violations``, an array of the columns that fail validation after trimming ``trim_chars`` from text.

    A valid record has a 40-character SHA, non-empty names, emails and message, both dates, and a
    non-negative comment count. Nulls count as violations.
    """

    def is_non_empty(column: str) -> Column:
        return strip(column, trim_chars) != ""

    rules = {
        "commit_sha": F.length(strip("commit_sha", trim_chars)) == 40,
        "author_name": is_non_empty("author_name"),
        "author_email": is_non_empty("author_email"),
        "author_date": F.isnotnull("author_date"),
        "committer_name": is_non_empty("committer_name"),
        "committer_email": is_non_empty("committer_email"),
        "committer_date": F.isnotnull("committer_date"),
        "commit_message": is_non_empty("commit_message"),
        "comment_count": F.col("comment_count") >= 0,
    }
    violations = [F.when(rule, "").otherwise(column) for column, rule in rules.items()]
    return commits.withColumn(
        "violations", evaluate_once(F.array_remove(F.array(*violations), ""))
    )


def find_duplicate_shas(commits: DataFrame) -> DataFrame:
    """Return each duplicated SHA, including null, with its counts of rows, distinct repositories and distinct loads."""
    # Duplicates are rare, so find them first and compute the distinct counts only for their rows.
    duplicate_counts = (
        commits.filter("commit_sha IS NOT NULL")
        .groupBy("commit_sha")
        .count()
        .filter("count > 1")
    )
    projected_df = commits.select("commit_sha", "source_repository", "loaded_at")
    joined_df = LookupTable(duplicate_counts, ["commit_sha"], load="count").attach_to(
        projected_df
    )
    return (
        joined_df.filter("count > 1 OR commit_sha IS NULL")
        .groupBy("commit_sha")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("source_repository").alias("repositories"),
            F.count_distinct("loaded_at").alias("loads"),
        )
        .filter("occurrences > 1")
    )


def find_failing_rows(df: DataFrame, expression: str) -> DataFrame:
    """Return the rows where the SQL ``expression`` is false. As in a CHECK constraint, a null result passes."""
    return df.filter(~F.expr(expression))


def find_malformed_shas(commits: DataFrame) -> DataFrame:
    """Count rows that fail the gate's SHA check by repository and defect type, with the smallest SHA as an example."""
    sha = F.col("commit_sha")
    defect = (
        F.when(sha.isNull(), "missing")
        .when(strip(sha) != sha, "padded")
        .when(F.length(sha) != 40, "wrong_length")
        .when(is_full_match(sha, f"(?i){SHA_PATTERN}"), "upper_case")
        .otherwise("not_hex")
    )
    defect_groups = commits.filter(is_malformed_sha()).groupBy(
        "source_repository", defect.alias("defect")
    )
    return defect_groups.agg(F.count("*").alias("commits"), F.min(sha).alias("example"))


def has_invalid_email() -> Column:
    """Return whether the author email is malformed as stored, or null if it is null."""
    return ~is_full_match("author_email", EMAIL_PATTERN)


def find_invalid_emails(commits: DataFrame) -> DataFrame:
    """Count rows per malformed author email and check that the total is below ``INVALID_EMAIL_LIMIT``."""
    invalid_emails = (
        commits.filter(has_invalid_email())
        .groupBy("author_email")
        .agg(F.count("*").alias("commits"))
    )
    report = invalid_emails.withColumn(
        "invalid_total", invalid_emails.agg(F.sum("commits")).scalar()
    )
    return report.withColumn(
        "check_passed", F.col("invalid_total") < INVALID_EMAIL_LIMIT
    )


def check_freshness(
    commits: DataFrame, now: datetime, group_by: Sequence[str] = ("source_repository",)
) -> DataFrame:
    """Return each group's last load time and whether it is at most ``MAX_AGE_DAYS`` whole days old."""
    latest_loads = commits.groupBy(*group_by).agg(
        F.max("loaded_at").alias("last_loaded_at")
    )
    load_ages = latest_loads.withColumn(
        "age_days", whole_days_since(F.col("last_loaded_at"), now)
    )
    return load_ages.withColumn("is_fresh", F.col("age_days") <= MAX_AGE_DAYS)
