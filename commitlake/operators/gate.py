"""Data quality gate for raw commits: schema, null rate, duplicate and row count checks."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType, TimestampNTZType, TimestampType

from commitlake.functions.columns import percentage
from commitlake.functions.text import SHA_PATTERN, is_full_match
from commitlake.operators.cleaning import clean_documents

PASSED = "PASSED"
WARNING = "WARNING"
FAILED = "FAILED"

KEY_COLUMN = "commit_sha"
# Critical columns are subject to the null rate threshold; required columns must exist in a raw table.
CRITICAL_COLUMNS = (
    KEY_COLUMN,
    "author_name",
    "author_email",
    "author_date",
    "committer_name",
    "committer_email",
    "committer_date",
    "commit_message",
)
REQUIRED_COLUMNS = (*CRITICAL_COLUMNS, "comment_count")

_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
_REQUIRED_TYPES = {
    "author_date": _TIMESTAMP_TYPES,
    "committer_date": _TIMESTAMP_TYPES,
    "comment_count": NumericType,
}


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality gate. A null rate of exactly ``max_null_share`` passes."""

    max_null_share: Decimal = Decimal("0.05")
    min_rows: int = 10


def schema_problems(schema: StructType) -> list[str]:
    """Return an error message for each required column that is missing or has the wrong type. No data is read."""
    missing = [
        f"{name} is missing" for name in REQUIRED_COLUMNS if name not in schema.names
    ]
    return missing + [
        f"{field.name} has type {field.dataType.simpleString()}"
        for field in schema
        if not isinstance(field.dataType, _REQUIRED_TYPES.get(field.name, object))
    ]


def check_null_rates(
    df: DataFrame,
    columns: Sequence[str] = CRITICAL_COLUMNS,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the null count, null percentage and check status for each of ``columns`` present in ``df``."""
    counts = df.agg(_null_counts(df, columns), F.count("*").alias("total_rows"))
    counts_by_column = counts.select(
        F.explode("null_counts").alias("column_name", "null_count"), "total_rows"
    )
    return counts_by_column.withColumns(
        {
            "null_percentage": percentage("null_count", "total_rows", 2),
            "status": _null_check_status("null_count", thresholds),
        }
    )


def check_duplicates(
    df: DataFrame, key: str = KEY_COLUMN, samples: int = 5
) -> DataFrame:
    """Return a single-row summary with the duplicate count for ``key`` and the smallest duplicated keys.

    Every row after the first for a key is a duplicate, and nulls count as one key. Duplicates produce a warning;
    the check fails only if the key column is missing.
    """
    metrics = df.agg(F.count("*").alias("total_rows")).withColumns(
        _duplicate_metrics(df, key, samples)
    )
    return metrics.select(
        "total_rows",
        "duplicate_count",
        percentage("duplicate_count", "total_rows", 2).alias("duplicate_percentage"),
        _duplicate_check_status().alias("status"),
        "sample_duplicates",
    )


def build_gate_report(
    commits: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Build a single-row report with the results of all four checks and their underlying metrics.

    Duplicate detection shuffles only the key column. All other metrics are computed in a single pass.
    """
    schema_errors = schema_problems(commits.schema)
    metrics = commits.agg(*_quality_metrics(commits)).withColumns(
        _duplicate_metrics(commits, KEY_COLUMN, samples=5)
    )
    return _evaluate_checks(
        metrics, thresholds, schema_is_wrong=bool(schema_errors)
    ).withColumns(
        {
            "null_rates": F.expr(
                "transform_values(null_counts, (_, nulls) -> try_divide(nulls, total_rows))"
            ),
            "schema_problems": F.lit(schema_errors).cast("array<string>"),
        }
    )


def explode_check_results(report: DataFrame) -> DataFrame:
    """Explode the output of ``build_gate_report`` into one row per check."""
    return report.select(
        F.inline("checks"),
        "total_rows",
        "passed",
        "failed",
        "warnings",
        "success_rate",
        "gate_passed",
    )


def build_snapshot_reports(
    listing: DataFrame,
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Dry-run the quality gate on each snapshot in ``listing``."""
    commits = clean_documents(documents, keep=["object_name"])
    # Cleaning fills nulls in names, emails and messages, so only these columns need a null check.
    commits = commits.select("object_name", KEY_COLUMN, "author_date", "committer_date")
    metrics = commits.groupBy("object_name").agg(*_quality_metrics(commits))
    duplicates = (
        _find_duplicate_keys(commits, "object_name", KEY_COLUMN)
        .groupBy("object_name")
        .agg(_duplicate_count())
    )
    snapshot_metrics = (
        listing.join(metrics, "object_name", "left")
        .join(duplicates, "object_name", "left")
        .fillna(0)
    )
    return _evaluate_checks(snapshot_metrics, thresholds).select(
        "object_name",
        "total_rows",
        "invalid_shas",
        "worst_null_count",
        "duplicate_count",
        "passed",
        "failed",
        "warnings",
        "success_rate",
        "gate_passed",
    )


def is_malformed_sha() -> Column:
    """Return whether the commit SHA is null or not 40 lowercase hex digits."""
    return ~F.coalesce(
        is_full_match(F.col(KEY_COLUMN).cast("string"), SHA_PATTERN), F.lit(False)
    )


def _quality_metrics(commits: DataFrame) -> list[Column]:
    is_malformed = is_malformed_sha() if KEY_COLUMN in commits.columns else F.lit(True)
    return [
        F.count("*").alias("total_rows"),
        F.count_if(is_malformed).alias("invalid_shas"),
        _null_counts(commits, CRITICAL_COLUMNS),
    ]


def _evaluate_checks(
    metrics: DataFrame, thresholds: QualityThresholds, schema_is_wrong: bool = False
) -> DataFrame:
    def build_check(name: str, status: Column, metric: str) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            status.alias("status"),
            F.col(metric).alias("observed"),
        )

    def count_status_sql(status: str) -> str:
        return f"size(filter(checks, result -> result.status = '{status}'))"

    checks = F.array(
        build_check(
            "schema_validation",
            _check_status((F.col("invalid_shas") > 0) | schema_is_wrong),
            "invalid_shas",
        ),
        build_check(
            "null_validation",
            _null_check_status("worst_null_count", thresholds),
            "worst_null_count",
        ),
        build_check(
            "duplicate_detection", _duplicate_check_status(), "duplicate_count"
        ),
        build_check(
            "row_count_validation",
            _check_status(F.col("total_rows") < thresholds.min_rows),
            "total_rows",
        ),
    )
    check_inputs = metrics.selectExpr(
        "*", "coalesce(array_max(map_values(null_counts)), 0) AS worst_null_count"
    )
    return check_inputs.withColumn("checks", checks).selectExpr(
        "*",
        f"{count_status_sql(PASSED)} AS passed",
        f"{count_status_sql(FAILED)} AS failed",
        f"{count_status_sql(WARNING)} AS warnings",
        f"100 * {count_status_sql(PASSED)} / size(checks) AS success_rate",
        f"{count_status_sql(FAILED)} = 0 AS gate_passed",
    )


def _null_counts(df: DataFrame, columns: Sequence[str]) -> Column:
    entries = ", ".join(
        f"'{name}', count_if(`{name}` IS NULL)"
        for name in columns
        if name in df.columns
    )
    return F.expr(f"CAST(map({entries}) AS MAP<STRING, BIGINT>) AS null_counts")


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def _duplicate_count() -> Column:
    return F.expr("coalesce(sum(occurrences - 1), 0) AS duplicate_count")


def _duplicate_metrics(df: DataFrame, key: str, samples: int) -> dict[str, Column]:
    if key not in df.columns:
        return {
            "duplicate_count": F.lit(None).cast("long"),
            "sample_duplicates": F.array().cast("array<string>"),
        }
    duplicate_keys = _find_duplicate_keys(df, key)
    # Sort nulls last instead of filtering them out, so both metrics reuse the same shuffle.
    sample_keys = duplicate_keys.orderBy(F.asc_nulls_last(key)).limit(samples)
    return {
        "duplicate_count": duplicate_keys.agg(_duplicate_count()).scalar(),
        "sample_duplicates": sample_keys.agg(
            F.sort_array(F.collect_list(key)).cast("array<string>")
        ).scalar(),
    }


def _check_status(failure_condition: Column) -> Column:
    return F.when(failure_condition, FAILED).otherwise(PASSED)


def _null_check_status(null_count_column: str, thresholds: QualityThresholds) -> Column:
    return _check_status(
        F.col(null_count_column)
        > F.col("total_rows") * F.lit(thresholds.max_null_share)
    )


def _duplicate_check_status() -> Column:
    duplicate_count = F.col("duplicate_count")
    return (
        F.when(duplicate_count == 0, PASSED)
        .when(duplicate_count > 0, WARNING)
        .otherwise(FAILED)
    )
