"""Data quality jobs for stored tables: the quality gate, record quarantine and warehouse acceptance checks."""

import math
from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.concurrency import parallel_map
from commitlake.errors import QualityGateError
from commitlake.functions.times import whole_days_since
from commitlake.lake import FEATURE_TABLE, MART_TABLE, NAMESPACES, RAW_TABLE
from commitlake.operators import audits, gate
from commitlake.plans.stage_log import log, stage
from commitlake.sources.tables import create_local_df
from commitlake.sources.warehouse import Warehouse

REPORTS_TABLE = "quality.validation_reports"
QUARANTINE_TABLE = "quality.quarantine"

# Columns the raw table must have to pass the acceptance checks.
ESSENTIAL_COLUMNS = (
    "commit_sha",
    "author_name",
    "author_email",
    "author_date",
    "commit_message",
    "comment_count",
)


@stage("Data Quality Validation")
def validate(
    warehouse: Warehouse,
    now: datetime,
    table: str = RAW_TABLE,
    report_only: bool = False,
    limits: gate.QualityThresholds = gate.QualityThresholds(),
) -> DataFrame:
    """Run all four quality checks on ``table``, append a timestamped report, and return one row per check.

    After the report is saved, a failed check raises ``QualityGateError`` unless ``report_only`` is set.
    Warnings do not fail the gate.
    """
    gate_report_df = gate.build_gate_report(warehouse.read(table), limits)
    timestamped_df = gate_report_df.select(
        F.lit(now).alias("checked_at"), F.lit(table).alias("table_name"), "*"
    )
    # Collect the single-row report to the driver so that later actions do not recompute the checks.
    report_df = warehouse.spark.createDataFrame(
        timestamped_df.toArrow(), timestamped_df.schema
    )
    warehouse.append(REPORTS_TABLE, report_df)

    report = report_df.first()
    for check in report.checks:
        log.info("%s: %s (observed %s)", *check)
    log.info(
        "%d passed, %d failed, %d warnings",
        report.passed,
        report.failed,
        report.warnings,
    )
    if not (report.gate_passed or report_only):
        failed_checks = [
            check.check_name for check in report.checks if check.status == gate.FAILED
        ]
        raise QualityGateError(
            f"{table} failed the quality gate: {', '.join(failed_checks + report.schema_problems)}"
        )
    return gate.explode_check_results(report_df)


@stage("Record Quarantine")
def quarantine(warehouse: Warehouse, table: str = RAW_TABLE) -> DataFrame:
    """Overwrite the quarantine table with the invalid rows of ``table``, with all columns and their violations."""
    return warehouse.replace(
        QUARANTINE_TABLE,
        audits.with_violations(warehouse.read(table)).filter("size(violations) > 0"),
    )


@stage("Warehouse Acceptance")
def acceptance_checks(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Check that all layers exist and are non-empty, and that raw commits are fresh, uniquely keyed and valid.

    A check whose table or column is missing fails with a null observed value; the others still run.
    """
    table_dfs = {
        name: warehouse.read(name)
        for name in (RAW_TABLE, MART_TABLE, FEATURE_TABLE)
        if warehouse.exists(name)
    }
    checks = _build_table_checks(now)

    def compute_metrics(table: str) -> dict[str, int | None]:
        df = table_dfs[table]
        applicable_checks = [
            check
            for check in checks
            if check.table == table and check.column in (None, *df.columns)
        ]
        return (
            df.agg(
                *(check.measure(df).alias(check.name) for check in applicable_checks)
            )
            .first()
            .asDict()
        )

    metrics = ChainMap(*parallel_map(warehouse.spark, compute_metrics, table_dfs))
    namespace_count = sum(map(warehouse.has_namespace, NAMESPACES))
    results = [("namespaces", namespace_count, namespace_count == len(NAMESPACES))]
    for check in checks:
        value = metrics.get(check.name)
        passed = check.name in metrics and (
            value is None or check.at_least <= value <= check.at_most
        )
        results.append((check.name, value, passed))
    return create_local_df(
        warehouse.spark, results, "check_name STRING, observed BIGINT, passed BOOLEAN"
    )


@dataclass(frozen=True)
class _TableCheck:
    """An aggregate metric on a table, with its required ``column``, if any, and its inclusive bounds."""

    name: str
    measure: Callable[[DataFrame], Column]
    table: str = RAW_TABLE
    column: str | None = None
    at_least: float = -math.inf
    at_most: float = math.inf


def _build_table_checks(now: datetime) -> list[_TableCheck]:
    def count_rows(_: DataFrame) -> Column:
        return F.count("*")

    def count_missing_columns(raw_df: DataFrame) -> Column:
        return F.lit(len(set(ESSENTIAL_COLUMNS) - set(raw_df.columns)))

    def count_null_shas(_: DataFrame) -> Column:
        return F.count_if(F.isnull("commit_sha"))

    def count_duplicate_shas(raw_df: DataFrame) -> Column:
        return (
            raw_df.groupBy("commit_sha")
            .count()
            .selectExpr("count_if(count > 1)")
            .scalar()
        )

    def count_days_since_last_load(_: DataFrame) -> Column:
        return whole_days_since(F.max("loaded_at"), now)

    def count_invalid_emails(_: DataFrame) -> Column:
        return F.count_if(audits.has_invalid_email())

    return [
        _TableCheck("raw_populated", count_rows, RAW_TABLE, at_least=1),
        _TableCheck("mart_populated", count_rows, MART_TABLE, at_least=1),
        _TableCheck("features_populated", count_rows, FEATURE_TABLE, at_least=1),
        _TableCheck("required_columns", count_missing_columns, at_most=0),
        _TableCheck("null_shas", count_null_shas, column="commit_sha", at_most=0),
        _TableCheck(
            "repeated_shas", count_duplicate_shas, column="commit_sha", at_most=0
        ),
        _TableCheck(
            "freshness",
            count_days_since_last_load,
            column="loaded_at",
            at_most=audits.MAX_AGE_DAYS,
        ),
        _TableCheck(
            "invalid_emails",
            count_invalid_emails,
            column="author_email",
            at_most=audits.INVALID_EMAIL_LIMIT - 1,
        ),
    ]
