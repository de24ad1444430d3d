"""Data models built on the raw table: the staging view, the marts, their data tests and the feature table."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row

from commitlake.lake import FEATURE_TABLE, MART_TABLE, RAW_TABLE, STAGING_TABLE
from commitlake.operators import marts
from commitlake.operators.audits import TableAssertions, run_assertions
from commitlake.operators.features import engineer_features
from commitlake.operators.lookup import LookupTable, position_salt
from commitlake.operators.staging import staging_sql
from commitlake.plans.stage_log import log, stage
from commitlake.sources.warehouse import Warehouse

MART_BY_EMAIL = "analytics.commit_metrics_by_email"

# Data quality assertions for each layer.
ASSERTIONS = {
    ("raw", RAW_TABLE): TableAssertions(
        unique=["commit_sha"],
        not_null=[
            "commit_sha",
            "author_name",
            "author_email",
            "author_date",
            "commit_message",
        ],
    ),
    ("staging", STAGING_TABLE): TableAssertions(
        unique=["commit_sha"],
        not_null=[
            "commit_sha",
            "author_email",
            "author_date",
            "commit_message",
            "message_length",
        ],
    ),
    ("mart", MART_TABLE): TableAssertions(
        unique=["commit_sha"],
        not_null=[
            "commit_sha",
            "author_email",
            "engagement_score",
            "author_total_commits",
        ],
        non_negative=["engagement_score"],
    ),
}


def publish_staging(warehouse: Warehouse) -> DataFrame:
    """Create or replace the staging view, which reflects raw table reloads without a rebuild."""
    return warehouse.create_view(STAGING_TABLE, staging_sql(f"{{{RAW_TABLE}}}"))


@stage("Mart Build")
def build_mart(warehouse: Warehouse) -> DataFrame:
    """Publish the staging view and rebuild the mart from it. A failure leaves the previous mart in place."""
    return warehouse.replace(
        MART_TABLE,
        marts.commit_metrics(publish_staging(warehouse), salt=position_salt()),
    )


@stage("Mart Build by Email")
def build_mart_by_email(warehouse: Warehouse) -> DataFrame:
    """Rebuild the variant of the mart that has exactly one row per staged commit."""
    mart_df = marts.commit_metrics(
        publish_staging(warehouse), marts.EMAIL_GRAIN, position_salt()
    )
    return warehouse.replace(MART_BY_EMAIL, mart_df)


def check_layers(warehouse: Warehouse) -> DataFrame:
    """Run all declared assertions on the stored raw, staging and mart layers, and return the results."""
    return run_assertions(
        {
            layer: (warehouse.read(table), rules)
            for (layer, table), rules in ASSERTIONS.items()
        }
    )


@stage("Layer Tests")
def failed_assertions(warehouse: Warehouse) -> list[Row]:
    """Run all declared assertions, then log and return the failures."""
    failures = [
        result for result in check_layers(warehouse).collect() if not result.passed
    ]
    for result in failures:
        log.warning(
            "%s: %s fails %s %d times",
            result.layer,
            result.column_name,
            result.test_name,
            result.failures,
        )
    return failures


@stage("Feature Engineering")
def build_features(
    warehouse: Warehouse,
    sources: Sequence[str] = (MART_TABLE, RAW_TABLE),
    authors: LookupTable | None = None,
) -> DataFrame:
    """Engineer features from the first existing table in ``sources`` and overwrite the feature table.

    ``authors`` is an optional precomputed ``build_author_lookup`` result for the source. Training does not require
    the stored table, so a write failure is logged rather than raised.
    """
    source_table = next(filter(warehouse.exists, sources), sources[-1])
    log.info("Reading commits from %s", source_table)
    features_df = engineer_features(warehouse.read(source_table), authors)
    try:
        return warehouse.replace(FEATURE_TABLE, features_df)
    except (OSError, Py4JJavaError, PySparkException) as error:
        log.warning("Could not write %s, going on without it: %s", FEATURE_TABLE, error)
        return features_df
