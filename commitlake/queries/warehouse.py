"""Queries that build, inspect and maintain the warehouse's layers."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.lake import LAYERS, Lake
from commitlake.operators import profiles
from commitlake.operators.marts import MART_MEASURES
from commitlake.plans import maintenance, modelling, quality
from commitlake.plans.mart_refresh import refresh_mart
from commitlake.queries.inputs import (
    AS_OF,
    build_layers,
    commits,
    create_populated_lake,
    create_lake_over_commits,
)

_AUTHOR_MEASURES = tuple(MART_MEASURES.values())


def stg_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view: valid commits with normalised names and emails, and calendar fields."""
    return modelling.publish_staging(
        create_lake_over_commits(spark, data_dir).warehouse
    )


def commit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart: commits enriched with author activity, categories and an engagement score."""
    return modelling.build_mart(create_lake_over_commits(spark, data_dir).warehouse)


def commit_metrics_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart with author measures grouped by email only, to avoid join fan-out."""
    return modelling.build_mart_by_email(
        create_lake_over_commits(spark, data_dir).warehouse
    ).select(
        "commit_sha",
        "author_email",
        "author_date",
        *_AUTHOR_MEASURES,
        "time_category",
        "day_category",
        "message_category",
        "engagement_score",
    )


def mart_incremental_refresh(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build the mart as of two days ago, then incrementally merge the next day's loads, then the rest."""
    warehouse = create_lake_over_commits(spark, data_dir).warehouse
    refresh_mart(warehouse, before=now - timedelta(days=2))
    refresh_mart(warehouse, before=now - timedelta(days=1))
    return refresh_mart(warehouse).select(
        "commit_sha",
        "author_name",
        "author_email",
        "author_date",
        "loaded_at",
        *_AUTHOR_MEASURES,
        "engagement_score",
    )


def warehouse_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging and mart, then run the uniqueness, not-null and range assertions on all three layers."""
    warehouse = create_lake_over_commits(spark, data_dir).warehouse
    modelling.build_mart(warehouse)
    return modelling.check_layers(warehouse)


def warehouse_acceptance_checks(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build all layers, then check that they are populated and that raw commits are fresh and valid."""
    return quality.acceptance_checks(
        create_populated_lake(spark, data_dir).warehouse, now
    )


def warehouse_backup_restore(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build all layers, back them up, restore them into an empty warehouse and compare the two."""
    lake = create_populated_lake(spark, data_dir)
    restored_warehouse = Lake.scratch(spark).warehouse
    backup_name = maintenance.backup(lake.warehouse, lake.backups, now)
    maintenance.restore(restored_warehouse, lake.backups, backup_name)

    def verify_table(table: str) -> DataFrame:
        restored_df = restored_warehouse.read(table)
        summary_df = restored_df.agg(
            F.lit(table).alias("table_name"),
            F.lit(backup_name).alias("backup_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("commit_sha").alias("distinct_shas"),
            F.expr("coalesce(sum(length(commit_message)), 0) AS message_chars"),
        )
        diff_count_df = maintenance.count_differing_rows(
            lake.warehouse.read(table), restored_df
        )
        return summary_df.withColumn("differing_rows", diff_count_df.scalar())

    return reduce(DataFrame.union, map(verify_table, LAYERS))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers and count their rows, to show rows dropped in staging and join fan-out in the mart."""
    warehouse = build_layers(create_lake_over_commits(spark, data_dir)).warehouse
    return profiles.count_table_rows({layer: warehouse.read(layer) for layer in LAYERS})


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers and return the storage size of each table."""
    return maintenance.get_table_sizes(create_populated_lake(spark, data_dir).warehouse)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary flattened commits."""
    return commits(spark, data_dir).limit(5)
