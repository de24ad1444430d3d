"""Test that LookupTable matches a plain join, broadcasts only data measured as small, and salts hot keys."""

import pytest
from pyspark.sql import functions as F

from commitlake.operators import lookup
from commitlake.operators.lookup import LookupTable
from commitlake.scratch import materialize
from tests.support import assert_same_rows, column, measured_work, session_settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(lookup, "ROWS_PER_SLICE", 50)


@pytest.mark.parametrize("load", [None, "NULL", "-5", "700", "found * found", "1e15"])
@pytest.mark.parametrize("limit", ["-1", "32MB"])
def test_lookup_matches_plain_join_for_any_load_estimate(
    spark, skewed_rows, load, limit
):
    lookup_df = spark.range(60).selectExpr("nullif(id % 20, 19) AS key", "id AS found")
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        lookup_table = LookupTable(lookup_df, ["key"], load)
    for salt, how in ((["id"], "left"), (["id"], "inner"), ([], "left")):
        expected_df = skewed_rows.join(lookup_df, "key", how).select(
            *skewed_rows.columns, "found"
        )
        assert_same_rows(lookup_table.attach_to(skewed_rows, salt, how), expected_df)


@pytest.mark.parametrize("load", [None, "count"], ids=["counted", "told"])
@pytest.mark.parametrize("salt", [["id"], []], ids=["distinct rows", "exact copies"])
def test_large_lookup_salts_hot_key_across_tasks(spark, skewed_rows, salt, load):
    with session_settings(
        spark,
        {
            BROADCAST_THRESHOLD_KEY: "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        joined_df = LookupTable(
            skewed_rows.groupBy("key").count(), ["key"], load
        ).attach_to(skewed_rows, salt)
        rows_per_task_df = (
            joined_df.withColumn("task", F.spark_partition_id())
            .filter("key = 0")
            .groupBy("task")
            .count()
        )
        assert max(column(rows_per_task_df, "count")) <= 1_500 / 2


def test_partition_assignment_is_independent_of_row_order(spark, skewed_rows):
    def get_partition_assignments(sort_order):
        sorted_df = materialize(
            skewed_rows.coalesce(1).sortWithinPartitions(sort_order).drop("id")
        )
        joined_df = LookupTable(
            skewed_rows.groupBy("key").count(), ["key"], "count"
        ).attach_to(sorted_df)
        return joined_df.withColumn("task", F.spark_partition_id()).toArrow()

    with session_settings(
        spark,
        {
            BROADCAST_THRESHOLD_KEY: "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert_same_rows(
            get_partition_assignments(F.asc("id")),
            get_partition_assignments(F.desc("id")),
        )


@pytest.mark.parametrize(
    ("text_length", "repeats", "is_shuffled"),
    [(1, "1", False), (5_000, "1", True), (1, "100", True)],
    ids=["small", "large but well compressed", "multiplying"],
)
def test_only_small_lookup_avoids_shuffle(
    spark, skewed_rows, plan_of, text_length, repeats, is_shuffled
):
    lookup_df = spark.range(37).selectExpr(
        "id AS key", f"repeat('x', {text_length}) AS text"
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "100k"}):
        plan = plan_of(
            LookupTable(lookup_df, ["key"], "10", repeats).attach_to(skewed_rows)
        )
    assert ("SortMergeJoin" in plan) == is_shuffled


@pytest.mark.parametrize("load", ["NULL", "-5", "found * found"])
def test_partial_broadcast_matches_plain_join_for_any_load_estimate(
    spark, skewed_rows, load
):
    lookup_df = spark.range(60).selectExpr("nullif(id % 20, 19) AS key", "id AS found")
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "1k"}):
        lookup_table = LookupTable(lookup_df, ["key"], load, broadcast_busiest=True)
    for how in ("left", "inner"):
        expected_df = skewed_rows.join(lookup_df, "key", how).select(
            *skewed_rows.columns, "found"
        )
        assert_same_rows(lookup_table.attach_to(skewed_rows, ["id"], how), expected_df)


def test_partial_broadcast_avoids_shuffling_hot_key_rows(spark, skewed_rows):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "100"}):
        lookup_table = LookupTable(
            skewed_rows.groupBy("key").count(), ["key"], "count", broadcast_busiest=True
        )
        with measured_work(spark) as metrics:
            assert len(lookup_table.attach_to(skewed_rows, ["id"]).collect()) == 3_000
    assert metrics["shuffled"] < 1_800
