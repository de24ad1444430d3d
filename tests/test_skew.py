"""Test that skew-resistant rankings and running totals match the equivalent window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from commitlake.operators import skew
from commitlake.scratch import materialize
from tests.support import assert_same_rows, session_settings


@pytest.mark.parametrize("limit", [7, 1_200])
@pytest.mark.parametrize("by", [[], ["key"]])
def test_top_n_matches_row_number_window(skewed_rows, by, limit):
    duplicated_df = skewed_rows.union(skewed_rows)
    order_by = [F.desc("value"), "id"]
    ranked_df = duplicated_df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    assert_same_rows(
        skew.get_top_n(duplicated_df, order_by, limit, by),
        ranked_df.filter(f"position <= {limit}"),
    )


def test_top_n_prunes_rows_before_shuffle(skewed_rows, plan_of):
    plan = plan_of(skew.get_top_n(skewed_rows, ["id"], 7, ["key"]))
    assert plan.index("row_number(), 7, Partial") < plan.index("hashpartitioning")


@pytest.mark.parametrize(
    "merge_blocks", ["true", "false"], ids=["one block", "many blocks"]
)
@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_cumulative_window(
    spark, skewed_rows, include_current, by, merge_blocks
):
    order_by = [F.desc("id")]
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, include_current - 1)
    )
    args = (skewed_rows, {"total": F.col("value")}, by, order_by, include_current)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_blocks}
    ):
        running_max_df = skew.running_max(*args)
        running_sum_df = skew.running_sum(*args)
    assert_same_rows(
        running_max_df, skewed_rows.withColumn("total", F.max("value").over(window))
    )
    assert_same_rows(
        running_sum_df,
        skewed_rows.withColumn("total", F.sum("value").over(window)).fillna(0, "total"),
    )


def test_duplicates_are_numbered_consecutively_for_skewed_keys(spark):
    df = spark.range(30_000).selectExpr("nullif(least(id div 3, 2000), 5) AS key")
    duplicate_index = F.row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    assert_same_rows(
        skew.number_duplicates(df, "copy"), df.withColumn("copy", duplicate_index)
    )


def test_repartitions_only_when_input_has_fewer_files_than_cores(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_file_df, multi_file_df = (
        materialize(spark.range(0, 1_000, numPartitions=num_files))
        for num_files in (1, parallelism)
    )
    assert (
        skew.repartition_for_parallelism(single_file_df).rdd.getNumPartitions()
        == parallelism
    )
    assert skew.repartition_for_parallelism(multi_file_df) is multi_file_df
