"""Test the two-pass shuffle: Fisher-Yates correctness, a complete deterministic permutation, and bounded buckets."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from commitlake.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.support import column, collect_records


def make_sequential_docs_df(spark, rows=2_003, partitions=3):
    return spark.range(0, rows, 1, partitions).selectExpr(
        "id AS doc_id", "repeat('x', int(id % 50)) AS text"
    )


def collect_ordered_doc_ids(sharded_df) -> list:
    return column(sharded_df.orderBy("shard", "slot"), "doc_id")


def assert_shards_balanced_and_contiguous(
    sharded_df, rows: int, num_shards: int
) -> None:
    positions = collect_sorted_tuples(sharded_df.select("shard", "slot"))
    shard_sizes = Counter(shard for shard, _ in positions)
    assert len(positions) == rows and {
        shard_sizes[shard] for shard in range(num_shards)
    } <= {rows // num_shards, -(-rows // num_shards)}
    assert set(positions) == {
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    }


@pytest.mark.parametrize("random", ["xxhash64(size, step)", "0", "step", "step - 1"])
def test_fisher_yates_matches_sequential_swaps(spark, random):
    sizes_df = spark.range(1, 70).selectExpr("int(if(id = 69, 3000, id)) AS size")
    draws_df = sizes_df.withColumn(
        "draws", F.expr(f"transform(sequence(0, size - 1), step -> bigint({random}))")
    ).cache()
    for row in collect_records(
        draws_df.withColumn(
            "order", fisher_yates(F.col("size"), lambda step: F.col("draws")[step])
        )
    ):
        expected = list(range(row["size"]))
        for step in reversed(range(row["size"])):
            swap_index = row["draws"][step] % (step + 1)
            expected[step], expected[swap_index] = expected[swap_index], expected[step]
        assert row["order"] == expected
    draws_df.unpersist()


def test_shuffle_is_well_mixed_permutation_determined_by_seed(spark):
    sharded_df = shuffle_into_shards(
        make_sequential_docs_df(spark), 8, bucket_bytes=20_000
    )
    shuffled_ids = collect_ordered_doc_ids(sharded_df)
    assert sorted(shuffled_ids) == list(range(2_003))
    assert_shards_balanced_and_contiguous(sharded_df, 2_003, 8)
    assert (
        abs(np.corrcoef(shuffled_ids, range(2_003))[0, 1]) < 0.08
        and 0.46 < np.mean(np.diff(shuffled_ids) > 0) < 0.54
    )
    assert (
        collect_ordered_doc_ids(
            shuffle_into_shards(
                make_sequential_docs_df(spark, partitions=7), 8, bucket_bytes=20_000
            )
        )
        == shuffled_ids
    )
    assert (
        collect_ordered_doc_ids(
            shuffle_into_shards(
                make_sequential_docs_df(spark), 8, seed=1, bucket_bytes=20_000
            )
        )
        != shuffled_ids
    )


def test_heavily_duplicated_row_does_not_skew_buckets(spark):
    skewed_df = spark.range(6_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'same' AS text"
    )
    sharded_df = shuffle_into_shards(skewed_df, 4, bucket_bytes=80_000)
    assert (
        max(
            Counter(
                column(sharded_df.select(F.spark_partition_id().alias("task")), "task")
            ).values()
        )
        < 400
    )
    assert_shards_balanced_and_contiguous(sharded_df, 6_000, 4)


@pytest.mark.parametrize(
    "payload",
    [
        "sequence(1, 1000) AS token_ids",
        "named_struct('pages', array(repeat('x', 8000), NULL)) AS scan",
        "map('html', repeat('x', 8000), 'pdf', NULL) AS originals",
        "repeat('x', 8000) AS `a``quoted.name`",
    ],
)
def test_bucket_sizing_accounts_for_all_columns(spark, payload):
    sharded_df = shuffle_into_shards(
        make_sequential_docs_df(spark, rows=200).selectExpr("*", payload),
        2,
        bucket_bytes=100_000,
    )
    rows_per_task = Counter(
        column(sharded_df.select(F.spark_partition_id().alias("task")), "task")
    )
    assert len(rows_per_task) == 17 and rows_per_task.total() == 200


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    written_df = write_shards(
        make_sequential_docs_df(spark), str(tmp_path / "shards"), 3, bucket_bytes=50_000
    )
    assert written_df.columns == ["doc_id", "text", "shard", "slot"]
    assert collect_sorted_tuples(
        written_df.select("doc_id", "text")
    ) == collect_sorted_tuples(make_sequential_docs_df(spark))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_preserves_edge_case_rows_and_conflicting_columns(spark, plan_of):
    input_df = add_conflicting_columns(make_corpus_df(spark, EDGE_CASE_ROWS))
    sharded_df = shuffle_into_shards(
        input_df.withColumns({"shard": F.lit("old"), "SLOT": F.lit(-1)}), 20
    )
    assert sharded_df.columns == [*input_df.columns, "shard", "slot"]
    assert collect_sorted_tuples(
        sharded_df.drop("shard", "slot")
    ) == collect_sorted_tuples(input_df)
    assert_shards_balanced_and_contiguous(sharded_df, len(EDGE_CASE_ROWS), 20)
    assert "Python" not in plan_of(sharded_df) and "Arrow" not in plan_of(sharded_df)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert collect_sorted_tuples(
        write_shards(make_corpus_df(spark, []), str(tmp_path / "shards"), 8)
    ) == sort_rows([])
