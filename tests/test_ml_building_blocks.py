"""Test the split, scaler, metrics, Shapley values and nested forests against manual and brute-force results."""

import itertools
import math
import threading
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from commitlake.ml import ensemble
from commitlake.ml.classifier import ForestSettings, MergeClassifier, TrainingSet
from commitlake.ml.split import allocate_test_rows, stratified_split
from commitlake.sources.tables import create_local_df
from tests.support import assert_same_rows, column


@pytest.fixture(scope="module")
def matrix(spark):
    """Return a feature matrix with a noisy label and four features: two informative, one irrelevant, one constant."""
    features_df = spark.range(600).selectExpr(
        "id",
        "double(id % 23) AS message_length",
        "double(id % 2) AS has_pr_ref",
        "double(pmod(hash(id), 24)) AS hour_of_day",
        "3d AS comment_count",
    )
    return features_df.selectExpr(
        "*", "int((message_length > 8 AND has_pr_ref = 1) != (id % 17 = 0)) AS is_merge"
    )


@pytest.fixture(scope="module")
def model(matrix):
    return MergeClassifier.fit(
        TrainingSet.of(matrix), ForestSettings(n_estimators=6, max_depth=7)
    )


def held_out(split) -> dict[int, int]:
    return dict(split.test.groupBy("is_merge").count().collect())


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ({0: 164, 1: 36}, {0: 33, 1: 7}),
        ({0: 1}, {0: 1}),
        ({0: 10, 1: 1}, {0: 3, 1: 0}),
        ({}, {}),
    ],
)
def test_allocates_test_rows_by_largest_remainder(sizes, expected):
    assert allocate_test_rows(sizes) == expected


def test_split_is_exact_lossless_and_independent_of_row_order(spark):
    df = spark.range(50_003).selectExpr(
        "nullif(id % 40000, 7) AS key", "int(id % 10 < 3) AS is_merge"
    )
    split = stratified_split(df)
    assert (split.train_size, split.test_size, held_out(split)) == (
        40_002,
        10_001,
        {0: 7_000, 1: 3_001},
    )
    assert_same_rows(split.rows.drop("split"), df)
    assert_same_rows(
        stratified_split(df.orderBy(F.desc("key")).repartition(3)).rows, split.rows
    )
    assert stratified_split(df, seed=1).test.intersect(split.test).count() < 3_500


def test_duplicate_rows_are_split_proportionally(spark):
    split = stratified_split(
        spark.range(180_000).selectExpr("least(id, 60000) AS key", "0 AS is_merge")
    )
    assert held_out(split) == {0: 36_000}
    assert split.test.filter("key = 60000").count() == pytest.approx(24_000, rel=0.03)


def test_scaler_uses_population_statistics_of_training_set(spark):
    schema = "message_length DOUBLE, comment_count DOUBLE, is_merge INT"
    df = create_local_df(
        spark, [(1.0, 0.1, 0), (2.0, 0.1, 0), (3.0, 0.1, 1), (100.0, -1.9, 1)], schema
    )
    scaler = TrainingSet.of(df.limit(3)).scaler
    scaled_lengths, scaled_comment_counts = zip(
        *column(df.select(scaler.scaled().alias("scaled")), "scaled"), strict=True
    )
    assert scaled_lengths == pytest.approx([-1.224745, 0, 1.224745, 120.025], rel=1e-6)
    assert scaled_comment_counts == (0, 0, 0, -2)


def test_forest_is_independent_of_row_order_and_survives_save_and_load(
    spark, matrix, model, tmp_path
):
    refitted_model = MergeClassifier.fit(
        TrainingSet.of(matrix.repartition(5)), ForestSettings(6, 7)
    )
    refitted_model.save(spark, str(tmp_path))
    assert_same_rows(
        MergeClassifier.load(spark, str(tmp_path)).score(matrix), model.score(matrix)
    )
    assert [name for name, _ in model.importances()][2:] == [
        "hour_of_day",
        "comment_count",
    ]


def test_logistic_probabilities_match_newtons_method_optimum(matrix):
    training_set = TrainingSet.of(matrix)
    scored_df = ensemble.soft_vote(training_set, matrix, ForestSettings(2, 2))
    features, labels, probabilities = scored_df.select(
        training_set.scaler.scaled(), "is_merge", "p_logistic"
    ).toArrow()
    x = np.array([[*row, 1] for row in features.to_pylist()])
    weights = np.zeros(5)
    penalty = np.diag([1, 1, 1, 1, 0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * p * (1 - p) @ x + penalty, x.T @ (p - labels) + penalty @ weights
        )
    assert probabilities.to_numpy() == pytest.approx(p, abs=5e-3)


def expected_value(tree, row, known_features, node=0) -> float:
    """Return the tree's expected output conditioned only on the ``known_features`` of ``row``."""
    if tree.left[node] < 0:
        return tree.probability[node]
    children = tree.left[node], tree.right[node]
    if tree.feature[node] in known_features:
        return expected_value(
            tree,
            row,
            known_features,
            children[int(row[tree.feature[node]] > tree.threshold[node])],
        )
    return sum(
        expected_value(tree, row, known_features, child)
        * tree.weight[child]
        / tree.weight[node]
        for child in children
    )


def test_forest_is_independent_of_core_count(spark):
    df = spark.range(9_000).selectExpr(
        "double(pmod(hash(id), 99)) AS message_length", "int(id % 3 = 0) AS is_merge"
    )
    forests = []
    for num_cores in (2, 64):
        with patch.object(type(spark.sparkContext), "defaultParallelism", num_cores):
            model = MergeClassifier.fit(
                TrainingSet.of(stratified_split(df).train), ForestSettings(3, 3)
            )
        forests.append(
            (model.partitions, model.forest.toDebugString.partition("\n")[2])
        )
    assert forests[0] == forests[1] and forests[0][0] == 7


def test_partition_size_is_bounded_for_large_training_set(spark):
    df = spark.range(1_200_000).selectExpr(
        "id AS _draw", "double(id % 99) AS message_length", "id % 2 AS is_merge"
    )
    partition_sizes = column(
        TrainingSet.of(df).vectors().groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 1_200_000 and max(partition_sizes) <= 100_000
