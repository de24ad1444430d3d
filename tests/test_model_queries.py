"""Tests for the model training queries: holdout accuracy on generated commits and empty output for single-class input."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from commitlake.operators.features import FEATURE_COLUMNS
from commitlake.queries import features_sql, models, streams
from tests.support import (
    assert_same_rows,
    commit_row,
    collect_records,
    run_sql,
    write_tables,
)

MIN_ACCURACY = 0.85


@pytest.fixture(scope="module")
def stored(generated_dir) -> list[dict]:
    return run_sql(generated_dir, features_sql.FEATURE_TABLE).to_pylist()


def expected_holdout_size(row_count: int) -> int:
    return -(-row_count // 5)


def is_new(row: dict) -> bool:
    return row["loaded_at"] >= datetime(2025, 6, 1)


def assert_scores(
    rows: list[dict], feature_rows: list[dict], is_held_out, label_col: str = "is_merge"
) -> None:
    assert Counter(row["commit_sha"] for row in rows) == Counter(
        row["commit_sha"] for row in feature_rows
    )
    assert all(
        0 <= row["probability"] <= 1 and row["prediction"] == (row["probability"] > 0.5)
        for row in rows
    )
    assert (
        np.mean(
            [row["prediction"] == row[label_col] for row in rows if is_held_out(row)]
        )
        > MIN_ACCURACY
    )


def in_test_split(row: dict) -> bool:
    return row["split"] == "test"


def test_training(spark, generated_dir, stored):
    (run,) = models.train_merge_classifier(spark, generated_dir).collect()
    assert run[1:7] == ("commit-analysis", "FINISHED", 100, 10, 42, 13)
    assert (
        run.test_size
        == run.tn + run.fp + run.fn + run.tp
        == expected_holdout_size(len(stored))
        == len(stored) - run.train_size
    )
    assert (
        run.test_recall
        == run.test_accuracy
        == pytest.approx((run.tn + run.tp) / run.test_size)
    )
    assert (
        run.test_accuracy > MIN_ACCURACY
        and run.test_precision > 0.80
        and run.test_f1 > 0.77
    )


def test_split_and_scaling_handle_edge_cases(spark, odd_dir):
    matrix = run_sql(odd_dir, features_sql.FEATURE_MATRIX)
    split_df = models.ml_stratified_split(spark, odd_dir)
    assert_same_rows(split_df.drop("split"), matrix.select(["commit_sha", "is_merge"]))
    assert split_df.filter("split = 'test'").count() == expected_holdout_size(
        len(matrix)
    )

    scaled_df = models.ml_standard_scale(spark, odd_dir)
    feature_exprs = [
        f"features[{index}] AS {name}" for index, name in enumerate(FEATURE_COLUMNS)
    ]
    assert_same_rows(
        scaled_df.selectExpr("commit_sha", *feature_exprs, "is_merge"), matrix
    )
    rows = collect_records(scaled_df)
    train_features = np.array(
        [row["features"] for row in rows if not in_test_split(row)]
    )
    expected = (
        np.array([row["features"] for row in rows]) - train_features.mean(axis=0)
    ) / train_features.std(axis=0)
    assert np.array([row["scaled"] for row in rows]) == pytest.approx(expected)


def test_feature_importance(spark, generated_dir):
    ranked = (
        models.ml_feature_importance(spark, generated_dir).orderBy("position").collect()
    )
    importances = {row.feature: row.importance for row in ranked}
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert sum(importances[name] for name in FEATURE_COLUMNS) == pytest.approx(1)
    assert sum(importances[name] for name in FEATURE_COLUMNS[:4]) > sum(
        importances[name] for name in FEATURE_COLUMNS[4:8]
    )


def test_threshold_curve(spark, generated_dir, stored):
    curve = models.ml_threshold_curve(spark, generated_dir).collect()
    assert (
        len(curve) == 101
        and curve[0].tp + curve[0].fp == expected_holdout_size(len(stored))
        and curve[0].auc > 0.85
    )


def test_training_on_the_parent_label(spark, generated_dir, stored):
    rows = collect_records(models.ml_train_on_parent_label(spark, generated_dir))
    assert_scores(rows, stored, in_test_split, "is_actual_merge")
    assert sum(row["is_actual_merge"] for row in rows) == sum(
        (row["num_parents"] or 0) > 1 for row in stored
    )


def test_voting_ensemble(spark, generated_dir, stored):
    rows = collect_records(models.ml_voting_ensemble(spark, generated_dir))
    assert_scores(rows, stored, in_test_split)
    model_probabilities = np.array(
        [[row["p_forest"], row["p_logistic"], row["p_boosted"]] for row in rows]
    )
    assert [row["probability"] for row in rows] == pytest.approx(
        model_probabilities.mean(axis=1)
    )
    for probability_col in ("p_forest", "p_boosted"):
        assert (
            np.mean([(row[probability_col] > 0.5) == row["is_merge"] for row in rows])
            > MIN_ACCURACY
        )


def test_batch_prediction(spark, generated_dir, stored):
    rows = collect_records(models.ml_batch_predict(spark, generated_dir))
    assert_scores(rows, stored, is_new)
    assert all(row["is_new"] == is_new(row) for row in rows)


def test_stream_scoring_uses_historical_author_statistics(spark, generated_dir, stored):
    rows = collect_records(streams.stream_score_commits(spark, generated_dir))
    assert_scores(rows, stored, is_new)
    history = [
        row
        for row in stored
        if not is_new(row) and None not in (row["commit_sha"], row["author_email"])
    ]
    author_counts = Counter(row["author_email"] for row in history)
    expected = Counter(
        (row["commit_sha"], author_counts[row["author_email"]]) for row in stored
    )
    assert (
        Counter((row["commit_sha"], row["author_commit_count"]) for row in rows)
        == expected
    )


def test_retraining(spark, generated_dir, stored):
    current, challenger = models.ml_retrain_and_promote(spark, generated_dir).collect()
    new_count = sum(map(is_new, stored))
    assert (current.train_size, challenger.train_size) == (
        len(stored) - new_count,
        new_count - expected_holdout_size(new_count),
    )
    assert current.tp + current.fn == challenger.tp + challenger.fn
    assert (
        current.in_service
        != challenger.in_service
        == (challenger.test_f1 > current.test_f1 + 0.02)
    )


def test_cross_validation_by_repository(spark, generated_dir, stored):
    results = models.ml_cross_validate_by_repo(spark, generated_dir).collect()
    repo_counts = Counter(row["source_repository"] for row in stored)
    assert {row.source_repository: row.commits for row in results} == repo_counts
    assert sum(row.tp + row.tn for row in results) / len(stored) > MIN_ACCURACY


def test_explanations(spark, generated_dir, stored):
    rows = collect_records(models.ml_explain_predictions(spark, generated_dir))
    assert_scores(rows, stored, in_test_split)
    totals = [
        row["base_value"] + sum(row[f"shap_{name}"] for name in FEATURE_COLUMNS)
        for row in rows
    ]
    assert totals == pytest.approx([row["probability"] for row in rows], abs=1e-9)


def test_learning_curve_train_test_gap_narrows(spark, generated_dir, stored):
    curve = models.ml_learning_curve(spark, generated_dir).collect()
    first, *_, last = curve
    assert (last.train_size, last.test_size) == (
        len(stored) - expected_holdout_size(len(stored)),
        expected_holdout_size(len(stored)),
    )
    assert [
        100 * point.train_size / last.train_size for point in curve
    ] == pytest.approx([5, 10, 25, 50, 100], abs=2)
    assert (
        last.test_accuracy > MIN_ACCURACY
        and first.train_f1 - first.test_f1 > last.train_f1 - last.test_f1 > 0
    )


def test_errors_by_style_cover_all_test_rows(spark, generated_dir, stored):
    segments = models.ml_errors_by_commit_style(spark, generated_dir).collect()
    assert {row.style for row in segments} == {"merge", "squash", "rebase", "direct"}
    assert sum(row.commits for row in segments) == expected_holdout_size(len(stored))
    assert sum(row.error_rate * row.commits for row in segments) < (
        1 - MIN_ACCURACY
    ) * expected_holdout_size(len(stored))


def test_high_confidence_predictions_are_mostly_correct(spark, generated_dir, stored):
    bins = models.ml_calibration(spark, generated_dir).collect()
    assert sum(row.commits for row in bins) == expected_holdout_size(len(stored))
    assert bins[0].merge_rate < 0.1 and bins[-1].merge_rate > 0.8


def test_daily_performance_covers_all_new_commits(spark, generated_dir, stored):
    daily_metrics = models.ml_daily_performance(spark, generated_dir).collect()
    daily_counts = Counter(row["loaded_at"].date() for row in stored if is_new(row))
    assert {
        row.load_date: row.tn + row.fp + row.fn + row.tp for row in daily_metrics
    } == daily_counts
    assert (
        sum(row.tn + row.tp for row in daily_metrics) / daily_counts.total()
        > MIN_ACCURACY
    )


def test_model_trained_on_older_commits_does_not_fire_accuracy_trigger(
    spark, generated_dir
):
    triggers = {
        row.trigger: row
        for row in models.ml_retraining_triggers(spark, generated_dir).collect()
    }
    assert (
        len(triggers) == 6
        and triggers["accuracy"].observed > MIN_ACCURACY
        and not triggers["accuracy"].fired
    )


@pytest.mark.parametrize("rows", [0, 12], ids=["no rows", "one class"])
@pytest.mark.parametrize(
    "query",
    [
        models.train_merge_classifier,
        models.ml_feature_importance,
        models.ml_threshold_curve,
        models.ml_train_on_parent_label,
        models.ml_voting_ensemble,
        models.ml_batch_predict,
        models.ml_retrain_and_promote,
        models.ml_explain_predictions,
        models.ml_grid_search,
        models.ml_learning_curve,
        models.ml_errors_by_commit_style,
        models.ml_calibration,
        models.ml_daily_performance,
        models.ml_retraining_triggers,
        streams.stream_score_commits,
    ],
)
def test_empty_or_single_class_input_returns_no_rows(spark, tmp_path, query, rows):
    assert (
        query(
            spark, write_tables(tmp_path, commit_rows=map(commit_row, range(rows)))
        ).collect()
        == []
    )
