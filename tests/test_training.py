"""Tests for training run tracking, model persistence, promotion and rollback."""

from datetime import datetime
from unittest.mock import patch

import pytest

from commitlake.errors import LakeError, ModelNotFoundError
from commitlake.ml.classifier import ForestSettings, MergeClassifier
from commitlake.ml.tracking import import_runs, tracked_run
from commitlake.operators import runs
from commitlake.operators.features import engineer_features
from commitlake.plans import training
from commitlake.plans.reports import build_report
from commitlake.queries import models, runs_sql
from commitlake.sources.tables import read_table
from tests.support import (
    NOW,
    assert_same_rows,
    column,
    commit_row,
    make_input_df,
    run_sql,
)

SMALL_FOREST_SETTINGS = ForestSettings(n_estimators=15, max_depth=3)


def features(spark, *periods: tuple[datetime, bool]):
    """Build features for 60 commits per period; each period's flag sets whether merge messages are long or short."""
    rows = [
        commit_row(
            n, loaded_at=loaded_at, commit_message=prefix + " and more" * 9 * is_long
        )
        for loaded_at, merges_are_long in periods
        for prefix, is_long in (
            ("merge", merges_are_long),
            ("fix", not merges_are_long),
        )
        for n in range(30)
    ]
    return engineer_features(make_input_df(spark, "commit_rows", rows))


def tracked(lake, *tables):
    return [lake.warehouse.read(f"tracking.{table}") for table in tables]


def test_successful_and_failed_runs_are_tracked_under_one_experiment(
    spark, lake, tmp_path, caplog
):
    features_df = features(spark, (datetime(2025, 6, 30), True))
    (tmp_path / "blocked").write_text("a file where the upload's folder should be")
    result = training.train(
        lake, features_df, SMALL_FOREST_SETTINGS, upload_to=str(tmp_path / "blocked")
    )
    assert "upload" in caplog.text and lake.models.in_service == result.version
    assert result.confusion == {"tn": 6, "fp": 0, "fn": 0, "tp": 6}
    assert [df.count() for df in tracked(lake, "run_params", "run_metrics")] == [7, 5]

    with patch.object(
        MergeClassifier, "fit", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        training.train(lake, features_df, SMALL_FOREST_SETTINGS)
    comparison_df = runs.compare_runs(
        *tracked(lake, "experiments", "training_runs", "run_metrics", "run_params")
    )
    assert sorted(
        map(
            tuple,
            comparison_df.select(
                "status", "experiment_id", "n_estimators", "test_f1"
            ).collect(),
        )
    ) == [
        ("FAILED", 1, "15", None),
        ("FINISHED", 1, "15", 1.0),
    ]
    assert lake.models.versions().collect() == [
        (result.version, result.run.run_uuid, 48, None, True)
    ]


def test_active_run_is_visible_to_other_readers(lake, open_lake):
    def read_run_statuses() -> list[tuple]:
        return list(
            map(tuple, build_report(open_lake(), "run-statuses", NOW).collect())
        )

    with tracked_run(lake.warehouse, "trial", {"depth": 3, "trees": 5}) as run:
        run.metrics["test_f1"] = 0.5
        assert read_run_statuses() == [("trial", "RUNNING", 1, 1, 2, 0)]
    assert read_run_statuses() == [("trial", "FINISHED", 1, 0, 2, 1)]
    assert build_report(lake, "experiments", NOW).collect() == [
        (1, "trial", "active", 1, 1)
    ]
    assert build_report(lake, "recent-metrics", NOW).collect() == [
        (1, run.run_uuid, "test_f1", 0.5)
    ]
    assert [
        row[2:] for row in build_report(lake, "recent-parameters", NOW).collect()
    ] == [("depth", "3"), ("trees", "5")]


def test_existing_runs_table_is_preserved_and_blocks_import(spark, lake, small_dir):
    existing_df = lake.warehouse.replace(
        "tracking.training_runs", read_table(spark, small_dir, "training_runs")
    )
    with tracked_run(lake.warehouse, "trial", {}) as run, pytest.raises(
        LakeError, match="already has"
    ):
        import_runs(lake.warehouse, small_dir)
    assert_same_rows(
        tracked(lake, "training_runs")[0].filter(f"run_uuid != '{run.run_uuid}'"),
        existing_df,
    )


def test_new_run_is_appended_without_modifying_imported_runs(spark, small_dir):
    rows = models.ml_live_run_tracking(spark, small_dir).collect()
    phases = ("before", "during", "after")
    before, during, after = (
        {row[1:3]: row[3:] for row in rows if row.moment == phase} for phase in phases
    )
    assert (
        sum(counts[0] for counts in before.values())
        == read_table(spark, small_dir, "training_runs").count()
    )
    for actual, status, deltas in (
        (during, "RUNNING", (1, 1, 7, 0)),
        (after, "FINISHED", (1, 0, 7, 5)),
    ):
        key = training.EXPERIMENT_NAME, status
        assert actual == before | {
            key: tuple(map(sum, zip(before.get(key, [0] * 4), deltas, strict=True)))
        }


def test_training_is_skipped_for_missing_label_or_single_class(spark, lake):
    features_df = features(spark, (datetime(2025, 6, 30), True))
    assert training.train(lake, features_df.drop("is_merge")) is None
    assert training.train(lake, features_df.filter("is_merge = 1")) is None
    assert training.deploy(lake, features_df.filter("is_merge = 0")) is None
    with pytest.raises(ModelNotFoundError):
        training.predict(lake, features_df)


def test_better_challenger_is_promoted_and_can_be_rolled_back(spark, lake, open_lake):
    features_df = features(
        spark, (datetime(2025, 5, 31), True), (datetime(2025, 6, 1), False)
    )
    training.deploy(
        lake, features_df.filter(~training.is_recent(NOW)), SMALL_FOREST_SETTINGS
    )
    comparison_df = training.retrain(
        lake, features_df, NOW, SMALL_FOREST_SETTINGS
    ).select("model", "train_size", "test_f1", "in_service")
    assert list(map(tuple, comparison_df.collect())) == [
        ("current", 60, 0.0, False),
        ("challenger", 48, 1.0, True),
    ]

    # An equally good challenger is saved, but not promoted.
    assert column(
        training.retrain(lake, features_df, NOW, SMALL_FOREST_SETTINGS), "in_service"
    ) == [True, False]
    registry = open_lake().models
    assert registry.in_service == 2 and registry.load(3).train_size == 48
    assert registry.roll_back() == 1 and registry.load().train_size == 60
    with pytest.raises(ModelNotFoundError):
        registry.roll_back()


@pytest.mark.parametrize("habit_changed", [False, True])
def test_monitoring_detects_deployed_model_degradation(spark, lake, habit_changed):
    features_df = features(
        spark, (datetime(2025, 5, 31), True), (datetime(2025, 6, 1), not habit_changed)
    )
    training.deploy(
        lake, features_df.filter(~training.is_recent(NOW)), SMALL_FOREST_SETTINGS
    )
    fired_triggers = set(
        column(training.monitor(lake, features_df, NOW).filter("fired"), "trigger")
    )
    assert (
        fired_triggers >= {"accuracy", "weighted_f1", "feature_drift"}
        if habit_changed
        else not fired_triggers
    )


@pytest.mark.parametrize("page_size", [1, 3])
def test_promotions_are_independent_of_page_size(spark, generated_dir, page_size):
    tables = [
        read_table(spark, generated_dir, table)
        for table in ("training_runs", "run_metrics")
    ]
    assert_same_rows(
        runs.simulate_promotions(*tables, page_size=page_size),
        run_sql(generated_dir, runs_sql.PROMOTIONS),
    )
