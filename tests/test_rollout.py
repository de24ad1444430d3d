"""Tests for canary routing and release cycles, including every challenger rejection path."""

import threading
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest

from commitlake.lake import RAW_TABLE
from commitlake.ml.classifier import ForestSettings, MergeClassifier
from commitlake.plans import rollout, training
from commitlake.queries import models
from commitlake.sources.tables import read_table, create_local_df
from tests.support import (
    NOW,
    assert_same_rows,
    column,
    commit_row,
    make_input_df,
    write_tables,
)

SMALL_FOREST_SETTINGS = ForestSettings(n_estimators=15, max_depth=3)
TRAINING_DAY = datetime(2025, 5, 31)
CANARY_DAY = datetime(2025, 6, 30)


def load(load_time: datetime, *messages: str, **overrides) -> list[dict]:
    """Return 100 commit rows loaded at ``load_time``, cycling through ``messages``."""
    return [
        commit_row(
            load_time.day * 100 + n,
            loaded_at=load_time,
            commit_message=messages[n % len(messages)],
            **overrides,
        )
        for n in range(100)
    ]


LONG_MERGES = ("merge" + " and more" * 9, "fix")
SHORT_MERGES = ("merge", "fix" + " and more" * 9)


def run_release_cycle(spark, lake, rows: list[dict]) -> rollout.CycleResult:
    lake.warehouse.replace(RAW_TABLE, make_input_df(spark, "commit_rows", rows))
    return rollout.release_cycle(
        lake,
        *training.build_features_and_author_stats(lake),
        NOW,
        SMALL_FOREST_SETTINGS,
    )


def test_canary_routing_is_deterministic_by_sha(spark):
    commits_df = spark.range(40_000).selectExpr(
        "if(id < 50, NULL, sha1(string(id % 20000))) AS commit_sha"
    )
    shas_10_pct, shas_50_pct = (
        set(
            column(
                commits_df.filter(rollout.is_routed_to_challenger(fraction)),
                "commit_sha",
            )
        )
        for fraction in (0.1, 0.5)
    )
    assert (
        abs(len(shas_10_pct) - 2_000) < 170
        and shas_10_pct < shas_50_pct
        and None not in shas_50_pct
    )
    assert shas_10_pct.isdisjoint(
        column(
            commits_df.repartition(3).filter(~rollout.is_routed_to_challenger()),
            "commit_sha",
        )
    )


def test_model_metrics_match_hand_computed_values(spark):
    rows = [("current", 1, *pair) for pair in [(1, 1), (1, 0), (0, 0), (0, 0)]] + [
        ("challenger", 2, 1, 0)
    ]
    predictions_df = create_local_df(
        spark, rows, "model STRING, version INT, is_merge INT, prediction INT"
    )
    assert sorted(
        map(tuple, rollout.compute_model_metrics(predictions_df).collect())
    ) == [
        ("challenger", 2, 1, 0.0, 0.0),
        ("current", 1, 4, 0.75, pytest.approx((2 / 3 + 4 / 5) / 2)),
    ]


def test_promotes_better_challenger_only_after_canary_and_rejects_tie(spark, lake):
    out_of_window_rows = load(
        TRAINING_DAY - timedelta(seconds=1), *SHORT_MERGES
    ) + load(datetime(2025, 7, 1), *SHORT_MERGES)
    malformed_rows = [
        commit_row(loaded_at=TRAINING_DAY, commit_sha=sha) for sha in (None, "short")
    ]
    rows = (
        load(TRAINING_DAY, *LONG_MERGES)
        + load(CANARY_DAY, *LONG_MERGES)
        + out_of_window_rows
        + malformed_rows
    )
    with patch.object(
        rollout, "run_canary", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        run_release_cycle(spark, lake, rows)
    assert lake.models.in_service is None

    first = run_release_cycle(spark, lake, rows)
    assert (first.month, first.quarantined, first.checked_rows, first.outcome) == (
        date(2025, 6, 1),
        2,
        100,
        "promoted",
    )
    assert (first.current_f1, first.challenger_f1, first.canary_accuracy) == (
        pytest.approx(1 / 3),
        1,
        1,
    )
    second = run_release_cycle(spark, lake, rows)
    assert (second.outcome, second.canary_rows, second.serving_version) == (
        "not_better",
        None,
        2,
    )
    assert sorted(
        column(lake.warehouse.read(rollout.RELEASE_CYCLES_TABLE), "outcome")
    ) == ["not_better", "promoted"]
    assert set(
        column(lake.warehouse.read(rollout.TRAINING_QUARANTINE_TABLE), "commit_sha")
    ) == {None, "short"}
    assert (
        lake.models.versions().first().data_window
        == "2025-05-31T00:00:00+00:00/2025-06-30T00:00:00+00:00"
    )


@pytest.mark.parametrize(
    ("outcome", "rows"),
    [
        ("gate_failed", load(TRAINING_DAY, *LONG_MERGES, author_name=None)),
        ("one_class", load(TRAINING_DAY, "fix")),
        ("staging_failed", load(TRAINING_DAY, "merge", "merge", "fixed")),
        (
            "canary_failed",
            load(TRAINING_DAY, *LONG_MERGES) + load(CANARY_DAY, *SHORT_MERGES),
        ),
        ("canary_failed", load(TRAINING_DAY, *LONG_MERGES)),
    ],
)
def test_rejected_challenger_is_not_deployed(spark, lake, outcome, rows):
    cycle = run_release_cycle(spark, lake, rows)
    assert (cycle.outcome, lake.models.in_service) == (outcome, None)
    training_skipped = outcome in ("gate_failed", "one_class")
    assert (
        (cycle.challenger_f1 is None)
        == lake.models.versions().isEmpty()
        == training_skipped
    )
    assert (cycle.canary_rows is not None) == (outcome == "canary_failed")


def test_canary_scores_each_commit_from_last_day_once(spark, generated_dir):
    scored_df = models.ml_canary_comparison(spark, generated_dir)
    last_day_df = read_table(spark, generated_dir, "commit_rows").filter(
        "loaded_at >= TIMESTAMP_NTZ '2025-06-30'"
    )
    assert_same_rows(
        scored_df.select("commit_sha", "loaded_at"),
        last_day_df.select("commit_sha", "loaded_at"),
    )
    rows = scored_df.collect()
    for row in rows:
        is_correct = [
            other.prediction == other.is_merge
            for other in rows
            if other.model == row.model
        ]
        assert (row.model_rows, row.model_accuracy) == (
            len(is_correct),
            sum(is_correct) / len(is_correct),
        )


def test_serving_model_persists_across_monthly_cycles(spark, tmp_path):
    rows = load(datetime(2025, 2, 1), *LONG_MERGES) + load(
        datetime(2025, 2, 28), *LONG_MERGES
    )
    rows += [commit_row(loaded_at=datetime(2025, month, 1)) for month in (1, 4)]
    cycles_df = models.ml_gated_rollout(spark, write_tables(tmp_path, commit_rows=rows))
    assert [
        (row.month.month, row.outcome, row.in_service) for row in cycles_df.collect()
    ] == [
        (1, "gate_failed", None),
        (2, "promoted", date(2025, 2, 1)),
        (4, "gate_failed", date(2025, 2, 1)),
    ]


@pytest.mark.parametrize(
    "query",
    [models.ml_canary_comparison, models.ml_gated_rollout, models.ml_live_run_tracking],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_release_cycles_train_concurrently_and_decide_promotion_in_order(spark, lake):
    offset = timedelta(days=40)
    days = TRAINING_DAY, CANARY_DAY, TRAINING_DAY + offset
    lake.warehouse.replace(
        RAW_TABLE,
        make_input_df(
            spark,
            "commit_rows",
            [row for day in days for row in load(day, *LONG_MERGES)],
        ),
    )
    barrier = threading.Barrier(2, timeout=120)
    original_fit = MergeClassifier.fit

    def fit_after_barrier(*args) -> MergeClassifier:
        barrier.wait()
        return original_fit(*args)

    with patch.object(MergeClassifier, "fit", fit_after_barrier):
        cycles = rollout.release_cycles(
            lake,
            *training.build_features_and_author_stats(lake),
            [NOW, NOW + offset],
            SMALL_FOREST_SETTINGS,
        )
    decisions = [
        (cycle.outcome, cycle.challenger_version, cycle.serving_version)
        for cycle in cycles
    ]
    assert decisions == [("promoted", 1, 1), ("not_better", 2, 1)]
