"""Test report boundary conditions on small synthetic inputs against hand-calculated results."""

import json
import math
from datetime import UTC, date, datetime, timedelta

import pytest

from commitlake.queries import (
    activity,
    features,
    ingestion,
    logs,
    quality,
    runs,
    warehouse,
)
from tests.support import (
    NOW,
    make_api_document,
    commit_row,
    make_log_line,
    write_tables,
)

MAY = datetime(2025, 5, 31, 23, 59)
JUNE = datetime(2025, 6, 1)


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables and return its rows keyed by their first ``num_keys`` columns."""

    def run(query, num_keys: int = 1, **tables) -> dict:
        rows = [
            tuple(row.values())
            for row in query(spark, write_tables(tmp_path, **tables))
            .toArrow()
            .to_pylist()
        ]
        rows_by_key = {
            row[0] if num_keys == 1 else row[:num_keys]: row[num_keys:] for row in rows
        }
        assert len(rows_by_key) == len(rows)
        return rows_by_key

    return run


def make_commits_with_values(column: str, *values, **overrides) -> list[dict]:
    return [
        commit_row(number, **{column: value}, **overrides)
        for number, value in enumerate(values)
    ]


def make_training_run(
    run_uuid: str,
    offset_hours: float,
    status: str = "FINISHED",
    seconds: float | None = 1,
    experiment_id: int = 1,
):
    start = NOW + timedelta(hours=offset_hours)
    end = seconds and start + timedelta(seconds=seconds)
    return {
        "run_uuid": run_uuid,
        "experiment_id": experiment_id,
        "status": status,
        "start_time": start,
        "end_time": end,
    }


def metric(run: str, value: float, second: int = 0, key: str = "test_f1") -> dict:
    return {
        "run_uuid": run,
        "key": key,
        "value": value,
        "logged_at": NOW + timedelta(seconds=second),
    }


def test_hourly_buckets_and_active_days_split_at_midnight_utc(answer):
    before_midnight = datetime(2025, 6, 7, 23, 59, 59, tzinfo=UTC)
    midnight = datetime(2025, 6, 8, tzinfo=UTC)
    rows = make_commits_with_values(
        "commit_message",
        " MERGE ",
        None,
        "🙂",
        author_date=before_midnight,
        comment_count=1,
    )
    rows += [
        commit_row(author_date=midnight, commit_message=None, comment_count=None),
        commit_row(commit_sha=None),
    ]
    assert answer(activity.temporal_metrics, 3, commit_rows=rows) == {
        (date(2025, 6, 7), 23, 6): (3, 1, 4.0, 1.0),
        (date(2025, 6, 8), 0, 0): (1, 0, None, 0.0),
    }
    (author_metrics,) = answer(activity.author_metrics, 2, commit_rows=rows).values()
    assert author_metrics == (4, 1, 4.0, 0.75, before_midnight, midnight, 2)


def test_messages_are_medium_from_50_and_long_from_200_characters(answer):
    rows = make_commits_with_values(
        "commit_message", "x" * 49, " " + "x" * 49, "é" * 199, "merge" * 40, None
    )
    result = answer(activity.engagement_by_category, 3, commit_rows=rows)
    assert {key[2]: measures for key, measures in result.items()} == {
        "short": (1, 0, 1, 0.49),
        "medium": (2, 0, 1, pytest.approx(1.245)),
        "long": (2, 1, 1, 3.0),
    }


def test_percentages_are_rounded_half_up(answer):
    rows = make_commits_with_values("commit_message", "EMERGEncy", None, *["fix"] * 30)
    assert answer(features.class_share, commit_rows=rows) == {
        0: (31, 96.88),
        1: (1, 3.13),
    }
    documents = [
        {"object_name": "s", "source_repository": "org/app", "parents": [{}, None]}
    ]
    documents += [
        {"object_name": "s", "source_repository": name}
        for name in [None] * 14 + ["unknown"]
    ]
    snapshot_stats = (16, 1, 15, 6.3, 93.8, 2)
    assert answer(ingestion.ingest_stats, 2, commit_docs=documents) == {
        ("s", "org/app"): (1, *snapshot_stats),
        ("s", "unknown"): (15, *snapshot_stats),
    }


def test_row_counts_reflect_staging_filter_and_mart_fan_out(answer):
    rows = make_commits_with_values(
        "author_name", "Ann", " Ann ", None
    ) + make_commits_with_values("author_name", "A", "B", author_email=None)
    assert answer(
        warehouse.layer_row_counts,
        commit_rows=[*rows, commit_row(author_name="C", author_date=None)],
    ) == {
        "raw.commits": (6,),
        "staging.stg_commits": (5,),
        "analytics.commit_metrics": (8,),
        "analytics.ml_features": (6,),
    }


def test_feature_statistics_ignore_nulls(answer):
    rows = make_commits_with_values("comment_count", 1, 5, None, loaded_at=MAY)
    rows += make_commits_with_values(
        "comment_count", 0, 1, 5, 6, 6, None, loaded_at=JUNE
    )
    assert answer(features.feature_summary, commit_rows=rows)["comment_count"] == (
        24 / 7,
        7,
        9,
    )
    daily_stats = answer(features.feature_daily_stats, 2, commit_rows=rows)
    assert len(daily_stats) == 26 and daily_stats[MAY.date(), "comment_count"] == (
        3,
        1,
        3.0,
        2.0,
        1.0,
        5.0,
    )
    assert daily_stats[JUNE.date(), "author_avg_comments"][3] == 0
    assert answer(features.feature_out_of_range, commit_rows=rows)["comment_count"] == (
        1.0,
        5.0,
        6,
        1,
        1,
        2,
    )


def test_correlation_is_null_for_constant_features(answer):
    rows = [
        commit_row(n, comment_count=n % 3, commit_message="x" * (9 - n % 3))
        for n in range(300)
    ]
    correlations = answer(features.feature_correlations, 2, commit_rows=rows)
    assert len(correlations) == 78
    assert {
        pair: value for pair, (value,) in correlations.items() if value is not None
    } == {
        ("comment_count", "has_comments"): pytest.approx(math.sqrt(3) / 2),
        ("comment_count", "message_length"): pytest.approx(-1),
        ("has_comments", "message_length"): pytest.approx(-math.sqrt(3) / 2),
    }


def test_f_score_requires_within_class_variance(answer):
    rows = make_commits_with_values(
        "comment_count", None, 2
    ) + make_commits_with_values("comment_count", 4, 6, commit_message="merge")
    scores = answer(features.feature_selection_scores, commit_rows=rows)
    assert (scores["comment_count"], scores["has_comments"]) == (
        (1.0, 5.0, 8.0, 1),
        (0.5, 1.0, 1.0, 2),
    )
    assert (scores["author_avg_comments"], scores["message_length"]) == (
        (4.0, 4.0, None, 3),
        (10.0, 5.0, None, 12),
    )


def test_run_ties_break_by_uuid_and_total_includes_unknown_experiments(answer):
    run_rows = [make_training_run(run_uuid, 0) for run_uuid in "dcBa"]
    run_rows += [
        make_training_run("z", 1, "RUNNING", None, 9),
        make_training_run("e", -1),
    ]
    result = answer(runs.recent_runs, training_runs=run_rows)
    assert [result[position][0] for position in sorted(result)] == list(
        "zBacd"
    ) and result[1][2] is None
    experiments = [
        {"experiment_id": n, "name": f"e{n}", "lifecycle_stage": "deleted"}
        for n in (1, 2)
    ]
    summary = answer(
        runs.experiment_summary, training_runs=run_rows, experiments=experiments
    )
    assert summary == {1: ("e1", "deleted", 5, 6), 2: ("e2", "deleted", 0, 6)}


def test_recent_metrics_sort_nan_first_on_ties_and_params_are_limited_to_twenty(answer):
    run_rows = [make_training_run("old", 0), make_training_run("new", 1)]
    metrics = [
        metric("old", 0.9),
        metric("new", 0.7),
        metric("new", math.nan),
        metric("new", 0.1, 5),
        metric("gone", 1),
    ]
    result = answer(
        runs.run_metrics_recent, training_runs=run_rows, run_metrics=metrics
    )
    assert [str(result[position][2]) for position in sorted(result)] == [
        "0.1",
        "nan",
        "0.7",
        "0.9",
    ]
    params = [
        {"run_uuid": run, "key": f"k{n}", "value": ""}
        for run in ("old", "new")
        for n in range(12)
    ]
    result = answer(runs.run_params_recent, training_runs=run_rows, run_params=params)
    assert (len(result), result[3][:2], result[20][:2]) == (
        20,
        ("new", "k10"),
        ("old", "k5"),
    )


def test_run_metric_uses_latest_non_nan_value(answer):
    run_rows = [
        make_training_run("a", 0, seconds=0.5),
        make_training_run("b", 1, seconds=2),
        make_training_run("c", 2, "FAILED", None),
    ]
    metrics = [
        metric("a", 0.9),
        metric("a", 0.25, 1),
        metric("a", 0.5, 1),
        metric("a", math.nan, 2),
        metric("c", 1),
    ]
    metrics += [metric("b", 1.0), metric("b", 0.1, key="TEST_ACCURACY")]
    run_rows.append(make_training_run("d", -0.01))
    assert answer(
        runs.training_daily_trend, 2, training_runs=run_rows, run_metrics=metrics
    ) == {
        (1, date(2025, 7, 1)): (3, 2, 1, 1.25, None, 0.75),
        (1, date(2025, 6, 30)): (1, 1, 0, 1.0, None, None),
    }


def test_only_promoted_runs_update_promotion_baseline(answer):
    scores = {"a": 0.5, "b": 0.5 + 0.02, "c": 0.99, "d": 0.53, "e": math.nan, "f": 0.54}
    run_rows = [
        make_training_run(run, 0, "FAILED" if run == "c" else "FINISHED")
        for run in scores
    ]
    result = answer(
        runs.model_promotions,
        2,
        training_runs=run_rows,
        run_metrics=map(metric, scores, scores.values()),
    )
    assert result == {(1, 1): ("a", NOW, 0.5, None), (1, 2): ("d", NOW, 0.53, "a")}


def test_detects_malformed_shas_and_negative_scores(answer):
    shas = [
        None,
        " " + "a" * 40,
        "a" * 39,
        "a" * 41,
        "A" * 40,
        "g" * 40,
        "a" * 40 + "\n",
    ]
    defects = answer(
        quality.dq_sha_format,
        2,
        commit_rows=make_commits_with_values("commit_sha", *shas),
    )
    counts = {
        defect: commit_count for (_, defect), (commit_count, _) in defects.items()
    }
    assert counts == {
        "missing": 1,
        "padded": 1,
        "wrong_length": 2,
        "upper_case": 1,
        "not_hex": 1,
    }
    rows = make_commits_with_values(
        "commit_message", "x" * 199, "x" * 200, None, comment_count=-1
    )
    assert [
        row[-1] for row in answer(quality.dq_expression, commit_rows=rows).values()
    ] == [-0.01]


def test_snapshot_passes_with_exactly_five_percent_invalid_dates(answer):
    def make_snapshot(name: str, size: int) -> list[dict]:
        documents = [
            make_api_document(number % (size - 1), object_name=name)
            for number in range(size)
        ]
        documents[0]["commit"]["author"] = {"date": "2025-06-31T10:00:00Z"}
        return documents

    listing = [
        {"object_name": name, "last_modified": NOW}
        for name in ("twenty", "nineteen", "empty")
    ]
    documents = (
        make_snapshot("twenty", 20)
        + make_snapshot("nineteen", 19)
        + make_snapshot("unlisted", 3)
    )
    assert answer(
        quality.dq_snapshot_reports, snapshot_objects=listing, commit_docs=documents
    ) == {
        "twenty": (20, 0, 1, 1, 3, 0, 1, 75.0, True),
        "nineteen": (19, 0, 1, 1, 2, 1, 1, 50.0, False),
        "empty": (0, 0, 0, 0, 3, 1, 0, 75.0, False),
    }


def test_text_log_with_invalid_date_falls_back_to_arrival_time(answer):
    texts = [
        "2025-06-30 10:00:00 | INFO |  a | b\n",
        "2025-06-31 10:00:00 | ERROR | ",
        "2025-06-30 10:00:00 | info | ",
    ]
    lines = [make_log_line(*line) for line in enumerate(texts)]
    assert answer(logs.log_parse_text, container_logs=lines) == {
        0: (True, datetime(2025, 6, 30, 10, tzinfo=UTC), "INFO", " a | b\n"),
        1: (True, lines[1]["arrived_at"], "ERROR", ""),
        2: (False, lines[2]["arrived_at"], None, texts[2]),
    }


def test_log_line_exactly_one_week_late_is_stored(answer):
    timestamps = [
        "2025-06-24T00:00:00Z",
        "2025-06-23T23:59:59.9999999Z",
        "2025-06-24T01:00:00+02:00",
        "2025-01-01T00:00:00",
    ]
    lines = [
        make_log_line(number, json.dumps({"time": ts}), arrived_at=NOW)
        for number, ts in enumerate(timestamps)
    ]
    lines += [lines[1] | {"container_name": name} for name in (None, "/PIPELINE")]
    assert answer(logs.log_drop_report, container_logs=lines) == {
        "/analytics-pipeline": (4, 0, 2, 2),
        "/PIPELINE": (1, 1, 0, 0),
        None: (1, 1, 0, 0),
    }


def test_saved_searches_are_case_sensitive_and_match_message_only(answer):
    texts = [
        "ERROR in Data Quality Validation",
        '{"level": "ERROR", "message": "x"}',
        "Completed successfully",
    ]
    lines = [make_log_line(*line) for line in enumerate(texts)]
    lines += [
        make_log_line(3, "ERROR, but Completed successfully", container_name="/dbt")
    ]
    result = answer(logs.log_saved_searches, 2, container_logs=lines)
    assert result.keys() == {("errors", 0), ("validation", 0), ("model_builds", 3)}


def test_only_successful_stages_have_a_duration(answer):
    start = "INFO | Starting Load"
    success = "INFO | Load Completed Successfully"
    failure = "ERROR | It broke"
    events = {
        0: start,
        10: success,
        20: start,
        50: success,
        60: start,
        99: failure,
        100: success,
        200: start,
    }
    lines = [
        make_log_line(second, f"2025-06-30 23:00:00 | {event}")
        for second, event in events.items()
    ]
    result = answer(logs.log_stage_durations, 2, container_logs=lines + lines[:1])
    assert result == {("Load", date(2025, 6, 30)): (4, 2, 1, 1, 20.0, 30.0)}
