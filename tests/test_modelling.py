"""Tests for staging, marts and features against hand-computed results, and for the incremental refresh."""

from datetime import datetime
from unittest.mock import patch

import pytest

from commitlake.lake import FEATURE_TABLE, MART_TABLE, RAW_TABLE
from commitlake.operators import marts
from commitlake.operators.cleaning import clean_documents, with_load_metadata
from commitlake.operators.features import engineer_features, build_feature_matrix
from commitlake.operators.staging import stage_commits
from commitlake.plans import feature_store, modelling
from commitlake.plans.mart_refresh import refresh_mart
from commitlake.sources.files import Journal
from commitlake.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    assert_same_rows,
    commit_row,
    make_input_df,
    measured_work,
)


@pytest.fixture
def raw(spark):
    """Return five sample commits: four dated Monday, Saturday, Sunday and Tuesday, and one with an invalid date."""
    commits = [
        ("Ann", "ann@example.com", "2024-01-01T10:00:00Z", "Test commit", 0, 1),
        (
            "Ann B",
            " ANN@example.com ",
            "2024-01-06T17:59:59Z",
            "Merge pull request #12",
            2,
            2,
        ),
        (
            "Bo",
            "bo@users.noreply.github.com",
            "2024-01-07T18:00:00Z",
            "Improve emergency exit",
            None,
            1,
        ),
        ("Cy", "cy", "2024-01-02T08:59:59Z", "\tFix #7\n", 1, 2),
        ("Bo", "bo@users.noreply.github.com", "not-a-date", "No date", 3, 0),
    ]
    documents = [
        {
            "sha": str(index),
            "commit": {
                "author": {"name": name, "email": email, "date": date},
                "message": message,
                "comment_count": comment_count,
            },
            "parents": [{}] * num_parents,
        }
        for index, (
            name,
            email,
            date,
            message,
            comment_count,
            num_parents,
        ) in enumerate(commits)
    ]
    return with_load_metadata(
        clean_documents(make_input_df(spark, "commit_docs", documents)), NOW
    )


def assert_columns(df, **expected):
    assert df.orderBy("commit_sha").select(*expected).toArrow().to_pydict() == expected


def test_raw_commits(raw):
    assert_columns(
        raw,
        message_length=[11, 22, 22, 6, 7],
        is_merge_commit=[False, True, True, False, False],
        is_actual_merge=[False, True, False, True, False],
        day_of_week=[0, 5, 6, 1, None],
    )


def test_mart_join_fans_out_for_email_with_two_names(raw):
    assert_columns(
        marts.commit_metrics(stage_commits(raw)),
        commit_sha=list("001123"),
        author_total_commits=[1] * 6,
    )


def test_mart_at_email_grain(raw):
    assert_columns(
        marts.commit_metrics(stage_commits(raw), marts.EMAIL_GRAIN),
        author_total_commits=[2, 2, 1, 1],
        day_of_week=[1, 6, 0, 2],
        time_category=[
            "business_hours",
            "business_hours",
            "evening",
            "night_early_morning",
        ],
        day_category=["weekday", "weekend", "weekend", "weekday"],
        engagement_score=[0.11, 5.22, 1.22, 2.06],
    )


def test_features(raw):
    assert_columns(
        engineer_features(raw),
        message_word_count=[2, 4, 3, 2, 2],
        has_issue_ref=[0, 1, 0, 1, 0],
        has_pr_ref=[0, 1, 1, 0, 0],
        is_weekend=[0, 1, 1, 0, 0],
        is_business_hours=[1, 1, 0, 0, 0],
        is_company_email=[0, 0, 1, 0, 1],
        author_commit_count=[1, 1, 2, 1, 2],
        author_avg_comments=[0.0, 2.0, 1.5, 1.0, 1.5],
    )


def test_skips_feature_groups_with_missing_input_columns(raw):
    assert build_feature_matrix(
        engineer_features(raw.select("comment_count", "author_email"))
    ).columns == [
        "is_company_email",
        "has_comments",
        "comment_count",
        "author_avg_comments",
    ]
    assert engineer_features(raw.select("commit_sha")).columns == ["commit_sha"]


def test_build_features_prefers_mart_and_overwrites_schema(lake, raw):
    lake.warehouse.replace(RAW_TABLE, raw)
    assert modelling.build_features(lake.warehouse).count() == 5
    modelling.build_mart(lake.warehouse)
    assert modelling.build_features(lake.warehouse).count() == 6
    assert "engagement_score" in lake.warehouse.read(FEATURE_TABLE).columns


def test_feature_write_failure_is_logged_without_raising(lake, raw, tmp_path, caplog):
    lake.warehouse.replace(RAW_TABLE, raw)
    (tmp_path / "lake" / "warehouse" / "analytics").write_text(
        "a file where the folder should be"
    )
    assert modelling.build_features(lake.warehouse, [RAW_TABLE]).count() == 5
    assert f"Could not write {FEATURE_TABLE}" in caplog.text


def test_incremental_mart_refresh_matches_full_rebuild(spark, lake):
    def assert_refresh_matches_rebuild(rows: list[dict]) -> None:
        staged_df = stage_commits(
            lake.warehouse.replace(RAW_TABLE, make_input_df(spark, "commit_rows", rows))
        )
        assert_same_rows(refresh_mart(lake.warehouse), marts.commit_metrics(staged_df))

    def make_load(day: int, *row_overrides: dict) -> list[dict]:
        return [
            commit_row(day, loaded_at=datetime(2025, 6, day), **overrides)
            for overrides in row_overrides
        ]

    first_load = make_load(
        1, {}, {"author_email": "bo@example.com"}, {"author_email": None}
    )
    second_load = make_load(2, {"author_name": "Ann B"}, {"author_email": None})
    assert_refresh_matches_rebuild(first_load)

    lake.warehouse.replace(
        RAW_TABLE, make_input_df(spark, "commit_rows", first_load + second_load)
    )
    with patch.object(Journal, "record", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        refresh_mart(lake.warehouse)
    assert lake.warehouse.read(MART_TABLE).count() == 3

    assert_refresh_matches_rebuild(first_load + second_load)
    metadata_before = list(map(lake.warehouse.describe, lake.warehouse.names()))
    refresh_mart(lake.warehouse)
    refresh_mart(lake.warehouse, before=datetime(2025, 6, 2))
    assert list(map(lake.warehouse.describe, lake.warehouse.names())) == metadata_before
    # A full reload removes the earlier loads.
    assert_refresh_matches_rebuild(make_load(3, {}))

    # The corrected load has the same timestamp and row count. A refresh interrupted before its last step leaves the mart unchanged.
    corrected_load = make_load(3, {"commit_message": "Corrected"})
    mart_before = lake.warehouse.read(MART_TABLE).toArrow()
    lake.warehouse.replace(
        RAW_TABLE, make_input_df(spark, "commit_rows", corrected_load)
    )
    with patch.object(
        Warehouse, "replace", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        refresh_mart(lake.warehouse)
    assert_same_rows(lake.warehouse.read(MART_TABLE), mart_before)
    assert_refresh_matches_rebuild(corrected_load)
    assert modelling.build_mart(lake.warehouse).count() == 1
    assert_refresh_matches_rebuild(first_load)


def test_small_incremental_load_writes_and_shuffles_few_rows(spark, lake):
    old_rows = [
        commit_row(
            n, author_email=f"{n % 1_000}@example.com", loaded_at=datetime(2025, 6, 1)
        )
        for n in range(5_000)
    ]
    new_rows = [commit_row(-n, author_email=f"{n}@example.com") for n in range(10)]
    for rows in (old_rows, old_rows + new_rows):
        lake.warehouse.replace(RAW_TABLE, make_input_df(spark, "commit_rows", rows))
        with measured_work(spark) as metrics:
            mart_df = refresh_mart(lake.warehouse)
    assert metrics["written"] == 22 and metrics["shuffled"] < 100
    assert mart_df.filter("author_total_commits = 6").count() == 60


def test_author_features_are_point_in_time_correct_and_immutable(spark, lake):
    days = [datetime(2025, 6, day) for day in (1, 2, 3)]
    row_specs = [
        (0, {"comment_count": None}),
        (1, {"comment_count": 4}),
        (1, {"commit_sha": None, "comment_count": -1}),
    ]
    row_specs += [(2, {"comment_count": 99}), (2, {"author_email": None})]
    rows = [
        commit_row(loaded_at=days[day_index], **overrides)
        for day_index, overrides in row_specs
    ]
    commits_df = lake.warehouse.replace(
        RAW_TABLE, make_input_df(spark, "commit_rows", rows)
    )
    table_states = []
    for cutoff in (days[1], None, None):
        feature_store.add_loads(lake.warehouse, cutoff)
        table_states.append(lake.warehouse.describe(feature_store.VERSIONS_TABLE))
    assert (
        table_states[0].partitions.items() < table_states[1].partitions.items()
        and table_states[1] == table_states[2]
    )

    training_df = feature_store.build_training_set(
        commits_df, lake.warehouse.read(feature_store.VERSIONS_TABLE)
    )
    assert [
        tuple(row)[4:]
        for row in training_df.orderBy("loaded_at", "author_email").collect()
    ] == [
        (None, None, None),
        (days[0], 1, None),
        (days[0], 1, None),
        (None, None, None),
        (days[1], 2, 1.5),
    ]
