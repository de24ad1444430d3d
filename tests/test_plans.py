"""Tests for the physical plan properties that determine query scalability."""

import re
from datetime import timedelta

import pytest

from commitlake.operators import log_search, marts
from commitlake.operators.lookup import position_salt
from commitlake.operators.staging import stage_commits
from commitlake.queries import (
    activity,
    features,
    graphs,
    ingestion,
    logs,
    quality,
    runs,
)
from commitlake.sources.tables import read_table, stream_table
from commitlake.streaming import logs as log_streams
from commitlake.streaming.sinks import await_termination
from tests.support import NOW, session_settings


@pytest.mark.parametrize(
    "query",
    [
        ingestion.snapshot_changes,
        activity.author_metrics,
        activity.top_engaged_commits,
        activity.approx_active_authors,
        quality.dq_duplicates,
        quality.dq_invalid_emails,
        quality.dq_snapshot_reports,
        graphs.dq_missing_parents,
        features.ml_feature_matrix,
        runs.experiment_summary,
        logs.log_multiline_records,
        logs.approx_frequent_log_messages,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|Pandas", plan_of(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (activity.merge_distribution, "num_parents:bigint"),
        (quality.dq_repo_freshness, "source_repository:string,loaded_at:timestamp_ntz"),
        (
            activity.mart_fanout_audit,
            "commit_sha:string,author_name:string,author_email:string,author_date:timestamp",
        ),
        (
            ingestion.snapshot_changes,
            "object_name:string,sha:string,commit:struct<comment_count:bigint>",
        ),
    ],
)
def test_scan_prunes_unused_columns(spark, small_dir, plan_of, query, columns):
    assert f"ReadSchema: struct<{columns}>" in plan_of(query(spark, small_dir))


def test_mart_avoids_shuffling_commits_with_few_authors(spark, small_dir, plan_of):
    plan = plan_of(
        marts.commit_metrics(stage_commits(read_table(spark, small_dir, "commit_rows")))
    )
    assert "hashpartitioning" not in plan
    assert "PushedFilters: [IsNotNull(commit_sha), IsNotNull(author_date)]" in plan


def test_mart_sorts_commits_once_when_broadcast_is_disabled(spark, small_dir, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mart_df = marts.commit_metrics(
            stage_commits(read_table(spark, small_dir, "commit_rows")),
            salt=position_salt(),
        )
        assert len(re.findall(r"Sort\nInput .*commit_message", plan_of(mart_df))) == 1


@pytest.mark.parametrize(
    "query", [logs.log_dashboard_panels, logs.log_saved_searches, logs.log_drop_report]
)
def test_log_lines_are_scanned_and_parsed_once(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert plan.count("ReadSchema") == plan.count("from_json(StructField(value") == 1


def test_log_search_prunes_partitions_and_pushes_down_label_filter(
    spark, lake, small_dir, plan_of
):
    await_termination(
        log_streams.collect(stream_table(spark, small_dir, "container_logs"), lake)
    )
    search = log_search.LogSearch(equals={"stream": "stderr"})
    matches_df = log_search.tail_entries(
        lake.warehouse.read(log_streams.ENTRIES), search, NOW - timedelta(hours=1), NOW
    )
    plan = plan_of(matches_df)
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2025-06-30", plan)
    assert "EqualTo(stream,stderr)" in plan and "TakeOrderedAndProject" in plan
