"""Test that streaming results match batch results across micro-batch boundaries, restarts and replays."""

import json
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from commitlake.errors import LakeError
from commitlake.ml.classifier import ForestSettings
from commitlake.operators.features import (
    build_author_lookup,
    author_statistics,
    engineer_features,
    build_feature_matrix,
)
from commitlake.plans import maintenance, training
from commitlake.queries import streams, streams_sql
from commitlake.sources.tables import read_table, stream_table
from commitlake.streaming import commits, logs, sinks
from commitlake.streaming.sinks import await_termination
from tests.support import (
    NOW,
    make_arrow_table,
    assert_same_rows,
    column,
    commit_row,
    make_input_df,
    make_log_line,
    measured_work,
    run_sql,
    session_settings,
)

ANNOUNCED_COMMITS_SQL = "SELECT DISTINCT source_repository, sha AS commit_sha FROM commit_docs WHERE sha NOTNULL"
ROUTED_SQL_BY_TABLE = {
    table: f"SELECT * EXCLUDE (destination) FROM ({streams_sql.ROUTED_COMMITS}) WHERE destination = '{destination}'"
    for table, destination in (
        (commits.COMMITS, "commits"),
        (commits.QUARANTINE, "quarantine"),
    )
}


@pytest.fixture
def run_with_restart(spark, open_lake, odd_dir, tmp_path):
    """Stream an edge-case table as three files in three micro-batches. Restart after the second batch,
    simulating a crash between the sink write and the checkpoint commit, so that batch is replayed.
    """

    def run(table: str, job) -> None:
        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        input_dir = tmp_path / "inbox" / f"{table}.parquet"
        input_dir.mkdir(parents=True)
        for parts in ([2, 0], [1]):
            for part in parts:
                pq.write_table(
                    rows.take(list(range(part, len(rows), 3))),
                    input_dir / f"{part}.parquet",
                )
            for commit_file in (tmp_path / "lake").glob(
                "warehouse/*/*/_checkpoint/commits/*1*"
            ):
                commit_file.unlink()
            await_termination(
                job(
                    stream_table(
                        spark, str(input_dir.parent), table, bytes_per_batch=1
                    ),
                    open_lake(),
                )
            )

    return run


@pytest.mark.parametrize(
    ("source", "job", "expected"),
    [
        ("container_logs", logs.collect, {logs.ENTRIES: streams_sql.LOG_STORE}),
        ("container_logs", logs.tail_errors, {logs.ERRORS: streams_sql.ERRORS}),
        (
            "container_logs",
            logs.track_error_rates,
            {logs.ERROR_RATES: streams_sql.ERROR_RATES},
        ),
        ("commit_docs", commits.load, ROUTED_SQL_BY_TABLE),
        ("commit_docs", commits.announce, {commits.NEW_COMMITS: ANNOUNCED_COMMITS_SQL}),
        (
            "commit_rows",
            commits.track_daily_activity,
            {commits.DAILY_ACTIVITY: streams_sql.DAILY_ACTIVITY},
        ),
        (
            "commit_rows",
            commits.track_authors,
            {commits.AUTHOR_METRICS: streams_sql.AUTHOR_METRICS},
        ),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    run_with_restart, lake, odd_dir, source, job, expected
):
    run_with_restart(source, job)
    for table, sql in expected.items():
        expected_rows = run_sql(odd_dir, sql)
        assert_same_rows(
            lake.warehouse.read(table).select(*expected_rows.column_names),
            expected_rows,
        )


def test_streaming_predictions_match_saved_model_batch_predictions(
    spark, run_with_restart, lake, odd_dir
):
    commits_df = read_table(spark, odd_dir, "commit_rows")
    history_df = commits_df.filter(~training.is_recent(NOW))
    training.deploy(lake, engineer_features(history_df), ForestSettings(5, 4))
    run_with_restart("commit_rows", commits.score)
    author_lookup = build_author_lookup(author_statistics(history_df))
    feature_matrix = build_feature_matrix(
        engineer_features(commits_df, author_lookup), "commit_sha", "loaded_at"
    )
    expected_df = commits.select_prediction_columns(
        lake.models.load().score(feature_matrix)
    )
    assert_same_rows(lake.warehouse.read(commits.PREDICTIONS), expected_df)


def test_each_new_commit_matches_a_source_document(spark, odd_dir):
    new_commits_df = streams.stream_new_commits(spark, odd_dir)
    documents_df = read_table(spark, odd_dir, "commit_docs").withColumnRenamed(
        "sha", "commit_sha"
    )
    assert new_commits_df.exceptAll(
        documents_df.select(*new_commits_df.columns)
    ).isEmpty()
    assert new_commits_df.count() == run_sql(odd_dir, ANNOUNCED_COMMITS_SQL).num_rows


def test_log_store_is_partitioned_by_day(spark, lake, odd_dir):
    await_termination(
        logs.collect(stream_table(spark, odd_dir, "container_logs"), lake)
    )
    partitions = {
        Path(file).parent.name
        for file in lake.warehouse.read(logs.ENTRIES).inputFiles()
    }
    assert {"day=2025-06-23", "day=2025-06-30", "day=2037-01-01"} <= partitions


def test_stream_rejects_existing_table_without_checkpoint(spark, lake, odd_dir):
    lake.warehouse.replace(logs.ERRORS, spark.range(1))
    with pytest.raises(LakeError, match="read positions"):
        logs.tail_errors(stream_table(spark, odd_dir, "container_logs"), lake)


@pytest.fixture
def run_after_restore(spark, lake, tmp_path):
    """Stream log lines 1 and 2, restore a backup taken between them, then stream line 3."""
    input_dir = tmp_path / "container_logs.parquet"
    input_dir.mkdir()

    def stream_line(job, number: int) -> None:
        pq.write_table(
            make_arrow_table("container_logs", [make_log_line(number, "text")]),
            input_dir / f"{number}.parquet",
        )
        await_termination(
            job(stream_table(spark, str(tmp_path), "container_logs"), lake)
        )

    def run(job) -> None:
        stream_line(job, 1)
        backup_name = maintenance.backup(lake.warehouse, lake.backups, NOW)
        stream_line(job, 2)
        maintenance.restore(lake.warehouse, lake.backups, backup_name)
        stream_line(job, 3)

    return run


def test_append_stream_recovers_all_rows_after_restore(run_after_restore, lake):
    run_after_restore(logs.collect)
    assert sorted(column(lake.warehouse.read(logs.ENTRIES), "entry_id")) == [1, 2, 3]


def test_streaming_aggregation_fails_after_restoring_stale_backup(run_after_restore):
    with pytest.raises(StreamingQueryException, match="lacks batches 1 to 1"):
        run_after_restore(logs.track_error_rates)


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Append files to an input table and run a streaming job until it has processed them."""

    def run(table: str, job, *files: list[dict], **options) -> None:
        input_dir = tmp_path / f"{table}.parquet"
        input_dir.mkdir(exist_ok=True)
        for number, rows in enumerate(files, start=len(list(input_dir.iterdir()))):
            pq.write_table(
                make_arrow_table(table, rows), input_dir / f"{number}.parquet"
            )
        await_termination(
            job(stream_table(spark, str(tmp_path), table, **options), lake)
        )

    return run


def distinct_commit(number: int) -> dict:
    keys = {
        "author_email": f"{number}@example.com",
        "source_repository": f"org/{number}",
    }
    return commit_row(
        number, commit_message="merge it" if number % 2 else "fix", **keys
    )


def distinct_line(number: int) -> dict:
    return make_log_line(number, "text", container_name=f"/analytics-{number}")


@pytest.mark.parametrize(
    ("table", "job", "row"),
    [
        ("commit_rows", commits.track_authors, distinct_commit),
        ("commit_rows", commits.track_daily_activity, distinct_commit),
        ("commit_rows", commits.score, distinct_commit),
        ("container_logs", logs.track_error_rates, distinct_line),
    ],
)
def test_small_batch_updates_large_table_incrementally_without_drop(
    spark, lake, deliver, table, job, row
):
    rows = list(map(row, range(3_000)))
    if job is commits.score:
        training.deploy(
            lake,
            engineer_features(make_input_df(spark, table, rows)),
            ForestSettings(2, 2),
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deliver(table, job, rows)
        with measured_work(spark) as metrics, patch.object(
            spark, "sql", wraps=spark.sql
        ) as sql_spy:
            deliver(table, job, rows[:10])
    assert 10 <= metrics["written"] <= 30 and metrics["shuffled"] <= 60
    assert {call.args[0].split()[0] for call in sql_spy.mock_calls} == {
        "ALTER",
        "COMMENT",
    }


def test_partial_aggregates_use_tiered_compaction(lake, deliver, odd_dir, monkeypatch):
    monkeypatch.setattr(sinks, "PARTS_PER_FOLD", 2)
    rows = pq.read_table(f"{odd_dir}/commit_rows.parquet").to_pylist()
    deliver(
        "commit_rows",
        commits.track_authors,
        *(rows[part::7] for part in range(7)),
        bytes_per_batch=1,
    )
    assert lake.warehouse.describe(
        f"{commits.AUTHOR_METRICS}_parts"
    ).partitions.keys() == {"0", "4", "6"}
    assert_same_rows(
        lake.warehouse.read(commits.AUTHOR_METRICS),
        run_sql(odd_dir, streams_sql.AUTHOR_METRICS),
    )


def test_log_store_avoids_small_files_for_late_data_and_splits_skewed_partitions(
    spark, lake, deliver
):
    def make_line(number: int) -> dict:
        day = 30 - number % 200 if number % 200 < 6 else 30
        return make_log_line(
            number % 3_000,
            json.dumps(
                {"time": f"2025-06-{day}T12:00:00Z", "message": f"line {number}"}
            ),
        )

    files = [
        list(map(make_line, range(start, start + 1_000)))
        for start in range(0, 16_000, 1_000)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        deliver("container_logs", logs.collect, *files)
    file_counts = Counter(
        Path(file).parent.name
        for file in lake.warehouse.read(logs.ENTRIES).inputFiles()
    )
    assert (
        file_counts.pop("day=2025-06-30") > 1
        and sorted(file_counts.values())[:4] == [1] * 4
        and file_counts.total() < 10
    )
