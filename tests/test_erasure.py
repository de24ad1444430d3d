"""Test that erasure covers every snapshot and table and reports residual files. All personal data is fictitious."""

import json
import shutil
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from commitlake import cli
from commitlake.lake import FEATURE_TABLE, MART_TABLE, RAW_TABLE, STAGING_TABLE
from commitlake.operators.erasure import ErasureList, erase_rows
from commitlake.operators.features import author_statistics
from commitlake.plans import erasure, loading, maintenance, modelling
from commitlake.plans.mart_refresh import refresh_mart
from commitlake.sources.raw_store import get_latest_snapshot
from commitlake.sources.tables import create_local_df, stream_table
from commitlake.streaming.commits import AUTHOR_METRICS, track_authors
from commitlake.streaming.sinks import start_append_stream, await_termination
from tests.support import (
    NOW,
    make_api_document,
    column,
    commit_row,
    make_input_df,
    measured_work,
    make_api_page,
    collect_records,
    session_settings,
    sha,
)

ARRAY_FILE = "github-commits-multi/2025-01-01/00-00-00.json"
ANN = {"name": "Ann", "email": "ann@example.com", "date": "2025-06-02T10:00:00Z"}
EVA = {**ANN, "name": "Éva", "email": "Éva@Example.org"}
EVA_COMMIT = commit_row(2, author_name=EVA["name"], author_email=EVA["email"])


def make_document(number: int, author: dict, committer: dict) -> dict:
    commit = {
        "author": author,
        "committer": committer,
        "message": "Fix",
        "comment_count": 0,
    }
    return make_api_document(number, commit=commit, url=f"https://example.com/{number}")


@pytest.fixture
def request_of_eva(spark):
    return create_local_df(spark, [(EVA["email"],)], "email STRING")


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends flattened commits to a directory and returns a streaming DataFrame over it."""

    def append_commits(*rows: dict):
        make_input_df(spark, "commit_rows", rows).write.mode("append").parquet(
            str(tmp_path / "commit_rows.parquet")
        )
        return stream_table(spark, str(tmp_path), "commit_rows")

    return append_commits


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_deletes_listed_authors_and_anonymizes_listed_committers(
    spark, broadcast_limit
):
    rows = [
        commit_row(1, author_email="\N{EM SPACE}BOB@example.com\n"),
        *[commit_row(2, committer_email="bob@example.com")] * 2,
        commit_row(3, author_email=None, committer_email=""),
        commit_row(4, author_email="jimbob@example.com"),
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        erasure_list = ErasureList(
            create_local_df(
                spark,
                zip([" Bob@example.com", "bob@example.com", None, ""]),
                "email STRING",
            )
        )
        actual = collect_records(
            erase_rows(erasure_list.mark(make_input_df(spark, "commit_rows", rows)))
        )
    expected = [
        *[commit_row(2, committer_name=None, committer_email=None)] * 2,
        *rows[3:],
    ]
    assert sorted(actual, key=str) == sorted(
        collect_records(make_input_df(spark, "commit_rows", expected)), key=str
    )


@pytest.mark.parametrize(
    ("words", "most_shuffled"),
    [(1 << 18, 4_000), (1, 50_000)],
    ids=["roomy", "crowded"],
)
def test_large_erasure_list_matches_exactly_and_shuffles_only_candidate_rows(
    spark, words, most_shuffled
):
    commits_df = spark.range(20_000).selectExpr(
        "id",
        "concat(id, '@example.com') AS author_email",
        "concat(id - 100, '@example.com') AS committer_email",
    )
    requests_df = commits_df.filter("id < 500").selectExpr(
        "upper(author_email) AS email"
    )
    no_broadcasts = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcasts, patch("commitlake.operators.erasure._FILTER_WORDS", words):
        marked_df = (
            ErasureList(requests_df)
            .mark(commits_df)
            .select("id", "to_delete", "to_anonymize")
        )
        with measured_work(spark) as metrics:
            assert sorted(marked_df.collect()) == [
                (i, i < 500, 500 <= i < 600) for i in range(20_000)
            ]
    assert metrics["shuffled"] < most_shuffled


def test_interrupted_erasure_resumes_and_fails_until_residual_files_are_deleted(
    spark, lake, tmp_path, capsys
):
    store, warehouse = lake.raw_store, lake.warehouse
    documents = [
        make_document(1, ANN, ANN),
        make_document(2, EVA, ANN),
        make_document(3, ANN, EVA),
    ]
    array_file = tmp_path / "lake/raw-data" / ARRAY_FILE
    array_file.parent.mkdir(parents=True)
    array_file.write_text(json.dumps(documents, indent=1))
    snapshot_name = loading.ingest(
        store,
        make_input_df(spark, "commit_pages", [make_api_page(1, json.dumps(documents))]),
        NOW,
    ).name
    loading.load_snapshot(store, warehouse, NOW)
    warehouse.replace_partitions(
        loading.ARCHIVE_TABLE,
        warehouse.read(RAW_TABLE),
        "commit_sha",
        progress={snapshot_name: 1},
    )
    modelling.build_mart(warehouse)
    feature_columns = modelling.build_features(warehouse).columns
    original_listing = collect_records(store.listing())
    unaffected_partition = warehouse.describe(loading.ARCHIVE_TABLE).partitions[sha(1)]
    backup_path = tmp_path / "lake/backups/earlier/raw.commits"
    warehouse.read(RAW_TABLE).write.parquet(str(backup_path))

    (tmp_path / "requests.txt").write_text("ÉVA@example.org\n", encoding="utf-8")
    args = cli.build_parser().parse_args(
        ["--now", "2025-07-01", "erase", str(tmp_path / "requests.txt")]
    )
    with patch.object(
        modelling, "build_mart", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        args.run(lake, args)
    assert args.run(lake, args) is False

    residual_paths = [
        Path(line.partition("file:")[2])
        for line in capsys.readouterr().out.splitlines()
        if "file:" in line
    ]
    assert {array_file, backup_path} <= set(residual_paths) and all(
        path.exists() and tmp_path in path.parents for path in residual_paths
    )
    for path in residual_paths:
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    files = sorted((tmp_path / "lake").rglob("*"))
    assert (
        args.run(lake, args) is True and sorted((tmp_path / "lake").rglob("*")) == files
    )

    reader = spark.read.schema("author_name STRING, committer_name STRING")
    assert "Éva" not in str(
        reader.parquet(
            *(str(file) for file in files if file.suffix == ".parquet")
        ).collect()
    )
    assert not any(
        "Example.org" in file.read_text()
        for file in files
        if file.suffix in (".txt", ".json")
    )

    assert (
        sorted(collect_records(store.listing()), key=str)
        == sorted(original_listing, key=str)
        and get_latest_snapshot(store) == snapshot_name
    )
    expected_documents = [
        documents[0],
        make_document(3, ANN, {**EVA, "name": None, "email": None}),
    ]
    assert (
        list(
            map(
                json.loads,
                column(store.texts([ARRAY_FILE]).orderBy("split", "place"), "value"),
            )
        )
        == expected_documents
    )
    for table in (
        RAW_TABLE,
        loading.ARCHIVE_TABLE,
        STAGING_TABLE,
        MART_TABLE,
        FEATURE_TABLE,
    ):
        committers = (
            warehouse.read(table).select("commit_sha", "committer_name").collect()
        )
        assert dict(committers) == {sha(1): "Ann", sha(3): None}
    archive_metadata = warehouse.describe(loading.ARCHIVE_TABLE)
    assert archive_metadata.partitions[
        sha(1)
    ] == unaffected_partition and archive_metadata.progress == {snapshot_name: 1}
    assert warehouse.read(FEATURE_TABLE).columns == feature_columns
    expected_audit_rows = {
        (NOW, table, 1, 1)
        for table in (RAW_TABLE, loading.ARCHIVE_TABLE, MART_TABLE, FEATURE_TABLE)
    } | {(NOW, "raw_store", 2, 2)}
    assert sorted(
        tuple(row.values())
        for row in collect_records(warehouse.read(erasure.ERASURES_TABLE))
    ) == sorted(expected_audit_rows)


def test_incremental_mart_is_erased_and_remains_a_view(spark, lake, request_of_eva):
    rows = [
        commit_row(1),
        EVA_COMMIT,
        commit_row(3, committer_name=EVA["name"], committer_email=EVA["email"]),
    ]
    lake.warehouse.replace(RAW_TABLE, make_input_df(spark, "commit_rows", rows))
    refresh_mart(lake.warehouse)
    erasure.erase(lake, request_of_eva, NOW)
    mart_df = lake.warehouse.read(MART_TABLE).select(
        "commit_sha", "committer_name", "author_total_commits"
    )
    assert sorted(mart_df.collect()) == sorted([(sha(1), "Ann", 2), (sha(3), None, 2)])
    assert lake.warehouse.describe(MART_TABLE).view


def test_streaming_author_metrics_are_erased_and_stream_resumes(
    lake, arrive, request_of_eva
):
    await_termination(track_authors(arrive(commit_row(1), EVA_COMMIT), lake))
    erasure.erase(lake, request_of_eva, NOW)
    await_termination(track_authors(arrive(commit_row(3)), lake))
    assert lake.warehouse.read(AUTHOR_METRICS).select(
        "author_email", "total_commits"
    ).collect() == [(ANN["email"], 2)]


def test_streamed_rows_hidden_by_restore_are_reported_as_residual(
    lake, arrive, request_of_eva
):
    warehouse, table = lake.warehouse, "live.arrivals"
    await_termination(
        start_append_stream(warehouse, table, arrive(commit_row(1)), follow=False)
    )
    backup = maintenance.backup(warehouse, lake.backups, NOW)
    assert erasure.find_residual_paths(lake, request_of_eva) == {}
    await_termination(
        start_append_stream(warehouse, table, arrive(EVA_COMMIT), follow=False)
    )
    maintenance.restore(warehouse, lake.backups, backup)
    assert column(warehouse.read(table), "author_name") == ["Ann"]
    assert erasure.find_residual_paths(lake, request_of_eva) == {
        warehouse.path(table, ""): "table of a stream"
    }


def test_only_saved_models_containing_listed_author_are_reported_as_residual(
    spark, lake, request_of_eva
):
    for rows in ([commit_row(1)], [commit_row(1), EVA_COMMIT]):
        version = lake.models.save(
            Mock(train_size=len(rows)),
            author_statistics(make_input_df(spark, "commit_rows", rows)),
        )
    [(residual_path, reason)] = erasure.find_residual_paths(
        lake, request_of_eva
    ).items()
    assert reason == "authors of a saved model"
    assert set(spark.read.parquet(residual_path).inputFiles()) == set(
        lake.models.load_authors(version).inputFiles()
    )
