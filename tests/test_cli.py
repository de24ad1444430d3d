"""Run each job through the CLI, using only the state persisted by earlier commands."""

import json
import uuid

import pytest

from commitlake import cli
from tests.support import make_api_document, make_log_line, make_api_page, write_tables


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Return a helper that runs a CLI command, asserts its exit status, and returns its output."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args: str, status: int = 0, now: str = "2025-07-01") -> str:
        common_args = [
            "--lake",
            str(tmp_path / "lake"),
            "--catalog-prefix",
            f"c{uuid.uuid4().hex[:8]}_",
            "--now",
            now,
        ]
        assert cli.main([*common_args, *args]) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def data_dir(tmp_path):
    documents = [
        make_api_document(i, "Merge branch" if i % 3 else "Fix") for i in range(12)
    ]
    log_lines = [make_log_line(1, "an ERROR"), make_log_line(2, "all fine")]
    return write_tables(
        tmp_path,
        commit_pages=[make_api_page(1, json.dumps(documents))],
        container_logs=log_lines,
    )


def test_pipeline_run_stage_by_stage_passes_acceptance(run, data_dir):
    assert "No snapshot" in run("load", status=1)
    run("ingest", "--data-dir", data_dir)
    for command in (
        "load",
        "validate",
        "quarantine",
        "backfill",
        "update-history",
        "build-mart",
        "check-layers",
    ):
        run(command)
    run("build-mart", "--incremental")
    run("build-mart", "--by-email")
    run("accept", status=1)
    run("build-features")
    assert "No model" in run("predict", status=1)
    run("train", "--trees", "3", "--depth", "0")
    run("predict")
    # Depth-0 trees miss the monitoring targets. A year later there are no recent rows, so no alert can fire.
    assert "prediction_drift" in run("monitor", status=1)
    run("monitor", now="2026-07-01")
    assert "org/app" in run("report", "merge-rates")
    assert "challenger" in run("retrain", "--trees", "3")
    assert "challenger" in run("canary", "2", "--share", "0.5", now="2025-07-02")
    assert "checked_rows=12" in run("release", "--trees", "3", now="2025-07-03")
    run("update-author-features")
    run("accept")
    run("accept", now="2025-07-03", status=1)
    assert "analytics.merge_predictions" in run("inspect")

    assert "db_backup_20250701_000000" in run("backup")
    run("restore", "db_backup_20250701_000000")
    assert "no finished backup" in run("restore", "db_backup_20240101_000000", status=1)


def test_failed_checks_set_exit_status(run, odd_dir):
    run("load", "--data-dir", odd_dir)
    assert "failed the quality gate" in run("validate", status=1)
    run("validate", "--report-only")
    run("build-mart")
    run("check-layers", status=1)
    assert "skipped" in run("refresh", "--data-dir", odd_dir, status=1)


def test_fetched_repositories_are_queryable_with_sql(run, tmp_path):
    (tmp_path / "app.json").write_text(
        json.dumps([make_api_document(message="From a recorded page")])
    )
    (tmp_path / "wanted.txt").write_text("app\n\n gone\n")
    url = tmp_path.as_uri() + "/{repository}.json"
    run("ingest", "--repositories", "gone", "--url", url, status=1)
    run(
        "refresh",
        "--repository-list",
        str(tmp_path / "wanted.txt"),
        "--url",
        url,
        "--stages",
        "ingest",
        "transform",
    )
    assert "From a recorded page" in run(
        "--catalog-prefix", "shell_", "sql", "SELECT * FROM shell_raw.commits"
    )


def test_document_streams_load_new_raw_store_snapshots(run, data_dir):
    count_args = [
        "--catalog-prefix",
        "landed_",
        "sql",
        "SELECT count(*) || ' rows' FROM landed_live.commits",
    ]
    for run_date, expected_output in (
        ("2025-07-01", "12 rows"),
        ("2025-07-02", "24 rows"),
    ):
        run("ingest", "--data-dir", data_dir, now=run_date)
        run("stream", "load-commits")
        assert expected_output in run(*count_args)
    assert "needs --data-dir" in run("stream", "collect-logs", status=1)


def test_collected_logs_can_be_searched(run, data_dir):
    run("stream", "collect-logs", "--data-dir", data_dir)
    output = run("logs", "--match", "container_name=.*pipeline", "--contains", "ERROR")
    assert "an ERROR" in output and "all fine" not in output
    assert "between 1 and 5000" in run("logs", "--limit", "5001", status=1)


def test_replaced_partitions_are_listed_as_unused(spark, lake, run):
    df = spark.range(2).selectExpr("id", "id AS part")
    lake.warehouse.replace_partitions("raw.parts", df, "part")
    replaced_path = lake.warehouse.describe("raw.parts").partitions["0"]
    lake.warehouse.replace_partitions("raw.parts", df.filter("part = 0"), "part")
    assert [
        line for line in run("unused-folders").splitlines() if line.startswith("file:")
    ] == [replaced_path]


def test_query_result_is_printed_or_written_to_parquet(spark, run, odd_dir, tmp_path):
    assert "merge_pct" in run("query", "merge_distribution", "--data-dir", odd_dir)
    run(
        "query",
        "dq_repo_freshness",
        "--data-dir",
        odd_dir,
        "--output",
        str(tmp_path / "out"),
        now="2030-01-01",
    )
    assert spark.read.parquet(str(tmp_path / "out")).filter("is_fresh").isEmpty()
