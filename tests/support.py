"""Helpers for building test data and comparing results. All names, email addresses and hashes are synthetic."""

import hashlib
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from commitlake.schemas import TABLE_SCHEMAS

NOW = datetime(2025, 7, 1, tzinfo=UTC)

_TEXT = pa.string()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_PERSON_TYPE = pa.struct({"name": _TEXT, "email": _TEXT, "date": _TEXT})
_SCHEMAS = {
    "commit_pages": dict(
        request_id=_LONG,
        repository=_TEXT,
        fetched_at=_INSTANT,
        status_code=pa.int32(),
        body=_TEXT,
    ),
    "snapshot_objects": dict(object_name=_TEXT, last_modified=_INSTANT),
    "commit_docs": dict(
        record_id=_LONG,
        object_name=_TEXT,
        sha=_TEXT,
        commit=pa.struct(
            {
                "author": _PERSON_TYPE,
                "committer": _PERSON_TYPE,
                "message": _TEXT,
                "comment_count": _LONG,
            }
        ),
        parents=pa.list_(pa.struct({"sha": _TEXT})),
        source_repository=_TEXT,
        ingestion_timestamp=_TEXT,
    ),
    "commit_rows": dict(
        commit_sha=_TEXT,
        author_name=_TEXT,
        author_email=_TEXT,
        author_date=_INSTANT,
        committer_name=_TEXT,
        committer_email=_TEXT,
        committer_date=_INSTANT,
        commit_message=_TEXT,
        comment_count=_LONG,
        source_repository=_TEXT,
        ingestion_timestamp=_TEXT,
        num_parents=_LONG,
        loaded_at=pa.timestamp("us"),
        source=_TEXT,
    ),
    "container_logs": dict(
        entry_id=_LONG,
        container_id=_TEXT,
        container_name=_TEXT,
        image=_TEXT,
        stream=_TEXT,
        arrived_at=_INSTANT,
        line=_TEXT,
    ),
    "experiments": dict(experiment_id=_LONG, name=_TEXT, lifecycle_stage=_TEXT),
    "training_runs": dict(
        run_uuid=_TEXT,
        experiment_id=_LONG,
        status=_TEXT,
        start_time=_INSTANT,
        end_time=_INSTANT,
    ),
    "run_metrics": dict(
        run_uuid=_TEXT, key=_TEXT, value=pa.float64(), logged_at=_INSTANT
    ),
    "run_params": dict(run_uuid=_TEXT, key=_TEXT, value=_TEXT),
}


def sha(number: object) -> str:
    return hashlib.sha1(str(number).encode()).hexdigest()


def commit_row(number: int = 0, **changes) -> dict:
    """Build a flattened commit row that passes validation, then apply ``changes`` as overrides."""
    timestamp = datetime(2025, 6, 2, 10, tzinfo=UTC)
    return {
        "commit_sha": sha(number),
        "author_name": "Ann",
        "author_email": "ann@example.com",
        "author_date": timestamp,
        "committer_name": "Ann",
        "committer_email": "ann@example.com",
        "committer_date": timestamp,
        "commit_message": "Add a test",
        "comment_count": 0,
        "source_repository": "org/app",
        "num_parents": 1,
        "loaded_at": datetime(2025, 6, 30, 2),
        "source": "github_api",
        **changes,
    }


def make_api_document(
    number: int = 0, message: str = "Add a test", comment_count: int = 0, **changes
) -> dict:
    """Build a commit document in the API response format."""
    person = {"name": "Ann", "email": "ann@example.com", "date": "2025-06-02T10:00:00Z"}
    commit = {
        "author": person,
        "committer": person,
        "message": message,
        "comment_count": comment_count,
    }
    return {
        "sha": sha(number),
        "commit": commit,
        "parents": [{"sha": sha(number - 1)}],
        **changes,
    }


def make_api_page(
    number: int,
    body: str | None,
    status_code: int | None = 200,
    repository: str = "org/app",
) -> dict:
    return {
        "request_id": number,
        "repository": repository,
        "fetched_at": NOW,
        "status_code": status_code,
        "body": body,
    }


def make_log_line(number: int, line: str, **changes) -> dict:
    """Build a platform container log entry that arrived ``number`` seconds into the hour before ``NOW``."""
    return {
        "entry_id": number,
        "container_id": "c1",
        "container_name": "/analytics-pipeline",
        "image": "jobs:1",
        "stream": "stdout",
        "arrived_at": NOW + timedelta(hours=-1, seconds=number),
        "line": line,
        **changes,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(_SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for table_name in _SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB over the Parquet tables in ``data_dir`` and any supplied Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict that is populated on exit with the ``written`` and ``shuffled`` row counts of the block's jobs."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = {"written": 0, "shuffled": 0}
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics["written"] += stage.outputRecords()
            metrics["shuffled"] += stage.shuffleWriteRecords()


def column(df: DataFrame, name: str) -> list:
    return df.select(name).toArrow()[0].to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and rows, ignoring row order but counting duplicates; floats use a 1e-9 tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    def to_sort_key(value: object) -> str:
        if isinstance(value, datetime) and value.tzinfo:
            value = value.astimezone(UTC)
        if isinstance(value, float) and math.isfinite(value):
            value = round(value, 7) + 0.0
        return repr(value)

    return sorted(
        table.to_pylist(),
        key=lambda row: [to_sort_key(value) for value in row.values()],
    )
