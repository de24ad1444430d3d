"""Skewed tables in which hot keys, identical timestamps and duplicates of one row each cover a third of the rows.

The data is synthetic, built by replicating and modifying the generated tables.
"""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import run_sql

NUM_ROWS = 90_000

_BURST_TIMESTAMP = "TIMESTAMPTZ '2025-06-30 23:30:00+00'"
_LATEST_SNAPSHOT_KEY = "github-commits-multi/2025-06-30/06-00-13.json"


def _build_skewed_rows_sql(table: str, order_by: str) -> str:
    """Build SQL for ``NUM_ROWS`` rows with a group ``third`` and a number ``n``; the last group duplicates one row."""
    range_sql = f"SELECT range % 3 AS third, if(third = 2, 2, range) AS n FROM range({NUM_ROWS})"
    source_sql = (
        f"SELECT *, row_number() OVER (ORDER BY {order_by}) - 1 AS place FROM {table}"
    )
    return f"(SELECT *, n % (SELECT count(*) FROM {table}) AS place FROM ({range_sql})) JOIN ({source_sql}) USING (place)"


_TABLES = {
    "snapshot_objects": "FROM snapshot_objects",
    "experiments": "FROM experiments",
    "commit_pages": f"""
        SELECT range AS request_id, if(range % 3 = 0, 'hot', 'org/' || range) AS repository, {_BURST_TIMESTAMP} AS fetched_at,
            if(range % 3 = 1, 200, 500) AS status_code, '[{{}}]' AS body
        FROM range({NUM_ROWS})""",
    # Groups: one email in one repository; one name with many emails; duplicate rows.
    "commit_rows": f"""
        SELECT * EXCLUDE (third, n, place) REPLACE (
            sha1(n::TEXT) AS commit_sha, if(third = 0, 'bot', n::TEXT) || '@example.com' AS author_email,
            if(third = 1, 'John', 'Bot') AS author_name, commit_message || repeat('.', n % 97) AS commit_message,
            if(third = 0, 'hot', 'org/' || n % 500) AS source_repository)
        FROM {_build_skewed_rows_sql("commit_rows", "commit_sha")} ORDER BY hash(n)""",
    # Groups: one long commit chain with merges; children of a single commit; duplicate rows.
    "commit_docs": f"""
        SELECT * EXCLUDE (third, n, place) REPLACE (
            row_number() OVER (ORDER BY third, n) AS record_id, sha1(n::TEXT) AS sha, 'hot' AS source_repository,
            if(third = 1, object_name, '{_LATEST_SNAPSHOT_KEY}') AS object_name,
            [{{'sha': sha1(parent::TEXT)}} FOR parent IN
                CASE WHEN third > 0 THEN [0] WHEN n % 30 = 0 THEN [n - 9, n - 3] ELSE [n - 3] END] AS parents)
        FROM {_build_skewed_rows_sql("commit_docs", "record_id")}""",
    # Groups: one container at a single timestamp; many containers; duplicates of one error entry.
    "container_logs": f"""
        SELECT * EXCLUDE (third, n, place) REPLACE (
            n AS entry_id, if(third = 1, 'c' || n % 500, 'hot') AS container_id,
            '/analytics-pipeline' AS container_name, if(third = 1, arrived_at, {_BURST_TIMESTAMP}) AS arrived_at,
            CASE WHEN third = 2 THEN '2025-06-30 23:30:00 | ERROR | it broke'
                WHEN third = 0 AND n % 4 > 0 THEN '2025-06-30 23:30:00 | INFO | Starting over' ELSE line END AS line)
        FROM {_build_skewed_rows_sql("container_logs", "entry_id")}""",
    # One experiment, in which a third of the runs share a start time and another third tie on score.
    "training_runs": f"""
        SELECT md5(range::TEXT) AS run_uuid, 1::BIGINT AS experiment_id, 'FINISHED' AS status,
            {_BURST_TIMESTAMP} - to_seconds(if(range % 3 = 0, 0, range)) AS start_time, {_BURST_TIMESTAMP} AS end_time
        FROM range({NUM_ROWS})""",
    "run_metrics": f"""
        SELECT md5(range::TEXT) AS run_uuid, 'test_f1' AS key, 0.8 + if(range % 3 = 1, 0, range / 1e9) AS value,
            {_BURST_TIMESTAMP} AS logged_at
        FROM range({NUM_ROWS})""",
    "run_params": f"SELECT md5(range::TEXT) AS run_uuid, 'max_depth' AS key, '10' AS value FROM range({NUM_ROWS})",
}


def write(generated_dir: str, output_dir: Path) -> str:
    """Write all input tables to ``output_dir``, each as eight Parquet files."""
    for table, sql in _TABLES.items():
        rows_per_file = NUM_ROWS // 8
        arrow_table = run_sql(generated_dir, sql)
        pq.write_to_dataset(
            arrow_table,
            output_dir / f"{table}.parquet",
            max_rows_per_file=rows_per_file,
            row_group_size=rows_per_file,
        )
    return str(output_dir)
