"""Explicit schemas for JSON sources, streaming sources and data written from Python values."""

_PERSON_TYPE = "STRUCT<name: STRING, email: STRING, date: STRING>"

COMMIT_TYPE = f"STRUCT<author: {_PERSON_TYPE}, committer: {_PERSON_TYPE}, message: STRING, comment_count: BIGINT>"
PARENTS_TYPE = "ARRAY<STRUCT<sha: STRING>>"
# The commit document fields that the jobs use. Other fields returned by the API are still landed.
DOCUMENT_SCHEMA = f"sha STRING, commit {COMMIT_TYPE}, parents {PARENTS_TYPE}"

# The two JSON Lines record types that an ingestion run writes, and the schema of a failed request.
COMMITS, FAILURES = "commits", "failures"
FAILURE_SCHEMA = (
    "request_id BIGINT, source_repository STRING, status_code INT, reason STRING"
)

TABLE_SCHEMAS = {
    "commit_pages": "request_id BIGINT, repository STRING, fetched_at TIMESTAMP, status_code INT, body STRING",
    "snapshot_objects": "object_name STRING, last_modified TIMESTAMP",
    "commit_docs": f"""
        record_id BIGINT, object_name STRING, {DOCUMENT_SCHEMA}, source_repository STRING, ingestion_timestamp STRING""",
    "commit_rows": """
        commit_sha STRING, author_name STRING, author_email STRING, author_date TIMESTAMP,
        committer_name STRING, committer_email STRING, committer_date TIMESTAMP, commit_message STRING,
        comment_count BIGINT, source_repository STRING, ingestion_timestamp STRING, num_parents BIGINT,
        loaded_at TIMESTAMP_NTZ, source STRING""",
    "container_logs": """
        entry_id BIGINT, container_id STRING, container_name STRING, image STRING, stream STRING,
        arrived_at TIMESTAMP, line STRING""",
    "experiments": "experiment_id BIGINT, name STRING, lifecycle_stage STRING",
    "training_runs": """
        run_uuid STRING, experiment_id BIGINT, status STRING, start_time TIMESTAMP, end_time TIMESTAMP""",
    "run_metrics": "run_uuid STRING, key STRING, value DOUBLE, logged_at TIMESTAMP",
    "run_params": "run_uuid STRING, key STRING, value STRING",
}
