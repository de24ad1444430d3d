"""Container log queries. Stored entries are derived by applying the collector's rules to the raw log lines."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from commitlake.operators import log_search, logs
from commitlake.queries.inputs import AS_OF
from commitlake.sources.tables import read_table

_LAST_HOUR = timedelta(hours=1)


def log_parse_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pipe-delimited batch job log lines into timestamp, level and message."""
    return logs.parse_text_lines(_lines(spark, data_dir)).select(
        "entry_id", "parsed", "ts", "level", "message"
    )


def log_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received lines by outcome: stored, dropped as from an unrelated container, or dropped as too old."""
    return logs.build_drop_report(_lines(spark, data_dir))


def log_multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multiline log records, such as stack traces."""
    return logs.merge_multiline_records(_lines(spark, data_dir))


def log_stage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the start time, outcome and duration of each batch stage run."""
    return logs.extract_stage_runs(_lines(spark, data_dir))


def log_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily run counts, failure counts and durations for each batch stage."""
    return logs.summarize_stage_durations(log_stage_runs(spark, data_dir))


def log_dashboard_panels(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the latest entries from the last hour for the dashboard's six service panels."""
    return log_search.get_dashboard_entries(
        _load_entries(spark, data_dir), now - _LAST_HOUR, now
    )


def log_range_tail(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the latest entries logged by batch job containers in the last hour."""
    search = log_search.LogSearch(matches=log_search.BATCH_JOB_SELECTOR)
    return log_search.tail_entries(
        _load_entries(spark, data_dir), search, now - _LAST_HOUR, now
    )


def log_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved searches for errors, completions, validation, training and model builds."""
    return log_search.run_searches(_load_entries(spark, data_dir))


def approx_frequent_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the message templates that make up at least 1% of the stored entries."""
    return log_search.find_frequent_templates(_load_entries(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "container_logs")


def _load_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.build_log_entries(_lines(spark, data_dir))
