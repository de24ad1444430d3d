"""Streaming jobs for incoming container log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitlake.functions.columns import flag
from commitlake.functions.times import utc_date
from commitlake.lake import Lake
from commitlake.operators import logs
from commitlake.operators.log_search import DAY_COLUMN
from commitlake.streaming.sinks import (
    IncrementalAggregation,
    start_aggregation_stream,
    start_deduplicated_stream,
    start_append_stream,
)

ENTRIES = "logs.entries"
ERRORS = "logs.errors"
ERROR_RATES = "logs.error_rates"

_ERROR_RATES_SQL = """
    SELECT container_name, window_start, sum(entries) AS entries, sum(errors) AS errors,
        sum(errors) / sum(entries) AS error_rate
    FROM {parts} GROUP BY ALL"""


def collect(lines: DataFrame, lake: Lake, follow: bool = False) -> StreamingQuery:
    """Append the platform's log entries to the log store, partitioned by UTC day.

    Each batch is rebalanced by day. A high-volume day is split across tasks, while a day with only a few late
    lines produces one file, unless it happens to share a shuffle partition with a high-volume day.
    """
    entries_df = (
        logs.build_log_entries(lines)
        .withColumn(DAY_COLUMN, utc_date("ts"))
        .hint("rebalance", DAY_COLUMN)
    )
    return start_append_stream(
        lake.warehouse, ENTRIES, entries_df, follow, partition_by=[DAY_COLUMN]
    )


def tail_errors(lines: DataFrame, lake: Lake, follow: bool = False) -> StreamingQuery:
    """Append deduplicated errors. Other entries are filtered out first, so the state store holds only error IDs."""
    return start_deduplicated_stream(
        lake.warehouse, ERRORS, logs.extract_errors(lines), follow, key=["entry_id"]
    )


def track_error_rates(
    lines: DataFrame, lake: Lake, follow: bool = False
) -> StreamingQuery:
    """Incrementally aggregate the entry count, error count and error rate per container and five-minute window."""
    increments_df = logs.build_log_entries(lines).select(
        "container_name",
        F.window("ts", "5 minutes").start.alias("window_start"),
        F.lit(1).alias("entries"),
        flag(logs.is_error_entry()).alias("errors"),
    )
    return start_aggregation_stream(
        lake.warehouse,
        ERROR_RATES,
        increments_df,
        follow,
        IncrementalAggregation(
            _sum_window_counts, _sum_window_counts, _ERROR_RATES_SQL
        ),
    )


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    by_window = counts.groupBy("container_name", "window_start")
    return by_window.agg(
        F.sum("entries").alias("entries"), F.sum("errors").alias("errors")
    )
