"""Search stored log entries by label, text and time range, and find frequent message templates."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.errors import InvalidLogQueryError
from commitlake.functions.text import is_full_match
from commitlake.operators.skew import tree_aggregation_key, get_top_n

LABELS = ("container_name", "image", "container_id", "stream", "job", "level")
# The log store is partitioned by this column, the UTC date of ``ts``.
DAY_COLUMN = "day"

DEFAULT_LIMIT = 1_000
MAX_LIMIT = 5_000


@dataclass(frozen=True)
class LogSearch:
    """Log search criteria: exact label values, full-match label regexes and a message substring."""

    equals: Mapping[str, str] = field(default_factory=dict)
    matches: Mapping[str, str] = field(default_factory=dict)
    contains: str | None = None

    def __post_init__(self):
        unknown_labels = sorted({*self.equals, *self.matches} - set(LABELS))
        if unknown_labels:
            raise InvalidLogQueryError(
                f"Unknown labels {unknown_labels}; choose from {LABELS}"
            )

    def condition(self) -> Column:
        """Return the search as a case-sensitive predicate. Null labels are treated as empty strings."""

        def label_or_empty(name: str) -> Column:
            return F.coalesce(name, F.lit(""))

        # Plain equality is pushed down to the Parquet scan, so use it wherever null cannot match.
        predicates = [
            (F.col(name) if value else label_or_empty(name)) == value
            for name, value in self.equals.items()
        ]
        predicates += [
            is_full_match(label_or_empty(name), f"(?s){pattern}")
            for name, pattern in self.matches.items()
        ]
        if self.contains:
            predicates.append(F.col("message").contains(self.contains))
        return reduce(and_, predicates, F.lit(True))


# Containers that have a dashboard panel, and the saved searches.
PANEL_CONTAINERS = (
    "analytics-postgres",
    "analytics-minio",
    "analytics-mlflow",
    "analytics-pipeline",
    "analytics-dbt",
    "analytics-loki",
)
BATCH_JOB_SELECTOR = {"container_name": ".*pipeline.*"}
SAVED_SEARCHES = {
    "errors": LogSearch(matches=BATCH_JOB_SELECTOR, contains="ERROR"),
    "completions": LogSearch(
        matches=BATCH_JOB_SELECTOR, contains="Completed Successfully"
    ),
    "validation": LogSearch(
        matches=BATCH_JOB_SELECTOR, contains="Data Quality Validation"
    ),
    "training": LogSearch(
        matches=BATCH_JOB_SELECTOR, contains="Model Training Results"
    ),
    "model_builds": LogSearch(
        matches={"container_name": ".*dbt.*"}, contains="Completed successfully"
    ),
}


def tail_entries(
    entries: DataFrame,
    search: LogSearch,
    start: datetime,
    end: datetime,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the latest entries matching ``search`` between ``start`` (inclusive) and ``end`` (exclusive)."""
    matched = _filter_time_range(entries, start, end).filter(search.condition())
    columns = ["entry_id", "ts", "container_name", "message"]
    return _get_latest_entries(matched.select(*columns), limit).select(
        "position", *columns
    )


def get_dashboard_entries(
    entries: DataFrame,
    start: datetime,
    end: datetime,
    panels: Sequence[str] = PANEL_CONTAINERS,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the latest entries for each dashboard panel's container in a single scan."""
    matched = _filter_time_range(entries, start, end).filter(
        F.col("container_name").isin(*panels)
    )
    columns = ["entry_id", "ts", "level", "message"]
    latest = _get_latest_entries(
        matched.select("container_name", *columns), limit, by=["container_name"]
    )
    return latest.select("container_name", "position", *columns)


def run_searches(
    entries: DataFrame, searches: Mapping[str, LogSearch] = SAVED_SEARCHES
) -> DataFrame:
    """Run all named searches in a single scan, returning one row per search and matching entry."""
    search_names = F.array(
        *(F.when(search.condition(), name) for name, search in searches.items())
    )
    hits = entries.select(
        F.explode(search_names).alias("search_name"),
        "entry_id",
        "ts",
        "container_name",
        "message",
    )
    # A separate label-only filter is evaluated before any message is parsed or searched.
    label_filters = [
        LogSearch(search.equals, search.matches).condition()
        for search in searches.values()
    ]
    return hits.filter("search_name IS NOT NULL").filter(reduce(or_, label_filters))


def find_frequent_templates(entries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find message templates (digits masked) that account for at least ``min_share`` of all entries.

    Each task builds a fixed-size frequent-items sketch, so raw messages are not shuffled. The error is below
    ``min_share / 20``, and the threshold is lowered by that amount to avoid false negatives.
    """
    tolerance = min_share / 20
    threshold = min_share - tolerance
    # The sketch's count error is at most 3.5 * row count / number of counters.
    sketch_size = math.ceil(3.5 / tolerance)
    partial_sketches = entries.groupBy(tree_aggregation_key()).agg(
        F.expr(
            f"approx_top_k_accumulate(regexp_replace(message, '[0-9]+', '#'), {sketch_size}) AS sketch"
        ),
        F.count("*").alias("entries"),
    )
    # Group by a constant so that empty input yields no rows; combining requires at least one sketch.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        F.sum("entries").alias("total_entries"),
    )
    templates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / threshold)})) AS (shape, entries)",
        "total_entries",
    )
    return templates.filter(F.col("entries") >= F.col("total_entries") * threshold)


def _filter_time_range(entries: DataFrame, start: datetime, end: datetime) -> DataFrame:
    if DAY_COLUMN in entries.columns:
        entries = entries.filter(
            F.col(DAY_COLUMN).between(
                start.astimezone(UTC).date(), end.astimezone(UTC).date()
            )
        )
    return entries.filter((F.col("ts") >= start) & (F.col("ts") < end))


def _get_latest_entries(
    entries: DataFrame, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    if not 0 < limit <= MAX_LIMIT:
        raise InvalidLogQueryError(
            f"The limit must be between 1 and {MAX_LIMIT}, got {limit}"
        )
    return get_top_n(entries, [F.desc("ts"), F.desc("entry_id")], limit, by)
