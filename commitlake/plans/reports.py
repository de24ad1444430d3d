"""Standard read-only reports over the job outputs in a live lake."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.graph import ancestry, identities, merges
from commitlake.lake import FEATURE_TABLE, RAW_TABLE, STAGING_TABLE, Lake
from commitlake.ml import monitoring, tracking
from commitlake.operators import (
    audits,
    feature_reports,
    gate,
    marts,
    profiles,
    runs,
    snapshots,
)
from commitlake.operators.features import LABEL_COLUMN, build_feature_matrix
from commitlake.operators.log_search import (
    get_dashboard_entries,
    find_frequent_templates,
    run_searches,
)
from commitlake.operators.staging import stage_commits
from commitlake.plans.feature_store import VERSIONS_TABLE, build_training_set
from commitlake.plans.training import PREDICTIONS_TABLE, is_recent
from commitlake.sources.raw_store import CURRENT_PREFIX, list_loadable_snapshots
from commitlake.streaming.logs import ENTRIES


class ReportContext:
    """Read access to a lake, plus the report's as-of time."""

    def __init__(self, lake: Lake, now: datetime):
        self._store = lake.raw_store
        self.table = lake.warehouse.read
        self.models = lake.models
        self.now = now

    def listing(self, prefix: str = "") -> DataFrame:
        """List the loadable snapshots whose names start with ``prefix``."""
        return list_loadable_snapshots(self._store).filter(
            F.col("object_name").startswith(prefix)
        )

    def documents(self, prefix: str = "", numbered: bool = False) -> DataFrame:
        """Read documents from snapshots matching ``prefix``. If ``numbered``, add a ``record_id`` ordered by recency."""
        object_names = [
            snapshot.object_name for snapshot in self.listing(prefix).collect()
        ]
        return (
            self._store.read_numbered(object_names)
            if numbered
            else self._store.read(object_names)
        )

    def matrix(self) -> DataFrame:
        """Build the feature matrix, keeping each row's load timestamp."""
        return build_feature_matrix(self.table(FEATURE_TABLE), "loaded_at")

    def tracked(self, *tables: str) -> list[DataFrame]:
        """Read the given experiment tracking tables."""
        return [self.table(f"{tracking.NAMESPACE}.{table}") for table in tables]


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    # Raw store
    "snapshot-statistics": lambda ctx: snapshots.compute_snapshot_statistics(
        ctx.documents()
    ),
    "snapshot-changes": lambda ctx: snapshots.diff_snapshots(
        ctx.listing(CURRENT_PREFIX), ctx.documents(CURRENT_PREFIX)
    ),
    "snapshot-quality": lambda ctx: gate.build_snapshot_reports(
        ctx.listing(), ctx.documents()
    ),
    "missing-parents": lambda ctx: ancestry.find_missing_parents(
        ctx.documents(numbered=True)
    ),
    "history-depth": lambda ctx: ancestry.compute_history_depth(
        ctx.documents(numbered=True)
    ),
    "merge-sizes": lambda ctx: merges.compute_merge_sizes(ctx.documents(numbered=True)),
    # Raw table
    "merge-distribution": lambda ctx: profiles.merge_distribution(ctx.table(RAW_TABLE)),
    "merge-rates": lambda ctx: profiles.compute_merge_rates(ctx.table(RAW_TABLE)),
    "column-profile": lambda ctx: profiles.profile_columns(ctx.table(RAW_TABLE)),
    "malformed-shas": lambda ctx: audits.find_malformed_shas(ctx.table(RAW_TABLE)),
    "repeated-shas": lambda ctx: audits.find_duplicate_shas(ctx.table(RAW_TABLE)),
    "invalid-emails": lambda ctx: audits.find_invalid_emails(ctx.table(RAW_TABLE)),
    "freshness": lambda ctx: audits.check_freshness(ctx.table(RAW_TABLE), ctx.now),
    "author-identities": lambda ctx: identities.resolve_author_identities(
        ctx.table(RAW_TABLE)
    ),
    "most-engaged": lambda ctx: marts.get_top_commits_by_engagement(
        stage_commits(ctx.table(RAW_TABLE), "source_repository")
    ),
    # Staging
    "author-metrics": lambda ctx: marts.compute_author_metrics(
        ctx.table(STAGING_TABLE)
    ),
    "hourly-activity": lambda ctx: marts.compute_temporal_metrics(
        ctx.table(STAGING_TABLE)
    ),
    "engagement": lambda ctx: marts.summarize_engagement_by_category(
        ctx.table(STAGING_TABLE)
    ),
    "multiplied-emails": lambda ctx: marts.find_fanout_emails(ctx.table(STAGING_TABLE)),
    # Features and predictions
    "class-shares": lambda ctx: profiles.compute_class_distribution(
        ctx.table(FEATURE_TABLE), LABEL_COLUMN
    ),
    "feature-summary": lambda ctx: feature_reports.summarize_features(
        ctx.table(FEATURE_TABLE)
    ),
    "feature-ranges": lambda ctx: feature_reports.count_out_of_range(
        ctx.table(FEATURE_TABLE), is_recent(ctx.now)
    ),
    "feature-drift": lambda ctx: feature_reports.compute_drift(
        ctx.matrix(), is_recent(ctx.now)
    ),
    "feature-correlations": lambda ctx: feature_reports.compute_correlations(
        ctx.matrix()
    ),
    "feature-scores": lambda ctx: feature_reports.selection_scores(ctx.matrix()),
    "point-in-time-features": lambda ctx: build_training_set(
        ctx.table(RAW_TABLE), ctx.table(VERSIONS_TABLE)
    ),
    "daily-performance": lambda ctx: monitoring.daily_performance(
        ctx.table(PREDICTIONS_TABLE)
    ),
    "calibration": lambda ctx: monitoring.calibration(ctx.table(PREDICTIONS_TABLE)),
    # Training runs
    "model-versions": lambda ctx: ctx.models.versions(),
    "recent-runs": lambda ctx: runs.get_recent_runs(*ctx.tracked("training_runs")),
    "recent-metrics": lambda ctx: runs.get_recent_metrics(
        *ctx.tracked("training_runs", "run_metrics")
    ),
    "recent-parameters": lambda ctx: runs.get_recent_parameters(
        *ctx.tracked("training_runs", "run_params")
    ),
    "experiments": lambda ctx: runs.summarize_experiments(
        *ctx.tracked("experiments", "training_runs")
    ),
    "run-statuses": lambda ctx: runs.count_runs_by_status(
        *ctx.tracked(*tracking.TABLE_NAMES)
    ),
    "training-trend": lambda ctx: runs.compute_daily_trend(
        *ctx.tracked("training_runs", "run_metrics")
    ),
    "run-comparison": lambda ctx: runs.compare_runs(
        *ctx.tracked(*tracking.TABLE_NAMES)
    ),
    # Log store
    "log-panels": lambda ctx: get_dashboard_entries(
        ctx.table(ENTRIES), ctx.now - timedelta(hours=1), ctx.now
    ),
    "saved-searches": lambda ctx: run_searches(ctx.table(ENTRIES)),
    "frequent-messages": lambda ctx: find_frequent_templates(ctx.table(ENTRIES)),
}


def build_report(lake: Lake, name: str, now: datetime) -> DataFrame:
    """Build the named report as of ``now``."""
    return REPORTS[name](ReportContext(lake, now))
