"""Compare each SQL-expressible query with its DuckDB reference on generated, edge-case and empty tables."""

import pytest

from commitlake.queries import (
    activity,
    activity_sql,
    features,
    features_sql,
    graphs,
    graphs_sql,
    ingestion,
    ingestion_sql,
    logs,
    logs_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    ingestion.ingest_commits: ingestion_sql.LANDED_COMMITS,
    ingestion.ingest_failed_requests: ingestion_sql.FAILED_REQUESTS,
    ingestion.ingest_stats: ingestion_sql.SNAPSHOT_STATISTICS,
    ingestion.load_latest_snapshot: ingestion_sql.LATEST_SNAPSHOT,
    ingestion.backfill_snapshots: ingestion_sql.ARCHIVE,
    ingestion.upsert_commit_history: ingestion_sql.COMMIT_HISTORY,
    ingestion.snapshot_changes: ingestion_sql.SNAPSHOT_CHANGES,
    warehouse.stg_commits: warehouse_sql.STAGED_COMMITS,
    warehouse.commit_metrics: warehouse_sql.MART,
    warehouse.commit_metrics_by_email: warehouse_sql.MART_BY_EMAIL,
    warehouse.mart_incremental_refresh: warehouse_sql.REFRESHED_MART,
    warehouse.warehouse_model_tests: warehouse_sql.LAYER_ASSERTIONS,
    warehouse.warehouse_acceptance_checks: warehouse_sql.ACCEPTANCE_CHECKS,
    warehouse.warehouse_backup_restore: warehouse_sql.RESTORED_LAYERS,
    warehouse.layer_row_counts: warehouse_sql.LAYER_ROW_COUNTS,
    activity.merge_distribution: activity_sql.MERGE_DISTRIBUTION,
    activity.repo_merge_rates: activity_sql.MERGE_RATES,
    activity.author_metrics: activity_sql.AUTHOR_METRICS,
    activity.temporal_metrics: activity_sql.HOURLY_ACTIVITY,
    activity.engagement_by_category: activity_sql.ENGAGEMENT_BY_CATEGORY,
    activity.top_engaged_commits: activity_sql.MOST_ENGAGED,
    activity.mart_fanout_audit: activity_sql.MULTIPLIED_EMAILS,
    quality.validate_commits: quality_sql.GATE_CHECKS,
    quality.dq_report: quality_sql.GATE_REPORT,
    quality.dq_sha_format: quality_sql.MALFORMED_SHAS,
    quality.dq_expression: quality_sql.NEGATIVE_SCORES,
    quality.dq_null_rates: quality_sql.NULL_RATES,
    quality.dq_duplicates: quality_sql.DUPLICATES,
    quality.dq_repeated_shas: quality_sql.REPEATED_SHAS,
    quality.dq_row_contract: quality_sql.RULE_VIOLATIONS,
    quality.dq_invalid_emails: quality_sql.INVALID_EMAILS,
    quality.dq_repo_freshness: quality_sql.REPOSITORY_FRESHNESS,
    quality.dq_snapshot_reports: quality_sql.SNAPSHOT_REPORTS,
    graphs.dq_missing_parents: graphs_sql.MISSING_PARENTS,
    graphs.commit_history_depth: graphs_sql.HISTORY_DEPTH,
    graphs.merge_commit_sizes: graphs_sql.MERGE_SIZES,
    graphs.author_identities: graphs_sql.AUTHOR_IDENTITIES,
    features.ml_features: features_sql.FEATURE_TABLE,
    features.ml_features_from_mart: features_sql.FEATURES_OF_MART,
    features.ml_feature_matrix: features_sql.FEATURE_MATRIX,
    features.author_stats: features_sql.AUTHOR_STATISTICS,
    features.author_feature_store: features_sql.POINT_IN_TIME_FEATURES,
    features.class_share: features_sql.CLASS_SHARES,
    features.feature_summary: features_sql.FEATURE_SUMMARY,
    features.feature_daily_stats: features_sql.DAILY_STATISTICS,
    features.feature_drift: features_sql.DRIFT,
    features.feature_out_of_range: features_sql.OUT_OF_RANGE,
    features.feature_correlations: features_sql.CORRELATIONS,
    features.feature_selection_scores: features_sql.SELECTION_SCORES,
    models.ml_evaluate_keyword_rule: models_sql.KEYWORD_RULE_METRICS,
    runs.recent_runs: runs_sql.RECENT_RUNS,
    runs.run_metrics_recent: runs_sql.RECENT_METRICS,
    runs.run_params_recent: runs_sql.RECENT_PARAMETERS,
    runs.experiment_summary: runs_sql.EXPERIMENT_SUMMARY,
    runs.run_comparison: runs_sql.RUN_COMPARISON,
    runs.training_daily_trend: runs_sql.DAILY_TREND,
    runs.model_promotions: runs_sql.PROMOTIONS,
    logs.log_parse_text: logs_sql.PARSED_TEXT,
    logs.log_drop_report: logs_sql.DROP_REPORT,
    logs.log_multiline_records: logs_sql.MULTILINE_RECORDS,
    logs.log_stage_runs: logs_sql.STAGE_RUNS,
    logs.log_stage_durations: logs_sql.STAGE_DURATIONS,
    logs.log_dashboard_panels: logs_sql.DASHBOARD_PANELS,
    logs.log_range_tail: logs_sql.RANGE_TAIL,
    logs.log_saved_searches: logs_sql.SAVED_SEARCHES,
    streams.collect_logs_stream: streams_sql.LOG_STORE,
    streams.stream_error_tail: streams_sql.ERRORS,
    streams.stream_log_error_rates: streams_sql.ERROR_RATES,
    streams.stream_load_commits: streams_sql.ROUTED_COMMITS,
    streams.stream_repo_daily_activity: streams_sql.DAILY_ACTIVITY,
    streams.stream_author_metrics: streams_sql.AUTHOR_METRICS,
}
# These queries reject empty input.
QUERIES_REQUIRING_INPUT = {ingestion.ingest_commits, ingestion.load_latest_snapshot}

CASES = [
    pytest.param(query, dataset, id=f"{query.__name__}-{dataset}")
    for query in REFERENCE_SQL
    for dataset in ("generated", "odd", "empty")
    if not (dataset == "empty" and query in QUERIES_REQUIRING_INPUT)
]


@pytest.mark.parametrize(("query", "tables"), CASES)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, REFERENCE_SQL[query]))
