"""Run every standard report against a lake populated by the pipeline jobs."""

import pytest

from commitlake.errors import RelationNotFoundError
from commitlake.lake import FEATURE_TABLE, RAW_TABLE, Lake
from commitlake.ml.classifier import ForestSettings
from commitlake.plans import feature_store, modelling, training
from commitlake.plans.refresh import RefreshPipeline
from commitlake.plans.reports import REPORTS, build_report
from commitlake.queries import activity_sql, features_sql, logs_sql, quality_sql
from commitlake.queries.inputs import create_lake_over_commits
from commitlake.sources.tables import read_table, stream_table
from commitlake.streaming import logs
from commitlake.streaming.sinks import await_termination
from tests.support import NOW, assert_same_rows, column, run_sql


@pytest.fixture(scope="module")
def filled(spark, small_dir) -> Lake:
    lake = Lake.scratch(spark)
    RefreshPipeline(
        lake,
        lambda: read_table(spark, small_dir, "commit_pages"),
        NOW,
        ForestSettings(3, 3),
    ).run()
    training.predict(lake, lake.warehouse.read(FEATURE_TABLE))
    feature_store.add_loads(lake.warehouse)
    await_termination(
        logs.collect(stream_table(spark, small_dir, "container_logs"), lake)
    )
    return lake


@pytest.mark.parametrize("name", REPORTS)
def test_only_malformed_shas_report_is_empty(filled, name):
    assert (build_report(filled, name, NOW).toArrow().num_rows == 0) == (
        name == "malformed-shas"
    )


def test_report_commit_counts_match_across_layers(filled):
    totals = {
        sum(column(build_report(filled, name, NOW), "commits"))
        for name in ("snapshot-statistics", "merge-rates", "calibration")
    }
    assert totals == {filled.warehouse.read(RAW_TABLE).count()}


@pytest.fixture(scope="module")
def over_inputs(spark, small_dir) -> Lake:
    """Return a lake that mirrors the input tables, so its reports can be compared with reference SQL on those tables."""
    lake = create_lake_over_commits(spark, small_dir)
    modelling.publish_staging(lake.warehouse)
    modelling.build_features(lake.warehouse)
    await_termination(
        logs.collect(stream_table(spark, small_dir, "container_logs"), lake)
    )
    return lake


REFERENCE_SQL = {
    "merge-rates": activity_sql.MERGE_RATES,
    "repeated-shas": quality_sql.REPEATED_SHAS,
    "freshness": quality_sql.REPOSITORY_FRESHNESS,
    "most-engaged": activity_sql.MOST_ENGAGED,
    "author-metrics": activity_sql.AUTHOR_METRICS,
    "engagement": activity_sql.ENGAGEMENT_BY_CATEGORY,
    "class-shares": features_sql.CLASS_SHARES,
    "feature-drift": features_sql.DRIFT,
    "log-panels": logs_sql.DASHBOARD_PANELS,
    "saved-searches": logs_sql.SAVED_SEARCHES,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_report_matches_reference_sql(over_inputs, small_dir, name):
    assert_same_rows(
        build_report(over_inputs, name, NOW), run_sql(small_dir, REFERENCE_SQL[name])
    )


def test_report_error_includes_missing_table_name(lake):
    with pytest.raises(RelationNotFoundError, match=RAW_TABLE):
        build_report(lake, "merge-rates", NOW)
