"""End-to-end tests for the five-stage refresh pipeline: results, failures, resuming and reruns."""

import json
from unittest.mock import patch

import pytest

from commitlake.lake import FEATURE_TABLE, LAYERS, MART_TABLE
from commitlake.ml.classifier import ForestSettings
from commitlake.plans import modelling
from commitlake.plans.refresh import RefreshPipeline
from commitlake.queries import ingestion, ingestion_sql
from tests.support import (
    NOW,
    make_api_document,
    assert_same_rows,
    make_input_df,
    make_api_page,
    run_sql,
)

VALID_DOCUMENTS = [
    make_api_document(number, "Merge branch" if number % 3 else "Fix")
    for number in range(12)
]
ALL_OK = [("ok", 13, 1), ("ok", 13, 0), ("ok", 13, 1), ("ok", 13, 3), ("ok", 13, 0)]
SKIPPED = ("skipped", None, None)


def refresh(lake, documents, **options) -> list[tuple]:
    """Run the pipeline on three API pages: ``documents``, a duplicate of the first document, and a failed request."""
    pages = [
        make_api_page(1, json.dumps(documents)),
        make_api_page(2, json.dumps(documents[:1])),
        make_api_page(3, None, 500),
    ]
    pipeline = RefreshPipeline(
        lake,
        lambda: make_input_df(lake.spark, "commit_pages", pages),
        NOW,
        ForestSettings(3, 2),
    )
    return [row[2:] for row in pipeline.run(**options).collect()]


def test_rerun_is_idempotent_and_failed_quality_gate_leaves_downstream_unchanged(lake):
    assert refresh(lake, VALID_DOCUMENTS) == ALL_OK
    first_run_dfs = {layer: lake.warehouse.read(layer) for layer in LAYERS}
    assert refresh(lake, VALID_DOCUMENTS) == ALL_OK
    for layer, expected_df in first_run_dfs.items():
        assert_same_rows(lake.warehouse.read(layer), expected_df)

    def get_downstream_state() -> tuple:
        return (
            lake.warehouse.describe(MART_TABLE),
            lake.warehouse.describe(FEATURE_TABLE),
            lake.models.in_service,
        )

    state_before = get_downstream_state()
    assert refresh(lake, [*VALID_DOCUMENTS, make_api_document(sha="malformed")])[
        2:
    ] == [("failed", 14, 2), SKIPPED, SKIPPED]
    assert get_downstream_state() == state_before


def test_interrupted_refresh_resumes_from_incomplete_stage(open_lake):
    with patch.object(
        modelling, "build_mart", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        refresh(open_lake(), VALID_DOCUMENTS)
    lake = open_lake()
    assert refresh(lake, [], resume=True) == ALL_OK
    assert lake.raw_store.listing().count() == 1 and lake.models.in_service == 1


def test_refresh_fails_fast_without_commits(lake):
    assert refresh(lake, []) == [("failed", 0, 1), *[SKIPPED] * 4]


def test_only_selected_stages_run_and_single_class_prevents_training(lake):
    non_merge_documents = [make_api_document(number) for number in range(12)]
    assert refresh(
        lake, non_merge_documents, stages=["train", "ingest", "transform"]
    ) == [*ALL_OK[:2], ("ok", 13, 1)]
    assert not lake.warehouse.exists(MART_TABLE) and lake.models.in_service is None
    with pytest.raises(ValueError):
        refresh(lake, non_merge_documents, stages=["deploy"])


def test_full_refresh_on_generated_pages(spark, small_dir):
    stages = ingestion.full_refresh(spark, small_dir).collect()
    landed_count = run_sql(small_dir, ingestion_sql.LANDED_COMMITS).num_rows
    assert [stage.status for stage in stages] == ["ok"] * 5
    assert [stage.row_count for stage in stages if stage.stage != "models"] == [
        landed_count
    ] * 4
    assert (
        stages[0].problems == run_sql(small_dir, ingestion_sql.FAILED_REQUESTS).num_rows
    )
