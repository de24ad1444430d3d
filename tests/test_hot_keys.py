"""Test that jobs return correct results on skewed data without shuffling all of a hot key's rows to one task.

Broadcast joins and partition coalescing are disabled to simulate large tables. Per-task shuffle read metrics
come from Spark's event log, so the jobs run in a separate process with their own session.
"""

import json
import multiprocessing
import time
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from commitlake.graph import ancestry, merges
from commitlake.ml.classifier import TrainingSet
from commitlake.queries import (
    activity,
    features,
    graphs,
    ingestion,
    logs,
    models,
    quality,
    runs,
    streams,
    warehouse,
)
from commitlake.scratch import materialize
from commitlake.session import build_session
from commitlake.sources.tables import read_table
from tests import hot_tables
from tests.support import assert_same_rows, run_sql
from tests.test_queries_match_sql import REFERENCE_SQL

# Scale down the commit graph block size to match the test tables.
BLOCK_SIZE = 2_048


def history_depth(spark, data_dir):
    return ancestry.compute_history_depth(
        read_table(spark, data_dir, "commit_docs"), BLOCK_SIZE
    )


def merge_sizes(spark, data_dir):
    return merges.compute_merge_sizes(
        read_table(spark, data_dir, "commit_docs"), BLOCK_SIZE
    )


def training_rows(spark, data_dir):
    return TrainingSet.of(
        materialize(features.ml_feature_matrix(spark, data_dir))
    ).vectors()


SQL_PARITY_QUERIES = [
    ingestion.ingest_failed_requests,
    ingestion.upsert_commit_history,
    ingestion.snapshot_changes,
    warehouse.commit_metrics_by_email,
    warehouse.mart_incremental_refresh,
    activity.top_engaged_commits,
    quality.dq_repeated_shas,
    graphs.dq_missing_parents,
    features.feature_drift,
    features.author_feature_store,
    runs.run_comparison,
    logs.log_multiline_records,
    logs.log_dashboard_panels,
    streams.stream_error_tail,
    streams.stream_author_metrics,
]
# These have no SQL equivalent, or only one that is too slow on long chains and hot keys.
METRICS_ONLY_QUERIES = [
    history_depth,
    merge_sizes,
    graphs.author_identities,
    runs.model_promotions,
    logs.log_stage_runs,
    streams.stream_new_commits,
    models.ml_stratified_split,
    training_rows,
]


def run_jobs(jobs: list[Callable], folder: Path) -> dict[str, int]:
    """Write each job's result to ``folder`` and return, per job, the maximum shuffle records read by any task."""
    (folder / "events").mkdir()
    spark_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.checkpoint.dir": str(folder / "scratch"),
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder / "events"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    end_times_ms = {}
    with build_session("local[8]", spark_conf) as spark:
        for job in jobs:
            job(spark, str(folder)).write.parquet(str(folder / job.__name__))
            end_times_ms[job.__name__] = time.time() * 1000

    max_records_read = dict.fromkeys(end_times_ms, 0)
    with next((folder / "events").glob("local-*")).open() as event_log:
        for task_event in (
            json.loads(line)
            for line in event_log
            if line.startswith('{"Event":"SparkListenerTaskEnd"')
        ):
            job_name = next(
                name
                for name, end_ms in end_times_ms.items()
                if task_event["Task Info"]["Launch Time"] <= end_ms
            )
            records_read = (
                task_event.get("Task Metrics", {})
                .get("Shuffle Read Metrics", {})
                .get("Total Records Read", 0)
            )
            max_records_read[job_name] = max(max_records_read[job_name], records_read)
    return max_records_read


@pytest.fixture(scope="module")
def hot_dir(generated_dir, tmp_path_factory) -> Path:
    return Path(hot_tables.write(generated_dir, tmp_path_factory.mktemp("hot")))


@pytest.fixture(scope="module")
def busiest_task(hot_dir) -> dict[str, int]:
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(
            run_jobs, SQL_PARITY_QUERIES + METRICS_ONLY_QUERIES, hot_dir
        ).result()


@pytest.fixture
def result_of(hot_dir, busiest_task):
    return lambda job: pq.read_table(hot_dir / job.__name__)


@pytest.mark.parametrize("job", SQL_PARITY_QUERIES + METRICS_ONLY_QUERIES)
def test_shuffle_read_per_task_is_below_quarter_of_rows(busiest_task, job):
    assert 0 < busiest_task[job.__name__] < hot_tables.NUM_ROWS / 4


@pytest.mark.parametrize("job", SQL_PARITY_QUERIES)
def test_result_matches_reference_sql(result_of, hot_dir, job):
    assert_same_rows(result_of(job), run_sql(str(hot_dir), REFERENCE_SQL[job]))


def test_long_chain_and_high_fanout_parent_share_one_root(result_of):
    depths = result_of(history_depth).to_pydict()
    sizes = result_of(merge_sizes).to_pydict()
    # Every tenth commit in the chain is a merge whose first parent skips two commits.
    chain_length = hot_tables.NUM_ROWS // 3
    num_skipping_merges = chain_length // 10 - 1
    assert (
        len(set(depths["root_sha"])) == 1
        and max(depths["depth"]) == chain_length - 1 - 2 * num_skipping_merges
    )
    assert sorted(sizes["commits_brought_in"]) == [0] + [2] * num_skipping_merges


def test_skewed_author_name_resolves_to_one_identity(result_of):
    email_counts = result_of(graphs.author_identities)["identity_emails"].to_pylist()
    assert sorted(email_counts) == [2, 2] + [hot_tables.NUM_ROWS // 3] * (
        hot_tables.NUM_ROWS // 3
    )
