"""Test that results are unchanged when Spark recomputes lost shuffle output and cached blocks mid-job."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pytest
from py4j.protocol import Py4JJavaError

from commitlake.ml.classifier import ForestSettings, TrainingSet, fit_and_score
from commitlake.ml.split import stratified_split
from commitlake.queries import activity, features, graphs, logs, streams, warehouse
from tests.support import assert_same_rows, run_sql, session_settings
from tests.test_queries_match_sql import REFERENCE_SQL

# Disable broadcast joins and run each stage in several task waves, so a failure can be injected mid-stage.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "48",
}


@contextmanager
def losing_work(spark) -> Iterator[None]:
    """Simulate executor loss by continually dropping cached blocks and part of each shuffle's map output.

    Each shuffle loses output only once, because Spark aborts a stage that fails repeatedly.
    """
    java_context = spark.sparkContext._jsc
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = java_context.env().mapOutputTracker()
    block_manager = java_context.env().blockManager()
    stop_requested = threading.Event()
    stage_retried = threading.Event()

    def get_shuffle_ids() -> set[int]:
        return set(
            map(
                int, map_output_tracker.shuffleStatuses().keySet().mkString(" ").split()
            )
        )

    def inject_failure(excluded_shuffle_ids: set[int]) -> None:
        for shuffle_id in get_shuffle_ids() - excluded_shuffle_ids:
            if (
                map_output_tracker.findMissingPartitions(shuffle_id)
                .toString()
                .endswith("())")
            ):
                map_output_tracker.unregisterMapOutput(
                    shuffle_id, 0, block_manager.blockManagerId()
                )
                excluded_shuffle_ids.add(shuffle_id)
        for rdd_id in java_context.getPersistentRDDs():
            block_manager.master().removeRdd(rdd_id, False)

    def poll_stages(excluded_shuffle_ids: set[int]) -> None:
        while not stop_requested.wait(0.01):
            for stage in filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            ):
                if stage.currentAttemptId:
                    stage_retried.set()
                elif stage.numCompletedTasks:
                    # Spark may clean up a shuffle while the failure is being injected.
                    with suppress(Py4JJavaError):
                        inject_failure(excluded_shuffle_ids)

    injector_thread = threading.Thread(target=poll_stages, args=[get_shuffle_ids()])
    injector_thread.start()
    try:
        yield
    finally:
        stop_requested.set()
        injector_thread.join()
    if not stage_retried.is_set():
        pytest.skip("Every stage had finished before a loss struck it")


@pytest.mark.parametrize(
    "query",
    [
        warehouse.commit_metrics,
        activity.top_engaged_commits,
        graphs.commit_history_depth,
        logs.log_multiline_records,
        streams.stream_author_metrics,
    ],
)
def test_query_matches_reference_sql_after_executor_loss(spark, generated_dir, query):
    with session_settings(spark, FORCE_SHUFFLE_CONF), losing_work(spark):
        result = query(spark, generated_dir).toArrow()
    assert_same_rows(result, run_sql(generated_dir, REFERENCE_SQL[query]))


def test_split_and_forest_are_deterministic_after_executor_loss(spark, generated_dir):
    def compute_scores():
        split = stratified_split(features.ml_feature_matrix(spark, generated_dir))
        return fit_and_score(
            TrainingSet.of(split.train), split.test, ForestSettings(5, 5)
        ).toArrow()

    with session_settings(spark, FORCE_SHUFFLE_CONF):
        with losing_work(spark):
            recovered_scores = compute_scores()
        assert_same_rows(recovered_scores, compute_scores())
