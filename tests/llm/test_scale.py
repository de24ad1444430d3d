"""Test that corpus operators spread skewed keys across tasks and recover from lost shuffle output."""

import multiprocessing
import random
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from commitlake.llm import queries
from tests.llm.support import generate_text
from tests.support import assert_same_rows, session_settings
from tests.test_executor_loss import FORCE_SHUFFLE_CONF, losing_work
from tests.test_hot_keys import run_jobs

NUM_ROWS = 45_000
QUESTION = generate_text("question", 20)
JOBS = [
    queries.shuffled_shards,
    queries.exact_copies,
    queries.near_copies,
    queries.benchmark_leaks,
    queries.packed_pieces,
    queries.formatted_chats,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> Path:
    """Write a skewed corpus and return its directory.

    A third of the documents duplicate a benchmark item and another third are near duplicates of each other.
    One conversation contains a third of all turns.
    """
    base_words = generate_text("essay", 150).split()
    rng = random.Random(1)

    def make_text(row_id: int) -> str:
        if row_id % 3 == 1:
            edit_index = rng.randrange(len(base_words))
            return " ".join(
                [
                    *base_words[:edit_index],
                    f"edit{row_id}",
                    *base_words[edit_index + 1 :],
                ]
            )
        return generate_text(row_id, 12) if row_id % 3 else QUESTION

    row_ids = range(NUM_ROWS)
    data_dir = tmp_path_factory.mktemp("hot_corpus")
    tables = {
        "documents": {
            "doc_id": row_ids,
            "text": [*map(make_text, row_ids)],
            "lang": ["north"] * NUM_ROWS,
        },
        "benchmark": {"item_id": [0], "text": [QUESTION]},
        "conversations": {
            "conv_id": [row_id // 6 if row_id % 3 else -1 for row_id in row_ids],
            "turn": [row_id % 6 for row_id in row_ids],
            "role": rng.choices(["user", "assistant"], k=NUM_ROWS),
            "text": ["a made-up turn"] * NUM_ROWS,
        },
    }
    for name, columns in tables.items():
        rows_per_file = NUM_ROWS // 8
        pq.write_to_dataset(
            pa.table(columns),
            data_dir / f"{name}.parquet",
            max_rows_per_file=rows_per_file,
            row_group_size=rows_per_file,
        )
    return data_dir


@pytest.fixture(scope="module")
def busiest_task(hot_dir) -> dict[str, int]:
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(run_jobs, JOBS, hot_dir).result()


@pytest.mark.parametrize("job", JOBS)
def test_each_task_receives_under_a_quarter_of_rows(busiest_task, job):
    assert 0 < busiest_task[job.__name__] < NUM_ROWS / 4


def test_results_are_complete_on_skewed_input(busiest_task, hot_dir):
    results = (pq.read_table(hot_dir / job.__name__).to_pandas() for job in JOBS)
    shards, exact_duplicates, near_duplicates, leaks, pieces, chats, packed = results
    assert (
        len(shards)
        == len(exact_duplicates)
        == len(near_duplicates)
        == len(leaks)
        == len(pieces)
        == chats.turns.sum()
        == NUM_ROWS
    )
    assert (
        exact_duplicates.group_size.max() == leaks.contaminated.sum() == NUM_ROWS // 3
    )
    assert (
        near_duplicates[near_duplicates.doc_id % 3 == 1]
        .component_id.value_counts()
        .max()
        > 0.9 * NUM_ROWS / 3
    )
    assert (
        set(range(2, NUM_ROWS, 3)) <= set(packed.doc_id)
        and len(packed) < 0.4 * NUM_ROWS
    )


@pytest.mark.parametrize(
    "job", [queries.shuffled_shards, queries.packed_pieces, corpus_pipeline.run]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, generated_dir, job):
    with session_settings(spark, FORCE_SHUFFLE_CONF), losing_work(spark):
        recovered_result = job(spark, generated_dir).toArrow()
    assert_same_rows(recovered_result, job(spark, generated_dir))
