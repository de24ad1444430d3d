"""Test that spaced seeds find the same overlaps as a brute-force alignment search. The benchmark is synthetic."""

import random

import pytest

from commitlake.llm.decontamination import SpacedSeeds, drop_contaminated, find_overlaps
from commitlake.sources.tables import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.support import column, measured_work, collect_records, session_settings

QUESTION = generate_text("question", 30, "south")


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id BIGINT, text STRING")


def overlaps(spark, rows, items, **options) -> dict:
    records = collect_records(
        find_overlaps(
            make_corpus_df(spark, rows), make_benchmark_df(spark, items), **options
        )
    )
    return {
        row["doc_id"]: [tuple(overlap.values()) for overlap in row["overlaps"]]
        for row in records
    }


def brute_force_matches(words: list[str], item_id: int, item: list[str]) -> list[tuple]:
    matches = []
    for shift in range(-len(item), len(words)) if len(item) >= 8 else ():
        match_positions = {
            pos
            for pos, word in enumerate(item, shift)
            if 0 <= pos < len(words) and words[pos] == word
        }
        windows = (
            match_positions.intersection(range(start, start + 13))
            for start in match_positions
            if len(match_positions) >= 8
        )
        spans = []
        for pos in sorted(
            set().union(
                *(window for window in windows if len(window) >= min(10, len(item)))
            )
        ):
            if not spans or pos - spans[-1][-1] > 4:
                spans.append([])
            spans[-1].append(pos)
        matches += [
            (span[0], span[-1], item_id, span[0] - shift, len(span)) for span in spans
        ]
    return matches


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_overlaps_match_brute_force_alignment(spark, block_bytes):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(6)]
    items = [
        rng.choices(vocabulary, k=length)
        for length in (5, 8, 9, 10, 12, 13, 14, 20, 30, 45, 60, 60)
    ]
    texts = []
    for _ in range(150):
        item, noise_rate = rng.choice(items), rng.choice([0, 0.1, 0.25, 0.4])
        noisy_copy = [
            "other" if rng.random() < noise_rate else word
            for word in item[rng.choice([0, 0, 3]) :]
        ]
        texts.append(
            [
                *rng.choices(vocabulary, k=rng.choice([0, 25])),
                *noisy_copy,
                *["w0"] * rng.choice([0, 20]),
            ]
        )
    expected = {
        doc_id: sorted(
            overlap
            for item in enumerate(items)
            for overlap in brute_force_matches(words, *item)
        )
        for doc_id, words in enumerate(texts)
    }
    assert 50 < sum(map(bool, expected.values())) < 130
    rows, benchmark_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    assert overlaps(spark, rows, benchmark_rows, block_bytes=block_bytes) == expected
    clean_df = drop_contaminated(
        make_corpus_df(spark, rows),
        make_benchmark_df(spark, benchmark_rows),
        block_bytes=block_bytes,
    )
    assert sorted(column(clean_df, "doc_id")) == [
        doc_id for doc_id, matches in expected.items() if not matches
    ]


def test_detects_overlaps_despite_case_punctuation_and_word_substitutions(spark):
    words = QUESTION.split()
    rows = [
        (1, "Intro: “" + " —\n".join(words).upper() + "”"),
        (
            2,
            " ".join(
                "other" if pos % 5 == 2 else word for pos, word in enumerate(words)
            ),
        ),
        (3, " ".join(words[:9])),
        (4, " ".join(words[9:18])),
        (5, " ".join(reversed(words))),
    ]
    expected = {1: [(1, 30, 7, 0, 30)], 2: [(0, 29, 7, 0, 24)], 3: [], 4: [], 5: []}
    assert overlaps(spark, rows, [(7, QUESTION)]) == expected


def test_ignores_items_without_words_and_reports_all_ties(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, QUESTION),
        (4, QUESTION),
        (None, QUESTION),
    ]
    actual = overlaps(spark, [(1, QUESTION), (1, QUESTION), (None, None)], items)
    assert actual == {1: [(0, 29, None, 0, 30), (0, 29, 4, 0, 30)], None: []}


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_drops_only_contaminated_rows_even_with_duplicate_or_null_ids(
    spark, block_bytes
):
    contaminated_rows = [
        (6, QUESTION),
        (None, f"{LONG_TEXT} {QUESTION}"),
        (30, QUESTION),
        (30, QUESTION),
    ]
    benchmark_df = add_conflicting_columns(
        make_benchmark_df(
            spark, [(0, generate_text("never leaked", 30, "south")), (1, QUESTION)]
        )
    )
    clean_df = drop_contaminated(
        add_conflicting_columns(
            make_corpus_df(spark, EDGE_CASE_ROWS + contaminated_rows)
        ),
        benchmark_df,
        block_bytes=block_bytes,
    )
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        add_conflicting_columns(make_corpus_df(spark, EDGE_CASE_ROWS))
    )


def test_does_not_shuffle_documents_under_heavy_contamination(spark):
    rows = [
        (doc_id, generate_text(doc_id, 20) + f" {QUESTION}" * (doc_id % 3 == 0))
        for doc_id in range(3_000)
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measured_work(spark) as metrics:
        clean_ids = column(
            drop_contaminated(
                make_corpus_df(spark, rows), make_benchmark_df(spark, [(1, QUESTION)])
            ),
            "doc_id",
        )
    assert (
        sorted(clean_ids) == [doc_id for doc_id in range(3_000) if doc_id % 3]
        and metrics["shuffled"] < 10
    )


def test_detects_items_sharing_a_common_prefix(spark):
    prefix = "pick the one best answer to the question below"
    items = [
        (item_id, f"{prefix} topic{item_id} {generate_text(item_id, 12, 'south')}")
        for item_id in range(200)
    ]
    rows = [(doc_id, f"{prefix} topic{doc_id}") for doc_id in range(190, 210)]
    clean_df = drop_contaminated(
        make_corpus_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert sorted(column(clean_df, "doc_id")) == list(range(200, 210))


def test_empty_tables_have_no_overlaps(spark):
    assert overlaps(spark, [], [(1, QUESTION)]) == {}
    assert collect_sorted_tuples(
        drop_contaminated(
            make_corpus_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
        )
    ) == sort_rows([(1, QUESTION)])


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        SpacedSeeds(masks=("111111",))
