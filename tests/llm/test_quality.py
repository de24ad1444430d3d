"""Test text statistics, rule extraction from tree paths, and the rule ensemble on synthetic low-quality text."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from commitlake.llm.quality import Rule, RuleEnsemble, tree_paths
from commitlake.llm.text_statistics import STATISTICS, text_statistics
from commitlake.llm.training import LabelledSample
from commitlake.ml.trees import Tree
from commitlake.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)

TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:2] * len(words)),
]


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, quality INT")


def make_labeled_examples(doc_ids: range) -> list[tuple[int, str, int]]:
    texts = {
        doc_id: generate_text(
            doc_id, 20 + doc_id * 7 % 150, ("north", "south")[doc_id % 2]
        )
        for doc_id in doc_ids
    }
    return [
        (
            (doc_id, text, 1)
            if doc_id % 3
            else (doc_id, TEXT_CORRUPTIONS[doc_id % 4](text.split()), 0)
        )
        for doc_id, text in texts.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    train_df = add_conflicting_columns(
        make_corpus_df(spark, make_labeled_examples(range(300)), "quality INT")
    )
    return RuleEnsemble.fit(train_df, train_df)


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = make_corpus_df(
        spark, [(1, "Go go go on.\n42 !#\nGo go go on."), (2, None), (3, "")]
    ).coalesce(1)
    text_stats, null_stats, empty_stats = (
        values
        for _, values in collect_sorted_tuples(
            docs_df.select("doc_id", text_statistics(F.col("text")))
        )
    )
    assert null_stats == empty_stats == [0] * len(STATISTICS)
    assert dict(zip(STATISTICS, text_stats, strict=True)) == pytest.approx(
        {
            "words": 10,
            "mean_word_length": 2.2,
            "longest_word": 3,
            "words_per_line": 10 / 3,
            "letter_share": 16 / 22,
            "capital_share": 2 / 16,
            "digit_share": 2 / 22,
            "punctuation_share": 2 / 22,
            "exclamation_share": 1 / 22,
            "symbol_share": 1 / 22,
            "short_word_share": 0.8,
            "letterless_word_share": 0.2,
            "vocabulary_growth": math.log(5) / math.log(11),
            "commonest_word_share": 0.6,
            "doubled_word_share": 0.4,
            "repeated_pair_share": 0.4,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 2 / 3,
        }
    )


def test_tree_paths_yield_rules_with_tightest_bounds():
    feature = np.array([0, 0, -1, -1, -1])
    threshold = np.array([9.0, 4.0, 0, 0, 0])
    tree = Tree(
        feature,
        threshold,
        np.array([1, 3, -1, -1, -1]),
        np.array([2, 4, -1, -1, -1]),
        *[np.zeros(5)] * 3,
    )
    paths = list(tree_paths(tree))
    assert paths == [
        "words <= 9.0d",
        "words <= 4.0d",
        "words <= 9.0d AND words > 4.0d",
        "words > 9.0d",
    ]


def test_score_sums_weights_of_matching_rules(spark):
    ensemble = RuleEnsemble(
        -1.0,
        [
            Rule("words > 1.5d", 3.0),
            Rule("words > 1.5d AND capital_share > 0.5d", -2.0),
        ],
    )
    docs_df = make_corpus_df(spark, enumerate(["one", "two words", "TWO WORDS"]))
    scores = collect_sorted_tuples(ensemble.score(docs_df).select("doc_id", "score"))
    assert [score for _, score in scores] == pytest.approx(
        [1 / (1 + math.e), 1 / (1 + math.e**-2), 0.5]
    )


def test_small_rule_set_generalizes_to_unseen_texts(spark, model):
    test_df = make_corpus_df(
        spark, make_labeled_examples(range(1_000, 1_200)), "quality INT"
    )
    misclassified_df = (
        model.score(test_df)
        .join(test_df, "doc_id")
        .filter("int(score >= 0.7) != quality")
    )
    assert 0 < len(model.rules) < 60 and misclassified_df.count() <= 2


def test_model_round_trips_and_fit_is_independent_of_row_order(spark, model, tmp_path):
    train_df = make_corpus_df(
        spark, reversed(make_labeled_examples(range(300))), "quality INT"
    ).repartition(3)
    RuleEnsemble.fit(train_df, train_df).save(spark, str(tmp_path))
    assert RuleEnsemble.load(spark, str(tmp_path)) == model


def test_returns_one_score_per_edge_case_row(spark, model, plan_of):
    scored_df = model.score(
        add_conflicting_columns(make_corpus_df(spark, EDGE_CASE_ROWS))
    )
    plan = plan_of(scored_df)
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1
    scores = collect_sorted_tuples(scored_df.select("doc_id", "score"))
    assert [row[:1] for row in scores] == sort_rows(row[:1] for row in EDGE_CASE_ROWS)
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[1] == dict(scores)[2]
    )
    assert model.score(make_corpus_df(spark, [])).isEmpty()


def test_sample_is_bounded_and_excludes_duplicates_and_invalid_labels(spark):
    docs_df = make_corpus_df(
        spark,
        [
            (1, "copy"),
            (2, "copy"),
            (3, None),
            (4, "a"),
            (5, "b"),
            (None, "c"),
            (6, "d"),
            (6, "d"),
        ],
    )
    labels_df = make_labels_df(
        spark,
        [(1, 1), (2, 1), (3, 0), (4, None), (5, 7), (None, 1), (6, 0), (6, 0), (99, 1)],
    )
    sample = LabelledSample.draw(docs_df, labels_df, "quality", 100, seed=1)
    assert collect_sorted_tuples(sample.rows.drop("draw")) == [
        ("", 0),
        ("copy", 1),
        ("d", 0),
    ] and sample[1:] == (3, 1)
    large_df = make_corpus_df(spark, make_labeled_examples(range(100)), "quality INT")
    assert LabelledSample.draw(large_df, large_df, "quality", 30, seed=1).size == 30


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 1), (2, 0)], 0.5)]
)
def test_predicts_base_rate_when_training_data_has_no_signal(spark, known, score):
    docs_df = make_corpus_df(spark, [(1, "ab"), (2, "cd")])
    baseline_model = RuleEnsemble.fit(docs_df, make_labels_df(spark, known))
    assert (
        collect_sorted_tuples(baseline_model.score(docs_df).select("score"))
        == [(pytest.approx(score),)] * 2
    )
