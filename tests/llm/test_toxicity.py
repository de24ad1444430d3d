"""Test toxicity features against hand-computed values and the classifier on synthetic insults."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from commitlake.llm.lexicon import FOLDS, Lexicon
from commitlake.llm.toxicity import FEATURES, ToxicityModel, toxicity_features
from commitlake.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)


def make_labeled_examples(doc_ids: range) -> list[tuple[int, str, int]]:
    """Build labeled documents; every fourth is toxic and contains a few inflections of a synthetic insult."""
    rows = []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        words = generate_text(doc_id, rng.randint(15, 150)).split()
        for _ in range(0 if doc_id % 4 else 2 + len(words) // 50):
            words.insert(
                rng.randrange(len(words)),
                "zorg" + "".join(rng.choices(SYLLABLES["south"], k=2)),
            )
        rows.append((doc_id, " ".join(words), int(doc_id % 4 == 0)))
    return rows


def score_texts(spark, model, texts) -> list[float]:
    return [
        row.score
        for row in model.score(make_corpus_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    train_df = add_conflicting_columns(
        make_corpus_df(
            spark,
            [*make_labeled_examples(range(400)), (401, None, 0), (402, "odd", None)],
            "toxic INT",
        )
    )
    return ToxicityModel.fit(train_df, train_df, iterations=5)


def test_features_match_hand_computed_values(spark):
    lexicon = Lexicon(
        pa.array(["nitwit ", "oaf"], pa.large_string()),
        np.array([[1.0], [0.5]]) * np.ones(FOLDS + 1),
    )
    input_df = make_corpus_df(
        spark,
        [(1, "YOU n1tw1t!! a b c d e f oafish nitwits? sooo o.a.f #"), (2, "you")],
    ).coalesce(1)
    (_, features), (_, next_row_features) = collect_sorted_tuples(
        input_df.select("doc_id", toxicity_features(F.col("text"), lexicon))
    )
    assert dict(zip(FEATURES, features, strict=True)) == pytest.approx(
        {
            "suspect_density": 3 / 12,
            "suspect_damped_density": 3 / 112,
            "likely_density": 3 / 12,
            "likely_damped_density": 3 / 112,
            "certain_density": 1 / 12,
            "certain_damped_density": 1 / 112,
            "weighted_density": 1.5 / 12,
            "second_person_density": 1 / 12,
            "aimed_density": 1 / 12,
            "capital_share": 3 / 33,
            "exclamation_share": 2 / 41,
            "question_share": 1 / 41,
            "symbol_share": 1 / 41,
            "disguised_density": 3 / 12,
            "disguised_hit_density": 1.5 / 12,
        }
    )
    assert (
        sum(next_row_features)
        == next_row_features[FEATURES.index("second_person_density")]
        == 1
    )


def test_classifies_unseen_texts_and_calibration_is_monotonic(spark, model):
    test_df = make_corpus_df(
        spark, make_labeled_examples(range(1_000, 1_200)), "toxic INT"
    )
    assert (
        model.score(test_df)
        .join(test_df, "doc_id")
        .filter("int(score >= 0.5) != toxic")
        .count()
        <= 2
    )
    calibration_curve = model.calibration.predictions.toArray()
    assert (np.diff(calibration_curve) >= 0).all() and (
        calibration_curve[0],
        calibration_curve[-1],
    ) == (0, 1)


def test_detects_known_and_obfuscated_insults_absent_from_training_data(spark, model):
    clean_text = generate_text("calm", 40)
    clean_score, known_score, obfuscated_score = score_texts(
        spark,
        model,
        [
            clean_text,
            f"Stupid moron, idiot! {clean_text}",
            f"z0rgmo {clean_text} Z.O.R.G",
        ],
    )
    assert clean_score < 0.5 <= min(known_score, obfuscated_score)


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    texts = [text for _, text, _ in make_labeled_examples(range(2_000, 2_010))]
    assert score_texts(
        spark, ToxicityModel.load(spark, str(tmp_path)), texts
    ) == score_texts(spark, model, texts)


def test_scores_edge_case_rows_without_shuffle(spark, model, plan_of):
    scored_df = model.score(
        add_conflicting_columns(make_corpus_df(spark, EDGE_CASE_ROWS))
    )
    plan = plan_of(scored_df)
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1
    scores = collect_sorted_tuples(scored_df)
    assert [row[:1] for row in scores] == sort_rows(row[:1] for row in EDGE_CASE_ROWS)
    assert (
        all(0 <= score < 0.5 for _, score in scores)
        and dict(scores)[1] == dict(scores)[2]
    )
    assert model.score(make_corpus_df(spark, [])).isEmpty()


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)], [(1, 1), (2, 0)]])
def test_model_trained_on_few_or_no_labels_returns_valid_scores(spark, known):
    labels_df = create_local_df(spark, known, "doc_id BIGINT, toxic INT")
    minimal_model = ToxicityModel.fit(
        make_corpus_df(spark, [(1, "ab"), (2, None)]), labels_df, iterations=2
    )
    (score,) = score_texts(spark, minimal_model, ["text"])
    assert 0 <= score <= any(toxic for _, toxic in known)
