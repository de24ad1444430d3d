"""Test language identification against a reference n-gram backoff implementation, on synthetic languages."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from commitlake.llm.language import LanguageModel, filter_by_language
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)

LANGUAGES = [
    language
    for num_docs, language in zip((8, 6, 4), SYLLABLES, strict=True)
    for _ in range(num_docs)
]
TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 30, language), language)
    for doc_id, language in enumerate(LANGUAGES)
]
NGRAM_LEVELS = (0, 4, 3, 2, 1)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (90, None, "north"),
        (91, "zzz qqq", None),
        (92, "", "south"),
        (None, "123", "east"),
    ]
    return LanguageModel.fit(
        add_conflicting_columns(
            make_corpus_df(spark, TRAINING_ROWS + invalid_rows, "lang STRING")
        )
    )


def predict_languages(spark, model, texts) -> list[tuple]:
    predictions_df = make_corpus_df(spark, enumerate(texts)).select(
        "doc_id", model.identify(F.col("text")).alias("found")
    )
    return [tuple(row.found) for row in predictions_df.orderBy("doc_id").collect()]


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def features(word: str, level: int) -> list[str]:
    padded = f" {word} " if level > 1 else word
    return (
        [padded[start : start + level] for start in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def reference_log_ratios(level: int) -> list[dict[str, float]]:
    texts = [
        " ".join(text for _, text, lang in TRAINING_ROWS if lang == language)
        for language in SYLLABLES
    ]
    ngram_counts = [
        Counter(
            ngram for word in tokenize_words(text) for ngram in features(word, level)
        )
        for text in texts
    ]
    unseen_prob = (
        min(min(counts.values()) / counts.total() for counts in ngram_counts) / 4
    )
    return [
        {
            ngram: math.log(count / counts.total() / unseen_prob)
            for ngram, count in counts.items()
        }
        for counts in ngram_counts
    ]


def reference_predict_language(
    text: str, log_ratios: dict[int, list[dict]]
) -> tuple[str, float]:
    word_scores = []
    for word in tokenize_words(text):
        for level in NGRAM_LEVELS:
            if known_ngrams := [
                ngram
                for ngram in features(word, level)
                if any(ngram in table for table in log_ratios[level])
            ]:
                word_scores.append(
                    [
                        sum(table.get(ngram, 0) for ngram in known_ngrams)
                        / len(known_ngrams)
                        for table in log_ratios[level]
                    ]
                )
                break
    odds = [
        math.exp(sum(scores) / max(len(word_scores) / 3, 1))
        for scores in zip(*word_scores, strict=True)
    ]
    return list(SYLLABLES)[odds.index(max(odds))], max(odds) / sum(odds) * len(
        word_scores
    ) / len(tokenize_words(text))


def test_scores_match_reference_backoff(spark, model):
    texts = [
        generate_text("new", num_words, language)
        for language in SYLLABLES
        for num_words in (1, 2, 5, 80)
    ]
    texts += [
        "Xbrax QQ 42 ωω",
        "o",
        f"{generate_text(1, 10)} {generate_text(2, 11, 'east')}",
        "ЩЕДО—ñape",
    ]
    log_ratios = {level: reference_log_ratios(level) for level in NGRAM_LEVELS}
    expected = [reference_predict_language(text, log_ratios) for text in texts]
    assert predict_languages(spark, model, texts) == [
        (language, pytest.approx(score)) for language, score in expected
    ]


def test_texts_without_letters_are_undetermined_and_ties_use_most_frequent_language(
    spark, model
):
    assert predict_languages(spark, model, [None, "", " 12 !? ́", "ωω"]) == [
        ("und", 0)
    ] * 3 + [("north", 0)]


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    texts = [generate_text("new", 2, language) for language in SYLLABLES]
    assert predict_languages(
        spark, LanguageModel.load(spark, str(tmp_path)), texts
    ) == predict_languages(spark, model, texts)


def test_identifies_languages_with_limited_sample_and_model_size(spark):
    rows = [
        (doc_id, generate_text(doc_id, 60, language), language)
        for doc_id, language in enumerate(list(SYLLABLES) * 60)
    ]
    small_model = LanguageModel.fit(
        make_corpus_df(spark, rows, "lang STRING"),
        documents_per_language=15,
        max_entries=300,
    )
    assert 100 < len(small_model.frequencies) <= 300
    predictions = predict_languages(
        spark,
        small_model,
        [generate_text("new", 20, language) for language in SYLLABLES],
    )
    assert [language for language, _ in predictions] == list(SYLLABLES)


def test_filter_keeps_confidently_classified_rows_unchanged(spark, model, plan_of):
    filtered_df = filter_by_language(
        add_conflicting_columns(make_corpus_df(spark, EDGE_CASE_ROWS)), model
    )
    assert "Exchange" not in plan_of(filtered_df)
    expected_rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") > 100]
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        add_conflicting_columns(make_corpus_df(spark, expected_rows))
    )
    east_df = filter_by_language(
        make_corpus_df(spark, TRAINING_ROWS, "lang STRING"), model, ["east"]
    )
    assert collect_sorted_tuples(east_df) == sort_rows(
        row for row in TRAINING_ROWS if row[2] == "east"
    )


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    empty_model = LanguageModel.fit(make_corpus_df(spark, [], "lang STRING"))
    assert predict_languages(spark, empty_model, ["word"]) == [("und", 0)]
    assert collect_sorted_tuples(
        filter_by_language(
            make_corpus_df(spark, [(1, "word"), (2, "12"), (3, None)]), empty_model
        )
    ) == [(1, "word")]
    digits_only_model = LanguageModel.fit(
        make_corpus_df(spark, [(1, "12", "north")], "lang STRING")
    )
    assert predict_languages(spark, digits_only_model, ["word"]) == [("north", 0)]
