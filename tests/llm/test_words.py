"""Test vectorized word splitting and character counting against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from commitlake.llm.arrays import slice_by_cost
from commitlake.llm.words import (
    byte_class,
    character_counts,
    normalize_texts,
    split_words,
)

TEXTS = st.lists(st.text("ab é漢\n🙂", max_size=12), min_size=1, max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_split_words_matches_regex_and_respects_text_boundaries(texts):
    words = split_words(pa.array(["before", *texts, "after"])[1:-1], byte_class(rb"\S"))
    actual = [
        words.words[start:stop].to_pylist()
        for start, stop in zip(words.offsets, words.offsets[1:], strict=False)
    ]
    assert actual == [re.findall(r"\S+", text) for text in texts]
    assert words.per_text(np.ones(len(words.words))).tolist() == [
        len(text.split()) for text in texts
    ]


def test_normalization_splits_on_unicode_punctuation_and_between_ideographs():
    assert normalize_texts(pa.array(["ÉTÉ—«Oui»…漢字x"]))[0].as_py().split() == [
        "été",
        "oui",
        "漢",
        "字",
        "x",
    ]


def test_counts_characters_by_category():
    counts = character_counts(pa.array(["", "Éa 12, #$!?\n"]))
    assert {category: values.tolist() for category, values in counts.items()} == {
        "capital": [0, 1],
        "other_letter": [0, 1],
        "digit": [0, 2],
        "space": [0, 3],
        "exclamation": [0, 1],
        "question": [0, 1],
        "punctuation": [0, 1],
        "symbol": [0, 2],
    }


def test_slices_respect_cost_limit_unless_single_row_exceeds_it():
    assert list(slice_by_cost(np.array([4, 6, 1, 30, 0, 2]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]
