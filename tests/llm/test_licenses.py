"""Test template automata against regular expressions, and the built-in templates on synthetic license notices."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from commitlake.llm.license_templates import FULL_TEXT, NAME, NOTICE, Template
from commitlake.llm.licenses import TemplateAutomaton, scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.support import collect_records

ISC_LICENSE_TEMPLATE = """Copyright 2001 Ann Example. Permission to use, copy, modify, {joiner} distribute this software for any
purpose with or without fee is hereby {verb}, provided that the above copyright notice and this permission notice
 * appear in all copies. The software is provided 'as is' and {holder} disclaims all warranties with regard to this
 * software including all implied warranties of merchantability and fitness."""


def scan_texts(spark, texts, **options) -> list[dict]:
    return collect_records(
        scan_licenses(make_corpus_df(spark, enumerate(texts)), **options).orderBy(
            "doc_id"
        )
    )


@settings(database=None, deadline=None, max_examples=400)
@given(st.text("abc", max_size=9))
def test_automaton_finds_longest_match_of_equivalent_regex(letters):
    automaton = TemplateAutomaton(
        "<<beginOptional>>c<<endOptional>> A, <<beginOptional>>b <<beginOptional>>c<<endOptional>> b<<endOptional>>"
        '<<var;name="gap";original="x";match="([ab] ?){0,2}">> b <<beginOptional>>a a<<endOptional>>'
    )
    match_ends = [
        end
        for end in range(len(letters) + 1)
        if re.fullmatch("c?a(bc?b)?[ab]{0,2}b(aa)?", letters[:end])
    ]
    result = automaton.match(list(letters), 0)
    assert (result and result[0]) == max(match_ends, default=None)


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        "a <<unknown>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton(markup)


def test_allows_variable_regions_but_requires_mandatory_words(spark):
    texts = [
        ISC_LICENSE_TEMPLATE.format(
            joiner="and/or", verb="granted", holder="Example & Daughters Ltd."
        ),
        ISC_LICENSE_TEMPLATE.format(joiner="and", verb="GRANTED", holder="the author"),
        ISC_LICENSE_TEMPLATE.format(joiner="and", verb="denied", holder="the author"),
        ISC_LICENSE_TEMPLATE.format(
            joiner="and", verb="not granted", holder="the author"
        ),
        ISC_LICENSE_TEMPLATE.format(joiner="and", verb="granted", holder="word " * 31),
    ]
    results = scan_texts(spark, texts)
    assert [(row["labels"], row["score"]) for row in results] == [
        (["isc"], FULL_TEXT)
    ] * 2 + [([], 0)] * 3
    assert results[0]["matches"][0]["replaced"] == [("holder", "example daughters ltd")]
    assert (
        results[0]["matches"][0]["first_word"],
        results[0]["matches"][0]["last_word"],
    ) == (4, results[0]["n_words"] - 1)


def test_license_names_match_anywhere_and_notices_score_higher(spark):
    expected = {
        "the mit_license, or MIT\nLicense": (["mit"], NAME),
        "Released under the MIT License.": (["mit"], NOTICE),
        "Licensed under CC BY-NC 4.0. All rights reserved": (
            ["all-rights-reserved", "cc-by", "cc-by-nc"],
            NOTICE,
        ),
        "SPDX-License-Identifier: LGPL-2.1": (["lgpl"], NOTICE),
        "permit license, mit licenses, mit license, gnu general license, apache": (
            [],
            0,
        ),
        "license": ([], 0),
    }
    assert [
        (row["labels"], row["score"]) for row in scan_texts(spark, expected)
    ] == list(expected.values())


def test_reports_all_overlapping_matches_and_tied_templates(spark):
    templates = [Template("twice", 0.3, "go go"), Template("also", 0.6, "Go, go!")]
    (result,) = scan_texts(spark, [f"{LONG_TEXT} go go go"], templates=templates)
    starts = [
        (match["first_word"] - 320_000, match["label"]) for match in result["matches"]
    ]
    assert (
        starts == [(0, "also"), (0, "twice"), (1, "also"), (1, "twice")]
        and result["score"] == 0.6
    )


def test_returns_one_result_per_edge_case_row(spark, plan_of):
    result_df = scan_licenses(
        add_conflicting_columns(make_corpus_df(spark, EDGE_CASE_ROWS))
    )
    word_pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    assert collect_sorted_tuples(result_df) == sort_rows(
        (doc_id, len(re.findall(word_pattern, text or "")), [], [], 0.0)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert "Exchange" not in plan_of(result_df)
    assert scan_texts(spark, []) == []
