"""Test column expressions against Python's built-in semantics and manually computed values."""

import sys
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from commitlake.functions import columns, strict_json, text, times
from commitlake.sources.tables import create_local_df
from tests.support import NOW, column


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "STRING"):
        result_df = create_local_df(spark, zip(cases), f"x {data_type}").select(
            expression.alias("y")
        )
        assert dict(zip(cases, column(result_df, "y"), strict=True)) == cases

    return assert_cases


def test_extended_whitespace_matches_python_isspace():
    assert set(text.EXTENDED_WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


def test_strip_and_word_count_match_python(check):
    samples = [
        "",
        "\N{ZERO WIDTH SPACE}",
        text.EXTENDED_WHITESPACE,
        *(f"{space}é{space}{space}🙂 {space}" for space in text.EXTENDED_WHITESPACE),
    ]
    check(
        text.strip("x"), {None: None} | {sample: sample.strip() for sample in samples}
    )
    check(
        text.word_count("x"),
        {None: None} | {sample: len(sample.split()) for sample in samples},
    )


def test_mentions_merge_matches_inside_words_and_at_end_of_long_strings(check):
    check(
        text.mentions_merge("x"),
        {"EMERGENCY": True, "x" * 99_999 + "Merge": True, "mer ge": False, None: False},
    )


def test_email_domain_is_substring_after_first_at_sign(check):
    check(
        text.email_domain("x"),
        {"a@b@c": "b@c", "a@": None, "a": None, "@b\nc\n": "b\nc\n", None: None},
    )


def test_parses_only_valid_rfc3339_timestamps(check):
    valid = {
        "2024-02-29T10:00:00Z": datetime(2024, 2, 29, 10, tzinfo=UTC),
        "2025-01-01T00:00:00.9999999Z": datetime(2025, 1, 1, 0, 0, 0, 999_999, UTC),
        "2025-01-01T00:00:00-00:30": datetime(2025, 1, 1, 0, 30, tzinfo=UTC),
        "2025-01-01T00:00:00.5+23:59": datetime(2024, 12, 31, 0, 1, 0, 500_000, UTC),
    }
    invalid = [
        "2025-02-29T10:00:00Z",
        "2025-01-01T10:00:00",
        "2025-01-01T10:00:00+24:00",
        " 2025-01-01T10:00:00Z",
    ]
    check(
        times.parse_rfc3339(F.col("x")),
        valid | dict.fromkeys([*invalid, "now", "", None]),
    )


def test_calendar_fields_use_utc_including_before_epoch(check):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 1, UTC)
    check(times.utc_date("x"), {timestamp: timestamp.date()}, "TIMESTAMP")
    check(times.utc_hour("x"), {timestamp: 23}, "TIMESTAMP")
    iso_strings = {
        timestamp: "1969-12-31T23:59:59.000001",
        NOW: "2025-07-01T00:00:00.000000",
    }
    check(times.format_utc_iso("x"), iso_strings, "TIMESTAMP")


def test_whole_days_since_rounds_down(check):
    ages = {
        datetime(2025, 6, 29, 0, 0, 0, 1): 1,
        datetime(2025, 6, 29): 2,
        datetime(2025, 7, 1, 0, 0, 0, 1): -1,
    }
    check(times.whole_days_since(F.col("x"), NOW), ages, "TIMESTAMP_NTZ")


def test_percentage_rounds_half_up(check):
    check(
        columns.percentage("x", "4000", 2), {107: 2.68, 5: 0.13, 4000: 100.0}, "BIGINT"
    )
    check(columns.percentage("0", "x", 1), {0: None, 3: 0.0}, "BIGINT")


def extract_string_members(spark, json_strings) -> dict:
    df = create_local_df(spark, zip(json_strings), "x STRING")
    parsed_df = strict_json.with_strict_json(
        df, "parsed", F.col("x"), "STRUCT<a: STRING>"
    )
    return dict(
        parsed_df.select(
            "x", strict_json.get_string_field(F.col("x"), F.col("parsed"), "a")
        ).collect()
    )


def test_strict_json_requires_single_well_formed_value(spark):
    # These malformed inputs are synthetic.
    malformed = [
        '{"a": "1"',
        '{"a": "1"} x',
        '{"a": "1"}}',
        '{"a": "1"},"seal":0}',
        "{'a': '1'}",
        "",
        None,
    ]
    malformed += [
        '{"a": "1", "b": [}',
        '{"a": "1",}',
        '[{"a": "1"}]',
        '{"a": "\\x"}',
        '{"a": "1", "b": NaN}',
    ]
    cases = {
        ' {"b": {"a": 2}, "a": "1"}\n': "1",
        '{"a": "0", "a": "1"}': "1",
        **dict.fromkeys(malformed),
    }
    assert extract_string_members(spark, cases) == cases


def test_get_string_field_returns_null_for_non_string_values(spark):
    non_string_values = ["12", "-1.5e-7", "1e999", "true", "[1]", "{}", "null"]
    cases = {f'{{"a": {value}}}': None for value in non_string_values} | {
        f'{{"a": "{value}"}}': value for value in non_string_values
    }
    assert extract_string_members(spark, cases) == cases
