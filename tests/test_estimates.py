"""Test that approximate aggregations stay within their stated error bounds."""

import math
import re
from collections import Counter

import pytest

from commitlake.operators import log_search, profiles
from commitlake.queries import activity, logs, quality, streams_sql
from commitlake.queries.shared_sql import STAGED_CTE
from tests.support import assert_same_rows, collect_records, run_sql


@pytest.fixture(params=["generated", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_active_author_count_is_exact_at_low_cardinality(spark, data_dir):
    exact_sql = f"""
        WITH {STAGED_CTE}
        SELECT if(grouping(source_repository) = 0, 'repository', 'all') AS scope, source_repository,
            date_trunc('month', commit_date)::DATE AS month_start, count(*) AS commits,
            count(DISTINCT author_email) AS authors
        FROM staged WHERE author_email NOTNULL GROUP BY month_start, ROLLUP (source_repository)"""
    assert_same_rows(
        activity.approx_active_authors(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_column_profile_is_exact_for_small_table(spark, data_dir):
    columns = run_sql(data_dir, "FROM commit_rows").to_pydict()
    assert [
        tuple(row) for row in quality.approx_column_profile(spark, data_dir).collect()
    ] == [
        (
            name,
            len(values),
            values.count(None),
            values.count(""),
            len(set(values) - {None}),
        )
        for name, values in columns.items()
    ]


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    distinct_df = spark.range(0, 400_000, numPartitions=1)
    (distinct_profile,) = profiles.profile_columns(distinct_df).collect()
    (duplicated_profile,) = profiles.profile_columns(
        distinct_df.union(distinct_df.filter("id % 3 = 0")).repartition(7)
    ).collect()
    assert (
        duplicated_profile.distinct_values
        == distinct_profile.distinct_values
        == pytest.approx(400_000, rel=0.03)
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sql = """
        SELECT source_repository, list(length(commit_message)) FROM commit_rows
        WHERE commit_message NOTNULL GROUP BY ALL"""
    lengths_by_repository = dict(
        zip(*run_sql(data_dir, sql).to_pydict().values(), strict=True)
    )
    for row in collect_records(
        activity.approx_message_length_quantiles(spark, data_dir)
    ):
        lengths = lengths_by_repository.pop(row["source_repository"])
        assert (row["messages"], row["min_length"], row["max_length"]) == (
            len(lengths),
            min(lengths),
            max(lengths),
        )
        for quantile, value in (
            (0.5, row["p50"]),
            (0.95, row["p95"]),
            (0.99, row["p99"]),
        ):
            assert value in lengths
            assert sum(length <= value for length in lengths) >= math.floor(
                (quantile - 0.01) * len(lengths)
            )
            assert sum(length < value for length in lengths) <= math.ceil(
                (quantile + 0.01) * len(lengths)
            )
    assert not lengths_by_repository


def assert_frequency_estimates(estimates_df, messages: list[str]) -> None:
    exact_counts, total = Counter(
        re.sub("[0-9]+", "#", message) for message in messages
    ), len(messages)
    estimates = {row.shape: row for row in estimates_df.collect()}
    assert {
        template for template, count in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for template, row in estimates.items():
        assert exact_counts[template] >= 0.009 * total and row.total_entries == total
        assert abs(row.entries - exact_counts[template]) <= 0.001 * total


def test_frequent_log_messages(spark, data_dir):
    messages = run_sql(data_dir, streams_sql.LOG_STORE)["message"].to_pylist()
    assert_frequency_estimates(
        logs.approx_frequent_log_messages(spark, data_dir), messages
    )


def test_finds_template_at_one_percent_threshold_among_many_rare_templates(spark):
    rare_message_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    message_expr = f"CASE WHEN id < 3000 THEN 'early ' || id WHEN id % 113 = 0 THEN '' ELSE {rare_message_expr} END AS message"
    entries_df = spark.range(0, 300_000, numPartitions=5).selectExpr(message_expr)
    assert_frequency_estimates(
        log_search.find_frequent_templates(entries_df),
        entries_df.toArrow()[0].to_pylist(),
    )
