"""Tests for flattening structs and renaming columns."""

from commitlake.operators.cleaning import clean_documents
from commitlake.operators.reshaping import flatten, select_renamed
from commitlake.sources.tables import read_table
from tests.support import collect_records


def test_flatten_expands_structs_to_dotted_columns_and_preserves_arrays(spark):
    struct_expr = "named_struct('b', named_struct('c.d', id), 'list', array(named_struct('e', 1)))"
    nested_df = spark.range(2).selectExpr(
        "id AS `odd``name`", f"if(id = 0, {struct_expr}, NULL) AS a"
    )
    assert collect_records(flatten(nested_df)) == [
        {"odd`name": 0, "a.b.c.d": 0, "a.list": [{"e": 1}]},
        {"odd`name": 1, "a.b.c.d": None, "a.list": None},
    ]


def test_select_renamed_preserves_mapping_order_and_skips_missing_columns(spark):
    df = spark.range(1).selectExpr("1 AS `a.b`", "2 AS c", "3 AS unlisted")
    renamed_df = select_renamed(df, {"c": "first", "absent": "never", "a.b": "second"})
    assert (renamed_df.columns, renamed_df.first()) == (["first", "second"], (2, 1))


def test_cleaning_supports_nested_schema_pruning(spark, small_dir, plan_of):
    hours_df = clean_documents(read_table(spark, small_dir, "commit_docs")).select(
        "commit_hour"
    )
    assert "ReadSchema: struct<commit:struct<author:struct<date:string>>>" in plan_of(
        hours_df
    )
