"""Test the built-in corpus queries on generated tables against reference SQL and held-out labels."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from commitlake.llm import __main__ as command_line
from commitlake.llm import queries, queries_sql
from commitlake.llm.tokens import tokenizer_path
from commitlake.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, add_conflicting_columns
from tests.llm.test_simhash import expected_groups
from tests.support import assert_same_rows, collect_records, run_sql


@pytest.fixture(scope="module")
def texts(generated_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{generated_dir}/documents.parquet").to_pylist()
    }


def query_first_row(data_dir: str, sql: str, result_df) -> tuple:
    return tuple(
        run_sql(data_dir, sql, result=result_df.toArrow()).to_pylist()[0].values()
    )


def test_exact_duplicates_match_reference_sql(spark, generated_dir):
    assert_same_rows(
        queries.exact_copies(spark, generated_dir),
        run_sql(generated_dir, queries_sql.EXACT_DUPLICATES_SQL),
    )


def test_license_scan_matches_reference_sql_and_retains_base_labels(
    spark, generated_dir
):
    actual_df = queries.license_scan(spark, generated_dir)
    expected = run_sql(generated_dir, queries_sql.LICENSE_NAMES_SQL)
    assert_same_rows(actual_df.select(expected.column_names), expected)
    labels = {
        (row["base_labels"], row["labels"], row["score"])
        for row in collect_records(actual_df)
    }
    assert {
        ("", "", 0),
        ("cc-by", "cc-by,cc-by-nc", 0.9),
        ("mit", "mit", 0.9),
    } <= labels


def test_shards_list_every_document_with_size_and_checksum(spark, generated_dir, texts):
    records = collect_records(queries.shuffled_shards(spark, generated_dir))
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"]) for row in records
    } == expected
    assert sorted((row["shard"], row["slot"]) for row in records) == [
        divmod(position, 125) for position in range(1_000)
    ]
    assert {(row["law"], row["grown_shard"]) for row in records} == {("rows", None)}


def test_near_duplicates_match_brute_force(spark, generated_dir, texts):
    expected = {
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in expected_groups(texts.items())
    }
    assert {
        tuple(row.values())
        for row in collect_records(queries.near_copies(spark, generated_dir))
    } == expected


def test_flags_documents_quoting_benchmark_items_as_contaminated(spark, generated_dir):
    sql = r"""
        WITH items AS (SELECT regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM benchmark),
        passages AS (
            SELECT array_to_string(words[start + 1 : start + 10], ' ') AS passage
            FROM (SELECT words, unnest(range(len(words) - 9)) AS start FROM items)),
        plain AS (SELECT doc_id, regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g') AS text FROM documents),
        quoting AS (SELECT DISTINCT doc_id FROM plain JOIN passages ON contains(text, passage))
        SELECT count(*), count_if(contaminated) > 10, count_if(contaminated != (quoting.doc_id IS NOT NULL))
        FROM result LEFT JOIN quoting USING (doc_id)"""
    assert query_first_row(
        generated_dir, sql, queries.benchmark_leaks(spark, generated_dir)
    ) == (1_000, True, 0)


def test_formatted_chats_contain_every_turn(spark, generated_dir):
    sql = """
        SELECT count_if(contains(result.text, turns.text)) = count(*)
        FROM conversations AS turns LEFT JOIN result USING (conv_id)"""
    assert query_first_row(
        generated_dir, sql, queries.formatted_chats(spark, generated_dir)
    ) == (True,)


def test_packed_pieces_match_token_checksums_and_use_near_minimal_sequences(
    spark, generated_dir, texts
):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = collect_records(queries.packed_pieces(spark, generated_dir))
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
        assert piece["piece"] == 0 or piece["length"] == 2_048
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert len({piece["sequence_id"] for piece in pieces}) <= total_tokens // 2_048 + 2


@pytest.mark.parametrize(
    ("query", "is_right", "folds", "fold", "accuracy"),
    [
        (queries.predicted_languages, "lang_pred = lang", 5, 0, 0.99),
        (queries.quality_scores, "predicted = quality", 4, 2, 0.97),
        (queries.toxicity_scores, "predicted = toxic", 5, 0, 0.94),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, generated_dir, texts, query, is_right, folds, fold, accuracy
):
    result_df = query(spark, generated_dir)
    sql = f"""
        SELECT list(doc_id ORDER BY doc_id) FILTER (held_out), count_if(score BETWEEN 0 AND 1),
               avg(({is_right})::INT) FILTER (held_out)
        FROM result JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)"""
    held_out_ids, scored_count, actual_accuracy = query_first_row(
        generated_dir, sql, result_df
    )
    assert held_out_ids == sorted(
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    assert scored_count == len(texts) and actual_accuracy >= accuracy


@pytest.fixture(scope="module", params=[0, 100], ids=["empty", "odd"])
def awkward_dir(spark, tmp_path_factory, request) -> tuple[str, bool]:
    """Write inputs with 32-bit IDs and column names that conflict with the output; return ``(data_dir, has_rows)``."""
    data_dir = tmp_path_factory.mktemp("awkward")
    documents_df = make_corpus_df(spark, EDGE_CASE_ROWS)
    documents_df = documents_df.selectExpr(
        "int(doc_id)", "text", "if(doc_id > 4, 'north', NULL) AS lang"
    )
    tables = {
        "documents": documents_df,
        "labels": documents_df.selectExpr(
            "doc_id", "nullif(doc_id % 3, 2) AS quality", "doc_id % 2 AS toxic"
        ),
        "benchmark": create_local_df(
            spark, EDGE_CASE_ROWS[4:], "item_id INT, text STRING"
        ),
        "conversations": documents_df.selectExpr(
            "doc_id div 2 AS conv_id", "doc_id AS turn", "lang AS role", "text"
        ),
    }
    for name, df in tables.items():
        conflicting_df = df.selectExpr(
            "*",
            *(
                f"'x' AS {column_name}"
                for column_name in ("held_out", "predicted", "size", "shard")
            ),
        )
        add_conflicting_columns(conflicting_df).limit(request.param).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir), request.param > 0


@pytest.mark.parametrize("name", queries.QUERIES)
def test_every_query_handles_edge_case_and_empty_tables(spark, awkward_dir, name):
    data_dir, has_rows = awkward_dir
    result = queries.QUERIES[name](spark, data_dir).toArrow()
    assert bool(result.num_rows) == has_rows
    if has_rows and "doc_id" in result.column_names:
        assert set(result["doc_id"].to_pylist()) == {
            doc_id for doc_id, _ in EDGE_CASE_ROWS
        }
    if "score" in result.column_names:
        assert all(0 <= score <= 1 for score in result["score"].to_pylist())


def test_cli_writes_query_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        ["exact_copies", "--data-dir", small_dir, "--output", str(tmp_path / "copies")]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "copies"),
        run_sql(small_dir, queries_sql.EXACT_DUPLICATES_SQL),
    )
