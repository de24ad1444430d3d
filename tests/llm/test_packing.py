"""Test that packing preserves tokens and that plans are complete, use exact fits where possible, and waste little."""

import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from commitlake.llm.packing import assemble_sequences, pack_documents, pack_pieces
from commitlake.llm.packing_plan import (
    PackingPattern,
    best_fit_decreasing,
    plan_sequences,
)
from commitlake.llm.tokens import build_encoder, merge_ranks, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.support import collect_records

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 12))


def count_packed_lengths(plan: list[PackingPattern]) -> Counter:
    return Counter(length for lengths, repeats in plan for length in lengths * repeats)


def reference_best_fit(counts: dict[int, int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    return sorted(bin_loads)


@settings(database=None, deadline=None)
@given(HISTOGRAMS)
def test_plan_assigns_each_piece_once_within_capacity(counts):
    plan = plan_sequences(counts, 40)
    assert count_packed_lengths(plan) == counts and all(
        sum(lengths) <= 40 and repeats > 0 for lengths, repeats in plan
    )


@settings(database=None, deadline=None)
@given(HISTOGRAMS)
def test_pattern_based_best_fit_matches_reference(counts):
    bin_loads = [
        sum(lengths)
        for lengths, repeats in best_fit_decreasing(counts, 40)
        for _ in range(repeats)
    ]
    assert sorted(bin_loads) == reference_best_fit(counts, 40)


def test_fills_remaining_capacity_with_available_singles_pairs_and_triples():
    assert plan_sequences({70: 3, 30: 2, 18: 1, 12: 1}, 100) == [
        PackingPattern((70, 30), 2),
        PackingPattern((70, 18, 12), 1),
    ]
    assert plan_sequences({61: 10**12, 13: 3 * 10**12}, 100) == [
        PackingPattern((61, 13, 13, 13), 10**12)
    ]
    assert plan_sequences({61: 1, 13: 2}, 100) == [PackingPattern((61, 13, 13), 1)]


def test_exact_complements_outperform_best_fit_and_approach_lower_bound():
    adversarial_counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert (
        sum(pattern.repeats for pattern in plan_sequences(adversarial_counts, 100))
        == 9
        < len(reference_best_fit(adversarial_counts, 100))
    )
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 1, 200_000).astype(int) % 2_048 + 1
    )
    plan = plan_sequences(Counter(lengths.tolist()), 2_048)
    assert (
        sum(pattern.repeats for pattern in plan) < 1.0005 * lengths.sum() / 2_048
        and len(plan) < 3 * 2_048
    )


@pytest.mark.parametrize(
    ("name", "has_ranks"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_tokenizers_library(name, has_ranks):
    tokenizer_json = Path(tokenizer_path(name)).read_text()
    rng = random.Random(2)
    ranks = merge_ranks(json.loads(tokenizer_json))
    characters = [
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{char}'s1{char} " for char in characters[start::40])
        for start in range(40 if has_ranks else 1)
    ]
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "\x1c",
        "\x85",
        "'s",
        "'LL",
        "a",
        "é",
        "7",
        "!",
        "<|endoftext|>",
    ]
    texts += ["".join(rng.choices(fragments, k=8)) for _ in range(500)]
    texts += ["", " " * 400_000 + "x", "ab" * 200_000, "\n" * 1_200_000 + "x"]
    encode = build_encoder(tokenizer_json, ranks)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert (ranks is not None) == has_ranks
    for text in texts:
        assert np.array_equal(
            encode(text), tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_documents_round_trip_through_packed_sequences(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(100 + i, generate_text(i, i * 3, "south")) for i in range(60)]
    rows += [
        (200, "a" + " a" * 62),
        (201, "a" + " a" * 63),
        (202, "a" + " a" * 126),
        *EDGE_CASE_ROWS,
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        stops = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        expected += [
            (doc_id, n, max(stop - 64, 0), ids[max(stop - 64, 0) : stop])
            for n, stop in enumerate(stops)
        ]

    packed_df = pack_documents(
        add_conflicting_columns(make_corpus_df(spark, rows)),
        path,
        capacity=64,
        end_id=9,
    )
    assert collect_sorted_tuples(
        packed_df.select("doc_id", "piece", "start")
    ) == sort_rows(row[:3] for row in expected)
    actual = []
    for sequence in collect_records(assemble_sequences(packed_df)):
        ids, offset = np.frombuffer(sequence["token_ids"], "<u4").tolist(), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            actual.append(
                (
                    piece["doc_id"],
                    piece["piece"],
                    ids[offset : (offset := offset + piece["length"])],
                )
            )
        assert offset == len(ids) <= 64
    assert sort_rows(actual) == sort_rows(
        (doc_id, piece, ids) for doc_id, piece, _, ids in expected
    )


def test_packing_is_independent_of_partitioning_and_preserves_other_columns(spark):
    def build_packed_df(num_partitions: int):
        length_expr = "if(id % 3 = 0, 5, id % 31 + 1) AS length"
        pieces_df = spark.range(0, 3_000, 1, num_partitions).selectExpr(
            "id AS doc_id", "0 AS piece", length_expr
        )
        return pack_pieces(
            add_conflicting_columns(pieces_df.selectExpr("*", "'old' AS offset")), 32
        )

    assignments = collect_sorted_tuples(
        build_packed_df(2).select("sequence_id", "offset", "length", "doc_id", "number")
    )
    assert assignments == collect_sorted_tuples(
        build_packed_df(5).select("sequence_id", "offset", "length", "doc_id", "number")
    )
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length, _, passthrough_value in sorted(assignments):
        assert (offset, passthrough_value) == (
            sequence_lengths[sequence_id],
            "my number",
        )
        sequence_lengths[sequence_id] += length
    assert len(assignments) == 3_000 and max(sequence_lengths.values()) == 32


def test_empty_input_yields_no_sequences_and_oversized_piece_is_rejected(spark):
    assert pack_documents(
        make_corpus_df(spark, []), tokenizer_path("byte_bpe_50k.json")
    ).isEmpty()
    with pytest.raises(ValueError, match="1 to 32 tokens"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 33 AS length"), 32)
