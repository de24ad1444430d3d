"""Test SimHash fingerprints, BK-trees and near-duplicate clusters against brute-force pairwise comparison."""

import random
import re

import pyarrow as pa
import pytest
import xxhash

from commitlake.llm import bk_trees
from commitlake.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from commitlake.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.support import session_settings


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return to_signed_int64(
        sum(
            (2 * bits[bit_index::64].count("1") > len(shingles)) << 63 - bit_index
            for bit_index in range(64)
        )
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_radius(fingerprints, radius: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= radius
    }


def generate_fingerprints() -> list[int]:
    """Generate random fingerprints, a dense cluster that varies in only 30 bit positions, and two chains.

    The chains flip 3 and 4 bits per step, just inside and just outside a search radius of 3.
    """
    rng = random.Random(1)
    fingerprints = {rng.getrandbits(64) for _ in range(150)}
    center = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 30)
    fingerprints |= {
        center ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(2, 6)))
        for _ in range(400)
    }
    for bits_per_step in (3, 4):
        value = rng.getrandbits(64)
        fingerprints |= {
            value := value
            ^ sum(1 << bit for bit in rng.sample(range(64), bits_per_step))
            for _ in range(60)
        }
    return [to_signed_int64(value) for value in fingerprints]


def generate_near_duplicates() -> list[tuple]:
    """Generate near-duplicate documents through cumulative single-word edits, plus edge-case rows."""
    rows = []
    for seed in range(4):
        words = generate_text(seed, 500).split()
        for revision in range(15):
            words[revision * 31] = f"edit{revision}"
            rows.append((1_000 - len(rows), " ".join(words)))
    return [
        *rows,
        (20, "Two WORDS"),
        (21, "two\x0bwords"),
        (22, "one"),
        *EDGE_CASE_ROWS,
    ]


def expected_groups(rows) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(set(fingerprints), 3)
    )
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints, strict=True)
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in doc_fingerprints
                    if other_value in components[value] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def test_bk_tree_keys_children_by_distance_and_finds_all_matches_within_radius():
    fingerprint_lists = [generate_fingerprints(), [7], generate_fingerprints()[:40]]
    nodes = pa.array(fingerprint_lists)
    parents, distances = bk_trees.build_trees(nodes)
    for fingerprints, parent_indices, parent_distances in zip(
        fingerprint_lists, parents.to_pylist(), distances.to_pylist(), strict=True
    ):
        assert parent_distances == [
            hamming_distance(value, fingerprints[parent])
            for value, parent in zip(fingerprints, parent_indices, strict=True)
        ]
        assert len(set(zip(parent_indices, parent_distances, strict=True))) == len(
            fingerprints
        )
    probes, matches = bk_trees.search(nodes, nodes, parents, distances, 3)
    expected = [
        pair
        for fingerprints in fingerprint_lists
        for pair in find_pairs_within_radius(fingerprints, 3)
    ]
    assert sorted(zip(probes.tolist(), matches.tolist(), strict=True)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("radius", "tree_size", "limit", "join"),
    [
        (3, 1_024, "10MB", "BroadcastHashJoin"),
        (3, 2, "-1", "SortMergeJoin"),
        (5, 16, "10MB", "BroadcastHashJoin"),
    ],
)
def test_connected_components_match_brute_force_regardless_of_sharding(
    spark, plan_of, radius, tree_size, limit, join
):
    fingerprints = generate_fingerprints()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        edges_df = bk_trees.find_near_duplicate_edges(
            create_local_df(spark, zip(fingerprints), "fingerprint BIGINT"),
            radius,
            tree_size,
        )
        assert join in plan_of(edges_df)
        assert find_connected_components(
            fingerprints, collect_sorted_tuples(edges_df)
        ) == find_connected_components(
            fingerprints, find_pairs_within_radius(fingerprints, radius)
        )


def test_clusters_match_brute_force(spark):
    expected = expected_groups(generate_near_duplicates())
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 20
    assert collect_sorted_tuples(
        cluster_near_duplicates(
            add_conflicting_columns(make_corpus_df(spark, generate_near_duplicates()))
        )
    ) == sort_rows(expected)


def test_deduplication_keeps_one_full_row_per_cluster_and_shuffles_rows_once(
    spark, plan_of
):
    input_df = add_conflicting_columns(
        make_corpus_df(spark, generate_near_duplicates())
    )
    deduplicated_df = drop_near_duplicates(input_df, SimHash(tree_size=4))
    assert (
        deduplicated_df.dtypes == input_df.dtypes
        and len(re.findall(r"Exchange\nInput .*row#", plan_of(deduplicated_df))) == 1
    )
    actual = [
        (doc_id, fingerprint(text))
        for doc_id, text in collect_sorted_tuples(
            deduplicated_df.select("doc_id", "text")
        )
    ]
    assert sort_rows(actual) == sort_rows(
        {
            row[:2]
            for row in expected_groups(generate_near_duplicates())
            if row[0] == row[2]
        }
    )


def test_empty_input_produces_no_clusters(spark):
    assert (
        cluster_near_duplicates(make_corpus_df(spark, [])).isEmpty()
        and drop_near_duplicates(make_corpus_df(spark, [])).isEmpty()
    )
