"""Test graph operators against pure-Python traversals, on topologies that stress distributed algorithms."""

import random

import pytest

from commitlake.graph import ancestry, identities, merges
from commitlake.graph.parent_walks import BLOCK_SIZE
from tests.support import commit_row, make_input_df, measured_work, collect_records

Graph = dict[str, list[str | None] | None]


def make_long_chain_graph() -> Graph:
    return {f"c{n}": [f"c{n - 1}"] if n else [] for n in range(700)} | {
        "merge": ["c3", "c699"]
    }


def make_long_lived_branch_graph() -> Graph:
    """Build a graph where features merge into a develop branch, which periodically merges into main and back."""
    graph = {"start": []}
    main = "start"
    develop = "start"
    for n in range(30):
        graph |= {f"f{n}": [develop], f"g{n}": [f"f{n}"], f"d{n}": [develop, f"g{n}"]}
        develop = f"d{n}"
        if n % 7 == 0:
            graph |= {
                f"fix{n}": [main],
                f"m{n}": [f"fix{n}", develop],
                f"back{n}": [develop, f"m{n}"],
            }
            main, develop = f"m{n}", f"back{n}"
    return graph


def make_back_merge_graph(size: int) -> Graph:
    """Build a graph where main merges ``size`` pull requests, then as many stale branches merge main.

    One fork also merges main at regular intervals.
    """
    graph = {"m0": [], "fork0": ["m0"]}
    for n in range(1, size + 1):
        graph |= {f"request{n}": [f"m{n - 1}"], f"m{n}": [f"m{n - 1}", f"request{n}"]}
        graph |= {f"old{n}": ["m0"], f"update{n}": [f"old{n}", f"m{size}"]}
        if n % 2 == 0:
            graph[f"fork{n}"] = [f"fork{n - 2}", f"m{n}"]
    return graph


def make_nested_branch_graph() -> Graph:
    """Build successively shorter nested branches, each ending by merging an early commit of an outer branch."""
    graph = {"b0-0": []}
    for level in range(7):
        shas = [f"b{level}-{n}" for n in range(1, 24 - 3 * level)]
        fork_point = f"b{level - 1}-1" if level else "b0-0"
        graph |= {
            sha: [parent]
            for sha, parent in zip(shas, [fork_point, *shas], strict=False)
        }
        graph[f"tip{level}"] = [shas[-1], f"b{level // 2}-{level + 2}"]
    return graph


def make_cyclic_graph() -> Graph:
    cycle = {f"r{n}": [f"r{(n + 1) % 21}", "self"] for n in range(21)}
    return cycle | {
        "self": ["self"],
        "tail": ["r5", "side"],
        "side": ["gone"],
        "unknown": None,
        "own parent": ["side", "own parent", None, "r9", "r9"],
        "no first": [None, "tail"],
    }


def make_random_graph(seed: int, parent_offset_limit: int) -> Graph:
    rng = random.Random(seed)
    return {
        f"t{n}": [
            f"t{n + rng.randrange(-9, parent_offset_limit)}"
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2, 3]))
        ]
        for n in range(120)
    }


GRAPHS = {
    None: make_long_chain_graph(),
    "branches": make_long_lived_branch_graph(),
    "updates": make_back_merge_graph(12),
    "nested": make_nested_branch_graph(),
    "cycles": make_cyclic_graph(),
    **{f"acyclic {seed}": make_random_graph(seed, 0) for seed in range(4)},
    **{f"cyclic {seed}": make_random_graph(seed, 3) for seed in range(4)},
}


def documents(spark, graphs: dict = GRAPHS):
    commits = [
        (repository, *commit)
        for repository, graph in graphs.items()
        for commit in graph.items()
    ]
    random.Random(1).shuffle(commits)
    # Each commit also has a superseded document, whose parents must be ignored.
    superseded = [(repository, sha, ["start", "t0"]) for repository, sha, _ in commits]
    rows = [
        {
            "record_id": record_id,
            "source_repository": repository,
            "sha": sha,
            "parents": parents and [{"sha": parent} for parent in parents],
        }
        for record_id, (repository, sha, parents) in enumerate(superseded + commits)
    ]
    return make_input_df(spark, "commit_docs", rows)


def walk_first_parents(graph: Graph, sha: str) -> tuple:
    for depth in range(len(graph)):
        if not graph[sha] or graph[sha][0] not in graph:
            return sha, depth, graph[sha] == []
        sha = graph[sha][0]
    return None, None, None


def find_reachable_commits(graph: Graph, start_shas: list) -> set:
    visited, stack = set(), list(start_shas)
    while stack:
        if (sha := stack.pop()) in graph and sha not in visited:
            visited.add(sha)
            stack += graph[sha] or []
    return visited


def index_by_commit(df) -> dict:
    return {
        tuple(row.values())[:2]: tuple(row.values())[2:] for row in collect_records(df)
    }


@pytest.mark.parametrize("block_size", [16, BLOCK_SIZE])
def test_history_depth_matches_first_parent_traversal(spark, block_size):
    expected = {
        (repository, sha): walk_first_parents(graph, sha)
        for repository, graph in GRAPHS.items()
        for sha in graph
    }
    assert (
        index_by_commit(ancestry.compute_history_depth(documents(spark), block_size))
        == expected
    )


@pytest.mark.parametrize("block_size", [16, BLOCK_SIZE])
def test_merge_sizes_match_ancestor_set_difference(spark, block_size):
    expected = {
        (repository, sha): (
            len(parents),
            len(
                find_reachable_commits(graph, parents[1:])
                - find_reachable_commits(graph, parents[:1])
            ),
        )
        for repository, graph in GRAPHS.items()
        for sha, parents in graph.items()
        if len(parents or []) > 1
    }
    assert (
        index_by_commit(merges.compute_merge_sizes(documents(spark), block_size))
        == expected
    )


def test_rows_written_scale_linearly_with_back_merges(spark):
    rows_written = []
    for size in (200, 400):
        with measured_work(spark) as metrics:
            merge_sizes = index_by_commit(
                merges.compute_merge_sizes(
                    documents(spark, {"big": make_back_merge_graph(size)})
                )
            )
        assert [
            merge_sizes["big", sha][1] for sha in ("update1", f"fork{size}", f"m{size}")
        ] == [2 * size, 4, 1]
        rows_written.append(metrics["written"])
    assert 1.8 * rows_written[0] < rows_written[1] < 2.2 * rows_written[0]


def test_identity_resolution_handles_long_chains_and_skewed_names(spark):
    chained_authors = [
        (f"chain{n + offset:03}@x", f"Link {n}")
        for n in range(300)
        for offset in (0, 1)
    ]
    same_name_authors = [(f" CROWD{n:03}@x", "SAME name ") for n in range(400)]
    unlinked_authors = [
        ("a@x", "root"),
        ("b@x", " Root"),
        ("c@x", None),
        ("d@x", None),
        ("", "Link 1"),
        (None, "Link 1"),
    ]
    rows = [
        commit_row(author_email=email, author_name=name)
        for email, name in chained_authors + same_name_authors + unlinked_authors
    ]
    actual = collect_records(
        identities.resolve_author_identities(make_input_df(spark, "commit_rows", rows))
    )
    assert {row.pop("author_email"): tuple(row.values()) for row in actual} == {
        **{f"chain{n:03}@x": ("chain000@x", 301, 600) for n in range(301)},
        **{f"crowd{n:03}@x": ("crowd000@x", 400, 400) for n in range(400)},
        **{f"{letter}@x": (f"{letter}@x", 1, 1) for letter in "abcd"},
    }
