"""Find all pairs of 64-bit fingerprints within a Hamming radius using sharded BK-trees.

If the bits are split into ``radius + 1`` blocks, two matching fingerprints must agree on at least one whole block.
Sharding by each block's value therefore loses no matches. Oversized shards are split recursively on
their remaining bits until none exceeds a fixed size.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.arrays import expand_ranges, lengths_to_offsets, slice_by_cost
from commitlake.operators.lookup import LookupTable, broadcast_limit
from commitlake.scratch import materialize, materialize_with_count

TREE_SIZE = 1_024
TREES_PER_SHARD = 8
# Limit on the worst-case number of comparisons (following every edge) across the trees that a task searches at once.
_MAX_COMPARISONS = 2_000_000
# Edge keys are encoded as parent index * _EDGES_PER_NODE + distance.
_EDGES_PER_NODE = 128
_TREE_SCHEMA = "mask BIGINT, bits BIGINT, tree INT, trees INT, nodes ARRAY<BIGINT>, parents ARRAY<INT>, distances ARRAY<BYTE>"


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values that preserve the connectivity of all matches.

    A shard has up to ``TREES_PER_SHARD`` trees. Each tree's fingerprints are probed against it and the later trees.
    The trees are materialized and broadcast if their size fits ``spark.sql.autoBroadcastJoinThreshold``; otherwise
    each is shuffled to the single task that searches it. Each task emits a spanning forest of its matches.
    """
    if radius < 0 or 2**radius > tree_size * TREES_PER_SHARD:
        raise ValueError(
            f"A radius of {radius} bits does not suit trees of {tree_size} fingerprints"
        )
    tree_inputs = (
        _shard_fingerprints(fingerprints, radius, tree_size * TREES_PER_SHARD)
        .withColumn("trees", F.expr(f"int(ceil(size(members) / {tree_size}))"))
        .withColumn("tree", F.expr("explode(sequence(0, trees - 1))"))
        .selectExpr(
            "mask",
            "bits",
            "tree",
            "trees",
            f"slice(members, tree * {tree_size} + 1, {tree_size}) AS nodes",
        )
    )
    trees, size_bytes = materialize_with_count(
        tree_inputs.mapInArrow(_build_tree_batches, _TREE_SCHEMA),
        "sum(128 + 16 * size(nodes))",
    )
    probes = trees.selectExpr(
        "mask", "bits", "explode(sequence(tree, trees - 1)) AS tree", "nodes AS probes"
    )
    hinted_trees = trees.hint(
        "broadcast" if size_bytes <= broadcast_limit(trees.sparkSession) else "merge"
    )
    searches = probes.join(hinted_trees, ["mask", "bits", "tree"]).select(
        "probes", "nodes", "parents", "distances"
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_cost(
                _list_lengths(batch["probes"]) * _list_lengths(batch["nodes"]),
                _MAX_COMPARISONS,
            ):
                yield pa.record_batch(
                    _spanning_forest(*search(*batch[chunk].columns, radius)),
                    names=["a", "b"],
                )

    return searches.mapInArrow(search_trees, "a BIGINT, b BIGINT")


def build_trees(nodes: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
    """Build a BK-tree from each list of distinct fingerprints, returning each node's parent index and distance to it.

    The first node is the root and its own parent. All trees are built together, one level at a time.
    """
    values = nodes.flatten().to_numpy()
    offsets = lengths_to_offsets(_list_lengths(nodes))
    roots = np.repeat(offsets[:-1], _list_lengths(nodes))
    parents = roots.copy()
    pending = np.flatnonzero(parents != np.arange(len(values)))
    while len(pending):
        edge_keys = parents[pending] * _EDGES_PER_NODE + _hamming_distances(
            values[pending], values[parents[pending]]
        )
        # The first node with each edge key becomes the child, and the others descend into its subtree.
        _, first_idx, inverse_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_idx][inverse_idx]
        descends = children != pending
        pending = pending[descends]
        parents[pending] = children[descends]
    columns = (parents - roots).astype(np.int32), _hamming_distances(
        values, values[parents]
    ).astype(np.int8)
    return tuple(pa.ListArray.from_arrays(offsets, column) for column in columns)


def search(
    probes: pa.ListArray,
    nodes: pa.ListArray,
    parents: pa.ListArray,
    distances: pa.ListArray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search each tree for its list of ``probes``, and return all (probe, node) pairs within ``radius``."""
    values = nodes.flatten().to_numpy()
    roots = lengths_to_offsets(_list_lengths(nodes))[:-1]
    parent_idx = parents.flatten().to_numpy() + np.repeat(roots, _list_lengths(nodes))
    edge_keys = parent_idx * _EDGES_PER_NODE + distances.flatten().to_numpy()
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]

    matches = []
    probe_values = probes.flatten().to_numpy()
    node_idx = np.repeat(roots, _list_lengths(probes))
    while len(node_idx):
        probe_distances = _hamming_distances(probe_values, values[node_idx])
        matches.append(
            np.stack(
                [
                    probe_values[probe_distances <= radius],
                    values[node_idx[probe_distances <= radius]],
                ]
            )
        )
        # By the triangle inequality, only edges within the radius of this distance can lead to a match.
        starts = np.searchsorted(
            edge_keys,
            node_idx * _EDGES_PER_NODE + np.maximum(probe_distances - radius, 1),
        )
        stops = np.searchsorted(
            edge_keys, node_idx * _EDGES_PER_NODE + probe_distances + radius, "right"
        )
        probe_idx, edge_idx = expand_ranges(starts, stops)
        probe_values = probe_values[probe_idx]
        node_idx = children[edge_idx]
    return tuple(np.concatenate(matches, axis=1))


def _shard_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Group fingerprints into shards of 2 to ``shard_size`` ``members`` with the same ``bits`` under a ``mask``."""
    shard_keys, levels = ["mask", "bits"], []
    pending, masks = fingerprints.selectExpr("fingerprint", "0L AS mask"), [0]
    while masks:
        # There are few masks, since each split fixes a fraction of the 64 bits.
        refinements = F.map_from_arrays(
            F.lit(masks), F.lit([_refine_masks(mask, radius + 1) for mask in masks])
        )
        refined_mask = F.explode(
            refinements.cast("MAP<BIGINT, ARRAY<BIGINT>>")[F.col("mask")]
        )
        sharded = pending.select("fingerprint", refined_mask.alias("mask")).selectExpr(
            "*", "fingerprint & mask AS bits"
        )
        oversized = sharded.groupBy(shard_keys).count().filter(f"count > {shard_size}")
        oversized, masks = materialize_with_count(oversized, "collect_set(mask)")
        if masks:
            joined = LookupTable(oversized, shard_keys, load="count").attach_to(
                sharded, salt=["fingerprint"]
            )
            sharded = joined.filter("count IS NULL").drop("count")
            pending = materialize(joined.filter("count IS NOT NULL"))
        levels.append(sharded)
    members = F.sort_array(F.collect_set("fingerprint")).alias("members")
    return (
        reduce(DataFrame.union, levels)
        .groupBy(shard_keys)
        .agg(members)
        .filter("size(members) > 1")
    )


def _refine_masks(mask: int, num_blocks: int) -> list[int]:
    """Return ``mask`` combined with each block of its unset bits, as signed 64-bit integers."""
    unset_bits = [
        bit
        for bit in [*(1 << position for position in range(63)), -1 << 63]
        if not mask & bit
    ]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _build_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents, distances = build_trees(batch["nodes"])
        yield batch.append_column("parents", parents).append_column(
            "distances", distances
        )


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return one edge from each node to the smallest node in its connected component, excluding self-loops."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_child = nodes != nodes[roots]
    return [nodes[is_child], nodes[roots[is_child]]]


def _hamming_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)
