"""Compute roots, depths and longest chains in a graph where each node has at most one parent.

Traversing a chain of a million commits one join at a time would take a million joins. Instead, nodes are partitioned
into blocks of consecutive IDs, and a task traverses all chains within a block in memory. Only the nodes at
which a chain enters a block take part in the joins, and each join doubles the distance covered (pointer
doubling). Any ID assignment gives the same result, but keeping related nodes close leaves fewer rows to join.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators.lookup import LookupTable
from commitlake.scratch import materialize, materialize_with_count

BLOCK_SIZE = 1 << 15

_HOP_SCHEMA = "node LONG, parent LONG, target LONG, steps LONG, arrived BOOLEAN"
_ACTIVE_COUNT_SQL = "count_if(NOT arrived)"


class ParentTraversal:
    """Traverse ``links``, which has one row per ``node`` (a non-negative ID) with its ``parent`` or null.

    A node's depth is the sum of the SQL expression ``weight`` over itself and its ancestors; by default, the number
    of links to its root.

    Internally, a hop goes from a node to the ancestor ``target`` at distance ``steps``, and ``arrived`` is true if the
    target is a root. An entry node is the target of a hop from another block.
    """

    def __init__(
        self,
        links: DataFrame,
        block_size: int = BLOCK_SIZE,
        weight: str = "parent IS NOT NULL",
    ):
        self._block_size = block_size
        parents = links.selectExpr(
            "node", "coalesce(parent, -1) AS parent", f"bigint({weight}) AS weight"
        )
        self._hops, active_count = materialize_with_count(
            self._per_block(parents, _traverse_block, _HOP_SCHEMA), _ACTIVE_COUNT_SQL
        )
        # Level k holds hops over 2^k blocks, for the entry nodes that had not reached a root in level k - 1.
        self._levels: list[DataFrame] = []
        self.has_cycles = active_count > 0 and self._double_hops() > 0

    def root_nodes(self) -> DataFrame:
        """Return each ``node`` without a parent."""
        return self._hops.filter("parent < 0").select("node")

    def roots(self) -> DataFrame:
        """Return each node's ``parent``, ``root`` and ``depth``; the last two are null if its path enters a cycle."""
        return self._walks().select("node", "parent", "root", "depth")

    def lines(self) -> DataFrame:
        """Decompose an acyclic graph into chains, returning each node's ``depth`` and deepest descendant (``line``).

        A chain continues through the child with the deepest subtree, so a main branch is not split.
        """
        paths = self._walks().selectExpr("*", "(depth AS deepest, node AS line) AS tip")
        if self._levels:
            entry_tips = _get_deepest_tips(
                paths.filter("NOT arrived").selectExpr("target AS node", "tip")
            )
            for level in self._levels:
                propagated_tips = entry_tips.join(level, "node").selectExpr(
                    "target AS node", "tip"
                )
                entry_tips = materialize(
                    _get_deepest_tips(entry_tips.union(propagated_tips))
                )
            paths = paths.join(entry_tips.toDF("node", "beyond"), "node", "left")
            paths = paths.withColumn("tip", F.coalesce("beyond", "tip"))
        seeds = paths.select("node", "parent", "depth", "tip.*")
        return self._per_block(
            seeds, _propagate_deepest_descendants, "node LONG, line LONG, depth LONG"
        )

    def cycle_leaders(self) -> DataFrame:
        """Return the smallest ``node`` of each cycle, identified as being its own smallest ancestor."""
        rootless = self.roots().filter("root IS NULL")
        paths, count = materialize_with_count(
            rootless.selectExpr("node", "parent AS target", "parent AS smallest")
        )
        for _ in range(count.bit_length()):
            doubled = _join_next_hops(paths.toDF("node", "via", "so_far"), paths)
            paths = materialize(
                doubled.selectExpr(
                    "node", "target", "least(so_far, smallest) AS smallest"
                )
            )
        return paths.filter("smallest = node").select("node")

    def _double_hops(self) -> int:
        """Add levels until no more entry nodes reach a root, and return the number that never will."""
        entry_nodes = (
            self._hops.filter("NOT arrived").selectExpr("target AS node").distinct()
        )
        hops = self._hops.drop("parent").join(entry_nodes, "node", "left_semi")
        previous_count = None
        while True:
            level, active_count = materialize_with_count(hops, _ACTIVE_COUNT_SQL)
            self._levels.append(level)
            if active_count in (0, previous_count):
                return active_count
            hops = _extend_hops(level.filter("NOT arrived"), self._longest_hops())
            previous_count = active_count

    def _longest_hops(self) -> DataFrame:
        """Return the longest known hop from each entry node."""
        *earlier_levels, last_level = self._levels
        return reduce(
            DataFrame.union,
            (level.filter("arrived") for level in earlier_levels),
            last_level,
        )

    def _walks(self) -> DataFrame:
        """Return each node's block-local hop, with the ``root`` and ``depth`` of its full path."""
        paths = self._hops.filter("arrived").selectExpr(
            "*", "target AS root", "steps AS depth"
        )
        if not self._levels:
            return paths
        entry_roots = (
            self._longest_hops()
            .filter("arrived")
            .selectExpr("node AS target", "target AS root", "steps AS depth")
        )
        cross_block = LookupTable(entry_roots, ["target"]).attach_to(
            self._hops.filter("NOT arrived"), salt=["node"]
        )
        return paths.unionByName(
            cross_block.withColumn("depth", F.expr("steps + depth"))
        )

    def _per_block(
        self, df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        with_block = df.selectExpr("*", f"node div {self._block_size} AS block")
        return with_block.groupBy("block").applyInArrow(func, schema)


def _extend_hops(hops: DataFrame, next_hops: DataFrame) -> DataFrame:
    joined = _join_next_hops(
        hops.selectExpr("node", "target AS via", "steps AS first_steps"), next_hops
    )
    return joined.selectExpr(
        "node", "target", "first_steps + steps AS steps", "arrived"
    )


def _join_next_hops(hops: DataFrame, next_hops: DataFrame) -> DataFrame:
    """Join each hop to the one starting at its endpoint ``via``. Many hops may end at one node, skewing the key."""
    return LookupTable(next_hops.withColumnRenamed("node", "via"), ["via"]).attach_to(
        hops, salt=["node"], how="inner"
    )


def _get_deepest_tips(tips: DataFrame) -> DataFrame:
    return tips.groupBy("node").agg(F.max("tip").alias("tip"))


def _find_parent_indices(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For a block sorted by node, return each row's parent index (its own if absent) and a parent-in-block mask."""
    nodes = block["node"].to_numpy()
    parents = block["parent"].to_numpy()
    indices = np.searchsorted(nodes, parents).clip(max=len(nodes) - 1)
    in_block = nodes[indices] == parents
    return np.where(in_block, indices, np.arange(len(nodes))), in_block


def _traverse_block(block: pa.Table) -> pa.Table:
    """Follow each node's parents to its root or to its first ancestor outside the block."""
    block = block.sort_by("node")
    ancestor_idx, in_block = _find_parent_indices(block)
    weights = block["weight"].to_numpy()
    distances = in_block * weights
    for _ in range(len(ancestor_idx).bit_length()):
        distances = distances + distances[ancestor_idx]
        ancestor_idx = ancestor_idx[ancestor_idx]
    next_parent = block["parent"].to_numpy()[ancestor_idx]
    reached_root = next_parent < 0
    target = np.where(reached_root, block["node"].to_numpy()[ancestor_idx], next_parent)
    hop_columns = {
        "target": target,
        "steps": distances + weights[ancestor_idx],
        "arrived": reached_root,
    }
    return pa.table({"node": block["node"], "parent": block["parent"], **hop_columns})


def _propagate_deepest_descendants(block: pa.Table) -> pa.Table:
    """Propagate the deepest known descendant from each node to its ancestors within the block."""
    block = block.sort_by("node")
    ancestor_idx, _ = _find_parent_indices(block)
    chain_ids = block["line"].to_numpy()
    depth_order = np.lexsort((chain_ids, block["deepest"].to_numpy()))
    rank = np.argsort(depth_order)
    for _ in range(len(ancestor_idx).bit_length()):
        np.maximum.at(rank, ancestor_idx, rank.copy())
        ancestor_idx = ancestor_idx[ancestor_idx]
    return pa.table(
        {
            "node": block["node"],
            "line": chain_ids[depth_order[rank]],
            "depth": block["depth"],
        }
    )
