r"""Compute the number of commits that each merge introduces.

Listing the ancestors of every merge would be quadratic. Instead, the history is decomposed into first-parent chains.
Reaching a commit implies reaching all older commits on its chain, so one depth per chain describes a merge's ancestors:

    depth     0   1   2   3   4   5
    main      A - B - C - M - D - N
                \       /       /
    branch        x - y - z - w

M reaches the branch up to depth 2, and the branch starts at depth 1, so M introduces two commits. N reaches it up to
depth 4, but has M in its own first-parent history, so only depths 3 and 4 are new. A search continues through the
merges in each newly reached range and stops at commits already reached by an older merge in its own history. The cost
therefore scales with the number of chains merged, not with the number of reachable commits.

A branch that merges main would introduce every chain merged into main since they diverged. The parents of such a merge
are swapped: its second parent is treated as the first, so only the branch is searched. In an acyclic history, a
commit's ancestors are the commits along any choice of first parents plus those they introduce, so the ancestor count is
a running sum. A swapped merge's size is its ancestor count, excluding its original first parent and that one's ancestors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.graph.commit_graph import (
    build_first_parent_links,
    assign_node_ids,
    build_parent_edges,
)
from commitlake.graph.parent_walks import BLOCK_SIZE, ParentTraversal
from commitlake.operators.lookup import LookupTable
from commitlake.operators.skew import running_max, running_sum
from commitlake.scratch import materialize, materialize_with_count

# A commit's position is its chain (``line``) and depth. A chain edge goes from the position of a merge, or of a
# chain's oldest commit, to a position on the chain ``to_line``, which starts at depth ``to_start``.
_ORIGIN_COLUMNS = ["line", "depth"]
_CHAIN_EDGE_COLUMNS = [*_ORIGIN_COLUMNS, "to_line", "to_start", "to_depth"]
# Depths per bucket in the range join between chain segments and their outgoing edges.
_BUCKET_SIZE = 32
# Event order at each depth when scanning a chain for what its older merges reach (ASK reads, TELL writes). A merge
# sees its own writes from earlier iterations but not the current one; a chain that forks at that depth sees both.
_TOLD_EARLIER, _ASK, _TELL, _ASK_TRUNK = range(4)


def compute_merge_sizes(
    documents: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """For each merge, count the commits reachable from its other parents but not from its first parent."""
    commits = assign_node_ids(documents, block_size)
    edges = materialize(build_parent_edges(commits))
    chains = _ChainDecomposition(commits, edges, block_size)
    swaps, swap_count = materialize_with_count(chains.turns())
    sizes = (
        _compute_sizes_with_swapped_parents(commits, edges, swaps, block_size)
        if swap_count
        else chains.gains()
    )
    merges = commits.selectExpr(
        "*", "bigint(array_size(parents)) AS num_parents"
    ).filter("num_parents > 1")
    return merges.join(sizes, "node", "left").selectExpr(
        "source_repository",
        "commit_sha",
        "num_parents",
        "coalesce(size, 0) AS commits_brought_in",
    )


class _ChainDecomposition:
    """A commit history decomposed into chains along the ``edges`` marked ``is_first``."""

    def __init__(self, commits: DataFrame, edges: DataFrame, block_size: int):
        traversal = ParentTraversal(
            build_first_parent_links(commits, edges), block_size
        )
        self._opened = commits.select("node").limit(0)
        if traversal.has_cycles:
            # Break each cycle at one commit by treating its first parent as a non-first parent. Reachability from
            # its descendants is unchanged; it introduces nothing itself, as its first parent leads back to it.
            self._opened = materialize(traversal.cycle_leaders())
            flagged_edges = edges.join(
                self._opened.withColumn("opened", F.lit(True)), "node", "left"
            )
            edges = flagged_edges.withColumn(
                "is_first", F.expr("is_first AND opened IS NULL")
            )
            traversal = ParentTraversal(
                build_first_parent_links(commits, edges), block_size
            )
        self._places = materialize(traversal.lines())
        self._steps = materialize(_build_chain_edges(edges, self._places))

    def turns(self) -> DataFrame:
        """Return each merge ``node`` that is cheaper to search with its parent ``base`` swapped in as the first.

        Searching that parent costs up to one row per commit by which it is ahead of everything the merge's chain has
        seen. Searching the chain instead costs one row for each of its earlier merges.
        """
        merge_edges = self._steps.filter("NOT is_first")
        counted = running_sum(
            merge_edges,
            {"merges": F.lit(1)},
            ["line"],
            ["depth"],
            include_current=False,
        )
        with_max_depth = running_max(
            counted,
            {"seen": F.col("to_depth")},
            ["line"],
            ["depth"],
            include_current=False,
        )
        candidates = with_max_depth.filter(
            "to_depth - greatest(seen, depth - 1) >= merges"
        )
        return candidates.groupBy("node").agg(
            F.max_by("parent", F.struct("to_depth", "parent")).alias("base")
        )

    def gains(self) -> DataFrame:
        """Return the ``size`` of each ``node`` that introduces commits, and whether it is known to be on a cycle.

        Every history with a cycle has at least one such ``cyclic`` node.
        """
        sizes = _count_merged_commits(self._steps).join(self._places, _ORIGIN_COLUMNS)
        cycle_breaks = self._opened.withColumn("opened", F.lit(True))
        return sizes.join(cycle_breaks, "node", "left").selectExpr(
            "node", "if(opened, 0, size) AS size", "cyclic"
        )


def _compute_sizes_with_swapped_parents(
    commits: DataFrame, edges: DataFrame, swaps: DataFrame, block_size: int
) -> DataFrame:
    """Compute the ``size`` of each merge ``node``, treating ``base`` as the first parent of the merges in ``swaps``."""
    flagged = edges.join(swaps, "node", "left").selectExpr(
        "node", "parent", "ifnull(parent = base, is_first) is_first"
    )
    swapped = materialize(flagged.distinct())
    raw_sizes, cyclic_count = materialize_with_count(
        _ChainDecomposition(commits, swapped, block_size).gains(), "count_if(cyclic)"
    )

    weighted_links = build_first_parent_links(commits, swapped).join(
        raw_sizes, "node", "left"
    )
    totals = ParentTraversal(
        weighted_links, block_size, weight="1 + coalesce(size, 0)"
    ).roots()
    reachable_counts = materialize(totals.selectExpr("node", "depth AS reach"))
    merges = swaps.join(edges.filter("is_first"), "node", "left").join(
        reachable_counts, "node"
    )
    joined = LookupTable(
        reachable_counts.toDF("parent", "inherited"), ["parent"]
    ).attach_to(merges, salt=["node"])
    sizes = raw_sizes.join(swaps, "node", "anti").select("node", "size")
    sizes = sizes.union(joined.selectExpr("node", "reach - 1 - coalesce(inherited, 0)"))
    if not cyclic_count:
        return sizes

    # Running sums miscount ancestors in a cycle. Git cannot create one, so only corrupt repositories are recomputed.
    node_repos = commits.selectExpr(
        "node", "coalesce('/' || source_repository, '') AS repository"
    )
    corrupt_repos = LookupTable(
        node_repos.join(raw_sizes.filter("cyclic"), "node")
        .select("repository")
        .distinct(),
        ["repository"],
    )
    affected_nodes = materialize(
        corrupt_repos.attach_to(node_repos, salt=["node"], how="inner").select("node")
    )
    recomputed = _ChainDecomposition(
        affected_nodes, materialize(edges.join(affected_nodes, "node")), block_size
    ).gains()
    return sizes.join(affected_nodes, "node", "anti").union(
        recomputed.select("node", "size")
    )


def _build_chain_edges(edges: DataFrame, positions: DataFrame) -> DataFrame:
    """Map edges to chain positions, dropping first-parent edges within a chain."""
    targets = positions.selectExpr(
        "node AS parent", "line AS to_line", "depth AS to_depth"
    )
    with_targets = LookupTable(targets, ["parent"]).attach_to(
        edges, salt=["node"], how="inner"
    )
    chain_edges = with_targets.join(positions, "node").filter(
        "NOT is_first OR line != to_line"
    )
    starts = LookupTable(
        targets.groupBy("to_line").agg(F.min("to_depth").alias("to_start")), ["to_line"]
    )
    return starts.attach_to(materialize(chain_edges), salt=["node"]).select(
        *_CHAIN_EDGE_COLUMNS, "is_first", "node", "parent"
    )


def _count_merged_commits(edges: DataFrame) -> DataFrame:
    """Return the ``size`` of each non-empty merge by position, flagged ``cyclic`` if it introduces itself.

    All merges are searched in parallel. Each iteration advances every search by at least one chain, whatever its length.
    A search also reuses the latest results of the merges it visits, so deep nesting takes few iterations too.
    """
    lineages = LookupTable(_build_chain_lineages(edges), ["line"])
    visited = edges.select(*_CHAIN_EDGE_COLUMNS).limit(0)
    frontier = edges.filter("NOT is_first")
    while True:
        unvisited, count = materialize_with_count(
            _filter_unvisited(_max_depth_per_target(frontier), visited, lineages)
        )
        if not count:
            break
        visited = visited.union(unvisited.select(*_CHAIN_EDGE_COLUMNS))
        frontier = _expand_frontier(
            unvisited,
            edges.select(*_CHAIN_EDGE_COLUMNS).union(
                unvisited.select(*_CHAIN_EDGE_COLUMNS)
            ),
        )

    # An older merge may have reached a range only in a later iteration, so recheck all results.
    merged_ranges = _filter_unvisited(
        _max_depth_per_target(visited), visited.limit(0), lineages
    )
    return merged_ranges.groupBy(*_ORIGIN_COLUMNS).agg(
        F.expr("sum(to_depth - known) AS size"),
        F.expr("bool_or(to_line = line AND to_depth >= depth) AS cyclic"),
    )


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each search along the ``edges`` that leave its newly reached chain segment."""
    segments = frontier.selectExpr(
        *_ORIGIN_COLUMNS,
        "to_line AS via",
        "known",
        "to_depth AS newest",
        f"explode(sequence((known + 1) div {_BUCKET_SIZE}, to_depth div {_BUCKET_SIZE})) AS bucket",
    )
    outgoing_edges = edges.selectExpr(
        "line AS via",
        "depth AS via_depth",
        f"depth div {_BUCKET_SIZE} AS bucket",
        "to_line",
        "to_start",
        "to_depth",
    )
    # The join key may be skewed: many searches can reach the same segment of a main branch.
    joined = LookupTable(outgoing_edges, ["via", "bucket"]).attach_to(
        segments, salt=_ORIGIN_COLUMNS, how="inner"
    )
    return joined.filter("via_depth > known AND via_depth <= newest")


def _build_chain_lineages(edges: DataFrame) -> DataFrame:
    """For each chain with a merge, list where its merges read and write reachability.

    They read from their own chain and from each ``trunk`` in its first-parent history, at the fork depth
    ``left_at``. They write to their own chain.
    """
    chains = edges.filter("NOT is_first").select("line").distinct()
    self_links = chains.selectExpr(
        "line",
        "line AS trunk",
        "NULL AS left_at",
        f"explode(array({_ASK}, {_TELL})) AS turn",
    )
    forks = edges.filter("is_first").selectExpr(
        "line", "to_line AS trunk", "to_depth AS left_at", "1 AS hops"
    )
    # Pointer doubling: each iteration extends a chain's ancestors with those of its farthest known ancestor.
    ancestors, hops, count = forks, 1, 1
    while count:
        farthest = ancestors.filter(f"hops = {hops}").selectExpr("line", "trunk AS via")
        joined = LookupTable(
            ancestors.withColumnRenamed("line", "via"), ["via"]
        ).attach_to(farthest, ["line"], how="inner")
        new_ancestors = joined.selectExpr(
            "line", "trunk", "left_at", f"hops + {hops} AS hops"
        )
        hops *= 2
        new_ancestors, count = materialize_with_count(
            new_ancestors, f"count_if(hops = {hops})"
        )
        ancestors = ancestors.union(new_ancestors)
    return self_links.union(
        ancestors.join(chains, "line", "semi").selectExpr(
            "line", "trunk", "left_at", f"{_ASK_TRUNK} AS turn"
        )
    )


def _max_depth_per_target(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*_ORIGIN_COLUMNS, "to_line", "to_start").agg(
        F.max("to_depth").alias("to_depth")
    )


def _filter_unvisited(
    candidates: DataFrame, visited: DataFrame, lineages: LookupTable
) -> DataFrame:
    """Keep the candidates that go beyond ``known``, the depth up to which their target chain is already covered.

    A range is covered if it is in the merge's first-parent history, if a merge in that history reaches
    it, or if the merge itself has already ``visited`` it. Read and write events are sorted within each chain by
    depth and then by ``turn``, so that a running maximum resolves each read.
    """
    position_sql = "coalesce(left_at, depth) AS at"
    prior_writes = visited.selectExpr(
        "line AS trunk",
        "depth AS at",
        f"{_TOLD_EARLIER} AS turn",
        "to_line",
        "to_depth",
    )
    candidate_events = lineages.attach_to(
        candidates, salt=["depth"], how="inner"
    ).selectExpr("*", position_sql)
    events = candidate_events.unionByName(prior_writes, allowMissingColumns=True)
    is_write = F.col("turn").isin(_TOLD_EARLIER, _TELL)
    reach_columns = {"reach": F.when(is_write, F.col("to_depth"))}
    resolved = running_max(events, reach_columns, ["trunk", "to_line"], ["at", "turn"])
    history_depth_sql = "if(trunk = to_line, coalesce(left_at, depth - 1), NULL)"
    known_depth = F.expr(
        f"max(greatest(reach, {history_depth_sql}, to_start - 1)) AS known"
    )
    return (
        resolved.filter(~is_write)
        .groupBy(*_CHAIN_EDGE_COLUMNS)
        .agg(known_depth)
        .filter("to_depth > known")
    )
