"""Connected components of a graph of any size, depth and degree."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators.lookup import LookupTable
from commitlake.scratch import materialize, materialize_with_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``a``, ``b``) edge list to its ``component`` representative, ignoring self-loops.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis"): each
    iteration merges every node into the neighbour, itself included, that ranks first in a new pseudo-random
    order. The graph shrinks by a constant factor per iteration, so even long chains converge quickly.
    """
    edges_df = materialize(edges_df.filter("a != b").select("a", "b"))
    mappings = []
    for seed in itertools.count():
        component_lookup = _find_min_hash_neighbours(edges_df, seed)
        mappings.append(component_lookup.rows.select("node", "component"))
        edges_df, edge_count = materialize_with_count(
            _contract_edges(edges_df, component_lookup)
        )
        if not edge_count:
            break

    # Compose the mappings in reverse, smallest first, so that the large ones are joined only once.
    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = LookupTable(
            components_df.toDF("component", "final"), ["component"]
        ).attach_to(mapping_df, salt=["node"])
        components_df = joined_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components_df


def _find_min_hash_neighbours(edges_df: DataFrame, seed: int) -> LookupTable:
    """Set each node's ``component`` to the neighbour, itself included, with the lowest hash for ``seed``."""
    endpoints_df = edges_df.selectExpr(
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS first",
        "explode(array(a, b)) AS node",
    )
    representatives_df = endpoints_df.groupBy("node").agg(
        F.expr(f"min_by(first, xxhash64({seed}, first)) AS component"),
        F.count("*").alias("degree"),
    )
    return LookupTable(representatives_df, ["node"], load="degree")


def _contract_edges(edges_df: DataFrame, component_lookup: LookupTable) -> DataFrame:
    """Replace each endpoint with its component, then drop self-loops and duplicate edges."""
    source_mapped_df = component_lookup.attach_to(
        edges_df.toDF("node", "b"), salt=["b"]
    ).selectExpr("component AS a", "b AS node")
    contracted_df = component_lookup.attach_to(source_mapped_df, salt=["a"]).filter(
        "a != component"
    )
    return contracted_df.selectExpr(
        "least(a, component) AS a", "greatest(a, component) AS b"
    ).distinct()
