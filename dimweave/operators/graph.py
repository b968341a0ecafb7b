"""Graph algorithms that traverse links between ids to any depth in O(log n) iterations.

Each iteration is checkpointed to the shared directory, which keeps query plans short and tolerates
executor loss; only the final result is retained there. Joins are salted because a large component
converges on a single node, which skews the join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dimweave.operators.skew import salted_join
from dimweave.runtime import ScratchSpace, cut_lineage, task_count_for_narrow_rows


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for an undirected graph given as a two-column edge list.

    A component is labelled with its smallest node, which has no row of its own. Each node takes its
    smallest neighbour as its parent, and each iteration moves all edges towards the roots, as in
    Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019). The
    number of edges never grows.
    """
    oriented = links.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    spark = links.sparkSession
    with ScratchSpace(spark) as scratch:
        edges = scratch.store(oriented.filter("high != low"))
        edge_count = edges.count()
        num_partitions, converged = (
            task_count_for_narrow_rows(spark, edge_count),
            not edge_count,
        )
        while not converged:
            min_neighbours = edges.groupBy("high").agg(F.min("low").alias("parent"))
            parents = scratch.store(min_neighbours.coalesce(num_partitions))
            edges = scratch.store(_contract_edges(edges, parents, num_partitions))
            converged = _is_star_forest(edges, num_partitions)
        return cut_lineage(edges.selectExpr("high AS node", "low AS component"))


def find_chain_ends(links: DataFrame) -> DataFrame:
    """Return ``(node, successor, last, hops)`` given one ``(node, successor)`` link per node.

    Uses pointer jumping to double the path length in each iteration. Raises ``ValueError`` if the
    links form a cycle.
    """
    first_hops = links.toDF("node", "successor").selectExpr(
        "*", "successor AS last", "1L AS hops", "false AS arrived"
    )
    with ScratchSpace(links.sparkSession) as scratch:
        paths = scratch.store(first_hops)
        for _ in range(paths.count().bit_length() + 2):
            if paths.filter("NOT arrived").isEmpty():
                return cut_lineage(paths.drop("arrived"))
            paths = scratch.store(_double_paths(paths))
    raise ValueError("the links form a cycle")


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each unfinished path with the path that starts at its last node."""
    next_paths = paths.selectExpr(
        "node AS last", "struct(last, hops, arrived) AS onward"
    )
    extended = salted_join(
        paths.filter("NOT arrived"), next_paths, ["last"], "left"
    ).selectExpr(
        "node",
        "successor",
        "coalesce(onward.last, last) AS last",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.arrived, true) AS arrived",
    )
    return extended.union(paths.filter("arrived")).hint("rebalance", "node")


def _is_star_forest(edges: DataFrame, num_partitions: int) -> bool:
    """Check for convergence: every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS moves")
    )
    return nodes.filter("moves").coalesce(num_partitions).isEmpty()


def _contract_edges(
    edges: DataFrame, parents: DataFrame, num_partitions: int
) -> DataFrame:
    """Link each node to its grandparent, and move its other edges to their endpoints' parents.

    ``parents`` is materialized, so AQE can also split the unsalted join if it is skewed.
    """
    low_parents = parents.toDF("low", "above")
    with_parents = edges.join(parents, "high").coalesce(num_partitions)
    joined = salted_join(
        with_parents, low_parents, ["low"], "left", sampled=edges
    ).coalesce(num_partitions)
    endpoints = "if(low = parent, high, parent), coalesce(above, low)"
    return (
        joined.selectExpr(
            f"greatest({endpoints}) AS high", f"least({endpoints}) AS low"
        )
        .filter("high != low")
        .distinct()
        .coalesce(num_partitions)
    )
