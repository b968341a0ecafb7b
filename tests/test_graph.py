"""Test connected components and chain resolution against plain Python reference results."""

import random
from itertools import pairwise

import pytest

from dimweave.operators.graph import find_chain_ends, connected_components
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows
from tests.costs import measure_cost

EDGE_SCHEMA = "a int, b int"


def test_connected_components_of_path_star_and_random_edges(either):
    rng = random.Random(0)
    path_edges = list(pairwise(rng.sample(range(60), 60)))
    star_edges = [(250, leaf) for leaf in range(200, 300)]
    random_edges = [
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)
    ]
    edges = path_edges + star_edges + random_edges + random_edges[:10] + [(700, 700)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(create_local_df(either, edges, EDGE_SCHEMA)), expected
    )


def test_small_graph_uses_fewer_tasks_than_shuffle_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    num_partitions = 40 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    star_df = session.range(1, 100).selectExpr("id", "0L")
    results = []
    cost = measure_cost(
        session, lambda: results.append(connected_components(star_df)), tmp_path / "log"
    )
    assert_same_rows(results[0], [(leaf, 0) for leaf in range(1, 100)])
    assert cost.tasks < num_partitions


def test_merging_chains_resolve_to_terminal_node(either):
    successors = (
        {n: n + 1 for n in range(20)} | dict.fromkeys(range(100, 160), 7) | {200: 201}
    )
    expected = []
    for node, successor in successors.items():
        end_node, hops = successor, 1
        while end_node in successors:
            end_node, hops = successors[end_node], hops + 1
        expected.append((node, successor, end_node, hops))
    assert_same_rows(
        find_chain_ends(create_local_df(either, [*successors.items()], EDGE_SCHEMA)),
        expected,
    )


def test_find_chain_ends_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        find_chain_ends(create_local_df(spark, [(1, 2), (2, 1)], EDGE_SCHEMA))
