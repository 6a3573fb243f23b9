from random import Random

import pytest

from bargain_radar.operators.graph import (
    connected_components,
    find_terminal_nodes,
    traverse_from,
)
from tests import brute_force
from tests.builders import make_df
from tests.comparison import values

# A long chain with an incoming branch, an isolated node, and a cycle with a tail.
LINKS = {
    **{f"chain{n}": f"chain{n + 1}" for n in range(69)},
    "chain69": None,
    "branch": "chain40",
    "lone": None,
    **{f"cycle{n}": f"cycle{(n + 1) % 8}" for n in range(8)},
    "tail": "cycle3",
}


@pytest.fixture
def links(spark):
    rows = ({"node": node, "target": target} for node, target in LINKS.items())
    return make_df(spark, rows, "node string, target string")


def follow_links(node: str | None) -> list[str]:
    visited = []
    while node in LINKS and node not in visited:
        visited.append(node)
        node = LINKS[node]
    return visited


def test_finds_terminal_nodes_and_hop_counts(links, either_way):
    expected = []
    for node in sorted(LINKS):
        *preceding_nodes, last_node = follow_links(node)
        expected.append(
            (node, None, None)
            if LINKS[last_node]
            else (node, last_node, len(preceding_nodes))
        )
    assert values(find_terminal_nodes(links), "node", "end", "hops") == expected


@pytest.mark.parametrize("length", [1, 2, 3, 4, 19])
def test_all_nodes_in_single_chain_resolve_to_terminal_node(spark, length):
    rows = ({"node": n, "target": n - 1 if n else None} for n in range(length))
    terminals_df = find_terminal_nodes(make_df(spark, rows, "node int, target int"))
    assert values(terminals_df, "node", "end", "hops") == [
        (n, 0, n) for n in range(length)
    ]


def test_find_terminal_nodes_does_not_broadcast_large_edge_table(spark, pass_plans):
    chains_df = spark.range(60_000).selectExpr(
        "id as node", "if(id % 5 = 0, null, id - 1) as target"
    )
    terminals = values(find_terminal_nodes(chains_df), "node", "end", "hops")
    assert terminals == [(n, n - n % 5, n % 5) for n in range(60_000)]
    assert pass_plans and not any("Broadcast" in plan for plan in pass_plans)


@pytest.mark.parametrize(
    ("start", "budget"),
    [
        ("chain0", 100),
        ("chain0", 9),
        ("chain0", 1),
        ("chain6", 100),
        ("cycle0", 100),
        ("none", 9),
    ],
)
def test_traversal_follows_edges_up_to_step_limit(links, start, budget):
    steps = values(traverse_from(links, start, budget), "step_no", "node")
    assert steps == list(enumerate(follow_links(start)[:budget], 1))


def test_traversal_stops_before_repeating_a_cycle(links, either_way):
    assert values(traverse_from(links, "tail", 100), "step_no", "node") == [
        *enumerate(follow_links("tail"), 1)
    ]


def test_traversal_does_not_broadcast_large_edge_table(spark, pass_plans):
    cycle_df = spark.range(60_000).selectExpr(
        "string(id) node", "string((id + 7) % 60000) target"
    )
    steps = values(traverse_from(cycle_df, "59990", 4), "step_no", "node")
    assert steps == [(1, "59990"), (2, "59997"), (3, "4"), (4, "11")]
    assert pass_plans and not any("Broadcast" in plan for plan in pass_plans)


def test_connected_components_match_brute_force(spark, either_way):
    rng = Random(11)
    path = rng.sample([f"path{n}" for n in range(40)], 40)
    star = [("zz hub", f"spoke{n}") for n in range(20)]
    edges = [*zip(path, path[1:]), *star, ("a", "B"), ("B", "a"), ("￿", "\U00010000")]
    edges_df = make_df(
        spark, ({"a": a, "b": b} for a, b in edges), "a string, b string"
    )
    expected = {
        node: min(component)
        for node, component in brute_force.find_connected_components(edges).items()
    }
    assert dict(values(connected_components(edges_df), "node", "label")) == expected
