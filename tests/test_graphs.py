"""Tests for chain resolution and connected components, checked against sequential reference implementations."""

import random

import pytest

from snapdiff.operators import skew
from snapdiff.operators.graphs import resolve_chains, connected_components
from snapdiff.sources.filesystem import SharedPath
from snapdiff.sources.literals import create_literal_df
from snapdiff.sources.scratch import get_shared_root
from tests.support import NO_BROADCAST, to_multiset, settings


def generate_pointer_graph():
    """Generate a long shuffled chain with a high-degree node near its midpoint, cycles with tails, and random edges."""
    rng = random.Random(3)
    chain = rng.sample(range(-500, 0), 130)
    pointers = dict(zip(chain, chain[1:]))
    pointers.update({leaf: chain[60] for leaf in range(10_000, 13_000)})
    for start, length in ((1000, 1), (1100, 2), (1200, 8), (1300, 13)):
        pointers.update(
            {start + offset: start + (offset + 1) % length for offset in range(length)}
        )
        pointers.update({start - offset: start - offset + 1 for offset in range(1, 6)})
    pointers.update({node: rng.randrange(2000, 2400) for node in range(2000, 2350)})
    return pointers


def follow_pointers(pointers, node):
    visited = [node]
    while pointers.get(visited[-1], visited[-1]) != visited[-1]:
        if pointers[visited[-1]] in visited:
            return node, None, None
        visited.append(pointers[visited[-1]])
    return node, visited[-1], len(visited) - 1


def compute_expected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        smaller, larger = sorted([components[src], components[dst]], key=len)
        larger.update(smaller)
        components.update(dict.fromkeys(smaller, larger))
    return [(node, min(component)) for node, component in components.items()]


@pytest.fixture(params=["broadcast", "salted"])
def join_strategy(request, spark, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, NO_BROADCAST):
        yield


def test_resolve_chains_matches_sequential_traversal(spark, join_strategy):
    pointers = generate_pointer_graph()

    resolved_df = resolve_chains(
        create_literal_df(spark, list(pointers.items()), "node INT, target INT")
    )
    assert to_multiset(resolved_df) == to_multiset(
        follow_pointers(pointers, node) for node in pointers
    )


@pytest.mark.parametrize(
    "pointers",
    [
        {},
        {1: 1},
        {1: 2, 2: 1},
        *({n: n + 1 for n in range(hops)} for hops in (1, 2, 4, 5, 16)),
    ],
)
def test_resolves_short_and_degenerate_chains(spark, pointers):
    resolved_df = resolve_chains(
        create_literal_df(spark, list(pointers.items()), "node INT, target INT")
    )

    assert to_multiset(resolved_df) == to_multiset(
        follow_pointers(pointers, node) for node in pointers
    )


def test_connected_components_match_union_find(spark):
    rng = random.Random(4)
    edges = [
        *generate_pointer_graph().items(),
        *((rng.randrange(5000, 5300), rng.randrange(5000, 5300)) for _ in range(200)),
    ]

    assert to_multiset(
        connected_components(
            create_literal_df(spark, edges + edges[:50], "a INT, b INT")
        )
    ) == to_multiset(compute_expected_components(edges))


def test_connected_components_cleans_up_intermediate_results(spark):
    scratch_root = SharedPath(spark, get_shared_root(spark))
    path_nodes = random.Random(1).sample(range(12), 12)
    existing_entries = set(scratch_root.names())

    components_df = connected_components(
        create_literal_df(spark, list(zip(path_nodes, path_nodes[1:])), "a INT, b INT")
    )

    assert len(set(scratch_root.names()) - existing_entries) == 1
    assert to_multiset(components_df) == to_multiset((node, 0) for node in path_nodes)
