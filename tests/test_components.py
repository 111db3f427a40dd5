"""Connected components against a union-find, on shapes that are hard for label propagation."""

from __future__ import annotations

import random

import pytest

from platewatch.operators import components


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def _shuffled_path(n):
    nodes = list(range(n))
    random.Random(5).shuffle(nodes)
    return list(zip(nodes, nodes[1:]))


SHAPES = {
    "path": [(i, i + 1) for i in range(1000)],
    "shuffled path": _shuffled_path(1000),
    "star, repeats and self links": [(0, i) for i in range(1, 300)] * 2 + [(7, 7)],
    "sparse random": [(random.Random(i).randrange(900), random.Random(-i).randrange(900)) for i in range(500)],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_edge_components(spark, monkeypatch, shape):
    rounds = []
    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda edges: rounds.append(1) or step(edges))
    edges = SHAPES[shape]
    got = dict(components.edge_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {node: root for node, root in _union_find(edges).items() if node != root}
    assert len(rounds) <= 15


def test_edge_components_of_nothing(spark):
    edges = spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")
    assert components.edge_components(edges).collect() == []


def test_nodes_linked_through_keys(spark):
    rows = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3"), ("d", "3")]
    got = dict(components.connected_components(spark.createDataFrame(rows, "node string, key string")).collect())
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d"}
