"""Compare breakpoint clustering and connected components with brute-force implementations."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from svframes.operators.components import connected_components

CALL_SCHEMA = (
    "call_id bigint, svtype string, pos bigint, end_pos bigint, svlen array<bigint>"
)


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def groups_by_label(node_labels) -> set[frozenset]:
    nodes_by_label = {}
    for node, label in node_labels:
        nodes_by_label.setdefault(label, set()).add(node)
    return set(map(frozenset, nodes_by_label.values()))


def are_linked(left: tuple, right: tuple) -> bool:
    sizes = [abs(call[4][0]) for call in (left, right) if call[4]]
    max_distance = min(max(sizes, default=1000), 1000)
    return (
        left[1] == right[1]
        and abs(left[2] - right[2]) <= max_distance
        and abs(left[3] - right[3]) <= max_distance
    )


def test_connected_components_with_multiple_contraction_rounds(spark):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((1000, leaf) for leaf in range(1001, 1300))]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = [(f"n{src}", f"n{dst}") for src, dst in edges]

    actual = connected_components(
        spark.createDataFrame(edges, "src string, dst string"), links_per_task=120
    ).collect()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, min(component)) for component in expected for node in component
    )
