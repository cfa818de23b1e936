"""Connected components by randomised contraction.

Each iteration partitions the edges and merges every node into the node with the smallest hash that
it is connected to within any one partition. The candidates include all its neighbours, which alone
shrinks any graph, long chains included, by a constant factor on average (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Partitioning is round-robin, so the edges of a
high-degree node are spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.functions.sql import columns
from footfall.plans.lineage import materialise
from footfall.runtime import add_library_to_pythonpath

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a ``component`` ID to every ``node`` that has an edge to another node.

    ``edges`` has two columns of the same type, ``a`` and ``b``. A component's ID is the ID of an
    arbitrary one of its nodes.
    """
    add_library_to_pythonpath(edges.sparkSession)
    mappings = []
    for iteration in count():
        canonical_edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialise(canonical_edges.distinct(), "edges")
        num_tasks = math.ceil(edges.count() / edges_per_task)
        if not num_tasks:
            break
        mappings.append(
            materialise(_choose_representatives(edges, num_tasks, iteration), "leaders")
        )
        edges = _contract_edges(edges, mappings[-1])

    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for representatives in reversed(mappings):
        resolved = representatives.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labelled = resolved.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
        components = materialise(labelled, "components")
    return components


def find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest index in each node's component, given zero-based ``edges`` (2 x n)."""
    roots = np.arange(num_nodes)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _choose_representatives(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    return (
        edges.repartition(num_tasks)
        .selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
        )
        .mapInArrow(_find_local_representatives, edges.schema)
        .groupBy(*columns(node="a"))
        .agg(*columns(leader=f"min_by(b, xxhash64({seed}, b))"))
    )


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each node to the minimum-hash node of its partition-local component."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[node_indices] = np.concatenate([edges["hash_a"], edges["hash_b"]])
    hash_order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(hash_order)
    roots = find_component_roots(
        np.argsort(hash_order)[node_indices].reshape(2, -1), len(nodes)
    )
    yield pa.record_batch({"a": nodes, "b": nodes.take(roots)})


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("a", "leader_a"), "a")
        .join(representatives.toDF("b", "leader_b"), "b")
        .selectExpr("leader_a AS a", "leader_b AS b")
    )
