"""Connected components by iterative local contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

In each iteration, every task contracts its edges into local components. Nodes shared between tasks link those
components, and these links form the next, smaller graph. Random priorities eliminate at least a quarter of the
nodes per iteration on average, regardless of graph diameter. No task has to hold an entire component.
"""

from collections.abc import Iterator
from itertools import batched, count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.scratch import materialize, materialize_with_metrics, release

# Number of Arrow batches a task merges at a time, about two million edges.
BATCHES_PER_MERGE = 200
# An over-partitioned graph barely contracts, so scale the task count with the number of remaining edges.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the edges ``(a, b)`` with its ``component``, identified by a representative node."""
    node_type = edges.schema["a"].dataType.simpleString()
    labels_by_iteration = []
    for seed in count():
        local_roots = materialize(
            _orient_edges_by_priority(edges, seed).mapInArrow(
                _merge_locally, f"node {node_type}, root {node_type}"
            )
        )
        # A node gets one root from each local merge it appears in.
        nodes = local_roots.groupBy("node").agg(
            F.sort_array(F.collect_set("root")).alias("roots")
        )
        nodes, metrics = materialize_with_metrics(
            nodes, ties=F.sum(F.size("roots") - 1)
        )
        release(local_roots)
        labels_by_iteration.append(nodes.selectExpr("node", "roots[0] AS component"))
        if not metrics["ties"]:
            break
        contracted_edges = nodes.selectExpr(
            "explode(roots) AS a", "roots[0] AS b"
        ).where("a != b")
        # Range partitioning colocates a node's edges but can still split those of a high-degree node.
        partitioned = (
            _orient_edges_by_priority(contracted_edges, seed + 1)
            .repartitionByRange("a", "b")
            .sortWithinPartitions("a", "b")
        )
        edges = partitioned.select("a", "b").coalesce(
            ceil(metrics["ties"] / EDGES_PER_TASK)
        )

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        merged = previous_labels.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = merged.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Sparsify the edges ``(a, b)`` within each partition, preserving connectivity and avoiding a shuffle."""
    node_type = edges.schema["a"].dataType.simpleString()
    return _orient_edges_by_priority(edges, 0).mapInArrow(
        _merge_locally, f"a {node_type}, b {node_type}"
    )


def _orient_edges_by_priority(edges: DataFrame, seed: int) -> DataFrame:
    """Orient each edge from its higher-priority node to its lower-priority node."""
    endpoints = ", ".join(
        f"struct(xxhash64({endpoint}, {seed}) AS priority, {endpoint} AS node)"
        for endpoint in "ab"
    )
    return edges.selectExpr(
        f"greatest({endpoints}) AS high", f"least({endpoints}) AS low"
    ).selectExpr(
        "high.node AS a",
        "low.node AS b",
        "high.priority AS a_priority",
        "low.priority AS b_priority",
    )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in batched(batches, BATCHES_PER_MERGE):
        a, b, *priorities = pa.concat_batches(group).columns
        endpoints = pa.concat_arrays([a, b]).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[node_indices] = np.concatenate(priorities)
        order = np.argsort(priority)
        nodes = endpoints.dictionary.take(order)
        roots = label_local_components(
            *np.argsort(order)[node_indices].reshape(2, -1), len(order)
        )
        yield pa.RecordBatch.from_arrays([nodes, nodes.take(roots)], ["node", "root"])


def label_local_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node reachable via the in-memory edges ``(a, b)``."""
    root = np.arange(num_nodes)
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root
