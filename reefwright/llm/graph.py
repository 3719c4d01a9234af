"""Connected components of an edge list, computed in a single task or distributed across the cluster."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reefwright.llm.batches import Batches
from reefwright.operators.components import connected_components
from reefwright.sources.scratch import written_table

LINKS_PER_TASK = 1_000_000


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges ``(left, right)`` between 0-indexed nodes."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        left, right = parent[left], parent[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return parent


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node in the edges ``a, b``. A component's id is one of its node ids.

    Up to ``LINKS_PER_TASK`` edges are processed in a single task. Larger graphs use iterative distributed contraction.
    """

    def label_partition(batches: Batches) -> Batches:
        endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
        nodes, node_indices = np.unique(
            np.hstack([np.empty((2, 0), np.int64), *endpoints]), return_inverse=True
        )
        roots = local_connected_components(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    edges = written_table(edges.select("a", "b"))
    if edges.count() <= LINKS_PER_TASK:
        return written_table(
            edges.coalesce(1).mapInArrow(label_partition, "node long, component long")
        )
    return written_table(connected_components(edges))
