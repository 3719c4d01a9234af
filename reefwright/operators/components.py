"""Connected components of a graph given as an edge table."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode

from reefwright.operators.shipping import register_pickle_by_value
from reefwright.sources.scratch import checkpoint, fits_one_task

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame, _depth: int = 0) -> DataFrame:
    """Return ``node, component`` for every node in an edge table with bigint columns ``a, b``.

    Edges are range-partitioned evenly and each partition is contracted to star graphs. Nodes that appear in
    several partitions connect their stars, forming a much smaller graph that is solved recursively. Star
    centres are chosen by a hash seeded with the recursion depth, so paths of any length shrink geometrically.
    """

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge_arrays = [batch[["a", "b"]].to_numpy() for batch in batches]
        if edge_arrays:
            yield contract_to_stars(np.concatenate(edge_arrays), _depth)

    stars = checkpoint(
        edges.repartitionByRange("a", "b").mapInPandas(
            contract_partition, "node bigint, component bigint"
        )
    )
    if fits_one_task(stars):
        return stars

    # No hot keys: a node has at most one centre per partition, and a centre has at most one partition's nodes.
    nodes = stars.groupBy("node").agg(
        F.min("component").alias("a"), collect_set("component").alias("centres")
    )
    centre_edges = checkpoint(
        nodes.select("a", explode("centres").alias("b"))
        .where(col("a") != col("b"))
        .distinct()
    )
    if centre_edges.isEmpty():
        return nodes.select("node", col("a").alias("component"))
    centre_components = connected_components(
        centre_edges, _depth + 1
    ).withColumnRenamed("node", "a")
    return nodes.join(centre_components, "a", "left").select(
        "node", coalesce("component", "a").alias("component")
    )


def contract_to_stars(edges: np.ndarray, seed: int = 0) -> pd.DataFrame:
    """Map each node in one partition's edges to the node with the lowest hash in its local component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    hash_order = np.argsort(pd.util.hash_array(nodes ^ (seed << 48)))
    endpoints = np.argsort(hash_order)[node_indices].reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pd.DataFrame(
        {"node": nodes[hash_order], "component": nodes[hash_order][parent]}
    )
