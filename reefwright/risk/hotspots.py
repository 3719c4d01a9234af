"""Spatial clustering of at-risk zones into hotspots that a single campaign could cover."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reefwright import defaults
from reefwright.functions.thermal import is_at_risk
from reefwright.operators.components import connected_components, contract_to_stars
from reefwright.operators.proximity import (
    SpatialBlocks,
    build_spatial_blocks,
    compute_proximity_matrix,
)
from reefwright.operators.skew import (
    salted_join,
    repartition_by_keys,
    with_group_aggregates,
)
from reefwright.sources.scratch import checkpoint


def find_hotspot_clusters(
    scores: DataFrame, zones: DataFrame, radius_km: float = defaults.NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Cluster at-risk zones by the connected components of their neighbour graph.

    ``scores`` has one ``risk_score`` per zone. Each cluster is identified by its minimum ``reef_id``.
    """
    zone_locations = zones.select("reef_id", "lat", "lon").dropna()
    at_risk_zones = checkpoint(
        scores.where(is_at_risk("risk_score")).join(zone_locations, "reef_id")
    )
    blocks = build_spatial_blocks(at_risk_zones, radius_km)
    components = connected_components(
        _build_spanning_edges(blocks, radius_km)
    ).withColumnRenamed("node", "site")
    members = salted_join(
        at_risk_zones, blocks.sites.join(components, "site"), ["lat", "lon"], "reef_id"
    )
    return with_group_aggregates(
        members.select("reef_id", "risk_score", "component"),
        by=["component"],
        row_id="reef_id",
        cluster_id=(F.min, "reef_id"),
        cluster_size=(count, "*"),
    ).drop("component")


def _build_spanning_edges(blocks: SpatialBlocks, radius_km: float) -> DataFrame:
    """Build a sparse edge list that covers every site and preserves the neighbour graph's connectivity."""

    def compute_pair_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                local_edges = np.argwhere(
                    compute_proximity_matrix(pair.points, pair.other_points, radius_km)
                )
                yield contract_to_stars(
                    local_edges + [pair.block, pair.other]
                ).set_axis(["a", "b"], axis="columns")

    pair_edges = repartition_by_keys(blocks.partly_near, "block", "other").mapInPandas(
        compute_pair_edges, "a bigint, b bigint"
    )
    # A block entirely within the radius of another is connected through it, so its first site can represent it.
    intra_block_edges = blocks.sites.join(
        blocks.wholly_near.select("block").distinct(), "block"
    ).select("block", "site")
    return pair_edges.union(blocks.wholly_near).union(intra_block_edges).distinct()
