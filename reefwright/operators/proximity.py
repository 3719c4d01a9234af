"""Fixed-radius neighbour search on the globe that never materialises zone pairs.

Zones with identical coordinates are deduplicated into one *site*. Sites are sorted along a Z-order curve and
split into fixed-size *blocks*, so dense regions produce many compact blocks and empty regions produce none.
Spark finds the candidate block pairs. If every pair of sites in two blocks is within the radius, block-level
aggregates are sufficient; otherwise a task compares the blocks with a fixed-size distance matrix. Positions
are 3D Cartesian coordinates, so the antimeridian and the poles need no special handling.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    conv,
    cos,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    radians,
    sin,
    sort_array,
    struct,
    when,
)

from reefwright.operators.shipping import register_pickle_by_value
from reefwright.operators.skew import fan_out_join
from reefwright.sources.scratch import checkpoint

register_pickle_by_value(__name__)

EARTH_RADIUS_KM = 6371.0

# Must be a power of two.
SITES_PER_BLOCK = 512

_AXES = ("x", "y", "z")
_BLOCKS_PER_TASK = 256


@dataclass(frozen=True)
class SpatialBlocks:
    """Site-to-block assignments and neighbouring block pairs. A block's ID is the ID of its first site.

    Pairs appear in both directions and include self-pairs.
    """

    sites: DataFrame
    """``site, block, lat, lon, n_zones``; ``site - block`` is the site's offset within its block."""
    wholly_near: DataFrame
    """``block, other``: every site in one block is within the radius of every site in the other."""
    partly_near: DataFrame
    """``block, other, points, other_points``: pairs to compare site by site with ``compute_proximity_matrix``."""


def compute_proximity_matrix(
    points: np.ndarray, other_points: np.ndarray, radius_km: float
) -> np.ndarray:
    """Return a boolean matrix of which sites in one block (rows) are within the radius of those in another (columns)."""
    axis_coords = zip(
        points.reshape(-1, len(_AXES)).T, other_points.reshape(-1, len(_AXES)).T
    )
    return (
        sum(np.subtract.outer(left, right) ** 2 for left, right in axis_coords)
        <= _chord_length(radius_km) ** 2
    )


def build_spatial_blocks(zones: DataFrame, radius_km: float) -> SpatialBlocks:
    """Index the zones' distinct ``lat, lon`` for neighbour search within a great-circle distance of ``radius_km``."""
    sites = _index_sites(zones)
    sorted_sites = sort_array(
        collect_list(struct("site", array(*_AXES).alias("point")))
    )
    blocks = sites.groupBy("block").agg(
        array(*map(F.min, _AXES)).alias("low"),
        array(*map(F.max, _AXES)).alias("high"),
        flatten(sorted_sites["point"]).alias("points"),
    )
    other_blocks = blocks.toDF("other", "other_low", "other_high", "other_points")

    # Signed gap between the two bounding boxes on each axis, in both directions.
    low, high, other_low, other_high = map(
        col, ("low", "high", "other_low", "other_high")
    )
    gaps = [
        (low[axis] - other_high[axis], other_low[axis] - high[axis])
        for axis in range(len(_AXES))
    ]
    nearest_offsets = [greatest(*axis_gaps, lit(0.0)) for axis_gaps in gaps]
    farthest_offsets = [least(*axis_gaps) for axis_gaps in gaps]
    all_within_radius = _is_within_radius(farthest_offsets, radius_km)
    block_pairs = checkpoint(
        _find_adjacent_blocks(sites, radius_km)
        .join(blocks, "block")
        .join(other_blocks, "other")
        .filter(_is_within_radius(nearest_offsets, radius_km))
        .select(
            "block",
            "other",
            *[
                when(~all_within_radius, col(name)).alias(name)
                for name in ("points", "other_points")
            ]
        )
    )
    wholly_near = block_pairs.filter(col("points").isNull()).select("block", "other")
    return SpatialBlocks(
        sites.drop(*_AXES), wholly_near, block_pairs.filter(col("points").isNotNull())
    )


def _chord_length(radius_km: float) -> float:
    """Convert a great-circle distance of ``radius_km`` to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))


def _is_within_radius(offsets: list[Column], radius_km: float) -> Column:
    return sum(offset * offset for offset in offsets) <= _chord_length(radius_km) ** 2


def _index_sites(zones: DataFrame) -> DataFrame:
    """Assign IDs to the distinct positions in Z-order. IDs are consecutive within a partition."""

    def spread_bits(degrees_col: str) -> Column:
        # Parsing binary digits as base 4 inserts a zero between adjacent bits, ready for interleaving.
        return conv(F.bin(floor(pmod(degrees_col, 360) * 2**16)), 4, 10).cast("long")

    lat, lon = radians("lat"), radians("lon")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return checkpoint(
        zones.dropna(subset=["lat", "lon"])
        .groupBy("lat", "lon")
        .agg(count("*").alias("n_zones"))
        .orderBy(2 * spread_bits("lat") + spread_bits("lon"), "lat", "lon")
        .withColumn("site", monotonically_increasing_id())
        .withColumn("block", col("site") - col("site") % SITES_PER_BLOCK)
        .withColumns(
            {
                axis: EARTH_RADIUS_KM * component
                for axis, component in zip(_AXES, unit_vector)
            }
        )
    )


def _find_adjacent_blocks(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return candidate ``block, other`` pairs, where ``other`` has a site in a grid cell that ``block`` must search.

    Cells are cubes twice the radius wide, so a site only searches the eight around its nearest grid vertex.
    """
    grid_coords = [col(axis) / (2.001 * _chord_length(radius_km)) for axis in _AXES]
    cell_offsets = product((0, 1), repeat=len(_AXES))
    nearby_cells = [
        array(
            *[floor(coord - 0.5) + delta for coord, delta in zip(grid_coords, offset)]
        )
        for offset in cell_offsets
    ]
    search_cells = sites.select(
        "block", explode(array(*nearby_cells)).alias("cube")
    ).distinct()
    occupied_cells = sites.select(
        col("block").alias("other"), array(*map(floor, grid_coords)).alias("cube")
    ).distinct()
    return (
        fan_out_join(search_cells, occupied_cells, ["cube"], "block", _BLOCKS_PER_TASK)
        .drop("cube")
        .distinct()
    )
