"""Find near-duplicate embeddings with an exact, tiled comparison and early stopping along the principal axes.

Normalized vectors are rotated so that the leading dimensions carry the most variance. After any prefix of the
dimensions, the rest of a dot product is bounded by the product of the two vectors' suffix norms. Vectors with no
pair that can still reach the threshold are pruned, and the comparison stops once none remain. Pruning never drops
a match.

Tiles are range-partitioned along the first axis, where matching vectors are close, so distant tiles are never
compared. The work is still quadratic in the number of distinct vectors per label, but it is spread over tasks of
bounded size. A vector is shuffled once for each tile it is compared with, so large labels use tiles as large as
task memory allows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    hypot,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_add,
    try_multiply,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from reefwright.llm.batches import Batches, iter_groups
from reefwright.llm.frames import repartition_and_sort
from reefwright.llm.graph import label_components, local_connected_components
from reefwright.llm.vectors import (
    is_valid_embedding,
    to_matrix,
    normalize_rows,
    most_common_dimension,
)
from reefwright.operators.skew import salted_join
from reefwright.sources.scratch import written_table

FEW_TILES, TILE_VALUES = 32, 2**21
"""A label exceeds ``FEW_TILES`` tiles only if each tile already holds about ``TILE_VALUES`` vector elements."""

_CELLS_PER_UNIT = 256
_STRIP_ROWS, _STRIP_COLUMNS = 128, 2048
_DIMENSION_STEPS = 4
_ROUNDING_TOLERANCE = 1e-4


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, tile_rows: int = 2048
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``vec_id, n_links, component_id, kept`` for every row.

    Two rows are linked if they have the same label and their double-precision cosine similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the row's connected component. Identical vectors are
    deduplicated first, so exact duplicates add no comparisons.

    A row has no links if its id, label or vector is null, or if the vector is zero or contains a null or
    non-finite element. Vectors of different dimensions are never linked. A duplicate row counts as another vector.
    Empty input returns no rows, and other columns are ignored. ``tile_rows`` is the minimum size of a full tile
    and does not affect the result.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), "embedding", "label"
    )
    is_valid = (
        is_valid_embedding(col("embedding"))
        & col("label").isNotNull()
        & col("vec_id").isNotNull()
    )
    dedup_key = struct(
        "label",
        xxhash64("embedding").alias("high"),
        xxhash64(lit(1), "embedding").alias("low"),
    )
    vectors = vectors.withColumn("copy_key", when(is_valid, dedup_key))

    points = vectors.filter(is_valid).groupBy("copy_key", "embedding")
    points = points.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    points = written_table(points.withColumn("point", monotonically_increasing_id()))
    axes = principal_axes(points)
    matches = written_table(
        _compare_tiles(
            _tile_pairs(points, axes[:, 0], threshold, tile_rows), axes, threshold
        )
    )

    edges = matches.select(col("point").alias("a"), col("reaches").alias("b")).filter(
        "a != b"
    )
    degrees = matches.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    linked_points = degrees.join(
        label_components(edges).withColumnRenamed("node", "point"), "point"
    )
    n_links = (zeroifnull("n_links") + col("copies") - 1).alias("n_links")
    members = points.join(linked_points, "point", "left").select(
        "copy_key",
        "first_id",
        n_links,
        coalesce("component", "point").alias("component"),
    )
    members = written_table(members.filter("n_links > 0"))
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = salted_join(members, component_ids, ["component"], "first_id").select(
        "copy_key", "n_links", "component_id"
    )
    result = salted_join(
        vectors.select("vec_id", "copy_key"),
        assignments,
        ["copy_key"],
        "vec_id",
        "left",
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized vectors as columns, ordered by decreasing eigenvalue.

    Only vectors of the most common dimension are used.
    """
    dimension, _ = most_common_dimension(vectors)

    def sum_second_moments(batches: Batches) -> Batches:
        total = np.zeros((dimension, dimension))
        for batch in filter(len, batches):
            _, unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
            total += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    common_dim_vectors = vectors.select("embedding").filter(
        size("embedding") == dimension
    )
    moment_sums = (
        common_dim_vectors.mapInArrow(sum_second_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    moments = np.zeros(dimension**2)
    moments[moment_sums[0].to_numpy()] = moment_sums[1].to_numpy()
    return np.ascontiguousarray(
        np.linalg.eigh(moments.reshape(dimension, dimension))[1][:, ::-1]
    )


def _tile_pairs(
    points: DataFrame, first_axis: np.ndarray, threshold: float, tile_rows: int
) -> DataFrame:
    """Replicate each point to every tile pair (``low``, ``high``) in which it could have a match.

    Tile boundaries come from each label's histogram along the first axis, and the points in a bin (``cell``) are
    hash-distributed over the tiles that the bin spans. Vectors whose dimension differs from the axis share one bin.
    """
    values = transform("embedding", lambda value: value.cast("double"))
    dot_product = aggregate(
        zip_with(values, lit(first_axis.tolist()), try_multiply), lit(0.0), try_add
    )
    projection = when(
        size("embedding") == len(first_axis),
        dot_product / aggregate(values, lit(0.0), hypot),
    )
    cell = floor(zeroifnull(projection) * _CELLS_PER_UNIT).alias("cell")
    group_key = struct("copy_key.label", size("embedding").alias("dimension")).alias(
        "space"
    )
    binned_points = written_table(
        points.select("point", "copies", "embedding", group_key, cell)
    )

    cell_radius = math.ceil(
        math.sqrt(max(2 - 2 * threshold, 0)) * _CELLS_PER_UNIT + _ROUNDING_TOLERANCE
    )
    cell_window = Window.partitionBy("space").orderBy("cell")
    histogram = binned_points.groupBy("space", "cell").agg(
        count("*").alias("count"), F.min("point").alias("point")
    )
    target_tile_size = ceil(
        F.sum("count").over(Window.partitionBy("space")) / FEW_TILES
    )
    capped_tile_size = least(
        target_tile_size, floor(TILE_VALUES / col("space.dimension"))
    )
    histogram = histogram.select(
        "space",
        "cell",
        "count",
        first("point").over(cell_window).alias("space_id"),
        greatest(capped_tile_size, lit(tile_rows)).alias("tile_rows"),
        *[
            zeroifnull(
                F.sum("count").over(
                    cell_window.rangeBetween(Window.unboundedPreceding, frame_end)
                )
            ).alias(name)
            for name, frame_end in {
                "before_reach": -cell_radius - 1,
                "before": -1,
                "through_reach": cell_radius,
            }.items()
        ],
    )
    tile_size = col("tile_rows")
    tile = floor((col("before") + pmod(xxhash64("point"), col("count"))) / tile_size)
    candidate_tiles = sequence(
        floor(col("before_reach") / tile_size),
        floor((col("through_reach") - 1) / tile_size),
    )
    tiled_points = salted_join(
        binned_points, histogram, ["space", "cell"], "point"
    ).select(
        "space_id",
        "point",
        "copies",
        "embedding",
        tile.alias("tile"),
        explode(candidate_tiles).alias("partner"),
    )
    tile_pair_cols = {
        "low": least("tile", "partner"),
        "high": greatest("tile", "partner"),
    }
    return tiled_points.withColumns(tile_pair_cols).drop("partner")


def _compare_tiles(
    tiled_points: DataFrame, axes: np.ndarray, threshold: float
) -> DataFrame:
    """Return each linked point's number of linked rows and its local component root, per tile pair."""

    def compare_batches(batches: Batches) -> Batches:
        for tile_pair in iter_groups(batches, "space_id", "low", "high"):
            left, right = (
                np.flatnonzero(pc.equal(tile_pair["tile"], tile_pair[side]))
                for side in ("low", "high")
            )
            copy_counts = tile_pair["copies"].to_numpy()
            indices = np.arange(len(tile_pair))
            n_links = np.zeros(len(tile_pair), np.int64)
            roots = indices
            comparator = EarlyStoppingComparator(
                to_matrix(tile_pair["embedding"]), axes, threshold
            )
            is_same_tile = tile_pair["low"][0] == tile_pair["high"][0]
            for strip in _iter_strips(left, right, is_same_tile):
                src, dst = comparator.links(*strip)
                src, dst = (
                    (src[src < dst], dst[src < dst]) if is_same_tile else (src, dst)
                )
                if len(src):
                    np.add.at(
                        n_links, np.append(src, dst), copy_counts[np.append(dst, src)]
                    )
                    roots = local_connected_components(
                        len(tile_pair), roots[src], roots[dst]
                    )[roots]
            output_cols = {
                "point": tile_pair["point"],
                "n_links": n_links,
                "reaches": tile_pair["point"].take(roots),
            }
            yield pa.record_batch(output_cols).filter(n_links > 0)

    by_tile_pair = repartition_and_sort(tiled_points, "space_id", "low", "high")
    return by_tile_pair.mapInArrow(
        compare_batches, "point long, n_links long, reaches long"
    )


def _iter_strips(
    left: np.ndarray, right: np.ndarray, is_same_tile: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the cross product of two tiles into CPU-cache-sized strips. A self-join needs only the upper triangle."""
    for row in range(0, len(left), _STRIP_ROWS):
        for column in range(row if is_same_tile else 0, len(right), _STRIP_COLUMNS):
            yield left[row : row + _STRIP_ROWS], right[column : column + _STRIP_COLUMNS]


class EarlyStoppingComparator:
    """Compares vectors with early stopping, using blocks of rotated dimensions and the suffix norm after each block."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray, threshold: float):
        _, self._directions = normalize_rows(vectors)
        self._threshold = threshold
        rotated = (
            self._directions @ axes
            if len(axes) == vectors.shape[1]
            else self._directions
        )
        blocks = np.array_split(rotated, _DIMENSION_STEPS, axis=1)
        block_ends = np.cumsum([block.shape[1] for block in blocks[:-1]])
        self._blocks = [block.astype(np.float32) for block in blocks[:-1]]
        self._suffix_norms = [
            np.linalg.norm(rotated[:, end:], axis=1).astype(np.float32)
            for end in block_ends
        ]

    def survivors(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows on each side that may still match a row on the other side after upper-bound pruning."""
        partial_dots = np.zeros((len(left), len(right)), np.float32)
        for block, suffix_norms in zip(self._blocks, self._suffix_norms):
            if not partial_dots.size:
                break
            partial_dots += block[left] @ block[right].T
            may_match = (
                partial_dots + np.outer(suffix_norms[left], suffix_norms[right])
                >= self._threshold - _ROUNDING_TOLERANCE
            )
            may_match &= left[:, None] != right
            left_mask = may_match.any(axis=1)
            right_mask = may_match.any(axis=0)
            left = left[left_mask]
            right = right[right_mask]
            partial_dots = partial_dots[left_mask][:, right_mask]
        return left, right

    def links(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of unpruned rows whose double-precision cosine similarity is at least the threshold."""
        left, right = self.survivors(left, right)
        left_idx, right_idx = np.nonzero(
            self._directions[left] @ self._directions[right].T >= self._threshold
        )
        return left[left_idx], right[right_idx]
