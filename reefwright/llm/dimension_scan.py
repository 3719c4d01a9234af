"""Scan one block of an inverted list, pruning candidates early from their first few dimensions.

Based on Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance
Comparison Operations" (2023). Under a random rotation, the first d of D dimensions account for about d / D of a
squared distance. To beat the current score, a candidate must lie within a known distance of the normalized query.
That hypothesis is rejected once the partial distance exceeds its bound by a factor of 1 + significance / sqrt(d).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reefwright.llm.vectors import normalize_rows

BLOCK_DIMENSIONS = 16

_ROUNDING_TOLERANCE = 1e-4
_SPARSE_FRACTION = 1 / 32


def to_column_blocks(
    unit_vectors: np.ndarray, rotation: np.ndarray
) -> list[np.ndarray]:
    """Rotate unit vectors and split them into contiguous blocks of dimensions."""
    rotated = unit_vectors @ rotation
    return [
        rotated[:, i : i + BLOCK_DIMENSIONS].astype("<f4")
        for i in range(0, len(rotation), BLOCK_DIMENSIONS)
    ]


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors with their ids, stored both in their original form and as column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: Sequence[np.ndarray]

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the vectors at ``indices``."""
        return Vectors(
            self.ids[indices],
            self.originals[indices],
            [block[indices] for block in self.blocks],
        )


class TopKNeighbours:
    """The running top ``k`` candidates per query. The k-th best score raises the pruning threshold for later blocks."""

    def __init__(self, queries: Vectors, min_scores: np.ndarray, k: int):
        self._queries = queries
        self._floors = min_scores
        self._k = k
        self._ids, self._scores = _empty_top_k(len(min_scores), k)

    def scan(
        self, query_rows: np.ndarray, candidates: Vectors, significance: float
    ) -> None:
        """Score a block of candidates against the queries at ``query_rows`` and update their top ``k``."""
        min_scores = np.fmax(self._floors[query_rows], self._scores[query_rows, -1])
        ids, scores = _top_k_candidates(
            self._queries.take(query_rows),
            min_scores,
            candidates,
            self._k,
            significance,
        )
        ids = np.hstack([self._ids[query_rows], ids])
        scores = np.hstack([self._scores[query_rows], scores])
        top_k = np.lexsort([ids, -scores])[:, : self._k]
        self._ids[query_rows], self._scores[query_rows] = np.take_along_axis(
            ids, top_k, 1
        ), np.take_along_axis(scores, top_k, 1)

    def pairs(self) -> list[np.ndarray]:
        """Return the query ids, candidate ids and exact inner products."""
        is_found = ~np.isnan(self._scores)
        return [
            self._queries.ids[np.nonzero(is_found)[0]],
            self._ids[is_found],
            self._scores[is_found],
        ]


def compute_pruned_cosines(
    queries: Vectors, candidates: Vectors, min_cosines: np.ndarray, significance: float
) -> np.ndarray:
    """Return pairwise cosine similarities, with ``-inf`` for pairs pruned as unlikely to reach ``min_cosines``."""
    n_dims, n_scanned = queries.originals.shape[1], 0
    max_sq_distances = (2 - 2 * min_cosines.clip(-2, 2) + _ROUNDING_TOLERANCE).astype(
        np.float32
    )
    max_sq_distances[min_cosines <= -1] = np.inf
    sq_distances = np.zeros_like(max_sq_distances)
    is_active = queries.ids[:, None] != candidates.ids
    for left, right in zip(queries.blocks, candidates.blocks):
        if np.count_nonzero(is_active) < _SPARSE_FRACTION * is_active.size:
            rows, columns = np.nonzero(is_active)
            sq_distances[rows, columns] += np.square(left[rows] - right[columns]).sum(
                axis=1
            )
        else:
            sq_distances += (
                np.square(left).sum(axis=1)[:, None]
                + np.square(right).sum(axis=1)
                - 2 * left @ right.T
            )
        n_scanned += left.shape[1]
        is_active &= sq_distances <= max_sq_distances * min(
            1.0, n_scanned / n_dims * (1 + significance / n_scanned**0.5) ** 2
        )
    return np.where(is_active, 1 - sq_distances / 2, -np.inf)


def _empty_top_k(n_queries: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Allocate ``k`` ids and ``k`` scores per query. Empty slots have a NaN score, which sorts last."""
    return np.zeros((n_queries, k), np.int64), np.full((n_queries, k), np.nan)


def _top_k_candidates(
    queries: Vectors,
    min_scores: np.ndarray,
    candidates: Vectors,
    k: int,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and exact inner products of each query's top ``k`` candidates that reach its minimum score."""
    norm_products = np.outer(
        normalize_rows(queries.originals)[0], normalize_rows(candidates.originals)[0]
    ).clip(np.finfo(float).tiny)
    cosines = compute_pruned_cosines(
        queries, candidates, min_scores[:, None] / norm_products, significance
    )
    is_shortlisted = cosines > -np.inf
    if len(candidates.ids) > k:
        kth_lower_bound = np.partition(
            (cosines - _ROUNDING_TOLERANCE) * norm_products, -k, axis=1
        )[:, -k, None]
        is_shortlisted &= (
            cosines + _ROUNDING_TOLERANCE
        ) * norm_products >= kth_lower_bound
    rows, columns = np.nonzero(is_shortlisted)

    # Sum in dimension order so that identical vectors get exactly the same score, regardless of their block.
    scores = np.zeros(len(rows))
    for left, right in zip(queries.originals.T, candidates.originals.T):
        scores += left[rows] * right[columns]
    order = np.lexsort([candidates.ids[columns], -scores, rows])
    ranks = np.arange(len(rows)) - rows.searchsorted(rows)
    is_top_k = (ranks < k) & (scores[order] >= min_scores[rows])
    slots = (rows[is_top_k], ranks[is_top_k])
    selected = order[is_top_k]
    top_ids, top_scores = _empty_top_k(len(min_scores), k)
    top_ids[slots], top_scores[slots] = (
        candidates.ids[columns[selected]],
        scores[selected],
    )
    return top_ids, top_scores
