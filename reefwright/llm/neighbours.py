"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index with early termination.

Rows are excluded if their id or vector is null, if the vector is zero or has a null or non-finite component, or
if its dimension is not the most common one in the table. Rows are deduplicated by id, keeping the lexicographically
smallest vector. Ties are broken by the smaller id. An empty table yields no rows, and other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    desc,
    explode,
    floor,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    substring,
    xxhash64,
)

from reefwright.llm.batches import Batches, Ragged, lengths_to_offsets
from reefwright.llm.dimension_scan import TopKNeighbours, Vectors, to_column_blocks
from reefwright.llm.vectors import (
    is_valid_embedding,
    to_matrix,
    normalize_rows,
    most_common_dimension,
)
from reefwright.operators.skew import repartition_by_keys
from reefwright.sources.scratch import written_table

BLOCK_VECTORS, SHARD_QUERIES = 2048, 8192
"""Approximate number of vectors and queries a task processes at a time, regardless of list size or query skew."""

SHELF_BLOCKS, FEW_SHELVES = 8, 64
"""Approximate maximum of full blocks per list group (``shelf``), and the group count below which groups shrink."""

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_ROWS_PER_BATCH = 256
_K_MEANS_ITERATIONS = 12
_FIRST_PASS_FRACTION = 1 / 8


@dataclass(frozen=True)
class VectorIndex:
    """IVF index that assigns each vector to its nearest centroid's list. Each ``blocks`` row is a chunk of one list."""

    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    vectors: DataFrame
    blocks: DataFrame


def build_index(
    embeddings: DataFrame,
    max_lists: int = 4096,
    sample_per_list: int = 64,
    seed: int = 0,
) -> VectorIndex:
    """Build an index of about sqrt(n) inverted lists, fitting the centroids on ``sample_per_list`` vectors per list."""
    valid_df = written_table(_clean_embeddings(embeddings))
    dimension, n_vectors = most_common_dimension(valid_df)
    valid_df = valid_df.filter(size("embedding") == dimension)
    n_lists = min(math.isqrt(n_vectors), max_lists)
    sample = (
        _sample(valid_df, n_vectors, n_lists * sample_per_list)
        .toArrow()
        .sort_by("draw")
    )
    centroids = (
        _fit_centroids(to_matrix(sample["embedding"]), n_lists)
        if n_lists
        else np.ones((1, dimension), "f4")
    )
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimension, dimension))
    )
    vector_type = valid_df.schema["embedding"].dataType.simpleString()

    def assign_lists(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            list_ids = _centroid_similarities(
                to_matrix(batch["embedding"]), centroids
            ).argmax(axis=1)
            yield batch.append_column("list", pa.array(list_ids))

    def pack_block(rows: pa.Table) -> pa.Table:
        blocks = to_column_blocks(
            normalize_rows(to_matrix(rows["embedding"]))[1], rotation
        )
        ids = rows["vec_id"].combine_chunks()
        values = rows["embedding"].combine_chunks().flatten()
        arrays = [
            pa.ListArray.from_arrays([0, len(array)], array) for array in (ids, values)
        ]
        columns = [
            rows["list"][:1],
            rows["block"][:1],
            *arrays,
            pa.array([[block.tobytes() for block in blocks]]),
        ]
        return pa.table(columns, ["list", "block", "ids", "originals", "columns"])

    vectors = written_table(
        valid_df.mapInArrow(
            assign_lists, f"vec_id long, embedding {vector_type}, list long"
        )
    )
    sizes = _count_rows_per_list("list", vectors, len(centroids))
    salted_df = vectors.withColumn(
        "block", pmod(xxhash64("vec_id"), _n_parts("list", sizes, BLOCK_VECTORS))
    )
    schema = f"list long, block long, ids array<long>, originals {vector_type}, columns array<binary>"
    blocks = (
        repartition_by_keys(salted_df, "list", "block")
        .groupBy("list", "block")
        .applyInArrow(pack_block, schema)
    )
    return VectorIndex(rotation, centroids, sizes, vectors, written_table(blocks))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    significance: float = 2.1,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id, rank, vec_id, score``.

    A query never matches its own id. It probes its ``n_probes`` nearest lists, or more if those hold too few
    vectors. The closest lists are scanned first, and the current ``k``-th best score is the pruning threshold for
    the remaining candidates. A larger ``significance`` prunes later and with higher confidence. Scores are exact
    and computed on the original vectors.
    """
    centroids = index.centroids
    sizes = index.list_sizes
    queries = _clean_embeddings(queries).filter(
        size("embedding") == len(index.rotation)
    )

    def add_probe_masks(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            order = _probe_order(to_matrix(batch["embedding"]), centroids)
            rank = np.arange(len(centroids))
            non_empty = sizes[order] > 0
            is_first = (sizes[order].cumsum(axis=1) - sizes[order] <= k) | (
                rank < n_probes * _FIRST_PASS_FRACTION
            )
            for name, probed in (
                ("first", is_first & non_empty),
                ("later", ~is_first & non_empty & (rank < n_probes)),
            ):
                masks = np.zeros(order.shape, np.uint8)
                np.put_along_axis(masks, order, probed, axis=1)
                batch = batch.append_column(
                    name, pa.array(map(bytes, masks), pa.binary())
                )
            yield batch

    vector_type = queries.schema["embedding"].dataType.simpleString()
    routed_df = queries.mapInArrow(
        add_probe_masks,
        f"vec_id long, embedding {vector_type}, first binary, later binary",
    )
    routed_df = written_table(routed_df).withColumnRenamed("vec_id", "query_id")
    no_threshold_df = routed_df.withColumn("floor", lit(-math.inf))
    first_pass_df = written_table(
        _rank_top_k(_scan(index, no_threshold_df, "first", k, significance), k)
    )
    thresholds_df = first_pass_df.filter(col("rank") == k).select(
        "query_id", col("score").alias("floor")
    )
    second_pass_df = _scan(
        index, routed_df.join(thresholds_df, "query_id"), "later", k, significance
    )
    return _rank_top_k(first_pass_df.drop("rank").unionByName(second_pass_df), k)


def probes_for_recall(
    index: VectorIndex, queries: DataFrame, k: int, recall: float, n_trials: int = 256
) -> int:
    """Estimate the minimum number of probes that reaches the target ``recall`` of the true ``k`` nearest neighbours.

    The ground truth is computed by brute force, scoring a sample of ``n_trials`` queries against every indexed vector.
    """
    valid_df = _clean_embeddings(queries).filter(
        size("embedding") == len(index.rotation)
    )
    trials = valid_df.orderBy(xxhash64(lit(1), "vec_id")).limit(n_trials).toArrow()
    if not len(trials):
        return 1
    ids = trials["vec_id"].to_numpy()
    vectors = to_matrix(trials["embedding"])

    def find_exact_top_k(batches: Batches) -> Batches:
        scores = np.empty((len(ids), 0))
        lists = np.empty((len(ids), 0), np.int64)
        for batch in _slice_batches(batches):
            sims = vectors @ to_matrix(batch["embedding"]).T
            sims[ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            scores = np.hstack([scores, sims])
            lists = np.hstack([lists, np.broadcast_to(batch["list"], sims.shape)])
            top_k = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
            scores = np.take_along_axis(scores, top_k, 1)
            lists = np.take_along_axis(lists, top_k, 1)
        not_self = scores > -np.inf
        yield pa.record_batch(
            {
                "trial": np.nonzero(not_self)[0],
                "list": lists[not_self],
                "score": scores[not_self],
            }
        )

    candidates_df = index.vectors.mapInArrow(
        find_exact_top_k, "trial long, list long, score double"
    )
    rank = row_number().over(Window.partitionBy("trial").orderBy(desc("score"), "list"))
    ground_truth = (
        candidates_df.withColumn("rank", rank).filter(col("rank") <= k).toArrow()
    )
    probe_rank_by_list = _probe_order(vectors, index.centroids).argsort(axis=1)
    probe_ranks = probe_rank_by_list[
        ground_truth["trial"].to_numpy(), ground_truth["list"].to_numpy()
    ]
    return (
        1 + int(np.quantile(probe_ranks, recall, method="higher"))
        if len(probe_ranks)
        else 1
    )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & is_valid_embedding(col("embedding"))
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _sample(vectors: DataFrame, n_vectors: int, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` rows, filtering before the sort so that each task sends only its share."""
    hashed_df = vectors.withColumn(
        "draw", pmod(xxhash64(lit(2), "vec_id"), 2**53) / 2**53
    )
    return (
        hashed_df.filter(col("draw") * n_vectors < 2 * sample_size)
        .orderBy("draw")
        .limit(sample_size)
    )


def _slice_batches(batches: Batches) -> Batches:
    return (
        batch.slice(i, _ROWS_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _centroid_similarities(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return normalize_rows(vectors)[1].astype(np.float32) @ centroids.T


def _probe_order(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(
        -_centroid_similarities(vectors, centroids), axis=1, kind="stable"
    )


def _fit_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Run spherical k-means, initialized with the first distinct unit vectors of a shuffled sample."""
    unit_vecs = normalize_rows(sample)[1].astype(np.float32)
    unit_vecs = unit_vecs[np.sort(np.unique(unit_vecs, axis=0, return_index=True)[1])]
    centroids = unit_vecs[:n_lists].copy()
    chunks = np.array_split(unit_vecs, -(-len(unit_vecs) // _ROWS_PER_BATCH))
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums,
            np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]),
            unit_vecs,
        )
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_rows(sums[is_nonzero])[1]
    return centroids


def _count_rows_per_list(list_col: str, rows: DataFrame, n_lists: int) -> np.ndarray:
    """Count the rows for each list id in ``list_col``."""
    counts = rows.groupBy(list_col).count().toArrow()
    result = np.zeros(n_lists, np.int64)
    result[counts[list_col].to_numpy()] = counts["count"].to_numpy()
    return result


def _value_at(index_col: str, values: np.ndarray) -> Column:
    return get(lit(values), col(index_col).cast("int"))


def _n_parts(list_col: str, counts: np.ndarray, rows_per_part: int) -> Column:
    """Return the number of parts to split the list in ``list_col`` into, given the row count of each list."""
    return _value_at(list_col, np.maximum(-(-counts // rows_per_part), 1))


def group_small_lists(list_sizes: np.ndarray, vectors_per_group: int) -> np.ndarray:
    """Return each list's group id, which is the id of the first list in its group.

    Adjacent small lists are coalesced into one group, and a large list gets its own.
    """
    buckets = lengths_to_offsets(list_sizes)[:-1] // vectors_per_group
    is_group_start = (np.diff(buckets, prepend=-1) > 0) | (
        list_sizes > vectors_per_group
    )
    return np.maximum.accumulate(np.arange(len(list_sizes)) * is_group_start)


def _scan(
    index: VectorIndex, queries: DataFrame, mask_col: str, k: int, significance: float
) -> DataFrame:
    """Return each query's top ``k`` candidates above its score threshold (``floor``) per list group (``shelf``).

    Only lists whose byte in ``mask_col`` is 1 are scanned. A query is shuffled once per group, however many of the
    group's lists it probes. To limit skew, a large group is split into parts, and a frequently probed group is
    replicated to each shard of its queries.
    """
    rotation = index.rotation
    sizes = index.list_sizes
    keys = ["shelf", "part", "shard"]

    def scan_group(probes: pa.Table, blocks: pa.Table) -> pa.Table:
        if not len(probes):
            return _RESULT_SCHEMA.empty_table()
        matrix = to_matrix(probes["embedding"])
        query_vectors = Vectors(
            probes["query_id"].to_numpy(),
            matrix,
            to_column_blocks(normalize_rows(matrix)[1], rotation),
        )
        top_k = TopKNeighbours(query_vectors, probes["floor"].to_numpy(), k)
        masks = Ragged.from_arrow(probes["probed"].combine_chunks()).values.reshape(
            len(probes), -1
        )
        # Thresholds rise from block to block, so a retried task must scan the blocks in the same order.
        blocks = blocks.sort_by([("list", "ascending"), ("block", "ascending")])
        for list_idx, candidates in zip(
            blocks["list"].to_numpy() - blocks["shelf"].to_numpy(),
            _unpack_blocks(blocks),
        ):
            query_rows = np.flatnonzero(masks[:, list_idx])
            for i in range(0, len(query_rows), _ROWS_PER_BATCH):
                top_k.scan(
                    query_rows[i : i + _ROWS_PER_BATCH], candidates, significance
                )
        return pa.table(top_k.pairs(), schema=_RESULT_SCHEMA)

    part_blocks = int(
        np.clip(sizes.sum() // (FEW_SHELVES * BLOCK_VECTORS), 1, SHELF_BLOCKS)
    )
    groups = group_small_lists(sizes, part_blocks * BLOCK_VECTORS)
    mask = substring(
        mask_col,
        col("shelf").cast("int") + 1,
        _value_at("shelf", np.bincount(groups)).cast("int"),
    )
    probes = (
        queries.withColumn("shelf", explode(lit(np.unique(groups))))
        .select("query_id", "embedding", "floor", "shelf", mask.alias("probed"))
        .filter(contains("probed", lit(b"\x01")))
    )
    query_counts = _count_rows_per_list("shelf", probes, len(sizes))
    n_shards = _n_parts("shelf", query_counts, SHARD_QUERIES)
    n_parts = _n_parts("shelf", sizes, part_blocks * BLOCK_VECTORS)
    probes = probes.withColumn("shard", pmod(xxhash64("query_id"), n_shards))
    probes = probes.withColumn("part", explode(sequence(lit(0), n_parts - 1)))
    blocks = (
        index.blocks.withColumns(
            {
                "shelf": _value_at("list", groups),
                "part": floor(col("block") / part_blocks),
            }
        )
        .filter(col("shelf").isin(np.flatnonzero(query_counts).tolist()))
        .withColumn("shard", explode(sequence(lit(0), n_shards - 1)))
    )
    cogrouped = (
        repartition_by_keys(probes, *keys)
        .groupBy(*keys)
        .cogroup(repartition_by_keys(blocks, *keys).groupBy(*keys))
    )
    return cogrouped.applyInArrow(
        scan_group, "query_id long, vec_id long, score double"
    )


def _unpack_blocks(blocks: pa.Table) -> Iterator[Vectors]:
    for ids, originals, columns in zip(
        blocks["ids"], blocks["originals"], blocks["columns"]
    ):
        rotated = [
            np.frombuffer(values.as_buffer(), "<f4").reshape(len(ids), -1)
            for values in columns.values
        ]
        yield Vectors(
            ids.values.to_numpy(),
            originals.values.to_numpy().astype(float).reshape(len(ids), -1),
            rotated,
        )


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
