"""Chosen Path trees for finding similar sets without an all-pairs comparison.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is represented
by a MinHash signature. Each branch of a node samples a few signature positions using the node's hash, and routes
each set to the child keyed by its tokens at those positions. Two sets at the similarity threshold that share a
node are expected to share more than one of its children, so they collide at any depth with constant probability,
while less similar sets separate quickly. Independent trees boost that probability to the target recall.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from reefwright.llm.batches import (
    Batches,
    Ragged,
    group_offsets,
    align_batches_to_groups,
)
from reefwright.llm.frames import prepare_lookup, repartition_and_sort
from reefwright.llm.graph import local_connected_components
from reefwright.llm.words import compute_minhash_signatures
from reefwright.sources.scratch import written_table

SIGNATURE_TOKENS = 128
LEAF_SETS = 256

_TOKEN_DTYPE = np.dtype("<u2")
_TOKENS_PER_BRANCH = 3
_SHARED_CHILDREN = 1.8


def compute_signatures(sets: Ragged) -> Ragged:
    """Compute the MinHash signature of each set. An empty set gets an empty signature."""
    is_non_empty = sets.lengths > 0
    min_hashes = compute_minhash_signatures(
        Ragged.of_lengths(sets.values, sets.lengths[is_non_empty]), SIGNATURE_TOKENS
    )
    return Ragged.of_lengths(
        min_hashes.astype(_TOKEN_DTYPE).ravel(), is_non_empty * SIGNATURE_TOKENS
    )


@dataclass(frozen=True)
class Forest:
    """Parameters of a Chosen Path forest.

    A node is dense if it would route more than a ``crowd_share`` fraction of its sets to a single child. The
    similarity of its sets is then close to the threshold, so it is not split. Two sets in a leaf are a candidate
    pair if their signatures match in at least ``least_agreement`` positions.
    """

    n_trees: int
    n_branches: int
    crowd_share: float
    least_agreement: int

    @staticmethod
    def for_recall(threshold: float, recall: float, n_sets: int) -> "Forest":
        """Return the smallest forest that achieves ``recall`` for pairs exactly at ``threshold``, at worst-case depth."""
        if not (0.5 <= threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must be from 0.5 to 1, and the recall between 0 and 1"
            )
        n_branches = math.ceil(_SHARED_CHILDREN / threshold**_TOKENS_PER_BRANCH)
        max_child_fraction = (0.9 * threshold) ** _TOKENS_PER_BRANCH
        max_depth = 1 + max(
            0, math.ceil(math.log(LEAF_SETS / max(n_sets, 1), max_child_fraction))
        )

        match_counts = np.arange(SIGNATURE_TOKENS + 1)
        binomial_coefs = np.array(
            [math.comb(SIGNATURE_TOKENS, n) for n in match_counts], float
        )
        match_pmf = (
            binomial_coefs
            * threshold**match_counts
            * (1.0 - threshold) ** match_counts[::-1]
        )
        min_matches = int(match_pmf.cumsum().searchsorted((1 - recall) / 1000))
        collision_prob = (match_counts / SIGNATURE_TOKENS) ** _TOKENS_PER_BRANCH * (
            match_counts >= min_matches
        )
        miss_prob = 0
        for _ in range(max_depth):
            miss_prob = (1 - collision_prob * (1 - miss_prob)) ** n_branches
        n_trees = 1
        while match_pmf @ miss_prob**n_trees > 1 - recall:
            n_trees += 1
        return Forest(n_trees, n_branches, max_child_fraction, min_matches)


def candidate_clusters(signatures: DataFrame, n_sets: int, forest: Forest) -> DataFrame:
    """Return ``cluster, set_id`` for sets that share a node and may be similar.

    ``signatures`` is a materialized table of ``set_id, signature``. A cluster is identified by its smallest
    ``set_id``. All trees are built together, one level per pass. Nodes with up to ``LEAF_SETS`` sets are compared
    exhaustively, and a dense node (see ``Forest``) of any size becomes a single cluster without comparison.
    """
    roots = signatures.withColumn(
        "node", explode(sequence(lit(1).cast("long"), lit(forest.n_trees)))
    )
    children = _expand_nodes(roots, forest)
    level = _join_node_members(
        children, _filter_shared_nodes(children.select("node", "set_id"))
    )
    # Most sets share no first-level node with another set, so drop them to avoid shuffling their signatures.
    signatures = written_table(
        signatures.join(
            prepare_lookup(level.select("set_id").distinct()), "set_id", "semi"
        )
    )

    is_leaf = col("size") <= LEAF_SETS
    leaves = [level.filter(is_leaf)]
    dense_clusters = []
    while not (frontier := level.filter(~is_leaf)).isEmpty():
        children = _expand_nodes(
            _with_signatures(frontier, signatures),
            forest,
            col("size").alias("parent_size"),
        )
        nodes = written_table(_filter_shared_nodes(children))
        dense_parents = prepare_lookup(
            nodes.filter(col("size") > forest.crowd_share * col("parent_size")).select(
                "parent"
            )
        )
        dense_clusters.append(
            frontier.join(dense_parents, col("node") == col("parent"), "semi").select(
                "smallest", "set_id"
            )
        )
        level = _join_node_members(
            children, nodes.join(dense_parents, "parent", "anti")
        )
        leaves.append(level.filter(is_leaf))

    leaf_signatures = _with_signatures(
        reduce(DataFrame.union, leaves), signatures
    ).drop("size")
    return reduce(
        DataFrame.union,
        dense_clusters,
        _compare_leaves(leaf_signatures, forest.least_agreement),
    )


def _with_signatures(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Attach signatures to node members.

    A set appears in a few nodes of every tree, so its nodes are aggregated before the shuffle to join it only once.
    """
    nodes_by_set = members.groupBy("set_id").agg(
        collect_list(struct("node", "size")).alias("places")
    )
    return nodes_by_set.join(signatures, "set_id").select(
        "set_id", "signature", inline("places")
    )


def _expand_nodes(members: DataFrame, forest: Forest, *extra_cols: Column) -> DataFrame:
    branches = members.withColumn(
        "branch", explode(sequence(lit(1), lit(forest.n_branches)))
    )
    positions = [
        pmod(xxhash64("node", "branch", lit(n)), SIGNATURE_TOKENS)
        for n in range(_TOKENS_PER_BRANCH)
    ]
    tokens = [
        substring(
            "signature",
            (pos * _TOKEN_DTYPE.itemsize + 1).cast("int"),
            _TOKEN_DTYPE.itemsize,
        )
        for pos in positions
    ]
    child_id = xxhash64("node", "branch", *tokens)
    return branches.select(
        child_id.alias("node"), "set_id", col("node").alias("parent"), *extra_cols
    )


def _filter_shared_nodes(children: DataFrame) -> DataFrame:
    """Return the nodes with at least two sets, deduplicating sibling leaves that have identical members."""
    parent_cols = children.drop("node", "set_id").columns
    nodes = children.groupBy("node", *parent_cols).agg(
        count("*").alias("size"),
        F.min("set_id").alias("smallest"),
        bit_xor(xxhash64("set_id")).alias("members"),
    )
    dedup_key = (
        when(col("size") <= LEAF_SETS, col("members"))
        .otherwise(col("node"))
        .alias("identity")
    )
    shared_nodes = nodes.filter(col("size") > 1).groupBy(
        dedup_key, "size", "smallest", *parent_cols
    )
    return shared_nodes.agg(F.min("node").alias("node"))


def _join_node_members(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node, set_id, size, smallest``. If the join shuffles, AQE splits skewed nodes across tasks."""
    node_lookup = prepare_lookup(nodes.select("node", "size", "smallest"))
    return written_table(children.select("node", "set_id").join(node_lookup, "node"))


def _compare_leaves(leaves: DataFrame, min_matches: int) -> DataFrame:
    def compare_batches(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, "node"):
            signatures = Ragged.from_arrow(
                batch["signature"], _TOKEN_DTYPE
            ).values.reshape(-1, SIGNATURE_TOKENS)
            roots = local_connected_components(
                len(batch),
                *_find_candidate_pairs(
                    signatures, group_offsets(batch, "node"), min_matches
                ),
            )
            members = pa.record_batch(
                {"cluster": batch["set_id"].take(roots), "set_id": batch["set_id"]}
            )
            yield members.filter(np.bincount(roots)[roots] > 1)

    sorted_leaves = repartition_and_sort(leaves, "node").sortWithinPartitions(
        "node", "set_id"
    )
    return sorted_leaves.mapInArrow(compare_batches, "cluster long, set_id long")


def _find_candidate_pairs(
    signatures: np.ndarray, leaf_offsets: np.ndarray, min_matches: int
) -> np.ndarray:
    """Return the row pairs within each leaf whose signatures match in at least ``min_matches`` positions.

    Each iteration compares the rows ``lag`` apart, vectorized across all leaves.
    """
    rows = np.arange(len(signatures))
    leaf_end = np.repeat(leaf_offsets[1:], np.diff(leaf_offsets))
    pairs = [np.empty((2, 0), np.int64)]
    for lag in range(1, np.diff(leaf_offsets).max()):
        rows = rows[rows + lag < leaf_end[rows]]
        matched_rows = rows[
            np.count_nonzero(signatures[rows] == signatures[rows + lag], axis=1)
            >= min_matches
        ]
        pairs.append(np.stack([matched_rows, matched_rows + lag]))
    return np.hstack(pairs)
