"""Near-duplicate detection: Chosen Path trees generate candidates, which are verified on their full shingle sets.

Words are split on ASCII whitespace, with A-Z lowercased. Each document is represented by the set of distinct
shingles in its full text, each hashed to 64 bits; a text with fewer words than a shingle yields one shingle.
A null, empty or blank text has an empty set and never matches another document.

Documents with identical sets are collapsed before comparison. Every row is treated as a separate document,
including duplicate rows and rows with a null or shared id; a component's id is null only if all its ids are.
Empty input produces no rows, and other columns never affect matching, regardless of their names.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reefwright.llm.batches import Batches, Ragged, iter_groups, iter_text_batches
from reefwright.llm.chosen_path import Forest, candidate_clusters, compute_signatures
from reefwright.llm.frames import (
    join_wide,
    to_keyed_rows,
    row_key,
    repartition_and_sort,
    select_texts,
)
from reefwright.llm.graph import label_components, local_connected_components
from reefwright.llm.words import Words, distinct, hash_shingles
from reefwright.operators.skew import salted_join
from reefwright.sources.scratch import written_table

BLOCK_SETS, BLOCK_SHINGLES = 256, 2**20
"""Approximate maximum number of sets and shingles per block. A task compares one or two blocks at a time."""

_FEW_BLOCKS = 8
_BATCH_BYTES = 2**19
_SHINGLES_PER_CHUNK = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingles is at least ``threshold``, compared exactly.

    ``recall`` is the minimum probability of finding a pair exactly at the threshold, regardless of tree depth.
    Most pairs collide at the first level, where the probability is much higher.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999

    def sets(self, texts: Ragged) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text."""
        return distinct(
            hash_shingles(Words.between_spaces(texts).hashes(), self.shingle_words)
        )

    def classes(self, sets: Ragged) -> np.ndarray:
        """Label each set in a small batch of non-empty sets with the lowest index in its connected component."""
        intersection = _intersection_sizes(sets)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        union = sets.lengths[:, None] + sets.lengths - intersection
        return local_connected_components(
            len(sets),
            *np.nonzero(
                intersection * threshold.denominator >= union * threshold.numerator
            ),
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per row. A component's id is its smallest ``doc_id``."""
    rows = _assign_clusters(docs, similarity)
    rows = rows.select(
        "key.doc_id",
        "n_shingles",
        coalesce("keeper.doc_id", "key.doc_id").alias("component_id"),
    )
    return rows.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate component, preserving all columns."""
    duplicates = _assign_clusters(docs, similarity).filter(col("class_rows") > 1)
    key_counts = duplicates.groupBy(
        "key", (col("key") == col("keeper")).alias("stays")
    ).count()
    duplicate_keys = written_table(
        key_counts.filter(~col("stays") | (col("count") > 1)).select("key", "stays")
    )
    rows = to_keyed_rows(docs)
    unique_rows = join_wide(rows, duplicate_keys, "anti").select("row.*")
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_rows
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(col("row").cast("string"))
    )
    return unique_rows.union(
        join_wide(rows, tied_keys)
        .withColumn("nth", row_number)
        .filter("nth = 1")
        .select("row.*")
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``key, n_shingles`` per row, plus its component's ``keeper`` key and ``class_rows`` (null for singletons)."""
    rows = written_table(_compute_sketches(docs, similarity))
    sort_key = struct(isnull("key.doc_id").alias("has_no_id"), "key")
    sets = rows.filter(col("n_shingles") > 0).groupBy(
        "fingerprint", "n_shingles", "signature"
    )
    sets = sets.agg(F.min(sort_key).alias("first"), count("*").alias("n_rows"))
    sets = written_table(sets.withColumn("set_id", monotonically_increasing_id()))

    n_sets = sets.count()
    forest = Forest.for_recall(similarity.threshold, similarity.recall, n_sets)
    members = _build_candidate_groups(
        candidate_clusters(sets.select("set_id", "signature"), n_sets, forest), sets
    )
    components = label_components(_verify_candidates(members, docs, similarity))

    labeled = sets.join(components, col("set_id") == col("node"), "left")
    labeled = labeled.filter(col("node").isNotNull() | (col("n_rows") > 1))
    component_id = coalesce("component", "set_id").alias("id")
    labeled = written_table(
        labeled.select("fingerprint", "first", "n_rows", component_id)
    )
    component_stats = labeled.groupBy("id").agg(
        F.min("first")["key"].alias("keeper"), F.sum("n_rows").alias("class_rows")
    )
    assignments = salted_join(labeled, component_stats, ["id"], "fingerprint").select(
        "fingerprint", "keeper", "class_rows"
    )
    return salted_join(
        rows.drop("signature"), assignments, ["fingerprint"], "key", "left"
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Batches) -> Batches:
        for batch, texts in iter_text_batches(batches, _BATCH_BYTES):
            sets = similarity.sets(texts)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": sets.lengths,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))
                    ],
                    "signature": compute_signatures(sets).to_arrow(),
                }
            )

    schema = "key struct<doc_id long, content long>, n_shingles long, fingerprint binary, signature binary"
    return select_texts(docs, row_key(docs).alias("key")).mapInArrow(
        sketch_partition, schema
    )


def _build_candidate_groups(clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``group, set_id, meetings, key, n_shingles`` for the sets that need an exact comparison.

    The trees produce heavily overlapping clusters. Each is merged into the lowest-id cluster containing its own
    lowest-id set, so each text is shuffled about once, but long chains of clusters never collapse into one group.
    """
    clusters = written_table(clusters.groupBy("cluster", "set_id").count())
    cluster_groups = (
        clusters.groupBy("set_id")
        .agg(F.min("cluster").alias("group"))
        .withColumnRenamed("set_id", "cluster")
    )
    members = (
        salted_join(clusters, cluster_groups, ["cluster"], "set_id")
        .repartition("set_id")
        .groupBy("group", "set_id")
    )
    sizes = sets.select("set_id", "first.key", "n_shingles")
    return written_table(
        members.agg(F.sum("count").alias("meetings")).join(sizes, "set_id")
    )


def _verify_candidates(
    members: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``a, b`` that yield the same components as an all-pairs comparison within each group.

    A large group is hash-partitioned into blocks, and each block is compared together with the group's anchor,
    the set with the most collisions. This fully resolves a group of near duplicates in linear time. Only the
    unmatched sets (``stray``), which are not connected to the anchor, are then compared with the other blocks.
    If there are many, their rare shingles are first used to prune those that cannot match.
    """
    candidate_keys = written_table(members.select("key", "set_id").distinct())
    texts = join_wide(
        select_texts(docs, row_key(docs).alias("key")), candidate_keys
    ).select("set_id", "text")
    texts = written_table(texts.dropDuplicates(["set_id"]))

    anchor = F.max(struct("meetings", "set_id"))["set_id"].alias("anchor")
    groups = members.groupBy("group").agg(
        _n_blocks(lit(True)).alias("n_blocks"), anchor
    )
    is_anchor = col("set_id") == col("anchor")
    blocks = when(is_anchor, sequence(lit(0), col("n_blocks") - 1)).otherwise(
        array(_block_id("n_blocks"))
    )
    block_members = salted_join(members, groups, ["group"], "set_id").select(
        "group",
        "set_id",
        explode(blocks).alias("block"),
        (is_anchor & (col("n_blocks") > 1)).alias("is_anchor"),
    )
    compared = written_table(
        _compare_blocks(block_members, texts, ["block"], similarity)
    )
    if n_unmatched := compared.filter("stray").count():
        unresolved = written_table(
            compared.dropna(subset="stray").drop("reaches").distinct()
        )
        if n_unmatched > _FEW_BLOCKS * BLOCK_SETS:
            rare_counts = written_table(
                _count_rare_shingles(unresolved, texts, similarity)
            )
            shared_rare = rare_counts.filter("n_holders > 1").withColumn(
                "is_anchor", lit(False)
            )
            compared = compared.unionByName(
                _compare_blocks(shared_rare, texts, ["circle"], similarity)
            )
            unresolved = _filter_linkable_by_common_shingles(
                unresolved, rare_counts, similarity.threshold
            )
        compared = compared.unionByName(
            _compare_blocks(
                _stray_tiles(unresolved), texts, ["low", "high"], similarity
            )
        )
    return compared.select(col("set_id").alias("a"), col("reaches").alias("b")).filter(
        "a != b"
    )


def _count_rare_shingles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each set's rare shingles by posting list, returning ``group, set_id, circle, n_holders, count``.

    ``circle`` is a hash of the posting list (the sets containing a shingle), and a shingle is rare if that list
    fits in one block. Comparing within each list finds all matches between sets that share a rare shingle.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch, batch_texts in iter_text_batches(batches, _BATCH_BYTES):
            sets = similarity.sets(batch_texts)
            set_keys = batch.select(["group", "set_id"]).take(sets.owners)
            yield set_keys.append_column(
                "shingle", pa.array(sets.values.view(np.int64))
            )

    with_text = members.join(texts, "set_id")
    postings = written_table(
        with_text.mapInArrow(explode_shingles, "group long, set_id long, shingle long")
    )
    agg_exprs = bit_xor(xxhash64("set_id")).alias("circle"), count("*").alias(
        "n_holders"
    )
    rare_shingles = (
        postings.groupBy("group", "shingle")
        .agg(*agg_exprs)
        .filter(col("n_holders") <= BLOCK_SETS)
    )
    rare_postings = salted_join(postings, rare_shingles, ["group", "shingle"], "set_id")
    return rare_postings.groupBy("group", "set_id", "circle", "n_holders").count()


def _filter_linkable_by_common_shingles(
    members: DataFrame, rare_counts: DataFrame, threshold: float
) -> DataFrame:
    """Keep the sets with few enough rare shingles to form a new match on common shingles alone.

    Pages generated from the same template all fall just below the threshold. This prunes them without generating pairs.
    """
    counts = rare_counts.groupBy("group", "set_id").agg(F.sum("count").alias("n_rare"))
    with_counts = written_table(
        members.join(counts, ["group", "set_id"], "left").fillna({"n_rare": 0})
    )

    # Upper bound on a matching set's rare shingles, assuming its common shingles are exactly those of this set.
    is_unmatched = col("stray")
    size = col("n_shingles")
    n_rare = col("n_rare")
    max_rare = ceil((size - n_rare) / threshold) - size
    groups = with_counts.groupBy("group").agg(
        F.min(n_rare).alias("least"), F.max(when(is_unmatched, max_rare)).alias("most")
    )
    can_match = when(is_unmatched, col("least") <= max_rare).otherwise(
        n_rare <= col("most")
    )
    return written_table(
        salted_join(with_counts, groups, ["group"], "set_id")
        .filter(can_match)
        .select(members.columns)
    )


def _stray_tiles(members: DataFrame) -> DataFrame:
    """Reassign unmatched and matched sets to separate blocks, and pair each unmatched block with every block."""
    is_unmatched = col("stray")
    groups = members.groupBy("group").agg(
        _n_blocks(is_unmatched).alias("n_stray"),
        _n_blocks(~is_unmatched).alias("n_settled"),
    )
    block_id = when(is_unmatched, _block_id("n_stray")).otherwise(
        col("n_stray") + _block_id("n_settled")
    )
    n_paired_blocks = col("n_stray") + when(is_unmatched, col("n_settled")).otherwise(0)
    block_pairs = salted_join(
        members, groups.filter("n_stray > 0"), ["group"], "set_id"
    ).select(
        "group",
        "set_id",
        block_id.alias("own"),
        explode(sequence(lit(0), n_paired_blocks - 1)).alias("partner"),
    )
    low = least("own", "partner").alias("low")
    high = greatest("own", "partner").alias("high")
    return block_pairs.select(
        "group", "set_id", low, high, lit(False).alias("is_anchor")
    )


def _n_blocks(condition: Column) -> Column:
    n_shingles = F.sum(when(condition, col("n_shingles")))
    return ceil(greatest(count_if(condition) / BLOCK_SETS, n_shingles / BLOCK_SHINGLES))


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("set_id"), col(n_blocks_col))


def _compare_blocks(
    block_members: DataFrame,
    texts: DataFrame,
    block_cols: Sequence[str],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare all pairs within each block and return each set's component root as ``reaches``.

    ``stray`` flags sets that are not connected to the block's anchor, and is null if the block has no anchor.
    """

    def compare_partition(batches: Batches) -> Batches:
        for block in iter_groups(batches, "group", *block_cols):
            sets = similarity.sets(Ragged.from_arrow(block["text"]))
            roots = similarity.classes(sets)
            anchor_roots = roots[block["is_anchor"].to_numpy(zero_copy_only=False)]
            yield pa.record_batch(
                {
                    "group": block["group"],
                    "set_id": block["set_id"],
                    "n_shingles": sets.lengths,
                    "reaches": block["set_id"].take(roots),
                    "stray": (
                        roots != anchor_roots[0]
                        if len(anchor_roots)
                        else pa.nulls(len(block), pa.bool_())
                    ),
                }
            )

    partitioned = repartition_and_sort(
        block_members.join(texts, "set_id"), "group", *block_cols
    )
    return partitioned.mapInArrow(
        compare_partition,
        "group long, set_id long, n_shingles long, reaches long, stray boolean",
    )


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute the intersection size of every pair of different sets using chunked membership matrix products."""
    order = np.argsort(sets.values)
    equals_next = np.diff(sets.values[order]) == 0
    equals_prev = np.append(False, equals_next)
    is_shared = np.append(False, equals_next) | np.append(equals_next, False)
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_CHUNK):
        chunk = slice(*columns.searchsorted([start, start + _SHINGLES_PER_CHUNK]))
        membership = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        membership[rows[chunk], columns[chunk] - start] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    return intersections
