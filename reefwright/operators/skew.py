"""Skew-aware joins that distribute hot keys across many tasks.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle and nothing
downstream reuses its partitioning. These helpers use salting instead. Only hot keys are salted, each in
proportion to its row count. The salt is a hash of ``row_id``, a value that varies within a key, so
partitioning stays deterministic across task retries. For scanned rows that may be exact duplicates, the
input split number can be used as ``row_id``.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from reefwright.functions.exact import ColumnOrName
from reefwright.sources.scratch import checkpoint, fits_one_task

Aggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName]
"""An aggregate function and its argument, such as ``(F.sum, "cost")``."""

ROWS_PER_SALT = 100_000
ROWS_PER_TASK = 400_000
SMALL_GROUP_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20

SALT_COLUMN = "_salt"

# Caps the size of the broadcast hot key list. Any key left out holds under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000

_NUM_MERGE_BUCKETS = 256


def _find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return the keys whose ``count`` exceeds ``rows_per_salt``, with each key's number of salts in ``_ways``."""
    salt_counts = key_counts.select(
        *keys, ceil(col("count") / rows_per_salt).alias("_ways")
    )
    return broadcast(
        salt_counts.filter(col("_ways") > 1)
        .orderBy(desc("_ways"), *keys)
        .limit(_MAX_HOT_KEYS)
    )


def _add_salt(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    row_id: ColumnOrName,
    salt_col: str,
) -> DataFrame:
    """Add a salt column. Rows with a null join key never match, so they can be spread across all partitions."""
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    row_hash = xxhash64(row_id)
    salt = when(has_null_key, row_hash).otherwise(
        zeroifnull(pmod(row_hash, col("_ways")))
    )
    return (
        rows.join(hot_keys, list(keys), "left").withColumn(salt_col, salt).drop("_ways")
    )


def _replicate_per_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    salt_values = explode(sequence(lit(0), zeroifnull(col("_ways") - 1)))
    return (
        rows.join(hot_keys, list(keys), "left")
        .withColumn(salt_col, salt_values)
        .drop("_ways")
    )


def _join_on_salt(
    rows: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    row_id: ColumnOrName,
    how: str,
) -> DataFrame:
    salted = _add_salt(rows, hot_keys, keys, row_id, SALT_COLUMN)
    return salted.join(
        _replicate_per_salt(lookup, hot_keys, keys, SALT_COLUMN),
        [*keys, SALT_COLUMN],
        how,
    ).drop(SALT_COLUMN)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: ColumnOrName,
    how: str = "inner",
    num_partitions: int | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` with one row per key.

    ``how`` is inner, left, semi or anti. Counting the keys takes an extra pass over ``rows``, so it should
    come from a scan or a checkpoint. If ``num_partitions`` is set, the result has that many partitions and
    keeps ``SALT_COLUMN``, so a window partitioned by the keys and the salt needs no further shuffle.
    """
    if not num_partitions and fits_one_task(rows):
        return rows.join(lookup, list(keys), how)
    hot_keys = _find_hot_keys(rows.groupBy(*keys).count(), keys, ROWS_PER_SALT)
    if not num_partitions:
        return _join_on_salt(rows, lookup, hot_keys, keys, row_id, how)
    salted = _add_salt(rows, hot_keys, keys, row_id, SALT_COLUMN).repartition(
        num_partitions, *keys, SALT_COLUMN
    )
    return salted.join(
        _replicate_per_salt(lookup, hot_keys, keys, SALT_COLUMN).repartition(
            num_partitions, *keys, SALT_COLUMN
        ),
        [*keys, SALT_COLUMN],
        how,
    )


def join_group_aggregates(
    rows: DataFrame, group_aggs: DataFrame, keys: Sequence[str], row_id: ColumnOrName
) -> DataFrame:
    """Inner join ``rows`` to their per-group aggregates, which must include each group's ``count``.

    If the estimated size of the aggregates is small, they are broadcast to avoid shuffling ``rows``.
    Otherwise the counts determine which keys to salt.
    """
    group_aggs = checkpoint(group_aggs)
    lookup = group_aggs.drop("count")
    n_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if n_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(keys))
    return _join_on_salt(
        rows,
        lookup,
        _find_hot_keys(group_aggs, keys, ROWS_PER_SALT),
        keys,
        row_id,
        "inner",
    )


def fan_out_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: ColumnOrName,
    rows_per_task: int,
    how: str = "inner",
) -> DataFrame:
    """Join to a ``lookup`` with many or large rows per key, salting each key to about ``rows_per_task`` rows per task."""
    hot_keys = _find_hot_keys(rows.groupBy(*keys).count(), keys, rows_per_task)
    return _join_on_salt(rows, lookup, hot_keys, keys, row_id, how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_ids: tuple[str, str],
    tile: tuple[int, int],
) -> DataFrame:
    """Inner join with both sides salted; ``tile`` is the approximate (left, right) row count per key in a task."""
    left_hot_keys = _find_hot_keys(left.groupBy(*keys).count(), keys, tile[0])
    right_hot_keys = _find_hot_keys(right.groupBy(*keys).count(), keys, tile[1])
    left = _replicate_per_salt(
        _add_salt(left, left_hot_keys, keys, row_ids[0], "_across"),
        right_hot_keys,
        keys,
        "_down",
    )
    right = _replicate_per_salt(
        _add_salt(right, right_hot_keys, keys, row_ids[1], "_down"),
        left_hot_keys,
        keys,
        "_across",
    )
    tile_keys = [*keys, "_across", "_down"]
    return (
        repartition_by_keys(left, *tile_keys)
        .join(repartition_by_keys(right, *tile_keys), tile_keys)
        .drop("_across", "_down")
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions, for work that is expensive relative to its input size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core and limits each partition to about ``ROWS_PER_TASK`` rows.

    Spark sizes partitions by compressed bytes, which is a poor estimate of the memory needed to sort or group them.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def is_small_group(largest_group: int | None) -> bool:
    """Return whether the maximum group size is known and small enough for a single task."""
    return largest_group is not None and largest_group <= SMALL_GROUP_ROWS


def find_oversized_groups(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` with too many rows for one task, capped so the result can be broadcast."""
    oversized_counts = rows.groupBy(key).count().filter(col("count") > SMALL_GROUP_ROWS)
    return oversized_counts.orderBy(desc("count"), key).limit(_MAX_HOT_KEYS).select(key)


def with_hot_key_flag(rows: DataFrame, key_hash: Column, n_rows: int) -> DataFrame:
    """Add a ``crowded`` flag to the rows of keys that are too large for one task, with a few false positives.

    Keys are counted in hash buckets that average a tenth of the size limit, which avoids shuffling a count per
    key when cardinality is high. Rows with a null ``key_hash`` are never flagged.
    """
    bucketed = rows.withColumn(
        "_bucket", pmod(key_hash, 10 * n_rows // SMALL_GROUP_ROWS + 1)
    )
    hot_buckets = checkpoint(find_oversized_groups(bucketed, "_bucket")).withColumn(
        "crowded", lit(True)
    )
    return (
        bucketed.join(broadcast(hot_buckets), "_bucket", "left")
        .fillna(False, "crowded")
        .drop("_bucket")
    )


def sketch_merge_bucket() -> Column:
    """Return an extra grouping key so the sketches of a large scan are merged in parallel before the final merge."""
    return (spark_partition_id() % _NUM_MERGE_BUCKETS).alias("lane")


def with_group_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    row_id: ColumnOrName,
    largest_group: int | None = None,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add per-group aggregates to each row without sending a hot key to a single task. Keys must not be null.

    If ``largest_group`` gives a small upper bound on the group size, a plain window is used.
    """
    has_small_groups = bool(by) and is_small_group(largest_group)
    rows = rows if has_small_groups else checkpoint(rows)
    agg_exprs = {
        name: agg_func(argument) for name, (agg_func, argument) in aggregates.items()
    }
    if not by:
        return rows.withColumns(
            {name: rows.agg(expr).scalar() for name, expr in agg_exprs.items()}
        )
    if has_small_groups or fits_one_task(rows):
        return rows.withColumns(
            {
                name: expr.over(Window.partitionBy(*by))
                for name, expr in agg_exprs.items()
            }
        )
    aliased_aggs = [expr.alias(name) for name, expr in agg_exprs.items()]
    return join_group_aggregates(
        rows,
        rows.groupBy(*by).agg(count("*").alias("count"), *aliased_aggs),
        by,
        row_id,
    )
