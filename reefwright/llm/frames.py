"""DataFrame helpers shared by the LLM operators."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from reefwright.operators import skew
from reefwright.sources.scratch import written_table

FILTER_WORDS, FILTER_KEYS = 2**21, 2**25
"""The maximum size of a broadcast Bloom filter in 64-bit words, and the maximum key count at which it is effective."""

_KEYS_PER_WORD, _BITS_PER_KEY = 4, 3


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Null text becomes empty, and invalid UTF-8 becomes U+FFFD."""
    text = coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_sort(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and sort within partitions so that each group's rows are contiguous."""
    return skew.repartition_by_keys(rows, *keys).sortWithinPartitions(*keys)


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join and add a broadcast hint if it is small enough.

    It is broadcast only if it fits within ``skew.MAX_BROADCAST_BYTES``, which avoids shuffling the wide side.
    Otherwise both sides are shuffled, with the same result.
    """
    lookup_df = written_table(rows)
    _, n_bytes = _measure_size(lookup_df)
    return broadcast(lookup_df) if n_bytes <= skew.MAX_BROADCAST_BYTES else lookup_df


def join_wide(rows: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join wide ``rows`` to a narrow, materialized ``lookup_df`` on ``key``, shuffling as few wide rows as possible.

    ``how`` must be inner, left or anti. A lookup table within ``skew.MAX_BROADCAST_BYTES`` is broadcast. For a
    larger one, a Bloom filter of its keys is broadcast instead, and only the rows that may match are shuffled.
    Above ``FILTER_KEYS`` keys, all rows are shuffled. Every strategy returns the same result.
    """
    n_keys, n_bytes = _measure_size(lookup_df)
    if n_bytes <= skew.MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), "key", how)
    if n_keys > FILTER_KEYS:
        return rows.join(lookup_df, "key", how)
    candidate_df, unmatched_df = split_by_key_membership(rows, lookup_df, n_keys)
    joined_df = candidate_df.join(lookup_df, "key", how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def split_by_key_membership(
    rows: DataFrame, keys_df: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``keys_df`` and those whose ``key`` is definitely not.

    Uses a broadcast Bloom filter, so ``rows`` is not shuffled.
    """
    word_index = pmod(xxhash64("key"), min(n_keys // _KEYS_PER_WORD + 1, FILTER_WORDS))
    bit_positions = [
        pmod(xxhash64("key", lit(n)), 64).cast("int") for n in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [call_function("shiftleft", lit(1).cast("long"), p) for p in bit_positions],
    )
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    has_all_bits = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(bloom_filter, has_all_bits, "semi"), rows.join(
        bloom_filter, has_all_bits, "anti"
    )


def _measure_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the total size in bytes of the rows serialized as JSON."""
    return tuple(
        df.agg(
            count("*"), zeroifnull(F.sum(octet_length(to_json(struct("*")))))
        ).first()
    )


def to_keyed_rows(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Return ``key, row``: the ``row_key``, and all columns nested in a struct to avoid column name collisions."""
    return docs.select(
        row_key(docs, *extra_key_cols).alias("key"), struct("*").alias("row")
    )


def row_key(docs: DataFrame, *extra_key_cols: str) -> Column:
    """Build a null-safe join key from ``doc_id`` and a content hash.

    The key distinguishes rows without carrying their text, even when ids are null or duplicated.
    """
    content_hash = xxhash64(
        *[docs[name].cast("string") for name in ("text", *extra_key_cols)]
    )
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"), content_hash.alias("content")
    )
