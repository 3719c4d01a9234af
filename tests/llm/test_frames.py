"""Tests for joining per-document results back to the documents."""

import pytest
from pyspark.sql.functions import col, struct, when, xxhash64

from reefwright.llm import frames
from reefwright.operators import skew
from tests.support import collect_sorted_tuples


def make_keyed_df(range_df):
    """Add a document-style join key to each row. Every seventh key has a null ``doc_id``."""
    doc_id = when(col("id") % 7 != 0, col("id")).alias("doc_id")
    return range_df.select(
        struct(doc_id, xxhash64("id").alias("content")).alias("key"), "id"
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "broadcast_bytes, filter_keys", [(10**6, 0), (0, 10**6), (0, 0)]
)
def test_all_join_strategies_return_same_rows(
    spark, monkeypatch, broadcast_bytes, filter_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(frames, "FILTER_KEYS", filter_keys)
    monkeypatch.setattr(frames, "FILTER_WORDS", 4)
    ids = sorted([*range(300), *range(5)])
    left_df = make_keyed_df(spark.range(300).union(spark.range(5)))
    right_df = make_keyed_df(spark.range(0, 400, 3)).withColumnRenamed("id", "found")
    assert collect_sorted_tuples(
        frames.join_wide(left_df, right_df), "id", "found"
    ) == [(n, n) for n in ids if n % 3 == 0]
    assert collect_sorted_tuples(
        frames.join_wide(left_df, right_df, "left"), "id", "found"
    ) == [(n, None if n % 3 else n) for n in ids]
    assert collect_sorted_tuples(frames.join_wide(left_df, right_df, "anti"), "id") == [
        (n,) for n in ids if n % 3
    ]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_df, unmatched_df = frames.split_by_key_membership(
        make_keyed_df(spark.range(20_000)), make_keyed_df(spark.range(1000)), 1000
    )
    assert candidate_df.filter("id < 1000").count() == 1000
    assert 20_000 - candidate_df.count() == unmatched_df.count() > 0.98 * 19_000
