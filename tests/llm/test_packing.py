"""Test histogram-based sequence packing against a per-piece best-fit decreasing reference."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reefwright.llm import queries, tables
from reefwright.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from tests.llm.support import make_edge_case_rows, documents, with_conflicting_columns
from tests.support import data_dir, frame, collect_sorted_tuples

PIECES_SCHEMA = "doc_id bigint, piece int, length int"


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def assert_packed_by_best_fit(placements, capacity):
    """Assert that the ``(sequence_id, offset, length)`` placements are contiguous and match the best-fit loads."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == best_fit_loads(
        [length for *_, length in placements], capacity
    )


def pieces_of(ids, capacity):
    ends = range(len(ids), 0, -capacity)[::-1]
    return [
        (piece, max(end - capacity, 0), np.array(ids[:end][-capacity:], "<u4"))
        for piece, end in enumerate(ends)
    ]


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 25)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            first_sequence + i // per_sequence,
            first_offset + i % per_sequence * length,
            length,
        )
        for length, first_rank, end_rank, first_sequence, per_sequence, first_offset in plan_slots(
            histogram, 24
        )
        for i in range(end_rank - first_rank)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert_packed_by_best_fit(placements, 24)


def test_plan_size_is_bounded_for_large_piece_counts():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 4 * 2048
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_skewed_lengths_duplicate_rows_and_conflicting_columns(spark):
    rows = [(i, 0, 3 if i % 2 else i % 10 + 1) for i in range(400)] + [
        (None, 0, 7)
    ] * 20
    packed_df = pack_pieces(
        with_conflicting_columns(frame(spark, PIECES_SCHEMA, rows)), 10
    )
    assert Counter(
        collect_sorted_tuples(packed_df, "doc_id", "piece", "length", "rank")
    ) == Counter((*row, "extra") for row in rows)
    assert_packed_by_best_fit(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length"), 10
    )


def test_sequences_preserve_all_token_ids_for_edge_case_rows(
    spark, tokenizer, library_ids
):
    rows = make_edge_case_rows()
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), tokenizer, 500, end_id=0), 500
    )
    assert Counter(
        collect_sorted_tuples(packed_df, "doc_id", "piece", "start", "ids")
    ) == Counter(
        (doc_id, piece, start, ids.tobytes())
        for doc_id, text in rows
        for piece, start, ids in pieces_of([*library_ids(text), 0], 500)
    )
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert (
            sequences[sequence_id][4 * offset :].startswith(ids)
            and len(sequences[sequence_id]) <= 4 * 500
        )


def test_handles_empty_input(spark, tokenizer):
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), tokenizer, 8, end_id=0), 8
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(frame(spark, PIECES_SCHEMA, [(1, 0, length)]), 8)


def test_query_matches_reference_on_sample_data(spark, library_ids):
    packed_df = queries.packed_pieces(spark, data_dir("sf0.001"))
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [
        (doc_id, piece, start, len(ids), zlib.crc32(ids))
        for doc_id, text in collect_sorted_tuples(
            tables.documents(spark, data_dir("sf0.001")), "doc_id", "text"
        )
        for piece, start, ids in pieces_of([*library_ids(text), 0], 2048)
    ]
    assert_packed_by_best_fit(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length"), 2048
    )
