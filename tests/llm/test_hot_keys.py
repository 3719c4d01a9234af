"""Tests for skew handling when most rows share an id or a label."""

import numpy as np
import pytest

from reefwright.llm import embedding_dedup, line_dedup, packing
from tests.llm.support import documents, find_connected_components
from tests.support import frame, collect_sorted_tuples

FOOTER = "This page was last edited by one of our volunteers"


@pytest.fixture
def results_of(monkeypatch):
    """Spy on one of an operator's internal functions and record its return values."""

    def spy(module, name):
        original, results = getattr(module, name), []

        def wrapper(*args):
            results.append(original(*args))
            return results[-1]

        monkeypatch.setattr(module, name, wrapper)
        return results

    return spy


def max_group_size(df, *keys):
    return max(collect_sorted_tuples(df.groupBy(*keys).count(), "count"))[0]


def test_pieces_with_null_ids_are_spread_across_buckets(spark, results_of):
    bucketed_dfs = results_of(packing, "_in_lanes")
    pieces = frame(
        spark,
        "doc_id bigint, piece int, length int, checksum int",
        [(None, 0, 4, i) for i in range(600)],
    )
    packed_df = packing.pack_pieces(pieces, 8)
    assert collect_sorted_tuples(packed_df, "sequence_id", "offset") == [
        (i, offset) for i in range(300) for offset in (0, 4)
    ]
    assert max_group_size(bucketed_dfs[0], "length", "lane") < 60


def test_frequent_line_in_documents_with_null_ids_is_spread_across_buckets(
    spark, results_of
):
    bucketed_dfs = results_of(line_dedup, "_in_lanes")
    docs = documents(
        spark, [(i if i < 4 else None, f"page {i}\n{FOOTER}") for i in range(300)]
    )
    expected = [(f"page {i}\n{FOOTER}" if i == 3 else f"page {i}",) for i in range(300)]
    assert sorted(
        collect_sorted_tuples(line_dedup.drop_repeated_lines(docs), "text")
    ) == sorted(expected)
    assert max_group_size(bucketed_dfs[0], "high", "low", "lane") == 1


@pytest.mark.parametrize("tile_values, n_tiles", [(10**6, 3), (4 * 50, 6)])
def test_tiles_of_skewed_label_grow_up_to_size_limit(
    spark, monkeypatch, results_of, tile_values, n_tiles
):
    for name, value in {
        "FEW_TILES": 3,
        "TILE_VALUES": tile_values,
        "_STRIP_ROWS": 7,
        "_STRIP_COLUMNS": 16,
    }.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    tile_pair_dfs = results_of(embedding_dedup, "_tile_pairs")
    vectors = np.random.default_rng(0).normal(size=(300, 4))
    rows = [(i, vector, 1) for i, vector in enumerate(vectors.tolist())]
    embeddings_df = frame(
        spark, "vec_id bigint, embedding array<double>, label int", rows
    )
    clusters_df = embedding_dedup.cluster_embeddings(
        embeddings_df, threshold=0.98, tile_rows=8
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.98
    component_ids = find_connected_components(
        list(range(300)), np.argwhere(adjacency).tolist()
    )
    expected = [(i, adjacency[i].sum() - 1, component_ids[i]) for i in range(300)]
    assert (
        adjacency.sum() > 400
        and collect_sorted_tuples(clusters_df, "vec_id", "n_links", "component_id")
        == expected
    )
    assert tile_pair_dfs[0].select("tile").distinct().count() == n_tiles
