"""Test nearest-neighbour search and embedding clustering against brute-force pairwise comparisons."""

import math

import numpy as np
import pytest

from reefwright.llm import neighbours, queries, sql, tables
from reefwright.llm.dimension_scan import (
    TopKNeighbours,
    Vectors,
    to_column_blocks,
    compute_pruned_cosines,
)
from reefwright.llm.embedding_dedup import (
    EarlyStoppingComparator,
    cluster_embeddings,
    principal_axes,
)
from reefwright.llm.vectors import normalize_rows
from tests.llm.support import (
    run_sql,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import (
    as_if_large,
    assert_same_rows,
    data_dir,
    frame,
    collect_sorted_tuples,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 40,
    [1.0] * 39 + [None],
    [1.0] * 39 + [math.nan],
    [1.0] * 39 + [-math.inf],
]


def embeddings(spark, rows):
    return with_conflicting_columns(
        frame(
            spark, "vec_id bigint, embedding array<float>, label int", rows
        ).repartition(2)
    )


def brute_force_knn(vectors, k):
    """Yield exact top-k rows by inner product for each ID in the ``vectors`` dict that is divisible by 20."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in sorted(ids[ids % 20 == 0]):
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        order = [i for i in np.lexsort([ids, -scores]) if ids[i] != query_id]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(order[:k], 1)
        )


def run_search(embeddings_df, k, n_probes, **options):
    result_df = neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id % 20 = 0"),
        k,
        n_probes,
        **options
    )
    return collect_sorted_tuples(result_df, "query_id", "rank", "vec_id", "score")


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("few_shelves", [64, 6])
def test_probing_all_lists_is_exact_with_ties_skew_and_invalid_rows(
    spark, monkeypatch, few_shelves
):
    monkeypatch.setattr(neighbours, "FEW_SHELVES", few_shelves)
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 30)
    monkeypatch.setattr(neighbours, "SHARD_QUERIES", 8)
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(400, 40)) * rng.lognormal(size=(400, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -100))
    invalid_rows = [
        (1000 + 20 * i, vector) for i, vector in enumerate([*INVALID_VECTORS, [1.0]])
    ] + [(None, vectors[1])]
    embeddings_df = embeddings(
        spark,
        [(*row, None) for row in [*vectors.items(), (20, vectors[20]), *invalid_rows]],
    )
    assert run_search(embeddings_df, k=7, n_probes=400, significance=20) == list(
        brute_force_knn(vectors, 7)
    )


@pytest.mark.parametrize("count", [0, 1, 12])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors = {i: [float(i - 5), 1.0] for i in range(count)}
    embeddings_df = embeddings(spark, [(*row, 0) for row in vectors.items()])
    index = neighbours.build_index(embeddings_df)
    assert neighbours.probes_for_recall(index, embeddings_df, 20, 0.9) >= 1
    result_df = neighbours.search(
        index, embeddings_df.filter("vec_id = 0"), k=20, n_probes=1
    )
    assert collect_sorted_tuples(
        result_df, "query_id", "rank", "vec_id", "score"
    ) == list(brute_force_knn(vectors, 20))


def test_groups_small_lists_and_isolates_large_lists():
    assert neighbours.group_small_lists(
        np.array([0, 4, 4, 4, 3, 25, 0, 2, 9, 1]), 10
    ).tolist() == [0] * 4 + [4, 5, 6, 6, 6, 9]


def test_top_k_evicts_lower_scores_and_breaks_ties_by_smallest_id():
    def make_collinear_vectors(norms_by_id):
        raw_vectors = np.outer(list(norms_by_id.values()), [1.0, 0.0])
        return Vectors(
            np.array(list(norms_by_id)),
            raw_vectors,
            to_column_blocks(normalize_rows(raw_vectors)[1], np.eye(2)),
        )

    top_k = TopKNeighbours(
        make_collinear_vectors({0: 1, 20: 2, 40: 1}),
        np.array([-np.inf, -np.inf, 6]),
        k=2,
    )
    top_k.scan(
        np.array([0, 1, 2]),
        make_collinear_vectors({7: 5, 8: 3, 9: 1}),
        significance=2.1,
    )
    top_k.scan(
        np.array([0, 2]), make_collinear_vectors({1: 2, 2: 5, 3: 6}), significance=2.1
    )
    assert list(zip(*top_k.pairs())) == [
        (0, 3, 6),
        (0, 2, 5),
        (20, 7, 10),
        (20, 8, 6),
        (40, 3, 6),
    ]


def test_prunes_distant_candidates_after_first_block_and_rarely_prunes_close_ones():
    rng = np.random.default_rng(1)
    rotation = np.linalg.qr(rng.normal(size=(128, 128)))[0]
    query = normalize_rows(rng.normal(size=(1, 128)))[1]
    candidates = normalize_rows(
        np.vstack(
            [query + rng.normal(0, 0.02, (500, 128)), rng.normal(size=(500, 128))]
        )
    )[1]
    query_vectors = Vectors(np.array([-1]), query, to_column_blocks(query, rotation))
    blocks = to_column_blocks(candidates, rotation)
    thresholds = np.full((1, 1000), (candidates[:500] @ query.T).min())
    cosines = compute_pruned_cosines(
        query_vectors, Vectors(np.arange(1000), candidates, blocks), thresholds, 2.1
    )[0]
    first_block_cosines = compute_pruned_cosines(
        query_vectors, Vectors(np.arange(1000), candidates, blocks[:1]), thresholds, 2.1
    )[0]
    assert (
        np.isclose(cosines[:500], candidates[:500] @ query[0], atol=1e-5).mean() > 0.99
    )
    assert np.isinf(first_block_cosines[500:]).all()


def test_recall_and_exact_scores_on_sample_data(spark):
    vectors = dict(
        collect_sorted_tuples(
            tables.embeddings(spark, data_dir("sf0.1")), "vec_id", "embedding"
        )
    )
    actual = collect_sorted_tuples(
        queries.nearest_neighbours(spark, data_dir("sf0.1")),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    expected = list(brute_force_knn(vectors, 20))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    dot_products = [
        np.dot(vectors[query_id], vectors[vec_id]) for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(dot_products, rel=1e-12)


@pytest.fixture(scope="module")
def clustered():
    """``(id, vector, label)`` rows: a dense cluster near the threshold, a chain along an arc, exact duplicates and singletons."""
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=40)
    angles = np.arange(25)[:, None] * 0.19
    arc = np.cos(angles) * np.eye(40)[0] + np.sin(angles) * np.eye(40)[1]
    dense_cluster = centroid + rng.normal(0, 0.19, (150, 40))
    matrix = np.vstack(
        [
            dense_cluster,
            [centroid] * 20,
            [3 * centroid],
            rng.normal(size=(100, 40)),
            arc,
        ]
    )
    labels = [
        *rng.choice([0, 0, 0, 1], len(matrix) - len(arc)).tolist(),
        *[0] * len(arc),
    ]
    return list(
        zip(
            rng.permutation(len(matrix)).tolist(),
            matrix.astype(np.float32).tolist(),
            labels,
        )
    )


@pytest.mark.parametrize("tile_rows", [2048, 16])
def test_embedding_clusters_match_brute_force(spark, clustered, tile_rows):
    ids, matrix, labels = map(np.array, zip(*clustered))
    cosines = matrix @ matrix.T / np.outer(*[np.linalg.norm(matrix, axis=1)] * 2)
    adjacency = (cosines >= 0.98) & (labels[:, None] == labels) & (ids[:, None] != ids)
    cluster_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    with as_if_large(spark):
        clusters_df = cluster_embeddings(
            embeddings(spark, clustered), tile_rows=tile_rows
        )
        assert collect_sorted_tuples(clusters_df, *clusters_df.columns) == sorted(
            (i, degree, cluster_ids[i], cluster_ids[i] == i)
            for i, degree in zip(ids, adjacency.sum(axis=1))
        )


def test_clustering_handles_edge_case_embeddings_and_empty_input(spark):
    singletons = [(i, vector, 0) for i, vector in enumerate(INVALID_VECTORS * 2)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    collinear_rows = [
        (None, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (31, [1e30, 2e30], 0),
    ]
    clusters_df = cluster_embeddings(
        embeddings(
            spark,
            [
                *singletons,
                *collinear_rows,
                (40, [1e-30], 0),
                (41, [5.0], 0),
                (42, [-5.0], 0),
            ],
        )
    )
    assert collect_sorted_tuples(clusters_df, *clusters_df.columns) == [
        (None, 0, None, True),
        *[(i, 0, i, True) for i, *_ in singletons],
        *[(30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)],
        *[(40, 1, 40, True), (41, 1, 40, False), (42, 0, 42, True)],
    ]
    assert cluster_embeddings(embeddings(spark, [])).collect() == []


def test_highest_variance_axis_is_first_and_pruning_keeps_only_true_matches(spark):
    matrix = np.random.default_rng(3).normal(size=(200, 40)) * np.append(np.ones(39), 4)
    matrix[150] = 2 * matrix[7]
    axes = principal_axes(
        embeddings(spark, [(0, vector, 0) for vector in matrix.tolist()])
    )
    assert abs(axes[-1, 0]) > 0.9 and axes.T @ axes == pytest.approx(
        np.eye(40), abs=1e-9
    )
    candidate_pairs = EarlyStoppingComparator(matrix, axes, 0.98).survivors(
        np.arange(100), np.arange(100, 200)
    )
    assert [indices.tolist() for indices in candidate_pairs] == [[7], [150]]


def test_embedding_duplicates_query_matches_reference_sql(spark):
    data_path = data_dir("sf0.01")
    assert_same_rows(
        queries.embedding_duplicates(spark, data_path),
        run_sql(sql.EMBEDDING_DUPLICATES, data_path),
    )
