"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reefwright.llm import chosen_path, graph, near_dedup, queries, sql
from reefwright.llm.batches import Ragged
from reefwright.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    find_connected_components,
    words,
)
from tests.support import (
    as_if_large,
    assert_same_rows,
    data_dir,
    frame,
    collect_sorted_tuples,
)


def get_shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_dedup(rows, threshold_pct):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    cluster_ids = find_connected_components(list(shingles), edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(shingles)
    ]


def apply_random_edits(rng, text, n_edits):
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = generate_text(rng, 1)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def rows():
    """Rows covering a dense cluster, a transitive chain, borderline pairs, boilerplate, exact duplicates and short texts."""
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 40)
    chain_words = words(rng, 400)
    long_text = generate_text(rng, 30_000)
    texts = [
        base_text,
        *(apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(120)),
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[1:40]]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    bases = (words(rng, 104) for _ in range(40))
    texts += [
        " ".join(base[:size]) for base in bases for size in (104, rng.choice([88, 89]))
    ]
    texts += [f"{boilerplate} {generate_text(rng, 25)}" for _ in range(60)] + [
        boilerplate
    ] * 30
    texts += [*EDGE_CASE_TEXTS, None, "", "One two", " one\tTWO\n", "one two one"]
    texts += ["É", "é", "a\xa0b", "a b", "x " * 9, "x " * 5]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        long_text[: len(long_text) // 2],
    ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


def test_clusters_match_brute_force(spark, rows):
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(0.85)
    )
    assert collect_sorted_tuples(
        clusters_df, *clusters_df.columns
    ) == brute_force_near_dedup(rows, 85)


def test_clusters_match_brute_force_with_small_leaf_and_block_limits(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(chosen_path, "LEAF_SETS", 6)
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 16)
    monkeypatch.setattr(near_dedup, "_FEW_BLOCKS", 1)
    with as_if_large(spark):
        clusters_df = cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(0.85)
        )
        assert collect_sorted_tuples(
            clusters_df, *clusters_df.columns
        ) == brute_force_near_dedup(rows, 85)


def test_templated_pages_skip_pairwise_block_comparison(spark, monkeypatch):
    rng = random.Random(4)
    original_stray_tiles = near_dedup._stray_tiles
    member_counts = []
    template = generate_text(rng, 164)
    pages = [(i, f"{template} {generate_text(rng, 17)}") for i in range(300)]
    pages.append((300, f"{pages[7][1]} more"))

    def spy_stray_tiles(members_df):
        member_counts.append(members_df.count())
        return original_stray_tiles(members_df)

    monkeypatch.setattr(near_dedup, "_stray_tiles", spy_stray_tiles)
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 8)
    clusters_df = cluster_near_duplicates(
        documents(spark, pages), SimilarityConfig(0.85)
    )
    assert collect_sorted_tuples(
        clusters_df, *clusters_df.columns
    ) == brute_force_near_dedup(pages, 85)
    assert member_counts == [0]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_text(random.Random(seed), 60) for seed in range(4))
    expected = [(5, a), (5, b), (None, c), (8, d), (9, None), (9, None), (None, "")]
    docs_df = documents(
        spark, [*expected, (5, a), (6, a + " more"), (None, b), (None, c), (8, d)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted_tuples(deduped_df, "doc_id", "text")) == Counter(
        expected
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_signature_matches_have_binomial_mean_and_std():
    """The tree count calculation assumes that signature positions match independently."""
    bases = [words(random.Random(seed), 104) for seed in range(1000)]
    texts = [" ".join(base[:size]) for base in bases for size in (104, 89)]
    shingle_sets = SimilarityConfig().sets(Ragged.from_arrow(pa.array(texts)))
    signatures = chosen_path.compute_signatures(shingle_sets).values.reshape(
        len(bases), 2, -1
    )
    match_counts = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(128 * 0.85, rel=0.005)
    assert match_counts.std() == pytest.approx(np.sqrt(128 * 0.85 * 0.15), rel=0.1)


def test_tree_count_grows_with_recall_but_barely_with_corpus_size():
    configs = [(0.99, 10**5), (0.99, 10**11), (0.99999, 10**11)]
    small, large, strict = (
        chosen_path.Forest.for_recall(0.85, *config).n_trees for config in configs
    )
    assert small <= large < strict <= 12


@pytest.mark.usefixtures("like_a_cluster")
def test_labels_components_when_edges_exceed_per_task_limit(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 10)
    edges_df = frame(spark, "a bigint, b bigint", [(i, i + 3) for i in range(90)])
    labels = collect_sorted_tuples(
        graph.label_components(edges_df), "node", "component"
    )
    assert [component for _, component in labels] == [
        component for _, component in labels[:3]
    ] * 31
    assert all(node % 3 == component % 3 for node, component in labels)


def test_query_matches_reference_sql(spark):
    data_path = data_dir("sf0.01")
    assert_same_rows(
        queries.near_duplicates(spark, data_path),
        run_sql(sql.NEAR_DUPLICATES, data_path),
    )
