"""The toxicity classifier on held-out texts. The offensive words are nonsense made up for the tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from reefwright.llm import queries, tables, text_cnn, toxicity
from reefwright.llm.batches import Ragged
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import data_dir, frame, collect_dicts, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grobnik", "zarfle", "skrunt"]


def to_ragged(texts):
    return Ragged.from_arrow(pa.array(texts, pa.string()))


def generate_text_with_phrases(rng, *phrases):
    tokens = words(rng, 30)
    for position, phrase in zip(rng.sample(range(0, 30, 3), len(phrases)), phrases):
        tokens[position] = phrase
    return " ".join(tokens)


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(0)
    return [
        (
            i,
            generate_text_with_phrases(rng, *rng.choices(INSULTS, k=int(i % 4 == 0))),
            int(i % 4 == 0),
        )
        for i in range(100, 400)
    ]


@pytest.fixture(scope="module")
def model(labelled):
    return text_cnn.train(
        to_ragged([text for _, text, _ in labelled]),
        np.array([toxic for *_, toxic in labelled]),
    )


def test_detects_single_insult_regardless_of_position_case_or_inflection(model):
    long_text = generate_text(random.Random(1), 40_000)
    scores = model.score(
        to_ragged(
            [
                "",
                long_text,
                f"{long_text} grobnik",
                f"ZARFLE! {long_text}",
                "«skruntish»",
            ]
        )
    )
    assert (scores >= 0.5).tolist() == [False, False, True, True, True]


def test_scores_are_independent_of_batching_and_chunk_size(model, monkeypatch):
    texts = [
        "grobnik",
        "",
        "kalomisu",
        "a b c d zarfle e f",
        "...",
        "kalomisu kalomisu",
    ]
    unbatched_scores = [model.score(to_ragged([text]))[0] for text in texts]
    for chunk_size in (1, 3, 4, 1000):
        monkeypatch.setattr(text_cnn, "PLACES_AT_ONCE", chunk_size)
        assert model.score(to_ragged(texts)) == pytest.approx(
            unbatched_scores, rel=1e-4
        )


def test_wider_filters_learn_word_order():
    rng = random.Random(2)
    labels = np.arange(1500) % 2
    non_toxic_phrases = [["blob blib"], ["blib", "blob"]]
    texts = [
        generate_text_with_phrases(
            rng, *(["blib blob"] if label else rng.choice(non_toxic_phrases))
        )
        for label in labels
    ]
    classifier = text_cnn.train(to_ragged(texts[:1200]), labels[:1200])
    assert (
        (classifier.score(to_ragged(texts[1200:])) >= 0.5) == labels[1200:]
    ).mean() > 0.95


@pytest.mark.usefixtures("like_a_cluster")
def test_drops_only_toxic_rows_from_edge_case_input(spark, labelled):
    toxic_rows = [
        (None, "zarfle"),
        (3, "grobnik under a used id"),
        (900, "skrunt"),
        (900, "skrunt"),
    ]
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            *toxic_rows,
            *((i, text, "xx") for i, text, _ in labelled),
        ],
    )
    labels = [(i, toxic) for i, _, toxic in labelled] + [
        (None, 1),
        (1, None),
        (2, 7),
        (100, 0),
        (10**9, 1),
    ]
    filtered_df = toxicity.drop_toxic(
        docs_df, with_conflicting_columns(frame(spark, LABELS_SCHEMA, labels))
    )
    assert filtered_df.dtypes == docs_df.dtypes
    clean_rows = [(doc_id, text) for doc_id, text, toxic in labelled if not toxic]
    assert Counter(collect_sorted_tuples(filtered_df, "doc_id", "text")) == Counter(
        make_edge_case_rows() + clean_rows
    )


def test_training_excludes_held_out_labels(spark):
    labels_df = frame(spark, LABELS_SCHEMA, [(i, 1) for i in range(-50, 50)])
    expected = [(i,) for i in range(-50, 50) if zlib.crc32(str(i).encode()) % 5]
    assert (
        collect_sorted_tuples(toxicity.training_labels(labels_df), "doc_id") == expected
    )


@pytest.mark.parametrize("most_docs, most_bytes", [(9, 10**6), (99, 5000)])
def test_training_sample_respects_size_limits(
    spark, labelled, monkeypatch, most_docs, most_bytes
):
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: texts)
    docs_df = documents(spark, [row[:2] for row in labelled])
    labels_df = frame(spark, LABELS_SCHEMA, [row[::2] for row in labelled])
    sample = toxicity.fit_classifier(docs_df, labels_df, most_docs, most_bytes)
    assert 0 < len(sample) <= most_docs and len(sample.values) <= most_bytes


def test_fits_threshold_per_language(spark):
    scores_by_lang = {
        "shy": (0.05, 0.32),
        "loud": (0.72, 0.99),
        "clear": (0.01, 0.99),
        None: (0.05, 0.1),
    }
    cases = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 40
    cases += [("rare", 0.1, 1), ("rare", 0.01, 0)] * 5
    rows = [(i, *case) for i, case in enumerate(cases)]
    scored_df = frame(
        spark, "doc_id bigint, lang string, score double, toxic int", rows
    )
    thresholds_df = toxicity.fit_language_thresholds(
        scored_df.withColumn("key", struct("doc_id")), scored_df
    )
    assert collect_sorted_tuples(thresholds_df, "lang", "threshold") == [
        ("clear", 0.5),
        ("loud", 0.75),
        ("shy", 0.3),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "grobnik"), (2, None)]])
def test_keeps_all_rows_when_labels_are_empty(spark, rows):
    assert (
        collect_sorted_tuples(
            toxicity.drop_toxic(
                documents(spark, rows), frame(spark, LABELS_SCHEMA, [])
            ),
            "doc_id",
            "text",
        )
        == rows
    )


def test_held_out_precision_and_recall_on_sample_data(spark):
    data_path = data_dir("sf0.1")
    scored_rows = collect_dicts(
        queries.toxicity_scores(spark, data_path).join(
            tables.labels(spark, data_path), "doc_id", "left"
        )
    )
    assert len(scored_rows) == tables.documents(spark, data_path).count()
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    confusion_matrix = Counter(
        (row["toxic"], row["predicted"]) for row in scored_rows if row["held_out"]
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
