"""The corpus pipeline on planted cases. The offensive word is nonsense made up for the test."""

import random
from collections import Counter

import numpy as np

import corpus_pipeline
from reefwright.sources.scratch import written_table
from tests.llm.support import documents, generate_text
from tests.support import frame, collect_sorted_tuples

FOOTER = "This page was last edited by one of our volunteers"


def write_data_folder(spark, data_path, rows, labels):
    documents(spark, rows).write.parquet(f"{data_path}/documents.parquet")
    frame(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_path}/labels.parquet"
    )
    return str(data_path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    rng = random.Random(0)
    clean = [(i, generate_text(rng, 60)) for i in range(100)]
    clean += [(100, None), (101, ""), (None, "no id"), (102, generate_text(rng, 3000))]
    toxic = [
        (
            i,
            f"{generate_text(rng, 30)} grobnik {generate_text(rng, 30)}\n{FOOTER * (i >= 525)}",
        )
        for i in range(500, 530)
    ]
    with_footer = [(200 + i, f"{clean[i][1]} and more\n{FOOTER}") for i in range(4)]
    last_with_footer = [(300, f"{generate_text(rng, 60)}\n{FOOTER}")]
    duplicates = [clean[50]]
    labels = [(i, 0) for i in range(90)] + [(i, 1) for i in range(500, 525)]
    data_path = write_data_folder(
        spark,
        tmp_path,
        clean + toxic + with_footer + last_with_footer + duplicates,
        labels,
    )

    without_footer = [(i, text.removesuffix(f"\n{FOOTER}")) for i, text in with_footer]
    docs_df = input_df = spark.read.parquet(f"{data_path}/documents.parquet")
    for (_, stage), extra_rows in zip(
        corpus_pipeline.STAGES,
        [with_footer + duplicates, without_footer + duplicates, []],
    ):
        docs_df = written_table(stage(spark, docs_df, data_path))
        assert docs_df.dtypes == input_df.dtypes
        assert Counter(collect_sorted_tuples(docs_df, "doc_id", "text")) == Counter(
            clean + last_with_footer + extra_rows
        )

    token_ids_by_doc = {}
    for doc_id, _, ids in collect_sorted_tuples(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_path),
        "doc_id",
        "piece",
        "ids",
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4"))
    assert token_ids_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in clean + last_with_footer
    }


def test_handles_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], []))
    assert result_df.collect() == [] and {
        "doc_id",
        "sequence_id",
        "offset",
        "ids",
    } <= set(result_df.columns)
