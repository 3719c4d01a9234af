"""Test line deduplication against a pure-Python reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from reefwright.llm import line_dedup, queries, sql
from reefwright.llm.line_dedup import (
    drop_repeated_lines,
    build_keep_bitmaps,
    apply_keep_bitmaps,
)
from tests.llm.support import make_edge_case_rows, documents, generate_text, run_sql
from tests.support import assert_same_rows, data_dir, collect_sorted_tuples

BANNER = "Subscribe to our newsletter for weekly updates"


def reference_line_dedup(rows):
    """Yield the ID, line count, dropped line count and deduplicated text of each row."""

    def normalize_line(line):
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    retained_id_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if retained_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    line_variants = [BANNER, f" \t{BANNER.upper()}\r", f"\xa0{BANNER}"]
    line_variants += ["é" * 39, "é" * 40, "É" * 40, "Ké" * 20, "ké" * 20, ""]
    shared_lines = [generate_text(rng, 6) for _ in range(60)]
    texts = [
        "\n".join(
            rng.choices(
                [*line_variants * 6, *[BANNER] * 40, *shared_lines], k=rng.randrange(7)
            )
        )
        for _ in range(200)
    ]
    boundary_rows = [(300 + i, "four " * 10 + "\n" + "four " * 10) for i in range(4)]
    boundary_rows += [(i, "five " * 10) for i in range(5)]
    long_text = "\n".join([BANNER, "short"] * 20_000)
    duplicate_rows = [
        (None, BANNER),
        (None, f"x\n{BANNER}"),
        (7, BANNER),
        (7, BANNER),
        (999, f"{BANNER}\n{BANNER}\n"),
    ]
    return [
        *enumerate(texts, 10),
        *boundary_rows,
        (500, long_text),
        *duplicate_rows,
        *make_edge_case_rows(),
    ]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "sampled", [128, 10**5], ids=["hot lines split", "no line hot"]
)
def test_line_dedup_matches_reference(spark, rows, monkeypatch, sampled):
    monkeypatch.setattr(line_dedup, "_SAMPLED_PER_PARTITION", sampled)
    docs_df = documents(spark, rows)
    assert Counter(
        map(tuple, apply_keep_bitmaps(docs_df, build_keep_bitmaps(docs_df)).collect())
    ) == Counter(reference_line_dedup(rows))


def test_bitmaps_are_run_length_encoded_and_other_columns_are_preserved(spark):
    rows = [
        (1, f"{BANNER}\n{BANNER}\nown\nown\n{BANNER}"),
        (2, None),
        (3, BANNER),
        (4, f"own\n{BANNER}"),
    ]
    docs_df = documents(spark, rows)
    bitmaps_df = build_keep_bitmaps(docs_df, min_documents=2).select(
        "key.doc_id", "flips"
    )
    assert collect_sorted_tuples(bitmaps_df, "doc_id", "flips") == [
        (1, [0, 2, 4, 5]),
        (3, [0, 1]),
    ]
    deduped_df = drop_repeated_lines(docs_df, min_documents=2)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "n_chars", "flips") == [
        (1, "own\nown", 7, "extra"),
        (2, None, None, "extra"),
        (3, "", 0, "extra"),
        (4, f"own\n{BANNER}", 50, "extra"),
    ]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_plan_has_one_range_shuffle_and_no_python_udfs(spark, capsys):
    build_keep_bitmaps(documents(spark, [(1, BANNER)])).explain()
    plan = capsys.readouterr().out
    assert plan.count("rangepartitioning") == plan.count("Sort [") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_query_matches_reference_sql(spark):
    data_path = data_dir("sf0.01")
    assert_same_rows(
        queries.deduplicated_lines(spark, data_path),
        run_sql(sql.DEDUPLICATED_LINES, data_path),
    )
