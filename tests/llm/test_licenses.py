"""Test license scanning against injected notices and a plain substring search."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from reefwright.llm import queries, tables
from reefwright.llm.batches import Ragged
from reefwright.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from reefwright.llm.licenses import ROWS_PER_BAND, TemplateIndex, scan_licenses
from tests.llm.support import make_edge_case_rows, documents, generate_text, words
from tests.support import data_dir, collect_sorted_tuples

LICENSE_NOTICE = "Released under the MIT License"


@pytest.fixture(scope="module")
def index():
    return TemplateIndex()


def scan(index, texts):
    return index.scan(
        pa.array(range(len(texts))), Ragged.from_arrow(pa.array(texts))
    ).to_pylist()


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def get_shingles(text):
    tokens = tokenize_words(text)
    return set(zip(tokens, tokens[1:], tokens[2:]))


def test_lsh_bands_meet_false_negative_bound(index):
    for size_class in index.classes:
        assert (
            1 - size_class.least_similarity**ROWS_PER_BAND
        ) ** size_class.n_bands <= 1e-6


def test_finds_every_template_regardless_of_position_and_formatting(index):
    rng, texts, expected = random.Random(0), [], []
    for template_id, template in [*enumerate(COMMON_TEMPLATES)] * 3:
        prefix = generate_text(rng, rng.randrange(150)) + " “"
        notice = "\n * ".join(tokenize_words(template.text)).upper()
        expected.append(
            (
                len(texts),
                template.license,
                template_id,
                1.0,
                len(prefix),
                len(prefix + notice),
            )
        )
        texts.append(f"{prefix}{notice}” {generate_text(rng, rng.randrange(150))}")
    assert [tuple(match.values()) for match in scan(index, texts)] == expected


def test_edited_passages_match_iff_containment_meets_threshold():
    rng = random.Random(1)
    templates = [
        LicenseTemplate(f"made-up-{size}", generate_text(rng, size))
        for size in (19, 34, 35, 66, 130, 700)
    ]
    texts, expected = [], []
    for template in templates * 40:
        passage = template.text.split()
        for _ in range(rng.randrange(2 + len(passage) // 7)):
            position = rng.randrange(len(passage))
            passage[position : position + rng.randrange(2)] = words(
                rng, rng.randrange(2)
            )
        text = " ".join(
            [
                generate_text(rng, rng.randrange(900)),
                *passage,
                generate_text(rng, rng.randrange(900)),
            ]
        )
        containment = len(get_shingles(text) & get_shingles(template.text)) / len(
            get_shingles(template.text)
        )
        expected += [(len(texts), template.license, containment)] * (containment >= 0.8)
        texts.append(text)
    assert 60 < len(expected) < 200
    assert [
        (m["doc_id"], m["license"], m["containment"])
        for m in scan(TemplateIndex(templates), texts)
    ] == expected


def test_matches_do_not_cross_document_boundaries(index):
    assert (
        scan(index, ["All rights", "reserved", "Released under the", "MIT License"])
        == []
    )


def test_rejects_templates_shorter_than_a_shingle():
    with pytest.raises(ValueError, match="3 words"):
        TemplateIndex([LicenseTemplate("MIT", "MIT License")])


def test_handles_edge_case_rows_and_empty_input(spark, index):
    long_text = "é " * 500_000 + LICENSE_NOTICE
    rows = [
        *make_edge_case_rows(),
        (None, LICENSE_NOTICE),
        (50, long_text),
        *[(51, f"{LICENSE_NOTICE}. All rights reserved.")] * 2,
    ]
    assert Counter(
        collect_sorted_tuples(
            scan_licenses(documents(spark, rows), index),
            "doc_id",
            "license",
            "start",
            "end",
        )
    ) == {
        (None, "MIT", 0, 30): 1,
        (50, "MIT", 1_000_000, 1_000_030): 1,
        (51, "MIT", 0, 30): 2,
        (51, "All-Rights-Reserved", 32, 51): 2,
    }
    assert scan_licenses(documents(spark, []), index).collect() == []


def test_query_matches_substring_search(spark):
    expected = {
        (doc_id, template.license)
        for doc_id, text in collect_sorted_tuples(
            tables.documents(spark, data_dir("sf0.01")), "doc_id", "text"
        )
        for normalized_text in [f" {' '.join(tokenize_words(text))} "]
        for template in COMMON_TEMPLATES
        if f" {' '.join(tokenize_words(template.text))} " in normalized_text
    }
    assert (
        expected
        and set(
            collect_sorted_tuples(
                queries.license_notices(spark, data_dir("sf0.01")), "doc_id", "license"
            )
        )
        == expected
    )
