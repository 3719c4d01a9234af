"""Test token counting and byte-level BPE for parity with Hugging Face tokenizers and tiktoken."""

import base64
import json
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from reefwright.llm import bpe, queries, tables
from reefwright.llm.batches import Ragged
from reefwright.llm.perfect_hash import PerfectHash
from reefwright.llm.pretokens import SPLIT_PATTERN, TOKEN_ID_DTYPE
from reefwright.llm.tokenizer import Tokenizer, count_tokens, vocabulary_path
from tests.llm.support import make_edge_case_rows, documents
from tests.support import data_dir, frame, collect_sorted_tuples

FRAGMENTS = [
    *" \n\t''stdmaé1².S\xa0　\x85\x1c᠎\0😀中",
    "re",
    "ll",
    "ve",
    "<|endoftext|>",
    "<|",
    "ab" * 40,
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.one_of(st.lists(st.sampled_from(FRAGMENTS)).map("".join), st.text()), min_size=1
)


def digest(data):
    return sha256(data).hexdigest()


def to_ragged(texts):
    return Ragged.from_arrow(pa.array(texts))


@pytest.fixture(scope="module")
def ranks():
    lines = Path(vocabulary_path(queries.RANK_FILE)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def by_ranks(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.RankedVocabulary.from_file(vocabulary_path(queries.RANK_FILE))


@settings(deadline=None, max_examples=150)
@given(EDGE_CASE_TEXT_STRATEGY)
def test_token_ids_and_counts_match_reference_libraries(
    tokenizer, library_ids, vocabulary, by_ranks, texts
):
    assert tokenizer.count(to_ragged(texts)).tolist() == [
        len(library_ids(text)) for text in texts
    ]
    tokenizer_ids = tokenizer.encode(to_ragged(texts), end_id=7)
    vocabulary_ids = vocabulary.encode(to_ragged(texts))
    for i, text in enumerate(texts):
        assert tokenizer_ids[i].tolist() == [*library_ids(text), 7]
        assert vocabulary_ids[i].tolist() == by_ranks(text)
        assert vocabulary.decode(vocabulary_ids)[i].tobytes() == text.encode()


def test_unicode_character_classes_match_reference_libraries(
    tokenizer, library_ids, vocabulary, by_ranks
):
    text = "'s".join(
        map(
            chr,
            random.Random(0).sample([*range(0xD800), *range(0xE000, 0x34000)], 20_000),
        )
    )
    assert tokenizer.encode(to_ragged([text]), end_id=0)[0][
        :-1
    ].tolist() == library_ids(text)
    assert vocabulary.encode(to_ragged([text]))[0].tolist() == by_ranks(text)


def test_fast_path_excludes_tokens_unreachable_by_merges(tmp_path):
    vocab_tokens = [
        *sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet()),
        "ab",
        "bc",
        "abc",
    ]
    merges = [("a", "b"), ("b", "c"), ("a", "bc")]
    hf_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({text: i for i, text in enumerate(vocab_tokens)}, merges)
    )
    hf_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    hf_tokenizer.save(str(tmp_path / "tiny.json"))
    tiny_tokenizer = Tokenizer.from_file(str(tmp_path / "tiny.json"))
    assert [
        token for token in tiny_tokenizer.whole_tokens.to_pylist() if len(token) > 1
    ] == [b"ab", b"bc"]
    assert (
        tiny_tokenizer.count(to_ragged(["abc", "bc"])).tolist()
        == [2, 1]
        == [len(hf_tokenizer.encode(text)) for text in ("abc", "bc")]
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(vocabulary_path(queries.TOKENIZER_FILE)).read_text())
    (tmp_path / "lowering.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.from_file(str(tmp_path / "lowering.json"))


def test_hash_is_perfect_and_minimal(ranks):
    hash_table = PerfectHash(ranks)
    assert sorted(hash_table.slots(to_ragged(list(ranks)))) == list(range(len(ranks)))
    keys = [*ranks, *(token + b"\0" for token in ranks)]
    assert hash_table.lookup(to_ragged(keys)).tolist() == [
        ranks.get(key, -1) for key in keys
    ]


def test_counts_tokens_for_each_edge_case_row(spark, tokenizer, library_ids):
    rows = make_edge_case_rows()
    limit = len(library_ids(rows[3][1]))
    assert Counter(
        map(tuple, count_tokens(documents(spark, rows), tokenizer, limit).collect())
    ) == Counter(
        (
            doc_id,
            len((text or "").encode()),
            len(library_ids(text)),
            len(library_ids(text)) > limit,
        )
        for doc_id, text in rows
    )


def test_edge_case_rows_round_trip(spark, vocabulary, by_ranks):
    rows = make_edge_case_rows()
    decoded_df = bpe.decode_ids(
        bpe.encode_texts(documents(spark, rows), vocabulary), vocabulary
    )
    assert Counter(
        collect_sorted_tuples(decoded_df, "doc_id", "ids", "decoded")
    ) == Counter(
        (
            doc_id,
            np.array(by_ranks(text or ""), TOKEN_ID_DTYPE).tobytes(),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )


def test_invalid_utf8_counts_as_replacement_characters(spark, tokenizer, library_ids):
    # Synthetic input that ends in a truncated UTF-8 sequence.
    docs_df = frame(
        spark, "doc_id int, text binary", [(1, b"cut \xf0\x9f")]
    ).selectExpr("doc_id", "string(text) AS text")
    assert collect_sorted_tuples(count_tokens(docs_df, tokenizer, 9), "n_tokens") == [
        (len(library_ids("cut �")),)
    ]


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark, vocabulary):
    encoded_df = frame(spark, "doc_id bigint, ids binary", [(1, None)])
    assert collect_sorted_tuples(bpe.decode_ids(encoded_df, vocabulary), "decoded") == [
        (b"",)
    ]
    with pytest.raises(IndexError):
        vocabulary.decode(Ragged.of_lengths(np.array([10**6], TOKEN_ID_DTYPE), [1]))


def test_handles_empty_input(spark, tokenizer, vocabulary):
    assert count_tokens(documents(spark, []), tokenizer, 1).collect() == []
    assert (
        bpe.decode_ids(
            bpe.encode_texts(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_queries_match_reference_on_sample_data(spark, library_ids, by_ranks):
    data_path = data_dir("sf0.001")
    rows = collect_sorted_tuples(tables.documents(spark, data_path), "doc_id", "text")
    assert collect_sorted_tuples(
        queries.token_counts(spark, data_path),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    ) == [
        (doc_id, len(text.encode()), len(ids := library_ids(text)), len(ids) > 1024)
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        queries.bpe_round_trip(spark, data_path),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == [
        (
            doc_id,
            len(ids := by_ranks(text)),
            digest(np.array(ids, "<u4")),
            digest(text.encode()),
        )
        for doc_id, text in rows
    ]
