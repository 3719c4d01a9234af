"""Test token file round trips, random access and corruption detection."""

import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from reefwright.llm import queries, tables, token_files
from reefwright.llm.batches import Ragged
from reefwright.llm.seekable import (
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from reefwright.llm.token_files import read_token_files, write_token_files
from tests.llm.support import make_edge_case_rows, documents
from tests.support import data_dir, collect_sorted_tuples

LENGTHS = [3, 1, 20, 8, 8, 5]


def make_token_file(id_bytes=2, first_id=0):
    ids = Ragged.of_lengths(first_id + np.arange(sum(LENGTHS)), LENGTHS)
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, id_bytes, frame_tokens=8)
    writer.add(pa.array([None, 1]), ids.part(0, 2))
    writer.add(pa.array([2, 3, 4, 5]), ids.part(2, 6))
    writer.finish()
    return ids, bytearray(stream.getvalue().to_pybytes())


@pytest.mark.parametrize("id_bytes, first_id", [(2, 0), (4, 2**31)])
def test_document_ranges_round_trip_and_file_is_standard_zstd(id_bytes, first_id):
    ids, data = make_token_file(id_bytes, first_id)
    reader = TokenFileReader(pa.BufferReader(data))
    for start in range(6):
        for stop in range(start + 1, 7):
            assert (
                reader.read(start, stop).values.tolist()
                == ids.part(start, stop).values.tolist()
            )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(data), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, f"<u{id_bytes}").tolist() == ids.values.tolist()


def test_corrupt_frame_is_detected_and_other_frames_remain_readable():
    ids, data = make_token_file()
    data[12] ^= 1
    reader = TokenFileReader(pa.BufferReader(data))
    assert reader.read(3, 6).values.tolist() == ids.part(3, 6).values.tolist()
    with pytest.raises(CorruptTokenFileError, match="frame 0"):
        reader.read(1, 2)


def test_rejects_truncated_file_or_corrupt_index():
    _, data = make_token_file()
    for corrupt_data in (b"", data[:-1], data[1:], data[:-120] + b"?" + data[-119:]):
        with pytest.raises(CorruptTokenFileError):
            TokenFileReader(pa.BufferReader(corrupt_data))


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tokenizer, library_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "BATCH_BYTES", 30)
    rows = make_edge_case_rows()
    path = str(tmp_path / "with space")
    write_token_files(
        documents(spark, rows),
        path,
        tokenizer,
        end_id=2,
        frame_tokens=100,
        file_tokens=10,
    )
    stored_rows = collect_sorted_tuples(
        read_token_files(spark, path), "start", "doc_id", "n_tokens", "ids"
    )
    assert len(list(tmp_path.glob("*/tokens-*.zst"))) > 3
    assert [row[1] for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row[0] for row in stored_rows] == [
        0,
        *accumulate(row[2] for row in stored_rows[:-1]),
    ]
    assert Counter((row[1], row[3]) for row in stored_rows) == Counter(
        (doc_id, np.array([*library_ids(text), 2], "<u4").tobytes())
        for doc_id, text in rows
    )
    filtered_df = read_token_files(spark, path, doc_ids={0, 3, 5, 99})
    assert collect_sorted_tuples(filtered_df, "start", "doc_id", "n_tokens", "ids") == [
        row for row in stored_rows if row[1] in (0, 3, 5)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), path, tokenizer, end_id=2)


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(None, None)], [(None, 0, 1, (70_000).to_bytes(4, "little"))])],
)
def test_handles_empty_input_and_all_null_row(
    spark, tokenizer, tmp_path, rows, expected
):
    write_token_files(documents(spark, rows), str(tmp_path), tokenizer, end_id=70_000)
    assert (
        collect_sorted_tuples(
            read_token_files(spark, str(tmp_path)), "doc_id", "start", "n_tokens", "ids"
        )
        == expected
    )


def test_query_matches_reference_on_sample_data(spark, library_ids):
    expected, start = [], 0
    for doc_id, text in collect_sorted_tuples(
        tables.documents(spark, data_dir("sf0.001")), "doc_id", "text"
    ):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    stored_df = queries.stored_tokens(spark, data_dir("sf0.001"))
    assert (
        collect_sorted_tuples(stored_df, "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )
