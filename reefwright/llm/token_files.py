"""Store a corpus as seekable files of token ids, so readers decompress only the documents they request.

Tasks write and read the files through Arrow file systems, so the directory may be on a shared mount, HDFS,
S3 or GCS. Its ``_manifest`` Parquet table is written last and lists the files in order.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from reefwright.llm.batches import Batches, Ragged, chunk_ranges, iter_text_batches
from reefwright.llm.frames import shuffle_partitions, select_texts
from reefwright.llm.seekable import TokenFileReader, TokenFileWriter
from reefwright.llm.tokenizer import BATCH_BYTES, Tokenizer
from reefwright.operators.running import with_running_aggregates
from reefwright.sources.files import Folder
from reefwright.sources.scans import scan
from reefwright.sources.scratch import written_table

_MANIFEST_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_tokens long"
_MANIFEST_DIR = "_manifest"
_IDS_PER_BATCH = 2**20

EncodedBatch = tuple[pa.Array, Ragged]
"""A batch of document ids and their token ids."""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    frame_tokens: int = 2**15,
    file_tokens: int = 2**27,
) -> None:
    """Encode each full text, append ``end_id``, and write the ids in ascending ``doc_id`` order to a new directory.

    Ids use two bytes if the vocabulary allows. Files roll over after the batch that reaches ``file_tokens``.
    Each file is renamed to its final name only when complete, and task retries are idempotent.

    A null or empty text is encoded as just the end id. Every row is written: null ids sort first, and
    duplicate ids are ordered by text hash. Empty input produces an empty manifest.
    Other columns are ignored.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    uri = folder.uri()
    id_bytes = 2 if max(tokenizer.n_ids - 1, end_id) < 2**16 else 4

    def write_partition(batches: Batches) -> Batches:
        text_batches = iter_text_batches(batches, BATCH_BYTES)
        encoded_batches = (
            (batch["doc_id"], tokenizer.encode(texts, end_id))
            for batch, texts in text_batches
        )
        for file_index, file_batches in enumerate(
            _group_by_file(encoded_batches, file_tokens)
        ):
            name = f"tokens-{TaskContext.get().partitionId():07d}-{file_index:05d}.zst"
            yield _write_file(uri, name, file_batches, id_bytes, frame_tokens)

    sort_keys = [col("doc_id"), col("text_hash")]
    partitioned_df = (
        select_texts(docs)
        .withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*sort_keys)
    )
    files_df = written_table(
        partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
    )
    with_running_aggregates(
        files_df, [], ["file"], sum_before={"start": "n_tokens"}
    ).write.parquet((folder / _MANIFEST_DIR).path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for the documents in a directory, optionally filtered to ``doc_ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` are little-endian unsigned 32-bit integers.
    Files and frames with no requested document are skipped. A corrupt frame raises ``CorruptTokenFileError``.
    """
    folder = Folder(spark, path)
    uri = folder.uri()
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def may_contain_requested_ids(entry: dict) -> bool:
        min_id = entry["first_doc_id"]
        max_id = entry["last_doc_id"]
        return requested_ids is None or (
            min_id is not None
            and requested_ids.searchsorted(min_id)
            < requested_ids.searchsorted(max_id, "right")
        )

    def read_partition(batches: Batches) -> Batches:
        file_system, root = _resolve_filesystem(uri)
        for batch in batches:
            for entry in filter(may_contain_requested_ids, batch.to_pylist()):
                with file_system.open_input_file(
                    f"{root}/{entry['file']}"
                ) as input_file:
                    yield from _read_documents(
                        TokenFileReader(input_file), entry["start"], requested_ids
                    )

    manifest_df = scan(
        spark, f"{_MANIFEST_SCHEMA}, start long", (folder / _MANIFEST_DIR).path
    )
    repartitioned_df = manifest_df.repartition(shuffle_partitions(manifest_df))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark directory URI to an Arrow file system and path."""
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _group_by_file(
    encoded_batches: Iterable[EncodedBatch], file_tokens: int
) -> Iterator[Iterator[EncodedBatch]]:
    total_tokens = 0

    def assign_file_index(batch: EncodedBatch) -> int:
        nonlocal total_tokens
        offset, total_tokens = total_tokens, total_tokens + len(batch[1].values)
        return offset // file_tokens

    return (
        file_batches for _, file_batches in groupby(encoded_batches, assign_file_index)
    )


def _write_file(
    uri: str,
    name: str,
    batches: Iterable[EncodedBatch],
    id_bytes: int,
    frame_tokens: int,
) -> pa.RecordBatch:
    """Write one token file and return its manifest row."""
    file_system, root = _resolve_filesystem(uri)
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
    id_bounds = []
    n_tokens = 0
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        writer = TokenFileWriter(stream, id_bytes, frame_tokens)
        for doc_ids, token_ids in batches:
            writer.add(doc_ids, token_ids)
            id_bounds += pc.min_max(doc_ids).values()
            n_tokens += len(token_ids.values)
        writer.finish()
    file_system.move(temp_path, f"{root}/{name}")
    min_id, max_id = pc.min_max(pa.array(id_bounds)).values()
    return pa.record_batch(
        {
            "file": [name],
            "first_doc_id": [min_id],
            "last_doc_id": [max_id],
            "n_tokens": [n_tokens],
        }
    )


def _read_documents(
    reader: TokenFileReader, file_start: int, requested_ids: np.ndarray | None
) -> Batches:
    doc_ids = reader.documents["doc_id"].copy()
    has_id = reader.documents["has_id"]
    is_requested = (
        np.ones(len(doc_ids), bool)
        if requested_ids is None
        else has_id & np.isin(doc_ids, requested_ids)
    )
    runs = np.flatnonzero(np.diff(is_requested, prepend=False, append=False)).reshape(
        -1, 2
    )
    for run_start, run_stop in runs:
        offsets = reader.starts[run_start : run_stop + 1]
        for start, stop in run_start + np.array(
            list(chunk_ranges(offsets - offsets[0], _IDS_PER_BATCH))
        ):
            token_ids = reader.read(start, stop)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[start:stop], mask=~has_id[start:stop]),
                    "start": file_start + reader.starts[start:stop],
                    "n_tokens": token_ids.lengths,
                    "ids": token_ids.to_arrow(),
                }
            )
