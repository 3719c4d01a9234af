"""Byte-level BPE encoding and decoding from a rank file, producing the same token ids as ``tiktoken``."""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from reefwright.llm.batches import Batches, Ragged, chunk_ranges, iter_text_batches
from reefwright.llm.frames import select_texts
from reefwright.llm.merges import MergeRules
from reefwright.llm.perfect_hash import PerfectHash
from reefwright.llm.pretokens import TOKEN_ID_DTYPE, character_classes, split_pretokens
from reefwright.llm.tokenizer import BATCH_BYTES

_IDS_PER_BATCH = 2**20


class RankedVocabulary:
    """A rank-indexed BPE vocabulary with a two-tier lookup.

    A minimal perfect hash resolves pre-tokens that exactly match a vocabulary entry. The rest go through
    heap-based BPE merging over a linked list of their bytes. Special tokens are not supported.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._classes = _tiktoken_character_classes()
        self._whole = PerfectHash(ranks)
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        self._merges = MergeRules(
            byte_ids=[ranks[bytes([byte])] for byte in range(256)],
            ranks={
                (ranks[a], ranks[b]): rank
                for a, b, rank in splits
                if a in ranks and b in ranks
            },
            id_of_rank=range(len(self._tokens)),
        )

    @staticmethod
    def from_file(path: str) -> "RankedVocabulary":
        """Load a file with one base64 token and its rank per line. The file is only needed on the driver."""
        entries = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return RankedVocabulary(
            {base64.b64decode(token): int(rank) for token, _, rank in entries}
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text as token ids."""
        pretokens = split_pretokens(texts, self._classes)
        return pretokens.ids(
            self._whole.lookup(pretokens.distinct), self._merges.by_heap
        )

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes. Raises ``IndexError`` if an id is not in the vocabulary."""
        tokens = self._tokens.take(ids.values)
        if tokens.null_count:
            raise IndexError("an id has no token in this vocabulary")
        return Ragged.from_arrow(tokens).joined(ids.offsets)


def encode_texts(docs: DataFrame, vocabulary: RankedVocabulary) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id, ids``, with the token ids packed as little-endian uint32.

    Null or empty text produces no tokens. Duplicate rows and rows with a null ``doc_id`` are encoded like any
    other row. Empty input returns no rows, and other columns are ignored. No shuffle is required.
    """

    def encode_batches(batches: Batches) -> Batches:
        for batch, texts in iter_text_batches(batches, BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": vocabulary.encode(texts).to_arrow()}
            )

    return select_texts(docs).mapInArrow(encode_batches, "doc_id long, ids binary")


def decode_ids(encoded_df: DataFrame, vocabulary: RankedVocabulary) -> DataFrame:
    """Decode each row's token ids and return ``doc_id, ids, decoded``.

    ``decoded`` is binary because a token sequence may end partway through a multi-byte character. Null ``ids``
    decode to empty bytes, and other columns are ignored.
    """

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = Ragged.from_arrow(batch["ids"], TOKEN_ID_DTYPE)
            for start, stop in chunk_ranges(ids.offsets, _IDS_PER_BATCH):
                decoded = vocabulary.decode(ids.part(start, stop)).to_arrow()
                yield batch.slice(start, stop - start).append_column("decoded", decoded)

    return encoded_df.select("doc_id", "ids").mapInArrow(
        decode_batches, "doc_id long, ids binary, decoded binary"
    )


def _tiktoken_character_classes() -> np.ndarray:
    def extract_matches(pattern: str, text: str) -> str:
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        encoding = tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        return encoding.decode(encoding.encode_ordinary(text))

    return character_classes(extract_matches)
