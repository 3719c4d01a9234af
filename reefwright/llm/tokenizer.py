"""Count and encode tokens using byte-level BPE files from ``tokenizers``, with a fast path for whole tokens."""

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reefwright.llm.batches import (
    Batches,
    Ragged,
    lengths_to_offsets,
    iter_text_batches,
)
from reefwright.llm.frames import select_texts
from reefwright.llm.merges import MergeRules
from reefwright.llm.pretokens import Pretokens, character_classes, split_pretokens

BATCH_BYTES = 8 * 2**20
"""Bytes of text tokenised per batch. BPE merges run once per distinct pre-token in a batch."""

# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokenizer:
    """Produces the same ids as ``tokenizers``, without adding BOS or EOS. Special tokens in a text map to their ids."""

    classes: np.ndarray
    specials: tuple[bytes, ...]
    whole_tokens: pa.Array
    whole_ids: pa.Array
    merges: MergeRules
    n_ids: int

    @staticmethod
    def from_file(path: str) -> "Tokenizer":
        """Load a vocabulary, and use ``tokenizers`` to verify which entries encode as a single token.

        Vocabulary membership is not enough, since the merges may produce different tokens. The file is
        read only on the driver. Other tokenizer types raise ``ValueError``.
        """
        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        spec = json.loads(hf_tokenizer.to_str())
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        merge_pairs = spec["model"]["merges"]
        model = hf_tokenizer.model
        special_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        token_to_id = {
            _token_to_bytes(text): token_id
            for text, token_id in vocab.items()
            if [t.id for t in model.tokenize(text)] == [token_id]
        }
        merges = MergeRules(
            byte_ids=[token_to_id[bytes([byte])] for byte in range(256)],
            ranks={
                (vocab[left], vocab[right]): rank
                for rank, (left, right) in enumerate(merge_pairs)
            },
            id_of_rank=[vocab[left + right] for left, right in merge_pairs],
        )
        token_to_id |= special_tokens
        whole_tokens = pa.array(token_to_id, pa.binary())
        whole_ids = pa.array(token_to_id.values(), pa.int32())
        return Tokenizer(
            _tokenizers_character_classes(),
            tuple(special_tokens),
            whole_tokens,
            whole_ids,
            merges,
            hf_tokenizer.get_vocab_size(),
        )

    def count(self, texts: Ragged) -> np.ndarray:
        """Count the tokens in each text. BPE merges run only on pre-tokens that miss the whole-token lookup."""
        pretokens, whole_ids = self._split(texts)
        counts = np.ones(len(whole_ids), np.int64)
        miss_indices = np.flatnonzero(whole_ids < 0)
        counts[miss_indices] = self.merges.side_by_side(
            pretokens.distinct.take(miss_indices)
        ).lengths
        return np.diff(lengths_to_offsets(counts[pretokens.order])[pretokens.offsets])

    def encode(self, texts: Ragged, end_id: int) -> Ragged:
        """Encode each text as token ids followed by ``end_id``."""
        pretokens, whole_ids = self._split(texts)
        ids = pretokens.ids(whole_ids, self.merges.side_by_side)
        return Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _split(self, texts: Ragged) -> tuple[Pretokens, np.ndarray]:
        pretokens = split_pretokens(texts, self.classes, self.specials)
        match_indices = pc.index_in(pretokens.distinct.to_arrow(), self.whole_tokens)
        return pretokens, self.whole_ids.take(match_indices).fill_null(-1).to_numpy()


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, limit: int) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for each row's full text, without a shuffle.

    A null text is treated as empty: zero bytes and zero tokens. Duplicate rows and null ids are counted
    like any other row, empty input returns no rows, and other columns are ignored.
    """

    def count_partition(batches: Batches) -> Batches:
        for batch, texts in iter_text_batches(batches, BATCH_BYTES):
            sizes = {"n_bytes": texts.lengths, "n_tokens": tokenizer.count(texts)}
            yield pa.record_batch({"doc_id": batch["doc_id"], **sizes})

    counts_df = select_texts(docs).mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported_options += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _tokenizers_character_classes() -> np.ndarray:
    def extract_matching_chars(pattern: str, text: str) -> str:
        return tokenizers.normalizers.Replace(
            tokenizers.Regex(f"[^{pattern}]+"), ""
        ).normalize_str(text)

    return character_classes(extract_matching_chars)
