"""Pre-tokenization: splitting texts into the spans within which byte-level BPE applies merges."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from reefwright.llm.batches import Ragged
from reefwright.llm.words import NUM_CODE_POINTS, classify_bytes

# The standard pre-tokenization regex for byte-level vocabularies, implemented by ``split_pretokens``.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID_DTYPE = np.dtype("<u4")
"""The dtype of token ids in binary columns. Unpack them with ``np.frombuffer(ids, TOKEN_ID_DTYPE)``."""

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _NUMBER, _SPACE = 1, 2, 3


@dataclass(frozen=True)
class Pretokens:
    """The dictionary-encoded pre-tokens of a batch.

    ``order`` holds an index into ``distinct`` for each occurrence, and ``offsets`` marks each text's range in it.
    """

    distinct: Ragged
    order: np.ndarray
    offsets: np.ndarray

    def ids(self, vocab_ids: np.ndarray, merge: Callable[[Ragged], Ragged]) -> Ragged:
        """Return each text's token ids, given one id per distinct pre-token, or -1 where ``merge`` must encode it."""
        needs_merge = vocab_ids < 0
        merged = merge(self.distinct.take(np.flatnonzero(needs_merge)))
        lengths = np.ones(len(vocab_ids), np.int64)
        lengths[needs_merge] = merged.lengths
        values = np.repeat(vocab_ids, lengths)
        values[values < 0] = merged.values
        return (
            Ragged.of_lengths(values.astype(TOKEN_ID_DTYPE), lengths)
            .take(self.order)
            .joined(self.offsets)
        )


def character_classes(find_matches: Callable[[str, str], str]) -> np.ndarray:
    """Classify every code point using a library's regex engine, whose Unicode version may differ from Python's.

    ``find_matches(pattern, text)`` must return the characters of ``text`` that match ``pattern`` in that engine.
    """
    classes = np.zeros(NUM_CODE_POINTS, np.uint8)
    for plane in np.arange(NUM_CODE_POINTS, dtype="<u4").reshape(-1, 0x10000):
        characters = plane.tobytes().decode("utf-32-le", "ignore")
        for char_class, pattern in (
            (_LETTER, r"\p{L}"),
            (_NUMBER, r"\p{N}"),
            (_SPACE, r"\s"),
        ):
            classes[
                np.frombuffer(
                    find_matches(pattern, characters).encode("utf-32-le"), "<u4"
                )
            ] = char_class
    return classes


def split_pretokens(
    texts: Ragged, classes: np.ndarray, special_tokens: Sequence[bytes] = ()
) -> Pretokens:
    """Split a batch of texts by ``SPLIT_PATTERN``. A special token is one pre-token and acts as a text boundary."""
    special_spans = _find_special_tokens(texts, special_tokens)
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[special_spans.ravel()] = True
    is_start = _find_match_starts(
        texts.values, classify_bytes(texts.values, classes), is_boundary
    )
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    starts = np.flatnonzero(is_start)
    encoded = Ragged(texts.values, starts).to_arrow().dictionary_encode()
    return Pretokens(
        Ragged.from_arrow(encoded.dictionary),
        encoded.indices.to_numpy(),
        starts.searchsorted(texts.offsets),
    )


def _find_special_tokens(texts: Ragged, special_tokens: Sequence[bytes]) -> np.ndarray:
    spans = []
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(texts.offsets.tolist()):
            spans += [
                match.span() for match in pattern.finditer(texts.values, start, end)
            ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_match_starts(
    data: np.ndarray, byte_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Mark a match start at each character class change, except for whitespace before a word and for contractions."""
    is_start = is_boundary.copy()
    is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split the last whitespace character before a word from its run. If it is an ASCII space, prefix it to the word.
    before_word = (
        (byte_classes[:-1] == _SPACE)
        & (byte_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_prefix_space = before_word & (data[:-1] == ord(" "))
    is_start[:-2] |= is_prefix_space
    is_start[1:-1] &= ~is_prefix_space
    whitespace_starts = np.flatnonzero(before_word & ~is_prefix_space)
    while (is_continuation_byte := data[whitespace_starts] & 0xC0 == 0x80).any():
        whitespace_starts -= is_continuation_byte
    is_start[whitespace_starts] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start
