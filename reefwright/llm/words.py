"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

from dataclasses import dataclass

import numpy as np
import xxhash

from reefwright.llm.batches import Ragged

NUM_CODE_POINTS = 0x110000

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of ``data`` with vectorised operations, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_chunk(spans: np.ndarray | slice, offset: int) -> np.ndarray:
        return (
            uint64_view[starts[spans] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offset, 8)]
        )

    hashes = mix64(
        read_chunk(slice(None), 0) ^ lengths.astype(np.uint64) * _GOLDEN_GAMMA
    )
    pending_spans = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        if not len(pending_spans):
            break
        hashes[pending_spans] = mix64(
            hashes[pending_spans] ^ read_chunk(pending_spans, offset)
        )
        pending_spans = pending_spans[lengths[pending_spans] > offset + 8]
    for span in pending_spans:
        hashes[span] = xxhash.xxh3_64_intdigest(
            padded[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def classify_bytes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of its code point in the ``classes`` lookup table."""
    result = np.frombuffer(bytearray(data).translate(classes[:256].tobytes()), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    code_points = data[lead_positions] & (0x7F >> widths)
    for offset in (1, 2, 3):
        has_byte = widths > offset
        code_points[has_byte] = (
            code_points[has_byte] << 6 | data[lead_positions[has_byte] + offset] & 0x3F
        )
    for offset in (0, 1, 2, 3):
        has_byte = widths > offset
        result[lead_positions[has_byte] + offset] = classes[code_points[has_byte]]
    return result


def build_alphanumeric_table() -> np.ndarray:
    """Build a lookup table indexed by code point, with 1 for letters and digits and 0 otherwise."""
    return np.char.isalnum(np.arange(NUM_CODE_POINTS, dtype="<u4").view("<U1")).view(
        np.uint8
    )


@dataclass(frozen=True)
class Words:
    """Word spans in a batch's ASCII-lowercased bytes, with offsets that group the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def between_spaces(texts: Ragged) -> "Words":
        """Split texts on ASCII whitespace."""
        data = texts.values
        return Words._runs(texts, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    @staticmethod
    def made_of(texts: Ragged, word_characters: np.ndarray) -> "Words":
        """Split texts into runs of the code points flagged in the ``word_characters`` lookup table."""
        return Words._runs(
            texts, classify_bytes(texts.values, word_characters).view(bool)
        )

    @staticmethod
    def _runs(texts: Ragged, in_word: np.ndarray) -> "Words":
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
        lowercased = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
        return Words(
            lowercased,
            starts,
            inclusive_ends + 1,
            np.searchsorted(starts, texts.offsets),
        )

    def hashes(self, stem_bytes: int | None = None) -> Ragged:
        """Hash each text's words in order, using only the first ``stem_bytes`` bytes of each word if given."""
        lengths = self.ends - self.starts
        lengths = np.minimum(lengths, stem_bytes) if stem_bytes else lengths
        return Ragged(hash_spans(self.data, self.starts, lengths), self.offsets)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each text's ``width``-word shingles in order. A shorter text has one shingle, and an empty text has none."""
    lengths = words.lengths
    pad_width = width - 1
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_width), 0)
    n_windows = max(len(padded) - pad_width, 0)
    hashes = padded[:n_windows].copy()
    for offset in range(1, width):
        hashes *= _GOLDEN_GAMMA
        hashes += padded[offset : offset + n_windows]
    counts = np.maximum(lengths - pad_width, lengths > 0)
    is_shingle_start = np.repeat(
        np.tile([True, False], len(words)),
        np.stack([counts, lengths + pad_width - counts], 1).ravel(),
    )
    return Ragged.of_lengths(mix64(hashes[is_shingle_start[:n_windows]]), counts)


def distinct(rows: Ragged) -> Ragged:
    """Sort and deduplicate the values within each row."""
    sorted_rows = Ragged(rows.values.copy(), rows.offsets)
    for row in range(len(rows)):
        sorted_rows[row].sort()
    is_duplicate = np.zeros(len(rows.values) + 1, bool)
    is_duplicate[1:-1] = sorted_rows.values[1:] == sorted_rows.values[:-1]
    is_duplicate[rows.offsets] = False
    duplicate_indices = np.flatnonzero(is_duplicate)
    return Ragged(
        np.delete(sorted_rows.values, duplicate_indices),
        rows.offsets - np.searchsorted(duplicate_indices, rows.offsets),
    )


def compute_minhash_signatures(sets: Ragged, n_hashes: int) -> np.ndarray:
    """Return a row of ``n_hashes`` independent 32-bit MinHash values for each set of hashes. Sets must be non-empty."""
    seeds = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * _GOLDEN_GAMMA)
        .view(np.uint32)
        .reshape(-1, 2)
    )
    members = (sets.values >> np.uint64(32)).astype(np.uint32)
    permuted = np.empty_like(members)
    signatures = np.empty((n_hashes, len(sets)), np.uint32)
    for row, (multiplier, increment) in zip(signatures, seeds | np.uint32(1)):
        np.add(np.multiply(members, multiplier, out=permuted), increment, out=permuted)
        np.minimum.reduceat(permuted, sets.offsets[:-1], out=row)
    return np.ascontiguousarray(signatures.T)
