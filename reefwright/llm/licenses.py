"""Detect license notices anywhere in a text, using MinHash LSH for candidates and exact containment to verify them.

Words are runs of letters and digits with A-Z lowercased, so punctuation, comment markers and line breaks are
ignored. Templates are grouped into size classes, and each class scans with sliding windows of twice its size.
This puts a lower bound on the Jaccard similarity between a matching template and its window, regardless of
text length, and that bound determines the number of LSH bands.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from reefwright.llm.batches import Batches, Ragged, iter_text_batches
from reefwright.llm.frames import select_texts
from reefwright.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from reefwright.llm.words import (
    Words,
    build_alphanumeric_table,
    distinct,
    compute_minhash_signatures,
    mix64,
    hash_shingles,
)

ROWS_PER_BAND = 2

_STRIDES_PER_WINDOW = 4
_BATCH_BYTES = 2**22
_WINDOWS_PER_BATCH = 1024
_MATCH_DTYPE = np.dtype(
    [(name, np.int64) for name in ("template", "n_found", "n_missing", "first", "last")]
)


def min_bands_required(similarity: float, miss_probability: float) -> int:
    """Return the fewest bands with a false negative rate of at most ``miss_probability`` at this Jaccard similarity."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


class BandIndex:
    """LSH band index over templates with at most ``size`` shingles.

    Any passage of up to 1.5 times ``size`` fits entirely within some window, which allows for inserted words.
    """

    def __init__(
        self,
        size: int,
        template_ids: np.ndarray,
        sets: Ragged,
        containment: float,
        miss_probability: float,
    ):
        self._numbers = template_ids
        self._sets = sets
        self._width = 2 * size
        self._needed = np.ceil(np.round(containment * sets.lengths, 9))
        self.least_similarity = (
            self._needed / (self._width + sets.lengths - self._needed)
        ).min()
        self.n_bands = min_bands_required(self.least_similarity, miss_probability)
        self._shingles = pd.Index(np.unique(sets.values))
        keys = self._band_keys(sets).ravel()
        distinct_keys, bucket_sizes = np.unique(keys, return_counts=True)
        self._keys = pd.Index(distinct_keys)
        self._holders = Ragged.of_lengths(
            np.argsort(keys) // self.n_bands, bucket_sizes
        )

    def matches(self, shingles: Ragged, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield verified matches in the texts' shingles. ``positions`` locates those that occur in any template."""
        starts, text_ends = self._windows(
            shingles,
            positions[self._shingles.get_indexer(shingles.values[positions]) >= 0],
        )
        for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(offset, offset + _WINDOWS_PER_BATCH)
            window_positions = np.minimum(
                starts[batch, None] + np.arange(self._width), text_ends[batch, None] - 1
            )
            windows = shingles.values[window_positions]
            for template, is_candidate in self._retrieve(windows):
                yield self._verify(
                    template, windows[is_candidate], window_positions[is_candidate]
                )

    def _windows(
        self, shingles: Ragged, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return window start and text end offsets, skipping windows with too few template shingles to match."""
        stride = self._width // _STRIDES_PER_WINDOW
        text_starts = shingles.offsets[
            shingles.offsets.searchsorted(positions, "right") - 1, None
        ]
        strides = (positions[:, None] - text_starts) // stride - np.arange(
            _STRIDES_PER_WINDOW
        )
        starts, n_hits = np.unique(
            (text_starts + strides * stride)[strides >= 0], return_counts=True
        )
        starts = starts[n_hits >= self._needed.min()]
        return starts, shingles.offsets[shingles.offsets.searchsorted(starts, "right")]

    def _band_keys(self, sets: Ragged) -> np.ndarray:
        """Combine each band's two 32-bit MinHash values and its band number into one bucket key."""
        return mix64(
            compute_minhash_signatures(sets, ROWS_PER_BAND * self.n_bands).view(
                np.uint64
            )
        ) + np.arange(self.n_bands, dtype="u8")

    def _retrieve(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate template with a mask of the windows it collides with in at least one band."""
        keys = self._band_keys(
            Ragged(windows.ravel(), self._width * np.arange(len(windows) + 1))
        )
        buckets = self._keys.get_indexer(keys.ravel())
        collisions = np.flatnonzero(buckets >= 0)
        candidates = self._holders.take(buckets[collisions])
        collides = np.zeros((len(self._sets), len(windows)), bool)
        collides[candidates.values, collisions[candidates.owners] // self.n_bands] = (
            True
        )
        return (
            (template, collides[template])
            for template in np.flatnonzero(collides.any(axis=1))
        )

    def _verify(
        self, template: int, windows: np.ndarray, window_positions: np.ndarray
    ) -> np.ndarray:
        template_shingles = self._sets[template]
        indices = template_shingles.searchsorted(windows) % len(template_shingles)
        rows, columns = np.nonzero(template_shingles[indices] == windows)
        sentinel = window_positions.max() + 1
        first_seen = np.full((len(windows), len(template_shingles)), sentinel)
        np.minimum.at(
            first_seen, (rows, indices[rows, columns]), window_positions[rows, columns]
        )
        is_found = first_seen < sentinel
        matches = np.empty(len(windows), _MATCH_DTYPE)
        matches["template"], matches["n_found"] = self._numbers[template], is_found.sum(
            axis=1
        )
        matches["n_missing"] = len(template_shingles) - matches["n_found"]
        matches["first"], matches["last"] = first_seen.min(axis=1), (
            first_seen * is_found
        ).max(axis=1)
        return matches[matches["n_found"] >= self._needed[template]]


class TemplateIndex:
    """Searchable index of license templates.

    A passage matches if it contains at least the fraction ``containment`` of a template's distinct shingles.
    LSH retrieval misses such a match with probability at most ``miss_probability``.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
        containment: float = 0.8,
        shingle_words: int = 3,
        miss_probability: float = 1e-6,
    ):
        self._characters = build_alphanumeric_table()
        self._shingle_words = shingle_words
        self._licenses = pa.array(
            [template.license for template in templates], pa.string()
        )
        texts = Ragged.from_arrow(
            pa.array([template.text for template in templates], pa.string())
        )
        words = Words.made_of(texts, self._characters).hashes()
        if (
            not len(words)
            or words.lengths.min() < shingle_words
            or not 0 < containment <= 1
        ):
            raise ValueError(
                f"needs templates of {shingle_words} words or more, and a containment up to 1"
            )
        shingles = hash_shingles(words, shingle_words)
        self._shingles = pd.Index(np.unique(shingles.values))
        sizes = 2 ** np.ceil(np.log2(shingles.lengths.clip(2))).astype(int)
        ids_by_size = {size: np.flatnonzero(sizes == size) for size in np.unique(sizes)}
        self.classes = [
            BandIndex(
                size,
                template_ids,
                distinct(shingles.take(template_ids)),
                containment,
                miss_probability,
            )
            for size, template_ids in ids_by_size.items()
        ]

    def scan(self, doc_ids: pa.Array, texts: Ragged) -> pa.RecordBatch:
        """Return the license matches in a batch of texts."""
        words = Words.made_of(texts, self._characters)
        shingles = hash_shingles(words.hashes(), self._shingle_words)
        positions = np.flatnonzero(self._shingles.get_indexer(shingles.values) >= 0)
        all_matches = [
            matches
            for size_class in self.classes
            for matches in size_class.matches(shingles, positions)
        ]
        best = _resolve_overlaps(
            np.concatenate([np.empty(0, _MATCH_DTYPE), *all_matches]),
            len(shingles.values),
        )

        rows = shingles.offsets.searchsorted(best["first"], "right") - 1
        word_shift = words.offsets[rows] - shingles.offsets[rows]
        last_word = best["last"] + word_shift + self._shingle_words - 1
        byte_offsets = np.stack(
            [
                texts.offsets[rows],
                words.starts[best["first"] + word_shift],
                words.ends[last_word],
            ]
        )
        text_start, start, end = byte_offsets - np.flatnonzero(
            texts.values & 0xC0 == 0x80
        ).searchsorted(byte_offsets)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(rows),
                "license": self._licenses.take(best["template"]),
                "template": best["template"].astype(np.int32),
                "containment": best["n_found"] / (best["n_found"] + best["n_missing"]),
                "start": start - text_start,
                "end": end - text_start,
            }
        )


def scan_licenses(docs: DataFrame, index: TemplateIndex) -> DataFrame:
    """Return ``doc_id, license, template, containment, start, end`` for each license notice, without a shuffle.

    Texts are scanned in full. ``template`` is the position in the index's template list, and ``text[start:end]``,
    in code points, is the matched passage. Among overlapping matches, the one with the highest score (shingles
    found minus shingles missing) is kept; ties go to the shorter passage, then the earlier passage, then the
    earlier template. Texts without a notice, including null and empty ones, produce no rows. Duplicate rows and
    rows with null ids are scanned like any other, and other columns are ignored.
    """

    def scan_partition(batches: Batches) -> Batches:
        for batch, texts in iter_text_batches(batches, _BATCH_BYTES):
            yield index.scan(batch["doc_id"], texts)

    schema = "doc_id long, license string, template int, containment double, start long, end long"
    return select_texts(docs).mapInArrow(scan_partition, schema)


def _resolve_overlaps(matches: np.ndarray, n_positions: int) -> np.ndarray:
    matches = np.unique(matches)
    first, last = matches["first"], matches["last"]
    covered = np.zeros(n_positions, bool)
    selected = []
    for match in np.lexsort(
        [
            matches["template"],
            first,
            last - first,
            matches["n_missing"] - matches["n_found"],
        ]
    ):
        span = covered[first[match] : last[match] + 1]
        if not span.any():
            span[:] = True
            selected.append(match)
    return np.sort(matches[selected], order="first")
