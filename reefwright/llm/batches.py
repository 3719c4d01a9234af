"""Executor-side helpers for ragged arrays and size-bounded Arrow batches."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_lengths(values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return Ragged(values, lengths_to_offsets(lengths))

    @staticmethod
    def from_arrow(array: pa.Array, dtype: np.dtype = np.dtype(np.uint8)) -> "Ragged":
        """View an Arrow string or binary array as rows of ``dtype`` values. Nulls become empty rows."""
        array = array.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return Ragged(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def part(self, start: int, stop: int) -> "Ragged":
        """Return the slice of rows in ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, which may contain duplicates."""
        return Ragged.from_arrow(self.to_arrow().take(indices), self.values.dtype)

    def joined(self, row_offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive ``row_offsets`` into a single row."""
        return Ragged(self.values, self.offsets[row_offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def chunk_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Return evenly sized row ranges of up to about ``chunk_size`` values each. Oversized rows are never split."""
    split_points = np.linspace(
        0, offsets[-1], -(-offsets[-1] // chunk_size), endpoint=False
    )
    return pairwise(
        np.unique(
            [0, *np.searchsorted(offsets, split_points), len(offsets) - 1]
        ).tolist()
    )


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield batches of about ``target_bytes`` of text, each with its ``text`` column as bytes. Texts are not split."""
    for batch in batches:
        texts = Ragged.from_arrow(batch["text"])
        for start, stop in chunk_ranges(texts.offsets, target_bytes):
            yield batch.slice(start, stop - start), texts.part(start, stop)


def group_offsets(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the offsets that split a batch into runs of equal keys. Keys must not be null."""
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.concatenate(
        [[0], np.flatnonzero(np.any(key_changes, axis=0)) + 1, [len(batch)]]
    )


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Rebatch input sorted by ``keys`` so that no group spans two batches. The caller must bound the group size."""
    pending = None
    for batch in filter(len, batches):
        if pending is not None:
            (batch,) = (
                pa.Table.from_batches([pending, batch]).combine_chunks().to_batches()
            )
        last_group_start = group_offsets(batch, *keys)[-2]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = batch.slice(last_group_start)
    if pending is not None:
        yield pending


def iter_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Yield one batch per group. The input must be sorted by ``keys``."""
    for batch in align_batches_to_groups(batches, *keys):
        for start, stop in pairwise(group_offsets(batch, *keys)):
            yield batch.slice(start, stop - start)
