"""Minimal perfect hashing of byte strings using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reefwright.llm.batches import Ragged
from reefwright.llm.words import hash_spans, mix64


class PerfectHash:
    """Maps n fixed byte strings to n slots without collisions, so a lookup takes one probe and one comparison.

    Keys are hashed into buckets. A bucket with several keys stores a seed that maps them all to free
    slots; a bucket with one key stores that key's slot ``s`` directly, encoded as ``-1 - s``.
    """

    def __init__(self, mapping: Mapping[bytes, int]):
        keys = pa.array(mapping, pa.binary())
        hashes = _hash_strings(Ragged.from_arrow(keys))
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("two keys have the same 64-bit hash")
        self._seeds = _choose_seeds(hashes)
        slot_order = np.argsort(self.slots(Ragged.from_arrow(keys)))
        self._keys = keys.take(slot_order)
        self._values = np.array(list(mapping.values()), np.int32)[slot_order]

    def slots(self, strings: Ragged) -> np.ndarray:
        """Return the slot each string hashes to, whether or not it is a key."""
        hashes = _hash_strings(strings)
        n_slots = len(self._seeds)
        seeds = self._seeds[_compute_slots(hashes, 0, n_slots)]
        return np.where(seeds < 0, -1 - seeds, _compute_slots(hashes, seeds, n_slots))

    def lookup(self, strings: Ragged) -> np.ndarray:
        """Return each string's value, or -1 if it is not a key."""
        slots = self.slots(strings)
        is_key = pc.equal(self._keys.take(slots), strings.to_arrow()).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_key, self._values[slots], -1)


def _hash_strings(strings: Ragged) -> np.ndarray:
    return hash_spans(strings.values, strings.offsets[:-1], strings.lengths)


def _compute_slots(
    hashes: np.ndarray, seeds: np.ndarray | int, n_slots: int
) -> np.ndarray:
    return (
        mix64(hashes + np.asarray(seeds).astype(np.uint64)) % np.uint64(n_slots)
    ).astype(np.int64)


def _choose_seeds(hashes: np.ndarray) -> np.ndarray:
    """Find a collision-free seed per bucket, largest first, trying each seed on all pending buckets of one size."""
    n_slots = len(hashes)
    buckets = _compute_slots(hashes, 0, n_slots)
    sizes = np.bincount(buckets, minlength=n_slots)
    seeds = np.zeros(n_slots, np.int64)
    occupied = np.zeros(n_slots, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes[buckets] == size)
        seed = 0
        while len(pending):
            seed += 1
            slots = _compute_slots(hashes[pending], seed, n_slots)
            has_collision = occupied[slots] | (np.bincount(slots)[slots] > 1)
            is_placed = ~np.isin(buckets[pending], buckets[pending[has_collision]])
            seeds[buckets[pending[is_placed]]], occupied[slots[is_placed]] = seed, True
            pending = pending[~is_placed]
    seeds[sizes == 1] = -1 - np.flatnonzero(~occupied)
    return seeds
