"""Byte-pair encoding (BPE): repeatedly merge the lowest-ranked adjacent pair, taking the leftmost on ties."""

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd

from reefwright.llm.batches import Ragged, chunk_ranges

_NO_RANK = 2**24
_POSITION_BITS = 6
_MAX_WIDTH = 2**_POSITION_BITS
_LINKED_BYTES = 2**13


class MergeRules:
    """A vocabulary's BPE merge rules, with heap-based and vectorized encoders that produce the same token ids."""

    def __init__(
        self,
        byte_ids: Sequence[int],
        ranks: Mapping[tuple[int, int], int],
        id_of_rank: Sequence[int],
    ):
        self._byte_ids = np.array(byte_ids, np.int32)
        self._id_of_rank = np.array(id_of_rank, np.int32)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in ranks], dtype=np.int64
        )
        self._ranks = np.array([*ranks.values(), _NO_RANK], np.int32)
        self._byte_ranks = self._rank(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        ).reshape(256, 256)
        self._followers: list[dict[int, int]] = []

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def by_heap(self, words: Ragged) -> Ragged:
        """Encode each word using a heap of candidate pairs over a linked list of its bytes: O(n log n) for n bytes."""
        id_of_rank = self._id_of_rank.tolist()
        chunks = [
            self._merge_linked(words.part(*rows), id_of_rank)
            for rows in chunk_ranges(words.offsets, _LINKED_BYTES)
        ]
        ids = np.concatenate([np.empty(0, np.int32), *chunks])
        separators = np.flatnonzero(ids < 0)
        return Ragged.of_lengths(
            np.delete(ids, separators), np.diff(separators, prepend=-1) - 1
        )

    def _merge_linked(self, words: Ragged, id_of_rank: list[int]) -> np.ndarray:
        """Encode a chunk of words, ending each with the separator -1. Heap entries are ``rank << 32 | position``."""
        pair_ranks = self._followers or self._list_followers()
        ranks = self._byte_ranks[words.values, np.roll(words.values, -1)]
        ranks[words.offsets[1:] - 1] = _NO_RANK
        ranks = np.insert(ranks, words.offsets[1:], _NO_RANK)
        entries = ranks.astype(np.int64) << 32 | np.arange(len(ranks))
        positions = np.flatnonzero(ranks < _NO_RANK)
        initial_entries = entries[positions].tolist()
        valid_entry = entries.tolist()
        ids = np.insert(self._byte_ids[words.values], words.offsets[1:], -1).tolist()
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        for start, stop in pairwise(
            positions.searchsorted(words.offsets + np.arange(len(words) + 1)).tolist()
        ):
            heap = initial_entries[start:stop]
            heapify(heap)
            while heap:
                entry = heappop(heap)
                position = entry & 0xFFFFFFFF
                if valid_entry[position] != entry:
                    continue
                before = prev_pos[position]
                removed = next_pos[position]
                after = next_pos[position] = next_pos[removed]
                prev_pos[after] = position
                token = ids[position] = id_of_rank[entry >> 32]
                ids[removed] = valid_entry[removed] = valid_entry[position] = (
                    valid_entry[before]
                ) = -2
                if (rank := pair_ranks[token].get(ids[after])) is not None:
                    entry = valid_entry[position] = rank | position
                    heappush(heap, entry)
                if (rank := pair_ranks[ids[before]].get(token)) is not None:
                    entry = valid_entry[before] = rank | before
                    heappush(heap, entry)
        merged_ids = np.array(ids, np.int32)
        return merged_ids[merged_ids != -2]

    def _list_followers(self) -> list[dict[int, int]]:
        """Build the lookup ``[left id][right id] -> rank << 32``. The last entry, for the separator, stays empty."""
        self._followers = [
            {} for _ in range(self._id_of_rank.max(initial=self._byte_ids.max()) + 2)
        ]
        for pair, rank in zip(self._pairs.tolist(), self._ranks.tolist()):
            self._followers[pair >> 32][pair & 0xFFFFFFFF] = rank << 32
        return self._followers

    def side_by_side(self, words: Ragged) -> Ragged:
        """Encode each word with vectorized merges, treating all words of equal width as the columns of one matrix.

        Each step merges one pair per column, then adds the words of the next smaller width. The rare
        words longer than ``_MAX_WIDTH`` fall back to ``by_heap``.
        """
        lengths = words.lengths
        starts = words.offsets[:-1]
        result = np.full(len(words.values), -1, np.int32)
        counts = np.zeros(len(words), np.int64)

        long_words = np.flatnonzero(lengths > _MAX_WIDTH)
        merged = self.by_heap(words.take(long_words))
        counts[long_words] = merged.lengths
        for row, word in enumerate(long_words):
            result[starts[word] : starts[word] + counts[word]] = merged[row]

        max_width = int(lengths[lengths <= _MAX_WIDTH].max(initial=0))
        active, ids, ranks = (
            np.empty(0, np.int64),
            np.empty((max_width, 0), np.int32),
            np.empty((max_width, 0), np.int32),
        )
        for width in range(max_width, 0, -1):
            positions = np.arange(width, dtype=np.int32)[:, None]
            new_words = np.flatnonzero(lengths == width)
            word_bytes = words.values[starts[new_words] + positions]
            active, ids = np.concatenate([active, new_words]), np.hstack(
                [ids, self._byte_ids[word_bytes]]
            )
            ranks = np.hstack(
                [ranks, self._byte_ranks[word_bytes, np.roll(word_bytes, -1, axis=0)]]
            )
            ranks[-1] = _NO_RANK

            best = (ranks << _POSITION_BITS | positions).min(axis=0)
            finished = best >= _NO_RANK << _POSITION_BITS
            result[starts[active[finished]] + positions] = ids.compress(
                finished, axis=1
            )
            counts[active[finished]] = width
            active, best, ids, ranks = (
                array.compress(~finished, axis=-1)
                for array in (active, best, ids, ranks)
            )
            ids, ranks = self._merge_one_pair_each(
                ids, ranks, best % _MAX_WIDTH, self._id_of_rank[best >> _POSITION_BITS]
            )
        return Ragged.of_lengths(result[result >= 0], counts)

    def _merge_one_pair_each(
        self,
        ids: np.ndarray,
        ranks: np.ndarray,
        positions: np.ndarray,
        tokens: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        in_prefix = np.arange(len(ids) - 1, dtype=np.int32)[:, None] < positions
        ids = np.where(in_prefix, ids[:-1], ids[1:]).ravel()
        ranks = np.where(in_prefix, ranks[:-1], ranks[1:]).ravel()
        n_words = len(positions)
        flat_indices = positions.astype(np.int64) * n_words + np.arange(n_words)
        ids[flat_indices] = tokens
        changed = np.concatenate(
            [
                flat_indices[positions > 0] - n_words,
                flat_indices[positions < len(in_prefix) - 1],
            ]
        )
        ranks[changed] = self._rank(ids[changed], ids[changed + n_words])
        return ids.reshape(in_prefix.shape), ranks.reshape(in_prefix.shape)
