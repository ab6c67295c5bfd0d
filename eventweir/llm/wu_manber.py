"""Word-level Wu-Manber pattern matching ("A fast algorithm for multi-pattern searching", 1994)."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np

from eventweir.llm.arrays import expand_ranges, find_row_indices, hash_sequences
from eventweir.llm.words import TokenizedBatch

# Each batch is split into lanes of this many words. All lane cursors advance in one vectorized operation.
_LANE_WORDS = 128
_SLOTS_PER_BLOCK = 8


@dataclass(frozen=True)
class WuManber:
    """Wu-Manber lookup tables for patterns of at least ``head`` words.

    ``shifts`` maps the hash of the ``block`` words ending at a cursor to how far the cursor can advance without
    skipping the end of any pattern's ``head``-word prefix. When the shift is zero, the same hash selects a bucket of
    candidate patterns. ``keys`` packs each pattern's bucket into the high 32 bits and its prefix hash into the low
    32 bits, which avoids most full comparisons.
    """

    head: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    source: TokenizedBatch

    @classmethod
    def build(
        cls,
        source: TokenizedBatch,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> WuManber:
        """Index the given word ranges of ``source`` as patterns identified by ``pattern_ids``."""
        prefix_len = int(lengths.min())
        hashes = source.hashes()
        block_size = min(prefix_len // 4 + 1, 3)
        max_shift = prefix_len - block_size + 1
        num_slots = (
            1
            << (
                _SLOTS_PER_BLOCK * min(len(starts) * max_shift, len(source))
            ).bit_length()
        )
        shifts = np.full(num_slots, max_shift, np.min_scalar_type(max_shift))
        for offset in range(max_shift):
            buckets = hash_sequences(hashes, starts + offset, block_size) & (
                num_slots - 1
            )
            shifts[buckets] = max_shift - 1 - offset
        keys = _keys(buckets, hashes, starts, prefix_len)
        order = np.argsort(keys)
        return cls(
            prefix_len,
            block_size,
            shifts,
            keys[order],
            pattern_ids[order],
            starts[order],
            lengths[order],
            source,
        )

    def search(self, words: TokenizedBatch, hashes: np.ndarray) -> np.ndarray:
        """Return the starts, ends and pattern IDs of all matches that do not cross a text boundary."""
        starts, buckets = self._stops(hashes)
        keys = _keys(buckets, hashes, starts, self.head)
        first_indices = np.searchsorted(self.keys, keys)
        candidate_counts = np.searchsorted(self.keys, keys, "right") - first_indices
        starts = np.repeat(starts, candidate_counts)
        patterns = expand_ranges(first_indices, candidate_counts)
        in_bounds = (
            starts + self.lengths[patterns]
            <= words.offsets[find_row_indices(words.offsets, starts) + 1]
        )
        starts = starts[in_bounds]
        patterns = patterns[in_bounds]
        ends = starts + self.lengths[patterns]
        pattern_starts = self.starts[patterns]
        expected_phrases = self.source.phrases(
            pattern_starts, pattern_starts + self.lengths[patterns]
        )
        is_match = np.fromiter(
            map(eq, words.phrases(starts, ends), expected_phrases), bool, len(starts)
        )
        return np.stack([starts, ends, self.numbers[patterns]])[:, is_match]

    def _stops(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of candidate matches and their hash buckets."""
        end = len(hashes) - self.head + 1
        cursors = np.arange(0, end, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, end)
        candidates, buckets = [cursors[:0]], [hashes[:0]]
        while len(cursors):
            slots = hash_sequences(
                hashes, cursors + self.head - self.block, self.block
            ) & (len(self.shifts) - 1)
            shifts = self.shifts[slots]
            candidates.append(cursors[shifts == 0])
            buckets.append(slots[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates), np.concatenate(buckets)


def _keys(
    buckets: np.ndarray, hashes: np.ndarray, starts: np.ndarray, prefix_len: int
) -> np.ndarray:
    return (buckets << 32) | (hash_sequences(hashes, starts, prefix_len) >> 32)
