"""Wu-Manber multi-pattern matching over a sequence of symbols.

See Wu and Manber, "A fast algorithm for multi-pattern searching", 1994.
"""

from dataclasses import dataclass

import numpy as np

from freightlake.llm.arrays import concat_ranges

_BLOCK_SIZE = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_PATTERN = 16
# The scan is vectorized across segments of this many positions, with one cursor per segment.
_SEGMENT_LENGTH = 256


@dataclass(frozen=True)
class PatternSet:
    """Equal-length patterns and their Wu-Manber lookup tables.

    ``_shifts`` maps the hash of a window's suffix block to a safe shift distance. When the shift is
    0, the same hash selects the bucket of candidate patterns. Each bucket is sorted by prefix hash,
    so lookups stay cheap even in large buckets.
    """

    _patterns: np.ndarray
    _shifts: np.ndarray
    _keys: np.ndarray
    _numbers: np.ndarray

    @classmethod
    def of(cls, patterns: np.ndarray) -> "PatternSet":
        """Build the lookup tables from a matrix of non-negative symbols, one pattern per row."""
        num_patterns, length = patterns.shape
        block_size = min(_BLOCK_SIZE, length)
        num_slots = 2 ** (num_patterns * _SLOTS_PER_PATTERN).bit_length()
        shifts = np.full(num_slots, length - block_size + 1, np.min_scalar_type(length))
        for end in range(block_size, length + 1):
            shifts[_slot(patterns[:, end - block_size : end], num_slots)] = length - end
        keys = _bucket_key(patterns, num_slots)
        order = np.argsort(keys)
        return cls(patterns, shifts, keys[order], order)

    @property
    def length(self) -> int:
        """The number of symbols in a pattern."""
        return self._patterns.shape[1]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        if len(symbols) < self.length:
            return np.empty(0, int), np.empty(0, int)
        windows = np.lib.stride_tricks.sliding_window_view(symbols, self.length)
        starts = self._stops(windows)
        keys = _bucket_key(windows[starts], len(self._shifts))
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        starts = np.repeat(starts, bucket_sizes)
        pattern_indices = self._numbers[concat_ranges(bucket_starts, bucket_sizes)]
        is_match = (windows[starts] == self._patterns[pattern_indices]).all(axis=1)
        return starts[is_match], pattern_indices[is_match]

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of candidate windows that the shift table cannot rule out."""
        cursors = np.arange(0, len(windows), _SEGMENT_LENGTH)
        segment_ends = np.minimum(cursors + _SEGMENT_LENGTH, len(windows))
        candidates = []
        while len(cursors):
            shifts = self._shifts[
                _slot(windows[cursors, -_BLOCK_SIZE:], len(self._shifts))
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, segment_ends = (
                cursors[cursors < segment_ends],
                segment_ends[cursors < segment_ends],
            )
        return np.concatenate(candidates)


def _hash(rows: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each row."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column.astype(np.uint64)) * _HASH_MULTIPLIER
    return hashes >> 32


def _slot(blocks: np.ndarray, num_slots: int) -> np.ndarray:
    return _hash(blocks) & (num_slots - 1)


def _bucket_key(rows: np.ndarray, num_slots: int) -> np.ndarray:
    return _slot(rows[:, -_BLOCK_SIZE:], num_slots) << 32 | _hash(
        rows[:, :-_BLOCK_SIZE]
    )
