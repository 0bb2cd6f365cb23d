"""NumPy helpers for ragged arrays, stored as a flat array of values plus offsets.

List ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in Arrow.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=dtype
    )
    return totals


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate ``(a, b)`` pairs of integers in ``[0, 2**31)``."""
    keys = np.sort(a.astype(np.int64) << 32 | b)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> 32, keys & (2**32 - 1)


def hash_isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like ``numpy.isin``, but by hashing instead of sorting."""
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)
