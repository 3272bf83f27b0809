"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def list_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = list_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sort_lists_in_place(values: np.ndarray, lengths: np.ndarray) -> None:
    """Sort every list in place."""
    offsets = list_offsets(lengths).tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow ``ListArray`` from flat values and list lengths."""
    return pa.ListArray.from_arrays(list_offsets(lengths).astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    mixed = (values ^ (values >> 30)) * _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash for each sliding window of ``window_size`` unsigned integers."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = values[:num_windows].astype(np.uint64)
    for offset in range(1, window_size):
        hashes *= _MIX_SECOND
        hashes += values[offset : offset + num_windows]
    return hashes
