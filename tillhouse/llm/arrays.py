"""NumPy and Arrow helpers for ragged arrays: many short sequences concatenated into one flat array.

``bounds`` always holds the start offset of each sequence, followed by the end offset of the last one.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def hash_ranges(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each ``values[start:end]``."""
    powers = np.cumprod(np.full(len(values), GOLDEN, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    # Scale every range to the same power of the base, then cancel that power with its modular inverse.
    return mix_bits(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[::-1][starts]
        * pow(GOLDEN, -len(values), 2**64)
    )


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive values."""
    return hash_ranges(
        values, slice(0, max(len(values) - width + 1, 0)), slice(width, None)
    )


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_sequence_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_bounds(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run bounds."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def sum_sequences(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence, returning zero for empty sequences."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def chunk_sequences(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Group consecutive sequences into chunks, each no longer than ``size`` plus the length of its last sequence."""
    split_points = np.searchsorted(bounds[:-1], np.arange(0, bounds[-1] + 1, size))
    return (
        slice(start, end)
        for start, end in pairwise(np.unique([*split_points, len(bounds) - 1]).tolist())
    )


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(
    bounds: np.ndarray, data: np.ndarray | bytes
) -> pa.LargeBinaryArray:
    """Build an Arrow array with one binary value per sequence, without copying the bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of Arrow strings and their bounds. Nulls are treated as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
