"""Suffix sorting by bucket-pointer refinement.

See Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import chunk_sequences, run_bounds, run_start_mask

GRAM_BYTES = 8
SUFFIX_BATCH_SIZE = 1 << 14


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a byte array, sorted by at least the first ``depth`` bytes of each suffix.

    Suffixes are initially bucketed by their first q-gram, and each has a pointer to its bucket. A bucket with a common
    prefix of ``offset`` bytes is refined by sorting on the pointers of the suffixes ``offset`` bytes later. Pointers
    are updated in place, so each refinement immediately improves the sort keys of subsequent buckets.
    """
    size = len(data)
    qgrams = np.ndarray(size, ">u8", np.pad(data, (0, GRAM_BYTES)), strides=1).astype(
        np.uint64
    )
    suffix_array = np.arange(size)
    # Pad with decreasing negative sentinels so that a suffix sorts before longer suffixes that start with it.
    pointers = np.concatenate([suffix_array, -1 - np.arange(depth)])

    def refine_buckets(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort complete buckets by their keys and return the suffix array indices that are still tied."""
        sort_order = np.argsort(keys)
        suffix_array[indices] = suffixes = suffix_array[indices][sort_order]
        bucket_bounds = run_bounds(run_start_mask(keys[sort_order]))
        sizes = np.diff(bucket_bounds)
        pointers[suffixes] = np.repeat(indices[bucket_bounds[:-1]], sizes)
        return indices[np.repeat(sizes > 1, sizes)]

    tied = refine_buckets(np.arange(size), qgrams)
    offset = GRAM_BYTES
    while len(tied) and offset < depth:
        bucket_bounds, still_tied = (
            run_bounds(run_start_mask(pointers[suffix_array[tied]])),
            [],
        )
        for chunk in chunk_sequences(bucket_bounds, SUFFIX_BATCH_SIZE):
            indices = tied[bucket_bounds[chunk.start] : bucket_bounds[chunk.stop]]
            suffixes = suffix_array[indices]
            still_tied.append(
                refine_buckets(
                    indices, (pointers[suffixes] << 32) + pointers[suffixes + offset]
                )
            )
        tied = np.concatenate(still_tied)
        offset = 2 * offset
    return suffix_array


def group_equal_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group equal ``width``-byte windows at ``starts``. Return their indices in suffix order and the group bounds."""
    window_indices = np.full(len(data), -1)
    window_indices[starts] = np.arange(len(starts))
    sorted_indices = window_indices[sort_suffixes(data, width)]
    sorted_indices = sorted_indices[sorted_indices >= 0]
    windows = sliding_window_view(data, width)[starts[sorted_indices]]
    return sorted_indices, run_bounds(run_start_mask(windows.view(f"S{width}").ravel()))
