"""Fuzzy matching keys for 64-bit fingerprints, based on the binary Golay code.

It is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords. Decoding a
word and its single-bit variants gives the indices of one or six nearby codewords. Two words that differ in at most
two bits share a variant, and therefore an index.
"""

from functools import cache
from itertools import combinations

import numpy as np

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
# Bit ranges of a fingerprint's three segments.
SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))
MAX_DISTANCE = 2


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ _build_syndrome_table()[_compute_syndromes(words)]) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generate up to 33 keys per fingerprint, returned as parallel arrays of fingerprint indices and keys.

    Fingerprints within ``MAX_DISTANCE`` always share a key. Two bit errors leave one of three segments intact, so a
    key combines one exact segment with a codeword index for each of the others. The midpoint of two such fingerprints
    is one bit from each, so only one index needs to vary at a time. Keys have at least 45 bits, which keeps random
    collisions rare even among tens of billions of documents.
    """
    segments = [
        (fingerprints[:, None] >> bits.start) & ((1 << len(bits)) - 1)
        for bits in SEGMENTS
    ]
    nearby_indices = [
        codeword_indices(
            segment ^ np.array([0, *(1 << bit for bit in range(len(bits)))])
        )
        for segment, bits in zip(segments, SEGMENTS)
    ]
    keys = []
    for segment_index, segment in enumerate(segments):
        high = nearby_indices[segment_index - 1] << INDEX_BITS
        low = nearby_indices[segment_index - 2]
        index_pairs = np.hstack([high | low[:, :1], high[:, :1] | low])
        keys.append(
            (segment_index << WORD_BITS | segment) << 2 * INDEX_BITS | index_pairs
        )
    keys = np.sort(np.hstack(keys))
    is_distinct = np.diff(keys, prepend=-1) != 0
    return np.nonzero(is_distinct)[0], keys[is_distinct]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute the remainder of each word modulo the generator polynomial."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    """Build a table of the 2,048 error patterns of up to three bits, indexed by their unique syndromes."""
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    return error_patterns[np.argsort(_compute_syndromes(error_patterns))]
