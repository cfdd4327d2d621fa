"""Fuzzy keys for 64-bit fingerprints from the perfect (23, 12, 7) Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its nearest codeword. If two words differ by one
bit, the nearest codeword of each is within distance 4 of the other word. A word has either one or six codewords within
that distance.

A fingerprint is split into three segments. If two fingerprints differ in at most four bits, then by the pigeonhole
principle either one segment is equal, or two segments differ by one bit each. In the first case they share an
exact-match key. In the second, one fingerprint's pair of nearest codewords is among the other's pairs of nearby
codewords. All keys have at least 21 bits.
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. Codewords are multiples of this polynomial, indexed by their upper 12 bits.
GENERATOR_POLYNOMIAL = 0b110001110101
LENGTH = 23
CHECK_BITS = 11
INDEX_BITS = 12
MAX_NEARBY = 6

# (bit offset, bit width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices of the codewords within Hamming distance 4 of each word, nearest first and padded with -1."""
    errors = _errors_by_syndrome()[_compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS)


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of keys, their fingerprints, and flags marking home keys.

    A home key is an exact segment or a pair of nearest codewords. Any two fingerprints within ``max_distance`` share a
    key that is a home key for at least one of them.
    """
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    tables = [
        (segment, fingerprints, np.ones(len(segment), bool)) for segment in segments
    ]
    if max_distance >= len(SEGMENTS):
        for left, right in combinations(map(nearby_indices, segments), 2):
            pair_keys = (left[:, :, None] << INDEX_BITS | right[:, None, :]).reshape(
                len(left), MAX_NEARBY**2
            )
            # Probing is symmetric, so only the fingerprint with the lower home key needs to probe the other's.
            rows, cols = np.nonzero(pair_keys >= pair_keys[:, :1])
            tables.append((pair_keys[rows, cols], fingerprints[rows], cols == 0))
    tagged_tables = [
        (table_id << 2 * INDEX_BITS | keys, *rest)
        for table_id, (keys, *rest) in enumerate(tables)
    ]
    return tuple(map(np.concatenate, zip(*tagged_tables)))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


@cache
def _errors_by_syndrome() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of up to four bits, by ascending Hamming weight."""
    bit_sets = (
        bits for weight in range(5) for bits in combinations(range(LENGTH), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_sets])
    table = np.full((1 << CHECK_BITS, MAX_NEARBY), -1)
    counts = [0] * (1 << CHECK_BITS)
    for error, syndrome in zip(errors.tolist(), _compute_syndromes(errors).tolist()):
        table[syndrome, counts[syndrome]] = error
        counts[syndrome] += 1
    return table
