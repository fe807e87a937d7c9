"""NumPy helpers for hashing, bit manipulation and ragged ranges."""

from functools import cache
from itertools import combinations

import numpy as np

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per sliding window of ``n`` consecutive hashes."""
    ngrams = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        ngrams = ngrams * GOLDEN_RATIO_64 + hashes[offset : offset + len(ngrams)]
    return mix64(ngrams)


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        np.ascontiguousarray(values).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of 64 bits into integers; the inverse of ``bit_matrix``."""
    return np.packbits(bits.ravel(), bitorder="little").view(np.uint64)


def simhash(hashes: np.ndarray) -> np.uint64:
    """Compute a SimHash fingerprint from the bits that are set in more than half of the hashes.

    Each 64-bit addition updates eight 8-bit counters, so hashes are summed in chunks of 255 to avoid overflow.
    """
    counters = np.add.reduceat(
        bit_matrix(hashes).view(np.uint64), np.arange(0, len(hashes), 255)
    )
    return pack_bits(2 * counters.view(np.uint8).sum(axis=0) > len(hashes))[0]


@cache
def flip_masks(width: int, flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``flips`` bits set."""
    bit_combinations = (
        bits for count in range(flips + 1) for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ranges into two parallel arrays: each element's range index and its value."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def sorted_positions(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted keys, or ``len(keys)`` if it is not found."""
    if not len(keys):
        return np.zeros(values.shape, np.int64)
    indices = np.searchsorted(keys, values)
    return np.where(keys.take(indices, mode="clip") == values, indices, len(keys))
