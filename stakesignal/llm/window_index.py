"""Sliding-window SimHash fingerprints and a multi-index for Hamming radius search."""

from collections.abc import Iterable, Iterator

import numpy as np

from stakesignal.llm.arrays import (
    bit_matrix,
    expand_ranges,
    flip_masks,
    lengths_to_offsets,
    pack_bits,
)

BLOCKS, BLOCK_BITS = 4, 16

# Maximum number of postings stored per index, at 13 bytes each. The limit does not affect search results.
MAX_POSTINGS = 1 << 19

# Batch sizes chosen so that the window counters and probe candidates fit in the CPU cache.
_WINDOWS_AT_ONCE, _PROBES_AT_ONCE = 8192, 32768


def window_fingerprints(
    features: np.ndarray, sizes: Iterable[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (size, start offset, fingerprints) batches for all windows of each size over the feature hashes.

    A window's bit counts are the difference of two prefix sums. Several counters are packed into each
    machine word. They may overflow, but the subtraction cancels the wraparound.
    """
    sizes = sorted(size for size in sizes if size <= len(features))
    if not sizes:
        return
    dtype = np.min_scalar_type(sizes[-1])
    stride = max(_WINDOWS_AT_ONCE, sizes[-1])
    for start in range(0, len(features), stride):
        bits = (
            bit_matrix(features[start : start + stride + sizes[-1] - 1])
            .astype(dtype, copy=False)
            .view(np.uint64)
        )
        prefix_sums = np.zeros((len(bits) + 1, bits.shape[1]), np.uint64)
        np.cumsum(bits, axis=0, out=prefix_sums[1:])
        for size in sizes:
            end_sums = prefix_sums[size : size + stride]
            if len(end_sums):
                yield size, start, pack_bits(
                    (end_sums - prefix_sums[: len(end_sums)]).view(dtype) > size // 2
                )


class MultiIndex:
    """Multi-index hashing over the four bit blocks of each fingerprint (Norouzi et al., CVPR 2012).

    The per-block radii sum to ``radius - 3``, so any match is within the radius of at least one block.
    Small indexes store each entry under all block values within that radius, so a search takes one lookup per
    block. That would use too much memory for large ones, which instead index the queries and probe with the entries.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self._values = _blocks(fingerprints)
        self._masks = [
            flip_masks(BLOCK_BITS, (radius - block) // BLOCKS)
            for block in range(min(BLOCKS, radius + 1))
        ]
        self._tables = None
        if len(fingerprints) * sum(map(len, self._masks)) <= MAX_POSTINGS:
            self._tables = [
                _PostingLists(*self._near(block, slice(None)))
                for block in range(len(self._masks))
            ]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of all pairs within the radius. A pair may appear once per block."""
        if self._tables is None:
            return self._search_posted(queries)
        pairs = [np.empty((2, 0), np.int64)]
        for table, masks, values in zip(self._tables, self._masks, _blocks(queries)):
            pairs += [
                (probes, hits // len(masks))
                for probes, hits in table.probe(values, queries, self.radius)
            ]
        return tuple(np.hstack(pairs))

    def _search_posted(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Search by indexing the queries, deduplicated so that repetitive text doesn't create long posting lists."""
        order = np.argsort(queries)
        pairs = [np.empty((2, 0), np.int64)]
        unique_queries, first_indices, counts = np.unique(
            queries[order], return_index=True, return_counts=True
        )
        for block, (masks, values) in enumerate(
            zip(self._masks, _blocks(unique_queries))
        ):
            table = _PostingLists(values, unique_queries)
            batch_size = _PROBES_AT_ONCE // len(masks) + 1
            for start in range(0, len(self.fingerprints), batch_size):
                matches = table.probe(
                    *self._near(block, slice(start, start + batch_size)), self.radius
                )
                pairs += [
                    (hits, start + probes // len(masks)) for probes, hits in matches
                ]
        hits, entry_indices = np.hstack(pairs)
        pair_indices, positions = expand_ranges(first_indices[hits], counts[hits])
        return order[positions], entry_indices[pair_indices]

    def _near(self, block: int, entries: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return all block values within the block's radius of the given entries, with each entry's fingerprint."""
        masks = self._masks[block].astype(np.uint16)
        return (self._values[block][entries, None] ^ masks).ravel(), np.repeat(
            self.fingerprints[entries], len(masks)
        )


class _PostingLists:
    """An inverted index from block value to fingerprints."""

    def __init__(self, values: np.ndarray, fingerprints: np.ndarray):
        self._order = np.argsort(values, kind="stable").astype(np.int32)
        self._fingerprints = fingerprints.take(self._order)
        counts = np.bincount(values, minlength=1 << BLOCK_BITS)
        self._occupied = counts > 0
        self._starts = lengths_to_offsets(counts).astype(np.int32)
        self._has_next = np.ones(len(values), bool)
        self._has_next[self._starts[1:][self._occupied] - 1] = False

    def probe(
        self, values: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the probe and posting indices of pairs within the radius, scanning the posting lists in lockstep."""
        probes = np.flatnonzero(self._occupied.take(values))
        positions = self._starts.take(values.take(probes)).astype(np.int64)
        while len(probes):
            distances = np.bitwise_count(
                fingerprints.take(probes) ^ self._fingerprints.take(positions)
            )
            if len(matches := np.flatnonzero(distances <= radius)):
                yield probes[matches], self._order[positions[matches]]
            active = np.flatnonzero(self._has_next.take(positions))
            probes = probes.take(active)
            positions = positions.take(active) + 1


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints.view(np.uint16).reshape(-1, BLOCKS).T)
