"""Find text regions that may contain a given fraction of an item's shingle weight, with no false negatives."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from stakesignal.llm.arrays import expand_ranges, sorted_positions

# Filter thresholds are relaxed by this much so that floating-point error never drops a match.
ROUNDING_TOLERANCE = 1e-6


class AnchorIndex:
    """Inverted index of (shingles, weights) items by *anchor* shingle (the prefix filter of Chaudhuri et al., 2006).

    Anchors are an item's highest-weight shingles, chosen so that the rest sum to less than the fraction
    ``min_containment`` of its weight. Any text that reaches this fraction must therefore contain an anchor.
    """

    def __init__(
        self, items: Iterable[tuple[np.ndarray, np.ndarray]], min_containment: float
    ):
        postings = defaultdict(list)
        for item_index, (shingles, weights) in enumerate(items):
            order = np.argsort(weights, kind="stable")
            is_anchor = (
                np.cumsum(weights[order])
                >= (min_containment - ROUNDING_TOLERANCE) * weights.sum()
            )
            for anchor in shingles[order[is_anchor]].tolist():
                postings[anchor].append(item_index)
        self._anchors = np.array(sorted(postings), np.uint64)
        self._owners = [postings[anchor] for anchor in self._anchors.tolist()]

    def search(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (item index, sorted anchor positions) for each item with an anchor in ``shingles``."""
        anchor_indices = sorted_positions(self._anchors, shingles)
        positions = np.flatnonzero(anchor_indices < len(self._anchors))
        positions = positions[np.argsort(anchor_indices[positions])]
        anchors, starts = np.unique(anchor_indices[positions], return_index=True)
        positions_by_item = defaultdict(list)
        for anchor, anchor_positions in zip(
            anchors.tolist(), np.split(positions, starts[1:])
        ):
            for item_index in self._owners[anchor]:
                positions_by_item[item_index].append(anchor_positions)
        return (
            (item_index, np.sort(np.concatenate(parts)))
            for item_index, parts in positions_by_item.items()
        )


def neighboring_positions(positions: np.ndarray, radius: int, end: int) -> np.ndarray:
    """Return the indices in ``[0, end)`` closer than ``radius`` to any of the sorted ``positions``, in order."""
    upper_bounds = np.minimum(positions + radius, end)
    lower_bounds = np.maximum(
        positions - radius + 1, np.concatenate([[0], upper_bounds[:-1]])
    )
    return expand_ranges(lower_bounds, upper_bounds - lower_bounds)[1]


def distinct_weights(
    shingle_ids: np.ndarray, weights: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Sum the weights of the distinct ``shingle_ids[i : ends[i]]`` for each i. ``ends`` must be non-decreasing.

    An entry contributes to the ranges that contain it and start after the previous occurrence of its id.
    """
    indices = np.arange(len(shingle_ids))
    order = np.argsort(shingle_ids, kind="stable")
    previous = np.full(len(shingle_ids), -1)
    previous[order[1:]] = np.where(
        shingle_ids[order[1:]] == shingle_ids[order[:-1]], order[:-1], -1
    )
    first_ranges = np.maximum(previous + 1, np.searchsorted(ends, indices, "right"))
    entry_weights = weights[shingle_ids]
    return (
        np.cumsum(
            np.bincount(first_ranges, entry_weights, len(shingle_ids)) - entry_weights
        )
        + entry_weights
    )
