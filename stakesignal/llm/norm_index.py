"""Compute one tile of an inner-product threshold join, based on L2AP (Anastasiu and Karypis, 2014).

Dimensions are sorted by anchor energy (sum of squares) and split into stripes, so each posting list is
scored with one matrix product. An anchor's trailing stripes are not indexed if they cannot reach its
threshold on their own. Rows accumulate partial scores from the posting lists. By the Cauchy-Schwarz
inequality, the residual score is at most the product of the two suffix norms, which prunes most
pairs. Exact integer scores are computed only for the remaining candidates.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stakesignal.llm.arrays import expand_ranges

STRIPES = 16

# Maximum number of elements in a dense matrix, unless it holds a single vector.
MATRIX_VALUES = 1 << 20

# Bounds are computed in doubles and widened by this fraction of the norm product, well above any rounding error.
_TOLERANCE = 1e-9


class Matches(NamedTuple):
    anchor: np.ndarray
    row: np.ndarray
    score: np.ndarray


class NormIndex:
    """An inverted index of anchors, for query rows whose L2 norm is at most ``max_row_norm``."""

    def __init__(
        self, anchors: np.ndarray, thresholds: np.ndarray, max_row_norm: float
    ):
        self.anchors = anchors
        self.thresholds = thresholds
        weights = anchors.astype(float)
        dims_by_energy = np.argsort(-np.square(weights).sum(axis=0), kind="stable")
        self.stripes = np.array_split(dims_by_energy, min(STRIPES, len(dims_by_energy)))
        suffix_norms = self._suffix_norms(weights)
        # Only the first ``depth`` stripes of each anchor are indexed.
        self.depth = (
            (suffix_norms > 0) & (suffix_norms * max_row_norm >= thresholds)
        ).sum(axis=0)
        self.norms, self.omitted_norms = (
            suffix_norms[0],
            suffix_norms[self.depth, np.arange(len(anchors))],
        )
        self.postings = []
        for stripe_idx, stripe in enumerate(self.stripes):
            anchor_idx = np.flatnonzero(
                (self.depth > stripe_idx) & anchors[:, stripe].any(axis=1)
            )
            self.postings.append((anchor_idx, weights[np.ix_(anchor_idx, stripe)]))

    def candidates(self, rows: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
        """Return an anchor-by-row mask of pairs whose score may lie between the anchor's threshold and maximum score."""
        values = rows.astype(float)
        partial_scores = np.zeros((len(self.anchors), len(rows)))
        for stripe, (anchor_idx, weights) in zip(self.stripes, self.postings):
            partial_scores[
                anchor_idx if len(anchor_idx) < len(partial_scores) else slice(None)
            ] += (weights @ values[:, stripe].T)
        suffix_norms = self._suffix_norms(values)
        margin = self.omitted_norms[:, None] * suffix_norms[self.depth] + np.outer(
            _TOLERANCE * self.norms, suffix_norms[0]
        )
        return (partial_scores + margin >= self.thresholds[:, None]) & (
            partial_scores - margin <= max_scores[:, None]
        )

    def search(
        self, rows: np.ndarray, max_scores: np.ndarray, allowed: np.ndarray
    ) -> Matches:
        """Return the ``allowed`` pairs that score between the anchor's threshold and maximum score, inclusive."""
        anchor_idx, row_idx = np.nonzero(self.candidates(rows, max_scores) & allowed)
        scores = np.empty(len(anchor_idx), np.int64)
        batch_size = max(MATRIX_VALUES // rows.shape[1], 1)
        for start in range(0, len(anchor_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i", self.anchors[anchor_idx[batch]], rows[row_idx[batch]]
            )
        in_range = (scores >= self.thresholds[anchor_idx]) & (
            scores <= max_scores[anchor_idx]
        )
        # Intermediate wraparound is harmless if the final score fits in int64.
        # Only pairs with very large norms can overflow, so recheck those with Python integers.
        may_overflow = (
            self.norms[anchor_idx] * np.linalg.norm(rows, axis=1)[row_idx] > 2.0**62
        )
        for i in np.flatnonzero(in_range & may_overflow):
            in_range[i] = self.anchors[anchor_idx[i]].astype(object) @ rows[
                row_idx[i]
            ].astype(object) == int(scores[i])
        return Matches(anchor_idx[in_range], row_idx[in_range], scores[in_range])

    def _suffix_norms(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's L2 norm from each stripe onwards, followed by a row of zeros."""
        energies = [
            np.square(vectors[:, stripe]).sum(axis=1) for stripe in self.stripes
        ]
        return np.sqrt(
            np.cumsum([np.zeros(len(vectors)), *reversed(energies)], axis=0)
        )[::-1]


class Vectors:
    """Variable-length integer vectors, implicitly zero-padded."""

    def __init__(self, column: pa.ChunkedArray):
        list_array = column.combine_chunks()
        offsets = list_array.offsets.to_numpy()
        self.values = list_array.values.to_numpy()
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)

    def batches(self, max_batch_size: int) -> Iterator[np.ndarray]:
        """Yield batches of vector indices, longest vectors first, limited by ``max_batch_size`` and ``MATRIX_VALUES``."""
        order = np.argsort(-self.lengths, kind="stable")
        while len(order):
            batch_size = np.clip(
                MATRIX_VALUES // max(self.lengths[order[0]], 1), 1, max_batch_size
            )
            yield order[:batch_size]
            order = order[batch_size:]

    def matrix(self, indices: np.ndarray, width: int | None = None) -> np.ndarray:
        """Return the selected vectors as a dense matrix, padded or truncated to ``width`` (default: their maximum length)."""
        width = width or max(self.lengths[indices].max(), 1)
        row_idx, value_idx = expand_ranges(
            self.starts[indices], np.minimum(self.lengths[indices], width)
        )
        dense = np.zeros((len(indices), width), np.int64)
        dense[row_idx, value_idx - self.starts[indices][row_idx]] = self.values[
            value_idx
        ]
        return dense
