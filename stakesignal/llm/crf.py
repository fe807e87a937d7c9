"""Batched forward-backward inference for a linear-chain conditional random field.

The sequences are concatenated. ``emissions[t, label]`` and ``transitions[previous, next]`` are log
potentials, and ``is_start[t]`` marks the first step of a sequence.
"""

from math import isqrt

import numpy as np

# Log potentials are clipped to this range below the maximum, so no product underflows in single precision.
_LOG_RANGE = 20.0

# Relative tolerance within which differences between beliefs are treated as rounding error.
_CONVERGENCE_TOLERANCE = 1e-5


class Lattice:
    """The forward and backward messages of all steps."""

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
    ):
        self._opens = is_start
        self._emissions = _potentials(emissions - emissions.max(axis=1, keepdims=True))
        self._moves = _potentials(transitions - transitions.max())
        self._forward = _compute_messages(self._emissions, self._moves, is_start)
        is_end = np.roll(is_start, -1)
        self._backward = _compute_messages(
            self._emissions[::-1], self._moves.T, is_end[::-1]
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return the probability of each label at each step, given its whole sequence."""
        joint = self._forward * self._emissions * self._backward
        return joint / joint.sum(axis=1, keepdims=True)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        non_start_steps = np.flatnonzero(~self._opens)
        forward_scores = (self._forward * self._emissions)[non_start_steps - 1].astype(
            float
        )
        backward_scores = (self._backward * self._emissions)[non_start_steps]
        normalizers = ((forward_scores @ self._moves) * backward_scores).sum(
            axis=1, keepdims=True
        )
        return self._moves * ((forward_scores / normalizers).T @ backward_scores)


def _potentials(log_potentials: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(log_potentials, -_LOG_RANGE), dtype=np.float32)


def _compute_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute each step's incoming message from the earlier steps of its sequence, up to a scale factor.

    The steps are split into chunks that are processed in parallel, each from an estimate of its incoming
    belief. A chunk is recomputed until that belief matches the previous chunk's outgoing belief. At least
    one more chunk per sequence converges on each pass, and since the influence of the initial belief decays
    quickly, two passes usually suffice. Each step costs one product of a vector and the transition matrix.
    """
    num_steps, num_labels = emissions.shape
    chunk_size = isqrt(num_steps) // 2 + 1
    padding = -num_steps % chunk_size
    chunks = np.pad(emissions, [(0, padding), (0, 0)], constant_values=1).reshape(
        -1, chunk_size, num_labels
    )
    chunks = np.ascontiguousarray(chunks.transpose(1, 2, 0))
    reset_mask = np.pad(is_start, (0, padding)).reshape(-1, chunk_size).T

    messages = np.empty_like(chunks)
    incoming = np.ones(chunks.shape[1:], np.float32)
    outgoing = incoming.copy()
    unconverged = np.ones(chunks.shape[2], bool)
    while unconverged.any():
        active = (
            slice(None) if unconverged.mean() > 0.5 else np.flatnonzero(unconverged)
        )
        beliefs = incoming[:, active]
        for step in range(chunk_size):
            message = transitions.T @ beliefs
            message[:, reset_mask[step, active]] = 1
            messages[step][:, active] = message
            beliefs = message * chunks[step][:, active]
            beliefs /= beliefs.sum(axis=0)
        outgoing[:, active] = beliefs
        unconverged = np.append(
            False,
            (
                abs(incoming[:, 1:] - outgoing[:, :-1])
                > _CONVERGENCE_TOLERANCE * outgoing[:, :-1]
            ).any(axis=0),
        )
        incoming[:, 1:] = outgoing[:, :-1]
    return messages.transpose(2, 0, 1).reshape(-1, num_labels)[:num_steps]
