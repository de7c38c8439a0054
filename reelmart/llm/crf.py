"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from itertools import pairwise

import numpy as np

from reelmart.llm.ragged import lengths_to_offsets, expand_ranges


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label posteriors at each position and the expected transition counts.

    ``emissions`` has one row of label scores per position, for concatenated sequences of the given ``lengths``.
    ``transitions[a, b]`` is the score of label b following label a.
    """
    order, batch_sizes = _time_major_order(lengths)
    # Clip the log scores so that every potential stays positive and the scaling below cannot divide by zero.
    potentials = np.exp(
        np.maximum(emissions - emissions.max(axis=1, keepdims=True), -200)
    )[order]
    transition_potentials = np.exp(transitions - transitions.max())
    ones = np.ones((len(transitions), 1))
    step_slices = [
        (slice(prev_start, prev_start + count), slice(start, start + count))
        for (prev_start, start), count in zip(
            pairwise(lengths_to_offsets(batch_sizes).tolist()), batch_sizes[1:].tolist()
        )
    ]
    forward = potentials.copy()
    scale = np.ones((len(order), 1))
    for previous, current in step_slices:
        unnormalized = (
            forward[previous].dot(transition_potentials) * potentials[current]
        )
        scale[current] = normalizer = unnormalized.dot(ones)
        forward[current] = unnormalized / normalizer
    backward = np.ones_like(forward)
    scaled_potentials = potentials / scale
    for previous, current in reversed(step_slices):
        backward[previous] = (scaled_potentials[current] * backward[current]).dot(
            transition_potentials.T
        )
    joint = forward * backward
    posteriors = np.empty_like(joint)
    posteriors[order] = joint / joint.dot(ones)
    _, predecessor_indices = expand_ranges(
        lengths_to_offsets(batch_sizes)[:-2], batch_sizes[1:]
    )
    successor_messages = (scaled_potentials * backward)[
        len(order) - len(predecessor_indices) :
    ]
    return (
        posteriors,
        forward[predecessor_indices].T @ successor_messages * transition_potentials,
    )


def _time_major_order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return position indices in time-major order (longest sequence first) and the batch size at each time step."""
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step, rank = expand_ranges(0, batch_sizes)
    return starts[rank] + step, batch_sizes
