"""A linear-chain conditional random field (CRF) for BIO tagging (begin, inside, outside).

Tokens are passed as one flat array. ``is_first`` marks the start of each sequence, and every
sequence starts from the outside tag. A feature template is an array with one category per token.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyward.llm.arrays import positions

OUTSIDE, BEGIN, INSIDE = range(3)
NUM_TAGS = 3

# Weights are rounded to multiples of this value so that sums are exact in any order of addition.
_WEIGHT_RESOLUTION = 1 / 64
_TRAINING_CHUNK_LENGTH = 64


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Decode the best tags from (tag, token) emission scores and (from, to) transition scores.

    The Viterbi recursion is associative, so it runs as a tree reduction rather than token by token.
    The upward pass merges adjacent segments, keeping the best score for each pair of boundary tags.
    The downward pass recovers each segment's middle tag. A million tokens take 20 vectorised steps.
    """
    scores = transitions[:, :, None] + emissions[None]
    scores[:, :, is_first] = scores[OUTSIDE][:, is_first]
    levels = []
    while scores.shape[2] > 1:
        if scores.shape[2] % 2:
            scores = np.concatenate(
                [scores, np.zeros((NUM_TAGS, NUM_TAGS, 1), scores.dtype)], axis=2
            )
        left = scores[:, :, ::2].copy()
        right = scores[:, :, 1::2].copy()
        levels.append((left, right))
        scores = left[:, 0, None] + right[0]
        for mid_tag in range(1, NUM_TAGS):
            np.maximum(scores, left[:, mid_tag, None] + right[mid_tag], out=scores)

    end_tags = scores[OUTSIDE].argmax(axis=0)
    for left, right in reversed(levels):
        segments = np.arange(left.shape[2])
        end_tags = end_tags[: len(segments)]
        start_tags = np.concatenate([[OUTSIDE], end_tags[:-1]])
        mid_tags = (
            left[start_tags, :, segments] + right[:, end_tags, segments].T
        ).argmax(axis=1)
        end_tags = np.stack([mid_tags, end_tags], axis=1).ravel()
    return end_tags[: len(is_first)]


@dataclass(frozen=True)
class LinearChainCRF:
    """Transition scores and per-template (begin or inside, category) weights relative to outside."""

    weights: Sequence[np.ndarray]
    transitions: np.ndarray

    def emissions(self, templates: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the (tag, token) emission scores."""
        scores = np.zeros((NUM_TAGS, len(templates[0])), self.transitions.dtype)
        for weights, categories in zip(self.weights, templates):
            scores[BEGIN:] += weights.take(categories, axis=1)
        return scores

    def tag(self, templates: Sequence[np.ndarray], is_first: np.ndarray) -> np.ndarray:
        """Predict the most probable tags for each sequence."""
        return viterbi(self.emissions(templates), self.transitions, is_first)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, token_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute (tag, token) marginal probabilities and expected transition counts.

    ``token_positions`` holds each token's zero-based position in its sequence. All sequences are
    processed together, one position at a time.
    """
    potentials = np.exp(emissions - emissions.max(axis=0)).T
    exp_transitions = np.exp(transitions)
    steps = np.split(
        np.argsort(token_positions, kind="stable"),
        np.cumsum(np.bincount(token_positions))[:-1],
    )
    prev_forward, forward, backward = np.ones((3, *potentials.shape))
    for position, tokens in enumerate(steps):
        prev_forward[tokens] = (
            forward[tokens - 1] if position else np.eye(NUM_TAGS)[OUTSIDE]
        )
        unnormalized = prev_forward[tokens] @ exp_transitions * potentials[tokens]
        scale = unnormalized.sum(axis=1, keepdims=True)
        forward[tokens], potentials[tokens] = (
            unnormalized / scale,
            potentials[tokens] / scale,
        )
    for tokens in reversed(steps[1:]):
        backward[tokens - 1] = (
            potentials[tokens] * backward[tokens]
        ) @ exp_transitions.T
    return (forward * backward).T, prev_forward.T @ (
        potentials * backward
    ) * exp_transitions


def fit_crf(
    templates: Sequence[np.ndarray],
    template_sizes: Sequence[int],
    tags: np.ndarray,
    lengths: np.ndarray,
    epochs: int = 60,
    l2_penalty: float = 0.05,
) -> LinearChainCRF:
    """Maximise the L2-regularised conditional likelihood of the tags with full-batch AdaGrad.

    Long sequences are split into consecutive chunks to keep each epoch fast.
    """
    token_positions = positions(lengths) % _TRAINING_CHUNK_LENGTH
    prev_tags = np.where(token_positions == 0, OUTSIDE, np.roll(tags, 1))
    observed_counts = np.bincount(
        prev_tags * NUM_TAGS + tags, minlength=NUM_TAGS * NUM_TAGS
    ).reshape(NUM_TAGS, NUM_TAGS)
    one_hot_tags = np.eye(NUM_TAGS)[:, tags]

    initial_weights = [np.zeros((NUM_TAGS - 1, size)) for size in template_sizes]
    model = LinearChainCRF(initial_weights, np.zeros((NUM_TAGS, NUM_TAGS)))
    parameters = [*model.weights, model.transitions]
    accumulators = [np.full(param.shape, 1e-3) for param in parameters]
    for _ in range(epochs):
        marginals, expected_counts = forward_backward(
            model.emissions(templates), model.transitions, token_positions
        )
        errors = (one_hot_tags - marginals)[BEGIN:]
        gradients = [
            np.stack([np.bincount(categories, error, size) for error in errors])
            for categories, size in zip(templates, template_sizes)
        ]
        for param, accumulator, gradient in zip(
            parameters, accumulators, [*gradients, observed_counts - expected_counts]
        ):
            gradient = gradient - l2_penalty * param
            accumulator *= 0.8
            accumulator += gradient**2
            param += 0.25 * gradient / np.sqrt(accumulator + 1e-3)

    *weights, transitions = (
        (np.round(param / _WEIGHT_RESOLUTION) * _WEIGHT_RESOLUTION).astype(np.float32)
        for param in parameters
    )
    return LinearChainCRF(weights, transitions)
