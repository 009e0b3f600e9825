"""A linear-chain conditional random field over words with a few features each, in numpy.

A word's features are numbers of weights; every tag has a weight for each feature and for each tag
before it.  Feature 0 is "none" and weighs nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEVER = -1e9


@dataclass
class ChainModel:
    """``weights[feature, tag]``, ``steps[tag, next tag]`` and ``starts[tag]``."""

    weights: np.ndarray
    steps: np.ndarray
    starts: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(axis=1)


def _by_length(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences from the longest to the shortest, and where each begins among the words."""
    order = np.argsort(-lengths, kind="stable")
    return lengths[order], (np.cumsum(lengths) - lengths)[order]


def best_tags(model: ChainModel, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The likeliest tags of all words (Viterbi), for all sequences at once.

    Sequences lie end to end.  Of equally likely tags the lowest is taken.
    """
    scores = model.scores(features)
    back = np.zeros(scores.shape, dtype=np.int64)
    lengths, first = _by_length(lengths)
    best = scores[first[lengths > 0]] + model.starts
    tags = np.zeros(len(scores), dtype=np.int64)
    final = np.zeros(len(best), dtype=np.int64)
    longest = int(lengths.max(initial=0))
    for t in range(1, longest + 1):
        n = int(np.searchsorted(-lengths, -t, side="left"))  # those with more than t words
        final[n : len(best)] = np.where(lengths[n : len(best)] == t, best[n:].argmax(axis=1), final[n:])
        if n:
            ways = best[:n, :, None] + model.steps
            back[first[:n] + t] = ways.argmax(axis=1)
            best[:n] = ways.max(axis=1) + scores[first[:n] + t]
    tag = final.copy()
    for t in range(longest - 1, -1, -1):
        n = int(np.searchsorted(-lengths, -t, side="left"))
        tags[first[:n] + t] = tag[:n]
        tag[:n] = back[first[:n] + t, tag[:n]]
    return tags


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit(
    features: np.ndarray, lengths: np.ndarray, tags: np.ndarray, allowed: np.ndarray, may_start: np.ndarray,
    rounds: int = 150, rate: float = 0.3, decay: float = 1e-3,
) -> ChainModel:
    """The weights that make the given tags likeliest, with a penalty on large ones.

    ``allowed[tag, next tag]`` and ``may_start[tag]`` rule out tag sequences.  Each round takes the
    expected counts of features and steps by forward and backward sums over all sequences.
    """
    n_tags = len(allowed)
    model = ChainModel(
        np.zeros((int(features.max(initial=0)) + 1, n_tags)),
        np.where(allowed, 0.0, NEVER), np.where(may_start, 0.0, NEVER))
    lengths, first = _by_length(lengths)
    seen = np.eye(n_tags)[tags]
    inner = np.ones(len(tags), dtype=bool)
    inner[first] = False
    seen_steps = np.zeros((n_tags, n_tags))
    np.add.at(seen_steps, (tags[np.flatnonzero(inner) - 1], tags[inner]), 1)
    squares = [np.full_like(x, 1e-8) for x in (model.weights, model.steps, model.starts)]
    for _ in range(rounds):
        scores = model.scores(features)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[first] = scores[first] + model.starts
        longest = int(lengths.max(initial=0))
        for t in range(1, longest):
            at = first[lengths > t] + t
            forward[at] = _log_sum(forward[at - 1][:, :, None] + model.steps, 1) + scores[at]
        for t in range(longest - 1, 0, -1):
            at = first[lengths > t] + t
            backward[at - 1] = _log_sum((scores[at] + backward[at])[:, None, :] + model.steps, 2)
        total = np.zeros(len(scores))
        for start, length in zip(first, lengths, strict=True):
            total[start : start + length] = _log_sum(forward[start] + backward[start], 0)
        expected = np.exp(forward + backward - total[:, None])
        at = np.flatnonzero(inner)
        pairs = np.exp(forward[at - 1][:, :, None] + model.steps + (scores + backward)[at][:, None, :]
                       - total[at][:, None, None]).sum(axis=0)
        slope = np.zeros_like(model.weights)
        for column in features.T:
            np.add.at(slope, column, seen - expected)
        slope[0] = 0
        slopes = [slope, (seen_steps - pairs) * allowed, (seen[first] - expected[first]).sum(axis=0) * may_start]
        for values, change, square in zip((model.weights, model.steps, model.starts), slopes, squares, strict=True):
            change = np.where(values > NEVER / 2, change - decay * values, 0)
            square += change**2
            values += rate * change / np.sqrt(square)
    return model
