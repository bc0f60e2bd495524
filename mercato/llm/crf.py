"""Linear-chain conditional random fields in numpy.

A sequence is labelled from binary features of its positions and from which
labels follow each other. Training maximises the regularised likelihood with
exact marginals from the forward and backward sums; labelling finds the best
whole sequence by Viterbi decoding, many sequences at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """Scores of features per label, of neighbouring labels, and of labels at either end."""

    emit: np.ndarray
    follow: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit_chain(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]], features: int, labels: int, steps: int = 200, rate: float = 0.1, penalty: float = 0.002
) -> Chain:
    """Train on (features, labels) pairs: per position a row of feature numbers below ``features``, and a label."""
    sequences = [s for s in sequences if len(s[1])]
    if not sequences:
        return Chain(np.zeros((features, labels)), np.zeros((labels, labels)), np.zeros(labels), np.zeros(labels))
    lengths = np.array([len(y) for _, y in sequences])
    n, longest, width = len(sequences), lengths.max(), sequences[0][0].shape[1]
    x = np.full((n, longest, width), features)
    y = np.zeros((n, longest), int)
    for k, (f, own) in enumerate(sequences):
        x[k, : len(own)], y[k, : len(own)] = f, own
    inside = np.arange(longest) < lengths[:, None]
    rows, ends = np.arange(n), lengths - 1
    one = np.eye(labels)
    seen = one[y] * inside[..., None]
    pairs = np.einsum("nti,ntj->ij", seen[:, :-1], seen[:, 1:])

    def by_feature(weights: np.ndarray) -> np.ndarray:
        flat = x.reshape(-1)
        return np.stack([np.bincount(flat, np.repeat(weights[..., c].reshape(-1), width), features + 1) for c in range(labels)], axis=1)

    observed = [by_feature(seen), pairs, seen[:, 0].sum(0), one[y[rows, ends]].sum(0)]
    model = [np.zeros((features + 1, labels)), np.zeros((labels, labels)), np.zeros(labels), np.zeros(labels)]
    mean, square = [np.zeros_like(m) for m in model], [np.zeros_like(m) for m in model]
    for step in range(1, steps + 1):
        emit, follow, first, last = model
        score = emit[x].sum(2)
        forward = np.empty_like(score)
        backward = np.empty_like(score)
        forward[:, 0] = first + score[:, 0]
        for t in range(1, longest):
            forward[:, t] = _log_sum(forward[:, t - 1, :, None] + follow, 1) + score[:, t]
        backward[:, -1] = last
        for t in range(longest - 2, -1, -1):
            onward = _log_sum(follow + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where((t < ends)[:, None], onward, last)
        total = _log_sum(forward[rows, ends] + last, 1)
        at = np.exp(forward + backward - total[:, None, None]) * inside[..., None]
        both = forward[:, :-1, :, None] + follow + (score + backward)[:, 1:, None, :] - total[:, None, None, None]
        both = np.where(inside[:, 1:, None, None], np.exp(np.minimum(both, 0)), 0).sum((0, 1))
        expected = [by_feature(at), both, at[:, 0].sum(0), at[rows, ends].sum(0)]
        for k in range(4):
            slope = (observed[k] - expected[k]) / n - penalty * model[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            model[k] = model[k] + rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
        model[0][features] = 0
    return Chain(model[0][:features], *model[1:])


def viterbi(emitted: np.ndarray, lengths: np.ndarray, chain: Chain) -> np.ndarray:
    """The best label of every position, for sequences that stand in a row.

    ``emitted`` has one row of label scores for each position and ``lengths``
    the number of positions of each sequence, 0 allowed.
    """
    best = np.zeros(len(emitted), np.int8)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    if not len(order):
        return best
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # sequences longer than t
    back = np.zeros((len(emitted), emitted.shape[1]), np.int8)
    score = chain.first + emitted[starts]
    for t in range(1, sizes[0]):
        m = active[t]
        paths = score[:m, :, None] + chain.follow
        back[starts[:m] + t] = paths.argmax(1)
        score[:m] = paths.max(1) + emitted[starts[:m] + t]
    now = (score + chain.last).argmax(1)
    for t in range(sizes[0] - 1, -1, -1):
        m = active[t]
        best[starts[:m] + t] = now[:m]
        if t:
            now[:m] = back[starts[:m] + t, now[:m]]
    return best
