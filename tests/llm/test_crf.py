from itertools import product

import numpy as np

from mercato.llm.crf import Chain, fit_chain, viterbi


def total(labels, emitted, chain):
    return chain.first[labels[0]] + chain.last[labels[-1]] + sum(emitted[t, y] for t, y in enumerate(labels)) + sum(chain.follow[a, b] for a, b in zip(labels, labels[1:]))


def test_viterbi_finds_the_best_of_all_sequences():
    rng = np.random.default_rng(1)
    chain = Chain(np.zeros((1, 3)), rng.normal(size=(3, 3)), rng.normal(size=3), rng.normal(size=3))
    lengths = np.array([4, 0, 1, 6, 2])
    emitted = rng.normal(size=(lengths.sum(), 3))
    found = viterbi(emitted, lengths, chain)
    for start, n in zip(np.cumsum(lengths) - lengths, lengths):
        if n:
            own = emitted[start : start + n]
            best = max(product(range(3), repeat=int(n)), key=lambda y: total(y, own, chain))
            assert tuple(found[start : start + n]) == best


def test_training_learns_what_follows_what():
    """Positions look alike except the first; labels alternate from there."""
    sequences = [(np.array([[1 if k == 0 and s else 0] for k in range(9)]), (np.arange(9) + s) % 2) for s in (0, 1) for _ in range(5)]
    chain = fit_chain(sequences, 2, 2, steps=150)
    for features, labels in sequences:
        assert (viterbi(chain.emit[features].sum(1), np.array([9]), chain) == labels).all()


def test_nothing_to_learn():
    chain = fit_chain([], 3, 2)
    assert (viterbi(chain.emit[[0, 1]], np.array([2]), chain) == 0).all()
