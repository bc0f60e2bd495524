import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import hidden_markov
from mercato.llm.hidden_markov import Model, expected_counts, log_likelihoods, score_texts
from tests.llm.texts import ODD, corpus, frame


def _model(states=3, symbols=5):
    rng = np.random.default_rng(1)
    start, follow, emit = rng.random(states), rng.random((states, states)), rng.random((symbols, states))
    return Model(start / start.sum(), follow / follow.sum(1, keepdims=True), emit / emit.sum(0))


def _walks(model, ids):
    """Every walk through the states with its probability together with the symbols."""
    for walk in product(range(len(model.start)), repeat=len(ids)):
        p = model.start[walk[0]]
        for a, b in zip(walk, walk[1:]):
            p *= model.follow[a, b]
        yield walk, p * math.prod(model.emit[i, s] for i, s in zip(ids, walk))


SEQUENCES = [[0, 1, 2, 3, 4], [4], [2, 2, 1], [0, 4], [1, 3, 3, 0, 2, 4]]


def test_recursions_equal_a_sum_over_all_walks():
    model = _model()
    symbols, lengths = np.concatenate(SEQUENCES).astype(np.uint16), np.array([len(s) for s in SEQUENCES])
    totals = [sum(p for _, p in _walks(model, s)) for s in SEQUENCES]
    assert np.allclose(log_likelihoods(model, symbols, lengths), np.log10(totals))
    start, follow, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for ids, total in zip(SEQUENCES, totals):
        for walk, p in _walks(model, ids):
            start[walk[0]] += p / total
            for a, b in zip(walk, walk[1:]):
                follow[a, b] += p / total
            for i, s in zip(ids, walk):
                emit[i, s] += p / total
    found = expected_counts(model, symbols, lengths)
    for got, want in zip(found, (start, follow, emit)):
        assert np.allclose(got, want, atol=1e-4)


def test_a_very_long_text_keeps_its_precision():
    ids = np.tile(np.arange(5, dtype=np.uint16), 20_000)
    whole = log_likelihoods(_model(), ids, np.array([len(ids)]))[0]
    assert np.isfinite(whole) and whole < -10_000


@pytest.mark.parametrize("symbol_words", [60_000, 20, 0])
def test_counts_and_base_scores_equal_brute_force(spark, symbol_words):
    rows = corpus() + [(9001, "a row with a repeated doc_id")]
    got = score_texts(frame(spark, rows), F.col("doc_id") % 3 != 0, states=2, passes=1, symbol_words=symbol_words).collect()
    split = [(i, (t or "").encode().lower().split() + [None]) for i, t in rows]
    seen = Counter(w for i, words in split if i % 3 for w in words)
    total = sum(seen.values())

    def base(words):
        return sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words)

    want = sorted((i, i % 3 != 0, len(w), sum(seen[x] > 0 for x in w), total, round(base(w), 4)) for i, w in split)
    assert sorted((*tuple(r)[:5], round(r.base_score, 4)) for r in got) == want
    assert all(math.isfinite(r.score) and r.score <= 0 for r in got)


def test_states_learn_what_word_counts_cannot(spark):
    """Texts of two kinds of words: knowing the kind, held-out texts are twice as likely word for word."""
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("abcdefgh" if i % 2 else "stuvwxyz") for _ in range(40))) for i in range(600)]
    held = [r for r in score_texts(frame(spark, rows), F.col("doc_id") % 5 != 1, states=4).collect() if not r.trained]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.8 * math.log10(2)


def test_nothing_to_learn_from_and_empty_table(spark):
    got = score_texts(frame(spark, ODD), F.lit(None).cast("boolean"), states=2, passes=1).collect()
    assert len(got) == len(ODD) and all(r.train_tokens == 0 and r.n_known == 0 and math.isfinite(r.score) for r in got)
    assert score_texts(frame(spark, []), F.lit(True)).count() == 0


def test_words_are_known_at_every_number_of_symbols(spark):
    counts = spark.createDataFrame([(b"a", 5), (b"b", 5), (b"c", 2), (b"d", 1)], "word binary, n long")
    for limit, own in ((4, 4), (3, 3), (2, 2), (1, 0), (0, 0)):
        known = hidden_markov.vocabulary(counts, 3, limit)
        assert len(known.symbols) == own and known.rare_words == 4 - own and known.counts.sum() == known.tokens == 16
