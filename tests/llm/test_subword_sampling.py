import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm.subword_sampling import decoded, sample_segmentations, sample_texts, vocabulary
from tests.llm.texts import ODD, corpus, frame

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def words():
    return vocabulary(MODEL)


def test_round_trip_and_no_repeats(spark):
    rows = corpus(12)
    got = sample_segmentations(frame(spark, rows), MODEL, k=3).withColumn("back", decoded(F.col("ids"), MODEL)).collect()
    texts = dict(rows)
    assert {r.doc_id for r in got} == set(texts)
    for r in got:
        assert r.back == (texts[r.doc_id] or "").replace("▁", " "), r.doc_id
        assert r.log_prob <= 1e-9 and r.log_inclusion <= 1e-9
    assert len({(r.doc_id, bytes(r.ids)) for r in got}) == len(got)
    assert Counter(r.doc_id for r in got)[9010] == 3


def every_path(words, text):
    """All segmentations of a short text with their probabilities, by walking the lattice."""
    lattice = words.lattices(["▁" + text])
    found = {}

    def walk(place, pieces, log):
        if place == len(text) + 1:
            found[tuple(pieces)] = math.exp(log)
            return
        for edge in range(lattice.begin[place], lattice.begin[place + 1]):
            walk(place + int(lattice.length[edge]), [*pieces, int(lattice.piece[edge])], log + lattice.log[edge])

    walk(0, [], 0.0)
    return found


def test_draws_follow_the_distribution_without_replacement(words):
    truth = every_path(words, "cats")
    assert sum(truth.values()) == pytest.approx(1, abs=1e-5)
    n = 6_000
    drawn = sample_texts(words, ["cats"] * n, range(n), 2)
    first, second = (Counter(tuple(d[j].ids.tolist()) for d in drawn) for j in (0, 1))
    for path, p in truth.items():
        assert first[path] / n == pytest.approx(p, abs=4 * math.sqrt(p / n) + 1e-3)
        after = sum(q * p / (1 - q) for other, q in truth.items() if other != path)
        assert second[path] / n == pytest.approx(after, abs=4 * math.sqrt(after / n) + 1e-3)


def test_inclusion_scores_make_means_unbiased(words):
    """The mean number of pieces, estimated from weighted samples."""
    truth = sum(p * len(path) for path, p in every_path(words, "river").items())
    drawn = sample_texts(words, ["river"] * 4_000, range(4_000), 3)
    estimate = np.mean([sum(math.exp(s.log_prob - s.log_inclusion) * len(s.ids) for s in d) for d in drawn])
    assert estimate == pytest.approx(truth, rel=0.06)


def test_fewer_segmentations_than_asked(words):
    assert len(sample_texts(words, ["a"], [1], 50)[0]) == len(every_path(words, "a"))


def test_seed_and_key_decide(spark):
    docs = frame(spark, [(5, "the river"), (5, "the river"), (6, "the river")])
    a, b = (sorted((r.doc_id, r["sample"], bytes(r.ids), r.perturbed) for r in sample_segmentations(d, MODEL).collect()) for d in (docs, docs.repartition(1)))
    assert a == b and a[0] == a[1] and {x[3] for x in a if x[0] == 5}.isdisjoint(x[3] for x in a if x[0] == 6)


def test_odd_rows_and_empty_table(spark):
    assert sample_segmentations(frame(spark, [*ODD, (None, "x")]), MODEL).select("doc_id").distinct().count() == len(ODD) + 1
    assert sample_segmentations(frame(spark, []), MODEL).count() == 0
