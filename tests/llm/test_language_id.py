import numpy as np
import pytest

from mercato.llm.language_id import UNKNOWN, fit_language_model, identify_languages, letter_runs, read_words, train_network, training_sample
from tests.llm.texts import ODD, frame


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    network = fit_language_model(docs.where("doc_id % 2 = 0"))
    judged = identify_languages(docs, network).join(docs.where("doc_id % 2 = 1 and lang is not null").select("doc_id", "lang"), "doc_id").collect()
    right = sum(r.lang == r.lang_pred for r in judged) / len(judged)
    assert right > 0.95


@pytest.fixture(scope="module")
def network():
    return train_network([b"wald", b"haus", b"rue", b"eau"], [0, 0, 1, 1], ["de", "fr"], steps=60)


def test_odd_rows(spark, network):
    rows = ODD + [(1, "123 ... !?"), (2, "wald haus"), (3, "eau rue"), (4, "— …"), (None, "haus")]
    got = {r.doc_id: r for r in identify_languages(frame(spark, rows), network).collect()}
    assert len(got) == len(rows)
    assert {i for i, r in got.items() if r.lang_pred == UNKNOWN} == {1, 4, 9001, 9002, 9003, 9008}
    assert (got[2].lang_pred, got[3].lang_pred) == ("de", "fr")
    assert all(0 <= r.score <= 1 for r in got.values())


def test_a_words_neighbours_in_a_batch_do_not_matter(network):
    words = [b"a", b"haus", b"abcdefghijklmnopqrstuvwxyz", b"eau"]
    assert np.allclose(read_words(network, words), [read_words(network, [w])[0] for w in words], atol=1e-4)


def test_nothing_to_learn(spark):
    docs = frame(spark, [(1, "haus"), (2, None)]).selectExpr("*", "cast(null as string) lang")
    assert {r.lang_pred for r in identify_languages(docs, fit_language_model(docs)).collect()} == {UNKNOWN}
    assert identify_languages(docs.limit(0), fit_language_model(docs.limit(0))).count() == 0


def test_languages_of_long_documents_are_learnt(spark):
    """The last language is that of one long text only, and changes its words halfway."""
    rows = [(k, "wald haus baum und der", "de") for k in range(20)] + [(99, "rue eau " * 20_000 + "oiseau quai " * 20_000, "fr")]
    sample = training_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sample.languages == ["de", "fr"]
    french = [w for w, label in zip(sample.words, sample.labels) if label == 1]
    assert {b"rue", b"eau", b"oiseau", b"quai"} <= set(french) and sum(map(len, french)) <= 20_000


def test_slopes_match_finite_differences():
    """Backpropagation through time against small steps of the weights."""
    from mercato.llm import language_id as m

    rng = np.random.default_rng(2)
    words, labels = [b"abc", b"b", b"cabba"], np.array([0, 1, 0])
    way = lambda: m.Direction(*(rng.normal(size=s) * 0.5 for s in ((256, 3 * m.UNITS), (m.UNITS, 3 * m.UNITS), (3 * m.UNITS,))))
    network = m.Network(way(), way(), rng.normal(size=(2 * m.UNITS, 2)), np.zeros(2), ["x", "y"])
    codes, turned, lengths = m._pack(words)
    inside = (np.arange(codes.shape[1]) < lengths[:, None])[..., None]
    own = np.eye(2)[labels][:, None] * inside

    def loss():
        return -(m._log_shares(network, codes, turned)[0] * own).sum()

    kept = ([], [])
    shares, _ = m._log_shares(network, codes, turned, kept)
    back = ((np.exp(shares) - np.eye(2)[labels][:, None]) * inside) @ network.out.T
    slopes = m._learn(network.onward, codes, kept[0], back[..., : m.UNITS].transpose(1, 0, 2))
    for weights, slope, places in ((network.onward.state, slopes.state, [(0, 1), (3, 20), (5, 40)]), (network.onward.byte, slopes.byte, [(97, 2), (98, 30), (99, 45)])):
        for at in places:
            before = weights[at]
            weights[at] = before + 1e-2
            up = loss()
            weights[at] = before - 1e-2
            down = loss()
            weights[at] = before
            assert (up - down) / 2e-2 == pytest.approx(slope[at], abs=2e-3)


def test_long_runs_are_cut_between_characters():
    text = "a" + "é" * 50 + "中文字" * 40 + " short " + "x" * 100
    runs = letter_runs(text)
    assert b"".join(runs).decode() == text.replace(" ", "")
    assert all(r.decode() and len(r) <= 32 for r in runs)
