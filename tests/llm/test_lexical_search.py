import math
import random
import re
from collections import Counter

import pytest

from mercato.llm import lexical_search
from mercato.llm.lexical_search import search_documents
from tests.llm.texts import corpus, frame

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(rows, items, k):
    docs = [(i, Counter(_terms(t))) for i, t in rows]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    total, length = len(docs), sum(n for _, _, n in docs)
    holding = Counter(t for _, c, _ in docs for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in docs:
            m = 100 - 50 + 50 * n * total // length
            s = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(_terms(text)) if t in c
            )
            if s > 0:
                scores.append((-s, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def _items(rows):
    rng = random.Random(2)
    texts = [" ".join(_terms(t)[:12]) for _, t in rng.sample(rows, 15)]
    return list(enumerate([*texts, None, "", "?!", "nowhere", "one ONE one", "stone stone river", "été 中文"]))


@pytest.mark.parametrize("k", [1, 3, 50])
@pytest.mark.parametrize("block, query_terms", [(2_000_000, 200_000), (500, 20)])
def test_matches_scoring_everything(spark, monkeypatch, k, block, query_terms):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", query_terms)
    rows = corpus()
    items = _items(rows)
    got = search_documents(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"), k)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, items, k)


def test_missing_ids_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "stone"), (None, "stone"), (2, None)], "item_id long, text string")
    rows = [(5, "stone"), (None, "stone"), (6, "river")]
    assert [tuple(r)[:3] for r in search_documents(frame(spark, rows), items).collect()] == [(1, 1, 5)]
    assert search_documents(frame(spark, []), items).count() == 0
    assert search_documents(frame(spark, rows), items.where("false")).count() == 0
