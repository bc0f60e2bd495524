import re

import pytest

from mercato.llm.near_dedup import near_duplicates
from tests.llm.texts import corpus, frame, prose


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)))


def brute_force(rows, percent=75):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    linked = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return sorted((i, len(sets[i]), group[i], group[i] == i) for i in ids)


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_comparing_all_pairs(spark, seed):
    rows = corpus(seed)
    assert sorted(map(tuple, near_duplicates(frame(spark, rows)).collect())) == brute_force(rows)


def test_large_group_with_a_shared_half(spark):
    """Many documents share a long passage yet differ enough to stay apart; two hundred others are copies."""
    import random

    rng = random.Random(5)
    passage = prose(rng, 150)
    rows = [(k, " ".join(passage + prose(rng, 60 + k % 50))) for k in range(1, 120)]
    rows += [(k, " ".join(passage)) for k in range(500, 700)]
    assert sorted(map(tuple, near_duplicates(frame(spark, rows)).collect())) == brute_force(rows)


def test_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(20)))
    got = near_duplicates(frame(spark, [(7, text), (7, text), (9, text), (None, "w " * 9)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (7, 7), (7, 7), (9, 7)]


def test_empty_table(spark):
    found = near_duplicates(frame(spark, []))
    assert found.columns[:4] == ["doc_id", "n_shingles", "component_id", "kept"] and found.count() == 0
