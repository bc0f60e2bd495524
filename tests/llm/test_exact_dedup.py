import hashlib
from collections import defaultdict

import pytest

from mercato.llm.exact_dedup import exact_duplicates
from tests.llm.texts import corpus, frame


@pytest.mark.parametrize("together", [1_000, 20, 1])
@pytest.mark.parametrize("keep, best", [("largest", max), ("smallest", min)])
def test_groups_match_a_dictionary_of_texts(spark, keep, best, together):
    rows = corpus(4) + [(20_000 + k, "hot copy") for k in range(300)] + [(30_001, "Hot copy"), (30_002, "hot copy ")]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    expected = sorted((i, best(groups[t or ""]), len(groups[t or ""]), i == best(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    assert sorted(map(tuple, exact_duplicates(frame(spark, rows), keep, together).collect())) == expected


@pytest.mark.parametrize("together", [1_000, 1])
def test_repeated_ids_keep_one_row_and_missing_ids_lose(spark, together):
    got = exact_duplicates(frame(spark, [(3, "a"), (3, "a"), (None, "a"), (None, "b")]), "largest", together).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 0, 1, True), (0, 3, 3, False), (3, 3, 3, False), (3, 3, 3, True)]


def test_long_texts_that_differ_at_the_end(spark):
    rows = [(k, "z" * 5_000 + str(k % 3)) for k in range(9)]
    assert {(r.doc_id, r.keep_id) for r in exact_duplicates(frame(spark, rows)).collect()} == {(k, k % 3) for k in range(9)}


def test_empty_table_and_unknown_rule(spark):
    assert exact_duplicates(frame(spark, [])).count() == 0
    with pytest.raises(ValueError):
        exact_duplicates(frame(spark, []), "newest")


def test_runs_without_python(spark, capsys):
    exact_duplicates(frame(spark, [(1, "a")])).explain("formatted")
    assert "Python" not in capsys.readouterr().out
