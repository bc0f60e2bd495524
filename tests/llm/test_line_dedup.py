import random
import re
from collections import defaultdict

import pytest

from mercato.llm import line_dedup
from mercato.llm.line_dedup import drop_repeated_lines
from tests.llm.texts import ODD, frame

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def brute_force(rows, min_docs, min_characters, keep_first):
    found = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            found[key(line)].add(i)

    def stays(i, line):
        k = key(line)
        return len(k) < max(1, min_characters) or len(found[k]) < min_docs or keep_first and min(found[k]) == i

    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if stays(i, x)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def rows():
    rng = random.Random(8)
    lines = [f"line {k} é" for k in range(60)] + ["", "  ", "ab", "é", "A B", " a b\t", "\x85"]
    weights = [60 // (k + 1) + 1 for k in range(60)] + [9] * 7
    return [(k, "\n".join(rng.choices(lines, weights, k=rng.randint(1, 12)))) for k in range(1, 90)] + ODD


@pytest.mark.parametrize("min_docs, min_characters, keep_first", [(10, 1, False), (2, 1, True), (3, 3, False), (89, 1, False)])
@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_matches_counting_every_line(spark, monkeypatch, min_docs, min_characters, keep_first, broadcast_rows):
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", broadcast_rows)
    got = drop_repeated_lines(frame(spark, rows()), min_docs, min_characters, keep_first)
    assert sorted(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped").collect())) == brute_force(rows(), min_docs, min_characters, keep_first)


def test_other_columns_stay(spark):
    got = drop_repeated_lines(frame(spark, [(1, "a"), (2, "a")]), 2)
    assert got.columns == ["doc_id", "text", "digest", "node", "slice", "kept", "n_lines", "n_dropped"]
    assert [(r.digest, r.n_lines, r.n_dropped) for r in got.collect()] == [("x", 1, 1)] * 2


def test_full_filters_change_nothing(spark):
    """With more lines than the filters can tell apart, most are suspected and still counted right."""
    got = drop_repeated_lines(frame(spark, rows()), 10, filter_bits=512).select("doc_id", "text", "n_lines", "n_dropped")
    assert sorted(map(tuple, got.collect())) == brute_force(rows(), 10, 1, False)


def test_empty_table_and_meaningless_threshold(spark):
    assert drop_repeated_lines(frame(spark, [])).count() == 0
    with pytest.raises(ValueError):
        drop_repeated_lines(frame(spark, [(1, "a")]), 1)
