"""Small made-up corpora for the tests: generated words, copies, near copies and odd rows."""

from __future__ import annotations

import random

WORDS = "wind stone river paper light engine garden silver market window copper yellow bridge forest candle winter".split()

#: Rows that any operator has to survive: (doc_id, text).
ODD = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n \r\n"),
    (9004, "one"),
    (9005, "One"),
    (9006, "two words"),
    (9007, "a b c d"),
    (9008, "\n"),
    (9009, "été 中文 \U0001f600 naïve"),
    (9010, "x" * 50_000),
    (9011, "same words here again " * 3_000),
    (9012, "no break   space\x85here"),
]


def prose(rng: random.Random, n: int) -> list[str]:
    """Words that rarely repeat in a run of five."""
    return [rng.choice(WORDS) + rng.choice(["", "s", "ly", "er"]) for _ in range(n)]


def corpus(seed: int = 3, bases: int = 12) -> list[tuple[int, str | None]]:
    """Documents with near copies on either side of any threshold, exact copies and the odd rows."""
    rng = random.Random(seed)
    rows, doc_id = [], 100
    for _ in range(bases):
        words = prose(rng, rng.randint(30, 200))
        for changes in (0, 0, 1, 2, 4, 8, 15):
            own = list(words)
            for _ in range(changes):
                own[rng.randrange(len(own))] = rng.choice(WORDS).upper()
            rows.append((doc_id, rng.choice([" ", "\n", "  "]).join(own)))
            doc_id += rng.randint(1, 5)
    rng.shuffle(rows)
    return rows + ODD


def frame(spark, rows, extra: bool = True):
    """A table of documents over several partitions, with columns whose names operators use themselves."""
    if not extra:
        return spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    wide = [(i, t, "x", 1, "y", False, -1) for i, t in rows]
    return spark.createDataFrame(wide, "doc_id long, text string, digest string, node int, slice string, kept boolean, n_lines int").repartition(5)
