import random
import re
from itertools import permutations

from mercato.llm.filter_audit import audit_filters
from tests.llm.texts import ODD

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _rows():
    """Texts on both sides of every filter's limit, with copies across languages and labels."""
    rng = random.Random(4)
    rows = [(i, t, rng.choice(["en", "de", None, ""])) for i, t in ODD]
    for i in range(150):
        words = [f"w{rng.randrange(rng.choice([60, 400]))}" for _ in range(rng.choice([199, 200, 260]))]
        if rng.random() < 0.3:
            words += ["#1"]
        text = " ".join(words)
        if rng.random() < 0.4:
            text = text.upper()
        rows += [(rng.randrange(10**6), text, rng.choice(["en", "de", None])) for _ in range(rng.choice([1, 1, 1, 2, 5]))]
    return rows


def _failures(rows):
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, lang in rows:
        text = text or ""
        words = WORD.findall(text)
        yield i, lang or "", {
            f for f, failed in zip("ABCDE", (
                len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                re.search(r"[#$%&*|]", text) is not None, first[text] < i,
            )) if failed
        }


def brute_force(rows, labels):
    judged = list(_failures(rows))
    out = []
    for part in {p for _, p, _ in judged}:
        own = [(i, fails) for i, p, fails in judged if p == part]
        steps, removed_by = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i, fails in left if f in fails]
                left = [(i, fails) for i, fails in left if f not in fails]
                removed_by[f] += len(gone)
                steps.append((
                    part, "".join(order), step, len(left), len(gone), sum(f in fails for _, fails in own) - len(gone),
                    sum(fails == {f} for _, fails in own), sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                ))
        out += [(*s, removed_by[s[1][s[2] - 1]]) for s in steps]
    return sorted(out)


def test_matches_running_every_order(spark):
    rows = _rows()
    rng = random.Random(1)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in rows if rng.random() < 0.7}
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, part string, fails int").repartition(5)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, audit_filters(docs, marks).collect())) == brute_force(rows, labels)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], schema), labels).count() == 0
    rows = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (None, None, "en")], schema)
    copies = audit_filters(rows, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (copies.kept, copies.removed) == (2, 2)
