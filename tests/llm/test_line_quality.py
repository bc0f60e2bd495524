import re
from collections import Counter

from mercato.llm.line_quality import fit_line_model, judge_documents
from tests.llm.texts import corpus, frame


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), failed)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_counts_match_plain_python(spark):
    rows = corpus(9) + [(1, "a b c d e\na b c d e\n" * 3 + "#$ <b>"), (2, "w v x y z q " * 2), (3, "one two three four five six seven eight nine ten\n#\n#")]
    docs = frame(spark, rows)
    got = {r.doc_id: r for r in judge_documents(docs, fit_line_model(docs, labels(spark, []))).collect()}
    assert len(got) == len(rows)
    for i, t in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(t), i
        assert not (r.base_failed and r.kept)


def test_learns_boilerplate_and_labels_lines_in_context(spark):
    """Made-up pages: prose is good, lines of symbols and shouting are not."""
    good = "The river rose in the night, and the people of the town went up to the old bridge.\nNobody knew how long the rain would last."
    bad = "HOME | SHOP | CART >>\n*** BUY NOW!!! ***\n$$$ 50% OFF $$$ CLICK!!"
    rows = [(k, f"{good} {k}" if k % 2 else f"{bad} {k}") for k in range(60)]
    docs = frame(spark, rows)
    model = fit_line_model(docs, labels(spark, [(k, k % 2, 0) for k in range(30)] + [(3, 1, None), (77777, 1, 0), (5, None, None)]))
    got = judge_documents(docs, model).where("doc_id >= 30 and not base_failed").collect()
    assert len(got) > 20 and all(r.kept == bool(r.doc_id % 2) for r in got)
    mixed = judge_documents(frame(spark, [(1, good + "\n" + bad), (2, bad + "\n" + bad.lower() + "\nok")]), model).orderBy("doc_id").collect()
    assert 0.5 < mixed[0].content_share < 1 and mixed[0].kept and not mixed[1].kept


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, marks = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_line_model(docs, marks.where("doc_id % 2 = 0"))
    judged = judge_documents(docs, model).join(marks.where("doc_id % 2 = 1 and quality is not null"), "doc_id").collect()
    right = sum(r.kept == bool(r.quality) for r in judged) / len(judged)
    assert right > 0.85


def test_finds_the_border_in_documents_of_both_kinds(spark, data_root):
    """Held-out good and bad documents, one after the other: their words are told apart better than by one label for all."""
    folder = f"{data_root}/sf0.01"
    docs, marks = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_line_model(docs, marks.where("doc_id % 2 = 0"))
    held = docs.join(marks.where("doc_id % 2 = 1 and quality is not null"), "doc_id").select("quality", "text").where("length(text) > 200").orderBy("doc_id").collect()
    good, bad = ([r.text for r in held if r.quality == q] for q in (1, 0))
    joined = [(k, f"{a}\n{b}") for k, (a, b) in enumerate(zip(good, bad))]
    shares = [len(a.split()) / len(t.split()) for (_, t), a in zip(joined, good)]
    found = [r.content_share for r in judge_documents(frame(spark, joined), model).orderBy("doc_id").collect()]
    assert sum(0 < s < 1 for s in found) > len(found) / 2
    assert sum(abs(f - s) for f, s in zip(found, shares)) < 0.5 * sum(min(s, 1 - s) for s in shares)


def test_empty_table(spark):
    docs = frame(spark, [])
    assert judge_documents(docs, fit_line_model(docs, labels(spark, []))).count() == 0
