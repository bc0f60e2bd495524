"""Document quality from the labels of its lines.

A linear-chain conditional random field marks every line as content or
boilerplate from its make-up (symbols, capitals, digits, length) and from its
neighbours. A document stays if enough of its words stand in content
lines and if it passes two fixed rules: enough words, and few repeats.

The field is trained on documents with a quality label, whose lines take the
label of their document, and on good documents with a bad one put into them, so
that it also learns where content and boilerplate meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.crf import Chain, fit_chain, viterbi
from mercato.llm.hashing import window_hashes, word_hashes
from mercato.llm.samples import balanced_sample
from mercato.llm.tables import small_side, written

CONTENT, BOILERPLATE = 0, 1
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Lines of a training document are cut into sequences of this many.
TRAINING_LINES = 64
BATCH_BYTES = 4_000_000

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_CHARACTER = (_BYTES & 0xC0) != 0x80  # a byte that begins a code point
_KINDS = {
    "characters": _CHARACTER & ~_SPACE,
    "symbols": np.isin(_BYTES, list(SYMBOLS)),
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "letters": ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "shouts": np.isin(_BYTES, list(b"!?")),
}
#: Upper bounds of the steps in which each measure of a line counts as a feature.
_STEPS = {
    "words": [0.5, 3.5, 8.5, 20.5],
    "characters for each word": [2, 3.5, 8, 12],
    "share of symbols": [0, 0.02, 0.05, 0.15],
    "share of capitals": [0, 0.1, 0.3, 0.6],
    "share of digits": [0, 0.05, 0.2],
    "share of shouts": [0, 0.03, 0.08],
}
_FIRST = np.cumsum([0, *(len(s) + 1 for s in _STEPS.values())])
FEATURES = int(_FIRST[-1])


def measure_lines(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Features of every line of the texts, the number of lines of each text, and counts of each line."""
    raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends = np.flatnonzero(raw == 10)
    starts = np.append(0, ends[:-1] + 1)
    counts = {k: np.add.reduceat(kind[raw], starts, dtype=np.int64) for k, kind in _KINDS.items()}
    space = _SPACE[raw]
    begins = ~space
    begins[1:] &= space[:-1]
    counts["words"] = np.add.reduceat(begins, starts, dtype=np.int64)
    characters = np.maximum(counts["characters"], 1)
    measures = [
        counts["words"],
        counts["characters"] / np.maximum(counts["words"], 1),
        counts["symbols"] / characters,
        counts["capitals"] / np.maximum(counts["letters"], 1),
        counts["digits"] / characters,
        counts["shouts"] / characters,
    ]
    features = np.stack([np.searchsorted(s, m) + f for s, m, f in zip(_STEPS.values(), measures, _FIRST)], axis=1)
    return features, np.array([t.count(b"\n") + 1 for t in texts]), counts


def repeated_words(text: str, width: int = 5) -> int:
    """Words that stand in a window of ``width`` words found at least twice in the text."""
    windows = window_hashes(word_hashes(text), width)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(windows) + width, np.int64)
    found = np.flatnonzero(np.isin(windows, twice))
    np.add.at(edges, found, 1)
    np.add.at(edges, found + width, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Keys and texts of a few megabytes at a time; one long text may exceed that."""
    for batch in batches:
        keys, texts, size = [], [], 0
        for key, text in zip(batch[0].to_pylist(), batch["text"].to_pylist()):
            keys.append(key)
            texts.append(text or "")
            size += len(texts[-1])
            if size > BATCH_BYTES:
                yield keys, texts
                keys, texts, size = [], [], 0
        if keys:
            yield keys, texts


def fit_line_model(docs: DataFrame, labels: DataFrame, each: int = 400) -> Chain:
    """Train on about ``each`` documents of either quality (0 or 1); only line features reach the driver.

    ``labels`` needs doc_id and quality; repeats and labels without a document
    do no harm. Without any label, every line counts as content.
    """
    chosen = balanced_sample(labels.select("doc_id", "quality"), "quality", "doc_id", each)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for qualities, texts in _small_batches(batches):
            found, lines, _ = measure_lines([t.encode() for t in texts])
            parts = [f.astype(np.uint8).tobytes() for f in np.split(found, np.cumsum(lines)[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(qualities, pa.int32()), pa.array(parts)], names=["quality", "features"])

    sample = docs.select("doc_id", "text").join(small_side(written(chosen, "labelled")), "doc_id")
    sample = sample.select(F.col("quality").cast("int"), "text").mapInArrow(features, "quality int, features binary")
    pages: tuple[list, list] = ([], [])
    for row in sorted(sample.collect()):  # a few hundred documents, a few bytes for each line
        own = np.frombuffer(row.features, np.uint8).reshape(-1, len(_STEPS)).astype(int)
        label = CONTENT if row.quality else BOILERPLATE
        pages[label].extend((part, np.full(len(part), label)) for part in (own[k : k + TRAINING_LINES] for k in range(0, len(own), TRAINING_LINES)))
    return fit_chain([*pages[CONTENT], *pages[BOILERPLATE], *_spliced(*pages)], FEATURES, 2)


def _spliced(good: list[tuple[np.ndarray, np.ndarray]], bad: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Good line sequences with a bad one put in at a random place, the first or last included."""
    rng = np.random.default_rng(11)
    for (lines, labels), (other, others) in zip(good, bad):
        at = rng.integers(0, len(lines) + 1)
        yield np.concatenate([lines[:at], other, lines[at:]]), np.concatenate([labels[:at], others, labels[at:]])


def judge_documents(docs: DataFrame, chain: Chain, min_content: float = 0.5) -> DataFrame:
    """One row per document: its counts, the share of its words in content lines, and whether it stays.

    ``docs`` needs doc_id and text; other columns are ignored and rows that
    repeat a doc_id are judged one by one. Words are runs of anything but
    space and the control characters 9 to 13. A null text has no words, and a
    document without words fails. Columns: doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, content_share.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _small_batches(batches):
            raw = [t.encode() for t in texts]
            features, lines, counts = measure_lines(raw)
            content = viterbi(chain.emit[features].sum(1), lines, chain) == CONTENT
            firsts = np.cumsum(lines) - lines
            words, characters, symbols, good = (
                np.add.reduceat(c, firsts) for c in (counts["words"], counts["characters"], counts["symbols"], counts["words"] * content)
            )
            with_words = [[line for line in t.split(b"\n") if line and not line.isspace()] for t in raw]
            repeats = np.array([len(x) - len(set(x)) for x in with_words])
            repeated = np.array([repeated_words(t) for t in texts])
            failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
            share = good / np.maximum(words, 1)
            columns = [words, characters, symbols, repeats, repeated, failed, ~failed & (share >= min_content), share]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, columns)], names=names)

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)
