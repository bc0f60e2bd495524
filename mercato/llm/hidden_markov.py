"""Scores texts with a hidden Markov language model trained on the corpus.

A text is a walk through hidden states, each of which emits words with its own
probabilities. Common words are symbols of their own. All other words share
one symbol, and how likely each of them is within it comes from its count in
the corpus, which a join brings to the texts that hold it. So the model that
every task needs has a fixed size, while all counts grow with the corpus.

Training starts with states found on a small sample, then makes whole passes
over the training texts (Baum-Welch): every task adds up how often it expects
each state to emit each symbol and to follow each other state, Spark adds up
the tasks' sums, and the driver turns them into the next probabilities. The
score of a text is its exact log probability over all walks, by the forward
recursion over the whole text.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
Each text ends with one end symbol, which counts as a token. A missing text is
an empty one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercato.llm.tables import parts, written

#: Words with a symbol of their own; with the shared and the end symbol all fit 16 bits.
SYMBOL_WORDS = 60_000
#: The sample on which states are first told apart: texts, and the tokens taken from each.
SAMPLE_TEXTS, PIECE = 4_000, 512
#: Steps between rescalings: no product of as many probabilities leaves the range of doubles.
RESCALE = 8


class Vocabulary(NamedTuple):
    """Corpus counts: those of words with their own symbol, and sums over all other words."""

    symbols: dict[bytes, int]
    counts: np.ndarray  # of each symbol; the last two are the shared symbol and the end
    rare_words: int
    tokens: int
    words: int

    def base(self, count):
        """log10 share of a token with this count, half a count being added to every known word and to one unknown."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.words + 1)))


class Model(NamedTuple):
    """Probabilities of the first state, of the next state and of each symbol (a row for each symbol)."""

    start: np.ndarray
    follow: np.ndarray
    emit: np.ndarray


# ---- corpus counts -------------------------------------------------------------


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally: Counter[bytes] = Counter()
    for batch in parts(batches):
        for text in batch.column(0).to_pylist():
            tally.update((text or "").encode().lower().split())
        if len(tally) > 200_000:
            yield _tally_batch(tally)
            tally.clear()
    yield _tally_batch(tally)


def _tally_batch(tally: Counter) -> pa.RecordBatch:
    return pa.record_batch([pa.array(tally.keys(), pa.binary()), pa.array(tally.values(), pa.int64())], ["word", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """The number of times each word occurs in the column ``text``, as a written table (word, n)."""
    partial = texts.select("text").mapInArrow(_count_words, "word binary, n long")
    return written(partial.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def vocabulary(counts: DataFrame, texts: int, symbol_words: int = SYMBOL_WORDS) -> Vocabulary:
    """Give the most frequent words symbols: all words above the lowest count that leaves at most ``symbol_words``."""
    spread = counts.groupBy(F.floor(F.log2("n") * 16).alias("band")).agg(
        F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens"), F.min("n").alias("least")
    ).orderBy(F.desc("band")).collect()  # at most 16 rows for each doubling of a count
    least, chosen = None, 0
    for band in spread:
        if chosen + band["words"] > symbol_words:
            break
        chosen, least = chosen + band["words"], band["least"]
    common = counts.where(F.col("n") >= least).collect() if least is not None else []
    common.sort(key=lambda r: (-r["n"], r["word"]))
    own = np.array([r["n"] for r in common], np.int64)
    total = sum(b["tokens"] for b in spread)
    words = sum(b["words"] for b in spread)
    return Vocabulary(
        {bytes(r["word"]): i for i, r in enumerate(common)},
        np.append(own, [total - own.sum(), texts]),
        words - len(common),
        total + texts,
        words + (texts > 0),
    )


# ---- texts as symbols ------------------------------------------------------------


def encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Write each row's text as 16-bit ``symbols``, with sums over its common words and a list of the rest.

    Columns besides ``text`` are kept. ``place`` tells rows apart that are equal otherwise.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in texts.columns if c != "text"]
    rows = texts.select("text", *kept).withColumn("place", F.monotonically_increasing_id())
    made = "symbols binary, n_tokens long, n_known long, base_score double, rare array<struct<word: binary, times: long>>"
    schema = StructType([*rows.drop("text").schema, *StructType.fromDDL(made)])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        find, n_own = known.symbols.get, len(known.symbols)
        base = known.base(known.counts)
        rare_type = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))
        for batch in parts(batches):
            out = []
            for text in batch.column(0).to_pylist():
                words = (text or "").encode().lower().split()
                ids = np.fromiter((find(w, n_own) for w in words), np.uint16, len(words))
                own = ids != n_own
                rest = Counter(words[i] for i in np.flatnonzero(~own).tolist())
                out.append((
                    np.append(ids, np.uint16(n_own + 1)).tobytes(),
                    len(words) + 1,
                    int(own.sum()) + int(known.counts[-1] > 0),
                    float(base[ids[own]].sum() + base[-1]),
                    [{"word": w, "times": n} for w, n in rest.items()],
                ))
            columns = list(zip(*out)) or [()] * 5
            types = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), rare_type)
            made = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *made], names=schema.names)

    return written(rows.mapInArrow(convert, schema), "symbols")


def _sequences(batches: Iterator[pa.RecordBatch], tokens: int, piece: int | None = None):
    """Groups of about ``tokens`` symbols: the symbols in a row, the length of each sequence, and the other columns."""
    held, lengths, rest, n = [], [], [], 0
    for batch in batches:
        for i, raw in enumerate(batch.column(0)):
            ids = np.frombuffer(raw.as_buffer(), np.uint16)
            sizes = [len(ids)] if piece is None else [min(piece, len(ids) - at) for at in range(0, len(ids), piece)]
            held.append(ids)
            lengths += sizes
            rest.append((batch, i))
            n += len(ids)
            if n >= tokens:
                yield np.concatenate(held), np.array(lengths), rest
                held, lengths, rest, n = [], [], [], 0
    if held:
        yield np.concatenate(held), np.array(lengths), rest


def _by_step(symbols: np.ndarray, lengths: np.ndarray):
    """Lay sequences side by side, longest first: symbols step by step, where each step starts, and the order used."""
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    active = np.bincount(lengths, minlength=lengths.max() + 1)[::-1].cumsum()[::-1][1:]  # sequences longer than each step
    starts = np.append(0, active.cumsum())
    step = np.arange(len(symbols)) - np.repeat(lengths.cumsum() - lengths, lengths)
    flat = np.empty_like(symbols)
    flat[starts[step] + np.repeat(rank, lengths)] = symbols
    return flat, starts, order


# ---- the model -----------------------------------------------------------------------


def log_likelihoods(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 probability of each sequence over all walks through the states."""
    flat, starts, order = _by_step(symbols, lengths)
    total = np.zeros(len(lengths))
    state = np.broadcast_to(model.start, (len(lengths), len(model.start)))
    for t in range(len(starts) - 1):
        now = model.emit[flat[starts[t] : starts[t + 1]]]
        n = len(now)
        if n < len(state):
            total[n : len(state)] += np.log10(state[n:].sum(1))  # these have ended
        state = now * (state[:n] @ model.follow if t else state[:n])
        if t % RESCALE == RESCALE - 1:
            scale = state.sum(1)
            total[:n] += np.log10(scale)
            state /= scale[:, None]
    total[: len(state)] += np.log10(state.sum(1))
    out = np.empty_like(total)
    out[order] = total
    return out


def expected_counts(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> Model:
    """How often each state is expected to start, to follow each other and to emit each symbol in these sequences."""
    flat, starts, _ = _by_step(symbols, lengths)
    now = model.emit.astype(np.float32)[flat]
    follow = model.follow.astype(np.float32)
    forward, state = np.empty_like(now), None
    for a, b in zip(starts[:-1], starts[1:]):
        state = now[a:b] * (model.start.astype(np.float32) if state is None else state[: b - a] @ follow)
        scale = state.sum(1, keepdims=True)
        state /= scale
        forward[a:b] = state
        now[a:b] /= scale
    moves = np.zeros(follow.shape)
    later = np.ones((0, len(follow)), np.float32)  # what the rest of each sequence says about the state, by step
    for t in range(len(starts) - 2, -1, -1):
        a, b = starts[t], starts[t + 1]
        here = np.ones((b - a, len(follow)), np.float32)
        if len(later):
            moves += forward[a : a + len(later)].T @ later
            here[: len(later)] = later @ follow.T
        later = now[a:b] * here
        forward[a:b] *= here
    emitted = np.stack([np.bincount(flat, forward[:, k], len(model.emit)) for k in range(len(follow))], 1)
    return Model(forward[: starts[1]].sum(0, dtype=float), moves * follow, emitted)


def _next(counts: Model, shares: np.ndarray, drawn: float = 100.0) -> Model:
    """Probabilities from expected counts; each state's symbols are drawn toward the corpus's by ``drawn`` tokens."""
    emit = counts.emit + drawn * shares[:, None]
    follow = counts.follow + 0.1
    start = counts.start + 0.1
    return Model(start / start.sum(), follow / follow.sum(1, keepdims=True), emit / emit.sum(0))


def _first(shares: np.ndarray, sample: list[bytes], states: int, rounds: int = 20) -> Model:
    """States told apart on a sample, from seeded random changes to the corpus's shares."""
    noise = np.random.default_rng(7).uniform(0.5, 1.5, (len(shares), states))
    emit = shares[:, None] * noise
    follow = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = Model(np.full(states, 1 / states), follow, emit / emit.sum(0))
    if sample:
        symbols, lengths = np.frombuffer(b"".join(sample), np.uint16), np.array([len(s) // 2 for s in sample])
        for _ in range(rounds):
            model = _next(expected_counts(model, symbols, lengths), shares)
    return model


def fit_states(encoded: DataFrame, vocabulary: Vocabulary, states: int = 8, passes: int = 3) -> Model:
    """Train the model on the column ``symbols`` of all rows, in ``passes`` over them after the sample.

    A text of more than 512 tokens trains as several sequences, so that one long
    text doesn't hold up a task; all of its tokens count. Task sums come to the
    driver added up, one row for each symbol and state.
    """
    shares = vocabulary.counts.astype(float)
    shares[-2] += 0.5  # a word that never occurred
    shares[-1] += 0.5
    shares /= shares.sum()
    n_texts = int(vocabulary.counts[-1])
    spot = F.pmod(F.xxhash64("place"), F.ceil(F.octet_length("symbols") / (2 * PIECE))).cast("int")
    drawn = encoded.where(F.pmod(F.xxhash64(F.lit("sample"), "place"), F.lit(max(1, n_texts // SAMPLE_TEXTS))) == 0)
    pieces = drawn.select(F.substring("symbols", spot * (2 * PIECE) + 1, F.lit(2 * PIECE)).alias("s"))
    model = _first(shares, [bytes(r["s"]) for r in pieces.collect()], states)

    names = [f"s{k}" for k in range(states)]
    schema = "symbol int, " + ", ".join(f"{n} double" for n in names)
    n_symbols, context = len(shares), encoded.sparkSession.sparkContext
    for _ in range(passes):
        shared = context.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now = shared.value
            # one table of sums: symbols, then the states followed, then the first states
            sums = np.zeros((n_symbols + states + 1, states))
            for symbols, lengths, _ in _sequences(batches, 500_000, PIECE):
                counts = expected_counts(now, symbols, lengths)
                sums += np.vstack([counts.emit, counts.follow, counts.start[None]])
            used = np.flatnonzero(sums.any(1))
            yield pa.record_batch([pa.array(used.astype(np.int32)), *map(pa.array, sums[used].T.copy())], ["symbol", *names])

        totals = encoded.select("symbols").mapInArrow(expect, schema).groupBy("symbol").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
        sums = np.zeros((n_symbols + states + 1, states))
        sums[totals.column("symbol").to_numpy()] = np.stack([totals.column(n).to_numpy() for n in names], 1)
        model = _next(Model(sums[-1], sums[n_symbols:-1], sums[:n_symbols]), shares)
        shared.unpersist()
    return model


def score_texts(
    docs: DataFrame, trains: Column, states: int = 8, passes: int = 3, symbol_words: int = SYMBOL_WORDS
) -> DataFrame:
    """Score every text of ``docs``, learning from the rows where ``trains`` is true.

    Returns one row for each row of ``docs``, repeated ones included: ``doc_id``,
    ``trained`` (whether it was learnt from), ``n_tokens``, ``n_known`` (tokens
    that occur in the training texts), ``train_tokens``, ``base_score`` (log10
    probability by word counts alone) and ``score`` (by the model). Scores are 0
    if nothing was learnt from and the text is empty. The result is whole for
    every ``symbol_words``; a lower number makes more words share a symbol.
    """
    rows = docs.select("doc_id", F.coalesce(trains, F.lit(False)).alias("trained"), "text")
    training = rows.where("trained")
    counts = count_words(training)
    known = vocabulary(counts, training.count(), symbol_words)
    encoded = encode(rows, known)
    model = fit_states(encoded.where("trained"), known, states, passes)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, lengths, found in _sequences(batches, 4_000_000):
            places = [batch.column(1)[i].as_py() for batch, i in found]
            yield pa.record_batch([pa.array(places, pa.int64()), pa.array(log_likelihoods(shared.value, symbols, lengths))], ["place", "states_score"])

    # What sets words of the shared symbol apart: their own counts.
    rare_tokens, end = int(known.counts[-2]), 0.5 * (known.rare_words + 1)
    n = F.coalesce("n", F.lit(0))
    rare = (
        encoded.select("place", F.explode("rare").alias("r"))
        .select("place", "r.word", "r.times")
        .join(counts, "word", "left")
        .groupBy("place")
        .agg(
            F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10((n + 0.5) / F.lit(known.tokens + 0.5 * (known.words + 1)))).alias("rare_base"),
            F.sum(F.col("times") * F.log10((n + 0.5) / F.lit(rare_tokens + end))).alias("rare_score"),
        )
    )
    scored = encoded.select("symbols", "place").mapInArrow(likelihoods, "place long, states_score double")
    return (
        encoded.drop("symbols", "rare")
        .join(scored, "place")
        .join(rare, "place", "left")
        .select(
            "doc_id",
            "trained",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(known.tokens).cast("long").alias("train_tokens"),
            (F.col("base_score") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
            (F.col("states_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
        )
    )
