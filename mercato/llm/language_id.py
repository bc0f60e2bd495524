"""The language of a text from a recurrent network that reads its bytes.

A bidirectional gated recurrent network, trained here by backpropagation
through time, names the language at every letter. It starts afresh at each
word, so a word that comes up again needs no second reading. A document's
language is the one with the highest mean log-probability over all letters of
the whole text, and its score is the share of that mean among all languages.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.samples import balanced_sample

UNKNOWN = "und"
UNITS = 16
#: Longer runs of letters are read in parts of this many bytes.
LONGEST_WORD = 32
#: Of a longer text, the training sample takes this many characters in stretches from start to end.
TRAINING_CHARACTERS = 20_000
STRETCHES = 40
KNOWN_WORDS = 100_000
READ_AT_ONCE = 1024
READ_TEXTS = 128
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class Direction(NamedTuple):
    """Weights of one direction: bytes to gates, state to gates, and gate offsets (update, reset, new state)."""

    byte: np.ndarray
    state: np.ndarray
    offset: np.ndarray


class Network(NamedTuple):
    """Both directions and the weights from their states to the languages."""

    onward: Direction
    backward: Direction
    out: np.ndarray
    bias: np.ndarray
    languages: list[str]


def letter_runs(text: str) -> list[bytes]:
    """Runs of letters in lower case, as UTF-8, and long ones in parts that the network reads; no part ends inside a character."""
    words = text.lower().encode().translate(_LETTERS).split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    runs = []
    for word in words:
        at = 0
        while len(word) - at > LONGEST_WORD:
            end = at + LONGEST_WORD
            while word[end] & 0xC0 == 0x80:  # bytes after the first of a character
                end -= 1
            runs.append(word[at:end])
            at = end
        runs.append(word[at:])
    return runs


def _squash(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _run(way: Direction, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after every byte of the words (rows of ``codes``); ``keep`` takes what backpropagation needs."""
    n, length = codes.shape
    h = np.zeros((n, UNITS), np.float32)
    states = np.empty((length, n, UNITS), np.float32)
    for t in range(length):
        given, own = way.byte[codes[:, t]] + way.offset, h @ way.state
        gates = _squash(given[:, : 2 * UNITS] + own[:, : 2 * UNITS])
        update, reset = gates[:, :UNITS], gates[:, UNITS:]
        new = np.tanh(given[:, 2 * UNITS :] + reset * own[:, 2 * UNITS :])
        if keep is not None:
            keep.append((h, update, reset, new, own[:, 2 * UNITS :]))
        h = new + update * (h - new)
        states[t] = h
    return states


def _learn(way: Direction, codes: np.ndarray, kept: list, wanted: np.ndarray) -> Direction:
    """Slopes of the weights by backpropagation through time, from the slopes of the states."""
    slopes = Direction(*(np.zeros_like(w) for w in way))
    later = np.zeros_like(wanted[0])
    for t in range(len(kept) - 1, -1, -1):
        h, update, reset, new, own = kept[t]
        d = wanted[t] + later
        d_new = d * (1 - update) * (1 - new * new)
        d_update = d * (h - new) * update * (1 - update)
        d_reset = d_new * own * reset * (1 - reset)
        given = np.concatenate([d_update, d_reset, d_new], axis=1)
        inner = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        np.add.at(slopes.byte, codes[:, t], given)
        slopes.state[...] += h.T @ inner
        slopes.offset[...] += given.sum(0)
        later = d * update + inner @ way.state.T
    return slopes


def _pack(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the words padded with 0, which no word holds, the place of each byte read from the end, and lengths."""
    lengths = np.array([len(w) for w in words])
    longest = int(lengths.max())
    codes = np.frombuffer(b"".join(w.ljust(longest, b"\0") for w in words), np.uint8).reshape(len(words), longest)
    return codes, (lengths[:, None] - 1 - np.arange(longest)) % longest, lengths


def _log_shares(network: Network, codes: np.ndarray, turned: np.ndarray, kept: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each language at each byte, and the states it comes from."""
    ahead = _run(network.onward, codes, kept[0]).transpose(1, 0, 2)
    behind = _run(network.backward, np.take_along_axis(codes, turned, 1), kept[1]).transpose(1, 0, 2)
    states = np.concatenate([ahead, np.take_along_axis(behind, turned[..., None], 1)], axis=2)
    scores = states @ network.out + network.bias
    scores -= scores.max(2, keepdims=True)
    return scores - np.log(np.exp(scores).sum(2, keepdims=True)), states


def train_network(words: Sequence[bytes], labels: Sequence[int], languages: list[str], steps: int = 500, batch: int = 256, rate: float = 0.01) -> Network:
    """Fit by Adam on batches of words, each byte of which carries the word's language."""
    rng = np.random.default_rng(5)

    def weights(*shape: int) -> np.ndarray:
        return (rng.normal(size=shape) * 0.2).astype(np.float32)

    def direction() -> Direction:
        return Direction(weights(256, 3 * UNITS), weights(UNITS, 3 * UNITS), np.zeros(3 * UNITS, np.float32))

    network = Network(direction(), direction(), weights(2 * UNITS, len(languages)), np.zeros(len(languages), np.float32), languages)
    flat = [*network.onward, *network.backward, network.out, network.bias]
    mean, square = [np.zeros_like(w) for w in flat], [np.zeros_like(w) for w in flat]
    labels = np.asarray(labels)
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        chosen = rng.integers(0, len(words), batch)
        codes, turned, lengths = _pack([words[k] for k in chosen])
        inside = (np.arange(codes.shape[1]) < lengths[:, None])[..., None]
        kept: tuple[list, list] = ([], [])
        shares, states = _log_shares(network, codes, turned, kept)
        d = (np.exp(shares) - np.eye(len(languages), dtype=np.float32)[labels[chosen]][:, None]) * inside / np.float32(lengths.sum())
        back = d @ network.out.T
        behind = np.take_along_axis(back[..., UNITS:], turned[..., None], 1)
        slopes = [
            *_learn(network.onward, codes, kept[0], back[..., :UNITS].transpose(1, 0, 2)),
            *_learn(network.backward, np.take_along_axis(codes, turned, 1), kept[1], behind.transpose(1, 0, 2)),
            np.einsum("nth,ntl->hl", states, d),
            d.sum((0, 1)),
        ]
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, m, q, s in zip(flat, mean, square, slopes):
            m += 0.1 * (s - m)
            q += 0.01 * (s * s - q)
            w -= np.float32(pace) * (m / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.99**step)) + np.float32(1e-7))
    return network


def read_words(network: Network, words: Sequence[bytes]) -> np.ndarray:
    """For each word the log-probability of each language, summed over the word's bytes."""
    found = np.zeros((len(words), len(network.languages)), np.float32)
    order = np.argsort([len(w) for w in words], kind="stable")
    for at in range(0, len(order), READ_AT_ONCE):
        part = order[at : at + READ_AT_ONCE]
        codes, turned, lengths = _pack([words[k] for k in part])
        shares, _ = _log_shares(network, codes, turned)
        found[part] = (shares * (np.arange(codes.shape[1]) < lengths[:, None])[..., None]).sum(1)
    return found


def _shortened(text: Column) -> Column:
    """The text, or evenly spaced stretches of it if it is long."""
    step = F.floor(F.length(text) / STRETCHES).cast("int")
    stretches = [F.substr(text, step * k + 1, F.lit(TRAINING_CHARACTERS // STRETCHES)) for k in range(STRETCHES)]
    return F.when(F.length(text) <= TRAINING_CHARACTERS, text).otherwise(F.concat_ws(" ", *stretches))


class Sample(NamedTuple):
    """Words of labelled texts, the number of each word's language, and the languages."""

    words: list[bytes]
    labels: list[int]
    languages: list[str]


def training_sample(docs: DataFrame, each: int = 150) -> Sample:
    """Words of about ``each`` documents of every language in ``lang``, whatever the size of ``docs``.

    Rows without text or language teach nothing. ``docs`` needs doc_id, text
    and lang; only text and lang are learnt from.
    """
    usable = docs.select("doc_id", "text", "lang").where(F.col("text").isNotNull())
    drawn = balanced_sample(usable, "lang", "doc_id", each).withColumn("text", _shortened(F.col("text")))
    rows = drawn.orderBy("doc_id", "lang", "text").collect()  # a few megabytes for each language
    languages = sorted({r.lang for r in rows})
    words, labels = [], []
    for row in rows:
        own = letter_runs(row.text)
        words += own
        labels += [languages.index(row.lang)] * len(own)
    return Sample(words, labels, languages if words else [])


def fit_language_model(docs: DataFrame, each: int = 150) -> Network:
    """Train on a ``training_sample`` of the documents."""
    return train_network(*training_sample(docs, each))


class LetterPairs(NamedTuple):
    """Log-probability of each byte after another in words, and its means over known text and over letters in random order."""

    logs: np.ndarray
    known: float
    mixed: float

    def likeness(self, text: str) -> float | None:
        """1 for text like the known one, 0 for letters in random order; None without letters."""
        codes = np.frombuffer(b" " + text.lower().encode().translate(_LETTERS) + b" ", np.uint8)
        inside = (codes[:-1] != 32) | (codes[1:] != 32)
        if not inside.any():
            return None
        mean = float(self.logs[codes[:-1][inside], codes[1:][inside]].mean(dtype=np.float64))
        return (mean - self.mixed) / (self.known - self.mixed)


def fit_letter_pairs(sample: Sample) -> LetterPairs:
    """Learn from words of any number of languages, one at least; each language weighs the same."""
    own: list[list[bytes]] = [[] for _ in sample.languages]
    for word, label in zip(sample.words, sample.labels):
        own[label].append(word)
    counts = np.zeros(1 << 16)
    for words in filter(None, own):
        codes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
        counts += np.bincount(codes[:-1] * 256 + codes[1:], minlength=1 << 16) / (len(codes) - 1)
    counts = counts.reshape(256, 256) * (sum(map(len, sample.words)) / counts.sum())
    share = counts.sum(0) / counts.sum()
    smooth = counts + share + 1 / 256  # pairs never seen are as likely as their second byte allows
    logs = np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32)
    return LetterPairs(logs, float((counts * logs).sum() / counts.sum()), float(share @ logs @ share))


class _Reader:
    """A network with a bounded memory of words that it has read."""

    def __init__(self, network: Network):
        self.network, self.places = network, {}
        self.known = np.zeros((0, len(network.languages)), np.float32)

    def mean_logs(self, texts: Sequence[list[bytes]]) -> list[np.ndarray | None]:
        """Mean log-probability of each language over the bytes of each text; None without words."""
        if len(self.places) > KNOWN_WORDS:
            self.places, self.known = {}, self.known[:0]
        new = [w for w in {w for words in texts for w in words} if w not in self.places]
        if new:
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.known = np.concatenate([self.known, read_words(self.network, new)])
        at = [np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)) for words in texts]
        return [self.known[a].sum(0, dtype=np.float64) / sum(map(len, words)) if words else None for a, words in zip(at, texts)]


def language_of(text: Column, network: Network, pairs: LetterPairs | None = None) -> Column:
    """A struct of lang_pred, score and likeness for a text column.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if nothing could be learnt. ``likeness`` is that of ``pairs``,
    and null without them or without letters.
    """
    languages, reader = network.languages, _Reader(network)

    def identify(texts: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(texts), READ_TEXTS):
            part = texts[at : at + READ_TEXTS].to_pylist()
            runs = [letter_runs(t) if t and any(map(str.isalpha, t)) and languages else [] for t in part]
            for mean, t in zip(reader.mean_logs(runs), part):
                like = pairs.likeness(t) if pairs and t else None
                if mean is None:
                    rows.append((UNKNOWN, 0.0, like))
                else:
                    share = np.exp(mean - mean.max())
                    rows.append((languages[int(mean.argmax())], float(share.max() / share.sum()), like))
        names, scores, likes = zip(*rows) if rows else ((), (), ())
        columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(likes, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "likeness"])

    once = F.arrow_udf(identify, "lang_pred string, score double, likeness double").asNondeterministic()  # else a filter on it reads every text again
    return once(text)


def identify_languages(docs: DataFrame, network: Network) -> DataFrame:
    """One row per document: doc_id, lang_pred and score between 0 and 1, as ``language_of`` gives them.

    ``docs`` needs doc_id and text; other columns are ignored and rows that
    repeat a doc_id are read one by one.
    """
    return docs.select("doc_id", language_of(F.col("text"), network).alias("found")).select("doc_id", "found.lang_pred", "found.score")
