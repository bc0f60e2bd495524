"""Token ids of whole texts, encoded word by word with a cache.

For a tokenizer that drops white space, the ids of a text are the ids of its
words in a row. Most words of a corpus are repeats, so each Python worker
encodes a word once and afterwards only copies its ids. It forgets words that
didn't come up again when it has learnt too many, and a word with marks after
it needs no encoding if the bare word and the marks are known.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

CACHED_WORDS = 300_000
BATCH_TEXTS = 256
SEPARATOR = b"0"
#: Marks that many tokenizers encode apart from the letters or digits before them.
MARKS = b",.;:!?)#$%&*"


class WordEncoder:
    """Encodes texts with one tokenizer file into arrays of unsigned integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache: dict[bytes, bytes] = {}
        self.recurred: set[bytes] = set()
        if not self._same("one two\n three", "one", "two", "three"):
            raise ValueError(f"{path}: this tokenizer doesn't encode words apart from each other")
        (self.separator_id,) = self._whole(SEPARATOR.decode())
        self.folds_case = self._same("One TWO", "one", "two")
        # small ASCII letters need no preparation, so that a word of them can go straight to the merges
        self.merges_letters = all(self._merge(w.encode()) == self._whole(w).tobytes() for w in ("one", "q", "ths", "winterlinesszq"))
        self.splits_marks = all(self._same(w + m * n, w, m * n) for w in ("one", "7") for m in MARKS.decode() for n in (1, 3))

    def _same(self, text: str, *parts: str) -> bool:
        """Whether the text's ids are those of its parts in a row."""
        return np.array_equal(self._whole(text), np.concatenate([self._whole(p) for p in parts]))

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, those that end in marks from their parts."""
        marked = []
        if self.splits_marks:
            plain = set()
            for word in words:
                bare = word.rstrip(MARKS)
                if bare != word and bare[-1:].isalnum():  # of bytes, so ASCII letters and digits only
                    marked.append((word, bare, word[len(bare) :]))
                    plain.update(marked[-1][1:])
                else:
                    plain.add(word)
            words = [w for w in plain if w not in self.cache]
        self._encode_words(words)
        self.cache.update((word, self.cache[bare] + self.cache[marks]) for word, bare, marks in marked)

    def _merge(self, word: bytes) -> bytes:
        """Ids of a word from the tokenizer's merges alone."""
        return array(self.dtype.char, [t.id for t in self.tokenizer.model.tokenize(word.decode())]).tobytes()

    def _encode_words(self, words: list[bytes]) -> None:
        """Encode words, many in one call with a separator of a single known id between them."""
        if self.merges_letters:
            merge = self._merge
            self.cache.update((w, merge(w)) for w in words if w.isalpha() and w.islower())
            words = [w for w in words if not (w.isalpha() and w.islower())]
        apart = [w for w in words if SEPARATOR in w]
        self.cache.update((w, self._whole(w.decode()).tobytes()) for w in apart)
        words = [w for w in words if SEPARATOR not in w]
        size = self.dtype.itemsize
        for at in range(0, len(words), 1000):
            part = words[at : at + 1000]
            text = (b" " + SEPARATOR + b" ").join(part).decode()
            (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(encoded.ids, self.dtype)
            cuts = np.flatnonzero(ids == self.separator_id)
            raw, starts, ends = ids.tobytes(), [0, *((cuts + 1) * size).tolist()], [*(cuts * size).tolist(), len(ids) * size]
            self.cache.update((w, raw[a:b]) for w, a, b in zip(part, starts, ends, strict=True))

    def _split(self, raw: bytes) -> list[bytes]:
        """Words as the cache keys them: in lower case where that makes no difference to the ids."""
        if self.folds_case and b"\xcc" not in raw and b"\xcd" not in raw:  # no accent that could join a letter
            raw = raw.lower()
        return raw.split()

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; a missing text counts as empty."""
        batch: list[str | None] = []
        for text in texts:
            batch.append(text)
            if len(batch) == BATCH_TEXTS:
                yield from self._encode(batch)
                batch = []
        yield from self._encode(batch)

    def _encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        split: list[list[bytes] | None] = []
        new: set[bytes] = set()
        if len(self.cache) > CACHED_WORDS:
            keep = self.recurred if len(self.recurred) < 0.75 * CACHED_WORDS else ()
            self.cache = {w: self.cache[w] for w in keep}
            self.recurred = set()
        for text in texts:
            raw = (text or "").encode()
            if any(s in raw for s in self.special):
                split.append(None)  # a special token's text may hold or touch anything
                continue
            words = self._split(raw)
            split.append(words)
            new.update(words)
        unknown = [w for w in new if w not in self.cache]
        self.recurred.update(new.difference(unknown))
        self._learn(unknown)
        for text, words in zip(texts, split):
            if words is None:
                yield self._whole(text)
            else:
                yield np.frombuffer(b"".join(map(self.cache.__getitem__, words)), self.dtype)


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """This process's encoder of the file, kept between tasks with its cache."""
    return WordEncoder(path)
