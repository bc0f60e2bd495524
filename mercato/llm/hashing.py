"""Vectorised hashes of words and word sequences, the same in every process.

A word is a run of bytes other than space and the control characters 9 to 13.
Hashes are 64-bit polynomials over the word's UTF-8 bytes followed by a
mixing step, so a whole text costs a handful of numpy operations.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.Generator(np.random.PCG64(20240601))
_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grow(n: int) -> None:
    """Powers of the base and of its inverse modulo 2^64, for texts of up to n bytes."""
    size = max(4096, 1 << int(n).bit_length())
    for k, base in enumerate((_BASE, _BASE_INVERSE)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[k] = np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """One 64-bit hash for each word of the text, in order; ``lower`` ignores the case of A-Z."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    if len(raw) >= len(_powers[0]):
        _grow(len(raw))
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[raw] * _powers[0][: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbouring words; empty if there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles, ignoring the case of A-Z.

    A text with fewer words than ``width`` has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words = word_hashes(text, lower=True)
    if 0 < len(words) < width:
        return window_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(window_hashes(words, width))
