"""Sampled subword segmentations of whole texts, without repeats.

A SentencePiece vocabulary can cut a text into pieces in many ways, which form
the paths of a lattice. A piece's probability falls with its rank in the
vocabulary. To draw ``k`` different segmentations, every path's log-probability
gets Gumbel noise and the ``k`` best are taken. They are found by A-star search
from the whole lattice down: the noise of a set of paths is that of its best
one, so a set is only opened when nothing else is ahead of it, and everything
that leaves a found path at one piece is one set until then.

No piece reaches over the start of a word, so lattices are built once for
each distinct word of a batch, and paths run through all words at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The character that stands for a space.
SPACE = "▁"
BATCH_CHARACTERS = 3_000_000
_WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLOT = np.uint64(64 - 21)
_NODES = 300_000
#: Ranks start here, which keeps the most common pieces from taking all.
_FIRST_RANK = 10


class Lattice(NamedTuple):
    """Edges of many words' lattices, longest first at each node; a node is a place in a word.

    ``begin`` has the first edge of each node and ``word`` the first node of
    each word. An edge has the node it leaves, its length in characters, its
    piece, its log-probability among the node's edges and their running sum.
    A negative piece is a character that has to be spelt in bytes.
    """

    begin: np.ndarray
    word: np.ndarray
    node: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    log: np.ndarray
    sum: np.ndarray


class Vocabulary:
    """Pieces of a SentencePiece model file with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.pieces = [b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for byte, i in self.bytes.items():
            self.pieces[i] = bytes([byte])
        own = [(i, p) for i in range(size) if self.pieces[i] and not model.is_byte(i) for p in [model.id_to_piece(i)]]
        if len(self.bytes) < 256 or any(SPACE in p.lstrip(SPACE) or "\n" in p for _, p in own):
            raise ValueError(f"{path}: a vocabulary with byte fallback and without pieces across words is needed")
        self.longest = max(len(p) for _, p in own)
        starts: dict[int, tuple[int, int]] = {}  # by hash of how pieces start: piece number and rank, or -1
        for rank, (i, p) in enumerate(own):
            h = 0
            for c in p:
                h = (h * int(_BASE) + ord(c) + 1) % (1 << 64)
                starts.setdefault(h, (-1, 0))
            starts[h] = i, rank
        self.hashes = np.sort(np.fromiter(starts, np.uint64))
        self.ids, ranks = np.array([starts[h] for h in self.hashes.tolist()], np.int32).T
        self.weights = 1 / (ranks + _FIRST_RANK)
        self.byte_weight = 1 / (len(own) + _FIRST_RANK)
        places, every = (self.hashes * _BASE) >> _SLOT, np.arange(len(self.hashes), dtype=np.int32)
        self.slots = np.full(1 << 21, -1, np.int32)  # where in the table a hash stands; -2 where several share a slot
        self.slots[places] = every
        self.slots[places[self.slots[places] != every]] = -2

    def lattices(self, words: Sequence[str]) -> Lattice:
        """The lattices of the words, in groups of similar length."""
        lengths = np.array([len(w) for w in words])
        order = np.argsort(lengths, kind="stable")
        first_node, parts, nodes, at = np.zeros(len(words), np.int64), [], 0, 0
        while at < len(order):
            longest = lengths[order[min(len(order) - 1, at + 4000)]]
            part = order[at : at + max(1, min(4000, _NODES // max(1, int(longest))))]
            group = self._lattices([words[k] for k in part], lengths[part])
            first_node[part] = nodes + np.cumsum(lengths[part]) - lengths[part]
            parts.append((group[0], group[1] + nodes, *group[2:]))
            nodes, at = nodes + int(lengths[part].sum()), at + len(part)
        counts, *edges = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, int)] * 6
        return Lattice(np.append(0, np.cumsum(counts)), first_node, *edges)

    def _lattices(self, words: list[str], lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        n, longest = len(words), int(lengths.max())
        reach = min(self.longest, longest)
        inside = np.arange(longest) < lengths[:, None]
        codes = np.zeros((n, longest + reach), np.uint64)
        codes[:, :longest][inside] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        shares = np.zeros((n, longest, reach))
        pieces = np.zeros((n, longest, reach), np.int32)
        row, place = np.nonzero(inside)
        hashes, flat = np.zeros(len(row), np.uint64), codes.reshape(-1)
        at, node, left = row * codes.shape[1] + place, row * longest + place, lengths[row] - place
        for size in range(1, reach + 1):  # only where some piece starts like the text so far
            hashes = hashes * _BASE + flat[at + (size - 1)] + np.uint64(1)
            found = self.slots[(hashes * _BASE) >> _SLOT]
            on = np.flatnonzero((found != -1) & (left >= size))
            found = found[on]
            several = np.flatnonzero(found == -2)
            found[several] = np.minimum(np.searchsorted(self.hashes, hashes[on[several]]), len(self.hashes) - 1)
            real = self.hashes[found] == hashes[on]
            on, found = on[real], found[real]
            at, node, left, hashes = at[on], node[on], left[on], hashes[on]
            whole = np.flatnonzero(self.ids[found] >= 0)
            cell = node[whole] * reach + (reach - size)
            shares.reshape(-1)[cell], pieces.reshape(-1)[cell] = self.weights[found[whole]], self.ids[found[whole]]
        row, place = np.nonzero(inside & (pieces[:, :, -1] == 0))
        spelt = codes[row, place].astype(np.int64)
        shares[row, place, -1] = self.byte_weight ** (1 + (spelt > 0x7F) + (spelt > 0x7FF) + (spelt > 0xFFFF))
        pieces[row, place, -1] = -spelt - 1
        onward = np.ones((n, reach))  # what follows each edge's end, as a multiple of what follows the next place
        for place in range(longest - 1, -1, -1):
            ways = shares[:, place] * onward
            total = ways.sum(1, keepdims=True)
            total[total == 0] = 1  # behind a word's end
            shares[:, place] = ways / total
            onward[:, :-1] = onward[:, 1:] / total
            onward[:, -1] = 1
        real = pieces != 0
        counts = real.sum(2)[inside]
        real = np.flatnonzero(real)
        share = shares.reshape(-1)[real]
        log = np.log(np.maximum(share, 1e-300))
        node = np.repeat(np.arange(len(counts)), counts)
        last = np.cumsum(counts) - 1
        if len(log):  # near 1, a share is known best from what the node's other edges leave
            likely = np.flatnonzero(share > 0.6)
            share[likely] = 0
            others = np.add.reduceat(share, last - counts + 1)[node[likely]]
            log[likely], share[likely] = np.log1p(-others), 1 - others
        sums = np.cumsum(share)
        sums -= np.append(0, sums[last[:-1]])[node]
        sums[last] = np.inf  # the last way takes what rounding leaves
        return counts, node, (reach - real % reach).astype(np.int32), pieces.reshape(-1)[real], log, sums

    def spell(self, pieces: np.ndarray) -> np.ndarray:
        """Piece numbers with characters outside the vocabulary spelt in bytes."""
        if not (pieces < 0).any():
            return pieces
        known = pieces == -11  # a line break
        pieces = np.where(known, self.bytes[10], pieces)
        if not (pieces < 0).any():
            return pieces
        return np.array([i for p in pieces.tolist() for i in ([p] if p >= 0 else [self.bytes[b] for b in chr(-p - 1).encode()])], np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece numbers, without the space that stands before every text."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """This process's copy of the vocabulary."""
    return Vocabulary(path)


class Sample(NamedTuple):
    """Piece numbers, log-probability, the same with noise, and the logarithm of the chance to be drawn."""

    ids: np.ndarray
    log_prob: float
    perturbed: float
    log_inclusion: float


class _Path:
    """A found segmentation with the noise of the sets of paths that leave it at each piece."""

    def __init__(self, edges: np.ndarray, places: np.ndarray, lattice: Lattice, shared: int, limit: float, rng: np.random.Generator):
        self.edges, self.places, self.left = edges, places, {}
        logs = lattice.log[edges]
        total = np.cumsum(logs)
        self.log_prob, self.before = float(total[-1]), total - logs
        with np.errstate(divide="ignore"):
            sets = self.before[shared:] + np.log(-np.expm1(logs[shared:]))
            sets -= np.log(np.exp(sets - limit) + rng.standard_exponential(len(sets)))
        self.rivals = np.concatenate([np.full(shared, -np.inf), sets]) if shared else sets
        self.ahead = int(self.rivals.argmax())


def sample_texts(words: Vocabulary, texts: Sequence[str], keys: Sequence[int], k: int, seed: int = 0) -> list[list[Sample]]:
    """Up to ``k`` different segmentations of each text, in the order of their noisy log-probability."""
    rngs = [np.random.Generator(np.random.PCG64([seed, key & 0xFFFFFFFF, key >> 32 & 0xFFFFFFFF])) for key in keys]
    split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
    known = {w: k for k, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    lattice = words.lattices(list(known))
    own = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64)
    lengths = np.fromiter(map(len, known), np.int64, len(known))[own] if len(own) else own
    starts = np.append(0, np.cumsum(lengths))
    firsts = np.append(0, np.cumsum([len(x) for x in split]))
    offsets = starts[firsts]

    def through_all() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One path through every text: the places of its pieces, their edges and each text's first piece."""
        chance = np.concatenate([rng.random(n) for rng, n in zip(rngs, np.diff(offsets))]) if rngs else np.zeros(0)
        taken = np.full(len(chance), -1, np.int64)
        place, node, rest = starts[:-1], lattice.word[own] if len(own) else own, lengths
        while len(place):
            edge = lattice.begin[node]
            drawn = chance[place]
            more = np.flatnonzero(drawn > lattice.sum[edge])
            while len(more):
                edge[more] += 1
                more = more[drawn[more] > lattice.sum[edge[more]]]
            taken[place] = edge
            step = lattice.length[edge]
            rest = rest - step
            on = np.flatnonzero(rest)
            place, node, rest = (place + step)[on], (node + step)[on], rest[on]
        places = np.flatnonzero(taken >= 0)
        return places, taken[places], np.searchsorted(places, offsets)

    paths = [through_all() for _ in range(k)]

    def turn(path: _Path, limit: float, fresh: tuple[np.ndarray, np.ndarray], rng: np.random.Generator) -> _Path:
        """Open the best set of the path: leave it at that piece by another edge and go on at random."""
        at = path.ahead
        edge = int(path.edges[at])
        node = int(lattice.node[edge])
        ways = path.left.get(at) or [e for e in range(lattice.begin[node], lattice.begin[node + 1]) if e != edge]
        shares = np.exp(lattice.log[ways])
        chosen = ways[int(np.searchsorted(np.cumsum(shares)[:-1], rng.random() * shares.sum(), side="right"))]
        path.left[at] = ways = [e for e in ways if e != chosen]
        rest = math.fsum(np.exp(lattice.log[ways])) if ways else 0.0
        path.rivals[at] = -np.inf
        if rest:
            mean = path.before[at] + math.log(rest)
            path.rivals[at] = mean - math.log(math.exp(mean - limit) + rng.standard_exponential())
        path.ahead = int(path.rivals.argmax())
        edges, places = [chosen], [int(path.places[at])]
        end = int(starts[np.searchsorted(starts, places[0], side="right")])
        while (place := places[-1] + int(lattice.length[edges[-1]])) < end:
            node = int(lattice.node[edges[-1]]) + int(lattice.length[edges[-1]])
            a, b = lattice.begin[node], lattice.begin[node + 1]
            edges.append(int(a + np.searchsorted(lattice.sum[a : b - 1], rng.random())))
            places.append(place)
        after = np.searchsorted(fresh[0], end)
        return _Path(
            np.concatenate([path.edges[:at], edges, fresh[1][after:]]), np.concatenate([path.places[:at], places, fresh[0][after:]]), lattice, at + 1, limit, rng
        )

    found = []
    for text, rng in enumerate(rngs):
        own_paths = [(p[f[text] : f[text + 1]], e[f[text] : f[text + 1]]) for p, e, f in paths]
        limit = float(rng.gumbel())
        if not len(own_paths[0][0]):
            found.append([Sample(np.zeros(0, np.int32), 0.0, limit, 0.0)])
            continue
        tree, noise = [_Path(own_paths[0][1], own_paths[0][0], lattice, 0, limit, rng)], [limit]
        while True:
            best = max(tree, key=lambda p: p.rivals[p.ahead])
            limit = float(best.rivals[best.ahead])
            if len(tree) == k or limit == -np.inf:
                break
            tree.append(turn(best, limit, own_paths[len(tree)], rng))
            noise.append(limit)
        ahead = [min(p.log_prob - limit, 700.0) for p in tree]
        chances = [x if x < -30 else math.log(-math.expm1(-math.exp(x))) for x in ahead]
        found.append([Sample(words.spell(lattice.piece[p.edges]), p.log_prob, g, c) for p, g, c in zip(tree, noise, chances)])
    return found


def sample_segmentations(docs: DataFrame, model: str, k: int = 3, seed: int = 0) -> DataFrame:
    """Up to ``k`` different segmentations of every whole text, drawn without replacement.

    ``docs`` needs doc_id and text; other columns are ignored. Draws depend on
    ``seed``, doc_id and text alone, so rows that repeat a document repeat its
    samples. A null text counts as empty, and an empty text has one
    segmentation without pieces. As in SentencePiece, the character U+2581
    counts as a space. Columns: doc_id, sample (from 0), ids (little-endian
    unsigned 32-bit integers), log_prob, perturbed, and log_inclusion, the
    logarithm of the chance of being drawn given the noise of those left out;
    weights of exp(log_prob - log_inclusion) make means over samples unbiased.
    """
    names = ["doc_id", "sample", "ids", "log_prob", "perturbed", "log_inclusion"]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model)

        def drawn(ids: list, texts: list[str]) -> pa.RecordBatch:
            rows = [
                (i, j, s.ids.astype("<u4").tobytes(), *s[1:])
                for i, own in zip(ids, sample_texts(words, texts, [i or 0 for i in ids], k, seed))
                for j, s in enumerate(own)
            ]
            types = (pa.int64(), pa.int32(), pa.binary(), pa.float64(), pa.float64(), pa.float64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            ids, texts, size = [], [], 0
            for i, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids.append(i)
                texts.append(text or "")
                size += len(texts[-1])
                if size > BATCH_CHARACTERS:
                    yield drawn(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield drawn(ids, texts)

    schema = "doc_id long, sample int, ids binary, log_prob double, perturbed double, log_inclusion double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sample, schema)


def decoded(ids: Column, model: str) -> Column:
    """The text of a column of piece numbers, as ``sample_segmentations`` returns them."""

    def decode(column: pa.Array) -> pa.Array:
        words = vocabulary(model)
        return pa.array([None if raw is None else words.decode(np.frombuffer(raw, "<u4")) for raw in column.to_pylist()], pa.string())

    return F.arrow_udf(decode, "string")(ids)
