"""The best documents for each query text, by a ranking over their shared terms.

The queries are the stated side: their terms go to every task, which reads each
document once and keeps only those terms. Search then runs over blocks of
documents. Within a block a query takes its terms from the rarest to the most
frequent. A document gets an accumulator when one of these terms finds it. Once
all terms that are left could not lift a new document to the best scores found,
no more accumulators are made, and the rest of the terms only look up the
documents that have one. Every score is exact. Spark merges the best of all
blocks.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
lower case.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import parts, written

#: Letters and digits stay, capitals become small, other ASCII characters end a term.
_TERMS = bytes(b if b > 127 or chr(b).isalnum() and not 65 <= b <= 90 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Distinct terms whose numbers and weights go to every task at once; longer query tables are searched in turns.
QUERY_TERMS = 200_000
#: Pairs of a document and a term searched at once.
BLOCK = 2_000_000


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return (text or "").encode().translate(_TERMS).split()


class Queries(NamedTuple):
    """Query ids, the numbers of each query's distinct terms, and each term's weight (by number)."""

    ids: list
    terms: list[np.ndarray]
    weights: np.ndarray


class Corpus(NamedTuple):
    """Documents with a term, and all their terms with repeats."""

    documents: int
    terms: int

    def size(self, n: np.ndarray) -> np.ndarray:
        """A document's length on a scale where half of 100 is fixed and half grows with its terms."""
        return 50 + 50 * n * self.documents // self.terms


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


# ---- documents reduced to query terms ------------------------------------------------


def index_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Write per document its number of terms ``n`` and those in ``vocabulary``: their numbers and occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.get
        for batch in parts(batches):
            lengths, numbers, times = [], [], []
            for text in batch.column(1).to_pylist():
                words = terms(text)
                found = Counter(map(find, words))
                found.pop(None, None)
                lengths.append(len(words))
                numbers.append(list(found.keys()))
                times.append(list(found.values()))
            columns = [pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n", "terms", "times"])

    return written(docs.select("doc_id", "text").mapInArrow(reduce, "doc_id long, n long, terms array<int>, times array<int>"), "query-terms")


# ---- search within a block -------------------------------------------------------------


def best_in_block(queries: Queries, corpus: Corpus, doc_ids: np.ndarray, n: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray, k: int):
    """For each query with a match: its position, the positions of its ``k`` best documents here, and their scores.

    ``doc``, ``term`` and ``times`` list the documents' terms. Documents come in
    ascending ``doc_id`` order, which decides between equal scores.
    """
    gain = 1_000_000_000 * times // (1000 * times + 20 * corpus.size(n)[doc])
    order = np.lexsort((doc, term))
    doc, gain, term = doc[order], gain[order], term[order]
    bounds = np.searchsorted(term, np.arange(len(queries.weights) + 1))
    held = np.diff(bounds)
    present = np.flatnonzero(held)
    most = np.zeros(len(queries.weights), np.int64)
    most[present] = np.maximum.reduceat(gain, bounds[present]) if len(present) else 0
    most *= queries.weights
    score = np.zeros(len(doc_ids), np.int64)
    for q, wanted in enumerate(queries.terms):
        wanted = wanted[held[wanted] > 0]
        wanted = wanted[np.argsort(held[wanted], kind="stable")]
        left = most[wanted][::-1].cumsum()[::-1]  # the most that this and all later terms can add
        found = np.empty(0, np.int64)
        closed = False
        for t, still in zip(wanted, left):
            docs, gains = doc[bounds[t] : bounds[t + 1]], gain[bounds[t] : bounds[t + 1]] * queries.weights[t]
            if not closed and len(found) >= k:
                # a new document could at best reach ``still``; on equality its doc_id could win
                closed = still < np.partition(score[found], len(found) - k)[len(found) - k]
            if closed:
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                has = docs[at] == found
                score[found[has]] += gains[at[has]]
            else:
                score[docs] += gains
                found = np.union1d(found, docs)
        found = found[score[found] > 0]
        if len(found):
            best = found[np.lexsort((found, -score[found]))[:k]]
            yield q, best, score[best]
        score[:] = 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Documents with at least one query term, in groups: ids and lengths, then document, term and occurrences of each entry."""
    held, entries = [], 0
    for batch in batches:
        held.append(batch)
        entries += len(batch.column(2).flatten())
        if entries >= BLOCK:
            yield _block(held)
            held, entries = [], 0
    if entries:
        yield _block(held)


def _block(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    table = pa.Table.from_batches(batches).sort_by("doc_id").combine_chunks()
    lists = table.column("terms").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return (
        table.column("doc_id").to_numpy(),
        table.column("n").to_numpy(),
        np.repeat(np.arange(len(table)), sizes),
        lists.flatten().to_numpy(),
        table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64),
    )


# ---- the whole search --------------------------------------------------------------------


def _search(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """The best documents of every block for each of these queries."""
    spark = docs.sparkSession
    wanted = [sorted(set(terms(text))) for _, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
    index = index_terms(docs, vocabulary)
    total = index.where("n > 0").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    corpus = Corpus(total["documents"], total["terms"] or 0)
    holding = index.select(F.explode("terms").alias("t")).groupBy("t").count().collect()  # one row for each query term
    weights = np.zeros(len(vocabulary), np.int64)
    for t, count in holding:
        weights[t] = term_weight(corpus.documents, count)
    queries = Queries([i for i, _ in items], [np.array([vocabulary[t] for t in w], np.int64) for w in wanted], weights)
    shared = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, n, doc, term, times in _blocks(batches):
            for q, best, scores in best_in_block(shared.value, corpus, doc_ids, n, doc, term, times, k):
                ids = pa.array([shared.value.ids[q]] * len(best), pa.int64())
                yield pa.record_batch([ids, pa.array(doc_ids[best]), pa.array(scores)], ["item_id", "doc_id", "score"])

    return index.where(F.col("doc_id").isNotNull()).mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each row of ``queries`` (item_id, text).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; of equal
    scores the smaller doc_id comes first. Queries without a match, without terms
    or without an item_id have no rows; of several queries with one item_id the
    terms are taken together. Documents count towards the statistics even without a
    doc_id, but can't be found then; a doc_id on several rows may be found
    several times. Queries go to the tasks in turns of a bounded number of
    terms, however many there are; each turn reads the documents again.
    """
    turns, turn, size = [], [], 0
    texts = queries.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    for item_id, text in texts.orderBy("item_id").toLocalIterator():
        turn.append((item_id, text))
        size += len(set(terms(text)))
        if size >= QUERY_TERMS:
            turns.append(_search(docs, turn, k))
            turn, size = [], 0
    if turn or not turns:
        turns.append(_search(docs, turn, k))
    found = turns[0]
    for more in turns[1:]:
        found = found.unionByName(more)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
