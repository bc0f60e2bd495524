"""Removal of lines that many documents share.

Two Bloom filters record which lines were seen in one document and which in
two or more. Every task fills its own pair, and pairs are merged piece by
piece: a bit that is set in the once-filters of two tasks joins the
twice-filter. A line outside the final twice-filter occurs in one document
only and never leaves its task. The others, a few per cent, are counted
exactly by their 128-bit digests.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import BROADCAST_ROWS, free_name, parts, written

#: Usual size of each filter. Two bits are set for each line, so up to about ten
#: million distinct lines few are suspected wrongly; beyond that more lines
#: are counted exactly, and the result stays the same.
FILTER_BITS = 1 << 26
#: Filters are merged in this many pieces.
PIECES = 64


def line_digests(text: str | None, min_characters: int) -> list[bytes | None]:
    """Per line its key's digest, or None where the key is too short to count.

    The key is the line without surrounding white space, A-Z in lower case.
    """
    keys = [line.strip() for line in (text or "").encode().lower().split(b"\n")]
    long_enough = [len(k) >= min_characters and (min_characters <= 1 or len(k.decode()) >= min_characters) for k in keys]
    return [xxhash.xxh3_128_digest(k) if k and ok else None for k, ok in zip(keys, long_enough)]


def _places(digests: list[bytes], filter_bits: int) -> np.ndarray:
    """The two filter positions of each digest, one row each."""
    return (np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2) & np.uint64(filter_bits - 1)).astype(np.int64)


def _seen_twice(docs: DataFrame, min_characters: int, filter_bits: int) -> np.ndarray:
    """The twice-filter of the whole corpus, as packed bits of a fixed size."""
    piece_bits = filter_bits // PIECES

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(filter_bits, np.uint8)  # 1: in the once-filter, 3: in both
        for batch in parts(batches):
            for text in batch["text"].to_pylist():
                if digests := list({d for d in line_digests(text, min_characters) if d}):
                    bits = _places(digests, filter_bits)
                    again = (seen[bits] > 0).all(axis=1)
                    seen[bits[~again]] |= 1
                    seen[bits[again]] = 3
        for piece, at in enumerate(range(0, filter_bits, piece_bits)):
            if (part := seen[at : at + piece_bits]).any():
                packed = [zlib.compress(np.packbits(part >= least).tobytes(), 1) for least in (1, 2)]
                yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), *(pa.array([p]) for p in packed)], names=["piece", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, once, twice = None, None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([zlib.compress(twice.tobytes(), 1)])], names=["piece", "twice"])

        for row in (r for batch in batches for r in batch.to_pylist()):
            own_once, own_twice = (np.frombuffer(zlib.decompress(row[k]), np.uint8) for k in ("once", "twice"))
            if row["piece"] != piece:
                if piece is not None:
                    yield done()
                piece, once, twice = row["piece"], own_once, own_twice
            else:
                twice = twice | own_twice | (once & own_once)
                once = once | own_once
        if piece is not None:
            yield done()

    filled = docs.select("text").mapInArrow(fill, "piece int, once binary, twice binary")
    merged = filled.repartition("piece").sortWithinPartitions("piece").mapInArrow(merge, "piece int, twice binary")
    found = np.zeros(filter_bits // 8, np.uint8)
    for row in merged.collect():  # filter_bits in total
        at = row.piece * piece_bits // 8
        found[at : at + piece_bits // 8] = np.frombuffer(zlib.decompress(row.twice), np.uint8)
    return found


def repeated_lines(docs: DataFrame, min_docs: int, min_characters: int = 1, filter_bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """Lines in at least ``min_docs`` documents, and the suspected repeats of each document.

    The first table has digest, documents and first_doc, the smallest doc_id
    with the line; the second has doc_id and digest.
    """
    twice = docs.sparkSession.sparkContext.broadcast(_seen_twice(docs, min_characters, filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = twice.value
        for batch in parts(batches):
            ids, found = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                if digests := list({d for d in line_digests(text, min_characters) if d}):
                    bits = _places(digests, filter_bits)
                    hits = ((seen[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1).all(axis=1)
                    own = [digests[k] for k in np.flatnonzero(hits)]
                    found += own
                    ids += [doc_id] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], names=["doc_id", "digest"])

    suspected = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(suspects, "doc_id long, digest binary")
    if min_docs <= 1:
        raise ValueError("min_docs must be at least 2: the filters look for repeats")
    suspected = written(suspected, "suspected-lines")
    counts = suspected.groupBy("digest").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first_doc"))
    return written(counts.where(F.col("documents") >= min_docs), "repeated-lines"), suspected


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_characters: int = 1, keep_first: bool = False, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    ``docs`` needs doc_id and text and keeps its other columns; ``n_lines``
    and ``n_dropped`` are added, in place of columns of that name. Keys shorter
    than ``min_characters`` code points, blank lines among them, always stay.
    With ``keep_first``, the document with the smallest doc_id keeps the line.
    A null text counts as empty, which is one blank line. Rows that repeat a
    doc_id count as documents of their own. ``filter_bits`` is a power of two
    from 512 up; it decides how many lines are counted exactly, not the result.
    """
    repeated, suspected = repeated_lines(docs, min_docs, min_characters, filter_bits)
    number = repeated.count()
    known = None
    docs = docs.drop("n_lines", "n_dropped")
    own_id, found, clean = (free_name(docs, n) for n in ("own_id", "repeated", "clean"))
    if number <= BROADCAST_ROWS:
        known = docs.sparkSession.sparkContext.broadcast({bytes(r.digest): r.first_doc for r in repeated.collect()})
        with_lines = docs.withColumn(found, F.lit(None).cast("array<struct<digest:binary,first_doc:bigint>>"))
    else:
        own = suspected.join(repeated, "digest").groupBy(F.col("doc_id").alias(own_id))
        own = own.agg(F.collect_list(F.struct("digest", "first_doc")).alias(found))  # lines of one document
        with_lines = docs.join(own, F.col("doc_id").eqNullSafe(F.col(own_id)), "left").drop(own_id)

    def drop(doc_id: pa.Array, text: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for i, t, r in zip(doc_id.to_pylist(), text.to_pylist(), repeated.to_pylist()):
            drops = known.value if known else {x["digest"]: x["first_doc"] for x in r or ()}
            lines = (t or "").split("\n")
            kept = [
                line
                for line, digest in zip(lines, line_digests(t, min_characters))
                if digest not in drops or keep_first and drops[digest] == i
            ]
            rows.append({"text": "\n".join(kept), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    once = F.arrow_udf(drop, "text string, n_lines long, n_dropped long").asNondeterministic()  # else a filter on it reads every text again
    columns = [F.col(f"{clean}.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    dropped = with_lines.withColumn(clean, once(F.col("doc_id").cast("long"), "text", found))
    return dropped.select(*columns, f"{clean}.n_lines", f"{clean}.n_dropped")
