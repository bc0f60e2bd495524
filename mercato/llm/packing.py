"""Best-fit packing of documents into training sequences of a fixed length.

Documents longer than a sequence are cut into whole sequences and a rest.
The pieces are then placed by best fit, longest first, in bulk steps:

1. Pieces and gaps are sorted by size. Only the number of pieces of each size
   matters for this, and there are at most as many sizes as a sequence has
   tokens, whatever the corpus holds.
2. In one step for each size, every piece of that size is matched with its
   successor among the gaps, the smallest gap that holds it. Pieces that
   want the same gap are told apart by their rank, the gaps they leave are
   updated, and pieces without a successor open new sequences.
3. Each piece finds its place from its rank among the pieces of its size.
   Ranks are prefix sums over slices of the corpus, so no task sees all
   pieces of one size.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import parts, written
from mercato.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLICES = 64


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Encode each whole text, close it with ``end_id`` and cut it into pieces of at most ``size`` ids.

    Columns: doc_id, piece, start, length and the checksum of the piece's ids
    as little-endian unsigned 32-bit integers. A null text counts as empty
    and gives one piece that holds only ``end_id``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in parts(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode.encode(batch["text"].to_pylist())):
                ids = np.append(ids, encode.dtype.type(end_id)).astype("<u4")
                rows += [(doc_id, k, at, len(part := ids[at : at + size]), zlib.crc32(part)) for k, at in enumerate(range(0, len(ids), size))]
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def place_sizes(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit places for ``counts[length]`` pieces of each length.

    Each place is (length, first rank, pieces in each sequence, first sequence,
    offset of the first piece, number of pieces). The number of places depends
    on ``size``, not on how many pieces there are.
    """
    places, sequences = [], 0
    gaps: list[int] = []  # sizes of gaps in ascending order
    groups: dict[int, list[tuple[int, int]]] = {}  # by gap: runs of alike sequences as (first, number)

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in groups:
                insort(gaps, gap)
            groups.setdefault(gap, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, number = groups[gap].pop()
                if not groups[gap]:
                    del groups[gap], gaps[at]
            else:
                gap, first = size, sequences
                number = -(-left // (size // length))
                sequences += number
            each = gap // length
            full = min(number, left // each)
            rest = min(left - full * each, each - 1) if full < number else 0
            for begin, sharing, run in ((first, each, full), (first + full, rest, int(rest > 0))):
                if run:
                    places.append((length, rank, sharing, begin, size - gap, sharing * run))
                    rank, left = rank + sharing * run, left - sharing * run
                    leave(gap - sharing * length, begin, run)
            used = full + (rest > 0)
            leave(gap, first + used, number - used)
    return places


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``size`` tokens.

    Sequences are filled without holes from offset 0. Which of several pieces
    of one length comes first is decided by doc_id and piece, so the result is
    the same on every run. An empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES)))
    counts = pieces.groupBy("length", "slice").count()
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.withColumn("base", F.coalesce(F.sum("count").over(before), F.lit(0))).collect()  # at most size * SLICES rows
    sizes: dict[int, int] = {}
    for row in bases:
        sizes[row.length] = sizes.get(row.length, 0) + row["count"]
    table = np.array(place_sizes(sizes, size), np.int64).reshape(-1, 6)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    stride = max(sizes.values(), default=0) + 1
    keys = table[:, 0] * stride + table[:, 1]  # below size * pieces, far from 2^63

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            _, start, sharing, first, offset, _ = table[np.searchsorted(keys, length * stride + rank, side="right") - 1].T
            turn, place_in = np.divmod(rank - start, sharing)
            columns = [*batch.columns[:-1], pa.array(first + turn), pa.array(offset + place_in * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    in_slice = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    base = spark.createDataFrame([(r.length, r.slice, r.base) for r in bases], "length long, slice long, base long")
    ranked = pieces.withColumn("in_slice", F.row_number().over(in_slice) - 1).join(F.broadcast(base), ["length", "slice"])
    kept = [c for c in pieces.columns if c != "slice"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(kept).schema)
    ranked = ranked.select(*kept, (F.col("base") + F.col("in_slice")).alias("rank"))
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = 2048) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` ids as best fit finds.

    ``docs`` needs doc_id and text; other columns are ignored and rows that
    repeat a doc_id are packed one by one. Returns the columns of
    ``document_pieces`` with sequence_id and offset.
    """
    return pack_pieces(written(document_pieces(docs, tokenizer, end_id, size), "document-pieces"), size)
