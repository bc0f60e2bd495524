"""A corpus as flat binary token files for training.

Each file set holds the documents of one key range, in ascending doc_id order:

- ``<name>.tokens``: ids as little-endian unsigned integers, 16-bit where the
  vocabulary allows it, documents back to back;
- ``<name>.offsets``: one more 64-bit integer than documents, the place of
  each document's first id within the file;
- ``<name>.ids``: the doc_id of each document as a 64-bit integer, the
  smallest one standing for a missing id.

A manifest table names the files in order and gives each its base, the number
of ids in all files before it. Files are named anew on every attempt of a
task and count only once the manifest names them, so a lost executor leaves
at most files that nobody reads.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.tokens import encoder

NO_ID = -(2**63)
MANIFEST = "part int, name string, width int, documents long, tokens long"
READ_ROWS = 10_000


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    if "://" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every document's whole text and write it under ``folder``; returns the manifest.

    ``docs`` needs doc_id and text; other columns are ignored. A null text
    counts as empty and leaves only ``end_id``, which closes each document.
    Rows that share a doc_id are all written, next to each other, and rows
    without one come first. An empty table gives an empty manifest. ``folder``
    must be reachable by every executor.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        system, path = _open(folder)
        name, end = uuid.uuid4().hex, np.array([end_id], encode.dtype).tobytes()
        counts, ids = [0], []
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{name}.tokens") as out:
            for batch in batches:
                ids.append(batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False))
                for tokens in encode.encode(batch["text"].to_pylist()):
                    out.write(tokens.tobytes() + end)
                    counts.append(len(tokens) + 1)
        if not ids:
            return
        offsets = np.cumsum(counts, dtype="<i8")
        for kind, values in (("offsets", offsets), ("ids", np.concatenate(ids).astype("<i8"))):
            with system.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(values.tobytes())
        row = [TaskContext.get().partitionId(), name, encode.dtype.itemsize, len(offsets) - 1, int(offsets[-1])]
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=["part", "name", "width", "documents", "tokens"]).cast(
            pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())])
        )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Map the files back: one row per document with its place in the corpus and a checksum of its ids.

    Columns: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, taken over the ids as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").orderBy("part").collect()  # one row per file
    bases = [0, *accumulate(m.tokens for m in manifest)]
    files = [(m.name, m.width, base) for m, base in zip(manifest, bases)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)

        def load(name: str, dtype: str) -> np.ndarray:
            if isinstance(system, fs.LocalFileSystem):
                return np.memmap(f"{path}/{name}", dtype, "r")
            with system.open_input_file(f"{path}/{name}") as file:
                return np.frombuffer(file.read(), dtype)

        for row in (r for batch in batches for r in batch.to_pylist()):
            tokens, offsets, ids = (load(f"{row['name']}.{kind}", f"<{t}") for kind, t in (("tokens", f"u{row['width']}"), ("offsets", "i8"), ("ids", "i8")))
            for at in range(0, len(ids), READ_ROWS):
                own, cuts = np.array(ids[at : at + READ_ROWS]), offsets[at : at + READ_ROWS + 1]
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == NO_ID), pa.array(cuts[:-1] + row["base"]), pa.array(np.diff(cuts)), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    listed = spark.createDataFrame(files, "name string, width int, base long").repartition(max(1, len(files)))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
