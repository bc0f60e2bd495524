"""What each quality filter removes, for every order in which the filters could run.

A row passes or fails each filter whatever the others do, so all that matters
is how many rows fail exactly which filters. Spark counts those cells, at most
32 for each part of the corpus and label. From them a Gray-code walk gets the
survivors of every set of filters: it adds or takes away one filter at a time,
keeps for each cell the number of active filters that it fails, and a running
total of the cells with none. A step of an order is the difference between two
of the 32 states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import parts

FILTERS = "ABCDE"
#: Filters that judge a text alone; the last one compares it with all others.
FEWEST_WORDS, LEAST_DISTINCT_PCT, MOST_CAPITALS_PCT = 200, 50, 3
CAPITALS, SYMBOLS = bytes(range(65, 91)), b"#$%&*|"
COPY = 1 << 4

MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: str | None) -> int:
    """Bits of the first four filters that a text fails: few words, repetitive, many capitals, symbols."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    few = len(words) < FEWEST_WORDS
    repetitive = 100 * len(set(words)) < LEAST_DISTINCT_PCT * len(words)
    capitals = 100 * (len(raw) - len(raw.translate(None, CAPITALS))) > MOST_CAPITALS_PCT * len(text)
    symbols = len(raw) != len(raw.translate(None, SYMBOLS))
    return few | repetitive << 1 | capitals << 2 | symbols << 3


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        texts = batch.column(0).to_pylist()
        fails = pa.array([text_failures(t) for t in texts], pa.int32())
        digests = pa.array([hashlib.sha256((t or "").encode()).digest() for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], fails, digests], names=["doc_id", "part", "fails", "digest"])


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows per ``part``, set of failed filters (``fails``), and labels ``good`` and ``toxic``.

    A row fails the last filter if a row with a smaller doc_id has the same text
    anywhere in the table. So one row of each distinct text passes it, and the
    others are the rest of their cell: no copy has to meet another one. Of
    repeated rows with one doc_id the same single row passes; a row without
    doc_id comes last.
    """
    judged = docs.select("text", "doc_id", F.coalesce("lang", F.lit("")).alias("part")).mapInArrow(
        _judge, "doc_id long, part string, fails int, digest binary"
    )
    marks = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    rows = judged.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    cell = ["part", "fails", "good", "toxic"]
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *cell)
    # One pass over the rows: how many there are in each cell of each text, and the text's first row.
    by_text = rows.groupBy("digest", *cell).agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first"))
    firsts = by_text.groupBy("digest").agg(F.min("first").alias("first")).select(*[f"first.{c}" for c in cell], F.lit(1).alias("n"), F.lit(1).alias("unique"))
    counted = by_text.select(*cell, "n", F.lit(0).alias("unique")).unionByName(firsts)
    sums = counted.groupBy(*cell).agg(
        F.sum(F.when(F.col("unique") == 0, F.col("n")).otherwise(0)).alias("rows"), F.sum("unique").alias("unique")
    )
    split = F.explode(F.array(
        F.struct(F.col("fails"), F.col("unique").cast("long").alias("n")),
        F.struct(F.col("fails").bitwiseOR(F.lit(COPY)).alias("fails"), (F.col("rows") - F.col("unique")).alias("n")),
    )).alias("c")
    return sums.select("part", split, "good", "toxic").select("part", "c.fails", "good", "toxic", "c.n")


def survivors(fails: np.ndarray, weights: np.ndarray, filters: int) -> np.ndarray:
    """Column sums of ``weights`` over the cells that pass, for each set of filters as a bit mask.

    The walk visits the sets in Gray-code order, so each differs from the last in one filter.
    """
    active = np.zeros(len(fails), int)  # filters in the set that each cell fails
    running = weights.sum(0)
    states = np.zeros((1 << filters, weights.shape[1]), weights.dtype)
    states[0] = running
    for i in range(1, 1 << filters):
        now, changed = i ^ i >> 1, i & -i
        hit = np.flatnonzero(fails & changed)
        if now & changed:
            running = running - weights[hit[active[hit] == 0]].sum(0)
            active[hit] += 1
        else:
            active[hit] -= 1
            running = running + weights[hit[active[hit] == 0]].sum(0)
        states[now] = running
    return states


def audit_part(cells: pd.DataFrame) -> pd.DataFrame:
    """All orders of the filters over the cells of one part: a row for each order and step."""
    n = cells["n"].to_numpy()
    weights = np.stack([n, n * cells["good"].to_numpy(), n * cells["toxic"].to_numpy()], 1)
    states = survivors(cells["fails"].to_numpy(), weights, len(FILTERS))
    whole = len(states) - 1
    failing = [int(states[0, 0] - states[1 << f, 0]) for f in range(len(FILTERS))]
    alone = [int(states[whole ^ 1 << f, 0] - states[whole, 0]) for f in range(len(FILTERS))]
    rows = []
    for order in permutations(range(len(FILTERS))):
        before, name = 0, "".join(FILTERS[f] for f in order)
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed, good, toxic = (int(x) for x in states[before] - states[after])
            rows.append((cells["part"].iloc[0], name, step, f, int(states[after, 0]), removed, failing[f] - removed, alone[f], good, toxic))
            before = after
    out = pd.DataFrame(rows, columns=["part", "filter_order", "step", "filter", *MEASURES[:-1]])
    out["shapley"] = out.groupby("filter")["removed"].transform("sum")
    return out.drop(columns="filter")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (``lang``, NULL as an empty string), order of the five filters and step.

    ``kept`` and ``removed`` count rows after and at this step. ``redundant`` ones
    fail the step's filter too but were removed earlier, and ``unique_fails``
    fail no other filter. ``good_lost`` and ``toxic_lost`` count removed rows by
    label; unlabelled rows are neither. ``shapley`` is what the filter removes,
    summed over all orders. An empty table has no parts, so no rows.
    """
    counts = ", ".join(f"{m} long" for m in MEASURES)
    return failure_cells(docs, labels).groupBy("part").applyInPandas(
        audit_part, f"part string, filter_order string, step int, {counts}"
    )
