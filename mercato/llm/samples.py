"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def balanced_sample(df: DataFrame, label: str, key: str, each: int) -> DataFrame:
    """About ``each`` rows of every value of ``label``, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so the same rows give the same
    sample on every run. Rows without a label are left out.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).count().collect()  # one row for each class
    if not counts:
        return df.where(F.lit(False))
    shares = F.create_map(*(F.lit(x) for r in counts for x in (r[label], min(_STEPS, _STEPS * each // r["count"]))))
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_STEPS))
    return df.where(F.col(label).isNotNull() & (place < F.try_element_at(shares, F.col(label))))
