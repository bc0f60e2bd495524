"""A running total over a global ranking, without a single-partition window.

``sum(x) OVER (ORDER BY x DESC ROWS UNBOUNDED PRECEDING)`` sends every row
through one task. Here rows are split into bands by a monotone function of
the value (ties share a band), the running sum is taken inside each band in
parallel, and each band is shifted by the total of all higher bands. The band
table has at most ``bands_per_decade`` rows per decade of magnitude (a few
thousand for any DECIMAL(38,2) value), which bounds the one-partition prefix
sum over it and makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BAND = "_band"


def value_band(value: Column, bands_per_decade: int = 64) -> Column:
    """An integer that never decreases as ``value`` grows: negative, zero and positive magnitudes apart."""
    magnitude = F.floor(F.log10(F.abs(value).cast("double")) * bands_per_decade).cast("long")
    offset = 1 << 20
    return (
        F.when(value.isNull(), F.lit(-(1 << 40)))
        .when(value > 0, offset + magnitude)
        .when(value == 0, F.lit(0))
        .otherwise(-offset - magnitude)
    )


def descending_running_total(
    df: DataFrame, value: str, tie_breaker: str, out: str, bands_per_decade: int = 64
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and all rows ranked before it.

    Rows are ranked by ``value`` descending, then ``tie_breaker`` ascending,
    exactly like a ROWS frame over that ordering.
    """
    banded = df.withColumn(_BAND, value_band(F.col(value), bands_per_decade))
    inside = Window.partitionBy(_BAND).orderBy(F.col(value).desc(), F.col(tie_breaker).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = banded.withColumn("_local", F.sum(value).over(inside))
    higher = Window.orderBy(F.col(_BAND).desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        banded.groupBy(_BAND)
        .agg(F.sum(value).alias("_band_sum"))
        .withColumn("_before", F.sum("_band_sum").over(higher))
        .select(_BAND, "_before")
    )
    zero = F.lit(0).cast(df.schema[value].dataType)
    return (
        local.join(F.broadcast(offsets), _BAND)
        .withColumn(out, (F.coalesce(F.col("_before"), zero) + F.col("_local")).cast(df.schema[value].dataType))
        .drop(_BAND, "_local", "_before")
    )
