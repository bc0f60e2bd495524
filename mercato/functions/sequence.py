"""Each row's place and neighbours in its group, in order of time.

A plain window over the group would put every row of a very large group in one
task. Here rows are put in order within one day of a group at a time; a
summary with one row per group and day, as short as the calendar, then tells
how many rows came before and which rows stand at the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_sequence(df: DataFrame, group: str, at: str, tie: str, *values: str) -> DataFrame:
    """Add the place of each row among those of its ``group``, ordered by ``at`` and then ``tie``.

    Adds ``position`` (from 1), ``total`` (rows in the group) and ``previous`` and
    ``following``: the neighbouring rows' ``at``, ``tie`` and ``values`` as a struct,
    NULL at either end. ``tie`` must be unique within a group. Rows whose group is
    NULL form one group.
    """
    dated = df.withColumns({"_day": F.to_date(at), "_row": F.struct(at, tie, *values)})
    by_day = Window.partitionBy(group).orderBy("_day")
    days = (
        dated.groupBy(group, "_day")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first"), F.max("_row").alias("last"))
        .select(
            F.col(group).alias("_group"),
            F.col("_day").alias("_on"),
            F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
            F.sum("n").over(Window.partitionBy(group)).alias("total"),
            F.lag("last").over(by_day).alias("_last_before"),
            F.lead("first").over(by_day).alias("_first_after"),
        )
    )
    within = Window.partitionBy(group, "_day").orderBy(at, tie)
    placed = dated.withColumns({
        "_place": F.row_number().over(within),
        "_lag": F.lag("_row").over(within),
        "_lead": F.lead("_row").over(within),
    })
    return placed.join(days, F.col(group).eqNullSafe(F.col("_group")) & F.col("_day").eqNullSafe(F.col("_on"))).select(
        *df.columns,
        (F.col("_before") + F.col("_place")).alias("position"),
        "total",
        F.coalesce("_lag", "_last_before").alias("previous"),
        F.coalesce("_lead", "_first_after").alias("following"),
    )
