"""Each order's current status, kept in a table while status changes stream in.

Changes may come late, repeated and in any order. The state store remembers
every (order, change number) seen, so each change reaches the table once. A
micro-batch then merges its new changes into the table: the highest change
number decides an order's status, and the numbers seen are counted. Both are
independent of how the stream is cut into batches.

The table holds one row per order. Parquet files can't be updated in place, so
each micro-batch writes the next version of the table from the one before and
publishes it whole (``batch_id=<n>``). A micro-batch that is replayed after a
stop finds its version published and only brings the state store up to date.
Longer trigger intervals mean fewer rewrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans.publish import exists, filesystem, publish
from mercato.session import scratch_folder
from mercato.sources.schemas import STATUS_CHANGES
from mercato.streaming.jobs import read_stream

CURRENT = "order_id string, order_status string, changed_at timestamp_ntz, changes bigint, change_no int"
VERSION = "batch_id="


def _versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the published versions of the table, ascending."""
    fs, folder = filesystem(spark, table)
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    numbers = sorted(int(n.removeprefix(VERSION)) for n in names if n.startswith(VERSION))
    return [n for n in numbers if exists(spark, f"{table}/{VERSION}{n}")]


def _read(spark: SparkSession, table: str, version: int | None) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], CURRENT)
    return spark.read.schema(CURRENT).parquet(f"{table}/{VERSION}{version}")


def merged(current: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after changes that it hasn't seen yet."""
    latest = F.struct("change_no", "order_status", "changed_at").alias("latest")
    known = current.select("order_id", latest, "changes")
    new = changes.withColumn("order_status", F.lower("order_status")).select("order_id", latest, F.lit(1).cast("long").alias("changes"))
    return (
        known.unionByName(new)
        .groupBy("order_id")
        .agg(F.max("latest").alias("latest"), F.sum("changes").alias("changes"))
        .select("order_id", "latest.order_status", "latest.changed_at", "changes", "latest.change_no")
    )


def start_order_status(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True,
                       files_per_batch: int | None = None):
    """Keep the table of current statuses at ``table`` up to date with the changes arriving at ``source``.

    Of the versions that this run writes, the last two are kept: the current
    one and the one that readers may still have open.
    """
    table = table.rstrip("/")
    written: list[int] = []

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        path = f"{table}/{VERSION}{batch_id}"
        if exists(session, path):
            # A replay: run the batch so that the state store commits it, and write nothing.
            batch.write.format("noop").mode("overwrite").save()
            return
        before = [v for v in _versions(session, table) if v < batch_id]
        publish(merged(_read(session, table, before[-1] if before else None), batch), path, f"{table}/_attempts")
        written.append(batch_id)
        while len(written) > 2:
            fs, old = filesystem(session, f"{table}/{VERSION}{written.pop(0)}")
            fs.delete(old, True)

    changes = read_stream(spark, source, STATUS_CHANGES, files_per_batch).dropDuplicates(["order_id", "change_no"])
    writer = changes.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_order_status(spark: SparkSession, table: str) -> DataFrame:
    """The newest published version of the table: one row per order."""
    versions = _versions(spark, table.rstrip("/"))
    return _read(spark, table.rstrip("/"), versions[-1] if versions else None).drop("change_no")


def streaming_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``status_changes`` into a new table of current statuses and return the table."""
    root = scratch_folder(spark, "order-status")
    source = f"{folder.rstrip('/')}/status_changes.parquet"
    start_order_status(spark, source, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return current_order_status(spark, f"{root}/table")
