"""Alerts for orders whose promised day has passed without delivery.

Purchases and status changes stream in, in any relative order, late and
repeated. The state store keeps what is known of each order: its promised day
and the set of its changes. The clock is the latest change seen.

A micro-batch publishes three small tables, each whole or not at all: the
orders that it brought news of, the clock after it, and its notices. A notice
raises, updates or withdraws the alert of one order. Only orders with news and
those whose promised day the clock has just passed are looked at, so a
micro-batch costs what it brings. All three follow from what was published
before, so a replay after a stop repeats nothing and loses nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.backlog import CLOSED
from mercato.plans.publish import exists, publish
from mercato.session import scratch_folder
from mercato.sources.schemas import PURCHASES, STATUS_CHANGES
from mercato.sources.tables import DELIVERED
from mercato.streaming.jobs import latest, read_stream

CHANGE = "struct<change_no: int, order_status: string, changed_at: timestamp_ntz>"
NEWS = f"order_id string, promised_day date, changes array<{CHANGE}>, last_change timestamp_ntz"
NOTICE = "order_id string, promised_day date, order_status string, delivered_at timestamp_ntz, standing boolean"


def known_orders(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Per order: its promised day, if known yet, and its distinct status changes."""
    change = F.struct("change_no", F.lower("order_status").alias("order_status"), "changed_at").cast(CHANGE)
    rows = purchases.select(
        "order_id", F.to_date("order_estimated_delivery_date").alias("promised_day"), F.lit(None).cast(CHANGE).alias("change")
    ).unionByName(changes.select("order_id", F.lit(None).cast("date").alias("promised_day"), change.alias("change")))
    return rows.groupBy("order_id").agg(
        F.max("promised_day").alias("promised_day"),
        F.collect_set("change").alias("changes"),
        F.max("change.changed_at").alias("last_change"),
    )


def notices(known: DataFrame, clock: datetime) -> DataFrame:
    """What to say at ``clock`` about each order whose promised day has passed.

    ``standing`` is true where the order was open on that day, and false where
    an alert, if there was one, no longer holds.
    """
    by_then = F.filter("changes", lambda c: F.to_date(c["changed_at"]) <= F.col("promised_day"))
    afterwards = F.filter(
        "changes", lambda c: (c["order_status"] == DELIVERED) & (F.to_date(c["changed_at"]) > F.col("promised_day"))
    )
    return (
        known.where(F.col("promised_day") < F.lit(clock.date()))
        .select(
            "order_id",
            "promised_day",
            F.array_max(by_then)["order_status"].alias("order_status"),
            F.array_min(F.transform(afterwards, lambda c: c["changed_at"])).alias("delivered_at"),
        )
        .withColumn("standing", F.coalesce(~F.col("order_status").isin(*CLOSED), F.lit(False)))
    )


def start_overdue_alerts(spark: SparkSession, purchases: str, changes: str, output: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int | None = None):
    """Publish notices under ``<output>/notices`` while both tables stream in."""
    output = output.rstrip("/")

    def table(name: str, batch_id: int) -> str:
        return f"{output}/{name}/batch_id={batch_id}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if exists(session, table("news", batch_id)):
            # A replay: run the batch so that the state store commits it, and write nothing.
            batch.write.format("noop").mode("overwrite").save()
        else:
            # In order of promised day, so that looking up a few days skips most of a file.
            publish(batch.sortWithinPartitions("promised_day"), table("news", batch_id), f"{output}/_attempts")
        news = session.read.schema(NEWS).parquet(table("news", batch_id))
        before = session.read.parquet(table("clock", batch_id - 1)).first()["clock"] if batch_id else None
        clock = max((c for c in (before, news.agg(F.max("last_change")).first()[0]) if c is not None), default=None)
        publish(session.createDataFrame([(clock,)], "clock timestamp_ntz"), table("clock", batch_id), f"{output}/_attempts")
        if clock is None:
            found = session.createDataFrame([], NOTICE)
        elif before is None or before.date() == clock.date():
            found = notices(news, clock)
        else:
            just_due = (F.col("promised_day") >= F.lit(before.date())) & (F.col("promised_day") < F.lit(clock.date()))
            earlier = session.read.schema(f"{NEWS}, batch_id int").parquet(f"{output}/news").where(
                just_due & (F.col("batch_id") < batch_id)
            )
            newest = earlier.groupBy("order_id").agg(
                F.max_by(F.struct("promised_day", "changes", "last_change"), "batch_id").alias("known")
            ).select("order_id", "known.*")
            found = notices(newest.join(news, "order_id", "left_anti").unionByName(news), clock)
        publish(found, table("notices", batch_id), f"{output}/_attempts")

    known = known_orders(
        read_stream(spark, purchases, PURCHASES, files_per_batch), read_stream(spark, changes, STATUS_CHANGES, files_per_batch)
    )
    writer = known.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def overdue_orders(spark: SparkSession, output: str) -> DataFrame:
    """The alerts that stand: each order's latest notice, unless it withdrew the alert."""
    return latest(spark, f"{output.rstrip('/')}/notices", ["order_id"]).where("standing").drop("standing")


def streaming_overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream purchases and status changes into a new folder of alerts and return those that stand."""
    root, folder = scratch_folder(spark, "overdue-orders"), folder.rstrip("/")
    start_overdue_alerts(
        spark, f"{folder}/purchases.parquet", f"{folder}/status_changes.parquet", f"{root}/alerts", f"{root}/checkpoint"
    ).awaitTermination()
    return overdue_orders(spark, f"{root}/alerts")
