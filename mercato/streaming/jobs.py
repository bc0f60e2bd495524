"""Streaming ingest and live aggregates over purchases and units arriving as files.

State lives in Spark's state store, keyed by order, person or seller, with no
watermark: rows may arrive arbitrarily late and must still count, so keys
are never expired. Each job runs from a checkpoint folder, so a stopped job
resumes from its last committed micro-batch.

Results are written through ``foreachBatch`` in update mode: every
micro-batch publishes the keys it changed as its own folder
``batch_id=<n>`` (whole or not at all, see :mod:`mercato.plans.publish`).
A replayed micro-batch finds its folder published and only re-runs (to
commit its state) without writing, so nothing is counted twice. The current value of a key is its row in the
highest published batch; :func:`latest` reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.exact import pct
from mercato.functions.time import month_start
from mercato.plans.publish import exists, publish
from mercato.sources.schemas import BUYERS, PURCHASE_UNITS, PURCHASES
from mercato.sources.tables import DELIVERED

MONEY = "decimal(38,2)"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob matching only it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def _run(query_df: DataFrame, checkpoint: str, output: str, mode: str, available_now: bool = True):
    """Start a micro-batch query that publishes each batch's changed rows under ``output``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{output.rstrip('/')}/batch_id={batch_id}"
        if exists(batch.sparkSession, path):
            # A replay: the output is already published, but the batch must still
            # run so the stateful operators commit this version of their state.
            batch.write.format("noop").mode("overwrite").save()
        else:
            publish(batch, path, f"{output.rstrip('/')}/_attempts")

    writer = query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Each key's row from the highest published batch of a keyed update stream."""
    updates = spark.read.parquet(output)
    newest = Window.partitionBy(*keys)
    return (
        updates.withColumn("_newest", F.max("batch_id").over(newest))
        .where(F.col("batch_id") == F.col("_newest"))
        .drop("batch_id", "_newest")
    )


# ---- ingest --------------------------------------------------------------


def start_purchase_sink(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True,
                        files_per_batch: int | None = None):
    """Ingest purchases into a clean order table: one row per order, status lower-cased.

    Deduplication keeps every order id seen in state (no watermark, so a late
    copy is still recognised and a late first copy is still written). The file
    sink's commit log makes each micro-batch land exactly once.
    """
    orders = (
        read_stream(spark, source, PURCHASES, files_per_batch)
        .withColumn("order_status", F.lower("order_status"))
        .dropDuplicates(["order_id"])
    )
    writer = (
        orders.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---- live aggregates -----------------------------------------------------


def start_monthly_completeness(spark: SparkSession, source: str, output: str, checkpoint: str, **kw):
    """Orders and delivered orders per purchase month, repeats counted once."""
    orders = (
        read_stream(spark, source, PURCHASES, kw.pop("files_per_batch", None))
        .select("order_id", F.lower("order_status").alias("order_status"), "order_purchase_timestamp")
        .dropDuplicates(["order_id"])
    )
    counts = orders.groupBy(month_start(F.col("order_purchase_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == DELIVERED).alias("delivered_orders"),
    )
    return _run(counts, checkpoint, output, "update", **kw)


def monthly_completeness_result(spark: SparkSession, output: str) -> DataFrame:
    return latest(spark, output, ["month"]).select(
        "month", "total_orders", "delivered_orders",
        pct(F.col("delivered_orders"), F.col("total_orders"), 1).alias("delivered_pct"),
    )


def start_order_revenue(spark: SparkSession, purchases: str, units: str, output: str, checkpoint: str, **kw):
    """Per order: purchase month, delivered flag, unit count and unit revenue, from two streams.

    Orders and units arrive in any relative order; both are folded into one
    per-order state, so a unit arriving before its order is held until the
    order comes. Repeated order rows change nothing (maximum); every unit
    row adds (sum).
    """
    files = kw.pop("files_per_batch", None)
    order_rows = read_stream(spark, purchases, PURCHASES, files).select(
        "order_id",
        month_start(F.col("order_purchase_timestamp")).alias("month"),
        (F.lower("order_status") == DELIVERED).cast("int").alias("delivered"),
        F.lit(None).cast(MONEY).alias("revenue"),
        F.lit(0).alias("units"),
    )
    unit_rows = read_stream(spark, units, PURCHASE_UNITS, files).select(
        "order_id",
        F.lit(None).cast("date").alias("month"),
        F.lit(None).cast("int").alias("delivered"),
        (F.col("price") + F.col("freight_value")).cast(MONEY).alias("revenue"),
        F.lit(1).alias("units"),
    )
    per_order = order_rows.unionByName(unit_rows).groupBy("order_id").agg(
        F.max("month").alias("month"),
        F.max("delivered").alias("delivered"),
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
    )
    return _run(per_order, checkpoint, output, "update", **kw)


def monthly_revenue_result(spark: SparkSession, output: str) -> DataFrame:
    orders = latest(spark, output, ["order_id"]).where((F.col("delivered") == 1) & (F.col("units") > 0))
    return orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("revenue").cast(MONEY).alias("revenue")
    )


def start_first_purchases(spark: SparkSession, purchases: str, buyers: DataFrame, output: str, checkpoint: str, **kw):
    """Per person, the earliest delivered purchase seen so far; a late row can move it earlier.

    Purchases stream in; customer records are a table joined to each micro-batch.
    """
    delivered = (
        read_stream(spark, purchases, PURCHASES, kw.pop("files_per_batch", None))
        .where(F.lower("order_status") == DELIVERED)
        .select("customer_id", "order_purchase_timestamp")
    )
    people = buyers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    first = delivered.join(people, "customer_id").groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("first_purchase")
    )
    return _run(first, checkpoint, output, "update", **kw)


def new_customers_result(spark: SparkSession, output: str) -> DataFrame:
    return (
        latest(spark, output, ["customer_unique_id"])
        .groupBy(month_start(F.col("first_purchase")).alias("month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def start_seller_sales(spark: SparkSession, units: str, output: str, checkpoint: str, **kw):
    """Units sold and sales value per seller; every unit row counts."""
    sales = (
        read_stream(spark, units, PURCHASE_UNITS, kw.pop("files_per_batch", None))
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").cast(MONEY).alias("total_price"))
    )
    return _run(sales, checkpoint, output, "update", **kw)


def seller_sales_result(spark: SparkSession, output: str) -> DataFrame:
    return latest(spark, output, ["seller_id"]).select("seller_id", "units", "total_price")


# ---- whole runs over a folder of tables ------------------------------------


def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    from mercato.session import scratch_folder

    root = scratch_folder(spark, purpose)
    return f"{root}/output", f"{root}/checkpoint"


def streaming_purchase_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``purchases`` into a new clean order table and return the table."""
    table, checkpoint = _folders(spark, "purchase-sink")
    start_purchase_sink(spark, f"{folder.rstrip('/')}/purchases.parquet", table, checkpoint).awaitTermination()
    return spark.read.parquet(table)


def streaming_monthly_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``purchases`` and return the live monthly completeness once all of it is consumed."""
    output, checkpoint = _folders(spark, "monthly-completeness")
    start_monthly_completeness(spark, f"{folder.rstrip('/')}/purchases.parquet", output, checkpoint).awaitTermination()
    return monthly_completeness_result(spark, output)


def streaming_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``purchases`` and ``purchase_units`` and return monthly delivered revenue."""
    output, checkpoint = _folders(spark, "monthly-revenue")
    base = folder.rstrip("/")
    start_order_revenue(spark, f"{base}/purchases.parquet", f"{base}/purchase_units.parquet", output, checkpoint).awaitTermination()
    return monthly_revenue_result(spark, output)


def streaming_new_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``purchases`` against the ``buyers`` table and return first-time buyers per month."""
    output, checkpoint = _folders(spark, "new-customers")
    base = folder.rstrip("/")
    buyers = spark.read.schema(BUYERS).parquet(f"{base}/buyers.parquet")
    start_first_purchases(spark, f"{base}/purchases.parquet", buyers, output, checkpoint).awaitTermination()
    return new_customers_result(spark, output)


def streaming_seller_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``purchase_units`` and return units and sales per seller."""
    output, checkpoint = _folders(spark, "seller-sales")
    start_seller_sales(spark, f"{folder.rstrip('/')}/purchase_units.parquet", output, checkpoint).awaitTermination()
    return seller_sales_result(spark, output)
