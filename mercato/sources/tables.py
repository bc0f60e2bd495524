"""The table bundle every report reads, and the clean tables built from it.

Raw purchases and buyers carry identical repeated rows and mixed-case status
text. Every report sees them through :class:`Marketplace`, which removes the
repeats by key (rows equal in their key are copies) and lower-cases status, so
no report can forget to. Deduplicating on the key hash-partitions the result
by that key, and the joins on ``order_id`` that follow reuse that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.time import month_start
from mercato.sources.schemas import RAW_SCHEMAS, RECORD_SCHEMAS

DELIVERED = "delivered"
CANCELED = "canceled"


def read_raw(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    return spark.read.schema((RAW_SCHEMAS | RECORD_SCHEMAS)[name]).parquet(path)


@dataclass(frozen=True)
class Marketplace:
    """The five marketplace tables.

    ``purchases`` and ``buyers`` may hold identical repeated rows unless
    ``clean`` is set, in which case they are taken as already deduplicated
    with lower-case status (the output of :func:`clean_purchases`).
    ``attributed`` may hold the stored result of :meth:`delivered_with_person`
    over these tables, without ``customer_id``, for reports that share it.
    """

    purchases: DataFrame
    buyers: DataFrame
    purchase_units: DataFrame
    catalog: DataFrame
    merchants: DataFrame
    clean: bool = False
    attributed: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, clean: bool = False) -> "Marketplace":
        """Read ``<folder>/<table>.parquet`` for each of the five tables."""
        folder = folder.rstrip("/")
        return cls(**{name: read_raw(spark, f"{folder}/{name}.parquet", name) for name in RAW_SCHEMAS}, clean=clean)

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: dict[str, str], clean: bool = False) -> "Marketplace":
        """Read each table from its own path."""
        return cls(**{name: read_raw(spark, paths[name], name) for name in RAW_SCHEMAS}, clean=clean)

    def with_purchases(self, purchases: DataFrame) -> "Marketplace":
        """The same bundle over other purchases (for example a capped window).

        Deduplication and lower-casing are idempotent, so purchases that are
        already clean may be given to a raw bundle.
        """
        return replace(self, purchases=purchases, attributed=None)

    # ---- cleaned views -------------------------------------------------
    def orders(self, *columns: str, statuses: tuple[str, ...] | None = None, keep: Column | None = None) -> DataFrame:
        """Distinct orders with lower-case ``order_status``.

        ``columns`` picks columns besides ``order_id`` (all when empty).
        ``statuses`` keeps only orders whose lower-case status is listed, and
        ``keep`` those that meet a condition on the stored columns. Both filters
        run before the deduplicating shuffle, where the scan can use them; this
        is safe because repeated rows are identical.
        """
        df = self.purchases if keep is None else self.purchases.where(keep)
        wanted = list(columns) if columns else [c for c in df.columns if c != "order_id"]
        need = ["order_id"] + [c for c in wanted if c != "order_id"]
        if statuses is not None and "order_status" not in need:
            need.append("order_status")
        df = df.select(*need)
        if not self.clean:
            df = df.withColumn("order_status", F.lower("order_status")) if "order_status" in need else df
        if statuses is not None:
            df = df.where(F.col("order_status").isin(*statuses))
        if not self.clean:
            df = df.dropDuplicates(["order_id"])
        return df.select("order_id", *[c for c in wanted if c != "order_id"])

    def delivered_orders(self, *columns: str, keep: Column | None = None) -> DataFrame:
        """Distinct orders whose status is 'delivered' in any letter case."""
        return self.orders(*columns, statuses=(DELIVERED,), keep=keep)

    def customers(self, *columns: str) -> DataFrame:
        """Distinct per-order customer records (one row per ``customer_id``)."""
        df = self.buyers
        if columns:
            df = df.select("customer_id", *[c for c in columns if c != "customer_id"])
        return df if self.clean else df.dropDuplicates(["customer_id"])

    def with_person(self, orders: DataFrame, how: str = "inner") -> DataFrame:
        """Attach ``customer_unique_id`` through the order's customer record."""
        return orders.join(self.customers("customer_unique_id"), "customer_id", how)

    def delivered_with_person(self, *columns: str) -> DataFrame:
        """Delivered orders that have a customer record, with the person id.

        Read from ``attributed`` where that holds all of ``columns``.
        """
        if self.attributed is not None and set(columns) <= set(self.attributed.columns):
            return self.attributed.select(*dict.fromkeys(["order_id", *columns, "customer_unique_id"]))
        cols = list(dict.fromkeys(["customer_id", *columns]))
        return self.with_person(self.delivered_orders(*cols))

    def person_states(self) -> DataFrame:
        """Distinct (person, state) pairs over every buyers row, order or not."""
        return self.buyers.select("customer_unique_id", "customer_state").distinct()

    def unit_totals(self) -> DataFrame:
        """Per order with units: ``units`` (rows) and ``revenue``.

        Revenue is the exact sum of price + freight per unit; a unit with NULL
        freight adds nothing, and the sum is NULL when every unit lacks freight.
        Totalling units per order before joining keeps the join at order grain.
        """
        return self.purchase_units.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("units"),
            F.sum(F.col("price") + F.col("freight_value")).alias("revenue"),
        )


# ---- clean tables (the load jobs) -------------------------------------


def clean_purchases(t: Marketplace) -> DataFrame:
    """One row per order, all eight columns, status lower-cased (NULL stays NULL)."""
    return t.orders()


def clean_buyers(t: Marketplace) -> DataFrame:
    """One row per customer record with its five columns exactly as stored."""
    return t.customers()


def clean_purchase_units(t: Marketplace) -> DataFrame:
    """Every unit row unchanged; rows differing only in order_item_id stay apart."""
    return t.purchase_units


def clean_catalog(t: Marketplace) -> DataFrame:
    """Every product with its nine columns as stored, uncategorised ones included."""
    return t.catalog


def clean_merchants(t: Marketplace) -> DataFrame:
    """Every seller with its four columns as stored, sellers without sales included."""
    return t.merchants


def write_clean_tables(t: Marketplace, folder: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the five clean tables as Parquet under ``folder``; returns their paths.

    Orders and customer records are written partitioned by nothing and sorted by
    nothing: they are keyed tables whose readers join on the key.
    """
    folder = folder.rstrip("/")
    tables = {
        "purchases": clean_purchases(t),
        "buyers": clean_buyers(t),
        "purchase_units": clean_purchase_units(t),
        "catalog": clean_catalog(t),
        "merchants": clean_merchants(t),
    }
    paths = {}
    for name, df in tables.items():
        path = f"{folder}/{name}"
        df.write.mode(mode).parquet(path)
        paths[name] = path
    return paths


def cap_analysis_window(t: Marketplace, through_month: date | None) -> DataFrame:
    """Orders purchased before the first day of the month after ``through_month``.

    Keeps all eight columns and every status, with repeats removed and status
    lower-cased. A NULL ``through_month`` keeps nothing. The bound is a literal
    that the scan gets, before repeats are removed.
    """
    if through_month is None:
        return t.orders(keep=F.lit(False))
    bound = F.add_months(F.lit(through_month), 1).cast("timestamp_ntz")
    return t.orders(keep=F.col("order_purchase_timestamp") < bound)


def capped(t: Marketplace, through_month: date | None) -> Marketplace:
    """The bundle with purchases replaced by :func:`cap_analysis_window`."""
    return t.with_purchases(cap_analysis_window(t, through_month))


def purchase_month(col: str = "order_purchase_timestamp") -> Column:
    """The first day of the purchase month."""
    return month_start(F.col(col))
