"""Input audits: profiles, dangling references, contradictory timelines, status spellings.

They decide whether reports can be trusted, and set aside unit rows that
point at orders, products or sellers that do not exist. Unit-side checks are
pre-aggregated to one row per key before any anti-join, so a seller holding a
large share of units is combined map-side rather than joined row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.exact import pct
from mercato.sources.tables import DELIVERED, Marketplace

TABLES = ("purchases", "buyers", "purchase_units", "catalog", "merchants")


def _profile(df: DataFrame, table_name: str) -> DataFrame:
    # Rows and NULLs come from one aggregate that yields a row even for an empty
    # table. Distinct values are counted from (column, value as text) pairs, so
    # one shuffle serves all columns; casting to text keeps values distinct.
    counts = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*[F.count(c) for c in df.columns]).alias("filled"))
    names = F.array(*[F.lit(c) for c in df.columns])
    columns = counts.select("row_count", F.explode(F.arrays_zip(names.alias("column_name"), F.col("filled"))).alias("c"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
    values = df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("value").isNotNull()).distinct()
    distinct_rows = df.distinct().select(F.count(F.lit(1))).scalar()
    return (
        columns.select("row_count", "c.column_name", "c.filled")
        .join(values.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")), "column_name", "left")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("null_count"),
            F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
            (F.col("row_count") - distinct_rows).alias("repeated_rows"),
        )
    )


def input_profile(t: Marketplace) -> DataFrame:
    """Per raw table and column: rows, NULLs, distinct non-NULL values, and repeated whole rows.

    A table without rows has one row for each column, with zeros.
    """
    return reduce(DataFrame.unionByName, [_profile(getattr(t, name), name) for name in TABLES])


def referential_integrity_audit(t: Marketplace) -> DataFrame:
    """Counts of references that point nowhere, with the number of rows or keys examined.

    Unit checks count unit rows (repeats included) from per-key unit counts;
    the others count distinct keys.
    """
    orders = t.purchases.select("order_id", "customer_id").dropDuplicates(["order_id"])
    order_ids = orders.select("order_id")
    buyer_ids = t.buyers.select("customer_id").distinct()
    order_customer_ids = t.purchases.select("customer_id").distinct()
    product_ids = t.catalog.select("product_id").distinct()
    seller_ids = t.merchants.select("seller_id").distinct()

    def units_by(key: str) -> DataFrame:
        return t.purchase_units.groupBy(key).agg(F.count(F.lit(1)).alias("n"))

    def keys(df: DataFrame):
        return F.count(F.lit(1))

    def rows(df: DataFrame):
        return F.coalesce(F.sum("n"), F.lit(0))

    by_order, by_product, by_seller = units_by("order_id"), units_by("product_id"), units_by("seller_id")
    checks = [
        ("orders_without_buyer", orders, keys, orders.join(buyer_ids, "customer_id", "left_anti")),
        ("buyers_without_order", buyer_ids, keys, buyer_ids.join(order_customer_ids, "customer_id", "left_anti")),
        ("units_without_order", by_order, rows, by_order.join(order_ids, "order_id", "left_anti")),
        ("units_without_product", by_product, rows, by_product.join(product_ids, "product_id", "left_anti")),
        ("units_without_seller", by_seller, rows, by_seller.join(seller_ids, "seller_id", "left_anti")),
        ("orders_without_units", order_ids, keys, order_ids.join(by_order, "order_id", "left_anti")),
        ("products_never_sold", product_ids, keys, product_ids.join(by_product, "product_id", "left_anti")),
        ("sellers_never_sold", seller_ids, keys, seller_ids.join(by_seller, "seller_id", "left_anti")),
    ]
    out = None
    for name, examined, measure, dangling in checks:
        row = examined.agg(measure(examined).cast("long").alias("checked")).select(
            F.lit(name).alias("check_name"),
            "checked",
            dangling.select(measure(dangling).cast("long")).scalar().alias("violations"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def orphan_unit_quarantine(t: Marketplace) -> DataFrame:
    """Unit rows whose order, product or seller does not exist, unchanged, with the reason.

    ``reason`` lists the missing references in the order order,product,seller.
    """
    orders = t.purchases.select("order_id").distinct().withColumn("_order", F.lit(True))
    products = t.catalog.select("product_id").distinct().withColumn("_product", F.lit(True))
    sellers = t.merchants.select("seller_id").distinct().withColumn("_seller", F.lit(True))
    cols = t.purchase_units.columns
    flagged = (
        t.purchase_units.join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .join(sellers, "seller_id", "left")
    )
    reason = F.concat_ws(
        ",",
        F.when(F.col("_order").isNull(), F.lit("order")),
        F.when(F.col("_product").isNull(), F.lit("product")),
        F.when(F.col("_seller").isNull(), F.lit("seller")),
    )
    return flagged.withColumn("reason", reason).where(F.col("reason") != "").select(*cols, "reason")


TIMELINE_CHECKS = (
    "delivered_without_arrival",
    "arrival_without_delivery",
    "arrival_before_purchase",
    "approval_before_purchase",
    "carrier_after_arrival",
    "status_null",
)


def purchase_timeline_audit(t: Marketplace) -> DataFrame:
    """Orders whose timestamps contradict their status or each other, with their share of all orders."""
    o = t.orders()
    status = F.col("order_status")
    arrival = F.col("order_delivered_customer_date")
    bought = F.col("order_purchase_timestamp")
    conditions = {
        "delivered_without_arrival": (status == DELIVERED) & arrival.isNull(),
        "arrival_without_delivery": arrival.isNotNull() & (status.isNull() | (status != DELIVERED)),
        "arrival_before_purchase": arrival < bought,
        "approval_before_purchase": F.col("order_approved_at") < bought,
        "carrier_after_arrival": F.col("order_delivered_carrier_date") > arrival,
        "status_null": status.isNull(),
    }
    counts = o.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(c).alias(n) for n, c in conditions.items()])
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("orders")) for n in TIMELINE_CHECKS]))
    return counts.select(rows.alias("r"), "total").select(
        "r.check_name", "r.orders", pct(F.col("r.orders"), F.col("total"), 3).alias("share_pct")
    )


def status_vocabulary(t: Marketplace) -> DataFrame:
    """Raw status spellings (NULL included), what each normalises to, and their distinct orders."""
    raw = t.purchases.select("order_id", "order_status").dropDuplicates(["order_id"])
    return raw.groupBy(F.col("order_status").alias("raw_status")).agg(F.count(F.lit(1)).alias("orders")).select(
        "raw_status", F.lower("raw_status").alias("normalised_status"), "orders"
    )
