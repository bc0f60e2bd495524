"""What people buy together: within one order, and in another order soon after.

Neither report compares all orders of a person or all products of a basket
with each other where that could grow without bound. Each docstring says which
rows decide the result, and only those are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.exact import pct
from mercato.operators.customers import PERSON
from mercato.session import work_root
from mercato.sources.tables import Marketplace

PAIR = ["product_a", "product_b"]


# ---- within one order ------------------------------------------------------


def _pairs(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Ordered pairs of different products that share ``keys``."""
    a = lines.select(*keys, F.col("product_id").alias("product_a"))
    b = lines.select(*keys, F.col("product_id").alias("product_b"))
    return a.join(b, keys).where(F.col("product_a") < F.col("product_b"))


def _in_blocks(lines: DataFrame, block: int) -> DataFrame:
    """Pairs within very large orders, each pair of blocks of an order in a task of its own.

    An order's products are dealt into blocks of about ``block`` products. A
    product joins every pair of blocks that its own block is part of.
    """
    sizes = lines.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = lines.join(sizes, "order_id").withColumn("mine", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = dealt.select("order_id", "product_id", "mine", other).select(
        "order_id", "product_id", "mine", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")
    )
    keys = ["order_id", "low", "high"]
    a = cells.select(*keys, F.col("product_id").alias("product_a"), F.col("mine").alias("from"))
    b = cells.select(*keys, F.col("product_id").alias("product_b"), F.col("mine").alias("to"))
    apart = (F.col("low") == F.col("high")) | (F.col("from") != F.col("to"))
    return a.join(b, keys).where((F.col("product_a") < F.col("product_b")) & apart).select("order_id", *PAIR)


def product_pair_counts(t: Marketplace, min_orders: int = 2, large_basket: int = 500) -> DataFrame:
    """Pairs of products in at least ``min_orders`` delivered orders, with the number of orders.

    A product in fewer orders than that is in no such pair and is dropped
    first. In orders of up to ``large_basket`` remaining products all pairs are
    counted. In larger ones a pair is looked for only where it can matter:

    * if both products are in ``min_orders`` or more large orders, the pair is
      counted there, block by block;
    * if not, large orders alone can't make the pair frequent, so it must also
      be in a smaller order. Pairs found there are looked up in the few large
      orders of their rarer product.

    So one order with millions of products costs one pass over its rows, not
    all of its pairs. The result doesn't depend on ``large_basket``.
    """
    lines = t.delivered_orders().join(t.purchase_units.select("order_id", "product_id").distinct(), "order_id")
    frequent = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    lines = lines.join(frequent.select("product_id"), "product_id")
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).where(F.col("products") > 1)
    work_root(t.purchases.sparkSession)
    sized = lines.join(sizes, "order_id").checkpoint()  # what is left is small, and is read several times

    small = _pairs(sized.where(F.col("products") <= large_basket), ["order_id"]).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("orders")
    )
    large = sized.where(F.col("products") > large_basket).select("order_id", "product_id")
    spread = large.groupBy("product_id").agg(F.count(F.lit(1)).alias("large_orders"))
    common = spread.where(F.col("large_orders") >= min_orders).select("product_id")
    both_common = _in_blocks(large.join(common, "product_id"), large_basket).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("orders"))

    a = spread.withColumnsRenamed({"product_id": "product_a", "large_orders": "large_a"})
    b = spread.withColumnsRenamed({"product_id": "product_b", "large_orders": "large_b"})
    rarer = F.when(F.col("large_a") <= F.col("large_b"), F.col("product_a")).otherwise(F.col("product_b"))
    sought = (
        small.select(*PAIR).join(a, "product_a").join(b, "product_b")
        .where(F.least("large_a", "large_b") < min_orders)
        .select(*PAIR, rarer.alias("product_id"))
    )
    other = F.when(F.col("product_id") == F.col("product_a"), F.col("product_b")).otherwise(F.col("product_a"))
    looked_up = (
        sought.join(large, "product_id")
        .select("order_id", *PAIR, other.alias("product_id"))
        .join(large, ["order_id", "product_id"])
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        small.unionByName(both_common).unionByName(looked_up)
        .groupBy(*PAIR)
        .agg(F.sum("orders").alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


# ---- in another order soon after ---------------------------------------------


def cross_sell_within(t: Marketplace, hours: int = 72) -> DataFrame:
    """Categories people buy within ``hours`` after an order, by a category of that order.

    Time is cut into slots of ``hours``. Whether a person bought the second
    category soon after the first is decided by the earliest and latest
    purchase of each category in each slot: within a slot every later purchase
    is near enough, and from one slot to the next the latest and the earliest
    are the nearest. So each person keeps one row per slot and category, and a
    person with very many orders has no more rows than there are slots and
    categories.
    """
    categories = (
        t.purchase_units.select("order_id", "product_id")
        .join(t.catalog.select("product_id", F.col("product_category_name").alias("category")), "product_id")
        .where(F.col("category").isNotNull())
        .select("order_id", "category")
        .distinct()
    )
    # Microseconds of the wall clock, read as if it were UTC: only differences matter.
    moment = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("order_purchase_timestamp"))
    span = hours * 3_600_000_000
    slots = (
        t.delivered_with_person("order_purchase_timestamp")
        .select(PERSON, "order_id", moment.alias("moment"))
        .join(categories, "order_id")
        .groupBy(PERSON, "category", F.floor(F.col("moment") / span).alias("slot"))
        .agg(F.min("moment").alias("earliest"), F.max("moment").alias("latest"))
    )
    before = slots.select(
        PERSON, "category", F.col("earliest").alias("first_earliest"), F.col("latest").alias("first_latest"),
        F.explode(F.array(F.struct("slot", F.lit(True).alias("same")), F.struct((F.col("slot") + 1).alias("slot"), F.lit(False).alias("same")))).alias("at"),
    ).select("*", "at.slot", "at.same").drop("at")
    after = slots.select(PERSON, F.col("category").alias("next_category"), "slot", "earliest", "latest")
    near = F.when(F.col("same"), F.col("first_earliest") < F.col("latest")).otherwise(F.col("earliest") - F.col("first_latest") < span)
    followed = (
        before.join(after, [PERSON, "slot"])
        .where(near)
        .select(PERSON, "category", "next_category")
        .distinct()
        .groupBy("category", "next_category")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    bought = slots.select(PERSON, "category").distinct().groupBy("category").agg(F.count(F.lit(1)).alias("category_buyers"))
    return followed.join(bought, "category").select(
        "category", "next_category", "buyers", "category_buyers", pct(F.col("buyers"), F.col("category_buyers"), 2).alias("follow_pct")
    )
