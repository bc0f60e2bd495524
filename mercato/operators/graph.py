"""Connected groups of people and sellers linked by delivered purchases.

The bipartite graph has an edge (person, seller) when the person has a
delivered order with a unit of that seller. Components are found by min-label
propagation over sellers: each person takes the smallest label among its
sellers, each seller the smallest among its people, and each seller also
jumps to the label of the seller it points at (pointer jumping), which
shortens long chains geometrically. Every round is a pair of joins and
partially aggregated minimums; the label table is checkpointed to the shared
folder so lineage stays one round deep. It stops when no label changes, which
happens once every node carries its component's smallest seller id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import work_root
from mercato.sources.tables import Marketplace

PERSON = "customer_unique_id"


def purchase_edges(t: Marketplace) -> DataFrame:
    """Distinct (person, seller) pairs linked by a delivered order's unit of a known seller."""
    orders = t.delivered_with_person().select("order_id", PERSON)
    units = t.purchase_units.select("order_id", "seller_id").join(orders, "order_id")
    return units.select(PERSON, "seller_id").distinct().join(t.merchants.select("seller_id"), "seller_id")


def buyer_seller_components(t: Marketplace) -> DataFrame:
    """Per person and per seller with an edge: its component, the smallest seller id reachable."""
    spark = t.purchases.sparkSession
    work_root(spark)
    edges = purchase_edges(t).checkpoint()
    labels = edges.select("seller_id").distinct().withColumn("label", F.col("seller_id")).checkpoint()
    while True:
        person_label = edges.join(labels, "seller_id").groupBy(PERSON).agg(F.min("label").alias("label"))
        spread = edges.join(person_label, PERSON).groupBy("seller_id").agg(F.min("label").alias("spread"))
        pointer = labels.select(F.col("seller_id").alias("spread"), F.col("label").alias("jump"))
        new_labels = (
            spread.join(labels, "seller_id")
            .join(pointer, "spread", "left")
            .select("seller_id", F.least("label", "spread", "jump").alias("new_label"), "label")
        ).checkpoint()
        changed = new_labels.where(F.col("new_label") != F.col("label")).select(F.count(F.lit(1))).first()[0]
        labels = new_labels.select("seller_id", F.col("new_label").alias("label")).checkpoint()
        if changed == 0:
            break
    people = edges.join(labels, "seller_id").groupBy(PERSON).agg(F.min("label").alias("component"))
    return people.select(F.lit("person").alias("node_type"), F.col(PERSON).alias("node_id"), "component").unionByName(
        labels.select(F.lit("seller").alias("node_type"), F.col("seller_id").alias("node_id"), F.col("label").alias("component"))
    )
