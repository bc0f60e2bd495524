"""Connected components of an undirected graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Per node of the links (a, b) the smallest node it reaches, as (node, component).

    Every round a node takes the smallest label among its neighbours and the
    label of the node it points to, which halves long chains. Labels are
    written after each round, so lineage stays one round deep.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = written(labels.select("node", F.least("node", "near").alias("component"), F.lit(True).alias("changed")), "labels")
    while labels.where("changed").take(1):
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        found = F.least("component", "near", "further")
        labels = written(
            labels.drop("changed")
            .join(near.agg(F.min("component").alias("near")), "node")
            .join(jump, "component")
            .select("node", found.alias("component"), (found < F.col("component")).alias("changed")),
            "labels",
        )
    return labels.select("node", "component")
