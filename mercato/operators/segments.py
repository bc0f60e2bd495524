"""Data-driven customer segments: k-means over standardised recency, frequency and spend.

Features are standardised with the population mean and deviation (a constant
feature becomes 0). MLlib's k-means|| seeds the centres; exact Lloyd rounds
then run until no person changes cluster, so at the end every centre is the
mean of its members and every person sits at a nearest centre. Stopping on
assignments rather than on equal coordinates keeps the loop finite when
distributed sums differ in their last bits from round to round. Each round assigns with
literal centre coordinates inside the projection (no join) and brings back
k rows of means; the standardised features are checkpointed once to the
shared folder and reread every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.customers import rfm_segments
from mercato.session import work_root
from mercato.sources.tables import Marketplace

FEATURES = ("recency_days", "frequency", "monetary_value")
#: People nearer than this to a centre are not told apart from it.
SAME_PLACE = 1e-9


def standardised_rfm(t: Marketplace) -> DataFrame:
    """People with spend, their RFM figures as z-scores (population deviation; 0 when constant)."""
    seg = rfm_segments(t).where(F.col("monetary_value").isNotNull()).select(
        "customer_unique_id", *[F.col(c).cast("double").alias(c) for c in FEATURES]
    )
    stats = seg.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES])
    cols = [
        F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).otherwise(F.lit(0.0)).alias(f"z{i}")
        for i, c in enumerate(FEATURES)
    ]
    return seg.join(F.broadcast(stats), how="left").select("customer_unique_id", *cols)


def _distances(centres: list[list[float]]) -> list:
    return [
        F.sqrt(sum((F.col(f"z{i}") - F.lit(c[i])) ** 2 for i in range(len(FEATURES))))
        for c in centres
    ]


def _nearest(centres: list[list[float]]):
    """Index of the nearest centre, the lowest index among equally near ones."""
    if len(centres) == 1:
        return F.lit(0)
    dist = _distances(centres)
    return (F.array_position(F.array(*dist), F.least(*dist)) - 1).cast("int")


def rfm_kmeans_segments(t: Marketplace, k: int = 4, seed: int = 11) -> DataFrame:
    """Per person with spend: ``cluster`` (0..k-1) and Euclidean ``distance`` to its centre.

    There are fewer than ``k`` clusters only where there are fewer different
    people: while centres are missing, the person farthest from any becomes one.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = t.purchases.sparkSession
    work_root(spark)
    z = standardised_rfm(t).checkpoint()
    names = [f"z{i}" for i in range(len(FEATURES))]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(z)
    if vectors.limit(1).count() == 0:
        return z.select("customer_unique_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    model = KMeans(k=k, seed=seed, maxIter=40, featuresCol="features").fit(vectors)
    previous = None
    centres = [[float(v) for v in c] for c in model.clusterCenters()]
    while True:
        new = _nearest(centres)
        old = new if previous is None else _nearest(previous)
        rows = (
            z.select(new.alias("cluster"), (old != new).cast("long").alias("_moved"), *names)
            .groupBy("cluster")
            .agg(F.sum("_moved").alias("_moved"), *[F.avg(n).alias(n) for n in names])
            .collect()
        )
        means = {r["cluster"]: [r[n] for n in names] for r in rows}
        moved = sum(r["_moved"] for r in rows)
        present = sorted(means)
        if previous is not None and moved == 0 and len(present) == len(centres):
            if len(centres) == k:
                break
            far = z.select(F.least(*_distances(centres), F.lit(float("inf"))).alias("apart"), *names).orderBy(F.desc("apart"), *names).first()
            if far["apart"] < SAME_PLACE:
                break
            previous, centres = None, [*centres, [far[n] for n in names]]
            continue
        # A centre that lost every member is dropped. No person was nearest to
        # it, so restricting both lists to the surviving centres leaves every
        # assignment as it was, only renumbered.
        previous = [centres[i] for i in present]
        centres = [means[i] for i in present]
    dist = _distances(centres)
    return z.select(
        "customer_unique_id",
        _nearest(centres).alias("cluster"),
        (F.least(*dist) if len(dist) > 1 else dist[0]).alias("distance"),
    )
