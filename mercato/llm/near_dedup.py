"""Near duplicates by MinHash bands and odd sketches.

A document is the set of its distinct five-word shingles. Its first MinHash
samples form bands, and documents that share a band are candidates. Many more
samples of a candidate are folded into a parity bitmap, an odd sketch: the
population count of two sketches' exclusive or tells how many samples differ,
which is most precise for high similarities. A second bitmap folds the whole
set in the same way, which is sharper still for short documents and says
nothing for long ones. Only pairs within four standard errors of the threshold
on both are compared on their full sets.

Copies of one set are one node from the start, whatever their number. Every
other document is first compared with a single one, the pivot of its bands that
shares most bands with others; then with its other bands' pivots, where these
belong to another group by now; and at last, within the bands that still hold
several groups, members of different groups are compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import components
from mercato.llm.hashing import mix, shingle_set
from mercato.llm.tables import parts, small_side, written

SAMPLES = 512
BANDS, BAND_SAMPLES = 20, 3  # finds a pair at similarity 0.75 with probability 0.99998
SKETCH_BITS = 1024
#: Columns of the two bitmaps, of the samples and of the whole set.
SKETCH, WHOLE = ([f"{name}_{k}" for k in range(SKETCH_BITS // 64)] for name in ("sketch", "whole"))
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**32, (SAMPLES, 1), dtype=np.uint32) | np.uint32(1)
_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))


def minhash_samples(shingles: np.ndarray, number: int = SAMPLES) -> np.ndarray:
    """The smallest value of each of the first ``number`` hash functions over the set."""
    values, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(number, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(least, (_FACTORS[:number] * values[at : at + 2048]).min(axis=1), out=least)
    return least


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Which bits an odd number of the hashes falls on, as 64-bit integers."""
    places = (hashes & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=SKETCH_BITS) & 1).astype(np.uint8)).view("<i8")


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples."""
    return parity_bitmap(mix(samples.astype(np.uint64) ^ _SEEDS))


def most_differing_bits(similarity: float) -> int:
    """Bits in which the sketches of a pair of this similarity differ at most, but for four standard errors."""
    error = math.sqrt(similarity * (1 - similarity) / SAMPLES + 0.75 * SKETCH_BITS / 4 / (0.6 * SKETCH_BITS) ** 2)
    differing = 2 * SAMPLES * (1 - similarity + 4 * error)
    return round(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing))


def most_differing_whole(differing: Column) -> Column:
    """The same for bitmaps of whole sets, from the number of shingles that only one of two sets has."""
    m = SKETCH_BITS
    one, two = (F.pow(F.lit(1 - k / m), differing) for k in (2, 4))
    variance = m / 4 * (1 - one * one) + m * (m - 1) / 4 * (two - one * one)
    return m / 2 * (1 - one) + 4 * F.sqrt(F.greatest(variance, F.lit(0.0))) + 1


def band_documents(docs: DataFrame) -> DataFrame:
    """Per document: set size, digest of the set (null for an empty one) and band keys."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sizes, digests, bands = [], [], []
            for text in batch["text"].to_pylist():
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                keys = minhash_samples(shingles, BANDS * BAND_SAMPLES).astype(np.uint64).reshape(BANDS, BAND_SAMPLES)
                band = _SEEDS[:BANDS]
                for k in range(BAND_SAMPLES):
                    band = mix(band ^ keys[:, k])
                bands.append(band.view(np.int64))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, n_shingles long, digest binary, bands array<long>")


def sketch_sets(docs: DataFrame) -> DataFrame:
    """Per document (node, text): its set as bytes, the set's size and both bitmaps."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sets = [shingle_set(t) for t in batch["text"].to_pylist()]
            if sets:
                bitmaps = np.array([np.concatenate([odd_sketch(minhash_samples(s)), parity_bitmap(s)]) for s in sets])
                columns = [batch["node"], pa.array([s.tobytes() for s in sets]), pa.array(map(len, sets), pa.int64()), *map(pa.array, bitmaps.T.copy())]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "shingles", "size", *SKETCH, *WHOLE])

    schema = "node long, shingles binary, size long, " + ", ".join(f"{c} long" for c in SKETCH + WHOLE)
    return docs.select("node", "text").mapInArrow(read, schema)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets share at least ``percent`` per cent of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["shingles"], batch["others"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    own, others = (sets.select(F.col("node").alias(node), F.col("shingles").alias(name)) for node, name in (("a", "shingles"), ("b", "others")))
    return pairs.join(own, "a").join(others, "b").select("a", "b", "shingles", "others").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document with the group of near duplicates that it belongs to.

    ``docs`` needs doc_id and text; other columns are ignored. Two documents
    are linked if their sets share at least ``percent`` per cent of their
    union; groups are what links connect. A document with fewer than five
    words has its word sequence as its only shingle; a null text or one
    without words is linked with nothing. Rows that repeat a doc_id count as
    one document. A row without doc_id is linked with nothing. Columns:
    doc_id, n_shingles, component_id (the group's smallest doc_id) and kept.
    """
    banded = written(band_documents(docs), "bands")
    nodes = banded.where("digest is not null and doc_id is not null").groupBy("digest")
    nodes = written(nodes.agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands")), "distinct-sets")

    in_bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("low"), F.sum(F.xxhash64("node") % (1 << 31)).alias("all"))
    shared = shared.where("members > 1").groupBy("members", "low", "all").agg(F.min("band").alias("band"))  # bands with the same members need one look
    members = written(in_bands.join(shared.select("band", "members"), "band"), "band-members")
    candidates = written(members.groupBy("node").agg(F.sum("members").alias("met")), "candidates")
    pivots = members.join(small_side(candidates), "node").groupBy("band").agg(F.max(F.struct("met", -F.col("node"))).alias("pivot"))
    members = written(members.select("node", "band").join(pivots, "band"), "band-pivots")
    members = members.select("node", "band", (-F.col("pivot.col2")).alias("pivot"), F.col("pivot.met").alias("met"))

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(small_side(candidates.select("node")), "node")
    sets = written(sketch_sets(texts), "candidate-sets")
    sketches = sets.select("node", *(F.coalesce(c, F.lit(0)).alias(c) for c in ["size", *SKETCH, *WHOLE]))  # without checks for null, comparing is compiled as a whole

    def other(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("node").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in df.columns if c != "node"))

    def alike(left: str, right: str) -> Column:
        samples, whole = (sum((F.bit_count(F.col(f"{left}_{c}").bitwiseXOR(F.col(f"{right}_{c}"))) for c in bits), F.lit(0)) for bits in (SKETCH, WHOLE))
        apart = (F.col(f"{left}_size") + F.col(f"{right}_size")) * (100 - percent) / (100 + percent)
        return (samples <= most_differing_bits(percent / 100)) & (whole <= most_differing_whole(apart))

    def estimated(pairs: DataFrame) -> DataFrame:
        return pairs.join(other(sketches, "a"), "a").join(other(sketches, "b"), "b").where(alike("a", "b")).select("a", "b")

    def open_bands(links: DataFrame) -> DataFrame:
        """Members of bands that still hold several groups, with their own group and the pivot's."""
        known = members.join(components(links), "node", "left").withColumn("near", F.coalesce("component", "node"))
        groups = known.groupBy("band").agg(F.min("near").alias("low"), F.max("near").alias("high"), F.max(F.expr("if(node = pivot, near, null)")).alias("pivot_near"))
        return written(known.join(groups.where("low < high"), "band").select("node", "band", "pivot", "near", "pivot_near"), "open-bands")

    central = F.max_by("pivot", F.struct("met", -F.col("pivot")))
    pairs = members.where("node <> pivot").groupBy(F.col("node").alias("b")).agg(central.alias("a"))
    links = written(_confirmed(estimated(pairs), sets, percent), "links-to-one")

    pairs = open_bands(links).where("near <> pivot_near").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = links.union(written(_confirmed(estimated(pairs), sets, percent), "links-to-pivots"))

    rest = open_bands(links)
    in_all = rest.groupBy("node").agg(F.collect_list("band").alias("bands"))  # at most BANDS
    rest = rest.select("node", "band", "near").join(in_all, "node").join(sketches, "node")
    left, right = (other(rest, x).withColumnRenamed(f"{x}_band", "band") for x in "ab")
    apart = (F.col("a") < F.col("b")) & (F.col("a_near") != F.col("b_near")) & alike("a", "b")
    first_shared = F.array_min(F.array_intersect("a_bands", "b_bands"))  # a pair is named by one of its bands only
    pairs = left.join(right, "band").where(apart & (first_shared == F.col("band")))
    among = _confirmed(written(pairs.select("a", "b"), "candidate-pairs"), sets, percent)

    groups = components(links.union(among))
    labelled = nodes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return banded.join(labelled, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
