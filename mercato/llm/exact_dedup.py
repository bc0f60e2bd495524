"""Exact duplicates by sorting the texts themselves.

Texts are dealt out by range: Spark samples their first characters and a hash
for the splitters and sorts each range, on disk where it must. Equal texts come
to stand next to each other, where whole neighbours are compared, and that
alone settles all ordinary groups. Only texts counted beforehand to have very
many copies are split over several ranges; what each range found of them is
put together by digest, with one row for each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import small_side, written

#: Copies of one text that may stand in one range. The result doesn't depend on it.
TOGETHER = 1_000
#: Characters of each text that the range splitters see; a hash keeps texts apart that begin alike.
SPLITTER_CHARACTERS = 48


def exact_duplicates(docs: DataFrame, keep: str = "smallest", together: int = TOGETHER) -> DataFrame:
    """One row per document: which copy of its text stays.

    ``docs`` needs doc_id and text; other columns are ignored. Texts are equal
    when identical; a null text counts as empty. ``keep`` is "smallest" or
    "largest", the doc_id that stays. Of rows that repeat the doc_id that
    stays, one is kept. A null doc_id stays only if no copy has one. Columns:
    doc_id, keep_id, group_size, kept, text_sha256.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    best = F.max if keep == "largest" else F.min
    first = F.col("doc_id").desc_nulls_last() if keep == "largest" else F.col("doc_id").asc_nulls_last()
    text = F.coalesce("text", F.lit(""))
    hashed = F.xxhash64(text)
    often = docs.groupBy(hashed.alias("hash")).count().where(F.col("count") > together)
    keyed = docs.select("doc_id", text.alias("text"), F.substring(text, 1, SPLITTER_CHARACTERS).alias("head"), hashed.alias("hash"))
    ranges = F.ceil(F.col("count") / together)
    keyed = keyed.join(small_side(written(often, "frequent-texts")), "hash", "left").withColumn(
        "slice", F.coalesce(F.pmod(F.xxhash64("doc_id"), ranges), F.lit(0))
    )
    copies = Window.partitionBy("head", "hash", "slice", "text").orderBy(first)
    compared = keyed.repartitionByRange("head", "hash", "slice").select(
        "doc_id",
        "slice",
        F.col("count").isNotNull().alias("split"),
        F.row_number().over(copies).alias("place"),
        F.first("doc_id").over(copies).alias("keep_id"),
        F.count(F.lit(1)).over(copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("group_size"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    compared = written(compared, "content-sort")
    found = compared.where("split and place = 1").select("digest", "slice", "keep_id", "group_size")  # a row for each range
    whole = found.groupBy("digest").agg(best("keep_id").alias("best_id"), F.sum("group_size").alias("all_copies"))
    whole = small_side(written(found.select("digest", "slice").join(whole, "digest"), "split-texts"))
    keep_id = F.when(F.col("split"), F.col("best_id")).otherwise(F.col("keep_id"))
    return compared.join(whole, ["digest", "slice"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("all_copies", "group_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
