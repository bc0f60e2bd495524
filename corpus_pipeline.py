"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), works
on everything the step before it kept and returns a DataFrame; ``run`` writes
each result to the shared work folder and reads it back for the next step.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.language_id import UNKNOWN, fit_letter_pairs, language_of, train_network, training_sample
from mercato.llm.line_dedup import drop_repeated_lines
from mercato.llm.near_dedup import near_duplicates
from mercato.llm.packing import pack_documents
from mercato.llm.personal_data import redacted
from mercato.llm.tables import free_name, small_side, written

#: Below this a text is nearer to letters in random order than to labelled text, however many languages are labelled.
LEAST_LIKENESS = 0.5
SHARED_LINE_DOCUMENTS = 10


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with n_chars, if there is one, brought up to date."""
    columns = {f.name: F.col(f"`{f.name}`") for f in docs.schema}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return changed.select(*columns.values())


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents unlike all labelled text; ``lang`` becomes what was recognised.

    Without labelled text nothing can be recognised, and all documents stay as they are.
    """
    sample = training_sample(docs)
    if not sample.languages:
        return docs
    name = free_name(docs, "found")
    found = docs.withColumn(name, language_of(F.col("text"), train_network(*sample), fit_letter_pairs(sample)))
    kept = found.where((F.col(f"{name}.likeness") >= LEAST_LIKENESS) & (F.col(f"{name}.lang_pred") != UNKNOWN))
    return kept.withColumn("lang", F.col(f"{name}.lang_pred")).select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave lines that many documents share only in the first of them; drop documents that this empties."""
    clean = drop_repeated_lines(docs, min_docs=SHARED_LINE_DOCUMENTS, keep_first=True)
    return _with_text(docs, clean.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, and identical rows once.

    Only rows whose doc_id comes up again are compared whole. Rows without a
    doc_id belong to no group and all stay.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*columns)
    again = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1").select("doc_id")
    again = small_side(written(again, "repeated-ids"))
    once = kept.join(again, "doc_id", "left_semi").select(*columns).dropDuplicates()
    return kept.join(again, "doc_id", "left_anti").select(*columns).unionByName(once)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind in brackets in place of each piece of personal data."""
    return _with_text(docs, docs.withColumn("text", redacted(F.col("text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences of at most 2048 tokens; one row for each piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=0, size=2048)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; the result is the last stage's written table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
