"""Jobs over a folder of ``<table>.parquet``: each runs one operator on its whole table.

Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (
    exact_dedup,
    filter_audit,
    hidden_markov,
    language_id,
    lexical_search,
    line_dedup,
    line_quality,
    near_dedup,
    packing,
    subword_sampling,
    token_files,
    url_filter,
)
from mercato.session import scratch_folder

#: Sites that are in or out whatever their URLs say.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word shingles; the smallest doc_id stays."""
    return near_dedup.near_duplicates(_documents(spark, folder))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, from site rules and from the words of their URLs."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.fit_url_model(pages))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files in doc_id order and index what they hold."""
    files = scratch_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), files, _word_tokenizer(), end_id=2)
    return token_files.read_token_files(spark, files)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts; the largest doc_id stays."""
    return exact_dedup.exact_duplicates(_documents(spark, folder), keep="largest")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in training sequences of at most 2048 tokens."""
    return packing.pack_documents(_documents(spark, folder), _word_tokenizer(), end_id=0, size=2048)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, and whether enough of it is content."""
    docs = _documents(spark, folder)
    model = line_quality.fit_line_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return line_quality.judge_documents(docs, model)


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Three different subword segmentations of each document, with a checksum of their ids and their weights."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    drawn = subword_sampling.sample_segmentations(_documents(spark, folder), model, k=3)
    n_pieces = (F.octet_length("ids") / 4).cast("long")
    return drawn.select("doc_id", "sample", n_pieces.alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), "log_prob", "perturbed", "log_inclusion")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training language models, a quarter of all."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from the three quarters that are not held out."""
    docs = _documents(spark, folder)
    network = language_id.fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify_languages(docs, network)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document after lines found in ten or more documents are dropped."""
    clean = line_dedup.drop_repeated_lines(_documents(spark, folder), min_docs=10, min_characters=1)
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model learnt from four fifths of them, and under word counts alone."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = hidden_markov.score_texts(_documents(spark, folder), ~held)
    return scored.withColumn("trained", ~F.col("trained")).withColumnRenamed("trained", "held_out")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes per language, in every order in which they could run."""
    return filter_audit.audit_filters(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item."""
    return lexical_search.search_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), k=50)
