"""The marketplace report batch: load, validate, clean, report, publish, with restart.

Steps, each skipped on restart when its output is already published:

1. read the five raw tables with declared schemas;
2. validate the inputs (file columns and types, non-NULL keys, repeated keys
   being exact copies) and stop before any report if they fail;
3. publish the clean tables, and the delivered orders with the people who placed
   them, which also cuts the lineage the reports share;
4. publish each report, computed from the clean tables;
5. publish the manifest: one row per report with its row count.

A stopped run leaves only whole published folders and unpublished attempt
folders, so running again finishes with the same outputs and manifest as an
uninterrupted run.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import categories, cohorts, customers, quality, revenue, sellers
from mercato.plans.publish import exists, publish
from mercato.sources import tables
from mercato.sources.schemas import KEYS, RAW_SCHEMAS
from mercato.sources.tables import Marketplace

REPORTS = {
    "identity_cardinality": quality.identity_cardinality,
    "monthly_completeness": quality.monthly_completeness,
    "freight_consistency": quality.freight_consistency,
    "frequency_distribution": customers.frequency_distribution,
    "repeat_rate_by_state": customers.repeat_rate_by_state,
    "weighted_retention": cohorts.weighted_retention,
    "revenue_growth": revenue.revenue_growth,
    "category_economics": categories.category_economics,
    "seller_performance": sellers.seller_performance,
    "delivery_sla": categories.delivery_sla,
    "rfm_segments": customers.rfm_segments,
}

CLEAN = {
    "purchases": tables.clean_purchases,
    "buyers": tables.clean_buyers,
    "purchase_units": tables.clean_purchase_units,
    "catalog": tables.clean_catalog,
    "merchants": tables.clean_merchants,
}


class InputError(ValueError):
    """The raw tables break the input contract; no report was run."""


def rows_differ(df: DataFrame, keys: tuple[str, ...]) -> bool:
    """Whether any rows share a key without being copies: the smallest row of a key isn't its largest."""
    row = F.struct(*df.columns)
    per_key = df.groupBy(*keys).agg(F.min(row).alias("low"), F.max(row).alias("high"))
    return not per_key.where(~F.col("low").eqNullSafe(F.col("high"))).isEmpty()


def key_problems(df: DataFrame, name: str, keys: tuple[str, ...]) -> list[str]:
    """NULL keys, and rows that share a key but differ.

    Keys and rows are first compared by 64-bit hashes, so that no whole row is
    shuffled. Only where rows under one key hash differ are the rows themselves compared.
    """
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    # The hash passes over NULLs, so where they stand is hashed too.
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    per_key = df.groupBy(F.xxhash64(*keys).alias("key")).agg(
        F.count_if(no_key).alias("no_key"), F.min(row).alias("low"), F.max(row).alias("high")
    )
    stats = per_key.agg(
        F.coalesce(F.sum("no_key"), F.lit(0)).alias("null_keys"), F.count_if(F.col("low") != F.col("high")).alias("suspects")
    ).first()
    problems = []
    if stats["null_keys"]:
        problems.append(f"{name} has {stats['null_keys']} rows with a NULL key")
    if stats["suspects"] and rows_differ(df, keys):
        problems.append(f"{name} has rows that share a key but differ")
    return problems


def validate_inputs(spark: SparkSession, paths: dict[str, str], t: Marketplace) -> None:
    """Check file schemas against the declared ones, NULL keys, and that repeated keys are copies."""
    problems = []
    for name, schema in RAW_SCHEMAS.items():
        found = {f.name: f.dataType for f in spark.read.parquet(paths[name]).schema.fields}
        for field in schema.fields:
            if field.name not in found:
                problems.append(f"{name}.{field.name} is missing")
            elif found[field.name] != field.dataType:
                problems.append(f"{name}.{field.name} is {found[field.name].simpleString()}, not {field.dataType.simpleString()}")
    if problems:
        raise InputError("; ".join(problems))
    for name, keys in KEYS.items():
        problems += key_problems(getattr(t, name), name, keys)
    if problems:
        raise InputError("; ".join(problems))


def input_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Every file of the raw tables with its size and time of change."""
    rows = []
    for name, path in paths.items():
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
        while found.hasNext():
            status = found.next()
            rows.append((name, status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return spark.createDataFrame(rows, "table string, file string, bytes long, changed long").coalesce(1)


def run_report_batch(spark: SparkSession, raw_folder: str, output_folder: str) -> DataFrame:
    """Run the batch over ``<raw_folder>/<table>.parquet`` into ``output_folder``; returns the manifest.

    The output folder belongs to the input files that it was begun with. Going
    on with others, or with changed ones, is an :class:`InputError`.
    """
    out = output_folder.rstrip("/")
    attempts = f"{out}/_attempts"
    manifest_path = f"{out}/manifest"
    raw_folder = raw_folder.rstrip("/")
    paths = {name: f"{raw_folder}/{name}.parquet" for name in RAW_SCHEMAS}
    files = input_files(spark, paths)
    if publish(files, f"{out}/input", attempts) is None and sorted(files.collect()) != sorted(spark.read.parquet(f"{out}/input").collect()):
        raise InputError(f"{out} was begun with other input files than those now in {raw_folder}")
    if exists(spark, manifest_path):
        return spark.read.parquet(manifest_path)
    raw = Marketplace.from_paths(spark, paths)
    if not exists(spark, f"{out}/clean/{next(reversed(CLEAN))}"):
        validate_inputs(spark, paths, raw)
    for name, build in CLEAN.items():
        publish(build(raw), f"{out}/clean/{name}", attempts)
    clean = Marketplace.from_paths(spark, {name: f"{out}/clean/{name}" for name in CLEAN}, clean=True)
    attributed = clean.delivered_with_person("order_purchase_timestamp").drop("customer_id")
    publish(attributed, f"{out}/clean/delivered_with_person", attempts)
    clean = replace(clean, attributed=spark.read.schema(attributed.schema).parquet(f"{out}/clean/delivered_with_person"))
    counts = []
    for name, report in REPORTS.items():
        path = f"{out}/reports/{name}"
        written = publish(report(clean), path, attempts)
        counts.append((name, spark.read.parquet(path).count() if written is None else written))
    manifest = spark.createDataFrame(counts, "report string, row_count bigint").coalesce(1)
    publish(manifest, manifest_path, attempts)
    return spark.read.parquet(manifest_path)
