"""Publishing a DataFrame as a folder that appears whole or not at all.

Each write goes to a fresh attempt folder and is then renamed into place.
Readers only look at published folders, so a job stopped mid-write leaves
nothing half-written where readers look, and a restarted job skips what is
already published. Attempt folders of stopped runs are left alone: they were
made by another run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a published folder (with its success marker) is at ``path``."""
    fs, p = filesystem(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def publish(df: DataFrame, path: str, attempts: str, divide_by: str | None = None) -> int | None:
    """Write ``df`` as Parquet at ``path`` unless it is already published there.

    Returns the number of rows written, counted while writing, or None when
    the folder was already published. ``attempts`` is a folder for in-progress
    writes on the same file system as ``path``. ``divide_by`` names a column
    whose values get a folder each; rows are gathered by it first, so that a
    value's rows fill few files, and large values are split.
    """
    spark = df.sparkSession
    if exists(spark, path):
        return None
    attempt = f"{attempts.rstrip('/')}/{uuid.uuid4().hex}"
    rows = Observation("published_rows")
    if divide_by is not None:
        df = df.hint("rebalance", F.col(divide_by))
    df.observe(rows, F.count(F.lit(1)).alias("rows")).write.parquet(attempt, partitionBy=divide_by)
    fs, target = filesystem(spark, path)
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    _, source = filesystem(spark, attempt)
    if not fs.rename(source, target):
        if exists(spark, path):
            return None
        raise RuntimeError(f"could not publish {attempt} to {path}")
    return int(rows.get["rows"])
