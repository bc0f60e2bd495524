"""Session settings and the shared work folder.

Jobs that cut lineage or publish outputs need a folder every executor can
reach. The cluster names it in ``spark.checkpoint.dir``; it is read from the
session and never invented on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions; the session
# zone is pinned so that any zoned conversion agrees between machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app_name: str = "mercato", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and timing runs, with a private checkpoint folder."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder, creating a private one only where none is set.

    On a cluster ``spark.checkpoint.dir`` is set and is returned as it is. A
    local session without it (tests, laptops) gets a fresh folder of its own.
    """
    folder = checkpoint_dir(spark)
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="mercato-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, folder)
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by the session, or None."""
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        folder = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder or None


def work_root(spark: SparkSession) -> str:
    """The folder jobs write intermediate and published tables under.

    The session's ``spark.checkpoint.dir`` when set. A local-mode session
    without one runs on one machine, so a private local folder is created; a
    cluster session without one is an error, never a silent machine-local path.
    """
    return ensure_checkpoint_dir(spark)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    base = work_root(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"
