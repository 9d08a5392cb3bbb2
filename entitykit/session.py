"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "entitykit") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; jobs write their streaming
    checkpoints and intermediate tables below it.  A local session without the setting
    gets a fresh folder of its own, which its context then remembers.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    path = tempfile.mkdtemp(prefix="entitykit-work-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work folder, for one run of one job."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def spread(df):
    """Deals the rows of a scan over all cores if its files give fewer tasks than that.

    For jobs that spend far longer on a row than moving it takes.  A table of many files, or
    of files with many row groups, is read as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.isStreaming or df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def stage(df, label: str):
    """Writes ``df`` as Parquet below the work folder and returns the table read back.

    Used where several steps read one intermediate result: it is computed once, the
    lineage is cut, and a lost executor costs a re-read instead of a recomputation.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
