"""Spark session settings and the shared folder that jobs write their state to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a billing application is meant to run with. Adaptive execution
# coalesces small shuffle partitions, splits skewed ones and turns joins into
# broadcasts only when the measured size of a side is under the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "callrate", master: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep their tables, checkpoints and stream state there, so every
    executor must see it. When a local session (master ``local[...]``) has
    none, a fresh local folder is made and set as the checkpoint folder, so
    later calls agree on it; on a cluster a missing setting is an error,
    since a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current and spark.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the whole cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="callrate-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that this run has made."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


# Folders that ``new_table`` named in each open ``temporary_tables`` block, innermost last.
_temporary: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that ``materialize`` stores in the ``with`` block, once their readers are done at its end."""
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            remove_folder(spark, path)


def new_table(spark: SparkSession, name: str) -> str:
    """A new folder for a stored table; it is removed at the end of a ``temporary_tables`` block around the call."""
    path = job_dir(spark, name)
    if _temporary:
        _temporary[-1].append(path)
    return path


def materialize(df: DataFrame, name: str = "stored") -> DataFrame:
    """Computes ``df`` once, writes it as a Parquet table in a new folder of the shared checkpoint
    folder, and returns that table.

    For small intermediates a job reads more than once (per-log outcomes,
    per-number totals). Unlike a cache, the stored table survives the loss of
    executors, cuts the lineage, and has the partitioning adaptive execution
    chose for the write, rather than one task per configured shuffle
    partition. It stays until the caller removes it, or until the end of a
    ``temporary_tables`` block.
    """
    spark = df.sparkSession
    path = new_table(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for(df: DataFrame, name: str = "stored") -> Iterator[DataFrame]:
    """``df`` stored as by ``materialize`` while the ``with`` block runs; its folder is removed afterwards."""
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_folder(spark, path)


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
