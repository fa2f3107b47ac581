"""Reading input tables and folders of call log files."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrate.session import new_table

# Input tables of the service, each stored as ``<folder>/<name>.parquet``.
CALL_LOGS = "call_logs"
CALL_LINES = "call_lines"
LOG_FEED = "log_feed"
TARIFFS = "tariffs"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads input table ``name`` from ``data_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


# A table that arrives in fewer splits than this is small: a few splits' worth of text at most.
SMALL_TABLE_SPLITS = 8


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deals a small table over ``SMALL_TABLE_SPLITS`` tasks, by ``keys`` (default ``log_id``).

    A small or unsplittable file is read as one split, which would leave all
    per-log work to one task. A table of any real size arrives in more splits,
    whatever the cluster, and is returned as it is, with no shuffle.
    """
    if df.rdd.getNumPartitions() >= SMALL_TABLE_SPLITS:
        return df
    return df.repartition(SMALL_TABLE_SPLITS, *(keys or ("log_id",)))


def _same_form(path: str) -> F.Column:
    """A file URI with an empty authority written one way: ``file:///x`` and ``file:/x`` both become ``file:/x``."""
    return F.regexp_replace(F.col(path), "^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")


# Files that are listed and read at once: what the driver holds of a folder, however many logs it has.
FILES_PER_PASS = 10_000


WILDCARDS = r"([*?\[\]{}\\])"


def _entries(spark: SparkSession, path: str, pattern: bool) -> list[str]:
    """Full paths of what is in a folder; for a file its own path; for a pattern what it matches."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(files.globStatus(folder) if pattern else files.listStatus(folder))
    if not found:
        return []
    # Fetched as one text, since a call for each path takes long. No path holds a zero character.
    return jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(found).mkString("\0").split("\0")


def _log_places(spark: SparkSession, path: str, id_col: str | None, pattern: bool = False) -> Iterator[str]:
    """The folders ``<id_col>=<id>`` at any depth of folders named ``<key>=<value>``; without ``id_col`` the files there."""
    for entry in _entries(spark, path, pattern):
        name = entry.rsplit("/", 1)[-1]
        if id_col is not None and name.startswith(f"{id_col}=") and not pattern:
            yield entry
        elif pattern or ("=" in name and entry != path):
            yield from _log_places(spark, entry, id_col)
        elif id_col is None and not name.startswith(("_", ".")):
            yield entry


def _read_files(spark: SparkSession, places: list[str]) -> DataFrame:
    """``path, log_text`` of the files in ``places``.

    Spark plans no split for a zero-byte file, so no file source returns a
    row for one. Such files are empty logs, and they are recovered from the
    file listing Spark already made for the scan: listed paths with no row
    (a distributed anti join on the path) become logs with text ``''``. The
    listing writes paths percent-encoded, unlike the rows, so it is decoded first.
    """
    jvm = spark.sparkContext._jvm
    as_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
    # Sent as one text, as they came.
    text = re.sub(WILDCARDS, r"\\\1", "\0".join(places))
    texts = as_seq(jvm.org.apache.hadoop.util.StringUtils.getStrings(text, "\0"))
    files = DataFrame(spark._jsparkSession.read().format("binaryFile").load(texts), spark)
    read = files.select(_same_form("path").alias("path"), F.decode(F.col("content"), "UTF-8").alias("log_text"))
    # The listing stays in the JVM, where Spark keeps it for the scan anyway.
    paths = as_seq(files._jdf.inputFiles())
    listing = spark._jsparkSession.createDataset(paths, jvm.org.apache.spark.sql.Encoders.STRING())
    listed = DataFrame(listing.toDF(), spark).select(F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B"))).alias("path"))
    listed = listed.select(_same_form("path").alias("path"))
    empty = listed.join(read.select("path"), "path", "left_anti").withColumn("log_text", F.lit(""))
    return read.unionByName(empty)


def _with_ids(texts: DataFrame, id_col: str | None) -> DataFrame:
    if id_col is None:
        return texts.select(F.col("path").alias("log_id"), "log_text")
    folder_id = F.regexp_extract("path", f"[/\\\\]{id_col}=([^/\\\\]+)[/\\\\][^/\\\\]*$", 1)
    return texts.select(folder_id.cast("bigint").alias("log_id"), "log_text")


def read_call_logs(
    spark: SparkSession, path: str, id_col: str | None = "log_id", files_per_pass: int = FILES_PER_PASS
) -> DataFrame:
    """Loads a folder of text files, one call log per file: ``log_id, log_text string``.

    Files are read whole as bytes and decoded as UTF-8, so nothing is split or
    trimmed: carriage returns, byte-order marks and trailing newlines stay.
    With ``id_col`` the log id is the ``bigint`` value of the partition folder
    ``<id_col>=<id>`` that holds the file; with ``id_col=None`` it is the
    file's path.

    Spark's driver keeps a record of every file of a scan, so a folder is
    read ``files_per_pass`` logs at a time into one table in the shared
    checkpoint folder, which is returned. Names are listed a folder at a time:
    very many logs are best dealt over folders ``<key>=<value>``.
    """
    # Settings for many small files: a task lists or reads hundreds of them, and no listing is kept after its pass.
    reader = spark.newSession()
    reader.conf.set("spark.sql.hive.filesourcePartitionFileCacheSize", "0")
    reader.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # a broadcast would gather the paths on the driver
    reader.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")
    reader.conf.set("spark.sql.files.openCostInBytes", "65536")
    stored = new_table(spark, "log_texts")
    places = _log_places(spark, path, id_col, pattern=re.search(WILDCARDS, path) is not None)
    found = False
    while some := list(islice(places, files_per_pass)):
        # No name is kept for what a pass reads, so that its listing is gone before the next one.
        _with_ids(_read_files(reader, some), id_col).write.mode("append").parquet(stored)
        found = True
    if id_col is not None and not found:
        raise ValueError(f"expected files in folders named {id_col}=<id> under {path}")
    schema = f"log_id {'string' if id_col is None else 'bigint'}, log_text string"
    return spark.read.schema(schema).parquet(stored) if found else spark.createDataFrame([], schema)
