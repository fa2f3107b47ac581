"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)``; its result is stored as Parquet
and read again as the next one's ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callrate.llm import stages
from callrate.llm.texts import DOCUMENTS
from callrate.session import job_dir, remove_folder, temporary_tables
from callrate.sources.files import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_copies),
    ("repeated_passages", stages.cut_repeats),
    ("secrets", stages.mask_secrets),
    ("packing", stages.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``data_dir`` and returns the last one's result.

    Only that table is left in the shared folder: what a stage stores for itself
    goes once its result is written, and that result once the next one is.
    """
    docs, before = read_table(spark, data_dir, DOCUMENTS), None
    for name, stage in STAGES:
        path = job_dir(spark, name)
        with temporary_tables(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        if before:
            remove_folder(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
