"""Stages of the corpus pipeline: each takes documents and returns those it keeps, with the same columns.

All take ``(spark, docs, data_dir)``; columns other than ``doc_id`` and ``text``
are carried along untouched, whatever their names. An empty table gives an
empty one, and null texts stay in (as empty ones once passages are cut).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callrate.llm import near_copies, packing, passages, secrets, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out toxic documents, by a machine trained on the labels of ``data_dir``."""
    return toxicity.drop_toxic(docs, toxicity.train_on_labels(spark, docs, data_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies, repeated rows included."""
    return near_copies.drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts long passages that occur more than once out of the texts."""
    return passages.cut_repeats(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces passwords, keys and tokens in the texts by a mask."""
    return secrets.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences: the place of each piece, and its token ids."""
    return packing.pack_documents(docs, packing.default_tokenizer(), keep_ids=True)
