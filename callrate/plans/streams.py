"""Streaming and resumable jobs over the input tables, run to completion.

Each job reads an input table as a file stream, runs until all present input
is processed and returns the table it wrote. State and progress live in a
checkpoint under the job's folder; calling a job again with the same
``out_dir`` resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrate.operators.reports import BILLED
from callrate.session import job_dir
from callrate.sources.files import CALL_LINES, CALL_LOGS, LOG_FEED, table_path
from callrate.streaming import backfill, feeds


def stream_dedupe_log_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copies the delivery feed into a table with each delivery exactly once."""
    out_dir = out_dir or job_dir(spark, "stream_dedupe_log_feed")
    feeds.dedupe_feed_stream(spark, table_path(data_dir, LOG_FEED), f"{out_dir}/feed", f"{out_dir}/_checkpoint")
    return feeds.read_deduped_feed(spark, f"{out_dir}/feed")


def stream_bill_log_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bills the delivery feed continuously: ``log_id, delivery_id, sent_at, bill_cents`` per current version."""
    out_dir = out_dir or job_dir(spark, "stream_bill_log_feed")
    feeds.bill_feed_stream(spark, table_path(data_dir, LOG_FEED), f"{out_dir}/outcomes", f"{out_dir}/_checkpoint")
    bills = feeds.read_feed_outcomes(spark, f"{out_dir}/outcomes").where(F.col("status") == BILLED)
    version = F.col("version_delivery_id").alias("delivery_id"), F.col("version_sent_at").alias("sent_at")
    return bills.select("log_id", *version, "bill_cents")


def stream_totals_by_number_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running calls and cents per line-fed log and number: ``log_id, phone, n_calls, cents``."""
    out_dir = out_dir or job_dir(spark, "stream_totals_by_number_lines")
    feeds.totals_by_number_stream(
        spark, table_path(data_dir, CALL_LINES), f"{out_dir}/totals", f"{out_dir}/_checkpoint"
    )
    return feeds.read_number_totals(spark, f"{out_dir}/totals")


def backfill_bills_resumable(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bills all raw logs in resumable chunks; returns the written bills table."""
    out_dir = out_dir or job_dir(spark, "backfill_bills_resumable")
    backfill.backfill_bills(spark, table_path(data_dir, CALL_LOGS), out_dir, f"{out_dir}/_checkpoint")
    return backfill.read_backfill(spark, out_dir)
