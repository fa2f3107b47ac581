"""Resumable backfill: bill every raw log in chunks, surviving stops.

The raw logs table is read as a file stream: each micro-batch takes the next
files, ``max_bytes_per_trigger`` bytes of them. Spark records which files a micro-batch
owns in the checkpoint before it runs, and a batch is only marked done after
its output is written. The output of batch ``n`` goes to ``chunk=<n>`` of the
bills and rejects folders and replaces whatever a stopped attempt at the same
batch left there. So, however often the job is stopped and started again,
every log ends up exactly once in either table. Logs within a chunk are
billed in their rows (validation and bill are map-only), so a chunk needs
no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callrate.operators import billing, reports, validation
from callrate.session import stored_for
from callrate.streaming.feeds import BATCH_BYTES, CHUNK, read_stream, run_to_end

LOGS_STREAM_SCHEMA = T.StructType(
    [T.StructField("log_id", T.LongType()), T.StructField("log_text", T.StringType())]
)

def _write_chunk(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    with stored_for(reports.log_outcomes(batch), "chunk_outcome") as outcome:
        billed = outcome.where(F.col("status") == reports.BILLED).select(*billing.BILL_COLUMNS)
        refused = outcome.where(F.col("status") == reports.REFUSED).select(*validation.REJECT_COLUMNS)
        billed.write.mode("overwrite").parquet(f"{out_dir}/bills/{CHUNK}={batch_id}")
        refused.write.mode("overwrite").parquet(f"{out_dir}/rejects/{CHUNK}={batch_id}")


def backfill_bills(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_bytes_per_trigger: int = BATCH_BYTES
) -> None:
    """Bills all logs under ``source`` into ``<out_dir>/bills`` and ``<out_dir>/rejects``, resuming from ``checkpoint``."""
    logs = read_stream(spark, source, LOGS_STREAM_SCHEMA, max_bytes_per_trigger)
    run_to_end(logs, checkpoint, lambda batch, batch_id: _write_chunk(batch, batch_id, out_dir), "append")


def read_backfill(spark: SparkSession, out_dir: str, table: str = "bills") -> DataFrame:
    """The written bills (or rejects) table of a backfill, without its chunk column."""
    return spark.read.parquet(f"{out_dir}/{table}").drop(CHUNK)
