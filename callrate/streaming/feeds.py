"""Structured Streaming jobs over the delivery feed and the line feed.

Every job keeps its progress in a checkpoint folder, so it can be stopped at
any moment and started again: Spark replays an unfinished micro-batch with
the same input, and every sink here is idempotent per micro-batch (the file
sink's own commit log, or a folder numbered by the batch id that a replay
overwrites). Jobs run with ``availableNow``: they process all input
present at start, in micro-batches of about ``max_bytes_per_trigger`` bytes,
and stop; run them again, or on a schedule, to pick up new files. The driver
remembers one entry per file, so that no file is skipped, however old.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callrate.operators import delivery_feed
from callrate.operators.line_feed import rated_lines
from callrate.session import RECOMMENDED_CONF

FEED_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("log_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("log_text", T.StringType()),
    ]
)
LINES_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


# Input of one micro-batch, in bytes of files; many small files go into one, a larger file is one by itself.
BATCH_BYTES = 64 << 30
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_bytes_per_trigger: int = BATCH_BYTES
) -> DataFrame:
    """Parquet files under ``source`` as a stream, oldest file first.

    ``source`` is a folder of files, or a single file, which is then streamed
    from its folder with a filter on its name. Files count by path, whatever
    their age: copies that keep an old modification time are read too.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    reader = reader.option("maxFileAge", "36500d")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk (RocksDB), so it may outgrow an executor's memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def run_to_end(stream: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame, int], None], mode: str) -> None:
    """Passes all present input to ``write_batch(rows, batch_id)`` in micro-batches, then stops."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    with disk_state(stream.sparkSession):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


CHUNK, DAY = "chunk", "received_day"


def dedupe_feed_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, max_bytes_per_trigger: int = BATCH_BYTES
) -> None:
    """Copies the feed into a Parquet table at ``out_path`` with each delivery exactly once.

    Copies of a delivery are equal in every column, so they arrived on the same
    day. Each micro-batch is compared with the ids written for its days, and
    its output replaces what a stopped attempt at the same batch left. Nothing
    is kept in memory or state, and a copy is found however late it comes.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int")
        new = batch.dropDuplicates(["delivery_id"]).withColumn(DAY, F.coalesce(day, F.lit(0)))
        if batch_id:
            first, last = new.agg(F.min(DAY), F.max(DAY)).first()
            written = spark.read.schema(f"delivery_id bigint, {CHUNK} int, {DAY} int").parquet(out_path)
            written = written.where((F.col(CHUNK) < batch_id) & F.col(DAY).between(first, last))
            new = new.join(written.select("delivery_id"), "delivery_id", "left_anti")
        new.write.mode("overwrite").partitionBy(DAY).parquet(f"{out_path}/{CHUNK}={batch_id}")

    run_to_end(read_stream(spark, source, FEED_SCHEMA, max_bytes_per_trigger), checkpoint, write, "append")


def read_deduped_feed(spark: SparkSession, out_path: str) -> DataFrame:
    """The table that ``dedupe_feed_stream`` writes."""
    return spark.read.schema(FEED_SCHEMA).parquet(out_path).select(*FEED_SCHEMA.names)


def write_chunk(out_path: str) -> Callable[[DataFrame, int], None]:
    """Writes each micro-batch to a folder of its own, which a replay of the batch replaces."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/{CHUNK}={batch_id}")

    return write


def bill_feed_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, max_bytes_per_trigger: int = BATCH_BYTES
) -> None:
    """Bills delivered logs continuously into a table of outcomes at ``out_path``, one small row per delivery.

    Every delivery is billed in its own row; nothing is shuffled or kept in
    state. ``read_feed_outcomes`` gives the current outcome of each log, which a
    repeated delivery or an older version arriving late cannot change, and which
    does not depend on how the stream is cut into batches.
    """
    feed = read_stream(spark, source, FEED_SCHEMA, max_bytes_per_trigger)
    run_to_end(delivery_feed.feed_versions(feed), checkpoint, write_chunk(out_path), "append")


def read_feed_outcomes(spark: SparkSession, out_path: str) -> DataFrame:
    """The current bill or refusal of every log that ``bill_feed_stream`` has read (see ``current_outcomes``)."""
    return delivery_feed.current_outcomes(spark.read.parquet(out_path).drop(CHUNK))


def totals_by_number_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, max_bytes_per_trigger: int = BATCH_BYTES
) -> None:
    """Running calls and cents per line-fed log and number while lines stream in.

    Lines are deduplicated on ``(log_id, line_no)`` in checkpointed state on
    disk, so a line delivered twice counts once; well-formed lines are priced
    and summed per ``(log_id, phone)`` in a streaming aggregation. Each
    micro-batch writes the totals it changed to ``out_path``, for
    ``read_number_totals``.
    """
    lines = read_stream(spark, source, LINES_SCHEMA, max_bytes_per_trigger).dropDuplicates(["log_id", "line_no"])
    totals = (
        rated_lines(lines)
        .where(F.col("error").isNull())
        .groupBy("log_id", "phone")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_calls"), F.sum("cents").cast("bigint").alias("cents"))
    )
    run_to_end(totals, checkpoint, write_chunk(out_path), "update")


def read_number_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest totals that ``totals_by_number_stream`` wrote for each log and number: those with the most calls."""
    latest = F.max(F.struct("n_calls", "cents")).alias("latest")
    return spark.read.parquet(out_path).groupBy("log_id", "phone").agg(latest).select("log_id", "phone", "latest.*")
