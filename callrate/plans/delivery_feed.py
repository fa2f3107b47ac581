"""Jobs over the delivery feed (``log_feed``): deduplication, versions and merges into the bill tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrate.operators import bill_history, delivery_feed, feed_activity, reports
from callrate.session import job_dir, path_exists
from callrate.sources.files import CALL_LOGS, LOG_FEED, read_table, spread


def feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, LOG_FEED))


def logs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, CALL_LOGS).select("log_id", "log_text"))


def dedupe_log_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_feed.dedupe_log_feed(feed_table(spark, data_dir))


def latest_feed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_feed.latest_feed_versions(feed_table(spark, data_dir))


def stale_feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_feed.stale_feed_deliveries(feed_table(spark, data_dir))


def feed_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_feed.feed_resend_report(feed_table(spark, data_dir))


def feed_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_feed.feed_delivery_delays(feed_table(spark, data_dir))


def bill_adjustment_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the ledger of every change that deliveries made to the bills of their logs, and returns it."""
    out_dir = out_dir or job_dir(spark, "bill_adjustment_ledger")
    ledger = bill_history.bill_adjustment_ledger(logs_table(spark, data_dir), feed_table(spark, data_dir))
    ledger.write.mode("overwrite").parquet(f"{out_dir}/ledger")
    return spark.read.schema(ledger.schema).parquet(f"{out_dir}/ledger")


def call_changes_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill_history.call_changes_by_version(logs_table(spark, data_dir), feed_table(spark, data_dir))


def rolling_active_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct logs delivered in the last 7 and 30 days, for each day: ``day, active_7d, active_30d``.

    Keeps a summary of each day in ``<out_dir>/days``. A later run with the same
    folder reads only deliveries from the last summarised day on, which may have
    been incomplete, and replaces that day's summary.
    """
    path, schema = f"{out_dir or job_dir(spark, 'rolling_active_logs')}/days", "logs binary, day date"
    feed = read_table(spark, data_dir, LOG_FEED).select("log_id", "received_at")
    if path_exists(spark, path):
        last = spark.read.schema(schema).parquet(path).agg(F.max("day")).first()[0]
        feed = feed.where(F.col("received_at") >= F.timestamp_seconds(F.unix_date(F.lit(last)) * 86_400)) if last else feed
    days = feed_activity.daily_logs(feed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    days.partitionBy("day").parquet(path)
    return feed_activity.rolling_active_logs(spark.read.schema(schema).parquet(path))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_activity.feed_outages(feed_table(spark, data_dir))


def merge_feed(held: DataFrame, feed: DataFrame) -> DataFrame:
    """A table of outcomes (see ``current_outcomes``) after the deliveries of ``feed``; merging them again changes nothing."""
    return delivery_feed.current_outcomes(held.unionByName(delivery_feed.feed_versions(feed)))


def write_outcomes(outcomes: DataFrame, path: str) -> DataFrame:
    """Writes bills (``status=billed``) and rejects (``status=refused``) as the two parts of one table, and returns it.

    One write publishes both, so that a log is never in both parts, nor in neither.
    """
    outcomes.write.mode("overwrite").partitionBy("status").parquet(path)
    return outcomes.sparkSession.read.schema(outcomes.schema).parquet(path)


def upsert_bills_from_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bills the raw logs and merges newer versions from the feed into that table, written to ``<out_dir>/outcomes``.

    Returns the final bills: ``log_id, bill_cents, version_delivery_id``
    (null for logs the feed never touched).
    """
    out_dir = out_dir or job_dir(spark, "upsert_bills_from_feed")
    loaded = delivery_feed.log_versions(logs_table(spark, data_dir))
    outcomes = write_outcomes(merge_feed(loaded, feed_table(spark, data_dir)), f"{out_dir}/outcomes")
    return outcomes.where(F.col("status") == reports.BILLED).select("log_id", "bill_cents", "version_delivery_id")
