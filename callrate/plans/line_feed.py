"""Jobs over the large logs delivered line by line (``call_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callrate.operators import approximate, line_feed
from callrate.session import job_dir, materialize, stored_for
from callrate.sources.files import CALL_LINES, TARIFFS, read_table, spread


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    # Keyed by the line, never by the log alone: one log may hold a large share of all lines.
    lines = read_table(spark, data_dir, CALL_LINES).select("log_id", "line_no", "line")
    return spread(lines, "log_id", "line_no")


def deduped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line-fed lines with repeated deliveries dropped."""
    return line_feed.dedupe_call_lines(_lines(spark, data_dir))


def dedupe_call_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drops repeated deliveries of a line; writes the deduplicated lines table."""
    out_dir = out_dir or job_dir(spark, "dedupe_call_lines")
    deduped_lines(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/lines")
    return spark.read.parquet(f"{out_dir}/lines")


def find_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_feed.find_malformed_lines(deduped_lines(spark, data_dir))


def reject_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_feed.reject_report_lines(deduped_lines(spark, data_dir))


def write_line_billing(lines: DataFrame, out_dir: str) -> None:
    """Bills deduplicated line-fed logs; writes ``<out_dir>/bills`` and ``<out_dir>/rejects``.

    The per-log summary is small (one row per log) and is stored in the
    checkpoint folder for the two writes, so the lines are shuffled once.
    """
    with stored_for(line_feed.log_summary(line_feed.number_totals(lines))) as summary:
        bills = summary.where("error_code IS NULL").select("log_id", "n_calls", "bill_cents")
        bills.write.mode("overwrite").parquet(f"{out_dir}/bills")
        rejects = summary.where("error_code IS NOT NULL").select(*line_feed.REJECT_COLUMNS)
        rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")


def bill_call_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bills line-fed logs with no size cap; writes bills and rejects tables."""
    out_dir = out_dir or job_dir(spark, "bill_call_lines")
    write_line_billing(deduped_lines(spark, data_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/bills")


def statement_call_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statement lines of accepted line-fed logs; writes the statement table.

    The per-number totals (one row per log and number) are stored in the
    checkpoint folder while the statement is built, so the lines are read,
    deduplicated and summed once.
    """
    out_dir = out_dir or job_dir(spark, "statement_call_lines")
    with stored_for(line_feed.number_totals(deduped_lines(spark, data_dir))) as totals:
        line_feed.statement_from_totals(totals).write.mode("overwrite").parquet(f"{out_dir}/statements")
    return spark.read.parquet(f"{out_dir}/statements")


def distinct_numbers_per_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_feed.distinct_numbers_per_log(deduped_lines(spark, data_dir))


def approx_distinct_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct numbers are insensitive to repeated rows, so no deduplication shuffle is needed."""
    return approximate.approx_distinct_numbers(_lines(spark, data_dir))


def approx_distinct_numbers_per_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_numbers_per_log(_lines(spark, data_dir))


def approx_top_numbers_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers with a large share of line-fed calls.

    The per-number counts are stored in the session's shared checkpoint
    folder, so the total and the cut read them instead of deduplicating the
    lines twice.
    """
    counts = materialize(approximate.phone_counts(deduped_lines(spark, data_dir)), "phone_counts")
    return approximate.top_numbers_from_counts(counts)


def reject_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_feed.reject_summary_lines(deduped_lines(spark, data_dir))


def number_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_feed.number_usage_lines(deduped_lines(spark, data_dir))


def bills_under_tariffs_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_feed.bills_under_tariffs_lines(deduped_lines(spark, data_dir), read_table(spark, data_dir, TARIFFS))


def tariff_revenue_comparison_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_feed.tariff_revenue_comparison_lines(deduped_lines(spark, data_dir), read_table(spark, data_dir, TARIFFS))
