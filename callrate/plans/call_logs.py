"""Jobs over the table of raw logs (``call_logs``) and the tariff table.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame. Jobs that produce tables write them under ``out_dir``,
by default a new folder under the session's shared checkpoint folder, and
return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrate.functions.errors import DEFAULT_MAX_LINES
from callrate.functions.lines import hours_of, minutes_of, phone_of, seconds_of
from callrate.functions.pricing import STANDARD_TARIFF, Tariff
from callrate.operators import billing, rating, records, reports, validation
from callrate.operators.rating import rate_calls
from callrate.session import job_dir, materialize
from callrate.sources.files import CALL_LOGS, TARIFFS, read_table, spread


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, CALL_LOGS).select("log_id", "log_text"))


def write_billing(
    logs: DataFrame,
    out_dir: str,
    tariff: Tariff = STANDARD_TARIFF,
    max_lines: int | None = DEFAULT_MAX_LINES,
    on_error: str = "skip",
) -> None:
    """Bills ``logs`` and writes ``<out_dir>/bills`` and ``<out_dir>/rejects``, replacing earlier output.

    The per-log outcome (a few small columns, no text) is computed once and
    stored in the checkpoint folder for the two writes, so the logs are read
    and validated once.
    """
    outcome = reports.log_outcomes(logs, tariff, max_lines)
    if on_error == "fail":
        message = F.format_string("log %s refused: %s", F.col("log_id").cast("string"), F.col("error_code"))
        outcome = outcome.where(F.when(F.col("error_code").isNull(), F.lit(True)).otherwise(F.raise_error(message)))
    # Stored once before either write; with on_error="fail" a refused log stops the job here.
    outcome = materialize(outcome)
    outcome.where(F.col("status") == reports.BILLED).select(*billing.BILL_COLUMNS).write.mode("overwrite").parquet(
        f"{out_dir}/bills"
    )
    outcome.where(F.col("status") == reports.REFUSED).select(*validation.REJECT_COLUMNS).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/rejects")


def bill_call_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bills every accepted raw log on the standard tariff; writes bills and rejects tables."""
    out_dir = out_dir or job_dir(spark, "bill_call_logs")
    write_billing(_logs(spark, data_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/bills")


def bill_call_logs_strict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bills raw logs all or nothing: one refused log fails the whole run.

    The error names a refused log and its code, and no bills are written.
    """
    out_dir = out_dir or job_dir(spark, "bill_call_logs_strict")
    write_billing(_logs(spark, data_dir), out_dir, on_error="fail")
    return spark.read.parquet(f"{out_dir}/bills")


def itemised_statements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statement lines per accepted log and number; writes the statement table."""
    out_dir = out_dir or job_dir(spark, "itemised_statements")
    billing.itemised_statements(_logs(spark, data_dir)).write.mode("overwrite").parquet(f"{out_dir}/statements")
    return spark.read.parquet(f"{out_dir}/statements")


def log_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.log_outcomes(_logs(spark, data_dir))


def rated_call_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.rated_call_details(_logs(spark, data_dir))


def bill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.bill_reconciliation(_logs(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reject_summary(_logs(spark, data_dir))


def revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_tier(billing.rated_call_details(_logs(spark, data_dir)))


def number_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.number_usage(billing.itemised_statements(_logs(spark, data_dir)))


def top_billed_numbers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return reports.top_billed_numbers(number_usage(spark, data_dir), k)


def largest_bills(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return reports.largest_bills(billing.bill_call_logs(_logs(spark, data_dir), on_error="skip").bills, k)


def log_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.log_size_histogram(records.count_log_records(_logs(spark, data_dir)))


def find_out_of_range_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = rate_calls(records.parse_call_records(records.split_call_logs(_logs(spark, data_dir))))
    return reports.find_out_of_range_calls(rated)


def split_call_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.split_call_logs(_logs(spark, data_dir))


def count_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.count_log_records(_logs(spark, data_dir))


def filter_log_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.filter_log_size(_logs(spark, data_dir))


def find_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.find_malformed_records(records.split_call_logs(_logs(spark, data_dir)))


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.reject_report(_logs(spark, data_dir))


def parse_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_call_records(records.split_call_logs(_logs(spark, data_dir)))


def rate_calls_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed call of every log priced on the standard tariff, with its tier."""
    return rate_calls(parse_call_records(spark, data_dir))


def quarantine_call_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validates raw logs: writes accepted logs and the quarantine (reason plus text) tables."""
    out_dir = out_dir or job_dir(spark, "quarantine_call_logs")
    logs = read_table(spark, data_dir, CALL_LOGS)
    validation.check_logs_schema(logs)
    checked = validation.with_verdict(logs.select("log_id", "log_text")).select(
        "log_id", "log_text", "_verdict.*"
    )
    # Each table is one map-only pass over the logs. Nothing is cached: the
    # logs carry their whole text, and validating them again is cheaper than
    # holding them.
    checked.where(F.col("error_code").isNull()).select("log_id", "log_text").write.mode("overwrite").parquet(
        f"{out_dir}/accepted"
    )
    checked.where(F.col("error_code").isNotNull()).select(*validation.REJECT_COLUMNS, "log_text").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/accepted")


def _tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TARIFFS)


def rate_calls_under_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = billing.accepted_rated_calls(_logs(spark, data_dir)).select(*records.CALLS_COLUMNS)
    return rate_calls_under_tariffs_of(calls, _tariffs(spark, data_dir))


def rate_calls_under_tariffs_of(calls: DataFrame, tariffs: DataFrame) -> DataFrame:
    return rating.rate_calls_under_tariffs(calls, tariffs).select("tariff_id", "log_id", "line_no", "phone", "tier", "cents")


def bills_under_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each accepted log would be billed under each tariff: ``tariff_id, log_id, bill_cents``.

    With a tariff table within the shipping bound, every log is billed under
    every tariff in its own row (no shuffle). Otherwise calls are repriced
    and summed per tariff, log and number, then per tariff and log; the
    waived number does not depend on the tariff.
    """
    in_row = billing.bills_under_tariffs(_logs(spark, data_dir), _tariffs(spark, data_dir))
    if in_row is not None:
        return in_row.select("tariff_id", "log_id", "bill_cents")
    return _bills_under_tariffs(rate_calls_under_tariffs(spark, data_dir))


def _bills_under_tariffs(repriced: DataFrame) -> DataFrame:
    per_number = repriced.groupBy("tariff_id", "log_id", "phone").agg(F.sum("cents").alias("cents"))
    return per_number.groupBy("tariff_id", "log_id").agg(
        (F.sum("cents") - F.min_by("cents", "phone")).cast("bigint").alias("bill_cents")
    )


def tariff_revenue_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated and billed revenue of every tariff against the standard tariff's bills.

    Columns: ``tariff_id, tariff_code, n_logs, rated_cents, billed_cents,
    diff_cents, change_ratio``. Each accepted log's standard bill is computed
    in its row and carried along with its bills under every tariff, so the
    logs are read once and the standard total comes out of the same
    aggregation, whose only shuffle carries one partial row per tariff and task.
    """
    per_log = billing.bills_under_tariffs(_logs(spark, data_dir), _tariffs(spark, data_dir))
    if per_log is None:
        per_log = repriced_per_log(spark, data_dir)
    per_tariff = per_log.groupBy("tariff_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_logs"),
        F.sum("rated_cents").cast("bigint").alias("rated_cents"),
        F.sum("bill_cents").cast("bigint").alias("billed_cents"),
        F.sum("standard_cents").cast("bigint").alias("standard_cents"),
    )
    standard = F.coalesce(F.col("standard_cents"), F.lit(0))
    billed = F.coalesce(F.col("billed_cents"), F.lit(0))
    return (
        _tariffs(spark, data_dir)
        .select("tariff_id", "tariff_code")
        .join(per_tariff, "tariff_id", "left")
        .select(
            "tariff_id",
            "tariff_code",
            F.coalesce("n_logs", F.lit(0)).cast("bigint").alias("n_logs"),
            F.coalesce("rated_cents", F.lit(0)).cast("bigint").alias("rated_cents"),
            billed.cast("bigint").alias("billed_cents"),
            (billed - standard).cast("bigint").alias("diff_cents"),
            F.when(standard != 0, (billed - standard) / standard).cast("double").alias("change_ratio"),
        )
    )


def repriced_per_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tariff_id, log_id, rated_cents, bill_cents, standard_cents`` through exploded calls.

    For tariff tables beyond the shipping bound: each accepted log's standard
    bill is computed in its row and carried with its calls through the
    repricing.
    """
    accepted = billing.with_bill(billing.accepted_logs(_logs(spark, data_dir)))
    calls = accepted.select(
        "log_id",
        (F.col("_bill.rated_cents") - F.col("_bill.waived_cents")).alias("_standard_bill"),
        F.posexplode("_lines").alias("_pos", "_line"),
    ).select(
        "log_id",
        "_standard_bill",
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        phone_of("_line").alias("phone"),
        hours_of("_line").alias("hh"),
        minutes_of("_line").alias("mm"),
        seconds_of("_line").alias("ss"),
    )
    repriced = rating.rate_calls_under_tariffs(calls, _tariffs(spark, data_dir))
    per_number = repriced.groupBy("tariff_id", "log_id", "phone").agg(
        F.sum("cents").alias("cents"), F.max("_standard_bill").alias("_standard_bill")
    )
    return per_number.groupBy("tariff_id", "log_id").agg(
        F.sum("cents").alias("rated_cents"),
        (F.sum("cents") - F.min_by("cents", "phone")).alias("bill_cents"),
        F.max("_standard_bill").alias("standard_cents"),
    )


def approx_bill_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from callrate.operators.approximate import approx_bill_percentiles as percentiles

    return percentiles(billing.bill_call_logs(_logs(spark, data_dir), on_error="skip").bills)
