"""Reports over billed and refused logs.

All of them are aggregations with partial (map-side) combining, so a hot key
(a number dialled from a third of all logs, say) costs one row per task
before the shuffle. Top-k reports use ``orderBy().limit()``, which Spark
plans as a per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callrate.functions.errors import DEFAULT_MAX_LINES
from callrate.functions.lines import is_standard_phone
from callrate.functions.pricing import STANDARD_TARIFF, Tariff
from callrate.operators.billing import with_bill
from callrate.operators.validation import with_verdict

BILLED = "billed"
REFUSED = "refused"


def log_outcomes(
    logs: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    max_lines: int | None = DEFAULT_MAX_LINES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per log: ``log_id, status, bill_cents, error_code, line_no, detail, n_lines``.

    ``status`` is ``billed`` or ``refused``; the bill or the reason is null on
    the other side. Validation and billing run in the log's row, in one pass.
    Columns named in ``keep`` are carried through after these.
    """
    refused = F.col("_verdict.error_code").isNotNull()
    billed = with_bill(with_verdict(logs.select("log_id", "log_text", *keep), max_lines), tariff)
    return billed.select(
        "log_id",
        F.when(refused, F.lit(REFUSED)).otherwise(F.lit(BILLED)).alias("status"),
        F.when(~refused, F.col("_bill.rated_cents") - F.col("_bill.waived_cents")).alias("bill_cents"),
        F.col("_verdict.error_code").alias("error_code"),
        F.col("_verdict.line_no").alias("line_no"),
        F.col("_verdict.detail").alias("detail"),
        "n_lines",
        *keep,
    )


def reject_summary(logs: DataFrame, max_lines: int | None = DEFAULT_MAX_LINES) -> DataFrame:
    """Refused logs per reason: ``error_code, n_logs, share`` (share of all logs).

    Accepted logs are counted in the same aggregation under a null code, so
    the logs are scanned once; the denominator is a sum over the at most six
    resulting rows.
    """
    counts = (
        with_verdict(logs.select("log_id", "log_text"), max_lines)
        .groupBy(F.col("_verdict.error_code").alias("error_code"))
        .agg(F.count(F.lit(1)).alias("n_logs"))
    )
    return share_of_all(counts)


def share_of_all(counts: DataFrame) -> DataFrame:
    """From ``error_code, n_logs`` rows (accepted under a null code): refused codes with their share.

    The window runs over one row per code, a handful of rows whatever the data size.
    """
    all_codes = Window.partitionBy()
    return (
        counts.withColumn("share", (F.col("n_logs") / F.sum("n_logs").over(all_codes)).cast("double"))
        .where(F.col("error_code").isNotNull())
        .select("error_code", F.col("n_logs").cast("bigint"), "share")
    )


def revenue_by_tier(details: DataFrame) -> DataFrame:
    """From rated call details: ``tier, n_calls, rated_cents, billed_cents``."""
    return details.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum("cents").cast("bigint").alias("rated_cents"),
        F.sum("billed_cents").cast("bigint").alias("billed_cents"),
    )


def number_usage(statement: DataFrame) -> DataFrame:
    """Per dialled number: ``phone, n_logs, n_calls, rated_cents, billed_cents, n_logs_waived``.

    Built from statement lines (one per log and number), so counting logs
    needs no distinct aggregate; the aggregation per number combines
    partially before its shuffle, so a number dialled from a third of all
    logs costs one row per task.
    """
    per_log = statement.select(
        "log_id",
        "phone",
        "n_calls",
        F.col("cents").alias("rated_cents"),
        "billed_cents",
        F.col("waived").cast("int").alias("waived"),
    )
    return per_log.groupBy("phone").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_logs"),
        F.sum("n_calls").cast("bigint").alias("n_calls"),
        F.sum("rated_cents").cast("bigint").alias("rated_cents"),
        F.sum("billed_cents").cast("bigint").alias("billed_cents"),
        F.sum("waived").cast("bigint").alias("n_logs_waived"),
    )


def top_k(df: DataFrame, k: int, order: list[Column], columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` from 1; all rows if fewer than ``k``.

    The limit is the feature: Spark keeps k rows per partition and merges
    them, and only those k rows reach the ranking window.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), *columns)


def top_billed_numbers(usage: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` numbers with the most billed cents, ties by phone: ``rank, phone, billed_cents, n_calls``."""
    return top_k(usage, k, [F.col("billed_cents").desc(), F.col("phone").asc()], ["phone", "billed_cents", "n_calls"])


def largest_bills(bills: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest bills, ties by log id: ``rank, log_id, bill_cents``."""
    return top_k(bills, k, [F.col("bill_cents").desc(), F.col("log_id").asc()], ["log_id", "bill_cents"])


def log_size_histogram(sizes: DataFrame, max_lines: int | None = DEFAULT_MAX_LINES) -> DataFrame:
    """Logs per line count: ``n_lines, n_logs, over_cap``; null texts form the null row."""
    cap = F.lit(max_lines if max_lines is not None else 2**62)
    return (
        sizes.groupBy("n_lines")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_logs"))
        .withColumn("over_cap", F.col("n_lines") > cap)
    )


def find_out_of_range_calls(rated: DataFrame) -> DataFrame:
    """Priced calls whose fields or number look wrong: adds ``field_out_of_range, odd_number``.

    A field is out of range when ``hh < 0`` or ``mm`` or ``ss`` is outside
    0-59; a number is odd unless it is ``ddd-ddd-ddd`` in ASCII digits.
    """
    out_of_range = (F.col("hh") < 0) | ~F.col("mm").between(0, 59) | ~F.col("ss").between(0, 59)
    flagged = rated.select(
        "log_id",
        "line_no",
        "phone",
        "hh",
        "mm",
        "ss",
        "cents",
        out_of_range.alias("field_out_of_range"),
        (~is_standard_phone("phone")).alias("odd_number"),
    )
    return flagged.where(F.col("field_out_of_range") | F.col("odd_number"))
