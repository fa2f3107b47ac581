"""Large logs delivered line by line (``log_id, line_no, line``), with no size cap.

Here one log can span many files and partitions and may hold a large share
of all rows, so nothing groups a whole log's lines in one task. Sums
combine partially before they are shuffled:

1. ``dedupe_call_lines`` - one row per ``(log_id, line_no)``; shuffled in
   pieces of consecutive lines, so a huge log spreads over all tasks;
2. ``number_totals`` - per ``(log_id, phone)``, where malformed lines are
   kept under a null phone with the lowest short and bad line numbers;
3. ``log_summary`` - per ``log_id``: calls, the smallest number's cents
   (``min`` of a ``(phone, cents)`` struct), the total and the first error.

A huge log therefore costs one partial row per task when it is summed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callrate.functions.errors import line_detail
from callrate.functions.lines import BAD_DURATION, SHORT_LINE, hours_of, line_error, minutes_of, phone_of, seconds_of
from callrate.functions.pricing import STANDARD_TARIFF, Tariff, call_cents, call_tier
from callrate.operators.billing import rank_numbers_in_pieces, waive_first_number
from callrate.operators.rating import rate_calls_under_tariffs
from callrate.operators.records import LINES_COLUMNS, find_malformed_records

REJECT_COLUMNS = ("log_id", "error_code", "line_no", "detail")

# Consecutive lines of a log that go to one task together: few enough for a huge log to spread over all tasks.
LINES_PER_PIECE = 1_000


def piece_of(line_no: str) -> Column:
    return F.floor(F.col(line_no) / LINES_PER_PIECE)


def dedupe_call_lines(call_lines: DataFrame) -> DataFrame:
    """One row per distinct ``(log_id, line_no)``; repeated deliveries are copies, so any one is kept.

    Lines are shuffled in pieces of a log, not one by one, so that later sums
    per number or log find most of their lines in one task.
    """
    piece = piece_of("line_no")
    lines = call_lines.select(*LINES_COLUMNS).repartition("log_id", piece).withColumn("_piece", piece)
    return lines.dropDuplicates(["log_id", "_piece", "line_no"]).drop("_piece")


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines of deduplicated line-fed logs: ``log_id, line_no, error_code``."""
    return find_malformed_records(lines)


def rated_lines(lines: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Every line with ``error``; well-formed lines also get ``phone, tier, cents``."""
    err = line_error("line")
    ok = err.isNull()
    hh, mm, ss = hours_of("line"), minutes_of("line"), seconds_of("line")
    return lines.select(
        "log_id",
        "line_no",
        err.alias("error"),
        F.when(ok, phone_of("line")).alias("phone"),
        F.when(ok, call_tier(mm, tariff)).alias("tier"),
        F.when(ok, call_cents(hh, mm, ss, tariff)).alias("cents"),
    )


def number_totals(lines: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Per ``(log_id, phone)``: ``n_lines, cents, first_short, first_bad``.

    Malformed lines are grouped under a null phone, so one aggregation serves
    bills, rejects and the per-log counts.
    """
    rated = rated_lines(lines, tariff)
    return rated.groupBy("log_id", "phone").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("cents").cast("bigint").alias("cents"),
        F.min(F.when(F.col("error") == SHORT_LINE, F.col("line_no"))).alias("first_short"),
        F.min(F.when(F.col("error") == BAD_DURATION, F.col("line_no"))).alias("first_bad"),
    )


def log_summary(totals: DataFrame) -> DataFrame:
    """Per log: lines, malformed lines, numbers, calls, waived number, bill and the first error."""
    is_call = F.col("phone").isNotNull()
    per_log = totals.groupBy("log_id").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum(F.when(~is_call, F.col("n_lines")).otherwise(0)).cast("bigint").alias("n_malformed"),
        F.count("phone").cast("bigint").alias("n_numbers"),
        F.sum(F.when(is_call, F.col("n_lines")).otherwise(0)).cast("bigint").alias("n_calls"),
        F.sum("cents").cast("bigint").alias("rated_cents"),
        F.min(F.when(is_call, F.struct("phone", "cents"))).alias("waived"),
        F.min("first_short").alias("first_short"),
        F.min("first_bad").alias("first_bad"),
    )
    code = F.when(F.col("first_short").isNotNull(), F.lit(SHORT_LINE)).when(
        F.col("first_bad").isNotNull(), F.lit(BAD_DURATION)
    )
    line_no = F.when(F.col("first_short").isNotNull(), F.col("first_short")).otherwise(F.col("first_bad"))
    return per_log.select(
        "log_id",
        "n_lines",
        "n_malformed",
        "n_numbers",
        "n_calls",
        F.col("waived.phone").alias("waived_phone"),
        (F.coalesce("rated_cents", F.lit(0)) - F.coalesce("waived.cents", F.lit(0))).cast("bigint").alias("bill_cents"),
        code.alias("error_code"),
        line_no.cast("bigint").alias("line_no"),
        line_detail(code, line_no).alias("detail"),
    )


class LineBilling(NamedTuple):
    bills: DataFrame
    rejects: DataFrame


def bill_call_lines(lines: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> LineBilling:
    """Bills (``log_id, n_calls, bill_cents``) and rejects of deduplicated line-fed logs.

    A log is refused when any of its lines is malformed (``SHORT_LINE`` wins
    over ``BAD_DURATION``, lowest line number of the winning code); every log
    is in exactly one of the two outputs.
    """
    summary = log_summary(number_totals(lines, tariff))
    bills = summary.where(F.col("error_code").isNull()).select("log_id", "n_calls", "bill_cents")
    rejects = summary.where(F.col("error_code").isNotNull()).select(*REJECT_COLUMNS)
    return LineBilling(bills, rejects)


def reject_report_lines(lines: DataFrame) -> DataFrame:
    """One row per line-fed log refused for a malformed line: ``log_id, error_code, line_no, detail``."""
    return bill_call_lines(lines).rejects


def distinct_numbers_per_log(lines: DataFrame) -> DataFrame:
    """Per line-fed log: ``n_lines, n_malformed, n_numbers`` (distinct well-formed numbers)."""
    return log_summary(number_totals(lines)).select("log_id", "n_lines", "n_malformed", "n_numbers")


def statement_call_lines(lines: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Itemised statement lines of accepted line-fed logs (see ``statement_from_totals``)."""
    return statement_from_totals(number_totals(lines, tariff))


def statement_from_totals(totals: DataFrame) -> DataFrame:
    """Statement lines from ``number_totals`` rows.

    Ranking sorts one row per distinct number, in pieces of a log
    (``rank_numbers_in_pieces``), never its lines. ``totals`` is read several
    times, so a job that runs this once should store it first
    (``session.materialize``).
    """
    accepted = log_summary(totals).where(F.col("error_code").isNull()).select("log_id")
    statement = waive_first_number(rank_numbers_in_pieces(called_numbers(totals), accepted))
    return statement.select("log_id", "phone", "n_calls", "cents", "phone_rank", "waived", "billed_cents")


def called_numbers(totals: DataFrame) -> DataFrame:
    """The ``number_totals`` rows of dialled numbers: ``log_id, phone, n_calls, cents``."""
    return totals.where(F.col("phone").isNotNull()).select(
        "log_id", "phone", F.col("n_lines").cast("bigint").alias("n_calls"), "cents"
    )


def totals_by_number_lines(lines: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Running usage per line-fed log and number, with no waiver: ``log_id, phone, n_calls, cents``.

    Logs that would be refused are included.
    """
    return called_numbers(number_totals(lines, tariff))


def reject_summary_lines(lines: DataFrame) -> DataFrame:
    """Refused line-fed logs per reason: ``error_code, n_logs, share`` (share of all line-fed logs).

    One aggregation over the per-log summary counts accepted logs under a null
    code as well, so the lines are processed once.
    """
    from callrate.operators.reports import share_of_all

    counts = log_summary(number_totals(lines)).groupBy("error_code").agg(F.count(F.lit(1)).alias("n_logs"))
    return share_of_all(counts)


def accepted_numbers(totals: DataFrame) -> DataFrame:
    """``log_id, phone, n_calls, cents, waived`` of accepted line-fed logs, from ``number_totals`` rows.

    The waived number is the smallest one, which the per-log summary has
    already, so nothing is ranked.
    """
    accepted = log_summary(totals).where(F.col("error_code").isNull()).select("log_id", "waived_phone")
    numbers = called_numbers(totals).join(accepted, "log_id")
    return numbers.withColumn("waived", F.col("phone") == F.col("waived_phone")).drop("waived_phone")


def usage_per_number(numbers: DataFrame) -> DataFrame:
    """Sums ``accepted_numbers`` rows per phone: ``phone, n_logs, n_calls, rated_cents, billed_cents, n_logs_waived``.

    A number dialled from a third of all logs costs one partial row per task.
    """
    return numbers.groupBy("phone").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_logs"),
        F.sum("n_calls").cast("bigint").alias("n_calls"),
        F.sum("cents").cast("bigint").alias("rated_cents"),
        F.sum(F.when(F.col("waived"), 0).otherwise(F.col("cents"))).cast("bigint").alias("billed_cents"),
        F.sum(F.col("waived").cast("int")).cast("bigint").alias("n_logs_waived"),
    )


def number_usage_lines(lines: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Per dialled number across accepted line-fed logs (see ``usage_per_number``)."""
    return usage_per_number(accepted_numbers(number_totals(lines, tariff)))


def _piece_sums_under_tariffs(lines: DataFrame, tariffs: DataFrame) -> DataFrame:
    """What the lines of each piece of a log cost under each tariff, in all and for the piece's smallest number.

    Columns: ``tariff_id, log_id, phone, refused, cents, standard, phone_cents,
    phone_standard``. Lines that are partitioned by log or by piece, as
    deduplication leaves them, are summed where they are.
    """
    ok = line_error("line").isNull()
    hh, mm, ss = hours_of("line"), minutes_of("line"), seconds_of("line")
    # Lines without a log are refused below, not filtered out: with a filter, Spark would shuffle texts by log once more.
    calls = lines.select(
        "log_id",
        piece_of("line_no").alias("piece"),
        F.when(ok, phone_of("line")).alias("phone"),
        F.when(ok, hh).alias("hh"),
        F.when(ok, mm).alias("mm"),
        F.when(ok, ss).alias("ss"),
        F.when(ok, call_cents(hh, mm, ss, STANDARD_TARIFF)).alias("standard"),
    )
    per_number = rate_calls_under_tariffs(calls, tariffs).groupBy("tariff_id", "log_id", "piece", "phone").agg(
        F.sum("cents").alias("cents"), F.sum("standard").alias("standard")
    )
    smallest = F.min(F.when(F.col("phone").isNotNull(), F.struct("phone", "cents", "standard")))
    per_piece = per_number.groupBy("tariff_id", "log_id", "piece").agg(
        F.max(F.col("phone").isNull() | F.col("log_id").isNull()).alias("refused"),
        F.sum("cents").alias("cents"),
        F.sum("standard").alias("standard"),
        smallest.alias("smallest"),
    )
    return per_piece.select(
        "tariff_id",
        "log_id",
        "smallest.phone",
        "refused",
        "cents",
        "standard",
        F.col("smallest.cents").alias("phone_cents"),
        F.col("smallest.standard").alias("phone_standard"),
    )


def line_bills_under_tariffs(lines: DataFrame, tariffs: DataFrame, *more_lines: DataFrame) -> DataFrame:
    """Each accepted line-fed log under each tariff: ``tariff_id, log_id, rated_cents, bill_cents, standard_cents``.

    Every line is expanded under every tariff of the checked tariff table and
    summed in its piece of the log. The smallest number of a log is also that of
    each piece it occurs in, so a row per piece is all that is shuffled. A log
    with a malformed line is dropped. ``standard_cents`` is the log's bill on the
    standard tariff, carried along for comparisons. ``more_lines`` are further
    tables of lines, kept apart since each is partitioned in its own way.
    """
    pieces = _piece_sums_under_tariffs(lines, tariffs)
    for more in more_lines:
        pieces = pieces.unionByName(_piece_sums_under_tariffs(more, tariffs))
    sums = ["cents", "standard", "phone_cents", "phone_standard"]
    per_number = pieces.repartition("tariff_id", "log_id").groupBy("tariff_id", "log_id", "phone").agg(
        F.max("refused").alias("refused"), *[F.sum(c).alias(c) for c in sums]
    )
    waived = F.min(F.when(F.col("phone").isNotNull(), F.struct("phone", "phone_cents", "phone_standard")))
    per_log = per_number.groupBy("tariff_id", "log_id").agg(
        F.max("refused").alias("refused"), F.sum("cents").alias("cents"), F.sum("standard").alias("standard"), waived.alias("waived")
    )
    return per_log.where(~F.col("refused")).select(
        "tariff_id",
        "log_id",
        F.col("cents").alias("rated_cents"),
        (F.col("cents") - F.col("waived.phone_cents")).alias("bill_cents"),
        (F.col("standard") - F.col("waived.phone_standard")).alias("standard_cents"),
    )


def bills_under_tariffs_lines(lines: DataFrame, tariffs: DataFrame) -> DataFrame:
    """What each accepted line-fed log would be billed under each tariff: ``tariff_id, log_id, bill_cents``."""
    return line_bills_under_tariffs(lines, tariffs).select("tariff_id", "log_id", "bill_cents")


def tariff_revenue_comparison_lines(lines: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Revenue of every tariff over accepted line-fed logs against their standard bills.

    Columns: ``tariff_id, tariff_code, n_logs, rated_cents, billed_cents,
    diff_cents, change_ratio``. The standard total is the sum of the same logs'
    bills on the standard tariff; ``change_ratio`` is null when that total is 0.
    """
    per_tariff = (
        line_bills_under_tariffs(lines, tariffs)
        .groupBy("tariff_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_logs"),
            F.sum("rated_cents").cast("bigint").alias("rated_cents"),
            F.sum("bill_cents").cast("bigint").alias("billed_cents"),
            F.sum("standard_cents").cast("bigint").alias("standard_cents"),
        )
    )
    standard = F.coalesce(F.col("standard_cents"), F.lit(0))
    billed = F.coalesce(F.col("billed_cents"), F.lit(0))
    return (
        tariffs.select("tariff_id", "tariff_code")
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
