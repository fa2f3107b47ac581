"""Billing: totals per number, the waiver, statements and bills.

The bill of a log is the sum of its calls' cents over every dialled number
except one: the number that is smallest in binary code-point order is waived,
whatever its duration, price, count or position. A log with one distinct
number bills 0. Repeated lines all count.

Two shapes of the same computation:

* **In the log's row.** A raw log is one row, so its bill is a fold over its
  array of lines (``aggregate``): one pass keeps the smallest number, that
  number's cents and the total. Billing a table of raw logs is then map-only:
  no shuffle, no skew, and a huge table of logs costs one scan. Statements of
  size-capped logs and bills under every tariff of a small tariff table are
  built in the row as well.
* **Over rows of calls** (``total_by_number`` -> ``rank_numbers`` ->
  ``waive_first_number`` -> ``total_bill``), for logs without a size cap and
  for logs delivered line by line, where one log may span many partitions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callrate.functions.errors import DEFAULT_MAX_LINES
from callrate.functions.lines import hours_of, minutes_of, phone_of, seconds_of
from callrate.functions.pricing import STANDARD_TARIFF, Tariff, call_cents, call_tier
from callrate.operators.validation import REJECT_COLUMNS, with_verdict

BILL_COLUMNS = ("log_id", "bill_cents")
STATEMENT_COLUMNS = ("log_id", "phone", "n_calls", "cents", "phone_rank", "waived", "billed_cents")


class BillingResult(NamedTuple):
    """Bills of accepted logs and the reject report of refused ones."""

    bills: DataFrame
    rejects: DataFrame


# ---------------------------------------------------------------- over rows of calls


def total_by_number(rated: DataFrame) -> DataFrame:
    """Calls and cents per log and dialled number: ``log_id, phone, n_calls, cents``.

    Partial aggregation runs before the shuffle, so a number called very often
    in one log costs one row per task, not one row per call.
    """
    return rated.groupBy("log_id", "phone").agg(
        F.count(F.lit(1)).alias("n_calls"), F.sum("cents").cast("bigint").alias("cents")
    )


def rank_numbers(totals: DataFrame) -> DataFrame:
    """Adds ``phone_rank``: a log's numbers ordered by phone, binary code-point order, from 1."""
    by_phone = Window.partitionBy("log_id").orderBy("phone", "cents")
    return totals.withColumn("phone_rank", F.row_number().over(by_phone).cast("bigint"))


# Characters of a number that name its piece when a log's numbers are ranked in pieces.
PIECE_PREFIX = 7


def rank_numbers_in_pieces(totals: DataFrame, accepted: DataFrame, prefix: int = PIECE_PREFIX) -> DataFrame:
    """``rank_numbers`` for logs of any size, keeping only the logs of ``accepted`` (``log_id``).

    Each log is cut into pieces by the first ``prefix`` characters of the
    number: comparing prefixes first keeps binary code-point order, so a
    number's rank is its position within its piece plus the count of the log's
    numbers in smaller pieces. Those offsets come from one row per piece, where
    logs that are not accepted are dropped too, so numbers are only ever
    shuffled by log and piece.
    """
    pieces = totals.withColumn("_piece", F.substring("phone", 1, prefix))
    in_piece = Window.partitionBy("log_id", "_piece").orderBy("phone")
    earlier = Window.partitionBy("log_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        pieces.groupBy("log_id", "_piece")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(accepted.select("log_id"), "log_id", "left_semi")
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .drop("_n")
    )
    return (
        pieces.withColumn("_local", F.row_number().over(in_piece))
        .join(offsets, ["log_id", "_piece"])
        .withColumn("phone_rank", (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_piece", "_local", "_offset")
    )


def waive_first_number(ranked: DataFrame) -> DataFrame:
    """Adds ``waived`` (rank 1) and ``billed_cents`` (0 when waived).

    The waived row is kept, so a log with one number still has a statement
    line and a bill of 0.
    """
    waived = F.col("phone_rank") == 1
    return ranked.withColumns(
        {"waived": waived, "billed_cents": F.when(waived, F.lit(0).cast("bigint")).otherwise(F.col("cents"))}
    )


def total_bill(statement: DataFrame) -> DataFrame:
    """Sum of billed cents per log: ``log_id, bill_cents``."""
    return statement.groupBy("log_id").agg(F.sum("billed_cents").cast("bigint").alias("bill_cents"))


def bills_from_totals(totals: DataFrame) -> DataFrame:
    """Bills from per-number totals without a window: total minus the smallest number's cents.

    Both aggregates combine partially before the shuffle on ``log_id``, so a
    log with very many numbers never has to be sorted in one task.
    """
    return totals.groupBy("log_id").agg(
        (F.sum("cents") - F.min_by("cents", "phone")).cast("bigint").alias("bill_cents")
    )


# ---------------------------------------------------------------- inside a log's row


def _priced_lines(lines: Column, tariff: Tariff) -> Column:
    """``array<struct<phone, cents>>`` of a log's (well-formed) lines."""
    return F.transform(
        lines,
        lambda line: F.struct(
            phone_of(line).alias("phone"),
            call_cents(hours_of(line), minutes_of(line), seconds_of(line), tariff).alias("cents"),
        ),
    )


def _fold_bill(priced: Column) -> Column:
    """One pass over priced lines: ``struct(waived_phone, waived_cents, rated_cents)``."""
    zero = F.lit(0).cast("bigint")
    start = F.struct(
        F.lit(None).cast("string").alias("waived_phone"), zero.alias("waived_cents"), zero.alias("rated_cents")
    )

    def step(acc: Column, call: Column) -> Column:
        smaller = acc["waived_phone"].isNull() | (call["phone"] < acc["waived_phone"])
        return F.struct(
            F.when(smaller, call["phone"]).otherwise(acc["waived_phone"]).alias("waived_phone"),
            F.when(smaller, call["cents"])
            .when(call["phone"] == acc["waived_phone"], acc["waived_cents"] + call["cents"])
            .otherwise(acc["waived_cents"])
            .alias("waived_cents"),
            (acc["rated_cents"] + call["cents"]).alias("rated_cents"),
        )

    return F.aggregate(priced, start, step)


def with_bill(accepted: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Adds ``_bill`` = ``struct(waived_phone, waived_cents, rated_cents)`` to rows with ``_lines``."""
    return accepted.withColumn("_priced", _priced_lines(F.col("_lines"), tariff)).withColumn(
        "_bill", _fold_bill(F.col("_priced"))
    )


def _checked(logs: DataFrame, max_lines: int | None) -> DataFrame:
    return with_verdict(logs.select("log_id", "log_text"), max_lines)


def _accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("_verdict.error_code").isNull())


def accepted_logs(logs: DataFrame, max_lines: int | None = DEFAULT_MAX_LINES) -> DataFrame:
    """The logs the reject report does not refuse, with their ``_lines`` array and ``n_lines``."""
    return _accepted(_checked(logs, max_lines))


def _refused(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("_verdict.error_code").isNotNull()).select("log_id", "_verdict.*")


def bill_call_logs(
    logs: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    max_lines: int | None = DEFAULT_MAX_LINES,
    on_error: str = "fail",
) -> BillingResult:
    """Raw logs to bills: ``bills`` (``log_id, bill_cents``) and ``rejects`` (reject report).

    ``on_error="fail"`` (the default: a run refuses a bad log outright) makes any action on ``bills`` fail on the first refused
    log it meets, with an error naming that log and its code; since the
    failure aborts the job, a write of ``bills`` leaves no partial output
    behind. ``on_error="skip"`` bills the accepted logs and leaves refused
    ones to ``rejects``.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    checked = _checked(logs, max_lines)
    if on_error == "fail":
        code = F.col("_verdict.error_code")
        message = F.format_string("log %s refused: %s", F.col("log_id").cast("string"), code)
        checked = checked.where(F.when(code.isNull(), F.lit(True)).otherwise(F.raise_error(message)))
    bills = with_bill(_accepted(checked), tariff).select(
        "log_id", (F.col("_bill.rated_cents") - F.col("_bill.waived_cents")).alias("bill_cents")
    )
    return BillingResult(bills, _refused(_checked(logs, max_lines)).select(*REJECT_COLUMNS))


def bill_reconciliation(
    logs: DataFrame, tariff: Tariff = STANDARD_TARIFF, max_lines: int | None = DEFAULT_MAX_LINES
) -> DataFrame:
    """Per accepted log: ``n_calls, n_numbers, rated_cents, waived_phone, waived_cents, bill_cents``.

    ``rated_cents = waived_cents + bill_cents`` by construction; all in the log's row.
    """
    billed = with_bill(_accepted(_checked(logs, max_lines)), tariff)
    return billed.select(
        "log_id",
        F.col("n_lines").alias("n_calls"),
        F.size(F.array_distinct(F.transform("_priced", lambda c: c["phone"]))).cast("bigint").alias("n_numbers"),
        F.col("_bill.rated_cents").alias("rated_cents"),
        F.col("_bill.waived_phone").alias("waived_phone"),
        F.col("_bill.waived_cents").alias("waived_cents"),
        (F.col("_bill.rated_cents") - F.col("_bill.waived_cents")).alias("bill_cents"),
    )


def rated_call_details(
    logs: DataFrame, tariff: Tariff = STANDARD_TARIFF, max_lines: int | None = DEFAULT_MAX_LINES
) -> DataFrame:
    """Every call of every accepted log with its tier, cents, ``waived`` and ``billed_cents``.

    The waived number is found in the log's row before its lines are exploded,
    so marking waived calls needs no join and no shuffle.
    """
    accepted = _accepted(_checked(logs, max_lines)).withColumn(
        "_waived_phone", F.array_min(F.transform("_lines", phone_of))
    )
    calls = accepted.select(
        "log_id", "_waived_phone", F.posexplode("_lines").alias("_pos", "_line")
    ).select(
        "log_id",
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        phone_of("_line").alias("phone"),
        hours_of("_line").alias("hh"),
        minutes_of("_line").alias("mm"),
        seconds_of("_line").alias("ss"),
        "_waived_phone",
    )
    hh, mm, ss = F.col("hh"), F.col("mm"), F.col("ss")
    waived = F.col("phone") == F.col("_waived_phone")
    return calls.select(
        "log_id",
        "line_no",
        "phone",
        "hh",
        "mm",
        "ss",
        call_tier(mm, tariff).alias("tier"),
        call_cents(hh, mm, ss, tariff).alias("cents"),
        waived.alias("waived"),
    ).withColumn("billed_cents", F.when(F.col("waived"), F.lit(0).cast("bigint")).otherwise(F.col("cents")))


def accepted_rated_calls(
    logs: DataFrame, tariff: Tariff = STANDARD_TARIFF, max_lines: int | None = DEFAULT_MAX_LINES
) -> DataFrame:
    """``rate_calls`` rows of the accepted logs only."""
    return rated_call_details(logs, tariff, max_lines).drop("waived", "billed_cents")


# Largest size cap under which a log's statement is built inside its row. The
# work there grows with lines times distinct numbers, so it is kept for capped logs.
IN_ROW_STATEMENT_MAX_LINES = 1000


def _statement_in_row(priced: Column) -> Column:
    """``array<struct<phone, n_calls, cents, phone_rank>>`` of a log, numbers in code-point order."""
    numbers = F.array_sort(F.array_distinct(F.transform(priced, lambda c: c["phone"])))
    zero = F.lit(0).cast("bigint")

    def line(phone: Column, i: Column) -> Column:
        calls = F.filter(priced, lambda c: c["phone"] == phone)
        return F.struct(
            phone.alias("phone"),
            F.size(calls).cast("bigint").alias("n_calls"),
            F.aggregate(calls, zero, lambda acc, c: acc + c["cents"]).alias("cents"),
            (i + 1).cast("bigint").alias("phone_rank"),
        )

    return F.transform(numbers, line)


def itemised_statements(
    logs: DataFrame, tariff: Tariff = STANDARD_TARIFF, max_lines: int | None = DEFAULT_MAX_LINES
) -> DataFrame:
    """One line per accepted log and dialled number (see ``STATEMENT_COLUMNS``).

    With a size cap, a log's statement is built in its row (sorted distinct
    numbers, then their calls and cents) and exploded: no shuffle at all.
    Without a cap, calls are exploded and go through ``statement_from_rated``.
    """
    if max_lines is None or max_lines > IN_ROW_STATEMENT_MAX_LINES:
        return statement_from_rated(accepted_rated_calls(logs, tariff, max_lines))
    priced = _accepted(_checked(logs, max_lines)).withColumn("_priced", _priced_lines(F.col("_lines"), tariff))
    lines = priced.select("log_id", F.inline(_statement_in_row(F.col("_priced"))))
    return waive_first_number(lines).select(*STATEMENT_COLUMNS)


def statement_from_rated(rated: DataFrame) -> DataFrame:
    """``total_by_number`` -> ``rank_numbers`` -> ``waive_first_number`` over rated calls."""
    return waive_first_number(rank_numbers(total_by_number(rated))).select(*STATEMENT_COLUMNS)


def bills_under_tariffs(
    logs: DataFrame, tariffs: DataFrame, max_lines: int | None = DEFAULT_MAX_LINES
) -> DataFrame | None:
    """Each accepted log's bill under every tariff: ``tariff_id, log_id, rated_cents, bill_cents, standard_cents``.

    The waived number does not depend on the tariff. When the tariff table is
    within the shipping bound, each accepted log is expanded under every
    tariff and its lines are priced and folded in its row, so this is
    map-only; ``standard_cents`` is the log's bill on the standard tariff,
    carried along for comparisons. Returns None for a larger tariff table;
    callers then reprice exploded calls instead.
    """
    from callrate.functions.pricing import TARIFF_COLUMNS
    from callrate.operators.rating import tariff_literals

    table = tariff_literals(tariffs.select("tariff_id", *TARIFF_COLUMNS))
    if table is None:
        return None
    accepted = with_bill(_accepted(_checked(logs, max_lines))).select(
        "log_id",
        "_lines",
        (F.col("_bill.rated_cents") - F.col("_bill.waived_cents")).alias("standard_cents"),
        F.explode(table).alias("_t"),
    )
    rates = tuple(F.col("_t")[c] for c in TARIFF_COLUMNS)
    billed = accepted.withColumn("_priced", _priced_lines(F.col("_lines"), rates)).withColumn(
        "_bill", _fold_bill(F.col("_priced"))
    )
    return billed.select(
        F.col("_t.tariff_id").alias("tariff_id"),
        "log_id",
        F.col("_bill.rated_cents").alias("rated_cents"),
        (F.col("_bill.rated_cents") - F.col("_bill.waived_cents")).alias("bill_cents"),
        "standard_cents",
    )
