"""From raw logs to lines and typed calls.

Tables (every operator is ``DataFrame -> DataFrame``):

* ``logs``: ``log_id, log_text`` - one row per log;
* ``lines``: ``log_id, line_no, line`` - one row per line, numbered from 1;
* ``malformed``: ``log_id, line_no, error_code``;
* ``calls``: ``log_id, line_no, phone, hh, mm, ss``.

A log lives in one row, so splitting it is a generator over that row: lines
stay in the partition of their log and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callrate.functions.lines import (
    hours_of,
    is_well_formed,
    line_count,
    line_error,
    log_lines,
    minutes_of,
    phone_of,
    seconds_of,
)

LINES_COLUMNS = ("log_id", "line_no", "line")
CALLS_COLUMNS = ("log_id", "line_no", "phone", "hh", "mm", "ss")


def split_call_logs(logs: DataFrame) -> DataFrame:
    """One row per line of every log: ``log_id, line_no, line``.

    Trailing line feeds are dropped, then the text is split at each line feed.
    Leading and inner empty lines stay; ``\\r`` stays part of its line. Null,
    empty and newline-only texts give no rows.
    """
    return logs.select(
        "log_id", F.posexplode(log_lines("log_text")).alias("pos", "line")
    ).select("log_id", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def count_log_records(logs: DataFrame) -> DataFrame:
    """Lines per log, well formed or not, before any size check: ``log_id, n_lines``.

    0 for an empty or newline-only text, null for a null text.
    """
    return logs.select("log_id", line_count(log_lines("log_text")).alias("n_lines"))


def find_malformed_records(lines: DataFrame) -> DataFrame:
    """Every line that cannot be parsed, with its reason: ``log_id, line_no, error_code``.

    ``SHORT_LINE`` below 20 characters, else ``BAD_DURATION`` when a duration
    field is not an ASCII digit, '+' or '-' followed by an ASCII digit.
    """
    return (
        lines.select("log_id", "line_no", line_error("line").alias("error_code"))
        .where(F.col("error_code").isNotNull())
    )


def parse_call_records(lines: DataFrame) -> DataFrame:
    """Typed calls from the well-formed lines: ``log_id, line_no, phone, hh, mm, ss``.

    Malformed lines are skipped here; whether their log is refused is decided
    by validation. Fields keep their sign and are not range checked.
    """
    return lines.where(is_well_formed("line")).select(
        "log_id",
        "line_no",
        phone_of("line").alias("phone"),
        hours_of("line").alias("hh"),
        minutes_of("line").alias("mm"),
        seconds_of("line").alias("ss"),
    )
