"""Reasons for refusing a log, in the order they are checked.

The first matching reason wins. ``SHORT_LINE`` wins over ``BAD_DURATION``
wherever the two stand in a log, because the dialled number of every line is
read before any duration is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callrate.functions.lines import BAD_DURATION, SHORT_LINE

NULL_LOG = "NULL_LOG"
LOG_SIZE = "LOG_SIZE"
NO_CALLS = "NO_CALLS"

# Error codes in the order they are checked, with the text reported for each.
ERROR_DETAILS = {
    NULL_LOG: "Log is null",
    LOG_SIZE: "Log size out of range",
    NO_CALLS: "Log has no calls",
    SHORT_LINE: "Line %d is too short",
    BAD_DURATION: "Line %d has a bad duration",
}

# Largest number of lines a log may have to be billed.
DEFAULT_MAX_LINES = 100


def size_ok(text: Column, n_lines: Column, max_lines: int | None) -> Column:
    """Size guard: not null, not the empty string, and at most ``max_lines`` lines."""
    ok = text.isNotNull() & (text != "")
    if max_lines is not None:
        ok = ok & (n_lines <= max_lines)
    return ok


def line_detail(code: Column, line_no: Column) -> Column:
    return F.when(code == SHORT_LINE, F.format_string(ERROR_DETAILS[SHORT_LINE], line_no)).when(
        code == BAD_DURATION, F.format_string(ERROR_DETAILS[BAD_DURATION], line_no)
    )


def verdict(text: Column, n_lines: Column, first_short: Column, first_bad: Column, max_lines: int | None) -> Column:
    """``struct(error_code, line_no, detail)`` of one log; every field is null when it is accepted.

    ``first_short`` and ``first_bad`` are the lowest numbers of a short line and
    of a long enough line with a bad duration, null when there is none.
    """
    code = (
        F.when(text.isNull(), F.lit(NULL_LOG))
        .when(~size_ok(text, n_lines, max_lines), F.lit(LOG_SIZE))
        .when(n_lines == 0, F.lit(NO_CALLS))
        .when(first_short.isNotNull(), F.lit(SHORT_LINE))
        .when(first_bad.isNotNull(), F.lit(BAD_DURATION))
    )
    line_no = F.when(code == SHORT_LINE, first_short).when(code == BAD_DURATION, first_bad)
    detail = (
        F.when(code == NULL_LOG, F.lit(ERROR_DETAILS[NULL_LOG]))
        .when(code == LOG_SIZE, F.lit(ERROR_DETAILS[LOG_SIZE]))
        .when(code == NO_CALLS, F.lit(ERROR_DETAILS[NO_CALLS]))
        .otherwise(line_detail(code, line_no))
    )
    return F.struct(code.alias("error_code"), line_no.cast("bigint").alias("line_no"), detail.alias("detail"))
