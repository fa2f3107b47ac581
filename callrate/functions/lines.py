"""Column expressions that read raw call logs and call lines.

A call line is positional text. Characters 1-2, 4-5 and 7-8 hold hours,
minutes and seconds, and characters 10-20 hold the dialled number. Characters
3, 6, 9 and anything after character 20 carry no meaning and are never
checked. Characters are Unicode code points, which is also what Spark's
``length`` and ``substring`` count.

Everything here is a built-in Spark expression, so it runs inside the JVM and
inside whole-stage code generation; no row ever reaches a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lines of a log are separated by a line feed; a carriage return stays part of its line.
LINE_SEPARATOR = "\n"
# A line shorter than this many characters cannot hold a call.
MIN_LINE_LENGTH = 20
# 1-based positions of the duration fields (hours, minutes, seconds), each two characters long.
HOURS_AT, MINUTES_AT, SECONDS_AT, FIELD_LENGTH = 1, 4, 7, 2
# 1-based position and length of the dialled number.
PHONE_AT, PHONE_LENGTH = 10, 11
# Each duration field is an ASCII digit, '+' or '-', followed by an ASCII digit.
# '(?s)' lets the free separator characters be anything, a carriage return included.
WELL_FORMED_DURATIONS = "(?s)^[0-9+-][0-9].[0-9+-][0-9].[0-9+-][0-9]"
# Strict shape of a phone number as printed on bills: ddd-ddd-ddd in ASCII digits.
STANDARD_PHONE = "^[0-9]{3}-[0-9]{3}-[0-9]{3}$"

SHORT_LINE = "SHORT_LINE"
BAD_DURATION = "BAD_DURATION"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_lines(text: Column | str) -> Column:
    """The lines of a log as ``array<string>``.

    Every line feed at the very end of the text is dropped, then the rest is
    split at each line feed. Leading and inner empty lines stay. An empty text
    or a text of line feeds only gives an empty array; a null text gives null.
    """
    trimmed = F.rtrim(_col(text), F.lit(LINE_SEPARATOR))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, LINE_SEPARATOR, -1)
    )


def line_count(lines: Column | str) -> Column:
    """Number of lines as ``bigint``; null for a null log."""
    return F.size(_col(lines)).cast("bigint")


def is_short(line: Column | str) -> Column:
    return F.length(_col(line)) < MIN_LINE_LENGTH


def has_bad_duration(line: Column | str) -> Column:
    """True when a line long enough to hold a call has a malformed duration field."""
    line = _col(line)
    return ~is_short(line) & ~line.rlike(WELL_FORMED_DURATIONS)


def line_error(line: Column | str) -> Column:
    """``SHORT_LINE``, ``BAD_DURATION`` or null for a well-formed line."""
    line = _col(line)
    return F.when(is_short(line), F.lit(SHORT_LINE)).when(
        ~line.rlike(WELL_FORMED_DURATIONS), F.lit(BAD_DURATION)
    )


def is_well_formed(line: Column | str) -> Column:
    line = _col(line)
    return ~is_short(line) & line.rlike(WELL_FORMED_DURATIONS)


def _field(line: Column, at: int) -> Column:
    # try_cast, never cast: Catalyst may evaluate a projection ahead of the
    # filter that guards it, and ANSI mode would turn a bad field into an error.
    return F.substring(line, at, FIELD_LENGTH).try_cast("int")


def hours_of(line: Column | str) -> Column:
    return _field(_col(line), HOURS_AT)


def minutes_of(line: Column | str) -> Column:
    return _field(_col(line), MINUTES_AT)


def seconds_of(line: Column | str) -> Column:
    return _field(_col(line), SECONDS_AT)


def phone_of(line: Column | str) -> Column:
    """The dialled number exactly as written: case, spaces and Unicode kept."""
    return F.substring(_col(line), PHONE_AT, PHONE_LENGTH)


def is_standard_phone(phone: Column | str) -> Column:
    return _col(phone).rlike(STANDARD_PHONE)


def first_line_where(lines: Column | str, predicate) -> Column:
    """Lowest 1-based line number whose line satisfies ``predicate``, else null.

    Runs inside the log's row (``array_min`` skips nulls), so finding the first
    bad line of a log needs neither an explode nor a shuffle.
    """
    return F.array_min(
        F.transform(_col(lines), lambda line, i: F.when(predicate(line), (i + 1).cast("bigint")))
    )
