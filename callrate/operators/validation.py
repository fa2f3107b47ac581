"""Validation of raw logs: the size guard, the reject report and quarantine.

A log is billed all or nothing: a null or empty text, more than ``max_lines``
lines, no lines at all, or one malformed line anywhere (even on the number
that would be waived) refuses the whole log.

Every check runs inside the log's own row on its array of lines, with
``transform`` and ``array_min``, so validating any number of logs is a
map-only job with no shuffle, and a log can never be split from its verdict.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callrate.functions.errors import DEFAULT_MAX_LINES, size_ok, verdict
from callrate.functions.lines import first_line_where, has_bad_duration, is_short, line_count, log_lines

REJECT_COLUMNS = ("log_id", "error_code", "line_no", "detail")
LOGS_SCHEMA = T.StructType(
    [T.StructField("log_id", T.LongType()), T.StructField("log_text", T.StringType())]
)


def with_lines(logs: DataFrame) -> DataFrame:
    """Adds ``_lines`` (the log's lines as an array) and ``n_lines``."""
    return logs.withColumn("_lines", log_lines("log_text")).withColumn("n_lines", line_count("_lines"))


def with_verdict(logs: DataFrame, max_lines: int | None = DEFAULT_MAX_LINES) -> DataFrame:
    """Adds ``_lines``, ``n_lines`` and ``_verdict`` = ``struct(error_code, line_no, detail)``.

    ``_verdict.error_code`` is null exactly when the log is accepted.
    """
    checked = with_lines(logs).withColumns(
        {
            "_first_short": first_line_where("_lines", is_short),
            "_first_bad": first_line_where("_lines", has_bad_duration),
        }
    )
    return checked.withColumn(
        "_verdict",
        verdict(F.col("log_text"), F.col("n_lines"), F.col("_first_short"), F.col("_first_bad"), max_lines),
    ).drop("_first_short", "_first_bad")


def filter_log_size(logs: DataFrame, max_lines: int | None = DEFAULT_MAX_LINES) -> DataFrame:
    """Logs that pass the size guard, unchanged: not null, not empty, at most ``max_lines`` lines.

    A text of line feeds only has 0 lines and passes; line content is not
    checked. ``max_lines=None`` lifts the cap.
    """
    text = F.col("log_text")
    return logs.where(size_ok(text, line_count(log_lines(text)), max_lines))


def reject_report(logs: DataFrame, max_lines: int | None = DEFAULT_MAX_LINES) -> DataFrame:
    """One row per refused log with its first reason: ``log_id, error_code, line_no, detail``."""
    return (
        with_verdict(logs, max_lines)
        .where(F.col("_verdict.error_code").isNotNull())
        .select("log_id", "_verdict.*")
    )


def filter_billable_logs(logs: DataFrame, max_lines: int | None = DEFAULT_MAX_LINES) -> DataFrame:
    """The logs that the reject report does not refuse, unchanged."""
    return with_verdict(logs, max_lines).where(F.col("_verdict.error_code").isNull()).select(*logs.columns)


class Quarantine(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def check_logs_schema(logs: DataFrame) -> None:
    """Raises ``ValueError`` unless ``logs`` has ``log_id bigint`` and ``log_text string``."""
    fields = {f.name: f.dataType for f in logs.schema.fields}
    for want in LOGS_SCHEMA.fields:
        if fields.get(want.name) != want.dataType:
            raise ValueError(
                f"logs need column {want.name} {want.dataType.simpleString()}, "
                f"got {fields.get(want.name).simpleString() if want.name in fields else 'nothing'}"
            )


def quarantine_call_logs(logs: DataFrame, max_lines: int | None = DEFAULT_MAX_LINES) -> Quarantine:
    """Splits logs into billable ones and quarantined ones.

    ``accepted``: ``log_id, log_text`` unchanged. ``quarantined``: the reject
    report's columns plus the original ``log_text``. Every log lands in exactly
    one of the two; both come from one validation pass over the same rows.
    """
    check_logs_schema(logs)
    checked = with_verdict(logs.select("log_id", "log_text"), max_lines)
    accepted = checked.where(F.col("_verdict.error_code").isNull()).select("log_id", "log_text")
    quarantined = checked.where(F.col("_verdict.error_code").isNotNull()).select(
        "log_id", "_verdict.*", "log_text"
    )
    return Quarantine(accepted, quarantined)
