"""The delivery feed of complete logs: ``delivery_id, log_id, sent_at, received_at, log_text``.

Switches deliver at least once, resend logs and send corrected versions, and
deliveries may arrive late. The version order of a log is ``(sent_at,
delivery_id)``; arrival order and file order never decide which version is
current. Taking the maximum of a ``(sent_at, delivery_id, ...)`` struct is
idempotent and order-free, so repeats and late arrivals cannot move it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callrate.operators import reports

FEED_COLUMNS = ("delivery_id", "log_id", "sent_at", "received_at", "log_text")


def dedupe_log_feed(feed: DataFrame) -> DataFrame:
    """Each delivery once. Copies are equal in every column, so any copy is kept."""
    return feed.select(*FEED_COLUMNS).dropDuplicates(["delivery_id"])


def version_key() -> F.Column:
    return F.struct(F.col("sent_at"), F.col("delivery_id"))


def latest_feed_versions(feed: DataFrame) -> DataFrame:
    """The current version of every log with ``n_versions`` (distinct deliveries).

    Columns: ``log_id, delivery_id, sent_at, received_at, log_text, n_versions``.
    The current delivery has the latest ``sent_at``, then the larger id. Copies
    share their ``log_id``, so one shuffle by log serves both steps.
    """
    current = F.max(F.struct("sent_at", "delivery_id", "received_at", "log_text")).alias("current")
    return (
        feed.select(*FEED_COLUMNS)
        .repartition("log_id")
        .dropDuplicates(["log_id", "delivery_id"])
        .groupBy("log_id")
        .agg(current, F.count(F.lit(1)).cast("bigint").alias("n_versions"))
        .select(
            "log_id",
            "current.delivery_id",
            "current.sent_at",
            "current.received_at",
            "current.log_text",
            "n_versions",
        )
    )


# The delivery that an outcome comes from, in the order that decides which one is current; null for raw logs.
VERSION_COLUMNS = ("version_sent_at", "version_delivery_id")
OUTCOME_COLUMNS = ("status", "bill_cents", "error_code", "line_no", "detail")


def log_versions(logs: DataFrame) -> DataFrame:
    """The bill or refusal of every raw log: ``log_id``, ``VERSION_COLUMNS`` (null) and ``OUTCOME_COLUMNS``."""
    sent_at, delivery_id = F.lit(None).cast("timestamp"), F.lit(None).cast("bigint")
    return reports.log_outcomes(logs).select(
        "log_id", sent_at.alias(VERSION_COLUMNS[0]), delivery_id.alias(VERSION_COLUMNS[1]), *OUTCOME_COLUMNS
    )


def feed_versions(feed: DataFrame) -> DataFrame:
    """The bill or refusal of every delivery, in the columns of ``log_versions``.

    Deliveries are billed in their rows, so that texts are never shuffled.
    """
    sent_at, delivery_id = F.col("sent_at"), F.col("delivery_id")
    return reports.log_outcomes(feed, keep=("sent_at", "delivery_id")).select(
        "log_id", sent_at.alias(VERSION_COLUMNS[0]), delivery_id.alias(VERSION_COLUMNS[1]), *OUTCOME_COLUMNS
    )


def current_outcomes(versions: DataFrame) -> DataFrame:
    """The newest of each log's versions, which decides alone whether the log is billed or refused.

    Merging is therefore a plain union: an older version never replaces a newer
    one, a repeated one changes nothing, and the result can be merged again.
    """
    newest = F.max(F.struct(*VERSION_COLUMNS, *OUTCOME_COLUMNS)).alias("newest")
    return versions.groupBy("log_id").agg(newest).select("log_id", "newest.*")


def feed_resend_report(feed: DataFrame) -> DataFrame:
    """Per log, how many versions repeat the one before and how many correct it, to find switches that resend needlessly.

    Columns: ``log_id, n_versions, n_resends, n_corrections``. Versions follow
    ``(sent_at, delivery_id)``; texts are compared by their SHA-256 digest, so
    the texts themselves are not sorted. Two null texts are the same.
    """
    versions = feed.select("log_id", "delivery_id", "sent_at", F.sha2("log_text", 256).alias("digest"))
    versions = versions.repartition("log_id").dropDuplicates(["log_id", "delivery_id"])
    order = Window.partitionBy("log_id").orderBy("sent_at", "delivery_id")
    first = F.row_number().over(order) == 1
    same = F.lag("digest").over(order).eqNullSafe(F.col("digest"))
    return (
        versions.select("log_id", (~first & same).alias("resend"), (~first & ~same).alias("correction"))
        .groupBy("log_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_versions"),
            F.sum(F.col("resend").cast("int")).cast("bigint").alias("n_resends"),
            F.sum(F.col("correction").cast("int")).cast("bigint").alias("n_corrections"),
        )
    )


# Arrival-time pieces (in microseconds) in which a log's deliveries are scanned in parallel.
ARRIVAL_PIECE_MICROS = 3_600 * 1_000_000


def stale_feed_deliveries(feed: DataFrame, piece_micros: int = ARRIVAL_PIECE_MICROS) -> DataFrame:
    """Deliveries that arrived after a newer version of their log had arrived.

    For each delivery, the newest version among the deliveries of its log
    received strictly earlier is a running maximum in arrival order. It is
    computed in pieces of arrival time (an hour by default), so a log with a
    very large share of the feed is never scanned in one task: within a piece,
    a window frame ending one microsecond before the delivery's own arrival;
    across pieces, the newest version of every earlier piece of the log (one
    row per piece). The delivery is stale when that version is newer than its
    own, and that version is then ``newer_delivery_id``.

    Columns: ``delivery_id, log_id, sent_at, received_at, newer_delivery_id,
    delay_seconds`` (whole seconds from sending to arrival, rounded down).
    """
    arrival = F.unix_micros("received_at")
    deliveries = dedupe_log_feed(feed).withColumns(
        {"_arrival": arrival, "_piece": F.floor(arrival / F.lit(piece_micros)).cast("bigint"), "_version": version_key()}
    )
    before_in_piece = (
        Window.partitionBy("log_id", "_piece").orderBy("_arrival").rangeBetween(Window.unboundedPreceding, -1)
    )
    earlier_pieces = Window.partitionBy("log_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        deliveries.groupBy("log_id", "_piece")
        .agg(F.max("_version").alias("_piece_newest"))
        .withColumn("_carried", F.max("_piece_newest").over(earlier_pieces))
        .drop("_piece_newest")
    )
    scanned = deliveries.withColumn("_in_piece", F.max("_version").over(before_in_piece)).join(
        carried, ["log_id", "_piece"]
    )
    newest_before = F.greatest(F.col("_in_piece"), F.col("_carried"))
    stale = scanned.withColumn("_newest_before", newest_before).where(F.col("_newest_before") > F.col("_version"))
    delay_micros = F.unix_micros("received_at") - F.unix_micros("sent_at")
    return stale.select(
        "delivery_id",
        "log_id",
        "sent_at",
        "received_at",
        F.col("_newest_before.delivery_id").alias("newer_delivery_id"),
        F.floor(delay_micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def current_texts(base_logs: DataFrame, feed: DataFrame) -> DataFrame:
    """Logs with their current text after applying the feed on top of ``base_logs``.

    Columns: ``log_id, log_text, version_delivery_id, version_sent_at``. A feed
    log's current version replaces the base text or adds a log; logs the feed
    never touched keep their text with null version columns.
    """
    latest = latest_feed_versions(feed).select(
        "log_id",
        "log_text",
        F.col("delivery_id").alias("version_delivery_id"),
        F.col("sent_at").alias("version_sent_at"),
    )
    untouched = (
        base_logs.select("log_id", "log_text")
        .join(latest.select("log_id"), "log_id", "left_anti")
        .withColumns(
            {
                "version_delivery_id": F.lit(None).cast("bigint"),
                "version_sent_at": F.lit(None).cast("timestamp"),
            }
        )
    )
    return untouched.unionByName(latest)


# Percentiles of delivery delay reported per day, and the summary accuracy.
DELAY_PERCENTILES = (0.5, 0.99)
DELAY_ACCURACY = 10_000
# A delivery arriving this many seconds or more after it was sent counts as late.
LATE_AFTER_SECONDS = 3600


def feed_delivery_delays(feed: DataFrame) -> DataFrame:
    """Per day of sending (UTC): how deliveries arrived, to size streaming watermarks.

    Columns: ``sent_date, n_deliveries, n_logs_estimate, n_late,
    max_delay_seconds, p50_delay_seconds, p99_delay_seconds``. Delays are
    whole seconds from sending to arrival. Distinct logs and percentiles come
    from mergeable sketches (HyperLogLog++, a quantile summary with rank error
    about ``1 / DELAY_ACCURACY``), so a day holding most of the feed is
    summarised in every task before the shuffle. Days are UTC whatever the
    session time zone.
    """
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1_000_000)).cast("bigint")
    deliveries = dedupe_log_feed(feed).select(
        F.date_from_unix_date(F.floor(F.unix_micros("sent_at") / F.lit(86_400_000_000)).cast("int")).alias(
            "sent_date"
        ),
        "log_id",
        delay.alias("delay"),
    )
    percentiles = F.percentile_approx("delay", list(DELAY_PERCENTILES), DELAY_ACCURACY)
    return (
        deliveries.groupBy("sent_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_deliveries"),
            F.approx_count_distinct("log_id", 0.01).cast("bigint").alias("n_logs_estimate"),
            F.sum((F.col("delay") >= LATE_AFTER_SECONDS).cast("int")).cast("bigint").alias("n_late"),
            F.max("delay").alias("max_delay_seconds"),
            percentiles.alias("_p"),
        )
        .select(
            "sent_date",
            "n_deliveries",
            "n_logs_estimate",
            "n_late",
            "max_delay_seconds",
            F.col("_p")[0].cast("bigint").alias("p50_delay_seconds"),
            F.col("_p")[1].cast("bigint").alias("p99_delay_seconds"),
        )
    )
