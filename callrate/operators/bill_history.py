"""What successive versions of a log changed: its bill, and its call lines.

A log starts with its raw text, if it has one, and is replaced by deliveries of
the feed. Deliveries are followed in the order of their arrival or of their
version. One log may hold a large share of the feed, so that order is never
established in one task: ``previous_version`` scans a log in pieces of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callrate.functions.lines import log_lines
from callrate.operators.delivery_feed import ARRIVAL_PIECE_MICROS, dedupe_log_feed, feed_versions, log_versions

ADDED, REMOVED = "added", "removed"


def previous_version(rows: DataFrame, at: str, version: Column, piece_micros: int = ARRIVAL_PIECE_MICROS) -> DataFrame:
    """Adds ``previous``: the greatest ``version`` among the log's rows before each one, by time ``at`` and ``delivery_id``.

    Rows without a time come before all others and are not returned. Within a
    piece of time the greatest version is a running maximum; across pieces it is
    carried over, one row per piece.
    """
    piece = F.floor(F.unix_micros(at) / F.lit(piece_micros)).cast("bigint")
    rows = rows.withColumn("_piece", piece).withColumn("_version", version)
    in_piece = Window.partitionBy("log_id", "_piece").orderBy(at, "delivery_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("log_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("log_id", "_piece").agg(F.max("_version").alias("_greatest"))
    carried = carried.withColumn("_carried", F.max("_greatest").over(earlier)).drop("_greatest")
    scanned = rows.where(F.col(at).isNotNull()).withColumn("_in_piece", F.max("_version").over(in_piece))
    previous = F.greatest("_in_piece", "_carried").alias("previous")
    return scanned.join(carried, ["log_id", "_piece"]).select(*rows.drop("_piece", "_version").columns, previous)


def bill_adjustment_ledger(logs: DataFrame, feed: DataFrame) -> DataFrame:
    """Every change that a delivery made to its log's bill, for credit notes and further charges.

    Columns: ``delivery_id, log_id, received_at, old_bill_cents, new_bill_cents,
    adjustment_cents``. A log opens with the bill of its raw text. Deliveries take
    effect in order of arrival; one that is older than a version that is already
    here changes nothing. A refused or missing log has no bill (null), which
    counts as 0 in the adjustment. Every delivery is billed in its own row first,
    so that only bills are compared.
    """
    renamed = {"version_sent_at": "sent_at", "version_delivery_id": "delivery_id"}
    arrivals = dedupe_log_feed(feed)
    bills = feed_versions(arrivals).withColumnsRenamed(renamed).select("log_id", "sent_at", "delivery_id", "bill_cents")
    arrived = arrivals.select("delivery_id", "received_at")
    opening = log_versions(logs).withColumnsRenamed(renamed).select("log_id", "sent_at", "delivery_id", "bill_cents")
    events = bills.join(arrived, "delivery_id").unionByName(opening.withColumn("received_at", F.lit(None).cast("timestamp")))
    version = F.struct("sent_at", "delivery_id", "bill_cents")
    applied = previous_version(events, "received_at", version)
    before = F.col("previous")
    is_newer = before["sent_at"].isNull() | (
        F.struct("sent_at", "delivery_id") > F.struct(before["sent_at"], before["delivery_id"])
    )
    old, new = before["bill_cents"], F.col("bill_cents")
    nothing = F.lit(0).cast("bigint")
    return applied.where(is_newer & ~old.eqNullSafe(new)).select(
        "delivery_id",
        "log_id",
        "received_at",
        old.alias("old_bill_cents"),
        new.alias("new_bill_cents"),
        (F.coalesce(new, nothing) - F.coalesce(old, nothing)).alias("adjustment_cents"),
    )


def call_changes_by_version(logs: DataFrame, feed: DataFrame) -> DataFrame:
    """The call lines that each new version of a log added or removed, to answer disputes about corrected bills.

    Columns: ``delivery_id, log_id, line, change, n_lines``. ``change`` is ``added``
    or ``removed``, ``n_lines`` by how many occurrences. Versions follow
    ``(sent_at, delivery_id)``, after the raw text; a log's first version changes
    nothing. Lines count as equal if every character is; their place does not matter.

    Every version adds its lines to its own balance and takes them from that of
    the version after it. What is left is the change: one sum, in which equal
    lines cancel out, instead of a comparison of whole texts.
    """
    raw = logs.select("log_id", F.lit(None).cast("bigint").alias("delivery_id"), F.lit(None).cast("timestamp").alias("sent_at"))
    deliveries = dedupe_log_feed(feed)
    known = deliveries.select("log_id", "delivery_id", "sent_at").unionByName(raw)
    links = previous_version(known, "sent_at", F.struct("sent_at", "delivery_id")).where("previous IS NOT NULL")
    links = links.select("log_id", "delivery_id", F.col("previous.delivery_id").alias("before"))
    texts = deliveries.select("log_id", "delivery_id", "log_text").unionByName(
        logs.select("log_id", F.lit(None).cast("bigint").alias("delivery_id"), "log_text")
    )
    # Raw texts have no delivery; -1 stands for it in the join.
    balances = links.select(
        "log_id", F.inline(F.array(*[
            F.struct(F.coalesce(F.col(version), F.lit(-1)).alias("version"), F.col("delivery_id").alias("balance"), F.lit(sign).alias("sign"))
            for version, sign in (("delivery_id", 1), ("before", -1))
        ]))
    )
    texts = texts.withColumn("version", F.coalesce("delivery_id", F.lit(-1))).select("log_id", "version", "log_text")
    lines = texts.join(balances, ["log_id", "version"]).select("balance", "log_id", "sign", F.explode(log_lines("log_text")).alias("line"))
    changes = lines.groupBy("balance", "log_id", "line").agg(F.sum("sign").cast("bigint").alias("n")).where("n != 0")
    return changes.select(
        F.col("balance").alias("delivery_id"),
        "log_id",
        "line",
        F.when(F.col("n") > 0, ADDED).otherwise(REMOVED).alias("change"),
        F.abs("n").alias("n_lines"),
    )
