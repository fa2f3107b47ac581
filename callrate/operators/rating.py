"""Pricing of typed calls under one tariff or a whole tariff table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callrate.functions.pricing import STANDARD_TARIFF, TARIFF_COLUMNS, Tariff, call_cents, call_tier

# Largest tariff table that is shipped to every task with the plan. A tariff
# table is a small dimension; beyond this size it is spread over buckets instead.
TARIFF_BROADCAST_ROWS = 1_000


def rate_calls(calls: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Adds ``tier`` and ``cents`` (bigint) to every call."""
    hh, mm, ss = F.col("hh"), F.col("mm"), F.col("ss")
    return calls.withColumns({"tier": call_tier(mm, tariff), "cents": call_cents(hh, mm, ss, tariff)})


def tariff_literals(rates: DataFrame, max_rows: int = TARIFF_BROADCAST_ROWS) -> Column | None:
    """The rows of a tariff table as a literal ``array<struct>``, or None when it has more than ``max_rows``.

    The table is counted first; only a table within the bound is collected and
    shipped with the plan.
    """
    if rates.count() > max_rows:
        return None
    return F.array(
        *[
            F.struct(*[F.lit(row[c]).cast(rates.schema[c].dataType).alias(c) for c in rates.columns])
            for row in rates.collect()
        ]
    )


def rate_calls_under_tariffs(
    calls: DataFrame, tariffs: DataFrame, broadcast_rows: int = TARIFF_BROADCAST_ROWS
) -> DataFrame:
    """Every call repriced under every tariff: ``tariff_id``, the call's columns, ``tier, cents``.

    The output is one row per call and tariff. The tariff table is a small
    dimension: its rows are counted first, and when there are at most
    ``broadcast_rows`` of them they are shipped with the plan as an array and
    every call is expanded under each tariff in its own task, with no join
    and no shuffle of calls. A larger table is spread over
    ``ceil(n / broadcast_rows)`` buckets by hash of ``tariff_id``; each call
    is sent once to every bucket and equi-joined with that bucket's tariffs,
    so no task holds more than about ``broadcast_rows`` tariffs.
    """
    rates = tariffs.select("tariff_id", *TARIFF_COLUMNS)
    table = tariff_literals(rates, broadcast_rows)
    hh, mm, ss = F.col("hh"), F.col("mm"), F.col("ss")
    if table is not None:
        spread = calls.withColumn("_tariff", F.explode(table)).select(*calls.columns, "_tariff.*")
    else:
        n_buckets = -(-rates.count() // broadcast_rows)
        bucketed = rates.withColumn("_bucket", F.pmod(F.xxhash64("tariff_id"), F.lit(n_buckets)))
        buckets = F.sequence(F.lit(0).cast("bigint"), F.lit(n_buckets - 1).cast("bigint"))
        spread = calls.withColumn("_bucket", F.explode(buckets))
        spread = spread.join(bucketed, "_bucket")
    return spread.select(
        "tariff_id",
        *calls.columns,
        call_tier(mm, None).alias("tier"),
        call_cents(hh, mm, ss, None).alias("cents"),
    )
