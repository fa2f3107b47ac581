"""Approximate answers with stated error bounds, from mergeable sketches.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
Greenwald-Khanna summary) both build a small sketch per task and merge the
sketches after the shuffle, so a log or number holding a third of all rows
never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callrate.functions.lines import is_well_formed, phone_of

# Relative standard deviation of the distinct-count sketch; 1% keeps estimates
# well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Binary logarithm of the size of a log's own sketch.
LOG_SKETCH_SIZE = 14
# Accuracy of the percentile summary; the rank error is about 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
BILL_PERCENTILES = (0.5, 0.9, 0.99)


def _phones(lines: DataFrame) -> DataFrame:
    return lines.where(is_well_formed("line")).select("log_id", phone_of("line").alias("phone"))


def approx_distinct_numbers(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct dialled numbers over all well-formed lines: ``n_numbers_estimate``."""
    return _phones(lines).agg(F.approx_count_distinct("phone", rsd).cast("double").alias("n_numbers_estimate"))


def approx_distinct_numbers_per_log(lines: DataFrame, log2_size: int = LOG_SKETCH_SIZE) -> DataFrame:
    """Estimated distinct numbers per log: ``log_id, n_numbers_estimate``; 0 for a log with none.

    The sketch lists the numbers of a small log themselves, so it stays as small
    as they are and its estimate close to exact.
    """
    phone = F.when(is_well_formed("line"), phone_of("line"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(phone, F.lit(log2_size)))
    return lines.groupBy("log_id").agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("n_numbers_estimate"))


def approx_bill_percentiles(
    bills: DataFrame, percentiles: tuple[float, ...] = BILL_PERCENTILES, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """One row per ``p``: ``p, bill_cents``, a bill value whose rank is within about ``1/accuracy``.

    The values come from the data and do not decrease as ``p`` grows.
    """
    ps = F.array(*[F.lit(float(p)) for p in percentiles])
    values = F.percentile_approx("bill_cents", ps, accuracy)
    return (
        bills.agg(values.alias("v"))
        .select(F.posexplode("v").alias("i", "bill_cents"))
        .select(ps[F.col("i")].alias("p"), F.col("bill_cents").cast("bigint"))
    )


def phone_counts(lines: DataFrame) -> DataFrame:
    """Calls per dialled number over well-formed lines: ``phone, n``.

    Counts combine partially in every task, so the shuffle carries one row
    per number and task, however hot a number is.
    """
    return _phones(lines).groupBy("phone").agg(F.count(F.lit(1)).alias("n"))


def top_numbers_from_counts(counts: DataFrame, min_share: float = 0.01, floor_share: float = 0.005) -> DataFrame:
    """Numbers whose share of all calls clears the midpoint of the two shares: ``phone, n_calls_estimate``.

    The total is a scalar subquery over the same counts; ``counts`` is read
    twice, so it should be materialised (checkpointed) when it is expensive.
    """
    cut = (min_share + floor_share) / 2
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(cut)).select(
        "phone", F.col("n").cast("bigint").alias("n_calls_estimate")
    )


def approx_top_numbers(lines: DataFrame, min_share: float = 0.01, floor_share: float = 0.005) -> DataFrame:
    """Numbers that take a large share of calls: ``phone, n_calls_estimate``.

    Every number with share at least ``min_share`` is reported and none below
    ``floor_share``; the counts are exact, so the estimate's error is 0.
    """
    return top_numbers_from_counts(phone_counts(lines), min_share, floor_share)
