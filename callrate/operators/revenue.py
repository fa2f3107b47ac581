"""Revenue reports over all accounts: ranks, subtotals, tariff advice, and what refused logs hold back.

``texts`` holds the current text of every log, with its ``source``; ``lines``
the deduplicated lines of logs that are delivered line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callrate.functions.lines import BAD_DURATION, SHORT_LINE, hours_of, is_well_formed, minutes_of, phone_of, seconds_of
from callrate.functions.pricing import PER_MINUTE, PER_SECOND, call_cents, call_tier
from callrate.operators.billing import with_bill
from callrate.operators.line_feed import log_summary, number_totals, rated_lines
from callrate.operators.ordering import running_totals
from callrate.operators.validation import with_verdict

LINES_SOURCE = "lines"
TIERS = (PER_SECOND, PER_MINUTE)


def account_revenue_rank(bills: DataFrame) -> DataFrame:
    """Accounts by bill, largest first: ``log_id, rank, bill_cents, cumulative_cents, cumulative_share``.

    Ties go to the smaller id. The share is that of this account and all before
    it in the sum of all bills, null if that sum is 0. No task sorts all accounts.
    """
    total = bills.agg(F.sum("bill_cents")).first()[0]
    order = [F.desc("bill_cents"), F.asc("log_id")]
    ranked = running_totals(bills.select("log_id", "bill_cents"), order, {"rank": F.lit(1), "cumulative_cents": F.col("bill_cents")})
    share = F.col("cumulative_cents") / F.lit(total) if total else F.lit(None)
    return ranked.select("log_id", "rank", "bill_cents", "cumulative_cents", share.cast("double").alias("cumulative_share"))


def _sums(billed: Column) -> list[Column]:
    return [
        F.sum("n_calls").cast("bigint").alias("n_calls"),
        F.sum("cents").cast("bigint").alias("rated_cents"),
        F.sum(billed).cast("bigint").alias("billed_cents"),
    ]


def revenue_cube(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Calls and revenue by source, pricing tier and reason for refusal, with every subtotal and the grand total.

    Columns: ``source, tier, error_code, error_total, n_calls, rated_cents,
    billed_cents``. A column that is totalled over is null; ``error_total`` tells
    the total over all reasons from the billed logs, which have none. All
    well-formed lines count, those of refused logs included; ``billed_cents``
    leaves out refused logs and waived numbers.
    """
    checked = with_verdict(texts.select("log_id", "log_text", "source"))
    calls = checked.select(
        "source",
        F.col("_verdict.error_code").alias("error_code"),
        F.array_min(F.transform("_lines", phone_of)).alias("waived"),
        F.explode(F.filter("_lines", is_well_formed)).alias("line"),
    )
    hh, mm, ss = hours_of("line"), minutes_of("line"), seconds_of("line")
    cents = call_cents(hh, mm, ss)
    calls = calls.select(
        "source",
        call_tier(mm).alias("tier"),
        "error_code",
        F.lit(1).alias("n_calls"),
        cents.alias("cents"),
        F.when(phone_of("line") == F.col("waived"), cents).otherwise(0).alias("waived_cents"),
    )

    numbers = rated_lines(lines).where("log_id IS NOT NULL").groupBy("log_id", "phone").agg(
        F.max(F.col("error") == SHORT_LINE).alias("short"),
        *[F.count(F.when(F.col("tier") == tier, F.col("phone"))).alias(f"{tier}_calls") for tier in TIERS],
        *[F.sum(F.when(F.col("tier") == tier, F.col("cents"))).alias(f"{tier}_cents") for tier in TIERS],
    )
    called = F.when(F.col("phone").isNotNull(), F.struct("phone", *[f"{tier}_cents" for tier in TIERS]))
    logs = numbers.groupBy("log_id").agg(
        F.max(F.col("phone").isNull()).alias("refused"),
        F.max("short").alias("any_short"),
        F.min(called).alias("waived"),
        *[F.sum(f"{tier}_{what}").alias(f"{tier}_{what}") for tier in TIERS for what in ("calls", "cents")],
    )
    reason = F.when(F.col("any_short"), SHORT_LINE).when(F.col("refused"), BAD_DURATION)
    by_tier = [
        F.struct(
            F.lit(tier).alias("tier"),
            F.col(f"{tier}_calls").alias("n_calls"),
            F.col(f"{tier}_cents").alias("cents"),
            F.coalesce(f"waived.{tier}_cents", F.lit(0)).alias("waived_cents"),
        )
        for tier in TIERS
    ]
    logs = logs.select(F.lit(LINES_SOURCE).alias("source"), reason.alias("error_code"), F.inline(F.array(*by_tier))).where("n_calls > 0")

    billed = F.when(F.col("error_code").isNull(), F.col("cents") - F.col("waived_cents")).otherwise(0)
    # Summed to a few rows first, of which the cube then makes its subtotals.
    parts = calls.unionByName(logs).groupBy("source", "tier", "error_code").agg(*_sums(billed))
    cube = parts.withColumnRenamed("rated_cents", "cents").cube("source", "tier", "error_code")
    cube = cube.agg((F.grouping("error_code") == 1).alias("error_total"), *_sums(F.col("billed_cents")))
    return cube.select("source", "tier", "error_code", "error_total", "n_calls", "rated_cents", "billed_cents")


def best_tariff_per_account(tariff_bills: DataFrame) -> DataFrame:
    """The cheapest tariff for each account's calls: ``log_id, tariff_id, best_bill_cents, standard_bill_cents, saving_cents``.

    ``tariff_bills`` has each account's bill under each tariff and on the standard
    one (``tariff_id, log_id, bill_cents, standard_cents``). Ties go to the smaller tariff id.
    """
    best = F.min(F.struct("bill_cents", "tariff_id", "standard_cents")).alias("best")
    return tariff_bills.groupBy("log_id").agg(best).select(
        "log_id",
        "best.tariff_id",
        F.col("best.bill_cents").alias("best_bill_cents"),
        F.col("best.standard_cents").alias("standard_bill_cents"),
        (F.col("best.standard_cents") - F.col("best.bill_cents")).alias("saving_cents"),
    )


def revenue_held_by_rejects(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """What each refused log would be billed for its readable calls, to have the dearest logs corrected first.

    Columns: ``log_id, source, error_code, n_malformed, n_calls, held_cents``. The
    smallest number among the readable calls is waived and there is no limit on
    their number; a log without any holds 0.
    """
    refused = with_verdict(texts.select("log_id", "log_text", "source")).where("_verdict.error_code IS NOT NULL")
    refused = refused.withColumn("_lines", F.coalesce(F.filter("_lines", is_well_formed), F.array().cast("array<string>")))
    n_calls = F.size("_lines").cast("bigint")
    held = with_bill(refused).select(
        "log_id",
        "source",
        F.col("_verdict.error_code").alias("error_code"),
        (F.coalesce("n_lines", F.lit(0)) - n_calls).cast("bigint").alias("n_malformed"),
        n_calls.alias("n_calls"),
        (F.col("_bill.rated_cents") - F.col("_bill.waived_cents")).alias("held_cents"),
    )
    by_line = log_summary(number_totals(lines)).where("error_code IS NOT NULL")
    return held.unionByName(
        by_line.select(
            "log_id", F.lit(LINES_SOURCE).alias("source"), "error_code", "n_malformed", "n_calls", F.col("bill_cents").alias("held_cents")
        )
    )
