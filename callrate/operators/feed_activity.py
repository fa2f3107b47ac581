"""How steadily the feed delivers: active logs over rolling periods, and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callrate.operators.delivery_feed import dedupe_log_feed

DAY_MICROS, HOUR_MICROS = 86_400_000_000, 3_600_000_000
# Sketches of 2 ** 14 registers estimate distinct logs with a standard error of 0.8%.
SKETCH_SIZE = 14
ROLLING_DAYS = {"active_7d": 7, "active_30d": 30}


def daily_logs(feed: DataFrame) -> DataFrame:
    """``day date, logs binary``: a sketch of the distinct logs delivered on each UTC day.

    Sketches can be merged, so a day is summarised once, wherever its deliveries lie.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(DAY_MICROS)).cast("int")).alias("day")
    return feed.where("received_at IS NOT NULL").groupBy(day).agg(F.hll_sketch_agg("log_id", F.lit(SKETCH_SIZE)).alias("logs"))


def rolling_active_logs(days: DataFrame) -> DataFrame:
    """Estimated distinct logs delivered in the 7 and 30 days up to each day: ``day, active_7d, active_30d``.

    ``days`` are the sketches of ``daily_logs``. Each day lends its sketch to the
    days after it; days without deliveries in between have their row too.
    """
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    longest = max(ROLLING_DAYS.values())
    every = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    lent = days.select(F.posexplode(F.sequence("day", F.date_add("day", longest - 1))).alias("age", "day"), "logs")
    merged = lent.groupBy("day").agg(
        *[F.hll_union_agg(F.when(F.col("age") < n, F.col("logs"))).alias(name) for name, n in ROLLING_DAYS.items()]
    )
    estimates = [F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("double").alias(name) for name in ROLLING_DAYS]
    return every.join(merged, "day", "left").select("day", *estimates)


def feed_outages(feed: DataFrame, least_micros: int = HOUR_MICROS) -> DataFrame:
    """Stretches of an hour or more in which nothing arrived: ``started_at, ended_at, gap_seconds, n_held``.

    ``n_held`` counts the deliveries that were sent meanwhile and arrived
    afterwards, each once. Arrivals are first reduced to the earliest and latest
    of each stretch of the clock as long as the shortest outage, so that only
    neighbouring stretches need to be compared, not arrivals.
    """

    def slot(time: str) -> F.Column:
        return F.floor(F.unix_micros(time) / F.lit(least_micros))

    slots = feed.groupBy(slot("received_at").alias("slot")).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    in_order = Window.orderBy("slot")  # a row per hour of the calendar at most
    gaps = slots.where("slot IS NOT NULL").select(F.col("last").alias("started_at"), F.lead("first").over(in_order).alias("ended_at"))
    micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    outages = gaps.where(micros >= least_micros).withColumn("gap_seconds", F.floor(micros / F.lit(1_000_000)).cast("bigint"))
    spread = outages.withColumn("slot", F.explode(F.sequence(slot("started_at"), slot("ended_at"))))
    sent = dedupe_log_feed(feed).select("sent_at", "received_at", slot("sent_at").alias("slot"))
    sent_meanwhile = F.col("sent_at").between(F.col("started_at"), F.col("ended_at")) & (F.col("sent_at") < F.col("ended_at"))
    held = sent.join(spread, "slot").where(sent_meanwhile & (F.col("received_at") >= F.col("ended_at")))
    held = held.groupBy("started_at").agg(F.count("*").alias("n_held"))
    return outages.join(held, "started_at", "left").select(
        "started_at", "ended_at", "gap_seconds", F.coalesce("n_held", F.lit(0)).cast("bigint").alias("n_held")
    )
