"""Ranks, running totals and exact percentiles over tables too large to be sorted by one task."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callrate.session import materialize


def running_totals(rows: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Adds columns with the sum of each of ``totals`` (bigint) over all rows up to this one in ``order``.

    Rows are dealt to tasks by ranges of the order, so each task sums its own
    range and only needs the totals of the ranges before it: one row per task,
    added up on the driver. ``order`` should leave no ties.
    """
    spark = rows.sparkSession
    terms = [column.cast("bigint").alias(f"_{name}") for name, column in totals.items()]
    ranges = rows.select("*", *terms).repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges = materialize(ranges, "ranges")
    sums = ranges.groupBy("_range").agg(*[F.sum(f"_{name}").alias(name) for name in totals]).orderBy("_range").collect()
    columns = [[row[name] or 0 for row in sums] for name in totals]
    before = zip([row["_range"] for row in sums], *[accumulate([0, *column[:-1]]) for column in columns])
    schema = ", ".join(["_range int", *[f"_before_{name} bigint" for name in totals]])
    offsets = F.broadcast(spark.createDataFrame(list(before), schema))  # a row per task
    up_to_here = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = [(F.sum(f"_{name}").over(up_to_here) + F.col(f"_before_{name}")).alias(name) for name in totals]
    return ranges.join(offsets, "_range").select(*rows.columns, *added)


# Buckets that a range of values is cut into at each pass.
BUCKETS = 4096


def exact_percentiles(values: DataFrame, shares: list[str], buckets: int = BUCKETS) -> list[tuple[float, int]]:
    """``share, value`` for each of ``shares``: the smallest value that at least that share of all values do not exceed.

    ``values`` has one bigint column; nulls are left out, and nothing is returned
    without values. Shares are decimals as text, so that they are exact. Each
    pass counts the values in equal buckets of the range that is left and goes
    on with the bucket that holds the wanted rank, until it is one value wide.
    Nothing is sorted, and only counts reach the driver.
    """
    column = values.columns[0]
    n, least, most = values.agg(F.count(column), F.min(column), F.max(column)).first()
    found = []
    for share in shares if n else []:
        rank, low, high = max(1, math.ceil(Fraction(share) * n)), least, most
        while low < high:
            width = -(-(high - low + 1) // buckets)
            inside = values.where(F.col(column).between(low, high))
            bucket = F.expr(f"(`{column}` - {low}) div {width}").alias("bucket")
            for row in sorted(inside.groupBy(bucket).count().collect()):
                if rank <= row["count"]:
                    low, high = low + row["bucket"] * width, min(high, low + (row["bucket"] + 1) * width - 1)
                    break
                rank -= row["count"]
        found.append((float(share), low))
    return found
