"""Approximate answers checked against exact ones on the real tables."""

import os

from pyspark.sql import functions as F

from callrate.functions.lines import is_well_formed, phone_of
from callrate.operators import approximate, line_feed
from callrate.operators.billing import bill_call_logs
from callrate.sources.files import read_table


def _lines(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "call_lines")


def test_distinct_numbers_within_five_percent(spark, data_root):
    lines = _lines(spark, data_root)
    exact = line_feed.dedupe_call_lines(lines).where(is_well_formed("line")).select(phone_of("line")).distinct().count()
    estimate = approximate.approx_distinct_numbers(lines).first().n_numbers_estimate
    assert abs(estimate - exact) <= 0.05 * exact


def test_distinct_numbers_per_log_within_five_percent(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.1"), "call_lines")
    exact = line_feed.distinct_numbers_per_log(line_feed.dedupe_call_lines(lines))
    joined = exact.join(approximate.approx_distinct_numbers_per_log(lines), "log_id", "full")
    bad = joined.where(
        F.col("n_numbers").isNull()
        | F.col("n_numbers_estimate").isNull()
        | (F.abs(F.col("n_numbers_estimate") - F.col("n_numbers")) > 0.05 * F.col("n_numbers"))
    )
    assert bad.count() == 0


def test_bill_percentiles_rank_error(spark, data_root):
    bills = bill_call_logs(read_table(spark, os.path.join(data_root, "sf0.01"), "call_logs"), on_error="skip").bills
    values = sorted(r.bill_cents for r in bills.collect())
    n = len(values)
    rows = approximate.approx_bill_percentiles(bills).orderBy("p").collect()
    assert [r.p for r in rows] == [0.5, 0.9, 0.99]
    assert [r.bill_cents for r in rows] == sorted(r.bill_cents for r in rows)
    for r in rows:
        below = sum(v < r.bill_cents for v in values)
        at_or_below = sum(v <= r.bill_cents for v in values)
        assert below <= (r.p + 0.01) * n and at_or_below >= (r.p - 0.01) * n


def test_top_numbers_shares(spark, data_root):
    lines = line_feed.dedupe_call_lines(_lines(spark, data_root))
    calls = lines.where(is_well_formed("line")).select(phone_of("line").alias("phone"))
    n = calls.count()
    exact = {r.phone: r["count"] for r in calls.groupBy("phone").count().collect()}
    reported = {r.phone: r.n_calls_estimate for r in approximate.approx_top_numbers(lines).collect()}
    for phone, count in exact.items():
        if count >= 0.01 * n:
            assert phone in reported
        if count < 0.005 * n:
            assert phone not in reported
    for phone, estimate in reported.items():
        assert abs(estimate - exact[phone]) <= 0.001 * n


def test_top_numbers_job_reads_checkpointed_counts(spark, data_root):
    from callrate.plans import line_feed as line_jobs

    data_dir = os.path.join(data_root, "sf0.01")
    job = sorted(tuple(r) for r in line_jobs.approx_top_numbers_lines(spark, data_dir).collect())
    direct = approximate.approx_top_numbers(line_feed.dedupe_call_lines(_lines(spark, data_root)))
    assert job == sorted(tuple(r) for r in direct.collect())
