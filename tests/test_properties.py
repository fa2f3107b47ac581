"""Laws of billing on the real tables: order, partitioning and conservation of cents."""

import os

from pyspark.sql import functions as F

from callrate.operators import billing, line_feed, reports, validation
from callrate.sources.files import read_table


def _logs(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "call_logs")


def test_each_log_is_billed_or_refused_once(spark, data_root):
    logs = _logs(spark, data_root)
    result = billing.bill_call_logs(logs, on_error="skip")
    ids = result.bills.select("log_id").unionByName(result.rejects.select("log_id"))
    assert ids.count() == ids.distinct().count() == logs.count()


def test_line_order_and_partitioning_do_not_change_bills(spark, data_root):
    # Only accepted logs: reversing a refused log can move a blank first line to the end, where it is trimmed.
    logs = validation.filter_billable_logs(_logs(spark, data_root))
    reversed_lines = logs.withColumn(
        "log_text",
        F.when(
            F.rtrim("log_text", F.lit("\n")) != "",
            F.array_join(F.reverse(F.split(F.rtrim("log_text", F.lit("\n")), "\n", -1)), "\n"),
        ).otherwise(F.col("log_text")),
    )
    base = {tuple(r) for r in billing.bill_call_logs(logs, on_error="skip").bills.collect()}
    moved = {tuple(r) for r in billing.bill_call_logs(reversed_lines.repartition(7), on_error="skip").bills.collect()}
    assert base == moved


def test_rated_equals_waived_plus_billed(spark, data_root):
    rec = billing.bill_reconciliation(_logs(spark, data_root))
    assert rec.where("rated_cents <> waived_cents + bill_cents").count() == 0
    assert rec.where("n_numbers = 1 AND bill_cents <> 0").count() == 0


def test_outcomes_agree_with_bills_and_rejects(spark, data_root):
    logs = _logs(spark, data_root)
    outcomes = reports.log_outcomes(logs)
    billed = outcomes.where("status = 'billed'").select("log_id", "bill_cents")
    assert billed.exceptAll(billing.bill_call_logs(logs, on_error="skip").bills).count() == 0
    refused = outcomes.where("status = 'refused'").select("log_id", "error_code", "line_no", "detail")
    assert refused.exceptAll(validation.reject_report(logs)).count() == 0


def test_bills_from_totals_agree_with_window_ranking(spark, data_root):
    rated = billing.accepted_rated_calls(_logs(spark, data_root))
    totals = billing.total_by_number(rated)
    by_window = billing.total_bill(billing.waive_first_number(billing.rank_numbers(totals)))
    assert by_window.exceptAll(billing.bills_from_totals(totals)).count() == 0


def test_line_bills_ignore_repeats_and_order(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "call_lines")
    once = line_feed.bill_call_lines(line_feed.dedupe_call_lines(lines)).bills
    doubled = lines.unionByName(lines).repartition(5, "line_no")
    twice = line_feed.bill_call_lines(line_feed.dedupe_call_lines(doubled)).bills
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_statements_in_the_row_equal_statements_over_calls(spark, data_root):
    logs = _logs(spark, data_root)
    in_row = billing.itemised_statements(logs)
    over_calls = billing.statement_from_rated(billing.accepted_rated_calls(logs))
    assert in_row.exceptAll(over_calls).count() == 0 and over_calls.exceptAll(in_row).count() == 0


def test_lifting_the_cap_only_adds_bills(spark, data_root):
    logs = _logs(spark, data_root)
    capped = billing.bill_call_logs(logs, on_error="skip").bills
    uncapped = billing.bill_call_logs(logs, max_lines=None, on_error="skip").bills
    assert capped.exceptAll(uncapped).count() == 0
    assert uncapped.count() >= capped.count()
    statements = billing.itemised_statements(logs, max_lines=None)
    assert billing.total_bill(statements).exceptAll(uncapped).count() == 0


def test_repricing_is_the_same_through_buckets(spark, data_root):
    from callrate.operators.rating import rate_calls_under_tariffs

    calls = billing.accepted_rated_calls(_logs(spark, data_root)).select("log_id", "line_no", "phone", "hh", "mm", "ss")
    tariffs = read_table(spark, os.path.join(data_root, "sf0.01"), "tariffs")
    shipped = rate_calls_under_tariffs(calls, tariffs)
    bucketed = rate_calls_under_tariffs(calls, tariffs, broadcast_rows=2)
    assert shipped.count() == calls.count() * tariffs.count()
    assert shipped.exceptAll(bucketed).count() == 0 and bucketed.exceptAll(shipped).count() == 0
    plan = shipped._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_ranks_do_not_depend_on_pieces(spark, data_root):
    totals = billing.total_by_number(billing.accepted_rated_calls(_logs(spark, data_root)))
    for prefix in (1, 3, 7, 11):
        pieces = billing.rank_numbers_in_pieces(totals, totals.select("log_id").distinct(), prefix)
        assert pieces.count() == totals.count()
        assert pieces.exceptAll(billing.rank_numbers(totals)).count() == 0


def test_staleness_does_not_depend_on_arrival_pieces(spark, data_root):
    from callrate.operators import delivery_feed

    feed = read_table(spark, os.path.join(data_root, "sf0.01"), "log_feed")
    hourly = sorted(tuple(r) for r in delivery_feed.stale_feed_deliveries(feed).collect())
    for piece in (1, 60_000_000, 10**15):
        other = delivery_feed.stale_feed_deliveries(feed, piece_micros=piece)
        assert sorted(tuple(r) for r in other.collect()) == hourly


def test_tariff_bills_in_the_row_equal_bills_through_repriced_calls(spark, data_root):
    from callrate.plans import call_logs as log_jobs

    data_dir = os.path.join(data_root, "sf0.01")
    in_row = billing.bills_under_tariffs(_logs(spark, data_root), read_table(spark, data_dir, "tariffs"))
    through_calls = log_jobs.repriced_per_log(spark, data_dir)
    assert in_row.exceptAll(through_calls).count() == 0 and through_calls.exceptAll(in_row).count() == 0
    assert "Exchange" not in in_row._jdf.queryExecution().executedPlan().toString()
