"""Merging feed versions into the bill tables, quarantine and strict billing as jobs."""

import datetime as dt
import os

import pytest

from callrate.operators.delivery_feed import log_versions
from callrate.operators.validation import quarantine_call_logs
from callrate.plans import call_logs as log_jobs
from callrate.plans.delivery_feed import merge_feed, write_outcomes

FEED_SCHEMA = "delivery_id bigint, log_id bigint, sent_at timestamp, received_at timestamp, log_text string"
# Made-up logs for the test: log 1 bills 900, log 2 is refused (short line), log 3 bills 0.
SAMPLE = "00:01:07,400-234-090\n00:05:01,701-080-080\n00:05:00,400-234-090\n"
BASE = [(1, SAMPLE), (2, "00:01\n"), (3, "00:10:00,999-999-999\n")]


def _t(hours: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=hours)


def _split(outcomes):
    rows = outcomes.collect()
    bills = sorted((r.log_id, r.bill_cents, r.version_delivery_id) for r in rows if r.status == "billed")
    return bills, sorted((r.log_id, r.error_code) for r in rows if r.status == "refused")


def test_merge_updates_inserts_deletes_and_is_idempotent(spark, scratch):
    loaded = log_versions(spark.createDataFrame(BASE, "log_id bigint, log_text string"))
    assert _split(loaded) == ([(1, 900, None), (3, 0, None)], [(2, "SHORT_LINE")])
    feed = spark.createDataFrame(
        [
            (10, 1, _t(1), _t(2), "00:05:00,000-000-000\n" + SAMPLE),  # update: log 1 bills 201 + 900 + 750
            (11, 2, _t(1), _t(2), "00:00:10,111-111-111\n00:00:20,222-222-222\n"),  # fixes log 2: bills 60
            (12, 3, _t(1), _t(2), ""),  # log 3 is now refused: it moves to the rejects
            (13, 4, _t(1), _t(2), SAMPLE),  # a new log
            (13, 4, _t(1), _t(2), SAMPLE),  # a repeated delivery
        ],
        FEED_SCHEMA,
    )
    merged = write_outcomes(merge_feed(loaded, feed), f"{scratch}/first")
    after = _split(merged)
    assert after == ([(1, 1851, 10), (2, 60, 11), (4, 900, 13)], [(3, "LOG_SIZE")])
    assert sorted(os.listdir(f"{scratch}/first"))[-2:] == ["status=billed", "status=refused"]
    older = spark.createDataFrame([(9, 1, _t(0), _t(5), "00:00:01,000-000-000\n")], FEED_SCHEMA)
    again = write_outcomes(merge_feed(merge_feed(merged, feed), older), f"{scratch}/second")
    assert _split(again) == after
    tie = spark.createDataFrame([(14, 1, _t(1), _t(0), "00:00:01,000-000-000\n00:00:01,100-000-000\n")], FEED_SCHEMA)
    assert (1, 3, 14) in _split(merge_feed(again, tie))[0]
    assert _split(merge_feed(again, feed.limit(0))) == after


def test_quarantine_checks_the_schema(spark):
    with pytest.raises(ValueError, match="log_id bigint"):
        quarantine_call_logs(spark.createDataFrame([("1", "x")], "log_id string, log_text string"))
    logs = spark.createDataFrame(BASE, "log_id bigint, log_text string")
    accepted, quarantined = quarantine_call_logs(logs)
    assert sorted(r.log_id for r in accepted.collect()) == [1, 3]
    assert [(r.log_id, r.error_code, r.log_text) for r in quarantined.collect()] == [(2, "SHORT_LINE", "00:01\n")]


def test_strict_job_writes_no_bills_when_it_fails(spark, data_root, scratch):
    out = os.path.join(scratch, "strict")
    with pytest.raises(Exception, match=r"log \d+ refused"):
        log_jobs.bill_call_logs_strict(spark, os.path.join(data_root, "sf0.001"), out)
    written = [f for _, _, files in os.walk(out) for f in files if f.endswith(".parquet")]
    assert written == []
