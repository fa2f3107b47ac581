"""Hand-derived cases: the price of single calls and the bill or refusal of whole logs."""

import pytest

from callrate.operators.billing import bill_call_logs, itemised_statements, total_bill
from callrate.operators.rating import rate_calls
from callrate.operators.records import parse_call_records, split_call_logs

# The three-call sample log: 400-234-090 totals 951 and is waived, so the bill is 900.
SAMPLE = "00:01:07,400-234-090\n00:05:01,701-080-080\n00:05:00,400-234-090\n"
# A one-second call to the smallest number, which takes the waiver.
Z = "00:00:01,000-000-000\n"
# Ends a line for a billed number.
P = ",999-999-999\n"

PRICES = [
    ("00:00:00", 0),
    ("00:00:01", 3),
    ("00:01:07", 201),
    ("00:04:10", 750),
    ("00:04:59", 897),
    ("00:05:00", 750),
    ("00:05:01", 900),
    ("00:06:00", 900),
    ("00:59:59", 9000),
    ("01:00:00", 1080),
    ("01:04:59", 1977),
    ("01:05:00", 9750),
    ("99:59:59", 900000),
    ("00:04:99", 1017),
    ("00:05:99", 900),
    ("99:99:99", 906000),
    ("00:-1:00", -180),
    ("00:05:-1", 750),
    ("+1:+5:+0", 9750),
]

# Whole logs made up for the test, several of them malformed on purpose.
LOGS = [
    (SAMPLE, 900),
    (SAMPLE[:-1], 900),
    (SAMPLE + "\n\n", 900),
    (SAMPLE.replace("\n", "\r\n"), 900),
    ("00:10:00" + P, 0),
    (Z + "00:10:00" + P, 1500),
    (("00:10:00" + P) * 2 + Z, 3000),
    ("00:00:00,000-000-000\n00:01:00" + P, 180),
    ("00:10:00,000-000-000\n00:00:01" + P, 3),
    (Z + ("00:01:00" + P) * 2, 360),
    (Z + ("00:03:00" + P) * 2, 1080),
    (Z + "00x01y07;999-999-999 extra\n", 201),
    (Z + "00:01:07,abcdefghijk\n", 201),
    (Z + ("00:00:01" + P) * 99, 297),
    (Z + ("00:00:01" + P) * 99 + "\n\n", 297),
    (Z + ("00:00:01" + P) * 100, "LOG_SIZE"),
    ("", "LOG_SIZE"),
    ("x\n" * 101, "LOG_SIZE"),
    ("\n", "NO_CALLS"),
    (None, "NULL_LOG"),
    ("\n" + SAMPLE, "SHORT_LINE"),
    (Z + "\n" + SAMPLE, "SHORT_LINE"),
    ("00:01:07,400-234-09\n", "SHORT_LINE"),
    ("ab:01:07" + P + "x\n", "SHORT_LINE"),
    (Z + "ab:01:07" + P, "BAD_DURATION"),
    (Z + " 1:01:07" + P, "BAD_DURATION"),
    ("ab:01:07,000-000-000\n" + SAMPLE, "BAD_DURATION"),
    # A byte-order mark, full-width and Arabic-Indic digits are bad durations.
    ("﻿00:01:07" + P, "BAD_DURATION"),
    (Z + "００:01:07" + P, "BAD_DURATION"),
    (Z + "٠٠:01:07" + P, "BAD_DURATION"),
]


@pytest.fixture(scope="module")
def logs(spark):
    return spark.createDataFrame(
        [(i, text) for i, (text, _) in enumerate(LOGS)], "log_id bigint, log_text string"
    ).repartition(3)


def test_price_of_one_call(spark):
    text = "".join(d + ",123-456-789\n" for d, _ in PRICES)
    log = spark.createDataFrame([(1, text)], "log_id bigint, log_text string")
    rated = rate_calls(parse_call_records(split_call_logs(log))).orderBy("line_no").collect()
    assert [r.cents for r in rated] == [c for _, c in PRICES]
    assert rated[4].tier == "per_second" and rated[5].tier == "per_minute"


def test_whole_logs(logs):
    result = bill_call_logs(logs, on_error="skip")
    bills = {r.log_id: r.bill_cents for r in result.bills.collect()}
    rejects = {r.log_id: r for r in result.rejects.collect()}
    for i, (_, want) in enumerate(LOGS):
        got = bills[i] if i in bills else rejects[i].error_code
        assert got == want, f"log {i}: {got} != {want}"
    assert not set(bills) & set(rejects)


def test_reject_details(logs):
    rejects = {r.log_id: r for r in bill_call_logs(logs, on_error="skip").rejects.collect()}
    assert (rejects[16].line_no, rejects[16].detail) == (None, "Log size out of range")
    assert (rejects[18].detail, rejects[19].detail) == ("Log has no calls", "Log is null")
    assert (rejects[21].line_no, rejects[21].detail) == (2, "Line 2 is too short")
    assert (rejects[23].line_no, rejects[23].detail) == (2, "Line 2 is too short")
    assert (rejects[24].line_no, rejects[24].detail) == (2, "Line 2 has a bad duration")


def test_statements_sum_to_bills(logs):
    bills = {r.log_id: r.bill_cents for r in bill_call_logs(logs, on_error="skip").bills.collect()}
    statement = itemised_statements(logs)
    from_statements = {r.log_id: r.bill_cents for r in total_bill(statement).collect()}
    assert from_statements == bills
    waived = statement.where("waived").groupBy("log_id").count().collect()
    assert all(r["count"] == 1 for r in waived) and len(waived) == len(bills)


def test_strict_billing_fails_on_a_refused_log(logs):
    with pytest.raises(Exception, match="refused: LOG_SIZE|refused: NO_CALLS|refused: NULL_LOG|refused: SHORT_LINE|refused: BAD_DURATION"):
        bill_call_logs(logs, on_error="fail").bills.collect()
    accepted = logs.where("log_id < 15")
    assert bill_call_logs(accepted, on_error="fail").bills.count() == 15
