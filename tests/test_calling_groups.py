"""Calling patterns, running totals and feed activity against plain Python on made-up calls and deliveries."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from callrate.operators import bill_history, feed_activity
from callrate.operators.billing import bill_call_logs
from callrate.operators.delivery_feed import latest_feed_versions
from callrate.operators.ordering import exact_percentiles, running_totals
from callrate.plans import delivery_feed
from callrate.plans import billing_sql as sql
from tests.compare import duckdb_rows


def made_up_calls(seed: int, n_accounts: int, n_numbers: int) -> dict[int, set[str]]:
    """Accounts that mostly share a few numbers, and a block of accounts with equal sets."""
    chosen = random.Random(seed)
    numbers = [f"{i % 3}{i:02d}-000-{i:03d}" for i in range(n_numbers)]
    dialled = {}
    for account in range(n_accounts):
        circle = numbers[account % 4 :: 4]
        dialled[account - 3] = set(chosen.sample(circle, min(len(circle), chosen.choice([1, 2, 3, 6]))) + numbers[:1] * (account % 2))
    equal = {f"999-{i:03d}-000" for i in range(30)}
    return dialled | {1000 + i: equal for i in range(3)} | {2000: {"888-888-888"}}


@pytest.fixture(scope="module", params=[1, 2])
def calls(request, spark):
    dialled = made_up_calls(request.param, 24, 22)
    rows = [(account, phone, 1 + len(phone) % 2) for account, phones in dialled.items() for phone in phones]
    return dialled, spark.createDataFrame(rows + rows[:5], "log_id bigint, phone string, n_calls bigint").repartition(3)


def cores_and_groups(dialled: dict[int, set[str]]) -> set[tuple]:
    """Peels the graph of accounts and numbers level by level."""
    links = defaultdict(set)
    for account, phones in dialled.items():
        for phone in phones:
            links[account].add(phone)
            links[phone].add(account)
    core, left, k = {}, set(links), 0
    while left:
        k += 1
        while weak := {node for node in left if len(links[node] & left) < k}:
            core |= dict.fromkeys(weak, k - 1)
            left -= weak
    found = set()
    for node in links:
        group, open_nodes = {node}, [node]
        while open_nodes:
            new = {other for other in links[open_nodes.pop()] if core[other] >= core[node]} - group
            group |= new
            open_nodes += new
        smallest = min(member for member in group if isinstance(member, int))
        found.add(("account" if isinstance(node, int) else "number", str(node), core[node], smallest))
    return found


def test_running_totals_and_percentiles(spark):
    chosen = random.Random(6)
    values = [chosen.choice([-5, 0, 7, chosen.randrange(-1000, 10**9)]) for _ in range(999)]
    rows = spark.createDataFrame(list(enumerate(values)), "id bigint, value bigint").repartition(6)
    added = running_totals(rows, [F.desc("value"), F.asc("id")], {"place": F.lit(1), "total": F.col("value")})
    total, want = 0, []
    for place, (value, i) in enumerate(sorted(((v, i) for i, v in enumerate(values)), key=lambda x: (-x[0], x[1])), 1):
        total += value
        want.append((i, value, place, total))
    assert sorted(tuple(row) for row in added.collect()) == sorted(want)
    ordered = sorted(values)
    for buckets in (100, 4096):
        found = exact_percentiles(rows.select("value"), ["0.5", "0.9", "0.99", "0", "1"], buckets)
        assert found == [(p, ordered[max(0, -(-int(p * 100) * 999 // 100) - 1)]) for p in (0.5, 0.9, 0.99, 0.0, 1.0)]
    ten = spark.createDataFrame([(i,) for i in range(1, 11)], "value bigint")
    assert exact_percentiles(ten, ["0.9"]) == [(0.9, 9)]
    assert exact_percentiles(ten.limit(0), ["0.9"]) == []


def test_rolling_logs_are_close_and_grow_by_new_days_only(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.1")
    _, want = duckdb_rows(data_dir, sql.ROLLING_ACTIVE_LOGS_EXACT_SQL)
    first = delivery_feed.rolling_active_logs(spark, data_dir, scratch).collect()
    got = {row.day: (row.active_7d, row.active_30d) for row in first}
    assert set(got) == {day for day, _, _ in want}
    for day, *exact in want:
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(got[day], exact)), day
    before = {name: os.listdir(f"{scratch}/days/{name}") for name in os.listdir(f"{scratch}/days") if name.startswith("day=")}
    again = delivery_feed.rolling_active_logs(spark, data_dir, scratch).collect()
    assert sorted(first) == sorted(again)
    rewritten = [name for name, files in before.items() if os.listdir(f"{scratch}/days/{name}") != files]
    assert rewritten == [max(before)]


def test_an_outage_of_exactly_an_hour(spark):
    start = dt.datetime(2026, 1, 1, 0, 30)
    arrivals = [0, 1, 61, 120, 181]  # minutes; 60 minutes apart is an outage, 59 is not
    rows = [(i, i, start + dt.timedelta(minutes=minute - 1), start + dt.timedelta(minutes=minute), "") for i, minute in enumerate(arrivals)]
    rows += [(9, 9, start + dt.timedelta(minutes=30), start + dt.timedelta(minutes=200), "")] * 2
    feed = spark.createDataFrame(rows, "delivery_id bigint, log_id bigint, sent_at timestamp, received_at timestamp, log_text string")
    found = feed_activity.feed_outages(feed).orderBy("started_at").collect()
    minutes = [((row.started_at - start).seconds // 60, row.gap_seconds, row.n_held) for row in found]
    assert minutes == [(1, 3600, 2), (120, 3660, 1)]


def test_adjustments_lead_from_the_first_bill_to_the_last(spark):
    """Many deliveries of few logs, in any order of sending and arrival, scanned in pieces of an hour."""
    chosen = random.Random(8)
    texts = [None, "", "bad", *[f"00:0{i}:10,100-000-000\n00:0{i}:00,200-000-000\n" for i in range(5)]]
    day = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(300):
        sent = day + dt.timedelta(minutes=chosen.randrange(600))
        rows.append((i, chosen.choice([1, 1, 1, 2, 3]), sent, sent + dt.timedelta(minutes=chosen.choice([0, 5, 300])), chosen.choice(texts)))
    feed = spark.createDataFrame(rows + rows[:9], "delivery_id bigint, log_id bigint, sent_at timestamp, received_at timestamp, log_text string")
    logs = spark.createDataFrame([(1, texts[4]), (2, None), (4, texts[5])], "log_id bigint, log_text string")
    ledger = bill_history.bill_adjustment_ledger(logs, feed).orderBy("received_at", "delivery_id").collect()
    first = {row.log_id: row.bill_cents for row in bill_call_logs(logs, on_error="skip").bills.collect()}
    current = bill_call_logs(latest_feed_versions(feed).select("log_id", "log_text"), on_error="skip").bills
    last = {row.log_id: row.bill_cents for row in current.collect()}
    bills = dict(first)
    for row in ledger:
        assert row.old_bill_cents == bills.get(row.log_id) != row.new_bill_cents
        assert row.adjustment_cents == (row.new_bill_cents or 0) - (row.old_bill_cents or 0)
        bills[row.log_id] = row.new_bill_cents
    assert {log: bill for log, bill in bills.items() if bill is not None} == last | {4: first[4]}
