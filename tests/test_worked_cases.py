"""Small made-up inputs whose results were worked out by hand from the billing rules."""

import datetime as dt
import os

from callrate.functions.pricing import TARIFF_COLUMNS
from callrate.operators import billing, delivery_feed, line_feed, revenue

FEED = "delivery_id bigint, log_id bigint, sent_at timestamp, received_at timestamp, log_text string"
TARIFFS = "tariff_id bigint, tariff_code string, cents_per_second int, cents_per_minute int, threshold_minutes int, per_second_hour_factor int"

# Ten seconds cost 30 cents, one minute 180, six minutes 900.
TEN_SECONDS = "00:00:10,111-111-111"
ONE_MINUTE = "00:01:00,222-222-222"
SIX_MINUTES = "00:06:00,333-333-333"
LINES = [
    (10, 1, TEN_SECONDS), (10, 2, ONE_MINUTE), (10, 3, TEN_SECONDS), (10, 3, TEN_SECONDS),
    (11, 1, SIX_MINUTES),
    (12, 4, "ab:00:10,111-111-111"), (12, 9, "00:00:10"), (12, 10, ONE_MINUTE),
    (13, 2, "00:0x:10,111-111-111"),
]


def hour(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=n)


def rows(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def line_table(spark):
    return line_feed.dedupe_call_lines(spark.createDataFrame(LINES, "log_id bigint, line_no bigint, line string"))


def tariff_table(spark):
    assert set(TARIFF_COLUMNS) <= set(TARIFFS.replace(",", "").split())
    return spark.createDataFrame([(1, "standard", 3, 150, 5, 360), (2, "flat", 1, 60, 1, 3600)], TARIFFS)


def test_stale_deliveries_and_equal_sending_times(spark):
    feed = spark.createDataFrame(
        [
            (1, 1, hour(1), hour(2), "a"),
            (2, 1, hour(3), hour(3), "b"),
            (3, 1, hour(2), hour(4), "c"),  # delivery 2 is newer and had arrived
            (4, 1, hour(3), hour(5), "d"),  # sent when 2 was, larger id: the newest so far
            (0, 1, hour(3), hour(6), "e"),  # sent when 2 and 4 were, smaller id
            (6, 2, hour(1), hour(5), "f"),  # the newer version arrived at the same moment, not before
            (7, 2, hour(2), hour(5), "g"),
        ],
        FEED,
    )
    stale = delivery_feed.stale_feed_deliveries(feed)
    assert rows(stale, "delivery_id", "newer_delivery_id", "delay_seconds") == [(0, 4, 10_800), (3, 2, 7_200)]
    latest = delivery_feed.latest_feed_versions(feed.union(feed))
    assert rows(latest, "log_id", "delivery_id", "n_versions") == [(1, 4, 5), (2, 7, 2)]


def test_resends_and_corrections(spark):
    feed = spark.createDataFrame(
        [
            (5, 1, hour(1), hour(9), "x"), (4, 1, hour(2), hour(1), "x"), (3, 1, hour(3), hour(1), "X"),
            (2, 1, hour(4), hour(1), "x"), (2, 1, hour(4), hour(1), "x"),
            (7, 2, hour(1), hour(1), None), (8, 2, hour(1), hour(1), None), (9, 2, hour(1), hour(1), ""),
            (10, 3, hour(1), hour(1), None),
        ],
        FEED,
    )
    report = delivery_feed.feed_resend_report(feed)
    assert report.columns == ["log_id", "n_versions", "n_resends", "n_corrections"]
    assert rows(report, "*") == [(1, 4, 1, 2), (2, 3, 1, 1), (3, 1, 0, 0)]


def test_line_fed_refusals_and_waivers(spark):
    billed = line_feed.bill_call_lines(line_table(spark))
    assert rows(billed.bills, "log_id", "n_calls", "bill_cents") == [(10, 3, 180), (11, 1, 0)]
    assert rows(billed.rejects, "log_id", "error_code", "line_no") == [(12, "SHORT_LINE", 9), (13, "BAD_DURATION", 2)]
    statement = line_feed.statement_call_lines(line_table(spark))
    assert rows(statement, "log_id", "phone", "cents", "phone_rank", "billed_cents") == [
        (10, "111-111-111", 60, 1, 0), (10, "222-222-222", 180, 2, 180), (11, "333-333-333", 900, 1, 0),
    ]
    usage = line_feed.number_usage_lines(line_table(spark))
    assert rows(usage, "phone", "n_logs", "n_calls", "rated_cents", "billed_cents", "n_logs_waived") == [
        ("111-111-111", 1, 2, 60, 0, 1), ("222-222-222", 1, 1, 180, 180, 0), ("333-333-333", 1, 1, 900, 0, 1),
    ]


def test_bills_under_two_tariffs(spark):
    """On the flat tariff a second costs 1 cent and, from one minute on, a started minute 60."""
    expected = [(1, 10, 180), (1, 11, 0), (2, 10, 60), (2, 11, 0)]
    lines = line_feed.bills_under_tariffs_lines(line_table(spark), tariff_table(spark))
    assert rows(lines, "tariff_id", "log_id", "bill_cents") == expected
    logs = [(10, f"{TEN_SECONDS}\n{ONE_MINUTE}\n{TEN_SECONDS}\n"), (11, SIX_MINUTES), (12, "00:00:10")]
    logs = spark.createDataFrame(logs, "log_id bigint, log_text string")
    assert rows(billing.bills_under_tariffs(logs, tariff_table(spark)), "tariff_id", "log_id", "bill_cents") == expected
    compared = line_feed.tariff_revenue_comparison_lines(line_table(spark), tariff_table(spark))
    assert rows(compared, "tariff_id", "n_logs", "rated_cents", "billed_cents", "diff_cents") == [
        (1, 2, 1140, 180, 0), (2, 2, 440, 60, -120),
    ]


def test_a_log_is_billed_as_one_over_pieces_and_tables(spark):
    """The smallest number is called in the first and third piece of log 20, and in another table than the rest of log 22."""
    far = line_feed.LINES_PER_PIECE
    lines = [
        (20, 1, TEN_SECONDS), (20, 2, SIX_MINUTES), (20, far + 1, ONE_MINUTE), (20, far + 2, SIX_MINUTES), (20, 2 * far, TEN_SECONDS),
        (21, 1, ONE_MINUTE), (21, far, "00:00:10"),
        (22, 1, ONE_MINUTE), (None, 1, ONE_MINUTE), (23, 1, None),
    ]
    schema = "log_id bigint, line_no bigint, line string"
    lines = line_feed.dedupe_call_lines(spark.createDataFrame(lines + lines, schema))
    more = spark.createDataFrame([(22, 1, TEN_SECONDS), (22, 2, SIX_MINUTES), (24, 1, ONE_MINUTE)], schema)
    bills = line_feed.line_bills_under_tariffs(lines, tariff_table(spark), more)
    assert rows(bills, "tariff_id", "log_id", "rated_cents", "bill_cents", "standard_cents") == [
        (1, 20, 2040, 1980, 1980), (1, 22, 1110, 1080, 1080), (1, 24, 180, 0, 0),
        (2, 20, 800, 780, 1980), (2, 22, 430, 420, 1080), (2, 24, 60, 0, 0),
    ]
    best = revenue.best_tariff_per_account(bills)
    assert rows(best, "*") == [(20, 2, 780, 1980, 1200), (22, 2, 420, 1080, 660), (24, 1, 0, 0, 0)]


def test_cube_waives_one_number_of_a_log_in_both_tiers(spark):
    more = [(14, 1, TEN_SECONDS), (14, 2, "00:06:00,111-111-111"), (14, 3, ONE_MINUTE), (None, 1, ONE_MINUTE), (15, 1, None)]
    lines = line_table(spark).union(spark.createDataFrame(more, "log_id bigint, line_no bigint, line string"))
    texts = [(1, f"{TEN_SECONDS}\n{ONE_MINUTE}", "logs"), (2, None, "logs"), (3, "", "feed")]
    cube = revenue.revenue_cube(spark.createDataFrame(texts, "log_id bigint, log_text string, source string"), lines)
    parts = cube.where("source IS NOT NULL AND tier IS NOT NULL AND NOT error_total").fillna("billed", "error_code")
    assert rows(parts, "source", "tier", "error_code", "n_calls", "rated_cents", "billed_cents") == [
        ("lines", "per_minute", "billed", 2, 1800, 0),
        ("lines", "per_second", "SHORT_LINE", 1, 180, 0),
        ("lines", "per_second", "billed", 5, 450, 360),
        ("logs", "per_second", "billed", 2, 210, 180),
    ]
    total = cube.where("source IS NULL AND tier IS NULL AND error_total")
    assert rows(total, "n_calls", "rated_cents", "billed_cents") == [(10, 2640, 540)]
