"""Every job compared with its plain-SQL statement (DuckDB) on the same tables.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

from callrate.plans import billing_sql as sql
from callrate.plans import delivery_feed
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_delays(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    report = delivery_feed.feed_delivery_delays(spark, data_dir)
    assert_same(
        report.select("sent_date", "n_deliveries", "n_late", "max_delay_seconds"),
        data_dir,
        sql.FEED_DELIVERY_DELAYS_EXACT_SQL,
    )
    rows = report.collect()
    assert all(r.p50_delay_seconds <= r.p99_delay_seconds <= r.max_delay_seconds for r in rows)
