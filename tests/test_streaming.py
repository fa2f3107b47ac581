"""Streaming and resumable jobs: stopped and restarted runs give the same tables as one run."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from callrate.operators import delivery_feed, line_feed
from callrate.operators.billing import bill_call_logs
from callrate.session import shared_dir
from callrate.sources.files import read_table
from callrate.streaming import backfill, feeds
from tests.compare import normalise


def _split_into_files(table_path: str, folder: str, n_files: int) -> list[str]:
    """Writes the rows of one Parquet file as ``n_files`` files, in file order."""
    table = pq.read_table(table_path)
    size = -(-table.num_rows // n_files)
    paths = []
    for i in range(n_files):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _stage(paths: list[str], upto: int, into: str) -> None:
    """Makes the first ``upto`` files visible in the stream's source folder."""
    for path in paths[:upto]:
        target = os.path.join(into, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


@pytest.fixture
def feed_files(data_root, scratch):
    parts = os.path.join(scratch, "parts")
    os.makedirs(parts)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    paths = _split_into_files(os.path.join(data_root, "sf0.01", "log_feed.parquet"), parts, 6)
    return paths, source


def test_dedupe_stream_survives_restarts(spark, data_root, scratch, feed_files):
    paths, source = feed_files
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for upto in (2, 2, 5, 6):
        _stage(paths, upto, source)
        feeds.dedupe_feed_stream(spark, source, out, ckpt, max_bytes_per_trigger=1)
    got = feeds.read_deduped_feed(spark, out)
    want = delivery_feed.dedupe_log_feed(read_table(spark, os.path.join(data_root, "sf0.01"), "log_feed"))
    assert normalise(got.collect()) == normalise(want.select(*got.columns).collect())


def _bill(spark, source, out, ckpt, **options):
    """The table of current outcomes after one run of the stream."""
    feeds.bill_feed_stream(spark, source, out, ckpt, **options)
    return feeds.read_feed_outcomes(spark, out)


def test_feed_bills_survive_restarts_and_batch_sizes(spark, data_root, scratch, feed_files):
    paths, source = feed_files
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for upto in (1, 3, 3, 6):
        _stage(paths, upto, source)
        outcomes = _bill(spark, source, out, ckpt, max_bytes_per_trigger=1)
    assert sum(name.startswith("chunk=") for name in os.listdir(out)) == 6
    one_go = _bill(spark, source, os.path.join(scratch, "one_go"), os.path.join(scratch, "ckpt2"))
    assert normalise(outcomes.collect()) == normalise(one_go.collect())
    latest = delivery_feed.latest_feed_versions(read_table(spark, os.path.join(data_root, "sf0.01"), "log_feed"))
    expected = bill_call_logs(latest.select("log_id", "log_text"), on_error="skip")
    bills, rejects = outcomes.where("status = 'billed'"), outcomes.where("status = 'refused'")
    assert normalise(bills.select("log_id", "bill_cents").collect()) == normalise(expected.bills.collect())
    assert normalise(rejects.select(*expected.rejects.columns).collect()) == normalise(expected.rejects.collect())


def test_a_replayed_batch_is_not_applied_twice(spark, scratch):
    write = feeds.write_chunk(scratch)
    totals = "log_id bigint, phone string, n_calls bigint, cents bigint"
    write(spark.createDataFrame([(1, "a", 1, 9), (1, "b", 2, 5)], totals), 0)
    for _ in range(2):
        write(spark.createDataFrame([(1, "a", 3, 7)], totals), 1)
    assert sorted(tuple(r) for r in feeds.read_number_totals(spark, scratch).collect()) == [(1, "a", 3, 7), (1, "b", 2, 5)]


def test_running_totals_survive_restarts(spark, data_root, scratch):
    parts, source = os.path.join(scratch, "parts"), os.path.join(scratch, "source")
    os.makedirs(parts)
    os.makedirs(source)
    paths = _split_into_files(os.path.join(data_root, "sf0.01", "call_lines.parquet"), parts, 5)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for upto in (2, 4, 5):
        _stage(paths, upto, source)
        feeds.totals_by_number_stream(spark, source, out, ckpt, max_bytes_per_trigger=1)
    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "call_lines")
    want = line_feed.totals_by_number_lines(line_feed.dedupe_call_lines(lines))
    assert normalise(feeds.read_number_totals(spark, out).collect()) == normalise(want.collect())


def test_backfill_resumes_without_duplicates(spark, data_root, scratch):
    parts, source = os.path.join(scratch, "parts"), os.path.join(scratch, "source")
    os.makedirs(parts)
    os.makedirs(source)
    paths = _split_into_files(os.path.join(data_root, "sf0.01", "call_logs.parquet"), parts, 4)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for upto in (1, 1, 3, 4):
        _stage(paths, upto, source)
        backfill.backfill_bills(spark, source, out, ckpt, max_bytes_per_trigger=1)
    logs = read_table(spark, os.path.join(data_root, "sf0.01"), "call_logs")
    want = bill_call_logs(logs, on_error="skip")
    assert normalise(backfill.read_backfill(spark, out).collect()) == normalise(want.bills.collect())
    assert normalise(backfill.read_backfill(spark, out, "rejects").collect()) == normalise(want.rejects.collect())


def _write_deliveries(spark, path: str, rows: list[tuple]) -> None:
    """Made-up deliveries ``(delivery_id, log_id, day)`` as one Parquet file."""
    made = [(i, log, dt.datetime(2026, 1, day), dt.datetime(2026, 1, day, 5), "00:00:10,111-111-111\n") for i, log, day in rows]
    table = spark.createDataFrame(made, feeds.FEED_SCHEMA).toPandas()
    table.to_parquet(path, coerce_timestamps="us")


def test_late_deliveries_and_old_files_are_not_lost(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, name) for name in ("source", "out", "ckpt"))
    os.makedirs(source)
    _write_deliveries(spark, os.path.join(source, "a.parquet"), [(1, 1, 9), (2, 2, 20)])
    feeds.dedupe_feed_stream(spark, source, out, ckpt)
    _bill(spark, source, f"{out}-bills", f"{ckpt}-bills")
    old = os.path.join(source, "b.parquet")
    _write_deliveries(spark, old, [(1, 1, 9), (3, 3, 1), (4, 1, 5)])  # a copy, a late one, an older version
    ten_days_ago = os.path.getmtime(old) - 10 * 86_400
    os.utime(old, (ten_days_ago, ten_days_ago))
    _write_deliveries(spark, os.path.join(source, "c.parquet"), [(5, 5, 21), (5, 5, 21)])
    feeds.dedupe_feed_stream(spark, source, out, ckpt)
    assert sorted(row.delivery_id for row in feeds.read_deduped_feed(spark, out).collect()) == [1, 2, 3, 4, 5]
    bills = _bill(spark, source, f"{out}-bills", f"{ckpt}-bills")
    assert sorted((row.log_id, row.version_delivery_id) for row in bills.collect()) == [(1, 1), (2, 2), (3, 3), (5, 5)]


def test_small_files_share_a_batch_and_leave_no_folders(spark, data_root, scratch, feed_files):
    paths, source = feed_files
    _stage(paths, 6, source)
    before = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    out = os.path.join(scratch, "out")
    feeds.bill_feed_stream(spark, source, out, os.path.join(scratch, "ckpt"))
    assert [name for name in os.listdir(out) if name.startswith("chunk=")] == ["chunk=0"]
    assert set(os.listdir(shared_dir(spark).removeprefix("file:"))) == before
