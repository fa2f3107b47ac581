"""Physical plans: billing raw logs never shuffles and no row reaches a Python worker."""

import os

from pyspark.sql import functions as F

from callrate.operators.billing import bill_call_logs, itemised_statements
from callrate.operators.line_feed import LINES_PER_PIECE, bill_call_lines, bills_under_tariffs_lines, dedupe_call_lines
from callrate.operators.revenue import revenue_cube
from callrate.sources.files import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_log_bills_are_map_only(spark, data_root):
    logs = read_table(spark, os.path.join(data_root, "sf0.01"), "call_logs")
    plan = _plan(bill_call_logs(logs, on_error="skip").bills)
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<log_id:bigint,log_text:string>" in plan


def test_capped_statements_are_map_only(spark, data_root):
    logs = read_table(spark, os.path.join(data_root, "sf0.01"), "call_logs")
    assert "Exchange" not in _plan(itemised_statements(logs))
    uncapped = _plan(itemised_statements(logs, max_lines=None))
    assert "SinglePartition" not in uncapped and "hashpartitioning(log_id" in uncapped


def test_line_statements_and_repricing_avoid_single_tasks_and_cross_joins(spark, data_root):
    from callrate.operators.line_feed import statement_call_lines

    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "call_lines")
    plan = _plan(statement_call_lines(dedupe_call_lines(lines)))
    assert "SinglePartition" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_line_bills_combine_before_every_shuffle(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "call_lines")
    plan = _plan(bill_call_lines(dedupe_call_lines(lines)).bills)
    assert "SinglePartition" not in plan
    assert plan.count("partial_") >= 3


def test_size_guard_reaches_the_scan(spark, data_root):
    from callrate.operators.validation import filter_log_size

    logs = read_table(spark, os.path.join(data_root, "sf0.01"), "call_logs")
    plan = _plan(filter_log_size(logs))
    assert "PushedFilters: [IsNotNull(log_text), Not(EqualTo(log_text,))]" in plan


def test_deduplicated_lines_stay_together_in_pieces_of_a_log(spark):
    short, size = 20, 40 * LINES_PER_PIECE
    lines = spark.range(short * 50).selectExpr(f"id % {short} AS log_id", f"id div {short} AS line_no", "'' AS line")
    lines = lines.union(spark.range(size).selectExpr("99 AS log_id", "id AS line_no", "'' AS line"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        tasks = dedupe_call_lines(lines.union(lines)).groupBy("log_id", F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.unset(coalesce)
    assert sorted(row["log_id"] for row in tasks if row["log_id"] != 99) == list(range(short))
    huge = [row["count"] for row in tasks if row["log_id"] == 99]
    assert len(huge) > 4 and sum(huge) == size


def test_revenue_cube_reads_lines_once(spark, data_root):
    texts = spark.createDataFrame([(1, "", "logs")], "log_id bigint, log_text string, source string")
    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "call_lines")
    plan = _plan(revenue_cube(texts, dedupe_call_lines(lines)))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_tariff_sums_are_shuffled_once_after_deduplication(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = dedupe_call_lines(read_table(spark, folder, "call_lines"))
    plan = _plan(bills_under_tariffs_lines(lines, read_table(spark, folder, "tariffs")))
    assert plan.count("Exchange hashpartitioning") == 2
