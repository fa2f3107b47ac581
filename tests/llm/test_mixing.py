"""Mixing of sources on made-up documents: targets, amounts taken, and what each shard holds."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from callrate.llm import mixing

WIDE = "doc_id bigint, source string, text string, size string, block string, shard string, target string"
WEIGHTS = {"B": 3, "a": 1, "b": 2, "é": 3, "日": 1, None: 2}


def documents():
    chosen = random.Random(4)
    rows = []
    for source, n in {"a": 900, "B": 40, "b": 300, "é": 1, "日": 3, None: 200}.items():
        for _ in range(n):
            words = chosen.choice([0, 1, 2, 5, 30, 30, 80])
            rows.append((len(rows), source, " \n".join(["word"] * words) or chosen.choice([None, "", " \t"])))
    return rows + [rows[0], rows[1], rows[1], (len(rows), "a", "giant " * 3000)]


def shared_out(sizes, share=1.5):
    """Targets by sharing out again and again what full sources leave."""
    targets, left = dict.fromkeys(sizes, 0.0), sum(sizes.values()) * share
    while left > 1e-6:
        still_open = {s: WEIGHTS[s] for s in sizes if targets[s] < 2 * sizes[s] - 1e-9}
        part, left = left / sum(still_open.values()), 0
        for source, weight in still_open.items():
            wanted = targets[source] + part * weight
            targets[source] = min(wanted, 2 * sizes[source])
            left += wanted - targets[source]
    return targets


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(*row, "a", "b", "c", "d") for row in documents()], WIDE).repartition(5)


def test_each_source_comes_near_its_target(table):
    sized = mixing.with_sizes(table)
    got = mixing.place(sized, mixing.plan_mix(sized, shards=8)).collect()
    again = mixing.place(sized, mixing.plan_mix(sized.repartition(3), shards=8)).collect()
    assert Counter(map(str, got)) == Counter(map(str, again))
    counts = [(i, source, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for i, source, text in documents()]
    assert Counter((row.doc_id, row.source, row.size) for row in got) == Counter(counts)
    sizes, taken = Counter(), Counter()
    for row in got:
        assert row.taken == len(row.shards) * row.size <= 2 * row.size
        sizes[row.source] += row.size
        taken[row.source] += row.taken
    targets = shared_out(sizes)
    for row in got:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
    for source in sizes:
        smallest = min(size for _, name, size in counts if name == source and size)
        assert 0 <= targets[source] - taken[source] <= max(smallest, 3), source


def test_shards_hold_the_same_mixture(spark):
    rows = [(i, "abbb"[i % 4], "one two three") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    mixed = mixing.mixed_shards(docs, weights=(1, 1), share=1.0, shards=5)
    counts = defaultdict(Counter)
    for row in mixed.groupBy("shard", "document.source").count().collect():
        counts[row.shard][row.source] += row["count"]
    assert sorted(counts) == [0, 1, 2, 3, 4]
    for shard in counts.values():
        assert 3000 < sum(shard.values()) < 5000 and 0.3 < shard["a"] / sum(shard.values()) < 0.7
    order = mixed.where("shard = 0").select("document.doc_id").collect()
    assert [row.doc_id for row in order] != sorted(row.doc_id for row in order)


def test_quotas_are_exact_and_drawn_blindly(spark):
    quotas = spark.createDataFrame([(0, 1000), (1, 0), (2, 3000), (3, 1)], "source_no int, units bigint")
    dealt = mixing.split_quotas(quotas, 7).collect()
    assert Counter((row.source_no, row.unit) for row in dealt) == Counter(
        [(0, i) for i in range(1000)] + [(2, i) for i in range(3000)] + [(3, 0)]
    )
    shards = Counter(row.shard for row in dealt)
    assert sorted(shards) == list(range(7)) and max(shards.values()) - min(shards.values()) <= 3
    of_first = Counter(row.shard for row in dealt if row.source_no == 0)
    assert all(90 < n < 200 for n in of_first.values()) and len(set(of_first.values())) > 1


def test_draws_follow_the_distribution(spark):
    numbers = [F.lit(n).cast("bigint") for n in (5, 12, 6)]
    drawn = spark.range(20_000).select(mixing.hypergeometric(*numbers, F.rand(3)).alias("n")).groupBy("n").count()
    shares = {row.n: row["count"] / 20_000 for row in drawn.collect()}
    assert shares == pytest.approx({0: 7 / 924, 1: 105 / 924, 2: 350 / 924, 3: 350 / 924, 4: 105 / 924, 5: 7 / 924}, abs=0.02)


def test_empty_table(spark):
    sized = mixing.with_sizes(spark.createDataFrame([], WIDE))
    assert mixing.place(sized, mixing.plan_mix(sized)).collect() == []
