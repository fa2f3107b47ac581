"""Hard negatives against plain integer inner products of all pairs, on made-up vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from callrate.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, label string, vector array<float>, size string, planes string, numbers string, row_block string"


def vectors(n, size=13):
    chosen = random.Random(n)
    centres = [[chosen.gauss(0, 0.4) for _ in range(size)] for _ in range(3)]
    rows = []
    for i in range(n):
        vector = [x + chosen.choice([0, 0.1, 0.3]) * chosen.gauss(0, 1) for x in chosen.choice(centres)]
        rows.append((i, chosen.choice("abbb"), vector))
    rows += [(n, "a", None), (n + 1, None, rows[0][2]), (n + 2, "a", []), (n + 3, "b", [math.nan] * size)]
    rows += [(n + 4, "a", [None] * size), (n + 5, "a", [math.inf] * size), (n + 6, "a", [0.0] * size), rows[0], rows[3]]
    rows += [(n + 7 + i, chosen.choice("ab"), row[2][:5]) for i, row in enumerate(rows[:30])]
    return rows


def plainly(rows, is_anchor, limit=5):
    """The result by scoring every anchor with every row, once per id."""
    used = {}
    for vec_id, label, vector in rows:
        if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            used[vec_id] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    found = []
    for anchor, (label, numbers) in used.items():
        if not is_anchor(anchor):
            continue
        scores = [
            (-sum(a * b for a, b in zip(numbers, others)), vec_id, other)
            for vec_id, (other, others) in used.items()
            if vec_id != anchor and len(others) == len(numbers)
        ]
        scores.sort()
        for high, positive, _ in [s for s in scores if s[2] == label][:limit]:
            fitting = [s for s in scores if s[2] != label and -80 * high <= -100 * s[0] <= -100 * high][:limit]
            found += [(anchor, positive, rank, s[1], -high, -s[0]) for rank, s in enumerate(fitting, 1)]
    return found


def test_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(mining, "ROW_BLOCK", 150)
    rows = vectors(300)
    table = spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], SCHEMA).repartition(4)
    got = [tuple(row) for row in mining.hard_negatives(table, F.col("vec_id") % 9 == 0).collect()]
    want = plainly(rows, lambda vec_id: vec_id % 9 == 0)
    assert len(want) > 300 and sorted(got) == sorted(want)


def test_lookups_give_exact_products():
    chosen = np.random.default_rng(2)
    for largest, size in ((3, 8), (1000, 21), (mining.LARGEST, 100)):
        rows, anchors = chosen.integers(-largest, largest, (2, 40, size))
        planes = mining.bit_planes(rows)
        assert (mining.inner_products(planes, mining.subset_sums(anchors)) == rows @ anchors.T).all()


def test_nothing_to_mine(spark):
    table = spark.createDataFrame([(1, "a", [0.5, 0.5], "", "", "", "")], SCHEMA)
    assert mining.hard_negatives(table, F.lit(True)).collect() == []
    assert mining.hard_negatives(table.limit(0), F.lit(True)).collect() == []
