"""Repair of conversations against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest

from callrate.llm.conversations import Symbol, plan_edits, repair_report, repair_turns

WIDE = "conv_id bigint, turn bigint, role string, text string, place string, fault string, with_text string"
COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def cheapest(turns):
    """``cost, audit, kept turns`` by a search through every sequence of edits, in order of cost and audit.

    ``turns`` holds ``role, text, fault``.
    """
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, kept = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, kept
        state = (i, len(roles) and roles[-1], len(roles) > 0)
        if state in done:
            continue
        done.add(state)
        steps = [(2, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles, kept))
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                steps += [(late, "K", i + 1, role, text)] if role else []
                steps += [(2 + late, "R", i + 1, other, text) for other in ("user", "assistant") if other != role]
        for more, edit, after, role, text in steps:
            longer = roles + role[:1]
            if any(re.fullmatch("(s?(ua)+)?", longer + rest) for rest in ("", "a", "ua")):
                heapq.heappush(heap, (cost + more, audit + edit, after, longer, (*kept, f"{role}:{text}")))


def expected(rows):
    """The report on one conversation's ``turn, role, text`` rows, stated plainly."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        faults.append(fault)
        seen.add((role, text))
    cost, audit, kept = cheapest([(role, text, fault) for (_, role, text), fault in zip(rows, faults)])
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return [gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()]


def conversations(n, seed=5):
    chosen = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Made up.", "Is it?", "cut off", "Yes! \n", "", " \t", None, "é.", "日本"]
    made = {}
    for conv_id in range(n):
        length = chosen.choice([1, 2, 3, 5, 8, 12])
        turns = [chosen.choice([None, *range(12)]) for _ in range(length)]
        made[conv_id] = [
            (turn, chosen.choice(roles[: chosen.choice([4, 5, 8])]), chosen.choice(texts) or chosen.choice(["", None, f"Text {i}."]))
            for i, turn in enumerate(turns)
        ]
    return made


def test_reports_match_a_search_over_all_edits(spark):
    made = conversations(150)
    rows = [(conv_id, *turn, "x", "y", "z") for conv_id, turns in made.items() for turn in turns]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in [*made, 900, 900, None]], "conv_id bigint")
    report = repair_report(spark.createDataFrame(rows, WIDE).repartition(5), ids)
    got = {row.conv_id: [row[c] for c in COLUMNS[1:]] for row in report.collect()}
    nothing = [0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()]
    assert got == {conv_id: expected(turns) for conv_id, turns in made.items()} | {900: nothing, None: nothing}


def test_repaired_turns_alternate(spark):
    rows = [(conv_id, *turn, "x", "y", "z") for conv_id, turns in conversations(60, seed=8).items() for turn in turns]
    found = repair_turns(spark.createDataFrame(rows, WIDE)).orderBy("conv_id", "place").collect()
    for _, turns in groupby(found, lambda row: row.conv_id):
        turns = list(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(row.role[0] for row in turns if row.edit != "D"))
        assert all(row.text == "" for row in turns if row.edit == "I")
    assert sum(row.edit != "I" for row in found) == len(rows)


@pytest.mark.parametrize("initial", ["u", "a", "s"])
def test_long_runs_equal_their_turns_one_by_one(initial):
    symbol = Symbol(initial, "truncated")
    assert plan_edits([(symbol, 300)]) == plan_edits([(symbol, 1)] * 300)
    audit, cost = plan_edits([(symbol, 200_000)])
    assert len(audit) >= 200_000 and cost >= 200_000


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], WIDE)).collect() == []
