"""Repairing conversations whose turns are missing, repeated, cut off or out of turn.

A repaired conversation has an optional system turn, then user and assistant
turns in alternation, and ends with the assistant. Turns are kept, given
another role, deleted, or inserted with an empty text, at the least total cost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# Costs of the edits, and of a truncated turn that stays. Edits are named by their initials in the audit.
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"

# What a repaired conversation may continue with: nothing written yet, after a system, a user, an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
NEXT = [{"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER}]
# The turn that an insertion or a new role makes in each state.
MADE_ROLE = ["user", "user", "assistant", "user"]
MADE_STATE = [NEXT[state][role[0]] for state, role in enumerate(MADE_ROLE)]
NEVER = float("inf")

Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]


class Symbol(NamedTuple):
    """All that matters about a turn for the repair: its role's first character and its fault."""

    initial: str
    fault: str | None


def with_inserts(costs: list[float]) -> Vector:
    """The least cost from each state when turns may be inserted first; two are as many as can help."""
    for _ in range(2):
        costs = [min(costs[state], INSERT_COST + costs[MADE_STATE[state]]) for state in STATES]
    return tuple(costs)


# Cost of ending a conversation in each state.
ENDING = with_inserts([0, NEVER, NEVER, 0])


def choices(symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
    """``edit, cost, next state`` of each way to treat a turn, edits in the order of their initials."""
    yield DELETE, DELETE_COST, state
    if symbol.fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if symbol.fault == TRUNCATED else 0
        if symbol.initial in NEXT[state]:
            yield KEEP, extra, NEXT[state][symbol.initial]
        yield REROLE, REROLE_COST + extra, MADE_STATE[state]


def times(left: Matrix, right: Matrix) -> Matrix:
    """The min-plus product: least cost from state to state over both."""
    return tuple(tuple(min(row[k] + right[k][j] for k in STATES) for j in STATES) for row in left)


def apply(matrix: Matrix, ahead: Vector) -> Vector:
    return tuple(min(row[k] + ahead[k] for k in STATES) for row in matrix)


@lru_cache(4096)
def power(symbol: Symbol, k: int) -> Matrix:
    """Least costs from state to state over ``2 ** k`` equal turns, insertions before each included."""
    if k:
        half = power(symbol, k - 1)
        return times(half, half)
    columns = []
    for end in STATES:
        direct = [min([c for _, c, to in choices(symbol, s) if to == end], default=NEVER) for s in STATES]
        columns.append(with_inserts(direct))
    return tuple(zip(*columns))


def before_run(symbol: Symbol, length: int, ahead: Vector) -> Vector:
    """Costs from each state before ``length`` equal turns, given the costs after them."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            ahead = apply(power(symbol, k), ahead)
    return ahead


def unroll(symbol: Symbol, length: int, state: int, ahead: Vector) -> tuple[str, int]:
    """The cheapest edits of a run from ``state``, the first in ASCII order among equals, and the state after it."""
    if length > 1:
        half = length // 2
        first, state = unroll(symbol, length - half, state, before_run(symbol, half, ahead))
        second, state = unroll(symbol, half, state, ahead)
        return first + second, state
    here, edits = before_run(symbol, 1, ahead), ""
    while True:
        fitting = [(edit, to) for edit, cost, to in choices(symbol, state) if cost + ahead[to] == here[state]]
        made = MADE_STATE[state]
        if INSERT_COST + here[made] == here[state] and not (fitting and fitting[0][0] < INSERT):
            edits, state = edits + INSERT, made
        else:
            return edits + fitting[0][0], fitting[0][1]


def plan_edits(runs: list[tuple[Symbol, int]]) -> tuple[str, int]:
    """The audit of a conversation, given as runs of equal symbols, and its cost."""
    ahead = [ENDING]
    for symbol, length in reversed(runs):
        ahead.append(before_run(symbol, length, ahead[-1]))
    cost, state, audit = int(ahead.pop()[START]), START, []
    for symbol, length in runs:
        edits, state = unroll(symbol, length, state, ahead.pop())
        audit.append(edits)
    while ENDING[state]:
        audit.append(INSERT)
        state = MADE_STATE[state]
    return "".join(audit), cost


@dataclass
class Structure:
    """What is known of a conversation once its turns have been read in order without their texts."""

    runs: list[list] = field(default_factory=list)
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0))
    illegal: int = 0
    first: int | None = None
    last: int | None = None
    distinct: int = 0

    def add(self, turn: int | None, role: str, fault: str | None) -> None:
        symbol = Symbol(role[:1], fault)
        if self.runs:
            self.illegal += self.runs[-1][0].initial + symbol.initial not in ("su", "ua", "au")
        if self.runs and self.runs[-1][0] == symbol:
            self.runs[-1][1] += 1
        else:
            self.runs.append([symbol, 1])
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.distinct += 1

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.distinct if self.distinct else 0


def repaired(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str, str]]:
    """``edit, role, text`` for each edit of ``audit``, taking its turns (``role, text``) in order."""
    turns, state = iter(turns), START
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit in (INSERT, REROLE):
            role = MADE_ROLE[state]
        if edit != DELETE:
            state = NEXT[state][role[0]]
        yield edit, role, text


def rows_in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in one partition and in order, all of them without texts first, then with.

    Columns: ``conv_id, with_text, place, turn, role, fault, text``. A null role
    or text counts as one space. Turns of one number are ordered by role and text.
    """
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    rows = rows.withColumn("again", F.row_number().over(same) > 1).withColumn("place", F.row_number().over(in_order))
    fault = F.when(end == "", BLANK).when(F.col("again"), DUPLICATE).when(~end.isin(*SENTENCE_ENDS), TRUNCATED)
    rows = rows.select("conv_id", "place", "turn", "role", fault.alias("fault"), F.col("text").alias("whole"))
    twice = rows.withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True))))
    text = F.when(F.col("with_text"), F.col("whole")).alias("text")
    return twice.select("conv_id", "with_text", "place", "turn", "role", "fault", text).sortWithinPartitions(
        "conv_id", "with_text", "place"
    )


def read_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``conv_id, structure, turns`` of each conversation; ``turns`` (``role, text``) are read as they are used."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    parts = groupby(rows, itemgetter(0, 1))
    for (conv_id, _), part in parts:
        structure = Structure()
        for _, _, _, turn, role, fault, _ in part:
            structure.add(turn, role, fault)
        _, texts = next(parts)
        yield conv_id, structure, ((row[4], row[6]) for row in texts)


# Rows, and characters in them, that are returned to Spark at once.
OUTPUT_ROWS, OUTPUT_CHARS = 2048, 1 << 24


def in_partitions(turns: DataFrame, function, schema: StructType) -> DataFrame:
    """Runs ``function(conv_id, structure, turns)``, which gives rows of ``schema``, over every conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, rows, chars = to_arrow_schema(schema), [], 0

        def batch() -> pa.RecordBatch:
            columns = [pa.array(values, kind.type) for values, kind in zip(zip(*rows), arrow)]
            return pa.RecordBatch.from_arrays(columns, schema=arrow)

        for conversation in read_conversations(batches):
            for row in function(*conversation):
                rows.append(row)
                chars += sum(len(value) for value in row if isinstance(value, str))
                if len(rows) == OUTPUT_ROWS or chars > OUTPUT_CHARS:
                    yield batch()
                    rows, chars = [], 0
        if rows:
            yield batch()

    return rows_in_order(turns).mapInArrow(run, schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired turns of every conversation: ``conv_id, place int, edit string, role string, text string``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read. A
    turn is blank without a character other than white space, a duplicate if its
    role and text came earlier, or truncated if it does not end a sentence; the
    first fault counts. A turn whose role is empty or unknown fits nowhere. Blank and duplicate turns are deleted (edit ``D``, still
    listed with their old text); other turns are kept (``K``), get another role
    (``R``) or are deleted, and empty ones are inserted (``I``), at the least
    cost. Turns come in order of their number, nulls first. An empty table gives
    an empty one.

    A conversation is read by one task as a stream: the runs of its structure
    and its edits are held in memory, its texts are not.
    """
    schema = StructType([turns.select("conv_id").schema[0], *StructType.fromDDL("place int, edit string, role string, text string")])

    def rows(conv_id, structure: Structure, texts: Iterable[tuple[str, str]]) -> Iterator[tuple]:
        audit, _ = plan_edits(structure.runs)
        for place, turn in enumerate(repaired(texts, audit)):
            yield conv_id, place, *turn

    return in_partitions(turns, rows, schema)


REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation, its repair by ``repair_turns``, and a digest of the result.

    Columns: ``conv_id``; ``gaps`` (turn numbers missing between the first and
    the last); ``blank, duplicate, truncated`` (turns by fault); ``illegal``
    (neighbours that may not follow each other); ``cost`` and ``audit`` (initials
    of the edits in order); ``repaired_sha256`` of the lines ``role:text`` that
    are left. With ``conversations`` there is a row for each id in it, null
    included; ids without turns get zeros and an empty repair.
    """
    schema = StructType([turns.select("conv_id").schema[0], *StructType.fromDDL(REPORT)])

    def report(conv_id, structure: Structure, texts: Iterable[tuple[str, str]]) -> Iterator[tuple]:
        audit, cost = plan_edits(structure.runs)
        digest, separator = hashlib.sha256(), ""
        for edit, role, text in repaired(texts, audit):
            if edit != DELETE:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
        yield conv_id, structure.gaps, *structure.faults.values(), structure.illegal, cost, audit, digest.hexdigest()

    found = in_partitions(turns, report, schema)
    if conversations is None:
        return found
    empty = dict.fromkeys(found.columns[1:-2], 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    every = conversations.select(F.col("conv_id").alias("id")).distinct()
    rows = every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    return rows.withColumnRenamed("id", "conv_id").fillna(empty)
