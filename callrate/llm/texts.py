"""Running a Python function over every text of a table, batch by batch, inside Spark tasks, and hashing words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS = "documents"

# Byte tables for ASCII-only rules: text outside ASCII is left alone by both.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


SPACES = (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")
SPACE = re.compile(rb"[\x20\x09-\x0D]")
IS_WORD = np.array([SPACE.match(bytes([b])) is None for b in range(256)])
# A random number per byte value, and an odd base whose powers tell a byte's place.
BYTE_VALUES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
# Text that is hashed at once; longer ones are cut at white space.
HASHED_BYTES = 1 << 20


@lru_cache(1)
def base_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64, for every place in a piece of text."""
    tables = []
    for factor in (BASE, pow(BASE, -1, 2**64)):
        table = np.full(HASHED_BYTES + 1, factor, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of UTF-8 ``data``: each run of bytes without ASCII white space.

    Equal words have equal hashes in every process. A word's hash is the sum of
    its bytes' values times powers of a base, taken from running sums over the
    whole text.
    """
    if len(data) > HASHED_BYTES:
        middle = len(data) // 2
        after = SPACE.search(data, middle)
        # At the first white space after the middle, or the last before it: few cuts are nested, whatever the text.
        cut = after.start() if after else max(data.rfind(space, 0, middle) for space in SPACES)
        if cut >= 0:
            return np.concatenate([word_hashes(data[:cut]), word_hashes(data[cut + 1 :])])
        return np.array([xxhash.xxh3_64_intdigest(data)], np.uint64)  # one huge word
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(IS_WORD[codes], prepend=False, append=False))
    powers, inverses = base_powers()
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[codes] * powers[: len(codes)], out=sums[1:])
    hashes = (sums[edges[1::2]] - sums[edges[::2]]) * inverses[edges[::2]]
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(BASE)


# What a dictionary needs for an entry besides the key and the value.
ENTRY_BYTES = 100


class ChunkTable:
    """Bytes by chunk of text, for one worker process. It starts anew beyond a size in memory, which changes no result.

    ``known`` is a plain dictionary, since sets are compared quickly with no other kind.
    """

    def __init__(self, most_bytes: int):
        self.known: dict[str, bytes] = {}
        self.most_bytes, self.size = most_bytes, 0

    def make_room(self) -> None:
        """To be called between batches, so that the chunks of a batch stay together."""
        if self.size > self.most_bytes:
            self.known, self.size = {}, 0

    def add(self, chunks: list[str], values: list[bytes]) -> None:
        self.known.update(zip(chunks, values))
        self.size += sum(map(getsizeof, chunks)) + sum(map(getsizeof, values)) + ENTRY_BYTES * len(chunks)


# Rows that are handled at once, which bounds a task's memory whatever batches Spark sends.
SLICE_ROWS = 512


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def map_texts(
    table: DataFrame,
    function: Callable[[list[str]], Iterable[tuple]],
    columns: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``table``: its id and what ``function`` makes of its text, as ``columns`` (DDL).

    ``function`` gets the texts of some rows and gives one tuple for each. A null
    text counts as an empty one. Only the two named columns are read, so other
    columns of any name do no harm. Rows are handled in Arrow batches where they
    lie; nothing is shuffled.
    """
    source = table.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = StructType([source.schema[0], *StructType.fromDDL(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in in_slices(batches):
            values = zip(*function(batch.column(1).to_pylist()))
            made = [pa.array(column, field.type) for column, field in zip(values, list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], schema=arrow)

    return source.mapInArrow(run, schema)
