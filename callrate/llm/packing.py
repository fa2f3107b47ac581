"""Packing tokenised documents into as few training sequences of a fixed length as possible."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from callrate.llm.texts import DOCUMENTS, ChunkTable, in_slices
from callrate.session import materialize
from callrate.sources.files import read_table

SEQUENCE_LENGTH = 2048
END_ID = 0

# Memory for the chunks that a worker process keeps.
TABLE_BYTES = 256 << 20
# Latin letters, then nothing or a punctuation mark other than an apostrophe: the tokenizer always splits there.
LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)((?:[!-&(-/:-@\[-`{-~].*)?)", re.DOTALL)

# Pieces of equal length that are numbered together; more of them are split by a hash.
RANKED_TOGETHER = 50_000


class ChunkTokenizer:
    """Encodes texts with a tokenizer that drops white space and never joins words across it.

    Each distinct chunk between spaces is encoded once, and a word at its
    start once for all its cases and the punctuation that follows.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.table = ChunkTable(TABLE_BYTES)  # the ids of each chunk, as little-endian 32-bit numbers

    def learn(self, chunks: set[str]) -> None:
        """Adds ``chunks`` to the table."""
        whole, cut = set(), []
        for chunk in chunks:
            if (chunk.isalpha() and chunk.islower()) or not (found := LETTERS.fullmatch(chunk)):
                whole.add(chunk)
            else:
                cut.append((chunk, found[1].lower(), found[2]))
        for _, start, rest in cut:
            whole.update((start, rest))
        new = list(whole.difference(self.table.known))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.table.add(new, [array("I", found.ids).tobytes() for found in encoded])
        known = self.table.known
        self.table.add([chunk for chunk, _, _ in cut], [known[start] + known[rest] for _, start, rest in cut])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        self.table.make_room()
        self.table.known[""] = b""
        self.learn(set(chain.from_iterable(cut)).difference(self.table.known))
        for chunks in cut:
            yield b"".join(map(self.table.known.__getitem__, chunks))


@lru_cache(1)
def chunk_tokenizer(tokenizer_file: str) -> ChunkTokenizer:
    """One tokenizer per worker process, so that later tasks find the chunks of earlier ones."""
    return ChunkTokenizer(tokenizer_file)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, keep_ids: bool = True
) -> DataFrame:
    """Token ids of each document, an end id after them, cut into pieces of at most ``length``.

    ``doc_id, piece int, start bigint, length bigint, ids_crc32 bigint``, and
    ``ids array<int>`` unless left out: only documents that are longer than
    ``length`` have more than one piece, all full but the last. A null or empty
    text is the end id alone. The tokenizer has to drop white space, and its file
    has to be readable on every executor.
    """
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    columns = "piece int, start bigint, length bigint, ids_crc32 bigint" + (", ids array<int>" if keep_ids else "")
    schema = StructType([source.schema[0], *StructType.fromDDL(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, arrow = chunk_tokenizer(tokenizer_file), to_arrow_schema(schema)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in in_slices(batches):
            rows, made = [], []
            for row, encoded in enumerate(tokenizer.encode(batch.column(1).to_pylist())):
                tokens = np.frombuffer(encoded + end, "<i4")
                for piece, start in enumerate(range(0, len(tokens), length)):
                    ids = tokens[start : start + length]
                    rows.append(row)
                    made.append((piece, start, len(ids), zlib.crc32(ids.tobytes()), ids)[: len(arrow) - 1])
            columns = [pa.array(column, field.type) for column, field in zip(zip(*made), list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int32())), *columns], schema=arrow)

    return source.mapInArrow(run, schema)


def fill_sequence(room: int, sizes: list[int], counts: list[int]) -> list[int]:
    """How many items of each size fill ``room`` best; larger sizes are preferred among equals.

    Reachable sums are the bits of one integer per size, so a step costs a few shifts.
    """
    mask, reachable = (1 << (room + 1)) - 1, [1]
    for size, count in zip(sizes, counts):
        sums, copies, step = reachable[-1], min(count, room // size), 1
        while copies:
            step = min(step, copies)
            sums |= (sums << (step * size)) & mask
            copies -= step
            step *= 2
        reachable.append(sums)
    total, used = reachable[-1].bit_length() - 1, [0] * len(sizes)
    for i in range(len(sizes) - 1, -1, -1):
        while not reachable[i] >> total & 1:
            total -= sizes[i]
            used[i] += 1
    return used


class PackingPlan:
    """Where pieces go, by their length and their number among pieces of that length.

    Entry ``i`` sends ``counts[i]`` pieces of length ``lengths[i]``, from number
    ``ranks[i]`` on, to the sequences from ``sequences[i]`` on, ``each[i]`` to
    every sequence. The size of the plan depends on the sequence length alone,
    not on the number of documents.
    """

    def __init__(self, histogram: dict[int, int], room: int = SEQUENCE_LENGTH, groups: int = 256, small: int = 0):
        self.entries: list[tuple[int, int, int, int, int]] = []
        self.n_sequences = 0
        self.used: dict[int, int] = defaultdict(int)  # pieces placed, by length
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # runs of sequences, by the room they have left
        small = small or room // 16
        large = {length: count for length, count in histogram.items() if length > small and count}
        self.pack_large(large, room, groups)
        for length in sorted((x for x in histogram if x <= small), reverse=True):
            self.fit(length, histogram[length], room)

    def place(self, length: int, count: int, first: int, each: int = 1) -> None:
        self.entries.append((length, self.used[length], count, first, each))
        self.used[length] += count

    def pack_large(self, histogram: dict[int, int], room: int, groups: int) -> None:
        """Linear grouping: sorted pieces in groups of equal number, each rounded up to its largest.

        Patterns of the few rounded sizes are filled one after the other, each
        used as often as its groups allow; then the real pieces take their
        groups' places, and the room that rounding left is free again.
        """
        total, done = sum(histogram.values()), 0
        members: list[list[list[int]]] = [[] for _ in range(groups)]  # of each group: [length, pieces left]
        for length in sorted(histogram, reverse=True):
            left = histogram[length]
            while left:
                group = done * groups // total
                take = min(left, -(-(group + 1) * total // groups) - done)
                members[group].append([length, take])
                done, left = done + take, left - take
        members = [group for group in members if group]
        while members:
            sizes = [group[0][0] for group in members]
            counts = [sum(count for _, count in group) for group in members]
            pattern = fill_sequence(room - sizes[0], sizes, [counts[0] - 1, *counts[1:]])
            pattern[0] += 1
            times = min(count // used for count, used in zip(counts, pattern) if used)
            # Sequences of this pattern whose real pieces are equal have equal room left: cut the run at each change.
            change: dict[int, int] = defaultdict(int)
            for group, used in zip(members, pattern):
                for _ in range(used):
                    at = 0
                    while at < times:
                        length, left = group[0]
                        take = min(left, times - at)
                        self.place(length, take, self.n_sequences + at)
                        change[at] += length
                        change[at + take] -= length
                        at += take
                        group[0][1] -= take
                        if not group[0][1]:
                            group.pop(0)
            cuts, filled = sorted(change), 0
            for start, end in zip(cuts, cuts[1:]):
                filled += change[start]
                self.free[room - filled].append((self.n_sequences + start, end - start))
            self.n_sequences += times
            members = [group for group in members if group]

    def fit(self, length: int, count: int, room: int) -> None:
        """Best fit: pieces go where the least room is left that holds them, else to new sequences."""
        while count:
            left = min((r for r, runs in self.free.items() if r >= length and runs), default=room)
            if not self.free[left]:
                self.free[left].append((self.n_sequences, -(-count // (room // length))))
                self.n_sequences += self.free[left][-1][1]
            first, n = self.free[left].pop()
            each = min(left // length, count)
            take = min(n, count // each)
            self.place(length, take * each, first, each)
            count -= take * each
            self.free[left - each * length].append((first, take))
            if take < n:
                self.free[left].append((first + take, n - take))


def number_within(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``: numbers pieces of equal length from 0, without bringing them all to one task."""
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1 + pieces.count() // RANKED_TOGETHER))
    dealt = pieces.withColumn("share", share)
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = dealt.groupBy("length", "share").count()
    offsets = shares.select("length", "share", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    numbered = dealt.withColumn("rank", F.row_number().over(within) - 1)
    numbered = numbered.join(offsets, ["length", "share"]).withColumn("rank", F.col("rank") + F.col("before"))
    return numbered.drop("share", "before")


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Adds ``sequence_id, offset`` to stored ``pieces`` (``doc_id, piece, length, ids_crc32``, further columns stay).

    Only the number of pieces of each length reaches the driver: at most
    ``length`` numbers, from which a ``PackingPlan`` is made.
    """
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    entries = sorted(PackingPlan(histogram, length).entries)
    lengths, ranks, _, firsts, each = np.array(entries, np.int64).reshape(-1, 5).T
    bounds = dict(zip(*np.unique(lengths, return_index=True)))

    @F.pandas_udf("bigint")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        found = np.empty(len(size), np.int64)
        for one in size.unique():
            rows = (size == one).to_numpy()
            low = bounds[one]
            high = low + np.searchsorted(lengths[low:], one, "right")
            numbers = rank.to_numpy()[rows]
            entry = low + np.searchsorted(ranks[low:high], numbers, "right") - 1
            found[rows] = firsts[entry] + (numbers - ranks[entry]) // each[entry]
        return pd.Series(found)

    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece", "rank")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = number_within(pieces).withColumn("sequence_id", sequence_of("length", "rank"))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("rank")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, keep_ids: bool = False
) -> DataFrame:
    """Packs ``docs`` (``doc_id, text``) into few sequences of at most ``length`` tokens, one row per piece.

    ``doc_id, piece int, start bigint, length bigint, ids_crc32 bigint,
    sequence_id bigint, offset bigint``, and ``ids array<int>`` if asked for:
    the tokens of a sequence are its pieces' ids in the order of ``offset``.

    A null or empty text is one piece of one token; repeated rows and null ids
    are packed like any others; an empty table gives an empty one.
    """
    pieces = tokenize_pieces(docs, tokenizer_file, length, keep_ids)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    if not keep_ids:
        return pack_pieces(materialize(pieces, "pieces"), length).select(*columns)
    # Places are found without the ids, which are joined once, by a number that is stored with each piece: document
    # ids may repeat or be null.
    stored = materialize(pieces.withColumn("number", F.monotonically_increasing_id()), "pieces")
    placed = pack_pieces(stored.drop("ids"), length)
    return placed.join(stored.select("number", "ids"), "number").select(*columns, "ids")


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Job: the place of every document's tokens in training sequences."""
    return pack_documents(read_table(spark, data_dir, DOCUMENTS), tokenizer_file or default_tokenizer())
