"""Removal of long passages that occur more than once in a corpus, through a sparse De Bruijn graph of its words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callrate.llm.texts import BASE, DOCUMENTS, in_slices, map_texts, word_hashes
from callrate.session import materialize
from callrate.sources.files import read_table

# Length in words of the passages that may not repeat, and of the k-mers that are the graph's nodes.
WINDOW = 35
NODE = 8

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, put together from runs of 1, 2, 4 and so on."""
    n = len(words) - length + 1
    total, done = np.zeros(n, np.uint64), 0
    runs, size, factor = words, 1, np.array([BASE], np.uint64)
    while size <= length:
        if length & size:
            total = total * factor + runs[done : done + n]
            done += size
        runs = runs[:-size] * factor + runs[size:]
        factor = factor * factor
        size *= 2
    return total ^ (total >> np.uint64(32))


def read_edges(text: str, window: int) -> tuple:
    """Edges of one text: ``nodes, edges, starts, counts``, in the order of the text.

    The node of a window is its k-mer with the smallest hash, the first of
    equals, so equal windows have equal nodes wherever they stand. An edge is a
    stretch of neighbouring windows with one node in one place; its hash covers
    all their words.
    """
    words = word_hashes(text.encode())
    n = len(words) - window + 1
    if n < 1:
        return (), (), (), ()
    kmers, windows = run_hashes(words, NODE), run_hashes(words, window)
    places = np.arange(n) + np.lib.stride_tricks.sliding_window_view(kmers, window - NODE + 1).argmin(axis=1)
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    ends = np.append(starts[1:], n)
    edges = windows[starts]
    for part in (windows[ends - 1], (ends - starts).astype(np.uint64), (places[starts] - starts).astype(np.uint64)):
        edges = (edges ^ (edges >> np.uint64(29))) * np.uint64(BASE) + part
    return kmers[places[starts]].view(np.int64), edges.view(np.int64), starts, ends - starts


def edge_windows(texts: DataFrame, window: int) -> DataFrame:
    """``edge, windows array<bigint>``: hashes of all windows of the edges listed with each text."""
    schema = StructType.fromDDL("edge bigint, windows array<bigint>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            edges, found = [], []
            for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                windows = run_hashes(word_hashes(text.encode()), window).view(np.int64)
                edges += [place["edge"] for place in wanted]
                found += [windows[place["start"] : place["start"] + place["n"]] for place in wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array(edges, pa.int64()), pa.array(found, pa.list_(pa.int64()))], schema=to_arrow_schema(schema)
            )

    return texts.select("text", "places").mapInArrow(run, schema)


def cut_text(text: str, repeats: np.ndarray | None, window: int) -> tuple[str, int, int]:
    """The text without the words of repeated windows, its number of words, and how many were removed.

    Each of ``repeats`` is a start, a number of windows and a mask whose bits
    tell which of the windows from that word on repeat. A removed word takes the
    white space after it along.
    """
    if repeats is None:
        return text, len(text.encode().split()), 0
    spans = [match.span() for match in WORD.finditer(text)]
    change = np.zeros(len(spans) + 1, np.int64)
    for start, n, mask in repeats:
        starts = start + np.flatnonzero(mask >> np.arange(n) & 1)
        change[starts] += 1
        np.subtract.at(change, starts + window, 1)
    removed = np.cumsum(change[:-1]) > 0
    kept, at = [], 0
    edges = np.flatnonzero(np.diff(removed, prepend=False, append=False))
    for first, last in zip(edges[::2], edges[1::2]):
        kept.append(text[at : spans[first][0]])
        at = spans[last][0] if last < len(spans) else len(text)
    return "".join(kept) + text[at:], len(spans), int(removed.sum())


def repeated_edges(docs: DataFrame, window: int) -> DataFrame:
    """``doc, start, n, mask`` of edges that hold repeated windows, for ``docs`` (``doc, text``)."""
    read = map_texts(
        docs,
        partial(map, partial(read_edges, window=window)),
        "node array<bigint>, edge array<bigint>, start array<int>, n array<int>",
        "doc",
    )
    graph = materialize(read.where(F.size("node") > 0), "graph")
    flat = graph.select("doc", F.explode(F.arrays_zip("node", "edge", "start", "n")).alias("at")).select("doc", "at.*")
    # Stored, because Spark splits a hot node's rows only where both sides of a join come straight from a shuffle.
    repeated = materialize(flat.groupBy("node").count().where("count > 1").select("node"), "repeated")
    places = materialize(flat.join(repeated, "node"), "places")

    # A node with one edge does not branch: its edge repeats as a whole, and neighbours like it make one long path.
    # At branches, edges that occur once may still share some windows with others, which the source texts tell.
    kinds = places.groupBy("edge").agg(
        F.count("*").alias("times"), F.first("node").alias("node"), F.min(F.struct("doc", "start", "n")).alias("source")
    )
    kinds = materialize(kinds, "edges")
    branches = kinds.groupBy("node").agg(F.count("*").alias("edges")).where("edges > 1").select("node")
    sources = kinds.join(branches, "node").select("edge", "source.*")
    wanted = sources.groupBy("doc").agg(F.collect_list(F.struct("edge", "start", "n")).alias("places"))
    read_again = materialize(edge_windows(docs.join(wanted, "doc"), window), "windows")
    windows = read_again.select("edge", F.posexplode("windows").alias("i", "window"))
    shared = windows.groupBy("window").agg(F.min("edge").alias("low"), F.max("edge").alias("high")).where("low != high")
    parts = windows.join(shared.select("window"), "window").groupBy("edge")
    parts = parts.agg(F.bit_or(F.expr("shiftleft(1L, i)")).alias("part"))
    whole = F.when(F.col("times") > 1, F.lit(-1).cast("bigint")).otherwise(F.col("part"))
    masks = kinds.select("edge", "times").join(parts, "edge", "left").select("edge", whole.alias("mask"))
    masks = materialize(masks.where("mask IS NOT NULL"), "masks")
    return places.join(masks, "edge").select("doc", "start", "n", "mask")


def with_cut_texts(docs: DataFrame, window: int) -> DataFrame:
    """``row, cut``: every row of ``docs`` and what ``cut_text`` makes of its text."""
    if not NODE < window < NODE + 63:
        raise ValueError(f"window has to be between {NODE + 1} and {NODE + 62} words")
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("doc", F.xxhash64("row.doc_id", "text"))
    place = F.array(*(F.col(c).cast("bigint") for c in ("start", "n", "mask")))
    repeats = repeated_edges(keyed.select("doc", "text"), window)
    repeats = repeats.groupBy("doc").agg(F.collect_set(place).alias("repeats"))

    @F.pandas_udf("text string, n_words bigint, n_removed bigint")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = [cut_text(text, found, window) for text, found in zip(texts, repeats)]
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    return keyed.join(repeats, "doc", "left").select("row", cut("text", "repeats").alias("cut"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Removes every passage of ``window`` words or more that occurs more than once in ``docs`` (``doc_id, text``).

    ``doc_id, text, n_words bigint, n_removed bigint``: a word goes when a
    window of ``window`` words around it also starts anywhere else, in another
    text or the same one; all occurrences go. What stays keeps its white space.

    1. Texts become paths in a De Bruijn graph whose nodes are sampled k-mers
       and whose edges are the stretches of windows between them.
    2. Only nodes that occur again matter. Edges that occur again repeat as a
       whole; where paths branch, the windows of each different edge are read
       from one source text and compared.
    3. Repeated edges are joined back to the places they came from.

    One row per input row. A null text counts as an empty one; texts shorter
    than a window stay as they are. Repeated rows, and rows without an id, are
    texts like any others, so copies of a long text lose all their words.
    """
    return with_cut_texts(docs, window).select("row.doc_id", "cut.text", "cut.n_words", "cut.n_removed")


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with its ``text`` as ``remove_repeats`` leaves it; all rows and other columns stay."""
    return with_cut_texts(docs, window).select(
        *(F.col("cut.text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns)
    )


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: what is left of every document without repeated passages of 35 words or more."""
    left = remove_repeats(read_table(spark, data_dir, DOCUMENTS))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
