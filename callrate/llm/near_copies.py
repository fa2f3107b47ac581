"""Near-duplicate documents: MinHash tables keyed by pairs from two small hash collections, then exact checks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callrate.operators.components import connected_components
from callrate.llm.texts import DOCUMENTS, LOWER, map_texts, word_hashes
from callrate.session import materialize
from callrate.sources.files import read_table

# Two collections of BANDS values, each value of ROWS minhashes. Every pair of values, one from each, keys a
# table: BANDS squared tables of 2 * ROWS minhashes each, from 2 * BANDS * ROWS minhashes in all. Documents of
# similarity s meet in some table unless all values of a collection differ: 2 * (1 - s ** ROWS) ** BANDS at most,
# which is 0.0002 at 0.8 and 0.000002 at 0.9.
BANDS = 9
ROWS = 2
# Bits of a set's summary: one is set for each shingle, by its hash. A bit that only one of two sets has stands for
# a shingle that only it has, which bounds what they can share.
SUMMARY_BITS = 1024
# Partners each set is compared with before the rest are looked for.
FIRST_PARTNERS = 3


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run, one without words none."""
    hashes = word_hashes(text.encode().translate(LOWER))
    runs = np.zeros(max(len(hashes) - size + 1, min(len(hashes), 1)), np.uint64)
    for step in range(min(size, len(hashes))):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[step : step + len(runs)]
    return np.unique(runs)


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of each of ``2 * BANDS * ROWS`` hash functions over each of some sets that are not empty."""
    random = np.random.default_rng(7)
    n = 2 * BANDS * ROWS
    salts = random.integers(0, 2**64, n, np.uint64)
    factors = random.integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1)
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat((joined ^ salt) * factor, starts) for salt, factor in zip(salts, factors)], 1)


# Shingles whose minhashes are computed at once, so that they stay in the processor's cache.
SKETCHED_TOGETHER = 32_768


def sketch_texts(texts: Iterable[str], size: int) -> Iterator[tuple]:
    """Number of shingles, hash of the whole set, both collections and the summary; nulls for a text without words."""
    waiting: list[np.ndarray] = []

    def sketched() -> Iterator[tuple]:
        full = [runs for runs in waiting if len(runs)]
        least = iter(minhashes(full) if full else ())
        for runs in waiting:
            if not len(runs):
                yield 0, None, None, None, None
                continue
            bands = next(least).reshape(-1, ROWS)
            values = np.array([xxhash.xxh3_64_intdigest(band.tobytes()) for band in bands], np.uint64).view(np.int64)
            bits = np.zeros(SUMMARY_BITS, bool)
            bits[runs % np.uint64(SUMMARY_BITS)] = True
            yield len(runs), set_hash(runs), values[:BANDS], values[BANDS:], np.packbits(bits).view(np.int64)
        waiting.clear()

    for text in texts:
        waiting.append(shingles(text, size))
        if sum(map(len, waiting)) >= SKETCHED_TOGETHER:
            yield from sketched()
    yield from sketched()


def set_hash(runs: np.ndarray) -> np.int64:
    return np.uint64(xxhash.xxh3_64_intdigest(runs.tobytes())).astype(np.int64)


def shingle_set(text: str, size: int) -> tuple:
    """Hash of the whole set, and the set."""
    runs = shingles(text, size)
    return set_hash(runs), runs.view(np.int64)


def table_keys(sets: DataFrame) -> DataFrame:
    """``key, node``: the tables' entries of each set, a row per pair of values."""
    pairs = F.transform(F.col("left"), lambda a, i: F.transform(F.col("right"), lambda b, j: F.xxhash64(i, a, j, b)))
    return sets.select(F.explode(F.flatten(pairs)).alias("key"), "node")


def confirmed(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose whole sets share ``percent`` of their union or more."""
    first = contents.select(F.col("node").alias("a"), F.col("runs").alias("runs_a"))
    second = contents.select(F.col("node").alias("b"), F.col("runs").alias("runs_b"))
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    compared = pairs.join(first, "a").join(second, "b").select("a", "b", "runs_a", "runs_b")
    return compared.where(100 * shared >= percent * (F.size("runs_a") + F.size("runs_b") - shared)).select("a", "b")


def link_near_copies(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents (``doc_id, text``) that are linked by a word-shingle similarity of ``percent`` or more.

    ``doc_id, n_shingles bigint, component_id, kept boolean``: the component is
    the smallest ``doc_id`` that links reach, and that document is the one kept.

    1. Documents with equal shingle sets are one node from here on.
    2. Sets meet in MinHash tables keyed by every pair of values from two
       small collections. Only sets that meet another one go on.
    3. Each is compared, on whole sets, with a few sets it meets that all its
       group's members are likely to meet, and links are joined to components.
    4. Where members of several components meet, those outside the largest are
       compared with every set they meet in another component. So no pair that
       meets is left out, but a large group of near copies needs few comparisons.

    One row per input row. A text without words, or null, is linked with
    nothing and kept, and so is a row without an id, whose component is null.
    Repeated ids are separate documents.
    """
    sketched = map_texts(
        docs,
        partial(sketch_texts, size=shingle_size),
        "n_shingles bigint, node bigint, left array<bigint>, right array<bigint>, bits array<bigint>",
    )
    node = F.when(F.col("doc_id").isNotNull(), F.col("node"))
    sketches = materialize(sketched.withColumn("node", node), "sketches")
    sets = sketches.where("node IS NOT NULL").groupBy("node").agg(
        *(F.first(name).alias(name) for name in ("n_shingles", "left", "right", "bits"))
    )
    sets = materialize(sets, "sets")
    keys = table_keys(sets)
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    met = materialize(keys.join(shared, "key"), "met")
    # The more and the larger the entries a set is in, the more sets it resembles: the best to compare others with.
    weights = met.groupBy("node").agg(F.sum("size").alias("weight"))
    centres = met.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("centre"))

    wanted = met.select("node").distinct()
    sources = sketches.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select("doc_id", "text").join(sources.select("doc_id").distinct(), "doc_id", "left_semi")
    contents = map_texts(
        texts, partial(map, partial(shingle_set, size=shingle_size)), "node bigint, runs array<bigint>"
    )
    contents = materialize(contents.select("node", "runs").dropDuplicates(["node"]), "contents")

    best = Window.partitionBy("node").orderBy(F.desc("centre"))
    first_pairs = met.join(centres, "key").where("node != centre.node").select("node", "centre").distinct()
    first_pairs = first_pairs.withColumn("n", F.row_number().over(best)).where(F.col("n") <= FIRST_PARTNERS)
    first_pairs = first_pairs.select(F.col("node").alias("a"), F.col("centre.node").alias("b"))
    links = materialize(confirmed(first_pairs, contents, percent), "links")

    components = connected_components(links)
    rest = unmet_pairs(met, sets, components, percent)
    components = joined_components(components, confirmed(rest, contents, percent))

    placed = sketches.select("doc_id", "n_shingles", "node").join(components, "node", "left")
    group = F.coalesce("component", "node")
    placed = materialize(placed.select("doc_id", "n_shingles", group.alias("group")), "placed")
    least = placed.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    component = F.coalesce("least", "doc_id")
    return placed.join(least, "group", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def joined_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (``node, component``) after further ``links`` (``a, b``) between their nodes or single ones."""
    known = materialize(components, "components")
    for side in ("a", "b"):
        named = known.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}"))
        links = links.join(named, side, "left").withColumn(side, F.coalesce(f"component_{side}", side))
    merged = materialize(connected_components(links.select("a", "b")), "components").toDF("component", "merged")
    component = F.coalesce("merged", "component").alias("component")
    members = known.join(merged, "component", "left").select("node", component)
    single = merged.toDF("node", "component").join(known, "node", "left_anti")
    return members.union(single)


def may_share(percent: int) -> Column:
    """Whether summaries and sizes of sets ``a`` and ``b`` allow a similarity of ``percent``; never wrongly false."""

    def only_in(one: str, other: str) -> Column:
        lone = F.zip_with(f"bits_{one}", f"bits_{other}", lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
        return F.aggregate(lone, F.lit(0), lambda total, n: total + n)

    most = F.least(
        F.col("n_shingles_a") - only_in("a", "b"), F.col("n_shingles_b") - only_in("b", "a")
    )
    return 100 * most >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b") - most)


def unmet_pairs(met: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a, b``) of sets that share a table entry but not a component, and may be similar enough.

    Only sets outside the largest component of an entry look for partners. A
    pair shares an entry exactly when it shares a value of each collection, so
    partners are joined on values of the first, each pair at its first shared one.
    """
    labelled = met.select("key", "node").join(components, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    sizes = labelled.select("node", "component").distinct().groupBy("component").agg(F.count("*").alias("size"))
    labelled = materialize(labelled.join(sizes, "component"), "labelled")
    largest = labelled.groupBy("key").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"), F.min("component").alias("low"),
        F.max("component").alias("high"),
    ).where("low != high")
    minor = labelled.join(largest, "key").where("component != largest").select("node").distinct()

    known = labelled.select("node", "component").distinct().join(sets, "node")

    def by_value(table: DataFrame, side: str) -> DataFrame:
        return table.select(
            F.posexplode("left").alias("i", "value"), *(F.col(c).alias(f"{c}_{side}") for c in table.columns)
        )

    def first_shared() -> Column:
        equal = F.zip_with("left_a", "left_b", lambda x, y: x == y)
        return F.array_position(equal, True) - 1

    pairs = by_value(known.join(minor, "node"), "a").join(by_value(known, "b"), ["i", "value"])
    return pairs.where(
        (F.col("component_a") != F.col("component_b"))
        & F.exists(F.zip_with("right_a", "right_b", lambda x, y: x == y), lambda same: same)
        & (F.col("i") == first_shared())
        & may_share(percent)
    ).select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def drop_near_copies(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with exactly one row of each group of near copies; columns stay as they are.

    Rows are judged one by one, whether their ids repeat or are null: the row
    with the smallest id stays, and one without an id only where no other has
    one. Rows without words all stay.
    """
    # Rows with equal keys have equal texts, so they are in one group, and any one of them can stand for all.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("doc_id"), "text")
    groups = link_near_copies(keyed.select("doc_id", "text"), shingle_size, percent)
    keys = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), ((F.count("*") > 1) & (F.max("n_shingles") > 0)).alias("repeated")
    )
    judged = materialize(keys.where("NOT kept OR repeated"), "judged")
    repeated = materialize(judged.where("kept").select("doc_id"), "repeated")
    single = keyed.join(judged, "doc_id", "left_anti").select("row.*")
    return single.union(keyed.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: near-copy groups of all documents by runs of two words, with the document of each that is kept."""
    return link_near_copies(read_table(spark, data_dir, DOCUMENTS), shingle_size=2)
