"""Mixing sources of documents in wanted proportions, into output shards that each hold the same mixture.

Only built-in Spark functions are used. The documents of a source are dealt to
blocks by hash. How many blocks every source gives to every shard comes from a
tree: the block counts of all sources are split between one half of the shards
and the other as if blocks were drawn blindly (a multivariate hypergeometric
draw), and so on down to single shards. The counts are exact at every node, so
shards can be written independently, and no block is drawn twice in one pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callrate.llm.texts import DOCUMENTS
from callrate.session import materialize
from callrate.sources.files import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in code-point order, repeated, and the size of the mix as a share of all words.
WEIGHTS = (3, 1, 2)
SHARE = 1.5
# A source, and so a document, is taken this often at most.
MOST_PASSES = 2
# Output shards, and blocks a shard holds on average. Together they set the number of blocks, whatever the input.
SHARDS, BLOCKS_PER_SHARD = 256, 32
# Blocks behind the last one taken whole that lend single documents to meet the target.
LENDING_BLOCKS = 16


class Mix(NamedTuple):
    """``sources``: target and blocks of each; ``blocks``: the shards each goes to; ``lent``: documents taken singly."""

    sources: DataFrame
    blocks: DataFrame
    lent: DataFrame


def let(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)`` with the value computed once, however often the function uses it."""
    return F.transform(F.array(value), function)[0]


def log_factorial(n: Column) -> Column:
    """Natural logarithm of ``n!`` by Stirling's series, moved up by 7 so that it is exact for small numbers too."""
    x = n.cast("double") + 8
    product = n.cast("double") + 1
    for i in range(2, 8):
        product = product * (n + i)
    series = 1 / (12 * x) - 1 / (360 * x * x * x)
    return (x - 0.5) * F.ln(x) - x + math.log(2 * math.pi) / 2 + series - F.ln(product)


def hypergeometric(good: Column, total: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` out of ``total`` are ``good``, drawn by a number ``chance`` between 0 and 1.

    Inverts the distribution's sums over ten standard deviations around its mean.
    """
    mean = draws * good / F.greatest(total, F.lit(1))

    def log_chance(k: Column) -> Column:
        parts = F.array(k, good - k, draws - k, total - good - draws + k)
        return -F.aggregate(parts, F.lit(0.0), lambda sum_, n: sum_ + log_factorial(n))

    def pick(logs: Column) -> Column:
        """How many of the numbers lie below the one that ``chance`` points at."""
        weights = let(F.array_max(logs), lambda top: F.transform(logs, lambda x: F.exp(x - top)))
        return let(weights, lambda w: let(F.aggregate(w, F.lit(0.0), lambda a, b: a + b) * chance, lambda limit: below(w, limit)))

    def below(weights: Column, limit: Column) -> Column:
        zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("sum"))

        def step(found: Column, weight: Column) -> Column:
            passed = (found["sum"] + weight < limit).cast("bigint")
            return F.struct((found["n"] + passed).alias("n"), (found["sum"] + weight).alias("sum"))

        return F.aggregate(weights, zero, step)["n"]

    def draw(ends: Column) -> Column:
        logs = F.transform(F.sequence(ends["least"], ends["most"]), log_chance)
        return F.when(ends["least"] == ends["most"], ends["least"]).otherwise(
            F.least(ends["most"], ends["least"] + let(logs, pick))
        )

    reach = F.sqrt(mean) * 10 + 10
    least = F.greatest(F.lit(0), draws + good - total, F.floor(mean - reach)).cast("bigint")
    most = F.least(draws, good, F.ceil(mean + reach)).cast("bigint")
    return let(F.struct(least.alias("least"), most.alias("most")), draw)


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Deals the ``units`` of each source to ``shards``: ``source_no, unit, shard``, a row for each unit.

    The tree's root holds the units of all sources. A node's shards are halved,
    and the left half draws its part of the node's units blindly.
    """
    part = F.struct("source_no", F.lit(0).cast("bigint").alias("first"), F.col("units").alias("n"))
    node = quotas.agg(F.array_sort(F.collect_list(part)).alias("parts")).select(
        F.lit(0).alias("shard"), F.lit(shards).alias("shards"), "parts"
    )

    def left_parts(parts: Column, total: Column, draws: Column) -> Column:
        """Units of each part that the left half draws, in order."""
        start = F.struct(draws.alias("draws"), total.alias("total"), F.array().cast("array<bigint>").alias("drawn"))

        def draw(left: Column, part: Column) -> Column:
            chance = F.pmod(F.xxhash64("shard", "shards", part["source_no"]), F.lit(1 << 52)) / F.lit(float(1 << 52))
            number = hypergeometric(part["n"], left["total"], left["draws"], chance)
            return let(
                number,
                lambda n: F.struct(
                    (left["draws"] - n).alias("draws"),
                    (left["total"] - part["n"]).alias("total"),
                    F.concat(left["drawn"], F.array(n)).alias("drawn"),
                ),
            )

        return F.aggregate(parts, start, draw)["drawn"]

    def half(shard: Column, shards: Column, n: Callable, first: Callable) -> Column:
        parts = F.zip_with(
            "parts",
            "drawn",
            lambda part, drawn: F.struct(
                part["source_no"].alias("source_no"), first(part, drawn).alias("first"), n(part, drawn).alias("n")
            ),
        )
        kept = F.filter(parts, lambda part: part["n"] > 0)
        return F.struct(shard.alias("shard"), shards.cast("int").alias("shards"), kept.alias("parts"))

    total = F.aggregate("parts", F.lit(0).cast("bigint"), lambda a, part: a + part["n"])
    left_shards = F.floor(F.col("shards") / 2)
    drawn = left_parts(F.col("parts"), F.col("total"), F.floor(F.col("total") * left_shards / F.col("shards")))
    left = half(F.col("shard"), left_shards, lambda part, drawn: drawn, lambda part, drawn: part["first"])
    right = half(
        (F.col("shard") + left_shards).cast("int"),
        F.col("shards") - left_shards,
        lambda part, drawn: part["n"] - drawn,
        lambda part, drawn: part["first"] + drawn,
    )
    halves = F.explode(F.filter(F.array(left, right), lambda node: node["shards"] > 0)).alias("node")
    for _ in range(math.ceil(math.log2(shards))):  # each level is stored, so that plans stay small
        split = node.withColumn("total", total).withColumn("drawn", drawn).select(halves)
        node = materialize(split.select("node.*"), "quotas")
    dealt = node.select("shard", F.explode("parts").alias("part")).where("part.n > 0")
    units = F.explode(F.sequence(F.col("part.first"), F.col("part.first") + F.col("part.n") - 1))
    return dealt.select("part.source_no", units.alias("unit"), "shard")


def with_targets(sources: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """Adds ``source_no`` (from 0 by code point, null last), ``weight`` and ``target`` to ``source, source_size``.

    Sources share the mix by weight. What a source cannot take, being given
    ``MOST_PASSES`` times its size already, goes to the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))  # a row per source
    weight = F.array(*map(F.lit, weights))[F.col("source_no") % len(weights)]
    sources = sources.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    sources = materialize(sources, "sources")
    full, level = F.col("source_size") * MOST_PASSES, 0.0
    while True:
        is_full = full <= F.col("weight") * level
        wanted, taken, open_weight = sources.agg(
            F.sum("source_size") * share, F.sum(F.when(is_full, full).otherwise(0)), F.sum(F.when(is_full, 0).otherwise(F.col("weight")))
        ).first()
        if not open_weight or (wanted - taken) / open_weight <= level:
            return sources.withColumn("target", F.least(full.cast("double"), F.col("weight") * level))
        level = (wanted - taken) / open_weight


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def with_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the words of each document, 0 for a null text."""
    return docs.select("doc_id", "source", word_count("text").alias("size"))


def in_blocks(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds what is known of each document's source, and its ``block`` there."""
    named = sources.withColumnRenamed("source", "name")
    block = F.pmod(F.xxhash64("doc_id", "size"), F.col("n_blocks"))
    return sized.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("block", block)


def plan_mix(
    sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, shards: int = SHARDS
) -> Mix:
    """Decides which blocks of the ``doc_id, source, size`` rows go to which shards, and how often.

    A source is taken whole as often as its target allows. For the rest, blocks
    are taken once more in random order while they fit; single documents of the
    next blocks, the longest that fit first, fill what is left.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    sources = with_targets(sources, weights, share)
    sizes, docs = sources.agg(F.sum("source_size"), F.sum("n_docs")).first()
    n_blocks = shards * BLOCKS_PER_SHARD
    part = F.greatest(F.col("source_size") / (sizes or 1), F.col("n_docs") / (docs or 1))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = materialize(
        sources.select(
            "source",
            "source_no",
            "source_size",
            "target",
            F.ceil(part * n_blocks).alias("n_blocks"),
            passes.cast("int").alias("passes"),
        ),
        "sources",
    )

    rows = in_blocks(sized, sources)
    in_order = Window.partitionBy("source_no").orderBy(F.xxhash64("source_no", "block"), "block")
    blocks = rows.groupBy("source_no", "block").agg(
        F.sum("size").alias("words"), *[F.first(c).alias(c) for c in ("source_size", "target", "passes")]
    )
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    blocks = blocks.withColumns(
        {"place": F.row_number().over(in_order) - 1, "up_to": F.sum("words").over(in_order), "rest": rest}
    )
    blocks = materialize(blocks.withColumn("again", (F.col("up_to") <= F.col("rest")) & (F.col("rest") > 0)), "blocks")

    per_source = blocks.groupBy("source_no").agg(
        F.first("passes").alias("passes"),
        F.count("*").alias("n_blocks"),
        F.count_if("again").alias("n_again"),
        (F.first("rest") - F.sum(F.when(F.col("again"), F.col("words")).otherwise(0))).alias("missing"),
    )
    units = F.col("passes") * F.col("n_blocks") + F.col("n_again") + F.when(F.col("missing") >= 1, 1).otherwise(0)
    per_source = materialize(per_source.withColumn("units", units.cast("bigint")), "quotas")
    dealt = materialize(split_quotas(per_source.select("source_no", "units"), shards), "dealt")

    behind = F.col("place") - F.col("n_again")
    counts = per_source.select("source_no", F.col("n_blocks").alias("filled"), "n_again", "missing")
    blocks = blocks.join(counts, "source_no").withColumn("lends", ~F.col("again") & behind.between(0, LENDING_BLOCKS - 1))
    taken = F.col("passes") + F.col("again").cast("int")
    drawn = blocks.where(taken > 0).select(
        "source_no", "block", F.explode(F.sequence(F.lit(0), taken - 1)).alias("turn"), "place", "filled"
    )
    drawn = drawn.withColumn("unit", F.col("turn") * F.col("filled") + F.col("place")).join(dealt, ["source_no", "unit"])
    homes = drawn.groupBy("source_no", "block").agg(F.array_sort(F.collect_list(F.struct("turn", "shard"))).alias("homes"))
    blocks = blocks.select("source_no", "block", "lends").join(homes, ["source_no", "block"], "left")
    nowhere = F.array().cast("array<int>")
    blocks = blocks.select("source_no", "block", "lends", F.coalesce(F.col("homes.shard"), nowhere).alias("shards"))
    blocks = materialize(blocks, "blocks")

    lent = lent_documents(rows, blocks, per_source).join(
        dealt.join(per_source.select("source_no", (F.col("units") - 1).alias("unit")), ["source_no", "unit"]), "source_no"
    )
    return Mix(sources, blocks, materialize(lent.select("source_no", "size", "n_lent", F.col("shard").alias("lent_to")), "lent"))


def lent_documents(rows: DataFrame, blocks: DataFrame, per_source: DataFrame) -> DataFrame:
    """``source_no, size, n_lent``: how many documents of a size fill up what a source misses, longest first."""
    lenders = blocks.where("lends").select("source_no", "block")
    sizes = rows.where("size > 0").join(lenders, ["source_no", "block"]).groupBy("source_no", "size").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("source_no").agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))
    chosen = F.array().cast("array<struct<size:bigint,n_lent:bigint>>")
    start = F.struct(F.floor("missing").alias("missing"), chosen.alias("chosen"))

    def fill(left: Column, some: Column) -> Column:
        n = F.least(some["n"], F.floor(left["missing"] / some["size"]))
        more = F.concat(left["chosen"], F.array(F.struct(some["size"].alias("size"), n.alias("n_lent"))))
        return F.when(n > 0, F.struct((left["missing"] - n * some["size"]).alias("missing"), more.alias("chosen"))).otherwise(left)

    short = sizes.join(per_source.where("missing >= 1").select("source_no", "missing"), "source_no")
    return short.select("source_no", F.inline(F.aggregate("sizes", start, fill)["chosen"]))


def place(sized: DataFrame, mix: Mix) -> DataFrame:
    """Adds ``source_size, target, taken`` and ``shards array<int>`` (one for each time it is taken) to every row."""
    rows = in_blocks(sized, mix.sources).join(mix.blocks, ["source_no", "block"]).join(mix.lent, ["source_no", "size"], "left")
    may_lend = F.col("lends") & F.col("n_lent").isNotNull()
    added = ["source_size", "target"]
    alike = Window.partitionBy("source_no", "size").orderBy(F.xxhash64("doc_id"), "doc_id")
    lending = rows.where(may_lend).withColumn("turn", F.row_number().over(alike))
    more = F.when(F.col("turn") <= F.col("n_lent"), F.array("lent_to")).otherwise(F.array().cast("array<int>"))
    lending = lending.select(*sized.columns, *added, F.concat("shards", more).alias("shards"))
    others = rows.where(~F.coalesce(may_lend, F.lit(False))).select(*sized.columns, *added, "shards")
    placed = others.unionByName(lending)
    return placed.select(*sized.columns, *added, (F.size("shards") * F.col("size")).alias("taken"), "shards")


def mixed_shards(docs: DataFrame, **settings) -> DataFrame:
    """The mixture itself: ``shard int, document struct`` of every copy taken, each shard together and shuffled.

    ``docs`` has ``doc_id, source, text``; all its columns are in ``document``.
    ``settings`` are those of ``plan_mix``.
    """
    mix = plan_mix(materialize(with_sizes(docs), "sizes"), **settings)
    size = word_count("document.text").alias("size")
    rows = docs.select(F.struct("*").alias("document")).select("document.doc_id", "document.source", size, "document")
    copies = place(rows, mix).select(F.posexplode("shards").alias("turn", "shard"), "doc_id", "document")
    order = F.xxhash64("shard", "turn", "doc_id")
    return copies.repartition("shard").sortWithinPartitions("shard", order).select("shard", "document")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: how much of each document a mixture of all sources takes, and into which shards.

    Columns: ``doc_id, size, source_size, target, taken, shards``. Sizes are
    words; a null text has none, and a null source is one like any other. Equal
    rows are taken independently of each other. An empty table gives an empty one.
    """
    sized = materialize(with_sizes(read_table(spark, data_dir, DOCUMENTS)), "sizes")
    return place(sized, plan_mix(sized)).select("doc_id", "size", "source_size", "target", "taken", "shards")
