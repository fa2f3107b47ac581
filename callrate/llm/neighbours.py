"""Approximate nearest neighbours of vectors by a permutation index."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callrate.session import materialize
from callrate.sources.files import read_table

EMBEDDINGS = "embeddings"

# Pivots are a sample of so many distinct vectors.
PIVOTS = 256
# Length of the ordered list of nearest pivots that represents a vector.
PREFIX = 32
# A vector is posted under its first POSTED pivots; a query looks under its first PROBED ones. Vectors without
# clusters have neighbours in many directions, so recall needs a broad search: with these settings it is over 0.95
# on independent normal vectors of 64 dimensions, and higher on any that cluster.
POSTED = 12
PROBED = 32
# Vectors of one pivot's inverted file, and queries, that are compared in one group at most.
FILE_BLOCK = 4096
QUERY_BLOCK = 512
# Share of a block that is ranked again by real cosine, and how many vectors at least.
RERANKED_SHARE = 0.5
RERANKED = 200


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` of the rows that can be compared.

    Left out are null ids and vectors that are null, empty or zero, or that hold
    a null or non-finite number.
    """
    numbers = F.col(vector_col)
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    some = F.exists(numbers, lambda x: x != 0)
    return vectors.where(F.col(id_col).isNotNull() & finite & some).select(
        F.col(id_col).cast("bigint").alias("vec_id"), numbers.alias("vector")
    )


def stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def unit(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1; scaled by their largest number first, so that nothing overflows."""
    rows = stack(vectors) if len(vectors) else np.zeros((0, 1))
    rows = rows / np.abs(rows).max(axis=1, keepdims=True) if len(rows) else rows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_one(rows: np.ndarray) -> np.ndarray:
    """Rows times powers of two that bring their largest numbers near 1: products cannot overflow, digits stay."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=-1, keepdims=True))[1])


def cosines(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosine of one vector with each row, every row by the same sequence of operations so that copies tie."""
    return (rows * query).sum(axis=1) / (np.sqrt((rows * rows).sum(axis=1)) * np.sqrt((query * query).sum()))


def with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds ``prefix array<smallint>``: the nearest pivots of each vector, nearest first."""

    @F.pandas_udf("array<smallint>")
    def nearest(column: pd.Series) -> pd.Series:
        near = unit(column) @ pivots.T
        n = min(PREFIX, len(pivots))
        first = np.argpartition(-near, n - 1, axis=1)[:, :n]
        order = np.argsort(-np.take_along_axis(near, first, axis=1), axis=1, kind="stable")
        return pd.Series(list(np.take_along_axis(first, order, axis=1).astype(np.int16)))

    return vectors.withColumn("prefix", nearest("vector"))


def compare(files: pd.DataFrame, queries: pd.DataFrame, n_pivots: int, k: int) -> Iterator[tuple]:
    """The ``k`` nearest of a block of an inverted file for each query of a block.

    Vectors are ranked by the footrule distance between their ordered pivots and
    the query's, a missing pivot counting as last; the best are ranked again by cosine.
    """
    files = files.sort_values("vec_id", kind="stable")
    ids, vectors = files["vec_id"].to_numpy(), near_one(stack(files["vector"]))
    prefixes = np.stack(files["prefix"].to_numpy()).astype(np.int64)
    n_reranked = max(RERANKED, math.ceil(RERANKED_SHARE * len(ids)))
    places = np.full((len(ids), n_pivots), prefixes.shape[1], np.int16)
    np.put_along_axis(places, prefixes, np.arange(prefixes.shape[1], dtype=np.int16)[None, :], axis=1)
    for query_id, query, prefix in zip(queries["vec_id"], near_one(stack(queries["vector"])), queries["prefix"]):
        footrule = np.abs(places[:, prefix] - np.arange(len(prefix))).sum(axis=1)
        footrule[ids == query_id] = np.iinfo(footrule.dtype).max
        chosen = np.sort(np.argsort(footrule, kind="stable")[:n_reranked])
        chosen = chosen[ids[chosen] != query_id]
        scores = cosines(query, vectors[chosen])
        for i in np.argsort(-scores, kind="stable")[:k]:
            yield query_id, ids[chosen[i]], scores[i]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """``query_id bigint, rank int, vec_id bigint, score double``: nearest rows by cosine of each query row.

    Each vector is represented by its nearest pivots in order and posted in the
    inverted files of the first few. A query reads the files of its own first
    pivots, ranks what is there by footrule distance and the best by cosine.
    Files and queries of a popular pivot are cut into blocks that are compared
    in parallel. The search is approximate; scores are exact.

    ``is_query`` marks the queries among the rows; a query is never its own
    neighbour, ties go to the smaller id. Rows that cannot be compared (see
    ``usable``) take no part; of rows with one id, the first by vector counts.
    Vectors are compared with those of their own length; each length has its index.
    """
    rows = usable(vectors, id_col, vector_col)
    stored = materialize(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    found = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    for length in stored.select(F.size("vector").alias("length")).distinct().orderBy("length").collect():
        found = found.unionByName(nearest_of_length(stored.where(F.size("vector") == length[0]), is_query, k))
    return found


def nearest_of_length(stored: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``nearest_neighbours`` among stored vectors of one length, at least one."""
    sample = stored.dropDuplicates(["vector"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS)
    pivots = unit(sample.select("vector").toPandas()["vector"])
    n_pivots = len(pivots)
    index = materialize(with_pivots(stored, pivots), "index")

    def posted(table: DataFrame, n: int) -> DataFrame:
        return table.withColumn("pivot", F.explode(F.slice("prefix", 1, n)))

    files, queries = posted(index, POSTED), posted(index.where(is_query), PROBED)
    file_size = files.groupBy("pivot").agg(F.ceil(F.count("*") / FILE_BLOCK).cast("int").alias("file_blocks"))
    query_size = queries.groupBy("pivot").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks"))
    sizes = F.broadcast(file_size.join(query_size, "pivot"))  # a row per pivot

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    columns = ["pivot", "file_block", "query_block", "vec_id", "vector", "prefix"]
    files = files.join(sizes, "pivot").withColumn("file_block", block("file_blocks"))
    files = files.withColumn("query_block", every("query_blocks")).select(columns)
    queries = queries.join(sizes, "pivot").withColumn("query_block", block("query_blocks"))
    queries = queries.withColumn("file_block", every("file_blocks")).select(columns).toDF(*columns)

    def compare_blocks(file: pd.DataFrame, query: pd.DataFrame) -> pd.DataFrame:
        found = compare(file, query, n_pivots, k) if len(file) and len(query) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    key = ["pivot", "file_block", "query_block"]
    found = files.groupBy(key).cogroup(queries.groupBy(key)).applyInPandas(
        compare_blocks, "query_id bigint, vec_id bigint, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, vector_col="embedding")
