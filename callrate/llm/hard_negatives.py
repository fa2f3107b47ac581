"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products, found without multiplying. A row's
numbers are cut into bit planes, and the bits of eight neighbouring dimensions
in a plane make one byte. For every anchor and group of eight dimensions a
table holds the sums of all 256 subsets of the anchor's numbers. A score is
then a few lookups, shifted by their plane and added.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Numbers are multiplied by this and rounded down before they are scored.
SCALE = 256
# Largest scaled number. Up to this, scores of vectors with 8,192 dimensions fit 64 bits.
LARGEST = 1 << 24
GROUP = 8  # dimensions whose bits share a byte
# Anchors and rows that meet in one group at most, and how many of them are scored at once.
ANCHOR_BLOCK, ROW_BLOCK = 512, 8192
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 128, 1024


def usable(vectors: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``vec_id, label, numbers binary`` of the rows that take part; numbers are scaled, rounded down, 32 bits each.

    Left out are rows with a null id, label or vector, and vectors that are empty
    or hold a null, a non-finite number or one beyond ``LARGEST`` once scaled.
    """

    def scale(vector: np.ndarray | None) -> bytes | None:
        if vector is None or not len(vector):
            return None
        numbers = np.floor(np.asarray(vector, np.float64) * SCALE)  # a null is not a number here
        return numbers.astype(np.int32).tobytes() if (np.abs(numbers) < LARGEST).all() else None

    @F.pandas_udf("binary")
    def scaled(vectors: pd.Series) -> pd.Series:
        return vectors.map(scale)

    named = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = named.select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).alias("label"), scaled.asNondeterministic()(vector_col).alias("numbers")
    )
    return rows.where("numbers IS NOT NULL")


def as_matrix(numbers: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(numbers), np.int32).reshape(len(numbers), -1)


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Bytes ``[row, plane, group]`` of integer rows, highest plane first; negative numbers as two's complement."""
    planes = np.arange(int(np.maximum(numbers, ~numbers).max()).bit_length(), -1, -1)
    return np.packbits((numbers[:, None, :] >> planes[:, None] & 1).astype(np.uint8), axis=2)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group, byte, anchor]``: the sum of the anchor's numbers at the bits that are set in the byte."""
    n, size = anchors.shape
    padded = np.zeros((n, -(-size // GROUP) * GROUP), anchors.dtype)
    padded[:, :size] = anchors
    groups = padded.reshape(n, -1, GROUP).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 1, n), anchors.dtype)
    for bit in range(GROUP - 1, -1, -1):  # packed bytes hold the first dimension in their highest bit
        sums = np.concatenate([sums, sums + groups[:, bit, None]], axis=1)
    return sums


def inner_products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Scores ``[row, anchor]`` from the rows' bit planes and the anchors' tables."""
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    looked_up = np.empty_like(total)
    for plane in range(planes.shape[1]):
        total <<= 1
        for group, table in enumerate(sums):
            np.take(table, planes[:, plane, group], axis=0, out=looked_up, mode="clip")
            total += looked_up
        if plane == 0:  # the sign bit
            np.negative(total, out=total)
    return total


def scored(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool) -> Iterator[tuple]:
    """``anchor, vec_ids, scores`` of each anchor with the rows that have its label, or that have another one.

    Rows come in order of their id. Vectors are compared with those of their own length.
    """
    first = {"by": ["vec_id", "label"], "kind": "stable"}
    anchors = anchors.sort_values(**first).drop_duplicates("vec_id")
    rows = rows.sort_values(**first).drop_duplicates("vec_id")
    row_sizes = rows["numbers"].str.len()
    for (size, label), alike in anchors.groupby([anchors["numbers"].str.len(), "label"]):
        chosen = rows[(row_sizes == size) & ((rows["label"] == label) == same_label)]
        if chosen.empty:
            continue
        ids, planes = chosen["vec_id"].to_numpy(), bit_planes(as_matrix(chosen["numbers"]))
        for start in range(0, len(alike), ANCHORS_AT_ONCE):
            part = alike.iloc[start : start + ANCHORS_AT_ONCE]
            numbers = as_matrix(part["numbers"]).astype(np.int64)
            if (np.abs(numbers).sum(axis=1).max() + 1) << planes.shape[1] < 1 << 31:
                numbers = numbers.astype(np.int32)
            sums, slices = subset_sums(numbers), range(0, len(planes), ROWS_AT_ONCE)
            scores = np.concatenate([inner_products(planes[i : i + ROWS_AT_ONCE], sums) for i in slices])
            for anchor, column in zip(part.itertuples(), np.ascontiguousarray(scores.T)):
                yield anchor, ids, column.astype(np.int64)


def best_first(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` largest scores, largest first, equal ones in their order."""
    if len(scores) > n:
        least = np.partition(scores, len(scores) - n)[len(scores) - n]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")][:n]


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    lowest_percent: int = 80,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "vector",
) -> DataFrame:
    """Negatives for each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``n_positives`` other rows of its label with the
    highest scores. The negatives of a positive are the ``n_negatives`` rows of
    other labels with the highest scores that are not above the positive's, nor
    below ``lowest_percent`` of it. Ties go to the smaller id. A positive without
    such rows has none; rows that cannot be scored take no part (see ``usable``);
    of rows with one id, the first by label counts. ``is_anchor`` may use
    ``vec_id`` and ``label``.

    Every anchor is scored with every row once, in blocks: those of its label to
    find positives, all others to find negatives.
    """
    rows = usable(vectors, id_col, label_col, vector_col)
    n_rows, n_anchors = rows.drop("numbers").agg(F.count("*"), F.count_if(is_anchor)).first()
    row_blocks, anchor_blocks = math.ceil(n_rows / ROW_BLOCK) or 1, math.ceil(n_anchors / ANCHOR_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    files = rows.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    anchors = rows.where(is_anchor).withColumn("anchor_block", block(anchor_blocks))

    def compare(anchors: DataFrame, function: Callable[..., Iterator[tuple]], same_label: bool, schema: str) -> DataFrame:
        names = [part.split()[0] for part in schema.split(", ")]

        def compare_blocks(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
            found = [row for match in scored(some, others, same_label) for row in function(*match)]
            return pd.DataFrame(found, columns=names)

        key = ["anchor_block", "row_block"]
        spread = anchors.withColumn("row_block", every(row_blocks))
        spread = spread.toDF(*spread.columns)  # both sides come from one table and must not share columns
        return spread.groupBy(key).cogroup(files.groupBy(key)).applyInPandas(compare_blocks, schema)

    def best_positives(anchor, ids: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        others = ids != anchor.vec_id
        ids, scores = ids[others], scores[others]
        for i in best_first(scores, n_positives):
            yield anchor.vec_id, ids[i], scores[i]

    def best_negatives(anchor, ids: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        for positive_id, highest in zip(anchor.positive_ids, anchor.positive_scores):
            fits = np.flatnonzero((scores <= highest) & (scores * 100 >= highest * lowest_percent))
            for i in fits[best_first(scores[fits], n_negatives)]:
                yield anchor.vec_id, positive_id, ids[i], highest, scores[i]

    positives = compare(anchors, best_positives, True, "vec_id bigint, positive_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("score"), "positive_id"))
    positives = positives.withColumn("place", place).where(F.col("place") <= n_positives)
    positives = positives.groupBy("vec_id").agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores")
    )
    negatives = compare(
        anchors.join(positives, "vec_id"),
        best_negatives,
        False,
        "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = negatives.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n_negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
