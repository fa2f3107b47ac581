"""Toxicity: a factorization machine over hashed terms, trained on labelled texts."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrate.llm.texts import DOCUMENTS, map_texts
from callrate.session import materialize
from callrate.sources.files import read_table

LABELS = "labels"
THRESHOLD = 0.7

WORD = re.compile(r"[^\W\d_]+")
SLOTS = 1 << 20
STEMS = (4, 5)
# Standard score from which a term's count differs between the labels by more than chance, among a million terms.
LEAST_STANDARD = 5
# Words whose terms a task remembers; beyond that it starts anew, which changes no result.
MEMORY = 300_000


def terms_of(word: str) -> list[int]:
    """Hash slots of a lower-case word and of its first letters, which survive inflection."""
    stems = [f"{word[:n]}-" for n in STEMS if len(word) > n]
    return [zlib.crc32(term.encode()) % SLOTS for term in (word, *stems)]


def text_terms(text: str) -> tuple[list[int]]:
    """The distinct hashed terms of a whole text."""
    return (sorted({slot for word in set(WORD.findall(text.lower())) for slot in terms_of(word)}),)


@dataclass
class FactorizationMachine:
    """Score of a set of terms: a bias, a weight per term, and a product of factors per pair of terms.

    ``slots`` are the hash slots that count, in ascending order; others are ignored.
    """

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, index: list[int]) -> float:
        """Probability of the label for the terms at ``index`` of ``slots``."""
        rows = self.factors[index]
        pairs = (rows.sum(axis=0) ** 2 - (rows**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[index].sum() + pairs, -30, 30))))


def fit_machine(
    slots: np.ndarray, terms: list[np.ndarray], labels: np.ndarray, n_factors: int = 8, n_steps: int = 2500
) -> FactorizationMachine:
    """Fits the machine by mini-batch gradient steps (Adam) on the logistic loss.

    ``terms`` holds the positions in ``slots`` of each text's terms. Without
    texts, or with one label only, the machine gives every text that label's share.
    """
    n = len(labels)
    share = float(labels.mean()) if n else 0.0
    if not 0 < share < 1:
        none = np.zeros(0)
        return FactorizationMachine(none.astype(np.int64), 30.0 if share else -30.0, none, np.zeros((0, n_factors)))
    table = np.zeros((n, len(slots)), np.int8)
    for row, found in zip(table, terms):
        row[found] = 1
    random = np.random.default_rng(0)
    values = [
        np.array([np.log(share / (1 - share))]),
        np.zeros(len(slots)),
        random.normal(0, 0.01, (len(slots), n_factors)),
    ]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    while step < n_steps:  # as many for a small sample, which takes as long to learn
        order = random.permutation(n)
        for start in range(0, n, 256):
            rows = order[start : start + 256]
            x, y = table[rows].astype(np.float64), labels[rows]
            bias, weights, factors = values
            sums = x @ factors
            pairs = (sums**2 - x @ factors**2).sum(axis=1) / 2  # terms are present or absent, so x squared is x
            error = (1 / (1 + np.exp(-np.clip(bias[0] + x @ weights + pairs, -30, 30))) - y) / len(rows)
            slopes = [
                np.array([error.sum()]),
                x.T @ error + 1e-5 * weights,
                x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * factors + 1e-4 * factors,
            ]
            step += 1
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(slots, float(values[0][0]), values[1], values[2])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 16_000, max_terms: int = 1000
) -> FactorizationMachine:
    """Trains on texts of ``docs`` whose ``doc_id`` is labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    At most ``max_rows`` labelled ids are used, those with the smallest hash;
    an id labelled more than once counts as toxic if any label says so, and
    null ids and labels are left out. The ``max_terms`` terms whose count
    differs most between the labels (by standard score, ``LEAST_STANDARD`` at least) take part.
    Only they reach the driver.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    read = map_texts(
        texts.select(F.struct("doc_id", "toxic").alias("doc"), "text"),
        partial(map, text_terms),
        "terms array<int>",
        "doc",
    )
    rows = materialize(read.select("doc.doc_id", "doc.toxic", "terms"), "labelled")
    n, share = rows.agg(F.count("*"), F.avg("toxic")).first()
    share = share or 0.0

    found = rows.select("doc_id", "toxic", F.explode("terms").alias("slot"))
    counts = found.groupBy("slot").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
    spread = F.sqrt(F.col("n") * F.lit(share * (1 - share)))
    standard = F.abs(F.col("hits") - F.col("n") * share) / spread
    counts = counts.where(F.col("n") >= min(5, n / 2)).withColumn("standard", standard)
    best = counts.where(F.col("standard") >= LEAST_STANDARD).orderBy(F.desc("standard"), "slot").limit(max_terms)
    slots = np.sort(np.array([row["slot"] for row in best.select("slot").collect()], np.int64))

    kept = F.array_intersect("terms", F.array(*map(F.lit, slots.tolist())).cast("array<int>"))
    sample = rows.select("doc_id", "toxic", kept.alias("terms")).toPandas().sort_values("doc_id", kind="stable")
    terms = [np.searchsorted(slots, np.asarray(term, np.int64)) for term in sample["terms"]]
    return fit_machine(slots, terms, sample["toxic"].to_numpy(np.float64))


def text_scores(machine: FactorizationMachine, texts: Iterable[str]) -> Iterator[tuple[float]]:
    """The score of each whole text."""
    known: dict[str, list[int]] = {}
    position = {int(slot): i for i, slot in enumerate(machine.slots)}
    for text in texts:
        if len(known) > MEMORY:
            known.clear()
        index: set[int] = set()
        for word in set(WORD.findall(text.lower())):
            if (found := known.get(word)) is None:
                found = known[word] = [position[slot] for slot in terms_of(word) if slot in position]
            if found:
                index.update(found)
        yield (machine.score(sorted(index)),)


def score_toxicity(
    docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, score double``: the probability that each whole text is toxic, one row per input row.

    A null or empty text has no terms and gets the machine's score for that;
    repeated rows give repeated results; a null id is kept.
    """
    return map_texts(docs, partial(text_scores, machine), "score double", id_col, text_col)


def drop_toxic(docs: DataFrame, machine: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores less than ``threshold``, with all their columns."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([value for (value,) in text_scores(machine, texts)], dtype="float64")

    return docs.where(score(F.coalesce("text", F.lit(""))) < threshold)


def held_out() -> F.Column:
    """Whether a document's label is kept for measuring: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_on_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> FactorizationMachine:
    """A machine trained on the labels of ``data_dir`` that are not held out."""
    return train_toxicity(docs, read_table(spark, data_dir, LABELS).where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: toxicity score of every document, from a machine trained on the labels that are not held out."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return score_toxicity(docs, train_on_labels(spark, docs, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
