"""Quality rules: how much of a text repeats itself, and whether it is worth keeping."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrate.llm.texts import BASE, DOCUMENTS, map_texts, word_hashes
from callrate.sources.files import read_table

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"

# A text fails when more than a share of its word characters lies in repeated windows of one of these lengths in
# words, or in lines that repeat an earlier one; a repeated title or sentence alone does no harm. The longer a
# window, the less likely it is to repeat by chance, so the lower its limit.
WINDOW_LENGTHS = (5, 8, 12)
WINDOW_LIMITS = (0.25, 0.20, 0.15)
LINE_LIMIT = 0.25
# Most symbols per word.
SYMBOL_LIMIT = 0.10

# The plain rule every text has to pass as well.
BASE_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def repeated_words(hashes: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a window of ``length`` words that occurs more than once; marks every occurrence.

    Window hashes roll along the word hashes: each step multiplies by a
    constant and adds the next word, for all windows at once.
    """
    n = len(hashes) - length + 1
    if n < 2:
        return np.zeros(len(hashes), bool)
    windows = np.zeros(n, np.uint64)
    for step in range(length):
        windows = windows * np.uint64(BASE) + hashes[step : step + n]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges[:n] += again
    edges[length:] -= again
    return np.cumsum(edges[:-1]) > 0


def measure_text(text: str) -> tuple:
    """Counts and repetition shares of one text, in the order of ``measure_repetition``'s columns."""
    data = text.encode()
    words = data.split()
    word_chars = len(text) - (len(data) - len(data.translate(None, SPACES)))
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    seen: set[bytes] = set()
    n_dup_lines = dup_line_chars = 0
    for line in data.split(b"\n"):
        if line.strip():
            if line in seen:
                n_dup_lines += 1
                dup_line_chars += len(line.decode().translate({c: None for c in SPACES}))
            seen.add(line)
    hashes = word_hashes(data)
    base = repeated_words(hashes, BASE_WINDOW)
    n_repeated = int(base.sum())
    shares = [0.0] * len(WINDOW_LENGTHS)
    if n_repeated:  # a longer repeated window holds repeated shorter ones
        sizes = np.fromiter((len(word.decode()) for word in words), np.int64, len(words))
        for i, length in enumerate(WINDOW_LENGTHS):
            inside = base if length == BASE_WINDOW else repeated_words(hashes, length)
            if not inside.any():
                break
            shares[i] = float(sizes[inside].sum() / word_chars)
    line_share = dup_line_chars / word_chars if word_chars else 0.0
    return len(words), word_chars, n_symbols, n_dup_lines, n_repeated, line_share, shares


def measure_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Repetition of each whole text, one row per input row.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` count words
    (runs without ASCII white space), their characters, symbols, lines equal to
    an earlier one, and words in five-word windows that occur again.
    ``dup_line_share`` is the share of word characters in such lines,
    ``window_shares`` the share inside repeated windows of each length in
    ``WINDOW_LENGTHS``.

    A null or empty text counts nothing; repeated rows give repeated results; a
    null id is kept.
    """
    return map_texts(
        docs,
        partial(map, measure_text),
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "dup_line_share double, window_shares array<double>",
        id_col,
        text_col,
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: counts of every document and whether it passes the plain and the repetition rules."""
    measured = measure_repetition(read_table(spark, data_dir, DOCUMENTS))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    over = [F.col("window_shares")[i] > limit for i, limit in enumerate(WINDOW_LIMITS)]
    rejected = (
        reduce(or_, over)
        | (F.col("dup_line_share") > LINE_LIMIT)
        | (F.col("n_symbols") > SYMBOL_LIMIT * F.col("n_words"))
    )
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~rejected).alias("kept"),
        "dup_line_share",
        "window_shares",
    )
