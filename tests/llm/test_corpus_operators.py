"""Operators that compare texts or vectors with each other, against brute-force versions on made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callrate.llm.near_copies import link_near_copies
from callrate.llm.neighbours import nearest_neighbours
from callrate.llm.packing import PackingPlan, pack_documents
from callrate.llm.passages import cut_repeats, remove_repeats

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Columns whose names the operators use themselves.
CLASHING = "doc_id bigint, text string, node string, doc string, row string, kept string, n_words string, start string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus():
    """Random texts, copies, near copies of growing distance, shared passages, and odd rows."""
    chosen = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["The", "é", "日本"]

    def text(n):
        return chosen.choices(vocabulary, k=n)

    passage, base = text(50), text(120)
    made = [text(chosen.randint(1, 200)) for _ in range(60)]
    for edits in range(60):
        near = base.copy()
        for _ in range(edits % 15):
            near[chosen.randrange(len(near))] = chosen.choice(vocabulary)
        made.append(near)
    for length in (34, 35, 36, 50):
        made += [text(20) + passage[:length] + text(5), passage[50 - length :] + text(9), text(3) + passage[7 : 7 + length]]
    made += [made[0], made[0], ["a"] * 200, text(40) * 3, ["The"], ["the"]]
    spaces = [" ", " ", " ", "\n", "\t ", "  "]
    texts = ["".join(word + chosen.choice(spaces) for word in words) for words in made]
    return [*texts, None, "", " \n ", texts[5].upper(), texts[70]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "a", "b", "c", "d", "e", "f") for i, text in enumerate(corpus())]
    return spark.createDataFrame(rows, CLASHING).repartition(5)


def test_near_copies_match_all_pairs(docs):
    sets = {}
    for i, text in enumerate(corpus()):
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for k in range(i):
            same = len(sets[i] & sets[k])
            if same and 100 * same >= 80 * (len(sets[i]) + len(sets[k]) - same) and group[i] != group[k]:
                low, high = sorted((group[i], group[k]))
                group = {n: low if g == high else g for n, g in group.items()}
    rows = link_near_copies(docs, shingle_size=2).collect()
    assert {row.doc_id: row.component_id for row in rows} == group
    assert all(row.kept == (row.doc_id == row.component_id) and row.n_shingles == len(sets[row.doc_id]) for row in rows)
    assert len(set(group.values())) < len(group) - 30  # the rows do hold groups


def test_repeated_rows_and_missing_ids_in_near_copies(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "x y z"), (2, None)]
    found = link_near_copies(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True), (2, 1, 2, True), (None, 1, None, True),
    ]


def without_repeats(texts, window):
    times = Counter(tuple(w[k : k + window]) for w in map(words_of, texts) for k in range(len(w) - window + 1))
    for words in map(words_of, texts):
        gone = {
            k + j
            for k in range(len(words) - window + 1)
            if times[tuple(words[k : k + window])] > 1
            for j in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in gone], len(words)


@pytest.mark.parametrize("window", [12, 35])
def test_repeats_match_counting_all_windows(docs, window):
    found = {row.doc_id: row for row in remove_repeats(docs, window).collect()}
    assert len(found) == docs.count()
    for i, (kept, n) in enumerate(without_repeats(corpus(), window)):
        assert (words_of(found[i].text), found[i].n_words, found[i].n_removed) == (kept, n, n - len(kept))


def test_cut_texts_keep_columns_and_spacing(docs):
    cut = cut_repeats(docs)
    assert cut.schema.fieldNames() == docs.columns
    before = {row.doc_id: row for row in docs.collect()}
    for row in cut.collect():
        assert row[2:] == before[row.doc_id][2:]
        assert len(words_of(row.text)) < len(words_of(before[row.doc_id].text)) or row.text == (before[row.doc_id].text or "")


def test_repeats_with_repeated_rows_and_missing_ids(spark):
    long = " ".join(f"w{i}" for i in range(40))
    rows = [(1, long), (1, long), (None, long + " end"), (2, "short"), (2, "short")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(((r.doc_id or 0), r.text, r.n_removed) for r in found) == [
        (0, "end", 40), (1, "", 40), (1, "", 40), (2, "short", 0), (2, "short", 0),
    ]


def test_packing_keeps_every_token(spark):
    chosen = random.Random(1)
    parts = ["Straße", "ΟΔΟΣ", "don't", "it's", "a,b", "...", "12ab", "É", "é", "<|endoftext|>", "\x1f", "\xa0", "日本", "x'll"]
    texts = [chosen.choice([" ", "\n", "", "  "]).join(chosen.choices(parts, k=chosen.randint(1, 60))) for _ in range(200)]
    texts += [None, "", "word " * 700, texts[3], texts[3]]
    rows = [(i if i % 40 else None, text, "x", "y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, length string, offset string").repartition(3)
    pieces = pack_documents(docs, TOKENIZER, 128, keep_ids=True).collect()

    tokenizer = Tokenizer.from_file(TOKENIZER)
    wanted = Counter()
    for (doc_id, *_), text in zip(rows, texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 128)):
            part = ids[start : start + 128]
            wanted[doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), tuple(part)] += 1
    assert Counter((*row[:5], tuple(row.ids)) for row in pieces) == wanted

    sequences = defaultdict(list)
    for row in pieces:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128


def test_plans_are_close_to_the_least_number_of_sequences():
    random_lengths = np.random.default_rng(0)
    for lengths in (
        np.clip(random_lengths.lognormal(6.3, 1, 200_000), 1, 2048).astype(int),
        random_lengths.integers(1, 2049, 50_000),
        random_lengths.integers(1, 40, 5000),
        np.full(1000, 700),
        np.array([2048, 1]),
    ):
        plan = PackingPlan(Counter(lengths.tolist()))
        filled, placed = defaultdict(int), Counter()
        for length, _, count, first, each in plan.entries:
            placed[length] += count
            for sequence in range(first, first + -(-count // each)):
                filled[sequence] += length * min(each, count - (sequence - first) * each)
        assert placed == Counter(lengths.tolist())
        assert max(filled.values()) <= 2048 and len(filled) <= plan.n_sequences
        least = max(-(-int(lengths.sum()) // 2048), int((lengths > 1024).sum()), -(-int((lengths > 682).sum()) // 2))
        assert len(filled) <= 1.02 * least + 1


def brute_neighbours(ids, vectors, queries, k):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for i in queries:
        scores = np.round(unit @ unit[i], 12)
        scores[i] = -2
        yield ids[i], ids[np.lexsort((ids, -scores))[: min(k, len(ids) - 1)]].tolist()


def test_neighbours_recall(spark):
    chosen = np.random.default_rng(2)
    vectors = chosen.normal(size=(6000, 32)).astype(np.float32)
    vectors[100:300] = vectors[100]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<float>").repartition(4)
    found = defaultdict(list)
    for row in nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        a, b = vectors[row.query_id].astype(float), vectors[row.vec_id].astype(float)
        assert row.score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)
        found[row.query_id].append(row.vec_id)
    wanted = dict(brute_neighbours(np.arange(6000), vectors.astype(float), range(0, 6000, 50), 5))
    assert found.keys() == wanted.keys()
    assert all(len(set(ids)) == 5 for ids in found.values())
    assert sum(len(set(found[q]) & set(ids)) for q, ids in wanted.items()) >= 0.9 * 5 * len(wanted)
    assert found[150] == wanted[150] == [100, 101, 102, 103, 104]


def test_neighbours_of_odd_vectors(spark):
    rows = [
        (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 3.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
        (6, [1.0, None]), (7, [float("inf"), 1.0]), (8, []), (9, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (50, [1e200, 1e200]),
        (100, [2.0, 4.0, 6.0]),
    ]
    table = spark.createDataFrame(rows, "vec_id int, vector array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    half = pytest.approx(0.5**0.5)
    assert [tuple(row) for row in found if row.query_id != 50] == [
        (0, 1, 1, 1.0), (0, 2, 50, half), (0, 3, 2, 0.0), (100, 1, 9, pytest.approx(1.0)),
    ]
    assert {row.vec_id: row.score for row in found if row.query_id == 50} == {0: half, 1: half, 2: half}
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (link_near_copies(none), remove_repeats(none), cut_repeats(none), pack_documents(none, TOKENIZER)):
        assert result.count() == 0


def test_digest_of_kept_words(docs):
    """Kept words joined by one space can be had from the text that is left."""
    for row in remove_repeats(docs).collect():
        joined = re.sub(r"[\x20\x09-\x0D]+", " ", row.text).strip(" ")
        assert hashlib.sha256(joined.encode()).digest() == hashlib.sha256(" ".join(words_of(row.text)).encode()).digest()
