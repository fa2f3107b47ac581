"""The columns that the text jobs report, against plain Python over a whole table, and very long texts."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import pytest
import sentencepiece

from callrate.llm import licences, packing, passages, pieces, secrets
from callrate.llm.texts import ChunkTable

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def documents(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    return data_dir, [(row.doc_id, row.text or "") for row in rows]


def same(job, spark, documents, columns, expected):
    data_dir, texts = documents
    got = Counter(tuple(row) for row in job(spark, data_dir).select("doc_id", *columns).collect())
    assert got == Counter((doc_id, *expected(text)) for doc_id, text in texts)


def test_licence_columns(spark, documents):
    def expected(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [
            (i, label) for i in range(len(words)) for phrase, label in PHRASES.items()
            if words[i : i + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [i for i, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))

    same(licences.licence_labels, spark, documents, ["n_words", "n_base", "first_word", "last_word", "base_labels"], expected)


def test_secret_columns(spark, documents):
    assign = re.compile(
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )

    def expected(text):
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        counts = Counter(kind for _, _, kind, _ in spans)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        return counts["assign"], counts["access"], counts["hex"], sha(joined)

    same(secrets.secret_spans, spark, documents, ["n_assign", "n_access", "n_hex", "base_sha256"], expected)


def test_piece_columns(spark, documents):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)

    def expected(text):
        ids = model.encode(text)
        return len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids) if ids else "")

    same(pieces.piece_ids, spark, documents, ["n_tokens", "ids_sha256", "decoded_sha256"], expected)


def test_repeated_passage_columns(spark, documents):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text) for i, (_, text) in enumerate(documents[1])}
    starts = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    by_text = {}
    for i, (_, text) in enumerate(documents[1]):
        covered = {j for k in range(len(words[i]) - 34) if starts[tuple(words[i][k : k + 35])] > 1 for j in range(k, k + 35)}
        by_text[text] = len(words[i]), len(covered), sha(" ".join(w for j, w in enumerate(words[i]) if j not in covered))
    same(passages.without_repeats, spark, documents, ["n_words", "n_removed", "kept_sha256"], by_text.__getitem__)


def test_a_free_licence_reserves_no_rights():
    notice = "Copyright (c) 2020, A. Made-Up Name. All rights reserved.\n"
    grant = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    assert licences.scan_text(notice)[2] == 1.0
    assert licences.scan_text(notice + grant)[2] == 0.1
    assert licences.scan_text(notice + "SPDX-License-Identifier: MIT")[2] == 0.1
    assert {found["label"] for found in licences.scan_text(notice + grant)[1]} == {"all-rights-reserved", "bsd"}


@pytest.mark.parametrize("scan, text", [
    (licences.scan_text, "MIT License or "),
    (licences.scan_text, "Some words. The Apache License applies.\n"),
    (secrets.find_secrets, "eyJ"),
    (secrets.find_secrets, "eyJabc.eyJabc "),
    (secrets.find_secrets, "password token "),
])
def test_long_texts_take_linear_time(scan, text):
    """Made-up texts that repeat what a scan looks for."""
    started = time.perf_counter()
    scan(text * (2_000_000 // len(text)))
    assert time.perf_counter() - started < 20


def test_chunk_tables_stay_small(monkeypatch):
    """Chinese texts without spaces, each a long chunk of its own."""
    chosen = random.Random(1)
    table = ChunkTable(1 << 20)
    for _ in range(50):
        table.make_room()
        chunks = ["".join(chr(chosen.randrange(0x4E00, 0x9FA5)) for _ in range(1000)) for _ in range(20)]
        table.add(chunks, [bytes(8000)] * 20)
        assert table.size < 1.3 * (1 << 20) and len(table.known) < 150
    monkeypatch.setattr(pieces, "TABLE_BYTES", 1000)
    monkeypatch.setattr(packing, "TABLE_BYTES", 1000)
    texts = ["a bc def", "bc  日本 a.", ""] * 3
    encoder, model = pieces.ChunkEncoder(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for _ in range(3):
        assert [ids.tolist() for ids in encoder.encode(texts)] == [model.encode(text) for text in texts]
