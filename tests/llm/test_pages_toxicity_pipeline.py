"""Page extraction on hand-written pages, toxicity on held-out labels, and the whole pipeline."""

import os
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callrate.llm.licences import licence_labels
from callrate.llm.pages import extract_pages, extract_text, vote
from callrate.llm.stages import cut_repeats, drop_near_copies, drop_toxic
from callrate.llm.toxicity import score_toxicity, toxicity_scores, train_toxicity
from callrate.session import shared_dir

LONG = "A sentence of the article that is long enough to matter for the vote. " * 3


def page(body, top="", end=""):
    return f"""<!DOCTYPE html><html><head><title>Site &amp; title</title><style>p{{}}</style>
<script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>{top}
<div class="post-12 text">{body}</div>{end}
<div id="comments"><p>I disagree with all of this, says a reader at some length here.</p></div>
<form>Search <input name=q></form><footer>&copy; 2020</footer></body></html>"""


def wrapped(start, end):
    return (
        f'<body>{start}<nav>Menu</nav><h1>Title</h1><p>{LONG}</p><div class="sidebar widget"><p>Other posts of ours</p></div>'
        f'<div class="advert">Buy now</div><form>Your mail</form><div class="comments"><article><p>{LONG}{LONG}{LONG}</p></article></div>{end}'
    )


CASES = {
    1: (page(f"<h2>Caf&eacute;</h2><p>{LONG}<p>Two\n  <b>bold</b>&nbsp;words<br>here<p>"), f"Café\n{LONG.strip()}\nTwo bold words here"),
    2: (page(f"<p>{LONG}</p><aside>Buy this</aside><ul><li>One<li>Two</ul>"), f"{LONG.strip()}\nOne\nTwo"),
    3: (page("<p>Short.</p>", top=f"<div><p>{LONG}{LONG}</p></div>"), "Short."),
    4: (page(f"<p>{LONG}</p><!-- <p>hidden</p> --><p class='advert'>Buy</p>a &lt; b <div hidden>x</div>"), f"{LONG.strip()}\na < b"),
    5: (None, ""),
    6: ("", ""),
    7: ("<p>Only <i>text", "Only text"),
    8: ("plain words", "plain words"),
    9: ("<script>x", ""),
    10: (f"<article><p>{LONG}</p><p>cut &amp", f"{LONG.strip()}\ncut &"),
    11: (
        f'<p>Site</p><article><h1>Title</h1><p>Lead</p><div class="entry-content"><p>{LONG}</p></div></article>',
        f"Title\nLead\n{LONG.strip()}",
    ),
    12: (
        f'<article><p>{LONG}</p><section id="discussion"><h2 id="search">Search</h2><p>One</p></section>'
        '<section id="related-work"><h2 id="cookie-recipe">Cookies</h2></section><div id="comments">No</div>'
        '<section id="more" class="related">No</section></article>',
        f"{LONG.strip()}\nSearch\nOne\nCookies",
    ),
    # Wrappers around the whole page whose names sound like page furniture, with real furniture inside.
    14: (wrapped('<div class="content-sidebar-wrap"><main>', "</main></div>"), f"Title\n{LONG.strip()}"),
    15: (wrapped('<div class="elementor-widget-container">', "</div>"), f"Title\n{LONG.strip()}"),
    16: (wrapped('<form id="form1" action="x.aspx">', "</form>"), f"Title\n{LONG.strip()}"),
    17: (wrapped('<div class="page-with-sidebar"><div class="text">', "</div></div>"), f"Title\n{LONG.strip()}"),
    18: (wrapped('<div class="commentary">', "</div>"), f"Title\n{LONG.strip()}"),
    13: (f'<div role="main"><p>{LONG}</p><div class="section" id="discussion">Two</div></div>', f"{LONG.strip()}\nTwo"),
}


def test_pages(spark):
    rows = [(i, None if i == 8 else f"http://{'a' if i < 7 else i}.example/x", html, "h") for i, (html, _) in CASES.items()]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string")
    found = {row.page_id: row.text for row in extract_pages(pages).collect()}
    assert found == {i: text for i, (_, text) in CASES.items()}
    assert extract_pages(pages.limit(0)).count() == 0


def test_deeply_nested_pages_take_linear_time():
    started = time.perf_counter()
    for html in (f"{'<div>' * 40_000}{LONG}", f"{'<p><div>' * 20_000}{LONG}", f"{'<li>' * 40_000}{LONG}"):
        assert extract_text(html, vote(html)[0]) == LONG.strip()
    assert time.perf_counter() - started < 20


def test_toxicity_on_held_out_labels(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    scored = toxicity_scores(spark, data).join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").where("held_out")
    counts = {(row.toxic, row.predicted): row["count"] for row in scored.groupBy("toxic", "predicted").count().collect()}
    # A few hundred toxic examples do not hold every word that marks one; ten times as many give 0.99.
    assert counts[1, 1] >= 0.75 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.005 * counts[0, 0]


def test_pairs_of_terms_are_learned(spark):
    """Neither made-up word tells alone; both together do, which a sum of weights cannot express."""
    texts = [("blick", 0), ("dronf", 0), ("blick dronf", 1), ("other", 0)] * 60
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int").repartition(2)
    machine = train_toxicity(docs, docs)
    scores = {row.doc_id: row.score for row in score_toxicity(docs.where("doc_id < 4"), machine).collect()}
    assert scores[2] > 0.7 > 0.3 > max(scores[0], scores[1], scores[3])


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (None, "b")], "doc_id int, text string")
    none = spark.createDataFrame([], "doc_id int, toxic int")
    assert [row.score < 0.01 for row in score_toxicity(docs, train_toxicity(docs, none)).collect()] == [True] * 3


def test_pipeline(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    shared = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(shared))
    packed = corpus_pipeline.run(spark, data)
    assert len(set(os.listdir(shared)) - before) == 1
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    for row in packed.collect():
        assert (row.length, row.ids_crc32) == (len(row.ids), zlib.crc32(np.array(row.ids, "<u4").tobytes()))
    assert licence_labels(spark, data).count() == docs.count()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_clean_rows(spark, data_root, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    columns = "doc_id bigint, text string, score string, kept string, node string, row string, cut string"
    rows = [(i, text, *"abcde") for i, text in enumerate(["A clean text.", None, "", "Another clean text."])]
    rows += [rows[0], (None, "No id here.", *"abcde"), (9, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, columns)
    if name == "near_duplicates":
        rows.remove(rows[0])  # stands twice, and one of the two is a copy
    kept = stage(spark, docs, os.path.join(data_root, "sf0.001"))
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert sorted((str(r.doc_id), r.text or "", *r[2:]) for r in kept.collect()) == sorted(
        (str(r[0]), r[1] or "", *r[2:]) for r in rows
    )
    assert stage(spark, docs.limit(0), os.path.join(data_root, "sf0.001")).count() == 0


def test_stages_take_out_what_they_should(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    kept = drop_toxic(spark, docs, data).join(labels, "doc_id")
    assert kept.where("toxic = 0").count() == docs.join(labels, "doc_id").where("toxic = 0").count()
    assert kept.where("toxic = 1").count() < 0.5 * labels.where("toxic = 1").count()
    words = " ".join(f"w{i}" for i in range(60))
    copies = spark.createDataFrame([(3, words), (1, words + " more"), (2, "other")], "doc_id int, text string")
    assert sorted(row.doc_id for row in drop_near_copies(spark, copies, data).collect()) == [1, 2]


def test_one_of_several_equal_rows_is_left_whole(spark, data_root):
    first, second, third = (" ".join(f"{word}{i}" for i in range(60)) for word in "abc")
    rows = [(1, first), (1, first), (None, first), (None, second), (None, second), (2, third), (2, second + " more"), (3, "")]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id int, text string").repartition(3)
    left = cut_repeats(spark, drop_near_copies(spark, docs, data_root), data_root)
    assert sorted(map(tuple, left.collect())) == [(1, first), (2, second + " more"), (2, third), (3, ""), (3, "")]
