"""Main texts, hard negatives and filter audits against plain versions.  All pages,
texts and vectors are made up for the tests."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.llm import articles, filteraudit, negatives

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body class="with-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu, menu</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, many of them, on every page.</p></div>
%s<footer>&copy; Site</footer>"""
STORY = """<h1>A&nbsp;title</h1><p><b>First  paragraph,<br>with a &lt;tag&gt; &amp; more.<p>Short.</p>
<div class="share-buttons">Share</div><ul><li>One<li>Two, <a href="/x">linked</a></ul><form><p>Join, now, please, do.</p></form>"""
TEXT = "A title\nFirst paragraph, with a <tag> & more.\nShort.\nOne\nTwo, linked"


@pytest.mark.parametrize("body,want", [
    (f"<article>{STORY}</article><section id='comments'><article class='comment'><p>Nice, long, very long comment, friend.</p></article></section>", TEXT),
    (f"<div id=wrap><div class='content'>{STORY}</div><div class=sidebar><p>Other, news, of, the, day.</p></div></div>", TEXT),
    (f"<form action='/page'><div>{STORY}</div></form>", TEXT),
    (f"<article><header><h1>Top</h1><p>By somebody</p></header>{STORY}</article>", "Top\n" + TEXT),
    (f"<table><tr><td><a href='/'>Home</a><td>{STORY}</table>", TEXT),
    ("<p>Only <a href='/x'>this</a>.</p>", "Only this."),
    ("<article><p>5 < 6 and </b></i>so on</p><p>The \"end\" <a href='unclosed>of it</a></p>", "5 < 6 and so on\nThe \"end\" of it"),
    ("<a href='/x'>nothing but links</a>", ""),
    ("", ""),
])
def test_main_text(body, want):
    assert articles.main_text(PAGE % body) == want


def test_main_text_takes_long_and_broken_pages():
    many = 40_000
    assert articles.main_text("<div>" * many + "deep") == "deep"
    assert articles.main_text("<article>" + "<p>word " * many).count("\n") == many - 1
    assert articles.main_text("x <a " * many).startswith("x")
    assert articles.main_text("<p>kept<!-- never closed " + "<p>" * many) == "kept"


def test_main_text_column(spark):
    pages = spark.createDataFrame([(1, PAGE % STORY, "old"), (1, PAGE % STORY, "old"), (2, None, None), (3, "", "x")], "page_id long, html string, text string")
    got = articles.with_main_text(pages)
    assert got.columns == pages.columns
    assert sorted((r["page_id"], r["text"]) for r in got.collect()) == [(1, TEXT), (1, TEXT), (2, ""), (3, "")]
    assert articles.with_main_text(pages.where("false")).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 70, 41), (130, 64, 257), (40, 0, 40)])
def test_strassen_is_exact(shape):
    r, (m, k, n) = np.random.default_rng(1), shape
    for top in (9, 2**27):
        a, b = r.integers(-top, top, (m, k)), r.integers(-top, top, (k, n))
        assert (negatives.strassen(a, b) == a @ b).all()


def test_scores_beyond_64_bits_are_cut():
    big = np.array([[2**62, 2**62], [1, -1]])
    assert negatives.scores(big, big).tolist() == [[negatives.MOST, 0], [0, 2]]


def plain_negatives(rows, anchors, k, n, low, high):
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    out = []
    for a in anchors:
        ranked = sorted((-score(a, b), b) for b in rows if b != a)
        for p, positive in [x for x in ranked if rows[x[1]][0] == rows[a][0]][:k]:
            found = [x for x in ranked if rows[x[1]][0] != rows[a][0] and low * -p <= 100 * -x[0] <= high * -p][:n]
            out += [(a, positive, i + 1, b, -p, -s) for i, (s, b) in enumerate(found)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 7)
    monkeypatch.setattr(negatives, "CANDIDATE_ROWS", 50)
    r = np.random.default_rng(2)
    rows = {i: (int(r.integers(3)), [int(x) for x in r.integers(-3, 5, 5)]) for i in range(300)}
    rows[301] = (1, [4])
    odd = [(400, None, [1]), (401, 1, None), (402, 1, [1, None]), (None, 1, [9]), (5, *rows[5])]
    df = spark.createDataFrame([(i, *x) for i, x in rows.items()] + odd, "id long, label long, v array<long>")
    got = negatives.mine(df, F.col("id") % 20 == 0, 3, 4, (30, 90))
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, range(0, 300, 20), 3, 4, 30, 90)
    assert negatives.mine(df.where("false"), F.lit(True), 3, 4, (30, 90)).count() == 0


def test_places_by_falling_score():
    r = np.random.default_rng(3)
    for top in (3, 2**45, 2**62):
        row = r.integers(-top, top, 500)
        assert negatives.falling(row).tolist() == sorted(range(500), key=lambda i: (-int(row[i]), i))


def test_tile_copies_are_shuffled_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SCORED_ROWS", 3)
    r = np.random.default_rng(6)
    rows = {i: (i % 3, [int(x) for x in r.integers(0, 9, 4)]) for i in range(60)}
    df = spark.createDataFrame([(i, *x) for i, x in rows.items()], "id long, label long, v array<long>")
    got = negatives.mine(df, F.col("id") % 5 == 0, 2, 3, (30, 90))
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, range(0, 60, 5), 2, 3, 30, 90)
    assert "BroadcastHashJoin" not in got._jdf.queryExecution().toString()


def plain_audit(docs, labels):
    seen, failed = set(), []
    for i, text, part in sorted(docs):
        text = text or ""
        words = text.split()
        capitals = sum("A" <= c <= "Z" for c in text)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text), any(c in "#$%&*|" for c in text), text in seen)
        seen.add(text)
        failed.append((part or "", {f for f, bad in zip("ABCDE", tests) if bad}, labels.get(i, (0, 0))))
    out = []
    for part in {x[0] for x in failed}:
        mine = [x[1:] for x in failed if x[0] == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [x for x in left if f in x[0]], [x for x in left if f not in x[0]]
                out.append([part, order, step, len(left), len(gone), sum(f in x[0] for x in mine) - len(gone), sum(x[0] == {f} for x in mine),
                            sum(x[1][0] == 1 for x in gone), sum(x[1][1] == 1 for x in gone)])
    total = {}
    for row in out:
        key = row[0], row[1][row[2] - 1]
        total[key] = total.get(key, 0) + row[4]
    return sorted((*row, total[row[0], row[1][row[2] - 1]]) for row in out)


def test_filter_audit(spark):
    r = np.random.default_rng(4)
    texts = [None, "", "one # two", "A B C", "a " * 250, " ".join(f"w{i}" for i in range(250)), " ".join(f"w{i}" for i in range(250)) + " 100%", "BIG " * 210]
    docs = [(i, texts[r.integers(len(texts))], [None, "", "a", "b"][r.integers(4)]) for i in range(200)] + [(999, "alone & only", "c")]
    labels = {i: (int(r.integers(2)), int(r.integers(2))) for i in range(0, 200, 3)}
    given = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(777, None, None), (3, None, None)], "doc_id long, quality int, toxic int")
    df = spark.createDataFrame([(*x, 1, "w") for x in docs], "doc_id long, text string, source string, failed int, words string")
    part = F.coalesce("source", F.lit(""))
    got = filteraudit.audit(filteraudit.check(df, given, part))
    assert sorted(map(tuple, got.collect())) == plain_audit(docs, labels)
    assert filteraudit.audit(filteraudit.check(df.where("false"), given, part)).count() == 0
