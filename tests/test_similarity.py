"""Similarity searches that skip hopeless pairs, against all pairs; entity names; change
feed and suggestions on hand-made rows.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import html
from html.entities import html5

import numpy as np
import pytest

from tagtide.functions.text import decode_entities
from tagtide.operators import contributors, similarity


@pytest.fixture(scope="module")
def vectors(spark):
    r = np.random.default_rng(11)
    common = 1 / np.arange(1, 121)
    x = np.array([np.bincount(r.choice(120, 12, p=common / common.sum()), minlength=120) for _ in range(160)], float)
    x[100:110] = x[:10]
    x *= 1 + np.log(1 / common)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(int(i), f"t{j}", float(x[i, j])) for i, j in zip(*np.nonzero(x))]
    return x @ x.T, spark.createDataFrame(rows, "question_id bigint, term string, weight double").cache()


@pytest.mark.parametrize("distance", [0.0, 0.3, 0.6, 1.0])
def test_distances_within_a_bound(vectors, distance):
    s, weights = vectors
    want = {(i, j) for i in range(160) for j in range(i + 1, 160) if s[i, j] > 0 and 1 - s[i, j] <= distance + 1e-9}
    got = {(r["doc_a"], r["doc_b"]): r["distance"] for r in similarity.cosine_distances(weights, distance).collect()}
    assert set(got) == want and all(abs(1 - s[p] - d) < 1e-9 for p, d in got.items())
    if distance <= 0.3:
        assert similarity.candidates(weights, distance).count() < (s > 0).sum() / 2 / 4


def test_most_similar(vectors):
    s, weights = vectors
    got = similarity.most_similar(weights.where("question_id < 40"), weights.where("question_id >= 40"), 3).collect()
    want = [(i, n + 1, j) for i in range(40) for n, j in enumerate(sorted(range(40, 160), key=lambda j: (-round(s[i, j], 12), j))[:3])]
    assert sorted((r["doc_a"], r["rank"], r["doc_b"]) for r in got) == want


def test_most_similar_of_one_corpus_in_several_blocks(spark, vectors, monkeypatch):
    for name, rows in {"ASKED_ROWS": 15, "KNOWN_ROWS": 31, "COMPARED_ROWS": 4, "DENSE_TERMS": 5}.items():
        monkeypatch.setattr(similarity, name, rows)
    s, weights = vectors
    side = lambda condition: weights.join(weights.select("question_id").distinct().where(condition), "question_id", "left_semi")
    found = similarity.most_similar(side("question_id < 40"), side("question_id >= 40"), 3)
    want = [(i, n + 1, j) for i in range(40) for n, j in enumerate(sorted(range(40, 160), key=lambda j: (-round(s[i, j], 12), j))[:3])]
    assert sorted((r["doc_a"], r["rank"], r["doc_b"]) for r in found.collect()) == want
    assert "FlatMapCoGroupsInArrow" in found._jdf.queryExecution().toString()


def test_every_standard_entity_name(spark):
    names = sorted(n for n in html5 if n.endswith(";"))
    texts = [f"a &{n} b" for n in names] + ["&amp;lt; &AMP;gt; &amp;amp;check;", "&unknown; & &; x&check;&lpar;", "no entity", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(decode_entities("t")).collect()
    want = [html.unescape(t) for t in texts[:len(names)]] + ["&lt; &gt; &amp;check;", "&unknown; & &; x✓(", "no entity", None]
    assert [r[0] for r in got] == want


def test_suggested_answerers(spark):
    day, at = dt.date(2026, 12, 13), dt.datetime(2026, 12, 13)
    rows = [(1, day, at, 0, 7, ["a", "b"]), (1, day, at, 0, None, ["b", "a"]), (2, day, at, 0, None, ["c"]), (3, day, at, 1, None, ["a"]), (4, day, at, 0, None, [])]
    asked = spark.createDataFrame(rows, "question_id long, snapshot_date date, loaded_at timestamp, answer_count long, owner_user_id long, tags array<string>")
    # User 5 leads no single tag but the sum; 7 asked question 1; 8 loses what it gains.
    scores = [(5, "a", 8), (5, "b", 8), (6, "a", 9), (7, "a", 50), (8, "a", 10), (8, "b", -10), (9, "b", 9), (9, "a", -1), (1, "a", 1), (2, "c", 0)]
    records = spark.createDataFrame(scores, "user_id long, tag_name string, answer_score long")
    got = contributors.suggest_answerers(asked, records, day, 3).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 5, 16, 2), (1, 2, 6, 9, 1), (1, 3, 9, 8, 2)]
