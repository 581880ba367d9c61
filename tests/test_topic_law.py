"""On the larger test tables, every clustering ends at a Lloyd fixed point:
each title is at least as close to its own cluster's mean as to any other,
and every label 0..k-1 is used, with k = min(8, distinct latent vectors)."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tagtide.functions.text import tokenize
from tagtide.operators.text_features import day_texts
from tagtide.plans import topics
from tagtide.plans.context import JobContext
from tagtide.sources.store import Store
from tests.conftest import data_dir


def _violations(pdf):
    x = np.array(pdf["x"].tolist())
    labels = pdf["cluster"].to_numpy()
    if x.size == 0:
        return 0
    means = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    return sum(any(np.sum((xi - means[c]) ** 2) > np.sum((xi - m) ** 2) + 1e-9 for m in means.values())
               for xi, c in zip(x, labels))


@pytest.fixture(scope="module")
def ctx(spark):
    return JobContext(spark, data_dir("sf0.1"))


def test_first_and_second_pass(ctx):
    first = topics.first_pass(ctx)
    pdf = first.assigned.select("cluster", "x").toPandas()
    distinct = pdf["x"].apply(tuple).nunique()
    assert sorted(pdf.cluster.unique()) == list(range(min(8, distinct)))
    assert _violations(pdf) == 0
    second = topics.second_pass(ctx, first)
    pdf2 = second.assigned.select("question_id", "cluster", "x").toPandas()
    junk = topics.cluster_sizes(first.assigned).first()
    assert len(pdf2) == len(pdf) - junk["size"]
    assert _violations(pdf2) == 0


def latent(tokens: list[list[str]], dims: int) -> np.ndarray:
    """Unit latent vectors of a corpus, computed with NumPy from its tokens alone."""
    found = Counter(t for row in tokens for t in set(row))
    terms = {t: i for i, t in enumerate(sorted(t for t, n in found.items() if 10 <= n <= len(tokens) // 2))}
    x = np.zeros((len(tokens), len(terms)))
    for i, row in enumerate(tokens):
        for t in row:
            if t in terms:
                x[i, terms[t]] += np.log((1 + len(tokens)) / (1 + found[t])) + 1
    if not terms:
        return x
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    y = x @ vt[:min(dims, int((s > 1e-9 * s[0]).sum()))].T
    norm = np.linalg.norm(y, axis=1, keepdims=True)
    return np.where(norm > 1e-9, y / np.maximum(norm, 1e-300), 0)


def check_law(x: np.ndarray, labels: np.ndarray, k: int = 8) -> None:
    assert sorted(set(labels)) == list(range(min(k, len(np.unique(x.round(7), axis=0)))))
    means = np.array([x[labels == c].mean(axis=0) for c in range(labels.max() + 1)])
    distances = ((x[:, None, :] - means[None]) ** 2).sum(axis=2)
    assert (distances[np.arange(len(x)), labels] <= distances.min(axis=1) + 1e-6).all()


def labelled(docs, text: str, ctx, found, keys: list[str]):
    tokens = docs.select(*keys, tokenize(text, ctx.term_rules).alias("tokens"))
    rows = tokens.join(found, keys).toPandas()
    assert len(rows) == docs.count() == found.count()
    return rows


def test_every_tag(spark, ctx):
    out = topics.cluster_titles_per_tag_job(spark, ctx.root)
    assert out.columns == ["queried_tag", "question_id", "cluster"]
    docs = day_texts(ctx.questions, "2026-12-13", "title", days_back=2, per_tag=True)
    for _, rows in labelled(docs, "title", ctx, out, ["queried_tag", "question_id"]).groupby("queried_tag"):
        check_law(latent(rows["tokens"].tolist(), 200), rows["cluster"].to_numpy())


def test_question_bodies(spark, ctx):
    docs = day_texts(ctx.questions, "2026-12-11", "body")
    rows = labelled(docs, "body", ctx, topics.cluster_question_bodies_job(spark, ctx.root), ["question_id"])
    check_law(latent(rows["tokens"].tolist(), 100), rows["cluster"].to_numpy())
    few = labelled(docs, "body", ctx, topics.cluster_question_bodies_job(spark, ctx.root, k=3, dims=5), ["question_id"])
    check_law(latent(few["tokens"].tolist(), 5), few["cluster"].to_numpy(), 3)


def test_distinct_titles_and_their_trends(spark, ctx, scratch):
    found = topics.cluster_distinct_titles_job(spark, ctx.root)
    rows = labelled(ctx.questions.select("title").distinct(), "title", ctx, found, ["title"])
    check_law(latent(rows["tokens"].tolist(), 200), rows["cluster"].to_numpy())
    # A store of its own has to cluster again and comes to the same labels.
    again = topics.cluster_distinct_titles_job(spark, ctx.root, Store(f"{scratch}/other-store"))
    assert again.exceptAll(found).count() == 0
    trends = topics.topic_trends_job(spark, ctx.root)
    day = trends.where("snapshot_date = '2026-12-10'").toPandas()
    snaps = ctx.questions.where("snapshot_date = '2026-12-10'").select("question_id", "title", "view_count", "loaded_at").toPandas()
    last = snaps.sort_values(["loaded_at", "title"]).groupby("question_id").agg({"title": "last", "view_count": "max"})
    want = last.merge(rows[["title", "cluster"]], on="title").groupby("cluster")["view_count"].agg(["count", "sum"])
    got = day.set_index("cluster").sort_index()
    assert got["questions"].tolist() == want["count"].tolist() and got["views"].tolist() == want["sum"].tolist()
    assert np.allclose(got["question_pct"], 100 * want["count"] / len(last))
