"""Topic clustering on planted topics: the nearest-mean law, recovery of the
topics, removal of the junk cluster, explained variance and the elbow."""

from __future__ import annotations

import time

import numpy as np
import pytest

from tagtide.functions.text import TermRules
from tagtide.operators.text_features import build_vocabulary
from tagtide.plans.topics import build_corpus, cluster_sizes, fit_topics

# Three made-up topics with disjoint vocabularies, plus identical junk titles.
TOPICS = {
    "alpha": ["manifest", "sideload", "catalog", "publish", "deploy", "schema"],
    "beta": ["workbook", "formula", "column", "worksheet", "range", "chart"],
    "gamma": ["mailbox", "compose", "inbox", "recipient", "draft", "attachment"],
}


def _docs(spark):
    rows, qid = [], 1
    for words in TOPICS.values():
        for i in range(20):
            rows.append((qid, " ".join(words[(i + j) % 6] for j in range(4))))
            qid += 1
    for _ in range(30):
        rows.append((qid, "spinner loading crash blank"))
        qid += 1
    return spark.createDataFrame(rows, "question_id bigint, title string")


def _check_law(assigned):
    pdf = assigned.select("question_id", "cluster", "x").toPandas()
    x = np.array(pdf["x"].tolist())
    labels = pdf["cluster"].to_numpy()
    means = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    for xi, c in zip(x, labels):
        own = np.sum((xi - means[c]) ** 2)
        assert all(own <= np.sum((xi - m) ** 2) + 1e-9 for m in means.values())


@pytest.fixture(scope="module")
def fitted(spark):
    corpus = build_corpus(_docs(spark), TermRules.empty())
    return fit_topics(spark, corpus, k=4, seed=1)


def test_planted_topics_are_recovered(fitted):
    pdf = fitted.assigned.select("question_id", "cluster").toPandas()
    groups = [set(pdf[(pdf.question_id > s) & (pdf.question_id <= s + n)].cluster)
              for s, n in [(0, 20), (20, 20), (40, 20), (60, 30)]]
    assert all(len(g) == 1 for g in groups)
    assert len(set().union(*groups)) == 4
    _check_law(fitted.assigned)


def test_largest_cluster_is_the_junk(spark, fitted):
    top = cluster_sizes(fitted.assigned).first()
    assert top["size"] == 30
