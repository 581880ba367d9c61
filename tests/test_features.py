"""Vocabulary, TF-IDF, similarities and near-duplicates against brute force."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np

from tagtide.operators import text_features as tf


def _tokens(spark, docs, keys=False):
    if keys:
        return spark.createDataFrame([(g, i, d) for i, (g, d) in enumerate(docs)],
                                     "queried_tag string, question_id bigint, tokens array<string>")
    return spark.createDataFrame(list(enumerate(docs)), "question_id bigint, tokens array<string>")


def test_vocabulary_bounds_are_inclusive_and_count_empty_documents(spark):
    tokens = _tokens(spark, [["a", "b", "c"], ["a", "b"], ["a"], []])
    vocab = tf.build_vocabulary(tokens, min_df=2, max_df=0.5).collect()
    assert [(r["term"], r["df"]) for r in vocab] == [("b", 2)]
    assert abs(vocab[0]["idf"] - (math.log(5 / 3) + 1)) < 1e-12
    weights = tf.tfidf(tokens, tf.build_vocabulary(tokens, min_df=2, max_df=0.5)).collect()
    assert sorted((r["question_id"], r["term"], round(r["weight"], 9)) for r in weights) == [(0, "b", 1.0), (1, "b", 1.0)]


def _corpus(n=60, seed=3):
    rnd = random.Random(seed)
    words = [f"word{c}" for c in "abcdefghij"]
    return [[rnd.choice(words) for _ in range(rnd.randint(0, 6))] for _ in range(n)]


def _dense(docs, min_df=2, max_df=0.9):
    n = len(docs)
    df = {}
    for d in docs:
        for t in set(d):
            df[t] = df.get(t, 0) + 1
    vocab = sorted(t for t, c in df.items() if min_df <= c <= math.floor(max_df * n))
    x = np.zeros((n, len(vocab)))
    for i, d in enumerate(docs):
        for t in d:
            if t in vocab:
                j = vocab.index(t)
                x[i, j] += math.log((1 + n) / (1 + df[t])) + 1
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, norms, out=np.zeros_like(x), where=norms > 0), vocab


def test_tfidf_matches_numpy(spark):
    docs = _corpus()
    tokens = _tokens(spark, docs)
    vocab = tf.build_vocabulary(tokens, min_df=2, max_df=0.9)
    got = {(r["question_id"], r["term"]): r["weight"] for r in tf.tfidf(tokens, vocab).collect()}
    x, terms = _dense(docs)
    expected = {(i, terms[j]): x[i, j] for i in range(x.shape[0]) for j in range(x.shape[1]) if x[i, j] != 0}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_similarities_are_not_gathered_after_documents_meet(spark):
    tokens = _tokens(spark, _corpus(80))
    weights = tf.tfidf(tokens, tf.build_vocabulary(tokens, min_df=2, max_df=0.9))
    plan = tf.cosine_similarities(weights)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Join")]


def test_cosine_similarities_match_brute_force_with_small_blocks(spark):
    docs = _corpus(80)
    tokens = _tokens(spark, docs)
    w = tf.tfidf(tokens, tf.build_vocabulary(tokens, min_df=2, max_df=0.9))
    got = {(r["doc_a"], r["doc_b"]): r["similarity"] for r in tf.cosine_similarities(w, block_size=7).collect()}
    x, _ = _dense(docs)
    sim = x @ x.T
    expected = {(i, j): sim[i, j] for i, j in itertools.combinations(range(len(docs)), 2) if sim[i, j] > 1e-12}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def _near_corpus(seed=5):
    rnd = random.Random(seed)
    base = [[f"tok{rnd.randint(0, 40)}" for _ in range(rnd.randint(3, 9))] for _ in range(40)]
    docs = []
    for d in base:
        docs.append(("g1" if len(docs) % 2 else "g2", d))
        for _ in range(rnd.randint(0, 3)):
            e = list(d)
            if rnd.random() < 0.6 and e:
                e[rnd.randrange(len(e))] = f"tok{rnd.randint(0, 40)}"
            docs.append(("g1" if len(docs) % 2 else "g2", e))
    docs.append(("g1", []))
    return docs


def _jaccard(a, b):
    a, b = set(a), set(b)
    return len(a & b) / len(a | b)


def test_near_duplicates_are_exact_within_groups(spark):
    docs = _near_corpus()
    got = {(r["queried_tag"], r["question_a"], r["question_b"]): r["jaccard"]
           for r in tf.near_duplicate_pairs(_tokens(spark, docs, keys=True), 0.8, ["queried_tag"]).collect()}
    expected = {}
    for (i, (g, a)), (j, (h, b)) in itertools.combinations(enumerate(docs), 2):
        if g == h and a and b and _jaccard(a, b) >= 0.8:
            expected[(g, i, j)] = _jaccard(a, b)
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_near_duplicate_candidates_are_compared_where_they_meet(spark):
    plan = tf.approx_near_duplicate_pairs(_tokens(spark, _corpus(80)))._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect" in plan[plan.index("Join"):].splitlines()[0]


def test_approximate_near_duplicates_recall_and_precision(spark):
    docs = [d for _, d in _near_corpus(11)]
    got = {(r["question_a"], r["question_b"]): r["jaccard"]
           for r in tf.approx_near_duplicate_pairs(_tokens(spark, docs)).collect()}
    assert all(v >= 0.6 for v in got.values())
    high = {(i, j) for (i, a), (j, b) in itertools.combinations(enumerate(docs), 2)
            if a and b and _jaccard(a, b) >= 0.8}
    assert high and len(high & got.keys()) >= 0.9 * len(high)
    assert all(abs(got[k] - _jaccard(docs[k[0]], docs[k[1]])) < 1e-12 for k in got)
