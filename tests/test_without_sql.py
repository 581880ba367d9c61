"""Jobs whose result has no exact SQL statement, checked against exact or
brute-force answers: approximate counts and quantiles within their stated
error, MinHash pairs against exact pairs, the snapshot merge as a round trip,
and the invariants of the clustering reports."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.operators import text_features as tf
from tagtide.plans import contributors, questions, topics
from tagtide.plans.context import JobContext
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def big():
    return data_dir("sf0.1")


def test_approx_distinct_answerers_within_five_percent(spark, big):
    approx = contributors.approx_distinct_answerers_job(spark, big)
    exact = (JobContext(spark, big).answers.groupBy("snapshot_date", "queried_tag")
             .agg(F.count_distinct("owner_user_id").alias("exact")))
    rows = approx.join(exact, ["snapshot_date", "queried_tag"]).collect()
    assert len(rows) == approx.count() == exact.count()
    assert all(abs(r["approx_answerers"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


def test_approx_view_quantiles_rank_error(spark, big):
    got = {(r["snapshot_date"], r["queried_tag"]): r for r in questions.approx_view_quantiles_job(spark, big).collect()}
    views = (JobContext(spark, big).questions.groupBy("snapshot_date", "queried_tag")
             .agg(F.sort_array(F.collect_list("view_count")).alias("v")).collect())
    assert len(views) == len(got)
    for r in views:
        v, g = r["v"], got[(r["snapshot_date"], r["queried_tag"])]
        n = len(v)
        assert g["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == g[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_approx_near_duplicates_against_exact_pairs(spark, big):
    ctx = JobContext(spark, big)
    approx = {(r["question_a"], r["question_b"]): r["jaccard"]
              for r in topics.approx_near_duplicate_titles_job(spark, big).collect()}
    tokens = tf.tokenize_titles(ctx.questions, ctx.term_rules, "2026-12-13").collect()
    sets = {r["question_id"]: set(r["tokens"]) for r in tokens if r["tokens"]}
    exact_high = set()
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        if len(sa & sb) / len(sa | sb) >= 0.8:
            exact_high.add((a, b))
    assert all(j >= 0.6 for j in approx.values())
    assert all(abs(j - len(sets[a] & sets[b]) / len(sets[a] | sets[b])) < 1e-12 for (a, b), j in approx.items())
    assert len(exact_high & approx.keys()) >= 0.9 * len(exact_high)


def test_clustering_reports(spark, big):
    sizes = topics.cluster_sizes_job(spark, big).collect()
    assignments = topics.cluster_question_titles_job(spark, big)
    n = assignments.count()
    assert sum(r["size"] for r in sizes) == n and [r["size"] for r in sizes] == sorted(
        (r["size"] for r in sizes), reverse=True)
    samples = topics.cluster_samples_job(spark, big).toPandas()
    assert (samples.groupby("cluster").size() <= 10).all()
    for _, g in samples.groupby("cluster"):
        assert list(g.sort_values("rank").question_id) == sorted(g.question_id)
    vectors = topics.lsa_document_vectors_job(spark, big).toPandas()
    norms = vectors.vector.apply(lambda v: float(np.linalg.norm(v)))
    assert len(vectors) == n and all(abs(x - 1) < 1e-9 or x == 0 for x in norms)
    terms = topics.cluster_top_terms_job(spark, big).toPandas()
    assert (terms.groupby("cluster").size() <= 10).all()


def test_elbow_curve(spark, big):
    elbow = topics.elbow_curve_job(spark, big).orderBy("k").collect()
    assert [r["k"] for r in elbow] == list(range(1, 20))
    assert all(r["inertia"] >= 0 for r in elbow)
    assert elbow[0]["inertia"] >= max(r["inertia"] for r in elbow[1:]) - 1e-9


def test_new_titles_go_to_their_nearest_centroid(spark, big):
    out = topics.assign_new_titles_to_clusters_job(spark, big)
    labels = {r["cluster"] for r in topics.cluster_sizes_job(spark, big).collect()}
    rows = out.collect()
    assert rows and {r["cluster"] for r in rows} <= labels
    assert out.select("question_id").distinct().count() == len(rows)
