"""Plan shape: filters and column choices reach the Parquet scan, stored
snapshots prune partitions, and relational jobs run without Python UDFs or
cartesian products."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from tagtide.operators import contributors, snapshots, trends
from tagtide.operators import text_features as tf
from tagtide.plans.context import JobContext
from tagtide.sources import tables as t
from tagtide.sources.store import read_stored, replace_partitions
from tests.conftest import data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ctx(spark):
    return JobContext(spark, data_dir("sf0.01"))


def test_day_filter_and_columns_reach_the_scan(ctx):
    plan = _plan(trends.daily_view_delta(ctx.questions, "2026-12-13"))
    assert "PushedFilters: [In(snapshot_date" in plan
    assert "ReadSchema: struct<snapshot_date:date,queried_tag:string,view_count:bigint>" in plan


def test_stored_snapshot_prunes_partitions(spark, scratch, ctx):
    path = os.path.join(scratch, f"snaps-{uuid.uuid4().hex[:8]}")
    replace_partitions(ctx.questions, path, ["snapshot_date"])
    stored = read_stored(spark, path, t.QUESTION_SNAPSHOT_SCHEMA)
    plan = _plan(trends.daily_view_delta(stored, dt.date(2026, 12, 13)))
    assert "PartitionFilters: [snapshot_date" in plan and "IN (2026-12-12,2026-12-13)]" in plan


@pytest.mark.parametrize("build", [
    lambda c: trends.view_delta_history(c.questions),
    lambda c: trends.tag_view_rank_changes(c.questions),
    lambda c: contributors.community_share_history(c.answers, c.staff_rules),
    lambda c: contributors.staff_rule_hits(c.answers, c.table(t.STAFF_RULES), c.staff_rules),
    lambda c: contributors.expertise_by_tag(c.answers, c.user_tag_stats, "2026-12-13"),
    lambda c: snapshots.dedupe_question_snaps(c.questions),
    lambda c: tf.tokenize_titles(c.questions, c.term_rules, "2026-12-13"),
    lambda c: tf.tfidf(tf.tokenize_titles(c.questions, c.term_rules, "2026-12-13"),
                       tf.build_vocabulary(tf.tokenize_titles(c.questions, c.term_rules, "2026-12-13"), 2)),
    lambda c: tf.near_duplicate_pairs(tf.tokenize_titles(c.questions, c.term_rules, "2026-12-13")),
    lambda c: tf.cosine_similarities(tf.tfidf(tf.tokenize_titles(c.questions, c.term_rules, "2026-12-13"),
                                              tf.build_vocabulary(tf.tokenize_titles(
                                                  c.questions, c.term_rules, "2026-12-13"), 2))),
])
def test_no_python_or_cartesian(ctx, build):
    plan = _plan(build(ctx))
    assert not [f for f in FORBIDDEN if f in plan]
