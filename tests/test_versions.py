"""Stored snapshots: changed history, conflicts, stopped writes and reads of one version.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tagtide.plans import daily
from tagtide.sources import tables as t
from tagtide.sources.store import Store

SCHEMA, RUN, TABLE = t.QUESTION_SNAPSHOT_SCHEMA, dt.date(2026, 12, 14), t.QUESTION_SNAPS
day = lambda n: dt.date(2026, 12, n)
at = dt.datetime(2026, 12, 14, 1)


def snaps(spark, rows):
    """Rows of (day of December, question id, views, tag); the tag is ``a`` if left out."""
    made = spark.createDataFrame([(day(d), *(tag or ["a"]), q, n, at) for d, q, n, *tag in rows],
                                 "snapshot_date date, queried_tag string, question_id long, view_count long, loaded_at timestamp")
    return t.conform(made, SCHEMA)


def stored(df):
    return sorted((r["snapshot_date"].day, r["question_id"], r["view_count"]) for r in df.collect())


@pytest.fixture
def landed(spark, tmp_path):
    """Tag a has rows on all days, b none on the run day, c only on the day before, d only
    answers; of a's two answers one is by staff, d's answer has no name."""
    rows = [(7, 1, 5, "a"), (7, 2, 5, "a"), (7, 3, 1, "b"), (13, 1, 10, "a"), (13, 1, 10, "a"), (13, 3, 4, "b"), (13, 4, 4, "c")]
    snaps(spark, rows).write.parquet(f"{tmp_path}/question_snaps.parquet")
    spark.createDataFrame([], t.ANSWER_SNAPSHOT_SCHEMA).write.parquet(f"{tmp_path}/answer_snaps.parquet")
    page = lambda i, tag, *items: (i, tag, 1, at, json.dumps({"items": items, "has_more": False}))
    answer = lambda i, *name: {"item_type": "answer", "answer_id": i, "question_id": 1, "owner": {"user_id": i, **({"display_name": name[0]} if name else {})}}
    schema = "page_id long, queried_tag string, page_no int, fetched_at timestamp, payload string"
    spark.createDataFrame([page(1, "a", {"question_id": 1, "title": "t", "view_count": 13})], schema).write.parquet(f"{tmp_path}/question_pages.parquet")
    spark.createDataFrame([page(1, "a", answer(1, "Pia"), answer(2, "Sam (S)")), page(2, "d", answer(3))], schema).write.parquet(f"{tmp_path}/answer_pages.parquet")
    spark.createDataFrame([("(S)", "marker", "")], "pattern string, rule_kind string, note string").write.parquet(f"{tmp_path}/staff_rules.parquet")
    return str(tmp_path)


def test_stored_day_report(spark, landed):
    want = {"a": (7, 1, 1, 50.0, 50.0, 1), "b": (None, 0, 1, None, None, None), "d": (None, 0, None, None, None, None)}
    for _ in range(2):
        got = daily.stored_day_report_job(spark, landed).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == 3
