"""View growth, emerging phrases, support per topic and influence on hand-made rows, and
influence on the test tables against a direct solution.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tagtide.functions.staff import StaffRules
from tagtide.functions.text import TermRules
from tagtide.operators import contributors, influence, text_features, trends
from tagtide.plans.context import JobContext
from tests.conftest import data_dir

QUESTIONS = ("queried_tag string, question_id bigint, snapshot_date date, loaded_at timestamp, creation_date timestamp, "
             "view_count bigint, title string, body string, owner_user_id bigint")
ANSWERS = "queried_tag string, question_id bigint, creation_date timestamp, owner_display_name string, owner_user_id bigint"


def day(n: int) -> dt.date:
    return dt.date(2026, 12, n)


def hour(n: int, h: int = 0) -> dt.datetime:
    return dt.datetime(2026, 12, n, h, tzinfo=dt.timezone.utc)


def question(tag="a", qid=1, on=1, load=1, created=hour(1), views=0, title="", body="", owner=None):
    return tag, qid, day(on), hour(on, load), created, views, title, body, owner


def test_view_growth(spark):
    old, new = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc), hour(3, 5)
    rows = [question(on=1, created=old, views=10), question(on=1, load=2, created=old, views=12),
            question(on=4, created=old, views=18), question(on=4, created=old, views=18),  # no run on days 2 and 3
            question(on=5, created=old, views=17),
            question(qid=2, on=4, created=new, views=8), question("b", 2, 5, created=new, views=9),
            question("B", 3, 5, created=old, views=50)]
    got = {(r["queried_tag"], r["snapshot_date"].day): (round(r["views_gained"], 9), r["questions"])
           for r in trends.true_view_growth(spark.createDataFrame(rows, QUESTIONS)).collect()}
    assert got == {("a", 2): (2, 1), ("a", 3): (6, 2), ("a", 4): (6, 2), ("a", 5): (-1, 1),
                   ("b", 3): (3, 1), ("b", 4): (3, 1), ("b", 5): (3, 1)}
    assert trends.true_view_growth(spark.createDataFrame([], QUESTIONS)).count() == 0


def test_emerging_phrases(spark):
    rows = [question(qid=1, on=8, created=hour(7), title="login fails", body="<p>login fails again</p>"),
            question(qid=1, on=7, created=hour(7), title="older wording", body=""),
            question(qid=2, on=8, created=hour(6, 23), title="login works", body="chart"),
            question(qid=3, on=8, created=hour(1), title="chart", body="")]
    found = text_features.emerging_phrases(spark.createDataFrame(rows, QUESTIONS), TermRules.empty(), day(13), min_questions=1)
    got = {r["phrase"]: tuple(r)[1:] for r in found.collect()}
    assert got == {"login": (1, 1, 100.0, 50.0, 2.0), "fails": (1, 0, 100.0, 0.0, None), "again": (1, 0, 100.0, 0.0, None),
                   "login fails": (1, 0, 100.0, 0.0, None), "fails again": (1, 0, 100.0, 0.0, None),
                   "login fails again": (1, 0, 100.0, 0.0, None), "works": (0, 1, 0.0, 50.0, 0.0),
                   "login works": (0, 1, 0.0, 50.0, 0.0), "chart": (0, 2, 0.0, 100.0, 0.0)}
    only_old = text_features.emerging_phrases(spark.createDataFrame(rows[2:], QUESTIONS), TermRules.empty(), day(13), min_questions=2)
    assert [tuple(r) for r in only_old.collect()] == [("chart", 0, 2, None, 100.0, None)]
    assert text_features.emerging_phrases(spark.createDataFrame([], QUESTIONS), TermRules.empty(), day(13)).count() == 0


def test_topic_support(spark):
    rows = [question(qid=q, on=9, created=hour(8), title="x") for q in (1, 2, 3, 4)]
    rows += [question(qid=1, on=2, created=hour(7), title="y"), question("other", 2, 9, load=3, created=hour(8), title="y"),
             question("other", 5, 9, title="x"), question(qid=6, on=8, title="x")]
    answers = [("a", 1, hour(8), "Ann", None), ("z", 1, hour(9), "Vendor Bob", None), ("a", 2, hour(8, 3), None, None),
               ("a", 3, hour(8, 2), "Ann", None), ("a", 3, hour(8, 6), "Ann", None)]
    topics = spark.createDataFrame([("x", 0), ("y", 1)], "title string, cluster int")
    got = contributors.topic_support(spark.createDataFrame(rows, QUESTIONS), spark.createDataFrame(answers, ANSWERS), topics,
                                     StaffRules((), ("Vendor",)), day(9)).collect()
    assert sorted(map(tuple, got)) == [(0, 3, 1, 1, 1, 2.0), (1, 1, 0, 1, 0, 3.0)]


def solved(links: list[tuple[int, int, int]]) -> dict[int, float]:
    """The influence equations as one linear system."""
    users = sorted({u for a, b, _ in links for u in (a, b)})
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    moves = np.zeros((n, n))
    for a, b, w in links:
        moves[at[b], at[a]] = w
    total = moves.sum(0)
    moves = np.where(total > 0, moves / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_influence_solves_its_equations(spark, folder):
    ctx = JobContext(spark, data_dir(folder))
    links = influence.answer_links(ctx.questions, ctx.answers).cache()
    want = solved([tuple(r) for r in links.collect()])
    got = {r["user_id"]: r["influence"] for r in influence.answerer_influence(links).collect()}
    assert got.keys() == want.keys() and all(abs(got[u] / want[u] - 1) < 1e-4 for u in want)


def test_influence_in_a_circle(spark):
    """Users who answer each other, one who only asks, repeated rows, and answers to oneself."""
    asked = [question(qid=q, owner=o) for q, o in [(1, 1), (1, 1), (2, 2), (3, 3), (4, 1), (5, 9), (6, None)]]
    answered = [("a", q, hour(2), "n", u) for q, u in [(1, 2), (1, 2), (2, 1), (3, 1), (4, 2), (4, 3), (5, 9), (6, 1), (7, 1), (1, None)]]
    links = influence.answer_links(spark.createDataFrame(asked, QUESTIONS), spark.createDataFrame(answered, ANSWERS))
    assert sorted(map(tuple, links.collect())) == [(1, 2, 2), (1, 3, 1), (2, 1, 1), (3, 1, 1)]
    rows = {r["user_id"]: r for r in influence.answerer_influence(links).collect()}
    want = solved([(1, 2, 2), (1, 3, 1), (2, 1, 1), (3, 1, 1)])
    assert rows.keys() == want.keys() and all(abs(rows[u]["influence"] / want[u] - 1) < 1e-4 for u in want)
    assert {u: r["askers_helped"] for u, r in rows.items()} == {1: 2, 2: 1, 3: 1}
    assert influence.answerer_influence(links.where("false")).count() == 0
