"""Hand-built snapshots with the awkward cases: rising, falling, flat, new and
gone tags; staff and community names; users with and without tag records."""

from __future__ import annotations

import datetime as dt

from tagtide.functions.staff import StaffRules
from tagtide.operators import contributors as co
from tagtide.operators import trends as tr

D0, D1 = dt.date(2026, 12, 12), dt.date(2026, 12, 13)
W0 = dt.date(2026, 12, 6)


def _questions(spark, rows):
    return spark.createDataFrame(rows, "snapshot_date date, queried_tag string, question_id bigint, view_count bigint")


def test_daily_view_delta_cases(spark):
    rows = [(D0, "rising", 1, 10), (D0, "rising", 2, 20), (D1, "rising", 1, 15), (D1, "rising", 2, 25),
            (D1, "rising", 3, 5), (D0, "falling", 1, 50), (D0, "falling", 1, 50), (D1, "falling", 1, 60),
            (D0, "flat", 1, 7), (D1, "flat", 1, 7), (D1, "new", 1, 9), (D0, "gone", 1, 4), (D0, "gone", 2, 4),
            (D1, "Rising", 9, 1)]
    got = {r["tag"]: (r["date"], r["delta"]) for r in tr.daily_view_delta(_questions(spark, rows), D1).collect()}
    assert got == {"rising": (D0, 15), "falling": (D0, 40), "flat": (D0, 0)}


def test_weekly_question_delta_counts_rows_and_keeps_gone_tags(spark):
    rows = [(W0, "rising", 1, 10), (W0, "rising", 2, 20), (D1, "rising", 1, 15), (D1, "rising", 2, 25),
            (D1, "rising", 3, 5), (W0, "falling", 1, 50), (W0, "falling", 2, 50), (D1, "falling", 1, 60), (W0, "flat", 1, 7),
            (D1, "flat", 1, 7), (D1, "new", 1, 9), (W0, "gone", 1, 4), (W0, "gone", 2, 4)]
    got = {r["tag"]: (r["question_delta"], r["total_till_date"], r["week_of"])
           for r in tr.weekly_question_delta(_questions(spark, rows), D1).collect()}
    assert got == {"rising": (1, 3, W0), "falling": (1, 1, W0), "flat": (0, 1, W0), "gone": (2, 0, W0)}


def test_repeating_a_tag_in_the_filter_changes_nothing(spark):
    rows = [(D0, "a", 1, 1), (D1, "a", 1, 3)]
    q = _questions(spark, rows)
    assert tr.daily_view_delta(q, D1, tags=["a", "a"]).collect() == tr.daily_view_delta(q, D1, tags=["a"]).collect()


# Invented staff rules and display names, made up for the test.
RULES = StaffRules(names=("user4", "user5"), markers=("ACME", "Acme Corp"))


def _answers(spark, rows):
    return spark.createDataFrame(
        rows, "snapshot_date date, queried_tag string, answer_id bigint, owner_user_id bigint, owner_display_name string")


def test_community_share_counts_names_and_rows(spark):
    rows = [(D1, "t", 1, 1, "Sam"), (D1, "t", 2, 2, "Sam"), (D1, "t", 3, 3, "acme fan"),
            (D1, "t", 4, 4, "Lee (ACME)"), (D1, "t", 5, 4, "Lee (ACME)"), (D1, "t", 6, 5, "user4"),
            (D1, "t", 7, 6, None), (D0, "t", 8, 1, "Sam")]
    r = co.community_share(_answers(spark, rows), RULES, D1, "t").collect()
    assert len(r) == 1
    assert r[0]["date"] == D1 and r[0]["community_answerers"] == 2
    assert abs(r[0]["pct_community_answers"] - 50.0) < 1e-9
    assert abs(r[0]["pct_community_answerers"] - 50.0) < 1e-9


def test_community_share_of_an_empty_day_has_no_row(spark):
    rows = [(D0, "t", 1, 1, "Sam"), (D1, "t", 2, 2, None)]
    assert co.community_share(_answers(spark, rows), RULES, D1, "t").count() == 0


def test_staff_matching_is_case_sensitive_and_exact(spark):
    rows = [(D1, "t", i, i, n) for i, n in enumerate(["user4", "User4", "user4 ", "x ACME y", "acme", "Acme Corp 7"])]
    got = {r["display_name"]: (r["is_community"], r["matched_pattern"])
           for r in co.classify_answerers(_answers(spark, rows), RULES).collect()}
    assert got == {"user4": (False, "user4"), "User4": (True, None), "user4 ": (True, None),
                   "x ACME y": (False, "ACME"), "acme": (True, None), "Acme Corp 7": (False, "Acme Corp")}


def test_answerer_expertise_counts_each_user_once(spark):
    answers = _answers(spark, [(D1, "t", 1, 1, "a"), (D1, "t", 2, 1, "a"), (D1, "t", 3, 2, "b"),
                               (D1, "t", 4, 3, "c"), (D1, "t", 5, None, "d")])
    ts = dt.datetime(2026, 12, 14, 1, 0, 0)
    stats = spark.createDataFrame(
        [(1, "a", 1, 9, 0, 0, ts), (1, "b", 1, 8, 0, 0, ts), (1, "c", 1, 7, 0, 0, ts), (1, "d", 1, 6, 0, 0, ts),
         (2, "b", 1, 5, 0, 0, ts), (2, "b", 1, 5, 0, 0, ts), (9, "z", 1, 99, 0, 0, ts)],
        "user_id bigint, tag_name string, answer_count bigint, answer_score bigint, question_count bigint, "
        "question_score bigint, fetched_at timestamp")
    got = [(r["tag"], r["count"], r["rank"]) for r in
           co.answerer_expertise(answers, stats, D1, ["t"]).orderBy("rank").collect()]
    assert got == [("b", 2, 1), ("a", 1, 2), ("c", 1, 3)]


def test_latest_fetch_wins_per_user_and_tag(spark):
    t0, t1 = dt.datetime(2026, 12, 14, 1), dt.datetime(2026, 12, 14, 2)
    stats = spark.createDataFrame(
        [(1, "a", 1, 1, 0, 0, t0), (1, "a", 5, 9, 0, 0, t1), (1, "a", 5, 9, 0, 0, t1), (1, "b", 1, 3, 0, 0, t0),
         (1, "b", 2, 3, 0, 0, t0)],
        "user_id bigint, tag_name string, answer_count bigint, answer_score bigint, question_count bigint, "
        "question_score bigint, fetched_at timestamp")
    got = {(r["tag_name"]): (r["answer_count"], r["answer_score"]) for r in co.current_tag_records(stats).collect()}
    assert got == {"a": (5, 9), "b": (2, 3)}


def test_lower_median_is_exact_for_large_and_tied_groups(spark):
    import math
    import random

    from tagtide.operators.common import lower_median_by_group

    rnd = random.Random(7)
    rows = [(g, float(rnd.randint(0, 500))) for g, n in [("a", 1), ("b", 2), ("c", 9), ("d", 60001)]
            for _ in range(n)] + [("e", None)]
    got = {r["g"]: r["median"] for r in lower_median_by_group(
        spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    for g in "abcd":
        vs = sorted(v for h, v in rows if h == g)
        assert got[g] == vs[math.ceil(len(vs) / 2) - 1]
    assert "e" not in got
