"""Landed pages: parsing, quarantine, run audit and idempotent snapshot merges."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from tagtide.sources import tables as t
from tagtide.sources.pages import QUESTION_ITEM_SCHEMA, parse_pages, quarantine_pages
from tagtide.sources.store import Store

RUN = dt.date(2026, 12, 14)
T0 = dt.datetime(2026, 12, 13, 23, 59, 0)
T1 = dt.datetime(2026, 12, 14, 0, 5, 0)


def _item(qid, views, title="T", **extra):
    item = {"question_id": qid, "title": title, "body": "<p>b</p>", "tags": ["x", "y"], "view_count": views,
            "answer_count": 0, "score": 1, "is_answered": False, "creation_date": 1561939199,
            "last_activity_date": 1561939199, "owner": {"user_id": 16777217, "user_type": "registered"}}
    item.update(extra)
    return item


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, queried_tag string, page_no int, fetched_at timestamp, payload string")


def _landed(spark):
    # Replies made up for the test: a good page, its landed copy, a truncated
    # reply, an error reply, a reply without items and an empty last page.
    good = json.dumps({"items": [_item(16777217, 5), _item(2, 7, last_edit_date=1561939300)], "has_more": True})
    later = json.dumps({"items": [_item(2, 9, title="T2")], "has_more": True}, ensure_ascii=False)
    return _pages(spark, [
        (1, "a", 1, T0, good), (1, "a", 1, T0, good), (2, "a", 2, T1, later),
        (3, "a", 3, T1, good[:40]), (4, "b", 1, T1, '{"error_id": 502, "error_name": "throttle_violation"}'),
        (5, "b", 2, T1, '{"has_more": false}'), (6, "b", 3, T1, '{"items": [], "has_more": false}'),
        (7, "b", 4, T1, ""),
    ])


def test_quarantine_reasons(spark):
    bad = {r["page_id"]: (r["reason"], r["error_id"]) for r in
           quarantine_pages(parse_pages(_landed(spark), QUESTION_ITEM_SCHEMA), "question_pages").collect()}
    assert bad == {3: ("unparsable", None), 4: ("error_reply", 502), 5: ("no_items", None), 7: ("unparsable", None)}


def _history(spark):
    rows = [(dt.date(2026, 12, 13), "a", 1, "old", "<p/>", ["x"], 1, 0, 0, False, None,
             T0, None, T0, T0)]
    return spark.createDataFrame(rows, t.QUESTION_SNAPSHOT_SCHEMA)


def _answer_pages(spark):
    # Replies made up for the test: answers by a staff name and a community
    # name, one repeated on a later page, a question item and a broken reply.
    page1 = json.dumps({"items": [
        {"item_type": "answer", "answer_id": 10, "question_id": 1, "score": 1, "is_accepted": False,
         "creation_date": 1796000000, "owner": {"user_id": 5, "display_name": "Pia (LMN)", "user_type": "registered"}},
        {"item_type": "answer", "answer_id": 11, "question_id": 1, "score": 0, "is_accepted": True,
         "creation_date": 1796000100, "owner": {"user_id": 6, "display_name": "Sam", "user_type": "registered"}},
        {"item_type": "question", "question_id": 1, "title": "q"}], "has_more": True})
    page2 = json.dumps({"items": [
        {"item_type": "answer", "answer_id": 11, "question_id": 1, "score": 3, "is_accepted": True,
         "creation_date": 1796000100, "owner": {"user_id": 6, "display_name": "Sam", "user_type": "registered"}},
        {"item_type": "answer", "answer_id": 12, "question_id": 2, "score": 0, "is_accepted": False,
         "creation_date": 1796000200, "owner": {"user_type": "does_not_exist"}}], "has_more": False})
    return _pages(spark, [(21, "t", 1, T0, page1), (21, "t", 1, T0, page1), (22, "t", 2, T1, page2),
                          (23, "t", 3, T1, page2[:30])])
