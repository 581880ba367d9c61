"""Reading landed reply files, flattening, stamping, unions and appends."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import types as T

from tagtide.sources.pages import OWNER_SCHEMA, read_pages
from tagtide.sources.store import append_snapshot
from tagtide.sources.tables import flatten_records, scan_snapshot, stamp_snapshot, union_batches

ITEM = T.StructType([T.StructField("question_id", T.LongType()), T.StructField("creation_date", T.LongType()),
                     T.StructField("owner", OWNER_SCHEMA)])


def test_read_pages_from_landed_files(spark, scratch):
    folder = os.path.join(scratch, f"landed-{uuid.uuid4().hex[:8]}", "queried_tag=mail-addin")
    os.makedirs(folder)
    # Replies made up for the test: a page with one item, an empty last page
    # and a throttling error.
    lines = [json.dumps({"items": [{"question_id": 1, "creation_date": 1561939199,
                                    "owner": {"user_id": 16777217}}], "has_more": True}),
             json.dumps({"items": [], "has_more": False}), json.dumps({"error_id": 502})]
    with open(os.path.join(folder, "run.json"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_pages(spark, os.path.dirname(folder), ITEM).collect()
    assert len(rows) == 1
    assert rows[0]["queried_tag"] == "mail-addin" and rows[0]["owner"]["user_id"] == 16777217


def test_flatten_and_stamp(spark):
    df = spark.createDataFrame([(1, (7, "Sam", None, None), ["a"])],
                               T.StructType([T.StructField("id", T.LongType()), T.StructField("owner", OWNER_SCHEMA),
                                             T.StructField("tags", T.ArrayType(T.StringType()))]))
    flat = stamp_snapshot(flatten_records(df), "t", "2026-12-14")
    assert flat.columns == ["id", "owner_user_id", "owner_display_name", "owner_user_type", "owner_reputation",
                            "tags", "snapshot_date", "queried_tag"]
    r = flat.first()
    assert r["owner_display_name"] == "Sam" and r["snapshot_date"] == dt.date(2026, 12, 14) and r["tags"] == ["a"]


def test_union_batches_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, t string")
    b = spark.createDataFrame([(1,)], "id bigint")
    assert sorted(union_batches(a, b, a).collect(), key=str) == sorted(
        [(1, "x"), (1, None), (1, "x")], key=str)


def test_append_doubles_and_replace_does_not(spark, scratch):
    day = dt.date(2026, 12, 14)
    run = spark.createDataFrame([(day, "t", 1, 5)], "snapshot_date date, queried_tag string, question_id bigint, view_count bigint")
    appended = os.path.join(scratch, f"a-{uuid.uuid4().hex[:8]}")
    replaced = os.path.join(scratch, f"r-{uuid.uuid4().hex[:8]}")
    for _ in range(2):
        append_snapshot(run, appended)
        append_snapshot(run, replaced, replace_date=True)
    assert scan_snapshot(spark, appended, day).count() == 2
    assert scan_snapshot(spark, replaced, day, columns=["question_id"]).count() == 1
    assert scan_snapshot(spark, replaced, "2026-12-15", days_back=1).count() == 1
