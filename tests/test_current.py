"""Merges into a current-state table: repeats, stops half-way and two at once.  All rows
are made up for the tests."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tagtide.sources import current
from tagtide.sources.versions import VersionedTables


def merge(spark, path, rows, combine=None, buckets=4):
    new = spark.createDataFrame(rows, "id long, n long")
    largest = lambda both: both.groupBy("id").agg(F.max("n").alias("n"))
    out = current.merge_by_key(spark, new, str(path), new.schema, ["id"], combine or largest, buckets)
    return sorted(map(tuple, out.collect()))


def test_repeats_and_empty_merges_change_nothing(spark, tmp_path):
    assert merge(spark, tmp_path, []) == []
    assert merge(spark, tmp_path, [(1, 5), (2, 5)]) == [(1, 5), (2, 5)]
    files = set(tmp_path.rglob("*"))
    assert merge(spark, tmp_path, [(1, 4), (1, 5)]) == merge(spark, tmp_path, []) == [(1, 5), (2, 5)]
    assert set(tmp_path.rglob("*")) == files
    assert merge(spark, tmp_path, [(3, 1), (1, 6)]) == [(1, 6), (2, 5), (3, 1)]


def test_keys_that_go(spark, tmp_path):
    merge(spark, tmp_path, [(i, i) for i in range(1, 9)])
    gone = lambda both: both.groupBy("id").agg(F.max("n").alias("n"), F.min("n").alias("least")).where("least > 0")
    assert merge(spark, tmp_path, [(i, 0) for i in range(1, 8)], gone) == [(8, 8)]


def test_a_stopped_merge_loses_nothing(spark, tmp_path, monkeypatch):
    merge(spark, tmp_path, [(i, 1) for i in range(20)])
    earlier = VersionedTables(spark, current.Store(str(tmp_path)), current.BUCKET).read(
        current.ROWS, spark.createDataFrame([], "id long, n long").schema)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(VersionedTables, "publish_on", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge(spark, tmp_path, [(i, 2) for i in range(20)])
    assert merge(spark, tmp_path, []) == [(i, 1) for i in range(20)]
    assert merge(spark, tmp_path, [(i, 2) for i in range(20)]) == [(i, 2) for i in range(20)]
    assert sorted(map(tuple, earlier.collect())) == [(i, 1) for i in range(20)]


def test_two_merges_at_once_keep_both_rows(spark, tmp_path):
    merge(spark, tmp_path, [(0, 0)], buckets=1)
    both_read, tries = threading.Barrier(2), []

    def combine(both):
        tries.append(1)
        if len(tries) <= 2:
            both_read.wait(60)
        return both.groupBy("id").agg(F.max("n").alias("n"))

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda i: merge(spark, tmp_path, [(i, i)], combine, 1), (1, 2)))
    assert len(tries) == 3 and merge(spark, tmp_path, [], buckets=1) == [(0, 0), (1, 1), (2, 2)]
