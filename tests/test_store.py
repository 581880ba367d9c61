"""Stored tables: first writes side by side, emptied days and reloaded titles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagtide.functions import text
from tagtide.plans import contributors, questions, trends
from tagtide.sources.store import Store, read_stored, write_partitions
from tagtide.sources.tables import QUESTION_SNAPSHOT_SCHEMA


def test_an_emptied_day_has_no_rows(spark, tmp_path):
    path, day = f"{tmp_path}/t", dt.date(2026, 12, 1)
    rows = spark.createDataFrame([(day, "a", 1), (dt.date(2026, 12, 2), "b", 2)], "date date, tag string, n int")
    write_partitions(spark, rows, path, ["date"])
    write_partitions(spark, rows.where("false"), path, ["date"], known_values=[day])
    assert [r["tag"] for r in read_stored(spark, path, rows.schema).collect()] == ["b"]


def test_a_whole_table_drops_days_gone_from_the_input(spark, tmp_path):
    path = f"{tmp_path}/t"
    rows = spark.createDataFrame([(dt.date(2026, 12, d), t, d) for d, t in ((1, "a"), (2, "b"))], "date date, tag string, n int")
    write_partitions(spark, rows, path, ["date"], whole=True)
    write_partitions(spark, rows.where("n = 2"), path, ["date"], whole=True)
    assert [r["tag"] for r in read_stored(spark, path, rows.schema).collect()] == ["b"]


def test_a_partition_gets_one_small_file(spark, tmp_path):
    rows = spark.range(4000).selectExpr("id", "date_add(date'2026-12-01', int(id % 5)) as date").repartition(8)
    write_partitions(spark, rows, f"{tmp_path}/t", ["date"])
    assert len(list(tmp_path.glob("t/date=*/*.parquet"))) == 5


def test_runs_for_one_tag_leave_the_others(spark, tmp_path):
    """Views of two made-up tags on two days: a grows by 5, b by 7."""
    days, store, root = (dt.date(2026, 12, 1), dt.date(2026, 12, 2)), Store(f"{tmp_path}/store"), str(tmp_path)
    rows = [(d, t, 1, 10 + i * step) for i, d in enumerate(days) for t, step in (("a", 5), ("b", 7))]
    some = spark.createDataFrame(rows, "snapshot_date date, queried_tag string, question_id long, view_count long")
    empty = spark.createDataFrame([], QUESTION_SNAPSHOT_SCHEMA)
    some = some.select(*[F.col(c).cast(empty.schema[c].dataType).alias(c) for c in some.columns])
    empty.unionByName(some, allowMissingColumns=True).write.parquet(f"{root}/question_snaps.parquet")
    every = trends.daily_view_delta_job(spark, root, as_of=days[1], store=store)
    one = trends.daily_view_delta_job(spark, root, as_of=days[1], tags=["a"], store=store)
    assert {(r["tag"], r["delta"]) for r in one.collect()} == {("a", 5)}
    assert {(r["tag"], r["delta"]) for r in every.collect()} == {("a", 5), ("b", 7)}


def test_community_share_is_kept_per_tag(spark, tmp_path):
    store, day = Store(str(tmp_path)), dt.date(2026, 12, 1)
    shares = [spark.createDataFrame([(day, x, x, 1)], contributors.COMMUNITY_SHARE_SCHEMA) for x in (10.0, 20.0)]
    first, second = (contributors.write_community_share(spark, store, s, day, t) for s, t in zip(shares, "ab"))
    assert [r.first()["pct_community_answers"] for r in (first, second)] == [10.0, 20.0]


def test_a_reloaded_title_wins(spark, tmp_path):
    day, store = dt.date(2026, 12, 1), Store(f"{tmp_path}/store")
    for turn, title in enumerate(["old", "new"]):
        rows = [(day, "a", 1, t, dt.datetime(2026, 12, 1 + i)) for i, t in enumerate(["old", title][:turn + 1])]
        history = spark.createDataFrame(rows, "snapshot_date date, queried_tag string, question_id long, title string, loaded_at timestamp")
        root = f"{tmp_path}/{turn}"
        full = spark.createDataFrame([], QUESTION_SNAPSHOT_SCHEMA).unionByName(history, allowMissingColumns=True)
        full.write.parquet(f"{root}/question_snaps.parquet")
        got = questions.question_title_history_job(spark, root, store=store).collect()
        assert [r["title"] for r in got] == [title]


def test_entities_outside_the_old_names(spark):
    df = spark.createDataFrame([("it&apos;s &amp;apos; &#1114112; &#x110000; &#1114111; &#39;",)], "t string")
    assert df.select(text.decode_entities("t")).first()[0] == "it's &apos; � � \U0010ffff '"
