"""Validation of stored snapshots and of captured answers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.time import utc_date
from tagtide.operators.snapshots import filter_tags, select_snapshot


def snapshot_quality_report(questions: DataFrame) -> DataFrame:
    """Per stored tag-day: rows, distinct questions, loads, repeated rows,
    lateness of the first load and rows without an owner."""
    agg = (questions.groupBy("snapshot_date", "queried_tag")
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.count_distinct("question_id").alias("distinct_questions"),
                         F.count_distinct("loaded_at").alias("loads"),
                         F.count_distinct("question_id", "loaded_at").alias("_pairs"),
                         F.min("loaded_at").alias("_first_load"),
                         F.count_if(F.col("owner_user_id").isNull()).alias("null_owner_rows")))
    return agg.select("snapshot_date", "queried_tag", "rows", "distinct_questions", "loads",
                      (F.col("rows") - F.col("_pairs")).alias("repeated_rows"),
                      (utc_date("_first_load") > F.col("snapshot_date")).alias("late"),
                      "null_owner_rows")


def missing_tag_days(snaps: DataFrame, source: str) -> DataFrame:
    """(tag, day) combinations with no rows, over every calendar day between the
    table's first and last snapshot and every tag it has.  The grid is built
    from one summary row (the tag set and the date range), so it is bounded by
    tags x days, then anti-joined with the tag-days present."""
    present = snaps.select("queried_tag", "snapshot_date").distinct()
    summary = snaps.agg(F.collect_set("queried_tag").alias("tags"),
                        F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    grid = (summary.select(F.explode("tags").alias("queried_tag"),
                           F.sequence("lo", "hi").alias("days"))
                   .select("queried_tag", F.explode("days").alias("snapshot_date")))
    return (grid.join(present, ["queried_tag", "snapshot_date"], "left_anti")
                .select(F.lit(source).alias("source"), "queried_tag", "snapshot_date"))


def answer_count_consistency(questions: DataFrame, answers: DataFrame, as_of,
                             tags: Iterable[str]) -> DataFrame:
    """Reported answer_count against distinct answers captured the same day."""
    qs = (filter_tags(select_snapshot(questions, as_of), tags)
          .groupBy("question_id").agg(F.max("answer_count").alias("reported")))
    captured = (select_snapshot(answers, as_of)
                .groupBy("question_id").agg(F.count_distinct("answer_id").alias("captured")))
    return (qs.join(captured, "question_id", "left")
              .select("question_id", "reported",
                      F.coalesce("captured", F.lit(0)).cast("bigint").alias("captured"))
              .withColumn("matches", F.col("reported") == F.col("captured")))


def approx_view_quantiles(questions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of views per tag and day.
    The sketch per group is bounded by ``accuracy``; rank error is about
    n / accuracy."""
    q = F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy)
    agg = (questions.groupBy("snapshot_date", "queried_tag")
                    .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select("snapshot_date", "queried_tag", "n",
                      F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"),
                      F.col("_q")[2].cast("bigint").alias("p99"))
