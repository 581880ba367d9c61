"""Per-tag trends over the question snapshot: totals, day-over-day and
week-over-week deltas, rolling averages, ranks and shares.

Every metric starts from one partial aggregate per (tag, day), which is tiny
next to the snapshot (tags x days rows); windows and joins then run on that
aggregate only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.time import date_lit, utc_date
from tagtide.operators.snapshots import filter_tags


def tag_view_totals(questions: DataFrame) -> DataFrame:
    """Sum of view_count and row count per (snapshot_date, queried_tag).
    Every row counts, repeats included."""
    return (questions.groupBy("snapshot_date", "queried_tag")
                     .agg(F.sum("view_count").cast("bigint").alias("total_views"),
                          F.count(F.lit(1)).alias("row_count")))


def tag_question_counts(questions: DataFrame) -> DataFrame:
    """Rows and distinct questions per (snapshot_date, queried_tag)."""
    return (questions.groupBy("snapshot_date", "queried_tag")
                     .agg(F.count(F.lit(1)).alias("question_rows"),
                          F.count_distinct("question_id").alias("distinct_questions")))


def _two_day_totals(questions: DataFrame, as_of, lag_days: int, tags, value) -> DataFrame:
    """One grouped pass over the two days: per tag, the value and row count on
    the earlier and on the later day.  No join is needed."""
    later = date_lit(as_of)
    earlier = F.date_sub(later, lag_days)
    rows = filter_tags(questions.where(F.col("snapshot_date").isin(
        F.date_sub(date_lit(as_of), lag_days), date_lit(as_of))), tags)
    is_later = F.col("snapshot_date") == later
    is_earlier = F.col("snapshot_date") == earlier
    return (rows.groupBy(F.col("queried_tag").alias("tag"))
                .agg(F.sum(F.when(is_earlier, value)).cast("bigint").alias("v_earlier"),
                     F.sum(F.when(is_later, value)).cast("bigint").alias("v_later"),
                     F.count_if(is_earlier).alias("n_earlier"),
                     F.count_if(is_later).alias("n_later")))


def daily_view_delta(questions: DataFrame, as_of, lag_days: int = 1,
                     tags: Iterable[str] | None = None) -> DataFrame:
    """|V(as_of) - V(as_of - lag)| per tag present on both days, dated with
    the earlier day.  A fall looks like a rise."""
    t = _two_day_totals(questions, as_of, lag_days, tags, F.col("view_count"))
    return (t.where((F.col("n_earlier") > 0) & (F.col("n_later") > 0))
             .select("tag", F.date_sub(date_lit(as_of), lag_days).alias("date"),
                     F.abs(F.col("v_later") - F.col("v_earlier")).cast("bigint").alias("delta")))


def weekly_question_delta(questions: DataFrame, as_of, lag_days: int = 7,
                          tags: Iterable[str] | None = None) -> DataFrame:
    """|N(as_of) - N(as_of - lag)| of snapshot rows per tag present on the
    earlier day; a tag absent on as_of counts 0 there."""
    t = _two_day_totals(questions, as_of, lag_days, tags, F.lit(1))
    return (t.where(F.col("n_earlier") > 0)
             .select("tag",
                     F.date_sub(date_lit(as_of), lag_days).alias("week_of"),
                     F.abs(F.col("n_later") - F.col("n_earlier")).alias("question_delta"),
                     F.col("n_later").alias("total_till_date"),
                     date_lit(as_of).alias("snapshot_date")))


def view_delta_history(questions: DataFrame) -> DataFrame:
    """The daily view delta for every pair of consecutive calendar days."""
    totals = tag_view_totals(questions).select(
        F.col("queried_tag").alias("tag"), "snapshot_date", "total_views")
    prev = totals.select("tag", F.date_add("snapshot_date", 1).alias("snapshot_date"),
                         F.col("total_views").alias("prev_views"))
    return (totals.join(prev, ["tag", "snapshot_date"], "inner")
                  .select("tag", F.date_sub("snapshot_date", 1).alias("date"),
                          F.abs(F.col("total_views") - F.col("prev_views")).cast("bigint").alias("delta")))


def weekly_question_delta_history(questions: DataFrame, lag_days: int = 7) -> DataFrame:
    """The weekly question delta for every snapshot day D present in the table
    and every tag with rows on D - lag."""
    counts = (questions.groupBy(F.col("queried_tag").alias("tag"), "snapshot_date")
                       .agg(F.count(F.lit(1)).alias("n")))
    days = questions.select("snapshot_date").distinct()
    earlier = counts.select("tag", F.date_add("snapshot_date", lag_days).alias("snapshot_date"),
                            F.col("n").alias("n_earlier"))
    base = earlier.join(days, "snapshot_date", "inner")
    return (base.join(counts, ["tag", "snapshot_date"], "left")
                .select("tag",
                        F.date_sub("snapshot_date", lag_days).alias("week_of"),
                        F.abs(F.coalesce("n", F.lit(0)) - F.col("n_earlier")).alias("question_delta"),
                        F.coalesce("n", F.lit(0)).alias("total_till_date"),
                        "snapshot_date"))


def rolling_views_7d(questions: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of daily total views over [d - days + 1, d], skipping days
    on which the tag has no rows."""
    totals = tag_view_totals(questions).withColumn("_day", F.unix_date("snapshot_date"))
    w = Window.partitionBy("queried_tag").orderBy("_day").rangeBetween(-(days - 1), 0)
    return totals.select("queried_tag", "snapshot_date",
                         F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
                         F.avg("total_views").over(w).cast("double").alias("avg_views_7d"))


def tag_view_rank_changes(questions: DataFrame) -> DataFrame:
    """Daily rank of tags by total views and the move since the previous day."""
    totals = tag_view_totals(questions)
    w = Window.partitionBy("snapshot_date").orderBy(F.col("total_views").desc(), F.col("queried_tag"))
    ranked = totals.select("snapshot_date", "queried_tag", "total_views",
                           F.row_number().over(w).cast("int").alias("view_rank"))
    prev = ranked.select(F.date_add("snapshot_date", 1).alias("snapshot_date"), "queried_tag",
                         F.col("view_rank").alias("prev_rank"))
    return (ranked.join(prev, ["snapshot_date", "queried_tag"], "left")
                  .select("snapshot_date", "queried_tag", "total_views", "view_rank", "prev_rank",
                          (F.col("prev_rank") - F.col("view_rank")).cast("int").alias("rank_change")))


def tag_view_share(questions: DataFrame) -> DataFrame:
    """Each tag's percentage of the day's total views; null when the day's total is 0."""
    totals = tag_view_totals(questions)
    day_total = F.sum("total_views").over(Window.partitionBy("snapshot_date"))
    return totals.select("snapshot_date", "queried_tag",
                         F.try_divide(F.col("total_views") * F.lit(100.0), day_total)
                         .cast("double").alias("share_pct"))


def new_questions_per_tag(questions: DataFrame, start, end) -> DataFrame:
    """Distinct questions created per tag and UTC day in [start, end], with a
    running total in date order."""
    created = (questions.select("queried_tag", "question_id",
                                utc_date("creation_date").alias("creation_day"))
                        .where(F.col("creation_day").between(date_lit(start), date_lit(end))))
    daily = (created.groupBy("queried_tag", "creation_day")
                    .agg(F.count_distinct("question_id").alias("new_questions")))
    w = Window.partitionBy("queried_tag").orderBy("creation_day") \
              .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("queried_tag", "creation_day", "new_questions",
                        F.sum("new_questions").over(w).cast("bigint").alias("cumulative"))


def topic_trends(questions: DataFrame, topics: DataFrame) -> DataFrame:
    """Questions, their views and their share of the day per snapshot day and topic.
    A question counts once a day, under the topic of its latest title (ties: the greatest
    title) and with its greatest view count.  ``topics`` has title and cluster."""
    states = questions.groupBy("snapshot_date", "question_id").agg(
        F.max(F.struct("loaded_at", "title"))["title"].alias("title"), F.max("view_count").alias("view_count"))
    counted = states.join(topics, "title").groupBy("snapshot_date", "cluster").agg(
        F.count("*").alias("questions"), F.sum("view_count").alias("views"))
    whole_day = F.sum("questions").over(Window.partitionBy("snapshot_date"))
    return counted.withColumn("question_pct", F.lit(100.0) * F.col("questions") / whole_day)


def true_view_growth(questions: DataFrame) -> DataFrame:
    """Views that the questions of each tag gained per day.

    A question's views on a day are its greatest count.  Growth between two days on
    which a tag's run returned it is spread evenly over the days since the first, so a
    failed run moves no views to another day.  A question asked after the history began
    and before its first day under the tag starts at 0 on the eve of its creation.
    """
    first_day = questions.agg(F.min("snapshot_date")).first()[0]
    seen = questions.groupBy("queried_tag", "question_id", "snapshot_date").agg(F.max("view_count").alias("views"))
    created = questions.groupBy("question_id").agg(utc_date(F.min("creation_date")).alias("created"))
    asked = (seen.groupBy("queried_tag", "question_id").agg(F.min("snapshot_date").alias("first_seen"))
             .join(created, "question_id")
             .where((F.col("created") > F.lit(first_day).cast("date")) & (F.col("created") <= F.col("first_seen")))
             .select("queried_tag", "question_id", F.date_sub("created", 1).alias("snapshot_date"),
                     F.lit(0).cast("bigint").alias("views")))
    by_day = Window.partitionBy("queried_tag", "question_id").orderBy("snapshot_date")
    steps = (seen.unionByName(asked)
             .select("queried_tag", "snapshot_date", F.lag("snapshot_date").over(by_day).alias("since"),
                     (F.col("views") - F.lag("views").over(by_day)).alias("gained"))
             .where(F.col("since").isNotNull()))
    shares = steps.select(
        "queried_tag", (F.col("gained") / F.date_diff("snapshot_date", "since")).alias("share"),
        F.explode(F.sequence(F.date_add("since", 1), F.col("snapshot_date"))).alias("snapshot_date"))
    return shares.groupBy("queried_tag", "snapshot_date").agg(
        F.sum("share").alias("views_gained"), F.count("*").alias("questions"))


def day_changes(questions: DataFrame, as_of, view_lag: int = 1, question_lag: int = 7) -> DataFrame:
    """Per tag with rows on ``as_of`` or ``question_lag`` days before: the absolute change in
    views since ``view_lag`` days before (null without rows on both days), the rows of the
    day, and their absolute change (null without earlier rows).  One pass over three days."""
    on = {name: F.col("snapshot_date") == F.date_sub(date_lit(as_of), lag)
          for name, lag in (("now", 0), ("before", view_lag), ("earlier", question_lag))}
    totals = questions.where(on["now"] | on["before"] | on["earlier"]).groupBy("queried_tag").agg(
        *(F.count_if(day).alias(f"n_{name}") for name, day in on.items()),
        *(F.sum(F.when(on[name], F.col("view_count"))).alias(f"v_{name}") for name in ("now", "before")))
    return totals.where("n_now > 0 or n_earlier > 0").select(
        "queried_tag", F.abs(F.col("v_now") - F.col("v_before")).cast("bigint").alias("view_delta"), F.col("n_now").alias("question_total"),
        F.when(F.col("n_earlier") > 0, F.abs(F.col("n_now") - F.col("n_earlier"))).alias("question_delta"))
