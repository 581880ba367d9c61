"""Trend jobs over the question snapshot."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.functions.time import as_date
from tagtide.operators import trends as ops
from tagtide.plans import watch
from tagtide.plans.context import JobContext
from tagtide.sources.store import Store, read_stored, write_partitions

VIEW_DELTAS = "view_deltas"
QUESTION_DELTAS = "question_deltas"

VIEW_DELTA_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("delta", T.LongType())])
QUESTION_DELTA_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()), T.StructField("week_of", T.DateType()),
    T.StructField("question_delta", T.LongType()), T.StructField("total_till_date", T.LongType()),
    T.StructField("snapshot_date", T.DateType())])


def delta_path(store: Store, table: str, lag_days: int, tags=None) -> str:
    """Folder of a delta table.  Runs over another lag or for chosen tags keep their
    days apart, so they never replace those of a run over all tags."""
    chosen = "all" if tags is None else hashlib.sha1("\n".join(sorted(set(tags))).encode()).hexdigest()[:10]
    return f"{store.path(table)}/lag_days={lag_days}/tags={chosen}"


def write_view_deltas(spark: SparkSession, store: Store, deltas: DataFrame, dates,
                      lag_days: int = 1, tags=None) -> DataFrame:
    """Replace the given dates of the view delta table with ``deltas``."""
    path = delta_path(store, VIEW_DELTAS, lag_days, tags)
    write_partitions(spark, deltas.select(*VIEW_DELTA_SCHEMA.fieldNames()), path, ["date"],
                     known_values=[as_date(d) for d in dates])
    return read_stored(spark, path, VIEW_DELTA_SCHEMA).where(F.col("date").isin([as_date(d) for d in dates]))


def write_question_deltas(spark: SparkSession, store: Store, deltas: DataFrame, dates,
                          lag_days: int = 7, tags=None) -> DataFrame:
    """Replace the given snapshot dates of the question delta table."""
    path = delta_path(store, QUESTION_DELTAS, lag_days, tags)
    write_partitions(spark, deltas.select(*QUESTION_DELTA_SCHEMA.fieldNames()), path, ["snapshot_date"],
                     known_values=[as_date(d) for d in dates])
    return read_stored(spark, path, QUESTION_DELTA_SCHEMA).where(
        F.col("snapshot_date").isin([as_date(d) for d in dates]))


def daily_view_delta_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END,
                         lag_days: int = 1, tags=None, store: Store | None = None) -> DataFrame:
    """Day-over-day change in summed views per tag, appended to the view delta
    table (a re-run of the day replaces its rows)."""
    ctx = JobContext(spark, root, store)
    deltas = ops.daily_view_delta(ctx.questions, as_of, lag_days, tags)
    earlier = as_date(as_of) - dt.timedelta(days=lag_days)
    return write_view_deltas(spark, ctx.store, deltas, [earlier], lag_days, tags)


def weekly_question_delta_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END,
                              lag_days: int = 7, tags=None, store: Store | None = None) -> DataFrame:
    """Week-over-week change in snapshot rows per tag, appended to the question
    delta table (a re-run of the day replaces its rows)."""
    ctx = JobContext(spark, root, store)
    deltas = ops.weekly_question_delta(ctx.questions, as_of, lag_days, tags)
    return write_question_deltas(spark, ctx.store, deltas, [as_of], lag_days, tags)


def view_delta_history_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Backfill of the daily view delta over the whole history; the covered
    dates of the view delta table are replaced."""
    ctx = JobContext(spark, root, store)
    deltas = ops.view_delta_history(ctx.questions).persist()
    dates = [r["date"] for r in deltas.select("date").distinct().collect()]
    out = write_view_deltas(spark, ctx.store, deltas, dates)
    deltas.unpersist()
    return out


def weekly_question_delta_history_job(spark: SparkSession, root: str,
                                      store: Store | None = None) -> DataFrame:
    """Backfill of the weekly question delta for every snapshot day."""
    ctx = JobContext(spark, root, store)
    deltas = ops.weekly_question_delta_history(ctx.questions).persist()
    dates = [r["snapshot_date"] for r in deltas.select("snapshot_date").distinct().collect()]
    out = write_question_deltas(spark, ctx.store, deltas, dates)
    deltas.unpersist()
    return out


def tag_view_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Total views and row count per tag and snapshot day."""
    return ops.tag_view_totals(JobContext(spark, root).questions)


def tag_question_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows and distinct questions per tag and day (their gap shows repeats)."""
    return ops.tag_question_counts(JobContext(spark, root).questions)


def rolling_views_7d_job(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trailing mean of each tag's daily total views."""
    return ops.rolling_views_7d(JobContext(spark, root).questions)


def tag_view_rank_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily rank of tags by total views and the move since the previous day."""
    return ops.tag_view_rank_changes(JobContext(spark, root).questions)


def tag_view_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's share of the day's total views."""
    return ops.tag_view_share(JobContext(spark, root).questions)


def true_view_growth_job(spark: SparkSession, root: str) -> DataFrame:
    """Views really gained per tag and day, whatever runs failed or loaded twice."""
    return ops.true_view_growth(JobContext(spark, root).questions)


def new_questions_per_tag_job(spark: SparkSession, root: str, start=watch.HISTORY_START,
                              end=watch.HISTORY_END) -> DataFrame:
    """Questions created per tag and day in the history window, with a running total."""
    return ops.new_questions_per_tag(JobContext(spark, root).questions, start, end)


# Reference SQL (DuckDB) stating what the jobs above return.

DAILY_VIEW_DELTA_SQL = """
WITH t AS (
  SELECT queried_tag AS tag, snapshot_date, sum(view_count) AS v
  FROM question_snaps
  WHERE snapshot_date IN (DATE '2026-12-13', DATE '2026-12-12')
  GROUP BY 1, 2)
SELECT c.tag, DATE '2026-12-12' AS date, CAST(abs(c.v - p.v) AS BIGINT) AS delta
FROM t c JOIN t p ON c.tag = p.tag
WHERE c.snapshot_date = DATE '2026-12-13' AND p.snapshot_date = DATE '2026-12-12'
"""

WEEKLY_QUESTION_DELTA_SQL = """
WITH n AS (
  SELECT queried_tag AS tag, snapshot_date, count(*) AS n
  FROM question_snaps GROUP BY 1, 2)
SELECT p.tag, DATE '2026-12-06' AS week_of,
       CAST(abs(coalesce(c.n, 0) - p.n) AS BIGINT) AS question_delta,
       CAST(coalesce(c.n, 0) AS BIGINT) AS total_till_date,
       DATE '2026-12-13' AS snapshot_date
FROM n p LEFT JOIN n c ON c.tag = p.tag AND c.snapshot_date = DATE '2026-12-13'
WHERE p.snapshot_date = DATE '2026-12-06'
"""

VIEW_DELTA_HISTORY_SQL = """
WITH t AS (SELECT queried_tag AS tag, snapshot_date, sum(view_count) AS v
           FROM question_snaps GROUP BY 1, 2)
SELECT c.tag, p.snapshot_date AS date, CAST(abs(c.v - p.v) AS BIGINT) AS delta
FROM t c JOIN t p ON c.tag = p.tag AND p.snapshot_date = c.snapshot_date - 1
"""

WEEKLY_QUESTION_DELTA_HISTORY_SQL = """
WITH n AS (SELECT queried_tag AS tag, snapshot_date, count(*) AS n FROM question_snaps GROUP BY 1, 2),
     d AS (SELECT DISTINCT snapshot_date FROM question_snaps)
SELECT p.tag, p.snapshot_date AS week_of,
       CAST(abs(coalesce(c.n, 0) - p.n) AS BIGINT) AS question_delta,
       CAST(coalesce(c.n, 0) AS BIGINT) AS total_till_date, d.snapshot_date
FROM d JOIN n p ON p.snapshot_date = d.snapshot_date - 7
LEFT JOIN n c ON c.tag = p.tag AND c.snapshot_date = d.snapshot_date
"""

TAG_VIEW_TOTALS_SQL = """
SELECT snapshot_date, queried_tag, CAST(sum(view_count) AS BIGINT) AS total_views,
       CAST(count(*) AS BIGINT) AS row_count
FROM question_snaps GROUP BY 1, 2
"""

TAG_QUESTION_COUNTS_SQL = """
SELECT snapshot_date, queried_tag, CAST(count(*) AS BIGINT) AS question_rows,
       CAST(count(DISTINCT question_id) AS BIGINT) AS distinct_questions
FROM question_snaps GROUP BY 1, 2
"""

ROLLING_VIEWS_7D_SQL = """
WITH t AS (SELECT queried_tag, snapshot_date, sum(view_count) AS v FROM question_snaps GROUP BY 1, 2)
SELECT a.queried_tag, a.snapshot_date, CAST(count(*) AS INTEGER) AS days_present,
       CAST(avg(b.v) AS DOUBLE) AS avg_views_7d
FROM t a JOIN t b ON a.queried_tag = b.queried_tag
 AND b.snapshot_date BETWEEN a.snapshot_date - 6 AND a.snapshot_date
GROUP BY 1, 2
"""

TAG_VIEW_RANK_CHANGES_SQL = """
WITH t AS (SELECT snapshot_date, queried_tag, CAST(sum(view_count) AS BIGINT) AS total_views
           FROM question_snaps GROUP BY 1, 2),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date
                   ORDER BY total_views DESC, queried_tag) AS INTEGER) AS view_rank FROM t)
SELECT c.snapshot_date, c.queried_tag, c.total_views, c.view_rank, p.view_rank AS prev_rank,
       CAST(p.view_rank - c.view_rank AS INTEGER) AS rank_change
FROM r c LEFT JOIN r p ON p.queried_tag = c.queried_tag AND p.snapshot_date = c.snapshot_date - 1
"""

TAG_VIEW_SHARE_SQL = """
WITH t AS (SELECT snapshot_date, queried_tag, sum(view_count) AS v FROM question_snaps GROUP BY 1, 2)
SELECT snapshot_date, queried_tag,
       CASE WHEN sum(v) OVER (PARTITION BY snapshot_date) = 0 THEN NULL
            ELSE CAST(CAST(100.0 AS DOUBLE) * v / sum(v) OVER (PARTITION BY snapshot_date) AS DOUBLE) END AS share_pct
FROM t
"""

NEW_QUESTIONS_PER_TAG_SQL = """
WITH d AS (
  SELECT queried_tag, CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS creation_day,
         count(DISTINCT question_id) AS new_questions
  FROM question_snaps
  WHERE CAST(creation_date AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-11-16' AND DATE '2026-12-13'
  GROUP BY 1, 2)
SELECT queried_tag, creation_day, CAST(new_questions AS BIGINT) AS new_questions,
       CAST(sum(new_questions) OVER (PARTITION BY queried_tag ORDER BY creation_day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM d
"""

TRUE_VIEW_GROWTH_SQL = """
WITH v AS (SELECT queried_tag, question_id, snapshot_date AS d, max(view_count) AS v FROM question_snaps GROUP BY 1, 2, 3),
c AS (SELECT question_id, CAST(min(creation_date) AT TIME ZONE 'UTC' AS DATE) AS c FROM question_snaps GROUP BY 1),
z AS (SELECT queried_tag, question_id, any_value(c) - 1 AS d, 0 AS v FROM v JOIN c USING (question_id) GROUP BY 1, 2
      HAVING any_value(c) > (SELECT min(snapshot_date) FROM question_snaps) AND any_value(c) <= min(d)),
p AS (SELECT *, lag(d) OVER w AS d0, lag(v) OVER w AS v0 FROM (SELECT * FROM v UNION ALL SELECT * FROM z)
      WINDOW w AS (PARTITION BY queried_tag, question_id ORDER BY d)),
s AS (SELECT queried_tag, d0 + CAST(unnest(range(1, d - d0 + 1)) AS INTEGER) AS snapshot_date, (v - v0) / (d - d0) AS share
      FROM p WHERE d0 IS NOT NULL)
SELECT queried_tag, snapshot_date, sum(share) AS views_gained, count(*) AS questions FROM s GROUP BY 1, 2
"""
