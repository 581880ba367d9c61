"""The daily entry points: store the landed runs, refresh the metric tables and report the day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.time import as_date
from tagtide.operators import contributors, trends
from tagtide.plans.context import JobContext
from tagtide.plans.contributors import write_community_share
from tagtide.plans import ingest, watch
from tagtide.plans.ingest import quarantine_run, store_both_runs
from tagtide.plans.trends import write_question_deltas, write_view_deltas
from tagtide.sources.store import Store


def daily_refresh_job(spark: SparkSession, root: str, as_of=watch.RUN_DAY,
                      community_tag: str = watch.COMMUNITY_TAG, store: Store | None = None) -> DataFrame:
    """Ingest and quarantine both landed page tables, store both snapshots
    (replacing ``as_of``), then replace the ``as_of`` rows of the view delta,
    question delta and community share tables.  Every write replaces the day,
    so re-running the day changes nothing.  Returns the day's view deltas."""
    ctx = JobContext(spark, root, store)
    quarantine_run(ctx)
    questions, answers = store_both_runs(ctx, as_of)
    day = as_date(as_of)
    write_question_deltas(spark, ctx.store, trends.weekly_question_delta(questions, day, 7), [day])
    write_community_share(spark, ctx.store,
                          contributors.community_share(answers, ctx.staff_rules, day, community_tag), day, community_tag)
    return write_view_deltas(spark, ctx.store, trends.daily_view_delta(questions, day, 1),
                             [day - dt.timedelta(days=1)])


def stored_day_report_job(spark: SparkSession, root: str, as_of=watch.RUN_DAY, store: Store | None = None) -> DataFrame:
    """Store both landed runs, replacing their day, and report the day per tag: change in
    views and questions, and the community's share of the answers.  Every figure comes
    from the version of the stored snapshots that this run published."""
    ctx = JobContext(spark, root, store)
    questions, answers = store_both_runs(ctx, as_of)
    changes = trends.day_changes(questions, as_of)
    shares = contributors.day_shares(answers, ctx.staff_rules, as_of)
    return changes.join(shares, "queried_tag", "full").select(
        "queried_tag", "view_delta", F.coalesce("question_total", F.lit(0)).cast("bigint").alias("question_total"),
        "question_delta", "pct_community_answers", "pct_community_answerers", "community_answerers")


# Reference SQL (DuckDB) stating what the jobs above return.

DAILY_REFRESH_SQL = f"""
WITH new AS (SELECT * FROM ({ingest.INGEST_QUESTION_PAGES_SQL})),
a AS (SELECT queried_tag AS tag, sum(view_count) AS v FROM new GROUP BY 1),
b AS (SELECT queried_tag AS tag, sum(view_count) AS v FROM question_snaps
      WHERE snapshot_date = DATE '2026-12-13' GROUP BY 1)
SELECT a.tag, DATE '2026-12-13' AS date, CAST(abs(a.v - b.v) AS BIGINT) AS delta FROM a JOIN b USING (tag)
"""

STORED_DAY_REPORT_SQL = f"""
WITH r AS (SELECT list(pattern) FILTER (rule_kind = 'name') AS names, list(pattern) FILTER (rule_kind = 'marker') AS markers FROM staff_rules),
q AS (SELECT snapshot_date, queried_tag, view_count FROM question_snaps WHERE snapshot_date <> DATE '2026-12-14'
      UNION ALL SELECT snapshot_date, queried_tag, view_count FROM ({ingest.INGEST_QUESTION_PAGES_SQL})),
a AS (SELECT queried_tag, owner_display_name AS name,
             NOT (coalesce(list_contains(names, owner_display_name), false)
                  OR len(list_filter(coalesce(markers, []), lambda m: contains(owner_display_name, m))) > 0) AS community
      FROM ({ingest.INGEST_ANSWER_PAGES_SQL}), r),
d AS (SELECT queried_tag,
             sum(view_count) FILTER (snapshot_date = DATE '2026-12-14') AS v0, sum(view_count) FILTER (snapshot_date = DATE '2026-12-13') AS v1,
             count(*) FILTER (snapshot_date = DATE '2026-12-14') AS n0, count(*) FILTER (snapshot_date = DATE '2026-12-07') AS n7
      FROM q GROUP BY 1 HAVING n0 > 0 OR n7 > 0),
s AS (SELECT queried_tag, count(name) AS n, count(*) FILTER (name IS NOT NULL AND community) AS c,
             count(DISTINCT name) AS p, count(DISTINCT name) FILTER (community) AS pc FROM a GROUP BY 1)
SELECT queried_tag, CAST(abs(v0 - v1) AS BIGINT) AS view_delta, coalesce(n0, 0) AS question_total,
       CASE WHEN n7 > 0 THEN abs(n0 - n7) END AS question_delta,
       CASE WHEN n > 0 THEN 100.0 * c / n END AS pct_community_answers,
       CASE WHEN n > 0 THEN 100.0 * pc / p END AS pct_community_answerers, CASE WHEN n > 0 THEN pc END AS community_answerers
FROM d FULL JOIN s USING (queried_tag)
"""
