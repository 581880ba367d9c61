"""Question-level and snapshot-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.operators import quality, questions as ops, snapshots
from tagtide.plans import watch
from tagtide.plans.context import JobContext
from tagtide.plans.text_sql import decoded
from tagtide.sources import tables as t
from tagtide.sources.current import merge_by_key
from tagtide.sources.store import Store, read_stored, write_partitions

QUESTION_SNAPS_CLEAN = "question_snaps_clean"
ANSWER_SNAPS_CLEAN = "answer_snaps_clean"
SNAPSHOT_VALIDATION = "snapshot_validation"
TITLE_VERSIONS = "question_title_versions"

TITLE_VERSION_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType()), T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()), T.StructField("title", T.StringType()),
    T.StructField("is_current", T.BooleanType())])

QUALITY_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()), T.StructField("queried_tag", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("distinct_questions", T.LongType()),
    T.StructField("loads", T.LongType()), T.StructField("repeated_rows", T.LongType()),
    T.StructField("late", T.BooleanType()), T.StructField("null_owner_rows", T.LongType())])


def dedupe_question_snaps_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Clean question snapshot (latest load, one row per tag, day and question),
    written partitioned by snapshot_date."""
    ctx = JobContext(spark, root, store)
    path = ctx.store.path(QUESTION_SNAPS_CLEAN)
    write_partitions(spark, snapshots.dedupe_question_snaps(ctx.questions), path, ["snapshot_date"], whole=True)
    return read_stored(spark, path, t.QUESTION_SNAPSHOT_SCHEMA)


def dedupe_answer_snaps_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Clean answer snapshot, written partitioned by snapshot_date."""
    ctx = JobContext(spark, root, store)
    path = ctx.store.path(ANSWER_SNAPS_CLEAN)
    write_partitions(spark, snapshots.dedupe_answer_snaps(ctx.answers), path, ["snapshot_date"], whole=True)
    return read_stored(spark, path, t.ANSWER_SNAPSHOT_SCHEMA)


def snapshot_quality_report_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Validation of every stored tag-day, written as a validation table."""
    ctx = JobContext(spark, root, store)
    path = ctx.store.path(SNAPSHOT_VALIDATION)
    write_partitions(spark, quality.snapshot_quality_report(ctx.questions), path, ["snapshot_date"], whole=True)
    return read_stored(spark, path, QUALITY_SCHEMA)


def missing_tag_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a watched tag's run left no snapshot rows, for both snapshot tables."""
    ctx = JobContext(spark, root)
    return quality.missing_tag_days(ctx.questions, t.QUESTION_SNAPS).unionByName(
        quality.missing_tag_days(ctx.answers, t.ANSWER_SNAPS))


def answer_count_consistency_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END,
                                 tags=tuple(watch.ANSWER_TAGS)) -> DataFrame:
    """Each question's reported answer count against the answers captured the same day."""
    ctx = JobContext(spark, root)
    return quality.answer_count_consistency(ctx.questions, ctx.answers, as_of, list(tags))


def approx_view_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per tag and day."""
    return quality.approx_view_quantiles(JobContext(spark, root).questions)


def snapshot_slice_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END, days_back: int = 2,
                       tags=tuple(watch.SLICE_TAGS), columns=tuple(watch.SLICE_COLUMNS)) -> DataFrame:
    """One day of the question snapshot, some days back, for chosen tags and columns."""
    return snapshots.snapshot_slice(JobContext(spark, root).questions, as_of, days_back,
                                    list(tags), list(columns))


def question_lifecycle_job(spark: SparkSession, root: str) -> DataFrame:
    """Per question: first and last day seen, days and tags seen, and view growth."""
    return ops.question_lifecycle(JobContext(spark, root).questions)


def question_title_history_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Merge the observed daily titles into the versioned title table: a
    changed title closes the open version and opens a new one."""
    ctx = JobContext(spark, root, store)
    observed = ops.daily_titles(ctx.questions)
    as_rows = observed.select("question_id", F.col("snapshot_date").alias("valid_from"),
                              F.lit(None).cast("date").alias("valid_to"), "title",
                              F.lit(True).alias("is_current"))

    def combine(both: DataFrame) -> DataFrame:
        # a title observed again for a day replaces the stored one
        obs = both.groupBy("question_id", F.col("valid_from").alias("snapshot_date")) \
                  .agg(F.max_by("title", "_is_new").alias("title"))
        return ops.title_versions(obs)

    return merge_by_key(spark, as_rows, ctx.store.path(TITLE_VERSIONS), TITLE_VERSION_SCHEMA,
                        ["question_id"], combine)


def top_viewed_questions_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END) -> DataFrame:
    """The ten most viewed questions of each tag on one day."""
    return ops.top_viewed_questions(JobContext(spark, root).questions, as_of)


def fastest_rising_questions_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END) -> DataFrame:
    """The ten questions of each tag with the largest view gain over the last week."""
    return ops.fastest_rising_questions(JobContext(spark, root).questions, as_of)


def unanswered_backlog_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END) -> DataFrame:
    """Unanswered questions per tag on one day, grouped by age."""
    return ops.unanswered_backlog(JobContext(spark, root).questions, as_of)


def tag_cooccurrence_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END) -> DataFrame:
    """How often pairs of tags appear together on the same question on one day."""
    return ops.tag_cooccurrence(JobContext(spark, root).questions, as_of)


def distinct_titles_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per exact title across the history, with the questions carrying it."""
    return ops.distinct_titles(JobContext(spark, root).questions)


def duplicate_title_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of questions whose current titles coincide after light normalisation."""
    return ops.duplicate_title_groups(JobContext(spark, root).questions)


def vanished_questions_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END) -> DataFrame:
    """Questions a tag's run returned yesterday but not today."""
    return ops.vanished_questions(JobContext(spark, root).questions, as_of)


def answered_share_per_tag_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of each tag's questions that are answered, per snapshot day."""
    return ops.answered_share_per_tag(JobContext(spark, root).questions)


def tag_churn_job(spark: SparkSession, root: str) -> DataFrame:
    """Questions entering, leaving and staying in each tag's run from one day to the next."""
    return ops.tag_churn(JobContext(spark, root).questions)


def question_change_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Which questions were edited, retagged or newly answered, and when."""
    return ops.question_change_feed(JobContext(spark, root).questions)


def score_trends_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median question score per tag and day, to follow quality alongside views."""
    return ops.score_trends(snapshots.dedupe_question_snaps(JobContext(spark, root).questions))


# Reference SQL (DuckDB) stating what the jobs above return.

DEDUPE_QUESTION_SNAPS_SQL = """
WITH l AS (SELECT *, max(loaded_at) OVER (PARTITION BY snapshot_date, queried_tag) AS latest FROM question_snaps),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date, queried_tag, question_id
      ORDER BY view_count DESC, answer_count DESC, last_activity_date DESC, title DESC, body DESC) AS rn
      FROM l WHERE loaded_at = latest)
SELECT snapshot_date, queried_tag, question_id, title, body, tags, view_count, score, answer_count,
       is_answered, owner_user_id, creation_date, last_edit_date, last_activity_date, loaded_at
FROM r WHERE rn = 1
"""

DEDUPE_ANSWER_SNAPS_SQL = """
WITH l AS (SELECT *, max(loaded_at) OVER (PARTITION BY snapshot_date, queried_tag) AS latest FROM answer_snaps),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date, queried_tag, answer_id
      ORDER BY score DESC, is_accepted DESC, owner_display_name DESC NULLS LAST) AS rn
      FROM l WHERE loaded_at = latest)
SELECT snapshot_date, queried_tag, answer_id, question_id, item_type, owner_user_id, owner_display_name,
       owner_user_type, score, is_accepted, creation_date, loaded_at
FROM r WHERE rn = 1
"""

SNAPSHOT_QUALITY_REPORT_SQL = """
SELECT snapshot_date, queried_tag, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT question_id) AS BIGINT) AS distinct_questions,
       CAST(count(DISTINCT loaded_at) AS BIGINT) AS loads,
       CAST(count(*) - count(DISTINCT (question_id, loaded_at)) AS BIGINT) AS repeated_rows,
       CAST(min(loaded_at) AT TIME ZONE 'UTC' AS DATE) > snapshot_date AS late,
       CAST(count(*) FILTER (WHERE owner_user_id IS NULL) AS BIGINT) AS null_owner_rows
FROM question_snaps GROUP BY 1, 2
"""

MISSING_TAG_DAYS_SQL = """
WITH g AS (
  SELECT 'question_snaps' AS source, t.queried_tag, CAST(d.day AS DATE) AS snapshot_date
  FROM (SELECT DISTINCT queried_tag FROM question_snaps) t,
       (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS day
        FROM question_snaps) d
  UNION ALL
  SELECT 'answer_snaps', t.queried_tag, CAST(d.day AS DATE)
  FROM (SELECT DISTINCT queried_tag FROM answer_snaps) t,
       (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS day
        FROM answer_snaps) d)
SELECT * FROM g
WHERE NOT EXISTS (SELECT 1 FROM question_snaps q WHERE g.source = 'question_snaps'
                  AND q.queried_tag = g.queried_tag AND q.snapshot_date = g.snapshot_date)
  AND NOT EXISTS (SELECT 1 FROM answer_snaps a WHERE g.source = 'answer_snaps'
                  AND a.queried_tag = g.queried_tag AND a.snapshot_date = g.snapshot_date)
"""

ANSWER_COUNT_CONSISTENCY_SQL = """
WITH q AS (SELECT question_id, max(answer_count) AS reported FROM question_snaps
           WHERE snapshot_date = DATE '2026-12-13'
             AND queried_tag IN ('sheet-addins', 'writer-addins', 'mail-addin', 'deck-addins',
                                 'mail-web-addins', 'lumen-js', 'writer-web-addins')
           GROUP BY 1),
     c AS (SELECT question_id, count(DISTINCT answer_id) AS captured FROM answer_snaps
           WHERE snapshot_date = DATE '2026-12-13' GROUP BY 1)
SELECT q.question_id, q.reported, CAST(coalesce(c.captured, 0) AS BIGINT) AS captured,
       q.reported = coalesce(c.captured, 0) AS matches
FROM q LEFT JOIN c USING (question_id)
"""

SNAPSHOT_SLICE_SQL = """
SELECT question_id, queried_tag, title FROM question_snaps
WHERE snapshot_date = DATE '2026-12-11' AND queried_tag IN ('mail-addin', 'mail-web-addins')
"""

QUESTION_LIFECYCLE_SQL = """
SELECT question_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       CAST(count(DISTINCT snapshot_date) AS BIGINT) AS days_seen,
       CAST(count(DISTINCT queried_tag) AS BIGINT) AS tags_seen, max(view_count) AS max_views,
       max(view_count) - min(view_count) AS view_gain
FROM question_snaps GROUP BY 1
"""

QUESTION_TITLE_HISTORY_SQL = """
WITH d AS (SELECT question_id, snapshot_date, arg_max(title, (loaded_at, title)) AS title
           FROM question_snaps GROUP BY 1, 2),
s AS (SELECT *, lag(title) OVER (PARTITION BY question_id ORDER BY snapshot_date) AS prev FROM d),
v AS (SELECT question_id, snapshot_date AS valid_from, title FROM s WHERE prev IS NULL OR prev <> title)
SELECT question_id, valid_from,
       lead(valid_from) OVER (PARTITION BY question_id ORDER BY valid_from) AS valid_to, title,
       lead(valid_from) OVER (PARTITION BY question_id ORDER BY valid_from) IS NULL AS is_current
FROM v
"""

TOP_VIEWED_QUESTIONS_SQL = """
WITH q AS (SELECT queried_tag, question_id, max(view_count) AS view_count,
                  arg_max(title, (view_count, title)) AS title
           FROM question_snaps WHERE snapshot_date = DATE '2026-12-13' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY queried_tag ORDER BY view_count DESC, question_id) AS rank FROM q)
SELECT queried_tag, CAST(rank AS INTEGER) AS rank, question_id, title, view_count FROM r WHERE rank <= 10
"""

FASTEST_RISING_QUESTIONS_SQL = """
WITH a AS (SELECT queried_tag, question_id, max(view_count) AS v FROM question_snaps
           WHERE snapshot_date = DATE '2026-12-13' GROUP BY 1, 2),
     b AS (SELECT queried_tag, question_id, max(view_count) AS v FROM question_snaps
           WHERE snapshot_date = DATE '2026-12-06' GROUP BY 1, 2),
     g AS (SELECT a.queried_tag, a.question_id, a.v - b.v AS gain FROM a JOIN b USING (queried_tag, question_id)),
     r AS (SELECT *, row_number() OVER (PARTITION BY queried_tag ORDER BY gain DESC, question_id) AS rank FROM g)
SELECT queried_tag, CAST(rank AS INTEGER) AS rank, question_id, gain FROM r WHERE rank <= 10
"""

UNANSWERED_BACKLOG_SQL = """
WITH q AS (SELECT queried_tag, question_id, max(answer_count) AS a, min(creation_date) AS c
           FROM question_snaps WHERE snapshot_date = DATE '2026-12-13' GROUP BY 1, 2),
     b AS (SELECT queried_tag, DATE '2026-12-13' - CAST(c AT TIME ZONE 'UTC' AS DATE) AS age FROM q WHERE a = 0)
SELECT queried_tag,
       CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30'
            WHEN age <= 365 THEN '31-365' ELSE '>365' END AS age_bucket,
       CAST(count(*) AS BIGINT) AS questions
FROM b GROUP BY 1, 2
"""

TAG_COOCCURRENCE_SQL = """
WITH q AS (SELECT question_id, list_distinct(arg_max(tags, loaded_at)) AS t FROM question_snaps
           WHERE snapshot_date = DATE '2026-12-13' GROUP BY 1),
     e AS (SELECT question_id, unnest(t) AS tag FROM q)
SELECT a.tag AS tag_a, b.tag AS tag_b, CAST(count(*) AS BIGINT) AS questions
FROM e a JOIN e b ON a.question_id = b.question_id AND a.tag < b.tag GROUP BY 1, 2
"""

DISTINCT_TITLES_SQL = """
SELECT title, min(question_id) AS question_id, CAST(count(DISTINCT question_id) AS BIGINT) AS questions
FROM question_snaps GROUP BY 1
"""

VANISHED_QUESTIONS_SQL = """
WITH y AS (SELECT queried_tag, question_id, max(view_count) AS last_view_count FROM question_snaps
           WHERE snapshot_date = DATE '2026-12-12' GROUP BY 1, 2),
     t AS (SELECT DISTINCT queried_tag, question_id FROM question_snaps WHERE snapshot_date = DATE '2026-12-13')
SELECT y.queried_tag, y.question_id, y.last_view_count FROM y
WHERE y.queried_tag IN (SELECT queried_tag FROM t)
  AND NOT EXISTS (SELECT 1 FROM t WHERE t.queried_tag = y.queried_tag AND t.question_id = y.question_id)
"""

DUPLICATE_TITLE_GROUPS_SQL = f"""
WITH c AS (SELECT question_id, arg_max(title, (snapshot_date, loaded_at, title)) AS title FROM question_snaps GROUP BY 1),
n AS (SELECT question_id,
             trim(regexp_replace(lower({decoded('title')}), '[\\s\\x0B\\p{{Z}}\\x{{85}}]+', ' ', 'g'), ' ')
               AS normalized_title FROM c)
SELECT normalized_title, CAST(count(*) AS BIGINT) AS questions, list_sort(list(question_id)) AS question_ids
FROM n GROUP BY 1 HAVING count(*) >= 2
"""

ANSWERED_SHARE_PER_TAG_SQL = """
WITH q AS (SELECT snapshot_date, queried_tag, question_id, max(CAST(is_answered AS INTEGER)) AS a
           FROM question_snaps GROUP BY 1, 2, 3)
SELECT snapshot_date, queried_tag, CAST(count(*) AS BIGINT) AS questions, CAST(sum(a) AS BIGINT) AS answered,
       CAST(100.0 AS DOUBLE) * sum(a) / count(*) AS answered_pct
FROM q GROUP BY 1, 2
"""

TAG_CHURN_SQL = """
WITH p AS (SELECT DISTINCT queried_tag, question_id, snapshot_date FROM question_snaps),
d AS (SELECT DISTINCT queried_tag, snapshot_date FROM p),
k AS (SELECT a.queried_tag, a.snapshot_date FROM d a JOIN d b
      ON a.queried_tag = b.queried_tag AND b.snapshot_date = a.snapshot_date - 1)
SELECT k.queried_tag, k.snapshot_date,
       CAST((SELECT count(*) FROM p x WHERE x.queried_tag = k.queried_tag AND x.snapshot_date = k.snapshot_date
             AND NOT EXISTS (SELECT 1 FROM p y WHERE y.queried_tag = x.queried_tag AND y.question_id = x.question_id
                             AND y.snapshot_date = k.snapshot_date - 1)) AS BIGINT) AS entered,
       CAST((SELECT count(*) FROM p x WHERE x.queried_tag = k.queried_tag AND x.snapshot_date = k.snapshot_date - 1
             AND NOT EXISTS (SELECT 1 FROM p y WHERE y.queried_tag = x.queried_tag AND y.question_id = x.question_id
                             AND y.snapshot_date = k.snapshot_date)) AS BIGINT) AS "left",
       CAST((SELECT count(*) FROM p x JOIN p y ON x.queried_tag = y.queried_tag AND x.question_id = y.question_id
             WHERE x.queried_tag = k.queried_tag AND x.snapshot_date = k.snapshot_date
               AND y.snapshot_date = k.snapshot_date - 1) AS BIGINT) AS stayed
FROM k
"""

QUESTION_CHANGE_FEED_SQL = """
WITH r AS (SELECT *, max(loaded_at) OVER (PARTITION BY question_id, snapshot_date) AS latest FROM question_snaps),
s AS (SELECT question_id, snapshot_date, max(title) AS title, max(body) AS body, max(answer_count) AS n,
             list_sort(list_distinct(flatten(list(tags)))) AS tags FROM r WHERE loaded_at = latest GROUP BY 1, 2),
p AS (SELECT *, lag(snapshot_date) OVER w AS d0, lag(title) OVER w AS t0, lag(body) OVER w AS b0, lag(n) OVER w AS n0, lag(tags) OVER w AS g0
      FROM s WINDOW w AS (PARTITION BY question_id ORDER BY snapshot_date))
SELECT question_id, snapshot_date, d0 AS previous_date, title <> t0 AS title_changed, body <> b0 AS body_changed,
       list_filter(tags, lambda x: NOT list_contains(g0, x)) AS tags_added, list_filter(g0, lambda x: NOT list_contains(tags, x)) AS tags_removed,
       n - n0 AS answer_change
FROM p WHERE d0 IS NOT NULL AND (title <> t0 OR body <> b0 OR n <> n0 OR tags <> g0)
"""

SCORE_TRENDS_SQL = f"""
SELECT snapshot_date, queried_tag, count(*) AS questions, avg(score) AS mean_score,
       list_sort(list(score))[(count(*) + 1) // 2] AS median_score
FROM ({DEDUPE_QUESTION_SNAPS_SQL}) GROUP BY 1, 2
"""
