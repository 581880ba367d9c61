"""Contributor jobs over the answer snapshot and the fetched user tag records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.functions.time import as_date
from tagtide.operators import contributors as ops
from tagtide.operators.influence import answer_links, answerer_influence
from tagtide.plans import watch
from tagtide.plans.context import JobContext
from tagtide.sources import tables as t
from tagtide.sources.current import merge_by_key
from tagtide.sources.store import Store, read_stored, write_partitions

COMMUNITY_SHARE = "community_share"
USER_TAG_CURRENT = "user_tag_current"

COMMUNITY_SHARE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("pct_community_answerers", T.DoubleType()),
    T.StructField("pct_community_answers", T.DoubleType()),
    T.StructField("community_answerers", T.LongType())])


def write_community_share(spark: SparkSession, store: Store, rows: DataFrame, as_of,
                          tag: str = watch.COMMUNITY_TAG) -> DataFrame:
    """Replace the row of a tag and day in the community share table."""
    path = f"{store.path(COMMUNITY_SHARE)}/tag={tag}"
    write_partitions(spark, rows.select(*COMMUNITY_SHARE_SCHEMA.fieldNames()), path, ["date"],
                     known_values=[as_date(as_of)])
    return read_stored(spark, path, COMMUNITY_SHARE_SCHEMA).where(F.col("date") == as_date(as_of))


def community_share_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END,
                        tag: str = watch.COMMUNITY_TAG, store: Store | None = None) -> DataFrame:
    """Community share of one tag's answers and answerer names on one day,
    appended to the community share table (a re-run replaces that tag's day)."""
    ctx = JobContext(spark, root, store)
    rows = ops.community_share(ctx.answers, ctx.staff_rules, as_of, tag)
    return write_community_share(spark, ctx.store, rows, as_of, tag)


def community_share_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Community share of answers and of distinct answerer names for every tag and day."""
    ctx = JobContext(spark, root)
    return ops.community_share_history(ctx.answers, ctx.staff_rules)


def classify_answerers_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct answerer display name labelled staff or community, with the rule that matched."""
    ctx = JobContext(spark, root)
    return ops.classify_answerers(ctx.answers, ctx.staff_rules)


def distinct_answerers_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct answerers per tag and day, by display name and by user id."""
    return ops.distinct_answerers(JobContext(spark, root).answers)


def answerer_expertise_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END,
                           tags=tuple(watch.EXPERTISE_TAGS), top: int = 3) -> DataFrame:
    """How many answerers of the chosen tags on one day have each site tag among their top three."""
    ctx = JobContext(spark, root)
    return ops.answerer_expertise(ctx.answers, ctx.user_tag_stats, as_of, list(tags), top)


def expertise_by_tag_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END) -> DataFrame:
    """The same expertise count for every answer tag separately, ranked within the tag."""
    ctx = JobContext(spark, root)
    return ops.expertise_by_tag(ctx.answers, ctx.user_tag_stats, as_of)


def top_tags_per_user_job(spark: SparkSession, root: str) -> DataFrame:
    """Each user's three strongest answer tags from the latest fetched tag records."""
    return ops.top_tags_per_user(JobContext(spark, root).user_tag_stats)


def answerer_tag_lookup_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END,
                            tags=tuple(watch.EXPERTISE_TAGS)) -> DataFrame:
    """Current tag records of the distinct answerers of the chosen tags on one day."""
    ctx = JobContext(spark, root)
    return ops.answerer_tag_lookup(ctx.answers, ctx.user_tag_stats, as_of, list(tags))


def answerer_leaderboard_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END) -> DataFrame:
    """Top ten answerers per tag on one day by distinct answers."""
    return ops.answerer_leaderboard(JobContext(spark, root).answers, as_of)


def staff_answer_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and day, the share of answered questions with at least one staff answer."""
    ctx = JobContext(spark, root)
    return ops.staff_answer_coverage(ctx.answers, ctx.staff_rules)


def display_name_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Display names used by several user ids, which distort counting answerers by name."""
    return ops.display_name_collisions(JobContext(spark, root).answers)


def staff_rule_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """How many names and answers each staff rule matches, including rules that match nothing."""
    ctx = JobContext(spark, root)
    return ops.staff_rule_hits(ctx.answers, ctx.table(t.STAFF_RULES), ctx.staff_rules)


def accepted_rate_by_affiliation_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END) -> DataFrame:
    """Per tag on one day, how often staff and community answers are accepted."""
    ctx = JobContext(spark, root)
    return ops.accepted_rate_by_affiliation(ctx.answers, ctx.staff_rules, as_of)


def new_answerers_per_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily answerers and how many of them answer for the first time."""
    return ops.new_answerers_per_day(JobContext(spark, root).answers)


def answerer_weekly_retention_job(spark: SparkSession, root: str, start=watch.HISTORY_START) -> DataFrame:
    """Weekly cohorts of answerers and how many answer again in later weeks."""
    return ops.answerer_weekly_retention(JobContext(spark, root).answers, start)


def approx_distinct_answerers_job(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct answerer ids per tag and day, for very large histories."""
    return ops.approx_distinct_answerers(JobContext(spark, root).answers)


def answer_latency_job(spark: SparkSession, root: str, tags=tuple(watch.ANSWER_TAGS),
                       start=watch.HISTORY_START, end=watch.HISTORY_END) -> DataFrame:
    """Per answer tag: questions created in the window, how many got answered,
    and the median hours to the first answer."""
    ctx = JobContext(spark, root)
    return ops.answer_latency(ctx.questions, ctx.answers, list(tags), start, end)


def latest_user_tag_stats_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Upsert the fetched user tag records into the current user tag table,
    one record per (user_id, tag_name)."""
    ctx = JobContext(spark, root, store)
    incoming = ctx.user_tag_stats.select(*t.USER_TAG_STATS_SCHEMA.fieldNames())
    return merge_by_key(spark, incoming, ctx.store.path(USER_TAG_CURRENT), t.USER_TAG_STATS_SCHEMA,
                        ["user_id", "tag_name"], lambda both: ops.current_tag_records(both.drop("_is_new")))


def top_answerer_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of each tag-day's answers written by its busiest answerer."""
    return ops.top_answerer_share(JobContext(spark, root).answers)


def answer_latency_by_affiliation_job(spark: SparkSession, root: str, tags=tuple(watch.ANSWER_TAGS),
                                      start=watch.HISTORY_START, end=watch.HISTORY_END) -> DataFrame:
    """Per answer tag, how fast staff and community each give a question its
    first answer: questions created in the window, answered, median hours."""
    ctx = JobContext(spark, root)
    return ops.answer_latency_by_affiliation(ctx.questions, ctx.answers, ctx.staff_rules, list(tags), start, end)


def answerer_influence_job(spark: SparkSession, root: str) -> DataFrame:
    """Users scored by whom they answer: help for people who answer others counts more."""
    ctx = JobContext(spark, root)
    return answerer_influence(answer_links(ctx.questions, ctx.answers))


def suggest_answerers_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END, n: int = 3) -> DataFrame:
    """For every question still without an answer, the users whose record fits its tags best."""
    ctx = JobContext(spark, root)
    return ops.suggest_answerers(ctx.questions, ops.current_tag_records(ctx.user_tag_stats), as_of, n)


# Reference SQL (DuckDB) stating what the jobs above return.

_STAFF = """(owner_display_name IN (SELECT pattern FROM staff_rules WHERE rule_kind = 'name')
   OR EXISTS (SELECT 1 FROM staff_rules r WHERE r.rule_kind = 'marker'
              AND contains(owner_display_name, r.pattern)))"""

COMMUNITY_SHARE_SQL = f"""
WITH a AS (SELECT owner_display_name, NOT {_STAFF} AS comm FROM answer_snaps
           WHERE snapshot_date = DATE '2026-12-13' AND queried_tag = 'lumen-js'
             AND owner_display_name IS NOT NULL)
SELECT DATE '2026-12-13' AS date,
       CAST(100.0 AS DOUBLE) * count(DISTINCT CASE WHEN comm THEN owner_display_name END) / count(DISTINCT owner_display_name)
         AS pct_community_answerers,
       CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE comm) / count(*) AS pct_community_answers,
       CAST(count(DISTINCT CASE WHEN comm THEN owner_display_name END) AS BIGINT) AS community_answerers
FROM a HAVING count(*) > 0
"""

COMMUNITY_SHARE_HISTORY_SQL = f"""
WITH a AS (SELECT snapshot_date, queried_tag, owner_display_name, NOT {_STAFF} AS comm
           FROM answer_snaps WHERE owner_display_name IS NOT NULL)
SELECT snapshot_date, queried_tag, CAST(count(*) AS BIGINT) AS answers,
       CAST(count(DISTINCT owner_display_name) AS BIGINT) AS answerers,
       CAST(count(*) FILTER (WHERE comm) AS BIGINT) AS community_answers,
       CAST(count(DISTINCT CASE WHEN comm THEN owner_display_name END) AS BIGINT) AS community_answerers,
       CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE comm) / count(*) AS pct_community_answers,
       CAST(100.0 AS DOUBLE) * count(DISTINCT CASE WHEN comm THEN owner_display_name END) / count(DISTINCT owner_display_name)
         AS pct_community_answerers
FROM a GROUP BY 1, 2
"""

CLASSIFY_ANSWERERS_SQL = """
WITH n AS (SELECT DISTINCT owner_display_name AS display_name FROM answer_snaps
           WHERE owner_display_name IS NOT NULL),
     m AS (SELECT n.display_name, min(r.pattern) AS matched_pattern FROM n JOIN staff_rules r
           ON (r.rule_kind = 'name' AND n.display_name = r.pattern)
           OR (r.rule_kind = 'marker' AND contains(n.display_name, r.pattern)) GROUP BY 1)
SELECT n.display_name, m.matched_pattern IS NULL AS is_community, m.matched_pattern
FROM n LEFT JOIN m USING (display_name)
"""

DISTINCT_ANSWERERS_SQL = """
SELECT snapshot_date, queried_tag, CAST(count(DISTINCT owner_display_name) AS BIGINT) AS by_name,
       CAST(count(DISTINCT owner_user_id) AS BIGINT) AS by_id
FROM answer_snaps GROUP BY 1, 2
"""

_CURRENT_RECORDS = """
recs AS (SELECT user_id, tag_name, answer_count, answer_score, question_count, question_score, fetched_at
         FROM (SELECT *, row_number() OVER (PARTITION BY user_id, tag_name
               ORDER BY fetched_at DESC, answer_score DESC, answer_count DESC,
                        question_count DESC, question_score DESC) AS rn FROM user_tag_stats) WHERE rn = 1)"""

_TOP3 = _CURRENT_RECORDS + """,
top3 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
         ORDER BY answer_score DESC, answer_count DESC, tag_name) AS rnk FROM recs) WHERE rnk <= 3)"""

ANSWERER_EXPERTISE_SQL = "WITH " + _TOP3 + """,
users AS (SELECT DISTINCT owner_user_id AS user_id FROM answer_snaps
          WHERE snapshot_date = DATE '2026-12-13' AND owner_user_id IS NOT NULL
            AND queried_tag IN ('mail-addin', 'mail-web-addins', 'sheet-addins', 'writer-addins')),
c AS (SELECT tag_name AS tag, count(*) AS count FROM top3 JOIN users USING (user_id) GROUP BY 1)
SELECT tag, CAST(count AS BIGINT) AS count,
       CAST(row_number() OVER (ORDER BY count DESC, tag) AS INTEGER) AS rank FROM c
"""

EXPERTISE_BY_TAG_SQL = "WITH " + _TOP3 + """,
users AS (SELECT DISTINCT queried_tag, owner_user_id AS user_id FROM answer_snaps
          WHERE snapshot_date = DATE '2026-12-13' AND owner_user_id IS NOT NULL),
c AS (SELECT queried_tag, tag_name AS tag, count(*) AS count FROM top3 JOIN users USING (user_id) GROUP BY 1, 2)
SELECT queried_tag, tag, CAST(count AS BIGINT) AS count,
       CAST(row_number() OVER (PARTITION BY queried_tag ORDER BY count DESC, tag) AS INTEGER) AS rank FROM c
"""

TOP_TAGS_PER_USER_SQL = "WITH " + _TOP3 + """
SELECT user_id, CAST(rnk AS INTEGER) AS rank, tag_name, answer_score, answer_count FROM top3
"""

ANSWERER_TAG_LOOKUP_SQL = "WITH " + _CURRENT_RECORDS + """,
users AS (SELECT DISTINCT owner_user_id AS user_id FROM answer_snaps
          WHERE snapshot_date = DATE '2026-12-13' AND owner_user_id IS NOT NULL
            AND queried_tag IN ('mail-addin', 'mail-web-addins', 'sheet-addins', 'writer-addins'))
SELECT user_id, tag_name, answer_count, answer_score FROM recs JOIN users USING (user_id)
"""

LATEST_USER_TAG_STATS_SQL = "WITH " + _CURRENT_RECORDS + " SELECT * FROM recs"

ANSWERER_LEADERBOARD_SQL = """
WITH u AS (SELECT queried_tag, owner_user_id, count(DISTINCT answer_id) AS answers,
                  max(owner_display_name) AS display_name
           FROM answer_snaps WHERE snapshot_date = DATE '2026-12-13' AND owner_user_id IS NOT NULL
           GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY queried_tag ORDER BY answers DESC, owner_user_id) AS rank FROM u)
SELECT queried_tag, CAST(rank AS INTEGER) AS rank, owner_user_id, display_name,
       CAST(answers AS BIGINT) AS answers FROM r WHERE rank <= 10
"""

STAFF_ANSWER_COVERAGE_SQL = f"""
WITH a AS (SELECT snapshot_date, queried_tag, question_id,
                  coalesce(owner_display_name IS NOT NULL AND {_STAFF}, false) AS staff FROM answer_snaps)
SELECT snapshot_date, queried_tag, CAST(count(DISTINCT question_id) AS BIGINT) AS answered_questions,
       CAST(count(DISTINCT CASE WHEN staff THEN question_id END) AS BIGINT) AS staff_questions,
       CAST(100.0 AS DOUBLE) * count(DISTINCT CASE WHEN staff THEN question_id END) / count(DISTINCT question_id) AS staff_pct
FROM a GROUP BY 1, 2
"""

DISPLAY_NAME_COLLISIONS_SQL = """
SELECT owner_display_name AS display_name, CAST(count(DISTINCT owner_user_id) AS BIGINT) AS user_ids,
       CAST(count(DISTINCT answer_id) AS BIGINT) AS answers
FROM answer_snaps WHERE owner_display_name IS NOT NULL AND owner_user_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT owner_user_id) >= 2
"""

STAFF_RULE_HITS_SQL = """
SELECT r.pattern, r.rule_kind, CAST(count(DISTINCT a.owner_display_name) AS BIGINT) AS names,
       CAST(count(DISTINCT a.answer_id) AS BIGINT) AS answers
FROM staff_rules r LEFT JOIN answer_snaps a
  ON (r.rule_kind = 'name' AND a.owner_display_name = r.pattern)
  OR (r.rule_kind = 'marker' AND contains(a.owner_display_name, r.pattern))
GROUP BY 1, 2
"""

ACCEPTED_RATE_BY_AFFILIATION_SQL = f"""
WITH a AS (SELECT queried_tag, answer_id, is_accepted,
                  CASE WHEN {_STAFF} THEN 'staff' ELSE 'community' END AS affiliation
           FROM answer_snaps WHERE snapshot_date = DATE '2026-12-13' AND owner_display_name IS NOT NULL)
SELECT queried_tag, affiliation, CAST(count(DISTINCT answer_id) AS BIGINT) AS answers,
       CAST(count(DISTINCT CASE WHEN is_accepted THEN answer_id END) AS BIGINT) AS accepted,
       CAST(100.0 AS DOUBLE) * count(DISTINCT CASE WHEN is_accepted THEN answer_id END) / count(DISTINCT answer_id) AS accepted_pct
FROM a GROUP BY 1, 2
"""

NEW_ANSWERERS_PER_DAY_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date, owner_user_id FROM answer_snaps WHERE owner_user_id IS NOT NULL),
     f AS (SELECT owner_user_id, min(snapshot_date) AS first_day FROM d GROUP BY 1)
SELECT d.snapshot_date, CAST(count(*) AS BIGINT) AS answerers,
       CAST(count(*) FILTER (WHERE f.first_day = d.snapshot_date) AS BIGINT) AS first_time
FROM d JOIN f USING (owner_user_id) GROUP BY 1
"""

ANSWERER_WEEKLY_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT owner_user_id, CAST(floor((snapshot_date - DATE '2026-11-16') / 7) AS INTEGER) AS week
           FROM answer_snaps WHERE owner_user_id IS NOT NULL),
     c AS (SELECT owner_user_id, min(week) AS cohort_week FROM w GROUP BY 1)
SELECT cohort_week, week, CAST(count(DISTINCT owner_user_id) AS BIGINT) AS users
FROM w JOIN c USING (owner_user_id) GROUP BY 1, 2
"""

ANSWER_LATENCY_SQL = """
WITH q AS (SELECT queried_tag, question_id, min(creation_date) AS created FROM question_snaps
           WHERE queried_tag IN ('sheet-addins', 'writer-addins', 'mail-addin', 'deck-addins',
                                 'mail-web-addins', 'lumen-js', 'writer-web-addins')
             AND CAST(creation_date AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-11-16' AND DATE '2026-12-13'
           GROUP BY 1, 2),
     f AS (SELECT question_id, min(creation_date) AS first_answer FROM answer_snaps GROUP BY 1),
     j AS (SELECT q.queried_tag, (epoch_us(f.first_answer) - epoch_us(q.created)) / 3.6e9 AS hours
           FROM q LEFT JOIN f USING (question_id))
SELECT queried_tag, CAST(count(*) AS BIGINT) AS questions, CAST(count(hours) AS BIGINT) AS answered,
       CAST(quantile_disc(hours, 0.5) AS DOUBLE) AS median_hours
FROM j GROUP BY 1
"""

TOP_ANSWERER_SHARE_SQL = """
WITH k AS (SELECT * FROM answer_snaps WHERE owner_user_id IS NOT NULL),
u AS (SELECT snapshot_date, queried_tag, owner_user_id, count(DISTINCT answer_id) AS n FROM k GROUP BY 1, 2, 3),
t AS (SELECT snapshot_date, queried_tag, count(DISTINCT answer_id) AS answers FROM k GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date, queried_tag ORDER BY n DESC, owner_user_id) AS r FROM u)
SELECT t.snapshot_date, t.queried_tag, CAST(t.answers AS BIGINT) AS answers, b.owner_user_id AS top_user_id,
       CAST(b.n AS BIGINT) AS top_answers, CAST(100.0 AS DOUBLE) * b.n / t.answers AS top_share_pct
FROM t JOIN b ON b.snapshot_date = t.snapshot_date AND b.queried_tag = t.queried_tag AND b.r = 1
"""

ANSWER_LATENCY_BY_AFFILIATION_SQL = f"""
WITH q AS (SELECT queried_tag, question_id, min(creation_date) AS created FROM question_snaps
           WHERE queried_tag IN ('sheet-addins', 'writer-addins', 'mail-addin', 'deck-addins',
                                 'mail-web-addins', 'lumen-js', 'writer-web-addins')
             AND CAST(creation_date AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-11-16' AND DATE '2026-12-13'
           GROUP BY 1, 2),
a AS (SELECT question_id, CASE WHEN {_STAFF} THEN 'staff' ELSE 'community' END AS affiliation, creation_date
      FROM answer_snaps WHERE owner_display_name IS NOT NULL),
f AS (SELECT question_id, affiliation, min(creation_date) AS first_answer FROM a GROUP BY 1, 2),
h AS (SELECT q.queried_tag, f.affiliation, (epoch_us(f.first_answer) - epoch_us(q.created)) / 3.6e9 AS hours
      FROM q JOIN f USING (question_id)),
g AS (SELECT queried_tag, count(*) AS questions, unnest(['community', 'staff']) AS affiliation FROM q GROUP BY 1)
SELECT g.queried_tag, g.affiliation, CAST(g.questions AS BIGINT) AS questions,
       CAST(count(h.hours) AS BIGINT) AS answered, CAST(quantile_disc(h.hours, 0.5) AS DOUBLE) AS median_hours
FROM g LEFT JOIN h ON h.queried_tag = g.queried_tag AND h.affiliation = g.affiliation
GROUP BY 1, 2, 3
"""

SUGGEST_ANSWERERS_SQL = f"""
WITH r AS (SELECT *, max(loaded_at) OVER (PARTITION BY question_id) AS latest FROM question_snaps WHERE snapshot_date = DATE '2026-12-13'),
q AS (SELECT question_id, list(DISTINCT owner_user_id) AS askers, list_distinct(flatten(list(tags) FILTER (loaded_at = latest))) AS tags
      FROM r GROUP BY 1 HAVING max(answer_count) = 0),
f AS (SELECT question_id, user_id, sum(answer_score) AS fit, count(*) AS matched_tags
      FROM q JOIN ({LATEST_USER_TAG_STATS_SQL}) u ON list_contains(q.tags, u.tag_name)
      WHERE NOT coalesce(list_contains(askers, user_id), false) GROUP BY 1, 2 HAVING sum(answer_score) > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY fit DESC, user_id) AS rank FROM f)
SELECT question_id, CAST(rank AS INTEGER) AS rank, user_id, CAST(fit AS BIGINT) AS fit, matched_tags FROM k WHERE rank <= 3
"""
