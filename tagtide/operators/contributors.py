"""Contributor analytics over the answer snapshot: community versus staff,
distinct answerers, expertise, leaderboards and retention.

Two identities are used on purpose.  Shares of answerers count distinct
display names (exact strings), as the community metric always has; expertise
and retention count user ids.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.staff import StaffRules
from tagtide.functions.time import date_lit
from tagtide.operators.common import lower_median_by_group, top_n
from tagtide.operators.snapshots import filter_tags, select_snapshot


def classify_answerers(answers: DataFrame, rules: StaffRules) -> DataFrame:
    """Every distinct non-null display name with its affiliation and the
    smallest matching staff pattern."""
    names = answers.select(F.col("owner_display_name").alias("display_name")) \
                   .where(F.col("display_name").isNotNull()).distinct()
    return names.select("display_name",
                        rules.is_community("display_name").alias("is_community"),
                        rules.matched_pattern("display_name").alias("matched_pattern"))


def _share_aggs(rules: StaffRules):
    name = F.col("owner_display_name")
    community = rules.is_community(name)
    return [F.count(F.lit(1)).alias("answers"),
            F.count_distinct(name).alias("answerers"),
            F.count_if(community).alias("community_answers"),
            F.count_distinct(F.when(community, name)).alias("community_answerers")]


def _pct(part: str, whole: str):
    return F.try_divide(F.col(part) * F.lit(100.0), F.col(whole)).cast("double")


def community_share_history(answers: DataFrame, rules: StaffRules,
                            keys=("snapshot_date", "queried_tag")) -> DataFrame:
    """Community share of answer rows and of distinct names per key group.
    Rows with a null name are dropped from every count; repeats count."""
    named = answers.where(F.col("owner_display_name").isNotNull())
    agg = named.groupBy(*keys).agg(*_share_aggs(rules))
    return agg.select(*keys, "answers", "answerers", "community_answers", "community_answerers",
                      _pct("community_answers", "answers").alias("pct_community_answers"),
                      _pct("community_answerers", "answerers").alias("pct_community_answerers"))


def community_share(answers: DataFrame, rules: StaffRules, as_of, tag: str) -> DataFrame:
    """The community share of one tag on one day; no row when it has no named answers."""
    day = filter_tags(select_snapshot(answers, as_of), [tag])
    h = community_share_history(day, rules, keys=("snapshot_date",))
    return h.select(F.col("snapshot_date").alias("date"), "pct_community_answerers",
                    "pct_community_answers", "community_answerers")


def day_shares(answers: DataFrame, rules: StaffRules, as_of) -> DataFrame:
    """The community share of every tag with answers on one day; the shares are null where
    no answer has a display name."""
    day = select_snapshot(answers, as_of)
    shares = community_share_history(day, rules, keys=("queried_tag",))
    return day.select("queried_tag").distinct().join(shares, "queried_tag", "left").select(
        "queried_tag", "pct_community_answers", "pct_community_answerers", "community_answerers")


def distinct_answerers(answers: DataFrame) -> DataFrame:
    """Distinct answerers per tag and day, by display name and by user id."""
    return (answers.groupBy("snapshot_date", "queried_tag")
                   .agg(F.count_distinct("owner_display_name").alias("by_name"),
                        F.count_distinct("owner_user_id").alias("by_id")))


def answerer_ids(answers: DataFrame, as_of, tags: Iterable[str] | None) -> DataFrame:
    """Distinct non-null user ids answering under ``tags`` on ``as_of``."""
    day = filter_tags(select_snapshot(answers, as_of), tags)
    return day.select(F.col("owner_user_id").alias("user_id")) \
              .where(F.col("user_id").isNotNull()).distinct()


def current_tag_records(user_tag_stats: DataFrame) -> DataFrame:
    """One record per (user_id, tag_name): the latest fetch, then the greatest
    answer_score, answer_count, question_count and question_score.  A grouped
    max over a struct, so repeated records combine before the shuffle."""
    pick = F.max(F.struct("fetched_at", "answer_score", "answer_count",
                          "question_count", "question_score")).alias("r")
    return (user_tag_stats.groupBy("user_id", "tag_name").agg(pick)
            .select("user_id", "tag_name", "r.answer_count", "r.answer_score",
                    "r.question_count", "r.question_score", "r.fetched_at"))


def top_tags_per_user(user_tag_stats: DataFrame, n: int = 3) -> DataFrame:
    """Each user's ``n`` strongest answer tags: answer_score desc, answer_count
    desc, tag_name asc."""
    records = current_tag_records(user_tag_stats)
    ranked = top_n(records, ["user_id"], [F.col("answer_score").desc(), F.col("answer_count").desc(),
                                          F.col("tag_name")], n)
    return ranked.select("user_id", F.col("rank").cast("int"), "tag_name", "answer_score", "answer_count")


def answerer_tag_lookup(answers: DataFrame, user_tag_stats: DataFrame, as_of,
                        tags: Iterable[str] | None) -> DataFrame:
    """Current tag records of the distinct answerers of ``tags`` on ``as_of``.
    A semi-join: users who did not answer, and answerers without records, add
    nothing."""
    users = answerer_ids(answers, as_of, tags)
    records = current_tag_records(user_tag_stats.join(users, "user_id", "left_semi"))
    return records.select("user_id", "tag_name", "answer_count", "answer_score")


def rank_counts(counts: DataFrame, key: str, count_col: str = "count",
                partition: list[str] | None = None) -> DataFrame:
    """Number rows by count descending, ties by key ascending."""
    w = Window.partitionBy(*(partition or [])).orderBy(F.col(count_col).desc(), F.col(key))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def answerer_expertise(answers: DataFrame, user_tag_stats: DataFrame, as_of,
                       tags: Iterable[str] | None, top: int = 3) -> DataFrame:
    """How many distinct answerers of ``tags`` on ``as_of`` have each site tag
    among their top ``top`` answer tags."""
    users = answerer_ids(answers, as_of, tags)
    best = top_tags_per_user(user_tag_stats.join(users, "user_id", "left_semi"), top)
    counts = best.groupBy(F.col("tag_name").alias("tag")).agg(F.count(F.lit(1)).alias("count"))
    return rank_counts(counts, "tag").select("tag", "count", "rank")


def expertise_by_tag(answers: DataFrame, user_tag_stats: DataFrame, as_of, top: int = 3) -> DataFrame:
    """answerer_expertise for every answer tag separately."""
    day = select_snapshot(answers, as_of).where(F.col("owner_user_id").isNotNull())
    pairs = day.select("queried_tag", F.col("owner_user_id").alias("user_id")).distinct()
    best = top_tags_per_user(user_tag_stats.join(pairs.select("user_id").distinct(), "user_id",
                                                 "left_semi"), top)
    counts = (pairs.join(best, "user_id", "inner")
                   .groupBy("queried_tag", F.col("tag_name").alias("tag"))
                   .agg(F.count(F.lit(1)).alias("count")))
    return rank_counts(counts, "tag", partition=["queried_tag"]).select(
        "queried_tag", "tag", "count", "rank")


def answerer_leaderboard(answers: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Top ``n`` users per tag on ``as_of`` by distinct answers, ties by user id."""
    day = select_snapshot(answers, as_of).where(F.col("owner_user_id").isNotNull())
    per_user = (day.groupBy("queried_tag", "owner_user_id")
                   .agg(F.count_distinct("answer_id").alias("answers"),
                        F.max("owner_display_name").alias("display_name")))
    ranked = top_n(per_user, ["queried_tag"], [F.col("answers").desc(), F.col("owner_user_id")], n)
    return ranked.select("queried_tag", F.col("rank").cast("int"), "owner_user_id",
                         "display_name", "answers")


def staff_answer_coverage(answers: DataFrame, rules: StaffRules) -> DataFrame:
    """Share of answered questions per tag and day having at least one staff answer."""
    staff = F.coalesce(rules.is_staff("owner_display_name"), F.lit(False))
    agg = (answers.groupBy("snapshot_date", "queried_tag")
                  .agg(F.count_distinct("question_id").alias("answered_questions"),
                       F.count_distinct(F.when(staff, F.col("question_id"))).alias("staff_questions")))
    return agg.select("snapshot_date", "queried_tag", "answered_questions", "staff_questions",
                      _pct("staff_questions", "answered_questions").alias("staff_pct"))


def display_name_collisions(answers: DataFrame) -> DataFrame:
    """Display names used by at least two user ids, with the answers written under them."""
    named = answers.where(F.col("owner_display_name").isNotNull() & F.col("owner_user_id").isNotNull())
    agg = (named.groupBy(F.col("owner_display_name").alias("display_name"))
                .agg(F.count_distinct("owner_user_id").alias("user_ids"),
                     F.count_distinct("answer_id").alias("answers")))
    return agg.where(F.col("user_ids") >= 2)


def staff_rule_hits(answers: DataFrame, rules_table: DataFrame, rules: StaffRules) -> DataFrame:
    """Per staff rule, distinct matching names and distinct answers under them.

    Each answer row is expanded only into the rules it matches (most match
    none), then counted per rule; rules matching nothing still get a row.
    """
    name = F.col("owner_display_name")
    hits = F.filter(F.array(*[F.when(rules.rule_matches(p, k, name), F.lit(p))
                              for p, k in rules.patterns()]), lambda x: x.isNotNull())
    matched = (answers.where(name.isNotNull())
                      .select(F.explode(hits).alias("pattern"), name.alias("name"), "answer_id"))
    counts = matched.groupBy("pattern").agg(F.count_distinct("name").alias("names"),
                                            F.count_distinct("answer_id").alias("answers"))
    return (rules_table.select("pattern", "rule_kind").join(counts, "pattern", "left")
                       .select("pattern", "rule_kind",
                               F.coalesce("names", F.lit(0)).cast("bigint").alias("names"),
                               F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers")))


def accepted_rate_by_affiliation(answers: DataFrame, rules: StaffRules, as_of) -> DataFrame:
    """Per tag and affiliation on ``as_of``: distinct answers, distinct accepted
    answers and the acceptance percentage."""
    day = select_snapshot(answers, as_of).where(F.col("owner_display_name").isNotNull())
    labeled = day.withColumn("affiliation", F.when(rules.is_staff("owner_display_name"),
                                                   F.lit("staff")).otherwise(F.lit("community")))
    agg = (labeled.groupBy("queried_tag", "affiliation")
                  .agg(F.count_distinct("answer_id").alias("answers"),
                       F.count_distinct(F.when(F.col("is_accepted"), F.col("answer_id"))).alias("accepted")))
    return agg.select("queried_tag", "affiliation", "answers", "accepted",
                      _pct("accepted", "answers").alias("accepted_pct"))


def _user_days(answers: DataFrame) -> DataFrame:
    return answers.where(F.col("owner_user_id").isNotNull()) \
                  .select("snapshot_date", F.col("owner_user_id").alias("user_id")).distinct()


def new_answerers_per_day(answers: DataFrame) -> DataFrame:
    """Distinct answerers per day and how many of them are seen for the first time."""
    days = _user_days(answers)
    per_day = days.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("answerers"))
    first = (days.groupBy("user_id").agg(F.min("snapshot_date").alias("snapshot_date"))
                 .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("first_time")))
    return (per_day.join(first, "snapshot_date", "left")
                   .select("snapshot_date", "answerers",
                           F.coalesce("first_time", F.lit(0)).cast("bigint").alias("first_time")))


def answerer_weekly_retention(answers: DataFrame, start) -> DataFrame:
    """Weekly cohorts of answerers (week 0 starts at ``start``) and how many of
    each cohort answer in each later week."""
    weeks = (_user_days(answers)
             .select("user_id", F.floor(F.datediff("snapshot_date", date_lit(start)) / 7)
                     .cast("int").alias("week")).distinct())
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    return (weeks.join(cohorts, "user_id")
                 .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("users"))
                 .select("cohort_week", "week", "users"))


def approx_distinct_answerers(answers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct user ids per tag and day.  Its state is
    a fixed-size sketch per group, so cost does not grow with distinct users."""
    return (answers.groupBy("snapshot_date", "queried_tag")
                   .agg(F.approx_count_distinct("owner_user_id", rsd).cast("double")
                        .alias("approx_answerers")))


def answer_latency(questions: DataFrame, answers: DataFrame, tags: Iterable[str],
                   start, end) -> DataFrame:
    """Per tag: questions created in [start, end], how many got an answer, and
    the median hours to the first answer (the ceil(n/2)-th smallest)."""
    from tagtide.functions.time import utc_date

    created = filter_tags(questions, tags).where(
        utc_date("creation_date").between(date_lit(start), date_lit(end)))
    qs = created.groupBy("queried_tag", "question_id").agg(F.min("creation_date").alias("created"))
    first = answers.groupBy("question_id").agg(F.min("creation_date").alias("first_answer"))
    joined = qs.join(first, "question_id", "left").withColumn(
        "hours", (F.unix_micros("first_answer") - F.unix_micros("created")) / F.lit(3.6e9))
    counts = (joined.groupBy("queried_tag")
                    .agg(F.count(F.lit(1)).alias("questions"), F.count("first_answer").alias("answered")))
    medians = lower_median_by_group(joined, ["queried_tag"], "hours", out="median_hours")
    return counts.join(medians, "queried_tag", "left").select(
        "queried_tag", "questions", "answered", F.col("median_hours").cast("double"))


def top_answerer_share(answers: DataFrame) -> DataFrame:
    """How concentrated answering is: per tag and day, the distinct answers,
    the busiest user (most distinct answers, lowest id on ties), that user's
    answers and their percentage of the tag-day's answers by known users."""
    known = answers.where(F.col("owner_user_id").isNotNull())
    per_user = (known.groupBy("snapshot_date", "queried_tag", "owner_user_id")
                     .agg(F.count_distinct("answer_id").alias("user_answers")))
    top = top_n(per_user, ["snapshot_date", "queried_tag"],
                [F.col("user_answers").desc(), F.col("owner_user_id")], 1).drop("rank")
    totals = (known.groupBy("snapshot_date", "queried_tag")
                   .agg(F.count_distinct("answer_id").alias("answers")))
    return (totals.join(top, ["snapshot_date", "queried_tag"])
                  .select("snapshot_date", "queried_tag", "answers",
                          F.col("owner_user_id").alias("top_user_id"), F.col("user_answers").alias("top_answers"),
                          _pct("user_answers", "answers").alias("top_share_pct")))


def answer_latency_by_affiliation(questions: DataFrame, answers: DataFrame, rules: StaffRules,
                                  tags: Iterable[str], start, end) -> DataFrame:
    """Per answer tag and affiliation (staff, community): questions created in
    [start, end], how many got an answer from that side, and the median hours
    to that side's first answer (the ceil(n/2)-th smallest).  Answers without
    a display name have no affiliation and are left out."""
    from tagtide.functions.time import utc_date

    created = filter_tags(questions, tags).where(
        utc_date("creation_date").between(date_lit(start), date_lit(end)))
    qs = created.groupBy("queried_tag", "question_id").agg(F.min("creation_date").alias("created"))
    named = answers.where(F.col("owner_display_name").isNotNull()).withColumn(
        "affiliation", F.when(rules.is_staff("owner_display_name"), F.lit("staff")).otherwise(F.lit("community")))
    first = named.groupBy("question_id", "affiliation").agg(F.min("creation_date").alias("first_answer"))
    hours = (qs.join(first, "question_id")
               .select("queried_tag", "affiliation",
                       ((F.unix_micros("first_answer") - F.unix_micros("created")) / F.lit(3.6e9)).alias("hours")))
    grid = (qs.groupBy("queried_tag").agg(F.count(F.lit(1)).alias("questions"))
              .withColumn("affiliation", F.explode(F.array(F.lit("community"), F.lit("staff")))))
    answered = hours.groupBy("queried_tag", "affiliation").agg(F.count(F.lit(1)).alias("answered"))
    medians = lower_median_by_group(hours, ["queried_tag", "affiliation"], "hours", out="median_hours")
    return (grid.join(answered, ["queried_tag", "affiliation"], "left")
                .join(medians, ["queried_tag", "affiliation"], "left")
                .select("queried_tag", "affiliation", "questions",
                        F.coalesce("answered", F.lit(0)).cast("bigint").alias("answered"),
                        F.col("median_hours").cast("double")))


def _scored(candidates: DataFrame, records: DataFrame) -> DataFrame:
    """fit and matched_tags of (tags, user_id) pairs: all records of the user in those tags."""
    wanted = candidates.select("tags", "user_id", F.explode("tags").alias("tag_name"))
    return wanted.join(records, ["user_id", "tag_name"]).groupBy("tags", "user_id").agg(
        F.sum("answer_score").alias("fit"), F.count("*").alias("matched_tags")).where("fit > 0")


def best_users_for_tags(tag_sets: DataFrame, records: DataFrame, n: int) -> DataFrame:
    """The ``n`` users with the highest sum of scores over each set of tags (``tags``), ties
    to the smaller id: tags, rank, user_id, fit and matched_tags.

    The best users of the single tags give each set an n-th best sum.  To reach it, a user
    needs at least an equal share of it from one tag, so only records above that share are
    looked up and only their users are added up."""
    order = [F.desc("fit"), F.col("user_id")]
    wanted = tag_sets.select("tags", F.explode("tags").alias("tag_name"))
    positive = records.where("answer_score > 0")
    leaders = top_n(positive, ["tag_name"], [F.desc("answer_score"), F.col("user_id")], n).select("tag_name", "user_id")
    first = top_n(_scored(wanted.join(leaders, "tag_name").select("tags", "user_id").distinct(), records), ["tags"], order, n)
    reached = first.groupBy("tags").agg(F.when(F.count("*") == n, F.min("fit")).alias("reached"))
    share = F.coalesce("reached", F.lit(1)) / F.size("tags")
    possible = (wanted.join(reached, "tags", "left").withColumn("share", share)
                      .join(positive, "tag_name").where(F.col("answer_score") >= F.col("share")).select("tags", "user_id").distinct())
    return top_n(_scored(possible, records), ["tags"], order, n).select("tags", "rank", "user_id", "fit", "matched_tags")


def suggest_answerers(questions: DataFrame, records: DataFrame, as_of, n: int = 3) -> DataFrame:
    """The ``n`` users whose answer scores fit the tags of each unanswered question best,
    its asker left out.  Questions with the same tags share one search."""
    loads = select_snapshot(questions, as_of).groupBy("question_id", "loaded_at").agg(
        F.max("answer_count").alias("answers"), F.collect_set("owner_user_id").alias("askers"), F.flatten(F.collect_set("tags")).alias("tags"))
    tags = F.array_sort(F.array_distinct(F.array_compact(F.max_by("tags", "loaded_at"))))
    open_questions = loads.groupBy("question_id").agg(
        F.max("answers").alias("answers"), F.array_distinct(F.flatten(F.collect_list("askers"))).alias("askers"), tags.alias("tags")).where("answers = 0")
    most_askers = open_questions.agg(F.max(F.size("askers"))).first()[0] or 0
    best = best_users_for_tags(open_questions.select("tags").distinct(), records, n + most_askers)
    lists = best.groupBy("tags").agg(F.sort_array(F.collect_list(F.struct("rank", "user_id", "fit", "matched_tags"))).alias("best"))
    others = F.filter("best", lambda b: ~F.array_contains("askers", b["user_id"]))
    return (open_questions.join(lists, "tags").select("question_id", F.posexplode(F.slice(others, 1, n)).alias("at", "b"))
                          .select("question_id", (F.col("at") + 1).cast("int").alias("rank"), "b.user_id", "b.fit", "b.matched_tags"))


def topic_support(questions: DataFrame, answers: DataFrame, topics: DataFrame, rules: StaffRules, as_of) -> DataFrame:
    """Who answers the questions of each topic, and the median hours to the first answer.

    Questions are those listed on ``as_of`` under a tag whose answers are collected; their
    topic is that of their latest title (``topics`` has title and cluster).  Each counts as
    answered by staff, else by the community, else as unanswered; answers of any day count.
    """
    tags = answers.select("queried_tag").distinct().withColumn("collected", F.lit(True))
    listed = (select_snapshot(questions, as_of).select("question_id", "queried_tag", "loaded_at", "title")
              .join(tags, "queried_tag", "left").groupBy("question_id")
              .agg(F.max(F.struct("loaded_at", "title"))["title"].alias("title"), F.max("collected").alias("collected"))
              .where("collected"))
    created = questions.groupBy("question_id").agg(F.min("creation_date").alias("created"))
    replies = answers.groupBy("question_id").agg(
        F.min("creation_date").alias("first_answer"),
        F.max(F.coalesce(rules.is_staff("owner_display_name"), F.lit(False))).alias("by_staff"))
    states = (listed.join(topics, "title").join(created, "question_id").join(replies, "question_id", "left")
              .select("cluster", "by_staff",
                      ((F.unix_micros("first_answer") - F.unix_micros("created")) / F.lit(3.6e9)).alias("hours")))
    counts = states.groupBy("cluster").agg(
        F.count("*").alias("questions"), F.count_if("by_staff").alias("staff_answered"),
        F.count_if(~F.col("by_staff")).alias("community_only"), F.count_if(F.col("by_staff").isNull()).alias("unanswered"))
    return counts.join(lower_median_by_group(states, ["cluster"], "hours", out="median_hours"), "cluster", "left")
