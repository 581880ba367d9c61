"""Influence of users in the network of who answers whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.session import ensure_checkpoint_dir

#: Share of a user's influence that passes on to those who answer them.
DAMPING = 0.85
#: Rounds between two cuts of the lineage.
ROUNDS = 10


def answer_links(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """asker, answerer and weight: the distinct questions of one that the other answered.
    Rows without a user id and answers to one's own questions make no link."""
    def users(posts: DataFrame, name: str) -> DataFrame:
        known = posts.where(F.col("owner_user_id").isNotNull())
        return known.select("question_id", F.col("owner_user_id").alias(name)).distinct()

    return (users(questions, "asker").join(users(answers, "answerer"), "question_id")
            .where("asker <> answerer").groupBy("asker", "answerer").agg(F.count("*").alias("weight")))


def answerer_influence(links: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Per user with a link: user_id, influence (adds up to 1) and askers_helped.

    This is weighted PageRank from askers to answerers.  Influence that is spread
    evenly, by users whom nobody answers too, is the same for every user.  So scores are
    summed up from 1 per user plus what arrives over 1, 2, 3... links, and scaled at the end.
    Each round passes on at most ``DAMPING`` of the last one's gain; that bounds
    what is still missing, and rounds end when it is below ``tolerance`` of any score.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    links = links.checkpoint()
    users = links.select(F.explode(F.array("asker", "answerer")).alias("user_id")).distinct()
    totals = links.groupBy("asker").agg(F.sum("weight").alias("total"))
    passed = links.join(totals, "asker").select(
        F.col("asker").alias("source"), F.col("answerer").alias("user_id"),
        (F.lit(DAMPING) * F.col("weight") / F.col("total")).alias("share"), F.lit(0.0).alias("own"))
    # A row from each user to themselves carries the score so far into the next round.
    kept = users.select(F.col("user_id").alias("source"), "user_id", F.lit(0.0).alias("share"), F.lit(1.0).alias("own"))
    steps = passed.unionByName(kept).repartition("source").checkpoint()

    state = users.select("user_id", F.lit(1.0).alias("score"), F.lit(1.0).alias("gain"))
    missing = tolerance + 1
    while missing > tolerance:
        for _ in range(ROUNDS):
            arriving = F.col("share") * F.col("gain")
            state = (steps.join(state.withColumnRenamed("user_id", "source"), "source").groupBy("user_id")
                     .agg(F.sum(F.col("own") * F.col("score") + arriving).alias("score"), F.sum(arriving).alias("gain")))
        state = state.checkpoint()
        gain, total = state.agg(F.sum("gain"), F.sum("score")).first()
        missing = (gain or 0.0) * DAMPING / (1 - DAMPING)

    helped = links.groupBy(F.col("answerer").alias("user_id")).agg(F.count("*").alias("askers_helped"))
    return state.join(helped, "user_id", "left").select(
        "user_id", (F.col("score") / F.lit(total)).alias("influence"),
        F.coalesce("askers_helped", F.lit(0)).cast("bigint").alias("askers_helped"))
