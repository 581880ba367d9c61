"""How document filters interact: what each removes in every order of applying them.

A document leaves at the first filter it fails, so all orders that begin with the same
filters treat it alike.  Sorted by letters, such orders are neighbours, and their place
follows from the Lehmer code of their common beginning.  Each set of failed filters thus
covers a few intervals of orders per step.  Its documents are added where an interval
starts and taken off where it ends; running sums over the orders give every total.  The
work after one pass over the documents depends only on the number of parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.storage import stored

LETTERS = "ABCDE"
COUNTS = ("n", "good", "toxic")


def intervals(failed: int, unused: tuple[int, ...], start: int = 0, step: int = 1) -> Iterator[tuple[int, int, int]]:
    """(step, first order, order after the last) for all orders of the filters ``unused``
    in which the filters with bits in ``failed`` remove a document at that step."""
    each = factorial(len(unused) - 1)
    for digit, letter in enumerate(unused):
        begin = start + digit * each
        if failed >> letter & 1:
            yield step, begin, begin + each
        else:
            yield from intervals(failed, unused[:digit] + unused[digit + 1:], begin, step + 1)


def _bit(condition: Column, letter: str) -> Column:
    return F.when(condition, 1 << LETTERS.index(letter)).otherwise(0)


def check(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """Per part and set of failed filters (``failed``, a bit per letter): documents, and
    how many of them are labelled good and toxic.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 2 % of the
    characters are in A-Z.  D: holds any of ``#$%&*|``.  E: a smaller doc_id has the same
    text.  A null text is empty.  A row that repeats a doc_id with its text counts as a
    copy too.  A document labelled twice is good or toxic if one label says so."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    read = docs.select("doc_id", part.alias("part"), text.alias("text"), words.alias("words"))
    n_words, capitals = F.size("words"), F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    failed = _bit(n_words < 200, "A") + _bit(100 * F.size(F.array_distinct("words")) < 50 * n_words, "B") \
        + _bit(100 * capitals > 2 * F.length("text"), "C") + _bit(F.col("text").rlike("[#$%&*|]"), "D")
    measured = read.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("same"))
    rows = stored(measured.join(judged, "doc_id", "left").na.fill(0, ["good", "toxic"]), "checked")

    per_filter_set = lambda df, prefix: df.groupBy("part", "failed").agg(
        F.count("*").alias(f"{prefix}n"), F.sum("good").alias(f"{prefix}good"), F.sum("toxic").alias(f"{prefix}toxic"))
    first = rows.groupBy("same").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("first")).select("first.*")
    counts = per_filter_set(rows, "").join(per_filter_set(first, "first_"), ["part", "failed"], "left").na.fill(0)
    originals = F.struct("failed", *(F.col(f"first_{c}").alias(c) for c in COUNTS))
    copies = F.struct((F.col("failed") + _bit(F.lit(True), "E")).alias("failed"), *((F.col(c) - F.col(f"first_{c}")).alias(c) for c in COUNTS))
    return counts.select("part", F.inline(F.array(originals, copies)))


def audit(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the result of ``check``:
    how many documents are kept after the step and removed by it, how many of them are
    good or toxic, how many that fail its filter went earlier (``redundant``) or fail no
    other (``unique_fails``), and how many its filter removes over all orders
    (``shapley``)."""
    spark, size = counts.sparkSession, len(LETTERS)
    counts = stored(counts, "filter-counts")
    orders = ["".join(order) for order in permutations(LETTERS)]
    covered = spark.createDataFrame([(failed, *found) for failed in range(1, 1 << size) for found in intervals(failed, tuple(range(size)))],
                                    "failed int, step int, first int, after int")
    fails = [F.col("failed").bitwiseAND(F.lit(1 << i)) != 0 for i in range(size)]
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    parts = counts.groupBy("part").agg(
        F.sum("n").alias("documents"), F.array(*map(total, fails)).alias("failing"),
        F.array(*(total(F.col("failed") == 1 << i) for i in range(size))).alias("failing_only"))

    ends = F.array(*(F.struct(F.col(at).alias("order"), *((sign * F.col(c)).alias(c) for c in COUNTS)) for at, sign in (("first", 1), ("after", -1))))
    changes = counts.join(covered, "failed").select("part", "step", F.inline(ends))
    places = F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("order")
    nothing = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(size))).alias("step")).select("part", "step", places, *(F.lit(0).alias(c) for c in COUNTS))
    summed = changes.unionByName(nothing).groupBy("part", "step", "order").agg(*(F.sum(c).alias(c) for c in COUNTS))
    so_far = Window.partitionBy("part", "step").orderBy("order")
    removed = summed.select("part", "step", "order", *(F.sum(c).over(so_far).alias(c) for c in COUNTS)).where(F.col("order") < len(orders))

    name = F.element_at(F.array(*map(F.lit, orders)), F.col("order") + 1)
    steps = removed.withColumn("filter_order", name).withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1)))
    place = F.instr(F.lit(LETTERS), F.col("letter"))
    earlier = Window.partitionBy("part", "filter_order").orderBy("step")
    return steps.join(parts, "part").select(
        "part", "filter_order", "step", (F.col("documents") - F.sum("n").over(earlier)).alias("kept"), F.col("n").alias("removed"),
        (F.element_at("failing", place) - F.col("n")).alias("redundant"), F.element_at("failing_only", place).alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "letter")).alias("shapley"))
