"""Mixing sources to target weights by entropy balancing.

Each source should give a set number of words.  Among all rates at which its
documents could be repeated, those closest to one copy each (least relative
entropy, rates kept between 0 and ``MAX_COPIES``) have the form

    rate = MAX_COPIES / (1 + (MAX_COPIES - 1) * exp(-tilt * size / mean_size))

with one ``tilt`` per source, the multiplier of its word constraint.  The dual
problem is convex and smooth; Newton steps, each one aggregation over a table of
distinct sizes, solve it for all sources together.  Rates then become whole
copies: within each source the documents are rounded from the longest to the
shortest, and what rounding leaves over passes on to the next shorter ones, so a
source misses its words by about one short document.

Everything here is a DataFrame operation.  A null text has size 0, a null source
is a source of its own, and equal input gives equal copies on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.storage import stored

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
TOLERANCE = 1e-4
BINS = 256


def word_count(text: Column) -> Column:
    """Number of words: runs without space and ``\\x09``-``\\x0D``."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """source, source_size and target of ``sizes`` (source, source_size).

    Weights go to the sources in the order of their names (null last), repeating.
    The targets share out the sum of all sizes; where a share would pass
    ``MAX_COPIES`` times the source it stops there, and the others take the rest
    by weight.  With sources sorted by the level at which they stop, those that do
    are a prefix, so one running sum finds the common level of the others."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * float(MAX_COPIES)
    ranked = sizes.withColumn("weight", weight).withColumn("stops_at", limit / F.col("weight"))
    order = Window.orderBy("stops_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    leveled = ranked.withColumn("level", level)
    common = F.min(F.when(F.col("level") <= F.col("stops_at"), F.struct("stops_at", "level"))).over(everyone)["level"]
    return leveled.select("source", "source_size",
                          F.least(limit, F.coalesce(common, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _rate(size: Column, tilt: Column, mean: Column) -> Column:
    return F.lit(float(MAX_COPIES)) / (1 + (MAX_COPIES - 1) * F.exp(-tilt * size / mean))


def solve_tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with mean_size and tilt per source.  ``sizes`` holds source, size
    and the number n of documents of that size."""
    words = F.col("n") * F.col("size")
    state = (targets.join(sizes.where("size > 0").groupBy(F.col("source").alias("s"))
                          .agg((F.sum(words * F.col("size")) / F.sum(words)).alias("mean_size")),
                          F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
             .withColumns({"tilt": F.lit(0.0), "low": F.lit(float("-inf")), "high": F.lit(float("inf")),
                           "miss": F.lit(float("inf"))}))
    state = stored(state, "mix-tilts")
    for _ in range(100):
        rate = _rate(F.col("size"), F.col("tilt"), F.col("mean_size"))
        slope = rate * (1 - rate / MAX_COPIES) * F.col("size") / F.col("mean_size")
        sums = (state.join(sizes.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
                .groupBy("s").agg(F.sum(words * rate).alias("value"), F.sum(words * slope).alias("slope")))
        over = F.col("value") > F.col("target")
        low = F.when(over, F.col("low")).otherwise(F.col("tilt"))
        high = F.when(over, F.col("tilt")).otherwise(F.col("high"))
        reach = F.greatest(F.lit(1.0), F.abs("tilt"))
        step = F.greatest(-reach, F.least(reach, (F.col("target") - F.col("value")) / F.col("slope")))
        new = F.col("tilt") + F.coalesce(step, F.lit(0.0))
        inside = (new > low) & (new < high)
        state = stored(
            state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", "mean_size",
                F.when(inside, new).otherwise((low + high) / 2).alias("next"), low.alias("low"), high.alias("high"),
                (F.abs(F.col("value") - F.col("target")) / F.greatest("target", F.lit(1.0))).alias("miss"), "tilt")
            .withColumn("tilt", F.when((F.col("miss") <= TOLERANCE) | F.col("next").isNull() | _full(), F.col("tilt"))
                        .otherwise(F.col("next"))).drop("next"), "mix-tilts")
        if not state.where(~_full() & (F.col("miss") > TOLERANCE)).take(1):
            return state
    raise RuntimeError("the word constraints did not converge")


def _full() -> Column:
    """Whether the target needs every document of the source as often as allowed."""
    return F.col("target") >= F.col("source_size") * (MAX_COPIES * (1 - 1e-9))


def _rounding(size: Column, key: Column) -> dict[str, Column]:
    """Whole copies and, for the rest of the rate, the document's class of size and
    its place (bin) in the order in which that class is rounded up."""
    rate = F.when(_full(), float(MAX_COPIES)).otherwise(_rate(size, F.col("tilt"), F.col("mean_size")))
    rate = F.coalesce(rate, F.lit(0.0))
    whole = F.floor(rate)
    part = rate - whole
    chance = F.pmod(key, F.lit(1 << 32)) / float(1 << 32)
    return {"whole": whole, "part": part, "class": F.floor(F.log2(size + 0.5)).cast("int"),
            "bin": F.when(part > 0, F.floor(BINS * chance / (chance + part))).cast("int")}


def _cuts(sized: DataFrame, tilts: DataFrame) -> DataFrame:
    """Per source, the bins of its classes of sizes that are rounded up."""
    rows = sized.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    rows = rows.withColumns(_rounding(F.col("size"), F.col("key"))).where(F.col("part") > 0)
    bins = (rows.groupBy("source", "class", "bin")
            .agg(F.sum("size").cast("double").alias("words"), F.sum(F.col("size") * F.col("part")).alias("due")))
    classes = (bins.groupBy("source", "class")
               .agg(F.sort_array(F.collect_list(F.struct((F.col("class") * BINS + F.col("bin")).alias("code"), "words"))).alias("bins"), F.sum("due").alias("due"))
               .groupBy("source").agg(F.sort_array(F.collect_list(F.struct("class", "due", "bins")), False).alias("all")))

    def fill(state, b):  # takes a bin where that brings the words nearer to what is due
        fits = b["words"] <= 2 * state["left"]
        return F.struct(F.when(fits, state["left"] - b["words"]).otherwise(state["left"]).alias("left"),
                        F.when(fits, F.concat(state["up"], F.array(b["code"]))).otherwise(state["up"]).alias("up"))

    def next_class(state, c):
        start = F.struct((state["left"] + c["due"]).alias("left"), F.array().cast("array<int>").alias("up"))
        done = F.aggregate(c["bins"], start, fill)
        return F.struct(done["left"].alias("left"), F.concat(state["up"], done["up"]).alias("up"))

    empty = F.struct(F.lit(0.0).alias("left"), F.array().cast("array<int>").alias("up"))
    return classes.select("source", F.aggregate("all", empty, next_class)["up"].alias("up"))


def _key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """The sizes of ``docs`` (doc_id, source, size, key) and, per source, its size,
    target, tilt and bins rounded up."""
    sized = stored(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"), _key(docs).alias("key")), "mix-sizes")
    sizes = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-histogram")
    totals = sizes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    tilts = solve_tilts(sizes, source_targets(totals, weights))
    cuts = _cuts(sized, tilts).withColumnRenamed("source", "s")
    return sized, stored(tilts.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"), "mix-plan")


def _copies(size: Column, key: Column) -> Column:
    r = _rounding(size, key)
    up = F.array_contains("up", (r["class"] * BINS + r["bin"]).cast("int"))
    return F.when(size > 0, (r["whole"] + F.coalesce(up, F.lit(False)).cast("int"))).otherwise(0).cast("int")


def mix_report(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, copies and taken
    (the words that the mix takes from it)."""
    sized, rules = plan(docs, weights)
    return (sized.join(rules.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .withColumn("copies", _copies(F.col("size"), F.col("key")))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it."""
    _, rules = plan(docs, weights)
    names = [f"c{i}" for i in range(len(docs.columns))]
    text, doc_id, source = (F.col(f"c{docs.columns.index(x)}") for x in ("text", "doc_id", "source"))
    counted = docs.toDF(*names).withColumns({"words": word_count(text), "key": F.xxhash64(doc_id, text)})
    rows = counted.join(rules, source.eqNullSafe(F.col("source")))
    return (rows.withColumn("copies", _copies(F.col("words"), F.col("key"))).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*names).toDF(*docs.columns))
