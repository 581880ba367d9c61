"""Text preparation and TF-IDF features for topic clustering.

Documents are kept in long form, ``(doc, term, weight)`` rows, so sparsity is
preserved and every step is a join or an aggregation on the executors.  Only
scalars (the document count) and model-sized values reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.text import TermRules, phrases, strip_html, tokenize
from tagtide.functions.time import date_lit, utc_date
from tagtide.operators.snapshots import filter_tags, select_snapshot


def day_texts(questions: DataFrame, as_of, column: str, tags=None, days_back: int = 0,
              per_tag: bool = False) -> DataFrame:
    """One text per distinct question (per tag when ``per_tag``) on one day:
    ``column`` of its row with the greatest loaded_at, ties by greatest text."""
    rows = filter_tags(select_snapshot(questions, as_of, days_back), tags)
    keys = ["queried_tag", "question_id"] if per_tag else ["question_id"]
    return (rows.groupBy(*keys)
                .agg(F.max(F.struct("loaded_at", column)).alias("_p"))
                .select(*keys, F.col(f"_p.{column}").alias(column)))


def strip_html_bodies(questions: DataFrame, as_of) -> DataFrame:
    bodies = day_texts(questions, as_of, "body")
    return bodies.select("question_id", strip_html("body").alias("text"))


def tokenize_titles(questions: DataFrame, rules: TermRules, as_of, tags=None, days_back: int = 0,
                    per_tag: bool = False) -> DataFrame:
    titles = day_texts(questions, as_of, "title", tags, days_back, per_tag)
    keys = ["queried_tag", "question_id"] if per_tag else ["question_id"]
    return titles.select(*keys, tokenize("title", rules).alias("tokens"))


def term_frequencies(tokens: DataFrame, group_keys: list[str], n: int = 25) -> DataFrame:
    """The ``n`` most frequent terms per group, counting every occurrence,
    ties by term; ranked 1..n."""
    counts = (tokens.select(*group_keys, F.explode("tokens").alias("term"))
                    .groupBy(*group_keys, "term").agg(F.count(F.lit(1)).alias("occurrences")))
    order = [F.col("occurrences").desc(), F.col("term")]
    if not group_keys:
        # A global top-n keeps n rows per partition before merging, instead
        # of numbering every term in a single task.
        counts = counts.orderBy(*order).limit(n)
    w = Window.partitionBy(*group_keys).orderBy(*order) if group_keys else Window.orderBy(*order)
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= n)
                  .select(*group_keys, "rank", "term", "occurrences"))


def build_vocabulary(tokens: DataFrame, min_df: int = 10, max_df: float = 0.5,
                     group_keys: list[str] | None = None) -> DataFrame:
    """Terms with min_df <= df <= floor(max_df * N), with df and the smoothed
    idf ln((1 + N) / (1 + df)) + 1.  N counts every document, including those
    with no tokens; with ``group_keys`` each group is its own corpus."""
    keys = group_keys or []
    docs = tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_docs")) if keys else None
    df_counts = (tokens.select(*keys, F.explode(F.array_distinct("tokens")).alias("term"))
                       .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("df")))
    if keys:
        df_counts = df_counts.join(docs, keys)
        n = F.col("n_docs")
    else:
        n = F.lit(tokens.count())
    kept = df_counts.where((F.col("df") >= min_df) & (F.col("df") <= F.floor(n * F.lit(max_df))))
    return kept.select(*keys, "term", "df",
                       (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))


def tfidf(tokens: DataFrame, vocabulary: DataFrame, group_keys: list[str] | None = None,
          doc_key: str = "question_id") -> DataFrame:
    """Unit-length TF-IDF weights in long form: one row per (document, term)
    with a non-zero weight.  Documents without vocabulary terms give no rows."""
    keys = group_keys or []
    tf = (tokens.select(*keys, doc_key, F.explode("tokens").alias("term"))
                .groupBy(*keys, doc_key, "term").agg(F.count(F.lit(1)).alias("tf")))
    raw = tf.join(vocabulary.select(*keys, "term", "idf"), keys + ["term"]) \
            .select(*keys, doc_key, "term", (F.col("tf") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(*keys, doc_key)))
    return raw.select(*keys, doc_key, "term", (F.col("w") / norm).alias("weight"))


def empty_documents(titles: DataFrame, tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Documents none of whose tokens is a vocabulary term."""
    hits = (tokens.select("question_id", F.explode("tokens").alias("term"))
                  .join(vocabulary.select("term"), "term", "left_semi").select("question_id"))
    return titles.join(hits, "question_id", "left_anti").select("question_id", "title")


def cosine_similarities(weights: DataFrame, block_size: int = 1024) -> DataFrame:
    """Dot products of unit TF-IDF vectors for every pair of documents sharing
    a term (pairs sharing none have similarity 0).

    Documents are dealt into blocks of about ``block_size``, and each pair of blocks
    meets in one task, where a pair's similarity is computed at once.  Pairs are
    neither shuffled nor gathered, so a task's memory does not grow with the corpus.
    """
    number = F.lit(max(1, -(-weights.select("question_id").distinct().count() // block_size)))
    docs = (weights.groupBy("question_id").agg(F.collect_list(F.struct("term", "weight")).alias("w"))
                   .withColumn("blk", F.pmod(F.xxhash64("question_id"), number).cast("int")))
    left = docs.select("question_id", "w", F.col("w.term").alias("terms"), F.col("blk").alias("blk_a"),
                       F.explode(F.sequence(F.col("blk"), number - 1)).alias("blk_b"))
    right = docs.select(F.col("question_id").alias("other"), F.col("w.term").alias("other_terms"),
                        F.map_from_entries("w").alias("other_w"), F.col("blk").alias("blk_b"),
                        F.explode(F.sequence(F.lit(0), F.col("blk"))).alias("blk_a"))
    dot = F.aggregate("w", F.lit(0.0), lambda total, x: total + x["weight"] * F.coalesce(
        F.try_element_at("other_w", x["term"]), F.lit(0.0)))
    pairs = (left.join(right, ["blk_a", "blk_b"])
                 .where((F.col("blk_a") < F.col("blk_b")) | (F.col("question_id") < F.col("other")))
                 .where(F.arrays_overlap("terms", "other_terms"))
                 .select(F.least("question_id", "other").alias("doc_a"), F.greatest("question_id", "other").alias("doc_b"),
                         dot.alias("similarity")))
    return pairs.where(F.col("similarity") > 0)


def token_sets(tokens: DataFrame) -> DataFrame:
    return tokens.select(*[c for c in tokens.columns if c != "tokens"],
                         F.array_sort(F.array_distinct("tokens")).alias("s")).where(F.size("s") > 0)


def _jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(tokens: DataFrame, threshold: float = 0.8, group_keys: list[str] | None = None
                         ) -> DataFrame:
    """Exact all pairs within each group with Jaccard(token sets) >= threshold.

    Prefix filtering keeps it exact without comparing every pair: tokens of a
    set are ordered by ascending document frequency, and two sets can reach
    the threshold only if their first |S| - ceil(t * |S|) + 1 tokens share
    one.  Candidates are therefore joined on rare prefix tokens only, then the
    exact Jaccard is computed and filtered.
    """
    keys = group_keys or []
    sets = token_sets(tokens)
    freq = (sets.select(*keys, F.explode("s").alias("tok"))
                .groupBy(*keys, "tok").agg(F.count(F.lit(1)).alias("_df")))
    ranked = (sets.select(*keys, "question_id", "s", F.explode("s").alias("tok"))
                  .join(freq, keys + ["tok"]))
    w = Window.partitionBy(*keys, "question_id").orderBy("_df", "tok")
    prefix_len = F.size("s") - F.ceil(F.size("s") * F.lit(threshold)).cast("int") + 1
    prefix = (ranked.withColumn("_pos", F.row_number().over(w))
                    .where(F.col("_pos") <= prefix_len)
                    .select(*keys, "tok", "question_id", "s"))
    b = prefix.select(*keys, "tok", F.col("question_id").alias("question_b"), F.col("s").alias("s_b"))
    cand = (prefix.join(b, keys + ["tok"])
                  .where(F.col("question_id") < F.col("question_b"))
                  .where(F.least(F.size("s"), F.size("s_b")) >= F.lit(threshold) * F.greatest(F.size("s"), F.size("s_b")))
                  .select(*keys, F.col("question_id").alias("question_a"), "question_b", "s", "s_b")
                  .dropDuplicates(keys + ["question_a", "question_b"]))
    return (cand.select(*keys, "question_a", "question_b", _jaccard(F.col("s"), F.col("s_b")).alias("jaccard"))
                .where(F.col("jaccard") >= threshold - 1e-12))


def approx_near_duplicate_pairs(tokens: DataFrame, min_jaccard: float = 0.6, bands: int = 12,
                                rows_per_band: int = 4, seed: int = 7) -> DataFrame:
    """Approximate near-duplicate pairs by MinHash with banding (locality
    sensitive hashing).  Each set gets ``bands * rows_per_band`` min-hashes
    computed with built-in hash functions; sets agreeing on all hashes of any
    band become candidates.  Their exact Jaccard is computed and filtered where they
    meet, so that only near-duplicates, not all candidates, are shuffled once more.
    A pair with Jaccard j is found with probability 1 - (1 - j^r)^b, which is
    above 0.99 for j >= 0.8 with the defaults."""
    sets = token_sets(tokens)
    n_hash = bands * rows_per_band

    def seeded(k: int):
        # One hash function per seed; a one-argument lambda, since Spark
        # passes the element's position to a two-argument one.
        return lambda t: F.xxhash64(t, F.lit(k))

    sig = F.array(*[F.array_min(F.transform("s", seeded(seed + i))) for i in range(n_hash)])
    signed = sets.select("question_id", "s", sig.alias("sig"))
    band_keys = F.array(*[F.struct(F.lit(b).alias("band"),
                                   F.xxhash64(F.slice("sig", b * rows_per_band + 1, rows_per_band)).alias("h"))
                          for b in range(bands)])
    buckets = signed.select("question_id", "s", F.explode(band_keys).alias("bk")) \
                    .select("question_id", "s", "bk.band", "bk.h")
    other = buckets.select(F.col("question_id").alias("question_b"), F.col("s").alias("s_b"), "band", "h")
    return (buckets.join(other, ["band", "h"])
                   .where(F.col("question_id") < F.col("question_b"))
                   .where(F.least(F.size("s"), F.size("s_b")) >= F.lit(min_jaccard) * F.greatest(F.size("s"), F.size("s_b")))
                   .select(F.col("question_id").alias("question_a"), "question_b", _jaccard(F.col("s"), F.col("s_b")).alias("jaccard"))
                   .where(F.col("jaccard") >= min_jaccard)
                   .dropDuplicates(["question_a", "question_b"]))


def emerging_phrases(questions: DataFrame, rules: TermRules, as_of, days: int = 7, longest: int = 3,
                     min_questions: int = 10) -> DataFrame:
    """Phrases of up to ``longest`` tokens in at least ``min_questions`` questions, with their
    share among questions of the last ``days`` days and among older ones, and the ratio of both.
    A question counts once, with its latest title and text; no phrase spans the two."""
    recent = utc_date("created") > F.date_sub(date_lit(as_of), days)
    created = F.min("creation_date").alias("created")
    n_recent, n_earlier = (questions.groupBy("question_id").agg(created)
                           .agg(F.count_if(recent), F.count_if(~recent)).first())
    latest = questions.groupBy("question_id").agg(
        created, F.max(F.struct("snapshot_date", "loaded_at", "title", "body")).alias("last"))
    tokens = latest.select(recent.alias("recent"), tokenize("last.title", rules).alias("title"),
                           tokenize("last.body", rules).alias("body"))
    found = tokens.select("recent", F.explode(F.array_distinct(
        F.concat(phrases("title", longest), phrases("body", longest)))).alias("phrase"))
    counted = (found.groupBy("phrase")
               .agg(F.count_if("recent").alias("recent_questions"), F.count_if(~F.col("recent")).alias("earlier_questions"))
               .where(F.col("recent_questions") + F.col("earlier_questions") >= min_questions))

    def percent(count: str, total: int):
        return F.try_divide(F.lit(100.0) * F.col(count), F.lit(float(total)))

    return (counted.withColumn("recent_pct", percent("recent_questions", n_recent))
            .withColumn("earlier_pct", percent("earlier_questions", n_earlier))
            .withColumn("lift", F.try_divide("recent_pct", "earlier_pct")))
