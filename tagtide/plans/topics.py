"""Text and topic jobs: markup removal, tokens, vocabulary, TF-IDF,
similarities, near-duplicates and title clustering."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.text import TermRules, tokenize
from tagtide.functions.time import as_date
from tagtide.operators import clustering as cl
from tagtide.operators import text_features as tf
from tagtide.operators.ingest import ingest_question_pages
from tagtide.operators.similarity import most_similar
from tagtide.operators.snapshots import select_snapshot
from tagtide.operators.contributors import topic_support
from tagtide.operators.trends import topic_trends
from tagtide.plans import watch
from tagtide.plans.context import JobContext
from tagtide.plans import text_sql as sq
from tagtide.session import ensure_checkpoint_dir
from tagtide.sources.store import Store, create_table, table_exists, write_partitions

CLUSTER_SIZES = "cluster_sizes"
TITLE_TOPICS = "title_topics"
DEFAULT_K = 8
SEED = 42


def strip_html_bodies_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END) -> DataFrame:
    """Plain text of every question body on one day."""
    return tf.strip_html_bodies(JobContext(spark, root).questions, as_of)


def tokenize_titles_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END) -> DataFrame:
    """Normalised word tokens of every question title on one day."""
    ctx = JobContext(spark, root)
    return tf.tokenize_titles(ctx.questions, ctx.term_rules, as_of)


def tag_term_frequencies_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END, n: int = 25) -> DataFrame:
    """The 25 most frequent body terms of each tag on one day."""
    ctx = JobContext(spark, root)
    bodies = tf.day_texts(ctx.questions, as_of, "body", per_tag=True)
    tokens = bodies.select("queried_tag", "question_id", tokenize("body", ctx.term_rules).alias("tokens"))
    return tf.term_frequencies(tokens, ["queried_tag"], n)


@dataclass
class Corpus:
    """Texts, one row per ``key``, tokenised, with vocabulary and unit TF-IDF weights."""
    docs: DataFrame
    tokens: DataFrame
    vocabulary: DataFrame
    weights: DataFrame
    key: str = "question_id"

    def release(self) -> None:
        """Free what the fit kept in memory; a later use computes it again."""
        for part in (self.docs, self.tokens, self.vocabulary, self.weights):
            part.unpersist()


def build_corpus(docs: DataFrame, rules: TermRules, keys: list[str] | None = None, text: str = "title",
                 key: str = "question_id") -> Corpus:
    """The corpus of column ``text``; ``keys`` separate several corpora in one table."""
    keys = keys or []
    docs = docs.persist()
    tokens = docs.withColumn("tokens", tokenize(text, rules)).select(*keys, key, "tokens").persist()
    vocab = tf.build_vocabulary(tokens, group_keys=keys).persist()
    weights = tf.tfidf(tokens, vocab, group_keys=keys, doc_key=key).persist()
    return Corpus(docs, tokens, vocab, weights, key)


def clustering_corpus(ctx: JobContext, tag: str = watch.CLUSTER_TAG, as_of=watch.HISTORY_END,
                      days_back: int = watch.CLUSTER_DAYS_BACK) -> Corpus:
    docs = tf.day_texts(ctx.questions, as_of, "title", tags=[tag], days_back=days_back)
    return build_corpus(docs, ctx.term_rules)


def build_vocabulary_job(spark: SparkSession, root: str) -> DataFrame:
    """Terms kept for clustering one tag's titles, with document frequency and idf."""
    return clustering_corpus(JobContext(spark, root)).vocabulary


def tfidf_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length TF-IDF weights of the clustering corpus in long form."""
    return clustering_corpus(JobContext(spark, root)).weights


def empty_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Clustering corpus documents with no vocabulary term (they cluster as zero vectors)."""
    c = clustering_corpus(JobContext(spark, root))
    return tf.empty_documents(c.docs, c.tokens, c.vocabulary)


def cosine_similarities_job(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity of every pair of corpus documents that share a term."""
    return tf.cosine_similarities(clustering_corpus(JobContext(spark, root)).weights)


def near_duplicate_titles_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END,
                              threshold: float = 0.8) -> DataFrame:
    """Exact pairs of questions under the same tag whose title token sets have Jaccard >= threshold."""
    ctx = JobContext(spark, root)
    tokens = tf.tokenize_titles(ctx.questions, ctx.term_rules, as_of)
    members = ctx.questions.where(F.col("snapshot_date") == F.lit(as_date(as_of))) \
        .select("queried_tag", "question_id").distinct()
    return tf.near_duplicate_pairs(members.join(tokens, "question_id"), threshold, ["queried_tag"])


def approx_near_duplicate_titles_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END) -> DataFrame:
    """MinHash-banded near-duplicate title pairs over the whole day, for corpora too large for exact pairing."""
    ctx = JobContext(spark, root)
    return tf.approx_near_duplicate_pairs(tf.tokenize_titles(ctx.questions, ctx.term_rules, as_of))


@dataclass
class TopicFit:
    corpus: Corpus
    model: cl.LatentModel
    latent: DataFrame
    assigned: DataFrame


def latent_vectors(spark: SparkSession, corpus: Corpus, keys: list[str], dims: int = cl.MAX_DIMS) -> tuple[cl.LatentModel, DataFrame]:
    """The latent semantic model of a corpus and its unit vectors, stored in the shared
    checkpoint folder: k-means reads them many times, and a second pass built on the
    first would otherwise carry the first pass's whole plan into each of its jobs."""
    model = cl.fit_lsa(corpus.tokens, corpus.vocabulary, keys, dims)
    ensure_checkpoint_dir(spark)
    latent = cl.project(spark, corpus.docs, corpus.weights, model, keys, corpus.key).checkpoint(eager=True)
    corpus.release()
    return model, latent


def fit_topics(spark: SparkSession, corpus: Corpus, k: int = DEFAULT_K, seed: int = SEED,
               dims: int = cl.MAX_DIMS) -> TopicFit:
    """TF-IDF -> LSA -> unit latent vectors -> k-means for one corpus."""
    model, latent = latent_vectors(spark, corpus, [], dims)
    return TopicFit(corpus, model, latent, cl.kmeans_single(spark, latent, k, seed, corpus.key))


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    return (assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
                    .orderBy(F.col("size").desc(), F.col("cluster")))


def _store_sizes(ctx: JobContext, fit: TopicFit, run: str) -> None:
    sizes = cluster_sizes(fit.assigned).withColumn("run", F.lit(run))
    write_partitions(ctx.spark, sizes, ctx.store.path(CLUSTER_SIZES), ["run"])


def first_pass(ctx: JobContext, k: int = DEFAULT_K) -> TopicFit:
    fit = fit_topics(ctx.spark, clustering_corpus(ctx), k)
    _store_sizes(ctx, fit, "first_pass")
    return fit


def second_pass(ctx: JobContext, first: TopicFit, k: int = DEFAULT_K) -> TopicFit:
    """Drop the largest first-pass cluster (lowest label on ties) and refit
    everything, vocabulary included, with one cluster fewer."""
    largest = cluster_sizes(first.assigned).first()
    junk = largest["cluster"] if largest else -1
    keep = cl.filter_clusters(first.assigned, drop=[junk]).select("question_id")
    docs = first.corpus.docs.join(keep, "question_id", "left_semi")
    fit = fit_topics(ctx.spark, build_corpus(docs, ctx.term_rules), max(1, k - 1))
    _store_sizes(ctx, fit, "second_pass")
    return fit


def cluster_question_titles_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Topic clusters of one tag's titles; the cluster sizes are stored."""
    fit = first_pass(JobContext(spark, root, store))
    return fit.assigned.select("question_id", "cluster")


def recluster_without_junk_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Second-pass clustering: the largest first-pass cluster dropped and everything refitted with one cluster fewer."""
    ctx = JobContext(spark, root, store)
    return second_pass(ctx, first_pass(ctx)).assigned.select("question_id", "cluster")


def elbow_curve_job(spark: SparkSession, root: str, ks=range(1, 20), store: Store | None = None) -> DataFrame:
    """Within-cluster sum of squares for each k on the second-pass latent vectors."""
    ctx = JobContext(spark, root, store)
    costs = cl.elbow(spark, second_pass(ctx, first_pass(ctx)).latent, list(ks), SEED)
    return spark.createDataFrame([(int(k), float(cost)) for k, cost in costs.items()], "k int, inertia double")


def lsa_explained_variance_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of the TF-IDF variance kept by the latent semantic projection."""
    ctx = JobContext(spark, root)
    c = clustering_corpus(ctx)
    model = cl.fit_lsa(c.tokens, c.vocabulary, [])
    g = next(iter(model.n_docs), "")
    ev = cl.explained_variance(model, g)
    ratio = ev["ratio"]
    # A tolerance keeps floating error from flooring an exact 100 % to 99.
    pct = int(math.floor(100 * ratio + 1e-9)) if ratio is not None else None
    return spark.createDataFrame([(ev["n_docs"], ev["n_terms"], ev["dims"], ratio, pct)],
                                 "n_docs bigint, n_terms bigint, dims int, explained_variance_ratio double, "
                                 "explained_percent int")


def lsa_document_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length latent semantic vectors of the clustering corpus."""
    ctx = JobContext(spark, root)
    c = clustering_corpus(ctx)
    model = cl.fit_lsa(c.tokens, c.vocabulary, [])
    return cl.project(spark, c.docs, c.weights, model, []).select("question_id", F.col("x").alias("vector"))


def cluster_sizes_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Documents per cluster of the title clustering, largest first."""
    return cluster_sizes(first_pass(JobContext(spark, root, store)).assigned)


def cluster_top_terms_job(spark: SparkSession, root: str, n: int = 10, store: Store | None = None) -> DataFrame:
    """The ten heaviest vocabulary terms of each cluster centroid mapped back to term space."""
    fit = first_pass(JobContext(spark, root, store))
    means = [(r["cluster"], r["mean"]) for r in cl.cluster_means(fit.assigned, []).collect()]
    return cl.top_terms(spark, means, fit.model, next(iter(fit.model.n_docs), ""), n)


def cluster_samples_job(spark: SparkSession, root: str, n: int = 10, store: Store | None = None) -> DataFrame:
    """The first ``n`` documents of each cluster by question id, with titles."""
    from tagtide.operators.common import top_n

    fit = first_pass(JobContext(spark, root, store))
    docs = fit.assigned.select("question_id", "cluster").join(fit.corpus.docs, "question_id")
    return top_n(docs, ["cluster"], [F.col("question_id")], n).select(
        "cluster", F.col("rank").cast("int"), "question_id", "title")


def cluster_term_frequencies_job(spark: SparkSession, root: str, cluster: int | None = None, n: int = 25,
                                 store: Store | None = None) -> DataFrame:
    """The ``n`` most frequent body tokens of one second-pass cluster (the
    largest when ``cluster`` is None), counting every occurrence."""
    ctx = JobContext(spark, root, store)
    fit = second_pass(ctx, first_pass(ctx))
    largest = cluster_sizes(fit.assigned).first()
    chosen = cluster if cluster is not None else (largest["cluster"] if largest else -1)
    members = fit.assigned.where(F.col("cluster") == chosen).select("question_id")
    bodies = tf.day_texts(ctx.questions, watch.HISTORY_END, "body", tags=[watch.CLUSTER_TAG],
                          days_back=watch.CLUSTER_DAYS_BACK).join(members, "question_id", "left_semi")
    tokens = bodies.select("question_id", tokenize("body", ctx.term_rules).alias("tokens"))
    return tf.term_frequencies(tokens, [], n).select(F.lit(chosen).alias("cluster"), "rank", "term", "occurrences")


def cluster_titles_per_tag_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END,
                               days_back: int = watch.CLUSTER_DAYS_BACK, k: int = DEFAULT_K) -> DataFrame:
    """Topic clustering of every tag's titles at once, each tag with its own
    vocabulary, latent space and centres."""
    ctx = JobContext(spark, root)
    keys = ["queried_tag"]
    docs = tf.day_texts(ctx.questions, as_of, "title", days_back=days_back, per_tag=True)
    corpus = build_corpus(docs, ctx.term_rules, keys)
    _, latent = latent_vectors(spark, corpus, keys)
    assigned = cl.kmeans_grouped(spark, latent, k, SEED)
    return assigned.select("queried_tag", "question_id", "cluster")


def cluster_question_bodies_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END,
                                days_back: int = watch.CLUSTER_DAYS_BACK, column: str = "body", k: int = DEFAULT_K,
                                dims: int = 100) -> DataFrame:
    """Topic clusters of one day's question texts, all tags together: any text column,
    number of clusters and size of the latent space."""
    ctx = JobContext(spark, root)
    docs = tf.day_texts(ctx.questions, as_of, column, days_back=days_back)
    fit = fit_topics(spark, build_corpus(docs, ctx.term_rules, text=column), k, dims=dims)
    return fit.assigned.select("question_id", "cluster")


def similar_answered_questions_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END, k: int = 3) -> DataFrame:
    """For every question still without an answer, the answered questions most like it in
    title and body, so that existing answers can be reused."""
    ctx = JobContext(spark, root)
    rows = select_snapshot(ctx.questions, as_of).groupBy("question_id").agg(
        F.max(F.struct("loaded_at", "title", "body")).alias("r"), F.max("answer_count").alias("answers"))
    docs = rows.select("question_id", "answers", F.concat_ws(" ", "r.title", "r.body").alias("text"))
    corpus = build_corpus(docs, ctx.term_rules, text="text")
    of = lambda condition: corpus.weights.join(docs.where(condition), "question_id", "left_semi")
    found = most_similar(of("answers = 0"), of("answers > 0"), k)
    return found.select(F.col("doc_a").alias("question_id"), F.col("rank").cast("int"), F.col("doc_b").alias("answered_id"), "similarity")


def title_topics(ctx: JobContext, k: int = DEFAULT_K) -> DataFrame:
    """title and cluster of every distinct title of all tags and days.

    The labels are stored under a fingerprint of the titles.  All jobs on the same
    titles therefore load the same topics, and changed titles are clustered anew; of
    two jobs that cluster at once, both use the labels stored first."""
    titles = ctx.questions.select("title").distinct()
    state = titles.agg(F.count("*").alias("n"), F.sum(F.xxhash64("title").cast("decimal(38,0)")).alias("h")).first()
    path = ctx.store.path(f"{TITLE_TOPICS}/k={k}/titles={state['n']}_{state['h'] or 0}")
    if not table_exists(ctx.spark, path):
        corpus = build_corpus(titles, ctx.term_rules, key="title")
        _, latent = latent_vectors(ctx.spark, corpus, [])
        start = cl.spread_centres(ctx.spark, latent, k, SEED, "title")
        group = next(iter(latent.select(cl.GROUP).take(1)), [""])[0]
        create_table(ctx.spark, cl.refine(ctx.spark, latent, {group: start}, "title").select("title", "cluster"), path, [])
    return ctx.spark.read.schema("title string, cluster int").parquet(path)


def cluster_distinct_titles_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Topic clusters of the distinct question titles of all tags and days."""
    return title_topics(JobContext(spark, root, store))


def topic_trends_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Questions and views per topic and snapshot day, to see which topics grow or fade."""
    ctx = JobContext(spark, root, store)
    return topic_trends(ctx.questions, title_topics(ctx))


def topic_support_report_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END,
                             store: Store | None = None) -> DataFrame:
    """Per topic of the stored labels: questions answered by staff, by the community
    alone and by nobody, and the median hours to the first answer."""
    ctx = JobContext(spark, root, store)
    return topic_support(ctx.questions, ctx.answers, title_topics(ctx), ctx.staff_rules, as_of)


def emerging_phrases_job(spark: SparkSession, root: str, as_of=watch.HISTORY_END) -> DataFrame:
    """Phrases that last week's new questions use more, or less, than older ones."""
    ctx = JobContext(spark, root)
    return tf.emerging_phrases(ctx.questions, ctx.term_rules, as_of)


def assign_new_titles_to_clusters_job(spark: SparkSession, root: str, as_of=watch.RUN_DAY,
                                      store: Store | None = None) -> DataFrame:
    """Assign the newly landed run's titles (under the clustering tag) to the
    clusters fitted on history: history vocabulary and idf, history loadings,
    nearest history centroid."""
    ctx = JobContext(spark, root, store)
    fit = first_pass(ctx)
    run = ingest_question_pages(ctx.question_pages, as_of).where(F.col("queried_tag") == watch.CLUSTER_TAG)
    docs = run.select("question_id", "title").dropDuplicates(["question_id"])
    tokens = docs.select("question_id", tokenize("title", ctx.term_rules).alias("tokens"))
    weights = tf.tfidf(tokens, fit.corpus.vocabulary)
    latent = cl.project(spark, docs, weights, fit.model, [])
    g = next(iter(fit.model.n_docs), "")
    means = {r["cluster"]: r["mean"] for r in cl.cluster_means(fit.assigned, []).collect()}
    centres = [list(means[c]) for c in sorted(means)]
    cf = F.broadcast(cl._centres_frame(spark, {g: centres}))
    labels = sorted(means)
    out = latent.join(cf, cl.GROUP).withColumn("_k", cl._nearest("_centres")["k"])
    label_arr = F.array(*[F.lit(int(c)) for c in labels])
    return out.join(docs, "question_id").select("question_id", "title",
                                                F.element_at(label_arr, F.col("_k") + 1).cast("int").alias("cluster"))


# Reference SQL (DuckDB) stating what the jobs above return.

STRIP_HTML_BODIES_SQL = f"""
WITH b AS (SELECT question_id, arg_max(body, (loaded_at, body)) AS body FROM question_snaps
           WHERE snapshot_date = DATE '2026-12-13' GROUP BY 1)
SELECT question_id, {sq.plain('body')} AS text FROM b
"""

TOKENIZE_TITLES_SQL = f"""
WITH {sq.RULES},
t AS (SELECT question_id, arg_max(title, (loaded_at, title)) AS title FROM question_snaps
      WHERE snapshot_date = DATE '2026-12-13' GROUP BY 1)
SELECT question_id, {sq.tokens('t.title')} AS tokens FROM t, r
"""

TAG_TERM_FREQUENCIES_SQL = f"""
WITH {sq.RULES},
b AS (SELECT queried_tag, question_id, arg_max(body, (loaded_at, body)) AS body FROM question_snaps
      WHERE snapshot_date = DATE '2026-12-13' GROUP BY 1, 2),
e AS (SELECT queried_tag, unnest({sq.tokens('b.body')}) AS term FROM b, r),
c AS (SELECT queried_tag, term, count(*) AS occurrences FROM e GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY queried_tag ORDER BY occurrences DESC, term) AS rank FROM c)
SELECT queried_tag, CAST(rank AS INTEGER) AS rank, term, CAST(occurrences AS BIGINT) AS occurrences
FROM k WHERE rank <= 25
"""

BUILD_VOCABULARY_SQL = f"WITH {sq.CORPUS} SELECT term, CAST(df AS BIGINT) AS df, idf FROM vocab"

TFIDF_WEIGHTS_SQL = f"WITH {sq.CORPUS} SELECT question_id, term, weight FROM wts"

EMPTY_DOCUMENTS_SQL = f"""WITH {sq.CORPUS}
SELECT question_id, title FROM tok WHERE question_id NOT IN (SELECT question_id FROM wts)"""

COSINE_SIMILARITIES_SQL = f"""WITH {sq.CORPUS}
SELECT a.question_id AS doc_a, b.question_id AS doc_b, sum(a.weight * b.weight) AS similarity
FROM wts a JOIN wts b ON a.term = b.term AND a.question_id < b.question_id
GROUP BY 1, 2 HAVING sum(a.weight * b.weight) > 0"""

NEAR_DUPLICATE_TITLES_SQL = f"""
WITH {sq.RULES},
t AS (SELECT question_id, arg_max(title, (loaded_at, title)) AS title FROM question_snaps
      WHERE snapshot_date = DATE '2026-12-13' GROUP BY 1),
m AS (SELECT DISTINCT queried_tag, question_id FROM question_snaps WHERE snapshot_date = DATE '2026-12-13'),
s AS (SELECT m.queried_tag, t.question_id, list_distinct({sq.tokens('t.title')}) AS s FROM t JOIN m USING (question_id), r),
p AS (SELECT a.queried_tag, a.question_id AS question_a, b.question_id AS question_b,
             len(list_intersect(a.s, b.s)) AS i, len(a.s) + len(b.s) - len(list_intersect(a.s, b.s)) AS u
      FROM s a JOIN s b ON a.queried_tag = b.queried_tag AND a.question_id < b.question_id
      WHERE len(a.s) > 0 AND len(b.s) > 0)
SELECT queried_tag, question_a, question_b, i / u AS jaccard FROM p WHERE i / u >= 0.8
"""

SIMILAR_ANSWERED_QUESTIONS_SQL = f"""
WITH {sq.RULES},
d AS (SELECT question_id, max(answer_count) AS answers, arg_max(title || ' ' || body, (loaded_at, title, body)) AS text
      FROM question_snaps WHERE snapshot_date = DATE '2026-12-13' GROUP BY 1),
tok AS (SELECT question_id, answers, {sq.tokens('d.text')} AS tokens FROM d, r),
n AS (SELECT count(*) AS n FROM tok),
dfs AS (SELECT term, count(*) AS df FROM (SELECT DISTINCT question_id, unnest(tokens) AS term FROM tok) GROUP BY 1),
vocab AS (SELECT term, ln((1 + n) / (1 + df)) + 1 AS idf FROM dfs, n WHERE df >= 10 AND df <= floor(0.5 * n)),
tf AS (SELECT question_id, answers, term, count(*) AS c FROM (SELECT question_id, answers, unnest(tokens) AS term FROM tok) GROUP BY 1, 2, 3),
raw AS (SELECT question_id, answers, term, c * idf AS w FROM tf JOIN vocab USING (term)),
wts AS (SELECT question_id, answers, term, w / sqrt(sum(w * w) OVER (PARTITION BY question_id)) AS weight FROM raw),
s AS (SELECT a.question_id, b.question_id AS answered_id, sum(a.weight * b.weight) AS similarity
      FROM wts a JOIN wts b ON a.term = b.term AND a.answers = 0 AND b.answers > 0 GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(similarity, 9) DESC, answered_id) AS rank FROM s)
SELECT question_id, CAST(rank AS INTEGER) AS rank, answered_id, similarity FROM k WHERE rank <= 3
"""

EMERGING_PHRASES_SQL = f"""
WITH {sq.RULES},
q AS (SELECT question_id, arg_max(title, (snapshot_date, loaded_at, title, body)) AS title,
             arg_max(body, (snapshot_date, loaded_at, title, body)) AS body,
             CAST(min(creation_date) AT TIME ZONE 'UTC' AS DATE) >= DATE '2026-12-07' AS recent FROM question_snaps GROUP BY 1),
tok AS (SELECT question_id, recent, {sq.tokens('q.title')} AS tokens FROM q, r
        UNION ALL SELECT question_id, recent, {sq.tokens('q.body')} FROM q, r),
spots AS (SELECT *, unnest(range(1, len(tokens) + 1)) AS i FROM tok),
found AS (SELECT DISTINCT question_id, recent, array_to_string(tokens[i:i + size - 1], ' ') AS phrase
          FROM spots, (VALUES (1), (2), (3)) AS sizes(size) WHERE i + size - 1 <= len(tokens)),
totals AS (SELECT nullif(count(*) FILTER (recent), 0) AS nr, nullif(count(*) FILTER (NOT recent), 0) AS ne FROM q),
counted AS (SELECT phrase, count(*) FILTER (recent) AS recent_questions, count(*) FILTER (NOT recent) AS earlier_questions
            FROM found GROUP BY 1 HAVING count(*) >= 10),
shares AS (SELECT counted.*, 100.0 * recent_questions / nr AS recent_pct, 100.0 * earlier_questions / ne AS earlier_pct FROM counted, totals)
SELECT *, recent_pct / nullif(earlier_pct, 0) AS lift FROM shares
"""
