"""Jobs over the ``documents`` and ``embeddings`` tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import articles, balltree, filteraudit, katz, language, lines, mixing, neardup, negatives, pieces, quality, repeats, tokenfiles
from tagtide.llm.storage import stored


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Signals of every document, whether it fails the base rules, and whether the
    cutoffs chosen on the labelled documents keep it."""
    measured = stored(quality.measure(_table(spark, root, "documents")), "signals")
    cutoffs = quality.calibrate(measured, _table(spark, root, "labels"))
    return quality.judge(measured, cutoffs).select("doc_id", *quality.COUNTS, "base_failed", "kept", "severity")


def shared_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many lines it has, how many go because other documents
    share them, and the digest of the text that stays."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    index = lines.LineIndex.build(docs)
    return index.clean(docs, index.references).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the smallest doc_id among its near-duplicates."""
    return neardup.classes(_table(spark, root, "documents")).select("doc_id", "class_id")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words the balanced mix takes from it."""
    return mixing.mix_report(_table(spark, root, "documents"))


def encoded_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids with merge-dropout, and whether decoding
    them gives the text back."""
    return pieces.encode_checked(_table(spark, root, "documents"), model_file or _tokenizer("piece_bpe_32k.model"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = language.fold(F.col("doc_id"), 4) == 2
    model = language.learn(docs.where(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_files(spark: SparkSession, root: str, tokenizer_file: str | None = None, end: int = 2) -> DataFrame:
    """Encode all documents into token files and describe each from what is read back."""
    written = tokenfiles.write(_table(spark, root, "documents"), tokenizer_file or _tokenizer("word_bpe_49k.json"), end)
    return written.documents()


def nearest_vectors(spark: SparkSession, root: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every ``every``-th vec_id."""
    rows = _table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), balltree.quantized("embedding").alias("v"))
    found = balltree.top_k(rows, rows.where(F.col("id") % every == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = articles.with_main_text(_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def hard_negatives(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    """For every ``every``-th vector, the most similar vectors of other labels whose
    similarity is 30 to 90 % of that of a vector of its own label."""
    rows = _table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), balltree.quantized("embedding", 256).alias("v"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long").alias("label"))
    found = negatives.mine(rows, F.col("id") % every == 0, positives=5, negatives=10, window=(30, 90))
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five document filters removes, per source, in every order of them."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    checked = filteraudit.check(docs, labels, part=F.coalesce("source", F.lit("")))
    return filteraudit.audit(checked)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document under a backoff model of nine tenths
    of them."""
    return katz.score(_table(spark, root, "documents"), language.fold(F.col("doc_id"), 10) == 0)


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it repeats passages of documents before it, and the
    digest of the rest."""
    return repeats.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
