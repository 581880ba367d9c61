"""From raw documents to training input: quality rules, removal of shared lines,
near-duplicate removal, source mixing and encoding.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_folder)``
and returns what it keeps with the columns of ``documents``; the last returns the
encoded documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import lines, mixing, neardup, pieces, quality
from tagtide.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    labels = spark.read.parquet(f"{data_folder}/labels.parquet")
    labelled = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    measured = stored(quality.measure(labelled), "signals")
    return quality.keep_good(docs, quality.calibrate(measured, labels))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    index = lines.LineIndex.build(docs.select("doc_id", "text"))
    cleaned = index.clean(docs, index.references).drop("n_lines", "n_dropped")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return neardup.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """doc_id and piece ids of every document."""
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_near_duplicate),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_documents),
]


def run(spark: SparkSession, data_folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored
    in the shared checkpoint folder before the next begins."""
    docs = spark.read.parquet(f"{data_folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_folder), name)
    return STAGES[-1][1](spark, docs, data_folder)
