"""Cosine similarity joins, and the most similar documents.

Searches for pairs within a distance skip those too far apart to matter.
Vectors are unit TF-IDF weights in long form.  The terms of a document are ordered from
the commonest to the rarest.  While the weights of its first terms have a joint length
below a wanted similarity, no document can reach that similarity through them alone, so
only the rarer terms have to be looked up.  Each candidate's similarity is then computed
in full, so nothing is missed or estimated.

For the most similar documents, all are dealt into blocks and every pair of blocks is
multiplied in one task.  What is shuffled are copies of documents, never pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.common import top_n

ROUNDING = 1e-9
#: Documents per block whose neighbours are looked for, how many of them are compared at
#: a time, and documents per block of possible neighbours.
ASKED_ROWS, COMPARED_ROWS, KNOWN_ROWS = 16_384, 1_024, 8_192
#: Terms multiplied at a time, and the share of a block's pairs from which on a term is.
DENSE_TERMS, DENSE_SHARE = 512, 0.02


def _telling_terms(weights: DataFrame, frequency: DataFrame, floor: Column) -> DataFrame:
    """The terms that a document of similarity ``floor`` or more must share."""
    so_far = Window.partitionBy("question_id").orderBy(F.desc("_df"), "term").rowsBetween(Window.unboundedPreceding, 0)
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(so_far))
    return weights.join(frequency, "term").withColumn("_length", length).where(F.col("_length") >= floor - ROUNDING)


def _frequency(weights: DataFrame) -> DataFrame:
    return weights.groupBy("term").agg(F.count("*").alias("_df"))


def _similarities(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """doc_a, doc_b and their similarity for all ``pairs``, rounded so that the order in
    which it is added up decides no tie."""
    a = left.select(F.col("question_id").alias("doc_a"), "term", "weight")
    b = right.select(F.col("question_id").alias("doc_b"), "term", F.col("weight").alias("_other"))
    return pairs.join(a, "doc_a").join(b, ["doc_b", "term"]).groupBy("doc_a", "doc_b").agg(
        F.round(F.sum(F.col("weight") * F.col("_other")), 12).alias("similarity"))


def _sharing(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.select("term", F.col("question_id").alias("doc_a")).join(
        right.select("term", F.col("question_id").alias("doc_b")), "term").select("doc_a", "doc_b")


def candidates(weights: DataFrame, max_distance: float) -> DataFrame:
    """The pairs doc_a < doc_b that may lie within ``max_distance``."""
    telling = _telling_terms(weights, _frequency(weights), F.lit(1.0 - max_distance))
    return _sharing(telling, telling).where("doc_a < doc_b").distinct()


def cosine_distances(weights: DataFrame, max_distance: float) -> DataFrame:
    """doc_a < doc_b and their distance, 1 - cosine, for all pairs that share a term and
    lie within ``max_distance``."""
    found = _similarities(candidates(weights, max_distance), weights, weights).withColumn("distance", 1 - F.col("similarity"))
    return found.where(F.col("distance") <= max_distance + ROUNDING).select("doc_a", "doc_b", "distance")


def dot_products(a: pa.Table, b: pa.Table) -> np.ndarray:
    """Dot products of the documents of ``a`` with those of ``b``.  Terms that many pairs
    share are multiplied as matrices, the others pair by pair."""
    lists = [x.column(c).combine_chunks() for x in (a, b) for c in ("terms", "weights")]
    codes = pa.concat_arrays([lists[0].flatten(), lists[2].flatten()]).dictionary_encode()
    code, n = codes.indices.to_numpy(), len(lists[0].flatten())
    sides = []
    for part, terms, weights in ((code[:n], *lists[:2]), (code[n:], *lists[2:])):
        order = np.argsort(part, kind="stable")
        doc = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
        starts = np.searchsorted(part[order], np.arange(len(codes.dictionary) + 1))
        sides.append((doc[order], weights.flatten().to_numpy()[order], starts))
    out = np.zeros((len(a), len(b)))
    met = np.diff(sides[0][2]) * np.diff(sides[1][2])
    often = met > DENSE_SHARE * out.size
    for term in np.flatnonzero((met > 0) & ~often):
        (i, v), (j, w) = ((d[s[term]:s[term + 1]], x[s[term]:s[term + 1]]) for d, x, s in sides)
        out[np.ix_(i, j)] += np.outer(v, w)
    dense = np.flatnonzero(often)
    for first in range(0, len(dense), DENSE_TERMS):
        terms = dense[first:first + DENSE_TERMS]
        left, right = np.zeros((len(a), len(terms))), np.zeros((len(b), len(terms)))
        for matrix, (d, x, s) in zip((left, right), sides):
            for column, term in enumerate(terms):
                matrix[d[s[term]:s[term + 1]], column] = x[s[term]:s[term + 1]]
        out += left @ right.T
    return out


def _documents(weights: DataFrame, rows: int, block: str) -> tuple[DataFrame, int]:
    """One row per document, dealt into blocks of about ``rows``, and the number of blocks."""
    number = max(1, -(-weights.select("question_id").distinct().count() // rows))
    docs = weights.groupBy("question_id").agg(F.collect_list(F.struct("term", "weight")).alias("w"))
    # An alias of its own for each side: both may come from the same table.
    return docs.select(F.col("question_id").alias("question_id"), F.col("w.term").alias("terms"), F.col("w.weight").alias("weights"),
                       F.pmod(F.xxhash64("question_id"), F.lit(number)).cast("int").alias(block)), number


def _blocks_meet(left: DataFrame, right: DataFrame, find: Callable[[pa.Table, pa.Table], list[np.ndarray]]) -> DataFrame:
    """doc_a, doc_b and similarity that ``find`` returns for every pair of blocks (a, b)."""
    types = {"doc_a": pa.int64(), "doc_b": pa.int64(), "similarity": pa.float64()}

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        columns = find(a, b) if len(a) and len(b) else [[], [], []]
        return pa.table({name: pa.array(c, t) for (name, t), c in zip(types.items(), columns)})

    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(run, "doc_a long, doc_b long, similarity double")


def most_similar(asked: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """doc_a, rank, doc_b and similarity of the ``k`` documents of ``known`` most like each
    of ``asked``, ties to the smaller id; similarities of 0 don't count.  They are rounded,
    so that the order in which they are added up decides no tie."""
    (left, lefts), (right, rights) = _documents(asked, ASKED_ROWS, "a"), _documents(known, KNOWN_ROWS, "b")

    def find(a: pa.Table, b: pa.Table) -> list[np.ndarray]:
        b, found = b.sort_by("question_id"), []
        ids = b["question_id"].to_numpy()
        for start in range(0, len(a), COMPARED_ROWS):
            part = a.slice(start, COMPARED_ROWS)
            similarity, row = np.round(dot_products(part, b), 12), np.arange(len(part))
            for _ in range(min(k, len(b))):
                best = similarity.argmax(1)
                value = similarity[row, best]
                found.append([x[value > 0] for x in (part["question_id"].to_numpy(), ids[best], value)])
                similarity[row, best] = 0
        return [np.concatenate(x) for x in zip(*found)]

    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    found = _blocks_meet(left.withColumn("b", each(rights)), right.withColumn("a", each(lefts)), find)
    return top_n(found, ["doc_a"], [F.desc("similarity"), F.col("doc_b")], k).select("doc_a", "rank", "doc_b", "similarity")
