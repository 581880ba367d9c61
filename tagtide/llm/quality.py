"""Quality rules whose cutoffs are chosen under a guaranteed false-rejection risk.

Every document gets one severity: the largest ratio of a signal (symbols per
word, exclamation marks per word, share of capitals, of digits, of repeated
lines, of repeated word windows) to its usual limit.  Labelled documents then
decide, per stratum (language), from which severity on documents are rejected.
Cutoffs are tried from the mildest to the strictest.  A cutoff counts as safe
while an exact binomial test refutes that more than ``risk`` of the good
documents fall to it, at a level divided by the number of strata (Bonferroni);
trying stops at the first cutoff that is not safe, so the steps need no further
correction.  Among the safe cutoffs the one that best parts good from bad is
taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.spans import SPACE, chunks, mix, repeated

#: Usual limits of the signals; severity 1 is a document at one of its limits.
LIMITS = {"symbols_per_word": 0.1, "exclamations_per_word": 0.3, "capitals": 0.3, "digits": 0.3,
          "repeated_lines": 0.5, "repeated_windows": 0.5}
#: Severities tried as cutoffs, mildest first.
CUTOFFS = [round(10 * 0.9 ** k, 4) for k in range(31)]
RISK = 0.05
CONFIDENCE = 0.95
#: Strata with fewer good labelled documents are judged together.
MIN_STRATUM = 100
POOLED = "\x00pooled"

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SIGNALS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, severity double"


def _signals(texts) -> dict[str, np.ndarray]:
    starts, ends, text = texts.words()
    salt = mix(np.arange(texts.count, dtype=np.uint64))
    n_words = np.bincount(text, minlength=texts.count)
    in_word = ~SPACE[texts.data]
    chars = texts.per_text(in_word & _CHARACTER[texts.data])

    words = texts.hashes(starts, ends)
    window = np.zeros(len(words), bool)
    if len(words) > 2:
        key = mix(words[:-2] + mix(words[1:-1] + mix(words[2:]))) + salt[text[:-2]]
        whole = np.flatnonzero(text[:-2] == text[2:])
        window[whole] = repeated(key[whole])
    covered = window.copy()
    covered[1:] |= window[:-1]
    covered[2:] |= window[:-2]

    lo, hi, of = texts.lines()
    filled = np.concatenate([[0], np.cumsum(in_word)])
    full = filled[hi] > filled[lo]
    lo, hi, of = lo[full], hi[full], of[full]
    _, first = np.unique(texts.hashes(lo, hi) + salt[of], return_index=True)
    n_lines = np.bincount(of, minlength=texts.count)
    dup_lines = n_lines - np.bincount(of[first], minlength=texts.count)

    out = {"n_words": n_words, "word_chars": chars, "n_symbols": texts.per_text(_SYMBOL[texts.data]),
           "n_dup_lines": dup_lines, "n_repeat_words": np.bincount(text[covered], minlength=texts.count)}
    per_word, per_char = np.maximum(n_words, 1), np.maximum(chars, 1)
    ratios = {"symbols_per_word": out["n_symbols"] / per_word,
              "exclamations_per_word": texts.per_text(texts.data == 33) / per_word,
              "capitals": texts.per_text((texts.data >= 65) & (texts.data <= 90)) / per_char,
              "digits": texts.per_text((texts.data >= 48) & (texts.data <= 57)) / per_char,
              "repeated_lines": dup_lines / np.maximum(n_lines, 1),
              "repeated_windows": out["n_repeat_words"] / per_word}
    return out | {"severity": np.max([ratios[k] / LIMITS[k] for k in LIMITS], axis=0)}


def measure(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): doc_id, lang and its signals.
    A null or empty text has no words and severity 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            found = _signals(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"),
                 *(pa.array(found[c].astype(np.int64)) for c in COUNTS), pa.array(found["severity"])],
                names=["doc_id", "lang", *COUNTS, "severity"])

    docs = docs.select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, {SIGNALS}")


def base_failed():
    """Too short, or more than half of the words lie in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in logarithms."""
    if k >= n:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def choose_cutoffs(counts: dict[str, list[tuple[int, int]]], risk: float = RISK,
                   confidence: float = CONFIDENCE) -> dict[str, float]:
    """Cutoff per stratum.  ``counts[stratum][k]`` holds how many good and bad
    documents first fall at the k-th of ``CUTOFFS`` (the last entry: at none).
    A stratum without a safe cutoff gets infinity: nothing there is rejected."""
    level, chosen = (1 - confidence) / max(1, len(counts)), {}
    for stratum, steps in counts.items():
        n_good, n_bad = (max(1, sum(x[i] for x in steps)) for i in (0, 1))
        good = bad = 0
        best, cutoff = 0.0, math.inf
        for at, (g, b) in zip(CUTOFFS, steps):
            good, bad = good + g, bad + b
            if binomial_tail(good, n_good, risk) > level:
                break
            if bad / n_bad - good / n_good > best:
                best, cutoff = bad / n_bad - good / n_good, at
        chosen[stratum] = cutoff
    return chosen


def calibrate(measured: DataFrame, labels: DataFrame, risk: float = RISK,
              confidence: float = CONFIDENCE) -> dict[str, float]:
    """Cutoffs from the labelled documents that pass the base rules.  Only counts
    per stratum and cutoff reach the driver; languages with fewer than
    ``MIN_STRATUM`` good documents share one stratum."""
    step = F.lit(len(CUTOFFS))
    for k in reversed(range(len(CUTOFFS))):
        step = F.when(F.col("severity") >= CUTOFFS[k], k).otherwise(step)
    labels = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = (measured.where(~base_failed()).join(labels, "doc_id")
            .groupBy("lang", step.alias("step"))
            .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")))
    big = rows.groupBy("lang").agg(F.sum("good").alias("n")).where(F.col("n") >= MIN_STRATUM).select("lang")
    rows = (rows.join(big.withColumn("stratum", F.col("lang")), "lang", "left")
            .groupBy(F.coalesce("stratum", F.lit(POOLED)).alias("stratum"), "step")
            .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    counts: dict[str, list[tuple[int, int]]] = {}
    for r in rows.collect():
        counts.setdefault(r["stratum"], [(0, 0)] * (len(CUTOFFS) + 1))[r["step"]] = (r["good"], r["bad"])
    return choose_cutoffs(counts, risk, confidence)


def verdict(cutoffs: dict[str, float]):
    """Whether a measured document stays: it passes the base rules and its
    severity is below the cutoff of its stratum."""
    cutoff = F.lit(cutoffs.get(POOLED, math.inf))
    for stratum, at in cutoffs.items():
        if stratum != POOLED:
            cutoff = F.when(F.col("lang") == stratum, at).otherwise(cutoff)
    return ~base_failed() & (F.col("severity") < cutoff)


def judge(measured: DataFrame, cutoffs: dict[str, float]) -> DataFrame:
    """``measured`` with base_failed and kept."""
    return measured.select("*", base_failed().alias("base_failed"), verdict(cutoffs).alias("kept"))


def keep_good(docs: DataFrame, cutoffs: dict[str, float]) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, in one pass without
    a shuffle."""
    pooled = cutoffs.get(POOLED, math.inf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            found = _signals(texts)
            cutoff = np.array([cutoffs.get(x, pooled) for x in batch.column("lang").to_pylist()])
            n, again = found["n_words"], found["n_repeat_words"]
            kept = (n >= 50) & (100 * again <= 50 * n) & (found["severity"] < cutoff)
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)
