"""Language identification with a string kernel.

A text is the set of its letter n-grams of one to three characters (a blended
spectrum, presence only, hashed to ``DIMS`` places).  The kernel of two texts is
the number of n-grams they share over the root of the product of their numbers.
Nystroem features over ``LANDMARKS`` training texts stand for the kernel, and a
ridge regression per language, one against the rest, is fitted on them.  Texts
are scored in batches: one matrix product gives their kernels with all landmarks,
a second one the score of every language.

The model is fitted on at most ``PER_LANGUAGE`` texts of each language, drawn by a
hash of their doc_id; everything is scored.  A text that is null or has no letter
is ``und`` with score 0, as is every text where nothing can be learned.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.spans import Texts, chunks, mix

ORDERS = (1, 2, 3)
DIMS = 1 << 15
LANDMARKS = 128
PER_LANGUAGE = 200
RIDGE = 1e-3
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all else."""
    out = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


def grams(texts: Texts) -> np.ndarray:
    """Texts x ``DIMS``: which places each text's n-grams take."""
    lead = (texts.data & 0xC0) != 0x80
    codes = _letters()[np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    of = np.repeat(np.arange(texts.count), texts.per_text(lead))
    out = np.zeros((texts.count, DIMS), bool)
    gram = np.zeros(len(codes), np.uint64)
    for n in range(1, max(ORDERS) + 1):
        if len(codes) < n:
            break
        size = len(codes) - n + 1
        gram = gram[:size] * np.uint64(0x110001) + codes[n - 1:].astype(np.uint64)
        whole = (of[:size] == of[n - 1:]) & (codes[:size] > 0) if n == 1 else (of[:size] == of[n - 1:]) & (gram > 0)
        if n in ORDERS:
            out[of[:size][whole], (mix(gram[whole] + np.uint64(n << 56)) % np.uint64(DIMS)).astype(np.int64)] = True
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # packed bits, landmarks x DIMS / 8
    weights: np.ndarray  # (landmarks + 1) x languages

    @functools.cached_property
    def _dense(self) -> tuple[np.ndarray, np.ndarray]:
        bits = np.unpackbits(self.landmarks, axis=1).astype(np.float32)
        return bits.T.copy(), np.sqrt(np.maximum(bits.sum(1), 1))

    def kernels(self, present: np.ndarray) -> np.ndarray:
        landmarks, norms = self._dense
        present = present.astype(np.float32)
        return present @ landmarks / (np.sqrt(np.maximum(present.sum(1), 1))[:, None] * norms)

    def scores(self, present: np.ndarray) -> np.ndarray:
        """One row per text, one column per language, from 0 to 1."""
        raw = self.kernels(present) @ self.weights[:-1] + self.weights[-1]
        return np.clip((raw + 1) / 2, 0, 1)


def fit(present: np.ndarray, languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Fit on the n-gram places of labelled texts."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    turn = np.zeros(len(label), np.int64)  # landmarks take the languages in turn
    for c in range(len(names)):
        turn[label == c] = np.arange((label == c).sum())
    chosen = np.argsort(turn, kind="stable")[:landmarks]
    model = LanguageModel(names, np.packbits(present[chosen], axis=1), np.zeros((len(chosen) + 1, len(names))))
    kernel = model.kernels(present).astype(np.float64)
    values, vectors = np.linalg.eigh((kernel[chosen] + kernel[chosen].T) / 2)
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = np.column_stack([kernel @ root, np.ones(len(label))])
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + ridge * len(label) * np.diag([1.0] * (features.shape[1] - 1) + [0.0]) +
                             1e-9 * np.eye(features.shape[1]), features.T @ target)
    model.weights = np.vstack([root @ solved[:-1], solved[-1]]).astype(np.float32)
    return model


def learn(docs: DataFrame, per_language: int = PER_LANGUAGE, landmarks: int = LANDMARKS) -> LanguageModel | None:
    """A model from ``docs`` (doc_id, text, lang); None where no text has both a
    language and a letter.  The driver gets at most ``per_language`` rows of
    ``DIMS`` bits for each language."""
    labelled = docs.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, limit=1 << 20):
            bits = np.packbits(grams(texts), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([b.tobytes() for b in bits], pa.binary())], names=["lang", "bits"])

    rows = (labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
            .select("lang", "text").mapInArrow(run, "lang string, bits binary").collect())
    rows = sorted((r["lang"], bytes(r["bits"])) for r in rows if any(r["bits"]))
    if not rows:
        return None
    present = np.unpackbits(np.frombuffer(b"".join(r[1] for r in rows), np.uint8).reshape(len(rows), -1), axis=1).astype(bool)
    return fit(present, [r[0] for r in rows], landmarks)


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score of every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, limit=1 << 20):
            for start in range(0, texts.count, 256):
                o = texts.offsets[start:start + 257]
                present = grams(Texts(texts.data[o[0]:o[-1]], o - o[0]))
                filled = present.any(1)
                if model is None:
                    best, top = [UNKNOWN] * len(filled), np.zeros(len(filled))
                else:
                    scores = model.scores(present)
                    best = [model.languages[i] if f else UNKNOWN for i, f in zip(scores.argmax(1), filled)]
                    top = np.where(filled, scores.max(1), 0.0).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, 256), pa.array(best, pa.string()), pa.array(top)],
                                                 names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds
