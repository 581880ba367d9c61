"""Hard negatives for contrastive training: rows of another label that are nearly as
similar to an anchor as a row of its own label.

Anchors and candidates are packed into tiles, and every pair of tiles is multiplied by
Strassen's recursion on 64-bit integers, so scores are exact.  A tile pair returns only
the best few rows per anchor; a ranking window merges these over all tiles.  The first
pass finds each anchor's positives, the second the negatives in the window that each
positive opens.

Scores are inner products of integer vectors, ties go to the smaller id.  Rows without
a label or whose vector is null or holds a null take no part; shorter vectors count as
padded with zeros.  Rows that repeat an id count once, with the smallest label and
vector.  Scores beyond 64 bits are cut to the largest number that fits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.storage import stored

ANCHOR_ROWS = 4_096
CANDIDATE_ROWS = 4_096
#: Anchors of a tile that are scored at a time.
SCORED_ROWS = 1_024
LEAF = 32
MOST = 2**63 - 1


def _leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``, in floating point where no partial sum can need rounding."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if most < 2**53 else a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices from seven products of half the size; odd
    sides are padded with zeros.  Additions wrap, so all that fits 64 bits is exact."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return _leaf(a, b)
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    p, q, r = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:p, :q], a[:p, q:], a[p:, :q], a[p:, q:]
    b11, b12, b21, b22 = b[:q, :r], b[:q, r:], b[q:, :r], b[q:, r:]
    out = np.empty((2 * p, 2 * r), np.int64)
    out11, out12, out21, out22 = out[:p, :r], out[:p, r:], out[p:, :r], out[p:, r:]
    out11[:] = out22[:] = strassen(a11 + a22, b11 + b22)
    out21[:] = x = strassen(a21 + a22, b11)
    out22 -= x
    out12[:] = x = strassen(a11, b12 - b22)
    out22 += x
    x = strassen(a22, b21 - b11)
    out11 += x
    out21 += x
    x = strassen(a11 + a12, b22)
    out11 -= x
    out12 += x
    out22 += strassen(a21 - a11, b11 + b12)
    out11 += strassen(a12 - a22, b21 + b22)
    return out[:m, :n]


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with those of ``b``."""
    most = np.abs(a.astype(np.float64)).max(initial=0) * np.abs(b.astype(np.float64)).max(initial=0) * a.shape[1]
    if most < 2**62:
        return strassen(a, np.ascontiguousarray(b.T))
    return np.clip(a.astype(object) @ b.T.astype(object), -MOST, MOST).astype(np.int64)


class Tile:
    """Rows of one tile by ascending id."""

    def __init__(self, rows: pa.StructArray):
        ids = rows.field("id").to_numpy(zero_copy_only=False)
        order = np.argsort(ids)
        self.ids, self.label = ids[order], rows.field("label").to_numpy(zero_copy_only=False)[order]
        self.rows = rows.field("v").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)[order]
        self.order, self.source = order, rows


def falling(row: np.ndarray) -> np.ndarray:
    """Places of the scores in ``row`` from the highest to the lowest, ties in order."""
    if len(row) > 1 << 16 or not -(1 << 46) < row.min(initial=0) <= row.max(initial=0) < 1 << 46:
        return np.argsort(-row, kind="stable")
    return np.sort((-row << 16) + np.arange(len(row))) & 0xFFFF  # score and place in one number


def _columns(found: list[tuple], others: Tile) -> list[np.ndarray]:
    """Columns of ``found``, which holds the first columns' values, places in ``others``
    and their scores."""
    if not found:
        return []
    keys, places, values = zip(*found)
    sizes = [len(x) for x in places]
    return [*(np.repeat(np.array(x, np.int64), sizes) for x in zip(*keys)), others.ids[np.concatenate(places)], np.concatenate(values)]


def best_positives(k: int):
    """(anchor, positive, score) of the ``k`` best other rows of each anchor's label."""
    def find(anchors: Tile, others: Tile) -> list[np.ndarray]:
        found = []
        for anchor, label, row in zip(anchors.ids, anchors.label, scores(anchors.rows, others.rows)):
            same = np.flatnonzero((others.label == label) & (others.ids != anchor))
            at = same[falling(row[same])[:k]]
            found.append(((anchor,), at, row[at]))
        return _columns(found, others)

    return find


def best_negatives(k: int, window: tuple[int, int]):
    """(anchor, positive, positive score, negative, score) of the ``k`` best rows of
    other labels within the window, in percent of each positive's score."""
    def find(anchors: Tile, others: Tile) -> list[np.ndarray]:
        positives, found = anchors.source.field("positives").take(pa.array(anchors.order)).to_pylist(), []
        for anchor, label, row, known in zip(anchors.ids, anchors.label, scores(anchors.rows, others.rows), positives):
            other = np.flatnonzero(others.label != label)
            other = other[falling(row[other])]
            reverse = -row[other]
            first = np.searchsorted(reverse, [-(window[1] * x["score"] // 100) for x in known])
            last = np.searchsorted(reverse, [-window[0] * x["score"] // 100 for x in known], "right")
            for positive, a, b in zip(known, first, last):
                at = other[a:min(a + k, b)]
                found.append(((anchor, positive["id"], positive["score"]), at, row[at]))
        return _columns(found, others)

    return find


def _tiles(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` packed into about ``size`` each, by a hash of the id, and the number of tiles."""
    number = max(1, -(-rows.count() // size))
    packed = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(number)).cast("int").alias(name)).agg(
        F.collect_list(F.struct(*rows.columns)).alias(f"{name}_rows"))
    return stored(packed, name), number


def _meet(anchors: tuple[DataFrame, int], others: tuple[DataFrame, int], find: Callable, schema: str) -> DataFrame:
    """What ``find`` returns for every pair of an anchor tile and another tile.  Every
    tile is copied once per tile of the other side, so the copies are shuffled: a
    broadcast would gather all of them in the driver."""
    (a, a_tiles), (b, b_tiles) = anchors, others
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = a.withColumn("other", each(b_tiles)).join(b.withColumn("anchor", each(a_tiles)).hint("merge"), ["anchor", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column("anchor_rows"), batch.column("other_rows")):
                others = Tile(y.values)
                for start in range(0, len(x.values), SCORED_ROWS):
                    columns = find(Tile(x.values.slice(start, SCORED_ROWS)), others)
                    if columns:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    names = [x.split()[0] for x in schema.split(", ")]
    return pairs.select("anchor_rows", "other_rows").mapInArrow(run, schema)


def _first(rows: DataFrame, keys: list[str], id_column: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), id_column)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score: for
    each anchor and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels with ``window[0]`` to ``window[1]`` percent
    of the positive's score.  ``rows`` holds id and label (long) and v (array of long)."""
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull()
                        & ~F.exists("v", lambda x: x.isNull()))
    single = stored(usable.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*"), "vectors")
    width = single.agg(F.max(F.size("v"))).first()[0] or 0
    padded = single.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))))
    anchors, others = padded.where(is_anchor), _tiles(padded, CANDIDATE_ROWS, "other")

    found = _meet(_tiles(anchors, ANCHOR_ROWS, "anchor"), others, best_positives(positives), "anchor_id long, id long, score long")
    best = stored(_first(found, ["anchor_id"], "id", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives")), "positives")
    found = _meet(_tiles(anchors.join(best.hint("merge"), "id"), ANCHOR_ROWS, "anchor"), others, best_negatives(negatives, window),
                  "anchor_id long, positive_id long, positive_score long, negative_id long, score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
