"""Near-duplicate documents by DartMinHash.

A document is a weighted set: its five-word shingles (A-Z in lower case) with the
number of times they occur.  Two documents are near-duplicates where the weighted
Jaccard similarity of these sets, shared weight over joint weight, is 0.8 or
more; near-duplicates of near-duplicates belong to the same class.

Signatures come from darts.  A hash throws darts at the plane of (shingle weight,
rank), one a unit of area on average.  A document sees the darts that fall within
its shingles' weights, up to the rank at which enough are seen to fill all
coordinates, and each coordinate keeps its dart of least rank.  Two documents
keep the same dart with a probability equal to their similarity, and the work
grows with the shingles plus the darts, not with their product.

Documents that agree on all rows of a band are candidates, and each pair of them
ends in one class or is compared on the whole shingle sets.  Most are settled by
comparing a band's group with one member at a time, the center: first a member
drawn by hash, then the one most similar to it, which in a group of copies is close
to their original.  Members still outside the center's class are then compared with
the whole group in blocks of bounded size, by matrix products within tasks that
return only links which join two classes.

A text of one to four words is a single shingle.  A text without words, null or
empty, is a duplicate of equal texts only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.components import components
from tagtide.llm.cuckoo import _turns
from tagtide.llm.spans import Texts, chunks, mix
from tagtide.llm.storage import stored

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 16
ROWS = 4
CENTERS = 2
#: Documents and bytes of shingle hashes that meet in one block of a group.
BLOCK_ROWS = 1_000
BLOCK_BYTES = 4 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: P(X <= n) of a Poisson variable with mean 1, scaled to 32 bits.
_POISSON = np.array([int(sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)) * 2**32) for n in range(12)], np.uint64)


def shingles(texts: Texts, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle; the second and later occurrences of a
    shingle in a text have hashes of their own, so that sets of hashes carry weights."""
    starts, ends, of = texts.words()
    words = texts.hashes(starts, ends, fold=True)
    if not len(words):
        return of, words
    first = np.searchsorted(of, np.arange(texts.count))
    count = np.bincount(of, minlength=texts.count)
    place = np.arange(len(of)) - first[of]
    begins = (place <= count[of] - size) | (place == 0)
    at = np.flatnonzero(begins)
    key = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = place[at] + k < count[of[at]]
        key = mix(key + _STEP + np.where(inside, words[np.minimum(at + k, len(words) - 1)], np.uint64(0)))
    of = of[at]
    again = _turns(key + mix(of.astype(np.uint64)))
    return of, np.where(again > 0, mix(key + again.astype(np.uint64) * _STEP), key)


def signatures(of: np.ndarray, keys: np.ndarray, count: int, coordinates: int) -> np.ndarray:
    """``count`` x ``coordinates`` darts of least rank.  ``of`` gives the document of
    each unit of weight, ``keys`` its hash; documents without weight get zeros."""
    out = np.zeros((count, coordinates), np.uint64)
    weight = np.bincount(of, minlength=count)
    reach = coordinates * (math.log(coordinates) + 2) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        unit = np.flatnonzero(todo[of])
        cells = np.ceil(reach[of[unit]]).astype(np.int64)
        unit = np.repeat(unit, cells)
        cell = np.arange(len(unit)) - np.repeat(np.cumsum(cells) - cells, cells)
        seed = mix(keys[unit] + (cell + 1).astype(np.uint64) * _STEP)
        darts = np.searchsorted(_POISSON, seed >> np.uint64(32), "right")
        pick = np.repeat(np.arange(len(unit)), darts)
        dart = np.arange(len(pick)) - np.repeat(np.cumsum(darts) - darts, darts)
        value = mix(seed[pick] + (dart + 1).astype(np.uint64) * _STEP)
        rank = cell[pick] + (value >> np.uint64(32)) / 2**32
        doc = of[unit[pick]]
        seen = rank < reach[doc]
        value, rank, doc = value[seen], rank[seen], doc[seen]
        coordinate = ((value & np.uint64(0xFFFFFFFF)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(-rank, kind="stable")  # the last one written, the least rank, stays
        out[todo] = 0
        out[doc[order], coordinate[order]] = value[order]
        todo &= (out == 0).any(1)  # some coordinate saw no dart: look twice as far
        reach[todo] *= 2
    return out


def _band_hashes(darts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    key = np.zeros((len(darts), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
    for r in range(rows):
        key = mix(key * _STEP + darts[:, r::rows][:, :bands])
    return key


def _signed(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            of, keys = shingles(texts)
            found = _band_hashes(signatures(of, keys, texts.count, bands * rows), bands, rows).astype(np.int64)
            found = pa.ListArray.from_arrays(pa.array(np.arange(texts.count + 1) * bands, pa.int32()), pa.array(found.ravel()))
            filled = pa.array(np.bincount(of, minlength=texts.count) > 0)
            yield pa.RecordBatch.from_arrays([batch.column("node"), found], names=["node", "bands"]).filter(filled)

    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in chunks(batches):
        of, keys = shingles(texts)
        keys = (keys >> np.uint64(32)).astype(np.uint32)
        order = np.lexsort((keys, of))
        cuts = np.searchsorted(of, np.arange(texts.count + 1))
        keys = keys[order]
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array([keys[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
            names=["node", "shingles"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
            both = np.concatenate([np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(shared / max(1, len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(out, pa.float64())],
                                         names=["a", "b", "similarity"])


def _similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the similarity of their shingle sets."""
    x, y = (sets.select(F.col("node").alias(n), F.col("shingles").alias(s)) for n, s in (("a", "x"), ("b", "y")))
    return stored(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y")
                  .mapInArrow(_compared, "a binary, b binary, similarity double"), "similarities")


def shared_counts(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many hashes every set of ``x`` shares with every set of ``y``."""
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(k) for k in sets])) for sets in (x, y)]
    common = np.intersect1d(*(keys for keys, _ in sides))
    placed = []
    for keys, row in sides:
        at = np.minimum(np.searchsorted(common, keys), max(0, len(common) - 1))
        known = common[at] == keys if len(common) else np.zeros(len(keys), bool)
        order = np.argsort(at[known], kind="stable")
        placed.append((at[known][order], row[known][order]))
    out = np.zeros((len(x), len(y)), np.float32)
    for begin in range(0, len(common), 4096):
        parts = []
        for (at, row), sets in zip(placed, (x, y)):
            some = slice(*np.searchsorted(at, [begin, begin + 4096]))
            part = np.zeros((len(sets), 4096), np.float32)
            part[row[some], at[some] - begin] = 1
            parts.append(part)
        out += parts[0] @ parts[1].T
    return out


def _joining_links(similarity: float):
    """Links between rows that ask and rows that answer, as many as join their classes."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        label = pd.factorize(rows["component"])[0]
        asks = rows["asks"].to_numpy()
        x, y = np.flatnonzero(asks), np.flatnonzero(~asks)
        links = []
        if len(x) and len(y):
            sets = [np.frombuffer(k, np.uint32) for k in rows["shingles"]]
            shared = shared_counts([sets[i] for i in x], [sets[i] for i in y]).astype(np.float64)
            size = np.array([len(k) for k in sets])
            near = shared / (size[x][:, None] + size[y] - shared) >= similarity
            i, j = np.nonzero(near & (label[x][:, None] != label[y]))
            parent = list(range(len(rows)))

            def root(n: int) -> int:
                while parent[n] != n:
                    parent[n] = n = parent[parent[n]]
                return n

            for a, b in zip(x[i].tolist(), y[j].tolist()):
                p, q = root(label[a]), root(label[b])
                if p != q:
                    parent[p] = q
                    links.append((a, b))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pd.DataFrame({"a": rows["node"].to_numpy()[a], "b": rows["node"].to_numpy()[b]})

    return run


def _links_in_blocks(state: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links of the members outside their center's class to all of their group."""
    asks = F.col("component") != F.col("main")
    parts = [F.greatest(F.lit(1), F.ceil(F.count(F.when(x, 1)) / BLOCK_ROWS), F.ceil(F.sum(F.when(x, F.col("size"))) / BLOCK_BYTES))
             for x in (asks, F.lit(True))]
    main = state.groupBy("band").agg(F.max(F.when(F.col("near") == 1, F.col("component"))).alias("main"))
    members = state.join(sets.select("node", F.length("shingles").alias("size")), "node").join(main, "band")
    blocks = members.groupBy("band").agg(parts[0].alias("asking"), parts[1].alias("answering"))
    members = members.join(blocks, "band")

    def dealt(rows: DataFrame, own: str, other: str, asking: bool) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        mine, theirs = F.pmod(F.xxhash64("node"), F.col(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return rows.select("band", "node", "component", F.lit(asking).alias("asks"), mine.alias(own), theirs.alias(other))

    both = dealt(members.where(asks), "asking", "answering", True).unionByName(dealt(members, "answering", "asking", False))
    return stored(both.join(sets, "node").groupBy("band", "asking", "answering")
                  .applyInPandas(_joining_links(similarity), "a binary, b binary"), "block-links")


def text_key(text="text"):
    """Name of a text: rows with equal texts share it."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def classes(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, node (its text's key), class_id
    (the smallest doc_id of its class; null only where all are) and class_node (the
    text key that goes with it)."""
    named = docs.select("doc_id", "text", text_key().alias("node"))
    signed = stored(named.select("node", "text").mapInArrow(_signed(bands, rows), "node binary, bands array<bigint>")
                    .groupBy("node").agg(F.first("bands").alias("bands")), "signatures")
    members = signed.select("node", F.explode("bands").alias("band"))
    groups = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = stored(members.join(groups, "band"), "band-members")
    sets = stored(named.join(members.select("node").distinct(), "node", "left_semi")
                  .select("node", "text").mapInArrow(_shingle_sets, "node binary, shingles binary")
                  .groupBy("node").agg(F.first("shingles").alias("shingles")), "shingle-sets")

    links = None
    state = members.select("band", "node", F.col("node").alias("component"), F.lit(None).cast("double").alias("near"))
    for turn in range(CENTERS):
        order = F.struct(F.coalesce("near", F.lit(-1.0)), F.xxhash64("band", "node", F.lit(turn)))
        centers = stored(state.where("near is null or near < 1").groupBy("band")
                         .agg(F.max_by(F.struct("node", "component"), order).alias("center"))
                         .select("band", F.col("center.node").alias("center_node"), F.col("center.component").alias("center_component")), "centers")
        pairs = (state.join(centers, "band").where("component <> center_component")
                 .select(F.col("node").alias("a"), F.col("center_node").alias("b")).distinct())
        found = _similarities(pairs, sets)
        new = found.where(F.col("similarity") >= similarity).select("a", "b")
        links = new if links is None else links.unionByName(new)
        near = found.select(F.col("a").alias("node"), F.col("b").alias("center_node"), "similarity")
        state = stored(state.select("band", "node").join(centers.select("band", "center_node"), "band")
                       .join(near, ["node", "center_node"], "left").join(components(links), "node", "left")
                       .select("band", "node", F.coalesce("component", "node").alias("component"),
                               F.when(F.col("node") == F.col("center_node"), 1.0).otherwise(F.col("similarity")).alias("near")), "band-state")
        # groups whose members are not all in one component yet
        open_bands = state.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")) \
            .where("lo <> hi").select("band")
        state = stored(state.join(open_bands, "band"), "open-bands")
    merged = components(links.unionByName(_links_in_blocks(state, sets, similarity)))

    named = stored(named.select("doc_id", "node").join(merged, "node", "left")
                   .select("doc_id", "node", F.coalesce("component", "node").alias("component")), "named")
    firsts = named.groupBy("component").agg(F.min_by(F.struct("doc_id", "node"), F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first"))
    return named.join(firsts, "component").select(
        "doc_id", "node", F.col("first.doc_id").alias("class_id"), F.col("first.node").alias("class_node"))


def keep_one(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row of each class, the one of the smallest doc_id, with all
    its columns."""
    winners = classes(docs, **settings).select("class_id", "class_node").distinct()
    names = [f"c{i}" for i in range(len(docs.columns))]
    doc_id, text = (f"c{docs.columns.index(x)}" for x in ("doc_id", "text"))
    rows = docs.toDF(*names).withColumn("node", text_key(text))
    return (rows.join(winners, (F.col("node") == F.col("class_node")) & F.col(doc_id).eqNullSafe(F.col("class_id")), "left_semi")
            .dropDuplicates(["node"]).select(*names).toDF(*docs.columns))
