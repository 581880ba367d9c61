"""Incremental removal of lines that many documents share.

An index of lines has three tables, dealt by a hash of the line into shards:

* ``references``: blocks of (line key, document), the exact record;
* ``counts``: per line key, how many documents hold it and the largest doc_id;
* ``filters``: per shard, a cuckoo filter of the keys held by at least
  ``min_docs`` documents.

Documents can be added and removed again; either updates the counts from the
references and inserts or deletes in the filters only the keys that cross
``min_docs``.  When documents are cleaned, the filters sort out the lines that
are surely not shared, and only the rest is looked up in the exact counts.

A key is the line without spaces and ``\\x09``-``\\x0D`` at its ends, A-Z in lower
case.  Keys under ``MIN_CHARS`` code points are never removed.  A null text has
one empty line and stays null; a null doc_id counts as smaller than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.cuckoo import CuckooFilter
from tagtide.llm.storage import stored

MIN_CHARS = 20
MIN_DOCS = 3
BLOCK_LINES = 200_000
_NO_ID = -(1 << 63)
_STRIP = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """The 16-byte key of a line, or None where it is too short to count."""
    key = line.strip(_STRIP).lower()
    if len(key) < MIN_CHARS or len(key) < 4 * MIN_CHARS and len(key.decode("utf-8", "replace")) < MIN_CHARS:
        return None
    return xxhash.xxh3_128_digest(key)


def _halves(keys: np.ndarray) -> np.ndarray:
    """Keys (n x 16 bytes) as n x 2 unsigned integers."""
    return np.frombuffer(keys, np.uint64).reshape(-1, 2)


def _blocks(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[bytes] = []
        ids: list[int] = []

        def flush() -> pa.RecordBatch:
            halves, docs = _halves(b"".join(keys)), np.array(ids, np.int64)
            shard = (halves[:, 1] % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            full = np.flatnonzero(cuts[1:] > cuts[:-1])
            parts = [order[cuts[s]:cuts[s + 1]] for s in full]
            keys.clear(), ids.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([halves[p].tobytes() for p in parts], pa.binary()),
                 pa.array([docs[p].tobytes() for p in parts], pa.binary())], names=["shard", "keys", "docs"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = {line_key(x) for x in (text.as_py() or "").encode().split(b"\n")} - {None}
                keys += found
                ids += [doc] * len(found)
                if len(keys) >= BLOCK_LINES:
                    yield flush()
        if keys:
            yield flush()

    return run


def _references(docs: DataFrame, shards: int) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), F.col("text").cast("string")) \
        .mapInArrow(_blocks(shards), "shard int, keys binary, docs binary")


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, keys, docs in zip(*(c.to_pylist() for c in batch.columns)):
            halves, docs = _halves(keys), np.frombuffer(docs, np.int64)
            order = np.lexsort((docs, halves[:, 0], halves[:, 1]))
            halves, docs = halves[order], docs[order]
            last = np.flatnonzero(np.append((halves[1:] != halves[:-1]).any(1), True))
            n = np.diff(last, prepend=-1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(last), shard, np.int32)), pa.array([h.tobytes() for h in halves[last]], pa.binary()),
                 pa.array(n), pa.array(docs[last])], names=["shard", "key", "n_docs", "keeper"])


def _counts(references: DataFrame) -> DataFrame:
    return (references.mapInArrow(_partial_counts, "shard int, key binary, n_docs long, keeper long")
            .groupBy("shard", "key").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")))


def _hashes(keys: pd.Series) -> np.ndarray:
    return _halves(b"".join(keys))[:, 0] if len(keys) else np.zeros(0, np.uint64)


def _update_filter(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
    """Insert the keys marked +1 and delete those marked -1 in a shard's filter."""
    shard = int((new if len(new) else old)["shard"].iloc[0])
    plus, minus = (_hashes(new.loc[new["change"] == s, "key"]) for s in (1, -1))
    state = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else CuckooFilter.sized(2 * len(plus))
    state.delete(minus)
    state.insert(plus)
    return pd.DataFrame({"shard": [shard], "filter": [state.to_bytes()]})


def _hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, docs, data in zip(*(c.to_pylist() for c in batch.columns)):
            halves = _halves(keys)
            hit = CuckooFilter.from_bytes(data).contains(halves[:, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array([h.tobytes() for h in halves[hit]], pa.binary()), pa.array(np.frombuffer(docs, np.int64)[hit])],
                names=["key", "doc"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Input: the documents' columns, then the keys to drop; output: the columns
    with the text cleaned, then lines before and lines dropped."""
    for batch in batches:
        *columns, drop, at = batch.columns
        at = at[0].as_py() if len(batch) else 0
        texts, before, gone = [], [], []
        for text, keys in zip(columns[at].to_pylist(), drop.to_pylist()):
            n = (text or "").count("\n") + 1
            if keys:
                keys = set(keys)
                lines = [x for x in text.encode().split(b"\n") if line_key(x) not in keys]
                text = b"\n".join(lines).decode()
                gone.append(n - len(lines))
            else:
                gone.append(0)
            texts.append(text)
            before.append(n)
        columns[at] = pa.array(texts, columns[at].type)
        columns += [pa.array(before, pa.int64()), pa.array(gone, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])


@dataclass
class LineIndex:
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int = MIN_DOCS

    @classmethod
    def build(cls, docs: DataFrame, shards: int | None = None, min_docs: int = MIN_DOCS) -> "LineIndex":
        """An index of the lines of ``docs`` (doc_id, text)."""
        shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        references = stored(_references(docs, shards), "line-references")
        counts = stored(_counts(references), "line-counts")
        shared = counts.where(F.col("n_docs") >= min_docs).select("shard", "key", F.lit(1).alias("change"))
        nothing = docs.sparkSession.createDataFrame([], "shard int, filter binary")
        return cls(references, counts, _filters(shared, nothing), shards, min_docs)

    def _changed(self, references: DataFrame, counts: DataFrame) -> "LineIndex":
        before, after = (x.where(F.col("n_docs") >= self.min_docs).select("shard", "key") for x in (self.counts, counts))
        change = after.join(before, ["shard", "key"], "left_anti").withColumn("change", F.lit(1)) \
            .unionByName(before.join(after, ["shard", "key"], "left_anti").withColumn("change", F.lit(-1)))
        return LineIndex(references, counts, _filters(change, self.filters), self.shards, self.min_docs)

    def add(self, docs: DataFrame) -> "LineIndex":
        """The index with further documents."""
        new = stored(_references(docs, self.shards), "line-references")
        counts = self.counts.unionByName(_counts(new)).groupBy("shard", "key") \
            .agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))
        return self._changed(self.references.unionByName(new), stored(counts, "line-counts"))

    def remove(self, docs: DataFrame) -> "LineIndex":
        """The index as if the documents of ``docs`` (doc_id, text) had never been
        added.  Only the lines they held are counted anew."""
        gone = _references(docs, self.shards)
        left = stored(_subtract(self.references, gone), "line-references")
        touched = _counts(gone).select("shard", "key")
        counts = self.counts.join(touched, ["shard", "key"], "left_anti") \
            .unionByName(_counts(left).join(touched, ["shard", "key"], "left_semi"))
        return self._changed(left, stored(counts, "line-counts"))

    def clean(self, docs: DataFrame, references: DataFrame | None = None) -> DataFrame:
        """``docs`` without the lines that at least ``min_docs`` indexed documents
        hold, except in the largest doc_id that holds them.  Returns the columns
        of ``docs`` as they were but for ``text``, then the number of lines before
        and of lines dropped as ``n_lines`` and ``n_dropped``.  Pass the references of ``docs`` where the
        index already has them."""
        references = _references(docs, self.shards) if references is None else references
        shared = self.counts.where(F.col("n_docs") >= self.min_docs).select("key", "keeper")
        hits = references.join(self.filters, "shard").select("keys", "docs", "filter") \
            .mapInArrow(_hits, "key binary, doc long")
        drop = (hits.join(shared, "key").where(F.col("doc") != F.col("keeper"))
                .groupBy("doc").agg(F.collect_set("key").alias("drop")))
        names = [f"c{i}" for i in range(len(docs.columns))]
        at = docs.columns.index("text")
        doc = F.coalesce(F.col(f"c{docs.columns.index('doc_id')}").cast("long"), F.lit(_NO_ID))
        joined = docs.toDF(*names).join(drop, doc == F.col("doc"), "left").select(*names, "drop", F.lit(at).alias("at"))
        out = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(docs.schema))
        n = len(names)
        return joined.mapInArrow(_without, f"{out}, c{n} long, c{n + 1} long").toDF(*docs.columns, "n_lines", "n_dropped")


def _filters(change: DataFrame, filters: DataFrame) -> DataFrame:
    return stored(change.groupBy("shard").cogroup(filters.groupBy("shard"))
                  .applyInPandas(_update_filter, "shard int, filter binary"), "line-filters")


def _subtract(references: DataFrame, gone: DataFrame) -> DataFrame:
    """The blocks without the references of the documents in ``gone``."""
    ids = gone.mapInArrow(_ids, "shard int, doc long").distinct()
    rows = references.mapInArrow(_rows, "shard int, key binary, doc long")
    return rows.join(ids, ["shard", "doc"], "left_anti").select("shard", F.col("key").alias("keys"),
                                                                "doc").mapInArrow(_single, "shard int, keys binary, docs binary")


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, docs in zip(batch.column("shard").to_pylist(), batch.column("docs").to_pylist()):
            ids = np.unique(np.frombuffer(docs, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), shard, np.int32)), pa.array(ids)], names=["shard", "doc"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, keys, docs in zip(*(c.to_pylist() for c in batch.columns)):
            docs = np.frombuffer(docs, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(docs), shard, np.int32)), pa.array([h.tobytes() for h in _halves(keys)], pa.binary()),
                 pa.array(docs)], names=["shard", "key", "doc"])


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows packed into one block per shard of each batch."""
    for batch in batches:
        shards = np.asarray(batch.column("shard"))
        keys, docs = batch.column("keys").to_pylist(), np.asarray(batch.column("doc"))
        for shard in np.unique(shards):
            at = np.flatnonzero(shards == shard)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([b"".join(keys[i] for i in at)], pa.binary()),
                 pa.array([docs[at].tobytes()], pa.binary())], names=["shard", "keys", "docs"])
