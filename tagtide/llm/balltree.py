"""Exact top-k search by inner product with ball trees.

Rows are dealt into shards, and each shard gets a ball tree: every node has a
center and a radius, so no row below it can score more with a query than
``query . center + |query| * radius``.  A search opens the nodes by this bound,
the highest first, and stops where it falls below the k-th score found so far.
Each query first searches one shard; the k-th score it finds there goes with it to
all others, where most nodes then need no look.

Components are integers, so scores are exact.  Vectors that are null or hold a null
take no part; shorter vectors count as padded with zeros.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.storage import stored

SHARD_ROWS = 8_000
QUERY_ROWS = 2_000
LEAF_ROWS = 64
BATCH = 16
_LEAST = -(1 << 62)


class BallTree:
    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order, self.nodes = np.arange(len(ids)), []
        exact = rows.astype(np.float64)
        self._split(exact, order, 0, len(ids))
        self.ids, self.rows = ids[order], exact[order]
        self.safe = len(ids) == 0 or float(np.abs(exact).max(initial=0)) ** 2 * rows.shape[1] < 2**52
        self.whole = None if self.safe else rows[order]

    def _split(self, rows: np.ndarray, order: np.ndarray, lo: int, hi: int) -> int:
        """Adds the node of order[lo:hi]: (center, radius, lo, hi, left, right)."""
        part = rows[order[lo:hi]]
        center = part.mean(0) if len(part) else np.zeros(rows.shape[1])
        far = np.sqrt(((part - center) ** 2).sum(1))
        at = len(self.nodes)
        self.nodes.append((center, float(far.max(initial=0)), lo, hi, -1, -1))
        if hi - lo > LEAF_ROWS and far.max() > 0:
            one = part[far.argmax()]
            other = part[((part - one) ** 2).sum(1).argmax()]
            side = part @ (other - one)
            middle = (hi - lo) // 2
            order[lo:hi] = order[lo:hi][np.argpartition(side, middle)]
            left, right = self._split(rows, order, lo, lo + middle), self._split(rows, order, lo + middle, hi)
            self.nodes[at] = (*self.nodes[at][:4], left, right)
        return at

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query id, id, score) of the k best rows per query that reach its floor,
        ties to the smaller id.  Queries go through the tree in small batches."""
        out = []
        for a in range(0, len(queries), BATCH):
            batch = queries[a:a + BATCH].astype(np.float64)
            norm, least = np.sqrt((batch ** 2).sum(1)), floor[a:a + BATCH].copy()
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(batch)

            def bound(node: int) -> np.ndarray:
                center, radius = self.nodes[node][:2]
                top = batch @ center + norm * radius
                return top + 1e-9 * np.abs(top) + 1e-6

            agenda = [(-bound(0).max(), 0)] if len(self.ids) else []
            while agenda:
                _, node = heapq.heappop(agenda)
                use = np.flatnonzero(bound(node) >= least)
                if not len(use):
                    continue
                _, _, lo, hi, left, right = self.nodes[node]
                if left >= 0:
                    for child in (left, right):
                        heapq.heappush(agenda, (-bound(child)[use].max(), child))
                    continue
                scores = (batch[use] @ self.rows[lo:hi].T).astype(np.int64) if self.safe else \
                    queries[a:a + BATCH][use].astype(np.int64) @ self.whole[lo:hi].astype(np.int64).T
                for q, row in zip(use, scores):
                    keep = (row >= least[q]) & (self.ids[lo:hi] != query_ids[a + q])
                    if keep.any():
                        ids = np.concatenate([best[q][0], self.ids[lo:hi][keep]])
                        found = np.concatenate([best[q][1], row[keep]])
                        order = np.lexsort((ids, -found))[:k]
                        best[q] = ids[order], found[order]
                        if len(order) == k:
                            least[q] = max(least[q], found[order[-1]])
            out += [(np.full(len(i), query_ids[a + q]), i, s) for q, (i, s) in enumerate(best)]
        return out


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _search(k: int):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            width = max(rows["v"].map(len).max(), queries["v"].map(len).max())
            tree = BallTree(rows["id"].to_numpy(), _matrix(rows["v"], width))
            found = tree.search(queries["id"].to_numpy(), _matrix(queries["v"], width), queries["floor"].to_numpy(), k)
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), columns)))

    return run


def top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, id and score of the ``k`` rows with the highest inner product
    for each query, ties to the smaller id; a row with the query's own id is left out.
    Both inputs hold id (long) and v (array of long).  An id counts once, with the
    smallest of its vectors if there are several."""
    usable = lambda df: df.where(F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull())).groupBy("id").agg(F.min("v").alias("v"))
    rows, queries = stored(usable(rows), "search-rows"), stored(usable(queries), "search-queries")
    shards, parts = (max(1, -(-df.count() // n)) for df, n in ((rows, SHARD_ROWS), (queries, QUERY_ROWS)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    out = "query_id long, id long, score long"
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.withColumn("shard", deal(shards)).withColumn("part", each(parts))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).cast("int")).withColumn("home", deal(shards))

    def search(q: DataFrame) -> DataFrame:
        return candidates.groupBy("shard", "part").cogroup(q.groupBy("shard", "part")).applyInPandas(_search(k), out)

    first = stored(search(asked.withColumn("shard", F.col("home")).withColumn("floor", F.lit(_LEAST))), "search-first")
    floors = first.groupBy("query_id").agg(F.when(F.count("score") >= k, F.min("score")).alias("least")).withColumnRenamed("query_id", "id")
    rest = asked.join(floors, "id", "left").withColumn("floor", F.coalesce("least", F.lit(_LEAST))) \
        .withColumn("shard", each(shards)).where("shard <> home")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return first.unionByName(search(rest)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")


def quantized(vector: str, scale: int = 64):
    """floor(scale * x) of every component; null where one is null or not finite."""
    exact = F.transform(F.col(vector), lambda x: x.cast("double"))
    bad = F.exists(exact, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(exact, lambda x: F.floor(x * scale)))
