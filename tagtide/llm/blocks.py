"""Questions from blocks of documents to shards of a table, and their answers.

Looking up every word of every document row by row would cost a shuffled row per
word.  Here a task packs what a few million words need to know into one message
per shard; a shard's task merges the messages, which together are its part of the
table, and answers each block in the order in which it asked.  Blocks are stored
first, so their numbers and contents are the same whenever a task runs again.
"""

from __future__ import annotations

import gc
import pickle
import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tagtide.llm.storage import stored

MESSAGE = "shard int, block long, body binary"
#: Answers with this block number carry totals of the shard.
TOTALS = -1


class Planes(NamedTuple):
    """An array as the first bytes of all its numbers, then the second ones, and so on:
    small or sorted numbers then compress well."""
    kind: str
    shape: tuple[int, ...]
    data: np.ndarray

    @classmethod
    def of(cls, value):
        if not isinstance(value, np.ndarray) or value.dtype.kind not in "iuf" or value.itemsize == 1:
            return value
        flat = np.ascontiguousarray(value).reshape(-1).view(np.uint8)
        return cls(value.dtype.str, value.shape, np.ascontiguousarray(flat.reshape(-1, value.itemsize).T))

    def array(self) -> np.ndarray:
        return np.ascontiguousarray(self.data.T).reshape(-1).view(self.kind).reshape(self.shape)


def pack(*values) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(tuple(map(Planes.of, values)), 5))


def unpack(body: bytes) -> tuple:
    values = pickle.loads(zstandard.ZstdDecompressor().decompress(body))
    return tuple(v.array() if isinstance(v, Planes) else v for v in values)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards as ranges of hashes: sorted hashes have ascending shards."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def ask(blocks: DataFrame, answers: DataFrame | None, question: Callable[[tuple, list], Iterator[tuple[int, tuple]]],
        answer: Callable[[list[tuple]], tuple[list[tuple], tuple]], name: str) -> DataFrame:
    """Answers (shard, block, body) to what ``question(block, answers so far)`` asks
    each shard.  ``answer`` gets all questions to a shard and returns their answers
    and the shard's totals."""
    def questions(number: int, body: bytes, known: list) -> pd.DataFrame:
        rows = [(s, number, pack(*values)) for s, values in question(unpack(body), known)]
        return pd.DataFrame(rows, columns=["shard", "block", "body"])

    def answered(asked: pd.DataFrame) -> pd.DataFrame:
        asked = asked.sort_values("block")
        found, totals = answer([unpack(x) for x in asked["body"]])
        shard = int(asked["shard"].iloc[0])
        return pd.DataFrame({"shard": shard, "block": [*asked["block"], TOTALS], "body": [pack(*x) for x in (*found, totals)]})

    out = stored(with_answers(blocks, answers, questions, MESSAGE).groupBy("shard").applyInPandas(answered, MESSAGE), name)
    release_shuffles(blocks.sparkSession)
    return out


def release_shuffles(spark) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored; it does
    so only when the driver's garbage is collected.  Python tells the JVM about objects
    it no longer needs from a thread of its own, about once a second."""
    gc.collect()
    time.sleep(2)
    spark.sparkContext._jvm.System.gc()


def with_answers(blocks: DataFrame, answers: DataFrame | None, use: Callable[[int, bytes, list], pd.DataFrame], schema: str) -> DataFrame:
    """``use(number, body, answers)`` for every block; answers come by shard."""
    if answers is None:
        def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, body in zip(batch.column("block").to_pylist(), batch.column("body")):
                    out = use(number, body.as_py(), [])
                    if len(out):
                        out["shard"] = out["shard"].astype(np.int32)
                        yield pa.RecordBatch.from_pandas(out, preserve_index=False)

        return blocks.mapInArrow(alone, schema)

    def together(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        return use(int(block["block"].iloc[0]), block["body"].iloc[0],
                   [(s, *unpack(b)) for s, b in known.sort_values("shard")[["shard", "body"]].itertuples(index=False)])

    return blocks.groupBy("block").cogroup(answers.where(f"block <> {TOTALS}").groupBy("block")).applyInPandas(together, schema)


def totals(answers: DataFrame) -> np.ndarray:
    """The sum of all shards' totals: one short array per shard reaches the driver."""
    rows = answers.where(f"block = {TOTALS}").select("body").collect()
    return sum(np.asarray(unpack(r["body"])[0]) for r in rows)
