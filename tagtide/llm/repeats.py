"""Exact removal of passages that an earlier document already holds.

A byte goes where a string of ``LENGTH`` bytes covering it also starts in a document
with a smaller doc_id.  Strings never cross documents and are judged on the input.

Which strings repeat is settled by sorted suffixes (see ``suffixes``), but only
where a repeat is possible, so that little text is sorted:

1. Every string is represented by the least hash of its ``SEED``-byte substrings.
   Neighbours mostly have the same one and form a run, so a text has few.  A string
   whose representative occurs in one document only is unique; where all runs with
   a representative are equal, they repeat as a whole.
2. Among the others, the hash of each string rules out those that occur once.
3. What is left are runs of text that repeat.  They go to the shard of their
   representative, where all equal strings meet, each distinct run once with its
   smallest doc_id.  The shard sorts the suffixes of its runs and finds for every
   string the smallest document that has it.

A null text is empty; a null doc_id counts as smaller than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.blocks import ask, pack, shard_of, unpack, with_answers
from tagtide.llm.spans import Texts, chunks, mix
from tagtide.llm.storage import stored
from tagtide.llm.suffixes import suffix_array

LENGTH = 50
SEED = 24
#: Text in one block (a longer document has its own); a task holds some 100 bytes for each.
BLOCK_BYTES = 1 << 20
#: A shard's task holds what about so many blocks ask, however many there are.
SHARD_BLOCKS = 16
#: About how much text is sorted at once; the sort holds some 200 bytes for each.
SORTED_BYTES = 300_000
_NO_ID = -(1 << 63)
_SHORT = np.uint64(0xFFFFFFFFFFFF0000)


def _text_blocks(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch, texts in chunks(batches, limit=BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array(
                [pack(texts.data, texts.offsets, batch.column("doc_id").to_numpy())], pa.binary())], names=["block", "body"])
            number += 1

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(rows.mapInArrow(run, "block long, body binary"), "text-blocks")


class _Strings:
    """All strings of ``LENGTH`` bytes of a block, in order."""

    def __init__(self, block: tuple):
        data, offsets, self.ids = block
        self.texts = Texts(data, offsets)
        room = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
        self.of = np.repeat(np.arange(len(room)), room)
        self.at = np.arange(len(self.of)) + np.repeat(offsets[:-1] - (np.cumsum(room) - room), room)
        if len(self.at):
            least = self.texts.window_hashes(SEED)
            width, whole = 1, LENGTH - SEED + 1
            while 2 * width <= whole:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            least = np.minimum(least[:len(least) - (whole - width)], least[whole - width:])
            self._seed = least[self.at]
        else:
            self._seed = np.zeros(0, np.uint64)

    def seeds(self, some: np.ndarray) -> np.ndarray:
        """The representatives of some strings.  The least of many hashes is small, so they
        are scrambled again: shards, which are ranges of values, then hold equally many.
        Different strings may share one, so a short value will do."""
        return mix(self._seed[some]) & _SHORT

    def runs(self, use: np.ndarray) -> np.ndarray:
        """Where among the used strings a new run starts: at another seed or after a gap,
        as there is one between documents."""
        at, seed = self.at[use], self._seed[use]
        return np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (seed[1:] != seed[:-1])])[:len(at)])

    def hashes(self, use: np.ndarray) -> np.ndarray:
        """Short hashes: a string taken for a repeated one by mistake is found alone later."""
        return self.texts.hashes(self.at[use], self.at[use] + LENGTH) & _SHORT

    def run_keys(self, starts: np.ndarray) -> np.ndarray:
        """Short hashes of the whole texts of the runs of all strings: runs with one
        representative that seem equal by mistake are told apart when they are sorted."""
        last = np.append(starts[1:], len(self.at)) - 1
        return (self.texts.hashes(self.at[starts], self.at[last[:len(starts)]] + LENGTH) >> np.uint64(32)).astype(np.uint32)

    def repeating(self, seeds: list) -> tuple[np.ndarray, np.ndarray]:
        """Which strings lie in runs that repeat as a whole, and which others may repeat."""
        starts = self.runs(np.arange(len(self.at)))
        size = np.diff(np.append(starts, len(self.at)))[:len(starts)]
        _, place = np.unique(self.seeds(starts), return_inverse=True)
        return tuple(np.repeat(_flags([k[1 + i] for k in seeds])[place], size) for i in (0, 1))


def _message(keys: np.ndarray, docs: np.ndarray, shards: int) -> Iterator[tuple[int, tuple]]:
    """Distinct keys, with whether more than one document of the block has them."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    last = np.append(first[1:], len(keys)) - 1
    distinct, many = keys[first], docs[first] != docs[last]
    cuts = np.searchsorted(shard_of(distinct, shards), np.arange(shards + 1))
    for s in np.flatnonzero(np.diff(cuts)):
        yield s, (distinct[cuts[s]:cuts[s + 1]], many[cuts[s]:cuts[s + 1]])


def _bits(flags: np.ndarray) -> tuple[np.ndarray, int]:
    return np.packbits(flags), len(flags)


def _flags(parts: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """What all shards say about a block's distinct keys: shards ascend, and so do keys."""
    return np.concatenate([np.zeros(0, bool), *(np.unpackbits(bits, count=n).astype(bool) for bits, n in parts)])


def _shared_strings(asked: list[tuple]) -> tuple[list[tuple], tuple]:
    """Whether more than one document has each asked hash."""
    keys, place = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
    shared = np.bincount(place, np.concatenate([a[1] for a in asked]) + 1.0, len(keys)) > 1
    found = np.split(shared[place], np.cumsum([len(a[0]) for a in asked])[:-1])
    return [(_bits(f), "strings") for f in found], (0,)


def _ask_seeds(shards: int):
    def question(block: tuple, _: list) -> Iterator[tuple[int, tuple]]:
        strings = _Strings(block)
        starts = strings.runs(np.arange(len(strings.at)))
        seed, key, of = strings.seeds(starts), strings.run_keys(starts), strings.of[starts]
        order = np.lexsort((of, key, seed))
        seed, key, of = seed[order], key[order], of[order]
        first = np.flatnonzero(np.concatenate([[True], (seed[1:] != seed[:-1]) | (key[1:] != key[:-1])])[:len(seed)])
        many = of[first] != of[np.append(first[1:], len(of))[:len(first)] - 1]
        seed, key = seed[first], key[first]
        cuts = np.searchsorted(shard_of(seed, shards), np.arange(shards + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            p = slice(cuts[s], cuts[s + 1])
            yield s, (seed[p], key[p], many[p])

    return question


def _shared_seeds(asked: list[tuple]) -> tuple[list[tuple], tuple]:
    """Whether each distinct asked representative has more than one run, all of them
    equal; and whether it has different ones."""
    seed, key, many = (np.concatenate([a[i] for a in asked]) for i in range(3))
    seeds, first, place = np.unique(seed, return_index=True, return_inverse=True)
    shared = np.bincount(place, many + 1.0, len(seeds)) > 1
    mixed = np.bincount(place, key != key[first][place], len(seeds)) > 0
    out = []
    for own in np.split(place, np.cumsum([len(a[0]) for a in asked])[:-1]):
        own = own[np.append(True, own[1:] != own[:-1])]
        out.append((_bits((shared & ~mixed)[own]), _bits((shared & mixed)[own]), "seeds"))
    return out, (0,)


def _ask_strings(shards: int):
    def question(block: tuple, seeds: list) -> Iterator[tuple[int, tuple]]:
        strings = _Strings(block)
        use = np.flatnonzero(strings.repeating(seeds)[1])
        yield from _message(strings.hashes(use), strings.of[use], shards)

    return question


def _repeated_runs(block: tuple, known: list, shards: int) -> tuple:
    """The block's repeated strings, and its distinct runs of them by shard."""
    strings = _Strings(block)
    seeds, hashes = ([k for k in known if k[-1] == name] for name in ("seeds", "strings"))
    whole, maybe = strings.repeating(seeds)
    maybe = np.flatnonzero(maybe)
    _, place = np.unique(strings.hashes(maybe), return_inverse=True)
    whole[maybe[_flags([k[1] for k in hashes])[place]]] = True
    use = np.flatnonzero(whole)
    starts = strings.runs(use)
    size = np.diff(np.append(starts, len(use)))
    lo = strings.at[use[starts]]
    seed = strings.seeds(use[starts])
    key = mix(strings.texts.hashes(lo, lo + size + LENGTH - 1) + seed)
    _, first, place = np.unique(key, return_index=True, return_inverse=True)
    ids = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(ids, place, strings.ids[strings.of[use[starts]]])
    shard = shard_of(seed[first], shards)
    order = np.argsort(shard, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return strings, use, size, rank[place], lo[first][order], size[first][order], ids[order], seed[first][order], shard[order]


def _ask_runs(shards: int):
    def question(block: tuple, known: list) -> Iterator[tuple[int, tuple]]:
        strings, _, _, _, lo, size, ids, seed, shard = _repeated_runs(block, known, shards)
        cuts = np.searchsorted(shard, np.arange(shards + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            p = slice(cuts[s], cuts[s + 1])
            text = np.concatenate([strings.texts.data[a:a + n + LENGTH - 1] for a, n in zip(lo[p], size[p])])
            yield s, (text, size[p], ids[p], seed[p])

    return question


def smallest_holders(text: np.ndarray, size: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every string of runs that lie one after another in ``text`` (run i has
    size[i] strings), the smallest of ``ids`` among the runs that have it."""
    length = size + LENGTH - 1
    start = np.cumsum(length) - length
    symbols = np.insert(text.astype(np.int64) + 1, start, 0)  # 0 parts the runs
    begin = start + np.arange(1, len(size) + 1)
    where = np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)
    number = np.full(len(symbols), -1)
    number[where] = np.arange(len(where))
    order = suffix_array(symbols)
    order = order[number[order] >= 0]
    window = np.lib.stride_tricks.sliding_window_view(symbols, LENGTH)
    new = np.ones(len(order), bool)
    for a in range(1, len(order), 100_000):  # neighbours in order that differ within the length
        b = min(len(order), a + 100_000)
        new[a:b] = (window[order[a:b]] != window[order[a - 1:b - 1]]).any(1)
    least = np.minimum.reduceat(np.repeat(ids, size)[number[order]], np.flatnonzero(new))
    out = np.empty(len(where), np.int64)
    out[number[order]] = least[np.cumsum(new) - 1]
    return out


def _run_hashes(text: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each of the runs that lie one after another in ``text``."""
    end = np.cumsum(size + LENGTH - 1)
    return Texts(text, np.array([0, len(text)])).hashes(end - (size + LENGTH - 1), end)


def _holders(asked: list[tuple]) -> tuple[list[tuple], tuple]:
    """Per asked run, the smallest document with each of its strings."""
    text, size, ids, seed = (np.concatenate([a[i] for a in asked]) for i in range(4))
    length = size + LENGTH - 1
    end = np.cumsum(length)
    key = np.concatenate([_run_hashes(a[0], a[1]) for a in asked])  # one message at a time bounds the memory
    key, first, place = np.unique(mix(key + seed), return_index=True, return_inverse=True)
    least = np.full(len(key), np.iinfo(np.int64).max)
    np.minimum.at(least, place, ids)
    size_of, seed_of = size[first], seed[first]
    found = np.repeat(least, size_of)  # right for runs that are alone with their seed
    at = np.cumsum(size_of) - size_of
    _, group, members = np.unique(seed_of, return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(members[group] > 1)
    mixed = mixed[np.argsort(group[mixed], kind="stable")]
    while len(mixed):  # equal strings share their seed, so seeds are sorted a few at a time
        fits = max(1, int(np.searchsorted(np.cumsum(length[first[mixed]]), SORTED_BYTES, "right")))
        stop = np.searchsorted(group[mixed], group[mixed[fits - 1]], "right")
        some, mixed = mixed[:stop], mixed[stop:]
        part = np.concatenate([text[end[i] - length[i]:end[i]] for i in first[some]])
        to = np.arange(size_of[some].sum()) + np.repeat(at[some] - (np.cumsum(size_of[some]) - size_of[some]), size_of[some])
        found[to] = smallest_holders(part, size_of[some], least[some])
    out, n = [], 0
    for a in asked:
        runs = place[n:n + len(a[1])]
        n += len(a[1])
        pick = np.arange(size_of[runs].sum()) + np.repeat(at[runs] - (np.cumsum(size_of[runs]) - size_of[runs]), size_of[runs])
        out.append((found[pick], "holders"))
    return out, (0,)


def _cut(shards: int):
    def use(_: int, body: bytes, known: list) -> pd.DataFrame:
        block = unpack(body)
        holders = [k for k in known if k[-1] == "holders"]
        strings, repeated, size, run, _, size_of, *_ = _repeated_runs(block, known, shards)
        data, offsets, ids = block
        gone = np.zeros(len(data) + 1, np.int64)
        if len(repeated):
            least = np.concatenate([k[1] for k in holders])
            at = np.cumsum(size_of) - size_of
            least = least[np.arange(len(repeated)) + np.repeat(at[run] - (np.cumsum(size) - size), size)]
            starts = strings.at[repeated[least < ids[strings.of[repeated]]]]
            np.add.at(gone, starts, 1)
            np.add.at(gone, starts + LENGTH, -1)
        gone = np.cumsum(gone)[:-1] > 0
        texts = strings.texts
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        begins[inner] = gone[inner]
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        return pd.DataFrame({"doc_id": ids, "n_bytes": np.diff(offsets), "n_removed": texts.per_text(gone),
                             "n_spans": texts.per_text(begins), "kept": kept})

    return use


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id long, text): doc_id, n_bytes, n_removed, n_spans
    (removed runs) and kept, the remaining bytes, which may part a character."""
    blocks = _text_blocks(docs)
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count() // SHARD_BLOCKS)
    known = ask(blocks, None, _ask_seeds(shards), _shared_seeds, "shared-seeds")
    known = known.unionByName(ask(blocks, known, _ask_strings(shards), _shared_strings, "shared-strings"))
    known = known.unionByName(ask(blocks, known, _ask_runs(shards), _holders, "smallest-holders"))
    out = with_answers(blocks, known, _cut(shards), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")))
