"""A word bigram model with Katz backoff, trained and applied in one pass of messages.

Good-Turing discounts take probability from words and word pairs seen up to
``RELIABLE`` times.  A pair that was seen has its discounted share; any other gets
the word's own probability times the backoff weight of the word before it, which
is set so that the probabilities after each word add up to exactly 1.  Words never
seen share what the discounts took from single words; after them, words have their
own probability.

The tables of counts lie in shards by the hash of the (first) word.  The pairs of
very frequent first words are spread over several shards, one for every ``SPREAD``
occurrences, whose parts of the backoff sums are added up.

A text is its words (A-Z in lower case) and one end; null counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.blocks import ask, pack, shard_of, totals, unpack, with_answers
from tagtide.llm.spans import chunks, mix
from tagtide.llm.storage import stored

RELIABLE = 5
SPREAD = 2_000_000
BLOCK_WORDS = 1_000_000
_END = np.uint64(0x5851F42D4C957F2D)


def token_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Blocks of about ``BLOCK_WORDS`` tokens (see ``_read``): distinct word hashes, the
    most frequent first, the tokens as places among them, tokens per document, doc_ids
    and held-out flags."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple] = []
        number = TaskContext.get().partitionId() << 32

        def emit() -> pa.RecordBatch:
            words, sizes, ids, held = (np.concatenate(x) for x in zip(*parts))
            distinct, tokens, times = np.unique(words, return_inverse=True, return_counts=True)
            parts.clear()
            order = np.argsort(-times, kind="stable")
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array(
                [pack(distinct[order], _inverse(order)[tokens].astype(np.int32), sizes, ids, held)], pa.binary())], names=["block", "body"])

        for batch, texts in chunks(batches):
            starts, ends, of = texts.words()
            place = np.searchsorted(of, np.arange(texts.count), "right")
            words = np.insert(texts.hashes(starts, ends, fold=True), place, _END)
            parts.append((words, np.bincount(of, minlength=texts.count) + 1,
                          np.array(batch.column("doc_id").to_pylist(), object), batch.column("held_out").to_numpy(zero_copy_only=False)))
            if sum(len(p[0]) for p in parts) >= BLOCK_WORDS:
                yield emit()
                number += 1
        if parts:
            yield emit()

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), held_out.alias("held_out"))
    return stored(rows.mapInArrow(run, "block long, body binary"), "token-blocks")


def _inverse(order: np.ndarray) -> np.ndarray:
    out = np.empty(len(order), np.int64)
    out[order] = np.arange(len(order))
    return out


def _read(block: tuple) -> tuple:
    """A block with its distinct words in the order of their hashes.  Stored by frequency,
    most tokens are small numbers, which take half the space."""
    words, tokens, *others = block
    order = np.argsort(words)
    return words[order], _inverse(order).astype(np.int32)[tokens], *others


def _counts_of(counts: np.ndarray) -> np.ndarray:
    """How many entries were seen once, twice, ... up to ``RELIABLE`` + 1 times."""
    return np.bincount(np.minimum(counts, RELIABLE + 2), minlength=RELIABLE + 3)[1:RELIABLE + 2]


def discounts(n: np.ndarray) -> np.ndarray:
    """Katz's factors for counts 0 to ``RELIABLE`` + 1 (1 from there on), from how
    many entries have each count.  Where too few entries make the Good-Turing
    estimate useless, the count loses a constant part of one instead."""
    n = n.astype(float)
    factor = np.ones(RELIABLE + 2)
    cut = (RELIABLE + 1) * n[RELIABLE] / n[0] if n[0] else 1.0
    less = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
    for r in range(1, RELIABLE + 1):
        good = (r + 1) * n[r] / (r * n[r - 1]) if n[r - 1] else 0.0
        d = (good - cut) / (1 - cut) if cut < 1 else 0.0
        factor[r] = d if 0 < d < 1 else 1 - less / r
    return factor


def _ask_words(shards: int):
    def question(block: tuple, _: list) -> Iterator[tuple[int, tuple]]:
        words, tokens, sizes, _, held = _read(block)
        seen = np.bincount(tokens[np.repeat(~held, sizes)], minlength=len(words))
        cuts = np.searchsorted(shard_of(words, shards), np.arange(shards + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            yield s, (words[cuts[s]:cuts[s + 1]], seen[cuts[s]:cuts[s + 1]].astype(np.uint32))

    return question


def _small(numbers: np.ndarray) -> np.ndarray:
    """Counts in the smallest type that holds them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _count_words(asked: list[tuple]) -> tuple[list[tuple], tuple]:
    words, place = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
    count = np.bincount(place, np.concatenate([a[1] for a in asked]), len(words)).astype(np.int64)
    rank = _inverse(np.argsort(-count, kind="stable"))
    found = np.split(place, np.cumsum([len(a[0]) for a in asked])[:-1])
    return [(_small(count[i]), _small(rank[i])) for i in found], (np.concatenate([[count.sum(), (count > 0).sum()], _counts_of(count)]),)


class WordProbabilities:
    """Discounted word probabilities; what is left belongs to unknown words."""

    def __init__(self, total: np.ndarray):
        self.tokens, self.types, n = int(total[0]), int(total[1]), total[2:]
        self.factor = discounts(n)
        taken = sum((1 - self.factor[r]) * r * n[r - 1] for r in range(1, RELIABLE + 1))
        self.base = self.tokens + (taken < 1e-9)  # nothing taken: unknown words get one more token's share
        self.unknown = (taken if taken >= 1e-9 else 1.0) / max(1, self.base)

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        share = counts * self.factor[np.minimum(counts, RELIABLE + 1)] / max(1, self.base)
        return np.where(counts > 0, share, self.unknown)


def _pairs(block: tuple, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and second word of every token (the first after an end is the end), and
    which tokens follow a word that training texts hold."""
    words, tokens, sizes, _, held = block
    end = np.searchsorted(words, _END)
    before = np.concatenate([[end], tokens[:-1]]).astype(np.int64)
    use = counts[before] > 0
    return before, tokens.astype(np.int64), use, np.repeat(~held, sizes)


def _distinct_pairs(block: tuple, counts: np.ndarray, number: np.ndarray, shards: int, spread: int) -> tuple:
    """The block's pairs, ordered by the shard that holds them and their words' numbers; where each token's
    pair is; and the words asked for their backoff sums, by shard."""
    before, after, use, known = _pairs(block, counts)
    words = block[0]
    by_number = np.argsort(number)
    rank = _inverse(by_number)
    pair, place = np.unique(rank[before[use]] * len(words) + rank[after[use]], return_inverse=True)
    first, second = by_number[pair // len(words)], by_number[pair % len(words)]
    parts = 1 + counts // spread
    shard = (shard_of(words, shards)[first] + (mix(words[second]) % parts[first].astype(np.uint64)).astype(np.int64)) % shards
    order = np.argsort(shard, kind="stable")
    where = _inverse(order)
    seen = np.bincount(place, known[use], len(pair)).astype(np.int64)
    heads = np.unique(before[use])
    part = np.repeat(heads, np.minimum(parts[heads], shards))
    turn = np.arange(len(part)) - np.searchsorted(part, part)
    to = (shard_of(words, shards)[part] + turn) % shards
    by = np.argsort(to, kind="stable")
    return first[order], second[order], shard[order], seen[order], where[place], part[by], to[by]


def _known_counts(known: list) -> np.ndarray:
    return np.concatenate([k[1] for k in known if len(k) == 3]).astype(np.int64)


def _numbers(known: list, shards: int) -> np.ndarray:
    """A number for every word, the same in all blocks.  Frequent words have small ones,
    so messages about pairs are short."""
    return np.concatenate([k[2].astype(np.int64) * shards + k[0] for k in known if len(k) == 3])


def _ask_pairs(shards: int, spread: int):
    def question(block: tuple, known: list) -> Iterator[tuple[int, tuple]]:
        block, counts, number = _read(block), _known_counts(known), _numbers(known, shards)
        first, second, shard, seen, _, heads, to = _distinct_pairs(block, counts, number, shards, spread)
        cuts, ends = (np.searchsorted(x, np.arange(shards + 1)) for x in (shard, to))
        for s in np.flatnonzero(np.diff(cuts) + np.diff(ends)):
            p = slice(cuts[s], cuts[s + 1])
            _, at, place = np.unique(number[second[p]], return_index=True, return_inverse=True)
            after = second[p][at]
            yield s, (_small(number[first[p]]), _small(place), _small(seen[p]), _small(number[after]), _small(counts[after]), _small(number[heads[ends[s]:ends[s + 1]]]))

    return question


def _count_pairs(total: np.ndarray):
    own = WordProbabilities(total)

    def answer(asked: list[tuple]) -> tuple[list[tuple], tuple]:
        first, second = (np.concatenate(x).astype(np.uint64) for x in ([a[0] for a in asked], [a[3][a[1]] for a in asked]))
        _, at, place = np.unique(mix(first + mix(second)), return_index=True, return_inverse=True)
        count = np.bincount(place, np.concatenate([a[2] for a in asked]), len(at)).astype(np.int64)
        real = np.flatnonzero(count)
        heads, of = np.unique(first[at[real]], return_inverse=True)
        # per first word: followers seen 1..RELIABLE times, occurrences of the others, and all followers' own probability
        few, r = np.zeros((RELIABLE + 1, len(heads) + 1), np.int64), count[real]
        for i in range(RELIABLE):
            few[i, :-1] = np.bincount(of[r == i + 1], minlength=len(heads))
        few[RELIABLE, :-1] = np.bincount(of, np.where(r > RELIABLE, r, 0), len(heads))
        likely = np.zeros(len(heads) + 1)
        likely[:-1] = np.bincount(of, own(np.concatenate([a[4][a[1]] for a in asked])[at[real]].astype(np.int64)), len(heads))
        out, n = [], 0
        for a in asked:
            i = np.searchsorted(heads, a[5])
            i = np.where(np.append(heads, np.uint64(0))[i] == a[5], i, len(heads))
            out.append((_small(count[place[n:n + len(a[0])]]), _small(few[:, i]), likely[i]))
            n += len(a[0])
        return out, (_counts_of(count),)

    return answer


def _score(shards: int, spread: int, total: np.ndarray, pairs: np.ndarray):
    words_p, factor = WordProbabilities(total), discounts(pairs)

    def use(_: int, body: bytes, known: list) -> pd.DataFrame:
        block = _read(unpack(body))
        words, tokens, sizes, ids, held = block
        counts, found = _known_counts(known), [k for k in known if len(k) == 4]
        before, after, model, _ = _pairs(block, counts)
        *_, where, heads, _ = _distinct_pairs(block, counts, _numbers(known, shards), shards, spread)
        own = words_p(counts)
        score = np.log10(own)[after]
        if found:
            seen = np.concatenate([k[1] for k in found]).astype(np.int64)[where]
            sums = np.zeros((len(words), RELIABLE + 2))
            for i in range(RELIABLE + 1):
                sums[:, i] = np.bincount(heads, np.concatenate([k[2][i] for k in found]), len(words))
            sums[:, -1] = np.bincount(heads, np.concatenate([k[3] for k in found]), len(words))
            r = np.arange(1, RELIABLE + 1)
            kept = sums[:, :RELIABLE] @ (factor[1:RELIABLE + 1] * r) + sums[:, RELIABLE]
            base = np.where(kept >= counts - 1e-9, counts + 1, counts)  # nothing left to back off with
            back = (1 - kept / np.maximum(base, 1)) / np.maximum(1 - sums[:, -1], 1e-12)
            h = before[model]
            p = np.where(seen > 0, seen * factor[np.minimum(seen, RELIABLE + 1)] / base[h], back[h] * own[after[model]])
            score[model] = np.log10(p)
        flat = np.log10((counts + 0.1) / (words_p.tokens + 0.1 * (words_p.types + 1)))[after]
        start = np.cumsum(sizes) - sizes
        add = lambda x: np.add.reduceat(x, start)
        return pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "held_out": held, "n_tokens": sizes, "n_known": add((counts > 0)[after].astype(np.int64)),
                             "train_tokens": words_p.tokens, "base_score": add(flat), "score": add(score)})

    return use


def score(docs: DataFrame, held_out: Column, spread: int = SPREAD) -> DataFrame:
    """Score every text of ``docs`` (doc_id long, text) under the model of those that
    are not held out.  Returns doc_id, held_out, n_tokens, n_known (tokens that
    training texts hold), train_tokens, base_score (words alone, each count plus
    0.1) and score, the log10 probabilities of the whole text."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = token_blocks(docs, held_out)
    words = ask(blocks, None, _ask_words(shards), _count_words, "word-counts")
    out = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    if not words.take(1):
        return docs.sparkSession.createDataFrame([], out)
    total = totals(words)
    pairs = ask(blocks, words, _ask_pairs(shards, spread), _count_pairs(total), "pair-counts")
    n = totals(pairs) if pairs.take(1) else np.zeros(RELIABLE + 1)
    return with_answers(blocks, words.unionByName(pairs), _score(shards, spread, total, n), out)
