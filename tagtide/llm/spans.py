"""Words and lines of many texts at once, as NumPy spans over their UTF-8 bytes.

A word is a longest run of bytes other than space and ``\\x09``-``\\x0D``.  Spans
get 64-bit hashes from one running sum, so the cost per text does not depend on
how many words it has, and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


class Texts:
    """The bytes of some texts and the offsets between them (nulls are empty)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.count = data, offsets, len(offsets) - 1

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and len(column) else np.zeros(0, np.uint8)
        return cls(data, offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of each text's bytes are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word."""
        inside = ~SPACE[self.data]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(self.offsets, starts, "right") - 1

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every line; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        of_break = np.searchsorted(self.offsets, breaks, "right") - 1
        text = np.concatenate([np.arange(self.count), of_break])
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        ends = np.concatenate([breaks, self.offsets[1:]])
        end_text = np.concatenate([of_break, np.arange(self.count)])
        order = np.lexsort((starts, text))
        return starts[order], ends[np.lexsort((ends, end_text))], text[order]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
        """A hash of each span's bytes; with ``fold``, A-Z count as a-z."""
        power, inverse = _power_tables(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _BYTE)[self.data] * power[:len(self.data)], out=total[1:])
        return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def window_hashes(self, width: int) -> np.ndarray:
        """``hashes`` of all spans of ``width`` bytes, by their start."""
        power, inverse = _power_tables(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * power[:len(self.data)], out=total[1:])
        found = total[width:] - total[:-width]
        found *= inverse[:len(found)]
        found += np.uint64(width)
        return mix(found)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into row ranges of about ``limit`` bytes of text (one row
    at least), which bounds the memory of everything computed per byte."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column).fill_null("")).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(batch):
            base = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, base + limit, "right")))
            part = batch.slice(start, stop - start)
            yield part, Texts.of(part.column(column).fill_null(""))
            start = stop


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out
