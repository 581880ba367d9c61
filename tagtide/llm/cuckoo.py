"""Cuckoo filters over 64-bit hashes, filled and emptied in bulk."""

from __future__ import annotations

import numpy as np

from tagtide.llm.spans import mix

SLOTS = 4


def _turns(bucket: np.ndarray) -> np.ndarray:
    """How many earlier entries have the same bucket."""
    order = np.argsort(bucket, kind="stable")
    run = bucket[order]
    start = np.concatenate([[True], run[1:] != run[:-1]])
    out = np.empty(len(bucket), np.int64)
    out[order] = np.arange(len(run)) - np.flatnonzero(start)[np.cumsum(start) - 1]
    return out


class CuckooFilter:
    """Answers "was this hash inserted?" with yes for all that were and, wrongly,
    for about one other in 8,000.  A fingerprint lies in one of two buckets; what
    finds no place after many moves waits in a small overflow list, so nothing
    inserted is ever lost.  Delete only what was inserted."""

    def __init__(self, table: np.ndarray, overflow: np.ndarray | None = None):
        self.table = table
        self.overflow = np.zeros(0, np.uint64) if overflow is None else overflow

    @classmethod
    def sized(cls, n: int) -> "CuckooFilter":
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, n) / SLOTS / 0.8))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (hashes >> np.uint64(48)).astype(np.uint16)
        return np.maximum(prints, np.uint16(1)), (hashes % np.uint64(len(self.table))).astype(np.int64)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)) % np.uint64(len(self.table))).astype(np.int64)

    def insert(self, hashes: np.ndarray) -> None:
        prints, bucket = self._places(hashes)
        for step in range(500):
            if not len(prints):
                return
            free = self.table[bucket] == 0
            turn = _turns(bucket)
            fits = turn < free.sum(1)
            slot = np.argmax(np.cumsum(free, 1) == (turn + 1)[:, None], axis=1)
            self.table[bucket[fits], slot[fits]] = prints[fits]
            prints, bucket, turn = prints[~fits], bucket[~fits], turn[~fits]
            if step % 2:  # both buckets are full: the first in line takes another's place
                turn = _turns(bucket)
                first, at = turn == 0, (step // 2 + bucket) % SLOTS
                moved = self.table[bucket[first], at[first]].copy()
                self.table[bucket[first], at[first]] = prints[first]
                prints[first] = np.where(moved == 0, prints[first], moved)
                prints, bucket = (np.concatenate([x[~first], x[first][moved != 0]]) for x in (prints, bucket))
            bucket = self._other(prints, bucket)
        self.overflow = np.concatenate([self.overflow, self._waiting(prints, bucket)])

    def _waiting(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return prints.astype(np.uint64) << np.uint64(48) | np.minimum(bucket, self._other(prints, bucket)).astype(np.uint64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, bucket = self._places(hashes)
        found = (self.table[bucket] == prints[:, None]).any(1)
        found |= (self.table[self._other(prints, bucket)] == prints[:, None]).any(1)
        return found | np.isin(self._waiting(prints, bucket), self.overflow) if len(self.overflow) else found

    def delete(self, hashes: np.ndarray) -> None:
        prints, bucket = self._places(hashes)
        for _ in range(2):
            left = np.arange(len(prints))
            gone = np.zeros(len(prints), bool)
            while len(left):  # one deletion a bucket at a time
                turn = _turns(bucket[left])
                now, left = left[turn == 0], left[turn > 0]
                same = self.table[bucket[now]] == prints[now][:, None]
                hit = same.any(1)
                self.table[bucket[now][hit], same[hit].argmax(1)] = 0
                gone[now[hit]] = True
            prints, bucket = prints[~gone], self._other(prints[~gone], bucket[~gone])
        for waiting in self._waiting(prints, bucket):
            self.overflow = np.delete(self.overflow, np.flatnonzero(self.overflow == waiting)[:1])

    def to_bytes(self) -> bytes:
        return np.uint64(len(self.table)).tobytes() + self.table.tobytes() + self.overflow.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        buckets = int(np.frombuffer(data, np.uint64, 1)[0])
        end = 8 + buckets * SLOTS * 2
        return cls(np.frombuffer(data[8:end], np.uint16).reshape(buckets, SLOTS).copy(),
                   np.frombuffer(data[end:], np.uint64).copy())
