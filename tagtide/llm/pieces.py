"""Encoding texts with a SentencePiece BPE model, with seeded merge-dropout.

Encoding starts from characters and merges the neighbouring pair whose joint
piece has the best score, the leftmost first, until no pair is left.  With
dropout, each merge whose turn comes is skipped for good with that probability,
drawn anew for every word of every text.  A keyed hash of the seed, the text and
the word's place says how many merges go through before the next one is skipped,
so a run can be repeated exactly.  Whatever is skipped, the pieces spell the text,
so decoding returns it unchanged.

Pieces never reach across the start of a word.  Words (with the spaces before
them) that are equal and skip the same merges have the same pieces, so these are
found once in a part of the data, all of them together in NumPy arrays.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame

from tagtide.llm.spans import Texts, chunks, mix

DROPOUT = 0.1
WIDTHS = (8, 16, 32, 64)
_MARK = "▁"
_NONE = np.int32(2**31 - 1)


class PieceModel:
    """The merges of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): i for i in plain}
        if any(_MARK in p.lstrip(_MARK) or "\n" in p for p in pieces):
            raise ValueError("the model has pieces that reach across the start of a word")
        self.n = n
        self.char = np.full(0x110000, n, np.int32)  # n: no piece of its own
        for p, i in pieces.items():
            if len(p) == 1:
                self.char[ord(p)] = i
        self.char[ord(" ")], self.char[ord(_MARK)] = self.char[ord(_MARK)], n
        ranked = sorted((i for p, i in pieces.items() if len(p) > 1), key=lambda i: -model.get_score(i))
        pairs = [(pieces[p[:k]] * (n + 1) + pieces[p[k:]], rank) for rank, p in enumerate(map(model.id_to_piece, ranked))
                 for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces]
        pairs.sort()
        self.pairs, self.ranks = (np.array(x) for x in (zip(*pairs) if pairs else ([-1], [0])))
        self.merged = np.array([*ranked, n], np.int32)
        self.rank_of = dict(pairs)
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        spelled = [b""] * n
        for p, i in pieces.items():
            spelled[i] = p.replace(_MARK, " ").encode()
        for b, i in enumerate(self.byte):
            spelled[i] = bytes([b])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_at = np.concatenate([[0], np.cumsum([len(x) for x in spelled])])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair (lower first); a large number where it can't be."""
        key = left.astype(np.int64) * (self.n + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], _NONE).astype(np.int32)


def until_skip(key: np.ndarray, n: int, dropout: float) -> np.ndarray:
    """How many merges of the words with these keys go through between the skipped
    merges ``n`` - 1 and ``n``."""
    share = ((mix(key + mix(np.array([n + 1], np.uint64))) >> np.uint64(11)) + 0.5) / (1 << 53)
    with np.errstate(divide="ignore"):
        return np.minimum(np.log(share) / np.log1p(-dropout), 1 << 30).astype(np.int64)


def merge_one(model: PieceModel, chars: np.ndarray, key: np.ndarray, dropout: float) -> tuple[list[int], list[int]]:
    """Pieces of one word and where they start, with an agenda of candidates."""
    ids, size = chars.tolist(), len(chars)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    alive, agenda = [True] * size, []

    def propose(i: int) -> None:
        j = after[i] if i >= 0 else size
        if j < size and (rank := model.rank_of.get(ids[i] * (model.n + 1) + ids[j])) is not None:
            heapq.heappush(agenda, (rank, i, j, ids[i], ids[j], after[j]))

    for i in range(size - 1):
        propose(i)
    skips, left_over = 0, int(until_skip(key, 0, dropout)[0]) if dropout else -1
    while agenda:
        rank, i, j, left, right, end = heapq.heappop(agenda)
        if not (alive[i] and j < size and alive[j] and after[i] == j and (ids[i], ids[j], after[j]) == (left, right, end)):
            continue
        if left_over == 0:
            skips += 1
            left_over = int(until_skip(key, skips, dropout)[0])
            continue
        left_over -= 1
        ids[i], alive[j], after[i] = int(model.merged[rank]), False, end
        if end < size:
            before[end] = i
        propose(i)
        propose(before[i])
    starts = [i for i in range(size) if alive[i]]
    return [ids[i] for i in starts], starts


def _merge_block(model: PieceModel, ids: np.ndarray, sizes: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``merge_one`` for the rows of a matrix, one merge per row and turn; each row
    skips the merges of its turns in ``skips``.  Returns piece ids and their starts,
    where unused places hold -1, and how many turns each row had."""
    rows, width = ids.shape
    start = np.minimum(np.arange(width + 1), sizes[:, None]).astype(np.int32)
    ids = np.concatenate([ids, np.full((rows, 1), -1, np.int32)], 1)
    out_ids, out_start, turns = ids[:, :width].copy(), start[:, :width].copy(), np.zeros(rows, np.int64)

    def ranks(left, right):
        r = model.rank(left, right)
        r[(left < 0) | (right < 0)] = _NONE
        return r

    rank = np.full((rows, width + 1), _NONE)
    rank[:, :-1] = ranks(ids[:, :-1], ids[:, 1:])
    live, columns, turn = np.arange(rows), np.arange(width + 1), 0
    while len(live):
        at = rank.argmin(1)
        best = rank[np.arange(len(live)), at]
        done = best == _NONE
        if done.any():
            out_ids[live[done]], out_start[live[done]], turns[live[done]] = ids[done, :width], start[done, :width], turn
            live, ids, start, rank, skips, sizes, at, best = (x[~done] for x in (live, ids, start, rank, skips, sizes, at, best))
            if not len(live):
                break
        skip = (skips == turn).any(1)
        turn += 1
        rank[skip, at[skip]] = _NONE
        source = np.minimum(columns + (columns > np.where(skip, width, at)[:, None]), width)
        ids, start, rank = (np.take_along_axis(x, source, 1) for x in (ids, start, rank))
        ids[:, -1], rank[:, -1], start[:, -1] = -1, _NONE, sizes
        each = np.flatnonzero(~skip)
        at = at[each]
        ids[each, at] = model.merged[best[each]]
        for i in (at, at - 1):
            ok = i >= 0
            r, i = each[ok], i[ok]
            rank[r, i] = ranks(ids[r, i], ids[r, np.minimum(i + 1, width)])
    return out_ids, out_start, turns


def _units(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
    """The texts with a space before each non-empty one, cut into words with the
    spaces before them, and into line ends."""
    filled = np.flatnonzero(np.diff(texts.offsets))
    data = np.insert(texts.data, texts.offsets[filled], 32)
    offsets = texts.offsets + np.concatenate([[0], np.cumsum(np.diff(texts.offsets) > 0)])
    texts = Texts(data, offsets)
    cut = np.zeros(len(data), bool)
    space, line = data == 32, data == 10
    cut[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    cut[offsets[filled]] = True
    starts = np.flatnonzero(cut)
    return texts, starts, np.append(starts[1:], len(data)), np.searchsorted(offsets, starts, "right") - 1


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start..start+size of every range, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def encode_texts(model: PieceModel, texts: Texts, salt: np.ndarray, dropout: float = DROPOUT,
                 seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts and the offsets between them.  ``salt`` holds a hash
    per text, from which its words draw the merges they skip."""
    texts, starts, ends, of = _units(texts)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(texts.count + 1, np.int64)
    words = texts.hashes(starts, ends)
    place = (np.arange(len(of)) - np.searchsorted(of, of)).astype(np.uint64)
    keys = mix(mix(salt + mix(np.array([seed], np.uint64) + np.uint64(1)))[of] + place)
    words, first, inverse = np.unique(words, return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]

    raw = texts.data[_ranges(starts, ends - starts)]
    lead = (raw & 0xC0) != 0x80
    codes = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    chars = model.char[codes]
    char_at = np.append(np.flatnonzero(lead), len(raw))
    begin = np.concatenate([[0], np.cumsum(lead)])[np.concatenate([[0], np.cumsum(ends - starts)])]
    sizes = np.diff(begin)

    found: list[tuple] = []
    way, ways = np.empty(len(inverse), np.int64), 0  # every word's way of being merged, and how many there are
    kind = np.searchsorted(WIDTHS, sizes)[inverse]
    for k, width in enumerate(WIDTHS):
        some = np.flatnonzero(kind == k)
        word, state = np.unique(inverse[some], return_inverse=True)
        skips, last = np.zeros((len(word), 0), np.int64), np.full(len(some), -1)
        while len(some):
            turns = []
            for part in np.array_split(np.arange(len(word)), len(word) // 50_000 + 1):
                w, grid = word[part], np.arange(width)
                inside = grid < sizes[w][:, None]
                ids = np.where(inside, chars[np.minimum(begin[w][:, None] + grid, len(chars) - 1)], -1).astype(np.int32)
                ids, at, n = _merge_block(model, ids, sizes[w], skips[part])
                row, column = np.nonzero(ids >= 0)
                found.append((ids[row, column], begin[w][row] + at[row, column], ways + part[row]))
                turns.append(n)
            way[some], ways = ways + state, ways + len(word)
            if not dropout:
                break
            # those that skip one more merge go on, together where they skip the same ones
            last = last + 1 + until_skip(keys[some], skips.shape[1], dropout)
            more = last < np.concatenate(turns)[state]
            some, state, last = some[more], state[more], last[more]
            _, first, joint = np.unique(state * (4 * width) + last, return_index=True, return_inverse=True)
            word, skips, state = word[state[first]], np.column_stack([skips[state[first]], last[first]]), joint
    some = np.flatnonzero(kind == len(WIDTHS))
    _, first, state = np.unique(some if dropout else inverse[some], return_index=True, return_inverse=True)
    way[some] = ways + state
    for i in some[first]:
        w = inverse[i]
        ids, at = merge_one(model, chars[begin[w]:begin[w + 1]], keys[i:i + 1], dropout)
        found.append((np.array(ids, np.int32), begin[w] + np.array(at), np.full(len(ids), ways)))
        ways += 1
    ids, at, of_way = map(np.concatenate, zip(*found))

    unknown = ids == model.n  # spelled by its bytes
    wide = np.where(unknown, char_at[np.minimum(at + 1, len(char_at) - 1)] - char_at[at], 1)
    spread = np.repeat(np.arange(len(ids)), wide)
    from_bytes = model.byte[raw[np.minimum(_ranges(char_at[at], wide), len(raw) - 1)]]
    ids, of_way = np.where(unknown[spread], from_bytes, ids[spread]), of_way[spread]

    length = np.bincount(of_way, minlength=ways)
    per_word = length[way]
    out = ids[_ranges((np.cumsum(length) - length)[way], per_word)]
    total = np.concatenate([[0], np.cumsum(np.bincount(of, per_word, texts.count).astype(np.int64))])
    return out.astype(np.int32), total


def decode_ids(model: PieceModel, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The texts that the ids between the offsets spell."""
    sizes = np.diff(model.spelled_at)[ids]
    data = model.spelled[_ranges(model.spelled_at[ids], sizes)].tobytes()
    at = np.concatenate([[0], np.cumsum(sizes)])[offsets]
    return [data[a + 1:b].decode("utf-8") if b > a else "" for a, b in zip(at[:-1], at[1:])]


def encode(docs: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Per document: doc_id and pieces (array of ids).  A null or empty text has
    no pieces.  The segmentation depends on the seed, the doc_id and the text
    alone, not on how the rows are split over tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        for batch, texts in chunks(batches):
            ids, offsets = encode_texts(model, texts, _salts(batch), dropout, seed)
            pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pieces], names=["doc_id", "pieces"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, pieces array<int>")


def _salts(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(str(x)) for x in batch.column("doc_id").to_pylist()], np.uint64)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and text of documents given as doc_id and pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                pieces = part.column("pieces")
                offsets = np.concatenate([[0], np.cumsum([len(x) if x.is_valid else 0 for x in pieces])])
                texts = decode_ids(model, np.asarray(pieces.flatten()), offsets)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "pieces").mapInArrow(run, f"doc_id {kind}, text string")


def encode_checked(docs: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """doc_id, pieces, n_pieces and lossless: whether the pieces, decoded again,
    spell the document's text (null counts as empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        for batch, texts in chunks(batches):
            ids, offsets = encode_texts(model, texts, _salts(batch), dropout, seed)
            same = [a == (b or "") for a, b in zip(decode_ids(model, ids, offsets), batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                 pa.array(np.diff(offsets)), pa.array(same)], names=["doc_id", "pieces", "n_pieces", "lossless"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, pieces array<int>, n_pieces long, lossless boolean")
