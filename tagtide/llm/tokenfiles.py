"""Token ids in binary files that give quick access to single documents.

Documents are range-partitioned and sorted by doc_id; each partition becomes one
file:

    magic ``TOKF`` | width of an id in bytes (1 byte) | sha256 of the dictionary
    number of documents (uint64) | offsets of the compressed documents (uint64 each,
    one more than documents) | numbers of ids (uint64 each) | doc_ids (int64 each)
    | 1 where the doc_id is not null (1 byte each) | compressed documents

Every document's ids are compressed alone, with a zstandard dictionary trained on
serialized ids and shared by all files, so short documents stay small and one
can be read without the others.  A manifest table names the files that count:
what a lost or repeated task left behind is in no manifest.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.spans import Texts, chunks
from tagtide.llm.storage import new_folder, stored

MAGIC = b"TOKF"
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCS = 1_000
SAMPLE_IDS = 2_000
CACHED_WORDS = 1_000_000
LEVEL = 3


class WordEncoder:
    """Encodes texts word by word, each distinct word once, for tokenizers that
    drop white space, so that a text's ids are those of its words in a row."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._reset()

    def _reset(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: Texts, end: int | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and the offsets between them."""
        starts, ends, of = texts.words()
        words, first, inverse = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, words)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != words) if len(self.known) else np.arange(len(words))
        if len(new):
            if len(self.known) + len(new) > CACHED_WORDS:
                self._reset()
                new = np.arange(len(words))
            data, s, e = texts.data.tobytes(), starts[first[new]].tolist(), ends[first[new]].tolist()
            found = [x.ids for x in self.tokenizer.encode_batch_fast([data[a:b].decode() for a, b in zip(s, e)], add_special_tokens=False)]
            size = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter((i for x in found for i in x), np.uint32, int(size.sum()))
            known = np.concatenate([self.known, words[new]])
            order = np.argsort(known)
            self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])[order]
            self.known, self.size = known[order], np.concatenate([self.size, size])[order]
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.known, words)
        start, size = self.start[at][inverse], self.size[at][inverse]
        if end is not None:  # one more "word" at the end of every text
            place = np.searchsorted(of, np.arange(texts.count), "right")
            start, size = np.insert(start, place, len(self.ids)), np.insert(size, place, 1)
            of = np.insert(of, place, np.arange(texts.count))
        pool = np.append(self.ids, np.uint32(end or 0))
        total = np.cumsum(size)
        ids = pool[np.arange(total[-1] if len(total) else 0) + np.repeat(start - (total - size), size)]
        return ids, np.concatenate([[0], np.cumsum(np.bincount(of, size, texts.count).astype(np.int64))])


_encoders: dict[str, WordEncoder] = {}


def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per worker process, which keeps the words it has seen."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


@dataclass
class TokenFiles:
    """A written set of token files: manifest (shard, path, n_docs, n_ids) and dictionary."""

    manifest: DataFrame
    dictionary: bytes

    def documents(self) -> DataFrame:
        """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of
        every document, read from the files."""
        before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
        files = self.manifest.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
        dictionary = self.dictionary

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                    file = TokenFile(path, dictionary)
                    for a in range(0, len(file), 10_000):
                        part = range(a, min(len(file), a + 10_000))
                        sums = [zlib.crc32(file.ids(i).astype("<u4").tobytes()) for i in part]
                        sizes = file.sizes[a:part.stop].astype(np.int64)
                        ends = start + np.cumsum(sizes)
                        start = int(ends[-1])
                        ids = pa.array(file.doc_ids[a:part.stop], mask=file.valid[a:part.stop] == 0)
                        yield pa.RecordBatch.from_arrays([ids, pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])

        n = int(self.manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return files.select("path", "start", "shard").repartition(n, "shard").mapInArrow(
            run, "doc_id long, start long, n_tokens long, ids_crc32 long")


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str, dictionary: bytes):
        store, path = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(path)
        head = self.file.read(45)
        if head[:4] != MAGIC or head[5:37] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is no token file of this dictionary")
        self.type = np.dtype(f"<u{head[4]}")
        n = int(np.frombuffer(head[37:], "<u8")[0])
        read = lambda kind, size: np.frombuffer(self.file.read(np.dtype(kind).itemsize * size), kind)
        self.offsets, self.sizes, self.doc_ids, self.valid = read("<u8", n + 1), read("<u8", n), read("<i8", n), read("u1", n)
        self.body = self.file.tell()
        self.plain = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def __len__(self) -> int:
        return len(self.sizes)

    def ids(self, i: int) -> np.ndarray:
        """The ids of the i-th document."""
        a, b = int(self.offsets[i]), int(self.offsets[i + 1])
        self.file.seek(self.body + a)
        return np.frombuffer(self.plain.decompress(self.file.read(b - a)), self.type)


def _train(docs: DataFrame, tokenizer_file: str, end: int | None) -> bytes:
    """A dictionary from the first ``SAMPLE_IDS`` ids of up to ``SAMPLE_DOCS``
    documents, drawn by hash.  It affects only the size of the files."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch, texts in chunks(batches):
            ids, offsets = encoder.encode(texts, end)
            kind = np.dtype(f"<u{encoder.width}")
            yield pa.RecordBatch.from_arrays([pa.array([ids[a:min(b, a + SAMPLE_IDS)].astype(kind).tobytes()
                                                        for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())], names=["ids"])

    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").mapInArrow(run, "ids binary").limit(2 * SAMPLE_DOCS).collect()
    samples = sorted(bytes(r["ids"]) for r in rows)
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few documents to learn from
        return b""


def write(docs: DataFrame, tokenizer_file: str, end: int | None = None, folder: str | None = None) -> TokenFiles:
    """Encode ``docs`` (doc_id long, text) and write them in ascending doc_id order
    (null first) under ``folder``, by default a new one in the shared checkpoint
    folder.  A null text counts as empty."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    folder = folder or new_folder(spark, "token-files")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    dictionary = _train(docs, tokenizer_file, end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(tokenizer_file), TaskContext.get().partitionId()
        kind = np.dtype(f"<u{encoder.width}")
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        frames, sizes, ids, valid = [], [], [], []
        for batch, texts in chunks(batches):
            found, offsets = encoder.encode(texts, end)
            found = found.astype(kind)
            frames += [packer.compress(found[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
            sizes.append(np.diff(offsets))
            ids.append(batch.column("doc_id").fill_null(0).to_numpy())
            valid.append(batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False))
        if not frames:
            return
        sizes, ids, valid = map(np.concatenate, (sizes, ids, valid))
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.tokens"
        store, local = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(local), recursive=True)
        with store.open_output_stream(local) as out:
            out.write(MAGIC + bytes([encoder.width]) + hashlib.sha256(dictionary).digest() + np.array([len(frames)], "<u8").tobytes())
            out.write(np.concatenate([[0], np.cumsum([len(x) for x in frames])]).astype("<u8").tobytes())
            out.write(sizes.astype("<u8").tobytes() + ids.astype("<i8").tobytes() + valid.astype("u1").tobytes())
            for frame in frames:
                out.write(frame)
        yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([path]), pa.array([len(frames)]), pa.array([int(sizes.sum())])],
                                         names=["shard", "path", "n_docs", "n_ids"])

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
    return TokenFiles(stored(ordered.mapInArrow(run, "shard long, path string, n_docs long, n_ids long"), "token-manifest"), dictionary)
