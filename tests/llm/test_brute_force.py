"""Document jobs against plain Python on a small table with odd rows: nulls, empty and
repeated texts, ties, unusual white space and one very long text.  All texts are made up."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagtide.llm import balltree, lines, mixing, pieces, quality, tokenfiles

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHARED = ["This made-up footer closes every page.", "another made-up line, used by many", "A made-up line of just two documents"]


@pytest.fixture(scope="module")
def rows():
    r = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["#tag", "50%", "Ünï", "x y", "\x0b", "\x1c"]
    out = []
    for i in range(60):
        body = [" ".join(r.choices(words, k=r.randrange(1, 30))) for _ in range(r.randrange(1, 6))]
        body += [f"  {s.upper() if i % 2 else s}\t" for n, s in enumerate(SHARED) if i % (n + 2) == 0 and (n < 2 or i < 7)]
        r.shuffle(body)
        out.append((i, "\n".join(body), f"s{r.choice([0, 0, 0, 1, 2])}"))
    out += [(100, None, "s1"), (101, "", None), (102, "\n \n", None), (103, out[3][1], "s0"), (104, "the same line\n" * 3, "s3")]
    return [*out, (105, "long words of a very long text\n" * 60_000 + "its last line", "s2")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en")).repartition(4).cache()


def test_quality_counts(spark, docs, rows):
    measured = quality.measure(docs)
    cutoffs = quality.calibrate(measured, spark.createDataFrame([(0, 1)], "doc_id long, quality int"))
    got = {r["doc_id"]: r for r in quality.judge(measured, cutoffs).collect()}
    for i, text, _ in rows:
        text = text or ""
        found = WORD.findall(text)
        windows = Counter(zip(found, found[1:], found[2:]))
        inside = {j + k for j, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
        seen, copies = set(), 0
        for line in text.split("\n"):
            copies += bool(WORD.search(line)) and line in seen
            seen.add(line)
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(inside))
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == want, i
        assert row["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_shared_lines(docs, rows):
    key = lambda line: line.strip("\x20\x09\x0a\x0b\x0c\x0d").translate({c: c + 32 for c in range(65, 91)})
    holders = {}
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    shared = {k: max(ids) for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    assert len(shared) >= 2
    got = {r["doc_id"]: r for r in lines.LineIndex.build(docs.select("doc_id", "text")).clean(docs).collect()}
    for i, text, _ in rows:
        whole = (text or "").split("\n")
        kept = [x for x in whole if shared.get(key(x), i) == i]
        row = got[i]
        assert (row["n_lines"], row["n_dropped"]) == (len(whole), len(whole) - len(kept)), i
        assert hashlib.sha256((row["text"] or "").encode()).digest() == hashlib.sha256("\n".join(kept).encode()).digest(), i


def test_source_targets(docs, rows):
    size = {i: len(WORD.findall(text or "")) for i, text, _ in rows}
    held = Counter()
    for i, _, source in rows:
        held[source] += size[i]
    names = sorted(held, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(names)}
    total, stopped = sum(held.values()), {}
    while True:  # share what is left by weight until no source is above its limit
        left = total - sum(stopped.values())
        open_sources = [s for s in names if s not in stopped]
        share = {s: left * weight[s] / sum(weight[x] for x in open_sources) for s in open_sources}
        above = {s: 3 * held[s] for s in open_sources if share[s] > 3 * held[s]}
        if not above:
            break
        stopped |= above
    want = stopped | share
    for r in mixing.mix_report(docs).collect():
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == held[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]], abs=1e-6) and 0 <= r["taken"] <= 3 * r["size"]


def test_empty_tables_of_the_other_jobs(spark, docs, tokenizer_folder):
    none = docs.where("false")
    vectors = spark.createDataFrame([], "id long, v array<long>")
    assert balltree.top_k(vectors, vectors, 3).count() == 0
    assert quality.measure(none).count() == 0
    assert pieces.encode(none, f"{tokenizer_folder}/piece_bpe_32k.model").count() == 0
    assert tokenfiles.write(none, f"{tokenizer_folder}/word_bpe_49k.json", 2).documents().count() == 0


def test_pieces_decode_to_the_text(docs, tokenizer_folder):
    got = pieces.encode_checked(docs, f"{tokenizer_folder}/piece_bpe_32k.model")
    flag = next(f.name for f in got.schema.fields if f.dataType.simpleString() == "boolean")
    assert got.count() == docs.count() and got.where(~F.col(flag)).count() == 0
