"""Operators on small tables with nulls, repeats and clashing columns, against plain
versions.  All texts are made up for the tests."""

import collections
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.llm import balltree, katz, language, lines, mixing, neardup, quality, repeats, tokenfiles

WORDS = "amber birch cedar delta ember flint grove heath inlet jetty knoll larch marsh north ochre pearl quartz ridge".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_lines long, shard int"


def sentence(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    shared = "Every page of this made-up site ends with this line."
    out = [(i, f"{sentence(i, 30)}\n{shared}" if i % 3 == 0 else sentence(i, 40), "en", f"s{i % 3}", 7, 1) for i in range(24)]
    first = out[1][1]
    out += [(30, first, "en", "s0", 7, 1), (31, first.replace(" ", "  "), None, None, 7, 1), (32, " ".join(["changed", *first.split()[1:]]), "en", "s0", 7, 1)]
    return out + [(40, None, None, None, None, None), (41, "", "en", "s1", 7, 1), (42, "one", "en", "s1", 7, 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_shared_lines_and_reversal(spark, docs, rows):
    index = lines.LineIndex.build(docs, shards=3)
    got = {r[0]: r for r in index.clean(docs).collect()}
    assert len(got[0]) == len(rows[0]) + 2 and got[0][4] == 7
    kept = {i for i, r in got.items() if r[1] and "made-up site" in r[1]}
    assert kept == {21} and got[0][-2:] == (2, 1) and got[40][1] is None and got[40][-2:] == (1, 0)
    later = spark.createDataFrame([(50, "x\n" + rows[0][1].split("\n")[1])], "doc_id long, text string")
    more = index.add(later)
    keepers = lambda x: {(bytes(r["key"]), r["n_docs"], r["keeper"]) for r in x.counts.collect()}
    assert max(k[2] for k in keepers(more) if k[1] > 3) == 50
    assert keepers(more.remove(later)) == keepers(index)


def test_repeated_passages(docs, rows):
    seen, want = set(), {}
    for r in sorted(rows, key=lambda r: r[0]):
        t = (r[1] or "").encode()
        grams = [t[i:i + 50] for i in range(len(t) - 49)]
        gone = {i + j for i, g in enumerate(grams) if g in seen for j in range(50)}
        seen.update(grams)
        spans = sum(i - 1 not in gone for i in gone)
        want[r[0]] = (len(t), len(gone), spans, bytes(b for i, b in enumerate(t) if i not in gone))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()}
    assert got == want and got[30][-1] == b""


def test_near_duplicates(docs, rows):
    got = {r["doc_id"]: r["class_id"] for r in neardup.classes(docs).collect()}
    assert {i: c for i, c in got.items() if i != c} == {30: 1, 31: 1, 32: 1, 41: 40}
    one = neardup.keep_one(docs)
    assert one.columns == docs.columns and {r["doc_id"] for r in one.collect()} == {r[0] for r in rows} - {30, 31, 32, 41}


def test_near_duplicates_lose_no_link(spark):
    """Many variants of one text, some linked only through others, against all pairs."""
    base, r = sentence(99, 60).split(), random.Random(5)
    texts = []
    for _ in range(70):
        words = list(base)
        for at in r.sample(range(60), r.choice((1, 2, 2, 3))):
            words[at] = f"new{r.randrange(10**6)}"
        texts.append(words)
    sets = [{tuple(w[i:i + 5]) for i in range(56)} for w in texts]
    smallest = list(range(70))
    for _ in texts:
        for a in range(70):
            for b in range(70):
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in neardup.classes(rows).collect()} == dict(enumerate(smallest))
    assert 1 < len(set(smallest)) < 70


def test_mix_reaches_targets(docs):
    got = mixing.mix_report(docs).collect()
    totals = collections.defaultdict(int)
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        totals[r["source"]] += r["taken"]
    targets = {r["source"]: r["target"] for r in got}
    assert abs(sum(targets.values()) - sum(r["size"] for r in got)) < 1e-6
    assert all(abs(totals[s] - t) <= 41 for s, t in targets.items())
    assert mixing.mix(docs).count() == sum(r["copies"] for r in got)


def test_quality_keeps_good(spark, docs):
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    measured = quality.measure(docs)
    cutoffs = quality.calibrate(measured, labels)
    kept = {r["doc_id"] for r in quality.judge(measured, cutoffs).where("kept").collect()}
    assert kept == {r["doc_id"] for r in quality.keep_good(docs, cutoffs).collect()}


def test_languages(spark):
    made = [(i, " ".join(random.Random(i).choices(w, k=12)), lang) for i in range(60)
            for lang, w in [(("en", ["the", "house", "with", "north"]), ("de", ["das", "haus", "über", "nicht"]))[i % 2]]]
    docs = spark.createDataFrame(made + [(90, None, "en"), (91, "12 34!", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict(docs, language.learn(docs.where("doc_id < 40"))).collect()}
    assert all(got[i] == lang for i, _, lang in made) and got[90] == got[91] == "und"
    assert {r["lang_pred"] for r in language.predict(docs, language.learn(docs.where("false"))).collect()} == {"und"}


def test_token_files(docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, start = Tokenizer.from_file(file), 0
    got = {r["doc_id"]: r for r in tokenfiles.write(docs, file, end=2).documents().collect()}
    for r in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*plain.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[r[0]]) == (r[0], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_top_k_with_ties(spark):
    r = np.random.default_rng(3)
    made = [(i, [float(x) for x in r.integers(-2, 3, 4)]) for i in range(300)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")])]
    df = spark.createDataFrame(made + odd, "id long, e array<double>").select("id", balltree.quantized("e").alias("v"))
    got = [tuple(x) for x in balltree.top_k(df, df.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect()]
    want = []
    for q, v in made[::50]:
        best = sorted((-int(4096 * np.dot(v, w)), i) for i, w in made if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want
    twice = df.union(df)
    assert [tuple(x) for x in balltree.top_k(twice, twice.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect()] == want


def test_backoff_scores_do_not_depend_on_shards(spark):
    """Spreading the pairs of frequent words over shards must change nothing, and every
    text, unknown words included, has a probability below 1."""
    train = [(i, w, False) for i, w in enumerate(["ash", "ash", "ash", "oak", "oak", "oak", "elm", None, "", "fir"] * 2)]
    ask = [(100, "ash", True), (101, "oak", True), (102, "elm", True), (103, "fir", True), (104, "unseen", True), (105, "", True)]
    docs = spark.createDataFrame(train + ask, "doc_id long, text string, held boolean")
    one, two = ({r["doc_id"]: r["score"] for r in katz.score(docs, F.col("held"), spread=s).collect()} for s in (10**9, 2))
    assert all(math.isclose(one[i], two[i]) for i in one)
    assert all(x < 0 for x in one.values())


def test_backoff_scores_match_plain_counts(spark):
    """Every pair of the training texts counts, also of words seen once or twice."""
    train = ["the ash grew", "the ash fell", "the oak grew", "old Yggdrasil fell", "the elm", "an elm grew", ""] + ["the ash"] * 6
    ask = ["old yggdrasil fell", "the elm grew", "an oak", "the unseen ash", "grew old", ""]
    words = lambda t: [*t.lower().split(), None]  # None: the end
    single = collections.Counter(w for t in train for w in words(t))
    pairs = collections.Counter(p for t in train for p in zip([None, *words(t)], words(t)))
    seen = lambda c: np.array([sum(n == r for n in c.values()) for r in range(1, katz.RELIABLE + 2)])
    less = lambda n, factor: n * factor[min(n, katz.RELIABLE + 1)]
    f1, f2, total = katz.discounts(seen(single)), katz.discounts(seen(pairs)), sum(single.values())
    unknown = 1 - sum(less(n, f1) for n in single.values()) / total

    def probability(v, w):
        own = lambda x: less(single[x], f1) / total if x in single else unknown
        if v not in single:
            return own(w)
        after = {b: n for (a, b), n in pairs.items() if a == v}
        kept = sum(less(n, f2) for n in after.values())
        base = single[v] + (kept >= single[v] - 1e-9)
        return less(after[w], f2) / base if w in after else (1 - kept / base) / (1 - sum(map(own, after))) * own(w)

    rows = [(i, t, i >= len(train)) for i, t in enumerate(train + ask)]
    got = {r["doc_id"]: r["score"] for r in katz.score(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), F.col("held")).collect()}
    for i, t, _ in rows:
        want = sum(math.log10(probability(v, w)) for v, w in zip([None, *words(t)], words(t)))
        assert math.isclose(got[i], want, rel_tol=1e-5), t


def test_empty_tables(spark, docs):
    none = docs.where("false")
    index = lines.LineIndex.build(none)
    assert [x.count() for x in (index.clean(none), neardup.classes(none), neardup.keep_one(none), mixing.mix_report(none), mixing.mix(none),
                                repeats.remove_repeats(none), katz.score(none, F.lit(True)))] == [0] * 7
