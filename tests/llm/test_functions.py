"""The parts that work on arrays, against plain versions."""

import os

import numpy as np
import pyarrow as pa
import sentencepiece

from tagtide.llm import cuckoo, katz, pieces, quality, spans, suffixes

TEXTS = ["", "a", "  two  words ", "x\n\ny \n z", "ß—漢字🙂 \t tab ▁", "a" * 100 + " " + "b c" * 50, "the queen of the north " * 9, "\n"]


def test_suffixes_are_sorted():
    rng = np.random.default_rng(0)
    for _ in range(300):
        t = rng.integers(0, rng.integers(1, 5), rng.integers(0, 40))
        assert suffixes.suffix_array(t).tolist() == sorted(range(len(t)), key=lambda i: t[i:].tolist())


def test_cuckoo_filter_keeps_and_forgets():
    keys = spans.mix(np.arange(5000, dtype=np.uint64))
    for room in (5000, 10):  # the second has to use its overflow
        found = cuckoo.CuckooFilter.sized(room)
        found.insert(keys)
        assert found.contains(keys).all()
        found = cuckoo.CuckooFilter.from_bytes(found.to_bytes())
        found.delete(keys[:2500])
        assert found.contains(keys[2500:]).all()
        assert found.contains(keys[:2500]).mean() < 0.01 or room == 10


def test_pieces_match_the_library_and_decode():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, texts = pieces.PieceModel(file), spans.Texts.of(pa.array(TEXTS))
    salt = np.arange(len(TEXTS), dtype=np.uint64)
    ids, at = pieces.encode_texts(model, texts, salt, dropout=0.0)
    want = sentencepiece.SentencePieceProcessor(model_file=file).encode(TEXTS)
    same = [ids[a:b].tolist() == w for a, b, w in zip(at[:-1], at[1:], want)]
    assert all(same[i] for i in range(len(TEXTS)) if "▁" not in TEXTS[i])
    runs = [pieces.encode_texts(model, texts, salt, 0.3, seed) for seed in (1, 1, 2)]
    assert all(pieces.decode_ids(model, *r) == TEXTS for r in runs)
    assert runs[0][0].tolist() == runs[1][0].tolist() != runs[2][0].tolist()


def test_every_word_draws_its_own_skipped_merges(monkeypatch):
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    salt, n = spans.mix(np.arange(4, dtype=np.uint64)), 5000
    for word in "abi":  # with the space before it, each has one possible merge
        ids, at = pieces.encode_texts(model, spans.Texts.of(pa.array([f"{word} " * n] * 4)), salt)
        assert abs((len(ids) - 4) / (4 * n) - 1.1) < 0.01
    texts = spans.Texts.of(pa.array([*TEXTS, "unbelievable internationalization of the queen " * 50]))
    salt = np.arange(texts.count, dtype=np.uint64)
    together = [pieces.encode_texts(model, texts, salt, d)[0].tolist() for d in (0.1, 0.5, 1.0)]
    monkeypatch.setattr(pieces, "WIDTHS", (0,))  # now every word is merged on its own
    assert together == [pieces.encode_texts(model, texts, salt, d)[0].tolist() for d in (0.1, 0.5, 1.0)]


def test_signals_by_hand():
    text = "one two three\none two three\n$ 5%\n\n"
    got = quality._signals(spans.Texts.of(pa.array([text, None, ""]).fill_null("")))
    assert [got[c].tolist() for c in quality.COUNTS] == [[8, 0, 0], [25, 0, 0], [2, 0, 0], [1, 0, 0], [6, 0, 0]]


def test_cutoffs_keep_the_risk():
    n = len(quality.CUTOFFS) + 1
    clean = [(0, 0)] * n
    clean[5], clean[-1] = (0, 40), (300, 0)
    few = [(0, 5), *[(0, 0)] * (n - 2), (10, 0)]  # ten good documents prove nothing
    got = quality.choose_cutoffs({"a": clean, "b": few})
    assert got["a"] == quality.CUTOFFS[5] and got["b"] == float("inf")
    assert abs(quality.binomial_tail(2, 10, 0.3) - 0.3827827864) < 1e-9


def test_discounts_lie_between_0_and_1():
    for n in ([100, 40, 20, 12, 8, 6], [5, 0, 0, 0, 0, 0], [0] * 6):
        d = katz.discounts(np.array(n))
        assert ((0 < d[1:-1]) & (d[1:-1] < 1)).all() and d[-1] == 1
