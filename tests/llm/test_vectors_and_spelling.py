"""Spelling variants, whitening and pieces against brute force on rows made up for these tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from retail_lake.llm.pieces import PieceEncoder, encode_texts
from retail_lake.llm.spelling import group_variants
from retail_lake.llm.whitening import complete, fit_whitening


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aabß", k=rng.randint(3, 6))) for _ in range(150)] + ["x" * 3000, "x" * 3001]
    counts = Counter({w: rng.choice([1, 2, 3, 40, 500]) for w in words})
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 2), ("ab", 3)]
    got = group_variants(spark.createDataFrame(rows, "word string, n int"), least_chars=3).collect()
    kept = {w: n for w, n in counts.items() if n >= 2}
    forms, near = {}, {w: [v for v in kept if _near(v, w)] for w in kept}
    for w in kept:
        best = min(near[w], key=lambda v: (-kept[v], v), default=None)
        forms[w] = best if best and kept[best] >= 10 * kept[w] else None

    def root(w: str) -> str:
        return root(forms[w]) if forms[w] else w

    expected = {(w, forms[w], root(w), kept[w], len(near[w]), kept.get(forms[w])) for w in kept}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert any(forms.values())


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([(None,)], "word string")).count() == 0


@pytest.mark.parametrize("size, wanted", [(40, 5), (6, 32)])
def test_whitening_equals_dense_eigenvectors(spark, size, wanted):
    rng = np.random.default_rng(2)
    x = np.round(rng.standard_normal((300, size)) @ rng.standard_normal((size, size)) * 50) + 1_000_000
    x[:100] = x[0]  # a group of copies
    rows = [(i, v, 0) for i, v in enumerate(x.tolist())]
    odd = [(900, None, 0), (901, [None] + x[0, 1:].tolist(), 0), (902, [float("nan")] * size, 0), (903, [], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, v array<double>, vector int").where(complete("v"))
    fit = fit_whitening(df, "v", wanted)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    k = min(size, wanted)
    assert fit.n == 300 and fit.sums.tolist() == x.sum(0).tolist()
    assert np.allclose(fit.values, values[::-1][:k], rtol=1e-10)
    assert np.allclose(np.abs((fit.components * vectors[:, ::-1][:, :k]).sum(0)), 1, atol=1e-12)
    white = np.array([r["white"] for r in fit.apply(df, "v", "white").orderBy("vec_id").collect()])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(k)).max() < 1e-9 and fit.identity_error < 1e-9


def test_whitening_without_spread_or_rows(spark):
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id bigint, v array<double>")
    fit = fit_whitening(same, "v")
    assert len(fit.values) == 0 and [r["w"] for r in fit.apply(same, "v", "w").collect()] == [[], []]
    assert fit_whitening(same.where("false"), "v") is None
    few = fit_whitening(spark.createDataFrame([(i, [float(i)] + [0.0] * 60) for i in range(4)], "vec_id bigint, v array<double>"), "v")
    assert len(few.values) == 1 and few.values[0] == pytest.approx(1.25)


def test_pieces_equal_the_library_on_random_texts():
    path = os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model"
    ours, library = PieceEncoder(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    letters = "       \n\tabcdethinrsTHE'.,-0129éñ中文İ▁\x00🙂"
    texts = ["".join(rng.choices(letters, k=rng.randrange(50))) for _ in range(5_000)]
    texts += [" " * n + "the" for n in range(40)] + ["a" * 5_000, "</s><s><0x0A>"]
    for text in texts:
        ids = np.frombuffer(ours.encode(text), np.int32).tolist()
        assert ids == library.encode(text), text


def test_encoding_no_rows_and_odd_ids(spark):
    path = os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model"
    docs = spark.createDataFrame([(None, "a b", 1), (1, None, 2), (1, "a b", 3)], "doc_id bigint, text string, ids int")
    got = sorted((r["doc_id"] or 0, r["decoded"]) for r in encode_texts(docs, path).collect())
    assert got == [(0, "a b"), (1, ""), (1, "a b")]
    assert encode_texts(docs.where("false"), path).count() == 0
