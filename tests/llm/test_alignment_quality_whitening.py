"""Token alignment, quality scores and whitening against plain versions.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import quality, token_alignment, whitening

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = {1: "The gardens of Łódź close at 9pm — don't wait!", 2: None, 3: "", 4: " ", 5: "a   b\t\nc  ", 6: "<|endoftext|> <s> <0x0A>",
         7: "a▁b", 8: "naïve 😀😀 １２", 9: "x" * 5000, 10: "the gardens the gardens", 11: "the gardens the gardens"}


def spans(ids: list[int], names: list[bytes]) -> list[tuple[int, int, int]]:
    ends = np.cumsum([len(names[i]) for i in ids]).tolist()
    return list(zip([0, *ends], ends, ids, strict=False))


@pytest.fixture(scope="module")
def vocabularies():
    return (token_alignment.ByteTokenizer(f"{FOLDER}/byte_bpe_50k.json"), token_alignment.PieceTokenizer(f"{FOLDER}/piece_bpe_32k.model"))


def test_alignment_matches_pairwise_comparison(spark, vocabularies):
    one, two = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    one.encode_special_tokens = True
    names = [v.token_bytes.to_pylist() for v in vocabularies]
    groups, links = {}, {}
    for doc, text in TEXTS.items():
        sides = [spans(ids, n) for ids, n in zip((one.encode(f" {text}").ids, two.encode(text or "")), names, strict=True)]
        if not text or any(b"".join(n[i] for *_, i in side) != f" {text}".encode() for side, n in zip(sides, names, strict=True)):
            sides = [[], []]
        cuts = sorted({b for _, b, _ in sides[0]} & {b for _, b, _ in sides[1]})
        within = lambda side, a, b: ",".join(str(i) for _, end, i in side if a < end <= b)
        groups[doc] = ";".join(f"{within(sides[0], a, b)}|{within(sides[1], a, b)}" for a, b in zip([0, *cuts], cuts, strict=False))
        links[doc] = [(i, j) for a, b, i in sides[0] for c, d, j in sides[1] if a < d and c < b]
    counts = Counter(pair for found in links.values() for pair in found)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)

    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in TEXTS.items()], "doc_id long, text string, row int, links string")
    got = {r.doc_id: r for r in token_alignment.align_corpus(docs, *vocabularies).collect()}
    assert got.keys() == TEXTS.keys() and got[7].n_a == 0 and got[9].n_links > 100
    for doc, row in got.items():
        assert row.groups_sha256 == (hashlib.sha256(groups[doc].encode()).hexdigest() if groups[doc] else "")
        assert row.n_groups == (groups[doc].count("|"))
        assert row.n_links == len(links[doc])
        assert row.count_sum == sum(counts[p] for p in links[doc])
        assert row.n_best == sum(counts[p] == most[p[1]] for p in links[doc])
    shown = {r.doc_id: r.groups for r in token_alignment.align(docs, *vocabularies).collect()}
    assert shown == groups


def test_ids_alone_order_the_merges(vocabularies):
    """Every token spells itself, which makes merging by token number the same as merging by the file's list."""
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    texts = [t.decode(errors="ignore") for t in vocabularies[0].ids]
    texts += [f"a{c}b 1{c}2 !{c}? {c}{c}  {c}" for c in map(chr, range(0x3100))]
    same = vocabularies[0].encode(texts).to_pylist()
    assert same == [e.ids for e in library.encode_batch([f" {t}" for t in texts], add_special_tokens=False)]


def test_alignment_of_an_empty_table(spark, vocabularies):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_corpus(docs, *vocabularies).collect() == []


RNG = np.random.default_rng(5)
WORDS = ["".join(RNG.choice(list("abcdefghijklmnop"), RNG.integers(2, 9))) for _ in range(300)]


def good_text() -> str:
    return " ".join(" ".join(RNG.choice(WORDS, RNG.integers(4, 12))).capitalize() + "." for _ in range(RNG.integers(1, 30)))


def bad_text(i: int) -> str:
    text = good_text()
    return [text.upper().replace(" ", "!! "), text.replace(" ", " | "), " ".join(w + " " + w for w in text.split())][i % 3]


def test_quality_is_learned_from_good_texts_alone(spark):
    rows = [(i, bad_text(i) if i % 4 == 0 else good_text(), i % 4 != 0) for i in range(800)]
    odd = [(None, "A text without a number."), (900, None), (901, ""), (901, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows] + [(i, t, 1) for i, t in odd], "doc_id long, text string, looks int")
    labels = spark.createDataFrame([(i, 1) for i, _, good in rows if good and i < 400] + [(None, 1), (7, 0)], "doc_id long, quality int")
    scored = quality.score_quality(docs, labels, prior=0.75).collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scored)
    score = {r.doc_id: r.score for r in scored}
    unseen = [(score[i] >= 0.5) == good for i, _, good in rows if i >= 400]
    assert np.mean(unseen) > 0.97


def test_quality_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "Some text."), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score_quality(docs, labels).collect()] == [0.0, 0.0]
    assert quality.score_quality(docs.limit(0), labels).collect() == []


def test_risk_is_least_at_the_fitted_weights():
    """Random steps away from the solution never lower the non-negative risk, whether or not its lower bound is reached."""
    for prior in (0.3, 0.95):
        good, others = RNG.normal(1, 1, (40, 5)), RNG.normal(0, 1, (60, 5))
        good[:, -1] = others[:, -1] = 1
        p, u = good.T @ good / 40, others.T @ others / 60

        def risk(w: np.ndarray) -> float:
            rest = ((1 + others @ w) ** 2).mean() - prior * ((1 + good @ w) ** 2).mean()
            return prior * ((1 - good @ w) ** 2).mean() + max(0.0, rest)

        w = quality.fit_weights(p, u, prior, ridge=1e-9)
        assert all(risk(w) <= risk(w + RNG.normal(0, size, 5)) + 1e-6 for size in (1e-3, 0.1, 1) for _ in range(200))


def test_whitening_matches_eigenvectors(spark):
    mixed = RNG.normal(size=(300, 6)) @ np.diag([9, 5, 3, 1, 0.5, 0.2]) @ RNG.normal(size=(6, 6))
    vectors = np.column_stack([mixed, np.full(300, 2.5), mixed[:, 0] + mixed[:, 1]]).astype(np.float32)
    vectors[:, 7] = vectors[:, 0]  # a constant dimension and a repeated one
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)] + [(i, vectors[0].tolist(), 1.0) for i in range(300, 500)]
    odd = [(900, None, 1.0), (901, [None] * 8, 1.0), (902, [float("nan")] * 8, 1.0), (903, [float("inf")] * 8, 1.0), (904, [], 1.0), (905, [1.0], 1.0),
           (906, [1e30] * 8, 1.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, deviation double")
    white, found = whitening.whiten(table)
    got = {r.vec_id: r for r in white.collect()}
    assert got.keys() == set(range(500))

    x = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    n, centred = len(x), (x * len(x) - x.sum(axis=0)) / len(x)
    spread, axes = np.linalg.eigh(centred.T @ centred / n)
    spread, axes = spread[::-1][:6], axes[:, ::-1][:, :6]
    assert found.n == n and found.identity_error < 1e-9
    np.testing.assert_allclose(found.explained, spread / np.trace(centred.T @ centred / n), rtol=1e-9)
    want = np.abs(centred @ axes / np.sqrt(spread))
    np.testing.assert_allclose(np.abs([got[i].whitened for i in range(300)]), want, atol=1e-7)
    assert [got[i].deviation for i in range(300)] == ((x * n - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got[400].whitened == got[0].whitened


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]])
def test_whitening_needs_different_vectors(spark, rows):
    white, found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert white.collect() == [] and found is None
