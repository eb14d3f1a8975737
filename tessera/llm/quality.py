"""Judge text quality from trusted good texts and unlabelled ones.

Bad text has no fixed look, so nothing is learned from texts labelled bad.
What the unlabelled corpus holds beyond its share of good texts stands for it:
the risk of calling unlabelled text good, less the part that good texts
explain, is the risk on bad text.  That difference estimates something that
can't be negative, so it counts as zero where it falls below, which keeps the
fit from gaining on noise.

With the squared loss and a score linear in the features, this risk depends on
the corpus only through sums over its texts.  One pass over all of them gives
the sums, and the minimum follows exactly, without sampling or gradient steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text_arrays as ta
from tessera.llm.moments import outer_sums
from tessera.llm.storage import materialise
from tessera.sources.tables import read_table

# What a byte looks like: 0 lower-case or not ASCII, 1 upper-case, 2 digit, 3 blank, 4 line break,
# 5 punctuation of sentences, 6 other symbols, 7 the same mark as the byte before.
_LOOKS = np.full(256, 6, dtype=np.int64)
for _look, _bytes in enumerate([bytes(range(97, 123)) + bytes(range(128, 256)), bytes(range(65, 91)), b"0123456789", b" \t",
                                b"\n\v\f\r", b".,;:?!'\"()-"]):
    _LOOKS[list(_bytes)] = _look
#: A word counts as repeated when it stands this many words before, too.
LAGS = (1, 2, 3, 4)
SHAPES = 8 ** 3
WIDTH = SHAPES + len(LAGS) + 1


def looks(data: np.ndarray) -> np.ndarray:
    out = _LOOKS[data]
    again = np.flatnonzero((data[1:] == data[:-1]) & (out[1:] >= 5)) + 1
    out[again] = 7
    return out


def describe(column: pa.Array) -> np.ndarray:
    """One row of bytes per text: square roots of the shares of each three looks in a row and of repeated words.

    The last entry is always 255.  Null and empty texts have zeros elsewhere.
    """
    texts = ta.Texts(column)
    n = len(column)
    counts = np.zeros((n, WIDTH))
    if len(texts.data) > 2:
        look = looks(texts.data)
        shapes = look[:-2] * 64 + look[1:-1] * 8 + look[2:]
        owner = np.repeat(np.arange(n), np.diff(texts.bounds))
        inside = owner[:-2] == owner[2:]
        counts[:, :SHAPES] = np.bincount(owner[:-2][inside] * SHAPES + shapes[inside], minlength=n * SHAPES).reshape(n, SHAPES)
        counts[:, :SHAPES] /= np.maximum(counts[:, :SHAPES].sum(axis=1, keepdims=True), 1)
        starts, ends, bounds = texts.words()
        words = texts.word_hashes(starts, ends)
        text = np.repeat(np.arange(n), np.diff(bounds))
        for i, lag in enumerate(LAGS):
            same = (words[lag:] == words[:-lag]) & (text[lag:] == text[:-lag])
            counts[:, SHAPES + i] = np.bincount(text[lag:][same], minlength=n) / np.maximum(np.diff(bounds), 1)
    counts[:, -1] = 1
    return np.rint(255 * np.sqrt(counts)).astype(np.uint8)


def features(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, WIDTH) / 255


def fit_weights(positive: np.ndarray, unlabelled: np.ndarray, prior: float, ridge: float = 1e-4) -> np.ndarray:
    """Weights of least non-negative risk for a score that should be 1 for good texts and -1 for others.

    Both arguments are means of x xᵀ over texts whose last feature is 1.  The
    risk is f + max(0, g): f = prior * E[(1 - wx)²] over good texts, and
    g = E[(1 + wx)²] over unlabelled less prior times the same over good ones.
    The maximum is that of t * g over t from 0 to 1, and f + t * g is convex for
    every such t, so the best w is the one at the largest t that keeps g >= 0.
    """
    mean_p, mean_u = positive[-1], unlabelled[-1]

    def best(t: float) -> np.ndarray:
        curve = t * unlabelled + (1 - t) * prior * positive
        return np.linalg.solve(curve + ridge * np.eye(len(curve)), prior * (1 + t) * mean_p - t * mean_u)

    def rest(w: np.ndarray) -> float:
        return (1 + 2 * w @ mean_u + w @ unlabelled @ w) - prior * (1 + 2 * w @ mean_p + w @ positive @ w)

    w = best(1.0)
    if rest(w) >= 0:
        return w
    low, high = 0.0, 1.0
    for _ in range(50):
        t = (low + high) / 2
        low, high = (t, high) if rest(best(t)) >= 0 else (low, t)
    return best(low)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in ta.slices(batch, "text"):
            rows = describe(part.column("text"))
            yield pa.record_batch([part.column("id"), pa.array([row.tobytes() for row in rows], pa.binary())], names=["id", "looks"])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", prior: float | None = None) -> DataFrame:
    """Each row's id and `score`, the estimated chance from 0 to 1 that its text is good.

    `labels` has ids and 1 for good texts.  Ids with contrary labels count as
    not good.  `prior` is the share of good texts in the corpus; by default the
    share among the labelled ids, which is right where these were drawn at random.
    All of `docs` serves as unlabelled text, whatever its labels.

    Null and empty texts are judged like any other, by what their lack of
    features says; ids may repeat or be null.  Without a good text that has a
    label, every score is the prior, or 0 where there are no labels at all.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.min(F.col(label_col).cast("int")).alias("good"))
    if prior is None:
        prior = known.agg(F.avg("good")).first()[0] or 0.0
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    described = materialise(texts.mapInArrow(_described, f"id {kind}, looks binary"), "text-looks")
    sums = outer_sums(described, lambda batch: [("unlabelled", features(batch.column("looks")))])
    good = described.join(known.where("good = 1").select("id"), "id", "left_semi")
    sums |= outer_sums(good, lambda batch: [("good", features(batch.column("looks")))])
    if "good" not in sums:
        return docs.select(id_col, F.lit(float(prior)).alias("score"))
    means = {name: total / total[-1, -1] for name, total in sums.items()}
    weights = fit_weights(means["good"], means["unlabelled"], prior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = np.clip((1 + features(batch.column("looks")) @ weights) / 2, 0, 1)
            yield pa.record_batch([batch.column("id"), pa.array(chance)], names=[id_col, "score"])

    return described.mapInArrow(score, f"`{id_col}` {kind}, score double")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score; labels of a third of the ids, those held out, are not used."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    scored = score_quality(read_table(spark, source_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
