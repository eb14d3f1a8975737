"""Name the language of a text with character language models.

Each language gets an interpolated Kneser-Ney model over character n-grams.
The models share one sorted array of n-gram codes for each order, with a
column of log probabilities per language, so a text is scored against all of
them by one binary search per character.  The language with the lowest
cross-entropy per character wins.  A text that its own winner finds much
stranger than nearly all texts it was calibrated on is rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import text_arrays as ta
from tessera.llm.storage import materialise
from tessera.sources.tables import read_table

ORDER = 4
BITS = 16  # of a code for each character
DISCOUNT = 0.75
UNKNOWN = "und"
#: To calibrate, each text is judged by models of the other parts when the texts are dealt into this many.
PARTS = 5
_START, _SPACE, _RARE = 1, 32, 0xFFFF
_symbols: list[np.ndarray] = []


def _symbol_table() -> np.ndarray:
    """The symbol of every code point: letters stand for themselves, all else for a blank."""
    if not _symbols:
        points = np.arange(sys.maxunicode + 1)
        letters = np.fromiter((chr(c).isalpha() for c in points.tolist()), dtype=bool, count=len(points))
        table = np.where(letters, np.minimum(points, _RARE), _SPACE).astype(np.uint64)
        table[_START] = _START
        _symbols.append(table)
    return _symbols[0]


def gram_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code of the n-gram that ends at each symbol, the text it belongs to, and which texts have letters.

    Texts are lower-cased; every run of characters that are no letters counts as one blank.
    """
    opening = chr(_START) * (ORDER - 1)
    lowered = [opening + (t or "").lower().replace(chr(_START), " ") for t in texts]
    symbols = _symbol_table()[np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    row = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    again = np.zeros(len(symbols), dtype=bool)
    again[1:] = (symbols[1:] == _SPACE) & (symbols[:-1] == _SPACE)
    symbols, row = symbols[~again], row[~again]
    codes = symbols.copy()
    for back in range(1, ORDER):
        codes[back:] |= symbols[:-back] << np.uint64(BITS * back)
    scored = symbols != _START
    lettered = np.bincount(row[scored & (symbols != _SPACE)], minlength=len(texts)) > 0
    return codes[scored], row[scored], lettered


class KneserNey:
    """Log probabilities of all n-grams seen in any language, for every language."""

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        """`counts` has the codes and counts of each language's longest n-grams."""
        self.languages = languages
        self.grams: list[np.ndarray] = []
        self.log_p: list[np.ndarray] = []
        self.contexts: list[np.ndarray] = []
        self.log_rest: list[np.ndarray] = []
        letters = len(np.unique(np.concatenate([c & np.uint64(_RARE) for c, _ in counts])))
        self.log_uniform = -np.log(letters + 1.0)
        by_order = [counts]
        for order in range(ORDER - 1, 0, -1):
            # Below the longest n-grams, what counts is in how many contexts one is seen.
            mask = np.uint64((1 << (BITS * order)) - 1)
            by_order.append([np.unique(codes & mask, return_counts=True) for codes, _ in by_order[-1]])
        for order, level in enumerate(reversed(by_order), start=1):
            grams = np.unique(np.concatenate([c for c, _ in level]))
            contexts = np.unique(grams >> np.uint64(BITS))
            p, rest = np.zeros((len(grams), len(languages))), np.ones((len(contexts), len(languages)))
            for i, (codes, n) in enumerate(level):
                at = np.searchsorted(contexts, codes >> np.uint64(BITS))
                total = np.bincount(at, weights=n, minlength=len(contexts))
                kinds = np.bincount(at, minlength=len(contexts))
                p[np.searchsorted(grams, codes), i] = (n - DISCOUNT) / total[at]
                rest[total > 0, i] = DISCOUNT * kinds[total > 0] / total[total > 0]
            self.contexts.append(contexts)
            self.log_rest.append(np.log(rest))
            lower = self._backed_off(grams, order)
            self.grams.append(grams)
            self.log_p.append(np.log(p + np.exp(lower)).astype(np.float32))

    def _backed_off(self, codes: np.ndarray, order: int) -> np.ndarray:
        """Log probability by the next lower order, with the weight its context leaves to it."""
        context = codes >> np.uint64(BITS)
        known = self.contexts[order - 1]
        at = np.minimum(np.searchsorted(known, context), len(known) - 1)
        rest = np.where((known[at] == context)[:, None], self.log_rest[order - 1][at], 0.0)
        if order == 1:
            return rest + self.log_uniform
        return rest + self.log_probability(codes & np.uint64((1 << (BITS * (order - 1))) - 1), order - 1)

    def log_probability(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each n-gram's last character after the others, by language."""
        grams = self.grams[order - 1]
        at = np.minimum(np.searchsorted(grams, codes), len(grams) - 1)
        out = self.log_p[order - 1][at]
        new = np.flatnonzero(grams[at] != codes)
        if len(new):
            out[new] = self._backed_off(codes[new], order)
        return out

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: nats per character in each language, number of characters, whether it has letters."""
        codes, row, lettered = gram_codes(texts)
        log_p = self.log_probability(codes)
        size = np.bincount(row, minlength=len(texts))
        total = np.stack([np.bincount(row, weights=log_p[:, i], minlength=len(texts)) for i in range(len(self.languages))], axis=1)
        return -total / np.maximum(size, 1)[:, None], size, lettered


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in ta.slices(batch, "text"):
            codes, row, _ = gram_codes(part.column("text").to_pylist())
            languages = np.array(part.column("lang").to_pylist())[row]
            for lang in np.unique(languages):
                grams, n = np.unique(codes[languages == lang], return_counts=True)
                yield pa.record_batch([[lang] * len(grams), grams.view(np.int64), n], names=["lang", "gram", "n"])


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: KneserNey = shared.value
        names = pa.array(model.languages)
        for batch in batches:
            for part in ta.slices(batch, "text", 1 << 20):
                entropy, size, lettered = model.cross_entropy(part.column("text").to_pylist())
                best = entropy.argmin(axis=1)
                lowest = entropy[np.arange(len(best)), best]
                # Evidence grows with the text, but neighbouring characters are not independent.
                odds = np.exp((lowest[:, None] - entropy) * np.minimum(size, 100)[:, None] / 4)
                kept = [part.column(c) for c in part.schema.names if c != "text"]
                yield pa.record_batch(
                    [*kept, pa.array(names.take(pa.array(best)).to_pylist(), mask=~lettered),
                     np.where(lettered, 1 / odds.sum(axis=1), 0.0), lowest, size.astype(np.int64)],
                    names=[*(c for c in part.schema.names if c != "text"), "best", "score", "entropy", "size"])
    return score


def _own_entropy(shared):
    """Cross-entropy of texts in their own language, by the model that has not seen them; none where nothing else taught it."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text"):
                for i, model in enumerate(shared.value):
                    own = part.filter(pa.array([p == i and lang in model.languages for p, lang in
                                                zip(part.column("part").to_pylist(), part.column("lang").to_pylist(), strict=True)], pa.bool_()))
                    if len(own):
                        entropy, size, lettered = model.cross_entropy(own.column("text").to_pylist())
                        column = [model.languages.index(lang) for lang in own.column("lang").to_pylist()]
                        yield pa.record_batch([own.column("lang"), entropy[np.arange(len(own)), column], size.astype(np.int64)],
                                              names=["lang", "entropy", "size"]).filter(pa.array(lettered))
    return score


def _model(counts: dict[str, dict[int, tuple[np.ndarray, np.ndarray]]], without: int | None = None) -> KneserNey:
    """A model from the n-gram counts of each language's parts, but for one part; languages without others are left out."""
    languages, merged = [], []
    for lang, parts in sorted(counts.items()):
        kept = [counted for part, counted in parts.items() if part != without]
        if kept:
            grams, place = np.unique(np.concatenate([g for g, _ in kept]), return_inverse=True)
            languages.append(lang)
            merged.append((grams, np.bincount(place, np.concatenate([n for _, n in kept])).astype(np.int64)))
    return KneserNey(languages, merged)


class LanguageIdentifier:
    """A fitted model; see `fit` and `predict`."""

    def __init__(self, spark: SparkSession, model: KneserNey | None, limits: dict[str, float]):
        self.model = model
        self.limits = limits
        self._shared = spark.sparkContext.broadcast(model)

    def predict(self, rows: DataFrame, text_col: str = "text") -> DataFrame:
        """Every input row without its text, plus language, score and accepted.

        The language is one the model has learned, or "und" with score 0 for a
        null text and one without letters.  The score is the weight of evidence
        for the language against the others, 0 to 1.  `accepted` is false for
        "und" and for texts too strange for their language.  Columns of these
        names in the input give way.
        """
        others = [c for c in rows.columns if c not in (text_col, "language", "score", "accepted")]
        names = [f"column_{i}" for i in range(len(others))]
        rows = rows.select(*(F.col(c).alias(n) for c, n in zip(others, names, strict=True)),
                           F.col(text_col).cast("string").alias("text"))
        back = [F.col(n).alias(c) for c, n in zip(others, names, strict=True)]
        if self.model is None:
            return rows.select(*back, F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
        schema = T.StructType([rows.schema[n] for n in names]).add("best", "string").add("score", "double")
        schema = schema.add("entropy", "double").add("size", "long")
        scored = rows.mapInArrow(_score(self._shared), schema)
        return scored.select(*back, F.coalesce("best", F.lit(UNKNOWN)).alias("language"), "score",
                             F.coalesce(strangeness() <= self._limit(), F.lit(False)).alias("accepted"))

    def _limit(self) -> Column:
        cases = F.lit(None).cast("double")
        for language, limit in self.limits.items():
            cases = F.when(F.col("best") == language, limit).otherwise(cases)
        return cases


def strangeness() -> Column:
    """Cross-entropy less what chance explains in a short text."""
    return F.col("entropy") - 1.5 / F.sqrt(F.greatest("size", F.lit(1)))


def fit(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = 1500,
        margin: float = 1.0) -> LanguageIdentifier:
    """Learn from labelled texts; rows with a null language or text teach nothing.

    The models are fitted on about `per_language` whole texts of each language,
    chosen by a hash of the text, so their size does not grow with the corpus.
    The same texts calibrate the rejection limit, each judged by a model that
    was fitted without it: a strangeness that 99% of a language's texts keep to,
    and never that of the strangest one, plus `margin` nats.  A language with a
    single text gets the limit of all languages together.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, per_language / n).otherwise(share)
    chance = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    sample = materialise(rows.where(chance < share).withColumn("part", F.pmod(F.crc32("text"), F.lit(PARTS))), "labelled-texts")
    found = (sample.select(F.concat("part", "lang").alias("lang"), "text").mapInArrow(_count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().combine_chunks())
    if not len(found):
        return LanguageIdentifier(spark, None, {})
    of, grams, n = found.column("lang").to_numpy(), found.column("gram").to_numpy().view(np.uint64), found.column("n").to_numpy()
    counts: dict[str, dict[int, tuple[np.ndarray, np.ndarray]]] = {}
    for name in np.unique(of.astype(str)).tolist():
        counts.setdefault(name[1:], {})[int(name[0])] = (grams[of == name], n[of == name])
    others = spark.sparkContext.broadcast([_model(counts, without=part) for part in range(PARTS)])
    judged = (sample.distinct().mapInArrow(_own_entropy(others), "lang string, entropy double, size long")
              .select("lang", strangeness().alias("nats")).toArrow())
    own, nats = np.array(judged.column("lang").to_pylist()), judged.column("nats").to_numpy()
    limits = {}
    for lang in counts:
        known = nats[own == lang] if lang in own else nats
        # Without any calibration text, nothing shows what is strange.
        limits[lang] = float(np.quantile(known, 0.99, method="lower")) + margin if len(known) else float("inf")
    return LanguageIdentifier(spark, _model(counts), limits)


def keep_recognised(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The input rows whose text is accepted as one of the languages learned from the labelled rows."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return fit(docs, lang_col, text_col).predict(packed).where("accepted").select("row.*")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language by a model that has seen three quarters of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out & F.col("doc_id").isNotNull()))
    found = model.predict(docs.select("doc_id", "text", held_out.alias("held_out")))
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), "score", "accepted")
