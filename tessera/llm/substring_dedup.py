"""Remove word passages that already occurred earlier in the corpus.

Passages that stand in more than one surrounding are dealt into shards; each
shard keeps a suffix automaton of the reference text seen so far and streams
the next passages through it.  Where the match with the automaton is at least
as long as the threshold, the words are an earlier passage again.  The
automata see only text that `repeats` could not settle by fingerprints, so
each stays small and no automaton of the whole corpus is ever needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import repeats
from tessera.llm import text_arrays as ta
from tessera.sources.tables import read_table


class SuffixAutomaton:
    """Recognises every stretch of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.last = 0

    def _append(self, symbol) -> None:
        nexts, link, length = self.next, self.link, self.length
        state, at = len(length), self.last
        nexts.append({})
        length.append(length[at] + 1)
        link.append(0)
        while at >= 0 and symbol not in nexts[at]:
            nexts[at][symbol] = state
            at = link[at]
        if at >= 0:
            to = nexts[at][symbol]
            if length[to] != length[at] + 1:
                copy = len(length)
                nexts.append(dict(nexts[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and nexts[at].get(symbol) == to:
                    nexts[at][symbol] = copy
                    at = link[at]
                to = copy
            link[state] = to
        self.last = state

    def add(self, sequence: list) -> None:
        for symbol in sequence:
            self._append(symbol)
        self._append(object())  # matches nothing, so no stretch runs on into the next sequence

    def matches(self, sequence: list) -> Iterator[int]:
        """Matching statistics: for each end, the length of the longest known stretch ending there."""
        nexts, link, lengths = self.next, self.link, self.length
        state = length = 0
        for symbol in sequence:
            while state and symbol not in nexts[state]:
                state = link[state]
                length = lengths[state]
            if symbol in nexts[state]:
                state = nexts[state][symbol]
                length += 1
            yield length


def _earlier(window: int):
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in repeats.groups(batches):
            found: list[tuple[int, int, int]] = []
            key, automaton = None, SuffixAutomaton()
            for own, doc, start, text in zip(*(shard.column(c).to_pylist() for c in ("key", "doc", "start", "text")), strict=True):
                if own != key:
                    key, automaton = own, SuffixAutomaton()
                words = text.split()
                found += [(doc, start + end - window + 1, 0)
                          for end, length in enumerate(automaton.matches(words)) if length >= window]
                automaton.add(words)
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc", "start", "more"])
    return resolve


def _keep(window: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text"):
                texts = ta.Texts(part.column("text"))
                bounds = texts.words()[2]
                left = ~repeats.covered(texts, part.column("spans"), bounds, window)
                data, edges = texts.data.tobytes(), texts.bounds.tolist()
                kept = [b" ".join(compress(data[a:b].split(), left[c:d].tolist()))
                        for a, b, c, d in zip(edges, edges[1:], bounds.tolist(), bounds[1:].tolist(), strict=False)]
                total = np.concatenate([[0], np.cumsum(left)])
                n = np.diff(bounds)
                yield pa.record_batch([part.column("id"), n, n - (total[bounds[1:]] - total[bounds[:-1]]),
                                       pa.array(kept, pa.binary()).cast(pa.string())],
                                      names=["id", "n_words", "n_removed", "text"])
    return keep


def drop_earlier_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Each document without the words of passages that begin earlier in the corpus.

    A passage is `window` consecutive words (split at ASCII white space, taken
    as they are) of one document.  It counts as earlier in a document with a
    smaller id, or further up in the same one, and is judged on the input, not
    on what is left of it.

    Returns one row per input row: the id, n_words, n_removed and text (the
    words kept, joined by single spaces).  Null and empty texts have no words.
    Texts shorter than `window` stay whole.  Repeated rows are one document and
    get the same result; other columns of `docs` are not read.
    """
    texts = repeats.keyed(docs, id_col, text_col)
    spans = repeats.repeated_windows(texts, _earlier(window), window=window, gram=max(1, window * 2 // 5),
                                     by_words=True, keep_first=True)
    return (texts.join(spans, "doc", "left").withColumn("id", F.when(F.col("doc") != -(1 << 63), F.col("doc")))
            .mapInArrow(_keep(window), "id long, n_words long, n_removed long, text string")
            .withColumnRenamed("id", id_col))


def earlier_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its size, the number of words removed and a digest of what is kept."""
    kept = drop_earlier_passages(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
