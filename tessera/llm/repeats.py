"""Find every window of text that occurs more than once, without comparing documents in pairs.

Two equal windows have equal anchors (see `anchored_runs`), so only windows
whose anchor occurs twice can repeat.  Consecutive windows with one anchor
travel as a single run of some 25 words or 270 bytes:

1. Runs whose anchor occurs once in the corpus are dropped; that is most text.
2. A run whose whole passage also occurs elsewhere repeats as a whole.  This is
   settled by grouping fingerprints, with partial sums, however common it is.
3. What is left are anchors that stand in several different passages.  One
   copy of each such passage goes to the caller's `resolve` function, which
   compares the passages of one anchor window by window.  Where an anchor has
   more than `crowded` passages, no task gets them all: each window travels by
   itself and is settled like the runs in step 2.

Rows with the same id and the same text are one document and do not repeat
each other; rows with the same id and other text are separate documents.  A
null id sorts before all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import text_arrays as ta
from tessera.llm.storage import materialise

RUN = "key long, passage long, doc long, start long, more long"
#: Starts carry a tag of the text above these bits, to tell documents of one id apart.
START_BITS = 40
START_MASK = (1 << START_BITS) - 1

Resolve = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def keyed(docs: DataFrame, id_col: str, text_col: str, *others: str) -> DataFrame:
    """Columns doc and text, neither ever null, and the others asked for."""
    return docs.select(*others, F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def text_tags(texts: ta.Texts) -> np.ndarray:
    prefix = ta.prefix_hash(ta.byte_values(texts.data))
    hashes = ta.stretch_hash(prefix, texts.bounds[:-1], texts.bounds[1:])
    return ((hashes >> np.uint64(64 - 23)) << np.uint64(START_BITS)).astype(np.int64)


def units_of(texts: ta.Texts, by_words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash value, start byte and end byte of each unit, and the bounds of each text in units."""
    if by_words:
        starts, ends, bounds = texts.words()
        return texts.word_hashes(starts, ends), starts, ends, bounds
    places = np.arange(len(texts.data) + 1)
    return ta.byte_values(texts.data), places[:-1], places[1:], texts.bounds


def _scan(window: int, gram: int, by_words: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text"):
                texts = ta.Texts(part.column("text"))
                values, _, _, bounds = units_of(texts, by_words)
                key, first, last = ta.anchored_runs(values, bounds, window, gram)
                row = np.searchsorted(bounds, first, side="right") - 1
                passage = ta.stretch_hash(ta.prefix_hash(values), first, last + window)
                docs = part.column("doc").to_numpy()[row]
                start = first - bounds[row] + text_tags(texts)[row]
                yield pa.record_batch([key.view(np.int64), passage.view(np.int64), docs, start, last - first],
                                      names=["key", "passage", "doc", "start", "more"])
    return scan


def _cut(window: int, by_words: bool, crowded: int):
    """Cut the passages listed for a document out of its text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text"):
                texts = ta.Texts(part.column("text"))
                values, begins, ends, bounds = units_of(texts, by_words)
                lists = part.column("passages")
                row = np.repeat(np.arange(len(part)), pc.list_value_length(lists).to_numpy())
                items = lists.flatten()
                key, start, more, n = (items.field(i).to_numpy() for i in range(4))
                own = (start & ~START_MASK) == text_tags(texts)[row]
                row, key, start, more, n = (x[own] for x in (row, key, start, more, n))
                first = bounds[row] + (start & START_MASK)
                doc = part.column("doc").to_numpy()[row]
                few = n <= crowded
                low, high = begins[first[few]], ends[first[few] + more[few] + window - 1]
                data = texts.data
                yield pa.record_batch(
                    [key[few], doc[few], start[few], pa.array([data[a:b].tobytes() for a, b in zip(low, high, strict=True)], pa.binary())],
                    names=["key", "doc", "start", "text"])
                if not few.all():
                    count = more[~few] + 1
                    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    at = np.repeat(first[~few], count) + offset
                    prints = ta.stretch_hash(ta.prefix_hash(values), at, at + window).view(np.int64)
                    yield pa.record_batch([prints, np.repeat(doc[~few], count), np.repeat(start[~few], count) + offset,
                                           pa.nulls(len(at), pa.binary())], names=["key", "doc", "start", "text"])
    return cut


def repeated_windows(texts: DataFrame, resolve: Resolve, *, window: int, gram: int, by_words: bool,
                     keep_first: bool, crowded: int = 20_000) -> DataFrame:
    """Per document, the windows that repeat: columns doc and spans (array of start, more).

    A span stands for the windows that begin at start, start + 1, ... start +
    more.  With `keep_first`, the first occurrence of each window, by id and
    then place, is left out.  `resolve` gets batches of (key, doc, start, text)
    sorted by these columns, all passages of a key in one task, and returns
    spans as (doc, start, more).
    """
    runs = texts.mapInArrow(_scan(window, gram, by_words), RUN)
    # Written tables on both sides let adaptive execution split a join at a very common key.
    common = materialise(runs.groupBy("key").count().where("count > 1").select("key"), "anchors")
    runs = materialise(runs.join(common, "key"), "runs")

    place = F.struct("doc", "start")

    def settled(rows: DataFrame, by: list[str]) -> DataFrame:
        """Spans that repeat as a whole, decided by what the group's places are."""
        places = rows.groupBy(*by).agg(F.min(place).alias("first"), F.max(place).alias("last"))
        found = rows.join(materialise(places.where("first < last").drop("last"), "repeated"), by)
        return (found.where(place > F.col("first")) if keep_first else found).select("doc", "start", "more")

    passages = runs.groupBy("key", "passage").agg(F.min(F.struct("doc", "start", "more")).alias("at"))
    several = passages.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    listed = (passages.join(several, "key")
              .groupBy(F.col("at.doc").alias("doc"))
              .agg(F.collect_list(F.struct("key", "at.start", "at.more", "n")).alias("passages")))
    cut = materialise(texts.join(listed, "doc").mapInArrow(_cut(window, by_words, crowded),
                                                           "key long, doc long, start long, text binary"), "passages")
    compared = (cut.where("text is not null").repartition("key").sortWithinPartitions("key", "doc", "start")
                .mapInArrow(resolve, "doc long, start long, more long"))
    single = settled(cut.where("text is null").withColumn("more", F.lit(0).cast("long")), ["key"])
    spans = settled(runs, ["key", "passage"]).unionByName(compared).unionByName(single)
    return spans.groupBy("doc").agg(F.collect_list(F.struct("start", "more")).alias("spans"))


def covered(texts: ta.Texts, spans: pa.ListArray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Which units of the texts lie in a repeated window."""
    row = np.repeat(np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy(zero_copy_only=False))
    items = spans.flatten()
    start, more = items.field(0).to_numpy(), items.field(1).to_numpy()
    own = (start & ~START_MASK) == text_tags(texts)[row]
    first = bounds[row[own]] + (start[own] & START_MASK)
    change = np.zeros(bounds[-1] + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + more[own] + window, -1)
    return np.cumsum(change[:-1]) > 0


def groups(batches: Iterator[pa.RecordBatch], limit: int = 2 << 20) -> Iterator[pa.Table]:
    """Cut a stream sorted by key into tables of about `limit` bytes of text that never split a key."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for part in ta.slices(batch, "text", limit):
            keys = part.column("key").to_numpy()
            if size >= limit and held:
                border = int(np.argmax(keys != held[-1].column("key")[-1].as_py())) if (keys != held[-1].column("key")[-1].as_py()).any() else len(keys)
                held.append(part.slice(0, border))
                if border < len(keys):
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
                part = part.slice(border)
            if len(part):
                held.append(part)
                size += part.column("text").nbytes
    if held:
        yield pa.Table.from_batches(held)
