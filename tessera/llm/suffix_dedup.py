"""Remove byte passages that occur more than once, by a depth-limited radix sort of suffixes.

Suffixes are ordered only through the threshold length.  The first digit is
the anchor that `repeats` deals them out by; the passes here go on with the
most significant bytes not yet looked at, 8 at a time.  A suffix that is alone
in its group after a pass cannot repeat and takes no part in later passes, so
the groups left after the last pass are exactly the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import repeats
from tessera.llm import text_arrays as ta
from tessera.sources.tables import read_table


def equal_suffixes(data: np.ndarray, suffixes: np.ndarray, group: np.ndarray, depth: int) -> np.ndarray:
    """Those suffixes (start bytes) that equal another one of their group in the first `depth` bytes."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    digits = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        digits = (digits << np.uint64(8)) | padded[i:i + len(data)]
    done = 0
    while done < depth and len(suffixes):
        at = min(done, max(0, depth - 8))  # the last digit may overlap the one before
        digit = digits[suffixes + at]
        if depth < 8:
            digit = digit >> np.uint64(8 * (8 - depth))
        order = np.lexsort((digit, group))
        suffixes, group, digit = suffixes[order], group[order], digit[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (digit[1:] != digit[:-1]), [True]])
        several = ~(new[:-1] & new[1:])
        group = np.cumsum(new[:-1])[several]
        suffixes = suffixes[several]
        done = at + 8
    return suffixes


def _repeated(window: int):
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in repeats.groups(batches):
            texts = shard.column("text").combine_chunks()
            sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
            data = np.frombuffer(b"".join(texts.to_pylist()), dtype=np.uint8)
            begins = np.cumsum(sizes) - sizes
            count = sizes - window + 1
            row = np.repeat(np.arange(len(sizes)), count)
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            keys = shard.column("key").to_numpy()
            found = np.sort(equal_suffixes(data, begins[row] + offset, keys[row], window))
            row = np.searchsorted(begins, found, side="right") - 1
            change = np.flatnonzero(np.concatenate([[True], (np.diff(found) != 1) | (np.diff(row) != 0), [True]])) if len(found) else np.zeros(1, int)
            first = change[:-1]
            start = shard.column("start").to_numpy()[row[first]] + found[first] - begins[row[first]]
            yield pa.record_batch([shard.column("doc").to_numpy()[row[first]], start, np.diff(change) - 1],
                                  names=["doc", "start", "more"])
    return resolve


def _keep(window: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text"):
                texts = ta.Texts(part.column("text"))
                gone = repeats.covered(texts, part.column("spans"), texts.bounds, window)
                edges = texts.bounds.tolist()
                total = np.concatenate([[0], np.cumsum(gone)])
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                borders = texts.bounds[1:-1]
                borders = borders[borders < len(gone)]
                begins[borders] = gone[borders]
                runs = np.concatenate([[0], np.cumsum(begins)])
                yield pa.record_batch(
                    [part.column("id"), np.diff(texts.bounds), np.diff(total[texts.bounds]), np.diff(runs[texts.bounds]),
                     pa.array([texts.data[a:b][~gone[a:b]].tobytes() for a, b in zip(edges, edges[1:], strict=False)], pa.binary())],
                    names=["id", "n_bytes", "n_removed", "n_spans", "kept"])
    return keep


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 200) -> DataFrame:
    """Each document without the bytes of any `window`-byte string that occurs more than once.

    All occurrences go, the first included, whether in other documents or in
    the same one; they may overlap, and are judged on the input.  Strings never
    run across documents.

    Returns one row per input row: the id, n_bytes, n_removed, n_spans (runs
    removed) and kept (binary, since a cut can fall within a character).  Null
    texts count as empty, shorter ones than `window` stay whole.  Repeated rows
    are one document and get the same result; other columns are not read.
    """
    texts = repeats.keyed(docs, id_col, text_col)
    spans = repeats.repeated_windows(texts, _repeated(window), window=window, gram=max(1, window * 2 // 5),
                                     by_words=False, keep_first=False)
    return (texts.join(spans, "doc", "left").withColumn("id", F.when(F.col("doc") != -(1 << 63), F.col("doc")))
            .mapInArrow(_keep(window), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its size, the bytes and runs removed and a digest of what is kept."""
    kept = drop_repeated_passages(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
