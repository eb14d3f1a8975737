"""Count the tokens of each document in flat token files that have no index.

A token file is one long run of token ids in which only a separator marks
where a document ends.  It is read in blocks that start and end anywhere.
Each block is searched for separators by itself; a prefix scan over the small
block summaries then tells how many tokens of an open document stand in the
blocks before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.storage import materialise


def _search(separator: int, dtype: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for block in batch.column("tokens"):
                tokens = np.frombuffer(block.as_py() or b"", dtype=dtype)
                sizes.append(len(tokens))
                ends.append(np.flatnonzero(tokens == separator))
            others = [c for c in batch.schema.names if c != "tokens"]
            yield pa.record_batch([*(batch.column(c) for c in others), pa.array(sizes, pa.int64()),
                                   pa.array(ends, pa.list_(pa.int64()))], names=[*others, "n", "ends"])
    return search


def document_token_counts(blocks: DataFrame, separator: int, dtype: str = "uint16", stretch: int = 4096) -> DataFrame:
    """One row per document: file, block and place of its separator in the block, and n_tokens.

    `blocks` has file, block (its number within the file) and tokens (binary,
    ids of type `dtype`; null counts as empty).  Its other columns come along,
    with the block that holds the separator, except any named place or n_tokens.  The separator is not counted, so
    two in a row hold an empty document between them.  Tokens after a file's
    last separator form a document whose block and place are null.

    The scan runs in two levels, over the blocks of a stretch and over the
    stretches of a file, so that a very long file is not one task's work.
    """
    others = [c for c in blocks.columns if c not in ("file", "block", "tokens", "place", "n_tokens")]
    # Packed away, columns of any name come along.
    blocks = blocks.select("file", "block", F.struct(*others).alias("row") if others else F.lit(0).alias("row"), "tokens")
    schema = T.StructType([*(f for f in blocks.schema if f.name != "tokens"), T.StructField("n", T.LongType()), T.StructField("ends", T.ArrayType(T.LongType()))])
    found = materialise(blocks.mapInArrow(_search(separator, dtype), schema), "separators")

    def before(*by: str, order: str) -> Window:
        return Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    found = found.withColumn("stretch", F.floor(F.col("block") / stretch))
    within = before("file", "stretch", order="block")
    found = found.withColumn("begin", F.coalesce(F.sum("n").over(within), F.lit(0)))
    end = F.col("begin") + F.try_element_at("ends", F.lit(-1))
    found = found.withColumn("earlier", F.max(end).over(within))
    stretches = found.groupBy("file", "stretch").agg(F.sum("n").alias("n"), F.max(end).alias("end"))
    across = before("file", order="stretch")
    stretches = stretches.withColumn("offset", F.coalesce(F.sum("n").over(across), F.lit(0)))
    stretches = stretches.withColumn("open", F.coalesce(F.max(F.col("offset") + F.col("end")).over(across), F.lit(-1)))

    ends = (found.join(stretches.select("file", "stretch", "offset", "open"), ["file", "stretch"])
            .withColumn("previous", F.coalesce("earlier", F.col("open") - F.col("offset")) - F.col("begin")))
    lengths = F.transform("ends", lambda e, i: e - F.when(i == 0, F.col("previous")).otherwise(F.get("ends", i - 1)) - 1)
    documents = (ends.select("file", "block", "row", F.posexplode(lengths).alias("place", "n_tokens"))
                 .select("file", "block", *[F.col("row")[c].alias(c) for c in others], "place", "n_tokens"))
    rest = (stretches.groupBy("file").agg(F.max(F.col("offset") + F.col("n")).alias("size"),
                                          F.coalesce(F.max(F.col("offset") + F.col("end")), F.lit(-1)).alias("last"))
            .select("file", (F.col("size") - F.col("last") - 1).alias("n_tokens")).where("n_tokens > 0"))
    return documents.unionByName(rest, allowMissingColumns=True)
