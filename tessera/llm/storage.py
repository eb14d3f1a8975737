"""Intermediate tables in the folder that all executors share, and what spares moving the large ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import output_path


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared folder and read it back.

    This cuts the lineage: later steps, and steps rerun after an executor is
    lost, read the files instead of computing the table again.
    """
    spark = df.sparkSession
    path = output_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Bits in one page of a bitmap, as `bitmap_construct_agg` makes them.
PAGE = 1 << 15


def likely_listed(rows: DataFrame, listed: DataFrame, key: str, most_bits: int = 1 << 27) -> DataFrame:
    """The rows whose key is in `listed`, and a few others, found without moving any row.

    A join with `listed` that follows has to move only these.  Each key sets one
    of some 16 to 32 bits per listed row, at most `most_bits` (16 MB), which all
    tasks get.  Beyond that more of the other rows pass, never fewer of the listed.
    """
    bits = max(PAGE, min(most_bits, 1 << (16 * listed.count()).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    page, within = F.floor(place / PAGE), place % PAGE
    bitmap = (listed.select(page.alias("page"), within.alias("within")).repartition("page")
              .groupBy("page").agg(F.bitmap_construct_agg("within").alias("bitmap")))
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(within / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return (rows.withColumn("page", page).join(F.broadcast(bitmap), "page")
            .where(F.getbit(byte, (within % 8).cast("int")) == 1).select(rows.columns))
