"""Ordered scans that spread one key's rows over many tasks.

A window over a key puts all its rows into one task, which a hot player or
station would turn into the whole job.  These scans take a second column that
cuts each key's rows into consecutive slices, such as days.  Windows run within
a slice; one more row at its start tells what came before or after the slice.

``by`` are the key columns, ``piece`` the slice; both order and slices must
agree, so that rows of an earlier slice come first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _led(df: DataFrame, slices: DataFrame, by: Sequence[str], piece: str) -> DataFrame:
    """The rows, and before the first of each slice one row with what ``slices`` knows of the rows beyond it.

    They meet in one exchange, also after an earlier scan: a task then sorts its rows for one scan only.
    """
    both = df.withColumn("_own", F.lit(True)).unionByName(slices.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    return both.repartition(*by, piece)


def running_sum(df: DataFrame, value: Column, name: str, by: Sequence[str], piece: str, order: Sequence[Column | str]) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one."""
    df = df.withColumn("_value", value)
    before = Window.partitionBy(*by).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    slices = df.groupBy(*by, piece).agg(F.sum("_value").alias("_sum")).select(*by, piece, F.sum("_sum").over(before).alias("_value"))
    so_far = Window.partitionBy(*by, piece).orderBy("_own", *order).rowsBetween(Window.unboundedPreceding, 0)
    rows = _led(df, slices, by, piece).withColumn(name, F.coalesce(F.sum("_value").over(so_far), F.lit(0)))
    return rows.where("_own").drop("_value", "_own")


def nearest(df: DataFrame, value: Column | str, name: str, by: Sequence[str], piece: str, order: Sequence[str], following: bool = False) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the key's rows before this one, or the first among those ``following`` it.

    ``order`` names columns whose tuple is different for every row of a key.
    A ``value`` that names a column moves with its row, any other beside the columns it is made of.
    """
    if isinstance(value, Column):
        return nearest(df.withColumn("_value", value), "_value", name, by, piece, order, following).drop("_value")
    pick, towards = (F.min_by, F.desc) if following else (F.max_by, F.asc)
    slices = df.groupBy(*by, piece).agg(pick(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_edge"))
    beyond = Window.partitionBy(*by).orderBy(towards(piece)).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*by, piece, F.last("_edge", ignorenulls=True).over(beyond).alias(value))
    so_far = Window.partitionBy(*by, piece).orderBy("_own", *map(towards, order)).rowsBetween(Window.unboundedPreceding, -1)
    return _led(df, slices, by, piece).withColumn(name, F.last(value, ignorenulls=True).over(so_far)).where("_own").drop("_own")
