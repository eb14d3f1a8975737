"""Ordering, top-k and tied extremes.

``top_k`` keeps ``orderBy`` next to ``limit`` so Spark plans a
``TakeOrderedAndProject``: each task keeps its own best ``k`` and only those
reach the final merge, instead of a global sort.  Tie-breaks are explicit so
the answer is the same on any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties by ``tie_break`` ascending, NULLs last."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[_asc(c) for c in tie_break]).limit(k)


def bottom_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the smallest ``measure``; ties as in :func:`top_k`."""
    return df.orderBy(F.col(measure).asc_nulls_last(), *[_asc(c) for c in tie_break]).limit(k)


def order_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Total order; string keys ascend with NULLs last."""
    return df.orderBy(*[_asc(k) if isinstance(k, str) else k for k in keys])


def extremes(df: DataFrame, measure: str, highest: bool = True) -> DataFrame:
    """Every row tied for the highest (or lowest) non-null ``measure``.

    The extreme is a one-row global aggregate, broadcast into an equi-join on
    the measure -- no window over a single partition and no cross join.
    """
    agg = F.max(measure) if highest else F.min(measure)
    target = df.agg(agg.alias("_extreme")).where(F.col("_extreme").isNotNull())
    return (df.join(F.broadcast(target), F.col(measure) == F.col("_extreme"), "inner")
            .drop("_extreme"))


def rank_within(df: DataFrame, partition_by: Sequence[str], measure: str,
                name: str = "rank") -> DataFrame:
    """Competition rank: 1 + rows of the same partition with a larger measure."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.rank().over(w).cast("int"))
